"""Phrase collocations: word sequences that occur together far more often than their parts would by chance.

The search is a best-first branch and bound.  No phrase can score higher than
``1000 * n / f(w)``, where ``n`` counts the words of its language and ``f(w)`` its
first word, or its last one: rare words promise most.  So phrases are first grown
from the rarest words, one word at a time, and only from parts that are frequent
themselves.  The score of the last phrase that a language still reports then says
which more frequent words could matter; only from these are phrases grown next.

Each step reads the documents once.  Counts stay in distributed tables.  Tasks
know words and phrases to grow from by filters of bounded size, which may let
some others through: these are counted, too, and drop out by their counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gale.llm.common import read_columns, slices, stored, text_or_empty

# Words in a phrase at most, its least count, and phrases to report for each language.
LONGEST, LEAST, TOP = 5, 100, 2000
# Phrases are first grown from words that occur up to so many times as often as a phrase must.
FIRST_BAND = 32
# Bits in a filter at most, and for each word or phrase in it as long as it is smaller.
FILTER_BITS, BITS_EACH = 1 << 27, 32
# Letters of a language that a task holds before it counts their phrases; a longer text is counted alone.
HELD = 1 << 24

# Kinds of letters: those of words, blanks, and breaks between pieces of text.
_KINDS = bytes(2 if chr(c) in ".,;:!?\n\x0b\x0c\r" else chr(c) in " \t" for c in range(256))


def _split(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The different words of some texts, and for each place the number of its word and that of its piece of text."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    letters = (data.to_pybytes() if data else b"")[offsets[0]:offsets[-1]].lower()
    kinds = np.frombuffer(letters.translate(_KINDS), np.uint8)
    inside, text_begins = kinds == 0, np.zeros(len(letters) + 1, bool)
    text_begins[offsets - offsets[0]] = True
    begins = inside & text_begins[:-1]
    begins[1:] |= inside[1:] & ~inside[:-1]
    ends = inside & text_begins[1:]
    ends[:-1] |= inside[:-1] & ~inside[1:]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    breaks = text_begins[:-1]
    breaks |= kinds == 2
    pieces = np.searchsorted(np.flatnonzero(breaks), begins, side="right")
    places = np.concatenate([[0], np.cumsum(ends - begins)]).astype(np.int32)
    held = pa.py_buffer(np.frombuffer(letters, np.uint8)[inside])
    words = pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(places), held]).dictionary_encode()
    return words.dictionary.to_numpy(zero_copy_only=False).tolist(), words.indices.to_numpy().astype(np.int64), pieces


def _texts(batches, held: int) -> Iterator[tuple]:
    """Languages of a task's texts, with the words of some texts at a time as ``_split`` has them."""
    waiting: dict[str, tuple[list, int]] = {}
    for batch in batches:
        texts, languages = batch.columns
        for language in pc.unique(languages).to_pylist():
            for part in slices(texts.filter(pc.equal(languages, language)), held):
                parts, size = waiting.pop(language, ([], 0))
                parts.append(part)
                size += pc.sum(pc.binary_length(part)).as_py() or 0
                if size < held:
                    waiting[language] = parts, size
                else:
                    yield language, *_split(pa.concat_arrays(parts))
    for language, (parts, _) in waiting.items():
        yield language, *_split(pa.concat_arrays(parts))


def _places(language: str, words: list[bytes]) -> np.ndarray:
    """A number of 64 bits for each word of a language; these of a phrase are put together by ``_longer``."""
    salt = language.encode() + b"\n"
    return np.array([xxhash.xxh64_intdigest(salt + w) for w in words], np.uint64)


def _longer(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    return phrase * np.uint64(0x9E3779B97F4A7C15) + word


def _bit(place: np.ndarray) -> np.ndarray:
    return (place ^ place >> np.uint64(32)) % np.uint64(FILTER_BITS)


def _within(known: np.ndarray, place: np.ndarray) -> np.ndarray:
    bit = _bit(place) % np.uint64(8 * len(known))
    return known[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1


def _filter_of(rows: DataFrame):
    """A broadcast bitmap of the column ``bit``, with ``FILTER_BITS`` bits at most."""
    # Spark's bitmaps hold 4096 bytes each and count from 1.
    size = min(FILTER_BITS, max(1 << 15, 1 << (BITS_EACH * rows.count()).bit_length()))
    bit = F.col("bit") % size + 1
    parts = rows.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    known = np.zeros(size >> 3, np.uint8)
    # At most ``FILTER_BITS`` / 8 bytes, in one job.
    for part, bits in parts.collect():
        known[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
    return rows.sparkSession.sparkContext.broadcast(known)


def _grown(length: int, frequent, opened, parts) -> Callable:
    """A function that finds phrases of ``length`` words with an open first or last word, by position.

    All their words must be frequent, and so must the phrase without its last word if
    the first one is open, and without its first word if the last one is.
    """
    def phrases(language, words, numbers, pieces):
        places = _places(language, words)
        usable, from_here = _within(frequent.value, places), _within(opened.value, places)
        good, size = usable[numbers], max(0, len(numbers) - length + 1)
        inside = pieces[:size] == pieces[length - 1:]
        for i in range(length):
            inside &= good[i:i + size]
        at = np.flatnonzero(inside)
        first, last = from_here[numbers[at]], from_here[numbers[at + length - 1]]
        at, first, last = (x[first | last] for x in (at, first, last))
        whole = places[numbers[at]]
        after = places[numbers[at + 1]]
        for i in range(1, length):
            before, whole = whole, _longer(whole, places[numbers[at + i]])
            if i > 1:
                after = _longer(after, places[numbers[at + i]])
        if length > 2:
            frequent_parts = (~first | _within(parts.value, before)) & (~last | _within(parts.value, after))
            at, whole = at[frequent_parts], whole[frequent_parts]
        return at, whole
    return phrases


def _words_at(language, words, numbers, pieces):
    return np.arange(len(numbers)), _places(language, words)[numbers]


def _counted(docs: DataFrame, length: int, found: Callable, held: int = HELD) -> DataFrame:
    """lang, phrase, its count ``n`` and filter ``bit`` of all phrases of ``length`` words that ``found`` finds."""
    def count(batches):
        for language, words, numbers, pieces in _texts(batches, held):
            at, place = found(language, words, numbers, pieces)
            if not len(at):
                continue
            same = numbers[at]
            for i in range(1, length):
                same = np.unique(same * len(words) + numbers[at + i], return_inverse=True)[1]
            _, one, counts = np.unique(same, return_index=True, return_counts=True)
            parts = [[words[n] for n in numbers[at[one] + i].tolist()] for i in range(length)]
            phrases = parts[0] if length == 1 else list(map(b" ".join, zip(*parts, strict=True)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([language]).take(pa.array(np.zeros(len(one), np.int32))), pa.array(phrases, pa.binary()).cast(pa.string()),
                 pa.array(counts.astype(np.int64)), pa.array(_bit(place[one]).astype(np.int64))], ["lang", "phrase", "n", "bit"])

    rows = docs.mapInArrow(count, "lang string, phrase string, n long, bit long")
    return rows.groupBy("lang", "phrase").agg(F.sum("n").alias("n"), F.max("bit").alias("bit"))


def _grow(docs: DataFrame, words: DataFrame, opened: DataFrame, longest: int, least: int) -> list[DataFrame]:
    """Tables of frequent phrases of 2, 3, ... words whose first or last word is in ``opened``."""
    frequent, from_here, parts, levels = _filter_of(words), _filter_of(opened), None, []
    for length in range(2, longest + 1):
        level = stored(_counted(docs, length, _grown(length, frequent, from_here, parts)).where(F.col("n") >= least))
        levels.append(level.withColumn("words", F.lit(length)))
        parts = _filter_of(level)
    return levels


def _best(words: DataFrame, opened: DataFrame, totals: DataFrame, levels: list[DataFrame], top: int) -> DataFrame:
    """The ``top`` phrases of each language whose first and last words are in ``opened``."""
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.unionByName(level)
    tokens = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(tokens, start, size), " ")
    # A phrase is no more than a part of a longer one if that is as frequent; then one of the next length is, too.
    longer = phrases.where("words > 2").select("lang", "n", F.explode(F.array(part(1, F.size(tokens) - 1), part(2, F.size(tokens) - 1))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    ends = opened.select("lang", "phrase")
    candidates = (phrases.withColumns({"first": F.element_at(tokens, 1), "last": F.element_at(tokens, -1)})
                  .join(ends.withColumnRenamed("phrase", "first"), ["lang", "first"], "left_semi")
                  .join(ends.withColumnRenamed("phrase", "last"), ["lang", "last"], "left_semi")
                  .join(longer, ["lang", "phrase"], "left").where("longer is null or longer < n"))
    counts = words.select("lang", "phrase", "n").union(phrases.select("lang", "phrase", "n"))
    cuts = candidates.select("lang", "phrase", F.col("n").alias("a"), tokens.alias("t"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("t", 1, F.col("k")), " ").alias("left"),
                       F.array_join(F.slice("t", F.col("k") + 1, F.size("t")), " ").alias("right"))
    cuts = (cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"])
            .join(totals, "lang"))
    score = F.expr("(cast(1000 * cast(a as decimal(18, 0)) as decimal(19, 0)) * cast(total as decimal(19, 0)))"
                   " div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    scored = (cuts.groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))


def mine_collocations(docs: DataFrame, top: int = TOP, least: int = LEAST, longest: int = LONGEST, first_band: int = FIRST_BAND) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (text, lang): rank, phrase, its count ``a``, ``l``, ``r``, ``n`` and score.

    A phrase has 2 to ``longest`` words of one piece of text; pieces end at
    ``.,;:!?`` and line ends.  It occurs ``least`` times at least, and no longer phrase
    that holds it is as frequent.  Its score is ``1000 * a * n / (l * r)``, rounded
    down, at the place where cutting it in two gives the lowest one (the first of
    these): ``l`` and ``r`` count the two parts, ``n`` all words of the language.
    Equal scores rank by count and then by phrase.  The case of A to Z does not count.
    Null texts are empty, and a null language is ``und``.
    """
    docs = docs.select(text_or_empty("text").alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    counted = stored(_counted(docs, 1, _words_at))
    totals = stored(counted.groupBy("lang").agg(F.sum("n").alias("total")))
    words = counted.where(F.col("n") >= least)
    rarest = words.where(F.col("n") <= first_band * least)
    best = stored(_best(words, rarest, totals, _grow(docs, words, rarest, longest, least), top))
    # More frequent words matter where they can reach the last score reported, or where there is room for more phrases.
    limits = totals.join(best.where(F.col("rank") == top).select("lang", F.col("score").alias("limit")), "lang", "left")
    promising = words.join(limits, "lang").where(F.expr("limit is null or 1000 * cast(total as decimal(19, 0)) div n >= limit"))
    unsettled = promising.where(F.col("n") > first_band * least).select("lang").distinct()
    opened = stored(promising.join(unsettled, "lang", "left_semi").select("lang", "phrase", "n", "bit"))
    if opened.isEmpty():
        return best
    more = _best(words, opened, totals, _grow(docs, words, opened, longest, least), top)
    return best.join(opened.select("lang").distinct(), "lang", "left_anti").unionByName(more)


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language of the table ``documents``."""
    return mine_collocations(read_columns(spark, data_dir, "documents", "text", "lang"))
