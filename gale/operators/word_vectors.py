"""Skip-gram word vectors, trained in many parts at once.

Different texts are dealt to parts of bounded size by their hash.  Each pass
brings every part the vectors of its own words, trains them there by stochastic
gradient descent with negative samples, and averages what the parts learned for
each word, weighted by how often they have it.  No task and no driver holds more
than one part.

Averages are sums of whole numbers, which come out the same in any order, and
parts depend on the texts alone.  So the vectors do not depend on the number of
executors, cores or partitions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gale.functions.text import split_words
from gale.session import store_small

# Words of text in a part, on average.
PART_WORDS = 500_000
# Words on either side that count as context, negative samples for each pair, pairs for each step, and step size.
WINDOW, NEGATIVES, BATCH, RATE = 5, 5, 256, 0.1
# Vectors are averaged in units of one billionth.
UNIT = 10 ** 9


def sentences_of(texts: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """Each different non-null ``text`` with its ``words``, the number ``n`` of its repeats and its ``part``."""
    different = store_small(texts.where(F.col("text").isNotNull()).groupBy("text").agg(F.count("*").alias("n"))
                            .withColumn("words", split_words("text")))
    total = different.agg(F.sum(F.size("words"))).first()[0] or 0
    return different.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(-(-total // part_words) or 1)))


def pairs_of(words: np.ndarray, sentence: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of words of one sentence that are at most ``window`` places apart, in both directions."""
    # Places fit 32 bits, and each array is filled in place: pairs are ten times as many as words.
    found = [np.flatnonzero(sentence[apart:] == sentence[:-apart]).astype(np.int32) for apart in range(1, window + 1)]
    left, right = np.empty((2, 2 * sum(map(len, found))), np.int32)
    start = 0
    for apart, at in enumerate(found, 1):
        for one, other in ((at, at + np.int32(apart)), (at + np.int32(apart), at)):
            left[start:start + len(at)], right[start:start + len(at)] = one, other
            start += len(at)
    return left, right


def train_part(words: np.ndarray, sentence: np.ndarray, repeats: np.ndarray, counts: np.ndarray, vectors: np.ndarray,
               rng: np.random.Generator) -> np.ndarray:
    """``vectors`` (for each word its own one and one as context) after all pairs of a part were shown once."""
    own, context = np.split(vectors.copy(), 2, axis=1)
    center, other = pairs_of(words, sentence)
    shuffled = rng.permutation(len(center)).astype(np.int32)
    center, other = center[shuffled], other[shuffled]
    del shuffled
    chance = np.cumsum(counts ** 0.75)
    # Steps get smaller with the squares of the gradients so far, so frequent words do not overshoot.
    seen = [np.full_like(own, 1e-8), np.full_like(context, 1e-8)]
    for start in range(0, len(center), BATCH):
        c, o = center[start:start + BATCH], other[start:start + BATCH]
        negative = np.searchsorted(chance, rng.random((len(c), NEGATIVES)) * chance[-1], side="right")
        shown = np.concatenate([words[o][:, None], np.minimum(negative, len(chance) - 1)], axis=1)
        v, u = own[words[c]], context[shown]
        wrong = 1 / (1 + np.exp(-np.einsum("bd,bkd->bk", v, u)))
        wrong[:, 0] -= 1
        wrong *= repeats[sentence[c]][:, None]
        for table, squares, at, steps in ((own, seen[0], words[c], np.einsum("bk,bkd->bd", wrong, u)),
                                          (context, seen[1], shown.ravel(), (wrong[:, :, None] * v[:, None]).reshape(-1, v.shape[1]))):
            different, place = np.unique(at, return_inverse=True)
            gradient = np.zeros((len(different), table.shape[1]))
            np.add.at(gradient, place, steps)
            squares[different] += gradient ** 2
            table[different] -= RATE * gradient / np.sqrt(squares[different])
    return np.concatenate([own, context], axis=1)


def _flat(lists: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """All values of a column of lists, and for each value the number of its row."""
    lists = lists.combine_chunks()
    return lists.flatten(), np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return _flat(column)[0].to_numpy().reshape(len(column), -1)


def _numbers(found: pa.Array, known: pa.ChunkedArray) -> np.ndarray:
    numbers = {word: i for i, word in enumerate(known.to_pylist())}
    return np.array([numbers[word] for word in found.to_pylist()], np.int64)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, max(1, rows.shape[1]), dtype=np.int32), rows.ravel())


def _words_by_part(sentences: DataFrame) -> DataFrame:
    return (sentences.select(F.col("part").alias("part"), "n", F.explode("words").alias("word"))
            .groupBy("part", "word").agg(F.sum("n").alias("n")))


def fit_word_vectors(sentences: DataFrame, size: int = 3, passes: int = 3, seed: int = 1) -> DataFrame:
    """(word, vector of ``size`` doubles) for every word of ``sentences_of``."""
    part_words = store_small(_words_by_part(sentences))

    def train(key, texts: pa.Table, known: pa.Table) -> pa.Table:
        # Rows arrive in any order.
        texts, known = texts.sort_by("text"), known.sort_by("word")
        flat, sentence = _flat(texts["words"])
        rng = np.random.default_rng([seed, known["pass"][0].as_py() if len(known) else 0, key[0].as_py()])
        counts = known["n"].to_numpy()
        trained = _matrix(known["vector"])
        if len(flat):
            trained = train_part(_numbers(flat, known["word"]), sentence, texts["n"].to_numpy(), counts, trained, rng)
        return pa.table({"word": known["word"], "n": counts, "vector": _lists(trained)})

    random = lambda i: (F.pmod(F.xxhash64("word", F.lit(seed), F.lit(i)), F.lit(1 << 32)) / (1 << 32) - 0.5) / size
    vectors = part_words.select("word").distinct().withColumn("vector", F.array(*[random(i) for i in range(size)], *[F.lit(0.0)] * size))
    mean = lambda i: (F.sum(F.round(F.col("vector")[i] * UNIT).cast("decimal(19,0)") * F.col("n")) / F.sum("n")).cast("double") / UNIT
    for number in range(passes):
        known = part_words.join(vectors, "word").withColumn("pass", F.lit(number))
        trained = (sentences.groupBy("part").cogroup(known.groupBy("part"))
                   .applyInArrow(train, "word string, n long, vector array<double>"))
        vectors = store_small(trained.groupBy("word").agg(F.array(*[mean(i) for i in range(2 * size)]).alias("vector")))
    return vectors.select("word", F.slice("vector", 1, size).alias("vector"))


def mean_vectors(sentences: DataFrame, vectors: DataFrame, size: int = 3) -> DataFrame:
    """(text, mean of its words' vectors); words without a vector count as zeros, and so does a text without words."""
    def average(texts: pa.Table, known: pa.Table) -> pa.Table:
        flat, sentence = _flat(texts["words"])
        found = _matrix(known["vector"])[_numbers(flat, known["word"])] if len(flat) else np.zeros((0, size))
        totals = np.stack([np.bincount(sentence, found[:, i], len(texts)) for i in range(size)], axis=1)
        return pa.table({"text": texts["text"], "vector": _lists(totals / np.maximum(1, np.bincount(sentence, minlength=len(texts)))[:, None])})

    zeros = F.array(*[F.lit(0.0)] * size)
    known = _words_by_part(sentences).join(vectors, "word", "left").select("part", "word", F.coalesce("vector", zeros).alias("vector"))
    return (sentences.groupBy("part").cogroup(known.groupBy("part"))
            .applyInArrow(average, "text string, vector array<double>"))
