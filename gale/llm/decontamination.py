"""Benchmark decontamination: which documents hold passages of test items.

Every run of ten consecutive words of a benchmark item is a pattern.  All
patterns are searched at once by the Wu-Manber method over words: a table of
two-word blocks tells how far the search may jump without missing a pattern;
where the jump is zero, the patterns that end in this block and begin with the
right one are compared word by word.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gale.llm.common import read_columns, stored, text_or_empty, without

WINDOW_WORDS = 10
# Most benchmark text whose patterns all travel to the documents; those of more text are joined.
TABLE_BYTES = 1 << 20
# Places for the jumps of one window length when patterns are joined.
SLOTS = 1 << 20

# Words are runs of digits, letters and all non-ASCII characters, with A to Z in lower case.
_WORD_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def stops(words: list[bytes], length: int, shift: Callable[[tuple], int]) -> Iterator[int]:
    """Ends of all windows of a text that may be patterns; ``shift`` tells how far the search may go on from a block."""
    size, end = min(2, length), length
    while end <= len(words):
        step = shift(tuple(words[end - size:end]))
        if step == 0:
            yield end
        end += max(step, 1)


def shifts_of(window: tuple[bytes, ...]) -> Iterator[tuple[tuple, int]]:
    """Blocks of a window, with their distance from its end."""
    size = min(2, len(window))
    return ((window[end - size:end], len(window) - end) for end in range(size, len(window) + 1))


def windows_of(text: str, window_words: int) -> Iterator[tuple[bytes, ...]]:
    """All windows of an item; one with fewer words than a window, but not none, is one window."""
    words = words_of(text)
    length = min(window_words, len(words))
    return (tuple(words[start:start + length]) for start in range(len(words) - length + 1 if words else 0))


class WindowSearch:
    """Search tables for all windows of one length."""

    def __init__(self, length: int):
        self.length, self.block = length, min(2, length)
        self.jump: dict[tuple, int] = {}
        self.ending: dict[tuple, dict[tuple, list]] = {}

    def add(self, item: str, window: tuple[bytes, ...]) -> None:
        for block, jump in shifts_of(window):
            self.jump[block] = min(self.jump.get(block, self.length), jump)
        same_end = self.ending.setdefault(window[-self.block:], {})
        same_end.setdefault(window[:self.block], []).append((window, item))

    def find(self, words: list[bytes], hit: set[int], items: set[str]) -> None:
        furthest = self.length - self.block + 1
        for end in stops(words, self.length, lambda block: self.jump.get(block, furthest)):
            start = end - self.length
            for window, item in self.ending[tuple(words[end - self.block:end])].get(tuple(words[start:start + self.block]), ()):
                if tuple(words[start:end]) == window:
                    hit.update(range(start, end))
                    items.add(item)


def _found_in_memory(docs: DataFrame, items: DataFrame, window_words: int) -> DataFrame:
    """``docs`` in ``_doc`` and what was found in them, by search tables that hold all patterns."""
    tables: dict[int, WindowSearch] = {}
    for item, text in items.collect():
        for window in windows_of(text, window_words):
            tables.setdefault(len(window), WindowSearch(len(window))).add(item, window)
    known = docs.sparkSession.sparkContext.broadcast(list(tables.values()))

    @F.arrow_udf("n_words long, n_hit long, items array<string>")
    def found(texts: pa.Array) -> pa.Array:
        counts, hits, named = [], [], []
        for text in texts:
            words, hit, items = words_of(text.as_py()), set(), set()
            for table in known.value:
                table.find(words, hit, items)
            counts.append(len(words))
            hits.append(len(hit))
            named.append(list(items))
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(hits, pa.int64()), pa.array(named, pa.list_(pa.string()))],
            ["n_words", "n_hit", "items"])
    return docs.select(F.struct("*").alias("_doc"), found(text_or_empty("text")).alias("_found")).select("_doc", "_found.*")


def _slot(block: tuple[bytes, ...], length: int, slots: int) -> int:
    return (length - 1) * slots + zlib.crc32(b" ".join(block)) % slots


def _found_by_join(docs: DataFrame, items: DataFrame, window_words: int, slots: int) -> DataFrame:
    """As ``_found_in_memory``, for any number of patterns.

    The table of jumps has ``slots`` places for each window length, which
    blocks share by their hash.  Windows at which the search stops meet the
    patterns by a join on their words.
    """
    def windows(batches):
        for batch in batches:
            for item, text in zip(*batch.columns, strict=True):
                found = [b" ".join(w) for w in windows_of(text.as_py(), window_words)]
                yield pa.RecordBatch.from_arrays([pa.array([item.as_py()] * len(found), pa.string()), pa.array(found, pa.binary())],
                                                 ["item", "window"])

    def jumps(batches):
        for batch in batches:
            least: dict[int, int] = {}
            for window in batch.column(0):
                window = tuple(window.as_py().split(b" "))
                for block, jump in shifts_of(window):
                    slot = _slot(block, len(window), slots)
                    least[slot] = min(least.get(slot, jump), jump)
            yield pa.RecordBatch.from_arrays([pa.array(least.keys(), pa.int32()), pa.array(least.values(), pa.int32())], ["slot", "jump"])

    patterns = stored(items.mapInArrow(windows, "item string, window binary").distinct())
    found = (patterns.select("window").mapInArrow(jumps, "slot int, jump int")
             .groupBy("slot").agg(F.min("jump").alias("jump")).toArrow())
    table = np.repeat([length - min(2, length) + 1 for length in range(1, window_words + 1)], slots)
    table[found["slot"].to_numpy()] = found["jump"].to_numpy()
    lengths = sorted(set((found["slot"].to_numpy() // slots + 1).tolist()))
    known = docs.sparkSession.sparkContext.broadcast(table.astype(np.int32))

    @F.arrow_udf("n_words long, stops array<struct<start:int,end:int,window:binary>>")
    def stopped(texts: pa.Array) -> pa.Array:
        counts, found = [], []
        for text in texts:
            words = words_of(text.as_py())
            counts.append(len(words))
            found.append([{"start": end - length, "end": end, "window": b" ".join(words[end - length:end])} for length in lengths
                          for end in stops(words, length, lambda block, length=length: int(known.value[_slot(block, length, slots)]))])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("window", pa.binary())]))
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(found, kind)], ["n_words", "stops"])

    rows = stored(docs.select(F.struct("*").alias("_doc"), F.monotonically_increasing_id().alias("_row"),
                              stopped(text_or_empty("text")).alias("_s")))
    # Words inside any window: each adds those after the end of the ones before it.
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("until")),
        lambda all_, span: F.struct((all_.n + F.greatest(span.end - F.greatest(span.start, all_.until), F.lit(0))).alias("n"),
                                    F.greatest(span.end, all_.until).alias("until")), lambda all_: all_.n.cast("long"))
    hits = (rows.select("_row", F.explode("_s.stops").alias("_at")).select("_row", "_at.*").join(patterns, "window")
            .groupBy("_row").agg(F.collect_set(F.struct("start", "end")).alias("spans"), F.collect_set("item").alias("items"))
            .select("_row", covered.alias("n_hit"), "items"))
    return rows.join(hits, "_row", "left").select(
        "_doc", "_s.n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                            table_bytes: int = TABLE_BYTES, slots: int = SLOTS) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside any window found) and ``items`` (ids found, as sorted text).

    ``benchmark`` has item_id and text; null texts have no words, and items
    without an id mark words but are not listed.  Rows of one item_id count as
    one item.  Columns of the added names are replaced.

    Up to ``table_bytes`` of benchmark, documents are read where they lie,
    without a shuffle.  A larger benchmark stays distributed, and only its
    table of jumps, of bounded size, travels to the documents.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), text_or_empty("text").alias("text")).where("text != ''")
    size = items.agg(F.sum(F.octet_length("item") + F.octet_length("text").cast("long"))).first()[0] or 0
    found = _found_in_memory(docs, items, window_words) if size <= table_bytes else _found_by_join(docs, items, window_words, slots)
    kept = [F.col("_doc").getField(c).alias(c) for c in without(docs, "n_words", "n_hit", "items").columns]
    return found.select(*kept, "n_words", "n_hit", F.array_sort(F.array_remove("items", "")).alias("items"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the words that benchmark passages cover, and a digest of the items they come from."""
    found = find_benchmark_passages(read_columns(spark, data_dir, "documents", "doc_id", "text"),
                                    read_columns(spark, data_dir, "benchmark", "item_id", "text"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
