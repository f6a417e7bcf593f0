"""Contiguous sharding with the smallest possible largest shard.

Equal texts form atomic groups, ordered by a 64-bit hash of the text.  A
binary search finds the smallest capacity with which a greedy pass over the
ordered group sizes needs no more than the wanted number of shards, and the
order is cut there.

The group sizes never gather anywhere.  The search runs over a bounded
summary: sizes of hash ranges.  A range taken as one piece gives an upper
bound of the capacity, a range taken as divisible gives a lower one; only the
ranges in which a cut may fall are looked at more closely, until both bounds
meet at the exact capacity.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gale.llm.common import read_columns, stored, text_or_empty, without

SHARDS = 40
ROW_OVERHEAD = 16
# Hash bits of the first summary, and bits added when a range is looked at more closely.
FIRST_BITS, MORE_BITS = 14, 6


def shard_documents(docs: DataFrame, shards: int = SHARDS, text: str = "text",
                    overhead: int = ROW_OVERHEAD, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``size``, ``text_crc32``, ``shard`` (0 to ``shards`` - 1) and ``slot``.

    A row's size is its text's UTF-8 bytes plus ``overhead``.  Equal texts stay
    in one shard; null counts as the empty text.  Shard sizes are as even as
    the smallest possible capacity allows, so one large group of copies fills
    a shard of its own and the rest is spread over the others.  Slots number
    each shard's rows from 0 without gaps.  With fewer groups than shards some
    shards stay empty.  Columns of these names in ``docs`` are replaced.  ``keep``
    names the columns to carry; by default all are.
    """
    body = text_or_empty(text)
    rows = stored(docs.select(
        *(docs.columns if keep is None else keep), (F.octet_length(body) + overhead).cast("long").alias("_size"),
        F.crc32(body).alias("_crc"), F.xxhash64(body).alias("_key"), F.monotonically_increasing_id().alias("_row")))
    cuts = shard_cuts(rows, shards)
    shard = reduce(add, [(F.col("_key") >= c).cast("int") for c in cuts], F.lit(0))
    # Rows are numbered within the part of the stored table they came from, so no shard meets in one task.
    rows = rows.withColumns({"_shard": shard, "_part": F.shiftright("_row", 33)})
    before = Window.partitionBy("_shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("_shard", "_part").count()
               .select("_shard", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")))
    place = F.row_number().over(Window.partitionBy("_shard", "_part").orderBy("_row")) - 1
    numbered = rows.withColumn("_place", place).join(offsets, ["_shard", "_part"])
    return without(numbered, "size", "text_crc32", "shard", "slot").withColumns({
        "size": F.col("_size"), "text_crc32": F.col("_crc"), "shard": F.col("_shard"),
        "slot": (F.col("_before") + F.col("_place")).cast("long"),
    }).drop("_size", "_crc", "_key", "_row", "_shard", "_part", "_place", "_before")


def shard_cuts(rows: DataFrame, shards: int) -> list[int]:
    """Hash values at which a new shard begins, for rows with ``_key`` and ``_size``."""
    bits, pieces = FIRST_BITS, _summary(rows, FIRST_BITS)
    while True:
        sizes, divisible = pieces[:, 2], pieces[:, 0] < pieces[:, 1]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        whole = _smallest(lambda c: _greedy(ends, c, shards)[-1] == ends[-1], int(ends[-1]))
        least = _smallest(lambda c: _flowing(ends, divisible, c, shards)[-1] == ends[-1], whole)
        if whole == least:
            return [int(pieces[i, 0]) for i in _even_cuts(ends, whole, shards) if 0 < i < len(pieces)]
        bits = min(64, bits + MORE_BITS)
        near = divisible & (sizes > least)
        if not near.any():
            low, high = _greedy(ends, least, shards), _flowing(ends, divisible, whole, shards)
            for a, b in zip(low, high, strict=True):
                between = (ends[1:] > a) & (ends[:-1] < b)
                near |= between & (divisible & between).any()
        finer = _summary(rows.where(_within(pieces, near)), bits)
        pieces = np.concatenate([pieces[~near], finer])
        pieces = pieces[np.argsort(pieces[:, 0])]


def _summary(rows: DataFrame, bits: int) -> np.ndarray:
    """Lowest hash, highest hash and size of each range of hashes that share their first ``bits`` bits."""
    ranges = (rows.groupBy(F.shiftright("_key", 64 - bits)).agg(F.min("_key"), F.max("_key"), F.sum("_size"))
              .orderBy(F.min("_key")).collect())
    return np.array([r[1:] for r in ranges], dtype=np.int64).reshape(-1, 3)


def _within(pieces: np.ndarray, chosen: np.ndarray):
    """Condition for rows in the chosen pieces; neighbours are taken together."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], chosen.astype(int), [0]])))
    spans = [F.col("_key").between(int(pieces[a, 0]), int(pieces[b - 1, 1]))
             for a, b in zip(edges[::2], edges[1::2], strict=True)]
    return reduce(lambda x, y: x | y, spans)


def _smallest(feasible, high: int) -> int:
    """The smallest capacity that is feasible, by binary search; ``high`` is feasible."""
    low = 0
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if feasible(middle) else (middle + 1, high)
    return high


def _greedy(ends: np.ndarray, capacity: int, shards: int) -> list[int]:
    """Where each shard ends if it takes whole pieces as long as they fit."""
    reached = [0]
    for _ in range(shards):
        reached.append(int(ends[np.searchsorted(ends, reached[-1] + capacity, "right") - 1]))
    return reached[1:]


def _flowing(ends: np.ndarray, divisible: np.ndarray, capacity: int, shards: int) -> list[int]:
    """As ``_greedy``, but a cut may fall anywhere within a divisible piece."""
    reached = [0]
    for _ in range(shards):
        to = min(reached[-1] + capacity, int(ends[-1]))
        piece = int(np.searchsorted(ends, to, "right")) - 1
        reached.append(to if piece == len(divisible) or divisible[piece] else int(ends[piece]))
    return reached[1:]


def _even_cuts(ends: np.ndarray, capacity: int, shards: int) -> list[int]:
    """Piece numbers at which shards begin: no shard exceeds the capacity, and all are as even as that allows."""
    last = [int(ends[-1])]
    for _ in range(shards - 1):
        last.append(int(ends[np.searchsorted(ends, max(0, last[-1] - capacity), "left")]))
    cuts, at = [], 0
    for left in range(shards, 1, -1):
        aim = at + (int(ends[-1]) - at) / left
        near = int(np.searchsorted(ends, aim))
        near -= near > 0 and aim - ends[near - 1] < ends[near] - aim
        lowest = int(np.searchsorted(ends, max(at, last[left - 1]), "left"))
        highest = int(np.searchsorted(ends, at + capacity, "right")) - 1
        cuts.append(min(max(near, lowest), highest))
        at = int(ends[cuts[-1]])
    return cuts


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot among 40 shards of nearly equal bytes."""
    placed = shard_documents(read_columns(spark, data_dir, "documents", "doc_id", "text"), keep=["doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
