"""Near-duplicate groups by SimHash fingerprints.

A fingerprint keeps, for each of 64 bits, whether most word shingles of a text
have it in their hash.  Texts link when their fingerprints differ in at most
two bits, and groups are what links connect.

Fingerprints are split into four blocks; two that differ in at most two bits
agree in at least two blocks, so a join on each pair of blocks finds every
close pair, and the Hamming distance is then verified.  Exact copies share a
fingerprint and take part once.  A pair of blocks that very many fingerprints
share is not compared pair by pair: each such fingerprint lists the 65 values
at most one bit away, and two are close exactly when their lists meet.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gale.llm.common import read_columns, stored, text_or_empty, without

SHINGLE_WORDS = 3
HASH_SEED = 42
MOST_BITS = 2
BLOCKS, BLOCK_BITS = 4, 16
# Fingerprints in a pair of blocks up to which they are compared with each other.
COMPARED = 64


def fingerprint_of(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as an unsigned 64-bit number; 0 if it has no words.

    Words are runs without ASCII white space, with A to Z in lower case.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    count = len(words) - width + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8", count=count)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    set_bits = 2 * bits.sum(axis=0, dtype=np.int64) > count
    return int(np.packbits(set_bits, bitorder="little").view("<u8")[0])


def fingerprint(column: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``fingerprint_of`` for a text column, as a signed long with the same bits."""
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        values = np.fromiter((fingerprint_of(t.as_py(), shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
        return pa.array(values.view(np.int64))
    return fingerprints(column)


def close_links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints of ``prints`` (column fingerprint, distinct) as all close pairs do."""
    if most_bits > 2:
        raise ValueError("four blocks find pairs that differ in at most two bits")
    mask = (1 << BLOCK_BITS) - 1
    block = [F.shiftright("fingerprint", BLOCK_BITS * i).bitwiseAND(F.lit(mask)) for i in range(BLOCKS)]
    keys = F.array(*[F.lit(n).cast("long") * F.lit(1 << 2 * BLOCK_BITS) + block[i] * F.lit(1 << BLOCK_BITS) + block[j]
                     for n, (i, j) in enumerate(combinations(range(BLOCKS), 2))])
    blocks = prints.select("fingerprint", F.explode(keys).alias("block"))
    shared = blocks.groupBy("block").count().where("count > 1")
    members = stored(blocks.join(shared, "block"))
    few = members.where(F.col("count") <= COMPARED)
    a, b = few.select("block", F.col("fingerprint").alias("a")), few.select("block", F.col("fingerprint").alias("b"))
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = a.join(b, (a["block"] == b["block"]) & (F.col("a") < F.col("b")) & (distance <= most_bits)).select("a", "b")
    crowded = members.where(F.col("count") > COMPARED).select("fingerprint").distinct()
    return pairs.union(_neighbour_links(crowded, most_bits)).distinct()


def _neighbour_links(prints: DataFrame, most_bits: int) -> DataFrame:
    """Links among fingerprints that have a value within one bit of both; at most 65 share one, all two bits apart or less."""
    flips = F.array(F.lit(0).cast("long"), *[F.lit((1 << i) - (1 << 64 if i == 63 else 0)).cast("long") for i in range(64)])
    near = prints.select("fingerprint", F.explode(F.transform(flips, lambda x: F.col("fingerprint").bitwiseXOR(x))).alias("near"))
    met = near.groupBy("near").agg(F.collect_set("fingerprint").alias("met")).where(F.size("met") > 1)
    met = met.select(F.array_min("met").alias("a"), F.explode("met").alias("b")).where("a < b")
    return met.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits)


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node that links (a, b) reach from it, for every linked node.

    Each round takes the least root among the neighbours and then the root of
    that root, so the number of rounds grows with the logarithm of the longest chain.
    """
    both = stored(links.union(links.select("b", "a")))
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
                   .select("node", F.least("node", "root").alias("root")))
    while True:
        reached = (both.join(roots, both["b"] == roots["node"]).groupBy(F.col("a").alias("node"))
                   .agg(F.min("root").alias("next")))
        lowered = stored(roots.join(reached, "node").select("node", "root", F.least("root", "next").alias("next")))
        above = lowered.select(F.col("node").alias("next"), F.col("next").alias("above"))
        jumped = stored(lowered.join(above, "next").select("node", "root", F.least("next", "above").alias("next")))
        roots = jumped.select("node", F.col("next").alias("root"))
        if jumped.where(F.col("root") != F.col("next")).isEmpty():
            return roots


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS,
                          keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``fingerprint`` (long), ``component_id`` and ``first``.

    component_id is the smallest doc_id of the row's group; ``first`` is true
    for exactly one row of each group, the one with the smallest doc_id.  Texts
    without words, null ones included, have fingerprint 0 and form a group like
    any other.  Null ids come after all others.  Columns of the added names are
    replaced; ``keep`` names the columns to carry, by default all.
    """
    carried = docs.columns if keep is None else keep
    rows = stored(docs.select(*carried, F.col("doc_id").alias("_id"), fingerprint(text_or_empty("text"), shingle_words).alias("_print"),
                              F.monotonically_increasing_id().alias("_row")))
    least = F.min(F.struct(F.col("_id").isNull(), "_id", "_row")).alias("least")
    prints = stored(rows.groupBy(F.col("_print").alias("fingerprint")).agg(least))
    roots = connected(close_links(prints.select("fingerprint"), most_bits))
    rooted = prints.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("_least")), "root").select(F.col("fingerprint").alias("_met"), "_least")
    found = rows.join(stored(groups), F.col("_print") == F.col("_met")).drop("_met")
    return without(found, "fingerprint", "component_id", "first").withColumns({
        "fingerprint": F.col("_print"), "component_id": F.col("_least._id"),
        "first": F.col("_row") == F.col("_least._row")}).drop("_id", "_print", "_row", "_least")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the smallest doc_id of its near-duplicate group."""
    found = near_duplicate_groups(read_columns(spark, data_dir, "documents", "doc_id", "text"), keep=["doc_id"])
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
