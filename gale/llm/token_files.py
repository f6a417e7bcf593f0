"""Corpora as compressed files of token ids.

Documents are tokenised in ascending doc_id order, each followed by an end id.
A token file is a folder with two Parquet tables: ``frequencies``, the static
table that all blocks share, and ``blocks``, each an independently decodable
run of whole documents, coded as ``gale.llm.rans`` describes.
"""

from __future__ import annotations

import os
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gale.llm import rans
from gale.llm.common import read_columns, stored, text_or_empty
from gale.session import output_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
BLOCK_IDS = 1 << 20
# Texts that a worker tokenises together.
TOGETHER = 256

BLOCK = ("part int, block int, doc_ids array<long>, lengths array<long>, words binary, "
         "checkpoints array<struct<first_id:long,first_word:long,states:binary,checksum:long>>")
_IDS = "part int, block int, doc_ids array<long>, lengths array<long>, ids binary"


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of this worker, built once for all its tasks; Spark keeps the cores busy, so it uses one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(definition)


def _tokenised(definition, end_id: int, most: int = BLOCK_IDS):
    """Rows of ``_IDS``: whole documents of one partition, up to about ``most`` ids together."""
    def tokenise(batches):
        tokenizer, part = _tokenizer(definition.value), TaskContext.get().partitionId()
        block, doc_ids, ids, held = 0, [], [], 0

        def row():
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([doc_ids], pa.list_(pa.int64())),
                 pa.array([[len(x) for x in ids]], pa.list_(pa.int64())),
                 pa.array([np.concatenate(ids).astype("<u4").tobytes()], pa.binary())],
                ["part", "block", "doc_ids", "lengths", "ids"])

        for batch in batches:
            names, texts = batch.column(0).to_pylist(), batch.column(1)
            for i in range(0, len(names), TOGETHER):
                coded = tokenizer.encode_batch_fast(texts[i:i + TOGETHER].to_pylist(), add_special_tokens=False)
                for name, found in zip(names[i:i + TOGETHER], coded, strict=True):
                    doc_ids.append(name)
                    ids.append(np.array([*found.ids, end_id], np.uint32))
                    held += len(ids[-1])
                    if held >= most:
                        yield row()
                        block, doc_ids, ids, held = block + 1, [], [], 0
        if ids:
            yield row()
    return tokenise


def _counted(batches):
    """Tokens and how often each occurs in this task's blocks."""
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch.column(0):
            more = np.bincount(np.frombuffer(ids.as_py(), "<u4"))
            longer, shorter = (counts, more) if len(counts) > len(more) else (more, counts)
            longer[:len(shorter)] += shorter
            counts = longer
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["token", "count"])


def _coded(table):
    def code(batches):
        for batch in batches:
            for ids, *kept in zip(batch.column(4), *batch.columns[:4], strict=True):
                words, points = rans.encode(np.frombuffer(ids.as_py(), "<u4"), table.value)
                yield pa.RecordBatch.from_arrays(
                    [*[pa.array([k.as_py()], k.type) for k in kept], pa.array([words], pa.binary()),
                     pa.array([[vars(p) for p in points]], pa.list_(pa.struct([
                         ("first_id", pa.int64()), ("first_word", pa.int64()), ("states", pa.binary()), ("checksum", pa.int64())])))],
                    ["part", "block", "doc_ids", "lengths", "words", "checkpoints"])
    return code


def _frequencies(rows: DataFrame) -> rans.FrequencyTable:
    """The table of token counts, which the size of the vocabulary bounds."""
    found = rows.select("token", "count").collect()
    counts = np.zeros(max((r[0] for r in found), default=0) + 1, np.int64)
    for token, count in found:
        counts[token] = count
    return rans.FrequencyTable(counts)


def write_token_file(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Write ``docs`` (doc_id, text) as a token file at ``path``, which must not exist.

    Null text counts as empty and gives the end id alone.  Null ids come first;
    rows of one doc_id are in the order of their texts.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    ordered = (docs.select("doc_id", text_or_empty("text").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ids = stored(ordered.mapInArrow(_tokenised(definition, end_id), _IDS), compression="zstd")
    counts = ids.select("ids").mapInArrow(_counted, "token long, count long").groupBy("token").agg(F.sum("count").alias("count"))
    counts.coalesce(1).write.parquet(f"{path}/frequencies")
    table = spark.sparkContext.broadcast(_frequencies(spark.read.parquet(f"{path}/frequencies")))
    ids.mapInArrow(_coded(table), BLOCK).write.option("compression", "uncompressed").parquet(f"{path}/blocks")


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 and ids (binary).

    ``ids`` holds little-endian unsigned 32-bit numbers.  Blocks are decoded in parallel.
    """
    table = spark.sparkContext.broadcast(_frequencies(spark.read.parquet(f"{path}/frequencies")))
    blocks = spark.read.schema(BLOCK).parquet(f"{path}/blocks")

    def decoded(batches):
        for batch in batches:
            for part, block, doc_ids, lengths, words, points in zip(*batch.columns, strict=True):
                lengths = np.array(lengths.as_py(), np.int64)
                ids = rans.decode(words.as_py(), [rans.Checkpoint(**p) for p in points.as_py()], lengths.sum(), table.value)
                ends = np.cumsum(lengths)
                each = [ids[e - n:e].astype("<u4").tobytes() for e, n in zip(ends, lengths, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * len(each), pa.int32()), pa.array([block.as_py()] * len(each), pa.int32()),
                     doc_ids.values, pa.array(ends - lengths), pa.array(lengths),
                     pa.array([crc32(x) for x in each], pa.int64()), pa.array(each, pa.binary())],
                    ["part", "block", "doc_id", "within", "n_tokens", "ids_crc32", "ids"])

    docs = blocks.mapInArrow(decoded, "part int, block int, doc_id long, within long, n_tokens long, ids_crc32 long, ids binary")
    sizes = blocks.select("part", "block", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("size"))
    earlier = lambda w: F.coalesce(F.sum("size").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size")).select("part", earlier(Window.orderBy("part")).alias("_parts"))
    begins = (sizes.withColumn("_blocks", earlier(Window.partitionBy("part").orderBy("block"))).join(parts, "part")
              .select("part", "block", (F.col("_parts") + F.col("_blocks")).alias("_begin")))
    return docs.join(stored(begins), ["part", "block"]).select(
        "doc_id", (F.col("_begin") + F.col("within")).alias("start"), "n_tokens", "ids_crc32", "ids")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to a token file and tell from it where each lies and what its ids' checksum is."""
    path = output_dir(spark, "tokens")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_token_file(read_columns(spark, data_dir, "documents", "doc_id", "text"), path, tokenizer)
    return read_token_file(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")
