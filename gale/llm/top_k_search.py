"""Exact top-k search by inner product with the MaxScore method.

Vector components are integers.  Each dimension is a term with two postings
lists, the vectors that have it positive and those that have it negative; a
query term uses the list that adds to its score.  Terms whose bounds together
stay below the k-th best score known are non-essential: a vector found in no
essential list cannot compete.  Essential lists are traversed, and the other
terms are probed only for vectors that can still reach the k-th best score.

Vectors are packed into shards and queries into blocks of bounded size; every
block meets every shard, and the shards' best rows are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gale.llm.common import read_columns, stored

BEST = 5
SCALE = 256
EVERY = 50
SHARD_ROWS, QUERY_ROWS = 8192, 1024


class Shard:
    """Postings of a set of integer vectors, as rows of one array."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.terms = ids[order], np.ascontiguousarray(vectors[order].T)
        self.highest = self.terms.max(axis=1, initial=0)
        self.lowest = self.terms.min(axis=1, initial=0)
        self.positive, self.negative = self.terms > 0, self.terms < 0

    def search(self, query_id: int, query: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``best`` rows for a query, without rows of its own id; ties go to smaller ids."""
        bounds = np.where(query > 0, query * self.highest, query * self.lowest)
        order = np.argsort(-bounds, kind="stable")
        rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)
        others = np.flatnonzero(self.ids != query_id)
        known = self._likely(order[0], query, others, 4 * best) if len(order) and len(others) else others
        scores = np.sort(query @ self.terms[:, known])
        least = scores[-best] if len(scores) >= best else None
        alive = others
        essential = len(order)
        if least is not None and least > 0:
            essential = int(np.argmax(rest < least))
            lists = np.zeros(len(self.ids), bool)
            for term in order[:essential]:
                lists |= self.positive[term] if query[term] > 0 else self.negative[term]
            alive = others[lists[others]]
        partial = np.zeros(len(alive), np.int64)
        for n, term in enumerate(order):
            if least is not None and (n == essential or n % 8 == 0):
                able = partial + rest[n] >= least
                alive, partial = alive[able], partial[able]
            partial = partial + query[term] * self.terms[term][alive]
        top = np.lexsort((self.ids[alive], -partial))[:best]
        return self.ids[alive[top]], partial[top]

    def _likely(self, term: int, query: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
        """Rows that the term with the highest bound favours most."""
        if len(rows) <= count:
            return rows
        return rows[np.argpartition(-query[term] * self.terms[term][rows], count)[:count]]


def _packed(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Vectors as one row for each set of about ``rows`` vectors."""
    sets = -(-vectors.count() // rows)
    return (vectors.groupBy(F.pmod(F.xxhash64("id", "vector"), F.lit(max(1, sets))).alias("_set"))
            .agg(F.collect_list("id").alias(f"{name}_ids"), F.collect_list("vector").alias(f"{name}_vectors")).drop("_set"))


def _matrix(vectors: pa.ListScalar, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` components, shorter ones filled up with zeros."""
    lists = vectors.values
    lengths = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(-1, width)
    matrix = np.zeros((len(lists), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def _searched(best: int):
    def search(batches):
        for batch in batches:
            for shard_ids, shard_vectors, query_ids, query_vectors in zip(*batch.columns, strict=True):
                width = max(max(map(len, x.values), default=0) for x in (shard_vectors, query_vectors))
                shard = Shard(shard_ids.values.to_numpy(), _matrix(shard_vectors, width))
                found = []
                for query_id, query in zip(query_ids.values.to_numpy(), _matrix(query_vectors, width), strict=True):
                    ids, scores = shard.search(query_id, query, best)
                    found.append((np.full(len(ids), query_id), ids, scores))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)],
                                                 ["query_id", "vec_id", "score"])
    return search


def top_k(vectors: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` rows of ``vectors`` for each row of ``queries``: query_id, rank, vec_id, score.

    Both tables have id (long) and vector (array of long, without nulls).  A
    query finds no rows of its own id; repeated query rows are answered once.
    Ties go to smaller ids.  Missing components count as zero.  Scores are
    64-bit integers.
    """
    shards = stored(_packed(vectors, SHARD_ROWS, "shard"))
    blocks = stored(_packed(queries.dropDuplicates(["id"]), QUERY_ROWS, "query"))
    found = (shards.repartition(F.xxhash64("shard_ids")).crossJoin(blocks)
             .mapInArrow(_searched(best), "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= best).select("query_id", "rank", "vec_id", "score")


def scaled_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Each usable vector with components floor(scale * x); rows with null or non-finite ones, or no id, are left out."""
    component = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", component)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.where(usable).select(F.col("vec_id").alias("id"), vector.alias("vector"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = scaled_vectors(read_columns(spark, data_dir, "embeddings", "vec_id", "embedding"))
    return top_k(vectors, vectors.where(F.col("id") % EVERY == 0))
