"""Exact search for the vectors with the highest integer inner products.

Every vector keeps the mean and the deviation of its segments, from one segment over all
components to short ones. Within a segment the product of two vectors is at most
``length * (mean * mean + deviation * deviation)``, so these sums bound the whole product (and,
with the norms known, bound the distance from below). Pairs are dropped coarse to fine as soon as
a bound falls short of the query's current k-th score; exact products are taken of the pairs left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from streamtally.plans.tables import table_path
from streamtally.workarea import stored

QUERY_BLOCK = 20_000
#: Vectors compared at once with a block's queries, and queries compared at once with them.
_ROWS, _QUERIES = 2048, 256
_LEVELS = (1, 4, 16)
#: Pairs multiplied at once one by one, and the part of all pairs below which that is done.
_PAIRS, _SPARSE = 1 << 14, 8
#: The highest score, and what stands for none.
_MOST = 2**63 - 2
_NONE = -_MOST - 1
_RESULT = "query_id long, vec_id long, score long"


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each vector's segments, weighted so that their product is a bound.

    The inner product of two such rows is at least that of the two vectors.
    """
    edges = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
    length = np.diff(edges)
    mean = np.add.reduceat(vectors, edges[:-1], axis=1) / length
    square = np.add.reduceat(vectors * vectors, edges[:-1], axis=1) / length
    deviation = np.sqrt(np.maximum(square - mean * mean, 0))
    return np.concatenate((mean, deviation), axis=1) * np.sqrt(np.tile(length, 2))


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest-scoring rows of ``vectors`` for each row of ``queries``.

    Both have vec_id (bigint) and ``components`` (array of bigint) without nulls. Vectors are compared with
    those of their own length only; empty ones match nothing. A score beyond 64 bits is given as the
    nearest number of 64 bits.
    Returns query_id, rank (from 1), vec_id and score, the integer inner product; ties go to the
    smaller vec_id, and rows with the query's own vec_id are left out. Repeated rows of ``vectors``
    each count; an id repeated among the queries is searched once, by its smallest vector. Fewer
    than ``k`` candidates are all returned; an empty table gives no rows.

    Queries go to the tasks in blocks of about ``QUERY_BLOCK`` rows, each a few megabytes whatever
    the size of the table. A task returns at most ``k`` rows a query.
    """
    spark = vectors.sparkSession
    queries = stored(queries.groupBy("vec_id").agg(F.min("components").alias("components")), "queries")
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    in_block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    found = []
    for block in range(blocks):
        rows = queries.where(in_block == block).toArrow()
        if rows.num_rows:
            by_length = _matrices(rows.combine_chunks().to_batches()[0])
            found.append(vectors.select("vec_id", "components").mapInArrow(_search(spark.sparkContext.broadcast(by_length), k), _RESULT))
    best = reduce(DataFrame.union, found) if found else spark.createDataFrame([], _RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrices(batch: pa.RecordBatch) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and components of the batch's vectors, by their length."""
    lengths = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
    out = {}
    for n in np.unique(lengths[lengths > 0]):
        own = batch.filter(pa.array(lengths == n))
        ids = own.column(0).to_numpy(zero_copy_only=False)
        out[int(n)] = ids, own.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1)
    return out


class Best:
    """The best matches so far of a block of queries, all of one length."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids, self.queries, self.k = ids, queries, k
        self.coarse = [segment_statistics(queries, n) for n in _LEVELS]
        self.norms = np.linalg.norm(queries, axis=1)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.scores = np.full((len(queries), k), _NONE)

    def add(self, own: np.ndarray, vectors: np.ndarray) -> None:
        """Take in the vectors with the ids ``own``, pair by pair where a bound does not rule them out."""
        norms = np.linalg.norm(vectors, axis=1)
        fine = [segment_statistics(vectors, n) for n in _LEVELS]
        for at in range(0, len(self.queries), _QUERIES):
            some = slice(at, at + _QUERIES)
            least = self.scores[some, -1]
            slack = 1e-6 * (1 + np.abs(least.astype(float))) + 1e-9 * self.norms[some] * norms.max()
            floor = np.where(least > _NONE, least - slack, -np.inf)[:, None]
            hopeful = self.query_ids[some, None] != own
            for bound, stats in zip(self.coarse, fine, strict=True):
                rows, columns = np.flatnonzero(hopeful.any(axis=1)), np.flatnonzero(hopeful.any(axis=0))
                if len(rows):
                    hopeful[np.ix_(rows, columns)] &= bound[some][rows] @ stats[columns].T >= floor[rows]
            query, column = np.nonzero(hopeful)
            if len(query):
                scores = exact_products(self.queries[some], vectors, query, column, self.norms[some][query] * norms[column])
                better = scores >= least[query]
                self._merge(query[better] + at, own[column[better]], scores[better])

    def _merge(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        changed = np.unique(query)
        row, place = np.nonzero(self.scores[changed] > _NONE)
        held = changed[row]
        query, ids = np.concatenate((held, query)), np.concatenate((self.ids[held, place], ids))
        scores = np.concatenate((self.scores[held, place], scores))
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < self.k
        self.ids[query[kept], rank[kept]] = ids[kept]
        self.scores[query[kept], rank[kept]] = scores[kept]


def exact_products(
    queries: np.ndarray, vectors: np.ndarray, query: np.ndarray, column: np.ndarray, most: np.ndarray
) -> np.ndarray:
    """Integer inner products of the pairs (``query``, ``column``), which ``most`` bounds for each pair."""

    def paired(of: np.ndarray, kind: type) -> np.ndarray:
        parts = (slice(i, i + _PAIRS) for i in range(0, len(of), _PAIRS))
        products = [np.einsum("ij,ij->i", queries[query[of[p]]].astype(kind), vectors[column[of[p]]].astype(kind)) for p in parts]
        return np.concatenate(products) if products else np.empty(0)

    if len(query) * _SPARSE > len(queries) * len(vectors):
        near = (queries @ vectors.T)[query, column]
    else:
        near = paired(np.arange(len(query)), np.float64)
    out = np.rint(np.clip(near, -(2.0**62), 2.0**62)).astype(np.int64)
    # Doubles are exact up to 53 bits. Larger products are rare, so they are taken once more.
    long = np.flatnonzero((most >= 2.0**53) & (most < 2.0**63))
    out[long] = paired(long, np.int64)
    for i in np.flatnonzero(most >= 2.0**63):
        product = sum(int(a) * int(b) for a, b in zip(queries[query[i]].tolist(), vectors[column[i]].tolist(), strict=True))
        out[i] = max(-_MOST, min(_MOST, product))
    return out


def _search(block, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {n: Best(*queries, k) for n, queries in block.value.items()}
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                for n, vectors in _matrices(batch.slice(start, _ROWS)).items():
                    if n in best:
                        best[n].add(*vectors)
        for found in best.values():
            query, place = np.nonzero(found.scores > _NONE)
            columns = (found.query_ids[query], found.ids[query, place], found.scores[query, place])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    return run


def scaled_vectors(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """(vec_id, components): each component x as floor(scale * x).

    Rows without vec_id, without a vector, or with a null or non-finite component are left out.
    """
    value = F.col("embedding")
    odd = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return embeddings.where(F.col("vec_id").isNotNull() & value.isNotNull() & ~odd).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform(value, lambda x: F.floor(x.cast("double") * scale)).alias("components"),
    )


def most_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches among all embeddings for every vector whose id is divisible by 20."""
    vectors = scaled_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)
