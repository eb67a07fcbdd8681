"""Exact search for the largest inner products, in buckets of vectors of like length.

Candidates are sorted by length and cut into buckets.  A query's lowest score so
far and a bucket's greatest length give the least cosine that a better candidate
needs.  Above 1 the bucket is passed over; else the query looks at the candidates
that are long enough, or at those whose coordinate along the query's largest one
can reach that cosine, whichever are fewer, and computes their products.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.batches import bound_batches
from contrail.session import fresh_dir
from contrail.sources.tables import read_table

SCALE = 1024
BUCKET = 2048
# Queries that are broadcast at a time, and vectors that give their first bounds.
QUERY_BLOCK = 20_000
SEEDS = 2048
FOUND_TYPE = "query_id long, vec_id long, score long"


def whole_numbers(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, vector, length``: each component times ``scale``, rounded down.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    doubles = F.col("embedding").cast("array<double>")
    return (embeddings.where(F.col("vec_id").isNotNull() & F.forall(doubles, finite))
            .select("vec_id", F.transform(doubles, lambda x: F.floor(x * scale)).alias("vector"))
            .withColumn("length", F.sqrt(F.aggregate(
                "vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))))


def matrix(vectors: pa.Array | list, width: int = 0) -> np.ndarray:
    """Vectors as rows, the shorter ones filled up with zeros."""
    rows = vectors.to_pylist() if isinstance(vectors, pa.Array) else vectors
    out = np.zeros((len(rows), max([width, *map(len, rows)])), np.int64)
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; in floating point only where that is exact."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[-1]
    if most < 2 ** 53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def best(found: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` best rows (query, id, score) of each query; ties to the smaller id."""
    found = found[np.lexsort((found[:, 1], -found[:, 2], found[:, 0]))]
    starts = np.flatnonzero(np.append(True, np.diff(found[:, 0]) != 0)) if len(found) else []
    rank = np.arange(len(found)) - np.repeat(starts, np.diff(np.append(starts, len(found))))
    return found[rank < k]


class Queries:
    """A block of queries and, for each, a score that its results must reach."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        self.least = np.full(len(ids), -np.inf)
        self.focus = np.abs(vectors).argmax(axis=1)
        self.share = vectors[np.arange(len(ids)), self.focus] / np.maximum(self.lengths, 1e-300)

    def search(self, ids: np.ndarray, vectors: np.ndarray, k: int,
               found: np.ndarray) -> np.ndarray:
        """Merge the best of one bucket, sorted by falling length, into ``found``."""
        lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        with np.errstate(divide="ignore", invalid="ignore"):
            long = np.where(self.least > 0, self.least / self.lengths * (1 - 1e-9), 0.0)
            cosine = np.where(lengths[0] > 0, long / lengths[0], np.where(long > 0, 2.0, 0.0))
        prefix = np.searchsorted(-lengths, -long, side="right")
        going = np.flatnonzero((cosine <= 1) & (prefix > 0))
        spread = np.sqrt(np.clip((1 - self.share ** 2) * (1 - np.minimum(cosine, 1) ** 2), 0, 1))
        low, high = (self.share * cosine + s * spread + s * 1e-9 for s in (-1, 1))
        # A coordinate past the bound's peak has a cosine to spare.
        low = np.where(self.share <= -cosine, -1.0, low)
        high = np.where(self.share >= cosine, 1.0, high)
        new, whole = [found], []
        unit = vectors / np.maximum(lengths, 1e-300)[:, None]
        for f in np.unique(self.focus[going]):
            mine = going[self.focus[going] == f]
            order = np.argsort(unit[:, f], kind="stable")
            a = np.searchsorted(unit[order, f], low[mine], side="left")
            b = np.searchsorted(unit[order, f], high[mine], side="right")
            narrow = (cosine[mine] > 0) & (4 * (b - a) < prefix[mine])
            whole.append(mine[~narrow])
            for q, i, j in zip(mine[narrow], a[narrow], b[narrow], strict=True):
                some = order[i:j]
                some = some[some < prefix[q]]
                new.append(self.reached(np.array([q]), ids[some], products(
                    self.vectors[q:q + 1], vectors[some])))
        rest = np.concatenate(whole) if whole else np.zeros(0, np.int64)
        rest = rest[np.argsort(prefix[rest])]
        for i in range(0, len(rest), 512):
            some = rest[i:i + 512]
            reach = prefix[some[-1]]
            new.append(self.reached(some, ids[:reach], products(
                self.vectors[some], vectors[:reach])))
        found = best(np.concatenate(new), k)
        counts = np.bincount(found[:, 0], minlength=len(self.ids))
        full = np.flatnonzero(counts >= k)
        last = np.cumsum(counts)[full] - 1
        self.least[full] = np.maximum(self.least[full], found[last, 2])
        return found

    def reached(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Rows (query, id, score) that reach their query's least score."""
        fits = (scores >= self.least[queries][:, None]) & (ids != self.ids[queries][:, None])
        q, p = np.nonzero(fits)
        return np.stack([queries[q], ids[p], scores[q, p]], axis=1).astype(np.int64)


def top_products(candidates: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products of each query.

    Both tables have ``vec_id, vector, length`` as ``whole_numbers`` gives them.  A
    query isn't compared with rows of its own id; a query given twice counts once.
    Vectors of unlike sizes are compared over the components that both have.
    Queries are broadcast in blocks of bounded size, each against all candidates.
    """
    spark = candidates.sparkSession
    bound_batches(spark)
    by_length = [F.col("length").desc(), F.col("vec_id")]
    path = fresh_dir(spark, "vectors-by-length")
    candidates.repartitionByRange(*by_length).sortWithinPartitions(*by_length).write.parquet(path)
    sorted_rows = spark.read.parquet(path)
    longest = sorted_rows.orderBy(*by_length).limit(SEEDS).collect()
    once = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = max(1, math.ceil(once.count() / QUERY_BLOCK))
    dealt = once.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    found = spark.createDataFrame([], FOUND_TYPE)
    for i in range(blocks):
        rows = dealt.where(F.col("block") == i).select("vec_id", "vector").collect()
        if not rows or not longest:
            continue
        width = max(len(r.vector) for r in [*rows, *longest])
        block = Queries(np.array([r.vec_id for r in rows], np.int64),
                        matrix([r.vector for r in rows], width))
        block.search(np.array([r.vec_id for r in longest], np.int64),
                     matrix([r.vector for r in longest], width), k, np.zeros((0, 3), np.int64))
        found = found.unionByName(search_all(sorted_rows, block, k))
    place = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def search_all(sorted_rows: DataFrame, block: Queries, k: int) -> DataFrame:
    """The best candidates of each task for each query of the block."""
    shared = sorted_rows.sparkSession.sparkContext.broadcast(block)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Queries(shared.value.ids, shared.value.vectors)
        own.least = shared.value.least.copy()
        width = own.vectors.shape[1]
        found = np.zeros((0, 3), np.int64)
        for batch in batches:
            for i in range(0, len(batch), BUCKET):
                part = batch.slice(i, BUCKET)
                vectors = matrix(part["vector"], width)[:, :width]
                ids = part["vec_id"].to_numpy()
                order = np.argsort(-(vectors.astype(float) ** 2).sum(axis=1), kind="stable")
                found = own.search(ids[order], vectors[order], k, found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(own.ids[found[:, 0]]), pa.array(found[:, 1]), pa.array(found[:, 2])],
            ["query_id", "vec_id", "score"])

    return sorted_rows.select("vec_id", "vector").mapInArrow(search, FOUND_TYPE)


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, by inner product."""
    vectors = whole_numbers(read_table(spark, root, "embeddings"))
    return top_products(vectors, vectors.where(F.col("vec_id") % 100 == 0))
