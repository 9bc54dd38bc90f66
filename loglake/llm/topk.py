"""Exact search for the largest inner products, by norm-bucketed retrieval.

Vectors are sorted by length and compared in buckets of similar length. For a query, the k-th
best product so far and a bucket's greatest length give the least cosine that a vector there
needs. A bucket that would need more than one is skipped; where the cosine is high, only vectors
whose coordinates allow it are compared, else those that are long enough. The survivors' products
are computed exactly, so the result is that of comparing everything.

Components become ``floor(scale * x)``. Vectors that are null or hold a null or non-finite component
take no part; vectors of different dimension are never compared. A query meets no row with its own
vec_id; ids that repeat among the queries stand for their first vector in order, while repeated
candidates are rows of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglake.llm.storage import stored
from loglake.plans.inputs import table_of
from loglake.workspace import new_run_dir

K = 10
#: Bytes of query vectors that are compared in one pass over the table.
QUERY_BLOCK_BYTES = 4 << 20
#: Vectors that give the first lower bounds of a query's best products.
SEED_ROWS = 2048
#: Above this cosine, coordinates prune better than lengths.
COORDINATE_COSINE = 0.3
EXACT_IN_FLOAT = 2.0**52


def integer_vectors(table: DataFrame, scale: int) -> DataFrame:
    """vec_id, v (integers) and norm of the usable rows of ``table`` (vec_id, embedding)."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return table.where(F.col("embedding").isNotNull() & usable).select("vec_id", whole.alias("v")).select(
        "vec_id", "v", F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)).alias("norm"))


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of equal length as an integer matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def products(vectors: np.ndarray, query: np.ndarray, bound: float) -> np.ndarray:
    """Inner products; in floating point where ``bound`` shows that it is exact."""
    if bound < EXACT_IN_FLOAT:
        return (vectors.astype(np.float64) @ query.astype(np.float64)).astype(np.int64)
    exact = vectors.astype(object) @ query.astype(object)
    return np.array([min(max(p, -2**63), 2**63 - 1) for p in exact], np.int64)


class Best:
    """The k best (score, vec_id) of a query so far; ties go to the smaller id."""

    def __init__(self, k: int, least: int | None):
        self.k, self.least = k, least
        self.scores = self.ids = np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        if self.least is not None:
            good = scores >= self.least
            scores, ids = scores[good], ids[good]
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, ~scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.k:
            self.least = int(self.scores[-1]) if self.least is None else max(self.least, int(self.scores[-1]))


class Bucket:
    """Vectors of similar length, and which of them a query has to be compared with."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, norms: np.ndarray):
        self.ids, self.vectors, self.norms, self.longest = ids, vectors, norms, float(norms.max())
        self.directions = vectors / np.maximum(norms, 1e-300)[:, None]

    def candidates(self, query: np.ndarray, norm: float, least: int | None) -> np.ndarray:
        everything = np.arange(len(self.ids))
        if least is None or least <= 0 or not norm * self.longest:
            return everything if least is None or least <= 0 else everything[:0]
        cosine = least / (norm * self.longest) - 1e-9
        if cosine > 1:
            return everything[:0]
        if cosine < COORDINATE_COSINE:
            return np.flatnonzero(self.norms * norm >= least * (1 - 1e-9))
        # Two unit vectors within an angle have every coordinate's angle within it too.
        angle, direction = np.arccos(cosine), query / norm
        for axis in np.argsort(-np.abs(direction))[:3]:
            own = np.arccos(np.clip(direction[axis], -1, 1))
            low, high = np.cos(min(np.pi, own + angle)), np.cos(max(0.0, own - angle))
            at = self.directions[everything, axis]
            everything = everything[(at >= low - 1e-9) & (at <= high + 1e-9)]
        return everything

    def search(self, query_id: int, query: np.ndarray, norm: float, best: Best) -> None:
        rows = self.candidates(query, norm, best.least)
        rows = rows[self.ids[rows] != query_id]
        if len(rows):
            best.add(products(self.vectors[rows], query, norm * self.longest), self.ids[rows])


def buckets(batch: pa.RecordBatch) -> Iterator[Bucket]:
    """A batch (vec_id, v, norm) as one bucket for each dimension."""
    sizes = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        some = batch.filter(pa.array(sizes == size))
        yield Bucket(some.column(0).to_numpy(), matrix(some.column(1)), some.column(2).to_numpy())


def by_length(vectors: DataFrame) -> DataFrame:
    """The vectors in parts of similar length, longest first in each. Many vectors of one length, such as
    copies, are spread over several parts by their ids."""
    return vectors.repartitionByRange("norm", "vec_id").sortWithinPartitions(F.desc("norm"))


def largest_products(table: DataFrame, is_query: F.Column, k: int = K, scale: int = 1024) -> DataFrame:
    """The ``k`` best rows for each row where ``is_query`` holds: query_id, rank, vec_id, score.

    Queries are taken in blocks of bounded size, each sent to all tasks for one pass over the table.
    """
    spark = table.sparkSession
    vectors = stored(by_length(integer_vectors(table.where("vec_id is not null"), scale)), "vectors")
    queries = vectors.where(is_query).groupBy("vec_id").agg(F.min("v").alias("v"))
    seeds = [b for batch in vectors.limit(SEED_ROWS).toArrow().combine_chunks().to_batches() for b in buckets(batch)]
    folder = new_run_dir(spark, "products")

    def run(block: list[tuple[int, np.ndarray]]) -> None:
        started = []
        for query_id, query in block:
            norm, best = float(np.sqrt((query.astype(np.float64) ** 2).sum())), Best(k, None)
            for bucket in seeds:
                if bucket.vectors.shape[1] == len(query):
                    bucket.search(query_id, query, norm, best)
            started.append((query_id, query, norm, best.least))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = [Best(k, least) for *_, least in started]
            for batch in batches:
                for bucket in buckets(batch):
                    for (query_id, query, norm, _), best in zip(started, found, strict=True):
                        if bucket.vectors.shape[1] == len(query):
                            bucket.search(query_id, query, norm, best)
            yield pa.RecordBatch.from_pydict({
                "query_id": np.repeat([q[0] for q in started], [len(b.ids) for b in found]).astype(np.int64),
                "vec_id": np.concatenate([b.ids for b in found]), "score": np.concatenate([b.scores for b in found])})

        vectors.select("vec_id", "v", "norm").mapInArrow(search, "query_id long, vec_id long, score long") \
            .write.mode("append").parquet(folder)

    block, size = [], 0
    for row in queries.toLocalIterator():
        block.append((row["vec_id"], np.array(row["v"], np.int64)))
        size += block[-1][1].nbytes
        if size >= QUERY_BLOCK_BYTES:
            run(block)
            block, size = [], 0
    run(block) if block else None
    found = spark.createDataFrame([], "query_id long, vec_id long, score long")
    if block or size or queries.limit(1).count():
        found = spark.read.schema(found.schema).parquet(folder)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_largest_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest inner products for every embedding whose id is divisible by 100."""
    return largest_products(table_of(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
