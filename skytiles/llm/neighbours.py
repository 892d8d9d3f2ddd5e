"""Approximate nearest neighbours by a forest of hash prefixes (LSH forest)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytiles.session import written
from skytiles.sources.tables import read_table


@dataclass(frozen=True)
class ForestSpec:
    """Shape of the index.

    Each of the `trees` sorts the vectors by `bits` signs of random
    projections.  A search goes up from the longest matching prefixes in all
    trees at once, until the trees' matches with other vectors together are
    `breadth` times the vectors of the shard, and on until `choice` different
    candidates for each wanted neighbour are found.  Rows are indexed in shards of about `shard` rows, and
    every query visits every shard, in blocks of about `block` queries.
    """

    trees: int = 32
    bits: int = 24
    breadth: float = 1.0
    choice: int = 10
    shard: int = 8192
    block: int = 65536
    seed: int = 9


def scaled(vectors: np.ndarray) -> np.ndarray:
    """The vectors in single precision, with 1 as the greatest component."""
    return (vectors / np.abs(vectors).max(initial=np.finfo(float).tiny)).astype(np.float32)


class HashForest:
    """Sorted arrays of hash strings, one per tree, over some vectors."""

    def __init__(self, vectors: np.ndarray, spec: ForestSpec):
        self.spec = spec
        self.vectors = scaled(vectors)
        planes = np.random.default_rng(spec.seed).standard_normal((spec.trees, vectors.shape[1], spec.bits))
        self.planes = planes.astype(np.float32)
        codes = self.hashes(self.vectors)
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.codes = np.take_along_axis(codes, self.order, axis=1)

    def hashes(self, vectors: np.ndarray) -> np.ndarray:
        """The hash string of each vector in each tree, its first sign as the highest bit."""
        weights = 1 << np.arange(self.spec.bits - 1, -1, -1, dtype=np.int64)
        return np.array([(vectors @ p > 0) @ weights for p in self.planes])

    def ranges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each tree and query the range of the sorted array that matches, after going up together, and by how many bits."""
        low, high = np.zeros(codes.shape, np.int64), np.zeros(codes.shape, np.int64)
        active = np.arange(codes.shape[1])
        wanted = self.spec.breadth * len(self.vectors) + self.spec.trees  # each tree may match the query's own vector
        freed = np.zeros(codes.shape[1], np.int64)
        for free in range(self.spec.bits + 1):
            freed[active] = free
            first = codes[:, active] >> free << free
            for t, own in enumerate(self.codes):
                low[t, active] = np.searchsorted(own, first[t])
                high[t, active] = np.searchsorted(own, first[t] + (1 << free))
            active = active[(high - low)[:, active].sum(axis=0) < wanted]
            if not len(active):
                break
        return low, high, freed

    def candidates(self, queries: np.ndarray, ids: np.ndarray, query_ids: np.ndarray, least: int):
        """For each query the numbers of the vectors in its ranges: at least so many of other ids, or all there are."""
        codes = self.hashes(queries)
        low, high, freed = self.ranges(codes)
        for i, own in enumerate(query_ids):
            lows, highs = low[:, i], high[:, i]
            for free in range(freed[i], self.spec.bits + 1):
                if free > freed[i]:
                    first = codes[:, i] >> free << free
                    lows = [np.searchsorted(c, f) for c, f in zip(self.codes, first)]
                    highs = [np.searchsorted(c, f + (1 << free)) for c, f in zip(self.codes, first)]
                found = np.zeros(len(self.vectors), bool)
                for order, a, b in zip(self.order, lows, highs):
                    found[order[a:b]] = True
                numbers = np.flatnonzero(found)
                numbers = numbers[ids[numbers] != own]
                if len(numbers) >= least:
                    break
            yield numbers


def nearest(forest: HashForest, exact: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """(ids, scores) of each query's k nearest candidates by inner product, ties to the smaller id."""
    out = []
    near = np.array([scaled(q) for q in queries])
    for query, rough_query, found in zip(queries, near, forest.candidates(near, ids, query_ids, k * forest.spec.choice)):
        rough = forest.vectors[found] @ rough_query
        if len(found) > k:
            limit = np.partition(rough, -k)[-k]
            found = found[rough >= limit - 1e-5 * max(1.0, np.abs(rough).max())]
        scores = (exact[found] * query).sum(axis=1)
        best = np.lexsort((ids[found], -scores))[:k]
        out.append((ids[found[best]], scores[best]))
    return out


def _usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def search(vectors: DataFrame, is_query: Column, k: int, spec: ForestSpec = ForestSpec(), id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k nearest rows of each query row: query_id, rank from 1, the row's id and score.

    Nearness is the inner product in double precision; a row isn't its own
    neighbour.  Null and zero vectors and those with null or non-finite
    components take no part.  Vectors are compared with those of equal length.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows = written(rows.where(_usable(F.col("vector"))).withColumn("length", F.size("vector")), "vectors")
    total, asked = rows.select(F.count("*"), F.count_if("is_query")).first()
    shards, blocks = max(1, -(-total // spec.shard)), max(1, -(-asked // spec.block))
    place = F.xxhash64("id")
    all_shards, all_blocks = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (shards, blocks))
    indexed = rows.select("length", F.pmod(place, F.lit(shards)).cast("int").alias("shard"), all_blocks.alias("block"), "id", "vector")
    queries = rows.where("is_query").select("length", all_shards.alias("shard"), F.pmod(place, F.lit(blocks)).cast("int").alias("block"), "id", "vector")

    def matrix(table: pa.Table) -> np.ndarray:
        return table.column("vector").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)

    def run(index: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if index.num_rows and asked.num_rows:
            exact, ids, own = matrix(index), index.column("id").to_numpy(), asked.column("id").to_numpy()
            found = nearest(HashForest(exact, spec), exact, ids, matrix(asked), own, k)
        sizes = [len(ids) for ids, _ in found]
        columns = (np.repeat(asked.column("id").to_numpy(), sizes) if found else [], np.concatenate([f[0] for f in found]) if found else [], np.concatenate([f[1] for f in found]) if found else [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "id", "score"])

    keys = ["length", "shard", "block"]
    found = indexed.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(run, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return search(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)
