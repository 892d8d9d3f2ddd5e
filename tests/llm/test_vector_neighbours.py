"""Nearest neighbours: recall against brute force, exact scores, and odd vectors."""

from __future__ import annotations

import os

import numpy as np
import pytest

from skytiles.llm.neighbours import ForestSpec, nearest_embeddings, search
from pyspark.sql import functions as F


def brute_force(ids, vectors, queries, k):
    out = {}
    for q in queries:
        scores = (vectors * vectors[ids == q][0]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), float(scores[i])) for i in order]
    return out


def test_recall_on_the_embeddings(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    table = spark.read.parquet(os.path.join(folder, "embeddings.parquet")).toPandas()
    ids, vectors = table.vec_id.to_numpy(), np.stack(table.embedding.to_numpy()).astype(float)
    want = brute_force(ids, vectors, ids[ids % 20 == 0], 20)
    found: dict = {q: {} for q in want}
    for r in nearest_embeddings(spark, folder).collect():
        found[r.query_id][r["rank"]] = (r.vec_id, r.score)
    hits = 0
    for q, rows in found.items():
        assert sorted(rows) == list(range(1, 21))
        score = dict(zip(ids.tolist(), vectors @ vectors[ids == q][0]))
        assert all(abs(score[i] - s) < 1e-12 for i, s in rows.values())
        hits += len({i for i, _ in rows.values()} & {i for i, _ in want[q]})
    assert hits / (20 * len(want)) >= 0.9


@pytest.mark.parametrize("count", [1, 5, 25, 41])
def test_small_tables_have_all_neighbours(spark, count):
    rng = np.random.default_rng(count)
    ids, vectors = np.arange(count), rng.standard_normal((count, 16)) * rng.choice([1e25, 1e24], (count, 1))
    rare = [(100, [3.0, 1.0]), (101, [1.0, 2.0]), (101, [1.0, 2.0]), (102, [-1.0, 0.5])]  # few vectors of this length, one of them twice
    df = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors)] + rare, "vec_id long, embedding array<double>")
    found: dict = {}
    for r in search(df, F.col("vec_id") % 20 == 0, 20).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    want = brute_force(ids, vectors, ids[ids % 20 == 0], 20)
    assert {q: f for q, f in found.items() if q < 100} == {q: [i for i, _ in rows] for q, rows in want.items() if rows}
    assert found[100] == [101, 101, 102]


def test_ties_shards_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.standard_normal(8).tolist()) for i in range(60)] + [(i, [1.0] * 8) for i in range(60, 90)]
    bad = [(100, None), (101, [0.0] * 8), (102, [1.0, None] + [1.0] * 6), (103, [float("nan")] * 8), (104, [float("inf")] * 8), (105, []), (106, [1.0, 2.0])]
    df = spark.createDataFrame([(i, v, "clash") for i, v in rows + bad], "vec_id long, embedding array<double>, id string")
    found: dict = {}
    for r in search(df, F.lit(True), 5, ForestSpec(shard=20, block=30, breadth=100)).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert found == brute_force(np.array([i for i, _ in rows]), np.array([v for _, v in rows]), [i for i, _ in rows], 5)
    assert search(df.where("vec_id > 1000"), F.lit(True), 5).count() == 0
