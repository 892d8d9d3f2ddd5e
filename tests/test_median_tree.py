"""The tree of median cuts against a plain recursion, grown in one task and level by level."""

from __future__ import annotations

import math
import random

import pytest

from skytiles.jobs.alternatives import median_tree_layout
from skytiles.plans.median_tree import partition_by_medians
from skytiles.sources.tables import DETECTIONS, read_table


def _blocks(rows, rect, limit):
    """(rectangle, rows) of each block; rows are (id, x, y)."""
    spans = [max(r[k] for r in rows) - min(r[k] for r in rows) for k in (1, 2)]
    if len(rows) <= limit or spans == [0, 0]:
        return [(rect, rows)]
    k = 2 if spans[1] > spans[0] else 1
    values = sorted(r[k] for r in rows)
    c = values[math.ceil(len(values) / 2) - 1]
    if c == values[-1]:
        c = max(v for v in values if v < c)
    low, high = list(rect), list(rect)
    low[2 * k - 1] = high[2 * k - 2] = c
    return _blocks([r for r in rows if r[k] <= c], low, limit) + _blocks([r for r in rows if r[k] > c], high, limit)


def _expected(rows, cap, margin):
    limit = min(cap, math.ceil(len(rows) / 40))
    xs, ys = [r[1] for r in rows], [r[2] for r in rows]
    out = []
    for rect, own in _blocks(rows, [min(xs), max(xs), min(ys), max(ys)], limit):
        mine = {id(r) for r in own}
        for r in rows:
            near = rect[0] - margin <= r[1] <= rect[1] + margin and rect[2] - margin <= r[2] <= rect[3] + margin
            if id(r) in mine or near:
                out.append((r[0], *rect, id(r) in mine))
    return sorted(out)


@pytest.mark.parametrize("local_rows", [1_000_000, 60])
def test_layout_equals_plain_recursion(spark, out_dir, local_rows):
    rng = random.Random(5)
    rows = [(rng.uniform(0, 360), rng.uniform(-7, 7)) for _ in range(150)]
    rows += [(rng.gauss(10, 0.003), rng.gauss(1, 0.003)) for _ in range(200)]  # a crowd within one margin
    rows += [(20.0, 2.0)] * 90 + [(rng.choice([30.0, 30.5]), 3.0) for _ in range(80)]  # repeats and ties
    rows = [(i, x, y) for i, (x, y) in enumerate(rows)]
    df = spark.createDataFrame(rows, "id long, x double, y double")
    data, manifest = partition_by_medians(df, out_dir, 175000, 0.01, local_rows=local_rows)
    blocks = {r.block_id: r for r in spark.read.parquet(manifest).collect()}
    stored = spark.read.parquet(data).collect()
    found = sorted((r.id, *(blocks[r.block_id][c] for c in ("x_lo", "x_hi", "y_lo", "y_hi")), r.is_primary) for r in stored)
    assert found == _expected(rows, 175000, 0.01)
    for block, r in blocks.items():
        assert r.n_rows == sum(s.block_id == block for s in stored)
        assert r.over_cap == (r.n_primary > 13) and (not r.over_cap or (r.x_lo < 20 <= r.x_hi) or 30 <= r.x_hi)


def test_detections_equal_plain_recursion(spark, sf0001):
    rows = [tuple(r) for r in read_table(spark, sf0001, DETECTIONS).select("sourceId", "ra", "decl").collect()]
    assert sorted(map(tuple, median_tree_layout(spark, sf0001).collect())) == _expected(rows, 175000, 0.01)


def test_no_rows(spark, out_dir):
    data, manifest = partition_by_medians(spark.createDataFrame([], "id long, x double, y double"), out_dir, 10, 0.01)
    assert spark.read.parquet(manifest).count() == 0
