"""Splitting overloaded blocks, numbering strips, and repeated splitting."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skytiles.operators.grid import Bounds, Grid
from skytiles.operators.split import grid_layout, number_strips, split_layout
from skytiles.plans.layouts import balanced_layout

# Published legacy-frame sample: bounds, copies per occupied block, and the
# 33 rectangles left after one floor split with a cap of 2 rows.
SAMPLE = Grid("legacy", Bounds(-0.02049581740538999, 0.5920175714227844,
                               -0.0021299325969507442, 0.13407940259689952), 4, 10, 0.05)
SAMPLE_COUNTS = {2: 1, 4: 2, 6: 5, 8: 10, 16: 1, 30: 1, 34: 6, 36: 9, 3: 6, 5: 1, 7: 5, 9: 9,
                 13: 3, 19: 1, 33: 1, 35: 1, 37: 1}
SAMPLE_SPLIT = """
-0.02049581740538999,0.1326325298016536,0.02511193444181931,0.038732867961204336
-0.02049581740538999,0.1326325298016536,0.05235380148058936,0.06597473499997439
-0.02049581740538999,0.1326325298016536,0.06597473499997439,0.07959566851935942
0.1326325298016536,0.28576087700869723,0.07959566851935942,0.09321660203874445
0.1326325298016536,0.28576087700869723,0.1204584690775145,0.13407940259689952
0.43888922421574084,0.5920175714227844,-0.0021299325969507442,0.011491000922434283
0.43888922421574084,0.5920175714227844,0.038732867961204336,0.05235380148058936
0.43888922421574084,0.5920175714227844,0.06597473499997439,0.07959566851935942
0.43888922421574084,0.5920175714227844,0.09321660203874445,0.10683753555812947
-0.02049581740538999,0.056068356198131816,0.07959566851935942,0.09321660203874445
0.056068356198131816,0.13263252980165363,0.07959566851935942,0.09321660203874445
-0.02049581740538999,0.010129852036018731,0.10683753555812947,0.1204584690775145
0.010129852036018731,0.04075552147742745,0.10683753555812947,0.1204584690775145
0.04075552147742745,0.07138119091883617,0.10683753555812947,0.1204584690775145
0.07138119091883617,0.1020068603602449,0.10683753555812947,0.1204584690775145
0.1020068603602449,0.1326325298016536,0.10683753555812947,0.1204584690775145
0.43888922421574084,0.4899320066180887,0.05235380148058936,0.06597473499997439
0.4899320066180887,0.5409747890204366,0.05235380148058936,0.06597473499997439
0.5409747890204366,0.5920175714227844,0.05235380148058936,0.06597473499997439
0.43888922421574084,0.47717131101750176,0.07959566851935942,0.09321660203874445
0.47717131101750176,0.5154533978192627,0.07959566851935942,0.09321660203874445
0.5154533978192626,0.5537354846210235,0.07959566851935942,0.09321660203874445
0.5537354846210235,0.5920175714227844,0.07959566851935942,0.09321660203874445
-0.02049581740538999,0.030546964996957877,0.038732867961204336,0.05235380148058936
0.030546964996957877,0.08158974739930575,0.038732867961204336,0.05235380148058936
0.08158974739930575,0.1326325298016536,0.038732867961204336,0.05235380148058936
-0.02049581740538999,0.056068356198131816,0.09321660203874445,0.10683753555812947
0.056068356198131816,0.13263252980165363,0.09321660203874445,0.10683753555812947
-0.02049581740538999,0.017786269396370912,0.1204584690775145,0.13407940259689952
0.017786269396370912,0.056068356198131816,0.1204584690775145,0.13407940259689952
0.056068356198131816,0.09435044299989272,0.1204584690775145,0.13407940259689952
0.09435044299989272,0.13263252980165363,0.1204584690775145,0.13407940259689952
0.1326325298016536,0.28576087700869723,0.038732867961204336,0.05235380148058936
"""


def _counts(spark, counts):
    return spark.createDataFrame(list(counts.items()), "block_id int, n_rows bigint")


def test_one_floor_split_matches_published_rectangles(spark):
    split = split_layout(grid_layout(spark, SAMPLE), _counts(spark, SAMPLE_COUNTS), cap=2, rounding="floor")
    got = sorted((r.x_lo, r.x_hi, r.y_lo, r.y_hi) for r in split.collect())
    want = sorted(tuple(float(v) for v in line.split(",")) for line in SAMPLE_SPLIT.split())
    assert len(got) == len(want) == 33
    for g, w in zip(got, want):
        assert g == pytest.approx(w, abs=1e-12)


def test_pieces_with_floor_and_ceil(spark):
    grid = Grid("equatorial", Bounds(0.0, 4.0, 0.0, 10.0), 4, 10, 0.05)
    counts = _counts(spark, {0: 10, 1: 11, 2: 20, 3: 3})
    for rounding, expected in (("floor", {0: (1, False), 1: (1, True), 2: (2, True), 3: (1, False)}),
                               ("ceil", {0: (1, False), 1: (2, True), 2: (2, True), 3: (1, False)})):
        split = split_layout(grid_layout(spark, grid), counts, cap=10, rounding=rounding).collect()
        got = {r.parent_id: (r.pieces, r.split) for r in split}
        assert got == expected
        assert {r.parent_id for r in split} == {0, 1, 2, 3}


def test_strips_tile_their_parent(spark):
    grid = Grid("equatorial", Bounds(0.0, 4.0, 0.0, 10.0), 4, 10, 0.05)
    split = split_layout(grid_layout(spark, grid), _counts(spark, {5: 70}), cap=10, rounding="floor").collect()
    strips = sorted((r.x_lo, r.x_hi) for r in split)
    assert len(strips) == 7 and strips[0][0] == 0.0 and strips[-1][1] == 1.0
    assert all(a[1] == b[0] for a, b in zip(strips, strips[1:]))


def test_number_strips_reuses_free_ids_first(spark):
    grid = Grid("equatorial", Bounds(0.0, 4.0, 0.0, 10.0), 4, 10, 0.05)
    counts = _counts(spark, {0: 5, 2: 35, 39: 5})
    numbered = number_strips(split_layout(grid_layout(spark, grid), counts, cap=10, rounding="floor")).collect()
    ids = {(r.parent_id, r.piece): r.block_id for r in numbered}
    assert ids[(0, 0)] == 0 and ids[(39, 0)] == 39
    assert [ids[(2, k)] for k in range(3)] == [1, 2, 3]
    assert len(set(ids.values())) == len(ids)


def test_balanced_layout_meets_cap_or_flags(spark):
    import random
    rnd = random.Random(5)
    pts = [(rnd.gauss(1.0, 0.2), rnd.gauss(3.0, 0.5)) for _ in range(800)]
    pts += [(3.0, 7.0)] * 60  # a point more crowded than the cap: cannot be separated
    pts += [(0.0, 0.0), (4.0, 10.0)]
    df = spark.createDataFrame(pts, "x double, y double")
    grid = Grid("equatorial", Bounds(0.0, 4.0, 0.0, 10.0), 4, 10, 0.05)
    result = balanced_layout(df, grid, cap=50, max_rounds=10).layout.collect()
    assert all(r.n_rows <= 50 or r.over_cap for r in result)
    assert any(r.over_cap for r in result)
    assert sum(1 for r in result if r.n_rows > 50) == sum(1 for r in result if r.over_cap)


def test_colocate_handles_gaps_and_large_ids(spark):
    from skytiles.operators.assign import colocate
    df = spark.createDataFrame([(i, b) for i, b in enumerate([0, 3, 3, 57, 57, 57, 12])], "id int, block_id int")
    rows = colocate(df).withColumn("part", F.spark_partition_id()).collect()
    part = {}
    for r in rows:
        part.setdefault(r.block_id, set()).add(r.part)
    assert all(len(p) == 1 for p in part.values())
    assert len({next(iter(p)) for p in part.values()}) == len(part)
