"""Grid sizing, shape, rectangles and single/overlap assignment on built rows."""

from __future__ import annotations

import pytest

from skytiles.functions.frames import with_frame
from skytiles.operators.assign import assign_block, assign_overlap
from skytiles.operators.grid import Bounds, Grid, block_count, blocks_frame, fit_grid, grid_shape
from skytiles.sources.landing import position_valid_lines


@pytest.mark.parametrize("size,block,expected", [(5000, 128, 40), (7, 1, 8), (1, 1, 2), (2, 1, 3), (0, 1, 1),
                                                 (4, 1, 4), (128, 128, 2)])
def test_block_count(size, block, expected):
    assert block_count(size, block) == expected


@pytest.mark.parametrize("n,shape", [(40, (4, 10)), (3, (3, 1)), (1, (1, 1)), (12, (6, 2)), (8, (4, 2))])
def test_grid_shape(n, shape):
    assert grid_shape(n) == shape


UNIT = Grid("equatorial", Bounds(0.0, 4.0, 0.0, 10.0), 4, 10, 0.05)


def _points(spark, pts):
    return spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)], "id int, x double, y double")


def test_single_assignment_edges(spark):
    df = _points(spark, [(0, 0), (4, 10), (1, 1), (1.04, 0.5), (1.06, 0.5), (2.5, 9.999)])
    got = {r.id: r.block_id for r in assign_block(df, UNIT.with_margin(None)).collect()}
    # corners, a shared corner (lower cells), and interior points
    assert got == {0: 0, 1: 39, 2: 0, 3: 10, 4: 10, 5: 29}


def test_outside_rows_follow_on_miss(spark):
    df = _points(spark, [(9, 9)])
    assert assign_block(df, UNIT).first().block_id is None
    assert assign_block(df, UNIT, on_miss="zero").first().block_id == 0
    with pytest.raises(Exception):
        assign_block(df, UNIT, on_miss="error").collect()


def test_overlap_copies(spark):
    df = _points(spark, [(1, 1), (1.04, 0.5), (1.06, 0.5), (0, 0)])
    rows = assign_overlap(df, UNIT).collect()
    by_id: dict[int, dict[int, bool]] = {}
    for r in rows:
        by_id.setdefault(r.id, {})[r.block_id] = r.is_primary
    assert by_id[0] == {0: True, 1: False, 10: False, 11: False}
    assert by_id[1] == {0: False, 10: True}
    assert by_id[2] == {10: True}
    assert by_id[3] == {0: True}


def test_overlap_brute_force(spark):
    """Copies equal a brute-force test against every widened rectangle."""
    import random
    rnd = random.Random(3)
    pts = [(rnd.uniform(0, 4), rnd.uniform(0, 10)) for _ in range(300)]
    pts += [(1.0, 2.0), (2.0, 5.0), (3.0, 10.0), (0.95, 3.05), (4.0, 0.0)]
    df = _points(spark, pts)
    got = sorted((r.id, r.block_id, r.is_primary) for r in assign_overlap(df, UNIT).collect())
    rects = UNIT.rectangles()
    want = []
    for i, (x, y) in enumerate(pts):
        holding = [b for b, *_r, x0, x1, y0, y1 in rects if x0 <= x <= x1 and y0 <= y <= y1]
        base = min(holding)
        for b, *_r, x0, x1, y0, y1 in rects:
            if x0 - UNIT.margin_x <= x <= x1 + UNIT.margin_x and y0 - UNIT.margin_y <= y <= y1 + UNIT.margin_y:
                want.append((i, b, b == base))
    assert got == sorted(want)


def test_collapsed_axis(spark):
    df = _points(spark, [(2.0, 1.0), (2.0, 5.0), (2.0, 9.0)])
    grid = fit_grid(df, "equatorial", 4, 10, 0.05)
    assert grid.x.cells == 1
    rows = assign_overlap(df, grid).collect()
    assert {r.block_id // 10 for r in rows} == {0}
    assert sum(r.is_primary for r in rows) == 3


def test_empty_input_is_a_clear_error(spark):
    df = spark.createDataFrame([], "x double, y double")
    with pytest.raises(ValueError):
        fit_grid(df, "equatorial")


# Published sample bounds and the rectangles fitted to them (equatorial and legacy frames).
SAMPLE_EQ = Bounds(357.9542095807038, 358.0904167299142, 2.5646291352701804, 3.1752713951351934)
SAMPLE_EQ_RECTS = {
    0: (357.9542095807038, 357.98826136800636, 2.5646291352701804, 2.6256933612566815),
    1: (357.9542095807038, 357.98826136800636, 2.6256933612566815, 2.686757587243183),
    6: (357.9542095807038, 357.98826136800636, 2.931014491189188, 2.9920787171756897),
    38: (358.0563649426116, 358.0904167299142, 3.053142943162191, 3.114207169148692),
    39: (358.0563649426116, 358.0904167299142, 3.114207169148692, 3.1752713951351934),
}
SAMPLE_LEGACY = Bounds(-0.02049581740538999, 0.5920175714227844, -0.0021299325969507442, 0.13407940259689952)
SAMPLE_LEGACY_RECTS = {
    0: (-0.02049581740538999, 0.1326325298016536, -0.0021299325969507442, 0.011491000922434283),
    4: (-0.02049581740538999, 0.1326325298016536, 0.05235380148058936, 0.06597473499997439),
    38: (0.43888922421574084, 0.5920175714227844, 0.10683753555812947, 0.1204584690775145),
    39: (0.43888922421574084, 0.5920175714227844, 0.1204584690775145, 0.13407940259689952),
}


@pytest.mark.parametrize("bounds,expected", [(SAMPLE_EQ, SAMPLE_EQ_RECTS), (SAMPLE_LEGACY, SAMPLE_LEGACY_RECTS)])
def test_rectangle_goldens(spark, bounds, expected):
    blocks = {r.block_id: (r.x_lo, r.x_hi, r.y_lo, r.y_hi)
              for r in blocks_frame(spark, Grid("equatorial", bounds, 4, 10)).collect()}
    assert len(blocks) == 40
    for bid, rect in expected.items():
        assert blocks[bid] == pytest.approx(rect, abs=1e-12)


@pytest.mark.parametrize("grid", [UNIT, UNIT.with_margin(1.5), Grid("equatorial", Bounds(1.0, 1.0, 0.0, 10.0), 4, 10, 0.05)])
def test_rows_without_a_position_get_no_copy(spark, grid):
    rows = [(1, 1.0, 0.5), (2, None, 0.5), (3, 1.0, None), (4, None, None), (5, float("nan"), 0.5), (6, 1.0, float("nan")), (7, 1.0, 99.0)]
    df = spark.createDataFrame(rows, "id int, x double, y double")
    copies = assign_overlap(df, grid)
    assert copies.columns == ["id", "x", "y", "block_id", "is_primary"]
    assert {r.id for r in copies.collect()} == {1}


def test_copies_of_raw_lines_parse_each_position_a_few_times(spark):
    """Filters that Spark moves to the input must not hold the transformed position, which would be parsed at each use."""
    lines = spark.createDataFrame([("a.csv", "1,2")], "path string, value string")
    copies = assign_overlap(with_frame(position_valid_lines(lines), "legacy"), UNIT).select("value", "block_id", "is_primary")
    plan = copies._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract") == 4 and "explode" in plan
