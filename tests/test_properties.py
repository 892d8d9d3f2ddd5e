"""Properties over generated grids and points: one primary per row, copies equal brute force,
results independent of how the input is partitioned."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skytiles.operators.assign import assign_overlap
from skytiles.operators.counts import counts_per_block
from skytiles.operators.grid import fit_grid

coord = st.floats(min_value=-50, max_value=50, allow_nan=False, allow_infinity=False, width=32)
points = st.lists(st.tuples(coord, coord), min_size=2, max_size=40)
shapes = st.sampled_from([(4, 10), (2, 3), (1, 5), (3, 1)])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pts=points, shape=shapes, data=st.data())
def test_copies_equal_brute_force(spark, pts, shape, data):
    # repeat some points exactly, as a catalog's repeated rows do
    pts = pts + data.draw(st.lists(st.sampled_from(pts), max_size=5))
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)], "id int, x double, y double")
    grid = fit_grid(df, "equatorial", shape[0], shape[1], 0.05)
    got = sorted((r.id, r.block_id, r.is_primary) for r in assign_overlap(df, grid).collect())
    rects = grid.rectangles()
    want = []
    for i, (x, y) in enumerate(pts):
        x, y = float(x), float(y)
        cx = range(grid.x.cells)
        cy = range(grid.y.cells)
        held = [b for b, ci, cj, x0, x1, y0, y1 in rects if ci in cx and cj in cy and x0 <= x <= x1 and y0 <= y <= y1]
        base = min(held)
        for b, ci, cj, x0, x1, y0, y1 in rects:
            if ci in cx and cj in cy and x0 - grid.margin_x <= x <= x1 + grid.margin_x \
                    and y0 - grid.margin_y <= y <= y1 + grid.margin_y:
                want.append((i, b, b == base))
    assert got == sorted(want)
    primaries = [g for g in got if g[2]]
    assert sorted(p[0] for p in primaries) == list(range(len(pts)))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pts=points, n_parts=st.integers(min_value=1, max_value=7))
def test_counts_do_not_depend_on_partitioning(spark, pts, n_parts):
    df = spark.createDataFrame([(float(x), float(y)) for x, y in pts], "x double, y double")
    grid = fit_grid(df, "equatorial", 4, 10, 0.05)
    a = sorted(tuple(r) for r in counts_per_block(assign_overlap(df, grid)).collect())
    b = sorted(tuple(r) for r in counts_per_block(assign_overlap(df.repartition(n_parts), grid)).collect())
    assert a == b
