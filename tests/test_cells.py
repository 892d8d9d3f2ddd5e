"""Cell arithmetic on one axis: the lowest closed cell, exactly at edges and around them."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skytiles.functions.cells import Axis

bounds = st.tuples(st.floats(-400, 400, allow_nan=False, width=64), st.floats(1e-6, 500, allow_nan=False, width=64))


def _brute(axis: Axis, v: float):
    for k in range(axis.cells):
        lo = axis.edge_value(k)
        hi = axis.edge_value(k + 1) if axis.cells > 1 else axis.hi
        if lo <= v <= hi:
            return k
    return None


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(b=bounds, n=st.integers(1, 12), data=st.data())
def test_index_is_lowest_closed_cell(spark, b, n, data):
    lo, span = b
    axis = Axis(lo, lo + span, n)
    edges = [axis.edge_value(k) for k in range(n + 1)]
    values = edges + [math.nextafter(e, math.inf) for e in edges] + [math.nextafter(e, -math.inf) for e in edges]
    values += data.draw(st.lists(st.floats(lo - span, lo + 2 * span, allow_nan=False, width=64), max_size=10))
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = [r.k for r in df.select(axis.index(F.col("v")).alias("k")).collect()]
    assert got == [_brute(axis, float(v)) for v in values]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(b=bounds, n=st.integers(2, 12), frac=st.sampled_from([0.05, 0.2, 0.45]))
def test_padded_cells_match_widened_intervals(spark, b, n, frac):
    lo, span = b
    axis = Axis(lo, lo + span, n)
    m = frac * axis.width
    edges = [axis.edge_value(k) for k in range(n + 1)]
    values = []
    for e in edges:
        for v in (e - m, e + m):
            values += [v, math.nextafter(v, math.inf), math.nextafter(v, -math.inf)]
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = [sorted(r.c) for r in df.select(axis.padded_cells(F.col("v"), m).alias("c")).collect()]
    want = [[k for k in range(n) if axis.edge_value(k) - m <= v <= axis.edge_value(k + 1) + m] for v in values]
    assert got == want
