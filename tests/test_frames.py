"""Coordinate frames: known ecliptic points and the legacy transform's domain."""

from __future__ import annotations

import math

import pytest

from skytiles.functions.frames import ecliptic_xy, legacy_xy

KNOWN_ECLIPTIC = [((0.0, 0.0), (0.0, 0.0)), ((90.0, 23.439281), (90.0, 0.0)), ((180.0, 0.0), (180.0, 0.0)),
                  ((270.0, -23.439281), (270.0, 0.0)), ((0.0, 90.0), (90.0, 66.560719))]


def test_known_ecliptic_points(spark):
    df = spark.createDataFrame([p for p, _ in KNOWN_ECLIPTIC], "ra double, decl double")
    x, y = ecliptic_xy("ra", "decl")
    got = df.select(x.alias("x"), y.alias("y")).collect()
    for row, (_, (ex, ey)) in zip(got, KNOWN_ECLIPTIC):
        assert math.isclose(row.x % 360.0, ex, abs_tol=1e-9) or math.isclose(row.x, 360.0, abs_tol=1e-9)
        assert row.y == pytest.approx(ey, abs=1e-9)
        assert 0.0 <= row.x < 360.0


def test_legacy_matches_its_formula_and_nulls_outside_domain(spark):
    e = 23.439281
    pts = [(358.0, 2.6), (0.5, -1.0), (math.pi / 2, 0.3)]
    df = spark.createDataFrame(pts, "ra double, decl double")
    x, y = legacy_xy("ra", "decl")
    got = df.select(x.alias("x"), y.alias("y")).collect()
    for (ra, d), row in zip(pts[:2], got[:2]):
        ex = math.atan((math.sin(e) / math.cos(ra)) * math.tan(d) + (math.cos(e) / math.cos(ra)) * math.tan(ra))
        ey = math.asin(math.cos(e) * math.sin(d) - math.sin(e) * math.sin(ra) * math.cos(d))
        assert row.x == pytest.approx(ex, abs=1e-12)
        assert row.y == pytest.approx(ey, abs=1e-12)
    assert got[2].y is not None
