"""Pairs within a radius and nearest matches against brute force, across ra 0 and near a pole."""

from __future__ import annotations

import math
import random

import pytest

from skytiles.operators.neighbours import nearest_k, nearest_within, pair_counts, pairs_within


def _sep(a, b):
    (r1, d1), (r2, d2) = [(math.radians(r), math.radians(d)) for r, d in (a, b)]
    h = math.sin((d2 - d1) / 2) ** 2 + math.cos(d1) * math.cos(d2) * math.sin((r2 - r1) / 2) ** 2
    return math.degrees(2 * math.asin(math.sqrt(min(1.0, h))))


def _points(seed=11):
    rnd = random.Random(seed)
    pts = []
    for centre in [(359.9995, 0.0), (0.0003, 0.0002), (120.0, 89.9997), (45.0, -30.0)]:
        for _ in range(40):
            pts.append(((centre[0] + rnd.uniform(-0.0008, 0.0008)) % 360.0,
                        max(-90.0, min(90.0, centre[1] + rnd.uniform(-0.0008, 0.0008)))))
    pts += [(10.0, 10.0), (10.0, 10.0), (10.0, 10.0 + 1 / 3600)]
    return pts


def test_pairs_match_brute_force(spark):
    pts = _points()
    df = spark.createDataFrame([(i, r, d) for i, (r, d) in enumerate(pts)], "id long, ra double, decl double")
    radius = 1.0 / 3600
    got = {(r.a, r.b) for r in pairs_within(df, "id", "ra", "decl", radius).collect()}
    want = {(i, j) for i in range(len(pts)) for j in range(i + 1, len(pts)) if _sep(pts[i], pts[j]) <= radius * (1 - 1e-9)}
    edge = {(i, j) for i in range(len(pts)) for j in range(i + 1, len(pts))
            if abs(_sep(pts[i], pts[j]) - radius) <= radius * 1e-9}
    assert want - got == set()
    assert got - want <= edge
    assert any(pts[i][0] > 359 and pts[j][0] < 1 for i, j in got)


def test_nearest_match_brute_force(spark):
    pts = _points(3)
    objs = _points(4)
    left = spark.createDataFrame([(i, r, d) for i, (r, d) in enumerate(pts)], "sid long, ra double, decl double")
    right = spark.createDataFrame([(100 + k, r, d) for k, (r, d) in enumerate(objs)], "oid long, ora double, odec double")
    radius = 1.0 / 3600
    got = {r.sid: r.match_key for r in nearest_within(left, "sid", "ra", "decl", right, "oid", "ora", "odec", radius).collect()}
    for i, p in enumerate(pts):
        cands = sorted((_sep(p, o), 100 + k) for k, o in enumerate(objs) if _sep(p, o) <= radius)
        assert got[i] == (cands[0][1] if cands else None)


@pytest.mark.parametrize("n", [0, 1, 3, None])
def test_nearest_k_match_brute_force(spark, n):
    """Crowds, coincident points and lone ones on the far side of the sphere, each with its own reach."""
    points = (_points() + [(10.0, 10.0)] * 80 + [(190.0, -80.0), (250.0, 5.0)])[:n]
    df = spark.createDataFrame([(i, r, d) for i, (r, d) in enumerate(points)], "id long, ra double, decl double")
    found = {(r.id, r["rank"]): (r.sep_deg, r.neighbour) for r in nearest_k(df, "id", "ra", "decl", 5).collect()}
    for i, p in enumerate(points):
        near = sorted((_sep(p, q), j) for j, q in enumerate(points) if j != i)[:5]
        assert [k for k in range(1, 7) if (i, k) in found] == list(range(1, len(near) + 1))
        for rank, (sep, j) in enumerate(near, start=1):
            got_sep, got = found[i, rank]
            assert abs(got_sep - sep) < 1e-11 and (got == j or abs(_sep(p, points[got]) - sep) < 1e-11)


def test_pairs_of_a_crowd_are_counted_through_merged_points(spark):
    rnd = random.Random(8)
    points = [((0.3 * rnd.gauss(0, 1)) % 360, 0.3 * rnd.gauss(0, 1)) for _ in range(1500)]
    df = spark.createDataFrame([(i, r, d) for i, (r, d) in enumerate(points)], "id long, ra double, decl double")
    rings = [(0.5, 1.0), (0.25, 0.5), (0.001, 0.002)]
    seps = [_sep(p, q) for i, p in enumerate(points) for q in points[:i]]
    want = [sum(lo < s <= hi for s in seps) for lo, hi in rings]
    assert pair_counts(df, "id", "ra", "decl", rings) == want
    merged = pair_counts(df, "id", "ra", "decl", rings, most_pairs=100_000)
    assert merged[2] == want[2] and merged[:2] != want[:2]
    assert all(abs(m - w) < 0.01 * w for m, w in zip(merged, want))
