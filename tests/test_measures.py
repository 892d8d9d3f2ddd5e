"""Mesh ids and periods against plain versions of their definitions."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from skytiles.functions.mesh import OCTANTS, mesh_id, mesh_ids
from skytiles.jobs.measures import check_htm_ids, period_search, periodogram
from skytiles.jobs.objects import light_curves

AXES = {"X": (1, 0, 0), "Y": (0, 1, 0), "Z": (0, 0, 1), "x": (-1, 0, 0), "y": (0, -1, 0), "z": (0, 0, -1)}


def _corners(number):
    """The corners of a mesh triangle from the digits of its id."""
    digits = []
    while number > 15:
        digits.append(number % 4)
        number //= 4
    a, b, c = (np.array(AXES[k], np.longdouble) for k in OCTANTS[number - 8])
    for digit in reversed(digits):
        p, q, r = ((u + v) / np.sqrt(((u + v) ** 2).sum()) for u, v in ((b, c), (a, c), (a, b)))
        a, b, c = ((a, r, q), (b, p, r), (c, q, p), (p, q, r))[digit]
    return a, b, c


def test_positions_lie_in_their_triangles():
    rng = np.random.default_rng(1)
    ra = np.concatenate([rng.uniform(0, 360, 400), [0, 90, 180, 270, 360, 45, 10]])
    decl = np.concatenate([np.degrees(np.arcsin(rng.uniform(-1, 1, 400))), [0, 90, -90, 0, 0, 0, 20]])
    ids = mesh_ids(ra, decl)
    assert ids[-1] == 17278962273766 and (mesh_ids(ra - 720, decl) == ids).mean() > 0.99
    east, north = np.radians(ra.astype(np.longdouble)), np.radians(decl.astype(np.longdouble))
    points = np.column_stack([np.cos(north) * np.cos(east), np.cos(north) * np.sin(east), np.sin(north)])
    for v, number in zip(points, ids):
        assert 8 * 4**20 <= number < 16 * 4**20
        corners = _corners(int(number))
        for u, w in zip(corners, corners[1:] + corners[:1]):
            side = [Fraction(float(x)) for x in np.cross(u - v, w - v)]
            assert float(sum(s * Fraction(float(x)) for s, x in zip(side, v))) / np.linalg.norm((u - w).astype(float)) > -5e-14


def test_odd_positions_have_no_mesh_id(spark):
    df = spark.createDataFrame([(None, 1.0), (float("nan"), 1.0), (1.0, float("inf")), (370.0, 20.0)], "ra double, decl double")
    assert [r[0] for r in df.select(mesh_id(F.col("ra"), F.col("decl"))).collect()] == [None, None, None, 17278962273766]


def test_every_detection_is_checked_once(spark, sf0001):
    rows = check_htm_ids(spark, sf0001).collect()
    assert len({r.sourceId for r in rows}) == len(rows) > 0
    assert all(r.ok == (r.mesh_id == r.htmId20) for r in rows)


def test_power_equals_least_squares():
    rng = np.random.default_rng(2)
    frequencies = np.array([0.01, 0.25, 0.5, 1.0, 2.0, 3.7])
    for times in (rng.uniform(51000, 51200, 30), np.array([0.0, 1, 2, 3, 4, 4]), rng.integers(0, 4, 1300) + rng.integers(0, 2, 1300) / 4):
        sigmas = rng.uniform(1, 3, len(times)) * 1e-30
        fluxes = 1e-29 + sigmas * rng.standard_normal(len(times)) + 3e-30 * np.cos(times * 1.3)
        mean = np.average(fluxes, weights=sigmas**-2)
        whole = (((fluxes - mean) / sigmas) ** 2).sum()
        for f, power in zip(frequencies, periodogram(times, fluxes, sigmas, frequencies)):
            phase = 2 * np.pi * f * (times - times[0])
            curve = np.column_stack([np.ones_like(phase), np.cos(phase), np.sin(phase)]) / (sigmas[:, None] * 1e30)
            y = fluxes / sigmas
            fitted = curve @ np.linalg.lstsq(curve, y, rcond=1e-9)[0]
            assert abs(1 - ((y - fitted) ** 2).sum() / whole - power) < 1e-6


def test_period_search_finds_the_greatest_power(spark, sf001):
    curves = {(r.objectId, r.filterId): r for r in light_curves(spark, sf001).collect()}
    found = {(r.objectId, r.filterId): r for r in period_search(spark, sf001).collect()}
    assert found and found.keys() == {k for k, r in curves.items() if len(set(r.times)) >= 5}
    for key, r in list(found.items())[:20]:
        power = periodogram(*(np.array(curves[key][c]) for c in ("times", "fluxes", "sigmas")))
        assert (r.period is None) == (curves[key].chi2 == 0) and r.n_obs == curves[key].n_obs
        assert r.period is None or abs(r.power - power.max()) < 1e-9 and 0 <= r.power <= 1 + 1e-9
