"""Objects built from detections, medians of large groups, and searches in crowded cells, against brute force."""

from __future__ import annotations

import os
import random
import statistics

from pyspark.sql import functions as F

from skytiles.jobs.objects import build_objects, refresh_objects
from skytiles.operators.medians import group_medians
from skytiles.operators.neighbours import CELL, cells, join_cells, linked_groups
from skytiles.plans.versions import latest_run
from skytiles.sources.schemas import OBJECT_COLUMNS
from test_neighbours import _points, _sep

ARCSEC = 1 / 3600


def _groups(points: dict, radius: float) -> dict:
    """The smallest key that each point reaches."""
    first = {k: k for k in points}
    changed = True
    while changed:
        changed = False
        for a in points:
            for b in points:
                if first[b] < first[a] and abs(points[a][1] - points[b][1]) <= radius and _sep(points[a], points[b]) <= radius:
                    first[a], changed = first[b], True
    return first


def test_linked_groups_match_brute_force(spark):
    points = dict(enumerate(_points()))
    # a chain much longer than the radius, its keys out of order
    points |= {1000 + (i * 7) % 20: (200.0 + i * 0.9 * ARCSEC, 0.0) for i in range(20)}
    df = spark.createDataFrame([(k, r, d) for k, (r, d) in points.items()], "id long, ra double, decl double")
    got = {r.id: r.first_key for r in linked_groups(df, "id", "ra", "decl", ARCSEC).collect()}
    assert got == _groups(points, ARCSEC)
    assert all(got[1000 + i] == 1000 for i in range(20))


def test_linked_groups_of_an_empty_table(spark):
    assert linked_groups(spark.createDataFrame([], "id long, ra double, decl double"), "id", "ra", "decl", ARCSEC).count() == 0


def test_built_objects_hold_every_detection_once(spark, sf0001, out_dir):
    objects = build_objects(spark, sf0001, out_dir).collect()
    det = spark.read.parquet(f"{sf0001}/detections.parquet").select("sourceId", "ra", "decl").distinct().collect()
    first = _groups({r.sourceId: (r.ra, r.decl) for r in det}, ARCSEC)
    assert {r.first_source for r in objects} == set(first.values())
    assert sum(r.n_detections for r in objects) == len(first)
    where = {r.sourceId: (r.ra, r.decl) for r in det}
    assert all(_sep((r.ra, r.decl), where[r.first_source]) < 3 * ARCSEC and 0 <= r.ra < 360 for r in objects)
    members = spark.read.parquet(os.path.join(latest_run(spark, out_dir), "members")).collect()
    assert {r.sourceId: r.first_source for r in members} == first


def test_refreshed_table_keeps_its_columns(spark, sf0001, out_dir):
    refresh_objects(spark, sf0001, out_dir)
    new = spark.read.parquet(os.path.join(latest_run(spark, out_dir), "data"))
    old = spark.read.parquet(f"{sf0001}/sky_objects.parquet")
    assert [(f.name, f.dataType) for f in new.schema] == [(f.name, f.dataType) for f in old.schema]
    assert new.columns == [name for name, _ in OBJECT_COLUMNS]
    kept = [c for c in new.columns if not c.endswith(("ObsTime", "NumObs"))]
    assert new.select(kept).exceptAll(old.select(kept)).isEmpty() and new.count() == old.count()


def test_group_medians(spark):
    rnd = random.Random(5)
    groups = {1: [rnd.gauss(0, 0.2) for _ in range(501)], 2: [rnd.gauss(3, 1e-5) for _ in range(400)],
              3: [0.25] * 90 + [7.0] * 90, 4: [-1.5], 5: [-1.0, 1.0]}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g int, v double")
    got = {r.g: r["median"] for r in group_medians(df, ["g"], "v").collect()}
    assert got.keys() == groups.keys()
    assert all(abs(got[g] - statistics.median(values)) < 1e-8 for g, values in groups.items())


def test_a_crowded_cell_is_spread_over_many_keys(spark):
    points = (spark.range(2000).withColumn("ra", 10 + F.rand(1) * 1e-5).withColumn("decl", F.rand(2) * 1e-5)
              .unionByName(spark.createDataFrame([(5000, 50.0, 5.0)], "id long, ra double, decl double")))
    a = cells(points, "ra", "decl", ARCSEC, with_copies=False).select(F.col("id").alias("a"), *CELL)
    b = a.withColumnRenamed("a", "b")
    plain, dealt = join_cells(a, b, CELL), join_cells(a, b, CELL, points_per_key=100)
    assert plain.count() == dealt.count() == dealt.distinct().count()
    largest = join_cells(a, b, CELL, "left", points_per_key=100).groupBy("a").count().agg(F.max("count")).first()[0]
    assert largest <= 2000 and "_part" in dealt._jdf.queryExecution().toString()
