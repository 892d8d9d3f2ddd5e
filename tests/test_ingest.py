"""Exactly-once ingest, latest-version selection and resent-file detection on built lines.

The catalog lines below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from skytiles.plans.ingest import ingest_lines, latest_per_key, resent_files
from skytiles.sources.landing import classify_lines
from skytiles.sources.schemas import SOURCE
from tests.test_landing import source_line


def _lines(spark, rows):
    return spark.createDataFrame(rows, "path string, modified timestamp, value string")


def test_latest_version_wins(spark):
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    rows = [("a.csv", t1, source_line(sourceId=1, psfFlux="1.0")),
            ("b.csv", t2, source_line(sourceId=1, psfFlux="2.0")),
            ("c.csv", t1, source_line(sourceId=2, psfFlux="3.0")),
            ("d.csv", t1, source_line(sourceId=2, psfFlux="4.0"))]
    valid = classify_lines(_lines(spark, rows), SOURCE).where(F.col("reason").isNull())
    got = {r._key: r.path for r in latest_per_key(valid, SOURCE).collect()}
    assert got == {1: "b.csv", 2: "d.csv"}


def test_ingest_skips_existing_and_rerun_appends_nothing(spark, out_dir):
    t = dt.datetime(2026, 1, 1)
    rows = [("a.csv", t, source_line(sourceId=i)) for i in range(1, 6)]
    rows += [("a.csv", t, source_line(sourceId=3)), ("a.csv", t, "junk"), ("a.csv.bak", t, source_line(sourceId=9))]
    catalog = spark.createDataFrame([(2,), (4,)], "sourceId bigint")
    first, quarantine = ingest_lines(_lines(spark, rows), SOURCE, catalog, out_dir)
    assert sorted(r.sourceId for r in spark.read.parquet(first).collect()) == [1, 3, 5]
    assert [r.reason for r in spark.read.parquet(quarantine).collect()] == ["field_count"]
    second, _ = ingest_lines(_lines(spark, rows), SOURCE, catalog, out_dir)
    assert spark.read.parquet(second).count() == 0
    assert len(spark.read.parquet(first).columns) == 107


def test_rerun_of_the_same_batch_is_idempotent(spark, out_dir):
    from skytiles.plans.ingest import land_lines, landed_rows
    t = dt.datetime(2026, 1, 1)
    rows = [("a.csv", t, source_line(sourceId=i)) for i in range(1, 4)]
    catalog = spark.createDataFrame([(2,)], "sourceId bigint")
    for _ in range(2):
        land_lines(_lines(spark, rows), SOURCE, out_dir, "batch-1", "overwrite")
        assert sorted(r.sourceId for r in landed_rows(spark, out_dir, SOURCE, catalog).collect()) == [1, 3]


def test_resent_files(spark):
    t1, t2, t3 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 5), dt.datetime(2026, 1, 9)
    rows = [("x/a.csv", t1, "l1"), ("x/a.csv", t1, "l2"), ("x/a.csv", t1, "l2"),
            ("x/resent/a.csv", t2, "l2\r"), ("x/resent/a.csv", t2, "l1\r"), ("x/resent/a.csv", t2, "l2"),
            ("x/b.csv", t3, "l1"), ("x/b.csv", t3, "l2"),
            ("x/c.csv", t3, "l1"), ("x/c.csv", t3, "l2"), ("x/c.csv", t3, "l2"),
            ("x/a.csv.bak", t3, "l1")]
    got = sorted((r.path, r.original) for r in resent_files(_lines(spark, rows)).collect())
    assert got == [("x/c.csv", "x/a.csv"), ("x/resent/a.csv", "x/a.csv")]


def test_append_resumes_after_a_stop(spark, sf0001, out_dir, monkeypatch):
    """A run stopped after its rows were written, but not counted, is finished by the next one."""
    from skytiles.jobs import ingest
    from skytiles.plans.partition import open_layout

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(ingest, "drop_existing", stop)
        try:
            ingest.append_to_layout(spark, sf0001, out_dir)
        except RuntimeError:
            pass
    with monkeypatch.context() as m:
        m.setattr(ingest, "_commit_counts", stop)
        try:
            ingest.append_to_layout(spark, sf0001, out_dir)
        except RuntimeError:
            pass
    assert ingest.append_to_layout(spark, sf0001, out_dir).count() == 0
    data, manifest = open_layout(spark, out_dir)
    want = {(r.sourceId, r.block_id) for r in ingest.append_to_layout(spark, sf0001).collect()}
    got = [(r.sourceId, r.block_id) for r in spark.read.parquet(data).collect()]
    assert set(got) == want and len(got) == len(want) > 0
    counts = spark.read.parquet(manifest).select(F.sum(F.col("n_rows") - F.col("n_elsewhere"))).first()[0]
    assert counts == len(want)
