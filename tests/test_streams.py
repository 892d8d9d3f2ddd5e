"""Streaming jobs: results equal the batch jobs, and a restart neither loses nor repeats rows."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from skytiles.jobs import ingest, streams
from skytiles.sources.tables import DETECTIONS, read_table
from skytiles.streaming.streams import  latest_outbursts, outburst_stream, table_stream


def test_stream_ingest_equals_batch(spark, sf0001, out_dir):
    got = sorted(tuple(r) for r in streams.stream_ingest_detection_files(spark, sf0001, out_dir).collect())
    want = sorted(tuple(r) for r in ingest.ingest_detection_files(spark, sf0001).collect())
    assert got == want and len(got) > 0


def test_ingest_stream_restart_appends_each_row_once(spark, sf0001, out_dir):
    from skytiles.sources.schemas import SOURCE, SOURCE_SUMMARY
    from skytiles.sources.tables import DETECTION_LINES
    from skytiles.plans.ingest import landed_rows
    from skytiles.streaming.streams import ingest_stream

    lines = read_table(spark, sf0001, DETECTION_LINES)
    paths = sorted(r.path for r in lines.select("path").distinct().collect())
    first, second = paths[: len(paths) // 2], paths[len(paths) // 2:]
    src = os.path.join(out_dir, "incoming")
    os.makedirs(src)
    catalog = read_table(spark, sf0001, DETECTIONS)
    for k, group in enumerate((first, second)):
        stage = os.path.join(out_dir, f"stage{k}")
        lines.where(F.col("path").isin(group)).coalesce(1).write.parquet(stage)
        part = [f for f in os.listdir(stage) if f.endswith(".parquet")][0]
        shutil.copy(os.path.join(stage, part), os.path.join(src, f"lines{k}.parquet"))
        ingest_stream(table_stream(spark, f"{src}/*.parquet", lines.schema), SOURCE, f"{out_dir}/catalog",
                      f"{out_dir}/ck")
    appended = landed_rows(spark, f"{out_dir}/catalog", SOURCE, catalog).select(*SOURCE_SUMMARY)
    got = sorted(tuple(r) for r in appended.collect())
    want = sorted(tuple(r) for r in ingest.ingest_detection_files(spark, sf0001).collect())
    assert got == want and len({g[0] for g in got}) == len(got)


def test_outbursts_join_when_late_detections_arrive(spark, out_dir):
    """The second file repeats a detection and brings one that links two outbursts."""
    schema = "objectId long, sourceId long, time double, ratio double"
    steps = [[(1, 1, 0.0, 6.0), (1, 2, 18.0, 9.0), (2, 3, 5.0, 5.0)], [(1, 4, 9.0, 7.0), (1, 1, 0.0, 6.0), (3, 5, 1.0, 8.0)]]
    seen = []
    for k, rows in enumerate(steps):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{out_dir}/in/{k}")
        outburst_stream(table_stream(spark, f"{out_dir}/in/*", schema), f"{out_dir}/found", f"{out_dir}/ck", 10.0)
        seen.append(sorted(map(tuple, latest_outbursts(spark, f"{out_dir}/found").select("objectId", "start_time", "end_time", "n_detections", "peak_ratio").collect())))
    assert seen == [
        [(1, 0.0, 0.0, 1, 6.0), (1, 18.0, 18.0, 1, 9.0), (2, 5.0, 5.0, 1, 5.0)],
        [(1, 0.0, 18.0, 3, 9.0), (2, 5.0, 5.0, 1, 5.0), (3, 1.0, 1.0, 1, 8.0)],
    ]


def test_repeated_detections_report_nothing_and_the_first_version_counts(spark, out_dir, capsys):
    """Made-up detections: the second file only repeats one, with other values; the third has none.  All steps stay in Spark's own operators."""
    schema = "objectId long, sourceId long, time double, ratio double"
    steps = [[(1, 1, 0.0, 6.0), (1, 1, 0.0, 6.0), (1, 2, 10.0, 7.0), (1, 3, 20.5, 9.0), (1, 4, 20.5, 8.0), (2, 1, 3.0, 5.0)], [(1, 3, 11.0, 50.0)], []]
    for k, rows in enumerate(steps):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{out_dir}/in/{k}")
        query = outburst_stream(table_stream(spark, f"{out_dir}/in/*", schema), f"{out_dir}/found", f"{out_dir}/ck", 10.0)
        found = latest_outbursts(spark, f"{out_dir}/found").select("objectId", "start_time", "end_time", "n_detections", "peak_ratio")
        assert sorted(map(tuple, found.collect())) == [(1, 0.0, 10.0, 2, 7.0), (1, 20.5, 20.5, 2, 9.0), (2, 3.0, 3.0, 1, 5.0)]
        capsys.readouterr()
        query.explain()
        plan = capsys.readouterr().out
        assert "StateStoreSave" in plan and "Pandas" not in plan and "Python" not in plan
    assert spark.read.parquet(f"{out_dir}/found").where("batch_id > 0").count() == 0
