"""Written catalogs keep every column: exact round trips of the 107-column rows."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from skytiles.jobs import ingest, lines, writes
from skytiles.plans.partition import OVERLAP, partition_catalog, restore
from skytiles.plans.versions import latest_run
from skytiles.sources.schemas import SOURCE_SCHEMA
from skytiles.sources.tables import DETECTIONS, read_table


def _multiset(df):
    return df.groupBy(*df.columns).count()


def test_partitioned_catalog_restores_exactly(spark, sf001, out_dir):
    det = read_table(spark, sf001, DETECTIONS)
    data, manifest, _ = partition_catalog(det, OVERLAP, out_dir)
    restored = restore(spark, data).select(*det.columns)
    assert restored.schema == det.schema
    assert _multiset(restored).exceptAll(_multiset(det)).count() == 0
    assert _multiset(det).exceptAll(_multiset(restored)).count() == 0
    dirs = sorted(os.path.basename(p) for p in glob.glob(f"{data}/block_id=*"))
    occupied = [r.block_id for r in spark.read.parquet(manifest).where("n_rows > 0").collect()]
    assert sorted(dirs) == sorted(f"block_id={b}" for b in occupied)


def test_write_blocks_keeps_all_columns(spark, sf001, out_dir):
    writes.write_blocks(spark, sf001, out_dir)
    written = spark.read.parquet(f"{latest_run(spark, out_dir)}/data")
    det = read_table(spark, sf001, DETECTIONS)
    assert set(det.columns) <= set(written.columns)
    assert written.where(~F.col("is_primary")).count() == 0
    assert _multiset(written.select(*det.columns)).exceptAll(_multiset(det)).count() == 0


def test_dedupe_keeps_one_full_row_per_id(spark, sf001, out_dir):
    ingest.dedupe_detections(spark, sf001, out_dir)
    deduped = spark.read.parquet(f"{latest_run(spark, out_dir)}/data")
    det = read_table(spark, sf001, DETECTIONS)
    assert deduped.columns == det.columns
    assert deduped.count() == det.select("sourceId").distinct().count()
    assert deduped.exceptAll(det.distinct()).count() == 0


def test_typed_table_has_declared_columns_in_order(spark, sf001, out_dir):
    lines.load_typed_detections(spark, sf001, out_dir)
    run = latest_run(spark, out_dir)
    typed = spark.read.parquet(f"{run}/typed")
    assert [(f.name, f.dataType) for f in typed.schema] == [(f.name, f.dataType) for f in SOURCE_SCHEMA]
    quarantine = spark.read.parquet(f"{run}/quarantine")
    assert set(quarantine.columns) == {"path", "value", "reason"} and quarantine.count() > 0


def test_rerun_replaces_result_without_removing_it(spark, sf0001, out_dir):
    first = writes.write_blocks(spark, sf0001, out_dir).count()
    run1 = latest_run(spark, out_dir)
    second = writes.write_blocks(spark, sf0001, out_dir).count()
    run2 = latest_run(spark, out_dir)
    assert first == second and run1 != run2 and run2 > run1
    assert os.path.isdir(run1.replace("file:", "")) and spark.read.parquet(f"{run1}/data").count() == first
    # a run that stopped before committing is never the current one
    os.makedirs(f"{out_dir}/run-99991231T000000-unfinished/data")
    assert latest_run(spark, out_dir) == run2


def test_csv_blocks_match_the_manifest(spark, sf001, out_dir):
    det = read_table(spark, sf001, DETECTIONS)
    data, manifest, _ = partition_catalog(det, OVERLAP, out_dir, fmt="csv")
    back = spark.read.option("nullValue", "NULL").csv(data)
    counts = {r.block_id: r["count"] for r in back.groupBy("block_id").count().collect()}
    want = {r.block_id: r.n_rows for r in spark.read.parquet(manifest).where("n_rows > 0").collect()}
    assert counts == want
    assert len(back.columns) == len(det.columns) + 2
