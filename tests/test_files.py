"""Partitioning real landing files in a folder, from Python and from the command line.

The landing lines are made up for the test.
"""

from __future__ import annotations

import os

import pytest

from skytiles.__main__ import main
from skytiles.jobs.writes import partition_files
from skytiles.plans.partition import OVERLAP, spec_for_size
from skytiles.plans.versions import latest_run
from skytiles.sources.landing import read_landing
from tests.test_landing import source_line


def _landing(root: str) -> list[str]:
    good = [source_line(sourceId=i, ra=f"{350 + i * 0.5}", decl=f"{-3 + i * 0.25}") for i in range(20)]
    os.makedirs(f"{root}/mjd=51100/resent")
    with open(f"{root}/mjd=51100/batch-0.csv", "w") as f:
        f.write("\n".join(good[:10] + ["", "1,2,3"]) + "\n")
    with open(f"{root}/mjd=51100/resent/batch-1.csv", "w", newline="") as f:
        f.write("".join(line + "\r\n" for line in good[10:]))
    with open(f"{root}/mjd=51100/batch-2.csv.inprogress", "w") as f:
        f.write(good[0] + "\n")
    with open(f"{root}/mjd=51100/batch-3.csv.bak", "w") as f:
        f.write(good[1] + "\n")
    return good


def test_read_landing_only_csv(spark, out_dir):
    _landing(f"{out_dir}/landing")
    lines = read_landing(spark, f"{out_dir}/landing").collect()
    assert {os.path.basename(r.path) for r in lines} == {"batch-0.csv", "batch-1.csv"}
    assert all(r.modified is not None for r in lines)


def test_partition_files_round_trip(spark, out_dir):
    good = _landing(f"{out_dir}/landing")
    data, manifest = partition_files(spark, f"{out_dir}/landing", f"{out_dir}/result", OVERLAP)
    rows = spark.read.parquet(data)
    assert sorted(r.value for r in rows.where("is_primary").collect()) == sorted(good)
    quarantine = spark.read.parquet(f"{latest_run(spark, out_dir + '/result')}/quarantine").collect()
    assert [r.reason for r in quarantine] == ["field_count"]
    assert spark.read.parquet(manifest).count() == 40
    with pytest.raises(ValueError):
        partition_files(spark, f"{out_dir}/landing", f"{out_dir}/strict", OVERLAP, on_invalid="error")


def test_spec_for_size():
    spec = spec_for_size(5000, 128, margin=0.05)
    assert (spec.cols, spec.rows, spec.margin) == (4, 10, 0.05)


def test_command_line(spark, out_dir, capsys):
    _landing(f"{out_dir}/landing")
    assert main(["partition", f"{out_dir}/landing", f"{out_dir}/cli", "--frame", "legacy", "--margin", "0.05"]) == 0
    assert "manifest:" in capsys.readouterr().out
    assert spark.read.parquet(f"{latest_run(spark, out_dir + '/cli')}/data").where("is_primary").count() == 20
    assert main(["list"]) == 0
    assert "partition_adaptive" in capsys.readouterr().out


def test_landing_stream_ingests_files_as_they_arrive(spark, out_dir):
    from pyspark.sql import functions as F

    from skytiles.sources.schemas import SOURCE
    from skytiles.plans.ingest import landed_rows
    from skytiles.streaming.streams import ingest_stream, landing_stream

    good = _landing(f"{out_dir}/landing")
    catalog = spark.createDataFrame([(3,)], "sourceId bigint")
    ingest_stream(landing_stream(spark, f"{out_dir}/landing", max_files=1), SOURCE, f"{out_dir}/catalog", f"{out_dir}/ck")
    got = sorted(r.sourceId for r in landed_rows(spark, f"{out_dir}/catalog", SOURCE, catalog).collect())
    assert got == [i for i in range(20) if i != 3]
    quarantined = spark.read.parquet(f"{out_dir}/catalog/quarantine").where(F.col("reason").isNotNull())
    assert [r.reason for r in quarantined.collect()] == ["field_count"]
