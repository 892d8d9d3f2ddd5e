"""Changing stored blocks: only those concerned are written again, and a stopped run changes nothing."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from skytiles.jobs.ingest import append_to_layout
from skytiles.jobs.writes import DEEP_EXPOSURE, box_search, withdraw_exposure
from skytiles.plans import revisions
from skytiles.plans.partition import layout_rows, open_layout, partition_catalog, OVERLAP, UNIFORM
from skytiles.plans.versions import commit, new_run
from skytiles.sources.tables import DETECTIONS, read_table


def _files(folder):
    return {f: os.path.getmtime(f) for f in glob.glob(f"{folder}/run-*/**/*.parquet", recursive=True)}


def _stored(spark, out):
    return sorted(map(tuple, layout_rows(spark, *open_layout(spark, out)).select("sourceId", "block_id", "is_primary").collect()))


def _store(spark, folder, out, spec=OVERLAP):
    run = new_run(out)
    partition_catalog(read_table(spark, folder, DETECTIONS), spec, run)
    commit(spark, run)


def test_withdrawal_writes_only_touched_blocks(spark, sf0001, out_dir):
    _store(spark, sf0001, out_dir)
    before, files = layout_rows(spark, *open_layout(spark, out_dir)).select("sourceId", "block_id", "is_primary", "scienceCcdExposureId").collect(), _files(out_dir)
    touched = {r.block_id for r in before if r.scienceCcdExposureId == DEEP_EXPOSURE}
    expected = sorted(tuple(r)[:3] for r in before if r.scienceCcdExposureId != DEEP_EXPOSURE)
    assert 0 < len(touched) < len({r.block_id for r in before})
    assert sorted(map(tuple, withdraw_exposure(spark, sf0001, out_dir).collect())) == expected
    after = _files(out_dir)
    assert files.items() <= after.items(), "stored files stay as they are"
    new_blocks = {int(f.split("block_id=")[1].split("/")[0]) for f in after.keys() - files.keys() if "block_id=" in f}
    assert new_blocks <= touched
    manifest = {r.block_id: r for r in spark.read.parquet(open_layout(spark, out_dir)[1]).collect()}
    for block in manifest:
        rows = [r for r in expected if r[1] == block]
        assert (manifest[block].n_rows, manifest[block].n_primary) == (len(rows), sum(r[2] for r in rows))
        assert (manifest[block].revision is not None) == (block in touched)
    assert sorted(map(tuple, withdraw_exposure(spark, sf0001, out_dir).collect())) == expected
    assert _files(out_dir) == after, "withdrawing it again changes nothing"
    found = box_search(spark, sf0001, ((0.0, 360.0, True),), (-90.0, 90.0), out_dir)
    assert found.count() == sum(r[2] for r in expected), "searches see the revision"


def test_stop_before_the_commit_changes_nothing(spark, sf0001, out_dir, monkeypatch):
    _store(spark, sf0001, out_dir)
    before = _stored(spark, out_dir)

    def stop(*_):
        raise InterruptedError

    monkeypatch.setattr(revisions, "commit_revision", stop)
    with pytest.raises(InterruptedError):
        withdraw_exposure(spark, sf0001, out_dir)
    assert _stored(spark, out_dir) == before
    monkeypatch.undo()
    assert len(withdraw_exposure(spark, sf0001, out_dir).collect()) < len(before)


def test_all_rows_of_a_block_can_go(spark, sf0001, out_dir):
    _store(spark, sf0001, out_dir)
    block = _stored(spark, out_dir)[0][1]
    assert revisions.revise_blocks(spark, out_dir, F.col("block_id") == block, lambda rows: rows.limit(0)) == 1
    assert block not in {r[1] for r in _stored(spark, out_dir)}


def test_new_rows_join_revised_blocks(spark, sf0001, out_dir):
    _store(spark, sf0001, out_dir, UNIFORM)
    withdraw_exposure(spark, sf0001, out_dir)
    before = _stored(spark, out_dir)
    added = append_to_layout(spark, sf0001, out_dir).collect()
    after = _stored(spark, out_dir)
    assert len(added) > 10 and sorted(before + [(r.sourceId, r.block_id, True) for r in added]) == after
    blocks = {r.block_id: r for r in spark.read.parquet(open_layout(spark, out_dir)[1]).collect()}
    rows = {r.sourceId: r for r in layout_rows(spark, *open_layout(spark, out_dir)).select("sourceId", "ra", "decl").collect()}
    for r in added:
        b = blocks[r.block_id]
        assert b.x_lo <= rows[r.sourceId].ra <= b.x_hi and b.y_lo <= rows[r.sourceId].decl <= b.y_hi
    assert append_to_layout(spark, sf0001, out_dir).count() == 0


def test_no_rows_are_appended_to_a_layout_with_border_copies(spark, sf0001, out_dir):
    _store(spark, sf0001, out_dir)
    with pytest.raises(ValueError, match="border copies"):
        append_to_layout(spark, sf0001, out_dir)
