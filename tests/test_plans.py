"""Physical plans: no Python evaluation, no nested-loop joins over catalog rows, filters at the scan."""

from __future__ import annotations

import pytest

from skytiles.jobs import grids, search, splitting
from skytiles.plans.partition import OVERLAP, layout_copies
from skytiles.sources.tables import DETECTIONS, read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct")


@pytest.mark.parametrize("job", [grids.block_counts, grids.overlap_counts, grids.frame_overlap_counts,
                                 splitting.adaptive_counts,
                                 search.neighbour_pairs, search.crossmatch_detections, search.cone_search])
def test_no_python_and_no_nested_loops(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    for op in FORBIDDEN:
        assert op not in plan, op


def test_counts_read_only_positions(spark, sf0001):
    plan = plan_of(grids.block_counts(spark, sf0001))
    assert "ReadSchema: struct<ra:double,decl:double>" in plan


def test_cone_filters_reach_the_scan(spark, sf0001):
    plan = plan_of(search.cone_search(spark, sf0001))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(decl,1.8299" in plan


def test_assignment_has_no_shuffle(spark, sf0001):
    det = read_table(spark, sf0001, DETECTIONS)
    part = layout_copies(det, OVERLAP)
    assert "Exchange" not in plan_of(part.copies)


def test_payload_write_has_one_shuffle(spark, sf0001, out_dir):
    from skytiles.plans.partition import FILES_PER_TASK, file_plan, place_rows
    det = read_table(spark, sf0001, DETECTIONS)
    part = layout_copies(det, OVERLAP)
    part.manifest.write.parquet(f"{out_dir}/m")
    plan_rows = file_plan(spark.read.parquet(f"{out_dir}/m"), 50).collect()
    placed = place_rows(part.copies.select(*det.columns, "block_id", "is_primary"), plan_rows, 50, ["sourceId"])
    plan = plan_of(placed)
    assert plan.count("Exchange ") - plan.count("BroadcastExchange") == 1
    assert placed.rdd.getNumPartitions() == -(-sum(r.n_files for r in plan_rows) // FILES_PER_TASK)
