"""Comparing stored versions against plain counting of rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from skytiles.plans import comparison
from skytiles.plans.comparison import compare_versions, fingerprint_layout
from skytiles.plans.partition import PartitionSpec, partition_catalog
from skytiles.plans.revisions import revise_blocks
from skytiles.plans.versions import commit, new_run

SCHEMA = "id long, ra double, decl double, a double, b double"


def _store(spark, rows, out):
    run = new_run(out)
    partition_catalog(spark.createDataFrame(rows, SCHEMA), PartitionSpec(), run)
    commit(spark, run)
    return fingerprint_layout(spark, out)


def _counts(rows):
    return {b: (r.n_first, r.n_second, r.n_removed, r.n_added) for r in rows for b in [r.block_id]}


def test_versions_are_compared_row_by_row(spark, out_dir):
    nan = float("nan")
    corners = [(90, 0.0, 0.0, 1.0, 1.0), (91, 40.0, 10.0, 1.0, 1.0)]
    first = corners + [(1, 5.0, 0.5, None, 5.0), (1, 5.0, 0.5, None, 5.0), (1, 5.0, 0.5, None, 5.0), (2, 5.0, 0.5, nan, None), (3, 15.0, 0.5, 1.0, nan), (4, 25.0, 9.5, 0.0, 1.0)]
    second = corners + [(3, 15.0, 0.5, 1.0, nan), (1, 5.0, 0.5, 5.0, None), (1, 5.0, 0.5, None, 5.0), (2, 5.0, 0.5, nan, None), (5, 35.0, 0.5, 1.0, 1.0)]
    a, b = _store(spark, first, f"{out_dir}/a"), _store(spark, second[::-1], f"{out_dir}/b")
    found = _counts(compare_versions(spark, a, b).collect())
    block = lambda r: min(3, int(r[1] / 10)) * 10 + min(9, max(0, -(-r[2] // 1) - 1 if r[2] else 0))
    key = lambda r: (int(block(r)), str(r))
    one, two = Counter(map(key, first)), Counter(map(key, second))
    expected = {}
    for number in {k[0] for k in one | two}:
        pick = lambda c: sum(n for k, n in c.items() if k[0] == number)
        expected[number] = (pick(one), pick(two), pick(one - two), pick(two - one))
    assert found == expected
    assert _counts(compare_versions(spark, b, a).collect()) == {k: (n, m, y, x) for k, (m, n, x, y) in expected.items()}


def test_only_changed_blocks_are_read(spark, out_dir, monkeypatch):
    rows = [(i, float(i % 40), float(i % 10), 1.0, 1.0) for i in range(400)]
    first = _store(spark, rows, out_dir)
    revise_blocks(spark, out_dir, F.col("id") == 7, lambda r: r.where("id <> 7"))
    read = []
    real = comparison._hashed

    def watched(spark, version, blocks):
        read.append(blocks.count())
        return real(spark, version, blocks)

    monkeypatch.setattr(comparison, "_hashed", watched)
    second = fingerprint_layout(spark, out_dir)
    found = compare_versions(spark, first, second).collect()
    assert read == [1, 1, 1]
    assert sorted(r.n_removed for r in found)[-2:] == [0, 1] and not any(r.n_added for r in found)
    assert fingerprint_layout(spark, out_dir) == second, "nothing is left to do"


def test_other_blocks_directories_are_not_scanned(spark, out_dir):
    """Each scan of stored rows picks its directories by the blocks to be compared, also after a revision."""
    rows = [(i, float(i % 40), float(i % 10), 1.0, 1.0) for i in range(400)]
    first = _store(spark, rows, out_dir)
    revise_blocks(spark, out_dir, F.col("id") == 7, lambda r: r.where("id <> 7"))
    plan = compare_versions(spark, first, fingerprint_layout(spark, out_dir))._jdf.queryExecution().optimizedPlan().toString().splitlines()
    stored = [line for line in plan if "Relation [" in line and "is_primary#" in line]
    pruned = [line for line in plan if "Filter" in line and "dynamicpruning#" in line]
    assert len(stored) == len(pruned) == 3
