"""Saved text manifests: parsing with dirt, checks, balance and reuse of a layout."""

from __future__ import annotations

import pytest
from skytiles.operators.assign import assign_rectangles, match_rectangles
from skytiles.plans.manifest_text import manifest_lines

# Made-up manifests in the sectioned text form, with the usual dirt.
GOOD = ["Size Of Map, 3", "Number of rows,3", "Number of Cols,1", "Coordinates of Blocks : ",
        "block number, min_ra,max_ra,min_decl,max_decl  ", "0,0.0,1.0,0.0,1.0", "1,0.0,1.0,1.0,2.0\r",
        "2,0.0,1.0,2.0,3.0", "block number,nbLines", "2,10", "0,5", "", "1"]
BAD = ["Size Of Map, 4", "0,0.0,1.0,0.0,1.0", "1,0.0,1.0,1.0,2.0", "block number,nbLines", "0,3", "7,2"]
STRAY = ["1"]


def _lines(spark):
    rows = [("m/good", v) for v in GOOD] + [("m/bad", v) for v in BAD] + [("m/stray", v) for v in STRAY]
    return spark.createDataFrame(rows, "path string, value string")


def test_rectangle_matching_lowest_id_and_misses(spark):
    rects = spark.createDataFrame([(5, 0.0, 2.0, 0.0, 2.0), (3, 1.0, 3.0, 1.0, 3.0), (9, 10.0, 11.0, 10.0, 11.0)],
                                  "block_id int, x_lo double, x_hi double, y_lo double, y_hi double")
    pts = spark.createDataFrame([(0, 0.5, 0.5), (1, 1.5, 1.5), (2, 2.5, 2.5), (3, 5.0, 5.0), (4, 11.0, 11.0),
                                 (5, None, 1.0)], "id int, x double, y double")
    got = {r.id: r.block_id for r in assign_rectangles(pts, rects).collect()}
    assert got == {0: 5, 1: 3, 2: 3, 3: None, 4: 9, 5: None}
    multi = {r.id: len(r.matches) for r in match_rectangles(pts, rects).collect()}
    assert multi[1] == 2 and multi[3] == 0


def _saved(spark, out_dir):
    """Two saved blocks side by side with margins of 0.5, and detections near their common edge."""
    lines = ["Size Of Map, 2", "Number of rows,1", "Number of Cols,2", "0,0.0,10.0,0.0,10.0", "1,10.0,20.0,0.0,10.0", "block number,nbLines", "0,30", "1,10"]
    rows = [(f"runs/2020-{name}/properties/part-00000", v) for name in ("overlap", "uniform") for v in lines]
    spark.createDataFrame(rows, "path string, value string").write.parquet(f"{out_dir}/manifest_lines.parquet")
    spots = [1.0, 9.4, 9.6, 10.4, 10.6, 15.0]
    spark.createDataFrame([(i, x, 5.0) for i, x in enumerate(spots)], "sourceId long, ra double, decl double").write.parquet(f"{out_dir}/detections.parquet")
    return out_dir
