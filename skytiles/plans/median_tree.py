"""A layout of blocks of limited size for any crowding: a tree of cuts at the median.

A block with too many rows is cut where half of them lie on either side, across
the axis on which they spread more.  Blocks so large that a task shouldn't hold
their positions are cut level by level, with all medians of a level found by
counting.  The subtree below each smaller block is grown in one task.  The layout
is the table of cuts; rows find their blocks by walking down the tree in joins
with that table, so the work for a row grows with the depth, not with the crowd.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skytiles.operators.assign import checked_broadcast
from skytiles.plans.partition import DEFAULT_ROWS_PER_FILE, file_plan, write_partitioned
from skytiles.session import written

#: Positions of a block that one task takes.
LOCAL_ROWS = 1_000_000
#: Bin widths, in degrees, by which a median is narrowed down before values are counted singly.
BINS = (1e-3, 1e-7)
_CUTS = "node long, axis int, cut double"


def subtree_cuts(node: int, points: np.ndarray, limit: int) -> Iterator[tuple[int, int, float]]:
    """The cuts (node, axis, place) at and below a node that holds these points; the children of node i are 2i and 2i + 1."""
    spans = np.ptp(points, axis=0)
    if len(points) <= limit or not spans.any():
        return
    axis = int(spans[1] > spans[0])
    values = points[:, axis]
    middle = (len(values) - 1) // 2
    cut = np.partition(values, middle)[middle]
    if cut == values.max():
        cut = values[values < cut].max()
    yield node, axis, float(cut)
    lower = values <= cut
    yield from subtree_cuts(2 * node, points[lower], limit)
    yield from subtree_cuts(2 * node + 1, points[~lower], limit)


def _median_cuts(points: DataFrame, nodes: DataFrame) -> DataFrame:
    """The cuts of nodes (node, n, and their rows' spans), each at its rows' lower median, or below it if nothing lies above."""
    axis = F.when(F.col("y_hi") - F.col("y_lo") > F.col("x_hi") - F.col("x_lo"), 1).otherwise(0)
    middle = F.ceil(F.col("n") / 2)
    of_node = Window.partitionBy("node")
    values = points.join(nodes.select("node", axis.alias("axis")), "node").select("node", "axis", F.when(F.col("axis") == 0, F.col("x")).otherwise(F.col("y")).alias("v"))
    ranks, left = nodes.select("node", middle.alias("rank")), values
    for width in (*BINS, None):
        place = F.floor(F.col("v") / width) if width else F.col("v")
        counts = left.groupBy("node", place.alias("bin")).count()
        upto = F.sum("count").over(of_node.orderBy("bin"))
        held = counts.withColumn("upto", upto).join(ranks, "node").where((F.col("upto") >= F.col("rank")) & (F.col("upto") - F.col("count") < F.col("rank")))
        held = written(held.select("node", "bin", (F.col("rank") - F.col("upto") + F.col("count")).alias("rank")), "median-bins")
        ranks = held.select("node", "rank")
        left = left.withColumn("bin", place).join(held.select("node", "bin"), ["node", "bin"]).drop("bin")
    below = values.join(held.select("node", "bin"), "node").groupBy("node", "axis", "bin").agg(F.max("v").alias("top"), F.max(F.when(F.col("v") < F.col("bin"), F.col("v"))).alias("next"))
    return below.select("node", "axis", F.when(F.col("top") > F.col("bin"), F.col("bin")).otherwise(F.col("next")).alias("cut"))


def fit_cuts(points: DataFrame, limit: int, local_rows: int = LOCAL_ROWS) -> DataFrame:
    """The cuts (node, axis, cut) that leave at most ``limit`` of the ``points`` (x, y) in a block, unless all of its points coincide."""
    points = written(points.select(F.lit(1).cast("long").alias("node"), "x", "y"), "median-tree-points")
    cuts = points.sparkSession.createDataFrame([], _CUTS)
    while True:
        spans = [f(c).alias(f"{c}_{end}") for c in "xy" for f, end in ((F.min, "lo"), (F.max, "hi"))]
        nodes = written(points.groupBy("node").agg(F.count("*").alias("n"), *spans), "median-tree-nodes")
        large = nodes.where((F.col("n") > max(limit, local_rows)) & ((F.col("x_hi") > F.col("x_lo")) | (F.col("y_hi") > F.col("y_lo"))))
        if large.isEmpty():
            break
        level = written(_median_cuts(points, large), "median-cuts")
        cuts = cuts.unionByName(level)
        value = F.when(F.col("axis") == 0, F.col("x")).otherwise(F.col("y"))
        below = F.when(F.col("cut").isNull(), F.col("node")).otherwise(2 * F.col("node") + (value > F.col("cut")).cast("int"))
        points = written(points.join(checked_broadcast(level), "node", "left").select(below.alias("node"), "x", "y"), "median-tree-points")
    small = nodes.where((F.col("n") > limit) & (F.col("n") <= max(limit, local_rows))).select("node")

    def grow(block: pa.Table) -> pa.Table:
        xy = np.column_stack([block.column(c).to_numpy() for c in ("x", "y")])
        found = list(subtree_cuts(block.column("node")[0].as_py(), xy, limit))
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*found) if found else [()] * 3, (pa.int64(), pa.int32(), pa.float64()))], names=["node", "axis", "cut"])

    local = points.join(small, "node", "left_semi").groupBy("node").applyInArrow(grow, _CUTS)
    return written(cuts.unionByName(local), "median-tree")


def walk_down(rows: DataFrame, cuts: DataFrame, bounds: dict[str, float], margin: float) -> DataFrame:
    """One row per row and block whose rectangle, widened by ``margin``, holds its (x, y).

    Adds node, is_primary and the block's rectangle x_lo, x_hi, y_lo, y_hi;
    ``bounds`` is that of the whole tree.
    """
    rows = rows.withColumns({"node": F.lit(1).cast("long"), "is_primary": F.lit(True), **{c: F.lit(v) for c, v in bounds.items()}})
    top = cuts.agg(F.max("node")).first()[0] or 0
    kept = [c for c in rows.columns if c not in ("node", "is_primary", *bounds)]
    cut = F.col("_cut")
    for level in range(int(top).bit_length()):
        here = cuts.where(F.col("node").between(2**level, 2 ** (level + 1) - 1)).select("node", F.col("axis").alias("_axis"), F.col("cut").alias("_cut"))
        value = F.when(F.col("_axis") == 0, F.col("x")).otherwise(F.col("y"))
        stays = F.when(cut.isNull(), F.struct(F.col("node").alias("node"), F.col("is_primary").alias("is_primary")))
        lower = F.when(value <= cut + margin, F.struct((2 * F.col("node")).alias("node"), (F.col("is_primary") & (value <= cut)).alias("is_primary")))
        upper = F.when(value >= cut - margin, F.struct((2 * F.col("node") + 1).alias("node"), (F.col("is_primary") & (value > cut)).alias("is_primary")))
        went = rows.join(checked_broadcast(here), "node", "left").withColumn("_to", F.explode(F.array_compact(F.array(stays, lower, upper))))
        is_upper = F.col("_to.node") % 2 == 1
        edges = {
            f"{axis}_{end}": F.when((F.col("_axis") == k) & (is_upper if end == "lo" else ~is_upper), cut).otherwise(F.col(f"{axis}_{end}"))
            for k, axis in enumerate("xy") for end in ("lo", "hi")
        }
        rows = went.select(*kept, "_to.node", "_to.is_primary", *(e.alias(c) for c, e in edges.items()))
    return rows


def partition_by_medians(df: DataFrame, out_dir: str, cap: int, margin: float, least_blocks: int = 40, local_rows: int = LOCAL_ROWS) -> tuple[str, str]:
    """Write ``df`` (with finite x and y) in blocks of a median tree under ``out_dir``; returns its (data path, manifest path).

    A block holds at most ``cap`` rows, or one in ``least_blocks`` of them if that
    is less, besides copies of the rows within ``margin`` of it.  The manifest has
    each block's rectangle, rows and rows without copies, and whether these exceed
    the limit, which happens only where all of them coincide.
    """
    edges = {f"{axis}_{end}": f(axis) for axis in "xy" for end, f in (("lo", F.min), ("hi", F.max))}
    found = df.agg(F.count("*").alias("n"), *(e.alias(c) for c, e in edges.items())).first().asDict()
    n = found.pop("n")
    limit = min(cap, -(-n // least_blocks))
    cuts = fit_cuts(df.select("x", "y"), limit, local_rows)
    walked = walk_down(df.select("x", "y"), cuts, found, margin)
    counts = walked.groupBy("node", *edges).agg(F.count("*").alias("n_rows"), F.count_if("is_primary").alias("n_primary"))
    number = (F.row_number().over(Window.orderBy("node")) - 1).alias("block_id")
    manifest_path = f"{out_dir}/manifest"
    counts.select(number, "*", (F.col("n_primary") > limit).alias("over_cap")).write.mode("errorifexists").parquet(manifest_path)
    manifest = df.sparkSession.read.parquet(manifest_path)
    payload = [c for c in df.columns if c not in ("x", "y")]
    rows = walk_down(df, cuts, found, margin).join(checked_broadcast(manifest.select("node", "block_id")), "node")
    plan_rows = file_plan(manifest, DEFAULT_ROWS_PER_FILE).collect()
    return write_partitioned(rows.select(*payload, "block_id", "is_primary"), plan_rows, out_dir, salt_cols=payload), manifest_path
