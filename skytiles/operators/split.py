"""Splitting overloaded blocks into strips, and giving the strips ids.

All of this runs on the block table (one row per block, thousands at most),
joined with the count table.  Catalog rows are touched only to recount.

A layout table has one row per block:
``block_id, base_id, parent_id, piece, pieces, x_lo, x_hi, y_lo, y_hi, cell_x_lo``
where ``base_id`` is the grid cell the block lies in and ``cell_x_lo`` that
cell's left edge (needed to pick the primary copy on a shared edge).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytiles.operators.grid import Grid
from skytiles.session import reliable_checkpoint

LAYOUT_SCHEMA = ("block_id int, base_id int, parent_id int, piece int, pieces int, "
                 "x_lo double, x_hi double, y_lo double, y_hi double, cell_x_lo double")
LAYOUT_COLUMNS = [c.split()[0] for c in LAYOUT_SCHEMA.split(", ")]


def grid_layout(spark: SparkSession, grid: Grid) -> DataFrame:
    """The regular grid as a layout table: each block is its own cell, one piece."""
    rows = [(bid, bid, bid, 0, 1, x0, x1, y0, y1, x0) for bid, _i, _j, x0, x1, y0, y1 in grid.rectangles()]
    return spark.createDataFrame(rows, LAYOUT_SCHEMA)


def materialize(layout: DataFrame) -> DataFrame:
    """The block table read back from the checkpoint folder, cutting its lineage between rounds."""
    return reliable_checkpoint(layout.select(*LAYOUT_COLUMNS))


def pieces_expr(n_rows, cap: int, rounding: str):
    if rounding == "floor":
        return F.floor(n_rows / F.lit(cap)).cast("int")
    if rounding == "ceil":
        return F.ceil(n_rows / F.lit(cap)).cast("int")
    raise ValueError("rounding must be 'floor' or 'ceil'")


def split_layout(layout: DataFrame, counts: DataFrame, cap: int, rounding: str = "floor",
                 min_width: float | None = None, max_pieces: int | None = None) -> DataFrame:
    """Drop empty blocks and cut each block with more than ``cap`` rows into strips along x.

    Strip k of a block cut in p pieces spans ``x_lo + k*w`` to
    ``x_lo + (k+1)*w`` with ``w = (x_hi - x_lo) / p``, the last ending exactly
    at ``x_hi``; y ranges are kept.  With ``min_width``, a block whose strips
    would be narrower stays whole; with ``max_pieces``, none is cut in more.  Returns the layout with ``parent_id``
    (the block cut), ``piece``, ``pieces`` and ``split`` (whether it was cut);
    ``block_id`` is left null on new strips until they are numbered.
    """
    joined = layout.drop("parent_id", "piece", "pieces").join(counts.select("block_id", "n_rows"), "block_id")
    p = F.when(F.col("n_rows") > cap, F.greatest(pieces_expr(F.col("n_rows"), cap, rounding), F.lit(1))) \
        .otherwise(F.lit(1))
    if max_pieces is not None:
        p = F.least(p, F.lit(max_pieces))
    if min_width is not None:
        p = F.when((F.col("x_hi") - F.col("x_lo")) / p < F.lit(min_width), F.lit(1)).otherwise(p)
    cut = (joined.withColumn("pieces", p)
                 .withColumn("split", F.col("n_rows") > cap)
                 .withColumn("split", F.col("split") & ~((F.col("pieces") == 1) & F.lit(min_width is not None)))
                 .withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
                 .withColumn("_w", (F.col("x_hi") - F.col("x_lo")) / F.col("pieces")))
    new_lo = F.col("x_lo") + F.col("piece").cast("double") * F.col("_w")
    new_hi = F.when(F.col("piece") == F.col("pieces") - 1, F.col("x_hi")) \
        .otherwise(F.col("x_lo") + (F.col("piece") + 1).cast("double") * F.col("_w"))
    return (cut.withColumn("parent_id", F.col("block_id"))
               .withColumn("block_id", F.when(~F.col("split"), F.col("block_id")))
               .withColumns({"x_lo": new_lo, "x_hi": new_hi})
               .select("block_id", "base_id", "parent_id", "piece", "pieces", "x_lo", "x_hi",
                       "y_lo", "y_hi", "cell_x_lo", "split"))


def number_strips(split: DataFrame) -> DataFrame:
    """Give strips ids: untouched blocks keep theirs; the r-th strip by (parent_id, x_lo)
    takes the r-th smallest non-negative id that no untouched block holds.

    Ids of empty and split blocks are therefore reused first.  The two
    windows run over the block table only.
    """
    spark = split.sparkSession
    kept = split.where(~F.col("split"))
    strips = split.where(F.col("split"))
    n_total = split.count()
    free = (spark.range(n_total).select(F.col("id").cast("int").alias("block_id"))
                 .join(kept.select("block_id"), "block_id", "left_anti")
                 .withColumn("_rank", F.row_number().over(Window.orderBy("block_id"))))
    ranked = strips.drop("block_id").withColumn(
        "_rank", F.row_number().over(Window.orderBy("parent_id", "x_lo", "piece")))
    numbered = ranked.join(free, "_rank").drop("_rank")
    return kept.unionByName(numbered).drop("split")
