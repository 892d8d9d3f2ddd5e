"""Assigning rows to blocks.

On a regular grid a row's block is computed from its position alone: a few
arithmetic expressions per row, no join and no shuffle.  Margin copies are
an ``explode`` of the 1, 2 or 4 padded cells that hold the row.

Irregular layouts (after splitting, or read back from a saved manifest) are
matched with an equi-join on a cell key plus a residual range test, never a
nested-loop join over catalog rows.  The block table is broadcast only when
its size has been checked; beyond the limit the join shuffles on the key.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytiles.functions.cells import Axis
from skytiles.operators.grid import Grid

# Largest block table that is broadcast to every task; larger ones are joined by shuffle.
MAX_BROADCAST_BLOCKS = 1_000_000
ON_MISS = ("null", "zero", "error")


def base_block(grid: Grid, x: Column, y: Column, kx: Column | None = None, ky: Column | None = None) -> Column:
    """Lowest block id whose closed rectangle holds (x, y); null outside the grid."""
    i = grid.x.index(x, kx)
    j = grid.y.index(y, ky)
    return (i * F.lit(grid.rows) + j).cast("int")


def with_raw_cells(df: DataFrame, grid: Grid, x: str, y: str) -> DataFrame:
    """Add the floor cell of each axis as columns, computed once per row."""
    return df.withColumns({"_kx": grid.x.raw_index(F.col(x)), "_ky": grid.y.raw_index(F.col(y))})


def _apply_on_miss(df: DataFrame, col: str, on_miss: str) -> DataFrame:
    if on_miss not in ON_MISS:
        raise ValueError(f"on_miss must be one of {ON_MISS}")
    if on_miss == "zero":
        return df.withColumn(col, F.coalesce(F.col(col), F.lit(0)))
    if on_miss == "error":
        return df.withColumn(col, F.coalesce(
            F.col(col), F.raise_error(F.lit("row outside every block of the layout")).cast("int")))
    return df


def padded_cells(grid: Grid, x: Column, y: Column) -> Column:
    """Array of the grid cells (base block ids) whose widened rectangle holds (x, y)."""
    ii = grid.x.padded_cells(x, grid.margin_x)
    jj = grid.y.padded_cells(y, grid.margin_y)
    return F.flatten(F.transform(ii, lambda i: F.transform(jj, lambda j: (i * F.lit(grid.rows) + j).cast("int"))))


def assign_block(df: DataFrame, grid: Grid, x: str = "x", y: str = "y", on_miss: str = "null") -> DataFrame:
    """Add ``block_id``: each row's single block (the lower one on shared edges)."""
    out = (with_raw_cells(df, grid, x, y)
           .withColumn("block_id", base_block(grid, F.col(x), F.col(y), F.col("_kx"), F.col("_ky")))
           .drop("_kx", "_ky"))
    return _apply_on_miss(out, "block_id", on_miss)


def assign_overlap(df: DataFrame, grid: Grid, x: str = "x", y: str = "y") -> DataFrame:
    """One row per (row, block whose widened rectangle holds it), with ``is_primary``.

    ``is_primary`` is true for the copy in the row's base block, so every row
    inside the grid has exactly one primary copy.  Rows with a null position
    produce no copy, because no cell holds them.

    The cells are exploded as they are worked out, with no filter on them or on
    the position: Spark moves such filters down to the input, where each use of
    x or y parses and transforms a raw line's position anew.
    """
    cx, cy = F.col(x), F.col(y)
    kx, ky = F.col("_kx"), F.col("_ky")
    base_i, base_j = grid.x.index(cx, kx), grid.y.index(cy, ky)
    ii = grid.x.padded_cells(cx, grid.margin_x, kx)
    jj = grid.y.padded_cells(cy, grid.margin_y, ky)
    return (with_raw_cells(df, grid, x, y)
              .withColumns({"_bi": base_i, "_bj": base_j})
              .withColumn("_i", F.explode(ii))
              .withColumn("_j", F.explode(jj))
              .withColumn("block_id", (F.col("_i") * F.lit(grid.rows) + F.col("_j")).cast("int"))
              .withColumn("is_primary", F.coalesce((F.col("_i") == F.col("_bi")) & (F.col("_j") == F.col("_bj")),
                                                   F.lit(False)))
              .drop("_kx", "_ky", "_bi", "_bj", "_i", "_j"))


def assign(df: DataFrame, grid: Grid, x: str = "x", y: str = "y") -> DataFrame:
    """Single assignment without a margin, copies with one."""
    if grid.margin is None:
        return assign_block(df, grid, x, y).withColumn("is_primary", F.col("block_id").isNotNull())
    return assign_overlap(df, grid, x, y)


def checked_broadcast(blocks: DataFrame, limit: int = MAX_BROADCAST_BLOCKS) -> DataFrame:
    """Broadcast a block table only after counting it; over ``limit`` leave it to a shuffle join."""
    n = blocks.count()
    return F.broadcast(blocks) if n <= limit else blocks


def _x_buckets(grid: Grid) -> Axis:
    """Buckets along x one margin wide (a twentieth of a cell at 5%), the join key of strips."""
    width = grid.margin_x if grid.margin_x > 0 else grid.x.width / 20.0
    n = max(1, int(math.ceil((grid.x.hi - grid.x.lo) / width)) if width > 0 else 1)
    return Axis(grid.x.lo, grid.x.lo + n * width, n) if width > 0 else Axis(grid.x.lo, grid.x.lo, 1)


def assign_layout(df: DataFrame, grid: Grid, layout: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Copies of rows into an irregular layout derived from ``grid`` by splitting.

    ``layout`` has one row per block: block_id, base_id (the grid cell it lies
    in), x_lo, x_hi, y_lo, y_hi and cell_x_lo (its cell's left edge).  Blocks
    of one cell share the cell's y range and tile its x range, and their
    margins are the base cell's.

    The join key is (cell, x bucket): buckets are one margin wide, each block
    is registered in the buckets its widened x range covers (plus one of
    slack on each side), and each row looks up the cells its widened position
    reaches and its own bucket.  However finely a crowded cell is cut, a row
    meets only the few strips that can hold it, never all strips of its cell.
    The primary copy is the block of the row's own cell whose unwidened x
    range holds it, the lower one on a shared edge: a per-row test, so no
    shuffle is needed to pick it.
    """
    cx, cy = F.col(x), F.col(y)
    mx = grid.margin_x
    xb = _x_buckets(grid)
    kx, ky = F.col("_kx"), F.col("_ky")
    keyed = (with_raw_cells(df.where(cx.isNotNull() & cy.isNotNull()), grid, x, y)
               .withColumns({"_base": base_block(grid, cx, cy, kx, ky),
                             "_ii": grid.x.padded_cells(cx, grid.margin_x, kx),
                             "_jj": grid.y.padded_cells(cy, grid.margin_y, ky),
                             "_xb": xb.raw_index(cx)})
               .withColumn("_i", F.explode("_ii"))
               .withColumn("_j", F.explode("_jj"))
               .withColumn("_cell", (F.col("_i") * F.lit(grid.rows) + F.col("_j")).cast("int"))
               .drop("_kx", "_ky", "_ii", "_jj", "_i", "_j"))
    blocks = (layout.select(F.col("block_id").alias("_block_id"), F.col("base_id").alias("_cell"),
                            F.col("x_lo").alias("_x_lo"), F.col("x_hi").alias("_x_hi"),
                            F.col("y_lo").alias("_y_lo"), F.col("y_hi").alias("_y_hi"),
                            F.col("cell_x_lo").alias("_cell_x_lo"))
              .withColumn("_xb", F.explode(F.sequence(
                  F.greatest(xb.raw_index(F.col("_x_lo") - F.lit(mx)) - 1, F.lit(0)),
                  F.least(xb.raw_index(F.col("_x_hi") + F.lit(mx)) + 1, F.lit(xb.cells - 1))))))
    joined = keyed.join(checked_broadcast(blocks), ["_cell", "_xb"])
    joined = joined.where((cx >= F.col("_x_lo") - F.lit(mx)) & (cx <= F.col("_x_hi") + F.lit(mx)))
    holds = ((F.col("_x_lo") < cx) | ((cx == F.col("_x_lo")) & (F.col("_x_lo") == F.col("_cell_x_lo")))) \
        & (cx <= F.col("_x_hi"))
    primary = F.coalesce((F.col("_cell") == F.col("_base")) & holds, F.lit(False))
    return (joined.withColumn("is_primary", primary)
                  .withColumnsRenamed({"_block_id": "block_id", "_x_lo": "x_lo", "_x_hi": "x_hi",
                                       "_y_lo": "y_lo", "_y_hi": "y_hi"})
                  .drop("_cell", "_xb", "_base", "_cell_x_lo"))


# ---------------------------------------------------------------------------
# Saved layouts: arbitrary rectangles, indexed by a coarse bucket grid.
# ---------------------------------------------------------------------------

def match_rectangles(df: DataFrame, rects: DataFrame, x: str = "x", y: str = "y",
                     extra: tuple[str, ...] = ()) -> DataFrame:
    """Add ``matches``: the closed rectangles (block_id, x_lo, x_hi, y_lo, y_hi, *extra) holding each row.

    The rectangles are registered in every cell of a coarse index grid over
    their union, with one cell of slack so rounding never loses a match.  The
    rectangles of one index cell travel as one array sorted by block_id; each
    row finds its index cell by an equi-join and filters that array with a
    higher-order function.  Every input row is kept, and picking the lowest id
    or counting matches needs no shuffle.  ``extra`` columns (such as a layout
    id when several layouts are matched in one pass) ride along in the struct.
    """
    rect_cols = ["block_id", "x_lo", "x_hi", "y_lo", "y_hi", *extra]
    rects = rects.select(F.col("block_id").cast("int"),
                         *[F.col(c).cast("double") for c in ("x_lo", "x_hi", "y_lo", "y_hi")], *extra)
    rect_type = T.ArrayType(T.StructType([rects.schema[c] for c in rect_cols]))
    b = rects.agg(F.min("x_lo").alias("a"), F.max("x_hi").alias("b"), F.min("y_lo").alias("c"),
                  F.max("y_hi").alias("d"), F.count(F.lit(1)).alias("n")).first()
    if b is None or b["n"] == 0 or b["a"] is None:
        return df.withColumn("matches", F.array().cast(rect_type))
    buckets = max(4, min(1024, math.ceil(2 * math.sqrt(b["n"]))))
    ax = Axis(float(b["a"]), max(float(b["b"]), float(b["a"])), buckets)
    ay = Axis(float(b["c"]), max(float(b["d"]), float(b["c"])), buckets)
    indexed = (rects
               .withColumn("_bi", F.explode(F.sequence(F.greatest(ax.raw_index(F.col("x_lo")) - 1, F.lit(0)),
                                                       F.least(ax.raw_index(F.col("x_hi")) + 1, F.lit(ax.cells - 1)))))
               .withColumn("_bj", F.explode(F.sequence(F.greatest(ay.raw_index(F.col("y_lo")) - 1, F.lit(0)),
                                                       F.least(ay.raw_index(F.col("y_hi")) + 1, F.lit(ay.cells - 1)))))
               .groupBy((F.col("_bi") * F.lit(buckets) + F.col("_bj")).alias("_bkey"))
               .agg(F.sort_array(F.collect_list(F.struct(*rect_cols))).alias("_rects")))
    cx, cy = F.col(x), F.col(y)
    keyed = df.withColumn("_bkey", ax.raw_index(cx) * F.lit(buckets) + ay.raw_index(cy))
    joined = keyed.join(checked_broadcast(indexed), "_bkey", "left")
    hits = F.filter(F.coalesce(F.col("_rects"), F.array().cast(rect_type)),
                    lambda r: (cx >= r["x_lo"]) & (cx <= r["x_hi"]) & (cy >= r["y_lo"]) & (cy <= r["y_hi"]))
    return joined.withColumn("matches", hits).drop("_bkey", "_rects")


def assign_rectangles(df: DataFrame, rects: DataFrame, x: str = "x", y: str = "y", on_miss: str = "null") -> DataFrame:
    """Add ``block_id``: the lowest id among the rectangles holding the row, null if none."""
    out = match_rectangles(df, rects, x, y)
    out = out.withColumn("block_id", F.get(F.col("matches"), 0)["block_id"]).drop("matches")
    return _apply_on_miss(out, "block_id", on_miss)


def colocate(copies: DataFrame, key: str = "block_id", n_ids: int | None = None) -> DataFrame:
    """Shuffle rows so that each block is exactly one partition and no two blocks share one.

    The partition count is ``n_ids`` when the layout's id range is known (a
    regular grid), else the largest id plus one (one aggregate), so layouts
    whose ids have gaps or exceed the grid still get a partition per block;
    ``repartitionById`` places each row directly by its id.
    """
    if n_ids is None:
        top = copies.agg(F.max(key)).first()[0]
        n_ids = int(top if top is not None else 0) + 1
    return copies.repartitionById(max(1, n_ids), F.col(key))
