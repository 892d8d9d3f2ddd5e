"""Layouts of a catalog: regular grids with or without margins, and the
irregular layouts left by splitting overloaded blocks.

Catalog rows are reduced once to their positions (x, y) in the chosen frame;
every count and split round reads that narrow projection.  For repeated
rounds it is checkpointed to the shared checkpoint folder, so a lost
executor costs a re-read of two columns, not a replay of earlier rounds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytiles.functions.frames import with_frame
from skytiles.operators.assign import assign, assign_layout, checked_broadcast, padded_cells
from skytiles.operators.counts import DEFAULT_CAP, counts_per_block, local_counts
from skytiles.operators.grid import DEFAULT_MARGIN, Grid, fit_grid
from skytiles.operators.split import (grid_layout, materialize, number_strips, split_layout)
from skytiles.session import reliable_checkpoint


# Cells that hold a position or have it in their margin, where margins are narrower than cells.
MOST_CELLS = 4


def positions(df: DataFrame, frame: str, ra: str = "ra", decl: str = "decl") -> DataFrame:
    """``df`` plus its frame coordinates x and y."""
    return with_frame(df, frame, ra, decl)


def fit(xy: DataFrame, frame: str, cols: int = 4, rows: int = 10, margin: float | None = DEFAULT_MARGIN) -> Grid:
    return fit_grid(xy, frame, cols, rows, margin)


def copies(xy: DataFrame, grid: Grid) -> DataFrame:
    """Rows assigned to the grid: one per row without margin, 1-4 copies with."""
    return assign(xy, grid)


def adaptive_layout(xy: DataFrame, grid: Grid, cap: int = DEFAULT_CAP, rounding: str = "floor",
                    max_pieces: int | None = None) -> DataFrame:
    """One round: count copies on the grid, drop empty blocks, split overloaded ones, number strips."""
    counts = local_counts(counts_per_block(assign(xy.select("x", "y"), grid)))
    split = split_layout(grid_layout(xy.sparkSession, grid), counts, cap, rounding, max_pieces=max_pieces)
    return materialize(number_strips(split))


@dataclass
class BalancedLayout:
    layout: DataFrame   # final blocks, with n_rows and over_cap
    rounds: int
    # per round: (round, blocks holding a copy, blocks cut in that round, rows stored, largest, over cap)
    history: list[tuple[int, int, int, int, int, int]]


def _round_figures(rnd: int, known: DataFrame, n_cut: int, cap: int) -> tuple[int, int, int, int, int, int]:
    n = F.col("n_rows")
    figures = known.where(n > 0).agg(F.count(F.lit(1)), F.coalesce(F.sum(n), F.lit(0)), F.coalesce(F.max(n), F.lit(0)), F.count_if(n > cap)).first()
    return (rnd, int(figures[0]), n_cut, *(int(f) for f in figures[1:]))


def _near_cells(pos: DataFrame, grid: Grid, cells: DataFrame) -> DataFrame:
    """The positions that one of some grid cells (base_id) holds or has in its margin."""
    found = pos.withColumn("_cells", padded_cells(grid, F.col("x"), F.col("y")))
    near = F.size("_cells") > MOST_CELLS  # margins wider than a cell: these are kept, which costs time only
    cells = checked_broadcast(cells)
    for i in range(MOST_CELLS):
        found = found.join(cells.withColumnRenamed("base_id", f"_near{i}"), F.get("_cells", i) == F.col(f"_near{i}"), "left")
        near = near | F.col(f"_near{i}").isNotNull()
    return found.where(near).select("x", "y")


def balanced_layout(xy: DataFrame, grid: Grid, cap: int = DEFAULT_CAP, max_rounds: int = 10) -> BalancedLayout:
    """Repeat count and split (ceil rounding) until no block exceeds ``cap``.

    A block stops being cut when its strips would be narrower than its
    margin, since thinner strips would still hold every row within the
    margin; such blocks, and any left after ``max_rounds``, are flagged
    ``over_cap``.  The figures of every round (blocks, blocks cut, rows
    stored, largest block, blocks over the cap) are kept in ``history``.
    Each round recounts only the strips made by the previous
    one, and only over the rows whose widened position reaches a cell that
    holds such a strip: the working set (checkpointed each round) shrinks to
    the crowded regions still being cut.
    """
    pos = reliable_checkpoint(xy.select("x", "y").where(F.col("x").isNotNull() & F.col("y").isNotNull()))
    layout = grid_layout(xy.sparkSession, grid)
    known = reliable_checkpoint(counts_per_block(assign(pos, grid)))
    history = [_round_figures(0, known, 0, cap)]
    rounds = 0
    while rounds < max_rounds:
        split = reliable_checkpoint(split_layout(layout, known, cap, "ceil", min_width=grid.margin_x))
        n_cut = split.where("split").select("parent_id").distinct().count()
        if not n_cut:
            layout = materialize(split.drop("split").where(F.col("block_id").isNotNull()))
            break
        layout = materialize(number_strips(split))
        rounds += 1
        untouched = split.where(~F.col("split")).select("block_id")
        fresh = layout.join(untouched, "block_id", "left_anti")
        pos = reliable_checkpoint(_near_cells(pos, grid, fresh.select("base_id").distinct()))
        recount = counts_per_block(assign_layout(pos, grid, fresh))
        known = reliable_checkpoint(known.join(untouched, "block_id", "left_semi").unionByName(recount))
        history.append(_round_figures(rounds, known, n_cut, cap))
    out = layout.join(known, "block_id").withColumn("over_cap", F.col("n_rows") > cap)
    return BalancedLayout(out, rounds, history)
