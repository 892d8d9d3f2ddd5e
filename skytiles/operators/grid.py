"""Fitting a regular grid to a catalog: bounds, block count, shape, rectangles.

The grid is the only thing that crosses to the Spark driver: the bounds are
one aggregate row computed in a single pass that reads just the two position
columns, and the rectangles are derived from them.  Everything downstream
uses the grid as literals, so assignment is a projection, not a join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytiles.functions.cells import Axis

# Default block target: 128 MiB per block file.
BLOCK_TARGET_BYTES = 134217728
# Margin around each block, as a fraction of a base cell's width and height.
DEFAULT_MARGIN = 0.05
# The historical fixed sizing: a 5000 MB catalog cut into 128 MB blocks.
LEGACY_CATALOG_MB, LEGACY_BLOCK_MB = 5000, 128


@dataclass(frozen=True)
class Bounds:
    min_x: float
    max_x: float
    min_y: float
    max_y: float


@dataclass(frozen=True)
class Grid:
    """A regular ``cols`` by ``rows`` grid; block id is ``col * rows + row``."""

    frame: str
    bounds: Bounds
    cols: int
    rows: int
    margin: float | None = None

    @property
    def x(self) -> Axis:
        return Axis(self.bounds.min_x, self.bounds.max_x, self.cols)

    @property
    def y(self) -> Axis:
        return Axis(self.bounds.min_y, self.bounds.max_y, self.rows)

    @property
    def n_blocks(self) -> int:
        return self.cols * self.rows

    @property
    def margin_x(self) -> float:
        return (self.margin or 0.0) * self.x.width

    @property
    def margin_y(self) -> float:
        return (self.margin or 0.0) * self.y.width

    def with_margin(self, margin: float | None) -> "Grid":
        return replace(self, margin=margin)

    def rectangles(self) -> list[tuple[int, int, int, float, float, float, float]]:
        """(block_id, col, row, x_lo, x_hi, y_lo, y_hi) of every block, by id."""
        out = []
        for i in range(self.cols):
            ci = min(i, self.x.cells - 1)
            for j in range(self.rows):
                cj = min(j, self.y.cells - 1)
                out.append((i * self.rows + j, i, j,
                            self.x.edge_value(ci), self.x.edge_value(ci + 1) if self.x.cells > 1 else self.x.hi,
                            self.y.edge_value(cj), self.y.edge_value(cj + 1) if self.y.cells > 1 else self.y.hi))
        return out


def bounds_frame(df: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """One row: min_x, max_x, min_y, max_y, ignoring null and NaN positions."""
    cx = F.nanvl(F.col(x), F.lit(None).cast("double"))
    cy = F.nanvl(F.col(y), F.lit(None).cast("double"))
    return df.agg(F.min(cx).alias("min_x"), F.max(cx).alias("max_x"),
                  F.min(cy).alias("min_y"), F.max(cy).alias("max_y"))


def compute_bounds(df: DataFrame, x: str = "x", y: str = "y") -> Bounds:
    """The bounds as numbers; a clear error on input without any position."""
    row = bounds_frame(df, x, y).first()
    if row is None or row["min_x"] is None or row["min_y"] is None:
        raise ValueError("cannot fit a grid: the input has no valid position")
    return Bounds(float(row["min_x"]), float(row["max_x"]), float(row["min_y"]), float(row["max_y"]))


def _prime_factors(n: int) -> list[int]:
    out, d = [], 2
    while d * d <= n:
        while n % d == 0:
            out.append(d)
            n //= d
        d += 1
    if n > 1:
        out.append(n)
    return out


def block_count(size: int, block_size: int) -> int:
    """ceil(size / block_size), plus one if that is 0, 1 or prime (once only)."""
    n = -(-size // block_size)
    if n < 2 or _prime_factors(n) == [n]:
        n += 1
    return n


def grid_shape(n_blocks: int) -> tuple[int, int]:
    """(cols, rows): ascending prime factors alternate, the first to columns."""
    factors = _prime_factors(n_blocks)
    cols = math.prod(factors[0::2])
    rows = math.prod(factors[1::2])
    return cols, rows


def fit_grid(df: DataFrame, frame: str, cols: int = 4, rows: int = 10, margin: float | None = None,
             x: str = "x", y: str = "y") -> Grid:
    """A grid of equal cells over the bounds of ``df``'s (x, y)."""
    return Grid(frame, compute_bounds(df, x, y), cols, rows, margin)


def legacy_grid_shape() -> tuple[int, int]:
    """The historical 4 x 10 shape from a fixed 5000 MB catalog and 128 MB blocks."""
    return grid_shape(block_count(LEGACY_CATALOG_MB, LEGACY_BLOCK_MB))


def blocks_frame(spark: SparkSession, grid: Grid) -> DataFrame:
    """The grid's rectangles as a table: block_id, col, row, x_lo, x_hi, y_lo, y_hi."""
    return spark.createDataFrame(
        grid.rectangles(),
        "block_id int, col int, row int, x_lo double, x_hi double, y_lo double, y_hi double")


def size_grid_frame(lines: DataFrame, target_bytes: int = BLOCK_TARGET_BYTES) -> DataFrame:
    """Measure lines (bytes plus one newline each) and derive block count and shape.

    The measurement is one distributed sum; the shape is arithmetic on that
    single number.
    """
    total = lines.agg(F.coalesce(F.sum(F.octet_length("value") + 1), F.lit(0)).alias("b")).first()["b"]
    n = block_count(int(total), target_bytes)
    cols, rows = grid_shape(n)
    spark = lines.sparkSession
    return spark.createDataFrame([(int(total), n, cols, rows)],
                                 "input_bytes bigint, n_blocks int, grid_cols int, grid_rows int")
