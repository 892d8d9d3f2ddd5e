"""Catalog jobs on the fitted grid: bounds, frames, block rectangles, counts.

Each job takes a session and the folder holding the catalog tables and
returns a DataFrame.  The grid is fitted to the detections' own bounds; the
4 x 10 shape is the one the historical 5000 MB / 128 MB sizing yields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytiles.functions.frames import frame_xy
from skytiles.operators.assign import assign_block, assign_overlap
from skytiles.operators.counts import (DEFAULT_CAP, counts_per_block, empty_blocks, occupied_blocks,
                                       overloaded_blocks)
from skytiles.operators.grid import (DEFAULT_MARGIN, Grid, blocks_frame, bounds_frame, fit_grid,
                                     legacy_grid_shape)
from skytiles.plans.layouts import positions
from skytiles.sources.tables import DETECTIONS, read_table

COLS, ROWS = legacy_grid_shape()


def detections_xy(spark: SparkSession, data_dir: str, frame: str = "equatorial") -> DataFrame:
    """Detections with x, y in ``frame``."""
    return positions(read_table(spark, data_dir, DETECTIONS), frame)


def detection_grid(spark: SparkSession, data_dir: str, frame: str, margin: float | None):
    """(rows with x, y; the 4 x 10 grid fitted to them)."""
    xy = detections_xy(spark, data_dir, frame)
    return xy, fit_grid(xy, frame, COLS, ROWS, margin)


# ---------------------------------------------------------------- bounds and frames

def sky_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least and greatest ra and decl of the catalog, in one aggregation pass."""
    return bounds_frame(detections_xy(spark, data_dir, "equatorial"))


def frame_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounds of the catalog in the legacy transformed frame."""
    return bounds_frame(detections_xy(spark, data_dir, "legacy"))


def ecliptic_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounds of the catalog in true ecliptic longitude and latitude."""
    return bounds_frame(detections_xy(spark, data_dir, "ecliptic"))


def to_legacy_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every detection's legacy transformed coordinates."""
    d = read_table(spark, data_dir, DETECTIONS)
    x, y = frame_xy("legacy", "ra", "decl")
    return d.select("sourceId", x.alias("x"), y.alias("y"))


def to_ecliptic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every detection's true ecliptic longitude and latitude in degrees."""
    d = read_table(spark, data_dir, DETECTIONS)
    x, y = frame_xy("ecliptic", "ra", "decl")
    return d.select("sourceId", x.alias("x"), y.alias("y"))


# ---------------------------------------------------------------- grid and assignment

def grid_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 40 rectangles of the equatorial grid fitted to the catalog."""
    _, grid = detection_grid(spark, data_dir, "equatorial", None)
    return blocks_frame(spark, grid)


def assign_block_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every detection with its single equatorial block."""
    xy, grid = detection_grid(spark, data_dir, "equatorial", None)
    return assign_block(xy, grid).select("sourceId", "block_id")


def assign_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every detection copied into each equatorial block whose 5% widened rectangle holds it."""
    xy, grid = detection_grid(spark, data_dir, "equatorial", DEFAULT_MARGIN)
    return assign_overlap(xy, grid).select("sourceId", "block_id", "is_primary")


# ---------------------------------------------------------------- counts

def frame_counts(spark: SparkSession, data_dir: str, frame: str, margin: float | None) -> DataFrame:
    xy, grid = detection_grid(spark, data_dir, frame, margin)
    rows = xy.select("x", "y")
    assigned = assign_block(rows, grid) if margin is None else assign_overlap(rows, grid)
    return counts_per_block(assigned)


def block_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per block of the equatorial grid, one block per row."""
    return frame_counts(spark, data_dir, "equatorial", None)


def overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per equatorial block with 5% margins, border copies included."""
    return frame_counts(spark, data_dir, "equatorial", DEFAULT_MARGIN)


def frame_overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per block with 5% margins in the legacy frame."""
    return frame_counts(spark, data_dir, "legacy", DEFAULT_MARGIN)


def ecliptic_overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per block with 5% margins in true ecliptic coordinates."""
    return frame_counts(spark, data_dir, "ecliptic", DEFAULT_MARGIN)


def sorted_block_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy-frame margin counts, ordered by block id after aggregating."""
    return frame_overlap_counts(spark, data_dir).orderBy("block_id")


def legacy_blocks_and_counts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, Grid]:
    xy, grid = detection_grid(spark, data_dir, "legacy", DEFAULT_MARGIN)
    counts = counts_per_block(assign_overlap(xy.select("x", "y"), grid))
    return blocks_frame(spark, grid), counts, grid


def empty_blocks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy-grid blocks that received no row or copy."""
    blocks, counts, _ = legacy_blocks_and_counts(spark, data_dir)
    return empty_blocks(blocks.select("block_id"), counts)


def prune_empty_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupied legacy-grid blocks with their rectangles."""
    blocks, counts, _ = legacy_blocks_and_counts(spark, data_dir)
    return occupied_blocks(blocks.select("block_id", "x_lo", "x_hi", "y_lo", "y_hi"), counts)


def overloaded_blocks_job(spark: SparkSession, data_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Legacy-frame blocks above the row cap, with the pieces each would be cut into."""
    _, counts, _ = legacy_blocks_and_counts(spark, data_dir)
    return overloaded_blocks(counts, cap)


def objects_per_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies and distinct sky objects per equatorial block with margins.

    Distinct objects are counted by first reducing to distinct
    (block_id, objectId) pairs, which a map-side partial aggregation shrinks
    before the shuffle, then counting per block.
    """
    xy, grid = detection_grid(spark, data_dir, "equatorial", DEFAULT_MARGIN)
    c = assign_overlap(xy.select("x", "y", "objectId"), grid)
    rows = c.groupBy("block_id").agg(F.count(F.lit(1)).alias("n_rows"))
    objs = (c.where(F.col("objectId").isNotNull()).select("block_id", "objectId").distinct()
             .groupBy("block_id").agg(F.count(F.lit(1)).alias("n_objects")))
    return (rows.join(objs, "block_id", "left")
                .select("block_id", "n_rows", F.coalesce("n_objects", F.lit(0)).cast("bigint").alias("n_objects")))


def approx_objects_per_block(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct objects per equatorial block with margins.

    The sketch is a fixed-size aggregation buffer, so the estimate costs the
    same for any block size; at rsd 0.01 the error stays well inside 5%.
    Rows without an object add nothing, so a block of such rows alone has 0.
    """
    xy, grid = detection_grid(spark, data_dir, "equatorial", DEFAULT_MARGIN)
    c = assign_overlap(xy.select("x", "y", "objectId"), grid)
    return c.groupBy("block_id").agg(F.approx_count_distinct("objectId", rsd).cast("double").alias("est_objects"))


def sample_block_counts(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Rows per equatorial block estimated from a Bernoulli sample of the catalog.

    The grid is fitted to the full bounds (one cheap aggregate); only the
    count runs on the sample.  Each row is kept independently, so the
    estimate is unbiased and its error shrinks with the square root of n.
    """
    xy, grid = detection_grid(spark, data_dir, "equatorial", None)
    sampled = xy.select("x", "y").sample(withReplacement=False, fraction=fraction, seed=seed)
    return (counts_per_block(assign_block(sampled, grid))
            .select("block_id", (F.col("n_rows") * F.lit(1.0 / fraction)).alias("est_rows")))


# ---------------------------------------------------------------- reference SQL (DuckDB)
#
# The SQL below states each result by brute force: every row is tested
# against every rectangle of the grid (a range join), independently of the
# cell arithmetic used above.  Tables are views named after the tables.

OBLIQUITY_SQL = "23.439281"


def frame_sql(frame: str, ra: str = "ra", decl: str = "decl") -> tuple[str, str]:
    """SQL expressions of a frame's x and y."""
    e = OBLIQUITY_SQL
    if frame == "equatorial":
        return ra, decl
    if frame == "legacy":
        arg = f"(cos({e}) * sin({decl}) - sin({e}) * sin({ra}) * cos({decl}))"
        return (f"CASE WHEN cos({ra}) <> 0 THEN atan((sin({e}) / cos({ra})) * tan({decl}) "
                f"+ (cos({e}) / cos({ra})) * tan({ra})) END",
                f"CASE WHEN abs({arg}) <= 1 THEN asin({arg}) END")
    r, d, er = f"radians({ra})", f"radians({decl})", f"radians({e})"
    lon = f"degrees(atan2(sin({r}) * cos({d}) * cos({er}) + sin({d}) * sin({er}), cos({r}) * cos({d})))"
    arg = f"(sin({d}) * cos({er}) - cos({d}) * sin({er}) * sin({r}))"
    return f"((({lon}) % 360) + 360) % 360", f"degrees(asin(greatest(-1.0, least(1.0, {arg}))))"


def grid_ctes(frame: str, table: str = "detections", cols: str = "sourceId", ra: str = "ra",
              decl: str = "decl", n_cols: int | str = COLS, n_rows: int | str = ROWS,
              source: str | None = None) -> str:
    """CTEs p (rows with x, y), g (rectangles with margins), base (lowest holding block), copies.

    ``n_cols`` and ``n_rows`` are numbers or SQL scalar expressions (such as a
    subquery on a shape computed from the data).
    """
    x, y = frame_sql(frame, ra, decl)
    last_col = n_cols - 1 if isinstance(n_cols, int) else f"({n_cols}) - 1"
    last_row = n_rows - 1 if isinstance(n_rows, int) else f"({n_rows}) - 1"
    src = f"SELECT * FROM ({source})" if source else f"SELECT * FROM {table}"
    return f"""src AS ({src}),
pts AS (SELECT row_number() OVER () AS rid, {cols}, {x} AS x, {y} AS y FROM src),
p AS (SELECT * FROM pts WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)),
b AS (SELECT min(x) AS x0, max(x) AS x1, (max(x) - min(x)) / {n_cols} AS wx,
             min(y) AS y0, max(y) AS y1, (max(y) - min(y)) / {n_rows} AS wy FROM p),
g AS (SELECT CAST(i * {n_rows} + j AS INTEGER) AS block_id, CAST(i AS INTEGER) AS col, CAST(j AS INTEGER) AS "row",
             x0 + i * wx AS x_lo, CASE WHEN i = {last_col} THEN x1 ELSE x0 + (i + 1) * wx END AS x_hi,
             y0 + j * wy AS y_lo, CASE WHEN j = {last_row} THEN y1 ELSE y0 + (j + 1) * wy END AS y_hi,
             0.05 * wx AS mx, 0.05 * wy AS my
      FROM b, range({n_cols}) c(i), range({n_rows}) r(j)),
base AS (SELECT p.rid, min(g.block_id) AS base_id FROM p JOIN g
         ON p.x BETWEEN g.x_lo AND g.x_hi AND p.y BETWEEN g.y_lo AND g.y_hi GROUP BY p.rid),
copies AS (SELECT p.*, g.block_id, g.block_id = base.base_id AS is_primary
           FROM p JOIN g ON p.x BETWEEN g.x_lo - g.mx AND g.x_hi + g.mx AND p.y BETWEEN g.y_lo - g.my AND g.y_hi + g.my
           JOIN base USING (rid))"""


def _bounds_sql(frame: str) -> str:
    x, y = frame_sql(frame)
    return f"""WITH t AS (SELECT {x} AS x, {y} AS y FROM detections),
v AS (SELECT * FROM t WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y))
SELECT min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y FROM v"""


SKY_BOUNDS_SQL = _bounds_sql("equatorial")
FRAME_BOUNDS_SQL = _bounds_sql("legacy")
ECLIPTIC_BOUNDS_SQL = _bounds_sql("ecliptic")
TO_LEGACY_FRAME_SQL = "SELECT sourceId, {} AS x, {} AS y FROM detections".format(*frame_sql("legacy"))
TO_ECLIPTIC_SQL = "SELECT sourceId, {} AS x, {} AS y FROM detections".format(*frame_sql("ecliptic"))
GRID_BLOCKS_SQL = f"""WITH {grid_ctes("equatorial")}
SELECT block_id, col, "row", x_lo, x_hi, y_lo, y_hi FROM g"""
ASSIGN_BLOCK_SQL = f"""WITH {grid_ctes("equatorial")}
SELECT p.sourceId, base.base_id AS block_id FROM p JOIN base USING (rid)"""
BLOCK_COUNTS_SQL = f"""WITH {grid_ctes("equatorial")}
SELECT base_id AS block_id, count(*) AS n_rows FROM base GROUP BY base_id"""
ASSIGN_OVERLAP_SQL = f"""WITH {grid_ctes("equatorial")}
SELECT sourceId, block_id, is_primary FROM copies"""
OVERLAP_COUNTS_SQL = f"""WITH {grid_ctes("equatorial")}
SELECT block_id, count(*) AS n_rows FROM copies GROUP BY block_id"""
FRAME_OVERLAP_COUNTS_SQL = f"""WITH {grid_ctes("legacy")}
SELECT block_id, count(*) AS n_rows FROM copies GROUP BY block_id"""
ECLIPTIC_OVERLAP_COUNTS_SQL = f"""WITH {grid_ctes("ecliptic")}
SELECT block_id, count(*) AS n_rows FROM copies GROUP BY block_id"""
SORTED_BLOCK_COUNTS_SQL = FRAME_OVERLAP_COUNTS_SQL + "\nORDER BY block_id"
EMPTY_BLOCKS_SQL = f"""WITH {grid_ctes("legacy")}
SELECT block_id FROM g WHERE block_id NOT IN (SELECT block_id FROM copies)"""
PRUNE_EMPTY_BLOCKS_SQL = f"""WITH {grid_ctes("legacy")}
SELECT block_id, x_lo, x_hi, y_lo, y_hi FROM g WHERE block_id IN (SELECT block_id FROM copies)"""
OVERLOADED_BLOCKS_SQL = f"""WITH {grid_ctes("legacy")},
n AS (SELECT block_id, count(*) AS n_rows FROM copies GROUP BY block_id)
SELECT block_id, n_rows, CAST(floor(n_rows / {DEFAULT_CAP}) AS BIGINT) AS pieces_floor,
       CAST(ceil(n_rows / {DEFAULT_CAP}) AS BIGINT) AS pieces_ceil
FROM n WHERE n_rows > {DEFAULT_CAP}"""
OBJECTS_PER_BLOCK_SQL = f"""WITH {grid_ctes("equatorial", cols="sourceId, objectId")}
SELECT block_id, count(*) AS n_rows, count(DISTINCT objectId) AS n_objects FROM copies GROUP BY block_id"""
