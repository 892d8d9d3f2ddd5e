"""Positional searches over the catalog: cone, neighbour pairs, cross-match."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytiles.functions.sphere import ra_windows, separation_deg
from skytiles.functions.frames import with_frame
from skytiles.jobs.grids import COLS, ROWS
from skytiles.operators.assign import assign_block, assign_overlap
from skytiles.operators.grid import DEFAULT_MARGIN, fit_grid
from skytiles.operators.neighbours import MOST_PAIRS, nearest_k, nearest_within, nearest_within_blocks, pair_counts, pairs_within, pairs_within_blocks
from skytiles.sources.landing import is_finite
from skytiles.sources.tables import DETECTIONS, OBJECTS, read_table

ARCSEC = 1.0 / 3600.0
SEPARATION_BINS = 12


def cone(df: DataFrame, ra0: float, dec0: float, radius: float, ra: str = "ra", dec: str = "decl") -> DataFrame:
    """Rows within ``radius`` degrees of (ra0, dec0), with ``sep_deg``.

    A declination band and ra windows (wrapping at 360) are applied first as
    plain range filters, which reach the Parquet reader and skip row groups
    by their statistics; the exact great-circle test runs on what remains.
    """
    band = F.col(dec).between(dec0 - radius, dec0 + radius)
    win = F.lit(False)
    for lo, hi in ra_windows(ra0, dec0, radius):
        win = win | F.col(ra).between(lo, hi)
    sep = separation_deg(F.col(ra), F.col(dec), F.lit(ra0), F.lit(dec0))
    return df.where(band & win).withColumn("sep_deg", sep).where(F.col("sep_deg") <= F.lit(radius))


def cone_search(spark: SparkSession, data_dir: str, ra0: float = 358.71, dec0: float = 1.93,
                radius: float = 0.1) -> DataFrame:
    """Distinct detections within 0.1 degree of (358.71, 1.93) on the sphere."""
    det = read_table(spark, data_dir, DETECTIONS).select("sourceId", "ra", "decl")
    return cone(det, ra0, dec0, radius).dropDuplicates(["sourceId"]).select("sourceId", "ra", "decl", "sep_deg")


def neighbour_pairs(spark: SparkSession, data_dir: str, radius_arcsec: float = 1.0) -> DataFrame:
    """All pairs of distinct detections within one arcsecond: source_a < source_b, sep_arcsec."""
    det = read_table(spark, data_dir, DETECTIONS).select("sourceId", "ra", "decl").dropDuplicates(["sourceId"])
    pairs = pairs_within(det, "sourceId", "ra", "decl", radius_arcsec * ARCSEC)
    return pairs.select(F.col("a").alias("source_a"), F.col("b").alias("source_b"),
                        (F.col("sep_deg") * 3600.0).alias("sep_arcsec"))


def block_neighbour_pairs(spark: SparkSession, data_dir: str, radius_arcsec: float = 1.0) -> DataFrame:
    """Pairs within one arcsecond found inside the blocks of the equatorial layout with 5% margins.

    Each distinct detection is copied into its blocks as the layout stores
    it, and pairs are searched only inside a block (primary against every
    copy).  Compared with :func:`neighbour_pairs`, the difference is what
    the border copies cannot answer: pairs straddling ra 0/360.
    """
    det = read_table(spark, data_dir, DETECTIONS).select("sourceId", "ra", "decl").dropDuplicates(["sourceId"])
    xy = with_frame(det, "equatorial")
    grid = fit_grid(xy, "equatorial", COLS, ROWS, DEFAULT_MARGIN)
    copies = assign_overlap(xy, grid)
    pairs = pairs_within_blocks(copies, "sourceId", "ra", "decl", radius_arcsec * ARCSEC)
    return pairs.select(F.col("a").alias("source_a"), F.col("b").alias("source_b"), "block_id",
                        (F.col("sep_deg") * 3600.0).alias("sep_arcsec"))


def crossmatch_detections(spark: SparkSession, data_dir: str, radius_arcsec: float = 1.0) -> DataFrame:
    """Each distinct detection's nearest object within one arcsecond (nulls when none)."""
    det = read_table(spark, data_dir, DETECTIONS).select("sourceId", "ra", "decl").dropDuplicates(["sourceId"])
    objs = read_table(spark, data_dir, OBJECTS).select("objectId", "ra_PS", "decl_PS")
    best = nearest_within(det, "sourceId", "ra", "decl", objs, "objectId", "ra_PS", "decl_PS",
                          radius_arcsec * ARCSEC)
    return best.select("sourceId", F.col("match_key").alias("match_id"),
                       (F.col("sep_deg") * 3600.0).alias("sep_arcsec"))


def crossmatch_layouts(spark: SparkSession, data_dir: str, radius_arcsec: float = 1.0) -> DataFrame:
    """Each distinct detection's nearest object within one arcsecond, searched inside its block only.

    Detections and objects are laid out on the same equatorial 4 x 10 grid
    (fitted to the detections) with 5% margins: a detection is stored once,
    in its own block, and an object is copied into every block whose widened
    rectangle holds it.  Matching is then block-local, the way a cross-match
    runs block by block over two stored layouts with no global pass over
    either catalog.  Compared with :func:`crossmatch_detections`, matches are
    lost only where the margins do not reach: across the ra 0/360 seam and
    for objects beyond the widened grid.  Output: sourceId, block_id (null
    for a detection without a position), match_id and sep_arcsec (null when
    nothing matches).
    """
    det = read_table(spark, data_dir, DETECTIONS).select("sourceId", "ra", "decl").dropDuplicates(["sourceId"])
    xy = with_frame(det, "equatorial")
    grid = fit_grid(xy, "equatorial", COLS, ROWS, DEFAULT_MARGIN)
    stored = assign_block(xy, grid).drop("x", "y")
    objs = with_frame(read_table(spark, data_dir, OBJECTS).select("objectId", "ra_PS", "decl_PS"),
                      "equatorial", ra="ra_PS", decl="decl_PS")
    obj_copies = assign_overlap(objs, grid).drop("x", "y", "is_primary")
    best = nearest_within_blocks(stored, "sourceId", "ra", "decl", obj_copies, "objectId", "ra_PS", "decl_PS",
                                 radius_arcsec * ARCSEC)
    return best.select("sourceId", "block_id", F.col("match_key").alias("match_id"),
                       (F.col("sep_deg") * 3600.0).alias("sep_arcsec"))


def nearest_objects(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each object's nearest neighbours, however far away, to judge crowding and to pick isolated stars."""
    objects = read_table(spark, data_dir, OBJECTS).where(is_finite(F.col("ra_PS")) & is_finite(F.col("decl_PS")))
    found = nearest_k(objects, "objectId", "ra_PS", "decl_PS", k)
    return found.select("objectId", "rank", F.col("neighbour").alias("neighbour_id"), (F.col("sep_deg") * 3600).alias("sep_arcsec"))


def angular_correlation(spark: SparkSession, data_dir: str, most_pairs: float = MOST_PAIRS) -> DataFrame:
    """Pairs of objects by separation, against an even spread over the sky, to measure how strongly they cluster.

    Bin k holds separations up to 3600 / 2^k arcseconds and above half of that.
    """
    objects = read_table(spark, data_dir, OBJECTS).where(is_finite(F.col("ra_PS")) & is_finite(F.col("decl_PS")))
    total = objects.count()
    edges = [3600 / 2**k for k in range(SEPARATION_BINS)]
    counts = pair_counts(objects, "objectId", "ra_PS", "decl_PS", [(hi * ARCSEC / 2, hi * ARCSEC) for hi in edges], most_pairs)
    rows = []
    for k, (hi, n) in enumerate(zip(edges, counts)):
        lo, wide = math.radians(hi * ARCSEC / 2), math.radians(hi * ARCSEC)
        even = total * (total - 1) / 4 * 2 * math.sin((wide + lo) / 2) * math.sin((wide - lo) / 2)  # the difference of the cosines
        rows.append((k, hi / 2, hi, n, n / even if total > 1 else None))
    return spark.createDataFrame(rows, "bin int, s_lo double, s_hi double, n_pairs bigint, ratio double")


# ---------------------------------------------------------------- reference SQL (DuckDB)

def haversine_sql(r1: str, d1: str, r2: str, d2: str) -> str:
    return (f"degrees(2 * asin(sqrt(least(1.0, pow(sin(radians({d2} - {d1}) / 2), 2) + cos(radians({d1})) "
            f"* cos(radians({d2})) * pow(sin(radians({r2} - {r1}) / 2), 2)))))")


CONE_SEARCH_SQL = f"""SELECT DISTINCT sourceId, ra, decl, {haversine_sql('ra', 'decl', '358.71', '1.93')} AS sep_deg
FROM detections WHERE {haversine_sql('ra', 'decl', '358.71', '1.93')} <= 0.1"""
NEIGHBOUR_PAIRS_SQL = f"""WITH d AS (SELECT DISTINCT sourceId, ra, decl FROM detections)
SELECT a.sourceId AS source_a, b.sourceId AS source_b,
       {haversine_sql('a.ra', 'a.decl', 'b.ra', 'b.decl')} * 3600 AS sep_arcsec
FROM d a JOIN d b ON a.sourceId < b.sourceId AND abs(a.decl - b.decl) <= 1.0 / 3600
WHERE {haversine_sql('a.ra', 'a.decl', 'b.ra', 'b.decl')} <= 1.0 / 3600"""
ANGULAR_CORRELATION_SQL = f"""WITH o AS (SELECT objectId, ra_PS, decl_PS FROM sky_objects WHERE isfinite(ra_PS) AND isfinite(decl_PS)),
p AS (SELECT {haversine_sql('a.ra_PS', 'a.decl_PS', 'b.ra_PS', 'b.decl_PS')} * 3600 AS s
      FROM o a JOIN o b ON a.objectId < b.objectId AND abs(a.decl_PS - b.decl_PS) <= 1.001),
k AS (SELECT CAST(i AS INTEGER) AS bin, 1800 / 2 ** i AS s_lo, 3600 / 2 ** i AS s_hi FROM range({SEPARATION_BINS}) t(i)),
n AS (SELECT count(*) AS n FROM o)
SELECT bin, s_lo, s_hi, count(s) AS n_pairs,
       CASE WHEN any_value(n) > 1 THEN count(s) / (any_value(n) * (any_value(n) - 1) / 4
            * 2 * sin(radians((s_hi + s_lo) / 7200)) * sin(radians((s_hi - s_lo) / 7200))) END AS ratio
FROM k LEFT JOIN p ON s > s_lo AND s <= s_hi, n GROUP BY bin, s_lo, s_hi"""
NEAREST_OBJECTS_SQL = f"""WITH o AS (SELECT objectId, ra_PS, decl_PS FROM sky_objects WHERE isfinite(ra_PS) AND isfinite(decl_PS)),
p AS (SELECT a.objectId, b.objectId AS neighbour_id, {haversine_sql('a.ra_PS', 'a.decl_PS', 'b.ra_PS', 'b.decl_PS')} * 3600 AS sep_arcsec
      FROM o a JOIN o b ON a.objectId <> b.objectId)
SELECT objectId, CAST(row_number() OVER (PARTITION BY objectId ORDER BY sep_arcsec, neighbour_id) AS INTEGER) AS rank,
       neighbour_id, sep_arcsec FROM p QUALIFY rank <= 5"""
CROSSMATCH_DETECTIONS_SQL = f"""WITH d AS (SELECT DISTINCT sourceId, ra, decl FROM detections),
m AS (SELECT d.sourceId, o.objectId, {haversine_sql('d.ra', 'd.decl', 'o.ra_PS', 'o.decl_PS')} AS s
      FROM d JOIN sky_objects o ON abs(d.decl - o.decl_PS) <= 1.0 / 3600),
best AS (SELECT sourceId, arg_min(objectId, (s, objectId)) AS match_id, min(s) AS s FROM m WHERE s <= 1.0 / 3600
         GROUP BY sourceId)
SELECT d.sourceId, best.match_id, best.s * 3600 AS sep_arcsec FROM (SELECT DISTINCT sourceId FROM d) d
LEFT JOIN best USING (sourceId)"""


def _block_pairs_sql() -> str:
    from skytiles.jobs.grids import grid_ctes
    hav = haversine_sql("a.ra", "a.decl", "b.ra", "b.decl")
    ctes = grid_ctes("equatorial", cols="sourceId, ra, decl",
                     source="SELECT DISTINCT sourceId, ra, decl FROM detections")
    return f"""WITH {ctes},
pa AS (SELECT p.sourceId, p.ra, p.decl, p.x, p.y, base.base_id FROM p JOIN base USING (rid))
SELECT a.sourceId AS source_a, b.sourceId AS source_b, a.base_id AS block_id, {hav} * 3600 AS sep_arcsec
FROM pa a JOIN pa b ON a.sourceId < b.sourceId AND abs(a.decl - b.decl) <= 1.0 / 3600
JOIN g ON g.block_id = a.base_id
WHERE b.x BETWEEN g.x_lo - g.mx AND g.x_hi + g.mx AND b.y BETWEEN g.y_lo - g.my AND g.y_hi + g.my
  AND {hav} <= 1.0 / 3600"""


BLOCK_NEIGHBOUR_PAIRS_SQL = _block_pairs_sql()


def _crossmatch_layouts_sql() -> str:
    from skytiles.jobs.grids import grid_ctes
    hav = haversine_sql("det.ra", "det.decl", "oc.ra_PS", "oc.decl_PS")
    ctes = grid_ctes("equatorial", cols="sourceId, ra, decl",
                     source="SELECT DISTINCT sourceId, ra, decl FROM detections")
    return f"""WITH {ctes},
det AS (SELECT p.sourceId, p.ra, p.decl, base.base_id AS block_id FROM p JOIN base USING (rid)),
o AS (SELECT objectId, ra_PS, decl_PS FROM sky_objects
      WHERE ra_PS IS NOT NULL AND decl_PS IS NOT NULL AND NOT isnan(ra_PS) AND NOT isnan(decl_PS)),
oc AS (SELECT o.*, g.block_id FROM o JOIN g
       ON o.ra_PS BETWEEN g.x_lo - g.mx AND g.x_hi + g.mx AND o.decl_PS BETWEEN g.y_lo - g.my AND g.y_hi + g.my),
m AS (SELECT det.sourceId, oc.objectId, {hav} AS s
      FROM det JOIN oc ON det.block_id = oc.block_id AND abs(det.decl - oc.decl_PS) <= 1.0 / 3600),
best AS (SELECT sourceId, arg_min(objectId, (s, objectId)) AS match_id, min(s) AS s FROM m WHERE s <= 1.0 / 3600
         GROUP BY sourceId)
SELECT d.sourceId, det.block_id, best.match_id, best.s * 3600 AS sep_arcsec
FROM (SELECT DISTINCT sourceId FROM detections) d LEFT JOIN det USING (sourceId) LEFT JOIN best USING (sourceId)"""


CROSSMATCH_LAYOUTS_SQL = _crossmatch_layouts_sql()
