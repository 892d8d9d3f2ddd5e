"""Adaptive layouts: the legacy-frame grid with margins after splitting
overloaded blocks, once (floor rounding) or until balanced (ceil rounding),
plus the balance figures used to compare layouts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytiles.jobs.grids import COLS, ROWS, detection_grid
from skytiles.operators.assign import assign_layout, assign_overlap
from skytiles.operators.counts import DEFAULT_CAP, balance_report, counts_per_block, local_counts
from skytiles.operators.grid import DEFAULT_MARGIN
from skytiles.operators.split import grid_layout, materialize, number_strips, split_layout
from skytiles.plans.layouts import adaptive_layout, balanced_layout
from skytiles.sources.tables import DETECTIONS, read_table

RECT = ["x_lo", "x_hi", "y_lo", "y_hi"]


def split_blocks(spark: SparkSession, data_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Legacy layout after one floor split: empty blocks dropped, overloaded ones cut in strips."""
    xy, grid = detection_grid(spark, data_dir, "legacy", DEFAULT_MARGIN)
    counts = local_counts(counts_per_block(assign_overlap(xy.select("x", "y"), grid)))
    split = split_layout(grid_layout(spark, grid), counts, cap, "floor")
    return split.select("parent_id", "piece", "pieces", *RECT)


def renumber_blocks(spark: SparkSession, data_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Ids of the split layout: untouched blocks keep theirs, strips reuse free ids first."""
    xy, grid = detection_grid(spark, data_dir, "legacy", DEFAULT_MARGIN)
    counts = local_counts(counts_per_block(assign_overlap(xy.select("x", "y"), grid)))
    numbered = number_strips(split_layout(grid_layout(spark, grid), counts, cap, "floor"))
    return numbered.select("block_id", "parent_id", "piece")


def adaptive_copies(spark: SparkSession, data_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Detections copied into the one-round adaptive layout, with block rectangles."""
    xy, grid = detection_grid(spark, data_dir, "legacy", DEFAULT_MARGIN)
    layout = adaptive_layout(xy, grid, cap, "floor")
    return assign_layout(xy, grid, layout)


def assign_adaptive(spark: SparkSession, data_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Per copy: sourceId, its block's rectangle and whether it is the primary copy."""
    return adaptive_copies(spark, data_dir, cap).select("sourceId", *RECT, "is_primary")


def adaptive_counts(spark: SparkSession, data_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Copies per block of the one-round adaptive layout; empty strips give no row."""
    xy, grid = detection_grid(spark, data_dir, "legacy", DEFAULT_MARGIN)
    layout = adaptive_layout(xy, grid, cap, "floor")
    copies = assign_layout(xy.select("x", "y"), grid, layout)
    return copies.groupBy(*RECT).agg(F.count(F.lit(1)).alias("n_rows"))


def split_until_balanced(spark: SparkSession, data_dir: str, cap: int = DEFAULT_CAP,
                         max_rounds: int = 10) -> DataFrame:
    """Final blocks of repeated ceil splitting, with their copies and an over-cap flag."""
    xy, grid = detection_grid(spark, data_dir, "legacy", DEFAULT_MARGIN)
    result = balanced_layout(xy, grid, cap, max_rounds)
    return result.layout.select(*RECT, "n_rows", "over_cap")


def _both_counts(spark: SparkSession, data_dir: str, frame: str):
    """One pass: per block, copies with margins and rows whose base block it is (the primaries)."""
    xy, grid = detection_grid(spark, data_dir, frame, DEFAULT_MARGIN)
    both = (assign_overlap(xy.select("x", "y"), grid).groupBy("block_id")
            .agg(F.count(F.lit(1)).alias("n_all"), F.count_if("is_primary").cast("bigint").alias("n_primary")))
    return xy, grid, both


def _only(counts: DataFrame, column: str) -> DataFrame:
    return counts.where(F.col(column) > 0).select("block_id", F.col(column).alias("n_rows"))


def split_history(spark: SparkSession, data_dir: str, cap: int = DEFAULT_CAP, max_rounds: int = 10) -> DataFrame:
    """Round by round figures of repeated splitting, to see whether the layout converges.

    One row per round (0 is the grid before any cut): round, n_blocks
    (blocks holding a copy), n_cut (blocks cut in that round), rows_stored,
    max_rows and n_over_cap.  The figures are the block counts the split
    loop already computes, so this costs nothing beyond the loop itself.
    """
    xy, grid = detection_grid(spark, data_dir, "legacy", DEFAULT_MARGIN)
    result = balanced_layout(xy, grid, cap, max_rounds)
    return spark.createDataFrame(result.history, "round int, n_blocks int, n_cut int, rows_stored bigint, "
                                                 "max_rows bigint, n_over_cap int")


def occupancy_report(spark: SparkSession, data_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Balance figures of the uniform, overlap, legacy and adaptive layouts of the catalog.

    The uniform and overlap figures come from one pass over the equatorial
    copies (a row's primary copy is its single-assignment block), and the
    legacy counts feed both the legacy figures and the split.
    """
    n_input = read_table(spark, data_dir, DETECTIONS).count()
    n_grid = COLS * ROWS
    _, _, eq = _both_counts(spark, data_dir, "equatorial")
    xy, grid, leg = _both_counts(spark, data_dir, "legacy")
    legacy_counts = local_counts(_only(leg, "n_all"))
    layout = materialize(number_strips(split_layout(grid_layout(spark, grid), legacy_counts, cap, "floor")))
    n_adaptive = layout.count()
    adaptive = counts_per_block(assign_layout(xy.select("x", "y"), grid, layout))
    reports = [
        balance_report(_only(eq, "n_primary"), n_grid, n_input, cap).select(F.lit("uniform").alias("layout"), "*"),
        balance_report(_only(eq, "n_all"), n_grid, n_input, cap).select(F.lit("overlap").alias("layout"), "*"),
        balance_report(legacy_counts, n_grid, n_input, cap).select(F.lit("legacy").alias("layout"), "*"),
        balance_report(adaptive, n_adaptive, n_input, cap).select(F.lit("adaptive").alias("layout"), "*"),
    ]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def frame_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupied blocks, rows stored and largest block per frame, with and without margins.

    One pass per frame: the copies with margins are counted per block, all
    copies and primaries alike, and the primaries alone are the layout
    without margins.
    """
    parts = []
    for frame in ("equatorial", "ecliptic", "legacy"):
        _, _, both = _both_counts(spark, data_dir, frame)
        for margin, column in ((False, "n_primary"), (True, "n_all")):
            parts.append(both.agg(F.count_if(F.col(column) > 0).cast("bigint").alias("n_occupied"),
                                  F.coalesce(F.sum(column), F.lit(0)).cast("bigint").alias("rows_stored"),
                                  F.max(column).alias("max_rows"))
                         .select(F.lit(frame).alias("frame"), F.lit(margin).alias("margin"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- reference SQL (DuckDB)

def split_ctes(cap: int = DEFAULT_CAP, cols: str = "sourceId", source: str | None = None, max_pieces: int | None = None,
               **shape: str) -> str:
    """CTEs of the one-round floor split of the legacy layout: s (kept parents), strips, fin (final blocks)."""
    from skytiles.jobs.grids import grid_ctes
    pieces = f"CAST(floor(n.n_rows / {cap}) AS INTEGER)"
    pieces = f"least({pieces}, {max_pieces})" if max_pieces else pieces
    return f"""{grid_ctes("legacy", cols=cols, source=source, **shape)},
n AS (SELECT block_id, count(*) AS n_rows FROM copies GROUP BY block_id),
s AS (SELECT g.block_id AS parent_id, g.x_lo, g.x_hi, g.y_lo, g.y_hi, g.mx, g.my, n.n_rows,
             CASE WHEN n.n_rows > {cap} THEN {pieces} ELSE 1 END AS pieces
      FROM g JOIN n USING (block_id)),
k AS (SELECT *, unnest(range(pieces)) AS piece FROM s),
strips AS (SELECT parent_id, CAST(piece AS INTEGER) AS piece, pieces, n_rows,
                  x_lo + piece * ((x_hi - x_lo) / pieces) AS sx_lo,
                  CASE WHEN piece = pieces - 1 THEN x_hi ELSE x_lo + (piece + 1) * ((x_hi - x_lo) / pieces) END AS sx_hi,
                  y_lo, y_hi, mx, my FROM k),
fin AS (SELECT p.*, strips.* FROM p JOIN strips
        ON p.x BETWEEN strips.sx_lo - strips.mx AND strips.sx_hi + strips.mx
       AND p.y BETWEEN strips.y_lo - strips.my AND strips.y_hi + strips.my),
prim AS (SELECT base.rid, min(strips.piece) AS piece, min(base.base_id) AS parent_id FROM p JOIN base USING (rid)
         JOIN strips ON strips.parent_id = base.base_id AND p.x BETWEEN strips.sx_lo AND strips.sx_hi GROUP BY base.rid)"""


def split_blocks_sql(cap: int = DEFAULT_CAP) -> str:
    return f"""WITH {split_ctes(cap)}
SELECT parent_id, piece, pieces, sx_lo AS x_lo, sx_hi AS x_hi, y_lo, y_hi FROM strips"""


def adaptive_counts_sql(cap: int = DEFAULT_CAP) -> str:
    return f"""WITH {split_ctes(cap)}
SELECT sx_lo AS x_lo, sx_hi AS x_hi, y_lo, y_hi, count(*) AS n_rows FROM fin GROUP BY sx_lo, sx_hi, y_lo, y_hi"""


def assign_adaptive_sql(cap: int = DEFAULT_CAP) -> str:
    return f"""WITH {split_ctes(cap)}
SELECT fin.sourceId, fin.sx_lo AS x_lo, fin.sx_hi AS x_hi, fin.y_lo, fin.y_hi,
       coalesce(fin.parent_id = prim.parent_id AND fin.piece = prim.piece, false) AS is_primary
FROM fin LEFT JOIN prim USING (rid)"""


def number_ctes(cap: int = DEFAULT_CAP) -> str:
    """CTE ids, after those of the split: the block id of each (parent_id, piece)."""
    return f"""kept AS (SELECT parent_id AS block_id FROM s WHERE n_rows <= {cap}),
cut AS (SELECT parent_id, piece, row_number() OVER (ORDER BY parent_id, sx_lo, piece) AS r
        FROM strips WHERE n_rows > {cap}),
free AS (SELECT CAST(i AS INTEGER) AS block_id, row_number() OVER (ORDER BY i) AS r
         FROM range(0, (SELECT count(*) FROM strips) + 1) t(i) WHERE i NOT IN (SELECT block_id FROM kept)),
ids AS (SELECT block_id, block_id AS parent_id, 0 AS piece FROM kept
        UNION ALL SELECT free.block_id, cut.parent_id, cut.piece FROM cut JOIN free USING (r))"""


def renumber_blocks_sql(cap: int = DEFAULT_CAP) -> str:
    return f"""WITH {split_ctes(cap)},
{number_ctes(cap)}
SELECT block_id, parent_id, piece FROM ids"""


SPLIT_BLOCKS_SQL = split_blocks_sql()
ADAPTIVE_COUNTS_SQL = adaptive_counts_sql()
ASSIGN_ADAPTIVE_SQL = assign_adaptive_sql()
RENUMBER_BLOCKS_SQL = renumber_blocks_sql()


def _report_sql(layout: str, counts: str, blocks: str) -> str:
    return f"""SELECT '{layout}' AS layout, count(*) AS n_blocks, count(*) FILTER (WHERE c.n IS NULL) AS n_empty,
       CAST(coalesce(sum(c.n), 0) AS BIGINT) AS rows_stored, CAST(coalesce(max(c.n), 0) AS BIGINT) AS max_rows,
       coalesce(sum(c.n), 0) / count(*) AS mean_rows,
       coalesce(max(c.n), 0) / (coalesce(sum(c.n), 0) / count(*)) AS max_over_mean,
       stddev_pop(coalesce(c.n, 0)) AS stddev_rows,
       coalesce(sum(c.n), 0) / (SELECT count(*) FROM detections) AS replication,
       count(*) FILTER (WHERE c.n > {DEFAULT_CAP}) AS n_over_cap
FROM ({blocks}) k LEFT JOIN ({counts}) c USING (bid)"""


def _occupancy_sql() -> str:
    from skytiles.jobs.grids import grid_ctes
    parts = []
    for layout, frame, margin in (("uniform", "equatorial", False), ("overlap", "equatorial", True),
                                  ("legacy", "legacy", True)):
        src = "copies" if margin else "(SELECT base_id AS block_id FROM base)"
        parts.append(f"""(WITH {grid_ctes(frame)}
{_report_sql(layout, f"SELECT block_id AS bid, count(*) AS n FROM {src} GROUP BY block_id",
             "SELECT block_id AS bid FROM g")})""")
    parts.append(f"""(WITH {split_ctes()}
{_report_sql("adaptive", "SELECT parent_id * 100000 + piece AS bid, count(*) AS n FROM fin GROUP BY bid",
             "SELECT parent_id * 100000 + piece AS bid FROM strips")})""")
    return "\nUNION ALL\n".join(parts)


OCCUPANCY_REPORT_SQL = _occupancy_sql()


def _frame_comparison_sql() -> str:
    from skytiles.jobs.grids import grid_ctes
    parts = []
    for frame in ("equatorial", "ecliptic", "legacy"):
        for margin in (False, True):
            src = "copies" if margin else "(SELECT base_id AS block_id FROM base)"
            parts.append(f"""(WITH {grid_ctes(frame)},
c AS (SELECT block_id, count(*) AS n FROM {src} GROUP BY block_id)
SELECT '{frame}' AS frame, {str(margin).lower()} AS margin, count(*) AS n_occupied,
       CAST(sum(n) AS BIGINT) AS rows_stored, max(n) AS max_rows FROM c)""")
    return "\nUNION ALL\n".join(parts)


FRAME_COMPARISON_SQL = _frame_comparison_sql()


def split_until_balanced_sql(cap: int = DEFAULT_CAP, max_rounds: int = 10) -> str:
    """Repeated ceil splitting stated block by block.

    Each block's count depends only on its own widened rectangle, so every
    block evolves independently: a recursive CTE replaces a block over the
    cap by its strips (unless they would be narrower than the margin) and
    keeps every other block holding a copy as final.
    """
    from skytiles.jobs.grids import grid_ctes
    cnt = lambda t: (f"(SELECT count(*) FROM p WHERE p.x BETWEEN {t}.x_lo - {t}.mx AND {t}.x_hi + {t}.mx "
                     f"AND p.y BETWEEN {t}.y_lo - {t}.my AND {t}.y_hi + {t}.my)")
    cuts = (f"n > {cap} AND (x_hi - x_lo) / CAST(ceil(n / {cap}) AS BIGINT) >= mx AND rnd < {max_rounds}")
    return f"""WITH RECURSIVE {grid_ctes("legacy")},
s(rnd, x_lo, x_hi, y_lo, y_hi, mx, my, n) AS (
  SELECT 0, g.x_lo, g.x_hi, g.y_lo, g.y_hi, g.mx, g.my, {cnt("g")} FROM g
  UNION ALL
  SELECT rnd + 1, c.x_lo, c.x_hi, c.y_lo, c.y_hi, c.mx, c.my, {cnt("c")}
  FROM (SELECT rnd, x_lo + k * ((x_hi - x_lo) / pieces) AS x_lo,
               CASE WHEN k = pieces - 1 THEN x_hi ELSE x_lo + (k + 1) * ((x_hi - x_lo) / pieces) END AS x_hi,
               y_lo, y_hi, mx, my
        FROM (SELECT *, unnest(range(pieces)) AS k
              FROM (SELECT *, CAST(ceil(n / {cap}) AS BIGINT) AS pieces FROM s WHERE {cuts}) w) v) c)
SELECT x_lo, x_hi, y_lo, y_hi, n AS n_rows, n > {cap} AS over_cap FROM s
WHERE n > 0 AND NOT ({cuts})"""


SPLIT_UNTIL_BALANCED_SQL = split_until_balanced_sql()


def partition_balanced_sql(cap: int = DEFAULT_CAP, max_rounds: int = 10) -> str:
    """Copies of every detection in the final blocks of repeated splitting, with the primary copy
    in the block whose own rectangle holds the row (lowest x_lo, then y_lo)."""
    final = split_until_balanced_sql(cap, max_rounds)
    head, select = final.rsplit("\nSELECT x_lo, x_hi, y_lo, y_hi, n AS n_rows", 1)
    where = select.split("FROM s", 1)[1]
    return f"""{head},
fin AS (SELECT x_lo, x_hi, y_lo, y_hi, mx, my FROM s{where}),
c AS (SELECT p.rid, p.sourceId, p.x, p.y, fin.* FROM p JOIN fin
      ON p.x BETWEEN fin.x_lo - fin.mx AND fin.x_hi + fin.mx AND p.y BETWEEN fin.y_lo - fin.my AND fin.y_hi + fin.my),
own AS (SELECT rid, arg_min(x_lo, (x_lo, y_lo)) AS px, arg_min(y_lo, (x_lo, y_lo)) AS py FROM c
        WHERE x BETWEEN x_lo AND x_hi AND y BETWEEN y_lo AND y_hi GROUP BY rid)
SELECT c.sourceId, c.x_lo, c.x_hi, c.y_lo, c.y_hi, coalesce(c.x_lo = own.px AND c.y_lo = own.py, false) AS is_primary
FROM c LEFT JOIN own USING (rid)"""


PARTITION_BALANCED_SQL = partition_balanced_sql()
