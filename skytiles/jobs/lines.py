"""Catalog jobs on raw landing lines: scanning, blank lines, positions,
validation with quarantine, typed loading, sizing and bytes per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytiles.jobs.grids import COLS, ROWS
from skytiles.operators.assign import assign_overlap
from skytiles.operators.grid import BLOCK_TARGET_BYTES, DEFAULT_MARGIN, fit_grid, size_grid_frame
from skytiles.plans.layouts import positions
from skytiles.plans.versions import commit, new_run
from skytiles.session import new_output_dir
from skytiles.sources.landing import (classify_lines, drop_blank_lines, position_valid_lines,
                                      scan_catalog_lines, typed_columns, with_position)
from skytiles.sources.schemas import OBJECT, OBJECT_SUMMARY, SOURCE, SOURCE_SUMMARY, CatalogKind
from skytiles.sources.tables import DETECTION_LINES, OBJECT_LINES, read_table


def scan_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the ``.csv`` landing files only, each occurrence kept, one trailing CR removed."""
    return scan_catalog_lines(read_table(spark, data_dir, DETECTION_LINES)).select("path", "value")


def drop_blank_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog lines without the zero-length ones; whitespace-only lines stay."""
    return drop_blank_lines(scan_catalog(spark, data_dir))


def extract_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-empty catalog line with ra and decl parsed from fields 6 and 9 (null if not numbers)."""
    lines = drop_blank_lines(scan_catalog(spark, data_dir))
    return with_position(lines, SOURCE).select("value", "ra", "decl")


def invalid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined catalog lines with the first reason that applies."""
    classified = classify_lines(read_table(spark, data_dir, DETECTION_LINES), SOURCE)
    return classified.where(F.col("reason").isNotNull()).select("path", "value", "reason")


def write_typed(lines: DataFrame, kind: CatalogKind, out_dir: str) -> tuple[str, str]:
    """Write the valid lines as a typed table and the invalid ones as a quarantine table."""
    classified = classify_lines(lines, kind)
    typed_path, quarantine_path = f"{out_dir}/typed", f"{out_dir}/quarantine"
    (classified.where(F.col("reason").isNull()).select(*typed_columns(kind))
        .write.mode("errorifexists").parquet(typed_path))
    (classified.where(F.col("reason").isNotNull()).select("path", "value", "reason")
        .write.mode("errorifexists").parquet(quarantine_path))
    return typed_path, quarantine_path


def load_typed_detections(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed Source rows of the valid landing lines, written with all 107 columns; bad lines quarantined."""
    run = new_run(out_dir or new_output_dir(spark, "load_typed_detections"))
    typed_path, _ = write_typed(read_table(spark, data_dir, DETECTION_LINES), SOURCE, run)
    commit(spark, run)
    return spark.read.parquet(typed_path).select(*SOURCE_SUMMARY)


def load_typed_objects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed Object rows of the valid landing lines, written with all 229 columns; bad lines quarantined."""
    run = new_run(out_dir or new_output_dir(spark, "load_typed_objects"))
    typed_path, _ = write_typed(read_table(spark, data_dir, OBJECT_LINES), OBJECT, run)
    commit(spark, run)
    return spark.read.parquet(typed_path).select(*OBJECT_SUMMARY)


def size_grid(spark: SparkSession, data_dir: str, target_bytes: int = BLOCK_TARGET_BYTES) -> DataFrame:
    """Bytes of the ``.csv`` landing lines (a newline each) and the grid they call for."""
    lines = read_table(spark, data_dir, DETECTION_LINES).where(F.col("path").endswith(".csv"))
    return size_grid_frame(lines, target_bytes)


def block_bytes(spark: SparkSession, data_dir: str, target_bytes: int = BLOCK_TARGET_BYTES) -> DataFrame:
    """Copies and bytes per equatorial block with margins, against the block target.

    Bytes are the UTF-8 length of each copied line plus its newline, summed
    with a partial aggregation; the lines themselves never leave their task.
    """
    valid = position_valid_lines(read_table(spark, data_dir, DETECTION_LINES), SOURCE)
    xy = positions(valid, "equatorial")
    grid = fit_grid(xy, "equatorial", COLS, ROWS, DEFAULT_MARGIN)
    copies = assign_overlap(xy.select("x", "y", (F.octet_length("value") + 1).alias("_b")), grid)
    return (copies.groupBy("block_id")
                  .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("_b").cast("bigint").alias("n_bytes"))
                  .withColumn("over_target", F.col("n_bytes") > F.lit(target_bytes)))


# ---------------------------------------------------------------- reference SQL (DuckDB)

NUMBER_SQL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def lines_ctes(table: str = "detection_lines") -> str:
    """CTEs l (scanned .csv lines), ne (non-empty), pos (with ra, decl, field count), valid."""
    return f"""l AS (SELECT path, regexp_replace(value, '\\r$', '') AS value FROM {table} WHERE suffix(path, '.csv')),
ne AS (SELECT * FROM l WHERE length(value) > 0),
pos AS (SELECT path, value, len(string_split(value, ',')) AS nf,
               CASE WHEN regexp_full_match(string_split(value, ',')[7], '{NUMBER_SQL_RE}')
                    THEN TRY_CAST(string_split(value, ',')[7] AS DOUBLE) END AS ra,
               CASE WHEN regexp_full_match(string_split(value, ',')[10], '{NUMBER_SQL_RE}')
                    THEN TRY_CAST(string_split(value, ',')[10] AS DOUBLE) END AS decl FROM ne),
valid AS (SELECT * FROM pos WHERE nf = {SOURCE.n_fields} AND isfinite(ra) AND isfinite(decl))"""


SCAN_CATALOG_SQL = f"WITH {lines_ctes()} SELECT path, value FROM l"
DROP_BLANK_LINES_SQL = f"WITH {lines_ctes()} SELECT path, value FROM ne"
EXTRACT_POSITION_SQL = f"WITH {lines_ctes()} SELECT value, ra, decl FROM pos"


def _block_bytes_sql() -> str:
    from skytiles.jobs.grids import grid_ctes
    ctes = grid_ctes("equatorial", cols="value, strlen(value) + 1 AS nb",
                     source=f"WITH {lines_ctes()} SELECT * FROM valid")
    return f"""WITH {ctes}
SELECT block_id, count(*) AS n_rows, CAST(sum(nb) AS BIGINT) AS n_bytes, sum(nb) > {BLOCK_TARGET_BYTES} AS over_target
FROM copies GROUP BY block_id"""


BLOCK_BYTES_SQL = _block_bytes_sql()

INT_SQL_RE = "[+-]?[0-9]+"
_SQL_INT_TYPES = {"bigint": "BIGINT", "int": "INTEGER", "smallint": "SMALLINT"}


def _field_ok_sql(k: int, name: str, dtype, required: bool) -> str:
    f = f"fs[{k + 1}]"
    kind = dtype.simpleString()
    if kind == "string":
        check = "true"
    elif kind == "double":
        check = f"regexp_full_match({f}, '{NUMBER_SQL_RE}') AND isfinite(TRY_CAST({f} AS DOUBLE))"
    else:
        check = f"regexp_full_match({f}, '{INT_SQL_RE}') AND TRY_CAST({f} AS {_SQL_INT_TYPES[kind]}) IS NOT NULL"
    null_ok = "false" if required else "true"
    return f"(CASE WHEN {f} = 'NULL' THEN {null_ok} ELSE coalesce({check}, false) END)"


def classified_lines_ctes(kind: CatalogKind, table: str) -> str:
    """CTEs of scanned, non-empty lines with their first invalid reason (cl) and the valid ones (vl)."""
    ok_all = " AND ".join(_field_ok_sql(k, n, t, n in kind.not_null) for k, (n, t) in enumerate(kind.columns))
    ra, decl = f"fs[{kind.ra_field + 1}]", f"fs[{kind.decl_field + 1}]"
    num = lambda f: f"CASE WHEN regexp_full_match({f}, '{NUMBER_SQL_RE}') THEN TRY_CAST({f} AS DOUBLE) END"
    return rf"""l AS (SELECT path, modified, regexp_replace(value, '\r$', '') AS value FROM {table} WHERE suffix(path, '.csv')),
ne AS (SELECT *, string_split(value, ',') AS fs FROM l WHERE length(value) > 0),
cl AS (SELECT path, modified, value, fs,
              CASE WHEN regexp_full_match(value, '\s*') THEN 'blank'
                   WHEN value = '{kind.header}' THEN 'header'
                   WHEN len(fs) <> {kind.n_fields} THEN 'field_count'
                   WHEN NOT coalesce(isfinite({num(ra)}) AND isfinite({num(decl)})
                                     AND {num(ra)} BETWEEN 0 AND 360 AND {num(decl)} BETWEEN -90 AND 90, false)
                        THEN 'position'
                   WHEN NOT ({ok_all}) THEN 'value' END AS reason FROM ne),
vl AS (SELECT * FROM cl WHERE reason IS NULL)"""


def typed_sql(kind: CatalogKind, names: list[str]) -> str:
    """Select list turning fields into the named typed columns (NULL token to null)."""
    index = {n: (k, t) for k, (n, t) in enumerate(kind.columns)}
    out = []
    for n in names:
        k, t = index[n]
        sql_type = {"string": "VARCHAR", "double": "DOUBLE", **_SQL_INT_TYPES}[t.simpleString()]
        out.append(f"CASE WHEN fs[{k + 1}] = 'NULL' THEN NULL ELSE CAST(fs[{k + 1}] AS {sql_type}) END AS {n}")
    return ", ".join(out)


INVALID_LINES_SQL = f"WITH {classified_lines_ctes(SOURCE, 'detection_lines')} SELECT path, value, reason FROM cl WHERE reason IS NOT NULL"
LOAD_TYPED_DETECTIONS_SQL = f"WITH {classified_lines_ctes(SOURCE, 'detection_lines')} SELECT {typed_sql(SOURCE, SOURCE_SUMMARY)} FROM vl"
LOAD_TYPED_OBJECTS_SQL = f"WITH {classified_lines_ctes(OBJECT, 'object_lines')} SELECT {typed_sql(OBJECT, OBJECT_SUMMARY)} FROM vl"


def ingest_sql(kind: CatalogKind, lines_table: str, catalog_table: str, summary: list[str]) -> str:
    """New rows of a landing batch: latest version per key, keys already in the catalog dropped."""
    key = kind.key
    k = [n for n, _ in kind.columns].index(key) + 1
    return f"""WITH {classified_lines_ctes(kind, lines_table)},
ranked AS (SELECT *, row_number() OVER (PARTITION BY CAST(fs[{k}] AS BIGINT)
                                        ORDER BY modified DESC, path DESC, value DESC) AS rk FROM vl),
win AS (SELECT * FROM ranked WHERE rk = 1 AND CAST(fs[{k}] AS BIGINT) NOT IN (SELECT {key} FROM {catalog_table}))
SELECT {typed_sql(kind, summary)} FROM win"""


INGEST_DETECTION_FILES_SQL = ingest_sql(SOURCE, "detection_lines", "detections", SOURCE_SUMMARY)
INGEST_OBJECT_FILES_SQL = ingest_sql(OBJECT, "object_lines", "sky_objects", OBJECT_SUMMARY)

SIZE_GRID_SQL = f"""WITH RECURSIVE
sz AS (SELECT CAST(coalesce(sum(strlen(value) + 1), 0) AS BIGINT) AS input_bytes FROM detection_lines
       WHERE suffix(path, '.csv')),
n0 AS (SELECT input_bytes, CAST(ceil(input_bytes / {BLOCK_TARGET_BYTES}) AS BIGINT) AS n FROM sz),
nn AS (SELECT input_bytes, CASE WHEN n < 2 OR NOT EXISTS (SELECT 1 FROM range(2, CAST(floor(sqrt(n)) AS BIGINT) + 1) t(d)
                                                      WHERE n % d = 0) THEN n + 1 ELSE n END AS n FROM n0),
f(rest, d, k, c, r) AS (SELECT n, 2, 0, 1, 1 FROM nn
    UNION ALL
    SELECT CASE WHEN rest % d = 0 THEN rest // d ELSE rest END, CASE WHEN rest % d = 0 THEN d ELSE d + 1 END,
           CASE WHEN rest % d = 0 THEN k + 1 ELSE k END,
           CASE WHEN rest % d = 0 AND k % 2 = 0 THEN c * d ELSE c END,
           CASE WHEN rest % d = 0 AND k % 2 = 1 THEN r * d ELSE r END
    FROM f WHERE rest > 1)
SELECT nn.input_bytes, CAST(nn.n AS INTEGER) AS n_blocks, CAST(f.c AS INTEGER) AS grid_cols, CAST(f.r AS INTEGER) AS grid_rows
FROM nn, f WHERE f.rest = 1"""
