"""Writing block-partitioned catalogs, their manifests, and reading them back.

Each job writes a new run folder inside its result folder (the ``out_dir``
given, or a fresh folder of the shared output root), commits it once every
part is written (see :mod:`skytiles.plans.versions`), and returns what it
wrote, read back from storage.  A rerun replaces the result without
removing the earlier run.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytiles.jobs.grids import COLS, ROWS
from skytiles.operators.assign import assign_block, assign_overlap, checked_broadcast, colocate
from skytiles.operators.grid import DEFAULT_MARGIN, block_count, fit_grid, grid_shape
from skytiles.plans.layouts import positions
from skytiles.plans.manifest_text import manifest_text_frame
from skytiles.plans.partition import (ADAPTIVE, BALANCED, OVERLAP, TRANSFORMED, UNIFORM, PartitionSpec,
                                      layout_rows, open_layout, partition_catalog, restore, search_box)
from skytiles.plans.revisions import revise_blocks
from skytiles.plans.versions import commit, latest_run, new_run
from skytiles.session import new_output_dir, reliable_checkpoint
from skytiles.sources.landing import fields, is_finite, position_valid_lines, scan_catalog_lines, drop_blank_lines, with_position
from skytiles.sources.schemas import SOURCE, SOURCE_SUMMARY
from skytiles.sources.tables import DETECTION_LINES, DETECTIONS, OBJECTS, read_table

RECT = ["x_lo", "x_hi", "y_lo", "y_hi"]
# The deep exposure of the crowded field, rejected after processing.
DEEP_EXPOSURE = 998877665042


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """A new run folder inside the result folder."""
    return new_run(out_dir or new_output_dir(spark, name))


# ------------------------------------------------------------------ typed catalog

def write_blocks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Detections written once each under their equatorial block, all 107 columns unchanged."""
    out = _out(spark, out_dir, "write_blocks")
    data, _, _ = partition_catalog(read_table(spark, data_dir, DETECTIONS), UNIFORM, out)
    commit(spark, out)
    return spark.read.parquet(data).select("sourceId", "ra", "decl", "block_id")


def write_manifest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The equatorial layout's manifest, written beside the data and read back."""
    out = _out(spark, out_dir, "write_manifest")
    _, manifest, _ = partition_catalog(read_table(spark, data_dir, DETECTIONS), UNIFORM, out)
    commit(spark, out)
    return spark.read.parquet(manifest).select(
        "block_id", "base_id", *RECT, "n_rows", "frame", "grid_cols", "grid_rows",
        "min_x", "max_x", "min_y", "max_y")


def manifest_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The equatorial layout's manifest rendered as the sectioned text file, one row per line.

    Only the layout is computed (bounds and counts over two columns); no
    payload is written.
    """
    from skytiles.plans.partition import layout_copies
    part = layout_copies(read_table(spark, data_dir, DETECTIONS).select("ra", "decl"), UNIFORM)
    return manifest_text_frame(spark, part.manifest)


def partition_ecliptic(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Detections on a 4 x 10 true-ecliptic grid with 5% margins, written and read back."""
    out = _out(spark, out_dir, "partition_ecliptic")
    spec = PartitionSpec(frame="ecliptic", margin=DEFAULT_MARGIN)
    data, _, _ = partition_catalog(read_table(spark, data_dir, DETECTIONS), spec, out)
    commit(spark, out)
    return spark.read.parquet(data).select("sourceId", "block_id", "is_primary")


def partition_objects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The object catalog on its own positions (ra_PS, decl_PS), equatorial 4 x 10 with margins."""
    out = _out(spark, out_dir, "partition_objects")
    spec = PartitionSpec(margin=DEFAULT_MARGIN, ra="ra_PS", decl="decl_PS")
    data, _, _ = partition_catalog(read_table(spark, data_dir, OBJECTS), spec, out)
    commit(spark, out)
    return spark.read.parquet(data).select("objectId", "block_id", "is_primary")


def partition_balanced(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       cap: int = BALANCED.cap) -> DataFrame:
    """Detections on the legacy layout split until every block meets the cap or is flagged."""
    out = _out(spark, out_dir, "partition_balanced")
    spec = PartitionSpec(frame="legacy", margin=DEFAULT_MARGIN, cap=cap, rounding="ceil", max_rounds=10)
    data, manifest, _ = partition_catalog(read_table(spark, data_dir, DETECTIONS), spec, out)
    commit(spark, out)
    blocks = spark.read.parquet(manifest).select("block_id", *RECT)
    return (spark.read.parquet(data).select("sourceId", "block_id", "is_primary")
            .join(checked_broadcast(blocks), "block_id").select("sourceId", *RECT, "is_primary"))


def withdraw_exposure(spark: SparkSession, data_dir: str, out_dir: str | None = None, exposure: int = DEEP_EXPOSURE) -> DataFrame:
    """Take a rejected exposure's detections out of the stored catalog, border copies included.

    The layout in the result folder is changed; if it holds none, the detections
    are first written there on the equatorial grid with 5% margins.  Only blocks
    with rows of the exposure are written again.  Rows without an exposure stay,
    and so does the grid.
    """
    out = out_dir or new_output_dir(spark, "withdraw_exposure")
    if latest_run(spark, out) is None:
        run = new_run(out)
        partition_catalog(read_table(spark, data_dir, DETECTIONS), OVERLAP, run)
        commit(spark, run)
    withdrawn = F.col("scienceCcdExposureId") == exposure
    revise_blocks(spark, out, withdrawn, lambda rows: rows.where(~F.coalesce(withdrawn, F.lit(False))))
    return layout_rows(spark, *open_layout(spark, out)).select("sourceId", "block_id", "is_primary")


def restore_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The catalog read back from its ecliptic block directories, primary copies only."""
    out = _out(spark, out_dir, "restore_catalog")
    spec = PartitionSpec(frame="ecliptic", margin=DEFAULT_MARGIN)
    data, _, _ = partition_catalog(read_table(spark, data_dir, DETECTIONS), spec, out)
    commit(spark, out)
    return restore(spark, data).select(*SOURCE_SUMMARY)


def colocate_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin copies shuffled so each block is exactly one partition, tagged with that partition."""
    xy = positions(read_table(spark, data_dir, DETECTIONS).select("sourceId", "ra", "decl"), "equatorial")
    grid = fit_grid(xy, "equatorial", COLS, ROWS, DEFAULT_MARGIN)
    copies = assign_overlap(xy, grid).select("sourceId", "block_id", "is_primary")
    return colocate(copies, n_ids=grid.n_blocks).withColumn("part", F.spark_partition_id())


def box_search(spark: SparkSession, data_dir: str, ra_ranges=((359.5, 360.0, False), (0.0, 0.5, True)),
               decl_range=(-1.0, 1.0), out_dir: str | None = None) -> DataFrame:
    """Rows in an ra/decl box crossing ra 0, reading only the blocks whose rectangles meet it.

    Each ra range is (lo, hi, hi_included).  If ``out_dir`` holds a committed
    layout, that is searched; else the catalog is written there by block
    first.  :func:`skytiles.plans.partition.search_box` then picks the block
    ids from the manifest, which reach the reader as a partition filter, so
    other blocks' files are never listed or opened.
    """
    if out_dir and latest_run(spark, out_dir):
        data, manifest = open_layout(spark, out_dir)
    else:
        out = _out(spark, out_dir, "box_search")
        data, manifest, _ = partition_catalog(read_table(spark, data_dir, DETECTIONS), UNIFORM, out)
        commit(spark, out)
    return search_box(spark, data, manifest, ra_ranges, decl_range).select("sourceId", "ra", "decl")


# ------------------------------------------------------------------ raw landing lines

def light_reason():
    """Why a scanned, non-empty line cannot be placed: wrong field count or a non-finite position."""
    return (F.when(F.size(fields(F.col("value"))) != SOURCE.n_fields, F.lit("field_count"))
            .when(~(is_finite(F.col("ra")) & is_finite(F.col("decl"))), F.lit("position")))


def light_quarantine(lines: DataFrame) -> DataFrame:
    """Lines the partitioning jobs cannot place, with path, value and reason."""
    scanned = with_position(drop_blank_lines(scan_catalog_lines(lines)), SOURCE)
    return scanned.withColumn("reason", light_reason()).where(F.col("reason").isNotNull()) \
        .select("path", "value", "reason")


ON_INVALID = ("quarantine", "error")


def partition_lines(lines: DataFrame, spec: PartitionSpec, out_dir: str,
                    on_invalid: str = "quarantine", fmt: str = "parquet") -> tuple[str, str]:
    """Raw catalog lines to a block layout: valid lines written as is.

    Lines that cannot be placed (wrong field count, non-finite position) are
    written to ``out_dir/quarantine`` with a reason; with
    ``on_invalid="error"`` the job stops instead, before writing any block.

    The raw text is read twice: once to classify every line and keep its
    parsed position (checkpointed, with path and text only for the few
    invalid lines), and once to write the payload.  Bounds, counts and the
    quarantine all come from the checkpoint.
    """
    if on_invalid not in ON_INVALID:
        raise ValueError(f"on_invalid must be one of {ON_INVALID}")
    scanned = with_position(drop_blank_lines(scan_catalog_lines(lines)), SOURCE)
    bad = F.col("reason").isNotNull()
    tagged = reliable_checkpoint(scanned.withColumn("reason", light_reason()).select(
        "ra", "decl", "reason", F.when(bad, F.col("path")).alias("path"), F.when(bad, F.col("value")).alias("value")))
    quarantine = tagged.where(bad).select("path", "value", "reason")
    if on_invalid == "error":
        first = quarantine.first()
        if first is not None:
            raise ValueError(f"invalid catalog line in {first['path']}: {first['reason']}")
    quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    valid = position_valid_lines(lines, SOURCE).select("value", "ra", "decl")
    positions = tagged.where(~bad).select("ra", "decl")
    data, manifest, _ = partition_catalog(valid, spec, out_dir, payload=["value"], positions=positions, fmt=fmt)
    return data, manifest


def catalog_bytes(lines: DataFrame) -> int:
    """Bytes of the ``.csv`` landing files, one for each line's end included."""
    scanned = lines.where(F.col("path").endswith(".csv"))
    return int(scanned.agg(F.coalesce(F.sum(F.octet_length("value") + 1), F.lit(0)).alias("b")).first()["b"])


def partition_files(spark: SparkSession, source_dir: str, result_dir: str, spec: PartitionSpec = UNIFORM,
                    on_invalid: str = "quarantine", fmt: str = "parquet", target_bytes: int | None = None):
    """The whole job on a folder of landing files: only ``*.csv`` files are read.

    With ``target_bytes``, the files are measured first, and the shape of the
    grid follows from their size and that of a block.  ``fmt="text"`` writes each
    row as its block id, a tab and the line.  The result is a new committed run
    folder inside ``result_dir``; returns its (data path, manifest path).
    """
    from skytiles.sources.landing import read_landing
    lines = read_landing(spark, source_dir)
    if target_bytes is not None:
        cols, rows = grid_shape(block_count(catalog_bytes(lines), target_bytes))
        spec = replace(spec, cols=cols, rows=rows)
    run = new_run(result_dir)
    data, manifest = partition_lines(lines, spec, run, on_invalid, fmt)
    commit(spark, run)
    return data, manifest


def _lines_job(spark, data_dir, spec, name, out_dir, with_rect=False, with_primary=True):
    out = _out(spark, out_dir, name)
    data, manifest = partition_lines(read_table(spark, data_dir, DETECTION_LINES), spec, out)
    commit(spark, out)
    rows = spark.read.parquet(data)
    if with_rect:
        blocks = spark.read.parquet(manifest).select("block_id", *RECT)
        return rows.join(checked_broadcast(blocks), "block_id").select("value", *RECT, "is_primary")
    return rows.select("value", "block_id", *(["is_primary"] if with_primary else []))


def partition_uniform(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landing lines to the uniform 4 x 10 equatorial layout with a manifest."""
    return _lines_job(spark, data_dir, UNIFORM, "partition_uniform", out_dir, with_primary=False)


def partition_overlap(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landing lines to equatorial blocks with 5% border copies."""
    return _lines_job(spark, data_dir, OVERLAP, "partition_overlap", out_dir)


def partition_transformed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landing lines to legacy-frame blocks with 5% border copies."""
    return _lines_job(spark, data_dir, TRANSFORMED, "partition_transformed", out_dir)


def partition_adaptive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landing lines to the legacy layout with empty blocks dropped and overloaded ones split once."""
    return _lines_job(spark, data_dir, ADAPTIVE, "partition_adaptive", out_dir, with_rect=True)


def partition_by_size(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      target_bytes: int = 134217728) -> DataFrame:
    """Landing lines on a grid sized from their measured bytes and a block target."""
    cols, rows = grid_shape(block_count(catalog_bytes(read_table(spark, data_dir, DETECTION_LINES)), target_bytes))
    return _lines_job(spark, data_dir, PartitionSpec(cols=cols, rows=rows, margin=DEFAULT_MARGIN), "partition_by_size", out_dir)


def partition_adaptive_by_size(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               target_bytes: int = 134217728, cap: int = ADAPTIVE.cap) -> DataFrame:
    """Landing lines to the adaptive layout on a grid sized from their measured bytes.

    A strip is never thinner than the margin, so that a crowded block isn't cut
    into strips that all hold the same rows.
    """
    cols, rows = grid_shape(block_count(catalog_bytes(read_table(spark, data_dir, DETECTION_LINES)), target_bytes))
    spec = replace(ADAPTIVE, cols=cols, rows=rows, cap=cap, max_pieces=round(1 / DEFAULT_MARGIN))
    return _lines_job(spark, data_dir, spec, "partition_adaptive_by_size", out_dir, with_rect=True)


def partition_adaptive_text(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            cap: int = ADAPTIVE.cap) -> DataFrame:
    """Landing lines to the adaptive layout as text: block id, tab and line, border copies included.

    Each file holds lines of one block.  Older readers of layouts take this form
    together with the sectioned text manifest, which is written beside it.
    """
    out = _out(spark, out_dir, "partition_adaptive_text")
    data, _ = partition_lines(read_table(spark, data_dir, DETECTION_LINES), replace(ADAPTIVE, cap=cap), out, fmt="text")
    commit(spark, out)
    return spark.read.option("lineSep", "\n").text(data).select(F.col("value").alias("text"))


def write_blocks_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid lines in the original text output form, ``block_id<TAB>line``, one file per block.

    Rows are shuffled with one partition per block id, so each block's lines
    share one file, as consumers of the historical output expect.
    """
    out = _out(spark, out_dir, "write_blocks_text")
    valid = position_valid_lines(read_table(spark, data_dir, DETECTION_LINES), SOURCE)
    xy = positions(valid.select("value", "ra", "decl"), "equatorial")
    grid = fit_grid(xy, "equatorial", COLS, ROWS, None)
    assigned = assign_block(xy, grid).where(F.col("block_id").isNotNull())
    text = F.concat(F.col("block_id").cast("string"), F.lit("\t"), F.col("value"))
    (colocate(assigned, n_ids=grid.n_blocks).select(text.alias("value"))
        .write.mode("errorifexists").text(f"{out}/data"))
    commit(spark, out)
    return spark.read.option("lineSep", "\n").text(f"{out}/data").withColumnRenamed("value", "text")


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _sql():
    from skytiles.jobs.grids import grid_ctes
    from skytiles.jobs.lines import lines_ctes
    lines_src = f"WITH {lines_ctes()} SELECT value, ra, decl FROM valid"
    summary = ", ".join(SOURCE_SUMMARY)
    return {
        "write_blocks": f"""WITH {grid_ctes("equatorial", cols="sourceId, ra, decl")}
SELECT p.sourceId, p.ra, p.decl, base.base_id AS block_id FROM p JOIN base USING (rid)""",
        "write_manifest": f"""WITH {grid_ctes("equatorial")},
n AS (SELECT base_id AS block_id, count(*) AS n_rows FROM base GROUP BY base_id)
SELECT g.block_id, g.block_id AS base_id, x_lo, x_hi, y_lo, y_hi, CAST(coalesce(n.n_rows, 0) AS BIGINT) AS n_rows,
       'equatorial' AS frame, 4 AS grid_cols, 10 AS grid_rows, b.x0 AS min_x, b.x1 AS max_x, b.y0 AS min_y, b.y1 AS max_y
FROM g LEFT JOIN n USING (block_id), b""",
        "partition_uniform": f"""WITH {grid_ctes("equatorial", cols="value", source=lines_src)}
SELECT p.value, base.base_id AS block_id FROM p JOIN base USING (rid)""",
        "partition_overlap": f"""WITH {grid_ctes("equatorial", cols="value", source=lines_src)}
SELECT value, block_id, is_primary FROM copies""",
        "partition_transformed": f"""WITH {grid_ctes("legacy", cols="value", source=lines_src)}
SELECT value, block_id, is_primary FROM copies""",
        "write_blocks_text": f"""WITH {grid_ctes("equatorial", cols="value", source=lines_src)}
SELECT CAST(base.base_id AS VARCHAR) || chr(9) || p.value AS text FROM p JOIN base USING (rid)""",
        "partition_ecliptic": f"""WITH {grid_ctes("ecliptic")}
SELECT sourceId, block_id, is_primary FROM copies""",
        "partition_objects": f"""WITH {grid_ctes("equatorial", table="sky_objects", cols="objectId", ra="ra_PS", decl="decl_PS")}
SELECT objectId, block_id, is_primary FROM copies""",
        "withdraw_exposure": f"""WITH {grid_ctes("equatorial", cols="sourceId, scienceCcdExposureId")}
SELECT sourceId, block_id, is_primary FROM copies WHERE scienceCcdExposureId IS DISTINCT FROM {DEEP_EXPOSURE}""",
        "restore_catalog": f"SELECT {summary} FROM detections",
    }


REFERENCE_SQL = _sql()
WRITE_BLOCKS_SQL = REFERENCE_SQL["write_blocks"]
WRITE_MANIFEST_SQL = REFERENCE_SQL["write_manifest"]
PARTITION_UNIFORM_SQL = REFERENCE_SQL["partition_uniform"]
PARTITION_OVERLAP_SQL = REFERENCE_SQL["partition_overlap"]
PARTITION_TRANSFORMED_SQL = REFERENCE_SQL["partition_transformed"]
WRITE_BLOCKS_TEXT_SQL = REFERENCE_SQL["write_blocks_text"]
PARTITION_ECLIPTIC_SQL = REFERENCE_SQL["partition_ecliptic"]
PARTITION_OBJECTS_SQL = REFERENCE_SQL["partition_objects"]
RESTORE_CATALOG_SQL = REFERENCE_SQL["restore_catalog"]
WITHDRAW_EXPOSURE_SQL = REFERENCE_SQL["withdraw_exposure"]
BOX_SEARCH_SQL = """SELECT sourceId, ra, decl FROM detections
WHERE decl BETWEEN -1 AND 1 AND ((ra >= 359.5 AND ra < 360) OR (ra >= 0 AND ra <= 0.5))"""


def _partition_adaptive_sql() -> str:
    from skytiles.jobs.lines import lines_ctes
    from skytiles.jobs.splitting import split_ctes
    src = f"WITH {lines_ctes()} SELECT value, ra, decl FROM valid"
    return f"""WITH {split_ctes(cols="value", source=src)}
SELECT fin.value, fin.sx_lo AS x_lo, fin.sx_hi AS x_hi, fin.y_lo, fin.y_hi,
       coalesce(fin.parent_id = prim.parent_id AND fin.piece = prim.piece, false) AS is_primary
FROM fin LEFT JOIN prim USING (rid)"""


PARTITION_ADAPTIVE_SQL = _partition_adaptive_sql()


def partition_adaptive_text_sql(cap: int = ADAPTIVE.cap) -> str:
    from skytiles.jobs.lines import lines_ctes
    from skytiles.jobs.splitting import number_ctes, split_ctes
    src = f"WITH {lines_ctes()} SELECT value, ra, decl FROM valid"
    return f"""WITH {split_ctes(cap, cols="value", source=src)},
{number_ctes(cap)}
SELECT CAST(ids.block_id AS VARCHAR) || chr(9) || fin.value AS text FROM fin JOIN ids USING (parent_id, piece)"""


def partition_adaptive_by_size_sql(cap: int = ADAPTIVE.cap) -> str:
    from skytiles.jobs.lines import SIZE_GRID_SQL, lines_ctes
    from skytiles.jobs.splitting import split_ctes
    src = f"WITH {lines_ctes()} SELECT value, ra, decl FROM valid"
    shape = {"n_cols": "(SELECT grid_cols FROM shape)", "n_rows": "(SELECT grid_rows FROM shape)"}
    return f"""WITH shape AS ({SIZE_GRID_SQL}),
{split_ctes(cap, cols="value", source=src, max_pieces=20, **shape)}
SELECT fin.value, fin.sx_lo AS x_lo, fin.sx_hi AS x_hi, fin.y_lo, fin.y_hi,
       coalesce(fin.parent_id = prim.parent_id AND fin.piece = prim.piece, false) AS is_primary
FROM fin LEFT JOIN prim USING (rid)"""


PARTITION_ADAPTIVE_TEXT_SQL = partition_adaptive_text_sql()
PARTITION_ADAPTIVE_BY_SIZE_SQL = partition_adaptive_by_size_sql()


def _partition_by_size_sql() -> str:
    from skytiles.jobs.grids import grid_ctes
    from skytiles.jobs.lines import SIZE_GRID_SQL, lines_ctes
    src = f"WITH {lines_ctes()} SELECT value, ra, decl FROM valid"
    ctes = grid_ctes("equatorial", cols="value", source=src,
                     n_cols="(SELECT grid_cols FROM shape)", n_rows="(SELECT grid_rows FROM shape)")
    return f"""WITH shape AS ({SIZE_GRID_SQL}),
{ctes}
SELECT value, block_id, is_primary FROM copies"""


def _manifest_text_sql() -> str:
    from skytiles.jobs.grids import grid_ctes
    from skytiles.plans.manifest_text import COLS_LABEL, COUNT_HEADER, RECT_HEADER, RECT_TITLE, ROWS_LABEL, SIZE_LABEL
    num = lambda c: f"CAST({c} AS VARCHAR)"
    return f"""WITH {grid_ctes("equatorial")},
n AS (SELECT base_id AS block_id, count(*) AS n_rows FROM base GROUP BY base_id),
t AS (SELECT 1 AS k, 0 AS o, '{SIZE_LABEL}' || CAST((SELECT count(*) FROM g) AS VARCHAR) AS text
      UNION ALL SELECT 2, 0, '{ROWS_LABEL}{ROWS}'
      UNION ALL SELECT 3, 0, '{COLS_LABEL}{COLS}'
      UNION ALL SELECT 4, 0, '{RECT_TITLE}'
      UNION ALL SELECT 5, 0, '{RECT_HEADER}'
      UNION ALL SELECT 6, block_id, CAST(block_id AS VARCHAR) || ',' || {num("x_lo")} || ',' || {num("x_hi")}
                                    || ',' || {num("y_lo")} || ',' || {num("y_hi")} FROM g
      UNION ALL SELECT 7, 0, '{COUNT_HEADER}'
      UNION ALL SELECT 8, block_id, CAST(block_id AS VARCHAR) || ',' || CAST(n_rows AS VARCHAR) FROM n)
SELECT CAST(row_number() OVER (ORDER BY k, o) AS INTEGER) AS line_no, text FROM t"""


PARTITION_BY_SIZE_SQL = _partition_by_size_sql()
MANIFEST_TEXT_SQL = _manifest_text_sql()
