"""The partitioning job: catalog rows in, a block-partitioned dataset and its
manifest out.

The job makes a fixed number of passes whatever the data size:

1. bounds of (x, y) -- one aggregate reading two columns;
2. copies per block (and, for adaptive layouts, split rounds) -- aggregates
   over the same two columns, never the payload;
3. one payload shuffle that writes every block under ``data/block_id=N/``.

The payload shuffle sends each row to a file chosen from its block's row
count: a block gets ``ceil(n_rows / rows_per_file)`` files and rows are
spread over them by a hash, so a block holding a third of the catalog is
written by many equal tasks instead of one.  The manifest (one row per
block) is written beside the data, so partition discovery on ``data/`` sees
only rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytiles.functions.frames import with_frame
from skytiles.operators.assign import assign, assign_layout, checked_broadcast
from skytiles.operators.counts import DEFAULT_CAP
from skytiles.operators.grid import DEFAULT_MARGIN, Grid, fit_grid
from skytiles.operators.split import grid_layout
from skytiles.plans.layouts import adaptive_layout, balanced_layout
from skytiles.plans.manifest_text import write_manifest_text

# Rows per written file (the block row cap, about 128 MiB of catalog lines); a block is spread over ceil(n_rows / this) files.
DEFAULT_ROWS_PER_FILE = 175_000
# Consecutive files written by one task, most of them of one block.
FILES_PER_TASK = 4
FORMATS = ("parquet", "csv", "text")
MANIFEST_SCHEMA = ("block_id int, base_id int, x_lo double, x_hi double, y_lo double, y_hi double, "
                   "n_rows bigint, n_primary bigint, over_cap boolean, frame string, grid_cols int, "
                   "grid_rows int, min_x double, max_x double, min_y double, max_y double, "
                   "margin_x double, margin_y double")


@dataclass(frozen=True)
class PartitionSpec:
    """How to lay out a catalog.  The four historical versions are:
    uniform (equatorial, no margin), overlap (equatorial, 5%), transformed
    (legacy, 5%) and adaptive (legacy, 5%, cap 175000, one floor split).
    ``max_pieces`` bounds the strips that one round makes of a block.
    """

    frame: str = "equatorial"
    cols: int = 4
    rows: int = 10
    margin: float | None = None
    cap: int | None = None
    rounding: str = "floor"
    max_rounds: int = 1
    max_pieces: int | None = None
    ra: str = "ra"
    decl: str = "decl"


UNIFORM = PartitionSpec()
OVERLAP = PartitionSpec(margin=DEFAULT_MARGIN)
TRANSFORMED = PartitionSpec(frame="legacy", margin=DEFAULT_MARGIN)
ADAPTIVE = PartitionSpec(frame="legacy", margin=DEFAULT_MARGIN, cap=DEFAULT_CAP, rounding="floor", max_rounds=1)
BALANCED = PartitionSpec(frame="legacy", margin=DEFAULT_MARGIN, cap=DEFAULT_CAP, rounding="ceil", max_rounds=10)


def spec_for_size(size: int, block_size: int, **options) -> PartitionSpec:
    """A spec whose grid shape comes from a catalog size and a target block size (same units)."""
    from skytiles.operators.grid import block_count, grid_shape
    cols, rows = grid_shape(block_count(size, block_size))
    return PartitionSpec(cols=cols, rows=rows, **options)


@dataclass
class Partitioned:
    copies: DataFrame      # input columns + x, y, block_id, is_primary (+ rectangle for irregular layouts)
    manifest: DataFrame    # one row per block of the layout
    grid: Grid


def layout_copies(df: DataFrame, spec: PartitionSpec, narrow_checkpoint: bool = False,
                  positions: DataFrame | None = None) -> Partitioned:
    """Fit the layout to ``df`` and return its copies and manifest (nothing written yet).

    The layout (bounds, split rounds, counts) is derived from the narrow
    (x, y) projection only.  For columnar input that is two columns of the
    scan; for raw text, where each pass would re-read and re-parse whole
    lines, ``narrow_checkpoint`` materializes the parsed positions once in
    the checkpoint folder, so the lines are read once for the layout and
    once for the payload write.  ``positions`` (the spec's ra and decl
    columns only, already materialized by the caller) replaces that
    projection when given.
    """
    from skytiles.session import reliable_checkpoint
    spark = df.sparkSession
    xy = with_frame(df, spec.frame, spec.ra, spec.decl)
    if spec.margin is None:
        xy = xy.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    if positions is not None:
        narrow = with_frame(positions.select(spec.ra, spec.decl), spec.frame, spec.ra, spec.decl).select("x", "y")
        if spec.margin is None:
            narrow = narrow.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    else:
        narrow = xy.select("x", "y")
        if narrow_checkpoint:
            narrow = reliable_checkpoint(narrow)
    grid = fit_grid(narrow, spec.frame, spec.cols, spec.rows, spec.margin)
    if spec.cap is None:
        layout = grid_layout(spark, grid)
        copies, narrow_copies = assign(xy, grid), assign(narrow, grid)
    else:
        if spec.max_rounds == 1 and spec.rounding == "floor":
            layout = adaptive_layout(narrow, grid, spec.cap, "floor", spec.max_pieces)
        else:
            layout = balanced_layout(narrow, grid, spec.cap, spec.max_rounds).layout.drop("n_rows", "over_cap")
        copies, narrow_copies = assign_layout(xy, grid, layout), assign_layout(narrow, grid, layout)
    counts = (narrow_copies.select("block_id", "is_primary").groupBy("block_id")
                           .agg(F.count(F.lit(1)).alias("n_rows"),
                                F.count_if("is_primary").cast("bigint").alias("n_primary")))
    b = grid.bounds
    # counts has one row per occupied block, so it is bounded by the layout itself
    manifest = (layout.join(F.broadcast(counts), "block_id", "left")
                .select("block_id", "base_id", "x_lo", "x_hi", "y_lo", "y_hi",
                        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                        F.coalesce("n_primary", F.lit(0)).cast("bigint").alias("n_primary"),
                        (F.coalesce("n_rows", F.lit(0)) > F.lit(spec.cap if spec.cap is not None else 2**62))
                        .alias("over_cap"),
                        F.lit(spec.frame).alias("frame"), F.lit(grid.cols).alias("grid_cols"),
                        F.lit(grid.rows).alias("grid_rows"), F.lit(b.min_x).alias("min_x"),
                        F.lit(b.max_x).alias("max_x"), F.lit(b.min_y).alias("min_y"),
                        F.lit(b.max_y).alias("max_y"), F.lit(grid.margin_x).alias("margin_x"),
                        F.lit(grid.margin_y).alias("margin_y")))
    return Partitioned(copies, manifest, grid)


def file_plan(manifest: DataFrame, rows_per_file: int) -> DataFrame:
    """block_id, n_files and the first file index of each block (a dense numbering).

    It runs on the manifest (one row per block), so the window is cheap.
    """
    from pyspark.sql import Window
    plan = (manifest.where(F.col("n_rows") > 0)
            .select("block_id", F.greatest(F.ceil(F.col("n_rows") / F.lit(rows_per_file)), F.lit(1))
                    .cast("int").alias("n_files")))
    w = Window.orderBy("block_id").rowsBetween(Window.unboundedPreceding, -1)
    return plan.withColumn("first_file", F.coalesce(F.sum("n_files").over(w), F.lit(0)).cast("int"))


def place_rows(rows: DataFrame, manifest_rows: list, rows_per_file: int = DEFAULT_ROWS_PER_FILE,
               salt_cols: list[str] | None = None) -> DataFrame:
    """``rows`` shuffled so that each partition holds a few consecutive files of the blocks.

    ``manifest_rows`` are the collected rows of :func:`file_plan`: the block
    table, bounded by the number of blocks.  Each row goes to one file of its
    block by a hash of ``salt_cols`` (deterministic, so a retried task sends
    every row to the same file).  File ids are dense, and FILES_PER_TASK of
    them make a partition, so the single shuffle has far fewer tasks than
    files, and a crowded block is still written by many.
    """
    spark = rows.sparkSession
    plan = spark.createDataFrame(manifest_rows, "block_id int, n_files int, first_file int")
    total = max(1, sum(r["n_files"] for r in manifest_rows))
    salt_src = [F.col(c) for c in (salt_cols or rows.columns)]
    placed = (rows.join(F.broadcast(plan), "block_id")
                  .withColumn("_file", F.col("first_file") + F.pmod(F.xxhash64(*salt_src), F.col("n_files")).cast("int"))
                  .drop("n_files", "first_file"))
    tasks = -(-total // FILES_PER_TASK)
    return placed.withColumn("_file", F.floor(F.col("_file") / FILES_PER_TASK).cast("int")).repartitionById(tasks, "_file").drop("_file")


def write_partitioned(rows: DataFrame, manifest_rows: list, out_dir: str, rows_per_file: int = DEFAULT_ROWS_PER_FILE,
                      fmt: str = "parquet", salt_cols: list[str] | None = None) -> str:
    """Write ``rows`` (with block_id) under ``out_dir/data/block_id=N/``; the folder must be new."""
    data = place_rows(rows, manifest_rows, rows_per_file, salt_cols)
    if fmt == "text":
        data = data.select("block_id", F.concat(F.col("block_id").cast("string"), F.lit("\t"), F.col("value")).alias("value"))
    path = f"{out_dir}/data"
    writer = data.write.mode("errorifexists").partitionBy("block_id").option("maxRecordsPerFile", rows_per_file)
    if fmt == "csv":
        writer = writer.option("header", "false").option("nullValue", "NULL")
    writer.format(fmt).save(path)
    return path


def partition_catalog(df: DataFrame, spec: PartitionSpec, out_dir: str, payload: list[str] | None = None,
                      rows_per_file: int = DEFAULT_ROWS_PER_FILE, narrow_checkpoint: bool = False,
                      positions: DataFrame | None = None, fmt: str = "parquet") -> tuple[str, str, Partitioned]:
    """Lay out ``df`` by ``spec`` and write it with its manifest under ``out_dir`` (a new folder).

    Nothing is overwritten: jobs that rerun into the same result folder give
    each run its own folder (:mod:`skytiles.plans.versions`).

    ``payload`` names the columns written with each row (default: the input
    columns) and ``fmt`` their format: ``parquet``, ``csv`` (headerless,
    ``NULL`` for null, the block id in the directory name) or ``text`` (the
    block id, a tab and the column ``value`` as it is).  The manifest is
    written as a table (``manifest/``) and in the sectioned text form
    (``properties/``).  Returns (data path, manifest
    path, the layout).
    """
    payload = payload or df.columns
    part = layout_copies(df, spec, narrow_checkpoint, positions)
    manifest_path = f"{out_dir}/manifest"
    part.manifest.write.mode("errorifexists").parquet(manifest_path)
    manifest = df.sparkSession.read.parquet(manifest_path)
    # the same manifest in the sectioned text form older readers consume
    write_manifest_text(df.sparkSession, manifest, f"{out_dir}/properties")
    plan_rows = file_plan(manifest, rows_per_file).collect()
    rows = part.copies.select(*payload, "block_id", "is_primary")
    if fmt not in FORMATS:
        raise ValueError(f"fmt must be one of {FORMATS}")
    data_path = write_partitioned(rows, plan_rows, out_dir, rows_per_file, fmt=fmt, salt_cols=payload)
    return data_path, manifest_path, Partitioned(part.copies, manifest, part.grid)


def read_blocks(spark: SparkSession, data_path: str, block_ids: list[int] | None = None) -> DataFrame:
    """Read a partitioned catalog back, optionally only some blocks (partition pruning)."""
    df = spark.read.parquet(data_path)
    if block_ids is not None:
        df = df.where(F.col("block_id").isin(block_ids))
    return df


def rows_of_blocks(rows: DataFrame, blocks: DataFrame) -> DataFrame:
    """The stored ``rows`` that lie in ``blocks`` (block_id); other blocks' directories aren't read.

    Spark picks directories by a joined table only if that table is filtered by a
    comparison, so there is one here that every block id meets.
    """
    return rows.join(checked_broadcast(blocks.where("block_id >= 0")), "block_id", "left_semi").select(*rows.columns)


def layout_rows(spark: SparkSession, data_path: str, manifest_path: str) -> DataFrame:
    """The rows that a layout's manifest stands for, with block_id and is_primary.

    Blocks that were changed later lie in a folder of their own, which the
    manifest's ``revision`` names; the others lie under ``data_path``.  There is
    one read per revision, and its block directories are picked by a join with
    the manifest.
    """
    rows = spark.read.parquet(data_path)
    manifest = spark.read.parquet(manifest_path)
    places = [r[0] for r in manifest.select("revision").distinct().collect()] if "revision" in manifest.columns else []
    if not any(places):
        return rows
    parts = []
    for place in places:
        blocks = manifest.where(F.col("revision").eqNullSafe(place)).select("block_id")
        stored = spark.read.schema(rows.schema).parquet(revision_path(data_path, place)) if place else rows
        parts.append(rows_of_blocks(stored, blocks))
    return reduce(DataFrame.unionByName, parts)


def revision_path(data_path: str, revision: str | None) -> str:
    """The folder with the block directories of a revision."""
    return f"{data_path.rsplit('/', 1)[0]}/revisions/{revision}" if revision else data_path


def open_layout(spark: SparkSession, result_dir: str) -> tuple[str, str]:
    """(data path, manifest path) of the current run of a result folder.

    Rows appended later come with a manifest of their own, committed under
    ``manifests/`` of the run; the last one counts.
    """
    from skytiles.plans.versions import latest_run
    run = latest_run(spark, result_dir)
    if run is None:
        raise ValueError(f"no committed layout under {result_dir}")
    return f"{run}/data", f"{latest_run(spark, f'{run}/manifests') or run}/manifest"


def search_box(spark: SparkSession, data_path: str, manifest_path: str, ra_ranges, decl_range,
               ra: str = "ra", decl: str = "decl") -> DataFrame:
    """Rows of a partitioned catalog inside an ra/decl box, one per catalog row.

    ``ra_ranges`` are (lo, hi, hi_included) intervals, so a box crossing ra 0
    is two of them.  In an equatorial layout the manifest picks the blocks
    whose rectangles meet the box, and only those directories are read
    (partition pruning); other frames' rectangles say nothing about ra and
    decl, so every block is read.  Only primary copies are returned, so
    border copies never duplicate a row.
    """
    d0, d1 = decl_range
    manifest = spark.read.parquet(manifest_path)
    ids = None
    if manifest.where(F.col("frame") != "equatorial").limit(1).count() == 0:
        meets = F.lit(False)
        for lo, hi, _ in ra_ranges:
            meets = meets | ((F.col("x_lo") <= hi) & (F.col("x_hi") >= lo))
        ids = [r["block_id"] for r in manifest.where(meets & (F.col("y_lo") <= d1) & (F.col("y_hi") >= d0)
                                                    & (F.col("n_rows") > 0)).select("block_id").collect()]
    in_ra = F.lit(False)
    for lo, hi, hi_inc in ra_ranges:
        in_ra = in_ra | ((F.col(ra) >= lo) & ((F.col(ra) <= hi) if hi_inc else (F.col(ra) < hi)))
    rows = layout_rows(spark, data_path, manifest_path)
    if ids is not None:
        rows = rows.where(F.col("block_id").isin(ids))
    return rows.where(F.col("is_primary") & in_ra & F.col(decl).between(d0, d1))


def restore(spark: SparkSession, data_path: str) -> DataFrame:
    """The original catalog from a partitioned one: primary copies only, block columns dropped."""
    return read_blocks(spark, data_path).where(F.col("is_primary")).drop("block_id", "is_primary")
