"""Jobs that load new landing files, remove repeats and check references."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytiles.functions.frames import frame_of_run, with_frame
from skytiles.jobs.manifests import SAVED_LAYOUT
from skytiles.operators.assign import assign_rectangles
from skytiles.plans.ingest import _read_if_exists, drop_existing, ingest_lines, land_lines
from skytiles.plans.ingest import resent_files as find_resent_files
from skytiles.plans.partition import layout_rows, open_layout, revision_path
from skytiles.plans.versions import commit, latest_run, new_run
from skytiles.session import new_output_dir, written
from skytiles.sources.landing import typed_columns
from skytiles.sources.manifests import read_manifests
from skytiles.sources.schemas import OBJECT, OBJECT_SUMMARY, SOURCE, SOURCE_SUMMARY
from skytiles.sources.tables import DETECTION_LINES, DETECTIONS, MANIFEST_LINES, OBJECT_LINES, OBJECTS, read_table


def dedupe_detections(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The detections with repeated rows removed, written with all 107 columns and read back.

    Rows sharing a sourceId are exact copies, so one per sourceId is kept: one
    shuffle on the id, after each task has dropped the repeats it sees.
    """
    run = new_run(out_dir or new_output_dir(spark, "dedupe_detections"))
    read_table(spark, data_dir, DETECTIONS).dropDuplicates(["sourceId"]).write.parquet(f"{run}/data")
    commit(spark, run)
    return spark.read.parquet(f"{run}/data").select(*SOURCE_SUMMARY)


def orphan_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct detections whose non-null objectId matches no object of the object catalog."""
    det = read_table(spark, data_dir, DETECTIONS).select("sourceId", "objectId").where(F.col("objectId").isNotNull())
    objs = read_table(spark, data_dir, OBJECTS).select("objectId")
    return det.join(objs, "objectId", "left_anti").dropDuplicates(["sourceId"]).select("sourceId", "objectId")


def ingest_detection_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append new valid detections from the landing lines, skipping ids already in the catalog."""
    out = out_dir or new_output_dir(spark, "ingest_detection_files")
    appended, _ = ingest_lines(read_table(spark, data_dir, DETECTION_LINES), SOURCE,
                               read_table(spark, data_dir, DETECTIONS), out)
    return spark.read.parquet(appended).select(*SOURCE_SUMMARY)


def ingest_object_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append new valid objects from the landing lines, skipping ids already in the object catalog."""
    out = out_dir or new_output_dir(spark, "ingest_object_files")
    appended, _ = ingest_lines(read_table(spark, data_dir, OBJECT_LINES), OBJECT,
                               read_table(spark, data_dir, OBJECTS), out)
    return spark.read.parquet(appended).select(*OBJECT_SUMMARY)


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files repeating an earlier file's lines, with the earliest such file."""
    return find_resent_files(read_table(spark, data_dir, DETECTION_LINES))


def append_to_layout(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     layout_path: str = SAVED_LAYOUT) -> DataFrame:
    """Append newly landed detections to the partitioned catalog in a result folder, using its saved layout.

    The folder's current layout takes the rows; if it has none yet, one is
    opened from the saved manifest.  A row is new if neither the catalog nor a
    block directory holds its id, so a run that was stopped is finished by the
    next, and a rerun after success appends nothing.  Rows go to the lowest
    rectangle of the folder's layout that holds them; those outside all are
    quarantined.  A layout with border copies takes no rows this way, since
    theirs would be missing: the job stops.  Last, a manifest with the counts of
    all rows now there is committed;
    :func:`skytiles.plans.partition.open_layout` returns it with the data.
    """
    out = out_dir or new_output_dir(spark, "append_to_layout")
    manifest_lines = read_table(spark, data_dir, MANIFEST_LINES)
    frame = frame_of_run(layout_path)
    run = latest_run(spark, out)
    if run is None:
        run = new_run(out)
        _saved_as_manifest(manifest_lines, layout_path, frame).write.parquet(f"{run}/manifest")
        commit(spark, run)
    manifest_path = open_layout(spark, out)[1]
    manifest = spark.read.parquet(manifest_path)
    if "margin_x" in manifest.columns and manifest.where("margin_x > 0 or margin_y > 0").limit(1).count():
        raise ValueError(f"the layout in {out} has border copies; rows can't be appended to it")
    frame = manifest.select("frame").first()["frame"]
    attempt = uuid.uuid4().hex
    landed = land_lines(read_table(spark, data_dir, DETECTION_LINES), SOURCE, f"{run}/incoming", attempt)
    known = read_table(spark, data_dir, DETECTIONS).select(F.col("sourceId").alias("_key"))
    stored = _stored(spark, run, manifest_path)
    if stored is not None:
        known = known.unionByName(stored.select(F.col("sourceId").alias("_key")))
    fresh = drop_existing(landed, known).select(*typed_columns(SOURCE))
    placed = written(assign_rectangles(with_frame(fresh, frame), manifest).drop("x", "y"), "placed")
    placed.where(F.col("block_id").isNull()).drop("block_id").write.parquet(f"{run}/quarantine/outside={attempt}")
    inside = placed.where(F.col("block_id").isNotNull())
    revised = "revision" in manifest.columns
    places = [r[0] for r in manifest.select("revision").distinct().collect()] if revised else [None]
    for place in places:  # rows join those of their block, wherever it lies since its last revision
        here = inside.join(manifest.where(F.col("revision").eqNullSafe(place)).select("block_id"), "block_id", "left_semi") if revised else inside
        here.withColumn("is_primary", F.lit(True)).write.mode("append").partitionBy("block_id").parquet(revision_path(f"{run}/data", place))
    _commit_counts(spark, run, manifest_path)
    return inside.select("sourceId", F.col("block_id").cast("int"))


def _saved_as_manifest(manifest_lines: DataFrame, layout_path: str, frame: str) -> DataFrame:
    """A saved text manifest as a layout's first manifest; its rows are counted as stored elsewhere."""
    saved = read_manifests(manifest_lines.where(F.col("path") == layout_path)).where(F.col("x_lo").isNotNull())
    n = F.coalesce("n_rows", F.lit(0)).cast("bigint")
    return saved.select("block_id", "x_lo", "x_hi", "y_lo", "y_hi", n.alias("n_rows"), n.alias("n_primary"),
                        F.lit(frame).alias("frame"), n.alias("n_elsewhere"))


def _stored(spark: SparkSession, run: str, manifest_path: str) -> DataFrame | None:
    """The rows in the block directories of a run, if it has any yet."""
    return None if _read_if_exists(spark, f"{run}/data") is None else layout_rows(spark, f"{run}/data", manifest_path)


def _commit_counts(spark: SparkSession, run: str, manifest_path: str) -> None:
    """Commit a manifest that counts the rows in the block directories of a run."""
    manifest = spark.read.parquet(manifest_path)
    elsewhere = F.col("n_elsewhere") if "n_elsewhere" in manifest.columns else F.lit(0)
    data = _stored(spark, run, manifest_path)
    if data is not None:
        counts = data.groupBy("block_id").agg(F.count(F.lit(1)).alias("_rows"),
                                              F.count_if("is_primary").alias("_primary"))
        manifest = manifest.join(counts, "block_id", "left").withColumns({
            "n_rows": elsewhere + F.coalesce("_rows", F.lit(0)),
            "n_primary": elsewhere + F.coalesce("_primary", F.lit(0))}).drop("_rows", "_primary")
    version = new_run(f"{run}/manifests")
    manifest.write.parquet(f"{version}/manifest")
    commit(spark, version)


# ---------------------------------------------------------------- reference SQL (DuckDB)

DEDUPE_DETECTIONS_SQL = f"SELECT DISTINCT {', '.join(SOURCE_SUMMARY)} FROM detections"
ORPHAN_DETECTIONS_SQL = """SELECT DISTINCT d.sourceId, d.objectId FROM detections d
WHERE d.objectId IS NOT NULL AND d.objectId NOT IN (SELECT objectId FROM sky_objects)"""
RESENT_FILES_SQL = r"""WITH l AS (SELECT path, modified, regexp_replace(value, '\r$', '') AS value
                      FROM detection_lines WHERE suffix(path, '.csv')),
f AS (SELECT path, min(modified) AS modified, list_sort(list(value)) AS lines FROM l GROUP BY path),
m AS (SELECT a.path, b.path AS original,
             row_number() OVER (PARTITION BY a.path ORDER BY b.modified, b.path) AS k
      FROM f a JOIN f b ON a.lines = b.lines AND (b.modified < a.modified OR (b.modified = a.modified AND b.path < a.path)))
SELECT path, original FROM m WHERE k = 1"""


def _append_sql() -> str:
    from skytiles.jobs.lines import classified_lines_ctes, typed_sql
    from skytiles.jobs.manifests import MANIFEST_ENTRIES_CTES
    return f"""WITH {classified_lines_ctes(SOURCE, "detection_lines")},
ranked AS (SELECT *, row_number() OVER (PARTITION BY CAST(fs[1] AS BIGINT)
                                        ORDER BY modified DESC, path DESC, value DESC) AS rk FROM vl),
win AS (SELECT * FROM ranked WHERE rk = 1 AND CAST(fs[1] AS BIGINT) NOT IN (SELECT sourceId FROM detections)),
new AS (SELECT {typed_sql(SOURCE, ["sourceId", "ra", "decl"])} FROM win),
{MANIFEST_ENTRIES_CTES},
lay AS (SELECT * FROM r1 WHERE path = '{SAVED_LAYOUT}')
SELECT new.sourceId, min(lay.block_id) AS block_id FROM new JOIN lay
  ON new.ra BETWEEN lay.x_lo AND lay.x_hi AND new.decl BETWEEN lay.y_lo AND lay.y_hi GROUP BY new.sourceId"""


APPEND_TO_LAYOUT_SQL = _append_sql()
