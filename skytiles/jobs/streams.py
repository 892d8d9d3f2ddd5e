"""Streaming jobs over the catalog tables, run to completion on what is there.

Each job streams a table of the data folder, writes through a checkpointed
query, and returns the sink read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytiles.jobs.manifests import SAVED_LAYOUT, saved_layout
from skytiles.plans.ingest import landed_rows
from skytiles.plans.versions import commit, new_run
from skytiles.session import new_output_dir
from skytiles.sources.landing import is_finite
from skytiles.sources.schemas import BANDS, SOURCE, SOURCE_SUMMARY
from skytiles.sources.tables import DETECTION_LINES, DETECTIONS, OBJECTS, read_table
from skytiles.streaming.streams import (assign_stream_to_layout, block_count_stream, ingest_stream, latest_counts,
                                        latest_outbursts, outburst_stream, table_stream)

# Standard errors above its catalog brightness at which an object counts as bright, and most days within an outburst.
BRIGHT_RATIO = 5.0
OUTBURST_GAP = 10.0


def _stream_of(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    schema = read_table(spark, data_dir, name).schema
    # a pattern, so that the stream takes a single file as well as a folder of part files
    return table_stream(spark, f"{data_dir.rstrip('/')}/{name}.parque[t]", schema)


def stream_assign_to_layout(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            layout_path: str = SAVED_LAYOUT) -> DataFrame:
    """Detections arriving as a stream, written into the saved layout's block directories."""
    out = out_dir or new_output_dir(spark, "stream_assign_to_layout")
    stream = _stream_of(spark, data_dir, DETECTIONS)
    assign_stream_to_layout(stream, saved_layout(spark, data_dir, layout_path), f"{out}/data", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/data").select("sourceId", F.col("block_id").cast("int"))


def stream_block_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        layout_path: str = SAVED_LAYOUT) -> DataFrame:
    """Running rows per saved block over a stream of detections (null block: outside the layout)."""
    out = out_dir or new_output_dir(spark, "stream_block_counts")
    stream = _stream_of(spark, data_dir, DETECTIONS)
    block_count_stream(stream, saved_layout(spark, data_dir, layout_path), f"{out}/counts", f"{out}/checkpoint")
    return latest_counts(spark, f"{out}/counts").select(F.col("block_id").cast("int"), "n_rows")


def stream_ingest_detection_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landing lines loaded as they arrive: validated, deduplicated, appended exactly once."""
    out = out_dir or new_output_dir(spark, "stream_ingest_detection_files")
    stream = _stream_of(spark, data_dir, DETECTION_LINES)
    ingest_stream(stream, SOURCE, f"{out}/catalog", f"{out}/checkpoint")
    run = new_run(f"{out}/appended")
    landed_rows(spark, f"{out}/catalog", SOURCE, read_table(spark, data_dir, DETECTIONS)).write.parquet(f"{run}/data")
    commit(spark, run)
    return spark.read.parquet(f"{run}/data").select(*SOURCE_SUMMARY)


def stream_brightness_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             least_ratio: float = BRIGHT_RATIO, longest_gap: float = OUTBURST_GAP) -> DataFrame:
    """Outbursts of objects above their catalog brightness, found while detections arrive.

    A detection is bright if its flux exceeds that of its object in the same band
    by ``least_ratio`` times their common error.  Bright detections of one object
    at most ``longest_gap`` days apart are one outburst.
    """
    out = out_dir or new_output_dir(spark, "stream_brightness_alerts")
    bands = [F.struct(F.lit(i).cast("smallint").alias("filterId"), F.col(f"{b}Flux_PS").alias("flux"), F.col(f"{b}Flux_PS_Sigma").alias("sigma")) for i, b in enumerate(BANDS)]
    expected = read_table(spark, data_dir, OBJECTS).select("objectId", F.inline(F.array(*bands))).where(is_finite(F.col("flux")) & is_finite(F.col("sigma")))
    error = F.sqrt(F.col("psfFluxSigma") * F.col("psfFluxSigma") + F.col("sigma") * F.col("sigma"))
    ratio = F.try_divide(F.col("psfFlux") - F.col("flux"), error)
    stream = _stream_of(spark, data_dir, DETECTIONS).select("sourceId", "objectId", "filterId", "taiMidPoint", "psfFlux", "psfFluxSigma")
    usable = is_finite(F.col("taiMidPoint")) & is_finite(F.col("psfFlux")) & is_finite(F.col("psfFluxSigma"))
    bright = stream.where(usable).join(expected, ["objectId", "filterId"]).select("objectId", "sourceId", F.col("taiMidPoint").alias("time"), ratio.alias("ratio"))
    outburst_stream(bright.where(F.col("ratio") >= least_ratio), f"{out}/outbursts", f"{out}/checkpoint", longest_gap)
    return latest_outbursts(spark, f"{out}/outbursts").select("objectId", "start_time", "end_time", "n_detections", "peak_ratio")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_EXPECTED_SQL = " UNION ALL ".join(f"SELECT objectId, {i} AS filterId, {b}Flux_PS AS flux, {b}Flux_PS_Sigma AS sigma FROM sky_objects" for i, b in enumerate(BANDS))


def stream_brightness_alerts_sql(least_ratio: float = BRIGHT_RATIO, longest_gap: float = OUTBURST_GAP) -> str:
    return f"""WITH d AS (SELECT * FROM detections QUALIFY row_number() OVER (PARTITION BY sourceId) = 1),
e AS ({_EXPECTED_SQL}),
r AS (SELECT d.objectId, taiMidPoint AS t, (psfFlux - flux) / nullif(sqrt(psfFluxSigma * psfFluxSigma + sigma * sigma), 0) AS ratio
      FROM d JOIN e ON d.objectId = e.objectId AND d.filterId = e.filterId
      WHERE isfinite(taiMidPoint) AND isfinite(psfFlux) AND isfinite(psfFluxSigma) AND isfinite(flux) AND isfinite(sigma)),
g AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY objectId ORDER BY t) > {longest_gap}, true) AS fresh FROM r WHERE ratio >= {least_ratio}),
o AS (SELECT *, sum(fresh::INT) OVER (PARTITION BY objectId ORDER BY t RANGE UNBOUNDED PRECEDING) AS k FROM g)
SELECT objectId, min(t) AS start_time, max(t) AS end_time, count(*) AS n_detections, max(ratio) AS peak_ratio FROM o GROUP BY objectId, k"""


STREAM_BRIGHTNESS_ALERTS_SQL = stream_brightness_alerts_sql()
