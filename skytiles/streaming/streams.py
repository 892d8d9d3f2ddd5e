"""Structured Streaming jobs: assigning arriving rows to a saved layout,
running counts per block, and loading landing files as they arrive.

Every query keeps its progress in a checkpoint folder, so a restart after a
stop resumes from the last committed micro-batch:

* the file sink of :func:`assign_stream_to_layout` commits each batch's
  files through its metadata log, so readers never see a batch twice;
* the counts of :func:`block_count_stream` live in the state store and are
  written per batch id, so re-running a batch overwrites, never adds;
* :func:`ingest_stream` keeps each batch's lines in a folder named by its
  batch id; :func:`skytiles.plans.ingest.landed_rows` then picks one per key
  over all batches, so the result doesn't depend on how files fall into them;
* :func:`outburst_stream` keeps the bright detections of each object in the state
  store and reports an object's outbursts whenever they change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytiles.functions.frames import with_frame
from skytiles.operators.assign import assign_rectangles
from skytiles.plans.ingest import land_lines
from skytiles.sources.schemas import CatalogKind


def table_stream(spark: SparkSession, pattern: str, schema, max_files: int = 1000) -> DataFrame:
    """The Parquet files that a path pattern names, or that lie in the folders it names, as a stream."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(pattern)


def landing_stream(spark: SparkSession, folder: str, max_files: int = 100) -> DataFrame:
    """Lines of ``*.csv`` files arriving below ``folder``, in modification order, with path and time."""
    return (spark.readStream.format("text").option("pathGlobFilter", "*.csv")
            .option("recursiveFileLookup", "true").option("maxFilesPerTrigger", max_files)
            .option("lineSep", "\n").load(folder)
            .select(F.col("_metadata.file_path").alias("path"),
                    F.col("_metadata.file_modification_time").alias("modified"), "value"))


def _run(query: StreamingQuery, once: bool) -> StreamingQuery:
    if once:
        query.awaitTermination()
    return query


def assign_stream_to_layout(stream: DataFrame, rects: DataFrame, out_dir: str, checkpoint: str,
                            frame: str = "equatorial", ra: str = "ra", decl: str = "decl",
                            once: bool = True) -> StreamingQuery:
    """Write arriving rows under ``out_dir/block_id=N/`` of a saved layout (null block outside it).

    The layout is a small static table joined to each micro-batch by its
    coarse cell index; no state is kept, so arrival order does not matter.
    """
    placed = assign_rectangles(with_frame(stream, frame, ra, decl), rects).drop("x", "y")
    writer = (placed.writeStream.format("parquet").partitionBy("block_id")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if once else writer
    return _run(writer.start(out_dir), once)


def block_count_stream(stream: DataFrame, rects: DataFrame, out_dir: str, checkpoint: str,
                       frame: str = "equatorial", ra: str = "ra", decl: str = "decl",
                       once: bool = True) -> StreamingQuery:
    """Running rows per saved block (null for rows outside the layout), rewritten each batch.

    The complete counts of batch N go to ``out_dir/batch_id=N``; the latest
    batch folder is the current answer (see :func:`latest_counts`).
    """
    placed = assign_rectangles(with_frame(stream.select(ra, decl), frame, ra, decl), rects)
    counts = placed.groupBy("block_id").agg(F.count(F.lit(1)).alias("n_rows"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # a batch re-run after a restart of this query replaces its own earlier attempt
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer
    return _run(writer.start(), once)


def latest_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts written by the most recent batch of :func:`block_count_stream`."""
    all_batches = spark.read.parquet(out_dir)
    last = all_batches.agg(F.max("batch_id")).first()[0]
    return all_batches.where(F.col("batch_id") == last).drop("batch_id")


def ingest_stream(stream: DataFrame, kind: CatalogKind, out_dir: str, checkpoint: str,
                  once: bool = True) -> StreamingQuery:
    """Validate arriving landing lines and keep the latest per key, one folder per micro-batch.

    No batch reads the catalog or earlier batches; ``landed_rows`` settles
    which rows are new and which version of a row counts.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # a batch re-run after a restart of this query replaces its own earlier attempt
        land_lines(batch, kind, out_dir, f"batch-{batch_id:012d}", "overwrite")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    return _run(writer.start(), once)


def find_outbursts(bright: DataFrame, longest_gap: float) -> DataFrame:
    """Add ``run`` to bright detections (objectId, time): the number of the outburst of its object that each belongs to, from 0."""
    by_time = Window.partitionBy("objectId").orderBy("time")
    starts_next = F.coalesce(F.col("time") - F.lag("time").over(by_time) > longest_gap, F.lit(False))
    return bright.withColumn("_starts_next", starts_next.cast("int")).withColumn("run", F.sum("_starts_next").over(by_time)).drop("_starts_next")


def outburst_stream(bright: DataFrame, out_dir: str, checkpoint: str, longest_gap: float, once: bool = True) -> StreamingQuery:
    """Report runs of bright detections (objectId, sourceId, time, ratio) of an object, and go on with them as more arrive.

    Each object's bright detections are kept as state, so late ones count
    however late, and repeated ones don't.  An object that changes is reported
    anew, all its outbursts under one version; :func:`latest_outbursts` gives the
    newest.
    """
    # only new detections pass the first step, so an object that got none isn't reported
    known = (bright.dropDuplicates(["objectId", "sourceId"])
             .groupBy("objectId").agg(F.collect_list(F.struct("time", "ratio")).alias("detections")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        detections = batch.select("objectId", F.size("detections").cast("long").alias("version"), F.inline("detections"))
        found = find_outbursts(detections, longest_gap).groupBy("objectId", "version", "run").agg(
            F.min("time").alias("start_time"), F.max("time").alias("end_time"), F.count("*").alias("n_detections"), F.max("ratio").alias("peak_ratio"))
        # a batch re-run after a restart of this query replaces its own earlier attempt
        found.drop("run").write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    writer = known.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    return _run(writer.start(), once)


def latest_outbursts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The outbursts of each object as last reported by :func:`outburst_stream`."""
    reports = spark.read.parquet(out_dir).drop("batch_id")
    newest = reports.groupBy("objectId").agg(F.max("version").alias("version"))
    return reports.join(newest, ["objectId", "version"], "left_semi").drop("version")
