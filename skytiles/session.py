"""Session helpers: the shared folder for checkpoints and job output.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``
(or set with ``SparkContext.setCheckpointDir``); it must be on a file system
every executor sees.  Nothing here falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_SUBDIR = "skytiles-output"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, if one is configured.

    A remote (Spark Connect) session has no local context; its setting is
    read from the configuration alone.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def shared_dir(spark: SparkSession) -> str:
    """Root for job output when the caller gives no folder: the checkpoint folder.

    Every executor and the Spark driver must see it, so there is no fallback.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    if not root:
        raise ValueError("this job needs a shared folder: set spark.checkpoint.dir, or pass a result folder")
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/{OUTPUT_SUBDIR}/{name}/{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write df as Parquet under the shared folder and read it back.

    This cuts the lineage, survives lost executors, and lets Spark see the true
    size, by which it chooses between broadcast and shuffle joins.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage by a reliable checkpoint in the shared folder."""
    if not checkpoint_dir(df.sparkSession):
        raise ValueError("this job cuts its lineage by checkpoints: set spark.checkpoint.dir")
    return df.checkpoint(eager=True)


def build_session(app_name: str = "skytiles", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs rely on.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    ones; its advisory partition size and the file split size match the
    128 MiB block target, so a shuffle partition and a scan split each hold
    about one block's worth of rows.  Times are UTC and the web UI is off.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (b.config("spark.sql.adaptive.enabled", "true")
          .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
          .config("spark.sql.adaptive.skewJoin.enabled", "true")
          .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
          .config("spark.sql.files.maxPartitionBytes", "128m")
          .config("spark.sql.session.timeZone", "UTC")
          .config("spark.ui.enabled", "false")
          .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()
