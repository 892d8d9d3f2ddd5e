"""Loading landing files into a catalog table exactly once.

* Lines are validated; invalid ones go to a quarantine table with a reason.
* One row is kept per key: the line of the latest modified file, then the
  greatest path, then the greatest line text.  This is a single aggregation
  of ``max(struct(modified, path, value))`` per key, which a map-side
  partial aggregation combines before the shuffle, so a key repeated in a
  third of the lines costs no more than any other.  Only the winning line
  is parsed into typed columns.
* Keys already in the catalog are dropped.  The catalog's key column alone is
  reduced to the new keys, and only those hits are anti-joined back.
* Appends are written as a new folder per run through Spark's commit
  protocol; a run that stops before committing leaves nothing visible, and
  a rerun sees its own earlier appends as part of the catalog.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from skytiles.operators.assign import checked_broadcast
from skytiles.session import written
from skytiles.sources.landing import classify_lines, fields, strip_cr, typed_columns
from skytiles.sources.schemas import CatalogKind


def latest_per_key(valid_lines: DataFrame, kind: CatalogKind) -> DataFrame:
    """One winning line per key: latest modified, then greatest path, then greatest text."""
    key = F.get(fields(F.col("value")), [n for n, _ in kind.columns].index(kind.key)).try_cast("bigint")
    modified = F.col("modified") if "modified" in valid_lines.columns else F.lit(None).cast("timestamp")
    return (valid_lines.select(key.alias("_key"), F.struct(modified.alias("modified"), "path", "value").alias("w"))
            .groupBy("_key").agg(F.max("w").alias("w"))
            .select("_key", "w.path", "w.value", "w.modified"))


def drop_existing(new: DataFrame, existing_keys: DataFrame, key: str = "_key") -> DataFrame:
    """Rows of ``new`` whose key is absent from ``existing_keys`` (a one-column frame named ``key``).

    ``new`` must be materialized, so that its true size decides how the
    large key column is reduced: by a broadcast of the new keys if they are
    few, else by a shuffle of keys alone.
    """
    hits = existing_keys.join(new.select(key), key, "left_semi").distinct()
    return new.join(hits, key, "left_anti")


def land_lines(lines: DataFrame, kind: CatalogKind, out_dir: str, run_id: str, mode: str = "errorifexists") -> DataFrame:
    """Validate lines; write the invalid ones to ``out_dir/quarantine`` and the latest per key to ``out_dir/landed``.

    Returns the latter, read back.  Both are written under the run's id.
    """
    classified = classify_lines(lines, kind)
    classified.where(F.col("reason").isNotNull()).select("path", "value", "reason") \
        .write.mode(mode).parquet(f"{out_dir}/quarantine/run={run_id}")
    landed = f"{out_dir}/landed/run={run_id}"
    latest_per_key(classified.where(F.col("reason").isNull()), kind).write.mode(mode).parquet(landed)
    return lines.sparkSession.read.parquet(landed)


def landed_rows(spark: SparkSession, out_dir: str, kind: CatalogKind, catalog: DataFrame) -> DataFrame:
    """The typed rows of everything landed in ``out_dir``: the latest line per key, without keys of the catalog."""
    landed = spark.read.parquet(f"{out_dir}/landed").drop("run")
    latest = written(landed.groupBy("_key").agg(F.max(F.struct("modified", "path", "value")).alias("w")).select("_key", "w.*"), "latest-lines")
    return drop_existing(latest, catalog.select(F.col(kind.key).alias("_key"))).select(*typed_columns(kind))


def ingest_lines(lines: DataFrame, kind: CatalogKind, catalog: DataFrame, out_dir: str,
                 run_id: str | None = None) -> tuple[str, str]:
    """Validate, deduplicate and append new rows of ``kind``; returns (appended path, quarantine path).

    ``catalog`` is the current catalog (any frame with the key column);
    ``out_dir/appended/`` holds one new folder per run and counts as part of
    the catalog on the next run.
    """
    spark = lines.sparkSession
    run_id = run_id or uuid.uuid4().hex
    winners = land_lines(lines, kind, out_dir, run_id)
    existing = catalog.select(F.col(kind.key).alias("_key"))
    previous = _read_if_exists(spark, f"{out_dir}/appended")
    if previous is not None:
        existing = existing.unionByName(previous.select(F.col(kind.key).alias("_key")))
    target = f"{out_dir}/appended/run={run_id}"
    drop_existing(winners, existing).select(*typed_columns(kind)).write.mode("errorifexists").parquet(target)
    return target, f"{out_dir}/quarantine/run={run_id}"


def _read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet data under ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def resent_files(lines: DataFrame) -> DataFrame:
    """Files whose multiset of lines equals an earlier file's: path, original.

    Each file gets a fingerprint that does not depend on line order (line
    count plus two sums of independent line hashes over every occurrence),
    one aggregation per file with a map-side partial step, so no line is
    shuffled for it.  Files sharing a fingerprint are then compared exactly
    against the earliest of them, reading only those files: two files are
    equal when they have the same distinct lines, each with the same count.
    """
    scanned = (lines.where(F.col("path").endswith(".csv"))
                    .withColumn("value", strip_cr(F.col("value"))))
    # a multiset fingerprint: sums of line hashes over every occurrence, one aggregate per file
    h1 = F.xxhash64("value").cast("decimal(38,0)")
    h2 = F.hash("value").cast("decimal(38,0)")
    files = (scanned.groupBy("path")
             .agg(F.count(F.lit(1)).alias("n_lines"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2"),
                  F.min("modified").alias("modified")))
    from pyspark.sql import Window
    w = Window.partitionBy("n_lines", "h1", "h2").orderBy("modified", "path")
    ranked = files.withColumn("_r", F.row_number().over(w)).withColumn("original", F.first("path").over(w))
    candidates = ranked.where(F.col("_r") > 1).select("path", "original")
    # the exact comparison reads only candidate files: per-line counts of each pair must agree
    involved = candidates.select("path").union(candidates.select(F.col("original").alias("path"))).distinct()
    per_line = (scanned.join(checked_broadcast(involved), "path", "left_semi")
                .groupBy("path", "value").agg(F.count(F.lit(1)).alias("n")))
    distinct_lines = per_line.groupBy("path").agg(F.count(F.lit(1)).alias("n_distinct"))
    cand = checked_broadcast(candidates.join(distinct_lines, "path"))
    a = per_line
    b = per_line.withColumnRenamed("path", "original")
    matched = (a.join(cand, "path").join(b, ["original", "value", "n"])
               .groupBy("path", "original", "n_distinct").agg(F.count(F.lit(1)).alias("m")))
    other = distinct_lines.withColumnRenamed("path", "original").withColumnRenamed("n_distinct", "n_original")
    matched = matched.join(other, "original").where(F.col("n_original") == F.col("n_distinct"))
    return matched.where(F.col("m") == F.col("n_distinct")).select("path", "original")
