"""Changing rows of a stored layout without writing it anew.

Only the blocks that hold such rows are written again, into a folder of this
revision.  A new manifest then names that folder for them and keeps the old
places of all other blocks.  Its commit swaps the revision in for every reader
at once; a run that stops earlier changes nothing, and the next one starts over.
Earlier files stay where they are, for the storage's retention rules to expire.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytiles.plans.partition import DEFAULT_ROWS_PER_FILE, file_plan, layout_rows, open_layout, place_rows, revision_path, rows_of_blocks
from skytiles.plans.versions import commit, new_run
from skytiles.session import written

_COUNTS = ("n_rows", "n_primary")


def revise_blocks(spark: SparkSession, result_dir: str, touched: Column, change: Callable[[DataFrame], DataFrame]) -> int:
    """Apply ``change`` to the blocks with ``touched`` rows of the layout in a result folder; returns how many those are.

    ``change`` gets all rows of these blocks, border copies included, and must
    leave block_id and is_primary alone.  The search for touched rows reads only
    the columns of the condition.  A block's ``over_cap`` stays as it was fitted.
    """
    data, manifest_path = open_layout(spark, result_dir)
    rows = layout_rows(spark, data, manifest_path)
    blocks = written(rows.where(touched).select("block_id").distinct(), "touched-blocks")
    n_blocks = blocks.count()
    if not n_blocks:
        return 0
    changed = change(rows_of_blocks(rows, blocks))
    counts = written(changed.groupBy("block_id").agg(F.count("*").alias("n_rows"), F.count_if("is_primary").alias("n_primary")), "revised-counts")
    revision = uuid.uuid4().hex
    placed = place_rows(changed, file_plan(counts, DEFAULT_ROWS_PER_FILE).collect())
    placed.write.mode("errorifexists").partitionBy("block_id").option("maxRecordsPerFile", DEFAULT_ROWS_PER_FILE).parquet(revision_path(data, revision))
    commit_revision(spark, data, manifest_path, blocks, counts, revision)
    return n_blocks


def commit_revision(spark: SparkSession, data: str, manifest_path: str, blocks: DataFrame, counts: DataFrame, revision: str) -> None:
    """Commit a manifest in which ``blocks`` lie in a revision, with new counts; blocks without a count are empty."""
    manifest = spark.read.parquet(manifest_path)
    if "revision" not in manifest.columns:
        manifest = manifest.withColumn("revision", F.lit(None).cast("string"))
    new = blocks.join(counts.withColumnsRenamed({c: f"_{c}" for c in _COUNTS}), "block_id", "left").withColumn("_new", F.lit(True))
    updated = {c: F.when(F.col("_new"), F.coalesce(f"_{c}", F.lit(0))).otherwise(F.col(c)) for c in _COUNTS}
    # fingerprints of the old rows don't hold any more
    updated |= {c: F.when(F.col("_new").isNull(), F.col(c)) for c in manifest.columns if c.startswith("print")}
    place = F.when(F.col("_new"), F.lit(revision)).otherwise(F.col("revision"))
    version = new_run(f"{data.rsplit('/', 1)[0]}/manifests")
    manifest.join(new, "block_id", "left").withColumns({**updated, "revision": place}).select(*manifest.columns).write.parquet(f"{version}/manifest")
    commit(spark, version)
