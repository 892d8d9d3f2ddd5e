"""Comparing two versions of a stored layout, reading only the blocks that differ.

The manifest keeps a fingerprint of each block: sums of its rows' hashes, which
neither the order of rows nor their division into files changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytiles.plans.partition import layout_rows, open_layout, rows_of_blocks
from skytiles.plans.versions import commit, new_run
from skytiles.session import written

PRINTS = ["print1", "print2"]
#: A stored layout: its data path and the manifest of one version.
Version = tuple[str, str]


def row_hashes(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes of a row; nulls and NaNs are values like any other."""
    nulls = [F.isnull(c) for c in columns]
    return [F.xxhash64(F.lit(seed), *columns, *nulls).alias(name) for seed, name in enumerate(PRINTS)]


def _hashed(spark: SparkSession, version: Version, blocks: DataFrame) -> DataFrame:
    """block_id and the hashes of the rows in some blocks."""
    rows = layout_rows(spark, *version)
    payload = sorted(c for c in rows.columns if c != "block_id")
    return rows_of_blocks(rows, blocks).select("block_id", *row_hashes(payload))


def fingerprint_layout(spark: SparkSession, result_dir: str) -> Version:
    """Commit a manifest with the fingerprints of all blocks; only blocks that have none yet are read."""
    data, manifest_path = open_layout(spark, result_dir)
    manifest = spark.read.parquet(manifest_path)
    for name in PRINTS:
        if name not in manifest.columns:
            manifest = manifest.withColumn(name, F.lit(None).cast("decimal(38,0)"))
    missing = manifest.where((F.col("n_rows") > 0) & F.col(PRINTS[0]).isNull()).select("block_id")
    if not missing.isEmpty():
        sums = [F.sum(F.col(p).cast("decimal(20,0)")).cast("decimal(38,0)").alias(f"_{p}") for p in PRINTS]
        found = written(_hashed(spark, (data, manifest_path), missing).groupBy("block_id").agg(*sums), "fingerprints")
        kept = manifest.columns
        manifest = manifest.join(found, "block_id", "left").withColumns({p: F.coalesce(p, f"_{p}") for p in PRINTS}).select(*kept)
        version = new_run(f"{data.rsplit('/', 1)[0]}/manifests")
        manifest_path = f"{version}/manifest"
        manifest.write.parquet(manifest_path)
        commit(spark, version)
    return data, manifest_path


def compare_versions(spark: SparkSession, first: Version, second: Version) -> DataFrame:
    """Per block with rows in either version: n_first, n_second, n_removed and n_added.

    Both versions need fingerprints and the same columns.  Blocks with equal
    fingerprints aren't read.  In the others rows are told apart by 128 bits of
    hash, and repeated rows count each.
    """
    sides = []
    for (_, manifest), side in ((first, "first"), (second, "second")):
        names = {"n_rows": f"n_{side}"} | {p: f"{p}_{side}" for p in PRINTS}
        sides.append(spark.read.parquet(manifest).where("n_rows > 0").select("block_id", *(F.col(c).alias(n) for c, n in names.items())))
    blocks = sides[0].join(sides[1], "block_id", "full")
    same = [F.col(f"{c}_first").eqNullSafe(F.col(f"{c}_second")) for c in PRINTS]
    blocks = written(blocks.withColumn("changed", ~(same[0] & same[1] & (F.col("n_first") == F.col("n_second")))).fillna(0, ["n_first", "n_second"]).fillna(True, ["changed"]), "compared-blocks")
    changed = blocks.where("changed").select("block_id")
    rows = _hashed(spark, first, changed).withColumn("n", F.lit(1)).unionByName(_hashed(spark, second, changed).withColumn("n", F.lit(-1)))
    excess = rows.groupBy("block_id", *PRINTS).agg(F.sum("n").alias("n")).where("n <> 0")
    totals = excess.groupBy("block_id").agg(F.sum(F.greatest("n", F.lit(0))).alias("n_removed"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("n_added"))
    return blocks.join(totals, "block_id", "left").select("block_id", "n_first", "n_second", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_removed", "n_added")))
