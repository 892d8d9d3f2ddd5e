"""Row counts per block and the balance figures built on them.

Counts are hash aggregations with a map-side partial step, so a block that
holds a third of the catalog is summed in every task before the shuffle and
costs the same as any other block.  The balance report works on the count
table (one row per block), never on catalog rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row cap per block used by the adaptive layouts.
DEFAULT_CAP = 175000


def counts_per_block(assigned: DataFrame, key: str = "block_id") -> DataFrame:
    """block_id, n_rows for every block holding at least one row or copy."""
    return (assigned.where(F.col(key).isNotNull())
                    .groupBy(key).agg(F.count(F.lit(1)).alias("n_rows")))


def local_counts(counts: DataFrame) -> DataFrame:
    """The count table (one row per block, bounded by the layout) computed once and held as a
    small local table, so the split steps that read it several times do not recount the catalog."""
    rows = counts.select(F.col("block_id").cast("int"), F.col("n_rows").cast("bigint")).collect()
    return counts.sparkSession.createDataFrame(rows, "block_id int, n_rows bigint")


def empty_blocks(all_blocks: DataFrame, counts: DataFrame, key: str = "block_id") -> DataFrame:
    """The blocks of the layout that received nothing (an anti-join on ids)."""
    return all_blocks.join(counts.select(key), key, "left_anti")


def occupied_blocks(all_blocks: DataFrame, counts: DataFrame, key: str = "block_id") -> DataFrame:
    """The blocks of the layout that received at least one row (a semi-join)."""
    return all_blocks.join(counts.select(key), key, "left_semi")


def overloaded_blocks(counts: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """Blocks with strictly more than ``cap`` rows and the pieces each would need."""
    return (counts.where(F.col("n_rows") > cap)
                  .select("block_id", "n_rows",
                          F.floor(F.col("n_rows") / F.lit(cap)).cast("bigint").alias("pieces_floor"),
                          F.ceil(F.col("n_rows") / F.lit(cap)).cast("bigint").alias("pieces_ceil")))


def balance_report(counts: DataFrame, n_blocks_total, input_rows, cap: int = DEFAULT_CAP) -> DataFrame:
    """One row of balance figures for a layout.

    ``counts`` lists occupied blocks only; the layout has ``n_blocks_total``
    blocks, the others empty and counted as 0 in the mean and spread.
    """
    n = F.lit(n_blocks_total).cast("bigint")
    stored = F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint")
    sum_sq = F.coalesce(F.sum(F.col("n_rows").cast("double") * F.col("n_rows")), F.lit(0.0))
    mean = stored / n
    return counts.agg(
        n.alias("n_blocks"),
        (n - F.count(F.lit(1))).alias("n_empty"),
        stored.alias("rows_stored"),
        F.coalesce(F.max("n_rows"), F.lit(0)).cast("bigint").alias("max_rows"),
        mean.alias("mean_rows"),
        F.try_divide(F.coalesce(F.max("n_rows"), F.lit(0)).cast("double"), mean).alias("max_over_mean"),
        F.sqrt(F.greatest(sum_sq / n - mean * mean, F.lit(0.0))).alias("stddev_rows"),
        F.try_divide(stored.cast("double"), F.lit(input_rows).cast("double")).alias("replication"),
        F.count_if(F.col("n_rows") > cap).cast("bigint").alias("n_over_cap"),
    )
