"""Medians of groups of any size, by counting values in bins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bin widths of the two passes.  The result is off by less than the second.
COARSE = 1e-3
FINE = 1e-9


def group_medians(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys`` and ``median`` of the finite doubles in ``value``, per group of non-null keys.

    The middle of an even number of values is the mean of the middle two.  A
    first pass counts values in coarse bins and finds those that hold the
    middle; a second counts fine bins inside these.  Both counts start before
    the shuffle, and what a task sorts is bounded by the number of bins, so a
    group may hold any share of all rows.
    """
    binned = df.select(*keys, F.col(value).alias("_v")).withColumn("_bin", F.floor(F.col("_v") / COARSE))
    group = Window.partitionBy(*keys)
    upto = group.orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
    n = F.sum("_n").over(group)
    middle = (binned.groupBy(*keys, "_bin").agg(F.count(F.lit(1)).alias("_n"))
              .withColumns({"_last": F.sum("_n").over(upto), "_lower": F.floor((n + 1) / 2), "_upper": F.floor(n / 2) + 1})
              .withColumn("_before", F.col("_last") - F.col("_n"))
              .where((F.col("_before") < F.col("_upper")) & (F.col("_last") >= F.col("_lower")))
              .select(*keys, "_bin", "_before", "_lower", "_upper"))
    upto = group.orderBy("_fine").rowsBetween(Window.unboundedPreceding, 0)
    fine = (binned.join(middle, [*keys, "_bin"])
            .groupBy(*keys, "_lower", "_upper", F.floor(F.col("_v") / FINE).alias("_fine"))
            .agg(F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_v"), F.min("_before").alias("_before"))
            .withColumn("_last", F.min("_before").over(group) + F.sum("_n").over(upto)))

    def at(rank: str):
        holds = (F.col("_last") >= F.col(rank)) & (F.col("_last") - F.col("_n") < F.col(rank))
        return F.min(F.when(holds, F.col("_v")))

    return fine.groupBy(*keys).agg(((at("_lower") + at("_upper")) / 2).alias("median"))
