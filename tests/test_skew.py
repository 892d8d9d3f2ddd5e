"""A block holding a third of the rows is written by many tasks into bounded files."""

from __future__ import annotations

import glob
import random

import pyarrow.parquet as pq

from skytiles.plans.partition import OVERLAP, partition_catalog, restore


def test_hot_block_is_spread_over_bounded_files(spark, out_dir):
    rnd = random.Random(2)
    rows = [(i, rnd.uniform(0, 40), rnd.uniform(-5, 5)) for i in range(2000)]
    rows += [(2000 + i, 12.345, 1.234) for i in range(1000)]  # a third of the catalog at one position
    df = spark.createDataFrame(rows, "sourceId long, ra double, decl double").repartition(3)
    data, manifest, _ = partition_catalog(df, OVERLAP, out_dir, rows_per_file=100)
    counts = {r.block_id: r.n_rows for r in spark.read.parquet(manifest).collect()}
    hot = max(counts, key=counts.get)
    files = glob.glob(f"{data}/block_id={hot}/*.parquet")
    sizes = [pq.ParquetFile(f).metadata.num_rows for f in files]
    assert sum(sizes) == counts[hot] >= 1000
    assert len(files) >= counts[hot] // 100 and max(sizes) <= 100
    assert restore(spark, data).count() == len(rows)
