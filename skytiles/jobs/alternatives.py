"""Alternative layouts: equal-count cells from approximate quantiles, a tree of
median cuts, and k-means cluster centres of the detection positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytiles.functions.sphere import unit_vector
from skytiles.jobs.grids import COLS, ROWS
from skytiles.operators.assign import checked_broadcast
from skytiles.operators.counts import DEFAULT_CAP
from skytiles.operators.grid import compute_bounds
from skytiles.plans.median_tree import partition_by_medians
from skytiles.plans.versions import commit, new_run
from skytiles.session import new_output_dir, reliable_checkpoint
from skytiles.sources.landing import is_finite
from skytiles.sources.tables import DETECTIONS, read_table

# Relative rank error of the quantile sketches is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000
# Width in degrees of the border around a block of the median tree whose rows it also holds.
TREE_MARGIN = 0.01


def _cell_of(v, edges) -> F.Column:
    """Index of the cell holding v among sorted inner edges; a value on an edge goes to the lower cell."""
    return F.size(F.filter(edges, lambda e: v > e))


def quantile_grid(spark: SparkSession, data_dir: str, cols: int = COLS, rows: int = ROWS) -> DataFrame:
    """A cols x rows grid whose cells hold near-equal row counts.

    Column edges are approximate quantiles of x; row edges are quantiles of
    y within each column, all from mergeable sketches (``percentile_approx``)
    with a map-side partial step, so the sketch size, not the data, bounds
    what is shuffled.  Only the edges (a few numbers per column) reach the
    Spark driver.
    """
    det = read_table(spark, data_dir, DETECTIONS).select(F.col("ra").alias("x"), F.col("decl").alias("y"))
    det = det.where(~F.isnan("x") & ~F.isnan("y"))
    b = compute_bounds(det)
    qx = [k / cols for k in range(1, cols)]
    x_edges = det.agg(F.percentile_approx("x", qx, QUANTILE_ACCURACY).alias("e")).first()["e"] if cols > 1 else []
    with_col = det.withColumn("col", _cell_of(F.col("x"), F.array(*[F.lit(float(e)) for e in x_edges])))
    qy = [j / rows for j in range(1, rows)]
    y_edges = (with_col.groupBy("col").agg(F.percentile_approx("y", qy, QUANTILE_ACCURACY).alias("ye"))
               if rows > 1 else with_col.select("col").distinct().withColumn("ye", F.array().cast("array<double>")))
    assigned = (with_col.join(F.broadcast(y_edges), "col")
                .withColumn("row", _cell_of(F.col("y"), F.col("ye")))
                .withColumn("block_id", (F.col("col") * rows + F.col("row")).cast("int")))
    counts = assigned.groupBy("block_id").agg(F.count(F.lit(1)).alias("n_rows"))
    xs = [b.min_x, *[float(e) for e in x_edges], b.max_x]
    x_table = spark.createDataFrame([(i, xs[i], xs[i + 1]) for i in range(cols)], "col int, x_lo double, x_hi double")
    blocks = (y_edges.join(x_table, "col")
              .select("col", "x_lo", "x_hi",
                      F.concat(F.array(F.lit(b.min_y)), "ye", F.array(F.lit(b.max_y))).alias("ys"))
              .select("col", "x_lo", "x_hi", F.posexplode(F.slice("ys", 1, rows)).alias("row", "y_lo"), "ys")
              .select((F.col("col") * rows + F.col("row")).cast("int").alias("block_id"), "x_lo", "x_hi",
                      "y_lo", F.get("ys", F.col("row") + 1).alias("y_hi")))
    return (blocks.join(counts, "block_id", "left")
                  .select("block_id", "x_lo", "x_hi", "y_lo", "y_hi",
                          F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")))


def median_tree_layout(spark: SparkSession, data_dir: str, out_dir: str | None = None, cap: int = DEFAULT_CAP,
                       margin: float = TREE_MARGIN) -> DataFrame:
    """Detections in blocks of limited size, however crowded the sky, by repeated cuts at the median.

    Strips along x can't get thinner than a margin; blocks cut along both axes
    stay compact, so crowds are divided too.  Rows and their copies are written
    under one directory per block, with a manifest.
    """
    run = new_run(out_dir or new_output_dir(spark, "median_tree_layout"))
    det = read_table(spark, data_dir, DETECTIONS).where(is_finite(F.col("ra")) & is_finite(F.col("decl")))
    data, manifest = partition_by_medians(det.withColumns({"x": F.col("ra"), "y": F.col("decl")}), run, cap, margin)
    commit(spark, run)
    blocks = spark.read.parquet(manifest).select("block_id", "x_lo", "x_hi", "y_lo", "y_hi")
    return (spark.read.parquet(data).join(checked_broadcast(blocks), "block_id")
            .select("sourceId", "x_lo", "x_hi", "y_lo", "y_hi", "is_primary"))


def kmeans_blocks(spark: SparkSession, data_dir: str, k: int = 40, seed: int = 7, max_iter: int = 20) -> DataFrame:
    """Cluster detection positions into ``k`` centres with MLlib k-means and assign each row.

    Positions are clustered as unit vectors, so the ra 0/360 seam and the
    poles need no special case.  Each iteration is one distributed pass over
    the (checkpointed) features; the centres are the only state.  Output: one
    row per detection with its cluster as block_id, the cluster centre's
    ra/decl and the row's angular distance to it.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    det = read_table(spark, data_dir, DETECTIONS).select("sourceId", "ra", "decl")
    vx, vy, vz = unit_vector(F.col("ra"), F.col("decl"))
    feats = VectorAssembler(inputCols=["vx", "vy", "vz"], outputCol="features").transform(
        det.withColumns({"vx": vx, "vy": vy, "vz": vz}))
    feats = reliable_checkpoint(feats)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="block_id").fit(feats)
    centres = [(i, float(c[0]), float(c[1]), float(c[2])) for i, c in enumerate(model.clusterCenters())]
    cdf = (spark.createDataFrame(centres, "block_id int, cx double, cy double, cz double")
           .select("block_id",
                   F.pmod(F.degrees(F.atan2("cy", "cx")), F.lit(360.0)).alias("centre_ra"),
                   F.degrees(F.atan2("cz", F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2))).alias("centre_decl")))
    from skytiles.functions.sphere import separation_deg
    out = model.transform(feats).select("sourceId", "ra", "decl", F.col("block_id").cast("int"))
    return (out.join(F.broadcast(cdf), "block_id")
               .withColumn("sep_deg", separation_deg(F.col("ra"), F.col("decl"), F.col("centre_ra"), F.col("centre_decl")))
               .select("sourceId", "ra", "decl", "block_id", "centre_ra", "centre_decl", "sep_deg"))
