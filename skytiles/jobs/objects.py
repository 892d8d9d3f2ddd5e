"""Jobs on sky objects and exposures, derived from the detections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytiles.functions.mesh import mesh_id
from skytiles.functions.sphere import unit_vector
from skytiles.operators.medians import group_medians
from skytiles.operators.neighbours import linked_groups, nearest_within
from skytiles.plans.ingest import drop_existing, land_lines
from skytiles.plans.versions import commit, committed_runs, new_run
from skytiles.session import new_output_dir, written
from skytiles.sources.landing import is_finite, typed_columns
from skytiles.sources.schemas import BANDS, OBJECT_COLUMNS, SOURCE
from skytiles.sources.tables import DETECTION_LINES, DETECTIONS, OBJECTS, read_table

# A chi-square below this is rounding error.
CHI2_FLOOR = 1e-9
# The columns that refresh_objects renews, in the order of its result.
OBS_TIMES = ["earliestObsTime", "latestObsTime", "meanObsTime"]
BAND_OBS = [band + name for band in BANDS for name in ("NumObs", "EarliestObsTime", "LatestObsTime")]


def _detections(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Some columns of the distinct detections."""
    return read_table(spark, data_dir, DETECTIONS).select("sourceId", *cols).dropDuplicates(["sourceId"])


def light_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each object's brightness over time in each band, to find variable stars.

    One row per object and filter, with the times, fluxes and errors of its
    usable detections in order of time, their weighted mean, and the
    chi-square against constant brightness (null for a single detection).
    Repeated detections are equal, so the set that collects them drops them
    and one shuffle does it all.
    """
    det = (read_table(spark, data_dir, DETECTIONS)
           .select("objectId", "filterId", "taiMidPoint", "sourceId", "psfFlux", "psfFluxSigma")
           .where(F.col("objectId").isNotNull() & is_finite(F.col("taiMidPoint")) & is_finite(F.col("psfFlux"))
                  & is_finite(F.col("psfFluxSigma")) & (F.col("psfFluxSigma") > 0)))
    seen = F.array_sort(F.collect_set(F.struct("taiMidPoint", "sourceId", "psfFlux", "psfFluxSigma")))

    def total(term):
        return F.aggregate("seen", F.lit(0.0), lambda acc, d: acc + term(d))

    def weight(d):
        return F.pow(1 / d["psfFluxSigma"], F.lit(2.0))

    chi2 = total(lambda d: F.pow((d["psfFlux"] - F.col("mean_flux")) / d["psfFluxSigma"], F.lit(2.0)))
    return (det.groupBy("objectId", "filterId").agg(seen.alias("seen"))
            .withColumn("mean_flux", F.try_divide(total(lambda d: d["psfFlux"] * weight(d)), total(weight)))
            .withColumn("chi2", F.when(F.size("seen") > 1, chi2))
            .select("objectId", "filterId", F.size("seen").cast("bigint").alias("n_obs"),
                    F.col("seen.taiMidPoint").alias("times"), F.col("seen.psfFlux").alias("fluxes"),
                    F.col("seen.psfFluxSigma").alias("sigmas"), "mean_flux",
                    F.when(F.col("chi2") < CHI2_FLOOR, 0.0).otherwise(F.col("chi2")).alias("chi2")))


def exposure_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each exposure's positions are shifted against the object catalog, in arcseconds.

    A large median offset east or north marks a badly calibrated exposure.
    Exposures without a matched detection have null offsets.
    """
    det = _detections(spark, data_dir, "scienceCcdExposureId", "objectId", "ra", "decl")
    objects = read_table(spark, data_dir, OBJECTS).select("objectId", "ra_PS", "decl_PS")
    turn = F.col("ra") - F.col("ra_PS")
    turn = turn - 360 * F.floor((turn + 180) / 360)
    matched = is_finite(F.col("ra")) & is_finite(F.col("decl")) & is_finite(F.col("ra_PS")) & is_finite(F.col("decl_PS"))
    offsets = written(
        det.where(F.col("scienceCcdExposureId").isNotNull()).join(objects, "objectId", "left").select(
            "scienceCcdExposureId",
            F.when(matched, turn * F.cos(F.radians("decl_PS")) * 3600).alias("east"),
            F.when(matched, (F.col("decl") - F.col("decl_PS")) * 3600).alias("north")), "offsets")
    exposure = ["scienceCcdExposureId"]
    known = offsets.where(F.col("east").isNotNull())
    figures = offsets.groupBy(*exposure).agg(
        F.count(F.lit(1)).alias("n_detections"), F.count("east").alias("n_matched"),
        F.sqrt(F.avg(F.col("east") * F.col("east") + F.col("north") * F.col("north"))).alias("rms_arcsec"))
    for axis in ("east", "north"):
        medians = group_medians(known, exposure, axis).withColumnRenamed("median", f"median_{axis}")
        figures = figures.join(medians, exposure, "left")
    return figures.select(*exposure, "n_detections", "n_matched", "median_east", "median_north", "rms_arcsec")


def refresh_objects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The object catalog with observation counts and times renewed from the detections.

    The whole table is written, all columns in declared order, as a new
    committed run of the result folder; the renewed columns are returned.
    """
    det = _detections(spark, data_dir, "objectId", "filterId", "taiMidPoint").where(F.col("objectId").isNotNull())
    time = F.when(~F.isnan("taiMidPoint"), F.col("taiMidPoint"))
    renewed = [F.min(time).alias("earliestObsTime"), F.max(time).alias("latestObsTime"), F.avg(time).alias("meanObsTime")]
    for i, band in enumerate(BANDS):
        here = F.col("filterId") == i
        renewed += [F.count_if(here).alias(f"{band}NumObs"), F.min(F.when(here, time)).alias(f"{band}EarliestObsTime"),
                    F.max(F.when(here, time)).alias(f"{band}LatestObsTime")]
    names = [*OBS_TIMES, *BAND_OBS]
    figures = det.groupBy("objectId").agg(*renewed)
    objects = read_table(spark, data_dir, OBJECTS).drop(*names).join(figures, "objectId", "left")
    counts = {f"{band}NumObs": 0 for band in BANDS}
    run = new_run(out_dir or new_output_dir(spark, "refresh_objects"))
    objects.fillna(counts).select(*[name for name, _ in OBJECT_COLUMNS]).write.parquet(f"{run}/data")
    commit(spark, run)
    return spark.read.parquet(f"{run}/data").select("objectId", *names)


def build_objects(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  radius_arcsec: float = 1.0) -> DataFrame:
    """An object catalog from the detections alone: chains of detections within one arcsecond.

    Each object goes by its smallest sourceId. The object of every detection
    is written to ``members`` of a new committed run of the result folder,
    and the objects to ``objects``, which is returned.
    """
    det = _detections(spark, data_dir, "ra", "decl", "taiMidPoint").where(is_finite(F.col("ra")) & is_finite(F.col("decl")))
    run = new_run(out_dir or new_output_dir(spark, "build_objects"))
    members = linked_groups(det, "sourceId", "ra", "decl", radius_arcsec / 3600).withColumnRenamed("first_key", "first_source")
    members.write.parquet(f"{run}/members")
    _mean_positions(spark.read.parquet(f"{run}/members")).write.parquet(f"{run}/objects")
    commit(spark, run)
    return spark.read.parquet(f"{run}/objects")


def _mean_positions(members: DataFrame) -> DataFrame:
    """One row per first_source of some detections: their number, mean position, and first and last times."""
    x, y, z = (F.sum(v) for v in unit_vector(F.col("ra"), F.col("decl")))
    time = F.when(~F.isnan("taiMidPoint"), F.col("taiMidPoint"))
    east = F.degrees(F.atan2("y", "x"))
    return (members.groupBy("first_source")
            .agg(F.count(F.lit(1)).alias("n_detections"), x.alias("x"), y.alias("y"), z.alias("z"),
                 F.min(time).alias("earliestObsTime"), F.max(time).alias("latestObsTime"))
            .withColumn("ra", F.when(east < 0, east + 360).otherwise(east))
            .select("first_source", "n_detections", F.when(F.col("ra") >= 360, 0.0).otherwise(F.col("ra")).alias("ra"),
                    F.degrees(F.atan2(F.col("z"), F.hypot("x", "y"))).alias("decl"), "earliestObsTime", "latestObsTime"))


def associate_new_detections(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             radius_arcsec: float = 1.0) -> DataFrame:
    """The nightly job: load newly landed detections, and give each an object, known or new.

    A detection belongs to the nearest catalog object within the radius.  Those
    left over that are linked by steps of at most the radius make a new object.
    A new committed run of the result folder holds the ``detections`` with their
    objectId, the new ``objects``, both with all columns, and the ``quarantine``.
    Earlier runs count as parts of the catalogs, so nothing is added twice.
    """
    out = out_dir or new_output_dir(spark, "associate_new_detections")
    earlier = committed_runs(spark, out)
    det_ids, catalog = (read_table(spark, data_dir, table).select(*cols) for table, cols in ((DETECTIONS, ["sourceId"]), (OBJECTS, ["objectId", "ra_PS", "decl_PS"])))
    if earlier:
        det_ids = det_ids.unionByName(spark.read.parquet(*(f"{r}/detections" for r in earlier)).select("sourceId"))
        catalog = catalog.unionByName(spark.read.parquet(*(f"{r}/objects" for r in earlier)).select(*catalog.columns))
    run = new_run(out)
    landed = land_lines(read_table(spark, data_dir, DETECTION_LINES), SOURCE, run, "0")
    fresh = written(drop_existing(landed, det_ids.select(F.col("sourceId").alias("_key"))).select(*typed_columns(SOURCE)), "new-detections")
    spots, radius = fresh.select("sourceId", "ra", "decl", "taiMidPoint"), radius_arcsec / 3600
    placed = catalog.where(is_finite(F.col("ra_PS")) & is_finite(F.col("decl_PS")))
    matches = written(nearest_within(spots, "sourceId", "ra", "decl", placed, "objectId", "ra_PS", "decl_PS", radius)
                      .select("sourceId", F.col("match_key").alias("match_id")), "matches")
    alone = spots.join(matches.where(F.col("match_id").isNull()).select("sourceId"), "sourceId", "left_semi")
    groups = written(linked_groups(alone, "sourceId", "ra", "decl", radius).withColumnRenamed("first_key", "first_source"), "new-groups")

    # numbers given out within a task are unused by any other, and stay as they are once written
    last = F.lit(catalog.agg(F.max("objectId")).first()[0] or 0)
    new = written(_mean_positions(groups).withColumn("objectId", last + 1 + F.monotonically_increasing_id()), "new-objects")
    filled = {"ra_PS": F.col("ra"), "decl_PS": F.col("decl"), "htmId20": mesh_id(F.col("ra"), F.col("decl"))}
    columns = [filled.get(name, F.col(name) if name in new.columns else F.lit(None)).cast(kind).alias(name) for name, kind in OBJECT_COLUMNS]
    new.select(*columns).write.parquet(f"{run}/objects")

    of_group = groups.select("sourceId", "first_source").join(new.select("first_source", F.col("objectId").alias("_new"), F.col("ra").alias("_ra"), F.col("decl").alias("_decl")), "first_source")
    known = matches.join(placed.select(F.col("objectId").alias("match_id"), "ra_PS", "decl_PS"), "match_id", "left").join(of_group, "sourceId", "left")
    found = written(known.select("sourceId", "match_id", "first_source", F.coalesce("match_id", "_new").alias("objectId"),
                                 F.coalesce("ra_PS", "_ra").alias("raObject"), F.coalesce("decl_PS", "_decl").alias("declObject")), "associations")
    fresh.drop("objectId", "raObject", "declObject").join(found, "sourceId").select(*[name for name, _ in SOURCE.columns]).write.parquet(f"{run}/detections")
    commit(spark, run)
    return found.select("sourceId", "match_id", "first_source")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_ONCE = "d AS (SELECT * FROM detections QUALIFY row_number() OVER (PARTITION BY sourceId) = 1)"
LIGHT_CURVES_SQL = f"""WITH {_ONCE},
u AS (SELECT objectId, filterId, sourceId, taiMidPoint AS t, psfFlux AS f, psfFluxSigma AS s FROM d
      WHERE objectId IS NOT NULL AND isfinite(taiMidPoint) AND isfinite(psfFlux) AND isfinite(psfFluxSigma)
        AND psfFluxSigma > 0),
m AS (SELECT objectId, filterId, sum(f / (s * s)) / sum(1 / (s * s)) AS mean_flux FROM u GROUP BY ALL),
c AS (SELECT objectId, filterId, count(*) AS n_obs, list(t ORDER BY t, sourceId) AS times,
             list(f ORDER BY t, sourceId) AS fluxes, list(s ORDER BY t, sourceId) AS sigmas,
             any_value(mean_flux) AS mean_flux, sum(((f - mean_flux) / s) ** 2) AS chi2
      FROM u JOIN m USING (objectId, filterId) GROUP BY objectId, filterId)
SELECT * REPLACE (CASE WHEN n_obs = 1 THEN NULL WHEN chi2 < 1e-9 THEN 0 ELSE chi2 END AS chi2) FROM c"""
EXPOSURE_OFFSETS_SQL = f"""WITH {_ONCE},
o AS (SELECT scienceCcdExposureId, d.ra - ra_PS AS turn, decl_PS, (d.decl - decl_PS) * 3600 AS north,
             isfinite(d.ra) AND isfinite(d.decl) AND isfinite(ra_PS) AND isfinite(decl_PS) AS ok
      FROM d LEFT JOIN sky_objects USING (objectId) WHERE scienceCcdExposureId IS NOT NULL),
e AS (SELECT *, (turn - 360 * floor((turn + 180) / 360)) * cos(radians(decl_PS)) * 3600 AS east FROM o)
SELECT scienceCcdExposureId, count(*) AS n_detections, count(*) FILTER (ok) AS n_matched,
       median(east) FILTER (ok) AS median_east, median(north) FILTER (ok) AS median_north,
       sqrt(avg(east ** 2 + north ** 2) FILTER (ok)) AS rms_arcsec
FROM e GROUP BY scienceCcdExposureId"""


def _refresh_sql() -> str:
    time = "CASE WHEN NOT isnan(taiMidPoint) THEN taiMidPoint END"
    bands = ", ".join(f"""count(*) FILTER (filterId = {i}) AS {b}NumObs, min({time}) FILTER (filterId = {i}) AS {b}EarliestObsTime,
       max({time}) FILTER (filterId = {i}) AS {b}LatestObsTime""" for i, b in enumerate(BANDS))
    return f"""WITH {_ONCE}
SELECT o.objectId, min({time}) AS earliestObsTime, max({time}) AS latestObsTime, avg({time}) AS meanObsTime, {bands}
FROM (SELECT objectId FROM sky_objects) o LEFT JOIN d USING (objectId) GROUP BY o.objectId"""


REFRESH_OBJECTS_SQL = _refresh_sql()
