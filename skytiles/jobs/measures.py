"""Jobs that measure detections and objects: mesh ids, proper motions and periods of brightness."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytiles.functions.mesh import mesh_id
from skytiles.jobs.objects import light_curves
from skytiles.plans.versions import commit, new_run
from skytiles.session import new_output_dir, written
from skytiles.sources.landing import is_finite
from skytiles.sources.schemas import OBJECT_COLUMNS
from skytiles.sources.tables import DETECTIONS, OBJECTS, read_table

DAYS_PER_YEAR = 365.25
MOTIONS = ["muRa_PS", "muRa_PS_Sigma", "muDecl_PS", "muDecl_PS_Sigma"]
#: Trial frequencies of the period search, per day.
FREQUENCIES = np.arange(10, 5001) / 1000
#: Observations of a light curve taken at once against all frequencies; it bounds the working memory.
OBSERVATIONS = 512


def check_htm_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each detection's mesh id worked out from its position, beside the one given, to replace wrong ones."""
    det = read_table(spark, data_dir, DETECTIONS).select("sourceId", "htmId20", "ra", "decl").dropDuplicates(["sourceId"])
    found = det.withColumn("mesh_id", mesh_id(F.col("ra"), F.col("decl")))
    return found.select("sourceId", "htmId20", "mesh_id", F.coalesce(F.col("mesh_id") == F.col("htmId20"), F.lit(False)).alias("ok"))


def proper_motions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How each object moves across the sky, in arcseconds a year, from a weighted line through its detections.

    The sums of the fits are merged across tasks, so an object may have any
    number of detections.  Times are taken from the object's mean, which keeps
    the fits precise.  The whole object table is written with the motions filled
    in, as a new committed run of the result folder.
    """
    sigmas = [f"{axis}SigmaFor{kind}" for axis in ("ra", "decl") for kind in ("Detection", "Wcs")]
    det = read_table(spark, data_dir, DETECTIONS).select("sourceId", "objectId", "ra", "decl", "taiMidPoint", *sigmas)
    usable = F.col("objectId").isNotNull()
    for c in ("ra", "decl", "taiMidPoint", *sigmas):
        usable = usable & is_finite(F.col(c))
    for c in sigmas:
        usable = usable & (F.col(c) > 0)
    used = written(det.where(usable).dropDuplicates(["sourceId"]), "motion-detections")
    times = used.groupBy("objectId").agg(F.avg("taiMidPoint").alias("mean_time"), F.count("*").alias("n_used"), (F.min("taiMidPoint") < F.max("taiMidPoint")).alias("moves"))
    catalog = read_table(spark, data_dir, OBJECTS)
    objects = written(catalog.select("objectId", "ra_PS", "decl_PS").join(times, "objectId", "left"), "motion-objects")
    placed = used.join(objects.where(F.col("moves") & is_finite(F.col("ra_PS")) & is_finite(F.col("decl_PS"))), "objectId")
    turn = F.col("ra") - F.col("ra_PS")
    turn = turn - 360 * F.floor((turn + 180) / 360)
    offsets = {"Ra": (turn, F.cos(F.radians("decl_PS"))), "Decl": (F.col("decl") - F.col("decl_PS"), F.lit(1.0))}
    t = F.col("taiMidPoint") - F.col("mean_time")
    sums, motions = [], {}
    for axis, (offset, scale) in offsets.items():
        errors = [F.col(f"{axis.lower()}SigmaFor{kind}") for kind in ("Detection", "Wcs")]
        weight = F.try_divide(F.lit(1.0), (errors[0] * errors[0] + errors[1] * errors[1]) * scale * scale * 3600**2)
        y = offset * scale * 3600
        sums += [F.sum(v).alias(f"{name}{axis}") for name, v in {"w": weight, "wt": weight * t, "wy": weight * y, "wtt": weight * t * t, "wty": weight * t * y}.items()]
        w, wt, wy, wtt, wty = (F.col(f"{name}{axis}") for name in ("w", "wt", "wy", "wtt", "wty"))
        spread = wtt - F.try_divide(wt * wt, w)
        motions[f"mu{axis}_PS"] = F.try_divide(wty - F.try_divide(wt * wy, w), spread) * DAYS_PER_YEAR
        motions[f"mu{axis}_PS_Sigma"] = F.try_divide(F.lit(DAYS_PER_YEAR), F.sqrt(spread))
    fitted = written(placed.groupBy("objectId").agg(*sums).select("objectId", *(m.alias(c) for c, m in motions.items())), "motions")
    run = new_run(out_dir or new_output_dir(spark, "proper_motions"))
    catalog.drop(*MOTIONS).join(fitted, "objectId", "left").select(*[name for name, _ in OBJECT_COLUMNS]).write.parquet(f"{run}/data")
    commit(spark, run)
    result = spark.read.parquet(f"{run}/data").select("objectId", *MOTIONS)
    return result.join(objects.select("objectId", F.coalesce("n_used", F.lit(0)).alias("n_used")), "objectId").select("objectId", "n_used", *MOTIONS)


def periodogram(times: np.ndarray, fluxes: np.ndarray, sigmas: np.ndarray, frequencies: np.ndarray = FREQUENCIES) -> np.ndarray:
    """For each frequency the share of the chi-square against constant brightness that a sine wave with a free mean explains."""
    weights = (sigmas.min() / sigmas) ** 2
    weights /= weights.sum()
    y = fluxes / np.abs(fluxes).max(initial=np.finfo(float).tiny)
    y = y - weights @ y
    sums = np.zeros((7, len(frequencies)))
    for i in range(0, len(times), OBSERVATIONS):
        part = slice(i, i + OBSERVATIONS)
        phase = 2 * np.pi * np.outer(frequencies, times[part] - times[0])
        c, s, w = np.cos(phase), np.sin(phase), weights[part]
        sums += [c @ w, s @ w, (c * c) @ w, (s * s) @ w, (c * s) @ w, c @ (w * y[part]), s @ (w * y[part])]
    mean_c, mean_s, cc, ss, cs, yc, ys = sums
    cc, ss, cs = cc - mean_c**2, ss - mean_s**2, cs - mean_c * mean_s
    # turned so that the two waves don't overlap, each explains its own share; one that is constant at all times explains nothing
    angle = 0.5 * np.arctan2(2 * cs, cc - ss)
    a, b = np.cos(angle), np.sin(angle)
    explained = np.zeros(len(frequencies))
    for along, size in ((a * yc + b * ys, a * a * cc + 2 * a * b * cs + b * b * ss), (a * ys - b * yc, a * a * ss - 2 * a * b * cs + b * b * cc)):
        explained += np.where(size > 1e-12, along**2 / np.maximum(size, 1e-12), 0.0)
    return explained / (weights @ y**2)


def period_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The period with which each object's brightness varies most clearly, per band, to pick out periodic variable stars.

    Light curves with at least five distinct times take part.
    """
    curves = light_curves(spark, data_dir).where(F.size(F.array_distinct("times")) >= 5)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = []
            for times, fluxes, sigmas, chi2 in zip(*(batch.column(c) for c in ("times", "fluxes", "sigmas", "chi2"))):
                if chi2.as_py():
                    power = periodogram(*(v.values.to_numpy(zero_copy_only=False) for v in (times, fluxes, sigmas)))
                    best.append((1 / FREQUENCIES[power.argmax()], power.max()))
                else:
                    best.append((None, None))
            found = [pa.array([b[k] for b in best], pa.float64()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("objectId", "filterId", "n_obs")), *found], names=["objectId", "filterId", "n_obs", "period", "power"])

    return curves.mapInArrow(search, "objectId long, filterId short, n_obs long, period double, power double")


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _proper_motions_sql() -> str:
    sigmas = ("raSigmaForDetection", "raSigmaForWcs", "declSigmaForDetection", "declSigmaForWcs")
    usable = " AND ".join([*(f"isfinite(d.{c})" for c in ("ra", "decl", "taiMidPoint", *sigmas)), *(f"d.{c} > 0" for c in sigmas)])

    def fit(axis: str) -> str:
        y, w = f"{axis}", f"w{axis}"
        spread = f"(sum({w} * t * t) - sum({w} * t) ** 2 / sum({w}))"
        return f"""CASE WHEN min(t) < max(t) AND isfinite(any_value(ra_PS)) AND isfinite(any_value(decl_PS))
            THEN {DAYS_PER_YEAR} * (sum({w} * t * {y}) - sum({w} * t) * sum({w} * {y}) / sum({w})) / {spread} END AS {{0}},
       CASE WHEN min(t) < max(t) AND isfinite(any_value(ra_PS)) AND isfinite(any_value(decl_PS))
            THEN {DAYS_PER_YEAR} / sqrt({spread}) END AS {{1}}"""

    return f"""WITH d AS (SELECT * FROM detections QUALIFY row_number() OVER (PARTITION BY sourceId) = 1),
u AS (SELECT d.*, avg(taiMidPoint) OVER (PARTITION BY objectId) AS mid FROM d WHERE {usable}),
o AS (SELECT s.objectId, s.ra_PS, s.decl_PS, u.sourceId, u.taiMidPoint - u.mid AS t, cos(radians(s.decl_PS)) AS k,
             (u.ra - s.ra_PS - 360 * floor((u.ra - s.ra_PS + 180) / 360)) * cos(radians(s.decl_PS)) * 3600 AS east,
             (u.decl - s.decl_PS) * 3600 AS north,
             1 / ((raSigmaForDetection ** 2 + raSigmaForWcs ** 2) * (cos(radians(s.decl_PS)) * 3600) ** 2) AS weast,
             1 / ((declSigmaForDetection ** 2 + declSigmaForWcs ** 2) * 3600 ** 2) AS wnorth
      FROM sky_objects s LEFT JOIN u USING (objectId))
SELECT objectId, count(sourceId) AS n_used, {fit("east").format(*MOTIONS[:2])}, {fit("north").format(*MOTIONS[2:])}
FROM o GROUP BY objectId"""


PROPER_MOTIONS_SQL = _proper_motions_sql()
