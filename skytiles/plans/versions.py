"""Versioned result folders: a rerun replaces a result without deleting it.

A job writing to a result folder puts each run in a new subfolder
``run-<UTC time>-<id>/`` and, once every part is written, adds a commit
marker ``_COMMITTED`` to it.  Readers take the run committed last, so a
rerun replaces the previous result for every reader the moment it commits,
a run that stopped half way is never seen, and nothing written earlier is
removed.  Old runs can be expired by the storage's own retention rules.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

RUN_PREFIX = "run-"
COMMIT_MARKER = "_COMMITTED"


def new_run(result_dir: str) -> str:
    """A fresh run folder inside ``result_dir``; names sort by start time."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{result_dir.rstrip('/')}/{RUN_PREFIX}{stamp}-{uuid.uuid4().hex[:12]}"


def commit(spark: SparkSession, run_dir: str) -> str:
    """Mark a run folder complete; returns the folder.  Its marker holds the time of the commit and the run's name."""
    name = run_dir.rstrip("/").rsplit("/", 1)[-1]
    spark.createDataFrame([(f"{time.time_ns():020d} {name}",)], "value string").coalesce(1).write.mode("errorifexists") \
        .text(f"{run_dir}/{COMMIT_MARKER}")
    return run_dir


def committed_runs(spark: SparkSession, result_dir: str) -> list[str]:
    """All committed run folders of ``result_dir``, in the order of their commits."""
    try:
        marks = spark.read.text(f"{result_dir.rstrip('/')}/{RUN_PREFIX}*/{COMMIT_MARKER}")
    except AnalysisException:
        return []
    return [f"{result_dir.rstrip('/')}/{r['value'].split(' ')[-1]}" for r in marks.orderBy("value").collect()]


def latest_run(spark: SparkSession, result_dir: str) -> str | None:
    """The last committed run folder of ``result_dir``, or None if none is committed."""
    try:
        marks = spark.read.text(f"{result_dir.rstrip('/')}/{RUN_PREFIX}*/{COMMIT_MARKER}")
    except AnalysisException:
        return None
    newest = marks.agg(F.max("value")).first()[0]
    return f"{result_dir.rstrip('/')}/{newest.split(' ')[-1]}" if newest else None
