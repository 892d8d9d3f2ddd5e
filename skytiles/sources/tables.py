"""Reading the catalog tables stored as Parquet under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DETECTIONS = "detections"
OBJECTS = "sky_objects"
DETECTION_LINES = "detection_lines"
OBJECT_LINES = "object_lines"
MANIFEST_LINES = "manifest_lines"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One catalog table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))
