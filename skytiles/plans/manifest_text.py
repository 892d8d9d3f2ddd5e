"""The sectioned text form of a layout manifest.

The text manifest is the block table (one line per block), so it is
rendered from the collected manifest rows; numbers are written as the
shortest decimal that reads back to the same double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Fixed lines of the text manifest, in file order.
SIZE_LABEL = "Size Of Map, "
ROWS_LABEL = "Number of rows,"
COLS_LABEL = "Number of Cols,"
RECT_TITLE = "Coordinates of Blocks : "
RECT_HEADER = "block number, min_ra,max_ra,min_decl,max_decl  "
COUNT_HEADER = "block number,nbLines"


def _num(v: float) -> str:
    return repr(float(v))


def manifest_lines(manifest: DataFrame) -> list[str]:
    """Text lines of a manifest table (block_id, rectangle, n_rows, grid_cols, grid_rows)."""
    rows = manifest.orderBy("block_id").collect()
    if not rows:
        raise ValueError("empty manifest")
    lines = [f"{SIZE_LABEL}{len(rows)}", f"{ROWS_LABEL}{rows[0]['grid_rows']}",
             f"{COLS_LABEL}{rows[0]['grid_cols']}", RECT_TITLE, RECT_HEADER]
    lines += [f"{r['block_id']},{_num(r['x_lo'])},{_num(r['x_hi'])},{_num(r['y_lo'])},{_num(r['y_hi'])}"
              for r in rows]
    lines.append(COUNT_HEADER)
    lines += [f"{r['block_id']},{r['n_rows']}" for r in rows if r["n_rows"] and r["n_rows"] > 0]
    return lines


def manifest_text_frame(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """line_no (from 1), text: the manifest as the original sectioned text file."""
    lines = manifest_lines(manifest)
    return spark.createDataFrame(list(enumerate(lines, start=1)), "line_no int, text string")


def write_manifest_text(spark: SparkSession, manifest: DataFrame, path: str) -> str:
    """Write the text manifest as one file, in line order, at a new path; no stray trailing record."""
    (manifest_text_frame(spark, manifest).orderBy("line_no").coalesce(1)
        .select("text").write.mode("errorifexists").text(path))
    return path


def read_text_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a written text manifest, ready for :mod:`skytiles.sources.manifests`."""
    return (spark.read.text(path)
            .select(F.col("_metadata.file_path").alias("path"), "value"))
