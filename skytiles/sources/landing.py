"""Landing files: raw catalog lines, their validation and typed loading.

Landing files are headerless, unquoted, comma-separated rows of the Source
or Object table, with ``NULL`` for null.  A line table has one row per
physical line: ``path`` (the file), ``value`` (the line) and, for files read
from storage, ``modified`` (arrival time).

Validation is one higher-order function over the split fields, driven by a
per-field type code, so a 229-column line costs one expression rather than
229 branches, and it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytiles.sources.schemas import SOURCE, CatalogKind

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_NUMBER_GROUP = "^(" + NUMBER_RE[1:-1] + ")$"
INTEGER_RE = r"^[+-]?[0-9]+$"
NULL_TOKEN = "NULL"

_CODES = {T.LongType: "l", T.IntegerType: "i", T.ShortType: "h", T.DoubleType: "d", T.StringType: "s"}


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every ``*.csv`` file below ``folder``, with path and arrival time.

    Files still being written (``.csv.inprogress``) and backups (``.csv.bak``)
    do not match the glob and are never opened.
    """
    return (spark.read.option("pathGlobFilter", "*.csv").option("recursiveFileLookup", "true")
            .option("lineSep", "\n").text(folder)
            .select(F.col("_metadata.file_path").alias("path"),
                    F.col("_metadata.file_modification_time").alias("modified"), "value"))


def strip_cr(value: Column) -> Column:
    """Remove one trailing carriage return, a line terminator left by CRLF files."""
    return F.regexp_replace(value, "\r\\z", "")


def scan_catalog_lines(lines: DataFrame) -> DataFrame:
    """Rows of ``.csv`` files only (case-sensitive), one trailing CR removed; nothing else trimmed."""
    return (lines.where(F.col("path").endswith(".csv"))
                 .withColumn("value", strip_cr(F.col("value"))))


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop zero-length lines; a line of spaces is content and is kept."""
    return lines.where(F.length("value") > 0)


def fields(value: Column) -> Column:
    """The comma-separated fields of a line, trailing empty fields kept."""
    return F.split(value, ",", -1)


def number_or_null(text: Column) -> Column:
    """A decimal number field as a double; null for NULL, nan, junk or a missing field.

    The field is referenced once (a non-match extracts '' which casts to
    null), so filters pushed below this expression stay small.
    """
    return F.regexp_extract(text, _NUMBER_GROUP, 1).try_cast("double")


def is_finite(v: Column) -> Column:
    """True for a finite number, false for null, NaN or infinity (NaN sorts above infinity)."""
    return F.coalesce(F.abs(v) < F.lit(float("inf")), F.lit(False))


def with_position(lines: DataFrame, kind: CatalogKind = SOURCE) -> DataFrame:
    """Add ``ra``, ``decl`` parsed from the kind's position fields, null when not a number."""
    f = fields(F.col("value"))
    return lines.withColumns({
        "ra": number_or_null(F.get(f, kind.ra_field)),
        "decl": number_or_null(F.get(f, kind.decl_field)),
    })


def position_valid_lines(lines: DataFrame, kind: CatalogKind = SOURCE) -> DataFrame:
    """Scanned, non-empty lines with the right field count and finite positions, with ra, decl.

    This is the light check the partitioning jobs apply: only the two
    position fields are parsed; the rest of the line is an opaque payload.
    """
    f = fields(F.col("value"))
    withpos = with_position(drop_blank_lines(scan_catalog_lines(lines)), kind)
    return withpos.where((F.size(f) == kind.n_fields) & is_finite(F.col("ra")) & is_finite(F.col("decl")))


def _field_ok(text: Column, code: Column) -> Column:
    kind = F.substring(code, 1, 1)
    required = code.endswith("!")
    num = text.rlike(NUMBER_RE) & is_finite(text.try_cast("double"))
    integer = text.rlike(INTEGER_RE)
    return (F.when(text == NULL_TOKEN, ~required)
            .when(kind == "d", num)
            .when(kind == "l", integer & text.try_cast("bigint").isNotNull())
            .when(kind == "i", integer & text.try_cast("int").isNotNull())
            .when(kind == "h", integer & text.try_cast("smallint").isNotNull())
            .otherwise(F.lit(True)))


def field_codes(kind: CatalogKind) -> list[str]:
    """One code per field: type letter, then '!' when the column is declared NOT NULL."""
    return [_CODES[type(t)] + ("!" if n in kind.not_null else "") for n, t in kind.columns]


def invalid_reason(kind: CatalogKind = SOURCE) -> Column:
    """Why a non-empty line is not a loadable row of ``kind``, or null when it is.

    The first reason that applies: blank, header, field_count, position, value.
    """
    v = F.col("value")
    f = fields(v)
    ra = number_or_null(F.get(f, kind.ra_field))
    decl = number_or_null(F.get(f, kind.decl_field))
    position_ok = is_finite(ra) & is_finite(decl) & ra.between(0.0, 360.0) & decl.between(-90.0, 90.0)
    codes = F.array(*[F.lit(c) for c in field_codes(kind)])
    values_ok = F.forall(F.zip_with(f, codes, _field_ok), lambda ok: ok)
    return (F.when(v.rlike(r"^\s*$"), F.lit("blank"))
            .when(v == F.lit(kind.header), F.lit("header"))
            .when(F.size(f) != kind.n_fields, F.lit("field_count"))
            .when(~F.coalesce(position_ok, F.lit(False)), F.lit("position"))
            .when(~values_ok, F.lit("value")))


def classify_lines(lines: DataFrame, kind: CatalogKind = SOURCE) -> DataFrame:
    """Scanned, non-empty lines of ``.csv`` files with a ``reason`` column (null = valid)."""
    return drop_blank_lines(scan_catalog_lines(lines)).withColumn("reason", invalid_reason(kind))


def typed_columns(kind: CatalogKind) -> list[Column]:
    """The line's fields as the declared columns: NULL becomes null, numbers are parsed."""
    f = fields(F.col("value"))
    out = []
    for k, (name, dtype) in enumerate(kind.columns):
        text = F.get(f, k)
        if isinstance(dtype, T.StringType):
            val = F.when(text != NULL_TOKEN, text)
        else:
            val = F.when(text != NULL_TOKEN, text.try_cast(dtype))
        out.append(val.alias(name))
    return out


def split_valid_invalid(lines: DataFrame, kind: CatalogKind = SOURCE) -> tuple[DataFrame, DataFrame]:
    """(valid lines with path, modified and value; quarantined lines with path, value, reason)."""
    classified = classify_lines(lines, kind)
    valid = classified.where(F.col("reason").isNull()).drop("reason")
    invalid = classified.where(F.col("reason").isNotNull()).select("path", "value", "reason")
    return valid, invalid


def load_typed(lines: DataFrame, kind: CatalogKind = SOURCE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid lines as typed rows with every declared column in order (plus ``keep`` columns)."""
    valid, _ = split_valid_invalid(lines, kind)
    return valid.select(*typed_columns(kind), *keep)
