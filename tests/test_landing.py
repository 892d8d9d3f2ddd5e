"""Landing lines: scanning, blank lines, validation reasons and typed parsing.

The catalog lines below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from skytiles.sources.landing import (classify_lines, drop_blank_lines, load_typed, position_valid_lines,
                                      scan_catalog_lines, with_position)
from skytiles.sources.schemas import OBJECT, SOURCE, SOURCE_COLUMNS

T0 = dt.datetime(2026, 1, 1)


def source_line(**overrides) -> str:
    """A made-up valid Source row: every field filled with a value of its type."""
    values = []
    for name, dtype in SOURCE_COLUMNS:
        kind = dtype.simpleString()
        if name in overrides:
            values.append(str(overrides[name]))
        elif name == "ra":
            values.append("358.123456789012")
        elif name == "decl":
            values.append("-1.5")
        elif kind in ("bigint", "int", "smallint"):
            values.append("3")
        else:
            values.append("1.25e-05")
    return ",".join(values)


def object_line(**overrides) -> str:
    values = []
    for name, dtype in OBJECT.columns:
        kind = dtype.simpleString()
        if name in overrides:
            values.append(str(overrides[name]))
        elif name == "iauId":
            values.append("SVY J000000.00+000000.0   ")
        elif name == "ra_PS":
            values.append("10.5")
        elif name == "decl_PS":
            values.append("2.25")
        elif kind in ("bigint", "int", "smallint"):
            values.append("7")
        else:
            values.append("NULL")
    return ",".join(values)


def lines_frame(spark, rows):
    return spark.createDataFrame([(p, T0, v) for p, v in rows], "path string, modified timestamp, value string")


def test_scan_keeps_only_csv_and_strips_one_cr(spark):
    df = lines_frame(spark, [("a/b.csv", "x\r"), ("a/b.csv.bak", "y"), ("a/c.csv.inprogress", "z"),
                             ("a/d.CSV", "w"), ("a/e.csv", "v\r\r"), ("a/e.csv", "")])
    got = sorted((r.path, r.value) for r in scan_catalog_lines(df).collect())
    assert got == [("a/b.csv", "x"), ("a/e.csv", ""), ("a/e.csv", "v\r")]


def test_blank_lines_dropped_whitespace_kept(spark):
    df = lines_frame(spark, [("f.csv", ""), ("f.csv", "   "), ("f.csv", "a"), ("f.csv", "a")])
    assert sorted(r.value for r in drop_blank_lines(df).collect()) == ["   ", "a", "a"]


@pytest.mark.parametrize("value,reason", [
    ("   ", "blank"),
    (SOURCE.header, "header"),
    ("1,2,3", "field_count"),
    (source_line() + ",extra", "field_count"),
    (source_line(ra="NULL"), "position"),
    (source_line(decl="nan"), "position"),
    (source_line(ra="361"), "position"),
    (source_line(decl="-90.5"), "position"),
    (source_line(ra="1e999"), "position"),
    (source_line(sourceId="NULL"), "value"),
    (source_line(filterId="40000"), "value"),
    (source_line(objectId="12.5"), "value"),
    (source_line(snr=""), "value"),
    (source_line(snr="null"), "value"),
    (source_line(objectId="NULL", psfFlux="NULL"), None),
    (source_line(), None),
])
def test_invalid_reasons(spark, value, reason):
    got = classify_lines(lines_frame(spark, [("f.csv", value)]), SOURCE).first()
    assert got.reason == reason


def test_positions_parse_or_null(spark):
    df = lines_frame(spark, [("f.csv", source_line()), ("f.csv", source_line(ra="NULL")), ("f.csv", "a,b")])
    got = [(r.ra, r.decl) for r in with_position(df, SOURCE).collect()]
    assert got[0] == (358.123456789012, -1.5)
    assert got[1] == (None, -1.5)
    assert got[2] == (None, None)


def test_light_validity_keeps_only_placeable_lines(spark):
    df = lines_frame(spark, [("f.csv", source_line()), ("f.csv", source_line(sourceId="x")),
                             ("f.csv", source_line(decl="NULL")), ("f.csv", "1,2")])
    assert position_valid_lines(df).count() == 2


def test_typed_values(spark):
    line = source_line(sourceId="4503599627370497", filterId="5", objectId="NULL", ra="0.1", psfFlux="-1.19823e-30")
    row = load_typed(lines_frame(spark, [("f.csv", line)]), SOURCE).first()
    assert row.sourceId == 4503599627370497 and row.filterId == 5 and row.objectId is None
    assert row.ra == 0.1 and row.psfFlux == -1.19823e-30
    assert len(row) == 107


def test_object_lines_keep_padding(spark):
    df = lines_frame(spark, [("o.csv", object_line()), ("o.csv", object_line(ra_PS="NULL")),
                             ("o.csv", object_line(htmId20="NULL"))])
    classified = {r.value: r.reason for r in classify_lines(df, OBJECT).collect()}
    assert list(classified.values()).count(None) == 1
    row = load_typed(df, OBJECT).first()
    assert row.iauId == "SVY J000000.00+000000.0   " and len(row) == 229
