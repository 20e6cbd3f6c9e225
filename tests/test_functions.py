"""Parsers on small made-up values, including the awkward ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from civicflow.functions import (
    WHITE_SPACE,
    parse_decimal_double,
    parse_integral_long,
    parse_iso_timestamp,
    parse_mark,
    strip_white_space,
)


def _one_column(spark, values, expr):
    """Apply ``expr`` to made-up text values, in order."""
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, v STRING")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_white_space_matches_python():
    assert sorted(WHITE_SPACE) == [c for c in map(chr, range(0x110000)) if c.isspace()]


def test_strip_keeps_case_inner_space_empty_and_null(spark):
    values = ["\tBRONX\n", "  ", "Bronx", None, " Staten  Island　", " x\u001c"]
    got = _one_column(spark, values, strip_white_space)
    assert got == ["BRONX", "", "Bronx", None, "Staten  Island", "x"]


def test_key_parsing_is_exact(spark):
    values = ["12.0", "1e3", "9007199254740993", "1.5", "abc", " 30012345.0 ", "3.0012345e7",
              "n/a", "NULL", "", None, "-7", "9223372036854775807", "9223372036854775808",
              "1.0000000000000000000001", "0e999999999999", "1e999999999999", ".5e1", "00012", "1d"]
    got = _one_column(spark, values, parse_integral_long)
    assert got == [12, 1000, 9007199254740993, None, None, 30012345, 30012345,
                   None, None, None, None, -7, 9223372036854775807, None,
                   None, 0, None, 5, 12, None]


def test_timestamp_parsing(spark):
    values = ["2026-05-04T23:30:00-04:00", "2026-02-30T00:00:00", "11:00:00",
              "2026-03-19 10:15:22.123456789", " 2026-03-19T10:15:22.000Z\n", "05/04/2026 10:00",
              "2026-03-19T24:00:00", "N/A", "", None, "2026-03-19T10:15:22+00:00"]
    got = _one_column(spark, values, parse_iso_timestamp)
    expect = [dt.datetime(2026, 5, 5, 3, 30), None, None, dt.datetime(2026, 3, 19, 10, 15, 22, 123456),
              dt.datetime(2026, 3, 19, 10, 15, 22), None, None, None, None, None,
              dt.datetime(2026, 3, 19, 10, 15, 22)]
    assert got == expect


def test_coordinates(spark):
    values = ["40.7", " -73.9 ", "NaN", "nan", "unknown", "1d", "", None, "inf", "1e999", "4e1"]
    got = _one_column(spark, values, parse_decimal_double)
    assert got == [40.7, -73.9, None, None, None, None, None, None, None, None, 40.0]


def test_marks(spark):
    values = ["\ufeff2026-03-18T08:16:41+00:00\n", "2026-03-18T08:56:30", "2026-03-18T04:38:17.9-04:00 ",
              "2026-03-18T08:56:30Z\r\n", "yesterday"]
    got = _one_column(spark, values, parse_mark)
    assert got == [dt.datetime(2026, 3, 18, 8, 16, 41), dt.datetime(2026, 3, 18, 8, 56, 30),
                   dt.datetime(2026, 3, 18, 8, 38, 17), dt.datetime(2026, 3, 18, 8, 56, 30), None]
