"""Column helpers on small hand-made rows, odd values included."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from pitwall.functions import (
    format_gap_seconds,
    format_lap_time,
    is_lapped_status,
    iso_date,
    lap_time_seconds,
    lenient_double,
    lenient_long,
    surrogate_key,
)


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_lenient_long(spark):
    got = _one(spark, ["12", " 7 ", "+3", "-4", "1.0", "x", "", None, "99999999999999999999"],
               lenient_long)
    assert got == [12, 7, 3, -4, None, None, None, None, None]


def test_lenient_double(spark):
    got = _one(spark, ["1.5", " 2 ", "-0.25", ".5", "1e3", "NaN", "Infinity", "31:05.123", None],
               lenient_double)
    assert got == [1.5, 2.0, -0.25, 0.5, 1000.0, None, None, None, None]


def test_iso_date(spark):
    got = _one(spark, ["1979-03-24", "2023-02-30", "1979-3-4", "", None], iso_date)
    assert [str(v) if v else v for v in got] == ["1979-03-24", None, None, None, None]


def test_lap_time_seconds(spark):
    got = _one(spark, ["1:29.179", "59.812", "", None, "DNF", "DNS", "x", "2:00"],
               lap_time_seconds)
    assert got[0] == 60 + 29.179 and got[1] == 59.812
    assert got[2:7] == [None] * 5
    assert got[7] == 120.0


def test_surrogate_key_matches_md5_of_joined_text(spark):
    df = spark.createDataFrame([("gp1", 1979, None)], "s string, y bigint, d string")
    got = df.select(surrogate_key("s", "y", "d")).first()[0]
    want = hashlib.md5("gp1-1979-_dbt_utils_surrogate_key_null_".encode()).hexdigest()
    assert got == want


def test_lapped_status_is_case_sensitive(spark):
    got = _one(spark, ["+1 Lap", "+12 Laps", "Lapped", "+lap", "Finished", None, "+Lap"],
               is_lapped_status)
    assert got == [True, True, False, False, False, None, True]


def test_time_formats(spark):
    df = spark.createDataFrame([(257,), (0,), (80122,), (65123,)], "ms bigint")
    rows = df.select(format_gap_seconds("ms", "s"), format_lap_time("ms")).collect()
    assert [tuple(r) for r in rows] == [("+0.257s", "0:00.257"), ("+0.000s", "0:00.000"),
                                        ("+80.122s", "1:20.122"), ("+65.123s", "1:05.123")]
