"""Audits, report measures and the staged-column catalogue on small made-up tables."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from pitwall.operators import reporting, staging


def _page(collection, season, batch, offset, body, number, round_=None):
    return (number, batch, "gp", collection, season, round_, offset, body)


def test_report_measures_do_not_multiply_by_repeated_dimension_rows(spark):
    results = spark.createDataFrame(
        [("gp", 2020, 1, "a", "t", "c1", "Finished", True, True, True, False, 25.0),
         ("gp", 2020, 1, "b", "t", "c1", None, False, True, False, True, None)],
        "series string, season_year long, round_number long, driver_id string, constructor_id string, "
        "circuit_id string, status_text string, is_win boolean, is_podium boolean, is_pole boolean, "
        "is_dnf boolean, points double")
    key = "series string, season_year long, round_number long, "
    qualifying = spark.createDataFrame([("gp", 2020, 1, "a", "t", 80.5), ("gp", 2020, 9, "a", "t", 79.0)],
                                       key + "driver_id string, constructor_id string, best_qualifying_seconds double")
    stops = spark.createDataFrame([("gp", 2020, 1, "a", 20.0), ("gp", 2020, 1, "a", 30.0), ("gp", 2020, 1, "a", None)],
                                  key + "driver_id string, duration_seconds double")
    standings = spark.createDataFrame([("gp", 2020, "a", "t", True), ("gp", 1999, "z", "t", True)],
                                      "series string, season_year long, driver_id string, constructor_id string, is_champion boolean")
    races = spark.createDataFrame([("gp", 2020, 1, "c2"), ("gp", 2020, 1, "c1"), ("gp", 2020, 1, "c1")], key + "circuit_id string")
    seasons = spark.createDataFrame([("gp", 2020, "now")] * 2, "series string, season_year long, era string")
    rows = reporting.report_measures(results, qualifying, stops, standings, races, seasons).collect()
    got = {(r.dimension, r.value): tuple(r)[3:] for r in rows}
    assert len(got) == len(rows) == 14
    both = (2, 1, 2, 1, 25.0, 1, 0.5, 0.5)
    nothing = (0, 0, 0, 0, None, 0, None, None)
    assert got["season", "2020"] == got["era", "now"] == (*both, 1, 25.0, 79.0)
    assert got["season", "1999"] == got["era", None] == got["driver", "z"] == (*nothing, 1, None, None)
    assert got["race", "2020|1"] == got["circuit", "c1"] == (*both, None, 25.0, 80.5)
    assert got["race", "2020|9"] == got["circuit", None] == (*nothing, None, None, 79.0)
    assert got["constructor", "t"] == (*both, 2, None, 79.0)
    assert got["status", None] == (1, 0, 1, 0, None, 1, 0.0, 0.0, None, None, None)


def test_staged_dates_are_typed_and_catalogued(spark):
    raw = spark.createDataFrame(
        [("gp", 2020, 1, "2020-03-01", "12:00"), ("gp", 2020, 2, "soon", None), ("gp", 2020, 3, "2020-03-01", None)],
        "series string, season long, round long, date string, time string")
    staged = staging.stage_table(raw, "races")
    tables = {"races": staged, "empty": staged.filter(F.lit(False))}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in staging.column_catalogue(tables, {"races": 3, "empty": 0}).collect()}
    assert got["races", "race_date"] == ("date", 3, 2, 1)
    assert got["races", "round_number"] == ("bigint", 3, 3, 3)
    assert got["empty", "race_time_utc"] == ("string", 0, 0, 0)
    assert {c for t, c in got if t == "races"} == {"series", "season_year", "round_number", "race_date", "race_time_utc"}
