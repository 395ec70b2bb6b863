"""Marts and season analyses on a few rows, with results worked out by hand."""

from __future__ import annotations

import pytest

from pitwall.operators import reporting, season
from pitwall.operators.quality import check_champion_has_max_points

RESULTS = ("series string, season_year long, round_number long, driver_id string, constructor_id string, "
           "points double, is_win boolean, is_podium boolean, is_pole boolean, is_points_scorer boolean, "
           "is_dnf boolean")
SEASON = ("series string, year long, round long, driver string, team string, position long, grid long, "
          "points double")


@pytest.fixture(scope="module")
def facts(spark):
    """Two series that share a driver id, a one-two, a null team, and entries without a dimension row."""
    yes, no = True, False
    results = spark.createDataFrame([
        ("gp1", 2001, 1, "ann", "red", 10.0, yes, yes, yes, yes, no),
        ("gp1", 2001, 1, "bob", "red", 6.0, no, yes, no, yes, no),
        ("gp1", 2001, 2, "ann", "red", None, no, no, no, no, yes),
        ("gp1", 2002, 1, "ann", None, 4.0, no, yes, None, yes, no),
        ("gp1", 2002, 1, "ghost", "blue", 10.0, yes, yes, no, yes, no),
        ("gp2", 2001, 1, "ann", "red", None, no, no, no, no, yes)], RESULTS)
    drivers = spark.createDataFrame([
        ("gp1", "ann", "Ann A", "ANN", "X"), ("gp1", "bob", "Bob B", None, None),
        ("gp1", "idle", "Idle I", "IDL", "X"), ("gp2", "ann", "Ann Two", "ANN", "X")],
        "series string, driver_id string, full_name string, driver_code string, nationality string")
    teams = spark.createDataFrame(
        [("gp1", "red", "Red", "X"), ("gp1", "blue", "Blue", "Y"), ("gp2", "red", "Red Two", "X")],
        "series string, constructor_id string, constructor_name string, nationality string")
    driver_table = spark.createDataFrame([
        ("gp1", 2001, "ann", True), ("gp1", 2001, "bob", True), ("gp1", 2002, "ann", None)],
        "series string, season_year long, driver_id string, is_champion boolean")
    team_table = spark.createDataFrame([("gp1", 2001, "red", True), ("gp1", 2002, "blue", False)],
                                       "series string, season_year long, constructor_id string, is_champion boolean")
    return results, drivers, teams, driver_table, team_table


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_driver_career(facts):
    results, drivers, _, standings, _ = facts
    assert rows(reporting.driver_career(results, standings, drivers), "series", "driver_id") == [
        ("gp1", "ann", "Ann A", "ANN", "X", 2001, 2002, 2, 3, 1, 1, 2, 1, 2, 1, 14.0, 0.3333, 0.6667),
        ("gp1", "bob", "Bob B", None, None, 2001, 2001, 1, 1, 1, 0, 1, 0, 1, 0, 6.0, 0.0, 1.0),
        ("gp2", "ann", "Ann Two", "ANN", "X", 2001, 2001, 1, 1, 0, 0, 0, 0, 0, 1, None, 0.0, 0.0)]


def test_constructor_career_counts_races_once(facts):
    results, _, teams, _, standings = facts
    assert rows(reporting.constructor_career(results, standings, teams), "series", "constructor_id") == [
        ("gp1", "blue", "Blue", "Y", 2002, 2002, 1, 1, 0, 1, 1, 0, 10.0),
        ("gp1", "red", "Red", "X", 2001, 2001, 1, 2, 1, 1, 2, 1, 16.0),
        ("gp2", "red", "Red Two", "X", 2001, 2001, 1, 1, 0, 0, 0, 0, None)]


def test_season_summary_has_a_row_per_pair_of_champions(facts):
    results, drivers, teams, driver_table, team_table = facts
    found = reporting.season_summary(results, driver_table, team_table, drivers, teams)
    assert rows(found, "series", "season_year", "champion_driver") == [
        ("gp1", 2001, 2, 2, 1, "Ann A", "Red"),
        ("gp1", 2001, 2, 2, 1, "Bob B", "Red"),
        ("gp1", 2002, 1, 2, 2, None, None),
        ("gp2", 2001, 1, 1, 1, None, None)]


def test_teammate_battles(spark):
    """The pair compares only where both have a value; teams of one or three drivers are left out."""
    found = season.teammate_battles(spark.createDataFrame([
        ("gp1", 2001, 1, "BBB", "red", 2, 5, 6.5),
        ("gp1", 2001, 1, "AAA", "red", None, 1, None),
        ("gp1", 2001, 2, "BBB", "red", 3, None, 4.4),
        ("gp1", 2001, 2, "AAA", "red", 1, 2, 10.0),
        ("gp1", 2001, 3, "AAA", "red", 1, 1, 10.0),
        ("gp1", 2001, 1, "CCC", "solo", 4, 4, 3.0),
        *[("gp1", 2001, n, d, "trio", n, n, 0.0) for n, d in enumerate(("DDD", "EEE", "FFF"), 5)],
        ("gp1", 2001, 1, "GGG", None, 8, 8, 0.0)], SEASON))
    assert rows(found, "team") == [("gp1", 2001, "red", "BBB", "AAA", 0, 1, 0, 1, 10, 20)]


def test_championship_progression_ranks_at_the_latest_round(spark):
    entries = spark.createDataFrame([
        ("gp1", 2001, 1, "AAA", "red", 1, 1, 10.0), ("gp1", 2001, 1, "BBB", "blue", 2, 2, 6.0),
        ("gp1", 2001, 1, "CCC", "blue", 3, 3, 4.0), ("gp1", 2001, 2, "AAA", "green", 9, 1, 0.0),
        ("gp1", 2001, 2, "BBB", "blue", 3, 2, 4.0), ("gp1", 2001, 2, "CCC", "blue", 2, 3, 5.0)], SEASON)
    found = season.championship_progression(season.cumulative_points(entries), entries, top_n=2)
    assert rows(found, "round", "leader_rank") == [
        ("gp1", 2001, 1, "AAA", 1, "red", 10.0), ("gp1", 2001, 1, "BBB", 2, "blue", 6.0),
        ("gp1", 2001, 2, "AAA", 1, "red", 10.0), ("gp1", 2001, 2, "BBB", 2, "blue", 10.0)]


def test_a_null_season_is_a_season(spark):
    standings = spark.createDataFrame(
        [("a", None, "x", 5.0, True), ("a", None, "y", 9.0, False), ("a", 2000, "x", 9.0, True)],
        "series string, season_year long, driver_id string, points double, is_champion boolean")
    found = check_champion_has_max_points(standings).collect()
    assert [tuple(r) for r in found] == [("a", None, "x", 5.0, 9.0)]
    results = spark.createDataFrame([("a", None, "red", 1, True), ("a", None, "blue", 1, False)],
                                    "series string, season_year long, constructor_id string, round_number long, is_win boolean")
    assert {r.constructor_id: r.share for r in reporting.constructor_dominance(results).collect()} == {"red": 1.0, "blue": 0.0}
