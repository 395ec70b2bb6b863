"""Flattening landed pages into the eleven raw tables.

Each function takes the landed pages (all of them; current copies are chosen
inside) and returns one raw table with typed columns. Integer and decimal
columns accept only integer or decimal text and become null otherwise; text
columns are kept exactly as delivered. Absent optional fields give nulls.
Flattening is narrow (parse, explode, project), so it needs no shuffle beyond
the choice of current pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions import lenient_double, lenient_long
from pitwall.sources.feed import collection_items


def flatten_seasons(pages: DataFrame) -> DataFrame:
    _i = F.col("item")
    return collection_items(pages, "seasons").select(
        "series",
        lenient_long(_i.season).alias("season"),
        _i.url.alias("url"),
    )


def flatten_circuits(pages: DataFrame) -> DataFrame:
    _i = F.col("item")
    loc = _i.Location
    return collection_items(pages, "circuits").select(
        "series",
        _i.circuitId.alias("circuit_id"),
        _i.circuitName.alias("circuit_name"),
        loc.locality.alias("locality"),
        loc.country.alias("country"),
        lenient_double(loc.lat).alias("lat"),
        lenient_double(loc.long).alias("lng"),
        _i.url.alias("url"),
    )


def driver_columns() -> list[Column]:
    """A driver's id and attributes, read from a page's ``item``."""
    _i = F.col("item")
    return [
        _i.driverId.alias("driver_id"),
        lenient_long(_i.permanentNumber).alias("permanent_number"),
        _i.code.alias("code"),
        _i.givenName.alias("given_name"),
        _i.familyName.alias("family_name"),
        _i.dateOfBirth.alias("date_of_birth"),
        _i.nationality.alias("nationality"),
        _i.url.alias("url"),
    ]


def flatten_drivers(pages: DataFrame) -> DataFrame:
    return collection_items(pages, "drivers").select("series", *driver_columns())


def constructor_columns() -> list[Column]:
    """A constructor's id and attributes, read from a page's ``item``."""
    _i = F.col("item")
    return [
        _i.constructorId.alias("constructor_id"),
        _i["name"].alias("name"),
        _i.nationality.alias("nationality"),
        _i.url.alias("url"),
    ]


def flatten_constructors(pages: DataFrame) -> DataFrame:
    return collection_items(pages, "constructors").select("series", *constructor_columns())


def flatten_status(pages: DataFrame) -> DataFrame:
    _i = F.col("item")
    return collection_items(pages, "status").select(
        "series",
        lenient_long(_i.statusId).alias("status_id"),
        _i.status.alias("status"),
        lenient_long(_i["count"]).alias("count"),
    )


def flatten_races(pages: DataFrame) -> DataFrame:
    """All races of the schedule, including those not yet run."""
    _i = F.col("item")
    return collection_items(pages, "races").select(
        "series",
        lenient_long(_i.season).alias("season"),
        lenient_long(_i["round"]).alias("round"),
        _i.raceName.alias("race_name"),
        _i.Circuit.circuitId.alias("circuit_id"),
        _i.date.alias("date"),
        _i.time.alias("time"),
        _i.url.alias("url"),
    )


def _race_rows(pages: DataFrame, collection: str, list_name: str) -> DataFrame:
    """Race objects of a per-race collection with their inner list exploded."""
    return (collection_items(pages, collection)
            .select("series", "season", "round", "batch_id", F.col("item").alias("race"))
            .select("series", F.col("season").alias("page_season"),
                    F.col("round").alias("page_round"), "batch_id", "race",
                    F.explode(F.col("race").getField(list_name)).alias("row")))


def flatten_results(pages: DataFrame, with_page_season: bool = False, with_run: bool = False) -> DataFrame:
    """One row per car in a race result; a driver may hold two cars.

    ``with_page_season`` adds the season the page was requested for, the unit
    that a later extract run replaces; ``with_run`` adds the page's run.
    """
    r, x = F.col("race"), F.col("row")
    return _race_rows(pages, "results", "Results").select(
        *(["page_season"] if with_page_season else []),
        *(["batch_id"] if with_run else []),
        "series",
        lenient_long(r.season).alias("season"),
        lenient_long(r["round"]).alias("round"),
        x.Driver.driverId.alias("driver_id"),
        x.Constructor.constructorId.alias("constructor_id"),
        lenient_long(x.number).alias("car_number"),
        lenient_long(x.grid).alias("grid"),
        lenient_long(x.position).alias("position"),
        x.positionText.alias("position_text"),
        lenient_double(x.points).alias("points"),
        lenient_long(x.laps).alias("laps"),
        x.status.alias("status"),
        lenient_long(x.Time.millis).alias("time_millis"),
        lenient_long(x.FastestLap["rank"]).alias("fastest_lap_rank"),
        lenient_long(x.FastestLap.lap).alias("fastest_lap_number"),
        x.FastestLap.Time.time.alias("fastest_lap_time"),
    )


def flatten_qualifying(pages: DataFrame) -> DataFrame:
    """Qualifying classification; segment times stay text."""
    r, x = F.col("race"), F.col("row")
    return _race_rows(pages, "qualifying", "QualifyingResults").select(
        "series",
        lenient_long(r.season).alias("season"),
        lenient_long(r["round"]).alias("round"),
        x.Driver.driverId.alias("driver_id"),
        x.Constructor.constructorId.alias("constructor_id"),
        lenient_long(x.position).alias("position"),
        x.Q1.alias("q1"),
        x.Q2.alias("q2"),
        x.Q3.alias("q3"),
    )


def flatten_pit_stops(pages: DataFrame) -> DataFrame:
    """Pit stops; season and round come from the request, not the body.

    A duration in minutes form ('31:05.123') is not decimal text and becomes
    null.
    """
    x = F.col("row")
    return _race_rows(pages, "pit_stops", "PitStops").select(
        "series",
        F.col("page_season").alias("season"),
        F.col("page_round").alias("round"),
        x.driverId.alias("driver_id"),
        lenient_long(x.stop).alias("stop"),
        lenient_long(x.lap).alias("lap"),
        x.time.alias("time_of_day"),
        lenient_double(x.duration).alias("duration_s"),
    )


def _standings_rows(pages: DataFrame, collection: str, list_name: str) -> DataFrame:
    return (collection_items(pages, collection)
            .select("series", "season", F.col("item").alias("list"))
            .select("series", "season", lenient_long(F.col("list")["round"]).alias("round"),
                    F.explode(F.col("list").getField(list_name)).alias("row")))


def flatten_driver_standings(pages: DataFrame) -> DataFrame:
    """Driver standings; the team is the last of the listed constructors."""
    x = F.col("row")
    last_team = F.try_element_at(x.Constructors, F.lit(-1))
    return _standings_rows(pages, "driver_standings", "DriverStandings").select(
        "series",
        "season",
        "round",
        x.Driver.driverId.alias("driver_id"),
        last_team.constructorId.alias("constructor_id"),
        lenient_long(x.position).alias("position"),
        lenient_double(x.points).alias("points"),
        lenient_long(x.wins).alias("wins"),
    )


def flatten_constructor_standings(pages: DataFrame) -> DataFrame:
    x = F.col("row")
    return _standings_rows(pages, "constructor_standings", "ConstructorStandings").select(
        "series",
        "season",
        "round",
        x.Constructor.constructorId.alias("constructor_id"),
        lenient_long(x.position).alias("position"),
        lenient_double(x.points).alias("points"),
        lenient_long(x.wins).alias("wins"),
    )


# What identifies a row of each raw table within its series.
RAW_KEYS = {
    "seasons": ["season"],
    "circuits": ["circuit_id"],
    "drivers": ["driver_id"],
    "constructors": ["constructor_id"],
    "status": ["status"],
    "races": ["season", "round"],
    "results": ["season", "round", "driver_id", "car_number"],
    "qualifying": ["season", "round", "driver_id"],
    "pit_stops": ["season", "round", "driver_id", "stop"],
    "driver_standings": ["season", "driver_id"],
    "constructor_standings": ["season", "constructor_id"],
}

FLATTENERS = {
    "seasons": flatten_seasons,
    "circuits": flatten_circuits,
    "drivers": flatten_drivers,
    "constructors": flatten_constructors,
    "status": flatten_status,
    "races": flatten_races,
    "results": flatten_results,
    "qualifying": flatten_qualifying,
    "pit_stops": flatten_pit_stops,
    "driver_standings": flatten_driver_standings,
    "constructor_standings": flatten_constructor_standings,
}


def select_seasons(pit_stops: DataFrame, races: DataFrame, first: int = 1950,
                   last: int | None = 2026, pit_stops_from: int = 2011) -> DataFrame:
    """Pit stops of the extract's season range that belong to a known race.

    Pit-stop data exists only from ``pit_stops_from``; rows with a null
    season or round are dropped; without ``last`` the range has no end. The race check is a semi join, which keeps
    duplicates as they are.
    """
    known = races.select("series", "season", "round")
    return (in_season_range(pit_stops, max(first, pit_stops_from), last).filter("round is not null")
            .join(known, ["series", "season", "round"], "left_semi"))


def in_season_range(table: DataFrame, first: int, last: int | None = None) -> DataFrame:
    """Rows of a per-season raw table from season ``first`` to ``last`` (None: no end)."""
    chosen = table.filter(F.col("season") >= first)
    return chosen if last is None else chosen.filter(F.col("season") <= last)
