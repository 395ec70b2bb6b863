"""Star schema: enriched results, six dimensions and five facts.

Dimensions are small descriptive projections of the raw tables. Facts keep
one row per driver and race (results, qualifying), per stop, and per driver or
constructor and season (standings), and are written partitioned by season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions import is_lapped_status, iso_date, lap_time_seconds

NO_POSITION_ORDER = 999  # sort position of cars without a finishing position

# Era labels of the season dimension, cut at 1980, 2000 and 2014 (en dashes).
ERA_EARLY = "Early (1950–1979)"
ERA_TURBO = "Turbo & V10 (1980–1999)"
ERA_V8 = "V8/V10 modern (2000–2013)"
ERA_HYBRID = "Hybrid era (2014–)"
ERAS = (ERA_EARLY, ERA_TURBO, ERA_V8, ERA_HYBRID)

# Status groups a status can fall into; 'Lapped' is derived, not looked up.
STATUS_GROUPS = ("Finished", "Lapped", "Collision", "Mechanical", "Disqualified",
                 "Did Not Start", "Not Classified", "Other")

RACE_KEY = ["series", "season_year", "round_number"]


def enrich_results(staged_results: DataFrame, races: DataFrame) -> DataFrame:
    """Results with their race's circuit and date and the flags every mart uses.

    Flags follow SQL null logic: win, podium, pole and classified are null
    when their input is null. Pole is grid slot 1 (grid 0 is a pit-lane
    start). A car is a retirement unless its status is 'Finished' or a
    '+N Lap(s)' status, so null and 'Lapped' count as retirements.
    """
    race_attrs = races.select(
        "series",
        F.col("season").alias("season_year"),
        F.col("round").alias("round_number"),
        "circuit_id",
        iso_date("date").alias("race_date"),
    )
    status = F.col("status_text")
    pos = F.col("finish_position")
    return (staged_results.join(race_attrs, RACE_KEY, "left")
            .select(
                *RACE_KEY, "driver_id", "constructor_id", "circuit_id", "race_date",
                "car_number", "grid_position", "finish_position", "position_text", "points",
                "laps_completed", "race_time_millis", "fastest_lap_rank", "fastest_lap_number",
                "fastest_lap_time", "status_text",
                F.coalesce(pos, F.lit(NO_POSITION_ORDER)).cast("bigint").alias("position_order"),
                (status == "Finished").alias("is_classified_finish"),
                (pos == 1).alias("is_win"),
                (pos <= 3).alias("is_podium"),
                (F.col("grid_position") == 1).alias("is_pole"),
                (F.coalesce(F.col("points"), F.lit(0.0)) > 0).alias("is_points_scorer"),
                (~F.coalesce((status == "Finished") | is_lapped_status(status), F.lit(False)))
                .alias("is_dnf"),
            ))


def fct_race_results(enriched: DataFrame) -> DataFrame:
    """Central fact: enriched results without the status text."""
    return enriched.drop("status_text")


def dim_driver(drivers: DataFrame) -> DataFrame:
    return drivers.select(
        "series", "driver_id",
        F.col("code").alias("driver_code"),
        F.concat(F.col("given_name"), F.lit(" "), F.col("family_name")).alias("full_name"),
        "given_name", "family_name",
        iso_date("date_of_birth").alias("date_of_birth"),
        "nationality", "permanent_number",
        F.col("url").alias("wikipedia_url"),
    )


def dim_constructor(constructors: DataFrame) -> DataFrame:
    return constructors.select(
        "series", "constructor_id",
        F.col("name").alias("constructor_name"),
        "nationality",
        F.col("url").alias("wikipedia_url"),
    )


def dim_circuit(circuits: DataFrame) -> DataFrame:
    return circuits.select(
        "series", "circuit_id", "circuit_name", "locality", "country",
        F.col("lat").alias("latitude"),
        F.col("lng").alias("longitude"),
        F.col("url").alias("wikipedia_url"),
    )


def dim_race(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Every scheduled race with its circuit's name and place and its month."""
    place = circuits.select("series", "circuit_id", "circuit_name", "locality", "country")
    race_date = iso_date("date")
    return (races.join(place, ["series", "circuit_id"], "left")
            .select(
                "series",
                F.col("season").alias("season_year"),
                F.col("round").alias("round_number"),
                "race_name",
                race_date.alias("race_date"),
                F.col("time").alias("race_time_utc"),
                F.month(race_date).cast("bigint").alias("race_month"),
                "circuit_id", "circuit_name", "locality", "country",
            ))


def era_of(season_year) -> F.Column:
    """Era label of a season; a null season falls through to the last era."""
    y = F.col(season_year) if isinstance(season_year, str) else season_year
    return (F.when(y < 1980, ERA_EARLY).when(y < 2000, ERA_TURBO)
            .when(y < 2014, ERA_V8).otherwise(ERA_HYBRID))


def dim_season(seasons: DataFrame) -> DataFrame:
    y = F.col("season")
    return seasons.select(
        "series",
        y.alias("season_year"),
        (F.floor(y / 10) * 10).cast("bigint").alias("decade"),
        era_of(y).alias("era"),
        F.col("url").alias("wikipedia_url"),
    )


def dim_status(status: DataFrame, groups: DataFrame) -> DataFrame:
    """Statuses with their group: lapped, else the lookup's group, else 'Other'.

    The lookup is matched on exact text (case and spaces count). It is
    usually a few dozen rows, which Spark broadcasts after measuring it; a
    larger lookup is joined by shuffle instead.
    """
    lookup = groups.select(F.col("status").alias("status_text"),
                           F.col("status_group").alias("_group"))
    st = F.col("status_text")
    return (status.withColumnsRenamed({"status": "status_text", "count": "occurrence_count"})
            .join(lookup, "status_text", "left")
            .select(
                "series", "status_id", "status_text", "occurrence_count",
                F.when(is_lapped_status(st), "Lapped")
                .otherwise(F.coalesce(F.col("_group"), F.lit("Other"))).alias("status_group"),
            ))


def fct_qualifying(qualifying: DataFrame) -> DataFrame:
    """Qualifying with segment times in seconds and the best of them.

    ``least`` skips nulls, so the best time is null only when all three are.
    """
    q1, q2, q3 = (lap_time_seconds(c) for c in ("q1", "q2", "q3"))
    return qualifying.select(
        "series",
        F.col("season").alias("season_year"),
        F.col("round").alias("round_number"),
        "driver_id", "constructor_id",
        F.col("position").alias("qualifying_position"),
        F.col("q1").alias("q1_time"), F.col("q2").alias("q2_time"), F.col("q3").alias("q3_time"),
        q1.alias("q1_seconds"), q2.alias("q2_seconds"), q3.alias("q3_seconds"),
        F.least(q1, q2, q3).alias("best_qualifying_seconds"),
    )


def fct_pit_stops(pit_stops: DataFrame) -> DataFrame:
    return pit_stops.select(
        "series",
        F.col("season").alias("season_year"),
        F.col("round").alias("round_number"),
        "driver_id",
        F.col("stop").alias("stop_number"),
        F.col("lap").alias("lap_number"),
        "time_of_day",
        F.col("duration_s").alias("duration_seconds"),
    )


def fct_driver_standings(standings: DataFrame) -> DataFrame:
    """Final standings; position 1 is champion even in an unfinished season."""
    return standings.select(
        "series",
        F.col("season").alias("season_year"),
        "driver_id", "constructor_id",
        F.col("round").alias("final_round"),
        F.col("position").alias("championship_position"),
        "points", "wins",
        (F.col("position") == 1).alias("is_champion"),
    )


def fct_constructor_standings(standings: DataFrame) -> DataFrame:
    return standings.select(
        "series",
        F.col("season").alias("season_year"),
        "constructor_id",
        F.col("round").alias("final_round"),
        F.col("position").alias("championship_position"),
        "points", "wins",
        (F.col("position") == 1).alias("is_champion"),
    )
