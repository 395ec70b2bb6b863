"""Staging: typed, renamed, keyed raw tables.

Staging turns each raw table into the names the star schema uses and adds
hashed surrogate keys, so facts carry foreign keys without lookup joins. Race
keys are unique only within a series, so every key hashes the series too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import iso_date, lap_time_seconds, surrogate_key

# Natural key columns hashed into each staged table's surrogate keys.
SURROGATE_KEYS = {
    "season_key": ["series", "season_year"],
    "circuit_key": ["series", "circuit_id"],
    "driver_key": ["series", "driver_id"],
    "constructor_key": ["series", "constructor_id"],
    "status_key": ["series", "status_text"],
    "race_key": ["series", "season_year", "round_number"],
    "result_key": ["series", "season_year", "round_number", "driver_id"],
    "qualifying_key": ["series", "season_year", "round_number", "driver_id"],
    "pit_stop_key": ["series", "season_year", "round_number", "driver_id", "stop_number"],
    "driver_standing_key": ["series", "season_year", "driver_id"],
    "constructor_standing_key": ["series", "season_year", "constructor_id"],
}


def with_surrogate_keys(df: DataFrame, keys: dict[str, list[str]] | None = None) -> DataFrame:
    """Add one hashed key column per entry of ``keys`` whose columns all exist."""
    keys = SURROGATE_KEYS if keys is None else keys
    present = set(df.columns)
    return df.withColumns({name: surrogate_key(*cols) for name, cols in keys.items()
                           if set(cols) <= present})


RESULT_RENAMES = {
    "season": "season_year",
    "round": "round_number",
    "grid": "grid_position",
    "position": "finish_position",
    "laps": "laps_completed",
    "status": "status_text",
    "time_millis": "race_time_millis",
}

STAGED_RESULT_COLUMNS = [
    "series", "season_year", "round_number", "driver_id", "constructor_id", "car_number",
    "grid_position", "finish_position", "position_text", "points", "laps_completed",
    "status_text", "race_time_millis", "fastest_lap_rank", "fastest_lap_number",
    "fastest_lap_time",
]


def dedupe_results(results: DataFrame) -> DataFrame:
    """One row per driver and race: the best-classified of the driver's cars.

    Order: lowest position, then lowest position text, then lowest car
    number, nulls last each time; the remaining columns only make the choice
    deterministic. The dropped car's points are lost. The window holds the
    cars of one driver in one race (two at most in practice); Spark plans it
    with a per-partition group limit before the sort.
    """
    order = [F.col(c).asc_nulls_last() for c in
             ("position", "position_text", "car_number", "constructor_id", "points", "grid",
              "laps", "status", "time_millis")]
    w = Window.partitionBy("series", "season", "round", "driver_id").orderBy(*order)
    return results.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def stage_results(results: DataFrame) -> DataFrame:
    """Typed, renamed results with one row per (series, season, round, driver)."""
    return dedupe_results(results).withColumnsRenamed(RESULT_RENAMES).select(*STAGED_RESULT_COLUMNS)


def qualifying_seconds(qualifying: DataFrame) -> DataFrame:
    """Qualifying rows with Q1-Q3 text converted to seconds alongside."""
    return qualifying.select(
        "series", "season", "round", "driver_id",
        "q1", lap_time_seconds("q1").alias("q1_seconds"),
        "q2", lap_time_seconds("q2").alias("q2_seconds"),
        "q3", lap_time_seconds("q3").alias("q3_seconds"),
    )


def result_keys(staged_results: DataFrame) -> DataFrame:
    """Hashed keys of every staged result, for loading facts without lookups."""
    keyed = with_surrogate_keys(staged_results, {
        k: SURROGATE_KEYS[k] for k in
        ("result_key", "race_key", "season_key", "driver_key", "constructor_key", "status_key")
    })
    return keyed.select("series", "season_year", "round_number", "driver_id", "constructor_id",
                        "status_text", "result_key", "race_key", "season_key", "driver_key",
                        "constructor_key", "status_key")


# Renames applied when staging each raw table (raw name -> staged name).
STAGING_RENAMES = {
    "seasons": {"season": "season_year", "url": "wikipedia_url"},
    "circuits": {"lat": "latitude", "lng": "longitude", "url": "wikipedia_url"},
    "drivers": {"code": "driver_code", "url": "wikipedia_url"},
    "constructors": {"name": "constructor_name", "url": "wikipedia_url"},
    "status": {"status": "status_text", "count": "occurrence_count"},
    "races": {"season": "season_year", "round": "round_number", "date": "race_date",
              "time": "race_time_utc", "url": "wikipedia_url"},
    "results": RESULT_RENAMES,
    "qualifying": {"season": "season_year", "round": "round_number",
                   "position": "qualifying_position", "q1": "q1_time", "q2": "q2_time",
                   "q3": "q3_time"},
    "pit_stops": {"season": "season_year", "round": "round_number", "stop": "stop_number",
                  "lap": "lap_number", "duration_s": "duration_seconds"},
    "driver_standings": {"season": "season_year", "round": "final_round",
                         "position": "championship_position"},
    "constructor_standings": {"season": "season_year", "round": "final_round",
                              "position": "championship_position"},
}


def stage_table(raw: DataFrame, name: str) -> DataFrame:
    """Rename a raw table to its staged names, type its dates and add its hashed keys.

    Results are also reduced to one row per driver and race first; drivers
    gain ``full_name`` (given and family name, null if either is missing).
    """
    df = dedupe_results(raw) if name == "results" else raw
    df = df.withColumnsRenamed(STAGING_RENAMES[name])
    df = df.withColumns({c: iso_date(c) for c in ("race_date", "date_of_birth") if c in df.columns})
    if name == "drivers":
        df = df.withColumn("full_name", F.concat(F.col("given_name"), F.lit(" "),
                                                 F.col("family_name")))
    return with_surrogate_keys(df)


def column_catalogue(staged: dict[str, DataFrame], row_counts: dict[str, int]) -> DataFrame:
    """Type, row count, filled and distinct values of every column but the hashed keys.

    All columns' values are counted in one aggregation by table, column and
    value, so a column with very many distinct values is spread over all tasks.
    """
    columns, values = [], []
    for name, df in staged.items():
        kept = [f for f in df.schema if f.name not in SURROGATE_KEYS]
        columns += [(name, f.name, f.dataType.simpleString(), row_counts[name]) for f in kept]
        cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("value"))
                          for f in kept])
        values.append(df.select(F.lit(name).alias("table_name"), F.inline(cells)))
    key = ["table_name", "column_name"]
    counted = (reduce(DataFrame.unionByName, values).filter("value is not null")
               .groupBy(*key, "value").agg(F.count(F.lit(1)).alias("rows"))
               .groupBy(*key).agg(F.sum("rows").alias("non_null"), F.count(F.lit(1)).alias("distinct_values")))
    listed = counted.sparkSession.createDataFrame(
        columns, "table_name string, column_name string, data_type string, row_count long")
    return listed.join(counted, key, "left").na.fill(0, ["non_null", "distinct_values"])
