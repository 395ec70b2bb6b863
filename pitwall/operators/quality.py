"""Data-quality checks over the star schema and marts.

Each check returns its violating rows, so an empty result is a pass. The
suite runs every rule and reports one line per rule with its failure count
and a pass / warn / error status. Checks aggregate per table, so their cost
is one scan of each checked table, and their outputs are small.
"""

from __future__ import annotations

from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import join_null_safe

from pitwall.operators.star import ERAS, STATUS_GROUPS

# Natural keys per table, always within a series.
UNIQUE_KEYS = [
    ("dim_driver", ["driver_id"]),
    ("dim_constructor", ["constructor_id"]),
    ("dim_circuit", ["circuit_id"]),
    ("dim_race", ["season_year", "round_number"]),
    ("dim_season", ["season_year"]),
    ("dim_status", ["status_text"]),
    ("fct_race_results", ["season_year", "round_number", "driver_id"]),
    ("fct_qualifying", ["season_year", "round_number", "driver_id"]),
    ("fct_pit_stops", ["season_year", "round_number", "driver_id", "stop_number"]),
    ("fct_driver_standings", ["season_year", "driver_id"]),
    ("fct_constructor_standings", ["season_year", "constructor_id"]),
    ("driver_career", ["driver_id"]),
    ("constructor_career", ["constructor_id"]),
]

# Columns that must always be filled: every key column, plus two foreign keys.
NOT_NULL = [(t, c) for t, cols in UNIQUE_KEYS for c in cols] + [
    ("fct_race_results", "constructor_id"),
    ("fct_race_results", "circuit_id"),
]

# Foreign keys: (child table, child columns, label, parent table, parent columns).
# The results fact's status is checked on the enriched results, which still
# carry the status text the fact drops.
RELATIONSHIPS = [
    ("fct_race_results", ["driver_id"], "driver_id", "dim_driver", ["driver_id"]),
    ("fct_race_results", ["constructor_id"], "constructor_id", "dim_constructor", ["constructor_id"]),
    ("fct_race_results", ["circuit_id"], "circuit_id", "dim_circuit", ["circuit_id"]),
    ("fct_race_results", ["season_year", "round_number"], "race", "dim_race",
     ["season_year", "round_number"]),
    ("fct_race_results", ["status_text"], "status_text", "dim_status", ["status_text"],
     "enriched_results"),
    ("fct_qualifying", ["driver_id"], "driver_id", "dim_driver", ["driver_id"]),
    ("fct_qualifying", ["season_year", "round_number"], "race", "dim_race",
     ["season_year", "round_number"]),
    ("fct_pit_stops", ["driver_id"], "driver_id", "dim_driver", ["driver_id"]),
    ("fct_pit_stops", ["season_year", "round_number"], "race", "dim_race",
     ["season_year", "round_number"]),
    ("fct_driver_standings", ["driver_id"], "driver_id", "dim_driver", ["driver_id"]),
    ("fct_driver_standings", ["season_year"], "season_year", "dim_season", ["season_year"]),
    ("fct_constructor_standings", ["constructor_id"], "constructor_id", "dim_constructor",
     ["constructor_id"]),
    ("fct_constructor_standings", ["season_year"], "season_year", "dim_season", ["season_year"]),
    ("dim_race", ["circuit_id"], "circuit_id", "dim_circuit", ["circuit_id"]),
    ("dim_race", ["season_year"], "season_year", "dim_season", ["season_year"]),
]

ACCEPTED_VALUES = [
    ("dim_season", "era", list(ERAS)),
    ("dim_status", "status_group", list(STATUS_GROUPS)),
]

# Inclusive ranges: (table, column, low, high, severity).
RANGES = [
    ("dim_circuit", "latitude", -90, 90, "error"),
    ("dim_circuit", "longitude", -180, 180, "error"),
    ("fct_race_results", "points", 0, 50, "error"),
    ("fct_race_results", "grid_position", 0, 40, "error"),
    ("fct_pit_stops", "duration_seconds", 0, 600, "warn"),
    ("driver_career", "wins", 0, 200, "error"),
    ("driver_career", "win_rate", 0, 1, "error"),
]


class Tables(Protocol):
    """Tables by name: a dict of them, or a warehouse that builds them when asked."""

    def __getitem__(self, name: str) -> DataFrame: ...


def _key_text(cols: list[str]) -> F.Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def check_unique(df: DataFrame, cols: list[str], within: list[str] | None = None) -> DataFrame:
    """Key values held by two or more rows; rows with a null key part are ignored."""
    within = ["series"] if within is None else within
    keyed = df.dropna(subset=cols)
    return (keyed.groupBy(*within, *cols).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is null."""
    return df.filter(F.col(column).isNull())


def check_relationship(child: DataFrame, cols: list[str], parent: DataFrame,
                       parent_cols: list[str], within: list[str] | None = None) -> DataFrame:
    """Child rows whose foreign key has no parent; null keys are ignored."""
    within = ["series"] if within is None else within
    parents = parent.select(*within, *[F.col(p).alias(c) for p, c in zip(parent_cols, cols)])
    return child.dropna(subset=cols).join(parents, within + cols, "left_anti")


def check_accepted_values(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Rows whose ``column`` is outside ``values``; nulls are ignored."""
    return df.filter(F.col(column).isNotNull() & ~F.col(column).isin(values))


def check_between(df: DataFrame, column: str, lo, hi, where: F.Column | None = None) -> DataFrame:
    """Rows outside the inclusive range [lo, hi]; nulls are ignored."""
    out = df.filter(F.col(column).isNotNull() & ~F.col(column).between(lo, hi))
    return out.filter(where) if where is not None else out


def check_one_champion(standings: DataFrame) -> DataFrame:
    """Seasons whose standings crown no champion or more than one."""
    return (standings.groupBy("series", "season_year")
            .agg(F.count_if(F.col("is_champion")).cast("bigint").alias("champions"))
            .filter(F.col("champions") != 1))


def check_champion_has_max_points(standings: DataFrame) -> DataFrame:
    """Champions with fewer points than the season's greatest total."""
    best = standings.groupBy("series", "season_year").agg(F.max("points").alias("max_points"))
    champions = standings.filter(F.col("is_champion") & F.col("points").isNotNull())
    return (join_null_safe(champions, best, ["series", "season_year"])
            .filter(F.col("points") < F.col("max_points"))
            .select("series", "season_year", "driver_id", "points", "max_points"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def unique_key_report(tables: Tables) -> DataFrame:
    return _union([
        check_unique(tables[t], cols).select(
            F.lit(t).alias("table_name"), "series", _key_text(cols).alias("key_text"),
            F.col("occurrences").cast("bigint").alias("occurrences"))
        for t, cols in UNIQUE_KEYS
    ])


def not_null_report(tables: Tables) -> DataFrame:
    """Null counts of the must-fill columns, one aggregate per table."""
    by_table: dict[str, list[str]] = {}
    for t, c in NOT_NULL:
        by_table.setdefault(t, []).append(c)
    frames = []
    for t, cols in by_table.items():
        counts = tables[t].agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c)
                                 for c in cols])
        frames.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).alias("null_rows")) for c in cols])).alias("r")).select("r.*"))
    return _union(frames).filter(F.col("null_rows") > 0)


def relationship_report(tables: Tables) -> DataFrame:
    frames = []
    for child, cols, label, parent, parent_cols, *source in RELATIONSHIPS:
        rows_from = tables[source[0] if source else child]
        orphans = check_relationship(rows_from, cols, tables[parent], parent_cols)
        frames.append(orphans.groupBy("series", _key_text(cols).alias("key_text"))
                      .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
                      .select(F.lit(f"{child}.{label}->{parent}").alias("rule"),
                              "series", "key_text", "rows"))
    return _union(frames)


def accepted_values_report(tables: Tables) -> DataFrame:
    return _union([
        check_accepted_values(tables[t], c, values)
        .groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "rows")
        for t, c, values in ACCEPTED_VALUES
    ])


def _range_failures(tables: Tables) -> DataFrame:
    """Failure counts of every range rule, zero included, one aggregate per table."""
    frames = []
    by_table: dict[str, list[tuple]] = {}
    for rule in RANGES:
        by_table.setdefault(rule[0], []).append(rule)
    for t, rules in by_table.items():
        counts = tables[t].agg(*[
            F.count_if(F.col(c).isNotNull() & ~F.col(c).between(lo, hi)).cast("bigint").alias(c)
            for _, c, lo, hi, _ in rules])
        frames.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                     F.lit(sev).alias("severity"), F.col(c).alias("failures"))
            for _, c, _, _, sev in rules])).alias("r")).select("r.*"))
    return _union(frames)


def range_report(tables: Tables) -> DataFrame:
    return _range_failures(tables).filter(F.col("failures") > 0)


def quality_suite(tables: Tables) -> DataFrame:
    """One line per rule: rule name, failure count and pass / warn / error.

    Only the pit-stop duration range is a warning; every other failing rule
    is an error. Passing rules are listed too.
    """
    rows = []
    for t, cols in UNIQUE_KEYS:
        rows.append(check_unique(tables[t], cols)
                    .agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
                    .select(F.lit(f"check_unique_keys:{t}.{'|'.join(cols)}").alias("rule_name"),
                            "failures", F.lit("error").alias("_severity")))
    by_table: dict[str, list[str]] = {}
    for t, c in NOT_NULL:
        by_table.setdefault(t, []).append(c)
    for t, cols in by_table.items():
        counts = tables[t].agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c)
                                 for c in cols])
        rows.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(f"check_not_null:{t}.{c}").alias("rule_name"),
                     F.col(c).alias("failures"), F.lit("error").alias("_severity"))
            for c in cols])).alias("r")).select("r.*"))
    for child, cols, label, parent, parent_cols, *source in RELATIONSHIPS:
        rows_from = tables[source[0] if source else child]
        orphans = check_relationship(rows_from, cols, tables[parent], parent_cols)
        rows.append(orphans.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
                    .select(F.lit(f"check_relationships:{child}.{label}").alias("rule_name"),
                            "failures", F.lit("error").alias("_severity")))
    for t, c, values in ACCEPTED_VALUES:
        rows.append(check_accepted_values(tables[t], c, values)
                    .agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
                    .select(F.lit(f"check_accepted_values:{t}.{c}").alias("rule_name"),
                            "failures", F.lit("error").alias("_severity")))
    rows.append(_range_failures(tables).select(
        F.concat(F.lit("check_ranges:"), "table_name", F.lit("."), "column_name")
        .alias("rule_name"), "failures", F.col("severity").alias("_severity")))
    standings = tables["fct_driver_standings"]
    rows.append(check_one_champion(standings)
                .agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
                .select(F.lit("check_one_champion").alias("rule_name"), "failures",
                        F.lit("error").alias("_severity")))
    rows.append(check_champion_has_max_points(standings)
                .agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
                .select(F.lit("check_champion_max_points").alias("rule_name"), "failures",
                        F.lit("error").alias("_severity")))
    return _union(rows).select(
        "rule_name", "failures",
        F.when(F.col("failures") == 0, "pass").otherwise(F.col("_severity")).alias("status"))
