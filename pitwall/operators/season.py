"""Season analytics over the season dataset (one row per driver and round).

Every operator is keyed by ``(series, year)``, so one job covers every season
of every series. Following the spreadsheet-style semantics of the season
report, null group keys are dropped and sums treat missing points as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import clean_double
from pitwall.operators.reporting import ranked

SEASON = ["series", "year"]


def season_dataset(sessions: DataFrame, results: DataFrame, session_type: str = "R") -> DataFrame:
    """Results of one session type joined to their weekend, NaN as null.

    Only weekends with round >= 1 and at least one result appear; delivered
    copies of a result count once.
    """
    chosen = (sessions.filter((F.col("session_type") == session_type) & (F.col("round") >= 1))
              .select("session_id", *SEASON, "round", "event_name", "country"))
    rows = results.dropDuplicates(["session_id", "driver"])
    return chosen.join(rows, "session_id", "inner").select(
        *SEASON, "round", "event_name", "country", "driver", "full_name", "team",
        clean_double("grid_position").alias("grid"),
        clean_double("position").alias("position"),
        clean_double("points").alias("points"),
        "status")


def _points() -> F.Column:
    return F.sum(F.coalesce(F.col("points"), F.lit(0.0)))


def driver_standings(season: DataFrame) -> DataFrame:
    """Points per driver and team; a driver who changed team has one row per team."""
    totals = (season.dropna(subset=["driver", "team"]).groupBy(*SEASON, "driver", "team")
              .agg(_points().alias("points")))
    out = ranked(totals, SEASON, [F.desc("points"), F.asc("driver"), F.asc("team")], None)
    return out.select(*SEASON, F.col("rank").alias("position"), "driver", "team", "points")


def team_standings(season: DataFrame) -> DataFrame:
    """Points per team, numbered from 1."""
    totals = season.dropna(subset=["team"]).groupBy(*SEASON, "team").agg(_points().alias("points"))
    out = ranked(totals, SEASON, [F.desc("points"), F.asc("team")], None)
    return out.select(*SEASON, F.col("rank").alias("position"), "team", "points")


#: The wide form has columns for this many rounds at least, and for every later one that was run.
MIN_ROUND_COLUMNS = 24


def cumulative_points(season: DataFrame, wide: bool = False) -> DataFrame:
    """Running points per driver after every round of the season, missed rounds as 0.

    The season's rounds times its drivers is the output grid itself, so the
    join on (series, year) emits exactly the rows returned.
    """
    rounds = season.select(*SEASON, "round").distinct()
    drivers = season.filter(F.col("driver").isNotNull()).select(*SEASON, "driver").distinct()
    scored = (season.filter(F.col("driver").isNotNull())
              .groupBy(*SEASON, "round", "driver").agg(_points().alias("_pts")))
    grid = rounds.join(drivers, SEASON).join(scored, [*SEASON, "round", "driver"], "left")
    running = (Window.partitionBy(*SEASON, "driver").orderBy("round")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    pts = F.coalesce(F.col("_pts"), F.lit(0.0))
    long = grid.select(*SEASON, "round", "driver", pts.alias("points"),
                       F.sum(pts).over(running).alias("cumulative_points"))
    if not wide:
        return long
    # One row per round, one column per driver would not scale with drivers;
    # the wide form is one row per driver with a column per round instead.
    latest = rounds.agg(F.max("round")).first()[0] or 0
    values = list(range(1, max(latest, MIN_ROUND_COLUMNS) + 1))
    return (long.groupBy(*SEASON, "driver").pivot("round", values)
            .agg(F.first("cumulative_points"))
            .withColumnsRenamed({str(r): f"round_{r}" for r in values}))


def championship_progression(cumulative: DataFrame, season: DataFrame, top_n: int = 8) -> DataFrame:
    """Cumulative points by round of the leaders at the latest round, with first team."""
    last = cumulative.groupBy(*SEASON).agg(F.max("round").alias("round"))
    at_last = cumulative.join(last, [*SEASON, "round"], "left_semi")
    leaders = ranked(at_last, SEASON, [F.desc("cumulative_points"), F.asc("driver")], top_n) \
        .select(*SEASON, "driver", F.col("rank").alias("leader_rank"))
    first_team = (season.filter(F.col("driver").isNotNull())
                  .groupBy(*SEASON, "driver")
                  .agg(F.min_by("team", F.struct(F.col("round"),
                                                 F.col("team").isNull(), F.col("team")))
                       .alias("team")))
    return (cumulative.join(leaders, [*SEASON, "driver"], "inner")
            .join(first_team, [*SEASON, "driver"], "left")
            .select(*SEASON, "round", "driver", "leader_rank", "team", "cumulative_points"))


def teammate_battles(season: DataFrame) -> DataFrame:
    """Head-to-head of the two drivers of each team with exactly two drivers.

    Driver 1 appears in the earlier round (then the better position in that
    round, then the lower code). Race and qualifying counts compare finishing
    position and grid slot where both are known; points are truncated to
    whole numbers.
    """
    team_key = [*SEASON, "team"]
    rows = season.filter(F.col("team").isNotNull() & F.col("driver").isNotNull())
    per_driver = rows.groupBy(*team_key, "driver").agg(
        F.min_by(F.struct("round", "position"),
                 F.struct(F.col("round"), F.col("position").isNull(), F.col("position"))).alias("_first"),
        _points().alias("_pts"))
    order = F.struct(F.col("_first.round"), F.col("_first.position").isNull(),
                     F.col("_first.position"), F.col("driver"))
    pairs = (per_driver.groupBy(*team_key)
             .agg(F.count(F.lit(1)).alias("_n"),
                  F.min_by(F.struct("driver", "_pts"), order).alias("_d1"),
                  F.max_by(F.struct("driver", "_pts"), order).alias("_d2"))
             .filter(F.col("_n") == 2))
    d1, d2 = F.col("_d1.driver"), F.col("_d2.driver")
    by_round = (rows.join(pairs.select(*team_key, "_d1", "_d2"), team_key)
                .groupBy(*team_key, "round")
                .agg(F.max(F.when(F.col("driver") == d1, F.col("position"))).alias("p1"),
                     F.max(F.when(F.col("driver") == d2, F.col("position"))).alias("p2"),
                     F.max(F.when(F.col("driver") == d1, F.col("grid"))).alias("g1"),
                     F.max(F.when(F.col("driver") == d2, F.col("grid"))).alias("g2")))
    counts = by_round.groupBy(*team_key).agg(
        F.count_if(F.col("p1") < F.col("p2")).cast("bigint").alias("race_d1"),
        F.count_if(F.col("p2") < F.col("p1")).cast("bigint").alias("race_d2"),
        F.count_if(F.col("g1") < F.col("g2")).cast("bigint").alias("quali_d1"),
        F.count_if(F.col("g2") < F.col("g1")).cast("bigint").alias("quali_d2"))
    return (pairs.join(counts, team_key, "left")
            .select(*team_key, d1.alias("driver1"), d2.alias("driver2"),
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("race_d1", "race_d2", "quali_d1", "quali_d2")],
                    F.col("_d1._pts").cast("bigint").alias("points_d1"),
                    F.col("_d2._pts").cast("bigint").alias("points_d2")))


def season_headline(season: DataFrame, drivers: DataFrame, teams: DataFrame) -> DataFrame:
    """Rounds run so far with the leading driver and team and their points."""
    rounds = season.groupBy(*SEASON).agg(F.count_distinct("round").cast("bigint").alias("rounds"))
    lead = drivers.filter(F.col("position") == 1).select(
        *SEASON, F.col("driver").alias("leader"), F.col("points").alias("leader_points"))
    team = teams.filter(F.col("position") == 1).select(
        *SEASON, F.col("team").alias("leading_team"), F.col("points").alias("team_points"))
    return (rounds.join(lead, SEASON, "left").join(team, SEASON, "left")
            .select(*SEASON, "rounds", "leader", "leader_points", "leading_team", "team_points"))
