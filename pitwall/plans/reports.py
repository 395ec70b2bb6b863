"""Report jobs: the weekend and season reports, built for every weekend and season.

Each report writes its section tables (the analyses a report page shows) to
a folder and returns a one-row-per-weekend or per-season summary that joins
the headline figures of the sections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import laps as lp
from pitwall.operators import season as se
from pitwall.operators.reporting import ranked
from pitwall.plans.timing import Timing
from pitwall.session import new_job_dir
from pitwall.sources import sinks

WEEKEND = ["series", "year", "round"]
SEASON = ["series", "year"]


def weekend_sections(t: Timing) -> dict[str, DataFrame]:
    """Every table of the weekend report, for all weekends at once."""
    strategy = t.tyre_strategy
    return {
        "race_classification": t.classification,
        "lap_time_evolution": lp.lap_time_evolution(t.quick, t.classification, t.sessions),
        "tyre_strategy": strategy,
        "tyre_stints": lp.tyre_stints(strategy),
        "qualifying_gaps": t.qualifying_gaps,
        "sector_gaps": lp.sector_gaps(t.qualifying_gaps, t.fastest_laps),
        "positions_gained": lp.positions_gained(t.results, t.sessions),
        "session_pace": lp.session_pace(t.quick, t.laps, t.sessions),
        "pace_distribution": lp.pace_distribution(t.quick, t.classification, t.sessions),
        "weekend_headline": lp.weekend_headline(t.sessions, t.classification, t.qualifying_gaps),
    }


def weekend_summary(t: Timing, sections: dict[str, DataFrame]) -> DataFrame:
    """One row per race weekend with the headline figures of each section."""
    races = t.sessions.filter(F.col("session_type") == "R").select(*WEEKEND, "session_id")

    def on_race(df: DataFrame) -> DataFrame:
        return df.join(races, "session_id")

    # Most places gained; ties go to the better finishing position.
    gainer = (on_race(sections["positions_gained"]).groupBy(*WEEKEND)
              .agg(F.max_by(F.struct("driver", "gained"),
                            F.struct(F.col("gained"), -F.col("position"))).alias("_g")))
    fastest = (on_race(t.fastest_laps).groupBy(*WEEKEND)
               .agg(F.min_by(F.struct("driver", "lap_time_ms"),
                             F.struct("lap_time_ms", "driver")).alias("_f")))
    pace = (on_race(sections["pace_distribution"].filter(F.col("pace_order") == 1))
            .groupBy(*WEEKEND).agg(F.min_by("driver", "session_id").alias("race_pace_leader")))
    stints = (on_race(sections["tyre_stints"]).groupBy(*WEEKEND)
              .agg(F.count(F.lit(1)).alias("top10_stints")))
    sessions = t.sessions.groupBy(*WEEKEND).agg(F.count(F.lit(1)).alias("sessions"))
    return (sections["weekend_headline"].join(sessions, WEEKEND, "left")
            .join(gainer, WEEKEND, "left").join(fastest, WEEKEND, "left")
            .join(pace, WEEKEND, "left").join(stints, WEEKEND, "left")
            .select(*WEEKEND, "event_name", "sessions", "p1", "p2", "p3", "pole_driver",
                    "pole_time", F.col("_f.driver").alias("fastest_lap_driver"),
                    (F.col("_f.lap_time_ms") / 1000.0).alias("fastest_lap_s"),
                    F.col("_g.driver").alias("top_gainer"), F.col("_g.gained").alias("top_gain"),
                    "race_pace_leader",
                    F.coalesce("top10_stints", F.lit(0)).cast("bigint").alias("top10_stints")))


def season_sections(t: Timing) -> dict[str, DataFrame]:
    """Every table of the season report, for all seasons of all series."""
    return {
        "season_driver_standings": t.driver_standings,
        "season_team_standings": t.team_standings,
        "cumulative_points": t.cumulative_points,
        "championship_progression": se.championship_progression(t.cumulative_points, t.season),
        "teammate_battles": se.teammate_battles(t.season),
        "season_headline": se.season_headline(t.season, t.driver_standings, t.team_standings),
    }


def season_summary(sections: dict[str, DataFrame]) -> DataFrame:
    """One row per season: headline, gap from first to second, closest teammate battle."""
    standings = sections["season_driver_standings"]
    second = standings.filter(F.col("position") == 2).select(
        *SEASON, F.col("driver").alias("runner_up"), F.col("points").alias("_p2"))
    battles = sections["teammate_battles"].withColumn(
        "_margin", F.abs(F.col("race_d1") - F.col("race_d2")))
    closest = ranked(battles, SEASON, [F.asc("_margin"), F.asc("team")], 1).select(
        *SEASON, F.col("team").alias("closest_battle_team"),
        F.concat_ws(" v ", "driver1", "driver2").alias("closest_battle"))
    return (sections["season_headline"].join(second, SEASON, "left")
            .join(closest, SEASON, "left")
            .select(*SEASON, "rounds", "leader", "leader_points", "runner_up",
                    (F.col("leader_points") - F.col("_p2")).alias("lead_margin"),
                    "leading_team", "team_points", "closest_battle_team", "closest_battle"))


def write_sections(sections: dict[str, DataFrame], root: str) -> None:
    for name, df in sections.items():
        sinks.write_counted(df, f"{root}/{name}")


def weekend_overview(spark: SparkSession, root: str) -> DataFrame:
    """Weekend report for every weekend: sections written, summary returned."""
    t = Timing.from_root(spark, root)
    sections = weekend_sections(t)
    out = new_job_dir(spark, "weekend_overview")
    write_sections(sections, out)
    back = {name: spark.read.parquet(f"{out}/{name}") for name in sections}
    return weekend_summary(t, back)


def season_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Season report for every season of every series: sections written, summary returned."""
    t = Timing.from_root(spark, root)
    sections = season_sections(t)
    out = new_job_dir(spark, "season_analysis")
    write_sections(sections, out)
    back = {name: spark.read.parquet(f"{out}/{name}") for name in sections}
    return season_summary(back)
