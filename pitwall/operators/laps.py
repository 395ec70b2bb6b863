"""Session and lap analytics over every session at once.

Inputs are the timing tables as delivered: results per driver and session,
and laps per driver. Every operator is keyed by ``session_id``. Group-wide
figures such as a session's best lap are aggregated and joined back rather
than computed in a window, so Spark combines them map-side and adaptive
execution can split an oversized session; windows are used only where an
order matters, and their groups are the laps or drivers of one session.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import clean_double, format_gap_seconds, format_lap_time, whole_number
from pitwall.operators.reporting import ranked

QUICK_LAP_PERCENT = 107  # a representative lap is faster than this share of the best
RACE_TYPES = ("R", "S")  # race and sprint
QUALIFYING_TYPES = ("Q", "SQ")  # qualifying and sprint qualifying
# Tyre compounds shown as themselves; any other text is shown as UNKNOWN.
KNOWN_COMPOUNDS = ("SOFT", "MEDIUM", "HARD", "INTERMEDIATE", "WET", "UNKNOWN")
# Dry and wet compounds a degradation line is fitted for.
FITTED_COMPOUNDS = ("SOFT", "MEDIUM", "HARD", "INTERMEDIATE", "WET")

SESSION_DRIVER = ["session_id", "driver"]
LAP_KEY = ["session_id", "driver", "lap_number"]


def clean_results(results: DataFrame) -> DataFrame:
    """One row per driver and session (delivered copies count once), NaN as null."""
    return (results.dropDuplicates(SESSION_DRIVER)
            .withColumns({c: clean_double(c) for c in ("grid_position", "position", "points")}))


def clean_laps(laps: DataFrame) -> DataFrame:
    """One row per lap; re-delivered copies count once."""
    return laps.dropDuplicates(LAP_KEY)


def timed_laps(laps: DataFrame) -> DataFrame:
    return laps.filter(F.col("lap_time_ms").isNotNull())


def sessions_of_type(sessions: DataFrame, types: tuple[str, ...]) -> DataFrame:
    return sessions.filter(F.col("session_type").isin(*types)).select("session_id")


def race_classification(results: DataFrame, top_n: int | None = None) -> DataFrame:
    """Finishing order of every session, drivers without a position last.

    ``top_n`` keeps the first places only (podium = 3, points = 10).
    """
    ordered = ranked(results, ["session_id"],
                     [F.col("position").asc_nulls_last(), F.col("driver").asc()], top_n)
    return ordered.select(
        "session_id", "rank", "driver", "full_name", "team",
        whole_number("position").alias("position"),
        whole_number("grid_position").alias("grid_position"),
        "points", "status")


def _with_best(laps: DataFrame, keys: list[str], name: str) -> DataFrame:
    best = laps.groupBy(*keys).agg(F.min("lap_time_ms").alias(name))
    return laps.join(best, keys, "inner")


def quick_laps(laps: DataFrame, percent: int = QUICK_LAP_PERCENT) -> DataFrame:
    """Timed laps flagged quick within their session and within their driver's laps."""
    timed = timed_laps(laps)
    flagged = _with_best(_with_best(timed, ["session_id"], "_session_best"),
                         SESSION_DRIVER, "_driver_best")
    t = F.col("lap_time_ms")
    return flagged.select(
        "session_id", "driver", "lap_number", "lap_time_ms",
        (t * 100 < F.col("_session_best") * percent).alias("quick_in_session"),
        (t * 100 < F.col("_driver_best") * percent).alias("quick_for_driver"),
        "sector1_ms", "sector2_ms", "sector3_ms", "compound", "stint", "tyre_life",
    )


QUICK_LAP_COLUMNS = ["session_id", "driver", "lap_number", "lap_time_ms", "quick_in_session",
                     "quick_for_driver"]


def fastest_lap_per_driver(laps: DataFrame) -> DataFrame:
    """Each driver's fastest timed lap of each session (lowest lap number on ties)."""
    best = ranked(timed_laps(laps), SESSION_DRIVER,
                  [F.col("lap_time_ms").asc(), F.col("lap_number").asc()], 1)
    return best.select("session_id", "driver", "lap_number", "lap_time_ms", "sector1_ms",
                       "sector2_ms", "sector3_ms", "compound", "tyre_life")


def select_lap(laps: DataFrame, selector: str | int = "fastest") -> DataFrame:
    """One lap per driver and session: the fastest timed lap, or lap number ``selector``."""
    if selector == "fastest":
        return fastest_lap_per_driver(laps)
    return laps.filter(F.col("lap_number") == int(selector))


def _top_finishers(classification: DataFrame, sessions: DataFrame, n: int) -> DataFrame:
    return (classification.filter(F.col("rank") <= n)
            .join(sessions_of_type(sessions, RACE_TYPES), "session_id", "left_semi")
            .select(*SESSION_DRIVER))


def lap_time_evolution(quick: DataFrame, classification: DataFrame, sessions: DataFrame,
                       top_n: int = 5, drivers: Sequence[str] | None = None) -> DataFrame:
    """Quick-lap times by lap in every race and sprint, of its top finishers or of the ``drivers`` named."""
    laps = quick.filter(F.col("quick_in_session"))
    if drivers is None:
        laps = laps.join(_top_finishers(classification, sessions, top_n), SESSION_DRIVER, "left_semi")
    else:
        laps = (laps.filter(F.col("driver").isin(*drivers))
                .join(sessions_of_type(sessions, RACE_TYPES), "session_id", "left_semi"))
    return laps.select("session_id", "driver", "lap_number",
                       (F.col("lap_time_ms") / 1000.0).alias("lap_time_s"))


def tyre_strategy(laps: DataFrame, classification: DataFrame, sessions: DataFrame,
                  top_n: int = 10) -> DataFrame:
    """Compound per lap for the top finishers; unlisted compounds become UNKNOWN."""
    drivers = _top_finishers(classification, sessions, top_n)
    c = F.col("compound")
    return (laps.filter(c.isNotNull() & F.col("stint").isNotNull() &
                        F.col("lap_number").isNotNull())
            .join(drivers, SESSION_DRIVER, "left_semi")
            .select("session_id", "driver", "lap_number", "stint",
                    F.when(c.isin(*KNOWN_COMPOUNDS), c).otherwise("UNKNOWN").alias("compound")))


def tyre_stints(strategy: DataFrame) -> DataFrame:
    """Stint roll-up of the tyre strategy: compound, first and last lap, laps run."""
    return (strategy.groupBy("session_id", "driver", "stint", "compound")
            .agg(F.min("lap_number").alias("first_lap"), F.max("lap_number").alias("last_lap"),
                 F.count(F.lit(1)).alias("laps")))


def qualifying_gaps(laps: DataFrame, results: DataFrame, sessions: DataFrame) -> DataFrame:
    """Qualifying order by each driver's best lap, with gap to pole and pole time.

    The best lap is taken over all segments of the session. Only drivers of
    the session's results with a timed lap appear.
    """
    best = (timed_laps(laps).join(sessions_of_type(sessions, QUALIFYING_TYPES), "session_id",
                                  "left_semi")
            .groupBy(*SESSION_DRIVER).agg(F.min("lap_time_ms").alias("best_ms")))
    entrants = results.select(*SESSION_DRIVER, "team",
                              whole_number("position").alias("result_position"))
    joined = best.join(entrants, SESSION_DRIVER, "inner")
    pole = joined.groupBy("session_id").agg(F.min("best_ms").alias("_pole_ms"))
    gap = F.col("best_ms") - F.col("_pole_ms")
    out = ranked(joined.join(pole, "session_id"), ["session_id"],
                 [F.col("best_ms").asc(), F.col("driver").asc()], None)
    return out.select(
        "session_id", F.col("rank").alias("time_rank"), "driver", "team", "best_ms",
        gap.alias("gap_ms"),
        F.when(gap == 0, "POLE").otherwise(format_gap_seconds(gap, "s")).alias("gap_label"),
        format_lap_time("_pole_ms").alias("pole_time"),
        "result_position")


def sector_gaps(gaps: DataFrame, fastest: DataFrame, top_n: int = 10) -> DataFrame:
    """Sector times of the best qualifiers' fastest laps, gaps to the best among them."""
    chosen = (gaps.filter(F.col("time_rank") <= top_n).select(*SESSION_DRIVER)
              .join(fastest, SESSION_DRIVER, "inner"))
    sectors = (chosen.select(*SESSION_DRIVER, F.explode(F.array(*[
        F.struct(F.lit(i).cast("bigint").alias("sector"), F.col(f"sector{i}_ms").alias("sector_ms"))
        for i in (1, 2, 3)])).alias("s"))
               .select(*SESSION_DRIVER, "s.sector", "s.sector_ms")
               .filter(F.col("sector_ms").isNotNull()))
    best = sectors.groupBy("session_id", "sector").agg(F.min("sector_ms").alias("_best"))
    gap = F.col("sector_ms") - F.col("_best")
    return (sectors.join(best, ["session_id", "sector"])
            .select(*SESSION_DRIVER, "sector", "sector_ms", gap.alias("gap_ms"),
                    F.when(gap == 0, "BEST").otherwise(format_gap_seconds(gap)).alias("label")))


def positions_gained(results: DataFrame, sessions: DataFrame) -> DataFrame:
    """Places gained from grid to finish in every race and sprint (grid 0 is pit lane)."""
    grid, pos = whole_number("grid_position"), whole_number("position")
    gained = grid - pos
    return (results.join(sessions_of_type(sessions, RACE_TYPES), "session_id", "left_semi")
            .filter(grid.isNotNull() & pos.isNotNull())
            .select(*SESSION_DRIVER, grid.alias("grid_position"), pos.alias("position"),
                    gained.alias("gained"),
                    F.when(gained > 0, "gained").when(gained < 0, "lost").otherwise("level")
                    .alias("outcome")))


WEEKEND = ["series", "year", "round"]


def session_pace(quick: DataFrame, laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Median representative lap of every weekend driver in every weekend session.

    The weekend grid (its sessions times its drivers) is the output itself;
    drivers without representative laps in a session get 0 laps and a null
    median.
    """
    weekend_sessions = sessions.select(*WEEKEND, "session_id", "session_type")
    weekend_drivers = (laps.select("session_id", "driver")
                       .join(weekend_sessions.select(*WEEKEND, "session_id"), "session_id")
                       .select(*WEEKEND, "driver").distinct())
    grid = weekend_sessions.join(weekend_drivers, WEEKEND)
    pace = (quick.filter(F.col("quick_for_driver")).groupBy(*SESSION_DRIVER)
            .agg(F.count(F.lit(1)).alias("laps"),
                 (F.median("lap_time_ms") / 1000.0).alias("median_lap_s")))
    return (grid.join(pace, SESSION_DRIVER, "left")
            .select(*WEEKEND, "session_id", "session_type", "driver",
                    F.coalesce("laps", F.lit(0)).cast("bigint").alias("laps"), "median_lap_s"))


def pace_distribution(quick: DataFrame, classification: DataFrame, sessions: DataFrame,
                      top_n: int = 10, min_laps: int = 3) -> DataFrame:
    """Box statistics of race pace for the top finishers, fastest median first.

    Quartiles interpolate linearly between sorted laps; whiskers are the
    furthest laps within 1.5 interquartile ranges of the box.
    """
    drivers = _top_finishers(classification, sessions, top_n)
    secs = (quick.filter(F.col("quick_in_session")).join(drivers, SESSION_DRIVER, "left_semi")
            .select(*SESSION_DRIVER, (F.col("lap_time_ms") / 1000.0).alias("s")))
    box = (secs.groupBy(*SESSION_DRIVER)
           .agg(F.count(F.lit(1)).alias("laps"),
                F.percentile("s", [0.25, 0.5, 0.75]).alias("_q"))
           .filter(F.col("laps") >= min_laps)
           .select(*SESSION_DRIVER, "laps", F.col("_q")[0].alias("q1"),
                   F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")))
    iqr = F.col("q3") - F.col("q1")
    inside = F.col("s").between(F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr)
    whiskers = (secs.join(box, SESSION_DRIVER, "inner").groupBy(*SESSION_DRIVER)
                .agg(F.min(F.when(inside, F.col("s"))).alias("whisker_low"),
                     F.max(F.when(inside, F.col("s"))).alias("whisker_high"),
                     F.count_if(~inside).cast("bigint").alias("outliers")))
    out = ranked(box.join(whiskers, SESSION_DRIVER), ["session_id"],
                 [F.col("median").asc(), F.col("driver").asc()], None)
    return out.select("session_id", F.col("rank").alias("pace_order"), "driver", "laps", "q1",
                      "median", "q3", "whisker_low", "whisker_high", "outliers")


def fitted_laps(quick: DataFrame) -> DataFrame:
    """Laps that tyre wear is fitted from: representative ones on a known compound of known age."""
    return quick.filter(F.col("quick_in_session") & F.col("tyre_life").isNotNull() &
                        F.col("compound").isin(*FITTED_COMPOUNDS))


def _degradation_fit(quick: DataFrame, min_laps: int) -> DataFrame:
    """Least-squares line of lap seconds on tyre age per session and compound.

    The fit is computed from plain sums of whole milliseconds and tyre ages,
    which are exact in double precision at these magnitudes, and divided
    once at the end; a streaming covariance would drift in the last digit
    and could flip a rounding at the half.
    """
    laps = fitted_laps(quick)
    x, y = F.col("tyre_life"), F.col("lap_time_ms").cast("double")
    sums = (laps.groupBy("session_id", "compound")
            .agg(F.count(F.lit(1)).alias("laps"), F.sum(x).alias("_sx"), F.sum(y).alias("_sy"),
                 F.sum(x * x).alias("_sxx"), F.sum(x * y).alias("_sxy"),
                 F.min(x).alias("_lo"), F.max(x).alias("_hi"))
            .filter(F.col("laps") >= min_laps))
    n, sx, sy, sxx, sxy = (F.col(c) for c in ("laps", "_sx", "_sy", "_sxx", "_sxy"))
    den = (n * sxx - sx * sx) * 1000.0
    fitted = F.col("_lo") < F.col("_hi")
    return sums.select(
        "session_id", "compound", "laps", "_lo", "_hi",
        F.when(fitted, (n * sxy - sx * sy) / den).alias("slope"),
        F.when(fitted, (sy * sxx - sx * sxy) / den).alias("base"))


def tyre_degradation(quick: DataFrame, min_laps: int = 8) -> DataFrame:
    """Least-squares lap time on tyre age per compound and session, drivers pooled.

    No fuel correction is applied. Constant tyre age gives a null slope and
    base.
    """
    fit = _degradation_fit(quick, min_laps)
    return fit.select("session_id", "compound", "laps",
                      F.round("slope", 4).alias("slope_s_per_lap"),
                      F.round("base", 3).alias("base_lap_s"))


def degradation_curve(quick: DataFrame, min_laps: int = 8, points: int = 50) -> DataFrame:
    """The unrounded fitted line at ``points`` even tyre ages, youngest to oldest."""
    fit = _degradation_fit(quick, min_laps).filter(F.col("slope").isNotNull())
    step = (F.col("_hi") - F.col("_lo")) / (points - 1)
    age = F.col("_lo") + F.col("point") * step
    return (fit.select("session_id", "compound", "slope", "base", "_lo", "_hi",
                       F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
            .select("session_id", "compound", F.col("point").cast("bigint").alias("point"),
                    age.alias("tyre_life"),
                    (F.col("base") + F.col("slope") * age).alias("predicted_s")))


def fastest_drivers(quick: DataFrame, n: int = 3) -> DataFrame:
    """The drivers with the best single representative lap in each session."""
    best = (quick.filter(F.col("quick_in_session")).groupBy(*SESSION_DRIVER)
            .agg(F.min("lap_time_ms").alias("best_ms")))
    return ranked(best, ["session_id"], [F.col("best_ms").asc(), F.col("driver").asc()], n) \
        .select("session_id", "rank", "driver", "best_ms")


def weekend_headline(sessions: DataFrame, classification: DataFrame,
                     gaps: DataFrame) -> DataFrame:
    """Podium names and fastest qualifier of every race weekend.

    A shared position goes to the lowest driver code; a weekend without a
    qualifying session has a null pole.
    """
    races = sessions.filter(F.col("session_type") == "R").select(*WEEKEND, "session_id",
                                                                 "event_name")
    podium = (classification.join(races.select("session_id"), "session_id", "left_semi")
              .groupBy("session_id")
              .agg(*[F.min_by("full_name", F.when(F.col("position") == p, F.col("driver")))
                     .alias(f"p{p}") for p in (1, 2, 3)]))
    race_rows = (races.join(podium, "session_id", "left").groupBy(*WEEKEND)
                 .agg(F.min_by(F.struct("event_name", "p1", "p2", "p3"), "session_id")
                      .alias("_race")))
    quali = sessions.filter(F.col("session_type") == "Q").select(*WEEKEND, "session_id")
    pole = (gaps.filter(F.col("time_rank") == 1).join(quali, "session_id").groupBy(*WEEKEND)
            .agg(F.min_by(F.struct("driver", "pole_time"), "session_id").alias("_pole")))
    return (race_rows.join(pole, WEEKEND, "left")
            .select(*WEEKEND, "_race.event_name", "_race.p1", "_race.p2", "_race.p3",
                    F.col("_pole.driver").alias("pole_driver"),
                    F.col("_pole.pole_time").alias("pole_time")))


def approx_lap_quantiles(quick: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of representative laps.

    ``percentile_approx`` keeps a bounded sketch per group, so very large
    groups never hold all their laps; with the default accuracy the rank
    error is at most n / accuracy.
    """
    q = F.percentile_approx("lap_time_ms", [0.1, 0.5, 0.9], accuracy)
    return (quick.filter(F.col("quick_for_driver")).groupBy(*SESSION_DRIVER)
            .agg(F.count(F.lit(1)).alias("laps"), q.alias("_q"))
            .select(*SESSION_DRIVER, "laps", F.col("_q")[0].alias("p10_ms"),
                    F.col("_q")[1].alias("p50_ms"), F.col("_q")[2].alias("p90_ms")))


def lap_consistency(quick: DataFrame) -> DataFrame:
    """Spread of each driver's representative laps in each session, in seconds.

    The standard deviation (null for a single lap) answers to outliers, the
    interquartile range does not.
    """
    seconds = F.col("lap_time_ms") / 1000.0
    quartiles = F.percentile(seconds, F.array(F.lit(0.25), F.lit(0.75)))
    return (quick.filter("quick_for_driver").groupBy(*SESSION_DRIVER)
            .agg(F.count(F.lit(1)).alias("laps"), F.avg(seconds).alias("mean_s"),
                 F.stddev_samp(seconds).alias("std_s"), (quartiles[1] - quartiles[0]).alias("iqr_s")))


def stint_pace(laps: DataFrame, quick: DataFrame) -> DataFrame:
    """Pace of every stint over its representative laps, first and last lap left out.

    A stint without such a lap stays, with no laps and no times.
    """
    stint = [*SESSION_DRIVER, "stint"]
    stints = (laps.filter("stint is not null").groupBy(*stint)
              .agg(F.mode("compound", True).alias("compound"), F.min("lap_number").alias("first_lap"),
                   F.max("lap_number").alias("last_lap")))
    seconds = F.col("lap_time_ms") / 1000.0
    pace = (quick.filter("quick_for_driver").select(*stint, "lap_number", "lap_time_ms").join(stints, stint)
            .filter("lap_number > first_lap and lap_number < last_lap").groupBy(*stint)
            .agg(F.count(F.lit(1)).alias("laps"), F.median(seconds).alias("median_s"),
                 F.avg(seconds).alias("mean_s")))
    return stints.join(pace, stint, "left").select(
        *stint, "compound", "first_lap", "last_lap", F.coalesce("laps", F.lit(0)).alias("laps"),
        "median_s", "mean_s")


def race_lap_chart(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Running order and gaps at the end of every lap of every race and sprint.

    A lap ends when the driver's next lap starts, or after its own time if
    there is no next one; a last lap without a time has no end and no row.
    Cars are compared on equal lap numbers, so a lapped car's gap is the time
    it needed more for the same distance.
    """
    own = Window.partitionBy(*SESSION_DRIVER).orderBy("lap_number")
    follows = F.lead("lap_number").over(own) == F.col("lap_number") + 1
    end = (F.when(follows, F.lead("lap_start_ms").over(own))
           .otherwise(F.col("lap_start_ms") + F.col("lap_time_ms")))
    order = Window.partitionBy("session_id", "lap_number").orderBy("lap_end_ms", "driver")
    at = F.col("lap_end_ms")
    return (laps.join(sessions_of_type(sessions, RACE_TYPES), "session_id", "left_semi")
            .withColumn("lap_end_ms", end).filter("lap_end_ms is not null")
            .select(*LAP_KEY, "lap_end_ms",
                    F.row_number().over(order).cast("bigint").alias("running_position"),
                    (at - F.first("lap_end_ms").over(order)).alias("gap_to_leader_ms"),
                    (at - F.lag("lap_end_ms").over(order)).alias("interval_ms")))
