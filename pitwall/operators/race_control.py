"""Neutralised laps and the cost of pit stops."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.laps import LAP_KEY, RACE_TYPES, SESSION_DRIVER, sessions_of_type, timed_laps

SPAN_COST = 0.01  # what a further span must save in squared pace differences
SLOWED = 1.07  # pace of a neutralised span, relative to the session's fastest span


def _with_stops(laps: DataFrame) -> DataFrame:
    """Mark laps after which (``stops``) and before which (``leaves``) the driver changed tyres."""
    own = Window.partitionBy(*SESSION_DRIVER).orderBy("lap_number")

    def changed(step: int) -> F.Column:
        other = F.lag("lap_number", step).over(own) == F.col("lap_number") - step
        return F.coalesce(other & (F.lag("stint", step).over(own) != F.col("stint")), F.lit(False))

    return laps.withColumns({"stops": changed(-1), "leaves": changed(1)})


def best_spans(pace: Sequence[float], span_cost: float = SPAN_COST) -> list[tuple[int, int]]:
    """Cut ``pace`` into spans ``(first, end)`` with the least squared differences from their means plus costs.

    Among equals, the fewest spans, then the longest first one. Works from the
    end: the best cut of what follows a span does not depend on the span.
    """
    n = len(pace)
    sums, squares = [0.0], [0.0]
    for x in pace:
        sums.append(sums[-1] + x)
        squares.append(squares[-1] + x * x)
    best: list[tuple] = [(0.0, 0, 0)] * (n + 1)  # cost, spans, minus the end of the first span
    for a in range(n - 1, -1, -1):
        found = []
        for b in range(a + 1, n + 1):
            total = sums[b] - sums[a]
            spread = squares[b] - squares[a] - total * total / (b - a)
            found.append((round(max(spread, 0.0) + span_cost + best[b][0], 12), best[b][1] + 1, -b))
        best[a] = min(found)
    spans, a = [], 0
    while a < n:
        spans.append((a, -best[a][2]))
        a = -best[a][2]
    return spans


def _session_spans(laps: pd.DataFrame) -> pd.DataFrame:
    laps = laps.sort_values("lap_number", ignore_index=True)
    spans = best_spans(laps["pace"].tolist())
    means = [laps["pace"].iloc[a:b].mean() for a, b in spans]
    return pd.DataFrame({
        "session_id": laps["session_id"].iloc[0], "first_lap": [laps["lap_number"].iloc[a] for a, _ in spans],
        "last_lap": [laps["lap_number"].iloc[b - 1] for _, b in spans], "laps": [b - a for a, b in spans],
        "pace_ratio": [m / min(means) for m in means]})


def neutralised_laps(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Spans of laps of even pace in every race and sprint, and whether the whole field was slowed.

    Spark reduces a session to the median time of each lap number, pit laps left
    out; the spans are then found per session.
    """
    field = (timed_laps(_with_stops(laps.join(sessions_of_type(sessions, RACE_TYPES), "session_id", "left_semi")))
             .where(~F.col("stops") & ~F.col("leaves"))
             .groupBy("session_id", "lap_number").agg(F.median("lap_time_ms").alias("m")))
    usual = field.groupBy("session_id").agg(F.median("m").alias("usual"))
    return (field.join(usual, "session_id").select("session_id", "lap_number", (F.col("m") / F.col("usual")).alias("pace"))
            .groupBy("session_id")
            .applyInPandas(_session_spans, "session_id long, first_lap long, last_lap long, laps long, pace_ratio double")
            .withColumn("neutralised", F.col("pace_ratio") >= SLOWED))


def pit_stop_cost(laps: DataFrame, quick: DataFrame, chart: DataFrame, sessions: DataFrame) -> DataFrame:
    """Time and places lost with every pit stop of a race.

    The stop lies between ``in_lap`` and the next lap; both are compared with
    the driver's median representative lap without a stop. ``chart`` has the
    running order at the end of every lap.
    """
    marked = _with_stops(laps.join(sessions_of_type(sessions, ("R",)), "session_id", "left_semi"))
    own = Window.partitionBy(*SESSION_DRIVER).orderBy("lap_number")
    stops = (marked.select(*LAP_KEY, "stops", F.col("compound").alias("from_compound"), F.col("lap_time_ms").alias("in_ms"),
                           F.lead("compound").over(own).alias("to_compound"), F.lead("lap_time_ms").over(own).alias("out_ms"))
             .where("stops"))
    normal = (quick.where("quick_for_driver").select(*LAP_KEY, "lap_time_ms")
              .join(marked.where("not stops and not leaves").select(*LAP_KEY), LAP_KEY)
              .groupBy(*SESSION_DRIVER).agg(F.median("lap_time_ms").alias("normal_ms")))

    def place(after: int, name: str) -> DataFrame:
        return chart.select(*SESSION_DRIVER, (F.col("lap_number") - after).alias("lap_number"),
                            F.col("running_position").alias(name))

    return (stops.join(normal, SESSION_DRIVER, "left").join(place(-1, "before"), LAP_KEY, "left")
            .join(place(1, "after"), LAP_KEY, "left")
            .select(*SESSION_DRIVER, F.col("lap_number").alias("in_lap"), "from_compound", "to_compound",
                    ((F.col("in_ms") + F.col("out_ms") - 2 * F.col("normal_ms")) / 1000).alias("cost_s"),
                    (F.col("after") - F.col("before")).alias("places_lost")))
