"""Corners found in the speed of a lap, distance from the racing line, and time lost by corner."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.interpolate import interpolate
from pitwall.operators.laps import LAP_KEY
from pitwall.operators.telemetry import (CHOSEN_PAIR, choose_pairs, corner_segments, corner_time_loss, delta_time,
                                         fastest_lap_per_driver)
from pitwall.session import stored

LEAST_DEPTH = 20.0  # km/h that a corner is slower than the road around it
LISTED_WITHIN = 100.0  # metres to the listed corner that gives the name
CELL = 500.0  # side of a search cell on the map, in tenths of a metre
GROWTH = 4  # each further search has cells so many times larger

_DIPS = "session_id long, corner_order long, distance double, apex_speed double, depth double"


def speed_dips(speed: np.ndarray) -> list[tuple[int, float]]:
    """``(first row, depth)`` of every dip with a higher speed on both sides.

    A dip's depth is its speed's distance to the lesser of the highest speeds
    on either side before the first lower one. A stack of the lows seen so far,
    each with the highest speed before it, gives one side in one pass.
    """
    starts = np.flatnonzero(np.diff(speed, prepend=np.nan) != 0)
    level = speed[starts]

    def highest(values: np.ndarray) -> np.ndarray:
        out, lows = np.empty(len(values)), []
        for k, v in enumerate(values.tolist()):
            top = v
            while lows and lows[-1][0] >= v:
                top = max(top, lows.pop()[1])
            out[k] = top
            lows.append((v, top))
        return out

    inner = np.arange(1, len(level) - 1)
    inner = inner[(level[inner - 1] > level[inner]) & (level[inner + 1] > level[inner])]
    depth = np.minimum(highest(level), highest(level[::-1])[::-1]) - level
    return [(int(starts[k]), float(depth[k])) for k in inner]


def _session_dips(lap: pd.DataFrame) -> pd.DataFrame:
    lap = lap.sort_values("time_ms", ignore_index=True)
    found = [(k, depth) for k, depth in speed_dips(lap["speed"].to_numpy()) if depth >= LEAST_DEPTH]
    rows = [k for k, _ in found]
    return pd.DataFrame({"session_id": lap["session_id"].iloc[:len(rows)], "corner_order": range(1, len(rows) + 1),
                         "distance": lap["distance"].to_numpy()[rows], "apex_speed": lap["speed"].to_numpy()[rows],
                         "depth": [depth for _, depth in found]})


def found_corners(distance: DataFrame, reference: DataFrame, sessions: DataFrame) -> DataFrame:
    """Corners of every session, found where its fastest lap slows down, with the name of a listed corner nearby.

    One lap per session is read; the list of corners only gives names.
    """
    dips = (distance.join(reference, LAP_KEY, "left_semi").select("session_id", "time_ms", "distance", "speed")
            .groupBy("session_id").applyInPandas(_session_dips, _DIPS))
    near = F.filter("corners", lambda c: F.abs(c["distance"] - F.col("distance")) <= LISTED_WITHIN)
    order = F.transform(near, lambda c: F.struct(
        F.abs(c["distance"] - F.col("distance")).alias("away"), c["number"].alias("number"),
        F.concat(F.lit("T"), c["number"].cast("string"), F.coalesce(c["letter"], F.lit(""))).alias("label")))
    return (dips.join(sessions.select("session_id", "corners"), "session_id", "left")
            .select(*dips.columns, F.array_min(order)["label"].alias("listed_label")))


def _to_piece(x: Column, y: Column) -> Column:
    """Distance of a point to the straight piece from (x0, y0) to (x1, y1)."""
    dx, dy = F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0")
    along = F.coalesce(F.try_divide((x - F.col("x0")) * dx + (y - F.col("y0")) * dy, dx * dx + dy * dy), F.lit(0.0))
    along = F.least(F.greatest(along, F.lit(0.0)), F.lit(1.0))
    return F.hypot(x - F.col("x0") - along * dx, y - F.col("y0") - along * dy)


def _cells(low: Column, high: Column, size: float, margin: int) -> Column:
    return F.explode(F.sequence((F.floor(low / size) - margin).cast("bigint"), (F.floor(high / size) + margin).cast("bigint")))


def racing_line_offset(telemetry: DataFrame, reference: DataFrame) -> DataFrame:
    """How far every lap's positions are from the line of its session's reference lap.

    The line's pieces are listed under the map cells they touch and those next
    to them, so a position finds in its own cell every piece less than a cell
    away. Positions without one that near are searched again with larger cells,
    until all have their distance; no lap is paired with a whole line.
    """
    at = telemetry.where("x is not null and y is not null").select(*LAP_KEY, "time_ms", "x", "y")
    lap = Window.partitionBy("session_id").orderBy("time_ms")
    first = F.first(F.struct("x", "y")).over(lap)
    end = F.coalesce(F.lead(F.struct("x", "y")).over(lap), first)
    line = at.join(reference, LAP_KEY, "left_semi").select(
        "session_id", F.col("x").alias("x0"), F.col("y").alias("y0"), end["x"].alias("x1"), end["y"].alias("y1"))
    left = at.join(line.select("session_id").distinct(), "session_id", "left_semi")
    reach = left.agg(F.max(F.greatest(F.abs("x"), F.abs("y")))).first()[0] or 0.0
    found, size = [], CELL
    while True:
        last = size > 2 * reach  # one cell and its neighbours hold every position
        pieces = (line.withColumn("_cx", _cells(F.least("x0", "x1"), F.greatest("x0", "x1"), size, 1))
                  .withColumn("_cy", _cells(F.least("y0", "y1"), F.greatest("y0", "y1"), size, 1)))
        searched = (left.withColumns({"_cx": F.floor(F.col("x") / size), "_cy": F.floor(F.col("y") / size)})
                    .join(pieces, ["session_id", "_cx", "_cy"], "left")
                    .groupBy(*LAP_KEY, "time_ms", "x", "y").agg(F.min(_to_piece(F.col("x"), F.col("y"))).alias("offset")))
        near = F.coalesce(F.col("offset") <= size, F.lit(False)) | F.lit(last)
        if last:
            found.append(searched)
            break
        searched = stored(searched)
        found.append(searched.where(near))
        left = searched.where(~near).drop("offset")
        if left.isEmpty():
            break
        size *= GROWTH
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every.groupBy(*LAP_KEY).agg(
        F.count(F.lit(1)).alias("samples"), (F.avg("offset") / 10).alias("mean_offset_m"),
        (F.max("offset") / 10).alias("max_offset_m"))


def corner_tyre_wear(distance: DataFrame, fitted: DataFrame, segments: DataFrame, min_laps: int = 8) -> DataFrame:
    """Time in every corner, and how it grows with tyre age, per session and compound.

    ``fitted`` has the laps that tyre wear is fitted from, ``distance`` their telemetry.
    """
    corner = ["corner_order", "label"]
    present = distance.select(*LAP_KEY).distinct()
    bounds = (segments.join(present, "session_id")
              .select(*LAP_KEY, *corner, F.explode(F.array(
                  F.struct(F.lit(0).alias("edge"), F.col("seg_start").alias("at")),
                  F.struct(F.lit(1).alias("edge"), F.col("seg_end").alias("at")))).alias("b"))
              .select(*LAP_KEY, *corner, "b.edge", "b.at"))
    times = (interpolate(distance, bounds, LAP_KEY, "distance", ["time_ms"], order="time_ms", probe_x="at")
             .groupBy(*LAP_KEY, *corner)
             .agg(F.sum(F.when(F.col("edge") == 1, F.col("time_ms")).otherwise(-F.col("time_ms"))).alias("ms")))
    group = ["session_id", "compound", *corner]
    return (times.join(fitted.select(*LAP_KEY, "compound", "tyre_life"), LAP_KEY).groupBy(*group)
            .agg(F.count(F.lit(1)).alias("laps"), F.avg("ms").alias("mean_ms"),
                 F.when(F.min("tyre_life") < F.max("tyre_life"), F.regr_slope("ms", "tyre_life")).alias("wear_ms_per_lap"))
            .where(F.col("laps") >= min_laps)
            .select("session_id", "compound", "corner_order", "label", "laps", "mean_ms", "wear_ms_per_lap"))


def teammate_pairs(laps: DataFrame, results: DataFrame, distance: DataFrame) -> DataFrame:
    """Fastest laps of every two drivers of a team, the faster one as reference, keyed by ``CHOSEN_PAIR``.

    ``distance`` has the telemetry of the fastest laps; drivers without any are left out.
    """
    fastest = (fastest_lap_per_driver(laps).select(*LAP_KEY, "lap_time_ms")
               .join(distance.select(*LAP_KEY).distinct(), LAP_KEY, "left_semi")
               .join(results.where("team is not null").select("session_id", "driver", "team"), ["session_id", "driver"]))
    speed = F.struct("lap_time_ms", "driver")
    one = fastest.select("session_id", "team", F.col("driver").alias("ref_driver"), speed.alias("_ref"))
    two = fastest.select("session_id", "team", F.col("driver").alias("comp_driver"), speed.alias("_comp"))
    fastest_lap = F.lit(None).cast("bigint")
    wanted = (one.join(two, ["session_id", "team"]).where("_ref < _comp").drop("_ref", "_comp")
              .withColumns({"pair_id": F.concat_ws("|", "ref_driver", "comp_driver"), "ref_choice": fastest_lap,
                            "comp_choice": fastest_lap}))
    return choose_pairs(laps, wanted)


def teammate_corner_report(pairs: DataFrame, distance: DataFrame, sessions: DataFrame) -> DataFrame:
    """Time lost to the teammate in every corner, and the corner's speed.

    Corners are cut along each pair's reference lap.
    """
    ref = pairs.select(*CHOSEN_PAIR, F.col("ref_driver").alias("driver"), F.col("ref_lap").alias("lap_number"))
    # A pair takes the place of a session, so that each has its own corner bounds.
    own = F.struct(*CHOSEN_PAIR).alias("session_id")
    trace = distance.join(ref, LAP_KEY).select(own, "driver", "lap_number", "distance", "speed")
    lists = pairs.select(*CHOSEN_PAIR).join(sessions.select("session_id", "corners"), "session_id").select(own, "corners")
    segments = corner_segments(lists, trace, trace)
    within = (F.col("distance") >= F.col("seg_start")) & (F.col("distance") <= F.col("seg_end"))
    apex = (segments.drop("distance").join(trace, "session_id").groupBy("session_id", "corner_order")
            .agg(F.min(F.when(within, F.col("speed"))).alias("apex_speed")))
    segments = segments.join(apex, ["session_id", "corner_order"]).select(
        "session_id.*", "corner_order", "label", "seg_start", "seg_end", "apex_speed")
    losses = corner_time_loss(delta_time(distance, pairs, CHOSEN_PAIR), segments, pairs, CHOSEN_PAIR)
    return (losses.join(segments.select(*CHOSEN_PAIR, "corner_order", "apex_speed"), [*CHOSEN_PAIR, "corner_order"])
            .join(pairs, CHOSEN_PAIR)
            .select("session_id", "team", "ref_driver", "comp_driver", "corner_order", "label", "time_lost_ms", "apex_speed",
                    (F.col("comp_time_ms") - F.col("ref_time_ms")).alias("lap_gap_ms")))
