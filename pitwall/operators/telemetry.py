"""Car telemetry analytics: laps, distance, lap comparison and corner losses.

Telemetry is the largest input by far. Its plan is built so that samples are
shuffled as few times as the semantics allow:

1. slicing samples into laps merges lap starts into each driver's sample
   stream (shuffled once, by session and driver) and carries the current lap
   forward in time order, so no sample is paired with laps it cannot
   belong to;
2. re-sent samples lie side by side in that order, where all but the first
   are dropped; no table of the samples seen is held;
3. distance along a lap is a running sum in a window per lap, which reuses
   that partitioning (session and driver are a prefix of the lap key);
4. comparisons work per pair of laps: a compare lap and its session's
   reference lap, identified by ``(session_id, comp_driver)``, or any two
   chosen laps, identified by ``(session_id, pair_id)``.

Values at a distance come from :func:`pitwall.operators.interpolate.interpolate`,
an as-of lookup that sorts knots and probes together instead of pairing them.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.interpolate import interpolate, interpolate_merged, resample_channels
from pitwall.operators.laps import LAP_KEY, SESSION_DRIVER, fastest_lap_per_driver, ranked

SAMPLE_KEY = ["session_id", "driver", "session_time_ms"]
CHANNELS = ["speed", "throttle", "brake", "gear", "x", "y"]
PAIR = ["session_id", "comp_driver"]
CHOSEN_PAIR = ["session_id", "pair_id"]  # pairs of any two laps
TIME_BUCKET_MS = 60_000  # bucket width of the self-join that finds overlapping laps
GRID_STEP_M = 10.0  # distance grid for resampling laps
MINISECTORS = 25
BROADCAST_LAPS = 100_000  # about 6 MB of session, driver and times
SAMPLES_PER_TASK = 500_000  # while that takes up to DIRECT_TASKS tasks
MOST_SAMPLES_PER_TASK = 2_500_000  # about 800 MB when sorted twice
DIRECT_TASKS = 200  # Spark's spark.shuffle.sort.bypassMergeThreshold


def _open_laps(spans: DataFrame, bucket_ms: int) -> DataFrame:
    """For each lap, the earlier laps of the same driver still running at its start.

    Consecutive laps can overlap by a millisecond in the feed, so a sample
    just after a lap starts may still belong to the previous one. The pairs
    are found with a self-join on (session, driver, time bucket): each lap is
    listed under the buckets it covers and matched only against laps starting
    in those buckets, so only genuinely overlapping laps are paired.
    """
    starts = spans.select("session_id", "driver", F.col("lap_number").alias("lap_k"),
                          F.col("lap_start_ms").alias("start_k"),
                          F.floor(F.col("lap_start_ms") / bucket_ms).alias("_bucket"))
    covers = spans.select("session_id", "driver", "lap_number", "lap_start_ms", "_end",
                          F.explode(F.sequence(F.floor(F.col("lap_start_ms") / bucket_ms),
                                               F.floor((F.col("_end") - 1) / bucket_ms)))
                          .alias("_bucket"))
    earlier = (F.col("lap_start_ms") < F.col("start_k")) | (
        (F.col("lap_start_ms") == F.col("start_k")) & (F.col("lap_number") < F.col("lap_k")))
    return (starts.join(covers, ["session_id", "driver", "_bucket"])
            .filter(earlier & (F.col("_end") > F.col("start_k")))
            .groupBy("session_id", "driver", F.col("lap_k").alias("lap_number"))
            .agg(F.collect_list(F.struct("lap_number", "lap_start_ms", "_end")).alias("_open")))


def _sample_tasks(samples: DataFrame) -> int:
    """How many tasks can sort the samples in memory; the samples are counted for it.

    Rows for more than ``DIRECT_TASKS`` tasks are also sorted before the shuffle,
    a whole input split at a time. So tasks take up to ``MOST_SAMPLES_PER_TASK``
    samples before there are more tasks than that.
    """
    count = samples.count()
    wanted = min(math.ceil(count / SAMPLES_PER_TASK), DIRECT_TASKS)
    return max(wanted, math.ceil(count / MOST_SAMPLES_PER_TASK), samples.sparkSession.sparkContext.defaultParallelism)


def lap_telemetry(laps: DataFrame, samples: DataFrame,
                  bucket_ms: int = TIME_BUCKET_MS) -> DataFrame:
    """Samples of every timed lap, with time measured from the lap start.

    A sample belongs to a lap when lap start <= sample time < lap start +
    lap time; laps may overlap by a millisecond, and a sample in two laps
    appears in both. Samples outside every lap (on the grid) are absent.

    Lap starts are merged into the sample stream of each driver and session
    and carried forward in time order, so samples are never paired with laps
    they cannot belong to. Each lap start also carries the earlier laps still
    running at that moment (see :func:`_open_laps`).

    Re-sent samples follow each other in the same order, so a sample at the
    time of the one before it is left out. Samples are shuffled once, to as many
    tasks as their number asks for (see :func:`_sample_tasks`).
    """
    spans = (laps.filter(F.col("lap_time_ms").isNotNull()).dropDuplicates(LAP_KEY)
             .select(*LAP_KEY, "lap_start_ms",
                     (F.col("lap_start_ms") + F.col("lap_time_ms")).alias("_end")))
    markers = (spans.join(_open_laps(spans, bucket_ms), LAP_KEY, "left")
               .select("session_id", "driver", F.col("lap_start_ms").alias("_t"),
                       F.lit(0).alias("_kind"), F.col("lap_number").alias("_lap"),
                       F.struct("lap_number", "lap_start_ms", "_end", "_open").alias("_lap_info"),
                       *[F.lit(None).cast(samples.schema[c].dataType).alias(c) for c in CHANNELS]))
    points = samples.select("session_id", "driver", F.col("session_time_ms").alias("_t"),
                            F.lit(1).alias("_kind"), F.lit(None).cast("bigint").alias("_lap"),
                            F.lit(None).cast(markers.schema["_lap_info"].dataType)
                            .alias("_lap_info"), *CHANNELS)
    stream = points.unionByName(markers).repartition(_sample_tasks(samples), *SESSION_DRIVER)
    in_order = Window.partitionBy(*SESSION_DRIVER).orderBy("_t", "_kind", "_lap")
    current = F.last("_lap_info", ignorenulls=True).over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sample_before = F.lag(F.when(F.col("_kind") == 1, F.col("_t"))).over(in_order)
    tagged = (stream.withColumns({"_cur": current, "_before": sample_before})
              .filter((F.col("_kind") == 1) & ~F.col("_t").eqNullSafe(F.col("_before"))))
    cur = F.col("_cur")
    candidates = F.concat(
        F.array(F.struct(cur.lap_number.alias("lap_number"), cur.lap_start_ms.alias("lap_start_ms"),
                         cur._end.alias("_end"))),
        F.coalesce(cur._open, F.array().cast(markers.schema["_lap_info"].dataType["_open"].dataType)))
    t = F.col("_t")
    in_laps = F.filter(candidates, lambda lap: t < lap["_end"])
    return (tagged.filter(cur.isNotNull())
            .select("session_id", "driver", "_t", *CHANNELS, F.explode(in_laps).alias("_in"))
            .select("session_id", "driver", F.col("_in.lap_number").alias("lap_number"),
                    (t - F.col("_in.lap_start_ms")).alias("time_ms"), *CHANNELS))


def chosen_lap_telemetry(chosen: DataFrame, samples: DataFrame) -> DataFrame:
    """Samples of one chosen lap per driver and session, as :func:`lap_telemetry` has them.

    ``chosen`` is a lap table with at most one lap per session and driver, so
    the join pairs a sample with one lap at most. Up to ``BROADCAST_LAPS`` laps,
    which are counted here, are broadcast, so samples outside them are dropped
    before any shuffle; more of them are joined by a shuffle.
    """
    spans = chosen.filter(F.col("lap_time_ms").isNotNull()).select(*LAP_KEY, "lap_start_ms", "lap_time_ms")
    if chosen.select("session_id").limit(BROADCAST_LAPS + 1).count() <= BROADCAST_LAPS:
        spans = F.broadcast(spans)
    since = F.col("session_time_ms") - F.col("lap_start_ms")
    return (samples.join(spans, SESSION_DRIVER).filter((since >= 0) & (since < F.col("lap_time_ms")))
            .select(*LAP_KEY, since.alias("time_ms"), *CHANNELS).dropDuplicates([*LAP_KEY, "time_ms"]))


def lap_distance(telemetry: DataFrame) -> DataFrame:
    """Distance along the lap at every sample with a speed.

    A running sum of speed / 3.6 x elapsed seconds, the first sample's
    elapsed time counted from the lap start.
    """
    w = Window.partitionBy(*LAP_KEY).orderBy("time_ms")
    step = F.col("time_ms") - F.lag("time_ms", 1, 0).over(w)
    moving = telemetry.filter(F.col("speed").isNotNull())
    gained = F.col("speed") / 3.6 * step / 1000.0
    return (moving.withColumn("_gain", gained)
            .withColumn("distance", F.sum("_gain").over(
                w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .select(*LAP_KEY, "time_ms", "distance", *CHANNELS))


def reference_laps(laps: DataFrame) -> DataFrame:
    """Each session's fastest lap (lowest driver code on ties)."""
    return ranked(fastest_lap_per_driver(laps), ["session_id"],
                  [F.col("lap_time_ms").asc(), F.col("driver").asc()], 1) \
        .select(*LAP_KEY, "lap_time_ms")


def lap_pairs(laps: DataFrame) -> DataFrame:
    """Each session's reference lap against every other driver's fastest lap.

    See :func:`reference_laps`.
    """
    fastest = fastest_lap_per_driver(laps).select("session_id", "driver", "lap_number",
                                                  "lap_time_ms")
    ref = reference_laps(laps).select(
        "session_id", F.col("driver").alias("ref_driver"), F.col("lap_number").alias("ref_lap"),
        F.col("lap_time_ms").alias("ref_time_ms"))
    return (fastest.join(ref, "session_id")
            .filter(F.col("driver") != F.col("ref_driver"))
            .select("session_id", F.col("driver").alias("comp_driver"),
                    F.col("lap_number").alias("comp_lap"),
                    F.col("lap_time_ms").alias("comp_time_ms"),
                    "ref_driver", "ref_lap", "ref_time_ms"))


def choose_pairs(laps: DataFrame, wanted: DataFrame) -> DataFrame:
    """Any two laps of a session as a pair, keyed by ``CHOSEN_PAIR``.

    ``wanted`` has ``session_id``, ``pair_id``, ``ref_driver``, ``ref_choice``,
    ``comp_driver`` and ``comp_choice``. A choice is a lap number, or null for
    the driver's fastest lap. Both may be laps of one driver; a lap may be in
    many pairs. A pair whose lap is missing or untimed is left out.
    """
    timed = laps.filter("lap_time_ms is not null").select(*LAP_KEY, "lap_time_ms")
    fastest = fastest_lap_per_driver(laps).select(*LAP_KEY, "lap_time_ms")
    choices = (timed.withColumn("_choice", F.col("lap_number"))
               .unionByName(fastest.withColumn("_choice", F.lit(None).cast("bigint"))))
    for side in ("ref", "comp"):
        chosen = choices.select("session_id", F.col("driver").alias(f"{side}_driver"), F.col("_choice").alias("_c"),
                                F.col("lap_number").alias(f"{side}_lap"), F.col("lap_time_ms").alias(f"{side}_time_ms"))
        wanted = (wanted.alias("w").join(chosen.alias("c"), (F.col("w.session_id") == F.col("c.session_id"))
                                         & (F.col(f"w.{side}_driver") == F.col(f"c.{side}_driver"))
                                         & F.col(f"w.{side}_choice").cast("bigint").eqNullSafe(F.col("c._c")))
                  .select("w.*", f"{side}_lap", f"{side}_time_ms"))
    return wanted.drop("ref_choice", "comp_choice")


def paired_laps(laps: DataFrame, pairs: DataFrame) -> DataFrame:
    """Lap rows that occur in ``pairs``, each once."""
    return laps.join(_pair_sides(pairs, ["session_id"]).select(*LAP_KEY).distinct(), LAP_KEY, "left_semi")


def _pair_sides(pairs: DataFrame, pair: list[str]) -> DataFrame:
    """The two laps of every pair as rows (pair, driver, lap, side, lap gap)."""
    gap = (F.col("ref_time_ms") - F.col("comp_time_ms")).alias("lap_gap_ms")
    return pairs.select(*pair, gap, F.explode(F.array(
        F.struct(F.col("ref_driver").alias("driver"), F.col("ref_lap").alias("lap_number"),
                 F.lit("ref").alias("side")),
        F.struct(F.col("comp_driver").alias("driver"), F.col("comp_lap").alias("lap_number"),
                 F.lit("comp").alias("side")))).alias("s")).select(*pair, "lap_gap_ms", "s.*")


def telemetry_comparison(distance: DataFrame, pairs: DataFrame, pair: list[str] = PAIR) -> DataFrame:
    """Speed, throttle, brake and gear by distance for both laps of every pair."""
    return (distance.join(_pair_sides(pairs, pair), LAP_KEY, "inner")
            .select(*pair, "side", "driver", "lap_number", "time_ms", "distance", "speed",
                    "throttle", "brake", "gear", "lap_gap_ms"))


def delta_time(distance: DataFrame, pairs: DataFrame, pair: list[str] = PAIR) -> DataFrame:
    """Time gap of each compare lap to the reference along the reference's distance.

    At every reference sample, the compare lap's time at the same distance
    minus the reference time; positive means the compare lap is behind.
    Both laps of every pair come from one pass over the lap samples: the
    compare lap's samples are the knots, the reference lap's the probes.
    """
    both = (distance.select(*LAP_KEY, "time_ms", "distance")
            .join(_pair_sides(pairs, pair), LAP_KEY, "inner")
            .withColumn("_t", F.col("time_ms")))
    found = interpolate_merged(both, pair, "distance", ["_t"], F.col("side") == "comp",
                               order="time_ms", suffix="_comp")
    # A compare lap without telemetry has no trace to compare: no rows.
    return (found.filter(F.col("_t_comp").isNotNull())
            .select(*pair, "time_ms", "distance",
                    (F.col("_t_comp") - F.col("time_ms")).alias("delta_ms")))


def corner_segments(sessions: DataFrame, distance: DataFrame, reference: DataFrame) -> DataFrame:
    """One segment per corner of each session, cut halfway between corners.

    The outer bounds are the reference lap's least and greatest distance.
    """
    extent = (distance.join(reference, LAP_KEY, "left_semi").groupBy("session_id")
              .agg(F.min("distance").alias("_lo"), F.max("distance").alias("_hi")))
    corners = (sessions.filter(F.size("corners") > 0)
               .select("session_id", F.explode("corners").alias("c"))
               .select("session_id", "c.number", "c.letter", "c.distance"))
    w = Window.partitionBy("session_id").orderBy("distance", "number")
    mid_prev = (F.lag("distance").over(w) + F.col("distance")) / 2
    mid_next = (F.col("distance") + F.lead("distance").over(w)) / 2
    label = F.concat(F.lit("T"), F.col("number").cast("string"),
                     F.coalesce(F.col("letter"), F.lit("")))
    return (corners.join(extent, "session_id", "inner")
            .select("session_id", F.row_number().over(w).cast("bigint").alias("corner_order"),
                    label.alias("label"), "number", "distance",
                    F.coalesce(mid_prev, F.col("_lo")).alias("seg_start"),
                    F.coalesce(mid_next, F.col("_hi")).alias("seg_end")))


def corner_time_loss(delta: DataFrame, segments: DataFrame, pairs: DataFrame,
                     pair: list[str] = PAIR) -> DataFrame:
    """Time each compare lap loses (positive) or gains in every corner segment.

    The delta at each segment bound is interpolated in distance over the
    pair's delta trace, clamped at its ends; the running total by corner
    equals the delta at the last bound minus the delta at the first.
    """
    # Segments belong to a session, or to one pair of it.
    bounds = (segments.join(pairs.select(*pair), [c for c in pair if c in segments.columns])
              .select(*pair, "corner_order", "label", F.explode(F.array(
                  F.struct(F.lit(0).alias("edge"), F.col("seg_start").alias("at")),
                  F.struct(F.lit(1).alias("edge"), F.col("seg_end").alias("at")))).alias("b"))
              .select(*pair, "corner_order", "label", "b.edge", "b.at"))
    found = interpolate(delta, bounds, pair, "distance", ["delta_ms"], order="time_ms",
                        probe_x="at")
    # Pairs without a delta trace get no knots, hence null losses, and drop out.
    per_corner = (found.filter(F.col("delta_ms").isNotNull())
                  .groupBy(*pair, "corner_order", "label")
                  .agg((F.max(F.when(F.col("edge") == 1, F.col("delta_ms")))
                        - F.max(F.when(F.col("edge") == 0, F.col("delta_ms"))))
                       .alias("time_lost_ms")))
    running = (Window.partitionBy(*pair).orderBy("corner_order")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_corner.withColumn("cumulative_ms", F.sum("time_lost_ms").over(running))


def corner_summary(losses: DataFrame, worst: int = 5, best: int = 2) -> DataFrame:
    """Per pair: the costliest and the best corners, with the net gap.

    Both rankings and the net gap are windows over one partitioning by pair,
    so the losses are shuffled once; ties go to the lower corner order.
    """
    by_pair = Window.partitionBy(*PAIR)
    costly = by_pair.orderBy(F.desc("time_lost_ms"), F.asc("corner_order"))
    gains = by_pair.orderBy(F.asc("time_lost_ms"), F.asc("corner_order"))
    ranked_losses = losses.select(
        *PAIR, "label", "time_lost_ms",
        F.row_number().over(costly).alias("_worst"),
        F.row_number().over(gains).alias("_best"),
        F.sum("time_lost_ms").over(by_pair).alias("net_ms"))
    kinds = F.filter(F.array(
        F.when(F.col("_worst") <= worst, F.struct(F.lit("worst").alias("kind"),
                                                  F.col("_worst").cast("bigint").alias("rank"))),
        F.when(F.col("_best") <= best, F.struct(F.lit("best").alias("kind"),
                                                F.col("_best").cast("bigint").alias("rank")))),
        lambda k: k.isNotNull())
    return (ranked_losses.filter((F.col("_worst") <= worst) | (F.col("_best") <= best))
            .select(*PAIR, F.explode(kinds).alias("k"), "label", "time_lost_ms", "net_ms")
            .select(*PAIR, "k.kind", "k.rank", "label", "time_lost_ms", "net_ms"))


def corner_analysis(pairs: DataFrame, losses: DataFrame) -> DataFrame:
    """One line per compared lap: corner count, net gap, worst and best corner.

    The worst corner loses most time (lower corner order on ties) and the
    best loses least; both come from one aggregation of the corner losses.
    """
    order = F.col("corner_order")
    totals = losses.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("corners"),
        F.sum("time_lost_ms").alias("net_ms"),
        F.max_by("label", F.struct(F.col("time_lost_ms"), -order)).alias("worst_corner"),
        F.min_by("label", F.struct(F.col("time_lost_ms"), order)).alias("best_corner"))
    return (totals.join(pairs.select(*PAIR, "ref_driver", "ref_lap", "comp_lap"), PAIR)
            .select(*PAIR, "ref_driver", "ref_lap", "comp_lap", "corners", "net_ms",
                    "worst_corner", "best_corner"))


def _resampled(distance: DataFrame, position: Callable[[Column, Column], Column], last: Column, step: Column) -> DataFrame:
    """Time and speed of every lap at positions 0 to ``last``, each read between two neighbouring samples.

    ``position`` gives the distance of a position, from its number and the lap's
    ``_extent``; ``step`` is their spacing. Every sample gives the positions
    between itself and the next one, in the order that ``lap_distance`` has
    already sorted the samples in.
    """
    lap = Window.partitionBy(*LAP_KEY)
    by_time = lap.orderBy("time_ms")
    samples = distance.select(*LAP_KEY, "time_ms", "distance", "speed").withColumns({
        "_extent": F.max("distance").over(lap), "_first": F.lag("time_ms").over(by_time).isNull(),
        "_next": F.lead(F.struct("distance", "time_ms", "speed")).over(by_time)})
    here, ahead = F.col("distance"), F.col("_next.distance")
    low = F.when(F.col("_first"), 0).otherwise(F.coalesce(F.floor(F.try_divide(here, step)) - 1, F.lit(0)))
    high = F.when(F.col("_next").isNull(), last).otherwise(
        F.least(last, F.coalesce(F.ceil(F.try_divide(ahead, step)) + 1, last)))
    low = F.greatest(low, F.lit(0)).cast("bigint")

    def between(k: Column) -> Column:
        at = position(k, F.col("_extent"))
        return (F.col("_first") | (at >= here)) & (F.col("_next").isNull() | (at < ahead))

    places = F.filter(F.sequence(low, F.greatest(low, high.cast("bigint"))), lambda k: (k <= last) & between(k))
    at = position(F.col("_k"), F.col("_extent"))
    share = F.when(F.col("_next").isNull() | (at < here), 0.0).otherwise((at - here) / (ahead - here))

    def value(c: str) -> Column:
        return F.when(share == 0, F.col(c).cast("double")).otherwise(F.col(c) + share * (F.col(f"_next.{c}") - F.col(c)))

    return (samples.withColumn("_k", F.explode(places))
            .select(*LAP_KEY, "_k", at.alias("distance"), value("time_ms").alias("time_ms"), value("speed").alias("speed")))


def time_at_distance(distance: DataFrame, step: float = GRID_STEP_M) -> DataFrame:
    """Every lap's time and speed resampled onto a fixed distance grid from 0."""
    return _resampled(distance, lambda k, _: k * step, F.floor(F.col("_extent") / step), F.lit(step)).drop("_k")


def speed_traces(distance: DataFrame, points: int) -> DataFrame:
    """Every lap's speeds at ``points`` + 1 even shares of its length, from start to end, as an array ``trace``."""
    found = _resampled(distance, lambda k, extent: k * extent / points, F.lit(points), F.col("_extent") / points)
    return found.groupBy(*LAP_KEY).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_k", "speed"))), lambda p: p["speed"]).alias("trace"))


def _minisector_laps(distance: DataFrame, laps: DataFrame, fastest: DataFrame) -> DataFrame:
    """Samples of the fastest drivers' fastest laps, each tagged with its minisector."""
    chosen = fastest.select(*SESSION_DRIVER).join(
        fastest_lap_per_driver(laps).select(*LAP_KEY), SESSION_DRIVER)
    samples = distance.join(chosen, LAP_KEY, "inner")
    total = samples.groupBy("session_id").agg(F.max("distance").alias("_total"))
    # A lap without movement lies in the first minisector as a whole.
    sector = F.coalesce(F.floor(F.try_divide(F.col("distance"), F.col("_total") / MINISECTORS)),
                        F.lit(0)).cast("bigint")
    return (samples.join(total, "session_id")
            .withColumn("minisector", F.least(sector, F.lit(MINISECTORS - 1).cast("bigint"))))


def minisector_dominance(distance: DataFrame, laps: DataFrame, fastest: DataFrame) -> DataFrame:
    """Which fastest driver has the highest mean sample speed in each minisector."""
    tagged = _minisector_laps(distance, laps, fastest)
    means = (tagged.groupBy("session_id", "minisector", "driver")
             .agg(F.avg("speed").alias("mean_speed")))
    top = ranked(means, ["session_id", "minisector"],
                 [F.col("mean_speed").desc_nulls_last(), F.col("driver").asc()], 1)
    return top.select("session_id", "minisector", F.col("driver").alias("winner"), "mean_speed")


def dominance_map(distance: DataFrame, laps: DataFrame, fastest: DataFrame,
                  dominance: DataFrame, sessions: DataFrame) -> DataFrame:
    """The fastest driver's lap as a rotated track map coloured by minisector winner.

    Samples whose minisector has no winner take the previous sample's, else
    the next one's. Rotation is by the circuit's map angle; a missing angle
    leaves the map unrotated.
    """
    leader = fastest.filter(F.col("rank") == 1).select(*SESSION_DRIVER)
    tagged = _minisector_laps(distance, laps, fastest).join(leader, SESSION_DRIVER, "left_semi")
    winners = dominance.select("session_id", "minisector", "winner")
    path = tagged.join(winners, ["session_id", "minisector"], "left")
    w = Window.partitionBy("session_id").orderBy("time_ms")
    back = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Filling backward is a forward fill in descending order; a frame
    # reaching to the end of the partition would be recomputed for every row.
    ahead = (Window.partitionBy("session_id").orderBy(F.desc("time_ms"))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = F.coalesce(F.last("winner", ignorenulls=True).over(back),
                        F.last("winner", ignorenulls=True).over(ahead))
    theta = F.radians(F.col("rotation"))
    x, y = F.col("x"), F.col("y")
    x_rot = F.when(theta.isNull(), x).otherwise(x * F.cos(theta) - y * F.sin(theta))
    y_rot = F.when(theta.isNull(), y).otherwise(x * F.sin(theta) + y * F.cos(theta))
    rotated = (path.join(sessions.select("session_id", "rotation"), "session_id", "left")
               .select("session_id", "time_ms", "distance", filled.alias("winner"),
                       x_rot.alias("x_rot"), y_rot.alias("y_rot")))
    return rotated.select("*", F.lead("x_rot").over(w).alias("next_x"),
                          F.lead("y_rot").over(w).alias("next_y"))


def telemetry_comparison_grid(distance: DataFrame, pairs: DataFrame, step_m: float = GRID_STEP_M) -> DataFrame:
    """Both laps of every pair on one grid of distances, up to the reference lap's end.

    ``distance`` holds each driver's fastest lap. Every lap is resampled onto
    its session's grid once; the reference lap is then joined to all others.
    """
    reference = pairs.select("session_id", F.col("ref_driver").alias("driver")).distinct()
    grid = (distance.join(reference, SESSION_DRIVER, "left_semi").groupBy("session_id")
            .agg(F.floor(F.max("distance") / step_m).alias("_last")))
    probes = (distance.select(*SESSION_DRIVER).distinct().join(grid, "session_id")
              .select(*SESSION_DRIVER, F.explode(F.sequence(F.lit(0), "_last")).alias("_k"))
              .select(*SESSION_DRIVER, (F.col("_k") * step_m).alias("distance")))
    linear, held = ["time_ms", "speed", "throttle"], ["brake", "gear"]
    knots = distance.select(*SESSION_DRIVER, "distance", F.col("time_ms").alias("_order"),
                            F.col("time_ms").cast("double").alias("time_ms"), "speed", "throttle", *held)
    found = resample_channels(knots.unionByName(probes, allowMissingColumns=True), SESSION_DRIVER,
                              "distance", linear, held, F.col("_order").isNotNull(), "_order")

    def side(name: str) -> DataFrame:
        return found.withColumnsRenamed({c: f"{name}_{c}" for c in ["driver", *linear, *held]})

    return (side("comp").join(pairs.select(*PAIR, "ref_driver"), PAIR)
            .join(side("ref"), ["session_id", "ref_driver", "distance"])
            .select(*PAIR, "distance", "ref_driver", "ref_time_ms", "comp_time_ms",
                    (F.col("comp_time_ms") - F.col("ref_time_ms")).alias("delta_ms"),
                    *[f"{s}_{c}" for c in ["speed", "throttle", "brake", "gear"] for s in ("ref", "comp")]))


def driving_profile(telemetry: DataFrame) -> DataFrame:
    """Top speed, full-throttle share and braking share of each driver and session.

    Shares are of samples with a reading; throttle above 100 counts as full.
    """
    per_lap = telemetry.groupBy(*LAP_KEY).agg(
        F.count(F.lit(1)).alias("samples"), F.max("speed").alias("top_speed"),
        F.count_if(F.col("throttle") >= 100).alias("full"), F.count("throttle").alias("throttles"),
        F.count_if("brake").alias("braking"), F.count("brake").alias("brakes"))
    return per_lap.groupBy(*SESSION_DRIVER).agg(
        F.count(F.lit(1)).alias("laps"), F.sum("samples").alias("samples"), F.max("top_speed").alias("top_speed"),
        F.try_divide(F.sum("full"), F.sum("throttles")).alias("full_throttle_share"),
        F.try_divide(F.sum("braking"), F.sum("brakes")).alias("braking_share"))
