"""Neutralised laps, pit stops, live order, corners, lines and alignment, against direct computations."""

from __future__ import annotations

import math
import random
import tempfile
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.operators import alignment, pace, race_control, track
from pitwall.operators import laps as lp
from pitwall.operators import telemetry as tl
from pitwall.plans import timing
from pitwall.plans.timing import Timing
from pitwall.sources.tables import read_table
from pitwall.streaming.running_order import read_running_order, start_running_order
from tests.helpers import write_table

LAPS = ("session_id long, driver string, lap_number long, lap_time_ms long, compound string, stint long, lap_start_ms long")
RACE = [(1, "R")]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_spans_are_the_cheapest():
    pick = random.Random(3)
    for _ in range(60):
        pace_ = [pick.choice([1.0, 1.0, 1.02, 1.1, 1.4]) for _ in range(pick.randint(1, 9))]
        n, found = len(pace_), []
        for mask in range(1 << (n - 1)):
            cuts = [0, *(k + 1 for k in range(n - 1) if mask >> k & 1), n]
            cost = sum(sum((x - np.mean(pace_[a:b])) ** 2 for x in pace_[a:b]) + 0.01 for a, b in pairwise(cuts))
            found.append((round(cost, 10), len(cuts), [-b for b in cuts[1:]], list(pairwise(cuts))))
        assert race_control.best_spans(pace_) == min(found)[3]


def test_a_safety_car_is_found(spark):
    # A made-up race of six cars; the field is slow on laps 5 to 7, and one car stops after lap 3.
    rows = [(1, d, n, (130_000 if 5 <= n <= 7 else 90_000) + 10 * n + k + (25_000 if d == "f" and n in (3, 4) else 0), "SOFT",
             1 + (d == "f" and n > 3), n * 90_000) for k, d in enumerate("abcdef") for n in range(1, 13)]
    laps = spark.createDataFrame(rows, LAPS)
    sessions = spark.createDataFrame(RACE, "session_id long, session_type string")
    spans = race_control.neutralised_laps(laps, sessions).orderBy("first_lap").collect()
    assert [(r.first_lap, r.last_lap, r.laps, r.neutralised) for r in spans] == [(1, 4, 4, False), (5, 7, 3, True), (8, 12, 5, False)]
    full = laps.withColumns({c: F.lit(None).cast("long") for c in ("sector1_ms", "sector2_ms", "sector3_ms")})
    quick = lp.quick_laps(full.withColumn("tyre_life", F.lit(1.0)))
    stop, = race_control.pit_stop_cost(laps, quick, lp.race_lap_chart(laps, sessions), sessions).collect()
    normal = np.median([90_000 + 10 * n + 5 for n in (1, 2, 8, 9, 10, 11, 12)])
    assert (stop.driver, stop.in_lap, stop.from_compound, stop.to_compound) == ("f", 3, "SOFT", "SOFT")
    assert stop.cost_s == pytest.approx((2 * 115_005 + 70 - 2 * normal) / 1000)


@pytest.mark.parametrize("seed", [1, 2])
def test_live_order_ends_in_the_batch_order(spark, odd, seed):
    laps, sessions = read_table(spark, odd, "lap_times"), read_table(spark, odd, "timing_sessions")
    folder, state = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for part in laps.randomSplit([1.0, 1.0, 1.0], seed):
        part.coalesce(1).write.mode("append").parquet(folder)
        # Each part is one run of the stream, stopped and started again on the same state.
        start_running_order(spark, folder, sessions, state).awaitTermination()
    chart = lp.race_lap_chart(lp.clean_laps(laps), sessions).collect()
    ends = {}
    for r in chart:
        ends.setdefault(r.session_id, {}).setdefault(r.driver, {})[r.lap_number] = r.lap_end_ms
    expected = []
    for session, drivers in ends.items():
        order = sorted((-max(e), e[max(e)], d) for d, e in drivers.items())
        leader = drivers[order[0][2]]
        expected += [(session, d, k, -n, end, max(leader) + n, end - leader[-n] if -n in leader else None)
                     for k, (n, end, d) in enumerate(order, 1)]
    assert _rows(read_running_order(spark, state)) == sorted(expected, key=repr)


@pytest.mark.parametrize("files", [1, 3])
def test_live_order_reads_a_table_of_one_file_or_a_folder(spark, files):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(1, d, n, 90_000 + k, "SOFT", 1, n * 90_000) for k, d in enumerate("abc") for n in range(1, 5)]
    sessions = spark.createDataFrame(RACE, "session_id long, session_type string")
    write_table(sessions, root, "timing_sessions")
    write_table(spark.createDataFrame(rows, LAPS), root, "lap_times", files)
    found = timing.live_running_order(spark, root).select("driver", "running_position", "laps_done", "gap_ms")
    assert _rows(found) == [("a", 1, 4, 0), ("b", 2, 4, 1), ("c", 3, 4, 2)]


@pytest.mark.parametrize(("query", "read"), [("racing_line_offset", ["x", "y"]), ("corner_tyre_wear", ["distance"])])
def test_laps_are_stored_with_the_columns_read_later(spark, monkeypatch, query, read):
    root, kept = tempfile.mkdtemp(prefix="run-", dir="/tmp"), []
    one = spark.createDataFrame([(1, "a", 1, 1000, "SOFT", 1, 0)], LAPS)
    for name in ("timing_sessions", "session_results", "lap_times"):
        write_table(one, root, name)
    write_table(spark.createDataFrame([(1, "a", 10, 1.0, 2.0)], "session_id long, driver string, session_time_ms long, x double, y double"),
                root, "car_samples")
    monkeypatch.setattr(timing, "stored", lambda df: kept.append(df.columns) or df)
    getattr(timing, query)(spark, root)
    assert kept == [[*lp.LAP_KEY, "time_ms", *read]]


def test_dips_equal_a_walk_both_ways():
    pick = random.Random(6)
    for _ in range(200):
        speed = [float(pick.randint(0, 9)) for _ in range(pick.randint(1, 30))]
        expected, k = [], 0
        while k < len(speed):
            end = k
            while end + 1 < len(speed) and speed[end + 1] == speed[k]:
                end += 1
            if 0 < k and end < len(speed) - 1 and speed[k - 1] > speed[k] < speed[end + 1]:
                tops = []
                for side in (speed[k - 1::-1], speed[end + 1:]):
                    lower = next((i for i, v in enumerate(side) if v < speed[k]), len(side))
                    tops.append(max(side[:lower]))
                expected.append((k, min(tops) - speed[k]))
            k = end + 1
        assert track.speed_dips(np.array(speed)) == expected


def test_alignment_is_the_cheapest():
    pick = np.random.default_rng(2)
    a, b = pick.integers(0, 50, (2, 5, 30)).astype(float)
    for band in (0, 3, 29):
        for row, found in enumerate(alignment.aligned_cost(a, b, band)):
            cost = np.full((31, 31), np.inf)
            cost[0, 0] = 0
            for i in range(1, 31):
                for j in range(1, 31):
                    if abs(i - j) <= band:
                        cost[i, j] = abs(a[row, i - 1] - b[row, j - 1]) + min(cost[i - 1, j - 1], cost[i - 1, j], cost[i, j - 1])
            assert found == pytest.approx(cost[30, 30])
    assert alignment.aligned_cost(a, a, 3).max() == 0
    assert np.allclose(alignment.aligned_cost(a, b, 3), alignment.aligned_cost(b, a, 3))


def test_offsets_equal_brute_force(spark):
    pick = random.Random(8)
    line = [(4000 * math.cos(k / 10), 2500 * math.sin(k / 10)) for k in range(63)]
    laps = {("ref", 1): line, ("b", 2): [(x + pick.gauss(0, 80), y + pick.gauss(0, 80)) for x, y in line],
            ("c", 3): [(0.0, 0.0), (90_000.0, -70_000.0), line[5]]}
    rows = [(1, d, n, k, x, y) for (d, n), at in laps.items() for k, (x, y) in enumerate(at)]
    telemetry = spark.createDataFrame([*rows, (1, "b", 2, 999, None, 1.0), (2, "z", 1, 0, 1.0, 1.0)],
                                      "session_id long, driver string, lap_number long, time_ms long, x double, y double")
    reference = spark.createDataFrame([(1, "ref", 1)], "session_id long, driver string, lap_number long")

    def away(p):
        best = math.inf
        for (x0, y0), (x1, y1) in zip(line, [*line[1:], line[0]], strict=True):
            dx, dy = x1 - x0, y1 - y0
            t = min(1, max(0, ((p[0] - x0) * dx + (p[1] - y0) * dy) / (dx * dx + dy * dy)))
            best = min(best, math.hypot(p[0] - x0 - t * dx, p[1] - y0 - t * dy))
        return best / 10

    found = {(r.driver, r.lap_number): r for r in track.racing_line_offset(telemetry, reference).collect()}
    assert set(found) == set(laps)
    for key, at in laps.items():
        assert found[key].samples == len(at)
        assert found[key].mean_offset_m == pytest.approx(np.mean([away(p) for p in at]), abs=1e-6)
        assert found[key].max_offset_m == pytest.approx(max(map(away, at)), abs=1e-6)


def test_resampled_slopes_cover_the_true_one(monkeypatch):
    monkeypatch.setattr(pace, "RESAMPLES", 1000)
    pick, covered = np.random.default_rng(5), 0
    for _ in range(400):
        age = pick.integers(1, 25, 60).astype(float)
        seconds = 90 + 0.05 * age + pick.normal(0, 0.3, 60)
        keys = pick.integers(0, 1 << 62, 60)
        slopes = pace.resampled_slopes(keys, age, seconds)
        low, high = np.percentile(slopes, pace.BOUNDS)
        covered += low <= 0.05 <= high
    assert np.allclose(slopes, pace.resampled_slopes(keys[::-1], age[::-1], seconds[::-1]))
    assert covered >= 0.9 * 400  # four standard deviations below the stated rate
    weights = pace.hashed_weights(np.arange(2000), 0, 500)
    assert abs(weights.mean() - 1) < 0.01 and abs(weights.var() - 1) < 0.01


def test_any_two_laps_compare(spark, sf0001):
    t = Timing.from_root(spark, sf0001)
    by_session = t.pairs.orderBy("session_id", "comp_driver").first()
    session, driver, other = by_session.session_id, by_session.comp_driver, by_session.ref_driver
    numbers = [r[0] for r in t.laps.where(f"session_id = {session} and driver = '{driver}' and lap_time_ms is not null")
               .select("lap_number").orderBy("lap_number").collect()]
    first, last = numbers[0], numbers[-1]
    wanted = spark.createDataFrame(
        [(session, "own", driver, first, driver, last), (session, "fastest", other, None, driver, None),
         (session, "same", driver, last, driver, last), (session, "none", driver, 999, other, None)],
        "session_id long, pair_id string, ref_driver string, ref_choice int, comp_driver string, comp_choice int")
    pairs = tl.choose_pairs(t.laps, wanted)
    assert {r.pair_id: (r.ref_lap, r.comp_lap) for r in pairs.collect()} == {
        "own": (first, last), "fastest": (by_session.ref_lap, by_session.comp_lap), "same": (last, last)}
    distance = tl.lap_distance(t.telemetry_of(tl.paired_laps(t.laps, pairs)))
    delta = tl.delta_time(distance, pairs, tl.CHOSEN_PAIR)
    expected = t.delta.where(f"session_id = {session} and comp_driver = '{driver}'").select("time_ms", "delta_ms")
    assert _rows(delta.where("pair_id = 'fastest'").select("time_ms", "delta_ms")) == _rows(expected)
    assert {abs(r[0]) < 1e-6 for r in delta.where("pair_id = 'same'").select("delta_ms").collect()} == {True}
    assert delta.where("pair_id = 'own'").count() > 0


def test_teammates_of_the_fastest_driver_agree_with_the_session_comparison(spark, sf0001):
    t = Timing.from_root(spark, sf0001)
    distance = t.fastest_distance.checkpoint()
    pairs = track.teammate_pairs(t.laps, t.results, distance).checkpoint()
    found = {(r.session_id, r.ref_driver, r.comp_driver, r.corner_order): r.time_lost_ms
             for r in track.teammate_corner_report(pairs, distance, t.sessions).collect()}
    teams = {(r.session_id, r.driver): r.team for r in t.results.collect()}
    assert found and all(teams[s, a] == teams[s, b] is not None for s, a, b, _ in found)
    reference = {(r.session_id, r.comp_driver): r.ref_driver for r in t.pairs.collect()}
    losses = tl.corner_time_loss(tl.delta_time(distance, t.pairs), t.segments, t.pairs).collect()
    shared = 0
    for r in losses:
        key = (r.session_id, reference[r.session_id, r.comp_driver], r.comp_driver, r.corner_order)
        if key in found:
            assert found[key] == pytest.approx(r.time_lost_ms, abs=1e-6)
            shared += 1
    assert shared
