"""Telemetry invariants and a brute-force check of lap slicing."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pitwall.operators import telemetry as tl
from pitwall.plans.timing import Timing


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lap_slicing_matches_brute_force(spark, data_dir, folder):
    # The odd table set carries re-sent samples and repeated laps.
    t = Timing.from_root(spark, f"{data_dir}/{folder}")
    got = t.telemetry.select("session_id", "driver", "lap_number", "time_ms").toPandas()
    laps = t.laps.filter("lap_time_ms is not null").toPandas()
    samples = t.samples_raw.dropDuplicates(tl.SAMPLE_KEY).toPandas()
    pairs = samples.merge(laps, on=["session_id", "driver"])
    inside = pairs[(pairs.session_time_ms >= pairs.lap_start_ms)
                   & (pairs.session_time_ms < pairs.lap_start_ms + pairs.lap_time_ms)]
    want = inside.assign(time_ms=inside.session_time_ms - inside.lap_start_ms)[
        ["session_id", "driver", "lap_number", "time_ms"]]
    key = ["session_id", "driver", "lap_number", "time_ms"]
    pd.testing.assert_frame_equal(got.sort_values(key).reset_index(drop=True),
                                  want.sort_values(key).reset_index(drop=True),
                                  check_dtype=False)


def test_lap_against_itself_loses_nothing(spark, sf0001):
    t = Timing.from_root(spark, sf0001)
    pairs = t.pairs.select("session_id", "ref_driver", "ref_lap", "ref_time_ms").distinct()
    self_pairs = pairs.select("session_id", F.col("ref_driver").alias("comp_driver"),
                              F.col("ref_lap").alias("comp_lap"),
                              F.col("ref_time_ms").alias("comp_time_ms"),
                              "ref_driver", "ref_lap", "ref_time_ms")
    delta = tl.delta_time(t.distance, self_pairs)
    worst = delta.agg(F.max(F.abs("delta_ms"))).first()[0]
    assert worst is not None and worst < 1e-9


def test_corner_losses_add_up(spark, sf001):
    t = Timing.from_root(spark, sf001)
    losses = t.corner_losses.toPandas()
    segments = t.segments.toPandas()
    delta = t.delta.toPandas()
    assert not losses.empty
    for (sid, comp), g in losses.groupby(["session_id", "comp_driver"]):
        seg = segments[segments.session_id == sid].sort_values("corner_order")
        trace = delta[(delta.session_id == sid) & (delta.comp_driver == comp)].sort_values(
            ["distance", "time_ms"])
        first = np.interp(seg.seg_start.iloc[0], trace.distance, trace.delta_ms)
        last = np.interp(seg.seg_end.iloc[-1], trace.distance, trace.delta_ms)
        g = g.sort_values("corner_order")
        assert np.isclose(g.cumulative_ms.iloc[-1], last - first, atol=1e-6)
        assert np.isclose(g.time_lost_ms.sum(), g.cumulative_ms.iloc[-1], atol=1e-6)


def test_distance_is_running_sum(spark, sf0001):
    t = Timing.from_root(spark, sf0001)
    d = t.distance.toPandas().sort_values(["session_id", "driver", "lap_number", "time_ms"])
    for _, g in d.groupby(["session_id", "driver", "lap_number"]):
        dt = np.diff(np.concatenate([[0], g.time_ms.to_numpy()]))
        want = np.cumsum(g.speed.to_numpy() / 3.6 * dt / 1000.0)
        assert np.allclose(g.distance.to_numpy(), want)


def test_minisectors_are_clamped(spark, sf001):
    t = Timing.from_root(spark, sf001)
    dom = t.dominance.toPandas()
    assert dom.minisector.between(0, tl.MINISECTORS - 1).all()
    fastest = t.fastest_drivers.toPandas()
    for sid, g in dom.groupby("session_id"):
        assert set(g.winner) <= set(fastest[fastest.session_id == sid].driver)


def test_results_do_not_change_after_repartition(spark, sf0001):
    t = Timing.from_root(spark, sf0001)
    t2 = Timing(t.sessions, t.results_raw, t.laps_raw.repartition(7),
                t.samples_raw.repartition(5))
    a = sorted(tuple(r) for r in t.corner_losses.collect())
    b = sorted(tuple(r) for r in t2.corner_losses.collect())
    assert len(a) == len(b)
    assert all(x[:4] == y[:4] and abs(x[4] - y[4]) < 1e-6 for x, y in zip(a, b))


def _one_driver(spark, speed):
    """A session of one driver with two timed laps at constant speed, made up for the test."""
    sessions = spark.createDataFrame([(1, 90.0, [(1, None, 100.0), (2, "a", 300.0)])],
                                     "session_id long, rotation double, corners array<struct<number long, letter string, distance double>>")
    laps = spark.createDataFrame(
        [(1, "AAA", n, t, None, None, None, "SOFT", 1, float(n), s) for n, t, s in ((1, 12_000, 0), (2, 10_000, 12_000))],
        "session_id long, driver string, lap_number long, lap_time_ms long, sector1_ms long, sector2_ms long, "
        "sector3_ms long, compound string, stint long, tyre_life double, lap_start_ms long")
    samples = spark.createDataFrame(
        [(1, "AAA", t, speed, 50.0, False, 3, 1.0, 2.0) for t in range(0, 30_000, 500)],
        "session_id long, driver string, session_time_ms long, speed double, throttle double, brake boolean, "
        "gear long, x double, y double")
    return Timing(sessions, None, laps, samples)


def test_corners_need_no_second_driver(spark):
    rows = _one_driver(spark, 144.0).segments.orderBy("corner_order").collect()
    assert [(r.label, r.seg_start, r.seg_end) for r in rows] == [("T1", 0.0, 200.0), ("T2a", 200.0, 380.0)]


def test_a_lap_without_movement_is_one_minisector(spark):
    still = _one_driver(spark, 0.0).dominance.collect()
    assert [(r.minisector, r.winner, r.mean_speed) for r in still] == [(0, "AAA", 0.0)]


def test_chosen_laps_have_the_samples_of_all_laps(spark, odd):
    t = Timing.from_root(spark, odd)
    every = t.distance.join(t.fastest_laps.select(*tl.LAP_KEY), tl.LAP_KEY, "left_semi")
    assert sorted(map(str, every.collect())) == sorted(map(str, t.fastest_distance.collect()))


def test_samples_are_shuffled_once_and_only_by_session_and_driver(spark):
    laps = spark.createDataFrame([(1, "a", 1, 0, 1000), (1, "a", 2, 999, 1000)],
                                 "session_id long, driver string, lap_number long, lap_start_ms long, lap_time_ms long")
    # Every sample is sent three times; the one at 999 ms lies in both laps.
    rows = [(1, "a", t, float(t), 0.0, False, 1, 0.0, 0.0) for t in (0, 500, 999, 1500) for _ in range(3)]
    samples = spark.createDataFrame(rows, "session_id long, driver string, session_time_ms long, speed double, throttle double, "
                                          "brake boolean, gear long, x double, y double")
    found = tl.lap_telemetry(laps, samples)
    assert sorted((r.lap_number, r.time_ms, r.speed) for r in found.collect()) == [
        (1, 0, 0.0), (1, 500, 500.0), (1, 999, 999.0), (2, 0, 999.0), (2, 501, 1500.0)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange" in line and "session_time_ms" in line]


def _many_drivers(spark):
    """Sixty drivers with one lap of 50 samples each, made up for the test."""
    laps = spark.createDataFrame([(1, f"D{d}", 1, 0, 50_000) for d in range(60)],
                                 "session_id long, driver string, lap_number long, lap_start_ms long, lap_time_ms long")
    samples = spark.createDataFrame(
        [(1, f"D{d}", t * 1000, 36.0, 0.0, False, 1, 0.0, 0.0) for d in range(60) for t in range(50)],
        "session_id long, driver string, session_time_ms long, speed double, throttle double, brake boolean, "
        "gear long, x double, y double")
    return laps, samples


def _rows_by_task(df):
    return [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]


def test_tasks_grow_in_number_with_the_samples_and_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(tl, "SAMPLES_PER_TASK", 100)
    grid = tl.time_at_distance(tl.lap_distance(tl.lap_telemetry(*_many_drivers(spark))))
    rows = _rows_by_task(grid)
    assert sum(rows) == 60 * 50  # 10 metres a second
    assert max(rows) <= 400


def test_distance_is_summed_in_tasks_of_a_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(tl, "SAMPLES_PER_TASK", 100)
    rows = _rows_by_task(tl.lap_distance(tl.lap_telemetry(*_many_drivers(spark))))
    assert sum(rows) == 60 * 50
    assert max(rows) <= 400


def test_tasks_get_fuller_before_rows_are_sorted_for_the_shuffle(spark, monkeypatch):
    for name, value in (("SAMPLES_PER_TASK", 10), ("MOST_SAMPLES_PER_TASK", 50), ("DIRECT_TASKS", 70)):
        monkeypatch.setattr(tl, name, value)
    assert [tl._sample_tasks(spark.range(n)) for n in (690, 2000, 5000)] == [69, 70, 100]
