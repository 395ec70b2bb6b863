"""Corrected race pace and driver ratings against direct solutions; telemetry on a shared grid."""

from __future__ import annotations

import numpy as np
import pytest
from pitwall.operators import telemetry as tl
from pitwall.operators.laps import FITTED_COMPOUNDS
from pitwall.plans import timing


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_corrected_pace_is_the_penalised_least_squares_solution(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    t = timing.Timing.from_root(spark, root)
    races = {r.session_id for r in t.sessions.collect() if r.session_type in ("R", "S")}
    laps = {}
    for r in t.quick.collect():
        if r.session_id in races and r.quick_in_session and r.tyre_life is not None and r.compound in FITTED_COMPOUNDS:
            laps.setdefault(r.session_id, []).append(r)
    expected = {}
    for session, rows in laps.items():
        drivers = sorted({r.driver for r in rows})
        x = np.array([[*(r.driver == d for d in drivers), *(r.compound == c for c in FITTED_COMPOUNDS),
                       r.lap_number, r.tyre_life] for r in rows], float)
        penalty = np.eye(x.shape[1])[len(drivers):]
        y = np.array([r.lap_time_ms / 1000 for r in rows] + [0] * len(penalty))
        found = np.linalg.lstsq(np.vstack([x, penalty]), y, rcond=None)[0]
        for d, level in zip(drivers, found, strict=False):
            expected[session, d] = (sum(r.driver == d for r in rows), level - found[:len(drivers)].min(), *found[-2:])
    got = {(r[0], r[1]): tuple(r[2:]) for r in timing.corrected_race_pace(spark, root).collect()}
    assert got.keys() == expected.keys() and expected
    for key, values in expected.items():
        assert got[key] == pytest.approx(values, abs=1e-6)


def _read(trace, at, channel, held):
    """Value of one channel at a distance, by walking the trace."""
    points = [(d, v) for d, v in ((r["distance"], r[channel]) for r in trace) if v is not None]
    if not points:
        return None
    before = [p for p in points if p[0] <= at]
    after = [p for p in points if p[0] > at]
    if not before or held or not after:
        return before[-1][1] if before else points[0][1]
    (x0, y0), (x1, y1) = before[-1], after[0]
    return y0 + (at - x0) / (x1 - x0) * (y1 - y0)


def test_comparison_grid_reads_both_laps_at_equal_distances(spark):
    # Made-up laps: a standstill (equal distances), missing readings, and a lap that ends early.
    names = ["session_id", "driver", "lap_number", "time_ms", "distance", "speed", "throttle", "brake", "gear"]
    rows = [(1, "A", 3, 100, 3.0, 90.0, None, None, 1), (1, "A", 3, 200, 12.0, 100.0, 50.0, True, None),
            (1, "A", 3, 300, 12.0, 0.0, 60.0, False, 2), (1, "A", 3, 400, 40.5, 120.0, None, None, 3),
            (1, "B", 5, 120, 0.0, 80.0, None, True, 1), (1, "B", 5, 330, 25.0, 99.0, None, False, 2),
            (1, "C", 5, 0, 20.0, 70.0, 100.0, None, None), (2, "A", 1, 5, 9.0, 70.0, 1.0, True, 1)]
    distance = spark.createDataFrame(rows, "session_id long, driver string, lap_number long, time_ms long, "
                                           "distance double, speed double, throttle double, brake boolean, gear long")
    pairs = spark.createDataFrame([(1, "B", "A"), (1, "C", "A"), (1, "D", "A"), (2, "A", "Z")],
                                  "session_id long, comp_driver string, ref_driver string")
    got = {(r.session_id, r.comp_driver, r.distance): r
           for r in tl.telemetry_comparison_grid(distance, pairs).collect()}
    assert set(got) == {(1, d, 10.0 * k) for d in "BC" for k in range(5)}
    traces = {d: [dict(zip(names, r, strict=True)) for r in rows if r[:2] == (1, d)] for d in "ABC"}
    for (_, driver, at), r in got.items():
        for side, who in (("ref", "A"), ("comp", driver)):
            for channel in ("time_ms", "speed", "throttle", "brake", "gear"):
                assert r[f"{side}_{channel}"] == _read(traces[who], at, channel, channel in ("brake", "gear"))
        assert r.delta_ms == r.comp_time_ms - r.ref_time_ms


def test_driving_profile_counts_only_readings(spark):
    rows = [(1, "A", 1, 300.0, 104.0, True), (1, "A", 1, None, 99.0, False), (1, "A", 2, 310.0, None, None),
            (1, "B", 1, None, None, None)]
    telemetry = spark.createDataFrame(rows, "session_id long, driver string, lap_number long, speed double, "
                                            "throttle double, brake boolean")
    assert sorted(map(tuple, tl.driving_profile(telemetry).collect())) == [
        (1, "A", 2, 3, 310.0, 0.5, 0.5), (1, "B", 1, 1, None, None, None)]
