"""Lap analytics checked against independent numpy computations and hand-made laps."""

from __future__ import annotations

import numpy as np
import pandas as pd

from pitwall.operators import laps as lp
from pitwall.plans.timing import Timing

LAP_SCHEMA = ("session_id bigint, driver string, lap_number bigint, lap_time_ms bigint, "
              "sector1_ms bigint, sector2_ms bigint, sector3_ms bigint, compound string, "
              "stint bigint, tyre_life double, lap_start_ms bigint")


def _quick_pdf(spark, root):
    t = Timing.from_root(spark, root)
    return t, t.quick.toPandas()


def test_tyre_degradation_matches_polyfit(spark, sf001):
    t, quick = _quick_pdf(spark, sf001)
    got = lp.tyre_degradation(t.quick).toPandas()
    laps = quick[quick.quick_in_session & quick.tyre_life.notna()
                 & quick.compound.isin(lp.FITTED_COMPOUNDS)]
    checked = 0
    for (sid, comp), g in laps.groupby(["session_id", "compound"]):
        row = got[(got.session_id == sid) & (got.compound == comp)]
        if len(g) < 8:
            assert row.empty
            continue
        assert int(row.laps.iloc[0]) == len(g)
        if g.tyre_life.nunique() == 1:
            assert pd.isna(row.slope_s_per_lap.iloc[0])
            continue
        slope, base = np.polyfit(g.tyre_life, g.lap_time_ms / 1000.0, 1)
        assert abs(row.slope_s_per_lap.iloc[0] - round(slope, 4)) <= 1e-4 + 1e-9
        assert abs(row.base_lap_s.iloc[0] - round(base, 3)) <= 1e-3 + 1e-9
        checked += 1
    assert checked > 0


def test_pace_distribution_matches_numpy_percentile(spark, sf001):
    t, quick = _quick_pdf(spark, sf001)
    got = lp.pace_distribution(t.quick, t.classification, t.sessions).toPandas()
    assert not got.empty
    for _, row in got.iterrows():
        secs = quick[(quick.session_id == row.session_id) & (quick.driver == row.driver)
                     & quick.quick_in_session].lap_time_ms / 1000.0
        q1, med, q3 = np.percentile(secs, [25, 50, 75])
        assert np.allclose([row.q1, row["median"], row.q3], [q1, med, q3])
        iqr = q3 - q1
        inside = secs[(secs >= q1 - 1.5 * iqr) & (secs <= q3 + 1.5 * iqr)]
        assert np.isclose(row.whisker_low, inside.min())
        assert np.isclose(row.whisker_high, inside.max())
        assert row.outliers == len(secs) - len(inside)


def test_quick_lap_threshold_and_copies(spark):
    # made-up laps: one session, two drivers, a copy and an untimed lap
    rows = [
        (1, "AAA", 1, 100000, None, None, None, "SOFT", 1, 1.0, 0),
        (1, "AAA", 1, 100000, None, None, None, "SOFT", 1, 1.0, 0),
        (1, "AAA", 2, 106999, None, None, None, "SOFT", 1, 2.0, 100000),
        (1, "AAA", 3, 107000, None, None, None, "SOFT", 1, 3.0, 206999),
        (1, "BBB", 1, 120000, None, None, None, "HARD", 1, 1.0, 0),
        (1, "BBB", 2, 125000, None, None, None, "HARD", 1, 2.0, 120000),
        (1, "BBB", 3, None, None, None, None, "HARD", 1, 3.0, 245000),
    ]
    laps = lp.clean_laps(spark.createDataFrame(rows, LAP_SCHEMA))
    got = {(r.driver, r.lap_number): (r.quick_in_session, r.quick_for_driver)
           for r in lp.quick_laps(laps).collect()}
    assert len(got) == 5
    assert got[("AAA", 1)] == (True, True)
    assert got[("AAA", 2)] == (True, True)
    assert got[("AAA", 3)][1] is False
    assert got[("BBB", 1)] == (False, True)
    assert got[("BBB", 2)] == (False, True)


def test_fastest_lap_ties_go_to_earlier_lap(spark):
    rows = [(1, "AAA", 5, 90000, 1, 2, 3, "SOFT", 1, 5.0, 0),
            (1, "AAA", 3, 90000, 4, 5, 6, "SOFT", 1, 3.0, 0),
            (1, "AAA", 4, None, None, None, None, "SOFT", 1, 4.0, 0)]
    best = lp.fastest_lap_per_driver(spark.createDataFrame(rows, LAP_SCHEMA)).collect()
    assert [(r.lap_number, r.sector1_ms) for r in best] == [(3, 4)]


def test_classification_puts_missing_positions_last(spark):
    rows = [(1, "CCC", "C", "T", 2.0, float("nan"), 0.0, "Did not start", None),
            (1, "AAA", "A", "T", 1.0, 2.0, 18.0, "Finished", None),
            (1, "BBB", "B", "T", 3.0, 1.0, 25.0, "Finished", None),
            (1, "BBB", "B", "T", 3.0, 1.0, 25.0, "Finished", None)]
    schema = ("session_id bigint, driver string, full_name string, team string, "
              "grid_position double, position double, points double, status string, time_ms bigint")
    res = lp.clean_results(spark.createDataFrame(rows, schema))
    got = [(r.rank, r.driver, r.position) for r in
           lp.race_classification(res).orderBy("rank").collect()]
    assert got == [(1, "BBB", 1), (2, "AAA", 2), (3, "CCC", None)]


def test_approx_quantiles_within_rank_bound(spark, sf001):
    t, quick = _quick_pdf(spark, sf001)
    got = lp.approx_lap_quantiles(t.quick).toPandas()
    for _, row in got.iterrows():
        vals = np.sort(quick[(quick.session_id == row.session_id) & (quick.driver == row.driver)
                             & quick.quick_for_driver].lap_time_ms.to_numpy())
        n = len(vals)
        assert row.laps == n
        for q, v in ((0.1, row.p10_ms), (0.5, row.p50_ms), (0.9, row.p90_ms)):
            ranks = np.nonzero(vals == v)[0] + 1
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_lap_evolution_of_top_finishers_or_named_drivers(spark):
    sessions = spark.createDataFrame([(1, "R"), (2, "Q")], "session_id bigint, session_type string")
    order = spark.createDataFrame([(1, "AAA", 1), (1, "BBB", 2), (1, "CCC", 3)],
                                  "session_id bigint, driver string, rank int")
    quick = spark.createDataFrame(
        [(1, "AAA", 2, 90_000, True), (1, "BBB", 2, 91_500, True), (1, "CCC", 2, 92_000, True),
         (1, "CCC", 3, 99_000, False), (2, "CCC", 2, 89_000, True)],
        "session_id bigint, driver string, lap_number bigint, lap_time_ms bigint, quick_in_session boolean")
    top = lp.lap_time_evolution(quick, order, sessions, top_n=2)
    assert sorted(map(tuple, top.collect())) == [(1, "AAA", 2, 90.0), (1, "BBB", 2, 91.5)]
    named = lp.lap_time_evolution(quick, order, sessions, drivers=["CCC", "XXX"])
    assert list(map(tuple, named.collect())) == [(1, "CCC", 2, 92.0)]
    assert lp.lap_time_evolution(quick, order, sessions, drivers=[]).count() == 0
