"""Similar laps against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from pitwall.operators import similarity
from pitwall.plans import timing

SCHEMA = "session_id long, driver string, lap_number long, trace array<double>"


def _all_pairs(laps, n=5):
    """Per lap, the gaps to all laps of other sessions and the ``n``-th least of them."""
    traces = np.array([lap[3] for lap in laps])
    session = np.array([lap[0] for lap in laps])
    out = {}
    for k, lap in enumerate(laps):
        gaps = np.sqrt(((traces - traces[k]) ** 2).mean(axis=1))
        gaps[session == lap[0]] = np.inf
        out[tuple(lap[:3])] = ({tuple(x[:3]): g for x, g in zip(laps, gaps, strict=True)}, np.sort(gaps)[:n])
    return out


def _recall(rows, laps):
    """Share of wanted laps found; checks gaps, ranks and repeats on the way."""
    exact, found = _all_pairs(laps), {}
    for r in sorted(rows, key=lambda r: r.rank):
        gaps, _ = exact[r.session_id, r.driver, r.lap_number]
        near = (r.near_session_id, r.near_driver, r.near_lap_number)
        assert np.isclose(r.gap, gaps[near], rtol=1e-9, atol=1e-9) and r.near_session_id != r.session_id
        mine = found.setdefault((r.session_id, r.driver, r.lap_number), [])
        assert r.rank == len(mine) + 1 and near not in [m[1] for m in mine]
        assert not mine or mine[-1] <= (r.gap, near)
        mine.append((r.gap, near))
    wanted = sum(np.isfinite(least).sum() for _, least in exact.values())
    hits = sum(gap <= exact[lap][1][-1] + 1e-9 for lap, mine in found.items() for gap, _ in mine)
    return hits / wanted


def test_small_cells_find_nine_in_ten(spark, monkeypatch):
    # Made-up laps: 12 circuits, driven in sessions of very unequal size; one holds a third of all laps.
    monkeypatch.setattr(similarity, "BLOCK", 60)
    pick = np.random.default_rng(11)
    circuits = 200 + np.cumsum(pick.normal(0, 12, (12, 101)), axis=1)
    laps = []
    for session in range(60):
        pace = pick.normal(0, 4)
        for lap in range(700 if session == 7 else int(pick.integers(3, 45))):
            trace = circuits[session % 12] + pace + np.convolve(pick.normal(0, 9, 101), np.ones(5) / 5, "same")
            laps.append((session, "abc"[lap % 3], lap, trace.tolist()))
    rows = similarity.similar_laps(spark.createDataFrame(laps, SCHEMA), cell_laps=50).collect()
    assert _recall(rows, laps) >= 0.9


def test_copies_missing_speeds_and_empty_tables(spark):
    laps = [(s, "a", k, [100.0 + s, 200.0, 150.0]) for s in range(3) for k in range(4)]
    odd = [(9, "b", 1, [None, 1.0, 2.0])]
    rows = similarity.similar_laps(spark.createDataFrame(laps + odd, SCHEMA), cell_laps=2).collect()
    assert {r.session_id for r in rows} == {0, 1, 2}
    _recall(rows, laps)
    assert similarity.similar_laps(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_match_all_pairs(spark, data_dir, monkeypatch, folder):
    root, seen = f"{data_dir}/{folder}", []
    plain = similarity.similar_laps
    monkeypatch.setattr(similarity, "similar_laps", lambda traces: seen.append(traces) or plain(traces))
    rows = timing.similar_laps(spark, root).collect()
    laps = [tuple(r) for r in seen[0].collect() if None not in r.trace]
    assert len(rows) and _recall(rows, laps) == 1
