"""Smaller public functions: staging specs, lookups, lap choice, wide forms."""

from __future__ import annotations

import tempfile

from pitwall.operators import laps as lp
from pitwall.operators import reporting, season, staging
from pitwall.plans.timing import Timing
from pitwall.plans.warehouse import Warehouse
from pitwall.sources.tables import load_status_groups


def test_stage_table_renames_and_keys(spark, sf001):
    wh = Warehouse.from_root(spark, sf001)
    raw = wh.raw_tables()
    for name, df in raw.items():
        staged = staging.stage_table(df, name)
        assert not set(staging.STAGING_RENAMES[name]) & set(staged.columns) - \
            set(staging.STAGING_RENAMES[name].values())
    results = staging.stage_table(raw["results"], "results")
    assert results.count() == wh.staged_results.count()
    assert {"result_key", "race_key", "driver_key"} <= set(results.columns)
    drivers = staging.stage_table(raw["drivers"], "drivers")
    assert drivers.filter("full_name is null and given_name is not null "
                          "and family_name is not null").count() == 0


def test_status_groups_csv_keeps_text(spark):
    folder = tempfile.mkdtemp(prefix="run-csv-", dir="/tmp")
    with open(f"{folder}/groups.csv", "w", encoding="utf-8") as fh:
        fh.write("status,status_group\nEngine,Mechanical\nengine ,Mechanical\n")
    rows = sorted(tuple(r) for r in load_status_groups(spark, f"{folder}/groups.csv").collect())
    assert rows == [("Engine", "Mechanical"), ("engine ", "Mechanical")]


def test_select_lap_and_podium(spark, sf001):
    t = Timing.from_root(spark, sf001)
    assert lp.select_lap(t.laps).count() == t.fastest_laps.count()
    assert lp.select_lap(t.laps, 2).filter("lap_number <> 2").count() == 0
    podium = lp.race_classification(t.results, top_n=3)
    assert podium.groupBy("session_id").count().filter("count > 3").count() == 0


def test_wide_cumulative_points_matches_long(spark, sf001):
    t = Timing.from_root(spark, sf001)
    long = {(r.series, r.year, r.driver, r["round"]): r.cumulative_points
            for r in t.cumulative_points.collect()}
    for r in season.cumulative_points(t.season, wide=True).collect():
        for rnd in range(1, 25):
            value = r[f"round_{rnd}"]
            assert value == long.get((r.series, r.year, r.driver, rnd))


def test_championships_by_season_sum_to_titles(spark, sf001):
    wh = Warehouse.from_root(spark, sf001)
    per_season = reporting.championships(wh.fct_driver_standings, ["series", "season_year"])
    total = sum(r.championships for r in per_season.collect())
    assert total == wh.fct_driver_standings.filter("is_champion").count()


def test_surrogate_keys_match_python_md5(spark, data_dir):
    # Keys recomputed in plain Python from the natural-key columns of every row,
    # on the table set with nulls and repeated keys.
    import hashlib

    from pitwall.functions.columns import SURROGATE_NULL
    from pitwall.plans import warehouse

    def md5(*values):
        text = "-".join(SURROGATE_NULL if v is None else str(v) for v in values)
        return hashlib.md5(text.encode()).hexdigest()

    rows = warehouse.surrogate_keys(spark, f"{data_dir}/odd").collect()
    assert rows
    for r in rows:
        assert r.season_key == md5(r.series, r.season_year)
        assert r.race_key == md5(r.series, r.season_year, r.round_number)
        assert r.result_key == md5(r.series, r.season_year, r.round_number, r.driver_id)
        assert r.driver_key == md5(r.series, r.driver_id)
        assert r.constructor_key == md5(r.series, r.constructor_id)
        assert r.status_key == md5(r.series, r.status_text)
    assert len({r.result_key for r in rows}) == len(rows)
