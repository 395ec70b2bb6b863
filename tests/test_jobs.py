"""Batch jobs: landing, refresh, build, export and the season dataset."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.operators import reporting
from pitwall.plans import jobs, warehouse
from pitwall.plans.timing import Timing
from pitwall.plans.warehouse import Warehouse
from pitwall.sources import sinks
from pitwall.sources.tables import read_table


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"run-{prefix}-", dir="/tmp")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_backfill_twice_gives_the_same_tables(spark, sf001):
    pages = read_table(spark, sf001, "feed_pages")
    out = _fresh("backfill")
    first = dict(_rows(jobs.backfill(spark, pages, out)))
    raw1 = {k: _rows(v) for k, v in jobs.read_raw_tables(spark, out).items()}
    second = dict(_rows(jobs.backfill(spark, pages, out)))
    raw2 = {k: _rows(v) for k, v in jobs.read_raw_tables(spark, out).items()}
    assert first == second and raw1 == raw2
    wh = Warehouse(pages)
    for name, df in wh.raw_tables().items():
        assert first.get(name, 0) == df.count()
        assert raw1[name] == _rows(df)
    assert os.path.isdir(f"{out}/results/series=gp1")
    assert spark.read.parquet(f"{out}/rejected_pages").count() >= 1


def test_refresh_rewrites_only_the_latest_season(spark, sf001):
    pages = read_table(spark, sf001, "feed_pages")
    out = _fresh("refresh")
    jobs.backfill(spark, pages, out)
    before = {p: os.path.getmtime(p) for p in glob.glob(f"{out}/results/*/season=1979/*.parquet")}
    old_rows = _rows(jobs.read_raw_tables(spark, out, ["results"])["results"]
                     .filter("season <> 2026"))
    report = {(r.table_name, r.season): r.rows_in_season
              for r in jobs.refresh(spark, pages, out).collect()}
    after = {p: os.path.getmtime(p) for p in glob.glob(f"{out}/results/*/season=1979/*.parquet")}
    assert before and before == after
    landed = jobs.read_raw_tables(spark, out, ["results"])["results"]
    assert _rows(landed.filter("season <> 2026")) == old_rows
    fresh = Warehouse(pages).raw_results.filter("season = 2026")
    assert report[("results", 2026)] == fresh.count()
    assert _rows(landed.filter("season = 2026")) == _rows(fresh)
    again = {(r.table_name, r.season): r.rows_in_season
             for r in jobs.refresh(spark, pages, out).collect()}
    assert again == report


def test_build_writes_every_table_and_checks_pass(spark, sf001):
    pages = read_table(spark, sf001, "feed_pages")
    raw, out = _fresh("raw"), _fresh("wh")
    jobs.backfill(spark, pages, raw)
    report = dict(_rows(jobs.build_warehouse(spark, raw, read_table(spark, sf001, "status_groups"),
                                             out)))
    wh = Warehouse.from_root(spark, sf001)
    assert set(report) == set(Warehouse.STAR_TABLES + Warehouse.MARTS)
    for name, count in report.items():
        assert count == getattr(wh, name).count()
    assert os.path.isdir(f"{out}/fct_race_results/series=gp1")
    checks = spark.read.parquet(f"{out}/quality_report")
    assert checks.filter("status = 'error'").count() == 0


def test_build_fails_on_error_checks(spark, sf001):
    pages = read_table(spark, sf001, "feed_pages")
    raw, out = _fresh("raw"), _fresh("wh")
    jobs.backfill(spark, pages, raw)
    drivers = jobs.read_raw_tables(spark, raw, ["drivers"])["drivers"]
    # plant a duplicated driver row in the landed raw table
    sinks.write_counted(drivers.unionByName(drivers.limit(1)), f"{raw}/drivers_dup")
    dup = spark.read.parquet(f"{raw}/drivers_dup")
    sinks.write_counted(dup, f"{raw}/drivers", ["series"])
    try:
        jobs.build_warehouse(spark, raw, read_table(spark, sf001, "status_groups"), out)
    except jobs.QualityGateError as err:
        assert "check_unique_keys:dim_driver.driver_id" in str(err)
    else:
        raise AssertionError("the build should fail")


def test_mart_export_round_trip(spark, sf001):
    wh = Warehouse.from_root(spark, sf001)
    back = sinks.export_tables(spark, wh.marts(), _fresh("export"))
    for name, df in back.items():
        assert [(f.name, f.dataType) for f in df.schema] == \
            [(f.name, f.dataType) for f in getattr(wh, name).schema]
        assert _rows(df) == _rows(getattr(wh, name))


def test_season_dataset_reloads_from_csv_when_parquet_is_missing(spark, sf001):
    season = Timing.from_root(spark, sf001).season
    folder = _fresh("season")
    season.write.mode("overwrite").option("header", True).csv(f"{folder}/csv")
    loaded = sinks.load_season_dataset(spark, folder)
    assert [(f.name, f.dataType) for f in loaded.schema] == \
        [(f.name, f.dataType) for f in schemas.SEASON_DATASET]
    assert _rows(loaded) == _rows(season)
    sinks.save_season_dataset(season, folder)
    assert _rows(sinks.load_season_dataset(spark, folder)) == _rows(season)


def test_season_dataset_has_no_nan(spark, odd):
    season = Timing.from_root(spark, odd).season
    assert season.filter(F.isnan("grid") | F.isnan("position") | F.isnan("points")).count() == 0
    assert season.groupBy("series", "year", "round", "driver").count().filter("count > 1").count() == 0


def test_range_backfill_keeps_only_the_range(spark, sf001):
    pages = read_table(spark, sf001, "feed_pages")
    out = _fresh("range")
    jobs.backfill(spark, pages, out, 2025, 2026)
    whole = Warehouse(pages).raw_tables()
    for name, df in jobs.read_raw_tables(spark, out).items():
        want = whole[name].filter("season in (2025, 2026)") if name in schemas.PER_SEASON else whole[name]
        assert _rows(df) == _rows(want)


def test_refresh_has_no_last_season(spark, sf001):
    # The latest season is moved to 2027 for the test, in the requests and in the pages.
    pages = read_table(spark, sf001, "feed_pages").filter("collection in ('races', 'pit_stops')")
    latest = pages.filter("collection = 'pit_stops'").agg(F.max("season")).first()[0]
    moved = (pages.withColumn("season", F.when(F.col("season") == latest, 2027).otherwise(F.col("season")))
             .withColumn("body", F.replace("body", F.lit(f'"season": "{latest}"'), F.lit('"season": "2027"')))
             .withColumn("body", F.replace("body", F.lit(f'"season":"{latest}"'), F.lit('"season":"2027"'))))
    stops = {r.series: r.rows_in_season for r in jobs.refresh(spark, moved, _fresh("late")).collect()
             if r.table_name == "pit_stops"}
    assert sum(stops.values()) == Warehouse(pages).raw_pit_stops.filter(F.col("season") == latest).count() > 0


def test_facts_and_marts_are_written(spark, sf0001):
    for name in ("fct_pit_stops", "season_summary"):
        stored = getattr(warehouse, name)(spark, sf0001)
        assert stored.inputFiles() and all(name in f for f in stored.inputFiles())
        assert all(("season_year=" in f) == name.startswith("fct") for f in stored.inputFiles())
        assert _rows(stored) == _rows(getattr(Warehouse.from_root(spark, sf0001), name))


def test_titles_in_a_season_without_era_count(spark):
    results = spark.createDataFrame([("s", 1, 1, "d", True, True, 9.0)],
                                    "series string, season_year long, round_number long, driver_id string, "
                                    "is_win boolean, is_podium boolean, points double")
    standings = spark.createDataFrame([("s", 1, "d", True)], "series string, season_year long, driver_id string, is_champion boolean")
    seasons = spark.createDataFrame([], "series string, season_year long, era string")
    assert [tuple(r) for r in reporting.era_leaderboard(results, standings, seasons).collect()] == [("s", None, "d", 1, 1, 1, 9.0)]
