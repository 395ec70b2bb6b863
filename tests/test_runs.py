"""Changes between extract runs, careers kept current, histories and publishing."""

from __future__ import annotations

import glob
import json
import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.operators.changes import apply_changes, mart_changes, table_changes
from pitwall.operators.history import attribute_history
from pitwall.plans import runs
from pitwall.plans.warehouse import Warehouse
from pitwall.sources import feed
from pitwall.sources.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_table_changes_by_hand(spark):
    schema = "k string, n int, v double, t string"
    old = spark.createDataFrame([("a", 1, 1.0, "x"), ("a", 1, 1.0, "x"), ("b", None, 2.0, None), ("c", 1, None, "x"),
                                 ("d", 1, 1.0, "x"), ("d", 1, 2.0, "y"), (None, None, 1.0, "x")], schema)
    new = spark.createDataFrame([("a", 1, 1.0, "x"), ("b", None, 2.0, ""), ("d", 1, 1.0, "y"), ("d", 1, 2.0, "x"),
                                 ("e", 1, 1.0, "x"), (None, None, 3.0, "X")], schema)
    found = table_changes(old, new, ["k", "n"])
    assert _rows(found) == sorted([
        ("b", None, "changed", ["t"]), ("c", 1, "removed", None), ("e", 1, "added", None), ("d", 1, "changed", []),
        (None, None, "changed", ["t", "v"])], key=repr)
    rows = new.where("k is null or k in ('b', 'd', 'e')")
    assert _rows(apply_changes(old, found, rows, ["k", "n"]).distinct()) == _rows(new)
    assert table_changes(old, old, ["k", "n"]).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_changes_turn_the_old_tables_into_the_new(spark, data_dir, folder):
    pages = read_table(spark, f"{data_dir}/{folder}", "feed_pages")
    old, new = (Warehouse(p).raw_tables() for p in (feed.without_newest_run(pages), pages))
    out = _fresh()
    listed = defaultdict(dict)
    for r in runs.write_changes(spark, old, new, out).collect():
        listed[r.table_name][r.series, r.key_text] = (r.change, r.changed_columns)
    for name, keys in runs.flatten.RAW_KEYS.items():
        keys = ["series", *keys]
        changed = spark.read.schema(table_changes(old[name], new[name], keys).schema).parquet(f"{out}/keys/{name}")
        rows = spark.read.schema(new[name].schema).parquet(f"{out}/rows/{name}").select(*new[name].columns)
        assert _rows(apply_changes(old[name], changed, rows, keys).distinct()) == _rows(new[name].distinct())

        sides = []
        for table in (old[name], new[name]):
            held = defaultdict(set)
            for r in table.collect():
                key = (r.series, "|".join("null" if r[k] is None else str(r[k]) for k in keys[1:]))
                held[key].add(tuple(r))
            sides.append(held)
        expected = {}
        for key in sides[0].keys() | sides[1].keys():
            a, b = (s.get(key, set()) for s in sides)
            if a != b:
                columns = sorted(c for k, c in enumerate(new[name].columns) if {r[k] for r in a} != {r[k] for r in b})
                expected[key] = ("added", None) if not a else ("removed", None) if not b else ("changed", columns)
        assert listed.get(name, {}) == expected


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_refreshed_careers_equal_a_full_rebuild(spark, data_dir, folder):
    pages = read_table(spark, f"{data_dir}/{folder}", "feed_pages")
    out = _fresh()
    runs.start_careers(spark, feed.without_newest_run(pages), out)
    loaded = [s.season for s in runs._loaded_seasons(pages)]
    # Results of other seasons are made unreadable for the test: the refresh must not miss them.
    other = F.col("collection").isin("results") & ~F.col("season").isin(loaded)
    damaged = pages.withColumn("body", F.when(other, "{}").otherwise(F.col("body")))
    for _ in range(2):
        runs.refresh_careers(spark, damaged, out)
        for name in ("driver_career", "constructor_career"):
            expected = getattr(Warehouse(pages), name)
            assert _rows(spark.read.parquet(f"{out}/{name}").select(*expected.columns)) == _rows(expected)


def _page(k, batch, collection, season, table, items, offset=0):
    name, entries = schemas.LIST_PATHS[collection]
    body = json.dumps({"MRData": {"series": "gp", table or name: {entries: items}}})
    return (k, batch, "gp", collection, season, None, offset, None, body)


def _result(driver, team, points):
    return {"number": "1", "position": "1", "points": str(points), "status": "Finished",
            "Driver": {"driverId": driver}, "Constructor": {"constructorId": team}}


def test_history_of_details(spark):
    def ann(code):
        return {"driverId": "ann", "givenName": "Ann", "familyName": "Lee", "code": code, "nationality": "X"}

    def bob(name):
        return {"driverId": "bob", "givenName": name, "familyName": "Ray", "nationality": "Y"}

    races = [{"season": "2020", "round": "1", "Results": [_result("ann", "red", 5), _result("bob", "red", 3)]}]
    pages = [
        _page(1, 1, "drivers", None, None, [ann("A"), bob("Bob")]),
        _page(2, 2, "drivers", None, None, [ann("A"), bob("Rob"), bob("Bob")]),  # the last of a run counts
        _page(3, 4, "drivers", None, None, [ann("B")]),
        _page(4, 7, "drivers", None, None, [bob("Bob"), {"givenName": "no id"}]),
        _page(5, 7, "drivers", None, None, [ann("B")], offset=100),
        _page(6, 2, "results", 2020, None, races),
        _page(7, 5, "results", 2021, None, [{**races[0], "season": "2021"}]),
        _page(8, 6, "constructors", None, None, [{"constructorId": "red", "name": "Red", "nationality": "Z"}]),
    ]
    found = attribute_history(spark.createDataFrame(pages, schemas.FEED_PAGES))
    assert [tuple(r) for r in found.orderBy("kind", "entity_id", "valid_from").collect()] == [
        ("constructor", "gp", "red", 6, None, "Red", "Z", 0),
        ("driver", "gp", "ann", 1, 4, "Ann Lee", "X", 1),
        ("driver", "gp", "ann", 4, None, "Ann Lee", "X", 1),
        ("driver", "gp", "bob", 1, 4, "Bob Ray", "Y", 1),
        ("driver", "gp", "bob", 7, None, "Bob Ray", "Y", 0)]


def test_withdrawn_and_corrected_results_leave_the_career(spark):
    names = [{"driverId": d, "givenName": d, "familyName": "x"} for d in ("ann", "bob", "cid")]

    def season(year, *results):
        return [{"season": str(year), "round": "1", "Results": list(results)}]

    first = [_page(1, 1, "drivers", None, None, names), _page(2, 1, "results", 2019, None, season(2019, _result("ann", "red", 9))),
             _page(3, 1, "results", 2020, None, season(2020, _result("ann", "red", 5), _result("bob", "red", 3)))]
    later = [_page(4, 2, "drivers", None, None, [*names[:2], {**names[2], "familyName": "y"}]),
             _page(5, 2, "results", 2020, None, season(2020, _result("ann", "red", 6), _result("cid", "red", 1)))]
    out = _fresh()
    runs.start_careers(spark, spark.createDataFrame(first, schemas.FEED_PAGES), out)
    runs.refresh_careers(spark, spark.createDataFrame(first + later, schemas.FEED_PAGES), out)
    found = spark.read.parquet(f"{out}/driver_career").select("driver_id", "race_entries", "career_points", "first_season")
    assert _rows(found) == [("ann", 2, 15.0, 2019), ("cid", 1, 1.0, 2020)]


def test_mart_changes_by_hand(spark):
    schema = "series string, id string, v double"
    before = spark.createDataFrame([("a", "1", 1.0), ("a", "2", None), ("a", None, 3.0), ("b", "1", 1.0)], schema)
    after = spark.createDataFrame([("a", "1", 1.0 + 1e-12), ("a", "2", 2.0), ("a", None, 3.0), ("a", "9", 1.0), ("c", "1", 1.0)], schema)
    assert _rows(mart_changes(before, after, ["series", "id"])) == [("a", 3, 4, 1, 0, 1), ("b", 1, 0, 0, 1, 0), ("c", 0, 1, 1, 0, 0)]


def test_marts_are_published_only_if_checks_pass(spark, sf0001):
    pages, groups = read_table(spark, sf0001, "feed_pages"), read_table(spark, sf0001, "status_groups")
    out = _fresh()
    found = runs.publish_week(spark, pages, groups, f"{out}/one", f"{out}/exports").collect()
    assert {r.mart for r in found} == set(runs.MART_KEYS) and all(r.published for r in found)
    exported = sorted(glob.glob(f"{out}/exports/*/*/*"))
    assert exported
    # Tables built anew each week have no folders per season.
    assert glob.glob(f"{out}/one/*/*/series=*") and not glob.glob(f"{out}/one/**/season*=*", recursive=True)
    # A later run whose standings crown two champions, made up for the test.
    newest = pages.where("collection = 'driver_standings'").orderBy(F.desc("batch_id"), F.desc("season")).limit(1)
    broken = newest.withColumns({"batch_id": F.col("batch_id") + 1, "page_id": F.lit(-1).cast("long"),
                                 "body": F.regexp_replace("body", '"position": ?"2"', '"position": "1"')})
    later = runs.publish_week(spark, pages.union(broken), groups, f"{out}/two", f"{out}/exports").collect()
    assert not any(r.published for r in later)
    assert sorted(glob.glob(f"{out}/exports/*/*/*")) == exported and os.listdir(f"{out}/exports")


def test_season_totals_lie_in_one_folder_per_series(spark):
    # Two seasons made up for the test; the later run loads the second one.
    rows = [_page(k, 1 + k, "results", 2000 + k, None,
                  [{"season": str(2000 + k), "round": "1", "Results": [_result("d", "t", 5)]}]) for k in range(2)]
    pages, out = spark.createDataFrame(rows, schemas.FEED_PAGES), _fresh()
    runs.start_careers(spark, feed.without_newest_run(pages), out)
    runs.refresh_careers(spark, pages, out)
    for name in ("driver_totals", "constructor_totals"):
        files = glob.glob(f"{out}/{name}/**/*.parquet", recursive=True)
        assert {os.path.relpath(os.path.dirname(f), f"{out}/{name}") for f in files} == {"series=gp"}
    seasons = spark.read.parquet(f"{out}/driver_totals").where("driver_id = 'd'").select("season_year")
    assert _rows(seasons) == [(2000,), (2001,)]
