"""Current-page selection and unwrapping: hand-made pages, brute force and DuckDB."""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.sources import feed, flatten

T0 = datetime.datetime(2026, 1, 1)


def page(pid, batch, collection, season, body, offset=0, rnd=None, series="gp1"):
    return (pid, batch, series, collection, season, rnd, offset, T0, body)


def races_body(races):
    return json.dumps({"MRData": {"series": "gp1", "RaceTable": {"Races": races}}})


def result(driver, pos, number="1"):
    item = {"number": number, "positionText": str(pos), "points": "1", "grid": "2", "laps": "5",
            "status": "Finished", "Driver": {"driverId": driver},
            "Constructor": {"constructorId": "team"}}
    if pos is not None:
        item["position"] = str(pos)
    return item


def make_pages(spark):
    # Made-up pages for the test: a copy, a cut-short body, a later run of 2026
    # and a page without its list.
    r2025 = races_body([{"season": "2025", "round": "1", "Results": [result("a", 1), result("b", 2)]}])
    r2026_old = races_body([{"season": "2026", "round": "1", "Results": [result("a", 2)]}])
    r2026_new = races_body([{"season": "2026", "round": "1", "Results": [result("a", 1)]},
                            {"season": "2026", "round": "2", "Results": [result("c", None)]}])
    rows = [
        page(1, 1, "results", 2025, r2025),
        page(2, 1, "results", 2025, r2025),
        page(3, 1, "results", 2026, r2026_old),
        page(4, 2, "results", 2026, r2026_new[:40]),
        page(5, 2, "results", 2026, r2026_new),
        page(6, 2, "results", 2024, json.dumps({"MRData": {"RaceTable": {}}})),
    ]
    return spark.createDataFrame(rows, schemas.FEED_PAGES)


def test_current_pages(spark):
    cur = feed.current_pages(make_pages(spark)).collect()
    assert sorted((r.season, r.batch_id) for r in cur) == [(2024, 2), (2025, 1), (2026, 2)]


def test_invalid_pages_are_set_aside(spark):
    assert [r.page_id for r in feed.invalid_pages(make_pages(spark)).collect()] == [4]


def test_page_items(spark):
    items = feed.page_items(make_pages(spark)).collect()
    got = sorted((r.season, r.list_index, json.loads(r.item)["round"]) for r in items)
    assert got == [(2025, 0, "1"), (2026, 0, "1"), (2026, 1, "2")]


def test_flatten_results_uses_latest_run_and_keeps_absent_position_null(spark):
    rows = flatten.flatten_results(make_pages(spark)).collect()
    got = sorted((r.season, r["round"], r.driver_id, r.position) for r in rows)
    assert got == [(2025, 1, "a", 1), (2025, 1, "b", 2), (2026, 1, "a", 1), (2026, 2, "c", None)]


def test_driver_standings_take_last_team(spark):
    # Made-up standings page: teams listed oldest first, one driver with none.
    body = json.dumps({"MRData": {"StandingsTable": {"StandingsLists": [{"round": "3", "DriverStandings": [
        {"position": "1", "points": "10.5", "wins": "1", "Driver": {"driverId": "a"},
         "Constructors": [{"constructorId": "old"}, {"constructorId": "new"}]},
        {"points": "0", "wins": "0", "Driver": {"driverId": "b"}, "Constructors": []},
    ]}]}}})
    pages = spark.createDataFrame([page(1, 1, "driver_standings", 2020, body)], schemas.FEED_PAGES)
    got = sorted(tuple(r) for r in flatten.flatten_driver_standings(pages).collect())
    assert got == [("gp1", 2020, 3, "a", "new", 1, 10.5, 1), ("gp1", 2020, 3, "b", None, None, 0.0, 0)]


def test_current_pages_match_brute_force(spark):
    # Made-up pages for the test: random requests over two series, two
    # collections and a null season, landed by three runs, with copies and
    # cut-short bodies, including units whose latest run only has bad bodies.
    import random

    rng = random.Random(7)
    rows = []
    for pid in range(400):
        series = rng.choice(["gp1", "gp2"])
        collection = rng.choice(["drivers", "results"])
        season = rng.choice([None, 2024, 2025])
        rnd = rng.choice([None, 1])
        offset = rng.choice([0, 100])
        batch = rng.choice([1, 2, 3])
        body = json.dumps({"MRData": {"offset": str(offset)}})
        if rng.random() < 0.2:
            body = body[:10]
        rows.append(page(pid, batch, collection, season, body, offset, rnd, series))
    pages = spark.createDataFrame(rows, schemas.FEED_PAGES)

    def valid(body):
        try:
            json.loads(body)
            return True
        except ValueError:
            return False

    identity = {}
    for r in rows:
        _, batch, series, collection, season, rnd, offset, _, body = r
        if valid(body):
            identity[(series, collection, season, rnd, offset, batch)] = True
    latest = {}
    for series, collection, season, _, _, batch in identity:
        unit = (series, collection, season)
        latest[unit] = max(latest.get(unit, batch), batch)
    expected = sorted((k for k in identity if latest[k[:3]] == k[5]), key=repr)

    got = sorted(((r.series, r.collection, r.season, r["round"], r.page_offset, r.batch_id)
                  for r in feed.current_pages(pages).collect()), key=repr)
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_page_items_match_duckdb(spark, data_dir, folder):
    # Items are compared as parsed JSON, since equal JSON can be written as
    # different text.
    from pitwall.plans import warehouse
    from tests.helpers import duck_rows

    root = f"{data_dir}/{folder}"
    lists = " ".join(f"WHEN '{c}' THEN json_extract(body, '$.MRData.{t}.{n}[*]')"
                     for c, (t, n) in schemas.LIST_PATHS.items())
    sql = f"""
        WITH valid AS (SELECT * FROM feed_pages WHERE json_valid(body)),
        copies AS (
            SELECT DISTINCT ON (series, collection, season, round, page_offset, batch_id) *
            FROM valid
        ),
        cur AS (
            SELECT * FROM copies
            QUALIFY batch_id = max(batch_id) OVER (PARTITION BY series, collection, season)
        ),
        lists AS (
            SELECT series, collection, season, round, page_offset,
                   CASE collection {lists} END AS l
            FROM cur
        )
        SELECT series, collection, season, round, page_offset,
               generate_subscripts(l, 1) - 1 AS list_index, unnest(l) AS item
        FROM lists
    """

    def canon(rows):
        return sorted((tuple(r[:-1]) + (json.dumps(json.loads(str(r[-1])), sort_keys=True),)
                       for r in rows), key=repr)

    _, expected = duck_rows(root, sql)
    got = [tuple(r) for r in warehouse.page_items(spark, root).collect()]
    assert len(got) > 0
    assert canon(got) == canon(expected)


def test_only_whole_documents_are_valid(spark):
    # Corrupted bodies, made up for the test.
    bodies = {'{"a": [1]}': True, ' {"a": 1} ': True, '{"a": 1} xyz': False, '{"a": 1}]': False, '{"a": 1},{"b": 2}': False,
              '{"a": [1': False, "": False, None: False, '{"a": 1}],[1': False,
              "{'a': 1}": False, '{"a": "x\ty"}': False, '{"a": "x\\ty", "é": {"b": null}}': True, '{"a": NaN}': False, "{a: 1}": False,
              '1,"b":2': False}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    found = {r.body: r.ok for r in rows.select("body", feed.is_valid_json(F.col("body")).alias("ok")).collect()}
    assert found == bodies
