"""Every data check passes clean tables and finds a planted fault."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitwall.operators import quality
from pitwall.plans.warehouse import Warehouse
from tests.helpers import assert_same_rows


def _tables(spark, root):
    return {k: v.cache() for k, v in Warehouse.from_root(spark, root).checked_tables().items()}


def test_clean_tables_pass_except_long_stops(spark, sf001):
    suite = quality.quality_suite(_tables(spark, sf001)).collect()
    statuses = {r.rule_name: r.status for r in suite}
    assert len(statuses) == len(suite) == 64
    assert {s for n, s in statuses.items() if not n.startswith("check_ranges:fct_pit_stops")} == {"pass"}


def test_planted_faults_are_found(spark, sf001):
    tables = _tables(spark, sf001)
    first = tables["dim_driver"].limit(1)
    tables["dim_driver"] = tables["dim_driver"].unionByName(first)
    tables["dim_circuit"] = tables["dim_circuit"].withColumn(
        "latitude", F.when(F.col("circuit_id") == F.lit(tables["dim_circuit"].first().circuit_id),
                           F.lit(95.0)).otherwise(F.col("latitude")))
    tables["dim_season"] = tables["dim_season"].withColumn(
        "era", F.when(F.col("season_year") == 1979, "Steam age").otherwise(F.col("era")))
    orphan = tables["fct_pit_stops"].limit(1).withColumn("driver_id", F.lit("nobody"))
    tables["fct_pit_stops"] = tables["fct_pit_stops"].unionByName(orphan)
    champions = tables["fct_driver_standings"]
    tables["fct_driver_standings"] = champions.withColumn(
        "is_champion", F.when(F.col("season_year") == 1980, F.lit(False)).otherwise(F.col("is_champion")))
    suite = {r.rule_name: (r.failures, r.status) for r in quality.quality_suite(tables).collect()}
    assert suite["check_unique_keys:dim_driver.driver_id"] == (1, "error")
    assert suite["check_ranges:dim_circuit.latitude"] == (1, "error")
    assert suite["check_accepted_values:dim_season.era"] == (1, "error")
    assert suite["check_relationships:fct_pit_stops.driver_id"] == (1, "error")
    assert suite["check_one_champion"] == (1, "error")
    assert quality.relationship_report(tables).filter(F.col("key_text") == "nobody").count() == 1
    assert quality.check_one_champion(tables["fct_driver_standings"]).first().champions == 0


def test_checks_store_only_the_raw_tables_they_need(spark, odd, tmp_path):
    tables = Warehouse.from_root(spark, odd, store=str(tmp_path))
    assert quality.accepted_values_report(tables).columns == ["table_name", "column_name", "value", "rows"]
    assert {p.name for p in tmp_path.iterdir()} == {"seasons", "status"}
    plain = Warehouse.from_root(spark, odd)
    for name in ("dim_status", "dim_season", "fct_pit_stops"):
        assert_same_rows(tables[name].collect(), plain[name].collect())


def test_champion_with_fewer_points_is_reported(spark):
    rows = [("gp1", 2000, "a", 10.0, True), ("gp1", 2000, "b", 12.0, False),
            ("gp1", 2001, "c", None, True), ("gp1", 2001, "d", 5.0, False)]
    df = spark.createDataFrame(rows, "series string, season_year bigint, driver_id string, "
                                     "points double, is_champion boolean")
    got = [tuple(r) for r in quality.check_champion_has_max_points(df).collect()]
    assert got == [("gp1", 2000, "a", 10.0, 12.0)]


def test_not_null_counts_nulls(spark):
    df = spark.createDataFrame([("gp1", None), ("gp1", "x"), (None, None)], "series string, v string")
    assert quality.check_not_null(df, "v").count() == 2
    assert quality.check_unique(df, ["v"]).count() == 0
