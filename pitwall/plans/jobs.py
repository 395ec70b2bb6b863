"""Batch jobs: backfill, refresh, warehouse build, mart export, season dataset.

Jobs write to a folder they are given. The ``(spark, root)`` entry points
take a fresh folder under the cluster's shared checkpoint directory for each
run and return a small report of what they wrote.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pitwall import schemas
from pitwall.operators import audit, quality, staging
from pitwall.plans.timing import Timing
from pitwall.plans.warehouse import Warehouse
from pitwall.session import new_job_dir
from pitwall.sources import feed, flatten, sinks
from pitwall.sources.tables import read_table, table_glob


class QualityGateError(RuntimeError):
    """Raised when a build's data checks report an error-severity failure."""


def _raw_schemas(spark: SparkSession) -> dict[str, StructType]:
    empty = spark.createDataFrame([], schemas.FEED_PAGES)
    return {name: fn(empty).schema for name, fn in flatten.FLATTENERS.items()}


def set_aside_invalid(pages: DataFrame, root: str) -> int:
    """Write pages whose body is not valid JSON to ``root/rejected_pages``."""
    bad = feed.invalid_pages(pages).select("page_id", "batch_id", "series", "collection",
                                           "season", "round", "page_offset", "fetched_at")
    return sinks.write_counted(bad, f"{root}/rejected_pages")


def choose_pages(spark: SparkSession, pages: DataFrame, root: str) -> DataFrame:
    """The current pages, chosen once and kept under ``root`` by collection.

    Each raw table then reads only its own collection's folder.
    """
    current = feed.current_pages(pages)
    sinks.write_counted(current, f"{root}/current_pages", ["collection"])
    return (sinks.read_landed(spark, root, "current_pages", current.schema)
            .withColumn("is_current", F.lit(True)))


def backfill(spark: SparkSession, pages: DataFrame, root: str, first: int | None = None,
             last: int | None = None, by_season: bool = True) -> DataFrame:
    """Land the eleven raw tables under ``root``, for all seasons or a range of them.

    Invalid pages are set aside with their ids; copies count once and the
    latest run of each season wins. Per-season tables are partitioned by
    series and season, or by series alone without ``by_season``, for tables
    that are never refreshed season by season. With ``first`` or ``last`` they keep only that range;
    the history-wide tables stay whole. Returns one row per non-empty table
    with its count.
    """
    set_aside_invalid(pages, root)
    current = choose_pages(spark, pages, root)
    if first is None and last is None:
        return sinks.land_tables(spark, Warehouse(current).raw_tables(), root, by_season)
    first = 0 if first is None else first
    tables = Warehouse(current, first_season=first, last_season=last).raw_tables()
    for name in schemas.PER_SEASON:
        tables[name] = flatten.in_season_range(tables[name], first, last)
    return sinks.land_tables(spark, tables, root, by_season)


def read_raw_tables(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    """Raw tables landed under ``root``, read back with their declared schemas."""
    raw = _raw_schemas(spark)
    names = names or list(raw)
    found = {}
    for name in names:
        try:
            found[name] = sinks.read_landed(spark, root, name, raw[name])
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            found[name] = spark.createDataFrame([], raw[name])
    return found


REFRESH_REPORT = StructType([
    StructField("series", StringType(), True),
    StructField("table_name", StringType(), False),
    StructField("season", LongType(), True),
    StructField("rows_in_season", LongType(), False),
])


def latest_seasons(pages: DataFrame) -> DataFrame:
    """The greatest season landed for each series."""
    return pages.groupBy("series").agg(F.max("season").alias("season"))


def refresh(spark: SparkSession, pages: DataFrame, root: str,
            seasons: DataFrame | None = None) -> DataFrame:
    """Reload one season per series into raw tables landed by :func:`backfill`.

    ``seasons`` holds (series, season); by default the latest landed season
    of each series. Only that season's partitions of the per-season tables
    are replaced, also when the season now has no rows; the history-wide tables are replaced whole. Other seasons'
    files are never touched, and re-running gives the same end state because
    every write replaces exactly the partitions it covers.
    """
    seasons = latest_seasons(pages) if seasons is None else seasons
    # No broadcast hint: Spark broadcasts the season list when its measured
    # size is under the broadcast threshold and shuffles otherwise.
    wanted = seasons.select("series", "season")
    # A page requested without a season may hold races of the wanted one.
    per_season = pages.filter(F.col("collection").isin(*schemas.PER_SEASON))
    chosen = reduce(DataFrame.unionByName, [
        pages.filter(F.col("collection").isin(*schemas.HISTORY_WIDE)),
        per_season.filter("season is null"),
        per_season.join(wanted, ["series", "season"], "left_semi").select(pages.columns)])
    tables = Warehouse(choose_pages(spark, chosen, root), last_season=None).raw_tables()
    for name in schemas.HISTORY_WIDE:
        sinks.write_counted(tables[name], f"{root}/{name}", sinks.partitioning(name))
    for name in schemas.PER_SEASON:
        fresh = tables[name].join(wanted, ["series", "season"], "left_semi")
        sinks.replace_partitions(fresh, f"{root}/{name}", wanted)
    landed = read_raw_tables(spark, root, list(schemas.PER_SEASON))
    frames = []
    for name in schemas.PER_SEASON:
        counts = (landed[name].join(wanted, ["series", "season"], "left_semi")
                  .groupBy("series").agg(F.count(F.lit(1)).alias("rows_in_season")))
        frames.append(seasons.join(counts, "series", "left").select(
            "series", F.lit(name).alias("table_name"), "season",
            F.coalesce("rows_in_season", F.lit(0)).cast("bigint").alias("rows_in_season")))
    return reduce(DataFrame.unionByName, frames)


def build_warehouse(spark: SparkSession, raw_root: str, status_groups: DataFrame,
                    root: str, fail_on_error: bool = True, by_season: bool = True) -> DataFrame:
    """Build staging, the star schema and the marts from landed raw tables.

    Star tables are written first (facts partitioned by series and season, or
    by series alone without ``by_season``),
    then read back, so the marts and checks start from the written tables
    rather than from the whole lineage. The data checks run last; an
    error-severity failure raises :class:`QualityGateError` after the tables
    and the check report (``root/quality_report``) are written.
    """
    wh = Warehouse.from_raw(read_raw_tables(spark, raw_root), status_groups)
    report = []
    written: dict[str, DataFrame] = {}
    for name in Warehouse.STAR_TABLES + ("enriched_results",):
        df = getattr(wh, name)
        seasonal = by_season and (name.startswith("fct_") or name == "enriched_results")
        by = ["series", "season_year"] if seasonal else ["series"]
        count = sinks.write_counted(df, f"{root}/{name}", by)
        written[name] = sinks.read_landed(spark, root, name, df.schema)
        if name != "enriched_results":
            report.append((name, count))
    built = Warehouse.from_raw({}, status_groups)
    for name, df in written.items():
        built.__dict__[name] = df
    for name in Warehouse.MARTS:
        df = getattr(built, name)
        report.append((name, sinks.write_counted(df, f"{root}/{name}")))
        written[name] = sinks.read_landed(spark, root, name, df.schema)
    checks = quality.quality_suite(written)
    sinks.write_counted(checks, f"{root}/quality_report")
    failed = spark.read.parquet(f"{root}/quality_report").filter(F.col("status") == "error")
    if fail_on_error and not failed.isEmpty():
        rules = [r.rule_name for r in failed.select("rule_name").collect()]
        raise QualityGateError(f"build failed data checks: {rules}")
    return spark.createDataFrame(report, sinks.REPORT)


# ------------------------------------------------------------ entry points


def season_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Land the raw tables from all landed pages into a fresh folder."""
    return backfill(spark, read_table(spark, root, "feed_pages"),
                    new_job_dir(spark, "season_backfill"))


def range_backfill(spark: SparkSession, root: str, first: int | None = 2010,
                   last: int | None = None) -> DataFrame:
    """Land the raw tables for a range of seasons and count their rows by season.

    An open start takes in all earlier seasons, an open end those up to the
    current year. History-wide tables are whole, with one count per series.
    """
    last = date.today().year if last is None else last
    out = new_job_dir(spark, "range_backfill")
    backfill(spark, read_table(spark, root, "feed_pages"), out, first, last)
    counts = []
    for name, df in read_raw_tables(spark, out).items():
        season = F.col("season") if name in schemas.PER_SEASON else F.lit(None).cast("long")
        counts.append(df.select("series", season.alias("season")).groupBy("series", "season")
                      .agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "series", "season", "row_count"))
    return reduce(DataFrame.unionByName, counts)


def staging_build(spark: SparkSession, root: str) -> DataFrame:
    """Write the eleven staged tables, typed, renamed and keyed, and describe their columns."""
    out = new_job_dir(spark, "staging_build")
    current = choose_pages(spark, read_table(spark, root, "feed_pages"), out)
    staged, counts = {}, {}
    for name, raw in Warehouse(current).raw_tables().items():
        df = staging.stage_table(raw, name)
        counts[name] = sinks.write_counted(df, f"{out}/{name}")
        staged[name] = sinks.read_landed(spark, out, name, df.schema)
    return staging.column_catalogue(staged, counts)


def landing_audit(spark: SparkSession, root: str) -> DataFrame:
    """Completeness of every extract run; pages that are not valid JSON are set aside."""
    pages = read_table(spark, root, "feed_pages")
    set_aside_invalid(pages, new_job_dir(spark, "landing_audit"))
    return audit.landing_audit(pages)


def season_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Backfill, then refresh the latest season of each series in place."""
    pages = read_table(spark, root, "feed_pages")
    out = new_job_dir(spark, "season_refresh")
    backfill(spark, pages, out)
    return refresh(spark, pages, out)


def warehouse_build(spark: SparkSession, root: str) -> DataFrame:
    """Backfill raw tables, then build and check the star schema and marts."""
    out = new_job_dir(spark, "warehouse_build")
    backfill(spark, read_table(spark, root, "feed_pages"), f"{out}/raw")
    return build_warehouse(spark, f"{out}/raw", read_table(spark, root, "status_groups"),
                           f"{out}/warehouse")


def mart_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the three reporting marts to Parquet and report the rows read back."""
    wh = Warehouse.from_root(spark, root)
    back = sinks.export_tables(spark, wh.marts(), new_job_dir(spark, "mart_export"))
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count") for name, df in back.items()])


def season_dataset_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the race-session season dataset, save it and load it back."""
    folder = new_job_dir(spark, "season_dataset")
    sinks.save_season_dataset(Timing.from_root(spark, root).season, folder)
    return sinks.load_season_dataset(spark, folder)


# ------------------------------------------------------------------ checks


def _checked(spark: SparkSession, root: str) -> Warehouse:
    """The checked tables, each built when a check names it, from raw tables stored once."""
    return Warehouse.from_root(spark, root, store=new_job_dir(spark, "checks"))


def check_unique_keys(spark, root):
    return quality.unique_key_report(_checked(spark, root))


def check_not_null(spark, root):
    return quality.not_null_report(_checked(spark, root))


def check_relationships(spark, root):
    return quality.relationship_report(_checked(spark, root))


def check_accepted_values(spark, root):
    return quality.accepted_values_report(_checked(spark, root))


def check_ranges(spark, root):
    return quality.range_report(_checked(spark, root))


def check_one_champion(spark, root):
    return quality.check_one_champion(Warehouse.from_root(spark, root).fct_driver_standings)


def check_champion_max_points(spark, root):
    return quality.check_champion_has_max_points(
        Warehouse.from_root(spark, root).fct_driver_standings)


def quality_suite(spark, root):
    return quality.quality_suite(_checked(spark, root))


def page_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed pages under ``root`` into a raw results table and return it."""
    from pitwall.streaming.page_ingest import read_results, start_page_ingest

    state = new_job_dir(spark, "page_stream_ingest")
    query = start_page_ingest(spark, table_glob(root, "feed_pages"), state)
    query.awaitTermination()
    return read_results(spark, state)
