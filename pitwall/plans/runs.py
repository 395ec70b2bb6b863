"""Jobs around extract runs: what a run changed, careers kept current, weekly publishing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import changes, history
from pitwall.plans.jobs import backfill, build_warehouse, choose_pages
from pitwall.plans.warehouse import Warehouse
from pitwall.session import new_job_dir, stored
from pitwall.sources import feed, flatten, sinks
from pitwall.sources.tables import read_table
from pitwall.schemas import HISTORY_WIDE

#: Page collections whose rows belong to one season and enter a career.
CAREER_PAGES = ("results", "driver_standings", "constructor_standings")
MART_KEYS = {"driver_career": ["series", "driver_id"], "constructor_career": ["series", "constructor_id"],
             "season_summary": ["series", "season_year"]}


def write_changes(spark: SparkSession, old: dict[str, DataFrame], new: dict[str, DataFrame], root: str) -> DataFrame:
    """Write what changed between two versions of the raw tables, and list it.

    ``root/keys/<table>`` holds the changed keys and ``root/rows/<table>`` the
    new rows of those keys; :func:`pitwall.operators.changes.apply_changes`
    turns the old table into the new one with them.
    """
    found = []
    for name, keys in flatten.RAW_KEYS.items():
        keys = ["series", *keys]
        changed = changes.table_changes(old[name], new[name], keys)
        sinks.write_counted(changed, f"{root}/keys/{name}")
        changed = sinks.read_landed(spark, f"{root}/keys", name, changed.schema)
        sinks.write_counted(changes.of_keys(new[name], changed, keys), f"{root}/rows/{name}")
        found.append(changed.select(F.lit(name).alias("table_name"), "series", changes.key_text(keys[1:]).alias("key_text"),
                                    "change", "changed_columns"))
    return reduce(DataFrame.union, found)


def extract_changes(spark: SparkSession, root: str) -> DataFrame:
    """Rows that the newest extract run added, removed or changed in every raw table."""
    pages, out = read_table(spark, root, "feed_pages"), new_job_dir(spark, "extract_changes")
    versions = [Warehouse(choose_pages(spark, p, f"{out}/{name}")).raw_tables()
                for name, p in (("old", feed.without_newest_run(pages)), ("new", pages))]
    return write_changes(spark, *versions, out)


def _season_totals(wh: Warehouse) -> dict[str, DataFrame]:
    return {"driver_totals": history.driver_season_totals(wh.fct_race_results, wh.fct_driver_standings),
            "constructor_totals": history.constructor_season_totals(wh.fct_race_results, wh.fct_constructor_standings)}


def _write_careers(spark: SparkSession, wh: Warehouse, root: str, schemas: dict) -> None:
    totals = {name: sinks.read_landed(spark, root, name, schema) for name, schema in schemas.items()}
    sinks.write_counted(history.driver_career(totals["driver_totals"], wh.dim_driver), f"{root}/driver_career")
    sinks.write_counted(history.constructor_career(totals["constructor_totals"], wh.dim_constructor),
                        f"{root}/constructor_career")


def start_careers(spark: SparkSession, pages: DataFrame, root: str) -> None:
    """Write season totals and both career marts from all ``pages``."""
    wh = Warehouse(pages)
    totals = _season_totals(wh)
    for name, df in totals.items():
        sinks.write_counted(df.repartition("series"), f"{root}/{name}", ["series"])
    _write_careers(spark, wh, root, {name: df.schema for name, df in totals.items()})


def _loaded_seasons(pages: DataFrame) -> list:
    """Seasons (series, season) that the newest run may have changed; at most one row per season of the sport.

    Pages requested without a season may hold any: those found in them count.
    """
    career = pages.where(F.col("collection").isin(*CAREER_PAGES))
    loaded = feed.newest_run(pages).where(F.col("collection").isin(*CAREER_PAGES)).select("series", "season").distinct()
    open_ended = loaded.where("season is null").select("series")
    unnamed = feed.pages_of_every_run(career.where("season is null").join(open_ended, "series", "left_semi"))
    return loaded.union(flatten.flatten_results(unnamed).select("series", "season")).distinct().collect()


def refresh_careers(spark: SparkSession, pages: DataFrame, root: str) -> None:
    """Bring the careers under ``root`` up to date with the newest run of ``pages``.

    Only pages of the seasons that the run loaded are read, and those requested
    without a season. Their totals replace the stored ones, also where a season
    now has no results; careers are then summed from all totals. Running it again changes nothing.
    """
    seasons = _loaded_seasons(pages)
    if not seasons:
        seasons = [(None, None)]  # names may still have changed
    chosen = feed.season_filter([{"series": s[0], "season": s[1]} for s in seasons])
    wanted = F.col("collection").isin(*HISTORY_WIDE) | (
        F.col("collection").isin(*CAREER_PAGES) & (chosen | F.col("season").isNull()))
    wh = Warehouse(pages.where(wanted))
    covered = spark.createDataFrame([tuple(s) for s in seasons], "series string, season_year long")
    totals = _season_totals(wh)
    for name, df in totals.items():
        # A folder per series: one per season would be listed by the driver at every read.
        before = changes.of_keys(sinks.read_landed(spark, root, name, df.schema), covered, ["series"])
        after = changes.of_keys(before, covered, history.SEASON, "left_anti").unionByName(
            changes.of_keys(df, covered, history.SEASON))
        sinks.replace_partitions(stored(after.repartition("series")), f"{root}/{name}", covered.select("series"))
    _write_careers(spark, wh, root, {name: df.schema for name, df in totals.items()})


def career_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Careers before the newest run, brought up to date with it; returns the drivers' rows that changed."""
    pages, out = read_table(spark, root, "feed_pages"), new_job_dir(spark, "career_refresh")
    start_careers(spark, feed.without_newest_run(pages), out)
    schema = Warehouse(pages).driver_career.schema
    before = sinks.export_tables(
        spark, {"driver_career": sinks.read_landed(spark, out, "driver_career", schema)}, f"{out}/before")["driver_career"]
    refresh_careers(spark, pages, out)
    after = sinks.read_landed(spark, out, "driver_career", schema)
    return changes.changed_rows(before, after, MART_KEYS["driver_career"])


def attribute_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals of driver and team details over all extract runs, written as a table."""
    found = history.attribute_history(read_table(spark, root, "feed_pages"))
    return sinks.export_tables(spark, {"attribute_history": found}, new_job_dir(spark, "attribute_history"))["attribute_history"]


def publish_week(spark: SparkSession, pages: DataFrame, status_groups: DataFrame, work: str, exports: str) -> DataFrame:
    """Rebuild the warehouse with the newest run under ``work`` and export the marts if all checks pass.

    Each run exports to a folder of its own under ``exports``, named by its
    number; if a check has status 'error', nothing is written there. Returns
    per mart and series what changed against the warehouse without that run.
    """
    previous = Warehouse(choose_pages(spark, feed.without_newest_run(pages), f"{work}/previous"))
    before = sinks.export_tables(spark, previous.marts(), f"{work}/previous_marts")
    # All tables are built anew each week and read whole, so folders per season would only add small files.
    backfill(spark, pages, f"{work}/raw", by_season=False)
    build_warehouse(spark, f"{work}/raw", status_groups, f"{work}/warehouse", fail_on_error=False, by_season=False)
    after = {name: sinks.read_landed(spark, f"{work}/warehouse", name, df.schema) for name, df in before.items()}
    passed = spark.read.parquet(f"{work}/warehouse/quality_report").where("status = 'error'").isEmpty()
    if passed:
        run = pages.agg(F.max("batch_id")).first()[0]
        sinks.export_tables(spark, after, f"{exports}/run-{run}")
    return reduce(DataFrame.union, [
        changes.mart_changes(before[name], after[name], keys).select(
            F.lit(name).alias("mart"), "*", F.lit(passed).alias("published")) for name, keys in MART_KEYS.items()])


def weekly_publish(spark: SparkSession, root: str) -> DataFrame:
    """The weekly job over all landed pages, in a fresh folder."""
    out = new_job_dir(spark, "weekly_publish")
    return publish_week(spark, read_table(spark, root, "feed_pages"), read_table(spark, root, "status_groups"),
                        out, f"{out}/exports")
