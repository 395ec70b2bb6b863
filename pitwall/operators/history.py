"""Careers kept as season totals, and the history of driver and team details.

Totals of one season can be taken back and replaced on their own, so a career
is brought up to date without going through the results of other seasons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.sources import feed
from pitwall.sources.flatten import constructor_columns, driver_columns, flatten_results

SEASON = ["series", "season_year"]


def _flagged(flag: str, name: str) -> F.Column:
    return F.count_if(F.col(flag)).cast("bigint").alias(name)


def _with_titles(totals: DataFrame, standings: DataFrame, entity: str) -> DataFrame:
    """Season totals with the titles won; a title may come without a result."""
    titles = standings.groupBy(*SEASON, entity).agg(_flagged("is_champion", "championships"))
    keys = [*SEASON, entity]
    nothing = F.lit(None)
    rows = (totals.withColumn("championships", F.lit(0).cast("bigint"))
            .unionByName(titles.select(*keys, "championships",
                                       *[nothing.cast(totals.schema[c].dataType).alias(c)
                                         for c in totals.columns if c not in keys])))
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in rows.columns if c not in keys])


def driver_season_totals(results: DataFrame, standings: DataFrame) -> DataFrame:
    """What each season adds to a driver's career."""
    totals = results.groupBy(*SEASON, "driver_id").agg(
        F.count(F.lit(1)).alias("race_entries"), _flagged("is_win", "wins"), _flagged("is_podium", "podiums"),
        _flagged("is_pole", "poles"), _flagged("is_points_scorer", "points_finishes"), _flagged("is_dnf", "dnfs"),
        F.sum("points").alias("career_points"))
    return _with_titles(totals, standings, "driver_id")


def constructor_season_totals(results: DataFrame, standings: DataFrame) -> DataFrame:
    """What each season adds to a constructor's career; a race belongs to one season, so distinct races add up."""
    race = F.struct("round_number")
    totals = results.groupBy(*SEASON, "constructor_id").agg(
        F.count(F.lit(1)).alias("race_entries"), F.count_distinct(race).alias("races_entered"),
        F.count_distinct(F.when(F.col("is_win"), race)).alias("wins"), _flagged("is_podium", "podium_finishes"),
        _flagged("is_pole", "poles"), F.sum("points").alias("career_points"))
    return _with_titles(totals, standings, "constructor_id")


def _career(totals: DataFrame, entity: str) -> DataFrame:
    """Totals over all seasons; seasons count only if the entity has a result in them."""
    sums = [c for c in totals.columns if c not in (*SEASON, entity)]
    raced = F.when(F.col("race_entries") > 0, F.col("season_year"))
    return (totals.groupBy("series", entity)
            .agg(F.min(raced).alias("first_season"), F.max(raced).alias("last_season"),
                 F.count_distinct(raced).alias("seasons_contested"), *[F.sum(c).alias(c) for c in sums])
            .where("race_entries > 0"))


def driver_career(totals: DataFrame, drivers: DataFrame) -> DataFrame:
    """The driver mart from season totals."""
    names = drivers.select("series", "driver_id", "full_name", "driver_code", "nationality")
    return _career(totals, "driver_id").join(names, ["series", "driver_id"]).select(
        *names.columns, "first_season", "last_season", "seasons_contested", "race_entries", "championships", "wins",
        "podiums", "poles", "points_finishes", "dnfs", "career_points",
        F.round(F.col("wins") / F.col("race_entries"), 4).alias("win_rate"),
        F.round(F.col("podiums") / F.col("race_entries"), 4).alias("podium_rate"))


def constructor_career(totals: DataFrame, constructors: DataFrame) -> DataFrame:
    """The constructor mart from season totals."""
    names = constructors.select("series", "constructor_id", "constructor_name", "nationality")
    return _career(totals, "constructor_id").join(names, ["series", "constructor_id"]).select(
        *names.columns, "first_season", "last_season", "seasons_contested", "races_entered", "championships", "wins",
        "podium_finishes", "poles", "career_points")


def _versions(pages: DataFrame, collection: str, columns: list[F.Column], name: F.Column) -> DataFrame:
    """Versions of the entities of one collection: stretches of runs with equal attributes."""
    landed = feed.pages_of_every_run(pages.where(F.col("collection") == collection))
    items = feed.collection_items(landed, collection)
    runs = (landed.select("series", "batch_id").distinct()  # runs with an empty list too
            .withColumns({"run": F.row_number().over(Window.partitionBy("series").orderBy("batch_id")),
                          "next_run": F.lead("batch_id").over(Window.partitionBy("series").orderBy("batch_id"))}))
    rows = items.select("series", "batch_id", "page_offset", "list_index", *columns)
    entity, *attributes = rows.columns[4:]
    held = (rows.where(F.col(entity).isNotNull()).groupBy("series", "batch_id", F.col(entity).alias("entity_id"))
            .agg(F.max_by(F.struct(*attributes), F.struct("page_offset", "list_index")).alias("details"))
            .join(runs, ["series", "batch_id"]))
    by_run = Window.partitionBy("series", "entity_id").orderBy("run")
    goes_on = (F.lag("run").over(by_run) == F.col("run") - 1) & F.lag("details").over(by_run).eqNullSafe(F.col("details"))
    return (held.withColumn("version", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
            .withColumn("version", F.sum("version").over(by_run))
            .groupBy("series", "entity_id", "version")
            .agg(F.min("batch_id").alias("valid_from"), F.max_by("next_run", "run").alias("valid_to"),
                 F.first("details").alias("details"))
            .select("series", "entity_id", "valid_from", "valid_to", name.alias("name"),
                    F.col("details.nationality").alias("nationality")))


def attribute_history(pages: DataFrame) -> DataFrame:
    """Versions of every driver's and constructor's details, with the results loaded under each.

    A version lasts from its first extract run to the first run that differs
    (``valid_to``, null while it stands). A run without the entity ends it too.
    Results are counted by entity and run before they are matched by time.
    """
    full_name = F.concat("details.given_name", F.lit(" "), "details.family_name")
    loaded = flatten_results(pages, with_run=True)
    found = []
    for kind, columns, name in (("driver", driver_columns(), full_name),
                                ("constructor", constructor_columns(), F.col("details.name"))):
        versions = _versions(pages, f"{kind}s", columns, name)
        counts = (loaded.groupBy("series", F.col(f"{kind}_id").alias("entity_id"), "batch_id")
                  .agg(F.count(F.lit(1)).alias("loaded")))
        within = (F.col("batch_id") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("batch_id") < F.col("valid_to")))
        matched = (versions.join(counts, ["series", "entity_id"]).where(within)
                   .groupBy("series", "entity_id", "valid_from").agg(F.sum("loaded").alias("results")))
        found.append(versions.join(matched, ["series", "entity_id", "valid_from"], "left")
                     .select(F.lit(kind).alias("kind"), *versions.columns, F.coalesce("results", F.lit(0)).alias("results")))
    history = found[0].unionByName(found[1])
    return history.select("kind", "series", "entity_id", "valid_from", "valid_to", "name", "nationality", "results")
