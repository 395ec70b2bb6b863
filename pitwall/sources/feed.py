"""Landed API pages: validity, current copies and list items.

A landed page is one HTTP response of the results API, stored with the
request that produced it (series, collection, season, round, offset) and the
extract run (``batch_id``) that fetched it. Pages are dirty: a run can land
the same page twice, some bodies are cut short, and a later run re-fetches a
season with more rounds and corrected results. The functions here reduce the
landed pages to the current ones and unwrap their lists.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall import schemas

PAGE_COLUMNS = ["series", "collection", "season", "round", "page_offset"]
# Rows equal in these columns are copies of one page.
PAGE_IDENTITY = PAGE_COLUMNS + ["batch_id"]
# The unit a later extract run replaces.
REFRESH_UNIT = ["series", "collection", "season"]


def is_valid_json(body) -> F.Column:
    """True when the whole page body is one JSON document.

    Cut-short bodies are not, nor is a document with text after it: as the
    first of two array elements, only a single complete document fits. The
    strict parser then refuses single quotes and raw control characters.
    """
    whole = F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))) == 2
    strict = F.from_json(F.concat(F.lit('{"page":'), body, F.lit("}")), "_corrupt string",
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "_corrupt"})
    return F.coalesce(whole & strict["_corrupt"].isNull(), F.lit(False))


def invalid_pages(pages: DataFrame) -> DataFrame:
    """Pages set aside because their body is not valid JSON."""
    return pages.filter(~is_valid_json(F.col("body")))


def current_pages(pages: DataFrame) -> DataFrame:
    """The pages that count: valid, one copy each, latest run per season.

    Pages with an ``is_current`` column have been chosen already and pass as
    they are, so a job chooses them once for all its tables.

    Copies (equal in request and batch) count once. For each
    (series, collection, season), with a null season as its own value, only
    the pages of the greatest batch holding that triple count.

    The latest batch per triple is a small aggregate over the valid pages'
    keys, combined map-side, with one row per (series, collection, season):
    its size is bounded by the seasons of the sport's history, not by the
    feed, so Spark broadcasts it once measured. Pages are kept by a semi join against it,
    which Catalyst places before the copy removal, so only current pages
    are shuffled, once, by page identity, and copies are combined map-side
    first. Page bodies are never shuffled by triple, so a triple with very
    many pages does not land on one task.
    """
    if "is_current" in pages.columns:
        return pages
    valid = pages.filter(is_valid_json(F.col("body"))).dropDuplicates(PAGE_IDENTITY)
    latest = (valid.groupBy(*REFRESH_UNIT).agg(F.max("batch_id").alias("_latest_batch"))
              .select(*[F.col(c).alias(f"_unit_{c}") for c in REFRESH_UNIT], "_latest_batch"))
    on = [F.col(c).eqNullSafe(F.col(f"_unit_{c}")) for c in REFRESH_UNIT]
    on.append(F.col("batch_id") == F.col("_latest_batch"))
    return valid.join(latest, reduce(lambda a, b: a & b, on), "left_semi")


def season_filter(keys) -> F.Column:
    """A filter on the partition columns matching exactly the given seasons.

    Written as literals, so the read of the page store lists and opens only
    those seasons' partition folders.
    """
    def one(key) -> F.Column:
        series = F.col("series") == F.lit(key["series"])
        season = (F.col("season").isNull() if key["season"] is None
                  else F.col("season") == F.lit(key["season"]))
        return series & season
    return reduce(lambda a, b: a | b, [one(k) for k in keys])


def without_newest_run(pages: DataFrame) -> DataFrame:
    """Pages of every series but for those of its newest extract run (greatest ``batch_id``)."""
    newest = pages.groupBy("series").agg(F.max("batch_id").alias("_newest"))
    return pages.join(newest, "series").where("batch_id < _newest").select(*pages.columns)


def newest_run(pages: DataFrame) -> DataFrame:
    """Pages of the newest extract run of every series."""
    newest = pages.groupBy("series").agg(F.max("batch_id").alias("batch_id"))
    return pages.join(newest, ["series", "batch_id"], "left_semi").select(*pages.columns)


def pages_of_every_run(pages: DataFrame) -> DataFrame:
    """Valid pages of all extract runs, each once, marked to pass :func:`current_pages` as they are."""
    return (pages.filter(is_valid_json(F.col("body"))).dropDuplicates(PAGE_IDENTITY)
            .withColumn("is_current", F.lit(True)))


def page_items(pages: DataFrame) -> DataFrame:
    """One row per element of each current page's list, as JSON text.

    A page without its list gives no rows; ``list_index`` is the element's
    0-based place in its page.
    """
    parsed = current_pages(pages).withColumn(
        "_p", F.from_json("body", schemas.generic_envelope()).getField("MRData"))
    lists = [
        F.when(F.col("collection") == name, F.col("_p").getField(table).getField(list_name))
        for name, (table, list_name) in schemas.LIST_PATHS.items()
    ]
    return (parsed.select(*PAGE_COLUMNS, F.posexplode(F.coalesce(*lists)).alias("list_index", "item"))
            .withColumn("list_index", F.col("list_index").cast("bigint")))


def collection_items(pages: DataFrame, collection: str) -> DataFrame:
    """Typed elements of one collection's current pages.

    Returns the page columns plus ``list_index`` and ``item``, a struct with
    the collection's declared item schema (every leaf is text).
    """
    table, list_name = schemas.LIST_PATHS[collection]
    chosen = current_pages(pages.filter(F.col("collection") == collection))
    items = F.from_json("body", schemas.envelope(collection)).getField("MRData") \
        .getField(table).getField(list_name)
    return chosen.select(*PAGE_COLUMNS, "batch_id", F.posexplode(items).alias("list_index", "item"))
