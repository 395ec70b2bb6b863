"""Web archive revisits resolved to the response they refer to.

A crawler that is told "not modified" stores a revisit record without a body.
Each revisit is matched, by canonical URL, with the latest full response
before it; validators must agree, and the headers that such an answer may
change replace those of the response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Headers that a "not modified" answer may update.
PERMITTED = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]
#: Query parameters that do not change a page.
TRACKING = r"(?<=[?&])(utm_[a-z]+|ref|fbclid|gclid)=[^&]*&?"


def canonical_url(url: Column) -> Column:
    """``url`` without scheme, ``www.``, default port, fragment, tracking parameters and last slash."""
    bare = F.regexp_replace(F.regexp_replace(url, r"#.*$", ""), TRACKING, "")
    bare = F.regexp_replace(bare, r"[?&]+$", "")
    host = F.lower(F.regexp_extract(bare, r"^(?i:https?://)?(?i:www\.)?([^/?]*)", 1))
    path = F.regexp_extract(bare, r"^(?i:https?://)?[^/?]*(.*)$", 1)
    return F.concat(F.regexp_replace(host, r":(80|443)$", ""), F.regexp_replace(path, r"/(?=$|\?)", ""))


def _lower_names(headers: Column) -> Column:
    """The header map with lower-case names; of names that then agree, the first stays."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    return F.map_from_arrays(names, F.transform(
        names, lambda n: F.get(F.filter(entries, lambda e: F.lower(e["key"]) == n), F.lit(0))["value"]))


def _agrees(old: Column, new: Column) -> Column:
    """Whether the strongest validator that both sides have is equal; null if they share none."""
    def tag(headers: Column) -> Column:
        return F.regexp_replace(headers["etag"], "^W/", "")

    return F.coalesce(tag(old) == tag(new), old["last-modified"] == new["last-modified"])


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit in ``records``.

    ``records`` has ``record_id``, ``url``, ``fetched_at``, ``kind`` (``response``
    or ``revisit``) and ``headers`` (map). Returns the revisit's ``record_id``,
    ``url`` and ``fetched_at``, ``response_id`` and ``response_at`` of the latest
    full response strictly before it, ``status`` and the merged ``headers``.

    ``status`` is ``resolved``, ``changed`` (a validator differs), ``unverified``
    (no validator in common) or ``missing`` (no earlier response); only resolved
    revisits take over the response's headers. Of responses at the same moment
    the largest id counts. A record without URL or time matches nothing.

    The latest response is first found per URL and day, then carried over the
    days, so a URL fetched very often is spread over as many tasks as days.
    """
    full = (F.col("kind") == "response") & F.col("fetched_at").isNotNull()
    kept = F.struct(F.col("record_id").alias("id"), F.col("fetched_at").alias("at"), F.col("names").alias("headers"))
    rows = (records.select("record_id", "url", "fetched_at", "kind", "headers")
            .withColumn("page", F.coalesce(canonical_url(F.col("url")), F.concat(F.lit(" "), F.col("record_id").cast("string"))))
            .withColumn("names", _lower_names(F.col("headers")))
            .withColumn("day", F.to_date("fetched_at"))
            .withColumn("full", F.when(full, kept)))

    earlier_days = Window.partitionBy("page").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (rows.groupBy("page", "day")
            .agg(F.max_by("full", F.when(full, F.struct("fetched_at", "record_id"))).alias("latest"))
            .select("page", "day", F.last("latest", ignorenulls=True).over(earlier_days).alias("carried")))
    # At the same moment revisits come first, so a response counts only from the next moment on.
    same_day = (Window.partitionBy("page", "day").orderBy("fetched_at", F.col("full").isNotNull(), "record_id")
                .rowsBetween(Window.unboundedPreceding, -1))
    found = (rows.withColumn("today", F.last("full", ignorenulls=True).over(same_day))
             .where("kind = 'revisit'").join(days, ["page", "day"], "left")
             .withColumn("response", F.when(F.col("fetched_at").isNotNull(), F.coalesce("today", "carried"))))

    old, new = F.col("response.headers"), F.col("names")
    agrees = _agrees(old, new)
    status = (F.when(F.col("response").isNull(), "missing").when(agrees.isNull(), "unverified")
              .when(agrees, "resolved").otherwise("changed"))
    updates = F.map_filter(new, lambda k, _: k.isin(PERMITTED))
    merged = F.map_concat(F.map_filter(old, lambda k, _: ~F.array_contains(F.map_keys(updates), k)), updates)
    return found.withColumn("status", status).select(
        "record_id", "url", "fetched_at", F.col("response.id").alias("response_id"),
        F.col("response.at").alias("response_at"), "status",
        F.when(F.col("status") == "resolved", merged).otherwise(new).alias("headers"))
