"""Exact duplicates by sorting contents and comparing neighbours.

Texts count as equal when they are identical after lower-casing A-Z. Rows are
range-partitioned with splitters that Spark samples, each partition is sorted
externally, and equal texts end up side by side, where the window compares
them in full. Splitters hold only the first characters and the digest of a
text, so sampling long texts does not fill the driver.

A text copied very often would fill one partition. Such texts are found
beforehand by counting digests with map-side partial sums, and their copies
are dealt into slices of ordinary size. A summary of each such text (its rows
and the row that stays, grouped by the text in full) is sorted into every
slice of it, so that the copies find it among their equal neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitwall.llm.common import LOWER, UPPER, free_names

RESULT = ["keep_id", "group_size", "kept", "text_sha256"]

#: A text is sliced when its copies exceed this fraction of all rows; so at most as many texts are.
SHARE = 1000
PREFIX = 64


def content_sort(docs: DataFrame, keep: str = "smallest", id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with the row of its text that stays.

    Adds ``keep_id`` (the smallest or, with ``keep="largest"``, the largest
    id among equal texts), ``group_size`` (rows with that text), ``kept``
    (true on exactly one row of each text, also when rows are repeated) and
    ``text_sha256`` (lowercase hex digest of the normalised text). A null
    text counts as empty. A null id loses to any other. Input columns stay;
    one that has a result's name is replaced. An empty table gives an empty
    result.
    """
    docs = docs.drop(*RESULT)
    content, prefix, part, of_all, best, slices, place = free_names(
        docs, "content", "prefix", "slice", "copies", "best", "slices", "place")
    best_of, order = (F.min, F.asc_nulls_last) if keep == "smallest" else (F.max, F.desc_nulls_last)
    rows = docs.withColumn(content, F.translate(F.coalesce(text_col, F.lit("")), UPPER, LOWER))
    rows = rows.withColumn("text_sha256", F.sha2(F.col(content).cast("binary"), 256))

    total = docs.agg(F.count(F.lit(1))).scalar()
    frequent = (rows.groupBy("text_sha256").agg(F.count(F.lit(1)).alias(of_all))
                .where(F.col(of_all) > 2)
                .where(F.col(of_all) * SHARE > total)
                .select("text_sha256", F.ceil(F.col(of_all) * SHARE / total).alias(slices)))
    # At most SHARE texts can each have more than 1/SHARE of the rows, so this side is bounded.
    frequent = F.broadcast(frequent)
    summaries = (rows.join(frequent, "text_sha256").groupBy("text_sha256", content, slices)
                 .agg(F.count(F.lit(1)).alias(of_all), best_of(id_col).alias(best))
                 .withColumn(part, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(slices) - 1))))

    rows = (rows.join(frequent, "text_sha256", "left")
            .withColumn(part, F.coalesce(F.pmod(F.xxhash64(id_col), slices), F.lit(0)))
            .unionByName(summaries, allowMissingColumns=True)
            .withColumn(prefix, F.substring(content, 1, PREFIX)))
    equal = (Window.partitionBy(prefix, "text_sha256", part, content)
             .orderBy(F.col(of_all).isNotNull(), order(id_col)))
    whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = (rows.repartitionByRange(prefix, "text_sha256", part)
            .withColumn(place, F.row_number().over(equal))
            .withColumn("keep_id", F.coalesce(F.last(best).over(whole), F.first(id_col).over(whole)))
            .withColumn("group_size", F.coalesce(F.last(of_all).over(whole), F.count(F.lit(1)).over(whole)))
            .where(F.col(of_all).isNull()))
    kept = (F.col(place) == 1) & F.col(id_col).eqNullSafe(F.col("keep_id"))
    return rows.withColumn("kept", kept).select(*docs.columns, *RESULT)
