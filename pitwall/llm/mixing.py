"""Mixing sources to target weights by hash-random order and exact budgets.

Every document gets a random key from a hash of its id. Within a source,
documents are taken in key order until the source's budget of words is used
up, to the word; a budget above the source's size repeats the source in whole
epochs first. The running totals are distributed: keys fall into equal
ranges, the ranges' totals are summed over first, and each range then sums
its own documents, so a source holding a third of all rows is spread over as
many tasks as there are ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitwall.llm.common import cut_lineage

WORDS = r"[^\x20\x09-\x0D]+"
#: Key ranges of a source are numbered by the top 12 bits of the key.
RANGE_BITS = 12


def word_count(text_col: str) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Budget of every source: one row per ``source_key`` with ``source_size`` and ``target``.

    Sources take ``weights`` in turn, by code point. They share the total size
    by weight, no source above ``max_epochs`` times its own size; what such a
    source cannot take is shared among the others by weight. With sources
    sorted by cap over weight, that is one level for all uncapped sources,
    found from running sums. The table has a row per source.
    """
    by_name = Window.orderBy("source_key")
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "source_key")
    earlier = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    table = (sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
             .withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
             .withColumn("cap", F.col("source_size") * F.lit(max_epochs)))
    rest = F.sum("source_size").over(everywhere) - F.coalesce(F.sum("cap").over(earlier), F.lit(0))
    open_weight = (F.sum("weight").over(everywhere)
                   - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
    level = F.when(F.col("cap") >= F.col("level") * F.col("weight"), F.col("level"))
    return (table.withColumn("level", rest / open_weight)
            .withColumn("level", F.max(level).over(everywhere))
            .select("source_key", "source_size",
                    F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight"))
                    .alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3,
                seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """What the mix takes of every document.

    Returns the id, ``size`` (words), ``source_size``, ``target`` (words the
    source should give), ``taken`` (words taken, repeats counted) and
    ``copies`` (times the whole document is to be written: a document the
    budget ends in is written if at least half of it is within).
    Source totals of ``taken`` equal the targets, rounded to a word. A null
    text has no words, a null source is a source of its own, last in order.
    The same input and seed give the same mix; rows that share an id follow
    each other in order of size.
    """
    key = F.xxhash64(F.lit(seed), F.col(id_col))
    sizes = cut_lineage(docs.select(
        F.col(id_col).alias("id"), key.alias("key"),
        F.shiftrightunsigned(key, 64 - RANGE_BITS).alias("key_range"),
        F.coalesce(F.concat(F.lit("a"), F.col(source_col).cast("string")), F.lit("b")).alias("source_key"),
        word_count(text_col).alias("size")))

    before = Window.partitionBy("source_key").orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (sizes.groupBy("source_key", "key_range").agg(F.sum("size").alias("range_size"))
              .withColumn("range_start", F.coalesce(F.sum("range_size").over(before), F.lit(0)))
              .join(source_targets(sizes, weights, max_epochs), "source_key"))

    # Keys are signed, their ranges are not; within a range both orders agree.
    in_range = (Window.partitionBy("source_key", "key_range").orderBy("key", "id", "size")
                .rowsBetween(Window.unboundedPreceding, -1))
    start = F.col("range_start") + F.coalesce(F.sum("size").over(in_range), F.lit(0))
    budget = F.round("target").cast("long")
    epochs = F.coalesce(F.try_divide(budget, F.col("source_size")).cast("long"), F.lit(0))
    part = F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("start")))
    return (sizes.join(ranges, ["source_key", "key_range"])
            .withColumn("start", start)
            .withColumn("epochs", epochs)
            .withColumn("rest", budget - F.col("epochs") * F.col("source_size"))
            .withColumn("part", part)
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    (F.col("epochs") * F.col("size") + F.col("part")).alias("taken"),
                    (F.col("epochs") + F.when(F.col("part") * 2 >= F.greatest("size", F.lit(1)), 1)
                     .otherwise(0)).cast("int").alias("copies")))
