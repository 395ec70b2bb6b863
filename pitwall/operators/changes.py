"""Differences between two versions of a table, by key.

Rows of both versions are reduced to the distinct ones, each marked with the
versions that hold it. Whole rows are grouped, so Spark combines copies
map-side and a key shared by very many rows needs no list of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType


def _versions(old: DataFrame, new: DataFrame) -> DataFrame:
    marked = (old.withColumns({"_old": F.lit(True), "_new": F.lit(False)})
              .unionByName(new.withColumns({"_old": F.lit(False), "_new": F.lit(True)})))
    return marked.groupBy(*old.columns).agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))


def _on_keys(keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"rows.{k}").eqNullSafe(F.col(f"keys.{k}")) for k in keys])


def of_keys(rows: DataFrame, keys: DataFrame, columns: list[str], how: str = "left_semi") -> DataFrame:
    """Rows whose key is among ``keys`` (``left_anti``: is not), null being a value."""
    return rows.alias("rows").join(keys.select(*columns).alias("keys"), _on_keys(columns), how)


def table_changes(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose sets of rows differ: the keys, ``change`` and ``changed_columns``.

    ``change`` is 'added', 'removed' or 'changed'. For the last,
    ``changed_columns`` names, in order, the columns whose sets of values
    differ. Repeated rows count once; null is a value; text is compared exactly.
    """
    rows = _versions(old, new)
    differs = F.col("_old") != F.col("_new")
    found = (rows.groupBy(*keys).agg(F.max("_old").alias("_had"), F.max("_new").alias("_has"), F.max(differs).alias("_differs"))
             .where("_differs")
             .withColumn("change", F.when(~F.col("_had"), "added").when(~F.col("_has"), "removed").otherwise("changed")))
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value"))
                                 for c in old.columns if c not in keys]))
    columns = (of_keys(rows, found.where("change = 'changed'"), keys)
               .select(*keys, "_old", "_new", values.alias("_v")).groupBy(*keys, "_v")
               .agg(F.max("_old").alias("_old"), F.max("_new").alias("_new")).where(differs)
               .groupBy(*keys).agg(F.sort_array(F.collect_set("_v.name")).alias("changed_columns")))
    return (found.alias("rows").join(columns.alias("keys"), _on_keys(keys), "left")
            .select(*[f"rows.{k}" for k in keys], "change",
                    F.when(F.col("change") == "changed", F.coalesce("changed_columns", F.array().cast("array<string>")))
                    .alias("changed_columns")))


def apply_changes(old: DataFrame, changes: DataFrame, new_rows: DataFrame, keys: list[str]) -> DataFrame:
    """The newer version: rows of changed keys give way to ``new_rows``."""
    return of_keys(old, changes, keys, "left_anti").unionByName(new_rows)


def key_text(keys: list[str]) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in keys])


def _same(column: str, schema: StructType, tolerance: float) -> Column:
    a, b = F.col(f"rows.{column}"), F.col(f"keys.{column}")
    if isinstance(schema[column].dataType, DoubleType):
        close = F.abs(a - b) <= tolerance * F.greatest(F.abs(a), F.abs(b))
        return a.eqNullSafe(b) | F.coalesce(close, F.lit(False))
    return a.eqNullSafe(b)


def compare_marts(before: DataFrame, after: DataFrame, keys: list[str], tolerance: float = 1e-9) -> DataFrame:
    """``after`` and ``before`` side by side by key, as structs ``after`` and ``before``, with ``differs``.

    A key found on one side only differs. Doubles may differ by ``tolerance``
    of the larger value. ``keys`` are unique in a mart; a repeated row meets
    each of its copies.
    """
    same = reduce(lambda a, b: a & b, [_same(c, after.schema, tolerance) for c in after.columns])
    one, two = (df.withColumn("_here", F.lit(True)) for df in (after, before))
    here = F.col("rows._here") & F.col("keys._here")
    return (one.alias("rows").join(two.alias("keys"), _on_keys(keys), "full")
            .select(F.when(F.col("rows._here"), F.struct(*[f"rows.{c}" for c in after.columns])).alias("after"),
                    F.when(F.col("keys._here"), F.struct(*[f"keys.{c}" for c in after.columns])).alias("before"),
                    (~F.coalesce(here & same, F.lit(False))).alias("differs")))


def changed_rows(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the mart ``after`` that ``before`` lacks, or holds with another value."""
    found = compare_marts(before, after, keys).where("after is not null")
    return found.groupBy("after").agg(F.min("differs").alias("differs")).where("differs").select("after.*")


def mart_changes(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Per series: rows before and after, and the keys added, removed and changed."""
    found = compare_marts(before, after, keys)
    sides = []
    for side in ("before", "after"):
        key = F.struct(*[F.col(f"{side}.{k}") for k in keys]).alias("key")
        sides.append(found.where(F.col(side).isNotNull()).groupBy(key, F.col(side).alias("row"))
                     .agg(F.min("differs").alias("differs"))
                     .groupBy("key").agg(F.max("differs").alias("differs"), F.lit(side == "after").alias("is_after")))
    per_key = (sides[0].union(sides[1]).groupBy("key")
               .agg(F.max("differs").alias("differs"), F.max("is_after").alias("has"), F.min("is_after").alias("only_after")))
    had = ~F.col("only_after")
    totals = per_key.groupBy(F.col("key.series").alias("series")).agg(
        F.count_if(~had).alias("added"), F.count_if(~F.col("has")).alias("removed"),
        F.count_if(had & F.col("has") & F.col("differs")).alias("changed"))
    counts = (before.select("series", F.lit(1).alias("b"), F.lit(0).alias("a"))
              .union(after.select("series", F.lit(0), F.lit(1)))
              .groupBy("series").agg(F.sum("b").alias("rows_before"), F.sum("a").alias("rows_after")))
    return counts.join(totals, "series").select("series", "rows_before", "rows_after", "added", "removed", "changed")
