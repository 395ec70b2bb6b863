"""Connected components of a distributed edge table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitwall.llm.common import cut_lineage

#: A key's rows are dealt over this many parts, so none of them is one task's work.
PARTS = 64


def with_key_total(rows: DataFrame, key: str, deal_by: str, combine: Callable[[Column], Column], value: str,
                   name: str) -> DataFrame:
    """``rows`` with ``combine`` (a minimum or a sum) of ``value`` over all rows of their ``key``, as ``name``.

    The rows of a key are dealt by ``deal_by`` over parts. Only the parts'
    results, at most ``PARTS`` of a key, come together in one task.
    """
    dealt = rows.withColumn("part", F.pmod(F.xxhash64(deal_by), F.lit(PARTS)))
    parts = dealt.groupBy(key, "part").agg(combine(F.col(value)).alias(name))
    totals = parts.withColumn(name, combine(F.col(name)).over(Window.partitionBy(key)))
    return dealt.join(totals, [key, "part"]).drop("part")


def _attach(edges: DataFrame) -> DataFrame:
    """Point each node's neighbours at the smallest node that it sees, itself included."""
    return (with_key_total(edges, "node", "other", F.min, "other", "least")
            .withColumn("least", F.least("node", "least")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges (a, b)`` that is not the smallest of its component.

    Alternates two steps until nothing changes: larger neighbours of a node
    move to its smallest neighbour, then smaller ones do. Each step needs a
    minimum per node; a hub's links are dealt over many parts for it, so they
    are no single task's work. The rounds grow with the logarithm of the
    longest path. Self links and repeated links are harmless.
    """
    now = (edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
           .where(F.col("node") != F.col("other")).distinct())
    now, seen = cut_lineage(now), None
    while True:
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            return now.select("node", F.col("other").alias("root"))
        seen = mark
        both = now.union(now.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (_attach(both).where(F.col("other") > F.col("node"))
                 .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        small = _attach(large)
        moved = small.select(F.col("other").alias("node"), F.col("least").alias("other"))
        own = small.select("node", F.col("least").alias("other"))
        now = cut_lineage(moved.union(own).where(F.col("node") != F.col("other")).distinct())
