"""Merkle tree over a dataset, stored as a graph of digests.

Every row is a leaf: the digest of its fields. Leaves are ordered within their
group and joined eight at a time, level by level, to one digest per group; the
groups' digests are joined likewise to the dataset's root. What is stored is
one record per inner node, from its digest to those of its children.

A proof is found by descending from the root. A leaf's address is its rank in
octal digits, one per level; each digit picks a child, and the children not
picked are the proof. Leaves that share an address prefix descend as one row,
so no digest has more than one row to be joined with.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitwall.llm.common import cut_lineage, if_small

FANOUT = 8  # an address has one octal digit per level
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "array<struct<before: string, after: string>>"


class Manifest(NamedTuple):
    """``root`` is the dataset's digest (None without rows). ``records`` holds
    (digest, children). ``leaves`` holds ``leaf``, its group's ``subroot``, its
    ``address`` and the columns asked for, one row per row of the dataset."""

    root: str | None
    records: DataFrame
    leaves: DataFrame


def row_digest(*fields: Column | str) -> Column:
    """Lowercase SHA-256 hex digest of a row: every field as its length in bytes, a colon and its text; '-' if null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _ranked(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``rank`` (from 0) within ``tree`` by ``order``, and ``n``, the rows of the tree.

    Rows are range-partitioned and sorted, so a tree spreads over many
    partitions; a small table of the rows of each tree in each partition turns
    places in a partition into ranks.
    """
    placed = cut_lineage(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                         .withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
            .select("tree", "part", (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                    F.sum("size").over(tree).alias("n")))
    return (placed.join(if_small(cut_lineage(runs)), ["tree", "part"])
            .withColumn("rank", F.col("place") + F.col("shift")).drop("part", "place", "shift"))


def _address() -> Column:
    def octal(c: Column) -> Column:
        return F.conv(c.cast("string"), 10, FANOUT)

    return F.when(F.col("n") == 1, "").otherwise(
        F.lpad(octal(F.col("rank")), F.length(octal(F.col("n") - 1)), "0"))


def _join_up(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Records of all inner nodes over ``nodes (tree, n, rank, digest)``, and each tree's own root."""
    records, roots = [], []
    width = nodes.agg(F.max("n")).first()[0] or 0
    while True:
        roots.append(nodes.where("n = 1").select("tree", "digest"))
        if width <= 1:
            return records, reduce(DataFrame.union, roots)
        children = F.transform(F.array_sort(F.collect_list(F.struct("rank", "digest"))), lambda c: c["digest"])
        nodes = cut_lineage(
            nodes.where("n > 1")
            .groupBy("tree", F.ceil(F.col("n") / FANOUT).alias("n"), F.floor(F.col("rank") / FANOUT).alias("rank"))
            .agg(children.alias("children"))
            .withColumn("digest", F.sha2(F.array_join("children", ""), 256)))
        records.append(nodes.select("digest", "children"))
        width = -(-width // FANOUT)


def build_manifest(docs: DataFrame, group_col: str = "lang", id_col: str = "doc_id",
                   fields: Sequence[str] = FIELDS, keep: Sequence[str] = ()) -> Manifest:
    """The Merkle tree of ``docs``, grouped by ``group_col`` and ordered by ``id_col`` within a group.

    Groups are ordered by the bytes of their names, null first. Rows that share
    an id, repeated rows too, are leaves of their own, in order of their
    digests; a null id comes first. ``keep`` names columns that the leaves
    carry along, besides the id.
    """
    named = [F.col(c).alias(f"keep_{k}") for k, c in enumerate([id_col, *keep])]
    back = [F.col(f"keep_{k}").alias(c) for k, c in enumerate([id_col, *keep])]
    tree = F.coalesce(F.concat(F.lit("a"), F.col(group_col).cast("string")), F.lit(""))
    leaves = cut_lineage(_ranked(docs.select(*named, tree.alias("tree"), row_digest(*fields).alias("digest")),
                                 "keep_0", "digest").withColumn("address", _address()))
    records, subroots = _join_up(leaves.select("tree", "n", "rank", "digest"))

    tops = _ranked(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "name")
    above, roots = _join_up(tops.select("tree", "n", "rank", "digest"))
    root = next((r.digest for r in roots.collect()), None)  # one row
    tops = if_small(cut_lineage(tops.select(F.col("name").alias("tree"), F.col("digest").alias("subroot"),
                                            _address().alias("top"))))
    leaves = leaves.join(tops, "tree").select(
        *back, F.col("digest").alias("leaf"), "subroot", F.concat("top", "address").alias("address"))
    none = leaves.select(F.col("leaf").alias("digest"), F.array("leaf").alias("children")).limit(0)
    records = cut_lineage(reduce(DataFrame.union, [*records, *above], none).dropDuplicates(["digest"]))
    return Manifest(root, records, leaves)


def _passing(digit: Column) -> Column:
    """Digests before and after the child that ``digit`` picks."""
    return F.struct(F.array_join(F.slice("children", 1, digit), "").alias("before"),
                    F.array_join(F.slice("children", digit + 2, FANOUT), "").alias("after"))


def prove(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """``requests`` with the ``path`` from each leaf up to the root.

    ``requests`` are rows of the manifest's leaves, with any further columns. A
    path has one entry per level: the digests before and after the node's own,
    each run of them as one text.
    """
    requests = cut_lineage(requests)
    depths = {r[0] for r in requests.select(F.length("address")).distinct().collect()}  # one row per depth
    empty = F.array().cast(_PATH)
    done = [requests.where("address = ''").withColumn("path", empty)]
    at = requests.select(F.lit(manifest.root).alias("digest"), F.lit("").alias("at"), empty.alias("path")).limit(1)
    for depth in range(1, max(depths, default=0) + 1):
        opened = manifest.records.join(if_small(at, 1000), "digest").drop("digest")
        if depth in depths:
            digit = F.substring("address", depth, 1).cast("int")
            here = requests.where(F.length("address") == depth).withColumn("at", F.substring("address", 1, depth - 1))
            done.append(here.join(opened, "at").withColumn("path", F.concat("path", F.array(_passing(digit))))
                        .select(*requests.columns, "path"))
        if depth == max(depths):
            break
        # One row for each opened node, with the digits wanted there, so that paths are shuffled before they branch.
        wanted = (requests.where(F.length("address") > depth).groupBy(F.substring("address", 1, depth - 1).alias("at"))
                  .agg(F.collect_set(F.substring("address", depth, 1)).alias("digits")))
        digit = F.col("digit").cast("int")
        at = cut_lineage(opened.join(wanted, "at").withColumn("digit", F.explode("digits"))
                         .select(F.element_at("children", digit + 1).alias("digest"), F.concat("at", "digit").alias("at"),
                                 F.concat("path", F.array(_passing(digit))).alias("path")))
    return reduce(DataFrame.union, done).withColumn("path", F.reverse("path"))


def folded_root(leaf: Column | str) -> Column:
    """The root that ``leaf`` leads to along ``path``; the dataset's root only if the leaf is unchanged."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate("path", leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest() -> Column:
    """Digest of all digests along ``path``, from the leaf's level up."""
    return F.sha2(F.array_join(F.transform("path", lambda level: F.concat(level["before"], level["after"])), ""), 256)
