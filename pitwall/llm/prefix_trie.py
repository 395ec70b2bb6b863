"""Prefix trie of conversations: which beginnings they share.

A conversation is a path of turn ids. Paths are range-partitioned in order, so
the conversations under one node of the trie lie side by side, mostly in one
partition (a shard). Each shard lays its turn ids out in padded matrices, sorts
the rows by them, and marks where a column or one before it changes: a node of
that depth begins there. Sums between the marks give all figures of the nodes.

Few nodes reach over the edge of a shard. Shards count such a node's rows so
that its figures add up over the shards; they are joined last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import cut_lineage, if_small

#: Turns in a matrix; longer conversations take several.
SLAB = 16
#: Shards hold about this many turns.
SHARD_TURNS = 1 << 20
NO_CONVERSATIONS = hashlib.sha256(b"").hexdigest()

_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODES = (f"shard int, depth long, conv_id long, parent_conv_id long, {' long, '.join(_SUMS)} long, "
          "began int, parent_began int, ends_sha256 string, ends array<long>")


def conversation_paths(turns: DataFrame) -> DataFrame:
    """``(conv_id, path)``: each conversation's turns in order, as a digest of role and text and the text's length.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. A null turn
    number comes first; equal ones are ordered by role, then by the start of
    the text. A null role or text counts as empty. Turns without a conversation
    id belong to none and are left out. A conversation is one row of 20 bytes a turn.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    said = F.struct(F.unhex(F.md5(content)).alias("id"), F.length(text).alias("size"))
    placed = F.struct("turn", role.alias("role"), F.left(text, F.lit(64)).alias("start"), said.alias("said"))
    return (turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.transform(F.sort_array(F.collect_list(placed)), lambda t: t["said"]).alias("path")))


class _Shard:
    """Conversations of one shard, in the order of their paths."""

    def __init__(self, table: pa.Table):
        conv = table["conv_id"].to_numpy()
        ids = table["ids"].combine_chunks()
        ids = ids if isinstance(ids, pa.Array) else pa.concat_arrays(ids.chunks)
        lengths = np.diff(ids.offsets.to_numpy())
        digests = b"".join(ids.flatten().to_pylist())
        self.ids = np.frombuffer(digests, ">u8").astype(np.uint64).reshape(-1, 2)
        sizes = np.concatenate([np.empty(0, np.int64), *(c.flatten().to_numpy() for c in table["sizes"].chunks)])
        self.heads = np.cumsum(lengths) - lengths
        self.lengths = lengths
        order = self._order(conv)
        self.conv, self.lengths, self.heads = conv[order], lengths[order], self.heads[order]
        self.sizes = np.concatenate([[0], np.cumsum(sizes)])

    def _matrix(self, rows: np.ndarray, slab: int) -> np.ndarray:
        columns = slab * SLAB + np.arange(SLAB)
        filled = columns < self.lengths[rows, None]
        out = np.zeros((len(rows), SLAB, 2), np.uint64)
        out[filled] = self.ids[(self.heads[rows, None] + columns)[filled]]
        return out

    def _order(self, conv: np.ndarray) -> np.ndarray:
        """Rows by turn ids, shorter paths first, then by conversation; the deepest slab is sorted first."""
        slabs = -(-self.lengths // SLAB)
        rows = np.lexsort((conv, slabs))
        bounds = np.searchsorted(slabs[rows], np.arange(slabs.max(initial=0) + 2))
        deeper = rows[:0]
        for slab in range(len(bounds) - 2, 0, -1):
            here = np.concatenate([rows[bounds[slab]:bounds[slab + 1]], deeper])
            deeper = here[np.lexsort(self._matrix(here, slab - 1).reshape(len(here), -1).T[::-1])]
        return np.concatenate([rows[:bounds[1]], deeper])

    def shared(self) -> np.ndarray:
        """Turns that each row shares with the one before it."""
        out = np.zeros(len(self.conv), np.int64)
        rows, slab = np.arange(1, len(out)), 0
        while len(rows):
            changed = (self._matrix(rows, slab) != self._matrix(rows - 1, slab)).any(axis=2)
            shorter = np.minimum(self.lengths[rows], self.lengths[rows - 1])
            changed |= slab * SLAB + np.arange(SLAB) >= shorter[:, None]
            changed = np.logical_or.accumulate(changed, axis=1)
            same = SLAB - changed.sum(axis=1)
            out[rows] += same
            rows, slab = rows[same == SLAB], slab + 1
        return out

    def spent(self, rows: np.ndarray, turns: np.ndarray | int) -> np.ndarray:
        """Length of the first ``turns`` texts of each row."""
        return self.sizes[self.heads[rows] + turns] - self.sizes[self.heads[rows]]


def _nodes(shard: _Shard, number: int, before: int, after: int, began: list[int]) -> Iterator[pa.Table]:
    """Nodes of every depth, as far as the shard's rows tell.

    ``before`` and ``after`` are the turns that the first and last row share
    with the neighbouring shards (-1: there is none), ``began[d]`` is the shard
    where the first row's node of depth ``d`` begins.
    """
    shared = shard.shared()
    shared[0] = before
    n = len(shared)
    leaf = np.append(shared[1:], after) < shard.lengths
    repeated = shard.spent(np.arange(n), np.maximum(shared, 0))
    names = np.array([str(c) for c in shard.conv.tolist()], object)
    up_conv, up_began = np.zeros(n, np.int64), np.full(n, -1)
    rows = np.arange(n)
    for depth in range(int(shard.lengths.max()) + 1):
        rows = rows[shard.lengths[rows] >= depth]
        first = shared[rows] < depth  # the node begins here, not in an earlier shard
        starts = np.flatnonzero(first | (rows == 0))
        head, count = rows[starts], np.diff(np.append(starts, len(rows)))

        def total(values: np.ndarray, starts: np.ndarray = starts) -> np.ndarray:
            return np.add.reduceat(values.astype(np.int64), starts)

        conv = np.minimum.reduceat(shard.conv[rows], starts)
        children = total((shard.lengths[rows] > depth) & (shared[rows] <= depth))
        above = shard.spent(head, max(depth - 1, 0))
        saved = total(np.where(first, 0, repeated[rows])) - total(~first) * above
        here = total(shard.lengths[rows] == depth)

        left = (head == 0) & (before >= depth)
        right = (head + count == n) & (after >= depth)
        start = np.where(left, began[min(depth, len(began) - 1)], np.where(right, number, -1))
        whole = start < 0
        ends = [names[a:a + k] if k else () for a, k in zip(head.tolist(), here.tolist(), strict=True)]
        digests = [hashlib.sha256(",".join(e).encode()).hexdigest() if w and len(e) else NO_CONVERSATIONS if w else None
                   for e, w in zip(ends, whole.tolist(), strict=True)]
        open_ends = [None if w else shard.conv[a:a + k].tolist()
                     for a, k, w in zip(head.tolist(), here.tolist(), whole.tolist(), strict=True)]
        parent, parent_start = up_conv[head], up_began[head]
        yield pa.table({
            "shard": pa.array(np.full(len(head), number), pa.int32()), "depth": np.full(len(head), depth, np.int64),
            "conv_id": conv, "parent_conv_id": pa.array(parent, pa.int64(), mask=np.full(len(head), depth == 0)),
            "n_convs": count.astype(np.int64), "n_children": children, "n_leaves": total(leaf[rows]), "saved_tokens": saved,
            "began": pa.array(start, pa.int32(), mask=whole),
            "parent_began": pa.array(parent_start, pa.int32(), mask=parent_start < 0),
            "ends_sha256": pa.array(digests, pa.string()), "ends": pa.array(open_ends, pa.list_(pa.int64()))})
        up_conv[rows], up_began[rows] = np.repeat(conv, count), np.repeat(start, count)


def _read_shards(edges: dict[int, tuple[int, int, list[int]]]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if sum(b.num_rows for b in batches):
            table = pa.Table.from_batches(batches)
            number = table["shard"][0].as_py()
            waiting, rows = [], 0
            for nodes in _nodes(_Shard(table), number, *edges[number]):
                waiting.append(nodes)
                rows += nodes.num_rows
                if rows > 10_000:
                    yield from pa.concat_tables(waiting).combine_chunks().to_batches()
                    waiting, rows = [], 0
            if waiting:
                yield from pa.concat_tables(waiting).combine_chunks().to_batches()
    return run


def _edges(shards: DataFrame) -> dict[int, tuple[int, int, list[int]]]:
    """For every shard: turns shared with its neighbours, and where its first row's nodes begin.

    Reads the first and last path of each shard, one row a shard.
    """
    found = (shards.groupBy("shard").agg(F.min("ids").alias("first"), F.max("ids").alias("last"))
             .orderBy("shard").collect())
    common = [-1]
    for one, two in zip(found, found[1:]):
        same = 0
        for a, b in zip(one["last"], two["first"]):
            if a != b:
                break
            same += 1
        common.append(same)
    out, began = {}, []
    for k, row in enumerate(found):
        began = began[:common[k] + 1] + [row.shard] * (len(row["last"]) + len(row["first"]) + 1)
        out[row.shard] = (common[k], common[k + 1] if k + 1 < len(found) else -1, began[:max(common[k], 0) + 1])
        # The last path's nodes go on: below what the whole shard has in common they begin here.
        inside = 0
        while inside < min(len(row["first"]), len(row["last"])) and row["first"][inside] == row["last"][inside]:
            inside += 1
        began = began[:inside + 1] + [row.shard] * (len(row["last"]) - inside)
    return out


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each node's conversation ids, which arrive in order; only the running digest is kept."""
    node, digest = None, None

    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"depth": node[0], "began": node[1], "digest": digest.hexdigest()}],
                                          pa.schema({"depth": pa.int64(), "began": pa.int32(), "digest": pa.string()}))

    for batch in batches:
        depth, began, ids = (batch.column(k).to_numpy() for k in range(3))
        cuts = np.flatnonzero((np.diff(depth) != 0) | (np.diff(began) != 0)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(ids)]):
            if a == b:
                continue
            text = ",".join(map(str, ids[a:b].tolist())).encode()
            if node == (depth[a], began[a]):
                digest.update(b"," + text)
                continue
            if node is not None:
                yield out()
            node, digest = (int(depth[a]), int(began[a])), hashlib.sha256(text)
    if node is not None:
        yield out()


def prefix_trie(paths: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """Every distinct beginning of the conversations in ``paths``, as nodes of a trie.

    ``paths`` has one row per conversation, as :func:`conversation_paths` makes
    them: ``conv_id``, not null and unique, and ``path``, which may be empty. A
    node of depth d stands for a sequence of d turns; its members are the
    conversations that begin so, and it is known by its depth and its smallest
    member, ``conv_id``. Returns ``parent_conv_id`` (null for the root),
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without children
    in its subtree), ``saved_tokens`` (characters that sharing saves in its
    subtree) and ``ends_sha256`` (digest of the ascending ids of the
    conversations that end there). Without conversations there is no node.
    """
    paths = cut_lineage(paths.select("conv_id", F.col("path.id").alias("ids"),
                                     F.transform("path.size", lambda s: s.cast("long")).alias("sizes")))
    turns = paths.agg(F.sum(F.size("ids") + 1)).first()[0] or 0
    spread = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = cut_lineage(paths.repartitionByRange(max(spread, -(-turns // shard_turns)), "ids", "conv_id")
                         .withColumn("shard", F.spark_partition_id()))
    nodes = cut_lineage(shards.mapInArrow(_read_shards(_edges(shards)), _NODES))

    over_edges = nodes.where("began is not null")
    ends = (over_edges.select("depth", "began", F.explode("ends").alias("id")).repartition("depth", "began")
            .sortWithinPartitions("depth", "began", "id")
            .mapInArrow(_end_digests, "depth long, began int, digest string"))
    joined = (over_edges.groupBy("depth", "began")
              .agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in _SUMS],
                   F.max("parent_began").alias("parent_began"), F.max("shard").alias("last"))
              .join(ends, ["depth", "began"], "left"))
    joined = cut_lineage(joined)
    # A node's children look for it in their own shard, so that no node's children meet in one task.
    parents = joined.select((F.col("depth") + 1).alias("depth"), F.col("began").alias("parent_began"),
                            F.explode(F.sequence("began", "last")).alias("shard"), F.col("conv_id").alias("parent"))
    columns = ["shard", "depth", "conv_id", "parent_conv_id", *_SUMS, "parent_began", "ends_sha256"]
    every = nodes.where("began is null").select(*columns).union(
        joined.withColumns({"shard": F.col("began"), "parent_conv_id": F.lit(None).cast("long"),
                            "ends_sha256": F.coalesce("digest", F.lit(NO_CONVERSATIONS))}).select(*columns))
    return (every.join(if_small(parents), ["shard", "depth", "parent_began"], "left")
            .select("conv_id", "depth", F.coalesce("parent", "parent_conv_id").alias("parent_conv_id"), *_SUMS,
                    "ends_sha256"))
