"""Near duplicates: fast similarity sketches, banding, and checks on the full sets.

A document is the set of its distinct five-word shingles, lower-cased A-Z.
Two documents are linked when the Jaccard similarity of their sets reaches
the threshold; a component is what links connect.

1. One pass over the texts sketches every set. Rounds of hashed bin placement
   throw all shingles into the sketch's coordinates until each holds a value;
   from a fixed round on, one coordinate is filled per round, so even a single
   shingle fills the sketch (Dahlgaard, Knudsen and Thorup, 2017).
2. Documents with equal sets are one class, represented by its smallest id.
3. Bands of coordinates are buckets. Each representative points at the
   smallest one in its bucket, never at all others; what hangs together that
   way is a group of candidates. With 8 coordinates in each of 72 bands, a
   pair at similarity 0.75 shares a bucket with probability 0.9995, at 0.8
   with 0.999998.
4. Within a group, full sets are compared. The comparison goes through the
   shingles that members share, and only documents outside the largest
   component found so far need it, so a group of thousands of copies costs few
   comparisons per member. Groups too large for one task are dealt into
   blocks, and each pair of blocks is compared in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import cut_lineage
from pitwall.llm.components import connected_components, with_key_total
from pitwall.llm.words import grams, mix, read_words, text_slices

SHINGLE = 5
BANDS, ROWS = 72, 8
#: Shingles of a group that one task compares; a larger group is dealt into blocks.
BLOCK_SHINGLES = 2_000_000

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_SKETCH = "id long, n_shingles long, set_a long, set_b long, bands array<long>"
_LINKS = "a long, b long"


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The set of each text as sorted 64-bit shingle hashes, empty for a text without words.

    A text of fewer words than a shingle has its whole sequence as one.
    """
    for low, high in text_slices(texts):
        words = read_words(texts.slice(low, high - low), fold=True)
        whole = grams(words.hashes, SHINGLE)
        for start, stop in zip(words.first[:-1], words.first[1:], strict=True):
            if stop - start >= SHINGLE:
                yield np.unique(whole[start:stop - SHINGLE + 1])
            else:
                yield grams(words.hashes[start:stop], max(1, stop - start))


def sketch(shingles: np.ndarray, width: int) -> np.ndarray:
    """``width`` coordinates that agree between two sets with probability of their similarity.

    A coordinate holds the smallest value placed in it, and values of earlier
    rounds are smaller than those of later ones. Several rounds are drawn at
    once; rounds after the last empty coordinate change nothing.
    """
    filled, done = np.full(width, _EMPTY), 0
    while done < 2 * width and (filled == _EMPTY).any():
        rounds = np.arange(done, min(2 * width, done + max(1, 5 * width // len(shingles))), dtype=np.uint64)
        drawn = mix(shingles[None, :] ^ mix(rounds + np.uint64(1))[:, None])
        bins = ((drawn >> np.uint64(32)) * np.uint64(width)) >> np.uint64(32)
        bins = np.where(rounds[:, None] < width, bins, rounds[:, None] - np.uint64(width))
        values = (rounds[:, None] << np.uint64(32)) | (drawn & np.uint64(0xFFFFFFFF))
        np.minimum.at(filled, bins.ravel().astype(np.int64), values.ravel())
        done += len(rounds)
    return filled


def _bands(shingles: np.ndarray) -> np.ndarray:
    rows = sketch(shingles, BANDS * ROWS).reshape(BANDS, ROWS)
    out = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS):
        out = mix(out ^ mix(rows[:, k]))
    return out.view(np.int64)


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    none = np.empty(0, np.int64)
    for batch in batches:
        sizes, a, b, bands = [], [], [], []
        for found in shingle_sets(batch.column(1)):
            sizes.append(len(found))
            a.append(np.add.reduce(mix(found)).astype(np.uint64))
            b.append(np.add.reduce(mix(found ^ np.uint64(0x5851F42D4C957F2D))).astype(np.uint64))
            bands.append(_bands(found) if len(found) else none)
        ends = np.cumsum([0, *map(len, bands)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array(sizes, pa.int64()),
            pa.array(np.array(a, np.uint64).view(np.int64)), pa.array(np.array(b, np.uint64).view(np.int64)),
            pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([none, *bands])))],
            names=["id", "n_shingles", "set_a", "set_b", "bands"])


def link_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Label of each set: the smallest id that links at or above ``percent`` connect it to."""
    order = np.argsort(ids, kind="stable")
    sizes = np.array([len(sets[i]) for i in order], np.int64)
    owners = np.repeat(np.arange(len(order)), sizes)
    _, shingle, count = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True,
                                  return_counts=True)
    shared = count[shingle] > 1
    owners, shingle = owners[shared], shingle[shared]
    by_shingle = np.argsort(shingle, kind="stable")
    postings = owners[by_shingle]
    ends = np.cumsum(np.bincount(shingle, minlength=len(count)))
    own_end = np.cumsum(np.bincount(owners, minlength=len(order)))

    labels = np.arange(len(order))
    waiting = np.ones(len(order), bool)
    weight = np.bincount(owners, weights=count[shingle], minlength=len(order)) / np.maximum(sizes, 1)
    hubs = iter(np.argsort(-weight, kind="stable")[:8])
    while True:
        # A link between two components has an end outside the largest one.
        largest = np.bincount(labels).argmax()
        outside = np.flatnonzero(waiting & (labels != largest))
        if not len(outside):
            break
        at = next((h for h in hubs if waiting[h]), outside[0])
        waiting[at] = False
        mine = shingle[own_end[at - 1] if at else 0:own_end[at]]
        lengths = count[mine]
        if not len(mine):
            continue
        heads = np.cumsum(lengths) - lengths
        found = postings[np.arange(lengths.sum()) - np.repeat(heads - (ends[mine] - lengths), lengths)]
        both = np.bincount(found, minlength=len(order))
        linked = 100 * both >= percent * (sizes + sizes[at] - both)
        linked[at] = True
        joined = np.unique(labels[linked])
        if len(joined) > 1:
            labels[np.isin(labels, joined)] = joined[0]
    out = np.empty(len(order), ids.dtype)
    out[order] = ids[order][labels]
    return out


def _link_group(percent: int):
    def link(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids = group.column("id").to_numpy()
        sets = [s for chunk in group.column("text").chunks for s in shingle_sets(chunk)]
        labels = link_sets(ids, sets, percent)
        found = labels != ids
        return pa.table({"a": ids[found], "b": labels[found]})
    return link


def _candidate_groups(classes: DataFrame) -> DataFrame:
    """``(id, candidates, blocks)`` of every representative that shares a bucket with another."""
    buckets = classes.select("id", F.explode("bands").alias("bucket"))
    least = (buckets.groupBy("bucket").agg(F.min("id").alias("b"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").drop("n"))
    pointers = buckets.join(least, "bucket").where("id != b").select(F.col("id").alias("a"), "b").distinct()
    roots = connected_components(pointers)
    members = roots.select(F.col("node").alias("id"), F.col("root").alias("candidates"))
    members = members.union(roots.select(F.col("root").alias("id"), F.col("root")).distinct())
    sizes = classes.groupBy("id").agg(F.sum("n_shingles").alias("n_shingles"))
    members = cut_lineage(members.join(sizes, "id"))
    blocks = F.ceil(F.col("total") / F.lit(BLOCK_SHINGLES)).cast("int").alias("blocks")
    return with_key_total(members, "candidates", "id", F.sum, "n_shingles", "total").select("id", "candidates", blocks)


def near_duplicates(docs: DataFrame, percent: int = 75, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Component of every document: ``id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id reachable over links of ``percent`` or
    more; ``kept`` is true for the document that has it. A text that is null or
    has no word has no shingle and is linked with nothing. Ids are integers.
    Rows that share an id are each returned, and the links of all their texts
    count; one without an id takes the component of its text but stands for
    none.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = cut_lineage(texts.mapInArrow(_sketch_batches, _SKETCH))
    filled = sketches.where("n_shingles > 0 and id is not null")
    first = F.min(F.struct("id", "n_shingles", "bands")).alias("first")
    classes = cut_lineage(filled.groupBy("set_a", "set_b").agg(first).select("set_a", "set_b", "first.*"))

    groups = _candidate_groups(classes)
    members = groups.join(texts, "id").distinct()
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    paired = (members.withColumn("block", block)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("candidates", F.least("block", "other").alias("low"),
                      F.greatest("block", "other").alias("high"), "id", "text"))
    links = paired.groupBy("candidates", "low", "high").applyInArrow(_link_group(percent), _LINKS)
    roots = connected_components(links)

    named = (classes.select("set_a", "set_b", F.col("id").alias("node")).join(roots, "node", "left")
             .select("set_a", "set_b", F.coalesce("root", "node").alias("component_id")))
    component = F.coalesce("component_id", "id")
    return (sketches.drop("bands").join(named, ["set_a", "set_b"], "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("n_shingles") > 0, component).otherwise(F.col("id")).alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))
