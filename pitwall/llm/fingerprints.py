"""Near duplicates by fingerprints a few bits apart, found through a Golay code.

A fingerprint has a bit per hash bit of the text's word runs: the value that
most of them have. Alike texts have fingerprints that differ in few bits.

To find fingerprints up to four bits apart, each is read as three segments.
The binary Golay code has exactly one code word within three bits of any 23-bit
word, so a segment and all its one-bit neighbours decode to one code word or
six; two segments up to two bits apart always share one. Four differing bits
over three segments leave either one segment equal and another within two bits,
or two segments with one differing bit each (so that half of each is equal) and
the third within two. Keys are made of such equal parts and a code word. Whatever
shares a key is compared in full.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, combinations, permutations, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import LOWER, UPPER, cut_lineage
from pitwall.llm.components import connected_components

SHINGLE, SEED = 4, 42
#: Differing bits of linked fingerprints. The keys are made for this number.
DISTANCE = 4
#: Texts are read in stretches of about this many bytes.
STRETCH = 1 << 20
#: Segments of a fingerprint, as (lowest bit, width).
SEGMENTS = ((0, 21), (21, 21), (42, 22))
HALF = 11
GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
#: Up to so many fingerprints with one key are compared with each other; beyond, see ``_meeting_points``.
CROWD = 1 << 14

_FOLD = bytes.maketrans(UPPER.encode(), LOWER.encode())
_SPACE = re.compile(rb"[ \t-\r]")


def text_fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """Fingerprint of a UTF-8 text; 0 if it has no word.

    Words lie between ASCII white space, A-Z count as a-z. A text of fewer
    words than a run needs is one run.
    """
    ones, runs, carried, at = np.zeros(64, np.int64), 0, [], 0
    while at < len(text):
        space = _SPACE.search(text, at + STRETCH)
        end = space.end() if space else len(text)
        words = carried + text[at:end].translate(_FOLD).split()
        at = end
        if len(words) < shingle and at < len(text):
            carried = words
            continue
        if not words or (runs and len(words) < shingle):
            break
        joined = b" ".join(words)
        starts = [0, *accumulate(len(w) + 1 for w in words)]
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b - 1], SEED)
                           for a, b in zip(starts, starts[min(shingle, len(words)):])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        runs += len(hashes)
        carried = words[1 - shingle:]
    return int.from_bytes(np.packbits(2 * ones > runs, bitorder="little").tobytes(), "little")


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([text_fingerprint(t.as_buffer().to_pybytes()) if t.is_valid else 0 for t in batch.column(1)], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["id", "fingerprint"])


@lru_cache(maxsize=1)
def _code_words() -> np.ndarray:
    """Number of the code word within three bits of every 23-bit word."""
    numbers = np.arange(1 << 12)
    words = np.zeros_like(numbers)
    for bit in range(12):
        words ^= np.where(numbers >> bit & 1, GENERATOR << bit, 0)
    nearest = np.empty(1 << 23, np.int16)
    for size in range(4):
        for bits in combinations(range(23), size):
            nearest[words ^ sum(1 << b for b in bits)] = numbers
    return nearest


def _decoded(segment: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Code words of each segment and its one-bit neighbours, and which of them are not repeats."""
    flips = np.array([0, *(1 << b for b in range(width))])
    found = np.sort(_code_words()[segment[:, None] ^ flips].astype(np.int64), axis=1)
    return found, np.diff(found, axis=1, prepend=-1) != 0


def search_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(keys, rows)``: any two fingerprints up to four bits apart share a key; about 100 keys for each."""
    parts = [(fingerprints >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64) for low, width in SEGMENTS]
    decoded = [_decoded(part, width) for part, (_, width) in zip(parts, SEGMENTS, strict=True)]
    halves = [(part & (1 << HALF) - 1, part >> HALF) for part in parts]
    equal = [(part, third) for part, third in permutations(range(3), 2)]
    tagged = [(parts[part], third) for part, third in equal]
    for third in range(3):
        one, two = (k for k in range(3) if k != third)
        tagged += [(halves[one][a] << HALF | halves[two][b], third) for a, b in product((0, 1), repeat=2)]
    keys, rows = [], []
    for tag, (exact, third) in enumerate(tagged):
        words, distinct = decoded[third]
        keys.append(((tag << 2 * HALF | exact)[:, None] << 12 | words)[distinct])
        rows.append(np.nonzero(distinct)[0])
    return np.concatenate(keys), np.concatenate(rows)


def _key_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            prints = batch.column(0).to_numpy()[at:at + 2000]
            keys, rows = search_keys(prints.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[rows])], names=["key", "fingerprint"])


def _near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= DISTANCE


def _span(prints: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that connect what is linked among ``prints``, one for each but the first of a component."""
    a, b = [], []
    left = prints
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = _near(left, one)
            if near.any():
                found, left = left[near], left[~near]
                reached += found.tolist()
                a.append(np.full(len(found), one, np.uint64))
                b.append(found)
    return a, b


def _link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among fingerprints that share a key, from rows sorted by key.

    Members of a crowd too large to compare come out on their own, with no
    partner. At most one crowd's rows are held at a time.
    """
    held, crowd = (np.empty(0, np.int64), np.empty(0, np.uint64)), None
    batches = iter(batches)
    while True:
        batch = next(batches, None)
        keys, prints = held
        if batch is not None:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
        a, b, alone = [], [], []
        if crowd is not None:
            more = keys == crowd
            alone.append(prints[more])
            keys, prints = keys[~more], prints[~more]
        cuts = np.flatnonzero(np.diff(keys, prepend=-1, append=-1))
        open_at = cuts[-2] if batch is not None and len(keys) else len(keys)
        if len(keys) - open_at > CROWD:
            crowd = keys[-1]
            alone.append(prints[open_at:])
            held = (keys[:0], prints[:0])
        else:
            held = (keys[open_at:], prints[open_at:])
        keys, prints = keys[:open_at], prints[:open_at]
        cuts = cuts[cuts <= open_at]
        sizes = np.diff(cuts)
        small = np.repeat(sizes <= 8, sizes)
        for step in range(1, 8):  # runs of up to eight: every pair, by their distance in the sorted rows
            linked = (keys[step:] == keys[:-step]) & small[step:] & _near(prints[step:], prints[:-step])
            a.append(prints[:-step][linked])
            b.append(prints[step:][linked])
        for k in np.flatnonzero(sizes > 8):
            run = prints[cuts[k]:cuts[k + 1]]
            if len(run) > CROWD:
                alone.append(run)
            else:
                one, two = _span(run)
                a += one
                b += two
        linked, single = np.concatenate(a), np.concatenate([np.empty(0, np.uint64), *alone])
        partner = np.concatenate([np.empty(0, np.uint64), *b, np.zeros(len(single), np.uint64)]).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([linked, single]).view(np.int64)),
             pa.array(partner, mask=np.arange(len(partner)) >= len(linked))], names=["a", "b"])
        if batch is None:
            return


def _meeting_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every value within two bits of each fingerprint."""
    flips = np.array([sum(1 << b for b in bits) for size in range(DISTANCE // 2 + 1) for bits in combinations(range(64), size)],
                     np.uint64)
    for batch in batches:
        for at in range(0, batch.num_rows, 100):
            prints = batch.column(0).to_numpy()[at:at + 100]
            points = (prints.view(np.uint64)[:, None] ^ flips).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(points.view(np.int64)), pa.array(np.repeat(prints, len(flips)))],
                                             names=["point", "fingerprint"])


def _crowd_links(crowds: DataFrame) -> DataFrame:
    """Links among the fingerprints of crowds, in time proportional to their number.

    Two of them are up to four bits apart exactly if some value lies within two
    bits of both; all that meet at one value are linked. No value has more than
    2,081 fingerprints within two bits.
    """
    met = (crowds.mapInArrow(_meeting_points, "point long, fingerprint long")
           .groupBy("point").agg(F.sort_array(F.collect_set("fingerprint")).alias("met")).where(F.size("met") > 1))
    return met.select(F.element_at("met", 1).alias("a"), F.explode(F.slice("met", 2, F.size("met"))).alias("b")).distinct()


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """``(a, b)``: links that connect all of ``prints (fingerprint)`` up to four bits apart, directly or in steps."""
    found = cut_lineage(prints.distinct().mapInArrow(_key_batches, "key long, fingerprint long")
                        .repartition("key").sortWithinPartitions("key")
                        .mapInArrow(_link_batches, "a long, b long").distinct())
    crowds = found.where("b is null").select(F.col("a").alias("fingerprint"))
    return found.where("b is not null").union(_crowd_links(crowds))


def fingerprint_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with its text's ``fingerprint`` and its ``component_id``.

    ``fingerprint`` has 16 hex digits. ``component_id`` is the smallest id
    reachable over fingerprints up to four bits apart, its own included. Texts
    without a word, null ones too, have fingerprint 0, which is linked like any
    other. Rows that share an id are each returned; one without an id takes the
    component of its text but stands for none.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    marked = cut_lineage(texts.mapInArrow(_fingerprint_batches, f"id {kind}, fingerprint long"))
    classes = cut_lineage(marked.groupBy("fingerprint").agg(F.min("id").alias("least")))
    roots = connected_components(link_fingerprints(classes.select("fingerprint"))).withColumnRenamed("node", "fingerprint")
    linked = cut_lineage(classes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")))
    least = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    named = linked.join(least, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
