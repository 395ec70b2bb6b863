"""Fingerprints and their links against direct computations."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from pitwall.llm import fingerprints
from pitwall.llm.fingerprints import fingerprint_duplicates, search_keys, text_fingerprint
from tests.llm.conftest import ODD_TEXTS, prose


def _plain(text: str | None) -> int:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    runs = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(r.encode(), seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("stretch", [1, 40, 1 << 20])
def test_fingerprints(monkeypatch, stretch):
    monkeypatch.setattr(fingerprints, "STRETCH", stretch)
    texts = [*(t for t in ODD_TEXTS if t is None or len(t) < 20_000), "a b c", "a b c d", "a  b\n\nc d e ", prose(3, 300)]
    assert [text_fingerprint((t or "").encode()) for t in texts] == [_plain(t) for t in texts]


def test_near_fingerprints_share_a_key():
    pick = np.random.default_rng(1)
    one = pick.integers(0, 1 << 64, 20_000, np.uint64)
    two = one.copy()
    for k in range(len(one)):
        for bit in pick.choice(64, k % 5, replace=False):
            two[k] ^= np.uint64(1 << int(bit))
    (a, rows_a), (b, rows_b) = search_keys(one), search_keys(two)
    both = set(zip(a.tolist(), rows_a.tolist(), strict=True)) & set(zip(b.tolist(), rows_b.tolist(), strict=True))
    assert {row for _, row in both} == set(range(len(one)))
    assert len(a) < 120 * len(one)


def _components(prints: dict[int, int]) -> dict[int, int]:
    root = {k: k for k in prints}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {k: find(k) for k in prints}


@pytest.mark.parametrize("crowd", [1 << 14, 20])
def test_links_connect_what_brute_force_connects(spark, crowd):
    # Made-up fingerprints: chains of small steps, and a crowd around one value.
    pick = random.Random(9)
    prints = [pick.getrandbits(64) for _ in range(150)]
    for _ in range(250):
        now = pick.choice(prints)
        for _ in range(pick.randint(1, 6)):
            now ^= 1 << pick.randrange(64)
        prints.append(now)
    prints += [prints[0] ^ pick.getrandbits(9) << 50 for _ in range(120)]
    by_print = {p - (1 << 64) if p >> 63 else p: p for p in prints}
    expected = _components(by_print)

    def link(batches, size=crowd):
        fingerprints.CROWD = size
        return _link(batches)

    _link, before = fingerprints._link_batches, fingerprints.CROWD
    fingerprints._link_batches = link
    try:
        table = spark.createDataFrame([(k,) for k in by_print], "fingerprint long").repartition(3)
        links = fingerprints.link_fingerprints(table).collect()
    finally:
        fingerprints._link_batches, fingerprints.CROWD = _link, before
    assert all((by_print[r.a] ^ by_print[r.b]).bit_count() <= 4 for r in links)
    root = {k: k for k in by_print}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for r in links:
        low, high = sorted((find(r.a), find(r.b)))
        root[high] = low
    assert {frozenset(k for k in root if find(k) == r) for r in set(map(find, root))} == {
        frozenset(k for k in expected if expected[k] == r) for r in set(expected.values())}


def test_documents(spark, odd_docs, no_docs):
    base = prose(5, 400).split()
    texts = [*ODD_TEXTS, *(" ".join([*base[:k], "other", *base[k + 1:]]) for k in range(0, 400, 8)), None, "\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    prints = {k: text_fingerprint((t or "").encode()) for k, t in enumerate(texts)}
    found = {r.doc_id: r for r in fingerprint_duplicates(docs).collect()}
    assert {k: int(r.fingerprint, 16) for k, r in found.items()} == prints
    assert all(len(r.fingerprint) == 16 for r in found.values())
    assert {k: r.component_id for k, r in found.items()} == _components(prints)
    assert fingerprint_duplicates(odd_docs).count() == odd_docs.count()
    assert fingerprint_duplicates(no_docs).count() == 0
    nameless = fingerprint_duplicates(docs.withColumn("doc_id", F.lit(None).cast("long")))
    assert nameless.where("component_id is null").count() == len(texts)
