"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from pitwall.llm.components import connected_components
from pitwall.llm.exact_dedup import content_sort
from pitwall.llm.near_dedup import near_duplicates, sketch
from tests.llm.conftest import ODD_TEXTS, prose


def _lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_exact_copies_match_brute_force(spark):
    texts = ["Same É", "same É", "same é", None, "", prose(3, 50)] + ["often"] * 40
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for keep, best in (("smallest", min), ("largest", max)):
        found = {r.doc_id: r for r in content_sort(docs, keep).collect()}
        for k, text in enumerate(texts):
            same = [i for i, t in enumerate(texts) if _lower(t) == _lower(text)]
            assert (found[k].keep_id, found[k].group_size, found[k].kept) == (best(same), len(same), k == best(same))
            assert found[k].text_sha256 == hashlib.sha256(_lower(text).encode()).hexdigest()


def test_texts_of_one_digest_are_told_apart_in_full(spark, monkeypatch):
    # A made-up digest that all texts share: only full comparisons can tell them apart.
    monkeypatch.setattr("pitwall.llm.exact_dedup.F.sha2", lambda column, bits: F.lit("same"))
    texts = ["often"] * 60 + ["rare", "half"] * 30 + ["once"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in content_sort(docs).collect():
        assert (row.keep_id, row.group_size) == (texts.index(row.text), texts.count(row.text))
        assert row.kept == (row.doc_id == row.keep_id)


def test_exact_copies_keep_one_row_and_all_columns(odd_docs, no_docs):
    kept = content_sort(odd_docs).where("kept")
    assert kept.count() == len({_lower(t) for t in ODD_TEXTS})
    assert set(odd_docs.columns) <= set(kept.columns)
    assert content_sort(no_docs).count() == 0


def _components(texts, percent=75):
    """Components by comparing all pairs of shingle sets."""
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return root, [len(s) for s in sets]


def _edited(words, edits, pick):
    out = list(words)
    for _ in range(edits):
        out[pick.randrange(len(out))] = f"new{pick.random()}"
    return " ".join(out)


def test_near_copies_match_brute_force(spark):
    pick = random.Random(5)
    texts = [None, "", "few words", "Few  words", "few words more"]
    for group in range(6):
        words = prose(10 + group, 150).split()
        texts += [_edited(words, pick.randrange(9), pick) for _ in range(12)]
    pick.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    root, sizes = _components(texts)
    for row in near_duplicates(docs).collect():
        assert (row.component_id, row.n_shingles) == (root[row.doc_id], sizes[row.doc_id])
        assert row.kept == (row.doc_id == row.component_id)


def test_near_copies_of_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("pitwall.llm.near_dedup.BLOCK_SHINGLES", 400)
    pick, words = random.Random(6), prose(40, 100).split()
    texts = [_edited(words, 1 + k % 4, pick) for k in range(25)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    root, _ = _components(texts)
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == dict(enumerate(root))


def test_links_of_all_texts_of_a_repeated_id_count(spark):
    one, two = prose(50, 80), prose(51, 80)
    rows = [(5, one), (5, two), (7, one + " end"), (8, two + " end"), (9, prose(52, 80))]
    for order in (rows, rows[::-1]):
        found = near_duplicates(spark.createDataFrame(order, "doc_id long, text string")).collect()
        assert sorted((r.doc_id, r.component_id) for r in found) == [(5, 5), (5, 5), (7, 5), (8, 5), (9, 9)]


def test_near_copies_of_odd_rows(odd_docs, no_docs):
    found = near_duplicates(odd_docs).collect()
    assert len(found) == len(ODD_TEXTS) + 1
    by_id = {r.doc_id: r for r in found}
    assert [by_id[k].component_id for k in (0, 1, 2, 9, 10, 11)] == [0, 1, 2, 9, 9, 9]
    assert near_duplicates(no_docs).count() == 0


def test_sketches_estimate_similarity_and_always_fill():
    values = np.random.default_rng(3).integers(0, 2**63, 1500).astype(np.uint64)
    for share in (0.5, 0.8):
        n = int(1000 * share)
        a, b = np.sort(values[:1000]), np.sort(values[1000 - n:2000 - n])
        exact = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        assert abs((sketch(a, 2048) == sketch(b, 2048)).mean() - exact) < 0.05
    assert len(np.unique(sketch(values[:1], 64))) == 64


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {**{k: 0 for k in range(1, 41)}, **{k: 100 for k in range(101, 160)}}
