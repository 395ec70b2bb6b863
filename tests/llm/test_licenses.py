"""License passages against a scan that compares all word runs with all templates."""

from __future__ import annotations

import random
import re

import pytest

from pitwall.llm.licenses import COVERED, LONG, SLACK, TEMPLATES, scan_licenses
from tests.llm.conftest import prose


def _runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
    return [tuple(words[k:k + LONG]) for k in range(len(words) - LONG + 1)]


def _passages(text):
    """Label and coverage of every template found in ``text``, from all chains of matching runs."""
    out = {}
    for label, template in TEMPLATES.items():
        runs = _runs(template)
        found = sorted((place, word) for word, run in enumerate(_runs(text)) for place, own in enumerate(runs)
                       if own == run)
        chains = []
        for place, word in found:
            before = [n for p, w, n in chains if p < place and w < word and abs((w - p) - (word - place)) <= SLACK]
            chains.append((place, word, 1 + max(before, default=0)))
        best = max((n for _, _, n in chains), default=0) / len(runs)
        if best >= COVERED:
            out[label] = best
    return out


def _altered(label, pick):
    """A made-up variant of a template: words put in, left out, or parts in another order."""
    words = TEMPLATES[label].split()
    for _ in range(pick.randrange(8)):
        at = pick.randrange(len(words))
        words[at:at + pick.randrange(3)] = ["changed"] * pick.randrange(4)
    if pick.random() < 0.4:
        size = pick.randrange(6, 20)
        parts = [words[k:k + size] for k in range(0, len(words), size)]
        pick.shuffle(parts)
        words = sum(parts, [])
    return " ".join(words)


def test_passages_match_a_full_comparison(spark):
    pick = random.Random(8)
    texts = [f"{prose(k, 20)} {_altered(label, pick)} {prose(k + 100, 20)}" for k, label in enumerate([*TEMPLATES] * 8)]
    found = {r.doc_id: r for r in scan_licenses(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    expected = [_passages(text) for text in texts]
    assert 0.2 < sum(map(bool, expected)) / len(expected) < 1
    for k, passages in enumerate(expected):
        labels = set(found[k].labels.split(",")) - {"", *found[k].base_labels.split(",")}
        assert labels == set(passages)
        if passages and not found[k].n_base:
            assert found[k].score == pytest.approx(max(passages.values()))


def test_whole_templates_are_found_and_repeated_phrases_are_not(spark):
    texts = [*TEMPLATES.values(), "permission is hereby granted free " * 60]
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: r for r in rows}
    for k, label in enumerate(TEMPLATES):
        assert label in found[k].labels.split(",") and found[k].score == 1.0
    assert (found[len(TEMPLATES)].labels, found[len(TEMPLATES)].score) == ("", 0.0)
