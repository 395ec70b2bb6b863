"""Quality, toxicity and language models: brute-force counts and held-out accuracy."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from pitwall.llm import langid, queries
from pitwall.llm.quality import judge_quality, text_statistics, train_quality
from pitwall.llm.toxicity import (
    AIMED, DEFAULT_WEIGHTS, DENIED, GRAMMAR, INSULT, KINDS, MENACE, NEGATION, QUOTED, REPORT, TARGET, THREAT,
    ToxicityModel, score_toxicity, train_toxicity)
from pitwall.llm.trees import BoostedTrees
from tests.llm.conftest import ODD_TEXTS, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _statistics(text):
    words = WORD.findall(text or "")
    runs = list(zip(words, words[1:], words[2:]))
    often = Counter(runs)
    covered = {k + i for k, run in enumerate(runs) if often[run] > 1 for i in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)]


def test_statistics_match_brute_force():
    texts = [*ODD_TEXTS, "a b c a b c a b", "## x | y\nz\n## x | y\n\n", "é É ß\n" * 3]
    counts, _ = text_statistics(pa.array(texts))
    assert counts.tolist() == [_statistics(t) for t in texts]


def test_trees_learn_and_respect_directions():
    pick = np.random.default_rng(4)
    x = pick.random((2000, 2))
    y = ((x[:, 0] < 0.5) ^ (pick.random(2000) < 0.1)).astype(float)
    model = BoostedTrees(np.array([-1, 1])).fit(x, y)
    assert ((model.predict(x) > 0.5) == (x[:, 0] < 0.5)).mean() > 0.95
    line = np.linspace(0, 1, 200)
    for fixed in (0.1, 0.5, 0.9):
        assert (np.diff(model.predict(np.column_stack([line, np.full(200, fixed)]))) <= 1e-12).all()
        assert (np.diff(model.predict(np.column_stack([np.full(200, fixed), line]))) >= -1e-12).all()


def _held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_models_on_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    labels = {r.doc_id: r for r in spark.read.parquet(f"{root}/labels.parquet").collect() if _held_out(r.doc_id)}
    toxic = [r for r in queries.toxicity_scores(spark, root).collect() if r.doc_id in labels]
    assert all(r.held_out for r in toxic)
    assert np.mean([r.predicted == labels[r.doc_id].toxic for r in toxic]) > 0.97
    good = [r for r in queries.quality_verdicts(spark, root).collect() if r.doc_id in labels and not r.base_failed]
    assert np.mean([r.kept == bool(labels[r.doc_id].quality) for r in good]) > 0.97
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang").collect()}
    found = [r for r in queries.document_languages(spark, root).collect() if r.held_out]
    assert np.mean([r.lang_pred == langs[r.doc_id] for r in found]) > 0.97


@pytest.mark.parametrize("symbols, last", [
    ([INSULT], INSULT), ([TARGET, INSULT], AIMED), ([INSULT, TARGET], AIMED), ([THREAT, TARGET], MENACE), ([TARGET, THREAT], THREAT),
    ([TARGET, NEGATION, INSULT], DENIED), ([REPORT, TARGET, INSULT], QUOTED)])
def test_grammar_reads_clauses(symbols, last):
    state = 0
    for symbol in symbols:
        state, wrote, _ = GRAMMAR.step(state, symbol)
    assert wrote == last


def _clause_kinds(symbols):
    """What a clause holds, read off the places of its words."""
    kinds, open_word = set(), None
    for k, symbol in enumerate(symbols):
        if symbol in (INSULT, THREAT):
            if NEGATION in symbols[:k]:
                kinds.add(DENIED)
            elif REPORT in symbols[:k]:
                kinds.add(QUOTED)
            elif symbol == INSULT and TARGET in symbols[:k]:
                kinds.add(AIMED)
                open_word = None
            else:
                kinds.add(symbol)
                open_word = symbol
        elif symbol == TARGET and open_word is not None:
            kinds.add(AIMED if open_word == INSULT else MENACE)
            open_word = None
    return kinds


def test_clauses_match_brute_force():
    # Made-up sentences of grammar words in any order.
    spelled = {"idiot": INSULT, "kill": THREAT, "you": TARGET, "not": NEGATION, "said": REPORT, "table": None}
    pick = np.random.default_rng(2)
    texts = [[list(pick.choice(list(spelled), pick.integers(1, 8))) for _ in range(pick.integers(1, 6))] for _ in range(400)]
    model = ToxicityModel(np.empty(0, np.uint64), DEFAULT_WEIGHTS)
    found = model.features(pa.array([". ".join(" ".join(c) for c in clauses) for clauses in texts]))
    for clauses, row in zip(texts, found, strict=True):
        kinds = Counter(k for c in clauses for k in _clause_kinds([spelled[w] for w in c]))
        assert np.allclose(np.expm1(row[:len(KINDS)]), [kinds[k] for k in KINDS])
    aimed, plain = model.score(pa.array(["I will kill you.", "They kill the process."]))
    assert aimed > 0.5 > plain


def test_forward_sums_all_segmentations():
    model = langid.PieceModel([b"a", b"b", b"ab", b" a"]).fit({"x": np.ones(4)})
    share = dict(zip(sorted([b"a", b"b", b"ab", b" a"], key=lambda p: int(model._hash([p])[0])), model.shares[0], strict=False))
    unknown = model.shares[0, -1]
    # The word's edge counts as a byte: " ab" is " a"+"b", edge+"ab" or edge+"a"+"b".
    exact = share[b" a"] * share[b"b"] + unknown * share[b"ab"] + unknown * share[b"a"] * share[b"b"]
    assert np.isclose(np.exp(model.forward([b"ab"])[0, 0]), exact)


def _all_spellings(model, word):
    """Log probability of a word from plain sums over the piece that ends it, in exact fractions."""
    known = {int(h): k for k, h in enumerate(model.keys)}
    spelled, out = b" " + word, []
    for shares in model.shares:
        sums = [Fraction(1)]
        for end in range(1, len(spelled) + 1):
            total = Fraction(0)
            for length in range(1, end + 1):
                piece = known.get(int(model._hash([spelled[end - length:end]])[0])) if length <= 30 else None
                if piece is not None or length == 1:
                    total += sums[end - length] * Fraction(shares[-1 if piece is None else piece])
            sums.append(total)
        out.append(math.log(sums[-1].numerator) - math.log(sums[-1].denominator))
    return out


def test_long_words_of_several_languages_match_brute_force(monkeypatch):
    monkeypatch.setattr(langid, "BATCH", 3)
    pieces = ["k", "a", "ka", " ka", "lomi", "北", "北京", "京都大", "a" * 25, "é"]
    vocabulary = [p.encode() for p in pieces]
    pick = np.random.default_rng(8)
    model = langid.PieceModel(vocabulary).fit({x: pick.random(len(pieces)) for x in ("x", "y", "z")})
    words = ["ka", "x", "北京都大" * 33, "a" * 300, "kalomié" * 40, "q" * 129, "ka" * 64]
    found = model.forward([w.encode() for w in words])
    for word, row in zip(words, found, strict=True):
        assert np.allclose(row, _all_spellings(model, word.encode()), rtol=1e-9)


def test_every_byte_of_long_words_is_counted():
    model = langid.PieceModel([b"a", b"ab", b" b", b"abcabcabcabcabcabc"])
    words = [b"abc" * 300, b"b", b"ba" * 100]
    found = model.count(words, np.array([2, 5, 1]))
    for piece in (b"a", b"ab", b" b", b"abcabcabcabcabcabc"):
        places = [sum((b" " + w).startswith(piece, k) for k in range(len(w) + 1)) for w in words]
        at = int(np.searchsorted(model.keys, model._hash([piece])[0]))
        assert found[at] == np.dot(places, [2, 5, 1])


def test_odd_rows_and_empty_tables(spark, odd_docs, no_docs, no_labels):
    some = spark.createDataFrame([(k, k % 2, k % 2) for k in range(12)] + [(3, None, None)], "doc_id long, quality int, toxic int")
    for docs, labels, n in ((odd_docs, some, 13), (odd_docs, no_labels, 13), (no_docs, no_labels, 0)):
        verdicts = judge_quality(docs, train_quality(docs, labels)).collect()
        scores = score_toxicity(docs, train_toxicity(docs, labels)).collect()
        found = {r.doc_id: r for r in langid.identify(docs, langid.train_languages(docs)).collect()}
        assert len(verdicts) == len(scores) == n
        assert all(0 <= r.score <= 1 for r in scores)
        assert not any(r.kept for r in verdicts if r.n_words < 50)
        assert all(found[k].lang_pred == "und" and found[k].score == 0 for k in (0, 1, 2) if n)


def test_short_words_and_long_texts_score_alike():
    model = langid.PieceModel([b"k", b"a", b"ka", b" ka"]).fit({"x": np.ones(4), "y": np.array([1, 9, 1, 1.0])})
    one, _ = model.score(pa.array(["ka lo"]))
    many, _ = model.score(pa.array(["ka lo " * 500]))
    assert np.allclose(many, 500 * one)
    assert prose(1, 5) == prose(1, 5)
