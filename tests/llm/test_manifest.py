"""The manifest against a direct computation with hashlib."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from pitwall.llm.manifest import build_manifest, folded_root, proof_digest, prove
from tests.llm.conftest import prose


def _h(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row) -> str:
    def field(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"
    return _h("".join(field(row[c]) for c in ("doc_id", "source", "lang", "n_chars", "text")))


def _paths(digests: list[str]) -> tuple[str, list[list[str]]]:
    """Root of the digests and, for each of them, the siblings of every level as (before, after)."""
    paths: list[list] = [[] for _ in digests]
    held = [[k] for k in range(len(digests))]
    while len(digests) > 1:
        runs = range(0, len(digests), 8)
        for at in runs:
            for k in range(at, min(at + 8, len(digests))):
                for leaf in held[k]:
                    paths[leaf].append(("".join(digests[at:k]), "".join(digests[k + 1:at + 8])))
        held = [sum(held[at:at + 8], []) for at in runs]
        digests = [_h("".join(digests[at:at + 8])) for at in runs]
    return digests[0], paths


def _expected(rows) -> tuple[str, dict]:
    groups: dict = {}
    for r in rows:
        groups.setdefault(r["lang"], []).append(r)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    ordered = {g: sorted(((r["doc_id"], _leaf(r)) for r in groups[g])) for g in names}
    trees = {g: _paths([leaf for _, leaf in ordered[g]]) for g in names}
    root, tops = _paths([trees[g][0] for g in names])
    found = {}
    for g, top in zip(names, tops, strict=True):
        for (doc, leaf), path in zip(ordered[g], trees[g][1], strict=True):
            found.setdefault(doc, []).append((leaf, trees[g][0], _h("".join(b + a for b, a in [*path, *top]))))
    return root, found


def _check(spark, docs):
    rows = [r.asDict() for r in docs.collect()]
    root, expected = _expected(rows)
    manifest = build_manifest(docs)
    assert manifest.root == root
    found = prove(manifest, manifest.leaves).select(
        "doc_id", "leaf", "subroot", proof_digest().alias("proof"), folded_root("leaf").alias("same"),
        folded_root(F.sha2("leaf", 256)).alias("other")).collect()
    assert len(found) == len(rows)
    got: dict = {}
    for r in found:
        assert r.same == root != r.other
        got.setdefault(r.doc_id, []).append((r.leaf, r.subroot, r.proof))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in expected.items()}


def test_proofs_equal_a_direct_computation(spark, odd_docs):
    sizes = {"en": 75, None: 9, "é": 8, "z": 1, "Z": 65}
    rows = [(k * 7 % 1000, prose(k, k % 30), lang, None if k % 5 else f"s{k}", k)
            for lang, n in sizes.items() for k in range(n)]
    rows = [(k, *r[1:]) for k, r in enumerate(rows)]
    _check(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
           .repartition(5))
    _check(spark, odd_docs)


def test_one_row_and_none(spark, no_docs):
    one = spark.createDataFrame([(1, None, None, None, None)], "doc_id long, text string, lang string, source string, n_chars long")
    manifest = build_manifest(one)
    assert manifest.root == _leaf({"doc_id": 1, "text": None, "lang": None, "source": None, "n_chars": None})
    assert prove(manifest, manifest.leaves).select(folded_root("leaf")).first()[0] == manifest.root
    nothing = build_manifest(no_docs)
    assert nothing.root is None
    assert prove(nothing, nothing.leaves).count() == 0


def test_only_the_leaves_asked_for_are_proved(spark):
    docs = spark.range(600).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.lit("t").alias("text"),
                                   F.lit("s").alias("source"), F.lit(1).alias("n_chars"))
    manifest = build_manifest(docs)
    asked = prove(manifest, manifest.leaves.where("doc_id in (0, 77, 599)"))
    assert sorted((r.doc_id, r.root) for r in asked.select("doc_id", folded_root("leaf").alias("root")).collect()) == [
        (0, manifest.root), (77, manifest.root), (599, manifest.root)]
