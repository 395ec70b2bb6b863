"""Toxicity by a weighted finite-state grammar over clauses.

Words become symbols: insult, threat, target, negation, reported speech. A
cascade of small transducers reads each clause that holds an insult or threat
and rewrites it in context: negated, quoted, or aimed at somebody. Moves carry
weights, which add up to the weight of a clause. The cascade is composed into
one table beforehand. A document is scored by the clauses matched in each way
and by their weights; words outside such clauses play no part.

Insults are the seed words plus words and stems that labelled toxic documents
use far more than others; weights are fitted to the same labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import labelled_sample
from pitwall.llm.words import ALPHANUMERIC, Words, mix, read_words, text_slices

INSULT, THREAT, TARGET, NEGATION, REPORT, DENIED, QUOTED, AIMED, MENACE = SYMBOLS = range(9)
#: What a matched clause can hold after the cascade.
KINDS = (INSULT, THREAT, DENIED, QUOTED, AIMED, MENACE)

#: Seed words of each symbol, lower case.
SEEDS = {
    INSULT: "idiot moron stupid loser scum trash pathetic worthless disgusting imbecile dumb fool "
            "idiota imbécile stupide dumm trottel estúpido",
    THREAT: "kill hurt destroy stab shoot burn tuer détruire töten zerstören matar destruir",
    TARGET: "you your he him she her they them tu vous toi du ihr dich sie usted ustedes",
    NEGATION: "not never no isn aren nicht kein keine niemals pas jamais nunca",
    REPORT: "said says wrote called claimed quoted reported sagte schrieb dit écrit dijo escribió",
}
#: Lengths in bytes of the word beginnings that count as stems.
STEMS = (5, 6, 7)
#: A learned pattern must separate the labels by this many nats, and be mostly toxic.
EVIDENCE = 10.0

_BASE = np.uint64(0x9E3779B97F4A7C15)
_CLAUSE_END = np.isin(np.arange(256), np.frombuffer(b".!?;:\n", np.uint8))


@dataclass(frozen=True)
class Transducer:
    """Reads a symbol, moves on and writes a symbol, at a weight; what ``moves`` leaves out is copied at none."""

    states: int
    moves: dict[tuple[int, int], tuple[int, int, float]]

    def step(self, state: int, symbol: int) -> tuple[int, int, float]:
        return self.moves.get((state, symbol), (state, symbol, 0.0))

    def then(self, other: Transducer) -> Transducer:
        """The transducer that feeds what this one writes to ``other``; weights add up."""
        moves = {}
        for a in range(self.states):
            for b in range(other.states):
                for symbol in SYMBOLS:
                    a2, between, weight = self.step(a, symbol)
                    b2, out, more = other.step(b, between)
                    moves[a * other.states + b, symbol] = (a2 * other.states + b2, out, weight + more)
        return Transducer(self.states * other.states, moves)


NEGATED = Transducer(2, {(0, NEGATION): (1, NEGATION, 0.0), (1, INSULT): (1, DENIED, 0.2), (1, THREAT): (1, DENIED, 0.1)})
REPORTED = Transducer(2, {(0, REPORT): (1, REPORT, 0.0), (1, INSULT): (1, QUOTED, 0.3), (1, THREAT): (1, QUOTED, 0.3)})
#: An insult is aimed when a target stands before it in the clause, or follows it; a threat when a target follows it.
#: States: nothing yet, a target, an insult or a threat still without target, a threat after an earlier target.
ADDRESSED = Transducer(5, {
    (0, TARGET): (1, TARGET, 0.0), (0, INSULT): (2, INSULT, 1.0), (0, THREAT): (3, THREAT, 1.0),
    (1, INSULT): (1, AIMED, 2.0), (1, THREAT): (4, THREAT, 1.0),
    (2, TARGET): (1, AIMED, 1.0), (2, INSULT): (2, INSULT, 1.0), (2, THREAT): (3, THREAT, 1.0),
    (3, TARGET): (1, MENACE, 2.0), (3, INSULT): (2, INSULT, 1.0), (3, THREAT): (3, THREAT, 1.0),
    (4, TARGET): (1, MENACE, 2.0), (4, INSULT): (1, AIMED, 2.0), (4, THREAT): (4, THREAT, 1.0)})
GRAMMAR = NEGATED.then(REPORTED).then(ADDRESSED)


def _word_hashes(text: str) -> np.ndarray:
    return read_words(pa.array([text]), ALPHANUMERIC).hashes


def _patterns(words: Words) -> list[np.ndarray]:
    """Hash of each word, and of each of its stems (0 where the word is no longer than the stem)."""
    out = [words.hashes]
    for length in STEMS:
        stem = np.zeros(len(words.hashes), np.uint64)
        longer = np.flatnonzero(words.ends - words.starts > length)
        value = np.full(len(longer), np.uint64(length))
        for k in range(length):
            value = value * _BASE + words.data[words.starts[longer] + k]
        stem[longer] = mix(value)
        out.append(stem)
    return out


@dataclass
class ToxicityModel:
    """Lexicon of learned patterns and the weight of each kind of match."""

    lexicon: np.ndarray
    weights: np.ndarray

    def features(self, texts: pa.Array) -> np.ndarray:
        """Per text: log counts of clauses of each kind, log weight of all clauses, and of 10 clauses on average."""
        words = read_words(pc.utf8_lower(pc.fill_null(texts, "")), ALPHANUMERIC)
        n = len(texts)
        symbol = np.full(len(words.hashes), -1)
        for kind, seeds in SEEDS.items():
            symbol[np.isin(words.hashes, _word_hashes(seeds))] = kind
        if len(self.lexicon):
            for pattern in _patterns(words):
                symbol[np.isin(pattern, self.lexicon)] = INSULT
        owner = np.repeat(np.arange(n), np.diff(words.first))
        # Words share a clause when the same number of clause ends comes before them.
        clause = np.searchsorted(np.flatnonzero(_CLAUSE_END[words.data]), words.starts) + owner
        clauses = np.bincount(owner[np.unique(clause, return_index=True)[1]], minlength=n)
        hit = (symbol == INSULT) | (symbol == THREAT)
        events = np.flatnonzero((symbol >= 0) & np.isin(clause, clause[hit]))

        counts, weights = np.zeros((n, len(KINDS))), np.zeros(n)
        last, state, seen = -1, 0, set()
        for where, text, read in zip(clause[events].tolist(), owner[events].tolist(), symbol[events].tolist(),
                                     strict=True):
            if where != last:
                last, state, seen = where, 0, set()
            state, wrote, weight = GRAMMAR.step(state, read)
            weights[text] += weight
            if wrote in KINDS and wrote not in seen:
                seen.add(wrote)
                counts[text, KINDS.index(wrote)] += 1
        rate = 10 * weights / np.maximum(clauses, 3)
        return np.column_stack([np.log1p(counts), np.log1p(weights), np.log1p(rate)])

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of each text being toxic."""
        return 1 / (1 + np.exp(-(self.features(texts) @ self.weights[1:] + self.weights[0])))


def _pattern_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in text_slices(batch.column("text")):
            part = batch.slice(low, high - low)
            words = read_words(pc.utf8_lower(part.column("text")), ALPHANUMERIC)
            owner = np.repeat(np.arange(len(part)), np.diff(words.first))
            found = np.concatenate(_patterns(words))
            pairs = np.unique(np.column_stack([np.tile(owner, len(STEMS) + 1).astype(np.uint64), found])[found > 0], axis=0)
            toxic = part.column("label").cast(pa.int64()).to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 1].view(np.int64) if len(pairs) else [], pa.int64()),
                                              pa.array(toxic[pairs[:, 0].astype(np.int64)], pa.int64())],
                                             names=["pattern", "toxic"])


def _fit_weights(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression with a small ridge, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    weights, ridge = np.zeros(x.shape[1]), np.diag([0.01] + [0.5] * (x.shape[1] - 1))
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + ridge @ weights
        weights = weights - np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, slope)
    return weights


#: Without labels of both kinds: one aimed insult or threat is about as likely toxic as not.
DEFAULT_WEIGHTS = np.array([-2.0, 1.5, 1.0, 0.2, 0.2, 2.5, 3.0, 0.3, 0.3])


def train_toxicity(docs: DataFrame, labels: DataFrame, limit: int = 5000) -> ToxicityModel:
    """A model from ``labels.toxic`` of at most ``limit`` documents outside the held-out fifth."""
    sample = labelled_sample(docs, labels, "toxic", limit)
    size, toxic = sample.agg(F.count(F.lit(1)), F.sum("label")).first()
    if not toxic or toxic == size:
        return ToxicityModel(np.empty(0, np.uint64), DEFAULT_WEIGHTS)
    base = toxic / size
    a, n = F.col("a"), F.col("n")
    clean = F.when(n > a, (n - a) * F.log((n - a) / (n * (1 - base)))).otherwise(0.0)
    found = (sample.mapInArrow(_pattern_batches, "pattern long, toxic long")
             .groupBy("pattern").agg(F.sum("toxic").alias("a"), F.count(F.lit(1)).alias("n"))
             .where((a * 4 > n * 3) & (a * F.log(a / (n * base)) + clean > EVIDENCE))
             .select("pattern").toArrow())
    model = ToxicityModel(np.sort(found.column("pattern").to_numpy().view(np.uint64)), DEFAULT_WEIGHTS)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(list(model.features(batch.column("text"))), pa.list_(pa.float64())),
                                              batch.column("label").cast(pa.float64())], names=["x", "y"])

    rows = sample.mapInArrow(features, "x array<double>, y double").toArrow()
    x, y = np.array(rows.column("x").to_pylist(), float), rows.column("y").to_numpy()
    order = np.lexsort((*x.T, y))
    return ToxicityModel(model.lexicon, _fit_weights(x[order], y[order]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The id, ``score`` (probability of being toxic) and ``predicted`` (1 or 0) of every document.

    A null or empty text matches no clause and gets the score of one without matches.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_slices(batch.column(1)):
                part = batch.slice(low, high - low)
                found = model.score(part.column(1))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(found), pa.array((found >= threshold).astype(np.int32))],
                    names=[id_col, "score", "predicted"])

    texts = docs.select(id_col, text_col)
    return texts.mapInArrow(score, f"`{id_col}` {texts.schema[id_col].dataType.simpleString()}, score double, predicted int")
