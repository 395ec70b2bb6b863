"""Quality rules: document statistics, fixed limits, and boosted trees trained on labels.

Two limits hold for every corpus: too few words, and too much repetition. What
passes them is judged by trees over the statistics. More symbols, repetition,
capitals, exclamation marks or repeated lines can only lower the verdict, so
the model does not learn to like junk from a chance run of labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitwall.llm.common import labelled_sample
from pitwall.llm.trees import BoostedTrees
from pitwall.llm.words import grams, mix, read_words, text_slices

#: Each feature with the way quality may move as it grows: -1 only down, 0 freely.
FEATURES = {"symbols_per_word": -1, "pipes_per_word": -1, "repeated_share": -1, "repeated_lines": -1,
            "capitals": -1, "exclamations_per_word": -1, "digits": 0, "characters_per_word": 0,
            "distinct_words": 0, "stops_per_word": 0, "log_words": 0}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CAPITALS = np.isin(np.arange(256), np.arange(0x41, 0x5B))
_DIGITS = np.isin(np.arange(256), np.arange(0x30, 0x3A))


def _repeated_lines(text: str | None) -> int:
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def _distinct(hashes: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of each text, and for every value whether its text has it more than once."""
    key, back, count = np.unique(mix(hashes ^ mix(owner.astype(np.uint64) + np.uint64(1))),
                                 return_inverse=True, return_counts=True)
    first = np.empty(len(key), np.int64)
    first[back] = owner
    return np.bincount(first, minlength=n), count[back] > 1


def text_statistics(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Counts (columns ``COUNTS``) and features (columns ``FEATURES``) of every text, null as empty."""
    counts, features = [np.empty((0, len(COUNTS)), np.int64)], [np.empty((0, len(FEATURES)))]
    for low, high in text_slices(texts):
        part = texts.slice(low, high - low)
        words, n = read_words(part), high - low
        n_words = np.diff(words.first)
        owner = np.repeat(np.arange(n), n_words)
        sizes = np.array([len((x.as_py() or "").encode()) for x in part], np.int64)
        byte_owner = np.repeat(np.arange(n), sizes)

        def count(mask, byte_owner=byte_owner, n=n):
            return np.bincount(byte_owner[mask], minlength=n)

        data = words.data
        points = (data & 0xC0) != 0x80
        blanks = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        chars = count(points & ~blanks)
        symbols = count(_SYMBOLS[data])
        distinct, _ = _distinct(words.hashes, owner, n)

        windows = grams(words.hashes, 3)
        whole = np.flatnonzero(owner[:len(windows)] == owner[2:2 + len(windows)]) if len(windows) else []
        covered = np.zeros(len(owner) + 3, bool)
        if len(whole):
            _, again = _distinct(windows[whole], owner[whole], n)
            for k in range(3):
                covered[whole[again] + k] = True
        repeated = np.bincount(owner[covered[:len(owner)]], minlength=n)
        lines = np.array([_repeated_lines(x.as_py()) for x in part], np.int64)

        per = np.maximum(n_words, 1)
        counts.append(np.column_stack([n_words, chars, symbols, lines, repeated]))
        features.append(np.column_stack([
            symbols / per, count(data == ord("|")) / per, repeated / per, lines / (lines + 1),
            count(_CAPITALS[data]) / np.maximum(chars, 1), count(data == ord("!")) / per,
            count(_DIGITS[data]) / np.maximum(chars, 1), chars / per, distinct / per,
            count(data == ord(".")) / per, np.log1p(n_words)]))
    return np.concatenate(counts), np.concatenate(features)


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, features = text_statistics(batch.column("text"))
        lists = pa.FixedSizeListArray.from_arrays(pa.array(features.ravel()), len(FEATURES))
        yield pa.RecordBatch.from_arrays(
            [lists.cast(pa.list_(pa.float64())), batch.column("label").cast(pa.float64())], names=["x", "y"])


def train_quality(docs: DataFrame, labels: DataFrame, limit: int = 5000) -> BoostedTrees:
    """Trees fitted to ``labels.quality`` (1 good) of at most ``limit`` documents.

    Spark computes the statistics; only they reach the driver. Without labels
    the model keeps every document.
    """
    sample = labelled_sample(docs, labels, "quality", limit)
    rows = sample.mapInArrow(_feature_batches, "x array<double>, y double").toArrow()
    x = np.array(rows.column("x").to_pylist(), float).reshape(-1, len(FEATURES))
    y = rows.column("y").to_numpy()
    order = np.lexsort((*x.T, y))
    return BoostedTrees(np.array(list(FEATURES.values()))).fit(x[order], y[order])


def judge_quality(docs: DataFrame, model: BoostedTrees, threshold: float = 0.5,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics and verdict of every document.

    Returns the id, the ``COUNTS``, ``base_failed`` (under 50 words, or more
    than half of the words in repeated three-word runs), ``score`` (probability
    of good quality) and ``kept``. A null text has no words and fails.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, features = text_statistics(batch.column(1))
            n_words, repeated = counts[:, 0], counts[:, -1]
            failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * n_words)
            score = model.predict(features)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, counts.T), pa.array(failed), pa.array(score),
                 pa.array(~failed & (score >= threshold))],
                names=[id_col, *COUNTS, "base_failed", "score", "kept"])

    texts = docs.select(id_col, text_col)
    kind = texts.schema[id_col].dataType.simpleString()
    longs = ", ".join(f"{c} long" for c in COUNTS)
    return texts.mapInArrow(judge, f"`{id_col}` {kind}, {longs}, base_failed boolean, score double, kept boolean")


def keep_good(docs: DataFrame, model: BoostedTrees, threshold: float = 0.5) -> DataFrame:
    """The documents of good quality, with all columns, in one pass without a shuffle."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, features = text_statistics(batch.column("text"))
            n_words, repeated = counts[:, 0], counts[:, -1]
            good = (n_words >= MIN_WORDS) & (100 * repeated <= MAX_REPEAT_PERCENT * n_words)
            yield batch.filter(pa.array(good & (model.predict(features) >= threshold)))

    return docs.mapInArrow(keep, docs.schema)
