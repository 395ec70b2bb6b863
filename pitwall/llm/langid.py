"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability is the sum over all ways of spelling it with pieces, found
by the forward algorithm; a text's score is the product over its words. Scores
of words are computed for many distinct words at once and remembered.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import labelled_sample
from pitwall.llm.words import ALPHANUMERIC, mix, read_words, text_slices

#: Words are scored this many at a time, longest first, and read in stretches of so many bytes.
BATCH, STRETCH = 4096, 128
REMEMBERED = 400_000
UNKNOWN = "und"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_EDGE = np.uint64(7)  # stands before a word's first byte


def read_vocabulary(path: str) -> list[bytes]:
    """Pieces of a SentencePiece model, lower-cased; those that begin a word start with a space."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(k) for k in range(model.get_piece_size())
              if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k)))
    return sorted({p.replace("▁", " ").lower().encode() for p in pieces} - {b" "})


class PieceModel:
    """Piece probabilities of each language, with the forward algorithm over words."""

    def __init__(self, vocabulary: list[bytes]):
        kept = [p for p in vocabulary if ALPHANUMERIC[np.frombuffer(p.removeprefix(b" "), np.uint8)].all()]
        self.longest = max(map(len, kept), default=1)
        self.keys = np.sort(self._hash(kept))
        self.languages: list[str] = []
        self.shares = np.empty((0, len(self.keys) + 1))
        self.known: dict[int, int] = {}
        self.scores = np.empty((0, 0))

    @staticmethod
    def _hash(pieces: list[bytes]) -> np.ndarray:
        out = []
        for piece in pieces:
            value = 0
            for byte in piece:
                value = (value * int(_BASE) + (int(_EDGE) if byte == 0x20 else byte + 8)) & 0xFFFFFFFFFFFFFFFF
            out.append(value)
        return mix(np.array(out, np.uint64))

    @staticmethod
    def _batches(words: list[bytes]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
        """Numbers of the words of each batch, and the words with a space as their edge; longest first."""
        order = np.argsort([-len(w) for w in words], kind="stable")
        for low in range(0, len(order), BATCH):
            yield order[low:low + BATCH], [b" " + words[k] for k in order[low:low + BATCH]]

    def _pieces(self, words: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Pieces in a batch of words, stretch by stretch.

        Yields the stretch's place in the words, the row at which each word that
        reaches it begins, and for every byte the piece of each length that ends
        there (-1: none). Pieces that begin in an earlier stretch are found too.
        """
        sizes = np.array([len(w) for w in words])
        for low in range(0, sizes[0], STRETCH):
            lead = min(low, self.longest - 1)
            parts = [w[low - lead:low + STRETCH] for w in words[:np.count_nonzero(sizes > low)]]
            lengths = np.array([len(p) for p in parts])
            first = np.cumsum(lengths) - lengths
            data = np.frombuffer(b"".join(parts), np.uint8)
            values = np.where(data == 0x20, _EDGE, data.astype(np.uint64) + np.uint64(8))
            place = np.arange(len(data)) - np.repeat(first, lengths)
            found = np.full((len(data), self.longest), -1, np.int32)
            rolling = np.zeros(len(data), np.uint64)
            for length in range(1, min(self.longest, int(lengths.max())) + 1):
                # The run of this length that starts at each position: one more byte at its end.
                rolling = rolling[:len(data) - length + 1] * _BASE + values[length - 1:]
                inside = np.flatnonzero(place[length - 1:] >= max(length - 1, lead))
                wanted = mix(rolling[inside])
                key = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
                found[inside + length - 1, length - 1] = np.where(self.keys[key] == wanted, key, -1)
            yield low, first + lead, found

    def count(self, words: list[bytes], weights: np.ndarray) -> np.ndarray:
        """How often each piece occurs in ``words``, which occur ``weights`` times."""
        total = np.zeros(len(self.keys))
        for some, batch in self._batches(words):
            for _, first, found in self._pieces(batch):
                row, length = np.nonzero(found >= 0)
                owner = np.searchsorted(first, row, side="right") - 1
                total += np.bincount(found[row, length], weights[some[owner]], len(self.keys))
        return total

    def fit(self, counts: dict[str, np.ndarray]) -> PieceModel:
        """Set probabilities from piece counts; each language leans on the mean of all a little."""
        self.languages = sorted(counts)
        shares = np.array([counts[x] / max(counts[x].sum(), 1) for x in self.languages])
        if not self.languages:
            return self
        shares = 0.98 * shares + 0.019 * shares.mean(axis=0) + 0.001 / len(self.keys)
        # The last entry is for single bytes that no piece spells.
        self.shares = np.column_stack([shares, np.full(len(shares), 1e-7)])
        self.known, self.scores = {}, np.empty((0, len(self.languages)))
        return self

    def forward(self, words: list[bytes]) -> np.ndarray:
        """Log probability of each word in each language, summed over all its segmentations.

        The words of a batch advance together, byte by byte. Only the values that
        the longest piece reaches back to are kept, and they are scaled up as they
        shrink, so a word may have any length.
        """
        width, back = len(self.languages), self.longest
        shares = np.vstack([self.shares.T, np.zeros(width)])  # the last row, -1, is for no piece
        out = np.zeros((len(words), width))
        for some, batch in self._batches(words):
            sizes = np.array([len(w) for w in batch])
            # alpha[:, k % back]: probability of the first k bytes, times exp(-scale).
            alpha, scale = np.zeros((len(batch), back, width)), np.zeros((len(batch), width))
            alpha[:, 0] = 1
            for low, first, found in self._pieces(batch):
                found[found[:, 0] < 0, 0] = len(self.keys)
                for step in range(low, min(low + STRETCH, sizes[0])):
                    n, lengths = np.count_nonzero(sizes > step), np.arange(min(step + 1, back))
                    piece = found[first[:n] + step - low, :len(lengths)]
                    alpha[:n, (step + 1) % back] = np.einsum(
                        "nkl,nkl->nl", shares[piece], alpha[:n, (step - lengths) % back])
                    if step % 8 == 7:
                        peak = alpha[:n].max(axis=1)
                        alpha[:n] /= peak[:, None]
                        scale[:n] += np.log(peak)
            out[some] = np.log(alpha[np.arange(len(batch)), sizes % back]) + scale
        return out

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of every text in each language, and whether it has a letter."""
        lower = pc.utf8_lower(pc.fill_null(texts, ""))
        letter = pc.match_substring_regex(lower, r"\pL").to_numpy(zero_copy_only=False).astype(bool)
        if not self.languages:
            return np.zeros((len(texts), 0)), letter
        words = read_words(lower, ALPHANUMERIC)
        distinct, first, back = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > REMEMBERED:
            self.known, self.scores = {}, self.scores[:0]
        keys = distinct.tolist()
        new = [k for k, h in enumerate(keys) if h not in self.known]
        if new:
            data = words.data.tobytes()
            spelled = [data[words.starts[first[k]]:words.ends[first[k]]] for k in new]
            self.known.update((keys[k], len(self.scores) + i) for i, k in enumerate(new))
            self.scores = np.concatenate([self.scores, self.forward(spelled)])
        row = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))[back]
        owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
        total = np.column_stack([np.bincount(owner, self.scores[row, k], len(texts))
                                 for k in range(len(self.languages))])
        return total, letter


def _counter(model: PieceModel):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in pc.unique(batch.column("label")).to_pylist():
                texts = batch.filter(pc.equal(batch.column("label"), language)).column("text")
                for low, high in text_slices(texts):
                    words = read_words(pc.utf8_lower(texts.slice(low, high - low)), ALPHANUMERIC)
                    _, first, weight = np.unique(words.hashes, return_index=True, return_counts=True)
                    if not len(first):
                        continue
                    data = words.data.tobytes()
                    total = model.count([data[words.starts[k]:words.ends[k]] for k in first], weight)
                    used = np.flatnonzero(total)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([language] * len(used)), pa.array(used), pa.array(total[used])],
                        names=["language", "piece", "n"])
    return count


def train_languages(docs: DataFrame, vocabulary: str | None = None, limit: int = 5000,
                    id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> PieceModel:
    """A model from ``lang`` of at most ``limit`` documents outside the held-out fifth.

    ``vocabulary`` is a SentencePiece model file (default: ``piece_bpe_32k.model``
    in ``$TOKENIZER_DIR``). What reaches the driver is a count per language and piece.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = PieceModel(read_vocabulary(path))
    sample = labelled_sample(docs, docs, lang_col, limit, id_col, text_col)
    counts = (sample.mapInArrow(_counter(model), "language string, piece long, n double")
              .groupBy("language", "piece").agg(F.sum("n").alias("n")).toArrow())
    found: dict[str, np.ndarray] = {}
    for language in pc.unique(counts.column("language")).to_pylist():
        rows = counts.filter(pc.equal(counts.column("language"), language))
        found[language] = np.bincount(rows.column("piece").to_numpy(), rows.column("n").to_numpy(), len(model.keys))
    return model.fit(found)


def identify(docs: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every document: the id, ``lang_pred`` and ``score``.

    ``score`` is the probability of that language among all learned ones. A
    text that is null or has no letter, and every text if no language was
    learned, is ``und`` with score 0.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = broadcast.value
        for batch in batches:
            for low, high in text_slices(batch.column(1)):
                part = batch.slice(low, high - low)
                total, letter = known.score(part.column(1))
                names, scores = [UNKNOWN] * len(letter), np.zeros(len(letter))
                if known.languages:
                    best = total.argmax(axis=1)
                    share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                    names = [known.languages[b] if x else UNKNOWN for b, x in zip(best, letter, strict=True)]
                    scores = np.where(letter, share, 0.0)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(names, pa.string()), pa.array(scores)],
                    names=[id_col, "lang_pred", "score"])

    texts = docs.select(id_col, text_col)
    kind = texts.schema[id_col].dataType.simpleString()
    return texts.mapInArrow(label, f"`{id_col}` {kind}, lang_pred string, score double")
