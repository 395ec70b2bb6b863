"""Packing documents into training sequences by dynamic programming.

Tokens of all documents form one stream in input order, which is cut into
sequences of at most ``length`` tokens. Cuts go to ends of documents or
sentences; the ones chosen minimise padding plus a penalty for every document
cut through. The best predecessor of each cut comes from a monotone queue, so
the search takes linear time. Each partition packs its own rows, without a
shuffle, and carries an unfinished sequence from one batch to the next.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from pitwall.llm.words import read_words, text_slices

#: Costs in tokens of padding: a cut after a sentence, and one within it.
SENTENCE_CUT, INNER_CUT = 8, 40
#: Where a sentence runs on, a cut is offered every so many tokens.
INNER_STEP = 32
END_OF_DOCUMENT = 1
#: The stream's last sequences are at least this long, if the stream is.
LEAST_REST = 256
#: Memory for the tokens of words a task has met; beyond it, the task starts afresh.
REMEMBERED_BYTES = 24 << 20
#: Tokens that are searched for cuts at once.
STRETCH = 1 << 18

_PIECES = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
           "offset long")


class WordTokenizer:
    """Token ids of texts, for tokenizers that drop white space and join nothing across it,
    nor a letter with a punctuation mark after it.

    Each distinct word is tokenised once and remembered by its 64-bit hash.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.stops = np.zeros(max(vocabulary.values()) + 1, bool)
        for piece, token in vocabulary.items():
            core = piece.removesuffix("</w>")
            self.stops[token] = bool(core) and not any(c.isalnum() for c in core) and any(c in ".!?" for c in core)
        self.forget()

    def forget(self) -> None:
        """Let go of all words: their hashes, in order, and where each one's ids lie."""
        self.known, self.place = np.empty(0, np.uint64), np.empty(0, np.int32)
        self.ids, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, words: Iterator[str], hashes: np.ndarray) -> None:
        found, ends = [self.ids], [self.ends]
        while part := list(islice(words, 256)):
            begins = np.cumsum([0] + [len(w) + 1 for w in part])
            encoded = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            starts = np.array([s for s, _ in encoded.offsets], np.int64)
            count = np.bincount(np.searchsorted(begins, starts, side="right") - 1, minlength=len(part))
            found.append(np.array(encoded.ids, np.int32))
            ends.append(ends[-1][-1] + np.cumsum(count))
        self.ids, self.ends = np.concatenate(found), np.concatenate(ends)
        at = np.searchsorted(self.known, hashes)
        self.place = np.insert(self.place, at, len(self.known) + np.arange(len(hashes)))
        self.known = np.insert(self.known, at, hashes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by the end-of-document id, and where each text ends."""
        words = read_words(texts, apart=True)
        distinct, first, back = np.unique(words.hashes, return_index=True, return_inverse=True)
        if sum(a.nbytes for a in (self.known, self.place, self.ids, self.ends)) > REMEMBERED_BYTES:
            self.forget()
        near = np.searchsorted(self.known, distinct)
        new = np.flatnonzero(np.append(self.known, np.uint64(0))[near] != distinct) if len(self.known) else np.arange(len(distinct))
        if len(new):
            spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist(), strict=True)
            self._learn((words.data[a:b].tobytes().decode() for a, b in spans), distinct[new])
        place = self.place[np.searchsorted(self.known, distinct)].astype(np.int64)
        place = place[back]
        begin = self.ends[place]
        count = self.ends[place + 1] - begin

        # Each text's words are followed by one more entry: the end of the document.
        at = words.first[1:]
        count = np.insert(count, at, 1)
        begin = np.insert(begin, at, len(self.ids))
        source = np.append(self.ids, np.int32(END_OF_DOCUMENT))
        ends = np.cumsum(count)
        ids = source[np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - count - begin, count)]
        return ids, ends[at + np.arange(len(at))]


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def choose_cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """Cuts of the cheapest division of a stream: from ``places[0]`` to near ``places[-1]``.

    ``places`` are possible cuts, in order, no two neighbours further apart
    than ``length``. The stream's last ``length`` tokens may stay uncut.
    """
    place, penalty = places.tolist(), penalties.tolist()
    cost, came = [0] * len(place), [0] * len(place)
    queue = deque([(place[0], 0)])  # of (cost + place, index), rising in both
    low = 0
    for k in range(1, len(place)):
        here = place[k]
        while place[queue[0][1]] < here - length:
            queue.popleft()
        best, low = queue[0]
        came[k] = low
        cost[k] = now = best + length - here + penalty[k]
        now += here
        while queue and queue[-1][0] >= now:
            queue.pop()
        queue.append((now, k))
    k = min((k for k in range(len(place)) if place[k] > place[-1] - length), key=lambda k: cost[k] + place[k])
    cuts = []
    while k:
        cuts.append(place[k])
        k = came[k]
    return cuts[::-1]


def _possible_cuts(ids: np.ndarray, ends: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sentence = np.flatnonzero(stops[ids]) + 1
    fixed = np.unique(np.concatenate([[0], sentence, ends[ends > 0], [len(ids)]]))
    inner = np.arange(INNER_STEP, len(ids), INNER_STEP)
    before = fixed[np.searchsorted(fixed, inner, side="right") - 1]
    after = fixed[np.minimum(np.searchsorted(fixed, inner, side="right"), len(fixed) - 1)]
    inner = inner[after - before > 2 * INNER_STEP]
    places = np.union1d(fixed, inner)
    penalties = np.where(np.isin(places, fixed), SENTENCE_CUT, INNER_CUT)
    penalties[np.isin(places, ends)] = 0
    return places, penalties


class _Packer:
    """Cuts one partition's stream, keeping what is not yet cut."""

    def __init__(self, length: int, stops: np.ndarray, first_sequence: int):
        self.length, self.stops, self.sequence = length, stops, first_sequence
        self.ids, self.ends, self.totals = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)
        self.docs: list = []

    def add(self, docs: list, ids: np.ndarray, ends: np.ndarray) -> Iterator[dict[str, list]]:
        """Cut what can be cut; the last two sequences or so are kept back, for the end of the stream."""
        self.ends = np.concatenate([self.ends, ends + len(self.ids)])
        self.totals = np.concatenate([self.totals, np.diff(ends, prepend=0)])
        self.ids = np.concatenate([self.ids, ids])
        self.docs += docs
        searched = 0
        while searched < len(self.ids):
            searched = min(len(self.ids), STRETCH)
            places = _possible_cuts(self.ids[:searched], self.ends[self.ends <= searched], self.stops)
            cuts = choose_cuts(*places, self.length)[:-1]
            if cuts:
                searched -= cuts[-1]
                yield self._take(cuts)

    def finish(self) -> dict[str, list]:
        """Cut the rest with little padding.

        One sequence is cut short by less than ``LEAST_REST`` tokens, so that
        the others are powers of two from there on, which need no padding.
        Only a stream shorter than a sequence has smaller ones.
        """
        cuts, left = [], len(self.ids)
        while left:
            short = (self.length - left) % LEAST_REST
            if left > self.length or left == self.length - short:
                now = self.length - short
            else:
                now = 1 << (left.bit_length() - 1)
            cuts.append((cuts[-1] if cuts else 0) + now)
            left -= now
        return self._take(cuts)

    def _take(self, cuts: list[int]) -> dict[str, list]:
        names = ["doc", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        if not cuts:
            return {n: [] for n in names}
        bounds = np.array([0, *cuts])
        begins = self.ends - self.totals
        edges = np.union1d(bounds, self.ends[self.ends < bounds[-1]])
        low, high = edges[:-1], edges[1:]
        doc = np.searchsorted(self.ends, low, side="right")
        window = np.searchsorted(bounds, low, side="right") - 1
        data = self.ids[:bounds[-1]].astype("<u4").tobytes()
        out = [[self.docs[k] for k in doc], low - begins[doc], high - low,
               [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(low.tolist(), high.tolist(), strict=True)],
               self.totals[doc], self.sequence + window, low - bounds[window]]
        self.sequence += len(cuts)
        gone = int(np.searchsorted(self.ends, bounds[-1], side="right"))
        self.ids, self.docs = self.ids[bounds[-1]:], self.docs[gone:]
        self.ends, self.totals = self.ends[gone:] - bounds[-1], self.totals[gone:]
        return dict(zip(names, out, strict=True))


def pack(docs: DataFrame, tokenizer: str | None = None, length: int = 2048, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Pieces of every document in the sequences they are packed into.

    ``tokenizer`` is the path of a tokenizer file that every executor can read
    (default: ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``); each document ends
    with id 1, so an empty or null text is one token long. Returns the id,
    ``start`` (tokens of the document before the piece), ``length``,
    ``ids_crc32`` (of its ids as little-endian 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (place in the sequence).
    Sequences shorter than ``length`` are to be padded to it, except those as
    long as a power of two: some of a partition's last ones are cut that way.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _tokenizer(path)
        packer = _Packer(length, words.stops, TaskContext.get().partitionId() << 33)
        kind = pa.null()

        def out(found: dict[str, list]) -> pa.RecordBatch:
            ids = pa.array(found.pop("doc"), kind)
            return pa.RecordBatch.from_arrays([ids, *(pa.array(v, pa.int64()) for v in found.values())],
                                              names=[id_col, *found])

        try:
            for batch in batches:
                kind = batch.column(0).type
                for low, high in text_slices(batch.column(1)):
                    part = batch.slice(low, high - low)
                    yield from map(out, packer.add(part.column(0).to_pylist(), *words.encode(part.column(1))))
            if packer.docs:
                yield out(packer.finish())
        finally:
            words.forget()

    texts = docs.select(id_col, text_col)
    return texts.mapInArrow(run, f"`{id_col}` {texts.schema[id_col].dataType.simpleString()}, {_PIECES}")
