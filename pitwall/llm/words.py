"""Words of many texts at once: boundaries and 64-bit hashes, computed with numpy.

Works on the byte buffer of an Arrow text column, so no Python object is made
for a word. Hashes depend on the words alone and are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_BYTES = np.arange(256)
#: Bytes of words between ASCII white space.
SPACED = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Bytes of words of letters and digits; every non-ASCII byte counts as a letter.
ALPHANUMERIC = (((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
                | ((_BYTES >= 0x41) & (_BYTES <= 0x5A)) | (_BYTES >= 0x80))
_LETTERS = ALPHANUMERIC & (_BYTES < 0x80)
_MARKS = np.isin(_BYTES, np.frombuffer(b".,;:!?", np.uint8))
_FOLDED = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint64) + np.uint64(1)
_EXACT = _BYTES.astype(np.uint64) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of a slice of texts: those of text i are ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly; a one-to-one mapping."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` of about ``limit`` bytes each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    row, done = 0, 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield row, stop
        row, done = stop, int(ends[stop - 1])


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _BASE)]), dtype=np.uint64)


def read_words(texts: pa.Array, member: np.ndarray = SPACED, fold: bool = False, apart: bool = False) -> Words:
    """Words of ``texts`` (a null text has none); ``fold`` lower-cases A-Z first.

    With ``apart``, a punctuation mark after an ASCII letter or digit begins a new word.
    """
    texts = pc.fill_null(texts.cast(pa.string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    buffer = texts.buffers()[2]
    data = (np.frombuffer(buffer, np.uint8)[offsets[0]:offsets[-1]] if buffer else np.empty(0, np.uint8))
    offsets = offsets - offsets[0]
    inside = member[data]
    starts_word = inside.copy()
    starts_word[1:] &= ~inside[:-1]
    ends_word = inside.copy()
    ends_word[:-1] &= ~inside[1:]
    if apart:
        marks = np.flatnonzero(_MARKS[data[1:]] & _LETTERS[data[:-1]]) + 1
        starts_word[marks] = inside[marks]
        ends_word[marks - 1] = inside[marks - 1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts_word[edges] = inside[edges]
    ends_word[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(starts_word), np.flatnonzero(ends_word) + 1
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.empty(0, np.uint64), starts, ends, first, data)
    letters = _FOLDED if fold else _EXACT
    blocks = np.searchsorted(ends, np.arange(SLICE_BYTES, ends[-1] + SLICE_BYTES, SLICE_BYTES), side="right")
    hashes = [_hashes(data, inside, starts[a:b], ends[a:b], letters)
              for a, b in zip([0, *blocks[:-1]], [*blocks[:-1], len(ends)], strict=True) if a < b]
    return Words(np.concatenate(hashes), starts, ends, first, data)


def _hashes(data: np.ndarray, inside: np.ndarray, starts: np.ndarray, ends: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Hashes of consecutive words; needs some 30 bytes of memory a byte, so long texts come in blocks of words."""
    lengths = ends - starts
    heads = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(heads, lengths)
    span = slice(starts[0], ends[-1])
    values = letters[data[span][inside[span]]] * _powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(values, heads))


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive words."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, np.uint64(size))
    for k in range(size):
        out = mix(out * _BASE + hashes[k:k + n])
    return out
