"""Words of a batch of texts as flat numpy arrays.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return. In UTF-8 those bytes never occur inside another
character, so texts are split as bytes, a whole Arrow batch at a time and
without a Python object per word. Null texts count as empty.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"
# Texts are worked on in slices of about this many bytes (at least one text).
SLICE_BYTES = 1 << 17

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_ODD = 0x9E3779B97F4A7C15  # odd multiplier of the polynomial hash
_BYTE_CODE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


@dataclass
class Words:
    """``data[start[i]:end[i]]`` is word ``i``; text ``d`` has the words
    ``first[d]`` up to ``first[d + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about ``limit`` bytes."""
    col = batch.column(batch.schema.get_field_index(column))
    size = pc.fill_null(pc.binary_length(col), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(size) // limit
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(col)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and each text's offset in them."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    column = pa.concat_arrays([column])
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def split_words(column: pa.Array, breaks: np.ndarray | None = None) -> Words:
    """Words of every text of ``column``. With ``breaks`` (sorted offsets of
    the batch's bytes, the first 0 and the last their number) the pieces
    between them take the place of the texts."""
    data, offsets = text_bytes(column)
    return words_of_bytes(data, offsets if breaks is None else breaks)


def words_of_bytes(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE) -> Words:
    """Words of the pieces between ``offsets``; ``between`` says of every byte
    value whether it parts words."""
    ink = ~between[data]
    head, tail = ink.copy(), ink.copy()
    head[1:] &= ~ink[:-1]
    tail[:-1] &= ~ink[1:]
    filled = offsets[1:] > offsets[:-1]
    at = offsets[:-1][filled]
    head[at] = ink[at]
    at = offsets[1:][filled] - 1
    tail[at] = ink[at]
    start = np.flatnonzero(head)
    return Words(data, start, np.flatnonzero(tail) + 1, np.searchsorted(start, offsets))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64."""
    inverse = pow(_ODD, -1, 1 << 64)
    out = []
    for base in (_ODD, inverse):
        p = np.full(1 << bits, base, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of ``codes[start:end]`` for every pair; equal runs of codes
    have equal hashes wherever they stand."""
    up, down = _powers(max(16, int(len(codes)).bit_length()))
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up[: len(codes)], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def word_hashes(words: Words) -> np.ndarray:
    return span_hashes(_BYTE_CODE[words.data], words.start, words.end)


def windows(words: Words, length: int) -> np.ndarray:
    """Indexes of the words that start a window of ``length`` words of one text."""
    i = np.arange(len(words.start))
    return i[i + length <= np.repeat(words.first[1:], words.counts)]
