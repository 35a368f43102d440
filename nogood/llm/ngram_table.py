"""N-grams of a block of words, interned in an open-addressed NumPy table.

Each n-gram occurrence is looked up by the XXH64 of its bytes. A slot belongs
to the first n-gram that reaches it; later ones take it as theirs only if all
their bytes agree, and go on to the next slot if not. What has to be known of
an n-gram is worked out once a slot, and its occurrences gather it by slot.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash

_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
)
_LONG = 32  # from this length on XXH64 works in four lanes
_SPACE = ord(" ")


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint64(bits) | x >> np.uint64(64 - bits)


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every place on as one number; ``data`` ends in
    eight spare bytes."""
    return np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))


def hash_spans(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """XXH64 (seed 0) of ``data[start:start + size]`` for every pair."""
    eights = _eights(data)
    h = _P5 + size.astype(np.uint64)
    for at in range(0, _LONG - 8, 8):
        own = np.flatnonzero(size >= at + 8)
        lane = _turn(eights[start[own] + at] * _P2, 31) * _P1
        h[own] = _turn(h[own] ^ lane, 27) * _P1 + _P4
    # What is left of less than eight bytes.
    rest, tail = size & 7, eights[start + (size & ~7)]
    own = np.flatnonzero(rest >= 4)
    h[own] = _turn(h[own] ^ (tail[own] & np.uint64(0xFFFFFFFF)) * _P1, 23) * _P2 + _P3
    tail[own] >>= np.uint64(32)
    rest &= 3
    for at in range(3):
        own = np.flatnonzero(rest > at)
        h[own] = _turn(h[own] ^ (tail[own] >> np.uint64(8 * at) & np.uint64(0xFF)) * _P5, 11) * _P1
    h = (h ^ h >> np.uint64(33)) * _P2
    h = (h ^ h >> np.uint64(29)) * _P3
    h ^= h >> np.uint64(32)
    for i in np.flatnonzero(size >= _LONG).tolist():
        h[i] = xxhash.xxh64_intdigest(data[start[i] : start[i] + size[i]].tobytes())
    return h


def _equal(data: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the spans of ``size`` bytes at ``a`` and at ``b`` hold the same."""
    eights = _eights(data)
    equal, left, at = np.ones(len(a), dtype=bool), np.arange(len(a)), 0
    while len(left := left[size[left] > at]):
        spare = np.maximum(8 - (size[left] - at), 0).astype(np.uint64) * np.uint64(8)
        same = (eights[a[left] + at] ^ eights[b[left] + at]) << spare == 0
        equal[left[~same]] = False
        left, at = left[same], at + 8
    return equal


@dataclass
class NgramTable:
    """``slot`` of every occurrence, and for each used slot its place in
    ``data`` (``start``, ``size``) and how often it occurs (``count``)."""

    data: np.ndarray
    slot: np.ndarray
    start: np.ndarray
    size: np.ndarray
    count: np.ndarray

    @staticmethod
    def of(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> "NgramTable":
        capacity = 1 << int(2 * len(start) + 1).bit_length()
        key = hash_spans(data, start, size)
        owner = np.full(capacity, -1, dtype=np.int64)
        slot = (key & np.uint64(capacity - 1)).astype(np.int64)
        left = np.arange(len(start))
        while len(left):
            at = slot[left]
            free = owner[at] < 0
            owner[at[free]] = left[free]
            first = owner[at]
            same = (key[first] == key[left]) & (size[first] == size[left])
            same[same] = _equal(data, size[left[same]], start[first[same]], start[left[same]])
            left = left[~same]
            slot[left] = slot[left] + 1 & capacity - 1
        used = np.flatnonzero(owner >= 0)
        dense = np.empty(capacity, dtype=np.int64)
        dense[used] = np.arange(len(used))
        slot = dense[slot]
        return NgramTable(data, slot, start[owner[used]], size[owner[used]], np.bincount(slot, minlength=len(used)))

    def ngrams(self) -> list[bytes]:
        """The bytes of every used slot's n-gram."""
        raw = self.data.tobytes()
        return [raw[a:b] for a, b in zip(self.start.tolist(), (self.start + self.size).tolist())]


def joined_words(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words ``data[start:end]`` with one space after each (and spare
    bytes at the end), and where each begins."""
    room = end - start + 1
    after = np.cumsum(room)
    begin = after - room
    at = np.arange(after[-1] if len(after) else 0) - np.repeat(begin - start, room)
    out = np.zeros(len(at) + 8, dtype=np.uint8)
    at[after - 1] = 0
    out[: len(at)] = data[at]
    out[after - 1] = _SPACE
    return out, begin
