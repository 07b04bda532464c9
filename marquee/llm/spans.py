"""Vectorised word spans over Arrow text columns, shared by the text operators.

Texts of a batch lie one after another in a single byte array, so finding, hashing and
windowing all their words takes a handful of numpy passes instead of a Python call per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Texts are worked on in slices of about this many bytes, so temporary arrays stay small.
SLICE_BYTES = 2 << 20

_U = np.uint64
_LANE_MASK = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=_U)
_LONG_WORD = 256

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[ord("A"):ord("Z") + 1] += 32

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

# ASCII digits, lower-case letters and every byte of a non-ASCII character.
LETTERS_DIGITS = np.zeros(256, dtype=bool)
LETTERS_DIGITS[0x30:0x3A] = LETTERS_DIGITS[0x61:0x7B] = LETTERS_DIGITS[0x80:] = True


@dataclass
class Texts:
    """Some consecutive texts of a batch: bytes padded by 8 zeros, and where each text starts and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> Texts:
        """The same texts with A-Z in lower case."""
        return replace(self, data=LOWER_ASCII[self.data])


class Words(NamedTuple):
    """Byte spans of words, with the text (row of the slice) that each belongs to."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column (nulls count as empty) into slices of about ``max_bytes``; a longer text stands alone."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), n)
        lo, hi = int(offsets[first]), int(offsets[last])
        part = np.zeros(hi - lo + 8, dtype=np.uint8)
        part[:-8] = data[lo:hi]
        yield Texts(first, part, offsets[first:last + 1] - lo)
        first = last


def find_words(texts: Texts, is_word: np.ndarray) -> Words:
    """Maximal runs of bytes for which the 256-entry table ``is_word`` holds; none crosses two texts."""
    size = int(texts.offsets[-1])
    inside = is_word[texts.data[:size]]
    before = np.zeros(size + 1, dtype=bool)
    before[1:] = inside
    edges = texts.offsets[:-1]
    starts_here = inside & ~before[:-1]
    cut = edges[edges < size]
    starts_here[cut] = inside[cut]
    after = np.zeros(size + 1, dtype=bool)
    after[:-1] = inside
    ends_here = inside & ~after[1:]
    stops = texts.offsets[1:]
    stops = stops[stops > 0] - 1
    ends_here[stops] = inside[stops]
    starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here) + 1
    return Words(starts, ends, np.searchsorted(texts.offsets, starts, side="right") - 1)


def scramble(x: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values (a bijection)."""
    x = x * _U(0x9E3779B97F4A7C15)
    x ^= x >> _U(32)
    x *= _U(0xD6E8FEB86659FD93)
    x ^= x >> _U(29)
    return x


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span; equal bytes give equal hashes.  ``data`` has 8 spare bytes at its end."""
    lanes = np.ndarray((len(data) - 7,), dtype=_U, buffer=data, strides=(1,))
    at, left = np.asarray(starts), np.asarray(ends) - starts
    out = scramble(left.astype(_U) + _U(1))
    for i in np.flatnonzero(left > _LONG_WORD):
        out[i] = xxhash.xxh64_intdigest(data[at[i]:at[i] + left[i]].tobytes())
    which = np.flatnonzero(left <= _LONG_WORD) if len(left) and left.max() > _LONG_WORD else np.arange(len(left))
    at, left = at[which], left[which]
    state = out[which]
    while len(which):
        state = scramble(state ^ (lanes[at] & _LANE_MASK[np.minimum(left, 8)]))
        more = left > 8
        out[which] = state
        which, at, left, state = which[more], at[more] + 8, left[more] - 8, state[more]
    return out


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive hashes (one entry per possible start)."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=_U)
    out, factor = np.zeros(n, dtype=_U), 1
    for i in range(length):
        out += hashes[i:i + n] * _U(factor)
        factor = factor * 0x5851F42D4C957F2D % (1 << 64)
    return scramble(out)


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Boolean array of length ``n``, true inside any of the given ranges."""
    steps = np.zeros(n + 1, dtype=np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:-1]) > 0
