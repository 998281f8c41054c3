"""Words of many texts at once, as flat NumPy arrays.

A word is a maximal run of bytes other than space and the control characters
9 to 13.  Texts stay UTF-8 bytes as Arrow delivers them; a 64-bit value stands
for each word, so later steps compare numbers and never build Python strings.
Two different words get the same value with a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time; a longer single text is handled alone.
CHUNK_BYTES = 1 << 19

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_seeds = np.random.default_rng(20240229)
_BYTE_VALUE = _seeds.integers(0, 2**64, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_JOIN = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit moves every output bit."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash step and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << int(n - 1).bit_length()
            self.up = self._series(_STEP, size)
            self.down = self._series(_STEP_INVERSE, size)
        return self.up, self.down

    @staticmethod
    def _series(step: np.uint64, size: int) -> np.ndarray:
        series = np.full(size, step, dtype=np.uint64)
        series[0] = 1
        return np.multiply.accumulate(series)


_powers = _Powers()


def span_values(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit value for each byte span ``[start, end)`` of ``codes``."""
    up, down = _powers.upto(len(codes) + 1)
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[codes] * up[: len(codes)], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """Words of the texts ``first_row`` onwards; ``bounds[i]:bounds[i + 1]`` are text i's."""

    first_row: int
    codes: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def values(self) -> np.ndarray:
        return span_values(self.codes, self.start, self.end)


def byte_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` of consecutive texts; a null text is empty."""
    texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    raw_offsets, data = texts.buffers()[1:3]
    ends = np.frombuffer(raw_offsets, dtype=np.int64 if wide else np.int32)
    ends = ends[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    codes = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + CHUNK_BYTES, side="right")) - 1)
        yield row, codes[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop


def split_words(texts: pa.Array, lower: bool = False) -> Iterator[Words]:
    """The words of every text, a bounded number of bytes at a time."""
    for first_row, codes, offsets in byte_chunks(texts):
        if lower:
            codes = _LOWER[codes]
        inside = np.zeros(len(codes) + 2, dtype=bool)
        inside[1:-1] = ~_SPACE[codes]
        before, after = inside[:-2].copy(), inside[2:].copy()
        edges = offsets[:-1][offsets[:-1] < len(codes)]
        before[edges] = False
        after[edges[edges > 0] - 1] = False
        start = np.flatnonzero(inside[1:-1] & ~before)
        end = np.flatnonzero(inside[1:-1] & ~after) + 1
        yield Words(first_row, codes, offsets, start, end, np.searchsorted(start, offsets))


def sequence_values(values: np.ndarray, length: int) -> np.ndarray:
    """A value for each run of ``length`` neighbouring word values."""
    count = max(0, len(values) - length + 1)
    total = np.full(count, length, dtype=np.uint64)
    for i in range(length):
        total = total * _JOIN + values[i : i + count]
    return mix(total)


def shingle_set(values: np.ndarray, length: int) -> np.ndarray:
    """The distinct word runs of one text, sorted; a text with fewer words is
    one run as a whole, and a text without words has none."""
    if not len(values):
        return values
    return np.unique(sequence_values(values, min(length, len(values))))


def rolling_values(values: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp value of every run of ``length`` neighbouring word values, taken
    from running sums, so the work does not depend on ``length``."""
    up, down = _powers.upto(len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    runs = total[length:] - total[: max(0, len(total) - length)]
    return mix(runs * down[: len(runs)] + np.uint64(length))


def texts_without(words: Words, removed: np.ndarray) -> pa.Array:
    """The texts without the words marked in ``removed``; each goes with the white
    space up to the next word, and all else stays as it is."""
    chosen = np.flatnonzero(removed)
    text = np.searchsorted(words.bounds, chosen, side="right") - 1
    is_last = chosen + 1 == words.bounds[text + 1]
    following = words.start[np.minimum(chosen + 1, max(0, len(words.start) - 1))]
    change = np.zeros(len(words.codes) + 1, dtype=np.int8)
    change[words.start[chosen]] += 1
    change[np.where(is_last, words.offsets[text + 1], following)] -= 1
    cut = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    lost = np.zeros(len(cut) + 1, dtype=np.int64)
    np.cumsum(cut, out=lost[1:])
    offsets = (words.offsets - lost[words.offsets]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(words.codes[~cut])])
