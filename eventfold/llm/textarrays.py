"""Texts of an Arrow batch as flat byte arrays, and 64-bit hashes of spans in them.

Operators that look at every word of a corpus work on these arrays inside Spark's Arrow
UDFs: a few NumPy passes over the bytes replace a Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer single text forms a slice of its own.
SLICE_BYTES = 1 << 21

_FACTOR = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so distinct values stay distinct)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _factor_powers(n: int) -> list[np.ndarray]:
    """Powers of the hash's factor and of its inverse, for ``n`` positions at least."""
    if len(_powers[0]) < n:
        for k, f in enumerate((_FACTOR, _INVERSE)):
            steps = np.full(max(n, SLICE_BYTES + 1), f, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def byte_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets of its rows) for consecutive rows; a null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64, n + 1, texts.offset * 8) if n else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < n:
        stop = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1
        stop = min(max(stop, row + 1), n)
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of marked bytes; no run crosses the border of a text."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    before, after = np.zeros(len(inside), bool), np.zeros(len(inside), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[:-1][offsets[:-1] < len(inside)]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


class SpanHasher:
    """Hashes any span of ``data`` in constant time after one pass over the bytes."""

    def __init__(self, data: np.ndarray):
        powers, self.inverse = _factor_powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def hash_strings(strings: list[bytes]) -> np.ndarray:
    """The hash that ``SpanHasher`` gives for each string as a span."""
    ends = np.cumsum([0, *map(len, strings)])
    return SpanHasher(np.frombuffer(b"".join(strings), np.uint8))(ends[:-1], ends[1:])


def sums_by_text(values: np.ndarray, starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (a row for each span, in text order) over the spans of each text."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), values.dtype)
    np.cumsum(values, axis=0, out=total[1:])
    bounds = np.searchsorted(starts, offsets)
    return total[bounds[1:]] - total[bounds[:-1]]


def gather_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the given spans one after another, and the offset of each."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    return data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)], offsets


class SpanCache:
    """Values already worked out for spans, by hash: sorted arrays, emptied when full."""

    def __init__(self, most: int = 1 << 20):
        self.most, self.keys, self.values = most, np.zeros(0, np.uint64), None

    def fill(self, hashes: np.ndarray, work_out) -> np.ndarray:
        """The value of each of the distinct, sorted ``hashes``; ``work_out(indexes)`` makes missing ones."""
        at = np.searchsorted(self.keys, hashes)
        known = np.zeros(len(hashes), bool)
        inner = at < len(self.keys)
        known[inner] = self.keys[at[inner]] == hashes[inner]
        missing = np.flatnonzero(~known)
        new = work_out(missing)
        out = np.empty((len(hashes), *new.shape[1:]), new.dtype)
        out[missing] = new
        if known.any():
            out[known] = self.values[at[known]]
        if len(missing):
            if self.values is None or len(self.keys) + len(missing) > self.most:
                self.keys, self.values = hashes[missing], new
            else:
                keys = np.concatenate([self.keys, hashes[missing]])
                order = np.argsort(keys, kind="stable")
                self.keys, self.values = keys[order], np.concatenate([self.values, new])[order]
        return out
