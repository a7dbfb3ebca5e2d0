"""Whole Arrow columns of text as flat numpy arrays: words, hashes and shingles.

Inside a task, a batch's texts are one UTF-8 buffer with offsets, so words and their
hashes come from a few passes over that buffer instead of a Python loop per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# One piece holds about this much text; working arrays take some 60 bytes per byte of it.
PIECE_BYTES = 1 << 21

_rng = np.random.default_rng(20240501)
_BYTE = _rng.integers(0, 2**64, 256, dtype=np.uint64)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_LOWER_BYTE = _BYTE[_LOWER]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and each row's start offset (one more than rows); null is empty."""
    a = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(a.buffers()[1], np.int64)[a.offset:a.offset + len(a) + 1]
    data = a.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(batches: Iterator[pa.RecordBatch], text: str = "text",
           most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``most`` bytes of text, or one row."""
    for batch in batches:
        _, offsets = utf8(batch.column(text))
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """Powers 0 to n - 1 of ``base`` modulo 2**64."""
    if base not in _powers or len(_powers[base]) < n:
        p = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        p[0] = 1
        _powers[base] = np.cumprod(p, dtype=np.uint64)
    return _powers[base][:n]


class Words:
    """The words ``[^\\x20\\x09-\\x0D]+`` of every row of a column.

    ``start``/``end`` are byte positions in the flat buffer, ``first`` the index of each
    row's first word (one more than rows), ``hash`` a 64-bit hash per word, with A-Z
    lower-cased unless told otherwise.
    """

    def __init__(self, column: pa.Array, lower: bool = True):
        self.bytes, self.offsets = utf8(column)
        inside = ~_SPACE[self.bytes]
        before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
        edge = self.offsets[:-1][self.offsets[:-1] < len(inside)]
        opens = inside & ~before
        opens[edge] = inside[edge]
        self.start = np.flatnonzero(opens)
        after = np.concatenate((inside[1:], [False])) if len(inside) else inside
        closes = inside & ~after
        last = self.offsets[1:] - 1
        last = last[last >= 0]
        closes[last] = inside[last]
        self.end = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, self.offsets)
        n = len(self.bytes)
        value = (_LOWER_BYTE if lower else _BYTE)[self.bytes] * _power(_BASE, n)
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(value, dtype=np.uint64)))
        back = _power(pow(_BASE, -1, 2**64), n)
        self.hash = mix((total[self.end] - total[self.start]) * back[self.start]
                        + (self.end - self.start).astype(np.uint64))

    def shingles(self, n: int) -> np.ndarray:
        """Hash of the n words from each word on; the last n - 1 of a row run past its end."""
        h = self.hash
        out = np.zeros(max(0, len(h) - n + 1), np.uint64)
        for k in range(n):
            out = out * np.uint64(0xD6E8FEB86659FD93) + h[k:k + len(out)]
        return mix(out)
