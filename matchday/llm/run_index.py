"""A run-compressed Burrows-Wheeler transform of equally long, aligned byte strings.

Strings are put in the order of their endings, one column at a time from the right. Each
step is the transform's own: the bytes standing before the sorted endings form runs, and
whole runs move to their new place, so repetitive strings, whose runs are long, cost few
moves. Beside the order goes a matching statistic, the number of bytes that each ending
shares with the one before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def _least_between(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The minimum of ``values[start:end]`` for every pair; no range is empty."""
    level = np.frexp((end - start).astype(float))[1] - 1
    out = np.empty(len(start), values.dtype)
    table = values                                        # minima of 2**k values from each one on
    for k in range(int(level.max(initial=-1)) + 1):
        if k:
            half = 1 << (k - 1)
            table = np.minimum(table[:-half], table[half:])
        at = np.flatnonzero(level == k)
        out[at] = np.minimum(table[start[at]], table[end[at] - (1 << k)])
    return out


def sorted_endings(columns: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(column, order, shared) from the last column to the first.

    ``columns`` holds a row for each byte position, at most 255, and a column for each string.
    ``order`` sorts the strings by their bytes from the column on; ``shared`` counts the bytes
    from there on that each has in common with the string before it in that order.
    """
    width, n = columns.shape
    order, shared = np.arange(n), np.zeros(n, np.uint8)
    for c in range(width - 1, -1, -1):
        if n:
            before = columns[c][order]
            head = np.concatenate(([0], np.flatnonzero(before[1:] != before[:-1]) + 1))
            length = np.diff(np.append(head, n))
            byte = before[head]
            run = np.argsort(byte, kind="stable")
            place = np.cumsum(length[run]) - length[run]
            moved = np.repeat(head[run] - place, length[run]) + np.arange(n)
            after = shared[moved] + np.uint8(1)
            # A run follows another of its byte: they share what all endings between them do.
            after[place] = 0
            joined = np.flatnonzero(byte[run[1:]] == byte[run[:-1]]) + 1
            if len(joined):
                between = _least_between(np.minimum.reduceat(shared, head), run[joined - 1] + 1, run[joined])
                after[place[joined]] = np.minimum(between, shared[head[run[joined]]]) + 1
            order, shared = order[moved], after
        yield c, order, shared
