"""Judge URLs by many wildcard rules at once with a bit-parallel automaton.

Every symbol of every rule is one bit. Reading a byte shifts all bits by one and masks
them with the bits whose symbol fits, so one pass over a URL follows all rules together
(Shift-And), across as many 64-bit words as the rules take. Within a task the URLs of a
batch advance side by side.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.llm.text_arrays import pieces, utf8

# Verdict of a URL that no rule fits.
DEFAULT_VERDICT = "allow"


@dataclass(frozen=True)
class Rule:
    """``glob`` is matched against ``.host/path``: ``*`` stands for any bytes but ``/``,
    ``**`` for any bytes at all, ``?`` for one byte but ``/``. The longest ``name`` wins;
    among equals, the earlier rule."""
    glob: str
    verdict: str
    name: str


def prefix_rule(verdict: str, host: str, path: str) -> Rule:
    """A rule for a host with its subdomains and every path that starts with ``path``."""
    return Rule(f"*.{host}{path}**", verdict, host + path)


class Automaton:
    """Shift-And masks of a list of rules."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = list(rules)
        symbols: list[np.ndarray] = []        # per bit: bytes that move into it
        stays: list[np.ndarray] = []          # per bit: bytes that keep it set (a wildcard behind it)
        starts, self.ends, through = [], [], []
        none, every = np.zeros(256, bool), np.ones(256, bool)
        segment = every.copy()
        segment[ord("/")] = False
        for rule in self.rules:
            # Bit 0 of a rule stands for "nothing read yet" and is set at the start.
            starts.append(len(symbols))
            symbols.append(none)
            stays.append(none.copy())
            pattern, at = rule.glob.encode(), 0
            while at < len(pattern):
                if pattern[at:at + 2] == b"**":
                    stays[-1] |= every
                    at += 2
                elif pattern[at:at + 1] == b"*":
                    stays[-1] |= segment
                    at += 1
                else:
                    one = none.copy()
                    one[pattern[at]] = True
                    symbols.append(segment if pattern[at:at + 1] == b"?" else one)
                    stays.append(none.copy())
                    at += 1
            self.ends.append(len(symbols) - 1)
        self.words = max(1, -(-len(symbols) // 64))
        self.move = self._pack(symbols)
        self.stay = self._pack(stays)
        self.first = np.zeros(self.words, np.uint64)
        for s in starts:
            self.first[s // 64] |= np.uint64(1 << (s % 64))
        # Best rule first: the longest name, then the order given.
        self.order = sorted(range(len(self.rules)), key=lambda i: (-len(self.rules[i].name), i))

    def _pack(self, rows: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((256, self.words), np.uint64)
        for bit, fits in enumerate(rows):
            out[fits, bit // 64] |= np.uint64(1 << (bit % 64))
        return out

    def best(self, column: pa.Array) -> np.ndarray:
        """Index of the rule that decides each string, or -1."""
        flat, offsets = utf8(column)
        length = np.diff(offsets)
        by_length = np.argsort(-length, kind="stable")
        start, length = offsets[:-1][by_length], length[by_length]
        state = np.tile(self.first, (len(length), 1))
        for step in range(int(length[0]) if len(length) else 0):
            live = np.searchsorted(-length, -step, "left")     # strings longer than step
            now = state[:live]
            byte = flat[start[:live] + step]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (moved & self.move[byte]) | (now & self.stay[byte])
        found = np.full(len(length), -1)
        for i in reversed(self.order):
            bit = self.ends[i]
            hit = (state[:, bit // 64] >> np.uint64(bit % 64)) & np.uint64(1)
            found[hit.astype(bool)] = i
        out = np.empty(len(length), np.int64)
        out[by_length] = found
        return out


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty if the URL is null or has no ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], default: str = DEFAULT_VERDICT,
               url: str = "url") -> DataFrame:
    """page_id, host, path, rule (null if none fits) and verdict of every row's URL.

    A null URL, or one without ``://``, has an empty host and path; only a rule whose glob
    fits ``.`` can decide it. Repeated rows are judged each; other columns are ignored.
    """
    automaton = Automaton(rules)
    names = np.array([*(r.name for r in rules), None], object)
    verdicts = np.array([*(r.verdict for r in rules), default], object)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "canonical"):
            best = automaton.best(batch.column("canonical"))
            yield pa.record_batch([*(batch.column(c) for c in ("page_id", "host", "path")),
                                   pa.array(names[best], pa.string()), pa.array(verdicts[best], pa.string())],
                                  ["page_id", "host", "path", "rule", "verdict"])

    host, path = host_and_path(F.col(url))
    id_type = pages.schema["page_id"].dataType.simpleString()
    return (pages.select("page_id", host.alias("host"), path.alias("path"))
            .withColumn("canonical", F.concat(F.lit("."), "host", "path"))
            .mapInArrow(judge, f"page_id {id_type}, host string, path string, rule string, verdict string"))
