"""Find benchmark items inside documents, whole or slightly changed.

Windows as long as an item get a SimHash over their word shingles. Fingerprints are cut
into blocks; if two differ in at most RADIUS bits, some block differs in at most two, so
looking up each block's neighbourhood finds every fingerprint within the radius. A match
counts only if the exact weighted similarity of the shingle sets is high enough.

A window without any shingle of a benchmark item cannot be similar to one, so only windows
around such shingles are fingerprinted. A document shorter than the item is one window. Items
are a small query set: they are held by all tasks, in blocks of bounded size, while documents
are read in place and never shuffled. Weights come from all items, whatever their block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.tables import materialize
from matchday.llm.text_arrays import Words, pieces

SHINGLE = 5
SIMILARITY = 0.8
BLOCKS = 8
RADIUS = 3 * BLOCKS - 1
# Items that a task holds at once (some 3 KB each); more items take more passes.
ITEMS_AT_ONCE = 5_000
# Windows that are fingerprinted at once: 4 MB of sums.
WINDOWS_AT_ONCE = 4_096

_BITS = np.arange(64, dtype=np.uint64)
_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)


def simhashes(shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """SimHash of the ``length`` shingles from each start on."""
    signs = np.where((shingles[:, None] >> _BITS) & np.uint64(1), 1.0, -1.0) * weights[:, None]
    total = np.concatenate((np.zeros((1, 64)), np.cumsum(signs, 0)))
    # A small bias decides even sums, so that rounding cannot.
    up = total[starts + length] - total[starts] > 1e-6
    return (up.astype(np.uint64) << _BITS).sum(1, dtype=np.uint64)


class ItemIndex:
    """Benchmark items by length, with their shingles, weights and fingerprint blocks.

    ``n_items`` counts all items, of which these may be a part; ``common`` and ``holders`` are
    the shingles that several of all items hold, in order, and how many do.
    """

    def __init__(self, ids: list, texts: list[str | None], n_items: int, common: np.ndarray, holders: np.ndarray):
        w = Words(pa.array(texts, pa.string()))
        h = w.shingles(SHINGLE)
        spans = [(a, b) for a, b in zip(w.first[:-1].tolist(), w.first[1:].tolist())]
        self.ids = [i for i, (a, b) in zip(ids, spans) if b - a >= SHINGLE]
        self.words = np.array([b - a for a, b in spans if b - a >= SHINGLE], int)
        rows = [h[a:b - SHINGLE + 1] for a, b in spans if b - a >= SHINGLE]
        self.sets = [np.unique(r) for r in rows]
        every = np.concatenate([*self.sets, np.zeros(0, np.uint64)])
        self.known = np.unique(every)
        # Shingles that many items share say less: the weight falls with their number.
        self.common, self.weight, self.single = common, np.log2(1 + n_items / holders), np.log2(1 + n_items)
        owner = np.repeat(np.arange(len(rows)), [len(s) for s in self.sets])
        order = np.argsort(every, kind="stable")
        self.owner, self.owned = owner[order], np.searchsorted(every[order], self.known)
        self.owned = np.append(self.owned, len(every))
        prints = np.array([simhashes(r, self.weigh(r), np.array([0]), len(r))[0] for r in rows], np.uint64)
        self.prints = prints
        value = np.arange(256)
        # near[block][value]: items whose block differs from the value in at most two bits.
        self.near = np.stack([_ONES[value[:, None] ^ ((prints >> np.uint64(8 * b)) & np.uint64(255)).astype(int)] <= 2
                              for b in range(BLOCKS)])

    def weigh(self, shingles: np.ndarray) -> np.ndarray:
        if not len(self.common):
            return np.full(len(shingles), self.single)
        at = np.minimum(np.searchsorted(self.common, shingles), len(self.common) - 1)
        return np.where(self.common[at] == shingles, self.weight[at], self.single)

    def similarity(self, item: int, window: np.ndarray) -> float:
        """Weight of the common shingles over that of all shingles."""
        s = np.unique(window)
        common = np.intersect1d(s, self.sets[item], assume_unique=True)
        shared = self.weigh(common).sum()
        return float(shared / (self.weigh(s).sum() + self.weigh(self.sets[item]).sum() - shared))

    def search(self, shingles: np.ndarray, hits: np.ndarray, least: float) -> list[tuple[int, float, int]]:
        """(item, similarity, first word) of each item found in one text, its best window."""
        wanted: dict[int, set[int]] = {}
        for at in hits.tolist():
            k = int(np.searchsorted(self.known, shingles[at]))
            for item in self.owner[self.owned[k]:self.owned[k + 1]].tolist():
                wanted.setdefault(int(self.words[item]), set()).add(at)
        found: dict[int, tuple[float, int]] = {}
        for words, at in wanted.items():
            length = min(words - SHINGLE + 1, len(shingles))
            near = np.zeros(len(shingles) + 1, int)
            places = np.array(sorted(at))
            np.add.at(near, np.maximum(places - length + 1, 0), 1)
            np.add.at(near, places + 1, -1)
            starts = np.flatnonzero(np.cumsum(near)[:len(shingles) - length + 1] > 0)
            same = np.flatnonzero(self.words == words)
            # Windows in a row share their sums; texts between hits are left out.
            for row in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1):
                for first in range(0, len(row), WINDOWS_AT_ONCE):
                    self._compare(shingles, row[first:first + WINDOWS_AT_ONCE], length, same, least, found)
        return [(item, s, start) for item, (s, start) in sorted(found.items())]


    def _compare(self, shingles: np.ndarray, starts: np.ndarray, length: int, same: np.ndarray, least: float,
                 found: dict[int, tuple[float, int]]) -> None:
        """Compare the windows from ``starts`` on with the items ``same``; keep the best of each."""
        low = starts[0]
        part = shingles[low:starts[-1] + length]
        prints = simhashes(part, self.weigh(part), starts - low, length)
        close = np.zeros((len(starts), len(same)), bool)
        for b in range(BLOCKS):
            close |= self.near[b][((prints >> np.uint64(8 * b)) & np.uint64(255)).astype(int)][:, same]
        for i, j in zip(*np.nonzero(close)):
            item = int(same[j])
            if int(prints[i] ^ self.prints[item]).bit_count() <= RADIUS:
                s = self.similarity(item, shingles[starts[i]:starts[i] + length])
                if s >= least and s > found.get(item, (0.0, 0))[0]:
                    found[item] = (s, int(starts[i]))


def shared_shingles(items: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of items long enough, and the shingles that several hold, with how many do."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            w = Words(batch.column("text"))
            h = w.shingles(SHINGLE)
            sets = [np.unique(h[a:b - SHINGLE + 1]).view(np.int64) for a, b in zip(w.first[:-1], w.first[1:]) if b - a >= SHINGLE]
            yield pa.record_batch([pa.array(sets, pa.list_(pa.int64()))], ["shingles"])

    sets = materialize(items.select("text").mapInArrow(cut, "shingles array<long>"), "item-shingles")
    held = sets.select(F.explode("shingles").alias("shingle")).groupBy("shingle").count().where("count > 1").toArrow()
    common = held.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(common)
    return sets.count(), common[order], held.column("count").to_numpy()[order]


def find_leaks(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id, item_id, similarity, first_word and n_words for each item found in a document.

    The window most similar to the item is given; a document with fewer words than the item
    is compared as a whole. Null and empty texts hold no item. Items and documents with fewer than five words are too short to prove a leak. Repeated rows are searched each; other columns are ignored.
    """
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    item_type = items.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {doc_type}, item_id {item_type}, similarity double, first_word int, n_words int"

    weights = shared_shingles(items)

    def search(block: list) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(ItemIndex([r[0] for r in block], [r[1] for r in block], *weights))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in pieces(batches):
                w = Words(batch.column("text"))
                h = w.shingles(SHINGLE)
                at = np.minimum(np.searchsorted(index.known, h), max(0, len(index.known) - 1))
                hits = np.flatnonzero(index.known[at] == h) if len(index.known) else np.zeros(0, int)
                doc = np.searchsorted(w.first, hits, "right") - 1
                hits, doc = (x[hits + SHINGLE <= w.first[doc + 1]] for x in (hits, doc))
                ids, rows = batch.column("doc_id"), []
                for d in np.unique(doc).tolist():
                    a, b = w.first[d], w.first[d + 1] - SHINGLE + 1
                    rows += [(d, *f) for f in index.search(h[a:b], hits[doc == d] - a, similarity)]
                yield pa.record_batch(
                    [ids.take(pa.array([r[0] for r in rows], pa.int64())),
                     pa.array([index.ids[r[1]] for r in rows], item_arrow), pa.array([r[2] for r in rows], pa.float64()),
                     pa.array([r[3] for r in rows], pa.int32()),
                     pa.array([index.words[r[1]] for r in rows], pa.int32())],
                    ["doc_id", "item_id", "similarity", "first_word", "n_words"])
        return docs.select("doc_id", "text").mapInArrow(run, schema)

    from pyspark.sql.pandas.types import to_arrow_type
    item_arrow = to_arrow_type(items.schema["item_id"].dataType)
    found, block = [], []
    for row in items.select("item_id", "text").toLocalIterator():
        block.append(row)
        if len(block) == ITEMS_AT_ONCE:
            found.append(search(block))
            block = []
    if block or not found:
        found.append(search(block))
    return reduce(DataFrame.unionAll, found)


def drop_leaks(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents in which no item was found, with all their columns.

    Texts decide, not ids, so null and repeated ids are fine.
    """
    mark = F.xxhash64("text")
    leaked = find_leaks(docs.select(mark.alias("doc_id"), "text"), items, similarity)
    return docs.join(leaked.select(F.col("doc_id").alias("_leaked")).distinct(), mark == F.col("_leaked"), "left_anti")
