"""Remove passages that an earlier document already holds, byte by byte.

A byte goes if some ``WINDOW`` bytes around it also start in a document with a smaller id.
Comparing every window of a corpus would move many times its size, so the search narrows:

1. In every window, the smallest hash of its short grams marks an anchor. Equal windows
   have equal anchors, wherever they stand. Each task tells its distinct anchors; those
   found again elsewhere set a bit in a map of fixed size, which all tasks then share.
2. Around anchors whose bit is set, the surrounding bytes are dealt out by anchor. Every
   part builds a run-compressed Burrows-Wheeler transform of them. Streaming over it, strings
   that share ``WINDOW`` bytes or more stand together, and each such run keeps its smallest id.
3. An anchor of very many documents is dealt over several parts. There a window's smallest
   id is only the part's own, so these few rows are compared once more, by window.
4. Each document collects its matched ranges and drops those bytes.

A wrongly set bit costs work but changes nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.run_index import sorted_endings
from matchday.llm.tables import materialize
from matchday.llm.text_arrays import _BASE, _BYTE, _power, mix, pieces, utf8

WINDOW = 50
GRAM = 20
SIDE = WINDOW - GRAM
# The map of repeated anchors: 2**27 bits, 16 MB for every task, up to 4 GB of text. It grows
# with larger corpora, so that few of its bits are set, up to 2**30 bits or 128 MB.
MAP_BITS = 27
MOST_MAP_BITS = 30
# An anchor of more documents than this is dealt over several parts. How many stands in a
# second map of fixed size, by the anchor's first 20 bits.
CROWDED = 5_000
CROWD_BITS = 20
# Text per part of the anchors; a task holds one part, some 10 MB, at a time.
PART_BYTES = 8 << 20
# Text whose anchors are worked out at once; that takes some 150 bytes per byte.
PIECE = 1 << 19
# Anchors that a task collects, with some 110 bytes each, before it deals them out. Every deal
# makes a row for each part, so dealing seldom keeps rows few when there are many parts.
HELD = 500_000
_OTHER_BASE = 0xD6E8FEB86659FD93


def pack(values: np.ndarray) -> bytes:
    """An array's bytes, compressed better than a shuffle does: entropy-coded."""
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 1)


def unpack(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def _sliding(values: np.ndarray, n: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of n values, by doubling."""
    out, width = values, 1
    while width < n:
        step = min(width, n - width)
        out = pick(out[:len(out) - step], out[step:])
        width += step
    return out


def anchors(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(bytes, row offsets, anchor positions, anchor hashes, anchor rows) of a column."""
    flat, offsets = utf8(column)
    n = len(flat)
    none = np.zeros(0, np.int64)
    if n < WINDOW:
        return flat, offsets, none, none.astype(np.uint64), none
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[flat] * _power(_BASE, n), dtype=np.uint64)))
    gram = mix((total[GRAM:] - total[:-GRAM]) * _power(pow(_BASE, -1, 2**64), n - GRAM + 1)) | np.uint64(1)
    least = _sliding(gram, SIDE + 1, np.minimum)          # by start of a window
    inside = np.zeros(n + 1, np.int64)                    # windows that stay in one row
    lengths = np.diff(offsets)
    whole = lengths >= WINDOW
    np.add.at(inside, offsets[:-1][whole], 1)
    np.add.at(inside, offsets[1:][whole] - WINDOW + 1, -1)
    least = np.where(np.cumsum(inside)[:len(least)] > 0, least, np.uint64(0))
    around = np.concatenate((np.zeros(SIDE, np.uint64), least, np.zeros(SIDE, np.uint64)))
    at = np.flatnonzero(_sliding(around, SIDE + 1, np.maximum)[:len(gram)] == gram)
    # Minima lie near zero; mixed again, they spread evenly over parts and bits.
    return flat, offsets, at, mix(gram[at]), np.searchsorted(offsets, at, "right") - 1


def repeated_anchors(docs: DataFrame, parts: int, crowded: int, map_bits: int = MAP_BITS) -> tuple[np.ndarray, np.ndarray]:
    """The map of anchors that occur in more than one document, packed to bytes, and the map
    of how often to halve the crowd at an anchor."""
    shift = np.uint64(64 - parts.bit_length() + 1)

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            # Anchors are distinct by document, so their number is that of documents.
            value, n = np.unique(np.concatenate([*held, np.zeros(0, np.uint64)]), return_counts=True)
            cut = np.searchsorted(value >> shift if parts > 1 else np.zeros(len(value)), np.arange(parts + 1))
            rows = [k for k in range(parts) if cut[k] < cut[k + 1]]
            held.clear()
            return pa.record_batch([pa.array(rows, pa.int32()),
                                    pa.array([value[cut[k]:cut[k + 1]].tobytes() for k in rows], pa.binary()),
                                    pa.array([pack(n[cut[k]:cut[k + 1]]) for k in rows], pa.binary())],
                                   ["part", "anchors", "n"])
        for batch in pieces(batches, most=PIECE):
            _, _, _, gram, row = anchors(batch.column("text"))
            order = np.lexsort((row, gram))
            gram, row = gram[order], row[order]
            new = np.ones(len(gram), bool)
            new[1:] = (gram[1:] != gram[:-1]) | (row[1:] != row[:-1])
            held.append(gram[new])
            if sum(map(len, held)) > 1_000_000:
                yield flush()
        yield flush()

    def slot(value: np.ndarray, bits: int, part: int) -> np.ndarray:
        return (value >> np.uint64(64 - bits)).astype(np.int64) - part * ((1 << bits) // parts)

    def compare(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, told = key[0].as_py(), list(batches)
        value = np.concatenate([np.frombuffer(b.as_py(), np.uint64) for t in told for b in t.column("anchors")])
        n = np.concatenate([unpack(b.as_py(), np.int64) for t in told for b in t.column("n")])
        order = np.argsort(value)
        value, n = value[order], n[order]
        first = np.flatnonzero(np.concatenate(([True], value[1:] != value[:-1])))
        value, n = value[first], np.add.reduceat(n, first)
        bits = np.zeros((1 << map_bits) // parts, bool)
        bits[slot(value[n > 1], map_bits, part)] = True
        halvings = np.zeros((1 << CROWD_BITS) // parts, np.uint8)
        crowd = n > crowded
        np.maximum.at(halvings, slot(value[crowd], CROWD_BITS, part), np.ceil(np.log2(n[crowd] / crowded)).astype(np.uint8))
        yield pa.record_batch([pa.array([part], pa.int32()), pa.array([np.packbits(bits).tobytes()], pa.binary()),
                               pa.array([halvings.tobytes()], pa.binary())], ["part", "bits", "halvings"])

    told = docs.select("text").mapInArrow(tell, "part int, anchors binary, n binary")
    known, crowds = np.zeros((1 << map_bits) // 8, np.uint8), np.zeros(1 << CROWD_BITS, np.uint8)
    # Both maps have a fixed size. Collected at once, their parts are compared side by side.
    for row in told.groupBy("part").applyInArrow(compare, "part int, bits binary, halvings binary").collect():
        for out, data in ((known, row.bits), (crowds, row.halvings)):
            out[row.part * len(data):(row.part + 1) * len(data)] = np.frombuffer(data, np.uint8)
    return known, crowds


DEALT = ("around", "ids", "marks", "place", "left", "right", "crowd")


def dealt_out(found: Iterator[tuple[np.ndarray, ...]], parts: int, most: int = HELD) -> Iterator[pa.RecordBatch]:
    """Anchors, given as their parts and the columns of ``DEALT``, with one row for each part.

    Those of several pieces of text go together, up to ``most`` anchors and one piece.
    """
    held: list[tuple[np.ndarray, ...]] = []

    def flush() -> pa.RecordBatch:
        part, *columns = (np.concatenate(c) for c in zip(*held))
        held.clear()
        order = np.argsort(part, kind="stable")
        cut = np.searchsorted(part[order], np.arange(parts + 1))
        rows = [k for k in range(parts) if cut[k] < cut[k + 1]]

        def packed(values: np.ndarray) -> pa.Array:
            return pa.array([pack(values[order[cut[k]:cut[k + 1]]]) for k in rows], pa.binary())
        return pa.record_batch([pa.array(rows, pa.int32()), *map(packed, columns)], ["part", *DEALT])
    for columns in found:
        held.append(columns)
        if sum(len(h[0]) for h in held) > most:
            yield flush()
    if held:
        yield flush()


def repeated_ranges(docs: DataFrame, parts: int, crowded: int = CROWDED, map_bits: int = MAP_BITS) -> DataFrame:
    """mark, start and end (bytes) of ranges whose windows an earlier document holds."""
    shared = docs.sparkSession.sparkContext.broadcast(repeated_anchors(docs, parts, crowded, map_bits))
    shift = np.uint64(64 - parts.bit_length() + 1)
    full = SIDE + GRAM + SIDE

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        known, crowds = shared.value
        for batch in pieces(batches, most=PIECE):
            flat, offsets, at, gram, row = anchors(batch.column("text"))
            bit = (gram >> np.uint64(64 - map_bits)).astype(np.int64)
            hit = (known[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 > 0
            at, gram, row = at[hit], gram[hit], row[hit]
            part = (gram >> shift).astype(np.int64) if parts > 1 else np.zeros(len(gram), np.int64)
            halvings = crowds[(gram >> np.uint64(64 - CROWD_BITS)).astype(np.int64)]
            # Documents of a crowd go to the anchor's part and those behind it.
            turn = mix(batch.column("mark").to_numpy().astype(np.uint64))[row].astype(np.int64)
            part = (part + (turn & ((1 << halvings.astype(np.int64)) - 1))) % parts
            if not len(at):
                continue
            # Bytes around each anchor; how many lie in the document says which count.
            padded = np.concatenate((np.zeros(SIDE, np.uint8), flat, np.zeros(SIDE, np.uint8)))
            ids = batch.column("id").to_numpy(zero_copy_only=False)[row].astype(np.int64)
            marks = batch.column("mark").to_numpy()[row]
            left = np.minimum(at - offsets[row], SIDE).astype(np.uint8)
            right = np.minimum(offsets[row + 1] - at - GRAM, SIDE).astype(np.uint8)
            place = (at - offsets[row]).astype(np.int64)
            around = np.lib.stride_tricks.sliding_window_view(padded, full)[at]
            yield part, around, ids, marks, place, left, right, halvings > 0

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return dealt_out(surroundings(batches), parts)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = list(batches)

        def whole(name: str, kind) -> np.ndarray:
            return np.concatenate([unpack(b.as_py(), kind) for t in tables for b in t.column(name)])
        ids, marks, place = (whole(c, np.int64) for c in ("ids", "marks", "place"))
        left, right, crowd = whole("left", np.uint8), whole("right", np.uint8), whole("crowd", bool)
        columns = np.ascontiguousarray(whole("around", np.uint8).reshape(-1, full).T)
        tables.clear()
        start = np.full(len(ids), -1)
        end = np.full(len(ids), -1)
        for column, order, common in sorted_endings(columns):
            if column > SIDE:
                continue                                  # fewer bytes than a window from here on
            before = SIDE - column                        # bytes of the window before the anchor
            fits = ((left >= before) & (right >= SIDE - before))[order]
            order, group = order[fits], np.cumsum(common < WINDOW)[fits]
            if not len(order):
                continue
            who = ids[order]
            run = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
            smallest = np.repeat(np.minimum.reduceat(who, run), np.diff(np.append(run, len(who))))
            again = order[smallest < who]
            start[again] = place[again] - before
            end[again] = np.maximum(end[again], place[again] - before + WINDOW)
            left_open = order[(smallest == who) & crowd[order]]
            if len(left_open):
                keys = np.zeros((2, len(left_open)), np.uint64)
                for c in range(WINDOW):
                    value = _BYTE[columns[column + c][left_open]]
                    keys[0] += value * _power(_BASE, WINDOW)[c]
                    keys[1] += value * _power(_OTHER_BASE, WINDOW)[c]
                at = place[left_open]
                yield pa.record_batch([marks[left_open], at - before, at - before + WINDOW, at, ids[left_open],
                                       *keys.view(np.int64)], ["mark", "start", "end", "place", "id", "key", "key2"])
        hit = start >= 0
        none = pa.nulls(int(hit.sum()), pa.int64())
        yield pa.record_batch([marks[hit], start[hit], end[hit], place[hit], none, none, none],
                              ["mark", "start", "end", "place", "id", "key", "key2"])

    dealt = docs.select("id", "mark", "text").mapInArrow(
        deal, "part int, around binary, ids binary, marks binary, place binary, left binary, right binary, crowd binary")
    found = materialize(dealt.groupBy("part").applyInArrow(
        look_up, "mark long, start long, end long, place long, id long, key long, key2 long"), "ranges")
    # Windows of crowds, one document for each part: all but the smallest id are repeats.
    window = ("key", "key2")
    crowds = found.where(F.col("key").isNotNull())
    first = (crowds.groupBy(*window).agg(F.min("id").alias("first"), F.max("id").alias("last"))
             .where(F.col("first") < F.col("last")).drop("last"))
    # Ranges around one anchor all hold it, so together they are one range.
    late = (crowds.join(first, [*window]).where(F.col("id") > F.col("first"))
            .groupBy("mark", "place").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    return found.where(F.col("key").isNull()).select("mark", "start", "end").unionByName(late.drop("place"))


def remove_repeated_passages(docs: DataFrame, with_text: bool = False, part_bytes: int = PART_BYTES,
                             crowded: int = CROWDED) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256; the remaining bytes if wanted.

    ``doc_id`` is an integer. A null text is empty. Documents with equal or null ids never
    count as earlier than each other; null ids come first. Texts under 50 bytes stay whole.
    Rows repeating both id and text are judged alike. Other columns are ignored.
    """
    smallest = F.lit(-2**63).cast("long")
    keyed = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), smallest).alias("id"),
                        F.xxhash64(F.col("doc_id").cast("string"), "text").alias("mark"), "text")
    size = keyed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = min(1 << (size // part_bytes).bit_length(), 1 << 20)
    map_bits = min(max(MAP_BITS, size.bit_length() - 5), MOST_MAP_BITS)
    ranges = (repeated_ranges(keyed, parts, crowded, map_bits).distinct()
              .groupBy("mark").agg(F.collect_list(F.struct("start", "end")).alias("ranges")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            out = []
            for text, spans in zip(batch.column("text"), batch.column("ranges")):
                b = (text.as_py() or "").encode()
                if spans.as_py():
                    pairs = sorted((s["start"], s["end"]) for s in spans.as_py())
                    kept, at, runs = [], 0, 0
                    for s, e in pairs:
                        if s > at or not runs:
                            runs += 1
                            kept.append(b[at:s])
                        at = max(at, e)
                    rest = b"".join([*kept, b[at:]])
                    out.append((len(b), len(b) - len(rest), runs, hashlib.sha256(rest).hexdigest(), rest))
                else:
                    out.append((len(b), 0, 0, hashlib.sha256(b).hexdigest(), b))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            columns = [pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)][:5 if with_text else 4]
            yield pa.record_batch([batch.column("doc_id"), *columns],
                                  ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"][:1 + len(columns)])

    return (keyed.join(ranges, "mark", "left").select("doc_id", "text", "ranges").mapInArrow(
        cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, "
             "kept_sha256 string" + (", kept binary" if with_text else "")))
