"""Near-duplicate documents by min-max hashing, with every link confirmed on full sets.

Both the smallest and the largest value of each permutation are kept, so 32 hash functions
give 64 signature values. Documents that agree in a whole band of values share a bucket.
Documents with equal shingle sets are one class from the start. Within a bucket, all members
first meet one of them, which joins most groups with little work. Buckets that then still hold
several groups are compared in full: their members are dealt out in squares, and one matrix
product gives what every two members of a square have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.components import merge_groups
from matchday.llm.tables import materialize
from matchday.llm.text_arrays import Words, mix, pieces

HASHES = 32
# Sixteen bands of four values: a pair with similarity 0.85 is missed once in 100,000.
BAND_ROWS = 4
# Members of a bucket, and their shingles together, that fill one side of a square.
SIDE_MEMBERS = 2_000
SIDE_SHINGLES = 1 << 21
# Shingles that one matrix product covers.
COLUMNS = 2_048

_rng = np.random.default_rng(7)
_FLIP = _rng.integers(0, 2**64, (HASHES, 1), dtype=np.uint64)
_FACTOR = _rng.integers(0, 2**63, (HASHES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array, n: int) -> list[np.ndarray]:
    """Each text's distinct n-word shingles as sorted hashes. A text with fewer words is one
    shingle; one without words has none."""
    w = Words(column)
    h = w.shingles(n)
    out = []
    for a, b in zip(w.first[:-1].tolist(), w.first[1:].tolist()):
        if b - a >= n:
            out.append(np.unique(h[a:b - n + 1]))
        elif b > a:
            short = np.uint64(b - a)
            for x in w.hash[a:b]:
                short = mix(np.array([short ^ x]))[0]
            out.append(np.array([short]))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def bands(shingles: np.ndarray) -> np.ndarray:
    """Band keys of one set: rows of BAND_ROWS minima, then of as many maxima."""
    low = np.full((HASHES, 1), 2**64 - 1, np.uint64)
    high = np.zeros((HASHES, 1), np.uint64)
    for at in range(0, len(shingles), 4096):
        v = mix_light((shingles[None, at:at + 4096] ^ _FLIP) * _FACTOR)
        low = np.minimum(low, v.min(1, keepdims=True))
        high = np.maximum(high, v.max(1, keepdims=True))
    both = np.concatenate((low, high)).reshape(-1, BAND_ROWS)
    key = np.zeros(len(both), np.uint64)
    for j in range(BAND_ROWS):
        key = mix(key ^ both[:, j])
    return key


def mix_light(h: np.ndarray) -> np.ndarray:
    return h ^ (h >> np.uint64(32))


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit fingerprint of the set (two longs) and the band keys."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sets = shingle_sets(batch.column("text"), words)
            one = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
            two = np.array([mix(s ^ np.uint64(99)).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
            keys = [bands(s).view(np.int64) if len(s) else None for s in sets]
            yield pa.record_batch([batch.column("doc_id"), np.array([len(s) for s in sets], np.int64), one, two,
                                   pa.array(keys, pa.list_(pa.int64()))],
                                  ["doc_id", "n_shingles", "one", "two", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_shingles long, one long, two long, bands array<long>")


def confirmed(pairs: DataFrame, texts: DataFrame, words: int, similarity: tuple[int, int]) -> DataFrame:
    """Pairs (a, b) with whether the full shingle sets are similar enough."""
    id_type = pairs.schema["a"].dataType.simpleString()
    joined = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
              .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))
    least, of = similarity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text_a"):
            left, linked = shingle_sets(batch.column("text_a"), words), []
            at = 0
            for part in pieces(iter([batch]), "text_b"):
                for s in shingle_sets(part.column("text_b"), words):
                    x = left[at]
                    shared = len(x) + len(s) - len(np.unique(np.concatenate((x, s))))
                    linked.append(of * shared >= least * (len(x) + len(s) - shared))
                    at += 1
            yield pa.record_batch([batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_())],
                                  ["a", "b", "linked"])

    return joined.select("a", "b", "text_a", "text_b").mapInArrow(run, f"a {id_type}, b {id_type}, linked boolean")


def common_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles every set on the left has in common with every one on the right."""
    both = [*left, *right]
    row = np.repeat(np.arange(len(both)), [len(x) for x in both])
    _, column, holders = np.unique(np.concatenate(both), return_inverse=True, return_counts=True)
    # Shingles of one set alone count for nothing, and the others are numbered anew.
    shared = holders > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, (first, first + COLUMNS))
        held = np.zeros((len(both), COLUMNS), np.float32)
        held[row[a:b], column[a:b] - first] = 1
        out += held[:len(left)] @ held[len(left):].T
    return out.astype(np.int64)


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """As few (row, column) links as connect all that the matrix links."""
    out, rows, columns = [], linked.any(1), np.ones(linked.shape[1], bool)
    while rows.any():
        todo = [int(rows.argmax())]
        rows[todo[0]] = False
        while todo:
            r = todo.pop()
            for c in np.flatnonzero(linked[r] & columns).tolist():
                columns[c] = False
                out.append((r, c))
                more = np.flatnonzero(linked[:, c] & rows).tolist()
                rows[more] = False
                out += [(x, c) for x in more]
                todo += more
    return out


def links_within(members: DataFrame, texts: DataFrame, words: int, similarity: tuple[int, int]) -> DataFrame:
    """Links (a, b) that connect all similar members of a bucket.

    ``members`` (bucket, rep, component, size) are dealt to the sides of squares. Every square
    is a task's work of its own, so a bucket of any size spreads over all tasks.
    """
    id_type = members.schema["rep"].dataType.simpleString()
    least, of = similarity
    sides = members.groupBy("bucket").agg(F.greatest(F.ceil(F.count("*") / SIDE_MEMBERS), F.ceil(F.sum("size") / SIDE_SHINGLES))
                                          .cast("int").alias("sides"))
    own = F.pmod(F.xxhash64("rep"), F.col("sides")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("sides") - 1)).alias("other")
    dealt = (members.join(sides, "bucket").select("bucket", "rep", "component", own.alias("own"), other)
             .select("bucket", "rep", "component", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
             .join(texts.withColumnRenamed("doc_id", "rep"), "rep"))

    def compare(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        square = pa.Table.from_batches(batches).combine_chunks()
        sets = [s for batch in pieces(iter(square.to_batches())) for s in shingle_sets(batch.column("text"), words)]
        side = square.column("own").to_numpy()
        _, component = np.unique(np.array(square.column("component").to_pylist(), object).astype(str), return_inverse=True)
        left, right = np.flatnonzero(side == key[1].as_py()), np.flatnonzero(side == key[2].as_py())
        links = []
        if len(left) and len(right) and len(np.unique(component)) > 1:
            size = np.array([len(s) for s in sets], np.int64)
            common = common_shingles([sets[i] for i in left], [sets[i] for i in right])
            every = size[left][:, None] + size[right][None] - common
            linked = (of * common >= least * every) & (component[left][:, None] != component[right][None])
            links = spanning_links(linked)
        rep = square.column("rep").combine_chunks()
        yield pa.record_batch([rep.take(pa.array([left[a] for a, _ in links], pa.int64())),
                               rep.take(pa.array([right[b] for _, b in links], pa.int64()))], ["a", "b"])

    return dealt.groupBy("bucket", "i", "j").applyInArrow(compare, f"a {id_type}, b {id_type}")


def near_duplicates(docs: DataFrame, words: int = 5, similarity: tuple[int, int] = (80, 100)) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document.

    Documents are linked if ``similarity`` (as a fraction) of all their word shingles are
    common. ``component_id`` is the smallest id that links reach; only that one is kept. A
    null, empty or blank text is linked with nothing. Rows repeating an id are each judged
    and share its component. Null ids are kept, as components of their own. Other columns
    are ignored.
    """
    known = materialize(sketch(docs, words), "sketches")
    usable = known.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    # Equal sets are one class; its smallest id stands for it from here on.
    key = ["n_shingles", "one", "two"]
    classes = materialize(usable.groupBy(*key).agg(F.min("doc_id").alias("rep"), F.first("bands").alias("bands")), "classes")
    member = classes.select("rep", F.col("n_shingles").alias("size"), F.posexplode("bands").alias("band", "value"))
    shared = materialize(member.groupBy("band", "value").agg(F.count("*").alias("n")).where(F.col("n") > 1).drop("n"),
                         "shared")
    buckets = materialize(member.join(shared, ["band", "value"])
                          .select(F.xxhash64("band", "value").alias("bucket"), "rep", "size"), "buckets")
    texts = materialize(docs.select("doc_id", "text").join(
        buckets.select(F.col("rep").alias("doc_id")).distinct(), "doc_id", "left_semi"), "candidates")

    groups = buckets.select("rep").distinct().withColumn("component", F.col("rep"))

    # Every member meets the first of its bucket, if their sizes allow a link.
    first = buckets.groupBy("bucket").agg(F.min(F.struct("rep", "size")).alias("first"))
    near_size = F.greatest("size", "first.size") * similarity[0] <= F.least("size", "first.size") * similarity[1]
    pairs = (buckets.join(first, "bucket").where((F.col("rep") != F.col("first.rep")) & near_size)
             .select(F.col("rep").alias("a"), F.col("first.rep").alias("b")).distinct())
    found = materialize(confirmed(pairs, texts, words, similarity).where("linked"), "first-links")
    groups = merge_groups(groups, found.select("a", "b"))

    # Two members alone have met. In larger buckets, other members of two groups may be similar.
    at = buckets.join(groups, "rep")
    open_ = (at.groupBy("bucket").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
             .where((F.col("n") > 2) & (F.col("low") < F.col("high"))).select("bucket"))
    left = materialize(at.join(open_, "bucket", "left_semi"), "open")
    if not left.isEmpty():
        found = materialize(links_within(left, texts, words, similarity), "last-links")
        groups = merge_groups(groups, found)

    of_class = (classes.join(groups, "rep", "left")
                .select(*key, F.coalesce("component", "rep").alias("component_id")))
    return (known.join(of_class, key, "left")
            .select("doc_id", "n_shingles", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def keep_one_of_each(docs: DataFrame, words: int = 5, similarity: tuple[int, int] = (80, 100)) -> DataFrame:
    """The documents without all but the first of each group, with all their columns.

    The smallest id stays (null first). Rows are told apart by their place in ``docs``, which
    must be a table read from files: so repeated rows, ids and null ids are single documents.
    """
    row = F.monotonically_increasing_id()
    numbered = docs.select(F.struct("doc_id", row.alias("row")).alias("doc_id"), "text")
    extra = near_duplicates(numbered, words, similarity).where(~F.col("kept")).select(F.col("doc_id.row").alias("_row"))
    return (docs.select(F.struct("*").alias("_document"), row.alias("_row")).join(extra, "_row", "left_anti")
            .select("_document.*"))
