"""Language identification by prediction by partial matching.

Every language has a tree of byte contexts, up to ``ORDER`` bytes deep, with the counts of
the bytes seen behind each. A byte costs its code length: at an unseen byte the coder pays
for an escape and drops to the next shorter context. Counts are frozen once learned, so the
cost of a byte behind each context is worked out once, for all languages together, and a
text's exact code length is a sum of table look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.text_arrays import pieces, utf8

ORDER = 3
# Documents per language that the trees are learned from, on average, drawn by hash.
SAMPLE_PER_LANGUAGE = 400
UNKNOWN = "und"


@dataclass
class ContextTrees:
    """Frozen code lengths. ``symbol`` maps bytes to codes, the last code standing for all
    bytes never learned; ``row`` maps a context of three codes to a row of ``bits``."""
    languages: list[str]
    symbol: np.ndarray
    row: np.ndarray
    bits: np.ndarray


def context_counts(docs: DataFrame, lang: str = "lang", text: str = "text") -> DataFrame:
    """How often each run of four bytes occurs, by language. Texts begin behind spaces."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text, 1 << 20):
            found: dict[str, list[np.ndarray]] = {}
            flat, offsets = utf8(batch.column(text))
            for i, name in enumerate(batch.column(lang).to_pylist()):
                b = np.concatenate((np.full(ORDER, 32, np.uint8), flat[offsets[i]:offsets[i + 1]])).astype(np.int64)
                found.setdefault(name, []).append((b[:-3] << 24) | (b[1:-2] << 16) | (b[2:-1] << 8) | b[3:])
            for name, grams in found.items():
                gram, n = np.unique(np.concatenate(grams), return_counts=True)
                yield pa.record_batch([pa.array([name] * len(gram), pa.string()), gram, n], ["lang", "gram", "n"])

    return (docs.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
            .mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def learn(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> ContextTrees:
    """Learn the trees from some ``per_language`` labelled documents of each language.

    A document's hash decides if it is in the sample, at a rate that makes up for its
    language's size; languages with fewer documents are taken whole. Rows with a null language
    or an empty text teach nothing. The sample is bounded, so its counts fit the driver.
    """
    labelled = docs.where(F.col("lang").isNotNull())
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return ContextTrees([], np.zeros(256, np.int64), np.zeros(1, np.int64), np.zeros((1, 1, 0), np.float32))
    rate = F.create_map(*(F.lit(x) for name, n in sizes.items() for x in (name, per_language / n)))
    draw = F.pmod(F.xxhash64(F.col("doc_id").cast("string"), "text"), F.lit(1 << 30)) / (1 << 30)
    sample = labelled.where((F.length("text") > 0) & (draw < rate[F.col("lang")])).select("lang", "text")
    got = context_counts(sample).toArrow()
    names = sorted(set(got.column("lang").to_pylist()))
    return build_trees(names, np.array(got.column("lang").to_pylist()), got.column("gram").to_numpy(),
                       got.column("n").to_numpy())


def build_trees(names: list[str], lang: np.ndarray, gram: np.ndarray, n: np.ndarray) -> ContextTrees:
    """Work out every byte's code length behind every learned context."""
    parts = np.stack([(gram >> s) & 255 for s in (24, 16, 8, 0)], 1)
    seen = np.unique(np.concatenate((parts.ravel(), [32])))
    size = len(seen) + 1
    symbol = np.full(256, size - 1)
    symbol[seen] = np.arange(len(seen))
    code = symbol[parts]
    context = (code[:, 0] * size + code[:, 1]) * size + code[:, 2]
    known = np.unique(context)
    # Row 0 of a pair (b, c) serves contexts whose three bytes were never seen together.
    pairs = np.arange(size * size)
    all_contexts = np.concatenate((pairs, known))
    row = np.tile(pairs, size)
    row[known] = size * size + np.arange(len(known))
    bits = np.empty((len(all_contexts), size, len(names)), np.float32)
    for k, name in enumerate(names):
        at = lang == name
        c, w = code[at], n[at].astype(float)
        p = np.full((1, size), 1 / 256)
        for depth in range(ORDER + 1):
            # Nodes of this depth: one for each run of `depth` codes, for depth 3 the known ones.
            if depth < ORDER:
                node = np.zeros(len(c), np.int64)
                for j in range(ORDER - depth, ORDER):
                    node = node * size + c[:, j]
                nodes = size ** depth
                shorter = np.tile(p, (size, 1)) if depth else p
            else:
                node = np.searchsorted(known, context[at])
                nodes, shorter = len(known), p[known % (size * size)]
                pair_level = p
            counts = np.bincount(node * size + c[:, 3], w, nodes * size).reshape(nodes, size)
            kinds = (counts > 0).sum(1, keepdims=True)
            total = counts.sum(1, keepdims=True) + kinds
            with np.errstate(invalid="ignore", divide="ignore"):
                p = np.where(total == 0, shorter, np.where(counts > 0, counts / total, kinds / total * shorter))
        bits[:, :, k] = -np.log2(np.concatenate((pair_level, p)))
    return ContextTrees(names, symbol, row, bits)


def code_lengths(trees: ContextTrees, column: pa.Array) -> np.ndarray:
    """Bits that each language's coder takes for each whole text."""
    flat, offsets = utf8(column)
    size = trees.bits.shape[1]
    code = trees.symbol[flat]
    space = trees.symbol[32]
    before = [np.concatenate((np.full(k, space), code))[:len(code)] for k in (1, 2, 3)]
    for k, b in enumerate(before, 1):
        for j in range(k):
            edge = offsets[:-1] + j
            b[edge[edge < offsets[1:]]] = space
    row = trees.row[(before[2] * size + before[1]) * size + before[0]]
    cost = trees.bits.reshape(-1, trees.bits.shape[2])[row * size + code]
    total = np.concatenate((np.zeros((1, cost.shape[1])), np.cumsum(cost, 0, dtype=float)))
    return total[offsets[1:]] - total[offsets[:-1]]


def identify(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """All columns of ``docs`` but the text, with ``lang_pred`` and ``score``.

    The shortest code wins; ties go to the first language by name. ``score`` is the
    language's probability given the text, all languages being as likely before. A text
    that is null or has no letter is ``und`` with score 0, as is any text when nothing was
    learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    keep = [c for c in docs.columns if c not in ("text", "lang_pred", "score")]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = shared.value
        names = np.array([*t.languages, UNKNOWN], object)
        for batch in pieces(batches, most=1 << 20):
            letters = batch.column("_letters").to_numpy(zero_copy_only=False).astype(bool)
            if t.languages:
                length = code_lengths(t, batch.column("text"))
                best = length.argmin(1)
                score = 1 / np.exp2(-np.minimum(length - length.min(1, keepdims=True), 1000)).sum(1)
            else:
                best, score = np.zeros(len(batch), int), np.zeros(len(batch))
                letters[:] = False
            best = np.where(letters, best, len(t.languages))
            yield pa.record_batch([*(batch.column(c) for c in keep), pa.array(names[best], pa.string()),
                                   np.where(letters, score, 0.0)], [*keep, "lang_pred", "score"])

    schema = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in keep)
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_letters")
    return docs.select(*keep, "text", letters).mapInArrow(judge, schema + "lang_pred string, score double")
