"""Spelling variants: words that differ by one letter, found through pairs of trie nodes.

All prefixes of all words form a trie, and so do all suffixes. Their nodes are numbered, and
a word is then a row of number pairs (prefix, suffix): with nothing between them, the pair
stands for the word; with one letter skipped, for all words that have any letter there. Two
words are near exactly if they share such a pair. So few words share one, because only the
skipped letter can differ, that no pair is ever common.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.config import require_checkpoint_dir
from matchday.llm.tables import materialize

LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# What a pair stands for: the word itself; the word without one letter; the same, where
# leaving out the letter before would give the same text.
WHOLE, SKIP, SKIP_AGAIN = 0, 1, 2
# Words whose pairs go back to Spark at once.
WORDS_AT_ONCE = 5_000


def word_counts(docs: DataFrame, shortest: int, least: int) -> DataFrame:
    """word and n: runs of at least ``shortest`` letters that occur ``least`` times or more."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)


def common_start(a: str, b: str) -> int:
    return len(os.path.commonprefix((a, b)))


class TrieNumbers:
    """Numbers the prefixes of words that come in order; equal prefixes get equal numbers.

    ``fences`` are the first words of all tasks. Only their prefixes can lie in several
    tasks, so those have numbers known to all (below zero) and the others start at ``first``.
    """

    def __init__(self, fences: list[str]):
        self.fences, self.known, self.next = fences, [], -1
        self.word, self.nodes = "", [0]
        for f in fences:
            self.known.append(self._extend(f, common_start(self.word, f), -1))

    def _extend(self, word: str, same: int, step: int) -> list[int]:
        fresh = len(word) - same
        self.nodes = self.nodes[:same + 1] + list(range(self.next, self.next + step * fresh, step))
        self.next += step * fresh
        self.word = word
        return self.nodes

    def start(self, word: str, first: int) -> None:
        """Begin with a task's first word."""
        at = bisect_right(self.fences, word)
        self.word, self.nodes, self.next = self.fences[at - 1], self.known[at - 1], first
        self.ahead, self.ahead_nodes = (self.fences[at], self.known[at]) if at < len(self.fences) else ("", [0])

    def number(self, word: str) -> list[int]:
        """Numbers of the word's prefixes, from the empty one to the whole word."""
        same, ahead = common_start(self.word, word), common_start(self.ahead, word)
        if ahead > same:
            self.nodes, same = self.ahead_nodes, ahead
        return self._extend(word, same, 1)


def in_order(words: DataFrame, key: Column) -> tuple[DataFrame, list[str]]:
    """Words sorted by a text over all partitions, as column ``key``, and each partition's first."""
    require_checkpoint_dir(words.sparkSession)
    n = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = words.withColumn("key", key).repartitionByRange(n, "key").sortWithinPartitions("key").checkpoint()
    firsts = ordered.groupBy(F.spark_partition_id()).agg(F.min("key").alias("key")).collect()
    return ordered, sorted(r.key for r in firsts)


def _numbered(batches: Iterator[pa.RecordBatch], fences: list[str]) -> Iterator[tuple[pa.RecordBatch, list[list[int]]]]:
    trie = None
    for whole in batches:
        for at in range(0, len(whole), WORDS_AT_ONCE):
            batch = whole.slice(at, WORDS_AT_ONCE)
            keys = batch.column("key").to_pylist()
            if trie is None and keys:
                trie = TrieNumbers(fences)
                # Partitions have different first words, and each has its own range of numbers.
                trie.start(keys[0], (bisect_right(fences, keys[0]) << 40) + 1)
            yield batch, [trie.number(k) for k in keys]


def node_pairs(words: DataFrame, fences: list[str]) -> DataFrame:
    """The pairs (prefix, suffix) of every word, with what they stand for.

    ``words`` (place, word, n, key) come in order, as from :func:`in_order`.
    """
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, nodes in _numbered(batches, fences):
            yield pa.record_batch([*(batch.column(c) for c in ("place", "word", "n")), pa.array(nodes, pa.list_(pa.int64()))],
                                  ["place", "word", "n", "prefixes"])

    forward = words.mapInArrow(prefixes, "place long, word string, n long, prefixes array<long>")
    backward, fences_back = in_order(forward, F.reverse("word"))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, nodes in _numbered(batches, fences_back):
            row = np.repeat(np.arange(len(nodes)), [len(x) for x in nodes])
            before = batch.column("prefixes").flatten().to_numpy()
            after = np.array([x for word in nodes for x in reversed(word)], np.int64)
            # One code point per place, and a zero behind each word.
            letters = np.frombuffer("".join(k[::-1] + "\0" for k in batch.column("key").to_pylist()).encode("utf-32-le"), np.uint32)
            inner = np.flatnonzero(letters)
            again = (inner > 0) & (letters[inner] == letters[inner - 1])
            take = pa.array(np.concatenate((row, row[inner])))
            yield pa.record_batch(
                [np.concatenate((before, before[inner])), np.concatenate((after, after[inner + 1])),
                 batch.column("place").take(take), batch.column("n").take(take),
                 np.concatenate((np.full(len(row), WHOLE, np.int8), np.where(again, SKIP_AGAIN, SKIP).astype(np.int8)))],
                ["prefix", "suffix", "place", "n", "kind"])

    return backward.mapInArrow(pairs, "prefix long, suffix long, place long, n long, kind byte")


def near_words(pairs: DataFrame) -> DataFrame:
    """place, n_near, and best_n and best (place) of the most frequent near word, for words with any.

    A pair has at most one word per letter of the alphabet, and one for the pair alone.
    """
    pair = ["prefix", "suffix"]
    shared = (pairs.withColumn("holders", F.count(F.lit(1)).over(Window.partitionBy(*pair))).where(F.col("holders") > 1)
              .groupBy(*pair).agg(F.collect_list(F.struct((-F.col("n")).alias("n"), "place", "kind")).alias("all")))

    def others(x: Column) -> Column:
        # Two words without one letter are near, whichever it is. A whole word is near those
        # that have one letter more, each of which counts once.
        return F.filter("all", lambda y: (x["place"] != y["place"]) & (
            ((x["kind"] != WHOLE) & (y["kind"] != WHOLE)) | (x["kind"] + y["kind"] == SKIP)))

    each = shared.select(F.explode(F.transform("all", lambda x: F.struct(x["place"].alias("place"), others(x).alias("near")))).alias("x"))
    best = F.array_min("x.near")
    return (each.where(F.size("x.near") > 0)
            .select("x.place", F.size("x.near").alias("near"), F.struct(best["n"].alias("n"), best["place"].alias("place")).alias("best"))
            .groupBy("place").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
            .select("place", "n_near", (-F.col("best.n")).alias("best_n"), F.col("best.place").alias("best")))


def last_forms(forms: DataFrame) -> DataFrame:
    """word and root: the end of the chain that starts with each word's form.

    Forms are ever more frequent, so chains end. Each step doubles the distance covered.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """word, form, root, n, n_near and form_n of every word of the texts.

    Words are runs of letters in lower case (A-Z only), at least ``shortest`` long, with at
    least ``least`` occurrences (n). ``n_near`` counts the words that differ by exactly one
    inserted, deleted or replaced letter. The most frequent of them (of equals, the first in
    code-point order) is the word's ``form`` if it occurs ``ratio`` times as often; else the
    form is null. ``root`` is where forms lead in the end. Null texts hold no words; ids and
    other columns are ignored.
    """
    ordered, fences = in_order(word_counts(docs, shortest, least), F.col("word"))
    # Places follow the words' order.
    words = ordered.withColumn("place", F.monotonically_increasing_id())
    near = materialize(near_words(node_pairs(words, fences)), "near-words")
    names = words.select(F.col("place").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    chosen = (near.join(words.select("place", "n"), "place").where(F.col("best_n") >= ratio * F.col("n"))
              .join(names, "best").select("place", "form", "form_n"))
    known = materialize(words.join(near.select("place", "n_near"), "place", "left").join(chosen, "place", "left")
                        .select("word", "form", "form_n", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near")), "forms")
    roots = last_forms(known.where(F.col("form").isNotNull()))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
