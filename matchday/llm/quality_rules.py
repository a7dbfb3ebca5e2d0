"""Quality filtering by a decision list learned from labelled documents.

Text statistics are DataFrame expressions. Sequential covering learns the rules: grow a
conjunction of thresholds until it covers only rejected documents, prune it on rows held
back, drop what it covers, repeat. The list becomes one ordered CASE expression, so
judging a corpus is a single pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.llm.expressions import SPACES, count_chars, let, words

SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Labelled documents that rules are learned from, taken in hash order.
SAMPLE_ROWS = 20_000
FEATURES = ("n_words", "word_length", "symbols_per_word", "repeated_lines", "repeated_words",
            "capitals", "exclamations", "digits", "distinct_words")


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        c = F.col(self.feature)
        return c > self.threshold if self.above else c <= self.threshold

    def fits(self, x: np.ndarray) -> np.ndarray:
        v = x[:, FEATURES.index(self.feature)]
        return v > self.threshold if self.above else v <= self.threshold


@dataclass(frozen=True)
class DecisionList:
    """Documents that fit any rule (a conjunction) are rejected; the first that fits names it."""
    rules: list[list[Condition]] = field(default_factory=list)

    def column(self) -> Column:
        """Number of the first rule that fits, null if none does."""
        out = None
        for i, rule in enumerate(self.rules):
            fits = rule[0].column()
            for c in rule[1:]:
                fits = fits & c.column()
            out = F.when(fits, i) if out is None else out.when(fits, i)
        return F.lit(None).cast("int") if out is None else out


def repeated_window_words(hashes: Column, window: int = WINDOW) -> Column:
    """Words inside windows that occur twice or more in one text, the first included."""
    def covered(h: Column) -> Column:
        # Sorted by hash, equal windows are neighbours; their starts then give the union.
        ranked = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        starts = let(ranked, lambda r: F.sort_array(F.transform(
            F.filter(r, lambda x, k: (F.get(r, k - 1)["h"] == x["h"]) | (F.get(r, k + 1)["h"] == x["h"])),
            lambda x: x["i"])))
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda v, k: F.least(F.lit(window), F.coalesce(v - F.get(s, k - 1), F.lit(window)))),
            F.lit(0).cast("long"), lambda total, v: total + v))

    windows = let(hashes, lambda h: F.when(F.size(h) > window, F.transform(
        F.sequence(F.lit(1), F.size(h) - (window - 1)), lambda i: F.xxhash64(F.slice(h, i, window)))))
    return let(windows, lambda w: F.when(w.isNull() | (F.size(F.array_distinct(w)) == F.size(w)), F.lit(0).cast("long"))
               .otherwise(covered(w)))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by its counts and ratios. A null text counts as empty: all zero."""
    keep = [c for c in docs.columns if c != text and c not in _STATISTICS]
    t = F.coalesce(F.col(text), F.lit(""))
    filled = F.filter(F.split(t, "\n", -1), lambda line: line.rlike(r"[^ \t-\r]"))
    counted = docs.select(
        *keep, t.alias("_text"), let(filled, lambda a: F.struct(
            F.size(a).alias("lines"), (F.size(a) - F.size(F.array_distinct(a))).alias("repeated"))).alias("_lines"),
        let(F.transform(words(t), lambda w: F.xxhash64(w)), lambda h: F.struct(
            F.size(h).cast("long").alias("n"), F.size(F.array_distinct(h)).alias("distinct"),
            repeated_window_words(h).alias("repeated"))).alias("_words"))
    n = F.greatest(F.col("_words.n"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    t = F.col("_text")
    return (counted.select(
        *keep, "_lines", "_words", F.col("_words.n").alias("n_words"),
        F.length(F.translate(t, SPACES, "")).cast("long").alias("word_chars"),
        count_chars(t, SYMBOLS).cast("long").alias("n_symbols"),
        F.col("_lines.repeated").cast("long").alias("n_dup_lines"),
        F.col("_words.repeated").alias("n_repeat_words"),
        count_chars(t, "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("_capitals"),
        count_chars(t, "!").alias("_exclamations"), count_chars(t, "0123456789").alias("_digits"))
        .select(*keep, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                (F.col("word_chars") / n).alias("word_length"), (F.col("n_symbols") / n).alias("symbols_per_word"),
                (F.col("n_dup_lines") / F.greatest(F.col("_lines.lines"), F.lit(1))).alias("repeated_lines"),
                (F.col("n_repeat_words") / n).alias("repeated_words"), (F.col("_capitals") / chars).alias("capitals"),
                (F.col("_exclamations") / n).alias("exclamations"), (F.col("_digits") / chars).alias("digits"),
                (F.col("_words.distinct") / n).alias("distinct_words")))


_STATISTICS = {*FEATURES, "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"}


def learn_rules(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = SAMPLE_ROWS) -> DecisionList:
    """Learn to reject what is labelled 0, from at most ``rows`` labelled documents.

    Labels that are null or whose document is missing teach nothing; with one kind of label
    only, the list is empty and rejects nothing.
    """
    sample = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", F.col(label).alias("_label"))
              .orderBy(F.xxhash64(F.col("doc_id").cast("string")), "_label").limit(rows))
    known = text_statistics(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    got = known.orderBy(F.xxhash64(F.col("doc_id").cast("string"), F.lit(1))).select(*FEATURES, "_label").collect()
    if not got:
        return DecisionList()
    table = np.array(got, float)
    return DecisionList(cover(table[:, :-1], table[:, -1] == 0))


def cover(x: np.ndarray, bad: np.ndarray, min_precision: float = 0.97, min_covered: int = 5,
          longest: int = 4) -> list[list[Condition]]:
    """Sequential covering: rules that each cover at least ``min_covered`` bad rows, with
    ``min_precision`` on the rows held back for pruning."""
    held = np.arange(len(x)) % 3 == 2
    # Thresholds lie midway between neighbouring quantiles, so a rule keeps its distance.
    steps = {f: np.unique(np.quantile(x[:, i], np.linspace(0, 1, 65))) for i, f in enumerate(FEATURES)}
    cuts = {f: (v[1:] + v[:-1]) / 2 for f, v in steps.items()}
    left, rules = np.ones(len(x), bool), []
    while (left & bad & ~held).sum() >= min_covered:
        rule, inside = [], left & ~held
        while len(rule) < longest and (inside & ~bad).any():
            best, gain = None, 0.0
            base = np.log2((inside & bad).sum() / inside.sum())
            for f, values in cuts.items():
                for v in values:
                    for above in (True, False):
                        c = Condition(f, above, float(v))
                        now = inside & c.fits(x)
                        p = (now & bad).sum()
                        if p >= min_covered and (g := p * (np.log2(p / now.sum()) - base)) > gain:
                            best, gain = c, g
            if best is None:
                break
            rule.append(best)
            inside = inside & best.fits(x)
        # Prune from the end as long as the held-back rows do not speak against it.
        def worth(r: list[Condition]) -> float:
            hit = left & held
            for c in r:
                hit = hit & c.fits(x)
            p, n = (hit & bad).sum(), (hit & ~bad).sum()
            return (p - n) / (p + n) if p + n else -1.0
        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule.pop()
        if not rule or worth(rule) < 2 * min_precision - 1:
            break
        rules.append(rule)
        for_all = left.copy()
        for c in rule:
            for_all &= c.fits(x)
        left &= ~for_all
    return rules


def judge_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Statistics and verdict of every document, with its other columns.

    ``base_failed`` marks texts under MIN_WORDS words, or with more than
    MAX_REPEATED_PERCENT % of the words in repeated windows; ``rule`` is the first learned
    rule that fits; ``kept`` is neither. A null text has no words and fails.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (text_statistics(docs).withColumn("base_failed", failed).withColumn("rule", rules.column())
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def keep_good(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """The documents that :func:`judge_quality` keeps, row by row, with all their columns."""
    judged = judge_quality(docs.select(F.struct("*").alias("_document"), "text"), rules)
    return judged.where("kept").select("_document.*")
