"""Remove runs of lines that the corpus already holds at an earlier place.

Runs of lines with GRAM_WORDS words or more are hashed, and winnowing keeps only the
smallest hash of each stretch of lines: any repeated run of GUARANTEED_WORDS words or more
has such a fingerprint in common with its first occurrence. Positions with equal
fingerprints line the two texts up; the match is extended both ways, line by line, and the
later run goes.

A fingerprint may have stood first in other surroundings, where the match ends early. So runs
of GUARANTEED_WORDS words are also looked up whole, from every line on and up to every line:
together they cover each repeated run of that length, wherever its parts stood before.
Everything is DataFrame functions, and only hashes are shuffled to search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.llm.expressions import let, words
from matchday.llm.tables import materialize

GRAM_WORDS = 20
GUARANTEED_WORDS = 50


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows by id and text: ``id`` orders them (null first), ``mark`` tells texts apart."""
    return docs.withColumns({"id": F.col("doc_id"), "mark": F.xxhash64(F.col("doc_id").cast("string"), "text")})


def _long_repeats(line: DataFrame, guaranteed: int) -> DataFrame:
    """mark, a and b (first and last position) of runs that stood at an earlier place.

    ``line`` has id, mark, pos, h, n and ``before``, the words before it. Of all runs from a
    line on, and of all up to a line, the shortest with enough words is looked up.
    """
    from_here = Window.partitionBy("mark").orderBy("before").rangeBetween(0, guaranteed - 1)
    to_here = Window.partitionBy("mark").orderBy("end").rangeBetween(1 - guaranteed, 0)
    on, up = (F.when(F.sum("n").over(w) >= guaranteed, F.struct(
        F.xxhash64(F.collect_list("h").over(w)).alias("run"), F.min("pos").over(w).alias("a"), F.max("pos").over(w).alias("b")))
        for w in (from_here, to_here))
    found = materialize(line.withColumn("end", F.col("before") + F.col("n")).withColumns({"on": on, "up": up})
                        .select("id", "mark", F.explode(F.array_distinct(F.array("on", "up"))).alias("r"))
                        .where(F.col("r").isNotNull()).select("id", "mark", "r.*"), "long-runs")
    place = F.struct("id", "mark", "a")
    first = (found.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last"))
             .where(F.col("first") != F.col("last")).select("run", "first"))
    return materialize(found.join(first, "run").where(place != F.col("first")).select("mark", "a", "b"), "long-repeats")


def repeated_lines(docs: DataFrame, gram_words: int = GRAM_WORDS, guaranteed: int = GUARANTEED_WORDS) -> DataFrame:
    """mark and the positions (array ``gone``, from 0) of the lines to remove."""
    texts = _keyed(docs).where(F.col("text").isNotNull()).select("id", "mark", F.split("text", "\n", -1).alias("lines"))
    hashes = materialize(texts.select("id", "mark", F.transform("lines", lambda x: F.struct(
        F.xxhash64(x).alias("h"), F.size(words(x)).alias("n"))).alias("lines")).dropDuplicates(["mark"]), "lines")
    line = (hashes.select("id", "mark", F.posexplode("lines").alias("pos", "line"))
            .select("id", "mark", "pos", "line.h", "line.n").where(F.col("n") > 0))
    in_text = Window.partitionBy("mark").orderBy("pos")
    line = line.withColumn("before", F.sum("n").over(in_text.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n"))
    # A gram is the shortest run of lines from here with enough words, told by their starts.
    ahead = Window.partitionBy("mark").orderBy("before")
    gram = ahead.rangeBetween(0, gram_words - 1)
    line = line.withColumn("gram", F.when(F.sum("n").over(gram) >= gram_words, F.xxhash64(F.collect_list("h").over(gram))))
    # The smallest gram among those that start early enough to end within the guarantee.
    least = F.min(F.when(F.col("gram").isNotNull(), F.struct("gram", "pos"))).over(
        ahead.rangeBetween(0, guaranteed - gram_words - 1))
    prints = materialize(line.select("id", "mark", least.alias("least")).where(F.col("least").isNotNull())
                         .select("id", "mark", "least.gram", "least.pos").distinct(), "fingerprints")

    # In a text that repeats itself, every place is lined up with the one before; only the first
    # and the last are lined up with the corpus too. So a text of equal lines has few shifts.
    again = Window.partitionBy("mark", "gram").orderBy("pos")
    prints = prints.withColumns({"before": F.lag("pos").over(again), "after": F.lead("pos").over(again)})
    repeats = prints.where(F.col("before").isNotNull()).select("mark", F.col("mark").alias("other"), (F.col("pos") - F.col("before")).alias("shift"))
    prints = materialize(prints.where(F.col("before").isNull() | F.col("after").isNull()), "outer-fingerprints")
    place = F.struct("id", "mark", "pos")
    first = materialize(prints.groupBy("gram").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                        .where(F.col("n") > 1).select("gram", "first"), "first")
    aligned = (prints.join(first, "gram")
               .where(F.struct("id", "mark", "pos") != F.col("first"))
               .select("mark", F.col("first.mark").alias("other"), (F.col("pos") - F.col("first.pos")).alias("shift"))
               .unionAll(repeats).distinct())
    both = (aligned.join(hashes.select("mark", "lines"), "mark")
            .join(hashes.select(F.col("mark").alias("other"), F.col("lines").alias("source")), "other"))
    # Extension: all lines that agree at this shift; those in a row form one run.
    equal = (both.select("mark", "other", "shift", F.posexplode(F.transform("lines", lambda x, i: F.when(
        F.get("source", i - F.col("shift"))["h"] == x["h"], x["n"]))).alias("pos", "n")).where(F.col("n").isNotNull()))
    match = ("mark", "other", "shift")
    island = F.col("pos") - F.row_number().over(Window.partitionBy(*match).orderBy("pos"))
    runs = (equal.withColumn("run", island).groupBy(*match, "run")
            .agg(F.sum("n").alias("n"), F.min("pos").alias("a"), F.max("pos").alias("b"))
            .where(F.col("n") >= gram_words))
    runs = materialize(runs.select("mark", "a", "b"), "repeats").unionAll(_long_repeats(line, guaranteed))
    return (runs.select("mark", F.explode(F.sequence("a", "b")).alias("pos")).groupBy("mark")
            .agg(F.collect_set("pos").alias("gone")))


def drop_repeated_lines(docs: DataFrame, gram_words: int = GRAM_WORDS, guaranteed: int = GUARANTEED_WORDS) -> DataFrame:
    """The documents without their later repeated runs, and ``n_removed``, the lines removed.

    "Earlier" means a smaller doc_id (null first), then an earlier line. A run counts from
    ``gram_words`` words on. A document that is nothing but repeats keeps its row, with an
    empty text; null texts stay null. Rows repeating both id and text are judged alike.
    All other columns are kept.
    """
    gone = repeated_lines(docs, gram_words, guaranteed)
    keep = [c for c in docs.columns if c not in ("text", "n_removed")]
    joined = _keyed(docs.select(*keep, "text")).join(gone, "mark", "left")
    lines = F.split("text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone")
    left = let(lines, lambda x: F.array_join(F.transform(kept, lambda i: F.get(x, i)), "\n"))
    order = [c for c in docs.columns if c != "n_removed"]
    return (joined.withColumn("text", F.when(F.col("gone").isNull(), F.col("text")).otherwise(left))
            .withColumn("n_removed", F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone"))).select(*order, "n_removed"))
