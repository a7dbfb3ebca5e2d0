"""Dense keys: the partitioned numbering equals a global row_number, at any partition count."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from matchday.functions.numbering import number_large


def test_partitioned_numbering_matches_global_window(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice([None, "a", "b", "c", "é"]), rnd.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v int, id int")
    order = [F.col("k").asc_nulls_first(), F.col("v"), F.col("id")]
    expected = {r.id: r.n for r in df.withColumn("n", F.row_number().over(Window.orderBy(*order))).collect()}
    for parts in (1, 3, 8, 13):
        got = {r.id: r.n for r in number_large(df.repartition(parts), order, "n", partitions=parts).collect()}
        assert got == expected


def test_empty_input(spark):
    df = spark.createDataFrame([], "k string")
    assert number_large(df, [F.col("k")], "n").count() == 0
