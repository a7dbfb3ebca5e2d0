"""Groups of things that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.sources.scratch import stored


def _to_the_end(pointers: DataFrame) -> DataFrame:
    """Pointers (a, to) that lead where each chain of them ends. Every step doubles their reach."""
    while True:
        onward = pointers.select(F.col("a").alias("to"), F.col("to").alias("next"))
        further = stored(pointers.join(onward, "to", "left").select("a", "to", "next"), "pointers")
        if further.where(F.col("next").isNotNull()).isEmpty():
            return pointers
        pointers = further.select("a", F.coalesce("next", "to").alias("to"))


def connected_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Each ``node`` with its ``group``: the smallest node that links (a, b) lead to.

    Every node points at the smallest one it is linked with and joins the node at the end of
    those pointers. What links remain then run between the joined nodes, and so on.
    """
    groups = nodes.select("node", F.col("node").alias("group"))
    while True:
        links = stored(links.where(F.col("a") != F.col("b"))
                       .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
        if links.isEmpty():
            return groups
        joined = _to_the_end(stored(links.groupBy("a").agg(F.min("b").alias("to")), "pointers"))
        groups = stored(groups.join(joined.withColumnRenamed("a", "group"), "group", "left")
                        .select("node", F.coalesce("to", "group").alias("group")), "groups")
        links = (links.join(joined, "a", "left").select(F.coalesce("to", "a").alias("a"), "b")
                 .join(joined.select(F.col("a").alias("b"), "to"), "b", "left").select("a", F.coalesce("to", "b").alias("b")))
