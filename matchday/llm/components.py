"""Groups of linked items, merged by links that may form long chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.tables import materialize


def merge_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Merge groups (rep, component) along links (a, b) between their members.

    Every step points each group at the smallest group it is linked with, then contracts
    the links; what remains shrinks until nothing is linked. Components stay the smallest
    rep of their group if they were so before.
    """
    edges = (links.join(groups.select(F.col("rep").alias("a"), F.col("component").alias("x")), "a")
             .join(groups.select(F.col("rep").alias("b"), F.col("component").alias("y")), "b").select("x", "y"))
    while True:
        edges = materialize(edges.where("x != y").select(F.greatest("x", "y").alias("x"), F.least("x", "y").alias("y"))
                            .distinct(), "edges")
        if edges.isEmpty():
            return groups
        first = materialize(edges.groupBy("x").agg(F.min("y").alias("to")), "pointers")
        # One more hop along the pointers shortens chains.
        step = first.select(F.col("x").alias("to"), F.col("to").alias("next"))
        lower = materialize(first.join(step, "to", "left").select("x", F.coalesce("next", "to").alias("to")), "hops")
        groups = materialize(groups.join(lower.withColumnRenamed("x", "component"), "component", "left")
                             .select("rep", F.coalesce("to", "component").alias("component")), "groups")
        for side in ("x", "y"):
            edges = (edges.join(lower.select(F.col("x").alias(side), "to"), side, "left")
                     .withColumn(side, F.coalesce("to", side)).drop("to"))
