"""Persons behind the player dimension: one for all spellings and shirt numbers at a team."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.config import require_checkpoint_dir
from matchday.functions import text as T
from matchday.functions.components import connected_groups


def plain_name(name: Column) -> Column:
    """A name without accents, capitals and extra spaces. Spark has no canonical decomposition."""
    def plain(names: pd.Series) -> pd.Series:
        def one(text: str | None) -> str | None:
            if text is None:
                return None
            letters = (c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))
            return " ".join("".join(letters).lower().split())
        return names.map(one, na_action="ignore")

    return F.pandas_udf(plain, "string")(name)


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs (a, b) of a team's plain names, a before b, that differ by one character.

    Two such names have a text in common that leaves out one character of either, or of the
    longer one. Only names that share such a text are compared.
    """
    n = F.length("plain")
    shorter = F.transform(F.sequence(F.lit(1), n), lambda i: F.concat(
        F.substring("plain", F.lit(1), i - 1), F.substring("plain", i + 1, n)))
    texts = F.when(n > 0, F.array_union(F.array("plain"), shorter)).otherwise(F.array("plain"))
    holders = names.select("team", "plain", F.explode(texts).alias("text"))
    a, b = (holders.withColumnRenamed("plain", side) for side in ("a", "b"))
    return (a.join(b, ["team", "text"]).where((F.col("a") < F.col("b")) & (F.levenshtein("a", "b") == 1))
            .select("team", "a", "b").distinct())


def resolve_players(dim_players: DataFrame, stage_players: DataFrame) -> DataFrame:
    """The player dimension with the person each row stands for.

    Rows of one team are the same person if their plain names are equal, or differ by one
    character and never stand in the same match. This carries over from row to row.
    ``person_id`` is the smallest player id of the person. Rows without a name or team are
    persons of their own.
    """
    require_checkpoint_dir(dim_players.sparkSession)
    players = dim_players.select("player_id", "player_name", "team_name", T.fold("team_name").alias("team"),
                                 plain_name(F.col("player_name")).alias("plain")).checkpoint()
    # One node for all rows with one plain name at a team, named after its smallest id.
    named = F.col("team").isNotNull() & F.col("plain").isNotNull()
    names = players.where(named).groupBy("team", "plain").agg(F.min("player_id").alias("node")).checkpoint()
    pairs = similar_names(names).checkpoint()
    # Only matches of names with a possible partner matter.
    partners = pairs.select("team", F.explode(F.array("a", "b")).alias("plain")).distinct()
    spellings = players.join(partners, ["team", "plain"], "left_semi").select("team", "plain", T.fold("player_name").alias("name")).distinct()
    listed = (stage_players.select("match_id", T.fold("team_name").alias("team"), T.fold("player_name").alias("name"))
              .join(spellings, ["team", "name"]).select("match_id", "team", "plain").distinct())
    together = (pairs.join(listed.withColumnRenamed("plain", "a"), ["team", "a"])
                .join(listed.withColumnRenamed("plain", "b"), ["match_id", "team", "b"]).select("team", "a", "b").distinct())
    same = pairs.join(together, ["team", "a", "b"], "left_anti")
    links = (same.join(names.select("team", F.col("plain").alias("a"), F.col("node").alias("x")), ["team", "a"])
             .join(names.select("team", F.col("plain").alias("b"), F.col("node").alias("y")), ["team", "b"])
             .select(F.col("x").alias("a"), F.col("y").alias("b")))
    persons = (names.join(connected_groups(names.select("node"), links), "node")
               .select("team", "plain", F.col("group").alias("person_id")))
    found = (players.join(persons, ["team", "plain"], "left")
             .select("player_id", "player_name", "team_name", F.coalesce("person_id", "player_id").alias("person_id")))
    shown = players.select(F.col("player_id").alias("person_id"), F.col("player_name").alias("person_name"))
    return found.join(shown, "person_id").select("player_id", "player_name", "team_name", "person_id", "person_name")
