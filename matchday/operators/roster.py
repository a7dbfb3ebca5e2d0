"""Roster reconciliation: lineup entries and events -> one player record per name and side.

Players have no source id, so identity is the cleaned name, compared exactly (case
kept) within a match and side. No group ever grows beyond one match, so rows are dealt by
``match_id`` alone: what one table needs of another travels as the match's short list (see
:func:`with_list`), and tables that are dealt by match already move no further.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROSTER_KEYS = ("match_id", "side", "player_name")

DEFAULT_MATCH_LENGTH = 98

CHAIN_COLUMNS = ("match_id", "side", "list", "listed_player", "seq", "player_off", "player_on",
                 "minute")


def with_list(rows: DataFrame, others: DataFrame, name: str) -> DataFrame:
    """``rows`` with a list ``name`` of all ``others`` of the same match (NULL without any)."""
    fields = F.struct(*(c for c in others.columns if c != "match_id"))
    return rows.join(others.groupBy("match_id").agg(F.collect_list(fields).alias(name)), "match_id", "left")


def own(name: str, **keys: str) -> Column:
    """The elements of such a list whose fields equal the row's columns, given as field=column."""
    return F.filter(name, lambda x: reduce(and_, (x[field] == F.col(c) for field, c in keys.items())))


def merge_roster(entries: DataFrame) -> DataFrame:
    """One row per name and side: a starter entry beats a bench entry, then the last position."""
    starter = F.col("list") == "starter"
    w = Window.partitionBy(*ROSTER_KEYS).orderBy(starter.desc(), F.col("position").desc())
    return (entries.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1)
            .select(*ROSTER_KEYS,
                    F.when(starter, F.lit("Start")).otherwise(F.lit("Sub")).alias("role"),
                    "shirt", "is_captain", "list", "position"))


def chain_substitutions(subs: DataFrame) -> DataFrame:
    """Resolve chained changes under one entry: change i takes off who came on in change i-1.

    Keeps the entry's ``position`` for ordering the changes later.
    """
    w = Window.partitionBy("match_id", "side", "list", "position").orderBy("seq")
    return subs.select(
        "match_id", "side", "list", F.col("player_name").alias("listed_player"), "seq",
        F.coalesce(F.lag("replaced_by").over(w), F.col("player_name")).alias("player_off"),
        F.col("replaced_by").alias("player_on"), "minute", "position")


def _apply_order() -> Column:
    """Changes under starter entries apply first, then bench; each by position, then seq."""
    return F.struct(F.when(F.col("list") == "starter", 0).otherwise(1).alias("l"),
                    F.col("position"), F.col("seq"))


APPLIED_COLUMNS = ("match_id", "side", "player_name", "role", "was_substituted",
                   "substitution_time", "replaced_by", "was_introduced", "subbed_on_minute")


def apply_substitutions(roster: DataFrame, chained: DataFrame, *more: str) -> DataFrame:
    """Substitution flags, minutes and replacements per roster player; the last write wins.

    Each player's last change going off and last change coming on are the greatest ones in
    application order; names that are not in the roster of that side never match. ``more``
    roster columns are handed on.
    """
    changes = chained.select("match_id", "side", _apply_order().alias("order"), "minute", "player_off", "player_on")
    r = (with_list(roster, changes, "changes")
         .withColumn("off", F.array_max(own("changes", side="side", player_off="player_name")))
         .withColumn("on", F.array_max(own("changes", side="side", player_on="player_name"))))
    starter = F.col("role") == "Start"
    taken_off = F.col("off").isNotNull()
    came_on = F.col("on").isNotNull()
    return r.select(
        *ROSTER_KEYS, "role",
        F.when(taken_off, F.lit(True)).when(starter | came_on, F.lit(False)).alias("was_substituted"),
        F.when(taken_off, F.col("off.minute")).alias("substitution_time"),
        F.when(taken_off, F.col("off.player_on")).alias("replaced_by"),
        F.when(came_on, F.lit(True)).when(~starter, F.lit(False)).alias("was_introduced"),
        F.when(came_on, F.col("on.minute")).alias("subbed_on_minute"), *more)


MINUTES_COLUMNS = ("match_id", "side", "player_name", "started_game", "was_introduced",
                   "was_substituted", "minutes_played")


def minutes_played(applied: DataFrame, match_length: int = DEFAULT_MATCH_LENGTH, *more: str) -> DataFrame:
    """Minutes per roster player for a fixed match length; red cards do not cut minutes.

    ``more`` columns are handed on.
    """
    started = F.col("role") == "Start"
    off = F.coalesce(F.col("was_substituted"), F.lit(False))
    introduced = F.coalesce(F.col("was_introduced"), F.lit(False))
    length = F.lit(match_length)
    minutes = (F.when(started & ~off, length)
               .when(started, F.col("substitution_time"))
               .when(introduced & ~off, length - F.col("subbed_on_minute"))
               .when(introduced, F.col("substitution_time") - F.col("subbed_on_minute"))
               .otherwise(F.lit(0)))
    return applied.select(*ROSTER_KEYS, started.alias("started_game"), "was_introduced",
                          "was_substituted", minutes.cast("int").alias("minutes_played"),
                          "role", "substitution_time", "replaced_by", "subbed_on_minute", *more)


GOAL_ORDER = ("container_rank", "item", "token")


def _goal_order() -> Column:
    return F.struct(F.when(F.col("container") == "home", 0).otherwise(1).alias("container_rank"),
                    F.col("item"), F.col("token"))


def _credited_goals(roster: DataFrame, goals: DataFrame) -> DataFrame:
    """Each goal with the roster side that gets it: home squad first, then away."""
    sides = F.transform(own("squads", player_name="scorer"), lambda p: p["side"])
    side = F.when(F.array_contains(sides, "home"), "home").otherwise(F.get(sides, 0))
    return (with_list(goals, roster.select(*ROSTER_KEYS), "squads")
            .withColumn("side", side).where(F.col("side").isNotNull()).drop("squads")
            .dropDuplicates(["match_id", "container", "item", "time_text"])
            .withColumnRenamed("scorer", "player_name"))


ATTRIBUTED_COLUMNS = ("match_id", "side", "player_name", "goals_count", "goal_times")


def attribute_goals(roster: DataFrame, goals: DataFrame) -> DataFrame:
    """Goals credited to roster players (own goals count for the scorer), in page order.

    ``goals`` carries ``token`` (see ``goal_tokens``) so minutes keep page order.
    """
    credited = _credited_goals(roster, goals)
    ordered = F.array_sort(F.collect_list(F.struct(_goal_order().alias("o"), F.col("time_text"))))
    return (credited.groupBy(*ROSTER_KEYS)
            .agg(F.count(F.lit(1)).cast("int").alias("goals_count"), ordered.alias("g"))
            .select(*ROSTER_KEYS, "goals_count",
                    F.transform("g", lambda x: x["time_text"]).alias("goal_times")))


def goals_by_player(roster: DataFrame, goals: DataFrame) -> DataFrame:
    """Per roster player, the goal objects of the match document, in page order."""
    credited = _credited_goals(roster, goals)
    goal = F.struct(F.col("player_name").alias("scorer"), "time_text", "type", "credited_team_side")
    ordered = F.array_sort(F.collect_list(F.struct(_goal_order().alias("o"), goal.alias("goal"))))
    return (credited.groupBy(*ROSTER_KEYS).agg(ordered.alias("g"))
            .select(*ROSTER_KEYS, F.transform("g", lambda x: x["goal"]).alias("goals")))


def unresolved_goals(roster: DataFrame, goals: DataFrame) -> DataFrame:
    """Goals whose scorer is in neither squad, including every goal of a page without lineups."""
    names = roster.select("match_id", F.col("player_name").alias("scorer")).distinct()
    return goals.join(names, ["match_id", "scorer"], "left_anti").select(*goals.columns)


ASSIST_COLUMNS = ("match_id", "side", "player_name", "assists_count", "assist_times")


def attach_assists(roster: DataFrame, assists: DataFrame) -> DataFrame:
    """Assist minutes given to the roster player of that name on the same side."""
    matched = (with_list(assists, roster.select(*ROSTER_KEYS), "squads")
               .where(F.size(own("squads", side="side", player_name="player_name")) > 0))
    ordered = F.array_sort(F.collect_list(F.struct("seq", "time_text")))
    return (matched.groupBy(*ROSTER_KEYS)
            .agg(F.count(F.lit(1)).cast("int").alias("assists_count"), ordered.alias("a"))
            .select(*ROSTER_KEYS, "assists_count",
                    F.transform("a", lambda x: x["time_text"]).alias("assist_times")))
