"""What happened while a player was on the pitch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.functions import text as T
from matchday.operators import pages as P
from matchday.operators import roster as R

# Minute of a goal without its added time: 90'+3 is 90.
_GOAL_MINUTE = r"^([0-9]+)"


def times_on_pitch(fragments: DataFrame, match_length: int = R.DEFAULT_MATCH_LENGTH) -> DataFrame:
    """Every roster player with minutes played and the time on the pitch.

    Players are there after minute ``after`` (NULL for starters, from the beginning) up to
    and including minute ``until`` (NULL to the end). ``took_part`` is false for unused
    substitutes.
    """
    roster = R.merge_roster(P.lineup_entries(fragments))
    applied = R.apply_substitutions(roster, R.chain_substitutions(P.substitution_events(fragments)))
    introduced = F.coalesce(F.col("was_introduced"), F.lit(False))
    return R.minutes_played(applied, match_length).select(
        *R.ROSTER_KEYS, "minutes_played", (F.col("started_game") | introduced).alias("took_part"),
        F.when(~F.col("started_game"), F.col("subbed_on_minute")).alias("after"),
        F.when(F.coalesce("was_substituted", F.lit(False)), F.col("substitution_time")).alias("until"))


def player_plus_minus(fragments: DataFrame, match_length: int = R.DEFAULT_MATCH_LENGTH) -> DataFrame:
    """Goals for and against each player's team while the player was on the pitch.

    A goal in the minute of a change counts for the player going off. One row per league,
    team and player name; a match gives its goals as one short list, so no goal is ever
    joined to players one by one. ``fragments`` should be materialised: it is read several
    times.
    """
    minute = F.regexp_extract("time_text", _GOAL_MINUTE, 1).try_cast("int")
    goals = (P.goal_events(fragments).select("match_id", F.struct(minute.alias("minute"), F.col("credited_team_side").alias("side"))
                                             .alias("goal"))
             .groupBy("match_id").agg(F.collect_list("goal").alias("goals")))
    league = fragments.select("match_id", "league_name")
    sheets = (P.team_sheets(fragments).join(league, "match_id")
              .select("match_id", "side", "team_name", "league_name", T.fold("team_name").alias("_tk"),
                      T.fold("league_name").alias("_lk")))
    # A team's spelling is the same for all its players.
    names = sheets.groupBy(F.col("_tk").alias("_ntk"), F.col("_lk").alias("_nlk")).agg(
        F.min("team_name").alias("team_name"), F.min("league_name").alias("league_name"))

    def seen(own: bool) -> Column:
        def counts(goal: Column) -> Column:
            side = (goal["side"] == F.col("side")) if own else (goal["side"] != F.col("side"))
            on = F.col("after").isNull() | (goal["minute"] > F.col("after"))
            return side & on & (F.col("until").isNull() | (goal["minute"] <= F.col("until")))
        return F.when(F.col("took_part"), F.coalesce(F.size(F.filter("goals", counts)), F.lit(0))).otherwise(0)

    took_part = F.col("took_part")
    players = (times_on_pitch(fragments, match_length)
               .join(sheets.drop("team_name", "league_name"), ["match_id", "side"]).join(goals, "match_id", "left")
               .withColumn("_for", seen(True)).withColumn("_against", seen(False))
               .groupBy("_lk", "_tk", T.fold("player_name").alias("_pk")).agg(
                   F.min("player_name").alias("player_name"), F.count_if(took_part).cast("long").alias("matches"),
                   F.coalesce(F.sum(F.when(took_part, F.col("minutes_played"))), F.lit(0)).cast("long").alias("minutes"),
                   F.sum("_for").cast("long").alias("goals_for"), F.sum("_against").cast("long").alias("goals_against"))
               .where(F.col("matches") > 0))
    return (players.join(names, F.col("_tk").eqNullSafe(F.col("_ntk")) & F.col("_lk").eqNullSafe(F.col("_nlk")))
            .select("league_name", "team_name", "player_name", "matches", "minutes", "goals_for", "goals_against",
                    (F.col("goals_for") - F.col("goals_against")).alias("goal_difference")))
