"""Match documents: the nested JSON record of one match, as extraction writes it to batch files.

A document holds the header, and for each side the team sheet and a map of players
keyed by name. Fields that every document, team or player has are written as null when
unknown. Player fields that do not apply (no substitution, no goals, ...) are left out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from matchday.operators import pages as P
from matchday.operators import roster as R

DOCUMENT_COLUMNS = ("match_id", "league_name", "period", "document")


def _object(*fields) -> Column:
    """A JSON object with all fields, NULL ones as null."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def _opened(name: str) -> Column:
    """A column's JSON object without its closing brace, so that more fields can follow.

    It takes a column's name, as the text is needed twice: an expression would be written out,
    and computed, each time.
    """
    return F.substring(name, F.lit(1), F.length(name) - 1)


def _card_lists(fragments: DataFrame) -> DataFrame:
    """Yellow and red card minute texts per lineup entry, in page order."""
    cards = P.card_events(fragments).where(F.col("minute").isNotNull())
    ordered = F.array_sort(F.collect_list(F.struct("seq", "card", "minute")))
    per_entry = (cards.groupBy("match_id", "side", "list", "position").agg(ordered.alias("c")))

    def minutes(colour: str):
        return F.transform(F.filter("c", lambda x: x["card"] == colour), lambda x: x["minute"])

    return per_entry.select("match_id", "side", "list", "position",
                            minutes("yellow").alias("yellow"), minutes("red").alias("red"))


def player_records(fragments: DataFrame, match_length: int = R.DEFAULT_MATCH_LENGTH) -> DataFrame:
    """Every reconciled roster player with all document fields, one row per name and side."""
    entries = P.lineup_entries(fragments)
    roster = R.merge_roster(entries).where(F.col("player_name").isNotNull())
    chained = R.chain_substitutions(P.substitution_events(fragments))
    entry = ("shirt", "is_captain", "list", "position")
    players = R.minutes_played(R.apply_substitutions(roster, chained, *entry), match_length, *entry)
    player = {"side": "side", "player_name": "player_name"}

    def with_own(rows: DataFrame, others: DataFrame, name: str, **keys: str) -> DataFrame:
        """The row's own element alone, so that no row carries a match's list through the next join."""
        return R.with_list(rows, others, "_all").withColumn(name, F.get(R.own("_all", **keys), 0)).drop("_all")

    players = with_own(players, _card_lists(fragments), "card", side="side", list="list", position="position")
    # Who is in a squad can be told from the entries as they are: merging them loses no name.
    players = with_own(players, R.goals_by_player(entries, P.goal_tokens(fragments)), "scored", **player)
    players = with_own(players, R.attach_assists(entries, P.assist_events(fragments)), "assisted", **player)
    empty = F.array().cast(ArrayType(StringType()))
    return (players
            .withColumn("yellow", F.coalesce("card.yellow", empty)).withColumn("red", F.coalesce("card.red", empty))
            .withColumn("goals", F.col("scored.goals"))
            .withColumn("assist_times", F.col("assisted.assist_times"))
            .select(*R.ROSTER_KEYS,
                    _object(F.col("shirt").alias("ShirtNumber"),
                            F.col("is_captain"),
                            F.col("started_game").alias("WasStarter"),
                            F.col("minutes_played").alias("MinutesPlayed"),
                            F.size("yellow").alias("YellowCards"),
                            F.col("yellow").alias("YellowCardMinutes"),
                            F.size("red").alias("RedCards"),
                            F.col("red").alias("RedCardMinutes")).alias("always"),
                    F.to_json(F.struct(
                        F.col("was_substituted").alias("WasSubstituted"),
                        F.col("substitution_time").alias("SubstitutionTime"),
                        F.col("replaced_by").alias("ReplacedBy"),
                        F.col("was_introduced").alias("WasIntroduced"),
                        F.col("subbed_on_minute").alias("SubbedOnMinute"),
                        F.col("goals").alias("Goals"),
                        F.col("assist_times").alias("Assists"))).alias("known"))
            .select(*R.ROSTER_KEYS, F.when(F.col("known") == "{}", F.col("always")).otherwise(
                F.concat(_opened("always"), F.lit(","), F.substring("known", F.lit(2), F.length("known")))).alias("record")))


def match_documents(fragments: DataFrame, match_length: int = R.DEFAULT_MATCH_LENGTH) -> DataFrame:
    """One nested match document per page, as JSON text.

    ``fragments`` should be materialised (checkpointed) by the caller: the document
    reads it several times. They are dealt by match once, and all that is read from them
    stays there.
    """
    fragments = fragments.repartition("match_id")
    records = player_records(fragments, match_length)
    # A name is written as the only value of an object, then cut out with its quotes.
    records = records.withColumn("name", F.to_json(F.struct(F.coalesce("player_name", F.lit("")).alias("n"))))
    member = F.concat(F.substring("name", F.lit(6), F.length("name") - 6), F.lit(":"), F.col("record"))
    sides = ("home", "away")
    # The long lists of players are joined last, to the one row of their match.
    squads = records.groupBy("match_id", "side").agg(F.array_join(F.collect_list(member), ",").alias("members"))
    sheets = (P.team_sheets(fragments)
              .withColumn("sheet", _object(F.col("team_name").alias("name"), "score", "possession", "formation", "manager"))
              .groupBy("match_id").agg(*(F.max(F.when(F.col("side") == side, _opened("sheet"))).alias(f"{side}_sheet")
                                         for side in sides)))

    def team(side: str) -> Column:
        players = F.get(F.filter("squads", lambda squad: squad["side"] == side), 0)["members"]
        whole = F.concat(f"{side}_sheet", F.lit(',"players":{'), F.coalesce(players, F.lit("")), F.lit("}}"))
        return F.concat(F.lit(f',"{side}_team":'), F.coalesce(whole, F.lit("null")))

    headers = P.match_headers(fragments).withColumn(
        "header", _object("match_id", "played_on", "venue", "attendance", F.col("league_name").alias("League_Name")))
    return (R.with_list(headers.join(sheets, "match_id", "left"), squads, "squads")
            .select("match_id", "league_name", "period",
                    F.concat(_opened("header"), *map(team, sides), F.lit("}")).alias("document")))


def as_raw_files(documents: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Documents in the form of loaded batch files, one file each, ready for staging."""
    return documents.select(F.col("match_id").alias("file_name"),
                            F.concat(F.lit("["), "document", F.lit("]")).alias("json_body"),
                            F.lit(load_ts).cast("timestamp").alias("load_timestamp"))
