"""Staging: batch files of match documents -> typed match and player rows.

Every loaded file is one row holding a JSON array of match documents. A match can be
loaded many times (the same file reloaded, or a month extracted again under a new
name), so staging merges copies:

* match rows take the column-wise maximum over every copy of a match, and a match is
  postponed when any side of any copy has no score;
* player rows come from the latest copy only (greatest load time, then file name, then
  position in the array), so reloading a file never multiplies player totals.

Each document is parsed once at the top level as ``map<string,string>``: that keeps
the difference between an absent side (no key) and a JSON ``null`` side (key with a
NULL value), and one odd value can never null the whole document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.functions import text as T
from matchday.functions.numbering import spread
from matchday.sources.raw_files import json_elements
from matchday.schemas import PLAYER_FIELDS, TEAM_FIELDS, TEAM_PLAYERS, UNRESOLVED_GOALS_KEY

MATCH_COLUMNS = (
    "match_id",
    "home_team_name", "home_team_manager", "home_team_formation", "home_team_score",
    "home_team_possession",
    "away_team_name", "away_team_manager", "away_team_formation", "away_team_score",
    "away_team_possession",
    "was_game_postponed", "played_on", "league_name", "venue", "attendance",
)

PLAYER_COLUMNS = (
    "player_name", "match_id", "team_name", "team_number", "shirt_number", "started_game",
    "was_substituted", "was_introduced", "is_captain", "replaced_by", "substitution_time",
    "yellow_cards", "yellow_card_minutes", "red_cards", "red_card_minutes", "goals_count",
    "goals_array", "assists_count", "assists_array", "minutes_played", "playing_as",
    "player_status",
)


def spread_input(raw_files: DataFrame) -> DataFrame:
    """Raw rows spread over the cluster when they arrive in too few partitions.

    Streaming inputs are left as they are.
    """
    return raw_files if raw_files.isStreaming else spread(raw_files)


def match_copies(raw_files: DataFrame) -> DataFrame:
    """One row per element of each file's JSON array, with its top-level fields.

    Bodies that are not a readable JSON array give no rows. ``doc`` is the element
    parsed as ``map<string,string>`` (NULL when the element is not an object).
    """
    # Each element is parsed inside the generator, so a later filter on match_id
    # (pushed down by the optimizer) reads the parsed map instead of parsing again.
    parsed = F.transform(json_elements(F.col("json_body")), lambda e: F.struct(
        e.alias("element"), F.from_json(e, "map<string,string>").alias("doc")))
    return (spread_input(raw_files)
            .select("file_name", "load_timestamp", F.posexplode(parsed).alias("position", "e"))
            .select("file_name", "load_timestamp", F.col("position").cast("int").alias("position"),
                    F.col("e.element").alias("element"), F.col("e.doc").alias("doc"))
            .withColumn("match_id", F.col("doc").getItem("match_id")))


def explode_matches(raw_files: DataFrame) -> DataFrame:
    """One row per match element of every loaded file (reloads included)."""
    return match_copies(raw_files).select(
        "file_name", "load_timestamp", "position", "match_id", "element")


def _side_present(side_key: str) -> Column:
    return F.coalesce(F.map_contains_key("doc", F.lit(side_key)), F.lit(False))


def _parsed_sides(copies: DataFrame) -> DataFrame:
    """Copies with non-NULL ids, with both sides parsed to typed fields."""
    return (copies.where(F.col("match_id").isNotNull())
            .withColumn("has_home", _side_present("home_team"))
            .withColumn("has_away", _side_present("away_team"))
            .withColumn("home", F.from_json(F.col("doc").getItem("home_team"), TEAM_FIELDS))
            .withColumn("away", F.from_json(F.col("doc").getItem("away_team"), TEAM_FIELDS)))


def match_sides(raw_files: DataFrame) -> DataFrame:
    """One row per side key present in each match copy, with typed score and possession."""
    sides = _parsed_sides(match_copies(raw_files))
    both = F.array(
        F.struct(F.lit("home").alias("side"), F.col("has_home").alias("present"), F.col("home").alias("t")),
        F.struct(F.lit("away").alias("side"), F.col("has_away").alias("present"), F.col("away").alias("t")))
    return (sides.select("file_name", "load_timestamp", "position", "match_id", F.inline(both))
            .where("present")
            .select("file_name", "load_timestamp", "position", "match_id", "side",
                    F.col("t.name").alias("team_name"),
                    F.col("t.manager").alias("manager"),
                    F.col("t.formation").alias("formation"),
                    T.score_value("t.score").alias("score"),
                    T.possession_fraction("t.possession").alias("possession")))


def match_state(copies: DataFrame) -> DataFrame:
    """Per match id, the merge of all its copies so far (before dropping side-less ids).

    Every column is a maximum or a logical or over copies, so states of disjoint sets
    of copies merge into the state of their union; streaming staging relies on this.
    """
    s = _parsed_sides(copies)
    typed = []
    for side in ("home", "away"):
        values = {"name": F.col(f"{side}.name"), "manager": F.col(f"{side}.manager"),
                  "formation": F.col(f"{side}.formation"), "score": T.score_value(f"{side}.score"),
                  "possession": T.possession_fraction(f"{side}.possession")}
        typed += [F.when(F.col(f"has_{side}"), v).alias(f"{side}_team_{field}") for field, v in values.items()]
    doc = F.col("doc")
    unscored = ((F.col("has_home") & T.score_value("home.score").isNull()) |
                (F.col("has_away") & T.score_value("away.score").isNull()))
    typed += [unscored.alias("was_game_postponed"), T.played_on_date(doc.getItem("played_on")).alias("played_on"),
              doc.getItem("League_Name").alias("league_name"), doc.getItem("venue").alias("venue"),
              T.attendance_value(doc.getItem("attendance")).alias("attendance"),
              (F.col("has_home") | F.col("has_away")).alias("_has_side")]
    # Only the typed values are grouped: maxima of texts sort their rows, which must not
    # carry whole documents.
    return merge_match_states(s.select("match_id", *typed))


def merge_match_states(states: DataFrame) -> DataFrame:
    """One state per match from several, or from the typed values of its copies."""
    return states.groupBy("match_id").agg(*(F.max(c).alias(c) for c in states.columns if c != "match_id"))


def finish_match_state(state: DataFrame) -> DataFrame:
    """Staged match rows from merged states: ids with at least one side row."""
    return state.where("_has_side").select(*MATCH_COLUMNS)


def stage_matches(raw_files: DataFrame) -> DataFrame:
    """One typed row per match id merged over all loaded copies, with the postponement flag."""
    return finish_match_state(match_state(match_copies(raw_files)))


def played_matches(staged: DataFrame) -> DataFrame:
    """Staged matches that were played."""
    return staged.where(~F.col("was_game_postponed"))


def postponed_matches(staged: DataFrame) -> DataFrame:
    """Staged matches that were postponed (some side of some copy had no score)."""
    return staged.where(F.col("was_game_postponed"))


def _copy_rank() -> Column:
    return F.struct("load_timestamp", "file_name", "position")


def latest_match_copies(raw_files: DataFrame) -> DataFrame:
    """The copy of each match that player staging uses, with copy and file counts.

    Two aggregations, both with map-side partial aggregation: per (match, file) and
    then per match. A match loaded in very many copies is reduced inside each task
    before any shuffle, so no task receives all of its copies.
    """
    copies = match_copies(raw_files).where(F.col("match_id").isNotNull())
    per_file = (copies
                .groupBy("match_id", "file_name")
                .agg(F.count(F.lit(1)).alias("n"), F.max(_copy_rank()).alias("latest")))
    return (per_file.groupBy("match_id")
            .agg(F.max("latest").alias("latest"), F.sum("n").alias("n_copies"),
                 F.count(F.lit(1)).alias("n_files"))
            .select("match_id",
                    F.col("latest.file_name").alias("file_name"),
                    F.col("latest.load_timestamp").alias("load_timestamp"),
                    F.col("latest.position").alias("position"),
                    F.col("n_copies").cast("long"), F.col("n_files").cast("long")))


def latest_documents(copies: DataFrame) -> DataFrame:
    """The latest copy of each match: ``match_id`` and its two side texts.

    ``max_by`` keeps only the winning payload per match, and its partial aggregation
    runs before the shuffle. ``loaded`` (load time, file name, position) tells which copy it is.
    """
    payload = F.struct(F.col("doc").getItem("home_team").alias("home_team"),
                       F.col("doc").getItem("away_team").alias("away_team"))
    return (copies.where(F.col("match_id").isNotNull())
            .groupBy("match_id")
            .agg(F.max_by(payload, _copy_rank()).alias("d"), F.max(_copy_rank()).alias("loaded"))
            .select("match_id", "d.home_team", "d.away_team", "loaded"))


def latest_state(copies: DataFrame) -> DataFrame:
    """Per match id, the latest copy's side texts (see :func:`latest_documents`)."""
    return latest_documents(copies).drop("loaded")


def player_records(raw_files: DataFrame) -> DataFrame:
    """Every player record of the latest copy of each match, parsed to a struct ``p``."""
    return records_of_latest(latest_documents(match_copies(raw_files)))


def records_of_latest(latest: DataFrame) -> DataFrame:
    """Player records of latest copies (``match_id, home_team, away_team``)."""
    sides = F.array(
        F.struct(F.lit("home").alias("playing_as"), F.from_json("home_team", TEAM_PLAYERS).alias("t")),
        F.struct(F.lit("away").alias("playing_as"), F.from_json("away_team", TEAM_PLAYERS).alias("t")))
    per_side = latest.select("match_id", F.inline(sides))
    return (per_side
            .select("match_id", "playing_as", F.col("t.name").alias("team_name"),
                    F.explode("t.players").alias("player_name", "value"))
            .where((F.col("player_name") != F.lit(UNRESOLVED_GOALS_KEY)) &
                   F.col("value").startswith("{"))
            .withColumn("p", F.from_json("value", PLAYER_FIELDS))
            .drop("value"))


def _goal_times(goals: Column) -> Column:
    """Goal items as time texts: an object gives its ``time_text``, a string itself."""
    return F.transform(goals, lambda g: F.when(
        g.startswith("{"), F.get_json_object(g, "$.time_text")).otherwise(g))


def event_list_columns() -> list[Column]:
    """Comma-joined card, goal and assist lists and their counts, from struct ``p``."""
    goals = _goal_times(F.col("p.Goals"))
    return [
        T.join_list(F.col("p.YellowCardMinutes")).alias("yellow_card_minutes"),
        T.join_list(F.col("p.RedCardMinutes")).alias("red_card_minutes"),
        T.list_count(F.col("p.Goals")).alias("goals_count"),
        T.join_list(goals).alias("goals_array"),
        T.list_count(F.col("p.Assists")).alias("assists_count"),
        T.join_list(F.col("p.Assists")).alias("assists_array"),
    ]


def status_of(started: Column, introduced: Column, substituted: Column) -> Column:
    """How a player took part; the first rule that holds wins and NULL is never false."""
    return (F.when(started & substituted, "Played Subbed Off")
            .when(started & (substituted == F.lit(False)), "Played Full Game")
            .when(introduced & substituted, "Played Subbed On and Subbed Off")
            .when(introduced & F.coalesce(~substituted, F.lit(True)), "Played Subbed On")
            .when((started == F.lit(False)) & (introduced == F.lit(False)), "Did Not Play")
            .otherwise("Unknown Status"))


def player_event_lists(raw_files: DataFrame) -> DataFrame:
    """Each player's card, goal and assist lists as comma-joined texts and counts."""
    return player_records(raw_files).select(
        "match_id", "playing_as", "player_name", *event_list_columns())


def player_status(raw_files: DataFrame) -> DataFrame:
    """Each player record classified by how the player took part in the match."""
    r = player_records(raw_files)
    return r.select(
        "match_id", "playing_as", "player_name",
        F.col("p.WasStarter").alias("started_game"),
        F.col("p.WasIntroduced").alias("was_introduced"),
        F.col("p.WasSubstituted").alias("was_substituted"),
        status_of(F.col("p.WasStarter"), F.col("p.WasIntroduced"), F.col("p.WasSubstituted"))
        .alias("player_status"))


def _field(name: str) -> Column:
    return F.col(f"p.{name}")


def _stage_player_rows(records: DataFrame) -> DataFrame:
    p = _field
    return records.select(
        "player_name", "match_id", "team_name",
        p("ShirtNumber").alias("team_number"),
        T.digits_to_int(p("ShirtNumber")).alias("shirt_number"),
        p("WasStarter").alias("started_game"),
        p("WasSubstituted").alias("was_substituted"),
        p("WasIntroduced").alias("was_introduced"),
        p("is_captain").alias("is_captain"),
        p("ReplacedBy").alias("replaced_by"),
        p("SubstitutionTime").alias("substitution_time"),
        p("YellowCards").alias("yellow_cards"),
        *event_list_columns()[:1],
        p("RedCards").alias("red_cards"),
        *event_list_columns()[1:],
        p("MinutesPlayed").alias("minutes_played"),
        "playing_as",
        status_of(p("WasStarter"), p("WasIntroduced"), p("WasSubstituted")).alias("player_status"),
    ).select(*PLAYER_COLUMNS)


def stage_players(raw_files: DataFrame) -> DataFrame:
    """One typed row per player and match from the latest copy, postponed matches included."""
    return _stage_player_rows(player_records(raw_files))


def players_of_latest(latest: DataFrame) -> DataFrame:
    """Staged player rows of latest copies (``match_id, home_team, away_team``)."""
    return _stage_player_rows(records_of_latest(latest))
