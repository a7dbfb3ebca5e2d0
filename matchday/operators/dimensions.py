"""Star-schema dimensions with dense surrogate keys.

Names are compared, grouped and ordered by a folded key (lower case, trailing spaces
dropped, accents kept); the name shown is the smallest original spelling. NULL is a
member with its own key and sorts first ascending. Keys are renumbered on every build,
so they change when data is added.

Leagues, teams, managers and venues are small by construction and numbered with one
global window once their size is proven (``played_rows``, the number of played
matches, bounds each of them; without it they are counted), and with the partitioned
numbering beyond that. Matches and players grow with the data and always use the
partitioned numbering in :mod:`matchday.functions.numbering`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.functions import text as T
from matchday.functions.numbering import number_large, number_small


def _at_most(played_rows: int | None, per_match: int) -> int | None:
    return None if played_rows is None else played_rows * per_match


def dim_leagues(played: DataFrame, played_rows: int | None = None) -> DataFrame:
    """Distinct leagues numbered by folded name descending, with country and short name."""
    g = (played.groupBy(T.fold("league_name").alias("_k"))
         .agg(F.min("league_name").alias("league_name")))
    return (number_small(g, [F.col("_k").desc_nulls_last()], "league_id",
                         rows_at_most=_at_most(played_rows, 1))
            .select("league_id", "league_name",
                    T.country_part("league_name").alias("country_name"),
                    T.short_part("league_name").alias("short_name")))


def team_sides(played: DataFrame) -> DataFrame:
    """Both sides of each played match as (team_name, league_name) rows."""
    both = F.array(
        F.struct(F.col("home_team_name").alias("team_name"), F.col("league_name")),
        F.struct(F.col("away_team_name").alias("team_name"), F.col("league_name")))
    return played.select(F.inline(both))


def dim_teams(played: DataFrame, played_rows: int | None = None) -> DataFrame:
    """Distinct (team, league) pairs over both sides, numbered by folded team then league."""
    g = (team_sides(played)
         .groupBy(T.fold("team_name").alias("_tk"), T.fold("league_name").alias("_lk"))
         .agg(F.min("team_name").alias("team_name"), F.min("league_name").alias("league_name")))
    order = [F.col("_tk").asc_nulls_first(), F.col("_lk").asc_nulls_first()]
    return (number_small(g, order, "team_id", rows_at_most=_at_most(played_rows, 2))
            .select("team_id", "team_name", "league_name",
                    T.country_part("league_name").alias("country_name"),
                    T.short_part("league_name").alias("short_name")))


def dim_managers(played: DataFrame, played_rows: int | None = None) -> DataFrame:
    """Distinct managers of both sides, label removed before de-duplication."""
    names = played.select(F.explode(F.array(
        T.drop_label("home_team_manager", T.MANAGER_LABEL),
        T.drop_label("away_team_manager", T.MANAGER_LABEL))).alias("manager_name"))
    g = (names.groupBy(T.fold("manager_name").alias("_k"))
         .agg(F.min("manager_name").alias("manager_name")))
    return (number_small(g, [F.col("_k").asc_nulls_first()], "manager_id",
                         rows_at_most=_at_most(played_rows, 2))
            .select("manager_id", "manager_name"))


def number_games(played: DataFrame) -> DataFrame:
    """Played matches with ``game_id``: 1 for the smallest match id, by code point.

    The result keeps every played column, so facts can take the key without joining
    the match dimension back.
    """
    return number_large(played, [F.col("match_id").asc_nulls_first()], "game_id")


def dim_match(played: DataFrame) -> DataFrame:
    """Dense game number per played match in match id order."""
    return number_games(played.select("match_id")).select("game_id", "match_id")


def dim_players(players: DataFrame) -> DataFrame:
    """Distinct (folded name, folded team, shirt text) players, postponed matches included."""
    g = (players.groupBy(T.fold("player_name").alias("_pk"), T.fold("team_name").alias("_tk"),
                         F.col("team_number"))
         .agg(F.min("player_name").alias("player_name"), F.min("team_name").alias("team_name")))
    order = [F.col("_pk").asc_nulls_first(), F.col("_tk").asc_nulls_first(),
             F.col("team_number").asc_nulls_first()]
    key = F.concat(F.coalesce("player_name", F.lit("")), F.lit(" - "),
                   F.coalesce("team_name", F.lit("")))
    return (number_large(g, order, "player_id")
            .select("player_id", key.alias("player_key"), "player_name", "team_name",
                    "team_number"))


def dim_venues(played: DataFrame, played_rows: int | None = None) -> DataFrame:
    """Distinct venues numbered by folded name, with two placeholder columns."""
    g = played.groupBy(T.fold("venue").alias("_k")).agg(F.min("venue").alias("venue_name"))
    return (number_small(g, [F.col("_k").asc_nulls_first()], "venue_id",
                         rows_at_most=_at_most(played_rows, 1))
            .select("venue_id", "venue_name",
                    F.lit(None).cast("int").alias("capacity"),
                    F.lit(None).cast("int").alias("metoffice")))
