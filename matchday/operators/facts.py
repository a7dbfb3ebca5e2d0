"""Facts: one row per played match, two per played match and team, one per appearance.

Dimension keys are looked up on the same folded keys the dimensions are grouped on:
teams on folded name and league (a NULL league matches a NULL league), managers on the
folded name with the ``Manager: `` label removed, venues on the folded name. A value
with no dimension row gets a NULL key.

The game key comes from :func:`matchday.operators.dimensions.number_games`, which
numbers the played matches themselves, so the facts never join the match dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions import text as T
from matchday.functions.numbering import groups_fit_one_task, number_large, number_within_groups

FACT_MATCH_COLUMNS = ("row_id", "game_id", "venue_id", "home_team_id", "away_team_id",
                      "home_manager_id", "away_manager_id", "attendance", "played_on", "outcome")

FACT_TEAM_COLUMNS = ("row_id", "game_id", "team_id", "scored", "conceded", "possession",
                     "formation", "game_role", "points", "played_on", "game_number",
                     "home_game_number", "away_game_number")

FACT_PLAYER_COLUMNS = ("player_id", "game_id", "team_id", "shirt_number", "yellow_cards",
                       "red_cards", "goals", "assists", "minutes_played",
                       "player_match_status", "player_match_role")


def team_lookup(dim_teams: DataFrame, prefix: str) -> DataFrame:
    return dim_teams.select(T.fold("team_name").alias(f"{prefix}_tk"),
                            T.fold("league_name").alias(f"{prefix}_lk"),
                            F.col("team_id").alias(f"{prefix}_team_id"))


def manager_lookup(dim_managers: DataFrame, prefix: str) -> DataFrame:
    return dim_managers.select(T.fold("manager_name").alias(f"{prefix}_mk"),
                               F.col("manager_id").alias(f"{prefix}_manager_id"))


def join_team(df: DataFrame, dim_teams: DataFrame, prefix: str, team: Column,
              league: Column) -> DataFrame:
    lk = team_lookup(dim_teams, prefix)
    left = df.withColumn("_t", T.fold(team)).withColumn("_l", T.fold(league))
    cond = (F.col("_t") == F.col(f"{prefix}_tk")) & F.col("_l").eqNullSafe(F.col(f"{prefix}_lk"))
    return left.join(lk, cond, "left").drop("_t", "_l", f"{prefix}_tk", f"{prefix}_lk")


def join_manager(df: DataFrame, dim_managers: DataFrame, prefix: str, manager: Column) -> DataFrame:
    lk = manager_lookup(dim_managers, prefix)
    left = df.withColumn("_m", T.fold(T.drop_label(manager, T.MANAGER_LABEL)))
    return (left.join(lk, F.col("_m") == F.col(f"{prefix}_mk"), "left")
            .drop("_m", f"{prefix}_mk"))


def outcome_of(home: Column, away: Column) -> Column:
    return (F.when(home > away, "home win").when(home < away, "away win")
            .when(home == away, "draw").otherwise("unknown"))


def fact_match(games: DataFrame, dim_teams: DataFrame, dim_managers: DataFrame,
               dim_venues: DataFrame) -> DataFrame:
    """One row per played match with dimension keys, attendance, date and outcome.

    ``games`` is the played matches with ``game_id`` (see ``number_games``).
    """
    df = join_team(games, dim_teams, "home", F.col("home_team_name"), F.col("league_name"))
    df = join_team(df, dim_teams, "away", F.col("away_team_name"), F.col("league_name"))
    df = join_manager(df, dim_managers, "home", F.col("home_team_manager"))
    df = join_manager(df, dim_managers, "away", F.col("away_team_manager"))
    venues = dim_venues.select(T.fold("venue_name").alias("_vk"), "venue_id")
    df = (df.withColumn("_v", T.fold("venue"))
          .join(venues, F.col("_v") == F.col("_vk"), "left").drop("_v", "_vk"))
    df = df.select("game_id", "venue_id", "home_team_id", "away_team_id", "home_manager_id",
                   "away_manager_id", "attendance", "played_on",
                   outcome_of(F.col("home_team_score"), F.col("away_team_score")).alias("outcome"),
                   "match_id")
    order = [F.col("played_on").asc_nulls_first(), F.col("match_id").asc_nulls_first()]
    return number_large(df, order, "row_id").select(*FACT_MATCH_COLUMNS)


def attach_game_ids(played: DataFrame, dim_match: DataFrame) -> DataFrame:
    """Played matches with ``game_id`` looked up in an existing match dimension."""
    return played.join(dim_match, "match_id", "left")


def team_sides(played: DataFrame, *keep: str) -> DataFrame:
    """Two mirrored rows per played match with the team's name and points, and the columns ``keep``."""
    both = F.array(
        F.struct(F.lit(1).alias("game_role"), F.col("home_team_name").alias("team_name"),
                 F.col("home_team_score").alias("scored"), F.col("away_team_score").alias("conceded"),
                 F.col("home_team_possession").alias("possession"),
                 F.col("home_team_formation").alias("formation")),
        F.struct(F.lit(2).alias("game_role"), F.col("away_team_name").alias("team_name"),
                 F.col("away_team_score").alias("scored"), F.col("home_team_score").alias("conceded"),
                 F.col("away_team_possession").alias("possession"),
                 F.col("away_team_formation").alias("formation")))
    return (played.select(*keep, "match_id", "played_on", "league_name", F.inline(both))
            .withColumn("points", T.points(F.col("scored"), F.col("conceded"))))


def team_match_rows(games: DataFrame, dim_teams: DataFrame) -> DataFrame:
    """Two mirrored rows per played match, keyed to teams, before numbering."""
    rows = team_sides(games, "game_id")
    rows = join_team(rows, dim_teams, "t", F.col("team_name"), F.col("league_name"))
    return rows.select(
        "game_id", F.col("t_team_id").alias("team_id"), "scored", "conceded", "possession",
        T.drop_label("formation", T.FORMATION_LABEL).alias("formation"),
        "game_role", "points", "played_on", "match_id")


def _game_order() -> list[Column]:
    return [F.col("played_on").asc_nulls_first(), F.col("match_id").asc_nulls_first(),
            F.col("game_role")]


def with_game_numbers(rows: DataFrame, max_group_rows: int | None = None,
                      rows_at_most: int | None = None) -> DataFrame:
    """Each team's nth game by date, and its nth home or nth away game.

    Rows with a NULL ``team_id`` form one group. When every team has at most
    ``max_group_rows`` rows (measured first), one window partitioned by team numbers
    them (``rows_at_most``, a bound on all rows, proves that without measuring);
    otherwise the teams are split over many tasks (see
    :func:`matchday.functions.numbering.number_within_groups`): the overall number is
    the rank within the team, and the home or away number is the rank within the
    team's rows of that role.
    """
    order = _game_order()
    home = F.col("game_role") == 1
    if groups_fit_one_task(rows, ["team_id"], max_group_rows, rows_at_most):
        w = Window.partitionBy("team_id").orderBy(*order)
        running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return (rows
                .withColumn("game_number", F.row_number().over(w).cast("long"))
                .withColumn("home_game_number",
                            F.when(home, F.sum(home.cast("long")).over(running)))
                .withColumn("away_game_number",
                            F.when(~home, F.sum((~home).cast("long")).over(running))))
    numbered = number_within_groups(rows, ["team_id"], order, "game_number")
    by_role = number_within_groups(numbered, ["team_id", "game_role"], order, "_role_number")
    return (by_role
            .withColumn("home_game_number", F.when(home, F.col("_role_number")))
            .withColumn("away_game_number", F.when(~home, F.col("_role_number")))
            .drop("_role_number"))


def fact_team_match(games: DataFrame, dim_teams: DataFrame, max_group_rows: int | None = None,
                    played_rows: int | None = None) -> DataFrame:
    """Two rows per played match: goals, points, role and the team's game counters."""
    bound = None if played_rows is None else 2 * played_rows
    numbered = with_game_numbers(team_match_rows(games, dim_teams), max_group_rows, bound)
    return number_large(numbered, _game_order(), "row_id").select(*FACT_TEAM_COLUMNS)


def game_numbers(games: DataFrame, dim_teams: DataFrame, max_group_rows: int | None = None,
                 played_rows: int | None = None) -> DataFrame:
    """Per team, game counters overall, at home and away."""
    bound = None if played_rows is None else 2 * played_rows
    return with_game_numbers(team_match_rows(games, dim_teams), max_group_rows, bound).select(
        "team_id", "game_id", "game_role", "game_number", "home_game_number", "away_game_number")


def role_of(status: Column) -> Column:
    return (F.when(status.isin("Played Full Game", "Played Subbed Off"), "Starter")
            .when(status.isin("Played Subbed On", "Played Subbed On and Subbed Off"), "Sub")
            .when(status == "Did Not Play", "Squad")
            .otherwise("Unknown"))


def fact_player_match(players: DataFrame, staged: DataFrame, dim_match: DataFrame,
                      dim_players: DataFrame, dim_teams: DataFrame) -> DataFrame:
    """One row per staged player appearance with player, game and team keys.

    Players of postponed matches get a NULL game key. The league comes from the staged
    match row.
    """
    match_info = (staged.select("match_id", "league_name")
                  .join(dim_match, "match_id", "left"))
    df = players.join(match_info, "match_id", "left")
    df = join_player(df.withColumn("_p", T.fold("player_name")).withColumn("_pt", T.fold("team_name")), dim_players)
    df = join_team(df, dim_teams, "t", F.col("team_name"), F.col("league_name"))
    return df.select("player_id", "game_id", F.col("t_team_id").alias("team_id"), "shirt_number", *appearance_columns())


def join_player(df: DataFrame, dim_players: DataFrame) -> DataFrame:
    """Add ``player_id`` by folded name ``_p``, folded team ``_pt`` and shirt text."""
    pk = dim_players.select(T.fold("player_name").alias("_pk"), T.fold("team_name").alias("_ptk"),
                            F.col("team_number").alias("_pn"), "player_id")
    return df.join(pk, (F.col("_p").eqNullSafe(F.col("_pk"))) & (F.col("_pt").eqNullSafe(F.col("_ptk"))) &
                   (F.col("team_number").eqNullSafe(F.col("_pn"))), "left")


def appearance_columns() -> list[Column]:
    """Measures, status and role of a staged player row."""
    return [
        F.col("yellow_cards").try_cast("int").alias("yellow_cards"),
        F.col("red_cards").try_cast("int").alias("red_cards"),
        F.col("goals_count").cast("int").alias("goals"),
        F.col("assists_count").cast("int").alias("assists"),
        F.col("minutes_played").try_cast("int").alias("minutes_played"),
        F.col("player_status").alias("player_match_status"),
        role_of(F.col("player_status")).alias("player_match_role")]


def attendance_by_home_team(fact_match_df: DataFrame, dim_teams: DataFrame) -> DataFrame:
    """Each played match's attendance and date with the home team's attributes."""
    return (fact_match_df.select("home_team_id", "attendance", "played_on")
            .join(dim_teams, F.col("home_team_id") == F.col("team_id"), "left")
            .select("team_id", "team_name", "league_name", "country_name", "short_name",
                    "attendance", "played_on"))
