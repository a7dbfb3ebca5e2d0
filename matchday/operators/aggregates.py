"""League, player and manager aggregates over the facts.

Every aggregate runs on the fact keys first and adds labels from the (small)
dimensions afterwards, so labels never widen the shuffled rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions import text as T

LEAGUE_TABLE_COLUMNS = (
    "team_id", "team_name", "formal_league_name", "country_name", "short_league_name",
    "games_played", "total_points", "wins", "losses", "draws", "total_scored", "total_conceded",
    "home_games_played", "home_wins", "home_losses", "home_draws", "home_scored",
    "home_conceded", "home_points",
    "away_games_played", "away_wins", "away_losses", "away_draws", "away_scored",
    "away_conceded", "away_points",
)

PLAYER_MEASURES = ("yellow_cards", "red_cards", "goals", "assists", "minutes_played")

# Role name in the facts, suffix of the split columns, and the name of its game count.
PLAYER_ROLES = (("Starter", "started", "matches_started"),
                ("Sub", "sub", "matches_as_sub"),
                ("Squad", "squad", "matches_as_squad"))

PLAYER_TOTAL_COLUMNS = ("player_id", "team_id", "total_yellow_cards", "total_red_cards",
                        "total_goals", "total_assists", "total_minutes_played",
                        "total_squads_made", "total_match_involvements")

PLAYER_SPLIT_COLUMNS = ("player_id", "team_id") + tuple(
    c for _, suffix, games in PLAYER_ROLES
    for c in [f"{m}_when_{suffix}" for m in PLAYER_MEASURES] + [games])

PLAYER_SUMMARY_COLUMNS = (
    ("player_name",) + PLAYER_TOTAL_COLUMNS[:2] + PLAYER_TOTAL_COLUMNS[2:] + PLAYER_SPLIT_COLUMNS[2:] +
    ("goals_per_90", "assists_per_90", "goal_contribution_per_90", "cards_per_90",
     "pct_goals_when_started", "pct_goals_when_sub", "pct_goals_when_squad",
     "team_name", "league_name", "country_name", "short_name"))


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


def _flag(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0)


def team_measures() -> dict[str, Column]:
    """What one team row adds to each number of the team's record."""
    pts = F.col("points")
    out = {"games_played": F.lit(1), "total_points": pts, "wins": _flag(pts == 3), "losses": _flag(pts == 0),
           "draws": _flag(pts == 1), "total_scored": F.col("scored"), "total_conceded": F.col("conceded")}
    for prefix, number in (("home", 1), ("away", 2)):
        role = F.col("game_role") == number
        out |= {f"{prefix}_games_played": _flag(role), f"{prefix}_wins": _flag(role & (pts == 3)),
                f"{prefix}_losses": _flag(role & (pts == 0)), f"{prefix}_draws": _flag(role & (pts == 1)),
                f"{prefix}_scored": F.when(role, F.col("scored")).otherwise(0.0),
                f"{prefix}_conceded": F.when(role, F.col("conceded")).otherwise(0.0),
                f"{prefix}_points": F.when(role, pts).otherwise(0)}
    return out


def league_table(fact_team_match: DataFrame, dim_teams: DataFrame) -> DataFrame:
    """Overall, home and away record per team. Win, loss and draw are 3, 0 and 1 points."""
    return label_league_table(
        fact_team_match.groupBy("team_id").agg(*(F.sum(m).alias(name) for name, m in team_measures().items())), dim_teams)


def label_league_table(records: DataFrame, dim_teams: DataFrame) -> DataFrame:
    """Team records by ``team_id`` with the names of team and league."""
    labels = dim_teams.select("team_id", "team_name",
                              F.col("league_name").alias("formal_league_name"),
                              "country_name", F.col("short_name").alias("short_league_name"))
    return records.join(labels, "team_id", "left").select(*LEAGUE_TABLE_COLUMNS)


def player_games(fact_player_match: DataFrame, *keys: str) -> DataFrame:
    """Facts rolled up to player, team and game (``keys``), with per-role measures and role flags.

    Rolling up to games first turns the distinct game counts of
    :func:`player_rollup` into plain counts (no row-multiplying expand). Both
    roll-ups aggregate partially before their shuffles, so a player (or the NULL
    player) with a large share of the rows never lands whole in one task.
    """
    role = F.col("player_match_role")
    aggs: list[Column] = [F.sum(m).cast("long").alias(m) for m in PLAYER_MEASURES]
    for name, suffix, _ in PLAYER_ROLES:
        is_role = role == name
        aggs += [F.sum(F.when(is_role, F.col(m)).otherwise(0)).cast("long").alias(f"{m}_when_{suffix}")
                 for m in PLAYER_MEASURES]
        aggs.append(F.max(is_role).alias(f"_is_{suffix}"))
    aggs.append(F.max(role.isin("Starter", "Sub")).alias("_involved"))
    return fact_player_match.groupBy(*keys).agg(*aggs)


def player_measures() -> dict[str, Column]:
    """What one row of :func:`player_games` adds to each number of the player's totals."""
    has_game = F.col("game_id").isNotNull()
    out = {f"total_{m}": F.col(m) for m in PLAYER_MEASURES}
    out |= {"total_squads_made": _flag(has_game), "total_match_involvements": _flag(has_game & F.col("_involved"))}
    for _, suffix, games in PLAYER_ROLES:
        out |= {f"{m}_when_{suffix}": F.col(f"{m}_when_{suffix}") for m in PLAYER_MEASURES}
        out[games] = _flag(has_game & F.col(f"_is_{suffix}"))
    return out


def player_rollup(fact_player_match: DataFrame) -> DataFrame:
    """Totals and role splits per (player, team) in one pass."""
    games = player_games(fact_player_match, "player_id", "team_id", "game_id")
    return games.groupBy("player_id", "team_id").agg(
        *(F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(name) for name, m in player_measures().items()))


def player_totals(fact_player_match: DataFrame) -> DataFrame:
    """Career totals per player and team, squads made and games actually played in."""
    return player_rollup(fact_player_match).select(*PLAYER_TOTAL_COLUMNS)


def player_role_splits(fact_player_match: DataFrame) -> DataFrame:
    """Player totals split by role: starter, substitute and unused squad member."""
    return player_rollup(fact_player_match).select(*PLAYER_SPLIT_COLUMNS)


def _per_90(count: Column) -> Column:
    minutes = F.col("total_minutes_played")
    return F.when(minutes != 0, count.cast("double") * 90.0 / minutes)


def _share(role_goals: str) -> Column:
    total = F.col("total_goals")
    return F.when(total != 0, F.col(role_goals).cast("double") * 100.0 / total)


def player_summary(fact_player_match: DataFrame, dim_players: DataFrame,
                   dim_teams: DataFrame) -> DataFrame:
    """Totals, role splits, per-90 rates, goal shares by role, and labels per player and team."""
    return summarise_players(player_rollup(fact_player_match), dim_players, dim_teams)


def summarise_players(totals: DataFrame, dim_players: DataFrame, dim_teams: DataFrame) -> DataFrame:
    """Rates, shares and labels for the totals of :func:`player_rollup`."""
    r = (totals.withColumn("goals_per_90", _per_90(F.col("total_goals")))
          .withColumn("assists_per_90", _per_90(F.col("total_assists")))
          .withColumn("goal_contribution_per_90",
                      _per_90(F.col("total_goals") + F.col("total_assists")))
          .withColumn("cards_per_90",
                      _per_90(F.col("total_yellow_cards") + F.col("total_red_cards")))
          .withColumn("pct_goals_when_started", _share("goals_when_started"))
          .withColumn("pct_goals_when_sub", _share("goals_when_sub"))
          .withColumn("pct_goals_when_squad", _share("goals_when_squad")))
    names = dim_players.select("player_id", "player_name")
    teams = dim_teams.select("team_id", "team_name", "league_name", "country_name", "short_name")
    return (r.join(names, "player_id", "left").join(teams, "team_id", "left")
            .select(*PLAYER_SUMMARY_COLUMNS))


MANAGER_SUMMARY_COLUMNS = (
    "manager_id", "team_id", "team_name", "league_name", "country_name", "short_name",
    "manager_name", "total_games_played", "games_won_pct", "games_lost_pct", "games_drawn_pct",
    "home_games_played", "home_games_won_pct", "home_games_lost_pct", "home_games_drawn_pct",
    "away_games_played", "away_games_won_pct", "away_games_lost_pct", "away_games_drawn_pct",
)


def manager_results(fact_match: DataFrame) -> DataFrame:
    """Each played match from each manager's side: win, loss, draw or unknown."""
    o = F.col("outcome")
    home = (F.when(o == "home win", "win").when(o == "away win", "loss")
            .when(o == "draw", "draw").otherwise("unknown"))
    away = (F.when(o == "away win", "win").when(o == "home win", "loss")
            .when(o == "draw", "draw").otherwise("unknown"))
    both = F.array(
        F.struct(F.lit("home").alias("side"), F.col("home_manager_id").alias("manager_id"),
                 F.col("home_team_id").alias("team_id"), home.alias("result")),
        F.struct(F.lit("away").alias("side"), F.col("away_manager_id").alias("manager_id"),
                 F.col("away_team_id").alias("team_id"), away.alias("result")))
    return fact_match.select("game_id", F.inline(both))


def manager_measures() -> dict[str, Column]:
    """What one result adds to the manager's counts, overall and at home and away."""
    r, out = F.col("result"), {}
    for prefix, cond in (("total_", F.lit(True)), ("home_", F.col("side") == "home"), ("away_", F.col("side") == "away")):
        out |= {f"{prefix}games_played": _flag(cond), f"_{prefix}w": _flag(cond & (r == "win")),
                f"_{prefix}l": _flag(cond & (r == "loss")), f"_{prefix}d": _flag(cond & (r == "draw"))}
    return out


def manager_summary(results: DataFrame, dim_teams: DataFrame, dim_managers: DataFrame) -> DataFrame:
    """Games and result percentages per (manager, team), overall and at home and away."""
    return summarise_managers(results.groupBy("manager_id", "team_id").agg(
        *(F.sum(m).alias(name) for name, m in manager_measures().items())), dim_teams, dim_managers)


def summarise_managers(counts: DataFrame, dim_teams: DataFrame, dim_managers: DataFrame) -> DataFrame:
    """Percentages and labels for a manager's counts at a team."""
    def pcts(prefix: str, out: str) -> list[Column]:
        d = F.col(f"{prefix}games_played")
        return [T.half_up_percent(F.col(f"_{prefix}w"), d).alias(f"{out}games_won_pct"),
                T.half_up_percent(F.col(f"_{prefix}l"), d).alias(f"{out}games_lost_pct"),
                T.half_up_percent(F.col(f"_{prefix}d"), d).alias(f"{out}games_drawn_pct")]

    g = counts.select("manager_id", "team_id", "total_games_played", *pcts("total_", ""),
                      "home_games_played", *pcts("home_", "home_"),
                      "away_games_played", *pcts("away_", "away_"))
    teams = dim_teams.select("team_id", "team_name", "league_name", "country_name", "short_name")
    managers = dim_managers.select("manager_id", "manager_name")
    return (g.join(teams, "team_id", "left").join(managers, "manager_id", "left")
            .select(*MANAGER_SUMMARY_COLUMNS))


def league_standings(team_rows: DataFrame, dim_teams: DataFrame) -> DataFrame:
    """League table per league and season, in the order of the teams.

    A season runs from 1 July to 30 June and is named by its first year; undated matches
    form a NULL season. Teams equal in points, goal difference and goals share a position.
    """
    totals = ("total_scored", "total_conceded")
    pts = F.col("points")
    rows = (team_rows.where(F.col("team_id").isNotNull())
            .withColumn("season", F.year(F.add_months("played_on", -6)))
            .groupBy("team_id", "season").agg(
                F.count(F.lit(1)).alias("games_played"), _count_if(pts == 3).alias("wins"),
                _count_if(pts == 1).alias("draws"), _count_if(pts == 0).alias("losses"),
                *(F.coalesce(F.sum(c), F.lit(0.0)).cast("double").alias(t) for c, t in zip(("scored", "conceded"), totals)),
                F.coalesce(F.sum(pts), F.lit(0)).cast("long").alias("total_points"))
            .withColumn("goal_difference", F.col("total_scored") - F.col("total_conceded")))
    league = T.fold("league_name")
    names = dim_teams.groupBy(league.alias("_lk")).agg(F.min("league_name").alias("_league"))
    teams = dim_teams.select("team_id", "team_name", league.alias("_tlk"))
    place = Window.partitionBy("_lk", "season").orderBy(
        F.desc("total_points"), F.desc("goal_difference"), F.desc("total_scored"))
    return (rows.join(teams, "team_id").join(names, F.col("_tlk").eqNullSafe(F.col("_lk")))
            .withColumn("position", F.rank().over(place))
            .select(F.col("_league").alias("league_name"), "season", "position", "team_id", "team_name", "games_played",
                    "wins", "draws", "losses", *totals, "goal_difference", "total_points")
            .orderBy("league_name", "season", "position", "team_id"))


def player_availability(fact_player_match: DataFrame, fact_team_match: DataFrame, dim_players: DataFrame,
                        dim_teams: DataFrame) -> DataFrame:
    """Per player name and team: matches in the squad and played, against the team's matches.

    Shirt numbers don't matter. Postponed matches have no game and count nowhere.
    """
    played = F.col("player_match_role").isin("Starter", "Sub")
    games = (fact_player_match.where(F.col("team_id").isNotNull())
             .join(dim_players.select("player_id", "player_name"), "player_id")
             .groupBy("team_id", T.fold("player_name").alias("_pk"), "game_id")
             .agg(F.min("player_name").alias("player_name"), F.max(F.coalesce(played, F.lit(False))).alias("played")))
    in_game = F.col("game_id").isNotNull()
    players = games.groupBy("team_id", "_pk").agg(
        F.min("player_name").alias("player_name"), _count_if(in_game).alias("squad_matches"),
        _count_if(in_game & F.col("played")).alias("matches_played"))
    teams = (fact_team_match.where(F.col("team_id").isNotNull()).groupBy("team_id", "game_id").agg(F.lit(1).alias("n"))
             .groupBy("team_id").agg(F.count("game_id").alias("team_matches"))
             .join(dim_teams.select("team_id", "team_name", "league_name"), "team_id"))
    return (players.join(teams, "team_id")
            .select("team_id", "player_name", "team_name", "league_name", "team_matches", "squad_matches",
                    "matches_played", (F.col("team_matches") - F.col("squad_matches")).alias("matches_missed"),
                    (F.col("squad_matches") / F.col("team_matches")).alias("squad_share")))
