"""League tables through the season, and the order of teams that are level on points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions import text as T
from matchday.operators import facts as FX
from matchday.sources.scratch import stored

# Stands for the season of matches without a date while seasons are joined.
NO_SEASON = -1


def season_of(played_on: str) -> Column:
    """The year in which a match's season began; seasons run from 1 July to 30 June."""
    return F.year(F.add_months(played_on, -6))


def _goals(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def standings_history(team_rows: DataFrame, dim_teams: DataFrame) -> DataFrame:
    """The league table after every match day, with all teams of the league and season.

    A match day is a date with a match in the league. Each team's results are added up by
    day first, so later steps handle one row per team and day at most.
    """
    league = T.fold("league_name")
    names = dim_teams.groupBy(league.alias("_lk")).agg(F.min("league_name").alias("league_name"), F.min("team_id").alias("league"))
    teams = (dim_teams.select("team_id", "team_name", league.alias("_tlk"))
             .join(names, F.col("_tlk").eqNullSafe(F.col("_lk"))).select("team_id", "team_name", "league", "league_name"))
    days = stored(team_rows.where(F.col("team_id").isNotNull() & F.col("played_on").isNotNull())
                  .groupBy("team_id", F.col("played_on").alias("match_day"))
                  .agg(F.count(F.lit(1)).alias("games"), F.sum("points").alias("points"), _goals("scored").alias("scored"),
                       _goals("conceded").alias("conceded"))
                  .join(teams.select("team_id", "league"), "team_id").withColumn("season", season_of("match_day")), "team-days")
    every = (days.select("league", "season", "team_id").distinct()
             .join(days.select("league", "season", "match_day").distinct(), ["league", "season"]))
    # A day without a match of the team adds nothing to its last record.
    so_far = Window.partitionBy("season", "team_id").orderBy("match_day")
    table = every.join(days.drop("league"), ["season", "team_id", "match_day"], "left").select(
        "league", "season", "match_day", "team_id",
        *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(name) for c, name in (
            ("games", "games_played"), ("points", "total_points"), ("scored", "total_scored"), ("conceded", "_conceded"))))
    place = Window.partitionBy("league", "season", "match_day").orderBy(
        F.desc("total_points"), F.desc("goal_difference"), F.desc("total_scored"))
    return (table.withColumn("goal_difference", F.col("total_scored") - F.col("_conceded"))
            .withColumn("position", F.rank().over(place)).drop("league").join(teams, "team_id")
            .select("league_name", "season", "match_day", "team_id", "team_name", "position", "games_played", "total_points",
                    "total_scored", "goal_difference"))


def _meetings(played: DataFrame, dim_teams: DataFrame) -> DataFrame:
    """Both sides of every match between two teams: team, opponent, season and result."""
    keyed = played
    for side in ("home", "away"):
        keyed = FX.join_team(keyed, dim_teams, side, F.col(f"{side}_team_name"), F.col("league_name"))
    home, away = F.col("home_team_score"), F.col("away_team_score")
    both = F.array(*(F.struct(F.col(f"{us}_team_id").alias("team_id"), F.col(f"{them}_team_id").alias("opponent"),
                              T.points(x, y).alias("points"), F.coalesce(x, F.lit(0.0)).alias("scored"),
                              F.coalesce(y, F.lit(0.0)).alias("conceded"))
                     for us, them, x, y in (("home", "away", home, away), ("away", "home", away, home))))
    return (keyed.where(F.col("home_team_id") != F.col("away_team_id"))
            .select(F.coalesce(season_of("played_on"), F.lit(NO_SEASON)).alias("season"), F.inline(both)))


def settle_ties(standings: DataFrame, played: DataFrame, dim_teams: DataFrame) -> DataFrame:
    """Order teams level on points by points, goal difference and goals among themselves.

    Teams that share a place are compared by the matches between them alone, again and again,
    until no group of them splits further. ``standings`` is the league table by season.
    """
    tie = Window.partitionBy("league_name", "season", "total_points")
    level = (standings.select("league_name", F.coalesce("season", F.lit(NO_SEASON)).alias("season"), "total_points", "team_id", "team_name")
             .withColumn("tied_teams", F.count(F.lit(1)).over(tie)).where(F.col("tied_teams") > 1).withColumn("place", F.lit(1)))
    level = stored(level, "ties")
    mark = ["season", "total_points", "place"]
    # Two teams that met are in one league, so season, points and place tell whether they share a tie.
    games = stored(_meetings(played, dim_teams).join(level.select("season", "team_id", "total_points"), ["season", "team_id"])
                   .join(level.select("season", F.col("team_id").alias("opponent"), "total_points"), ["season", "opponent", "total_points"]),
                   "tied-meetings")
    while True:
        among = (games.join(level.select("team_id", *mark), ["season", "total_points", "team_id"])
                 .join(level.select(F.col("team_id").alias("opponent"), *mark), [*mark, "opponent"])
                 .groupBy("season", "team_id").agg(F.sum("points").alias("p"), F.sum(F.col("scored") - F.col("conceded")).alias("d"),
                                                   F.sum("scored").alias("s")))
        order = Window.partitionBy("league_name", *mark).orderBy(*(F.coalesce(c, F.lit(0)).desc() for c in "pds"))
        ranked = stored(level.join(among, ["season", "team_id"], "left")
                        .select(*level.columns, (F.col("place") + F.rank().over(order) - 1).alias("next")), "ranked-ties")
        if ranked.where(F.col("next") != F.col("place")).isEmpty():
            break
        level = ranked.withColumn("place", F.col("next")).drop("next")
    shared = Window.partitionBy("league_name", *mark)
    return level.select("league_name", F.nullif(F.col("season"), F.lit(NO_SEASON)).alias("season"), "total_points", "team_id", "team_name",
                        "tied_teams", "place", (F.count(F.lit(1)).over(shared) == 1).alias("is_settled"))
