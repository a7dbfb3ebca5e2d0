"""Team strength from goal differences, adjusted for the strength of the opponents.

A team's strength is its mean goal difference plus the mean strength of its opponents. For all
teams together that is a system of linear equations with one row per team and one entry per
pair of teams that met. It is solved by conjugate gradients: each step is one join of the
pairs with the current values, and every task adds up its share before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.functions import text as T
from matchday.functions.components import connected_groups
from matchday.sources.scratch import stored

# The weighted sum of squared residuals at which the steps end: far below what the fourth
# decimal of any strength needs.
SMALL_ENOUGH = 1e-18


def _scored_sides(played: DataFrame) -> DataFrame:
    """team, opponent (folded names), team_name and difference for both sides of each match."""
    home, away = F.col("home_team_score"), F.col("away_team_score")
    both = F.array(*(F.struct(T.fold(f"{us}_team_name").alias("team"), T.fold(f"{them}_team_name").alias("opponent"),
                              F.col(f"{us}_team_name").alias("team_name"), (x - y).alias("difference"))
                     for us, them, x, y in (("home", "away", home, away), ("away", "home", away, home))))
    return played.select(F.inline(both)).where((F.col("team") != F.col("opponent")) & F.col("difference").isNotNull())


def _balance(pairs: DataFrame, teams: DataFrame, value: str) -> DataFrame:
    """Add ``pull``: games times the team's ``value``, less the values of all its opponents."""
    met = (pairs.join(teams.select(F.col("team").alias("opponent"), value), "opponent")
           .groupBy("team").agg(F.sum(F.col("n") * F.col(value)).alias("others")))
    return teams.join(met, "team").withColumn("pull", F.col("games") * F.col(value) - F.col("others")).drop("others")


def solve_strengths(pairs: DataFrame, teams: DataFrame) -> DataFrame:
    """team and x, one solution of games * x - (x of all opponents) = difference for every team."""
    rest, share = F.col("rest"), F.col("share")
    zero = F.lit(0.0)
    state = teams.select("team", "games", zero.alias("x"), F.col("difference").cast("double").alias("rest"),
                         zero.alias("way"), zero.alias("way_pull"))
    last, step = None, None
    while True:
        state = stored(_balance(pairs, state.withColumn("share", rest / F.col("games")), "share"), "strength-step")
        size, bend = state.agg(F.sum(rest * share), F.sum(F.col("pull") * share)).first()
        if not size or size <= SMALL_ENOUGH:
            return state.select("team", "x")
        turn = size / last if last else 0.0
        step = size / (bend - turn * size / step) if last else size / bend
        last = size
        state = (state.withColumn("way", share + turn * F.col("way")).withColumn("way_pull", F.col("pull") + turn * F.col("way_pull"))
                 .select("team", "games", (F.col("x") + step * F.col("way")).alias("x"),
                         (rest - step * F.col("way_pull")).alias("rest"), "way", "way_pull"))


def team_strength(played: DataFrame) -> DataFrame:
    """Strength, schedule and mean goal difference of every team, over all its matches.

    A team is its name, in whatever league. Only teams that a chain of matches links can be
    compared: they form a group, named after its first team, whose strengths add up to 0.
    ``schedule`` is the mean strength of the opponents. Matches without a score or between
    sides of one name are left out.
    """
    pairs = stored(_scored_sides(played).groupBy("team", "opponent").agg(
        F.count(F.lit(1)).alias("n"), F.sum("difference").alias("difference"), F.min("team_name").alias("team_name")), "meetings")
    teams = stored(pairs.groupBy("team").agg(F.sum("n").alias("games"), F.sum("difference").alias("difference"),
                                             F.min("team_name").alias("team_name")), "teams")
    names = teams.select("team", F.col("team_name").alias("a"))
    links = (pairs.where(F.col("team") < F.col("opponent")).select("team", "opponent").join(names, "team")
             .join(names.select(F.col("team").alias("opponent"), F.col("a").alias("b")), "opponent").select("a", "b"))
    groups = connected_groups(teams.select(F.col("team_name").alias("node")), links)
    solved = stored(teams.join(solve_strengths(pairs.select("team", "opponent", "n"), teams), "team")
                    .join(groups.select(F.col("node").alias("team_name"), F.col("group").alias("group_name")), "team_name"), "strengths")
    middle = solved.groupBy("group_name").agg(F.avg("x").alias("middle"))
    mean = F.col("difference") / F.col("games")
    strength = F.col("x") - F.col("middle")
    return solved.join(middle, "group_name").select(
        "team_name", "group_name", "games", mean.alias("mean_goal_difference"), (strength - mean).alias("schedule"), strength.alias("strength"))
