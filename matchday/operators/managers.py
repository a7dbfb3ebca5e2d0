"""Manager tenure history (gaps and islands) as a type-2 slowly changing dimension.

Per team, matches are ordered by date (then match id, so ties are repeatable); a new
spell starts whenever the manager differs from the previous match. A manager who
leaves and returns gets a new spell. Matches with no manager named are dropped first,
so a missing name never ends a spell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions import text as T
from matchday.functions.numbering import groups_fit_one_task, number_large, number_within_groups
from matchday.operators.aggregates import player_games
from matchday.operators.dimensions import team_sides
from matchday.sources.scratch import stored


def _manager_rows(played: DataFrame) -> DataFrame:
    """One row per played match and side with a named manager, with folded team keys.

    The spelling of team and league is added last, see :func:`_with_names`.
    """
    both = F.array(*(
        F.struct(F.col(f"{us}_team_name").alias("team_name"), F.col(f"{us}_team_manager").alias("manager"),
                 T.points(F.col(f"{us}_team_score"), F.col(f"{them}_team_score")).alias("points"))
        for us, them in (("home", "away"), ("away", "home"))))
    return (played.select("match_id", "played_on", "league_name", F.inline(both))
            .where(F.col("manager").isNotNull())
            .withColumn("manager_name", T.manager_key("manager"))
            .withColumn("_tk", T.fold("team_name"))
            .withColumn("_lk", T.fold("league_name")))


TEAM_KEYS = ("_tk", "_lk")

SPELL_COLUMNS = (*TEAM_KEYS, "match_id", "played_on", "manager_name", "changed", "spell", "points")

CHANGE_COLUMNS = ("team_name", "league_name", "match_id", "played_on", "manager_name",
                  "changed", "spell")


def _match_order() -> list:
    return [F.col("played_on").asc_nulls_first(), F.col("match_id")]


def _changes_in_one_task_per_team(rows: DataFrame) -> DataFrame:
    ordered = Window.partitionBy(*TEAM_KEYS).orderBy(*_match_order())
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    previous = F.lag("manager_name").over(ordered)
    changed = F.when(F.row_number().over(ordered) == 1, 0).when(
        F.col("manager_name") != previous, 1).otherwise(0)
    return (rows
            .withColumn("changed", changed)
            .withColumn("spell", F.sum("changed").over(running).cast("long"))
            .select(*SPELL_COLUMNS))


def _changes_split_over_tasks(rows: DataFrame) -> DataFrame:
    """The same result when a team (or the NULL team) is too big for one task.

    ``_seq`` is the row's rank in its team; the previous row is the one with
    ``_seq - 1`` (an equi-join, so a big team spreads over tasks by ``_seq``). A
    change row's spell is its rank among the team's change rows; any other row's
    spell is ``_seq`` minus its rank among the team's unchanged rows.
    """
    keys = list(TEAM_KEYS)
    seq = number_within_groups(rows, keys, _match_order(), "_seq")
    prev = seq.select(F.col("_tk").alias("_ptk"), F.col("_lk").alias("_plk"),
                      (F.col("_seq") + 1).alias("_pseq"), F.col("manager_name").alias("_prev"))
    on_prev = (F.col("_tk").eqNullSafe(F.col("_ptk")) & F.col("_lk").eqNullSafe(F.col("_plk"))
               & (F.col("_seq") == F.col("_pseq")))
    changed = F.when(F.col("_seq") == 1, 0).when(
        F.col("manager_name") != F.col("_prev"), 1).otherwise(0)
    flagged = (seq.join(prev, on_prev, "left").withColumn("changed", changed)
               .drop("_ptk", "_plk", "_pseq", "_prev"))
    ranked = number_within_groups(flagged, keys + ["changed"], [F.col("_seq")], "_flag_seq")
    spell = F.when(F.col("changed") == 1, F.col("_flag_seq")).otherwise(
        F.col("_seq") - F.col("_flag_seq"))
    return ranked.withColumn("spell", spell.cast("long")).select(*SPELL_COLUMNS)


def _with_names(rows: DataFrame, played: DataFrame) -> DataFrame:
    """Team and league as the team dimension spells them, which counts matches without a manager too."""
    names = (team_sides(played).groupBy(T.fold("team_name").alias("_ntk"), T.fold("league_name").alias("_nlk"))
             .agg(F.min("team_name").alias("team_name"), F.min("league_name").alias("league_name")))
    return rows.join(names, F.col("_tk").eqNullSafe(F.col("_ntk")) & F.col("_lk").eqNullSafe(F.col("_nlk"))).select(
        "team_name", "league_name", *(c for c in SPELL_COLUMNS if c not in TEAM_KEYS))


def manager_matches(played: DataFrame, max_group_rows: int | None = None,
                    played_rows: int | None = None) -> DataFrame:
    """Every match of a named manager with its spell number and the team's points.

    When every team has at most ``max_group_rows`` rows, one window per team does the
    work; otherwise teams are split over many tasks. The group sizes are measured
    unless ``played_rows`` (the number of played matches, two rows each at most)
    already proves them small.
    """
    rows = _manager_rows(played)
    bound = None if played_rows is None else 2 * played_rows
    if groups_fit_one_task(rows, list(TEAM_KEYS), max_group_rows, bound):
        return _with_names(_changes_in_one_task_per_team(rows), played)
    return _with_names(_changes_split_over_tasks(rows), played)


def manager_changes(played: DataFrame, max_group_rows: int | None = None,
                    played_rows: int | None = None) -> DataFrame:
    """Flag manager changes per team in date order and number the spells."""
    return manager_matches(played, max_group_rows, played_rows).select(*CHANGE_COLUMNS)


def manager_impact(matches: DataFrame) -> DataFrame:
    """Points per game of each spell against those of the team's spell before.

    ``matches`` comes from :func:`manager_matches`. A team's first spell has no
    predecessor and gives no row.
    """
    keys = ("team_name", "league_name")
    spells = matches.groupBy(*keys, "spell").agg(
        F.min("manager_name").alias("manager_name"), F.min("played_on").alias("started_on"),
        F.count(F.lit(1)).alias("games"), F.sum("points").alias("points"))
    rate = F.col("points") / F.col("games")
    now = spells.select(*keys, "spell", "manager_name", "started_on", "games", rate.alias("points_per_game"))
    before = spells.select(F.col("team_name").alias("_team"), F.col("league_name").alias("_league"),
                           (F.col("spell") + 1).alias("_spell"), F.col("manager_name").alias("previous_manager_name"),
                           F.col("games").alias("previous_games"), rate.alias("previous_points_per_game"))
    follows = (F.col("team_name").eqNullSafe(F.col("_team")) & F.col("league_name").eqNullSafe(F.col("_league"))
               & (F.col("spell") == F.col("_spell")))
    return now.join(before, follows).select(
        *keys, "spell", "manager_name", "previous_manager_name", "started_on", "games", "points_per_game",
        "previous_games", "previous_points_per_game",
        (F.col("points_per_game") - F.col("previous_points_per_game")).alias("change"))


def manager_spells(changes: DataFrame) -> DataFrame:
    """One tenure per team and spell: first match date to the next spell's first match.

    Only a team's last spell is open. The end is NULL if the next spell has no date.

    A team's spells are numbered 0, 1, 2, ... without gaps, so the next spell is found
    with an equi-join on ``spell + 1``; a team with very many spells still spreads
    over tasks.
    """
    spells = (changes.groupBy("team_name", "league_name", "spell")
              .agg(F.min("manager_name").alias("manager_name"),
                   F.min("played_on").alias("effective_date")))
    nxt = spells.select(F.col("team_name").alias("_nt"), F.col("league_name").alias("_nl"),
                        (F.col("spell") - 1).alias("_ns"), F.col("effective_date").alias("_next"))
    on_next = (F.col("team_name").eqNullSafe(F.col("_nt")) & F.col("league_name").eqNullSafe(F.col("_nl"))
               & (F.col("spell") == F.col("_ns")))
    return (spells.join(nxt, on_next, "left")
            .select("team_name", "league_name", "manager_name", "spell", "effective_date",
                    F.when(F.col("_ns").isNull(), F.lit(T.OPEN_END_DATE).cast("date"))
                    .otherwise(F.col("_next")).alias("end_date")))


def team_manager_history(spells: DataFrame, dim_teams: DataFrame,
                         dim_managers: DataFrame) -> DataFrame:
    """Spells keyed to teams and managers, with a current flag and a surrogate key.

    Spells whose team or manager has no dimension row are dropped.
    """
    teams = dim_teams.select(T.fold("team_name").alias("_dtk"), T.fold("league_name").alias("_dlk"),
                             "team_id")
    # Spellings that compare alike here may have several dimension rows; the first counts.
    managers = (dim_managers.groupBy(T.manager_key("manager_name").alias("_dmk"))
                .agg(F.min("manager_id").alias("manager_id")))
    s = (spells.withColumn("_tk", T.fold("team_name")).withColumn("_lk", T.fold("league_name"))
         .join(teams, (F.col("_tk") == F.col("_dtk")) & F.col("_lk").eqNullSafe(F.col("_dlk")))
         .join(managers, F.col("manager_name") == F.col("_dmk")))
    is_current = F.when(F.col("end_date") == F.lit(T.OPEN_END_DATE).cast("date"), 1).otherwise(0)
    s = s.select("_tk", "_lk", "spell", "team_id", "manager_id", "effective_date", "end_date",
                 is_current.alias("is_current"))
    order = [F.col("_tk").asc_nulls_first(), F.col("_lk").asc_nulls_first(),
             F.col("effective_date").asc_nulls_first(), F.col("spell")]
    return (number_large(s, order, "team_manager_id")
            .select("team_manager_id", "team_id", "manager_id", "effective_date", "end_date",
                    "is_current"))


def tenure_at(dates: DataFrame, history: DataFrame) -> DataFrame:
    """The tenure that holds at each (team_id, played_on): the manager in charge on that day.

    Tenures are cut into the years they touch, so a team and year meet in a task rather than
    all of a team's tenures and matches. Open tenures end with the last date asked for. Dates
    outside every tenure give no row.
    """
    asked = stored(dates.where(F.col("team_id").isNotNull() & F.col("played_on").isNotNull())
                   .select("team_id", "played_on", F.year("played_on").alias("year")).distinct(), "team-dates")
    last = F.lit(asked.agg(F.max("year")).first()[0])
    cut = (history.where(F.year("effective_date") <= last)
           .select("team_id", "team_manager_id", "manager_id", "effective_date", "end_date",
                   F.explode(F.sequence(F.year("effective_date"), F.least(F.year("end_date"), last))).alias("year")))
    return (asked.join(cut, ["team_id", "year"])
            .where((F.col("effective_date") <= F.col("played_on")) & (F.col("played_on") < F.col("end_date")))
            .select("team_id", "played_on", "team_manager_id", "manager_id"))


def players_by_manager(fact_player_match: DataFrame, games: DataFrame, history: DataFrame) -> DataFrame:
    """Each player's totals at a team under each tenure of a manager.

    ``games`` gives the date of each ``game_id``. Matches without a date or outside every
    tenure form a group with NULL keys.
    """
    rows = (fact_player_match.where(F.col("game_id").isNotNull())
            .join(games.select("game_id", "played_on"), "game_id", "left"))
    in_charge = tenure_at(rows.select("team_id", "played_on"), history)
    keys = ("player_id", "team_id", "team_manager_id", "manager_id")
    per_game = player_games(rows.join(in_charge, ["team_id", "played_on"], "left"), *keys, "game_id")
    sums = {"squad_matches": F.lit(1), "matches_played": F.col("_involved").cast("int"), **{
        m: F.col(m) for m in ("minutes_played", "goals", "assists", "yellow_cards", "red_cards")}}
    return per_game.groupBy(*keys).agg(*(F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(name) for name, m in sums.items()))
