"""Jobs that pick a plain window for small groups and a split plan for big ones agree.

Each test forces the split plan (a group bound of 0 rows) and compares it with the
one-task-per-group window on invented rows that include NULL keys, ties broken by
the sort key, and one team holding most of the rows.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from matchday.functions.numbering import (groups_fit_one_task, largest_group, number_small,
                                          number_within_groups)
from matchday.operators import facts as FX
from matchday.operators import managers as M
from matchday.operators.staging import MATCH_COLUMNS


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_numbering_within_groups_matches_partitioned_window(spark, parts):
    rnd = random.Random(11)
    # Key "hot" holds about two thirds of the rows; NULL is a group of its own.
    keys = ["hot"] * 8 + ["a", "b", None]
    data = [(rnd.choice(keys), rnd.randint(0, 40), i) for i in range(600)]
    df = spark.createDataFrame(data, "k string, v int, id int").repartition(parts)
    order = [F.col("v"), F.col("id")]
    expected = {r.id: r.n for r in df.withColumn(
        "n", F.row_number().over(Window.partitionBy("k").orderBy(*order))).collect()}
    got = {r.id: r.n for r in number_within_groups(df, ["k"], order, "n", partitions=parts).collect()}
    assert got == expected


def test_numbering_within_two_keys_and_empty_input(spark):
    data = [(t, r, d) for t in (None, 1, 2) for r in (1, 2) for d in range(5)]
    df = spark.createDataFrame(data, "t int, r int, d int")
    order = [F.col("d")]
    expected = rows(df.withColumn("n", F.row_number().over(Window.partitionBy("t", "r").orderBy(*order))))
    assert rows(number_within_groups(df, ["t", "r"], order, "n", partitions=4)) == expected
    empty = spark.createDataFrame([], "t int, d int")
    assert number_within_groups(empty, ["t"], order, "n").count() == 0


def test_largest_group_counts_nulls_as_one_group(spark):
    df = spark.createDataFrame([(None,), (None,), (None,), ("a",)], "k string")
    assert largest_group(df, ["k"]) == 3
    assert groups_fit_one_task(df, ["k"], 3)
    assert not groups_fit_one_task(df, ["k"], 2)
    assert largest_group(spark.createDataFrame([], "k string"), ["k"]) == 0


def test_small_numbering_falls_back_to_partitioned_numbering(spark):
    data = [(k, i) for i, k in enumerate(["b", None, "a", "c", "a", None, "d"])]
    df = spark.createDataFrame(data, "k string, id int")
    order = [F.col("k").asc_nulls_first(), F.col("id")]
    window = rows(number_small(df, order, "n"))
    assert rows(number_small(df, order, "n", max_rows=0)) == window
    assert sorted(r[2] for r in window) == list(range(1, 8))


PLAYED = ("match_id string, home_team_name string, home_team_manager string, "
          "home_team_formation string, home_team_score int, home_team_possession double, "
          "away_team_name string, away_team_manager string, away_team_formation string, "
          "away_team_score int, away_team_possession double, was_game_postponed boolean, "
          "played_on date, league_name string, venue string, attendance int")


def _played(spark):
    """Invented played matches: one busy team, a NULL team name, returning managers."""
    start = dt.date(2024, 8, 1)
    out = []
    managers = ["Adair", "Adair", "Brook", "Brook", None, "Adair", "Cole"]
    for i in range(40):
        day = start + dt.timedelta(days=3 * (i // 2))     # two matches share each date
        home_name = "Busy" if i % 5 else None
        # The busy team also plays away, spelled differently, when it is not at home.
        away_name = "busy " if home_name is None else ["Ash", "Birch"][i % 2]
        out.append((f"m{i:03d}", home_name, managers[i % 7], "4-4-2", 1 + i % 3, 0.5,
                    away_name, "Manager: cole" if i % 4 else None, "4-3-3", i % 2, 0.5,
                    False, None if i == 13 else day, "Northern League One", "Ash Park", 100 + i))
    return spark.createDataFrame(out, PLAYED).select(*MATCH_COLUMNS)


def _team_rows(played):
    games = played.withColumn("game_id", F.dense_rank().over(Window.orderBy("match_id")).cast("long"))
    teams = (played.select(F.inline(F.array(
        F.struct(F.col("home_team_name").alias("team_name"), F.col("league_name")),
        F.struct(F.col("away_team_name").alias("team_name"), F.col("league_name")))))
        .groupBy(F.lower(F.rtrim("team_name")).alias("k"), "league_name")
        .agg(F.min("team_name").alias("team_name"))
        .withColumn("team_id", F.dense_rank().over(Window.orderBy(F.col("k").asc_nulls_first())).cast("long"))
        .drop("k"))
    return FX.team_match_rows(games, teams)


def test_game_numbers_split_plan_equals_window(spark):
    team_rows = _team_rows(_played(spark))
    window = FX.with_game_numbers(team_rows)
    split = FX.with_game_numbers(team_rows, max_group_rows=0)
    assert rows(split.select(*window.columns)) == rows(window)
    assert window.where(F.col("team_id").isNull()).count() > 0


def test_manager_changes_split_plan_equals_window(spark):
    played = _played(spark)
    window = M.manager_changes(played)
    split = M.manager_changes(played, max_group_rows=0)
    assert rows(split) == rows(window)
    assert window.where(F.col("changed") == 1).count() > 3
    assert rows(M.manager_spells(split)) == rows(M.manager_spells(window))


def test_manager_spells_end_where_the_next_spell_starts(spark):
    changes = M.manager_changes(_played(spark))
    spells = M.manager_spells(changes).collect()
    by_team = {}
    for s in spells:
        by_team.setdefault((s.team_name, s.league_name), []).append(s)
    for team_spells in by_team.values():
        team_spells.sort(key=lambda s: s.spell)
        assert [s.spell for s in team_spells] == list(range(len(team_spells)))
        for a, b in zip(team_spells, team_spells[1:]):
            assert a.end_date == b.effective_date
        assert team_spells[-1].end_date == dt.date(9999, 12, 31)
