"""Standings through the season, ties, strengths, attendance and managers against plain Python.

All teams, players and results are invented.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from matchday.operators import attendance as At
from matchday.operators import dimensions as D
from matchday.operators import facts as FX
from matchday.operators import managers as M
from matchday.operators.aggregates import league_standings
from matchday.operators.standings import settle_ties, standings_history
from matchday.operators.strength import team_strength
from matchday.plans.warehouse import Warehouse
from matchday.sources import tables
from tests.builders import match, raw_df, team

PLAYED = ("match_id string, home_team_name string, home_team_score double, away_team_name string, away_team_score double, "
          "home_team_possession double, home_team_formation string, away_team_possession double, away_team_formation string, "
          "played_on date, league_name string, attendance int, game_id long")


def played_df(spark, rows):
    """(home, score, away, score, date, league) as played matches."""
    return spark.createDataFrame([(f"m{i:04}", h, x, a, y, None, None, None, None, day, league, None, i)
                                  for i, (h, x, a, y, day, league) in enumerate(rows)], PLAYED)


def season_matches(rng, n):
    """Few goals and few matches, so that many teams are level."""
    names = ["Ash", "Birch", "Cedar", "Dane", "Elm", "Fir", "Gorse", "Hazel"]
    days = [dt.date(2024, 5, 1) + dt.timedelta(days=14 * k) for k in range(9)] + [None]
    rows = []
    for _ in range(n):
        h, a = rng.sample(names, 2)
        rows.append((h, float(rng.randint(0, 1)), rng.choice([a, a.upper()]), float(rng.randint(0, 1)), rng.choice(days),
                     rng.choice(["North", "north ", None])))
    return rows + [("Ash", 1.0, "Ash", 0.0, days[0], "North"), ("Elm", None, "Fir", 1.0, days[0], "North")]


def test_history_ends_with_the_standings_and_fills_days_without_a_match(spark):
    played = played_df(spark, season_matches(random.Random(1), 60))
    teams = D.dim_teams(played)
    rows = FX.team_match_rows(played, teams)
    history = standings_history(rows, teams).collect()
    days = defaultdict(set)
    for r in history:
        days[r.league_name, r.season].add(r.match_day)
    last = {(r.team_id, r.season): (r.league_name, r.position, r.games_played, r.total_points, r.total_scored, r.goal_difference)
            for r in history if r.match_day == max(days[r.league_name, r.season])}
    full = league_standings(rows, teams).where("season IS NOT NULL").collect()
    assert last == {(r.team_id, r.season): (r.league_name, r.position, r.games_played, r.total_points, r.total_scored, r.goal_difference)
                    for r in full}
    members = defaultdict(set)
    for r in full:
        members[r.league_name, r.season].add(r.team_id)
    assert len(history) == sum(len(days[k]) * len(members[k]) for k in days)
    # Any day: the standings of the matches up to then.
    day = sorted(days["North", 2024])[1]
    then = {r.team_id: (r.position, r.total_points) for r in history if r.match_day == day and r.league_name == "North"}
    so_far = league_standings(rows.where(f"played_on <= '{day}'"), teams).where("season = 2024 AND league_name = 'North'").collect()
    assert {r.team_id: r.total_points for r in so_far}.items() <= {t: p for t, (_, p) in then.items()}.items()
    assert any(p == 0 for _, p in then.values()) and max(p for p, _ in then.values()) <= len(then)


def brute_places(teams, games):
    """Places of level teams: compare by the games among them, then again within each level group."""
    def record(t):
        p = d = s = 0
        for h, x, a, y in games:
            if h in teams and a in teams and t in (h, a):
                x, y = (x, y) if t == h else (y, x)
                p += 0 if x is None or y is None else 3 if x > y else x == y
                d, s = d + (x or 0) - (y or 0), s + (x or 0)
        return p, d, s

    records = {t: record(t) for t in teams}
    places = {}
    for r in set(records.values()):
        level = [t for t in teams if records[t] == r]
        ahead = sum(records[t] > r for t in teams)
        inner = brute_places(level, games) if 1 < len(level) < len(teams) else {t: 1 for t in level}
        places |= {t: ahead + k for t, k in inner.items()}
    return places


@pytest.mark.parametrize("seed", [2, 3])
def test_ties_are_settled_by_ever_smaller_groups(spark, seed):
    given = season_matches(random.Random(seed), 90)
    played = played_df(spark, given)
    teams = D.dim_teams(played)
    table = league_standings(FX.team_match_rows(played, teams), teams)
    got = {(r.season, r.team_id): r for r in settle_ties(table, played, teams).collect()}
    ids = {(r.team_name.lower(), (r.league_name or "").strip().lower()): r.team_id for r in teams.collect()}
    ties = defaultdict(list)
    for r in table.collect():
        ties[r.league_name, r.season, r.total_points].append(r.team_id)
    expected = {}
    for (_, season, points), level in ties.items():
        if len(level) < 2:
            continue
        games = [(ids[h.lower(), (lg or "").strip().lower()], x, ids[a.lower(), (lg or "").strip().lower()], y)
                 for h, x, a, y, day, lg in given
                 if h.lower() != a.lower() and (None if day is None else day.year - (day.month < 7)) == season]
        places = brute_places(level, games)
        for t in level:
            expected[season, t] = (points, len(level), places[t], list(places.values()).count(places[t]) == 1)
    assert {k: (r.total_points, r.tied_teams, r.place, r.is_settled) for k, r in got.items()} == expected
    assert len({e[2] for e in expected.values()}) > 2


def test_strengths_solve_the_equations_of_every_group(spark):
    rng = random.Random(4)
    names = [f"T{i:02}" for i in range(30)]
    # Two groups: one of 20 teams in a long row, one of 10.
    pairs = [(names[i], names[i + 1]) for i in range(19)] * 2 + [tuple(rng.sample(names[20:], 2)) for _ in range(60)]
    rows = [(h, float(rng.randint(0, 5)), rng.choice([a, a.lower()]), float(rng.randint(0, 5)), None, "L") for h, a in pairs]
    odd = [("T00", None, "T25", 1.0, None, "L"), (None, 1.0, "T01", 0.0, None, "L"), ("T02", 9.0, "t02", 0.0, None, "L")]
    got = {r.team_name: r for r in team_strength(played_df(spark, rows + odd)).collect()}
    at = {n: i for i, n in enumerate(names)}
    a, b = np.zeros((32, 30)), np.zeros(32)
    for h, x, o, y, *_ in rows:
        i, j = at[h], at[o.upper()]
        a[i, i] += 1; a[j, j] += 1; a[i, j] -= 1; a[j, i] -= 1
        b[i] += x - y; b[j] += y - x
    a[30, :20] = a[31, 20:] = 1
    exact = np.linalg.lstsq(a, b, rcond=None)[0]
    for n in names:
        r = got[n]
        assert r.games == a[at[n], at[n]] and r.group_name == ("T00" if at[n] < 20 else min(names[20:]))
        assert abs(r.strength - exact[at[n]]) < 1e-6 and abs(r.mean_goal_difference + r.schedule - r.strength) < 1e-9
    twice = {r.team_name: r.strength for r in team_strength(played_df(spark, rows * 2)).collect()}
    assert all(abs(twice[n] - got[n].strength) < 1e-6 for n in names)
    assert team_strength(played_df(spark, rows).limit(0)).count() == 0


def test_merged_summaries_keep_quantiles_within_bounds(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["North", "NORTH ", None]), dt.date(2024, rng.choice([1, 1, 1, 2, 3]), 3), int(rng.lognormvariate(9, 1)))
            for _ in range(20_000)] + [("North", None, 5), ("North", dt.date(2024, 1, 1), None), ("a north", dt.date(2024, 1, 1), 7)]
    played = spark.createDataFrame(rows, "league_name string, played_on date, attendance int").repartition(6)
    half = played.where("attendance % 2 = 0"), played.where("attendance % 2 = 1")
    values = defaultdict(list)
    for league, day, n in rows:
        if day and n is not None:
            for period in (f"{day:%Y-%m}", "all"):
                values[league and league.strip().lower(), period].append(n)
    # Summaries of one build, and of two that are merged later.
    for summaries in (At.monthly_attendance(played), At.monthly_attendance(half[0]).unionAll(At.monthly_attendance(half[1]))):
        got = {(r.league_name and r.league_name.strip().lower(), r.period): r for r in At.attendance_profile(summaries).collect()}
        assert got.keys() == values.keys()
        for key, r in got.items():
            v = sorted(values[key])
            n = len(v)
            assert (r.matches, r.lowest, r.highest) == (n, v[0], v[-1])
            for q, x in ((0.1, r.p10), (0.5, r.median), (0.9, r.p90)):
                low, high = max(1, math.floor((q - 0.01) * n)), min(n, math.ceil((q + 0.01) * n))
                assert v[low - 1] <= x <= v[high - 1]


def test_players_are_counted_under_the_manager_in_charge(spark, data_dir):
    wh = Warehouse(tables.raw_files(spark, f"{data_dir}/sf0.001"))
    got = M.players_by_manager(wh.fact_player_match, wh.games, wh.team_manager_history).collect()
    dates = {r.game_id: r.played_on for r in wh.games.collect()}
    tenures = wh.team_manager_history.collect()
    expected = defaultdict(lambda: [set(), set(), 0, 0, 0, 0, 0])
    for r in wh.fact_player_match.where("game_id IS NOT NULL").collect():
        day = dates[r.game_id]
        now = [t for t in tenures if t.team_id == r.team_id and day and t.effective_date and t.effective_date <= day < t.end_date]
        e = expected[r.player_id, r.team_id, *((now[0].team_manager_id, now[0].manager_id) if now else (None, None))]
        e[0].add(r.game_id)
        if r.player_match_role in ("Starter", "Sub"):
            e[1].add(r.game_id)
        for i, m in enumerate(("minutes_played", "goals", "assists", "yellow_cards", "red_cards")):
            e[2 + i] += r[m] or 0
    assert {tuple(r)[:4]: tuple(r)[4:] for r in got} == {k: (len(e[0]), len(e[1]), *e[2:]) for k, e in expected.items()}
    assert len(got) == len(expected)


@pytest.mark.parametrize("most", [None, 0])       # one task for each team, or teams split over tasks
def test_managers_names_are_those_of_the_team_dimension(spark, most):
    raw = raw_df(spark, ("a.json", [match("m1", "Sat 1 Feb 2025", team("alpha", "Adair", "1"), team("Elm", "Egan", "0")),
                                    match("m2", "Sat 8 Feb 2025", team("ALPHA", None, "1"), team("Elm", "Egan", "0"))]))
    played = Warehouse(raw).played_matches
    assert {r.team_name for r in M.manager_changes(played, most).collect()} == {"ALPHA", "Elm"}
