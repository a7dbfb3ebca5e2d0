"""Hand-worked results of a small season, and the merge and identity rules of staging."""

from __future__ import annotations

import datetime as dt

from matchday.plans.warehouse import Warehouse, league_table_from_raw
from tests.builders import golden_season, match, raw_df, team


def _by(rows, key):
    return {r[key]: r for r in rows}


def test_golden_league_table(spark):
    wh = Warehouse(raw_df(spark, ("match_data/L_2025-02_x.json", golden_season())))
    table = _by(wh.league_table.collect(), "team_name")
    expected = {  # played, won, lost, drawn, scored, conceded, points, home points, away points
        "Ash": (3, 2, 1, 0, 4, 4, 6, 3, 3),
        "Birch": (3, 0, 2, 1, 1, 3, 1, 1, 0),
        "Cedar": (2, 1, 0, 1, 3, 1, 4, 3, 1),
    }
    for name, e in expected.items():
        r = table[name]
        assert (r.games_played, r.wins, r.losses, r.draws, r.total_scored, r.total_conceded,
                r.total_points, r.home_points, r.away_points) == e
        assert r.total_points == 3 * r.wins + r.draws
        assert r.games_played == r.home_games_played + r.away_games_played


def test_golden_manager_history(spark):
    wh = Warehouse(raw_df(spark, ("match_data/L_2025-02_x.json", golden_season())))
    teams = {r.team_id: r.team_name for r in wh.dim_teams.collect()}
    managers = {r.manager_id: r.manager_name for r in wh.dim_managers.collect()}
    got = sorted((r.team_manager_id, teams[r.team_id], managers[r.manager_id], r.effective_date,
                  r.end_date, r.is_current) for r in wh.team_manager_history.collect())
    d, end = dt.date, dt.date(9999, 12, 31)
    assert got == [
        (1, "Ash", "Adair", d(2025, 2, 1), d(2025, 2, 15), 0),
        (2, "Ash", "Dunn", d(2025, 2, 15), d(2025, 3, 1), 0),
        (3, "Ash", "Adair", d(2025, 3, 1), end, 1),
        (4, "Birch", "Brook", d(2025, 2, 1), end, 1),
        (5, "Cedar", "Cole", d(2025, 2, 8), end, 1),
    ]


def test_golden_manager_summary(spark):
    wh = Warehouse(raw_df(spark, ("match_data/L_2025-02_x.json", golden_season())))
    rows = _by(wh.manager_summary.collect(), "manager_name")
    assert len(rows) == 4
    assert (rows["Adair"].total_games_played, rows["Adair"].games_won_pct) == (2, 100.0)
    assert (rows["Brook"].games_lost_pct, rows["Brook"].games_drawn_pct) == (66.67, 33.33)
    assert (rows["Cole"].games_won_pct, rows["Cole"].games_drawn_pct) == (50.0, 50.0)
    assert rows["Dunn"].home_games_played == 0 and rows["Dunn"].home_games_won_pct is None


def test_reloading_files_changes_no_mart(spark):
    once = raw_df(spark, ("match_data/L_2025-02_x.json", golden_season()))
    twice = raw_df(spark, ("match_data/L_2025-02_x.json", golden_season()),
                   ("match_data/L_2025-02_x.json", golden_season()))
    for name in ("league_table", "player_summary", "manager_summary", "team_manager_history"):
        a = sorted(map(tuple, getattr(Warehouse(once), name).collect()))
        b = sorted(map(tuple, getattr(Warehouse(twice), name).collect()))
        assert a == b, name


def test_side_presence_rules(spark):
    # Absent away side: played. JSON null away side: postponed. Both absent: no row.
    docs = [match("a", "Sat 1 Feb 2025", team("Ash", "A", "1"), ...),
            match("b", "Sat 1 Feb 2025", team("Ash", "A", "1"), None),
            match("c", "Sat 1 Feb 2025", ..., ...),
            {"error": "Invalid page"}, {"match_id": None, "home_team": team("X", "Y", "1")}]
    staged = _by(Warehouse(raw_df(spark, ("f.json", docs), ("g.json", "[]"))).stage_matches.collect(),
                 "match_id")
    assert set(staged) == {"a", "b"}
    assert staged["a"].was_game_postponed is False and staged["a"].away_team_name is None
    assert staged["b"].was_game_postponed is True


def test_copies_merge_column_wise_and_scoreless_copy_postpones(spark):
    early = [match("m", "Sat 1 Feb 2025", team("Ash", "Manager: Adair", None), team("Birch", "Brook", None),
                   attendance=None)]
    late = [match("m", "Sat 1 Feb 2025", team("Ash", "Adair", "2"), team("Birch", "Brook", "1"),
                  attendance="9,001")]
    r = Warehouse(raw_df(spark, ("a.json", early), ("b.json", late))).stage_matches.collect()[0]
    assert r.was_game_postponed is True
    assert (r.home_team_score, r.away_team_score, r.attendance) == (2.0, 1.0, 9001)
    assert r.home_team_manager == "Manager: Adair"  # text maximum over copies


def test_document_example_stages_as_documented(spark):
    player = {"ShirtNumber": "9", "is_captain": True, "WasStarter": True, "WasSubstituted": False,
              "MinutesPlayed": 98, "YellowCards": 1, "YellowCardMinutes": ["33'"], "RedCards": 0,
              "RedCardMinutes": [],
              "Goals": [{"scorer": "A. Reed", "time_text": "26'", "type": "NORMAL",
                         "credited_team_side": "home"}]}
    unresolved = [{"scorer": "Z. Ghost", "time_text": "70'", "type": "NORMAL", "credited_team_side": "home"}]
    home = team("Ash", "Manager: Adair", "2", "63%", "Formation: 4-4-2",
                {"A. Reed": player, "_unresolved_goal_events": unresolved})
    doc = match("m1", "Sat 1 Feb 2025", home, team("Birch", "Brook", "1", "37%", "4-3-3"))
    wh = Warehouse(raw_df(spark, ("f.json", [doc])))
    m = wh.stage_matches.collect()[0]
    assert (m.played_on, m.attendance, m.home_team_possession, m.away_team_possession) == (
        dt.date(2025, 2, 1), 12345, 0.63, 0.37)
    players = wh.stage_players.collect()
    assert len(players) == 1
    p = players[0]
    assert (p.shirt_number, p.goals_count, p.goals_array, p.red_card_minutes, p.player_status) == (
        9, 1, "26'", None, "Played Full Game")


def test_names_fold_case_and_trailing_spaces_but_not_accents(spark):
    rec = {"ShirtNumber": "N/A", "WasStarter": True, "WasSubstituted": False, "MinutesPlayed": 98}
    docs = [match("m1", "Sat 1 Feb 2025", team("Ash", "Manager: Adair", "1", players={"Reed": rec, "Rene": rec}),
                  team("Birch", "B", "0")),
            match("m2", "Sat 8 Feb 2025", team("Ash", "Adair", "1", players={"REED ": rec, "René": rec}),
                  team("Birch", "B", "0"))]
    wh = Warehouse(raw_df(spark, ("f.json", docs)))
    names = sorted(r.player_name for r in wh.dim_players.collect())
    assert names == ["REED ", "Rene", "René"]
    assert [r.manager_name for r in wh.dim_managers.collect() if r.manager_name.startswith("A")] == ["Adair"]
    assert all(r.shirt_number is None for r in wh.stage_players.collect())
    facts = wh.fact_player_match.collect()
    assert len(facts) == 4 and all(r.player_id is not None for r in facts)


def test_null_manager_does_not_end_a_spell(spark):
    docs = [match("m1", "Sat 1 Feb 2025", team("Ash", "A", "1"), team("Birch", "B", "0")),
            match("m2", "Sat 8 Feb 2025", team("Ash", None, "1"), team("Birch", "B", "0")),
            match("m3", "Sat 15 Feb 2025", team("Ash", "A", "1"), team("Birch", "B", "0"))]
    wh = Warehouse(raw_df(spark, ("f.json", docs)))
    spells = [r for r in wh.manager_spells.collect() if r.team_name == "Ash"]
    assert len(spells) == 1 and spells[0].end_date == dt.date(9999, 12, 31)


def test_league_table_from_raw_keeps_its_laws(spark, data_dir):
    from matchday.sources.tables import raw_files
    rows = league_table_from_raw(raw_files(spark, f"{data_dir}/sf0.01")).collect()
    assert rows
    for r in rows:
        assert r.total_points == 3 * r.wins + r.draws
    teams = Warehouse(raw_files(spark, f"{data_dir}/sf0.01")).dim_teams.collect()
    league_of = {t.team_id: t.league_name for t in teams}
    totals: dict = {}
    for r in rows:
        s, c = totals.get(league_of[r.team_id], (0.0, 0.0))
        totals[league_of[r.team_id]] = (s + (r.total_scored or 0), c + (r.total_conceded or 0))
    for scored, conceded in totals.values():
        assert scored == conceded
