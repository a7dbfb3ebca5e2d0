"""Cases that go wrong quietly: late files, repeated runs, backfills, undated matches.

All matches, pages and names are invented for these tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from matchday.functions.html_fragments import page_fragments
from matchday.operators import aggregates as A
from matchday.operators import managers as M
from matchday.operators.documents import match_documents
from matchday.operators.pages import latest_fragments
from matchday.operators.staging import explode_matches
from matchday.schemas import LEDGER
from matchday.sources.ledger import current_ledger, write_ledger
from matchday.sources.raw_files import quarantine_raw_files
from tests.pages_html import page, player


@pytest.mark.parametrize("second", [dt.datetime(2025, 1, 5), dt.datetime(2024, 1, 1)])
def test_the_last_ledger_commit_counts_whatever_its_run_time(spark, scratch, second):
    for i, ts in enumerate((dt.datetime(2025, 1, 5), second, second)):
        write_ledger(spark.createDataFrame([(f"m{i}", "uploaded", 2)], LEDGER), scratch, ts)
        assert [r.match_id for r in current_ledger(spark, scratch).collect()] == [f"m{i}"]


def test_unknown_fields_of_a_document_are_null_not_missing(spark):
    lists = ([player("Ann"), player("Bo")], [player("Cy")], [player("Di")], [player("Ed")])
    html = page(venue=None, possession=(), lineups=lists)
    pages = spark.createDataFrame([("m1", "L", "2025-02", "u", html, True, dt.datetime(2025, 2, 1))],
                                  "match_id string, league_name string, period string, url string, html string, "
                                  "fetch_ok boolean, fetched_at timestamp")
    doc = json.loads(match_documents(latest_fragments(pages)).first().document)
    assert doc["venue"] is None and doc["home_team"]["possession"] is None
    assert {"name", "score", "possession", "formation", "manager", "players"} == set(doc["home_team"])
    assert "MinutesPlayed" in doc["home_team"]["players"]["Ann"]
    assert "Goals" not in doc["home_team"]["players"]["Ann"]


def test_deeply_nested_markup_is_read(spark):
    html = '<div class="x-TeamDetailsValue-FormationValue">' + "<b>4" * 5000
    assert page_fragments(html)["formations"] == ["4" * 5000]


def test_text_behind_the_array_makes_a_file_unreadable(spark):
    now = dt.datetime(2025, 1, 1)
    bodies = {"ok": '[{"match_id":"a"}] \n', "junk": '[{"match_id":"b"}] junk', "two": '[{"match_id":"c"}],[1]',
              "object": '{"error":"x"}', "none": None}
    raw = spark.createDataFrame([(n, b, now) for n, b in bodies.items()],
                                "file_name string, json_body string, load_timestamp timestamp")
    assert [r.match_id for r in explode_matches(raw).collect()] == ["a"]
    reasons = {r.file_name: r.reason for r in quarantine_raw_files(raw).collect()}
    assert {k: reasons.get(k) for k in ("ok", "junk", "two", "object")} == {
        "ok": None, "junk": "unparseable", "two": "unparseable", "object": "not_array"}


def test_only_the_last_spell_is_open_and_name_variants_are_one_manager(spark):
    changes = spark.createDataFrame(
        [("Ash", "L", "ADAIR", 0, dt.date(2024, 8, 1)), ("Ash", "L", "BROOK", 1, None), ("Ash", "L", "ADAIR", 2, dt.date(2025, 1, 1))],
        "team_name string, league_name string, manager_name string, spell long, played_on date")
    spells = M.manager_spells(changes)
    assert [r.end_date for r in spells.orderBy("spell").collect()] == [None, dt.date(2025, 1, 1), dt.date(9999, 12, 31)]
    teams = spark.createDataFrame([(1, "Ash", "L")], "team_id long, team_name string, league_name string")
    managers = spark.createDataFrame([(1, " Adair"), (2, "Adair"), (3, "Brook")], "manager_id long, manager_name string")
    history = M.team_manager_history(spells, teams, managers).collect()
    assert sorted((r.manager_id, r.is_current) for r in history) == [(1, 0), (1, 1), (3, 0)]


def test_standings_share_positions_and_split_seasons(spark):
    may, august = dt.date(2024, 5, 1), dt.date(2024, 8, 1)
    rows = spark.createDataFrame(
        [(1, 2.0, 0.0, 3, may), (2, 0.0, 2.0, 0, may), (1, 1.0, 1.0, 1, august), (2, 1.0, 1.0, 1, august),
         (3, 0.0, 0.0, 1, august), (None, 1.0, 0.0, 3, august)],
        "team_id long, scored double, conceded double, points int, played_on date")
    teams = spark.createDataFrame([(1, "Ash", "North"), (2, "Birch", "north "), (3, "Cedar", "North")],
                                  "team_id long, team_name string, league_name string")
    got = [(r.league_name, r.season, r.position, r.team_id, r.goal_difference)
           for r in A.league_standings(rows, teams).collect()]
    assert got == [("North", 2023, 1, 1, 2.0), ("North", 2023, 2, 2, -2.0),
                   ("North", 2024, 1, 1, 0.0), ("North", 2024, 1, 2, 0.0), ("North", 2024, 3, 3, 0.0)]


def test_availability_counts_a_player_once_per_match(spark):
    facts = spark.createDataFrame(
        [(1, 1, 10, "Starter"), (2, 2, 10, "Squad"), (1, None, 10, "Starter"), (3, None, 10, "Squad"), (1, 1, None, "Sub")],
        "player_id long, game_id long, team_id long, player_match_role string")
    players = spark.createDataFrame([(1, "Ann"), (2, "ann"), (3, "Bo")], "player_id long, player_name string")
    games = spark.createDataFrame([(10, 1), (10, 2), (10, 3), (None, 1)], "team_id long, game_id long")
    teams = spark.createDataFrame([(10, "Ash", "L")], "team_id long, team_name string, league_name string")
    got = {r.player_name: tuple(r)[4:] for r in A.player_availability(facts, games, players, teams).collect()}
    assert got == {"Ann": (3, 2, 1, 1, pytest.approx(2 / 3)), "Bo": (3, 0, 0, 3, 0.0)}
