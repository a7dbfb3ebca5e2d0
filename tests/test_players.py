"""Persons behind player rows, and goals while a player was on the pitch. All names are invented."""

from __future__ import annotations

import unicodedata
from itertools import combinations

from matchday.functions.components import connected_groups
from matchday.operators.pages import page_fragments
from matchday.operators.persons import resolve_players
from matchday.operators.pitch_time import player_plus_minus
from matchday.plans.warehouse import Warehouse
from matchday.sources import tables
from tests.pages_html import page, player


def test_goals_count_for_those_on_the_pitch(spark):
    home = [player("Ann"), player("Bo", subs=("Cy 50'", "Di 80'"))]
    lineups = (home, [player("Ed")], [player("Cy"), player("Di"), player("Flo")], [])
    goals = [("home", "Ann", ("50'", "51'"), "Goal 50 minutes, 51 minutes"), ("home", "Ed", ("80' og",), "Own Goal 80 minutes"),
             ("away", "Ed", ("90'+3",), "Goal 90 minutes plus 3")]
    html = [page(lineups=lineups, goals=goals), page(home="ASH", lineups=([player("ann")], [player("Ed")], [], []), goals=goals[:1]), page(home="Ash")]
    pages = spark.createDataFrame([(f"m{i}", "North", "2025-02", h) for i, h in enumerate(html)],
                                  "match_id string, league_name string, period string, html string")
    got = {(r.team_name, r.player_name): tuple(r)[3:] for r in player_plus_minus(page_fragments(pages)).collect()}
    # An own goal in the home list counts for the away side.
    assert got == {("ASH", "Ann"): (2, 196, 4, 2, 2), ("ASH", "Bo"): (1, 50, 1, 0, 1), ("ASH", "Cy"): (1, 30, 1, 1, 0),
                   ("ASH", "Di"): (1, 18, 0, 1, -1), ("Birch", "Ed"): (2, 196, 2, 4, -2)}


def test_long_chains_are_one_group(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 103), (103, 101), (101, 101)]
    nodes = spark.createDataFrame([(i,) for i in [*range(61), 100, 101, 102, 103]], "node long")
    got = {r.node: r.group for r in connected_groups(nodes, spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100, 102: 102, 103: 100}


def brute_persons(rows, matches):
    """Persons by comparing all rows: (player_id, name, team), and {match: {(name, team)}} as folded."""
    def fold(t):
        return None if t is None else t.rstrip(" ").lower()

    def plain(t):
        kept = "".join(c for c in unicodedata.normalize("NFD", t) if not unicodedata.category(c).startswith("M"))
        return " ".join(kept.lower().split())

    def one_apart(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    seen = {(fold(t), plain(n), plain(m)) for squad in matches.values() for (n, t), (m, u) in combinations(squad, 2)
            if fold(t) == fold(u) and None not in (n, m, t)}
    person = {i: i for i, *_ in rows}
    for (i, n, t), (j, m, u) in combinations(rows, 2):
        if None in (n, m, t, u) or fold(t) != fold(u):
            continue
        a, b = plain(n), plain(m)
        if a == b or (one_apart(a, b) and not {(fold(t), a, b), (fold(t), b, a)} & seen):
            low, high = sorted((person[i], person[j]))
            person = {k: low if p == high else p for k, p in person.items()}
    return person


def test_persons_equal_a_comparison_of_all_rows(spark, data_dir):
    wh = Warehouse(tables.raw_files(spark, f"{data_dir}/odd"))
    dims, staged = wh.dim_players, wh.stage_players
    rows = [(r.player_id, r.player_name, r.team_name) for r in dims.orderBy("player_id").collect()]
    own = [(9001, "José  Moss", "Ash"), (9002, "jose moss", "ASH "), (9003, "Jose Mos", "Ash"), (9004, "Jose Mosk", "Ash"), (9005, None, "Ash"),
           (9006, "Jose Moss", None), (9007, "Jose Moss", "Elm"), (9008, "", "Ash"), (9009, "J", "Ash")]
    extra = [("x1", "Jose Mosk", "Ash"), ("x1", "JOSÉ  MOSS", "Ash"), ("x2", "Jose Mos", "Ash"), ("x3", None, "Ash")]
    matches = {}
    for m, n, t in [tuple(r) for r in staged.select("match_id", "player_name", "team_name").collect()] + extra:
        matches.setdefault(m, set()).add((n, t))
    more = spark.createDataFrame(own, "player_id long, player_name string, team_name string")
    played = spark.createDataFrame(extra, "match_id string, player_name string, team_name string")
    got = resolve_players(dims.select(*more.columns).unionByName(more), staged.select(*played.columns).unionByName(played)).collect()
    person = brute_persons(rows + own, matches)
    assert len(got) == len(person) and {r.player_id: r.person_id for r in got} == person
    names = {i: n for i, n, _ in rows + own}
    assert all(r.person_name == names[r.person_id] for r in got)
    assert person[9003] == person[9001] == person[9004]      # through "Jose Mos", in spite of match x1
