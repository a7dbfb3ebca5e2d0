"""Rendered pages give back the values they were rendered from."""

from __future__ import annotations

import json
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from matchday.functions import html_fragments as H
from matchday.functions.numbering import spread_rows
from matchday.operators import documents as Dm
from matchday.operators import pages as P
from matchday.operators import roster as R
from tests.pages_html import golden_lineup, page, player


def fragments(spark, *pages_html):
    rows = [(f"m{i}", "Northern League One", "2025-02", html) for i, html in enumerate(pages_html)]
    df = spark.createDataFrame(rows, "match_id string, league_name string, period string, html string")
    return P.page_fragments(df).cache()


@pytest.fixture(scope="module", params=[False, True], ids=["flat", "indented"])
def golden(request, spark):
    return fragments(spark, page(indent=request.param, **golden_lineup()))


def test_headers_and_team_sheets(golden):
    h = golden.transform(P.match_headers).collect()[0]
    assert (h.played_on, h.venue, h.attendance) == ("Sat 1 Feb 2025", "Ash Park", "12,345")
    sheets = {r.side: r for r in P.team_sheets(golden).collect()}
    assert (sheets["home"].team_name, sheets["home"].score, sheets["home"].possession,
            sheets["home"].formation, sheets["home"].manager) == ("Ash", "2", "63%", "4-4-2", "Adair")
    assert (sheets["away"].possession, sheets["away"].formation, sheets["away"].manager) == (
        "37%", "4-3-3", "Manager: Brook")


def test_lineup_entries(golden):
    rows = sorted((r.side, r.list, r.position, r.player_name, r.shirt, r.is_captain)
                  for r in P.lineup_entries(golden).collect())
    assert rows == [
        ("away", "bench", 0, "G. Pike", "16", False),
        ("away", "starter", 0, "M. O'Neil", "5", False),
        ("home", "bench", 0, "C. Fern", "12", False),
        ("home", "bench", 1, "D. Ødal", "14", False),
        ("home", "bench", 2, "E. Vale", "N/A", False),
        ("home", "starter", 0, "A. Reed", "9", True),
        ("home", "starter", 1, "B. Moss", "4", False),
    ]


def test_cards_and_substitutions(golden):
    cards = [(r.player_name, r.card, r.minute) for r in P.card_events(golden).collect()]
    assert cards == [("M. O'Neil", "red", "20'")]
    subs = sorted((r.player_name, r.seq, r.replaced_by, r.minute)
                  for r in P.substitution_events(golden).collect())
    assert subs == [("B. Moss", 0, "C. Fern", 60), ("B. Moss", 1, "D. Ødal", 90)]


def test_minutes_and_statuses(golden):
    roster = R.merge_roster(P.lineup_entries(golden))
    applied = R.apply_substitutions(roster, R.chain_substitutions(P.substitution_events(golden)))
    got = {r.player_name: (r.minutes_played, r.started_game, r.was_introduced, r.was_substituted)
           for r in R.minutes_played(applied).collect()}
    assert got == {
        "A. Reed": (98, True, None, False),
        "B. Moss": (60, True, None, True),
        "C. Fern": (30, False, True, True),
        "D. Ødal": (8, False, True, False),
        "E. Vale": (0, False, False, None),
        "M. O'Neil": (98, True, None, False),
        "G. Pike": (0, False, False, None),
    }


def test_goals_attribution_and_unresolved(golden):
    events = sorted((r.container, r.item, r.scorer, r.time_text, r.type, r.credited_team_side)
                    for r in P.goal_events(golden).collect())
    assert events == [
        ("away", 0, "Z. Ghost", "5'", "NORMAL", "away"),
        ("home", 0, "A. Reed", "26'", "NORMAL", "home"),
        ("home", 0, "A. Reed", "52' pen", "NORMAL", "home"),
        ("home", 1, "M. O'Neil", "9' og", "OWN_GOAL", "away"),
    ]
    roster = R.merge_roster(P.lineup_entries(golden))
    credited = {(r.side, r.player_name): r.goal_times
                for r in R.attribute_goals(roster, P.goal_tokens(golden)).collect()}
    assert credited == {("home", "A. Reed"): ["26'", "52' pen"], ("away", "M. O'Neil"): ["9' og"]}
    unresolved = R.unresolved_goals(roster, P.goal_events(golden))
    assert [r.scorer for r in unresolved.collect()] == ["Z. Ghost"]
    assert unresolved.columns == P.goal_events(golden).columns


def test_assists(golden):
    rows = sorted((r.side, r.seq, r.player_name, r.time_text) for r in P.assist_events(golden).collect())
    assert rows == [("away", 0, "M. O'Neil", "5'"), ("home", 0, "B. Moss", "26'"), ("home", 1, "B. Moss", "52'")]
    roster = R.merge_roster(P.lineup_entries(golden))
    got = {(r.side, r.player_name): r.assist_times for r in R.attach_assists(roster, P.assist_events(golden)).collect()}
    assert got == {("home", "B. Moss"): ["26'", "52'"], ("away", "M. O'Neil"): ["5'"]}


def test_documents_move_rows_by_match_alone(golden):
    """Players are most of the rows; none is sent anywhere on the way from a match's page to its document."""
    plan = Dm.match_documents(golden)._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"hashpartitioning\((.*), \d+\)", plan)
    assert {re.sub(r"#\d+", "", k) for k in keys} == {"match_id"}
    assert len(keys) == plan.count("REPARTITION_BY_COL")


def test_documents_write_each_object_once(golden):
    """Five kinds of JSON object: the header, a team sheet, and a player's name, fixed and optional fields."""
    plan = Dm.match_documents(golden)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("StructsToJson") == 5


def test_document_round_trips_through_staging(spark, golden):
    from matchday.operators.staging import stage_players
    from matchday.schemas import RAW_FILES
    import datetime as dt
    docs = Dm.match_documents(golden).collect()
    doc = json.loads(docs[0].document)
    assert doc["home_team"]["players"]["C. Fern"]["MinutesPlayed"] == 30
    assert doc["away_team"]["players"]["M. O'Neil"]["RedCardMinutes"] == ["20'"]
    assert "Goals" not in doc["home_team"]["players"]["B. Moss"]
    raw = spark.createDataFrame([("f.json", "[" + docs[0].document + "]", dt.datetime(2025, 3, 1))], RAW_FILES)
    staged = {r.player_name: r for r in stage_players(raw).collect()}
    assert staged["A. Reed"].goals_array == "26',52' pen"
    assert staged["M. O'Neil"].goals_count == 1
    assert staged["D. Ødal"].player_status == "Played Subbed On"
    assert staged["E. Vale"].player_status == "Did Not Play"


def test_missing_list_empties_both_squads_and_one_possession_value(spark):
    lineups = golden_lineup()["lineups"]
    fr = fragments(spark, page(lineups=(lineups[0], lineups[1], lineups[2], None), possession=("55%",)))
    assert P.lineup_entries(fr).count() == 0
    sheets = P.team_sheets(fr).collect()
    assert all(r.possession is None for r in sheets)
    assert P.match_headers(fr).count() == 1
    doc = json.loads(Dm.match_documents(fr).collect()[0].document)
    assert doc["home_team"]["players"] == {} and doc["away_team"]["players"] == {}


def test_entities_and_missing_venue(spark):
    fr = fragments(spark, page(home="Ash &amp; Oak".replace("&amp;", "&"), venue=None,
                               lineups=([player("Zoë d'Arc")], [player("B")], [player("C")], [player("D")])))
    assert P.team_sheets(fr).where("side = 'home'").collect()[0].team_name == "Ash & Oak"
    assert P.match_headers(fr).collect()[0].venue is None
    assert "Zoë d'Arc" in [r.player_name for r in P.lineup_entries(fr).collect()]


def test_listed_matches_keep_order_and_repeats(spark):
    html = ('<ul><li data-tipo-topic-id="b2"><a>x</a></li><li class="y">no id</li>'
            '<li data-tipo-topic-id="a1">z</li><li data-tipo-topic-id="b2">again</li></ul>')
    rows = [("L", "2025-02", "u1", html, True), ("L", "2025-02", "u1", html, True),
            ("L", "2025-03", "u2", None, False)]
    df = spark.createDataFrame(rows, "league_name string, period string, url string, html string, fetch_ok boolean")
    got = [(r.url, r.position, r.match_id) for r in P.listed_matches(df).orderBy("url", "position").collect()]
    assert got == [("u1", 0, "b2"), ("u1", 1, "a1"), ("u1", 2, "b2")]


def test_the_page_pass_runs_where_the_package_is_missing(tmp_path):
    import subprocess
    import sys

    from pyspark import cloudpickle

    from matchday.functions import html_fragments as H
    cloudpickle.register_pickle_by_value(H)
    (tmp_path / "pass.bin").write_bytes(cloudpickle.dumps(H.page_fragments))
    code = ("import pickle, sys; f = pickle.load(open('pass.bin', 'rb')); "
            "assert 'matchday' not in sys.modules; print(f('<p class=x>a</p>')['lineup_complete'])")
    done = subprocess.run([sys.executable, "-I", "-c", code], cwd=tmp_path, capture_output=True, text=True)
    assert done.stdout == "False\n", done.stderr


def test_described_goals_in_three_styles(spark):
    goals = [("home", "Ann", ("45'+2",), "Goal 45 minutes plus 2"), ("home", "Bo", ("9' og",), "Own Goal 9 minutes"),
             ("away", "Cy", ("52' pen", "60'"), "Penalty 52 minutes, 60 minutes"), ("away", "Di", ("20'",), "Red Card 20 minutes")]
    got = {(r.style, r.scorer, r.seq): r.minute_text for r in P.described_goals(fragments(spark, page(goals=goals))).collect()}
    assert got == {
        ("plain", "Ann", 0): "45' +2", ("own_goal_suffix", "Ann", 0): "45' +2'", ("typed", "Ann", 0): "45'+2 - S",
        ("plain", "Bo", 0): "9'", ("own_goal_suffix", "Bo", 0): "9' (OG)", ("typed", "Bo", 0): "9' - O",
        ("typed", "Cy", 0): "52' - P", ("typed", "Cy", 1): "60' - S"}


def test_only_the_latest_good_page_of_a_match_counts(spark):
    import datetime as dt
    rows = [("m1", "L", "2025-02", "u", page(venue=v), ok, dt.datetime(2025, 2, day)) for v, ok, day in (
        ("Old", True, 1), ("New", True, 3), ("New", True, 3), ("Failed", False, 4))] + [("m1", "L", "2025-02", "u", None, True, dt.datetime(2025, 2, 5))]
    pages = spark.createDataFrame(rows, "match_id string, league_name string, period string, url string, html string, "
                                        "fetch_ok boolean, fetched_at timestamp")
    assert [r.venue for r in P.match_headers(P.latest_fragments(pages)).collect()] == ["New"]
    assert P.latest_fragments(pages, pages.select("match_id").limit(0)).count() == 0


def test_coverage_counts_pages_with_a_value_on_both_sides(spark):
    html = [page(**golden_lineup()), page(venue=None, possession=(), score=("", "")), page(away="", **golden_lineup())]
    got = {r.field: (r.pages, r.filled) for r in P.extraction_coverage(fragments(spark, *html)).collect()}
    assert got == {"played_on": (3, 3), "venue": (3, 2), "attendance": (3, 3), "team_name": (3, 2), "score": (3, 2),
                   "possession": (3, 2), "formation": (3, 2), "manager": (3, 2), "lineup": (3, 2)}


class StandardIndex(H.PageIndex):
    """A page read by the standard parser alone."""

    def _read_known(self, html, known):
        return False


@pytest.mark.parametrize("part", [
    "", "<br/>", "<p>a &amp; b</p>", "<script>a &amp; b</script>", "<script>if (a<b) c('</p>')</script>", "<title>x<b>y</b></title>",
    "<!-- a -->", "<!-- <p> -->", "<!-->", '<a title="1>2">x</a>', "<a title='<b>'>x</a>", "<a b=c>x</a>", '<a b="1"c="2">x</a>', "</div>",
    "</section></p>", "</ p>", "a < b", "<", "<p", "&lt", "<LABEL Class='x-ShirtNumber'>7</LABEL>", '<span role="text">x', "<![CDATA[x]]>"])
def test_tags_known_from_other_pages_give_what_the_standard_parser_gives(part):
    html = page(**golden_lineup())
    known = {}
    for text in (html, html.replace("<ul", f"{part}<ul", 1), html + part, part + html, part):
        got, expected = H.PageIndex(text, known), StandardIndex(text)
        for field in ("attributes", "parent", "last", "texts", "pieces", "filed"):
            assert getattr(got, field) == getattr(expected, field)


def test_the_page_pass_strips_what_normalising_leaves():
    # A free-standing diaeresis becomes a space and a combining mark.
    got = H.page_fragments(page(score=("\u00a81", " 2 "), possession=("\u2003\u00a840%", "60%")))
    assert (got["home_score_text"], got["away_score_text"], got["possession"]) == ("\u03081", "2", ["\u030840%", "60%"])


def test_an_id_that_no_job_reads_makes_no_tag_new(monkeypatch):
    read, known = [], {}
    read_markup = H.read_markup
    monkeypatch.setattr(H, "read_markup", lambda markup: read.append(markup) or read_markup(markup))
    for match in range(20):  # made-up event ids
        items = "".join(f'<li data-event-id="{match}-{i}" class="x-ShirtNumber" title="{i}">{i}</li>' for i in range(50))
        got = H.PageIndex(f"<ul>{items}</ul>", known)
        assert len(got.children(0)) == 50 and got.texts.count("7") == 1
    assert len(read) <= 2 + 50 + 1
    assert H.PageIndex('<a b="1"c>x</a>', known).texts == StandardIndex('<a b="1"c>x</a>').texts


def test_pages_in_one_row_group_are_dealt_over_all_cores(spark, scratch):
    ids = [f"m{i}" for i in range(1000)]
    table = pa.table({"match_id": ids, "html": [f"{i:05}" * 200 for i in range(1000)]})
    pq.write_table(table, f"{scratch}/pages.parquet", compression="none", use_dictionary=False)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        pages = spark.read.parquet(f"{scratch}/pages.parquet")
        cores = spark.sparkContext.defaultParallelism
        assert pages.rdd.getNumPartitions() > cores
        dealt = spread_rows(pages, F.col("match_id") != "m7")
        held = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(held) == 999 and max(held) < 2 * 1000 / cores
        assert sorted(r.match_id for r in dealt.collect()) == sorted(set(ids) - {"m7"})
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
