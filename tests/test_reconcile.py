"""Reconciliation, recovery, compaction and lasting names, on small invented inputs."""

from __future__ import annotations

import datetime as dt

from matchday.operators import managers as M
from matchday.operators import staging as S
from matchday.plans.extraction import recover_matches
from matchday.plans.warehouse import LASTING_TABLES, LASTING_VIEWS, Warehouse, publish_warehouse, warehouse_catalog
from matchday.schemas import LEDGER
from matchday.sources import tables
from matchday.sources.ledger import write_ledger
from matchday.sources.raw_files import compact_raw_files
from tests.builders import golden_season, raw_df

M_NAMES = ("ADAIR", "DUNN")
PAGE = "match_id string, league_name string, period string, url string, html string, fetch_ok boolean, fetched_at timestamp"
RUN = dt.datetime(2025, 5, 1)


def test_nothing_to_recover_changes_nothing(spark, data_dir, scratch):
    write_ledger(spark.createDataFrame([("m1", "uploaded", 1)], LEDGER), f"{scratch}/ledger", RUN)
    got = recover_matches(tables.match_pages(spark, f"{data_dir}/sf0.001"), raw_df(spark, ("a.json", golden_season())),
                          f"{scratch}/ledger", f"{scratch}/batches", RUN)
    assert got.count() == 0
    assert spark.read.parquet(f"{scratch}/ledger/commits").count() == 1


def test_compaction_keeps_staging_and_counts_loads(spark, scratch):
    season = golden_season()
    raw = raw_df(spark, ("a", season), ("a", season), ("a", season[:2]), ("b", season), ("a", season), ("c", "[{"), ("c", "[{"))
    got = compact_raw_files(raw, scratch)
    assert sorted(r.n_loads for r in got.collect()) == [1, 1, 2, 3]
    for stage in (S.stage_matches, S.stage_players):
        assert sorted(map(str, stage(got).collect())) == sorted(map(str, stage(raw).collect()))
    assert compact_raw_files(got.drop("n_loads"), scratch).count() == 4


def test_manager_impact_compares_neighbouring_spells(spark):
    played = Warehouse(raw_df(spark, ("a.json", golden_season()))).played_matches
    got = M.manager_impact(M.manager_matches(played)).orderBy("spell").collect()
    # Ash: a win under Adair, a defeat under Dunn, a win under Adair again.
    assert [(r.team_name, r.spell, r.manager_name, r.previous_manager_name, r.games, r.points_per_game, r.change)
            for r in got] == [("Ash", 1, M_NAMES[1], M_NAMES[0], 1, 0.0, -3.0), ("Ash", 2, M_NAMES[0], M_NAMES[1], 1, 3.0, 3.0)]
    split = M.manager_impact(M.manager_matches(played, max_group_rows=0)).orderBy("spell").collect()
    assert split == got


def test_another_session_reads_the_warehouse_by_name(spark, scratch):
    for build, season in enumerate((golden_season(), golden_season()[:4])):
        publish_warehouse(raw_df(spark, ("a.json", season)), "warehouse_test", f"{scratch}/{build}")
        got = {r.relation: r for r in warehouse_catalog(spark, "warehouse_test").collect()}
        assert {n: r.kind for n, r in got.items()} == dict.fromkeys(LASTING_TABLES, "table") | dict.fromkeys(LASTING_VIEWS, "view")
        games = len(season) - 1
        assert [got[n].n_rows for n in ("stage_matches", "played_matches", "postponed_matches", "fact_match", "fact_team_match",
                                        "attendance_by_home_team", "dim_teams", "league_table", "stage_players")] == [
            games + 1, games, 1, games, 2 * games, games, 3, 3, 0]
