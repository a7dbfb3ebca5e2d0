"""Runnable jobs: each takes a session and the folder holding the input tables.

Every function here reads the input tables from ``root`` (``{root}/{table}.parquet``)
and returns the job's result as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchday.operators import staging as S
from matchday.plans.warehouse import Warehouse, league_table_from_raw
from matchday.sources import tables


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(tables.raw_files(spark, root))


# Staging ---------------------------------------------------------------------------

def explode_matches_job(spark: SparkSession, root: str) -> DataFrame:
    return S.explode_matches(tables.raw_files(spark, root))


def match_sides_job(spark: SparkSession, root: str) -> DataFrame:
    return S.match_sides(tables.raw_files(spark, root))


def stage_matches_job(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stage_matches


def played_matches_job(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).played_matches


def postponed_matches_job(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).postponed_matches


def latest_match_copies_job(spark: SparkSession, root: str) -> DataFrame:
    return S.latest_match_copies(tables.raw_files(spark, root))


def player_event_lists_job(spark: SparkSession, root: str) -> DataFrame:
    return S.player_event_lists(tables.raw_files(spark, root))


def player_status_job(spark: SparkSession, root: str) -> DataFrame:
    return S.player_status(tables.raw_files(spark, root))


def stage_players_job(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stage_players


# Dimensions ------------------------------------------------------------------------

def dim_leagues_job(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).dim_leagues


def dim_teams_job(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).dim_teams


def dim_managers_job(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).dim_managers


def dim_match_job(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).dim_match


def dim_players_job(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).dim_players


def dim_venues_job(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).dim_venues


# Facts -----------------------------------------------------------------------------

def fact_match_job(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).fact_match


def fact_team_match_job(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).fact_team_match


def game_numbers_job(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).game_numbers


def fact_player_match_job(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).fact_player_match


def attendance_by_home_team_job(spark: SparkSession, root: str) -> DataFrame:
    from matchday.sources.publish import publish
    return publish(_wh(spark, root).attendance_by_home_team, "attendance_by_home_team", "view")


# Manager history -------------------------------------------------------------------

def manager_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).manager_changes


def manager_spells_job(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).manager_spells


def team_manager_history_job(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).team_manager_history


# Aggregates ------------------------------------------------------------------------

def league_table_job(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).league_table


def league_table_from_raw_job(spark: SparkSession, root: str) -> DataFrame:
    return league_table_from_raw(tables.raw_files(spark, root))


def _all_matches(spark: SparkSession, root: str) -> Warehouse:
    """One warehouse over the matches of the loaded files and of the fetched pages."""
    from matchday.operators.documents import as_raw_files, match_documents
    pages = match_documents(_fragments(spark, root, materialise=True))
    return Warehouse(tables.raw_files(spark, root).unionByName(as_raw_files(pages, _now())))


def league_standings_job(spark: SparkSession, root: str) -> DataFrame:
    """Standings over all seasons."""
    return _all_matches(spark, root).league_standings


def standings_history_job(spark: SparkSession, root: str) -> DataFrame:
    from matchday.operators.standings import standings_history
    wh = _all_matches(spark, root)
    return standings_history(wh.team_rows(), wh.dim_teams)


def settle_ties_job(spark: SparkSession, root: str) -> DataFrame:
    from matchday.operators.standings import settle_ties
    wh = _all_matches(spark, root)
    return settle_ties(wh.league_standings, wh.played_matches, wh.dim_teams)


def team_strength_job(spark: SparkSession, root: str) -> DataFrame:
    from matchday.operators.strength import team_strength
    return team_strength(_all_matches(spark, root).played_matches)


def attendance_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Profile of all matches from monthly summaries that are stored first."""
    from matchday.operators import attendance as At
    from matchday.sources.scratch import stored
    return At.attendance_profile(stored(At.monthly_attendance(_all_matches(spark, root).played_matches), "monthly-attendance"))


def players_by_manager_job(spark: SparkSession, root: str) -> DataFrame:
    from matchday.operators.managers import players_by_manager
    wh = _wh(spark, root)
    return players_by_manager(wh.fact_player_match, wh.games, wh.team_manager_history)


def resolve_players_job(spark: SparkSession, root: str) -> DataFrame:
    from matchday.operators.persons import resolve_players
    wh = _wh(spark, root)
    return resolve_players(wh.dim_players, wh.stage_players)


def manager_impact_job(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).manager_impact


def player_availability_job(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).player_availability


def player_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).player_totals


def player_role_splits_job(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).player_role_splits


def player_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).player_summary


def manager_results_job(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).manager_results


def manager_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).manager_summary


# Page extraction ---------------------------------------------------------------------

def _fragments(spark: SparkSession, root: str, materialise: bool = False) -> DataFrame:
    from matchday.config import require_checkpoint_dir
    from matchday.operators import pages as P
    fr = P.latest_fragments(tables.match_pages(spark, root))
    if materialise:
        require_checkpoint_dir(spark)
        # Dealt by match, so that whatever is read from them and joined within a match stays in place.
        fr = fr.checkpoint(eager=True).repartition("match_id")
    return fr


def listed_matches_job(spark: SparkSession, root: str) -> DataFrame:
    from matchday.operators import pages as P
    return P.listed_matches(tables.listing_pages(spark, root))


def match_headers_job(spark: SparkSession, root: str) -> DataFrame:
    from matchday.operators import pages as P
    return P.match_headers(_fragments(spark, root))


def team_sheets_job(spark: SparkSession, root: str) -> DataFrame:
    from matchday.operators import pages as P
    return P.team_sheets(_fragments(spark, root))


def lineup_entries_job(spark: SparkSession, root: str) -> DataFrame:
    from matchday.operators import pages as P
    return P.lineup_entries(_fragments(spark, root))


def card_events_job(spark: SparkSession, root: str) -> DataFrame:
    from matchday.operators import pages as P
    return P.card_events(_fragments(spark, root))


def substitution_events_job(spark: SparkSession, root: str) -> DataFrame:
    from matchday.operators import pages as P
    return P.substitution_events(_fragments(spark, root))


def goal_events_job(spark: SparkSession, root: str) -> DataFrame:
    from matchday.operators import pages as P
    return P.goal_events(_fragments(spark, root))


def assist_events_job(spark: SparkSession, root: str) -> DataFrame:
    from matchday.operators import pages as P
    return P.assist_events(_fragments(spark, root))


def described_goals_job(spark: SparkSession, root: str) -> DataFrame:
    from matchday.operators import pages as P
    return P.described_goals(_fragments(spark, root))


def extraction_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """Coverage of every field; fields that no page yields also get their own table."""
    from pyspark.sql import functions as F

    from matchday.operators import pages as P
    from matchday.plans.extraction import run_folder
    run = run_folder(spark, "coverage")
    coverage = _stored(P.extraction_coverage(_fragments(spark, root, materialise=True)), f"{run}/fields")
    _stored(coverage.where(F.col("filled") == 0), f"{run}/missing")
    return coverage


# Roster reconciliation ---------------------------------------------------------------

def merge_roster_job(spark: SparkSession, root: str) -> DataFrame:
    from matchday.operators import pages as P
    from matchday.operators import roster as R
    return (R.merge_roster(P.lineup_entries(_fragments(spark, root)))
            .select("match_id", "side", "player_name", "role", "shirt", "is_captain"))


def chain_substitutions_job(spark: SparkSession, root: str) -> DataFrame:
    from matchday.operators import pages as P
    from matchday.operators import roster as R
    return R.chain_substitutions(P.substitution_events(_fragments(spark, root))).select(*R.CHAIN_COLUMNS)


def apply_substitutions_job(spark: SparkSession, root: str) -> DataFrame:
    from matchday.operators import pages as P
    from matchday.operators import roster as R
    fr = _fragments(spark, root, materialise=True)
    roster = R.merge_roster(P.lineup_entries(fr))
    return R.apply_substitutions(roster, R.chain_substitutions(P.substitution_events(fr)))


def minutes_played_job(spark: SparkSession, root: str) -> DataFrame:
    from matchday.operators import pages as P
    from matchday.operators import roster as R
    fr = _fragments(spark, root, materialise=True)
    roster = R.merge_roster(P.lineup_entries(fr))
    applied = R.apply_substitutions(roster, R.chain_substitutions(P.substitution_events(fr)))
    return R.minutes_played(applied).select(*R.MINUTES_COLUMNS)


def attribute_goals_job(spark: SparkSession, root: str) -> DataFrame:
    from matchday.operators import pages as P
    from matchday.operators import roster as R
    fr = _fragments(spark, root, materialise=True)
    return R.attribute_goals(R.merge_roster(P.lineup_entries(fr)), P.goal_tokens(fr))


def unresolved_goals_job(spark: SparkSession, root: str) -> DataFrame:
    from matchday.operators import pages as P
    from matchday.operators import roster as R
    fr = _fragments(spark, root, materialise=True)
    return R.unresolved_goals(R.merge_roster(P.lineup_entries(fr)), P.goal_events(fr))


def attach_assists_job(spark: SparkSession, root: str) -> DataFrame:
    from matchday.operators import pages as P
    from matchday.operators import roster as R
    fr = _fragments(spark, root, materialise=True)
    return R.attach_assists(R.merge_roster(P.lineup_entries(fr)), P.assist_events(fr))


def match_documents_job(spark: SparkSession, root: str) -> DataFrame:
    from matchday.operators import documents as Dm
    return Dm.match_documents(_fragments(spark, root, materialise=True))


def player_plus_minus_job(spark: SparkSession, root: str) -> DataFrame:
    from matchday.operators.pitch_time import player_plus_minus
    return player_plus_minus(_fragments(spark, root, materialise=True))


# Ingest, ledger and batch files ------------------------------------------------------

def _now():
    import datetime as dt
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def plan_listings_job(spark: SparkSession, root: str) -> DataFrame:
    from matchday.operators import ingest as I
    return I.plan_listings(tables.leagues(spark, root))


def pending_matches_job(spark: SparkSession, root: str) -> DataFrame:
    from matchday.operators import ingest as I
    return I.pending_from_listing_pages(tables.listing_pages(spark, root), tables.ledger(spark, root))


def route_fetches_job(spark: SparkSession, root: str) -> DataFrame:
    from matchday.operators import ingest as I
    return I.route_fetches(pending_matches_job(spark, root), tables.match_pages(spark, root))


def upsert_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    from matchday.operators import ingest as I
    return I.upsert_ledger(tables.ledger(spark, root), route_fetches_job(spark, root))


def write_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    from matchday.plans.extraction import run_folder
    from matchday.sources.ledger import write_ledger
    return write_ledger(upsert_ledger_job(spark, root), run_folder(spark, "ledger"), _now())


def write_match_batches_job(spark: SparkSession, root: str) -> DataFrame:
    from matchday.plans.extraction import run_folder
    from matchday.sources.batches import write_match_batches
    folder = run_folder(spark, "batches")
    return write_match_batches(match_documents_job(spark, root), folder, _now())


def extract_month_job(spark: SparkSession, root: str) -> DataFrame:
    """Extraction over every month present in the fetched listings, from the given ledger."""
    from pyspark.sql import functions as F

    from matchday.plans.extraction import extract_month, run_folder
    from matchday.sources.ledger import write_ledger
    run = run_folder(spark, "extract")
    listings = tables.listing_pages(spark, root)
    periods = sorted(r["period"] for r in listings.select("period").distinct().collect())
    ledger_root = f"{run}/ledger"
    write_ledger(tables.ledger(spark, root), ledger_root, _now())
    return extract_month(tables.leagues(spark, root), listings.where(F.col("period").isin(periods)),
                         tables.match_pages(spark, root), ledger_root, f"{run}/batches", _now(),
                         periods=periods)


def quarantine_raw_files_job(spark: SparkSession, root: str) -> DataFrame:
    from matchday.plans.extraction import run_folder
    from matchday.sources.raw_files import quarantine_raw_files, write_quarantine
    return write_quarantine(quarantine_raw_files(tables.raw_files(spark, root)),
                            run_folder(spark, "quarantine"))


def compact_raw_files_job(spark: SparkSession, root: str) -> DataFrame:
    from matchday.plans.extraction import run_folder
    from matchday.sources.raw_files import compact_raw_files
    return compact_raw_files(tables.raw_files(spark, root), run_folder(spark, "raw-table"))


# Reconciliation ------------------------------------------------------------------------

def _stored(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def reconcile_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """State of every match across the ingest; lost and failed ids also get their own table."""
    from pyspark.sql import functions as F

    from matchday.operators import reconcile as X
    from matchday.plans.extraction import run_folder
    run = run_folder(spark, "reconciled-ingest")
    states = _stored(X.reconcile_ingest(tables.listing_pages(spark, root), tables.match_pages(spark, root),
                                        tables.ledger(spark, root), tables.raw_files(spark, root)), f"{run}/states")
    _stored(states.where(F.col("state").isin(*X.TO_RECOVER)).select("match_id", "state"), f"{run}/to_recover")
    return states


def recover_matches_job(spark: SparkSession, root: str) -> DataFrame:
    """Recovery of the lost and failed matches, starting from the given ledger."""
    from matchday.plans.extraction import recover_matches, run_folder
    from matchday.sources.ledger import write_ledger
    run = run_folder(spark, "recovery")
    write_ledger(tables.ledger(spark, root), f"{run}/ledger", _now())
    return recover_matches(tables.match_pages(spark, root), tables.raw_files(spark, root), f"{run}/ledger",
                           f"{run}/batches", _now())


def match_revisions_job(spark: SparkSession, root: str) -> DataFrame:
    from matchday.operators import reconcile as X
    return X.match_revisions(tables.raw_files(spark, root))


def reconcile_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Scores against goals for every side; the sides that differ also get their own table."""
    from pyspark.sql import functions as F

    from matchday.operators import reconcile as X
    from matchday.plans.extraction import run_folder
    run = run_folder(spark, "reconciled-scores")
    sides = _stored(X.reconcile_scores(_fragments(spark, root, materialise=True)), f"{run}/sides")
    _stored(sides.where(F.col("difference") != 0), f"{run}/differences")
    return sides


# Whole runs ----------------------------------------------------------------------------

def build_warehouse_job(spark: SparkSession, root: str) -> DataFrame:
    from matchday.plans.extraction import run_folder
    from matchday.plans.warehouse import build_warehouse
    return build_warehouse(tables.raw_files(spark, root), run_folder(spark, "warehouse"))


def refresh_marts_job(spark: SparkSession, root: str, since: str = "2023-04-01 00:00:00") -> DataFrame:
    """Marts of the files loaded before ``since`` (UTC), then refreshed with all later loads."""
    from pyspark.sql import functions as F

    from matchday.plans.extraction import run_folder
    from matchday.plans.refresh import refresh_marts
    raw, folder = tables.raw_files(spark, root), run_folder(spark, "marts")
    early = F.col("load_timestamp") < F.to_timestamp(F.lit(f"{since}+00:00"))
    refresh_marts(raw.where(early), folder)
    return refresh_marts(raw.where(~early), folder)


def warehouse_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the warehouse under lasting names and list what another session finds."""
    from matchday.plans.extraction import run_folder
    from matchday.plans.warehouse import publish_warehouse, warehouse_catalog
    publish_warehouse(tables.raw_files(spark, root), "matchday", run_folder(spark, "catalog"))
    return warehouse_catalog(spark, "matchday")


def publish_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the staged matches as a rebuilt table and read it back by name."""
    from matchday.plans.extraction import run_folder
    from matchday.sources.publish import publish
    publish(_wh(spark, root).stage_matches, "stage_matches", "table", run_folder(spark, "published"))
    return spark.table("stage_matches")


def pages_to_warehouse_job(spark: SparkSession, root: str) -> DataFrame:
    from matchday.plans.extraction import pages_to_warehouse, run_folder
    return pages_to_warehouse(tables.raw_files(spark, root), tables.match_pages(spark, root),
                              run_folder(spark, "pages-warehouse"), _now())


# Data quality ----------------------------------------------------------------------------

def check_not_null_job(spark: SparkSession, root: str) -> DataFrame:
    """Played matches staged without a home score."""
    from matchday.operators import quality as Q
    return Q.check_not_null(_wh(spark, root).stage_matches, "stage_matches", "home_team_score",
                            where="NOT was_game_postponed", severity="warn")


def check_unique_job(spark: SparkSession, root: str) -> DataFrame:
    from matchday.operators import quality as Q
    return Q.check_unique(_wh(spark, root).dim_match, "match_id")


def check_accepted_values_job(spark: SparkSession, root: str) -> DataFrame:
    from matchday.operators import quality as Q
    return Q.check_accepted_values(
        _wh(spark, root).fact_player_match, "player_match_status",
        ["Played Subbed Off", "Played Full Game", "Played Subbed On",
         "Played Subbed On and Subbed Off", "Did Not Play"])


def check_relationship_job(spark: SparkSession, root: str) -> DataFrame:
    from matchday.operators import quality as Q
    wh = _wh(spark, root)
    return Q.check_relationship(wh.fact_player_match, "game_id", wh.dim_match, "game_id")


def quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the warehouse, then run every declared rule over it."""
    from matchday.operators import quality as Q
    from matchday.plans.extraction import run_folder
    from matchday.plans.warehouse import PUBLISHED, build_warehouse
    raw = tables.raw_files(spark, root)
    build_warehouse(raw, run_folder(spark, "warehouse"))
    names = [n for n, _ in PUBLISHED]
    return Q.quality_report(Q.published_tables(spark, names), raw_files=raw)
