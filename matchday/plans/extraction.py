"""The extraction run: listings -> new match ids -> documents in batch files -> ledger commit.

Order matters for safety: batch files are written first and the ledger snapshot is
committed last, so a run that stops early is simply repeated in full (its ids are
still pending), and a finished run repeated with the same inputs finds nothing new.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.config import require_checkpoint_dir
from matchday.operators import ingest as I
from matchday.operators import pages as P
from matchday.operators.documents import match_documents
from matchday.operators.reconcile import ids_to_recover
from matchday.plans.warehouse import build_warehouse
from matchday.sources.batches import write_match_batches
from matchday.sources.ledger import current_ledger, write_ledger
from matchday.sources.raw_files import scan_raw_files, with_load_time

OUTCOME_COLUMNS = ("match_id", "league_name", "period", "status")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's intermediate tables, under the shared checkpoint folder."""
    return f"{require_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def extract_month(leagues: DataFrame, listing_pages: DataFrame, match_pages: DataFrame,
                  ledger_root: str, batch_folder: str, run_ts: dt.datetime,
                  periods: Sequence[str] | None = None, as_of: dt.date | None = None,
                  url_prefix: str = I.DEFAULT_URL_PREFIX) -> DataFrame:
    """Extract every new listed match of the given months and commit the ledger.

    Returns one row per pending match with its status. Ids with status ``error`` are
    recorded and never retried; a missing ledger counts as empty.
    """
    spark = leagues.sparkSession
    require_checkpoint_dir(spark)
    plan = I.plan_listings(leagues, periods, as_of)
    listings = listing_pages.join(plan.select("league_name", "period").distinct(),
                                  ["league_name", "period"], "left_semi")
    ledger = current_ledger(spark, ledger_root)
    pending = I.pending_matches(P.listed_matches(listings), ledger, url_prefix)
    outcomes = I.route_fetches(pending, match_pages).select(*OUTCOME_COLUMNS).checkpoint(eager=True)
    if outcomes.isEmpty():
        return outcomes
    uploaded = outcomes.where(F.col("status") == "uploaded").select("match_id", "league_name", "period")
    # Only this run's pages are parsed, not those of earlier months.
    fragments = P.latest_fragments(match_pages, uploaded.select("match_id")).checkpoint(eager=True)
    # A rearranged match can be listed in two months: its page is one document, filed under both.
    documents = match_documents(fragments).select("match_id", "document").join(uploaded.distinct(), "match_id")
    write_match_batches(documents, batch_folder, run_ts)
    write_ledger(I.upsert_ledger(ledger, outcomes), ledger_root, run_ts)
    return outcomes


def recover_matches(match_pages: DataFrame, raw_files: DataFrame, ledger_root: str, batch_folder: str,
                    run_ts: dt.datetime) -> DataFrame:
    """Extract again every recorded match that no loaded file holds, and correct the ledger.

    Returns one row per such id: ``uploaded`` with the league and month of its document, or
    ``error`` when no page of it was ever fetched. The ledger changes only after all
    batches are saved; a run that stopped earlier is repeated with the same ``run_ts`` and
    then replaces its own batches.
    """
    require_checkpoint_dir(match_pages.sparkSession)
    ledger = current_ledger(match_pages.sparkSession, ledger_root)
    ids = ids_to_recover(ledger, raw_files).checkpoint(eager=True)
    fragments = P.latest_fragments(match_pages, ids).checkpoint(eager=True)
    documents = match_documents(fragments).checkpoint(eager=True)
    found = documents.select("match_id", "league_name", "period", F.lit("uploaded").alias("status"))
    outcomes = (ids.join(found, "match_id", "left").withColumn("status", F.coalesce("status", F.lit("error")))
                .select(*OUTCOME_COLUMNS).checkpoint(eager=True))
    if not documents.isEmpty():
        write_match_batches(documents, batch_folder, run_ts)
    if not outcomes.isEmpty():
        write_ledger(I.upsert_ledger(ledger, outcomes), ledger_root, run_ts)
    return outcomes


def page_batches_to_raw(spark: SparkSession, match_pages: DataFrame, folder: str,
                        run_ts: dt.datetime) -> DataFrame:
    """Documents of every fetched page, written as batch files and scanned back as raw rows."""
    fragments = P.latest_fragments(match_pages).checkpoint(eager=True)
    batches = f"{folder.rstrip('/')}/batches"
    write_match_batches(match_documents(fragments), batches, run_ts)
    return with_load_time(scan_raw_files(spark, batches, glob="*.txt"), run_ts)


def pages_to_warehouse(raw_files: DataFrame, match_pages: DataFrame, folder: str,
                       run_ts: dt.datetime) -> DataFrame:
    """Carry fetched pages through documents, batch files and staging into the marts.

    The page documents are loaded next to the existing raw files and the whole
    warehouse is rebuilt under ``folder``; returns the published tables and sizes.
    """
    spark = raw_files.sparkSession
    loaded = page_batches_to_raw(spark, match_pages, folder, run_ts)
    raw_path = f"{folder.rstrip('/')}/raw_files"
    raw_files.select("file_name", "json_body", "load_timestamp").write.mode("append").parquet(raw_path)
    loaded.write.mode("append").parquet(raw_path)
    return build_warehouse(spark.read.parquet(raw_path), f"{folder.rstrip('/')}/warehouse")
