"""Incremental ingest: which listing pages to fetch, which listed matches are new, and the
ledger of match ids already processed.

The ledger is the only state between extraction runs: a listed id that the ledger has
ever recorded - uploaded or error - is never fetched again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.operators.pages import listed_matches

DEFAULT_URL_PREFIX = "https://scores.example.net/sport/football/live/"


def plan_listings(leagues: DataFrame, periods: Sequence[str] | None = None,
                  as_of: dt.date | None = None) -> DataFrame:
    """The listing page to fetch for each league and month.

    ``periods`` are ``YYYY-MM`` texts (repeats count once); without them the run
    covers the month of the day before ``as_of`` (default: today).
    """
    if periods:
        months = F.array_distinct(F.array(*[F.lit(p) for p in periods]))
    else:
        day = F.lit(as_of or dt.date.today()).cast("date")
        months = F.array(F.date_format(F.date_sub(day, 1), "yyyy-MM"))
    return (leagues.select("league_name", "base_url", F.explode(months).alias("period"))
            .select("league_name", "period",
                    F.concat(F.col("base_url"), F.lit("/"), F.col("period"),
                             F.lit("?filter=results")).alias("url")))


def pending_matches(listed: DataFrame, ledger: DataFrame,
                    url_prefix: str = DEFAULT_URL_PREFIX) -> DataFrame:
    """Listed ids the ledger has never recorded, with the page address to fetch."""
    ids = listed.select("match_id", "league_name", "period").distinct()
    return (ids.join(ledger.select("match_id"), "match_id", "left_anti")
            .select("match_id", "league_name", "period",
                    F.concat(F.lit(url_prefix), F.col("match_id")).alias("url")))


def pending_from_listing_pages(listing_pages: DataFrame, ledger: DataFrame,
                               url_prefix: str = DEFAULT_URL_PREFIX) -> DataFrame:
    return pending_matches(listed_matches(listing_pages), ledger, url_prefix)


def route_fetches(pending: DataFrame, match_pages: DataFrame) -> DataFrame:
    """Label each pending id ``uploaded`` when a good page was fetched, else ``error``."""
    fetched = (match_pages.where(F.col("fetch_ok") & F.col("html").isNotNull())
               .select("match_id").distinct().withColumn("_fetched", F.lit(True)))
    return (pending.join(fetched, "match_id", "left")
            .select("match_id", "league_name", "period",
                    F.when(F.col("_fetched"), F.lit("uploaded")).otherwise(F.lit("error"))
                    .alias("status")))


def upsert_ledger(ledger: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Merge one run's outcomes into the ledger in a single aggregation keyed by id.

    Ids without an outcome keep status and version; ids with outcomes get version 2
    and ``error`` if any outcome is an error, else ``uploaded``.
    """
    rows = (ledger.select("match_id", "status", "version", F.lit(False).alias("_new"))
            .unionByName(outcomes.select("match_id", "status",
                                         F.lit(None).cast("int").alias("version"),
                                         F.lit(True).alias("_new"))))
    new = F.col("_new")
    merged = rows.groupBy("match_id").agg(
        F.max(new).alias("_has_new"),
        F.max(new & (F.col("status") == "error")).alias("_any_error"),
        F.max(F.when(~new, F.col("status"))).alias("_old_status"),
        F.max(F.when(~new, F.col("version"))).alias("_old_version"))
    return merged.select(
        "match_id",
        F.when(F.col("_has_new"), F.when(F.col("_any_error"), F.lit("error")).otherwise(F.lit("uploaded")))
        .otherwise(F.col("_old_status")).alias("status"),
        F.when(F.col("_has_new"), F.lit(2)).otherwise(F.col("_old_version")).cast("int").alias("version"))
