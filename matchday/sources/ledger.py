"""The processed-id ledger: read the stored JSON document, and keep Parquet snapshots.

The legacy store is one JSON document ``{"identifiers": {id: {status, version}}}``;
:func:`read_ledger` imports it (one document is read by one task, so this is an
import, never a working format). The ledger is kept as Parquet snapshots from then
on, and is never written back as one document:

* :func:`write_ledger` stores a complete new snapshot and then makes it current;
* :func:`current_ledger` reads the current one (see :mod:`matchday.sources.snapshots`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from matchday.schemas import LEDGER
from matchday.sources.snapshots import commit_snapshot, latest_commit

LEDGER_DOCUMENT = "identifiers map<string, struct<status:string, version:string>>"


class EmptyLedgerError(ValueError):
    """Raised instead of storing a ledger with no ids."""


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LEDGER)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """One row per id of a stored ledger document; a missing or unreadable one gives none."""
    try:
        doc = spark.read.text(path, wholetext=True)
    except AnalysisException:
        return empty_ledger(spark)
    entries = F.from_json("value", LEDGER_DOCUMENT)["identifiers"]
    version = F.col("v.version")
    return (doc.select(F.explode(entries).alias("match_id", "v"))
            .select("match_id", F.col("v.status").alias("status"),
                    F.when(version.rlike("^-?[0-9]+$"), version.try_cast("int")).alias("version")))


def current_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The last committed snapshot; an empty ledger when nothing was committed yet."""
    latest = latest_commit(spark, root)
    if latest is None:
        return empty_ledger(spark)
    return spark.read.schema(LEDGER).parquet(latest["snapshot"])


def write_ledger(ledger: DataFrame, root: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Store ``ledger`` as a new snapshot, commit it, and return the snapshot read back.

    Refuses an empty ledger: nothing is written and the previous snapshot stays current.
    """
    if ledger.isEmpty():
        raise EmptyLedgerError("refusing to store an empty ledger")
    return commit_snapshot(ledger.select("match_id", "status", "version"), root, run_ts)
