"""Raw batch files: scan a folder, append files to the raw table, quarantine bad bodies.

The raw table is append-only: one row per file per load, ``file_name, json_body,
load_timestamp``. Loading never parses JSON, so a truncated or malformed file is
loaded like any other and counted later by :func:`quarantine_raw_files`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.config import require_checkpoint_dir
from matchday.sources.snapshots import commit_snapshot

QUARANTINE_COLUMNS = ("file_name", "load_timestamp", "reason", "json_body")


def _decoded(path: Column) -> Column:
    """A file URI without percent escapes ('+' kept as is)."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def relative_name(path: Column, root: str) -> Column:
    """The part of a file path after ``root``, with '/' separators."""
    base = root.rstrip("/").split("://", 1)[-1].lstrip("/").rstrip("/")
    p = _decoded(path)
    at = F.instr(p, base + "/")
    return F.when(at > 0, F.substr(p, at + len(base) + 1)).otherwise(p)


def scan_raw_files(spark: SparkSession, root: str, glob: str = "*.json") -> DataFrame:
    """Every file under ``root`` (recursively) whose base name matches ``glob``, whole.

    ``file_name`` is the path relative to ``root``; ``json_body`` the whole file text.
    Files that disappear or cannot be read while scanning are skipped.
    """
    files = (spark.read
             .option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true")
             .option("ignoreCorruptFiles", "true")
             .option("ignoreMissingFiles", "true")
             .text(root, wholetext=True))
    return files.select(relative_name(F.col("_metadata.file_path"), root).alias("file_name"),
                        F.col("value").alias("json_body"))


def json_elements(body: Column) -> Column:
    """The elements of a body that is one JSON array and nothing else; NULL otherwise.

    Spark's parser stops at the end of the first value. Inside another pair of brackets,
    text after the array breaks the parse or makes a second value.
    """
    outer = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<array<string>>")
    return F.when(F.size(outer) == 1, F.get(outer, 0))


def with_load_time(files: DataFrame, load_ts: dt.datetime | Column) -> DataFrame:
    ts = load_ts if isinstance(load_ts, Column) else F.lit(load_ts).cast("timestamp")
    return files.select("file_name", "json_body", ts.alias("load_timestamp"))


def load_raw_files(files: DataFrame, target: str, load_ts: dt.datetime) -> DataFrame:
    """Append every scanned file to the raw table at ``target`` with the load time."""
    with_load_time(files, load_ts).write.mode("append").parquet(target)
    return files.sparkSession.read.parquet(target)


def compact_raw_files(raw_files: DataFrame, root: str) -> DataFrame:
    """Keep one row for each distinct file name and body, with its latest load time.

    The rows become the current snapshot of the raw table under ``root`` (see
    :mod:`matchday.sources.snapshots`); later loads append to that snapshot's folder.
    Staging gives the same result from it as from all loads. Returns the rows with
    ``n_loads``, the number of loads each stands for.
    """
    require_checkpoint_dir(raw_files.sparkSession)
    kept = (raw_files.groupBy("file_name", "json_body")
            .agg(F.max("load_timestamp").alias("load_timestamp"), F.count(F.lit(1)).alias("n_loads"))
            .checkpoint(eager=True))
    commit_snapshot(kept.drop("n_loads"), root)
    return kept


def quarantine_raw_files(raw_files: DataFrame) -> DataFrame:
    """Loaded rows whose body is not a readable JSON array, with the reason.

    ``unparseable`` for text that is not JSON (truncated, malformed); ``not_array`` for
    valid JSON of another shape. An empty array is fine. Each load is judged alone.
    """
    readable = json_elements(F.col("json_body")).isNotNull()
    reason = F.when(F.try_parse_json("json_body").isNull() | F.from_json("json_body", "array<string>").isNotNull(),
                    F.lit("unparseable")).otherwise(F.lit("not_array"))
    return (raw_files.where(~readable)
            .select("file_name", "load_timestamp", reason.alias("reason"), "json_body"))


def write_quarantine(quarantined: DataFrame, target: str) -> DataFrame:
    """Store quarantined rows in their own table and return them read back."""
    quarantined.write.mode("overwrite").parquet(target)
    return quarantined.sparkSession.read.parquet(target)
