"""Read the warehouse's input tables from a folder of Parquet tables.

Each table ``name`` lives at ``{root}/{name}.parquet``. Reading is lazy; column
pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = ("leagues", "listing_pages", "match_pages", "ledger", "raw_files")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def raw_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_files").select("file_name", "json_body", "load_timestamp")


def match_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "match_pages")


def listing_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listing_pages")


def leagues(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "leagues")


def ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ledger")
