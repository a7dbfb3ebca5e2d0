"""Input tables of the text operations, and results kept in the cluster's shared folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from matchday.config import require_checkpoint_dir


# Rows that Spark hands to Python at once: a few MB of documents. The default, ten times as
# many, takes tens of MB several times over, in the JVM and in each worker.
BATCH_ROWS = "1000"


def prepare_session(spark: SparkSession) -> None:
    """Settings for Python steps over long texts.

    Batches are kept small, and workers may import this library from the folder that the
    driver uses. Clusters install it or get it with ``--py-files``; the latter serves local
    runs started from elsewhere.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(p for p in [root, *paths] if p)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare_session(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a result that later steps read more than once, and read it back.

    The files lie in the session's checkpoint folder, which all executors share, so a
    lost executor costs no recomputation.
    """
    prepare_session(df.sparkSession)
    path = f"{require_checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
