"""Attendance by league and month, kept as small summaries that can be merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.functions import text as T

# Size of a sketch. Quantiles are off by about a seventh of a percent of the ranks, and exact
# for as many values; a sketch takes some tens of KB at most.
SKETCH_K = 2_000
ALL = "all"
QUANTILES = {"p10": 0.1, "median": 0.5, "p90": 0.9}


def monthly_attendance(played: DataFrame) -> DataFrame:
    """One summary per league and month: count, lowest, highest and a sketch of all values.

    Only matches with an attendance and a date count. A league's name is its smallest
    spelling over all played matches.
    """
    league = T.fold("league_name")
    names = played.groupBy(league.alias("_k")).agg(F.min("league_name").alias("league_name"))
    months = (played.where(F.col("attendance").isNotNull() & F.col("played_on").isNotNull())
              .groupBy(league.alias("_lk"), F.date_format("played_on", "yyyy-MM").alias("period"))
              .agg(F.count(F.lit(1)).alias("matches"), F.min("attendance").alias("lowest"), F.max("attendance").alias("highest"),
                   F.kll_sketch_agg_bigint(F.col("attendance").cast("long"), F.lit(SKETCH_K)).alias("sketch")))
    return (months.join(names, F.col("_lk").eqNullSafe(F.col("_k")))
            .select("league_name", "period", "matches", "lowest", "highest", "sketch"))


def attendance_profile(summaries: DataFrame) -> DataFrame:
    """Typical, low and high attendance per league and month, and over all of a league's months.

    Everything comes from the summaries of :func:`monthly_attendance`, which may have been
    stored by different runs; those of one league and month are merged.
    """
    def merged(df: DataFrame) -> DataFrame:
        return df.groupBy("league_name", "period").agg(
            F.sum("matches").alias("matches"), F.min("lowest").alias("lowest"), F.max("highest").alias("highest"),
            F.kll_merge_agg_bigint("sketch").alias("sketch"))

    quantiles = {name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("double").alias(name) for name, q in QUANTILES.items()}
    return (merged(summaries).unionByName(merged(summaries.withColumn("period", F.lit(ALL))))
            .select("league_name", "period", "matches", "lowest", *quantiles.values(), "highest"))
