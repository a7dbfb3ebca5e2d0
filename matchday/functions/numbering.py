"""Dense, repeatable numbers (1, 2, 3, ...) in a given sort order, globally or per group.

Global keys:

* :func:`number_small` numbers a table that is small by construction (leagues,
  teams, managers, venues). Up to :data:`MAX_ONE_TASK_ROWS` rows - proven by a bound
  the caller knows, or else by checkpointing and counting - it is numbered with one
  global ``row_number`` window, beyond that with :func:`number_large`.
* :func:`number_large` numbers a table that grows with the data (matches, players,
  fact rows) without moving everything into one partition: the rows are range
  partitioned and sorted on the key, the sorted partitions are checkpointed to the
  cluster's checkpoint folder (so both passes below see the same partitions, and the
  lineage is cut), each partition is counted, and each row gets the running offset of
  its partition plus its rank inside the partition. The offsets table has one row per
  partition, so broadcasting it is bounded by the partition count, not by the data.

Numbers within groups (a team's nth game, a manager's nth spell):

* :func:`number_within_groups` ranks rows inside each group the same way as
  :func:`number_large`, with the group keys leading the range partitioning, so a
  group that holds a large share of all rows (a NULL key, one hot team) is split over
  many tasks. Offsets are kept per partition and group.
* :func:`groups_fit_one_task` proves every group small (from a known bound on all
  rows, or by measuring the largest group), so callers can keep a plain window (one
  task per group) then.

The sort key must order the rows totally (break ties explicitly) for the keys to be
repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.config import require_checkpoint_dir

# Most rows one task numbers with a plain window: a global window over a small
# dimension, or one group of a partitioned window. A task sorts a few million narrow
# rows in seconds (and spills beyond memory); larger inputs are split over tasks.
MAX_ONE_TASK_ROWS = 2_000_000


def _partitions(df: DataFrame, partitions: int | None) -> int:
    return partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _local_index() -> Column:
    """Row position inside its partition (0-based).

    ``monotonically_increasing_id`` puts the partition index in the upper 31 bits and
    the row position in the lower 33 bits.
    """
    return (F.monotonically_increasing_id()
            - F.shiftleft(F.spark_partition_id().cast("long"), 33))


def number_small(df: DataFrame, order: Sequence[Column], name: str,
                 max_rows: int | None = None, rows_at_most: int | None = None) -> DataFrame:
    """Add a dense 1-based ``name`` column ordered by ``order``.

    A table of at most ``max_rows`` rows (default :data:`MAX_ONE_TASK_ROWS`) is
    numbered with one global window, a larger one with :func:`number_large`. The size
    is proven by ``rows_at_most`` when the caller knows an upper bound (a dimension
    has no more rows than its input); otherwise the table is checkpointed and counted.
    """
    bound = MAX_ONE_TASK_ROWS if max_rows is None else max_rows
    if rows_at_most is not None and rows_at_most <= bound:
        return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))
    require_checkpoint_dir(df.sparkSession)
    kept = df.checkpoint(eager=True)
    if kept.count() > bound:
        return number_large(kept, order, name)
    w = Window.orderBy(*order)
    return kept.withColumn(name, F.row_number().over(w).cast("long"))


def number_large(df: DataFrame, order: Sequence[Column], name: str,
                 partitions: int | None = None) -> DataFrame:
    """Add a dense 1-based ``name`` column ordered by ``order``, at any data size."""
    require_checkpoint_dir(df.sparkSession)
    n = _partitions(df, partitions)
    ordered = (df.repartitionByRange(n, *order)
                 .sortWithinPartitions(*order)
                 .checkpoint(eager=True))
    tagged = (ordered
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_local", _local_index()))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
                  .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("long"))
                  .drop("_part", "_local", "_offset"))


def largest_group(df: DataFrame, keys: Sequence[str]) -> int:
    """Rows in the largest group of ``keys`` (NULL keys form one group); 0 when empty.

    One aggregation with map-side partial counts, so a hot key costs nothing extra.
    """
    top = df.groupBy(*keys).count().agg(F.max("count")).first()[0]
    return int(top or 0)


def groups_fit_one_task(df: DataFrame, keys: Sequence[str], max_rows: int | None = None,
                        rows_at_most: int | None = None) -> bool:
    """Whether every group of ``keys`` has at most ``max_rows`` rows (default
    :data:`MAX_ONE_TASK_ROWS`), so a window partitioned by ``keys`` is safe.

    A known bound on the whole input (``rows_at_most``) settles it without a job;
    otherwise the largest group is measured.
    """
    bound = MAX_ONE_TASK_ROWS if max_rows is None else max_rows
    if rows_at_most is not None and rows_at_most <= bound:
        return True
    return largest_group(df, keys) <= bound


def number_within_groups(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                         name: str, partitions: int | None = None) -> DataFrame:
    """Add a dense 1-based ``name`` column: the row's rank inside its group of ``keys``.

    Equals ``row_number() OVER (PARTITION BY keys ORDER BY order)`` (NULL keys form
    one group), but no group has to fit in one task: rows are range partitioned on
    ``keys`` then ``order`` and checkpointed; each (partition, group) piece records
    its first local position and size; a group's offset in a partition is the size of
    its pieces in earlier partitions. The pieces table has at most one row per group
    plus one per partition boundary, and the planner broadcasts it only when its
    measured size allows.
    """
    require_checkpoint_dir(df.sparkSession)
    n = _partitions(df, partitions)
    sort = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    ordered = (df.repartitionByRange(n, *sort)
                 .sortWithinPartitions(*sort)
                 .checkpoint(eager=True))
    tagged = (ordered
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_local", _local_index()))
    pieces = (tagged.groupBy("_part", *keys)
              .agg(F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n")))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    key_alias = [f"_key{i}" for i in range(len(keys))]
    offsets = pieces.select(
        F.col("_part").alias("_piece_part"),
        *[F.col(k).alias(a) for k, a in zip(keys, key_alias)],
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    cond = [F.col("_part") == F.col("_piece_part")] + [
        F.col(k).eqNullSafe(F.col(a)) for k, a in zip(keys, key_alias)]
    return (tagged.join(offsets, cond)
            .withColumn(name, (F.col("_shift") + F.col("_local") + 1).cast("long"))
            .drop("_part", "_local", "_piece_part", "_shift", *key_alias))


def spread(df: DataFrame) -> DataFrame:
    """Spread an input with fewer partitions than the cluster has cores over all cores.

    Raw batch files and fetched pages are few, large rows; a small table of them is
    read by one task, which would then parse everything alone. A round-robin
    repartition fixes that for small inputs; large inputs already arrive in many
    splits and are left as they are (no extra shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


# Rows that a task gets at least when a stored table is dealt out.
LEAST_ROWS = 5_000


def spread_rows(table: DataFrame, kept: Column) -> DataFrame:
    """The rows of a stored table that meet ``kept``, dealt over all cores unless they are already.

    Files are cut by size, but one task reads a whole row group. A large file of few row groups
    thus gives many partitions, most of them empty. Counting rows by partition reads no column.
    Rows are dealt by their place, so that no key gathers in one task and nothing is sorted.
    """
    cores = table.sparkSession.sparkContext.defaultParallelism
    sizes = table.select(F.spark_partition_id().alias("part")).groupBy("part").count()
    largest, total = sizes.agg(F.max("count"), F.sum("count")).first()
    rows = table.where(kept)
    if not total or 3 * largest * cores <= 4 * total:
        return rows
    parts = max(cores, total // LEAST_ROWS)
    return rows.withColumn("_place", F.monotonically_increasing_id()).repartition(parts, "_place").drop("_place")
