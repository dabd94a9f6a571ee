"""Dense, gap-free surrogate keys computed without a single-task window.

A fresh load numbers rows 1..N in key order. A window without a partition
would pull every row into one task, so the rank is split in two:

* ``offset`` of a group = number of rows in all groups that sort before it,
  a prefix sum over per-group counts. The per-group table is range
  partitioned by the group key; each range sums its own groups, the range
  totals (one row per shuffle partition, so bounded by configuration) give
  each range its starting offset.
* position inside the group, a window partitioned by the group key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import shared_dir


def group_offsets(counts: DataFrame, key: str | Sequence[str], count_col: str = "n",
                  num_ranges: int | None = None) -> DataFrame:
    """Add ``offset``: sum of ``count_col`` over all rows with a smaller ``key``.

    ``counts`` has one row per distinct non-null ``key`` (one or more columns,
    compared in order).
    """
    keys = [key] if isinstance(key, str) else list(key)
    spark = counts.sparkSession
    if num_ranges is None:
        num_ranges = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    shared_dir(spark)
    # The per-group table is small (one row per group). It is checkpointed
    # once, so both branches below read the same range ids and the input is
    # not recomputed for each of them.
    ranged = (counts.repartitionByRange(num_ranges, *keys)
              .withColumn("_range", F.spark_partition_id())
              .checkpoint())
    before_in_range = Window.partitionBy("_range").orderBy(*keys).rowsBetween(
        Window.unboundedPreceding, -1)
    within = ranged.withColumn("_within", F.coalesce(F.sum(count_col).over(before_in_range), F.lit(0)))
    # One row per range: the table is bounded by the number of ranges.
    totals = ranged.groupBy("_range").agg(F.sum(count_col).alias("_range_n"))
    earlier_ranges = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        "_range", F.coalesce(F.sum("_range_n").over(earlier_ranges), F.lit(0)).alias("_start"))
    return (within.join(F.broadcast(starts), "_range")
            .withColumn("offset", (F.col("_start") + F.col("_within")).cast("long"))
            .drop("_range", "_within", "_start"))


def dense_ids(df: DataFrame, group: str, order: Sequence[str | Column], id_col: str) -> DataFrame:
    """Number the rows of ``df`` 1..N in (``group``, ``order``) order without gaps.

    ``group`` values must be non-null. A group's rows are ordered by ``order``,
    which should make the order total.
    """
    counts = df.groupBy(group).agg(F.count(F.lit(1)).alias("n"))
    offsets = group_offsets(counts, group).select(group, "offset")
    position = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return (df.join(offsets, group)
            .withColumn(id_col, (F.col("offset") + position).cast("long"))
            .drop("offset"))
