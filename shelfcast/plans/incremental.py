"""Incremental loading of late and corrected feed lines, batch by batch.

The feed is cut into batches by the calendar day of ``received_at`` and
applied in that order as idempotent upserts (``operators.merge``). A run
skips days that are committed with the same lines, so a restart resumes after
the last committed batch, and a day that gained lines is applied again. The final table does not depend on how batches are
split, so a catch-up run may commit several consecutive days at once.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import merge
from shelfcast.session import new_work_dir
from shelfcast.sources import read_feed
from shelfcast.sources.tables import find_table


def batch_days(feed: DataFrame, columns: list[str] = merge.LINE_COLUMNS) -> dict[_dt.date, str]:
    """Calendar days of arrival, in order, each with its line count and a checksum of its lines."""
    days = feed.groupBy(F.to_date("received_at").alias("d")).agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64(*columns)).alias("x")).orderBy("d")
    return {r.d: f"{r.n}:{r.x}" for r in days.collect() if r.d is not None}


def _day_range(feed: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    start = _dt.datetime.combine(first, _dt.time())
    end = _dt.datetime.combine(last + _dt.timedelta(days=1), _dt.time())
    # Bounds on the raw timestamp push down to the Parquet scan.
    return feed.where((F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(end)))


def merge_feed(spark: SparkSession, feed: DataFrame, state_dir: str, days_per_commit: int = 92) -> DataFrame:
    """Apply every new or changed arrival day of ``feed`` and write the merged table."""
    done = merge.committed_content(spark, state_dir)
    days = batch_days(feed)
    pending = [d for d, content in days.items() if done.get(d.isoformat()) != content]
    for i in range(0, len(pending), max(1, int(days_per_commit))):
        group = pending[i:i + days_per_commit]
        merge.apply_batch(spark, _day_range(feed, group[0], group[-1]), state_dir, group[-1].isoformat(),
                          covers={d.isoformat(): days[d] for d in group})
    merged_dir = os.path.join(state_dir, "merged")
    merge.merged_table(spark, state_dir).select("product_id", "date", "qty_sold").write.mode(
        "overwrite").parquet(merged_dir)
    return spark.read.parquet(merged_dir)


def incremental_feed_merge(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                           days_per_commit: int = 92) -> DataFrame:
    """Daily per-product sales from current feed lines, merged batch by batch."""
    state_dir = state_dir or new_work_dir(spark, "feed-merge")
    feed = read_feed(spark, find_table(spark, base_dir, "store_daily"))
    return merge_feed(spark, feed, state_dir, days_per_commit)


def log_feed(spark: SparkSession, feed: DataFrame, state_dir: str, days_per_commit: int = 92) -> DataFrame:
    """Bring a store of current lines up to date with ``feed`` and return its change log."""
    store = merge.feed_store(spark, state_dir)
    done = {day: entry["content"] for day, entry in store.state().notes.items()}
    days = batch_days(feed, feed.columns)
    pending = [d for d, content in days.items() if done.get(d.isoformat()) != content]
    for i in range(0, len(pending), max(1, int(days_per_commit))):
        group = pending[i:i + days_per_commit]
        merge.log_changes(store, _day_range(feed, group[0], group[-1]), {d: days[d] for d in group})
    return merge.change_log(store)


def feed_change_log(spark: SparkSession, base_dir: str, state_dir: str | None = None, days_per_commit: int = 92) -> DataFrame:
    """What each arrival day changed in the feed's current lines, which stay in a compact store."""
    feed = read_feed(spark, find_table(spark, base_dir, "store_daily"), all_columns=True)
    return log_feed(spark, feed, state_dir or new_work_dir(spark, "feed-log"), days_per_commit)
