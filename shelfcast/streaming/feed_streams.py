"""The raw feed read as a stream: daily sales upserts, store stock, quarantine.

Progress lives in a checkpoint folder, so a stopped job restarts where it
left off. Sinks are either Spark's exactly-once file sink or ``foreachBatch``
writers that overwrite a folder named after the micro-batch id, so a replayed
micro-batch rewrites the same files instead of counting lines twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import features as feature_ops
from shelfcast.operators import feed as feed_ops
from shelfcast.operators import merge
from shelfcast.session import new_work_dir
from shelfcast.sources.compact_store import CompactStore
from shelfcast.sources.tables import FEED_SCHEMA, find_table


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed files under ``path`` as a stream, with the fixed feed schema.

    ``path`` is normally a folder that receives new files. A single local
    file is streamed by watching its folder for that file name only.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if "://" not in path and os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def run_daily_sales_stream(spark: SparkSession, source: str, state_dir: str, available_now: bool = True,
                           max_files_per_trigger: int | None = None):
    """Upsert each micro-batch of feed lines into the daily sales state.

    The stream itself keeps no per-key state: the current line of every
    (store, product, date) lives in the date-partitioned line store on disk,
    so state size never limits the job.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge.apply_batch(batch.sparkSession, batch, state_dir, f"b{batch_id:012d}")

    lines = feed_stream(spark, source, max_files_per_trigger).select(*merge.LINE_COLUMNS)
    return _run(lines.writeStream.foreachBatch(upsert), os.path.join(state_dir, "_checkpoint"), available_now)


def stream_daily_sales(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-product daily units and store counts maintained from the streamed feed."""
    state_dir = state_dir or new_work_dir(spark, "daily-sales-stream")
    run_daily_sales_stream(spark, find_table(spark, base_dir, "store_daily"), state_dir,
                           max_files_per_trigger=max_files_per_trigger)
    return merge.merged_table(spark, state_dir)


def feature_store(spark: SparkSession, state_dir: str) -> CompactStore:
    """The features last published for each product."""
    schema = ("product_id string, last_date date, n_days long, lag_1_week double, lag_4_week double, "
              "rolling_avg_4w double, rolling_std_4w double, batch long")
    return CompactStore(spark, os.path.join(state_dir, "features"), schema, ["product_id"], ["batch"])


def run_next_day_features_stream(spark: SparkSession, source: str, state_dir: str, available_now: bool = True,
                                 max_files_per_trigger: int | None = None):
    """Publish new features of every product that a micro-batch has lines of.

    The lines go to the daily sales state first, so late lines and corrections
    count wherever they fall. A replayed micro-batch publishes the same features.
    """
    def refresh(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        merge.apply_batch(session, batch, state_dir, f"b{batch_id:012d}")
        touched = merge.keyed_lines(batch).select("product_id").distinct()
        daily = merge.merged_table(session, state_dir).join(touched, "product_id", "left_semi")
        feature_store(session, state_dir).commit(feature_ops.next_day_features(daily).withColumn("batch", F.lit(batch_id).cast("long")))

    lines = feed_stream(spark, source, max_files_per_trigger).select(*merge.LINE_COLUMNS)
    return _run(lines.writeStream.foreachBatch(refresh), os.path.join(state_dir, "_checkpoint"), available_now)


def stream_next_day_features(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Demand features of each product's next day, kept up to date from the streamed feed."""
    state_dir = state_dir or new_work_dir(spark, "next-day-features-stream")
    run_next_day_features_stream(spark, find_table(spark, base_dir, "store_daily"), state_dir)
    return feature_store(spark, state_dir).read().drop("batch")


def stock_store(spark: SparkSession, state_dir: str) -> CompactStore:
    return CompactStore(spark, os.path.join(state_dir, "stock"), "store_id string, product_id string, date date, row_ord long, inventory_level int",
                        ["store_id", "product_id"], ["date", "row_ord"])


def run_store_stock_stream(spark: SparkSession, source: str, state_dir: str, available_now: bool = True,
                           max_files_per_trigger: int | None = None):
    """Keep the latest stock line per (store, product) in the streaming state store.

    ``max_by`` over (date, row_ord) means a late line with an older date never
    replaces a newer one, while a later correction of the same date does.
    Updated keys of each micro-batch go to a compact store.
    """
    rows = feed_stream(spark, source, max_files_per_trigger).where(
        F.col("date").isNotNull() & F.col("store_id").isNotNull() & F.col("product_id").isNotNull()
        & F.col("inventory_level").isNotNull())
    latest = rows.groupBy("store_id", "product_id").agg(
        F.max_by(F.struct("date", "row_ord", "inventory_level"), F.struct("date", "row_ord")).alias("s"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        stock_store(batch.sparkSession, state_dir).commit(
            batch.select("store_id", "product_id", "s.date", "s.row_ord", "s.inventory_level"))

    writer = latest.writeStream.outputMode("update").foreachBatch(publish)
    return _run(writer, os.path.join(state_dir, "_checkpoint"), available_now)


def store_stock_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """Latest known stock per (store, product) from the published changes."""
    return stock_store(spark, state_dir).read().select("store_id", "product_id", F.col("date").alias("as_of_date"), "inventory_level")


def stream_store_stock(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Latest known stock of each product at each store, from the streamed feed."""
    state_dir = state_dir or new_work_dir(spark, "store-stock-stream")
    run_store_stock_stream(spark, find_table(spark, base_dir, "store_daily"), state_dir)
    return store_stock_table(spark, state_dir)


def run_quarantine_stream(spark: SparkSession, source: str, out_dir: str, available_now: bool = True,
                          max_files_per_trigger: int | None = None):
    """Validate lines as they arrive; write the failing (line, rule) pairs to ``quarantine``.

    The stream keeps no state: every micro-batch overwrites its own folder, and
    ``quarantined_lines`` drops the repeats of a pair when it reads them.
    """
    checked = feed_ops.broken_rules(feed_stream(spark, source, max_files_per_trigger))
    failing = checked.withColumn("rule", F.explode("broken_rules")).drop("broken_rules")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine", f"batch=b{batch_id:012d}"))

    return _run(failing.writeStream.foreachBatch(publish), os.path.join(out_dir, "_checkpoint"), available_now)


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each quarantined (row_ord, rule) pair once."""
    return (spark.read.schema("row_ord long, rule string").parquet(os.path.join(out_dir, "quarantine"))
            .select("row_ord", "rule").distinct())


def stream_feed_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct (row_ord, rule) pairs quarantined by the streaming validator."""
    out_dir = out_dir or new_work_dir(spark, "feed-quarantine-stream")
    run_quarantine_stream(spark, find_table(spark, base_dir, "store_daily"), out_dir)
    return quarantined_lines(spark, out_dir)
