"""Back-fill of missing sales context from the raw feed.

Stored daily sales rows whose ``sale_id`` has no context row get one, built
from the feed lines of the same product and day exactly as a full load builds
context. New rows are appended; existing rows are never rewritten, and a
rerun appends nothing because the appended ids are no longer missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import etl as ops
from shelfcast.sources.tables import SCHEMAS


def missing_context(demand: DataFrame, context: DataFrame, feed: DataFrame) -> DataFrame:
    """Context rows for stored sales that lack one and have matching feed lines.

    Only the feed lines of a missing product-day are aggregated.
    """
    missing = (demand.where(F.col("product_id").isNotNull())
               .join(context.select("sale_id"), "sale_id", "left_anti")
               .select("sale_id", "product_id", "date"))
    lines = feed.join(missing.select("product_id", "date"), ["product_id", "date"], "left_semi")
    days = ops.product_day_rollup(lines).drop("qty_sold")
    return missing.join(days, ["product_id", "date"]).select(*ops.CONTEXT_COLUMNS)


def append_missing_context(spark: SparkSession, demand: DataFrame, feed: DataFrame, context_path: str) -> DataFrame:
    """Append the missing context rows to the Parquet table at ``context_path``.

    Returns the appended rows. They are checkpointed before the append, so
    the returned frame does not re-read the table it has just changed.
    """
    context = spark.read.schema(SCHEMAS["demand_context"]).parquet(context_path)
    new_rows = missing_context(demand, context, feed).checkpoint()
    new_rows.write.mode("append").parquet(context_path)
    return new_rows
