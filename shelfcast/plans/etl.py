"""Feed loading: from the raw store x product x day feed to the inventory tables.

Jobs read ``store_daily`` (and ``category_policy``) from ``base_dir``. Jobs that
write take an output folder; by default a fresh folder inside the session's
shared checkpoint folder.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import etl as ops
from shelfcast.operators import feed as feed_ops
from shelfcast.operators import quality
from shelfcast.session import new_work_dir
from shelfcast.sources import Tables, read_feed
from shelfcast.sources.tables import find_table

STORED_TABLES = ["product_master", "daily_demand", "demand_context", "stock_levels", "supply_terms"]


def _feed(spark: SparkSession, base_dir: str, all_columns: bool = False) -> DataFrame:
    return read_feed(spark, find_table(spark, base_dir, "store_daily"), all_columns)


def feed_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered feed line, typed by a fixed schema, with its delivery position."""
    return read_feed(spark, find_table(spark, base_dir, "store_daily"))


def ingest_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed line count and exact distinct products and stores, in one pass."""
    return feed_ops.ingest_profile(_feed(spark, base_dir))


def ingest_profile_approx(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Feed line count with HyperLogLog estimates of distinct products and stores."""
    return feed_ops.ingest_profile_approx(_feed(spark, base_dir), rsd)


def product_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    """One product record per feed product: first category, mean price, display name."""
    return ops.product_dim(_feed(spark, base_dir))


def daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units sold per product and day over all stores and all delivered lines."""
    return ops.daily_sales(_feed(spark, base_dir))


def inventory_snapshot(spark: SparkSession, base_dir: str, load_time: _dt.datetime | None = None) -> DataFrame:
    """Stock per product summed over the lines of the feed's latest date."""
    return ops.inventory_snapshot(_feed(spark, base_dir), load_time)


def supplier_terms(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """One synthetic supplier per feed product with a repeatable lead time and minimum order."""
    feed = _feed(spark, base_dir)
    return ops.supplier_terms(ops.product_dim(feed), Tables(spark, base_dir).category_policy, seed)


def sales_context(spark: SparkSession, base_dir: str) -> DataFrame:
    """Modal weather, promotion flag, mean prices and first season of each product-day, by sale id."""
    return ops.sales_context(_feed(spark, base_dir))


def surrogate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense 1-based sale ids of the feed's product-days in key order."""
    return ops.surrogate_keys(_feed(spark, base_dir))


def feed_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current line of each store, product and day: repeats collapse, corrections win."""
    return feed_ops.feed_dedupe(_feed(spark, base_dir, all_columns=True))


def product_stock_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock per product summed over each store's latest reported level."""
    return feed_ops.product_stock_latest(_feed(spark, base_dir))


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per business day: lines, lines more than a day late and the worst delay."""
    return feed_ops.late_arrival_report(_feed(spark, base_dir))


def feed_forecast_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """MAPE and bias of the feed's own demand forecast, per product."""
    return feed_ops.feed_forecast_error(_feed(spark, base_dir, all_columns=True))


def store_sell_through(spark: SparkSession, base_dir: str, n_days: int = 28) -> DataFrame:
    """Units sold against units available per store and product over the feed's last n_days days."""
    return feed_ops.store_sell_through(_feed(spark, base_dir, all_columns=True), n_days)


def stockout_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days each store closed at zero or negative stock of a product, with the first and last one."""
    return feed_ops.stockout_days(_feed(spark, base_dir, all_columns=True))


def lost_sales_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units each store likely lost on its stock-out days, from same-weekday in-stock demand."""
    return feed_ops.lost_sales_estimate(_feed(spark, base_dir, all_columns=True))


def feed_validation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine failing feed lines with the rules they break; keep the rest as clean.

    ``out_dir/outcome=quarantine`` holds failing lines with ``broken_rules``,
    ``out_dir/outcome=clean`` the others. Each is written by a pass of its own:
    writing both at once would sort the lines of every task. Returns the distinct (row_ord, rule)
    pairs read back from the quarantine.
    """
    out_dir = out_dir or new_work_dir(spark, "feed-validation")
    checked = feed_ops.broken_rules(_feed(spark, base_dir, all_columns=True))
    fails = F.size("broken_rules") > 0
    for outcome, lines in (("clean", checked.where(~fails)), ("quarantine", checked.where(fails))):
        lines.write.mode("overwrite").parquet(os.path.join(out_dir, f"outcome={outcome}"))
    quarantined = spark.read.parquet(os.path.join(out_dir, "outcome=quarantine"))
    return quarantined.select("row_ord", F.explode("broken_rules").alias("rule")).distinct()


def constraint_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations per table and rule: keys, references, not-null and lengths."""
    t = Tables(spark, base_dir)
    return quality.constraint_check({name: getattr(t, name) for name in STORED_TABLES})


def table_counts(spark: SparkSession, base_dir: str, tables: list[str] | None = None) -> DataFrame:
    """Row count of each stored inventory table."""
    t = Tables(spark, base_dir)
    return quality.table_counts({name: getattr(t, name) for name in (tables or STORED_TABLES)})
