"""Profiling, validation, de-duplication and arrival reports over the raw feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEED_KEY = ["store_id", "product_id", "date"]
# Longest category text a stored product may carry.
MAX_CATEGORY_LENGTH = 100


def ingest_profile(feed: DataFrame) -> DataFrame:
    """Line count and exact distinct products and stores, in one pass."""
    return feed.agg(F.count(F.lit(1)).alias("n_rows"),
                    F.count_distinct("product_id").alias("n_products"),
                    F.count_distinct("store_id").alias("n_stores"))


def ingest_profile_approx(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact line count with HyperLogLog++ estimates of distinct products and stores.

    Each estimate is a fixed-size sketch merged across partitions, so the cost
    does not grow with the number of distinct ids.
    """
    return feed.agg(F.count(F.lit(1)).alias("n_rows"),
                    F.approx_count_distinct("product_id", rsd).alias("n_products"),
                    F.approx_count_distinct("store_id", rsd).alias("n_stores"))


def validation_rules() -> list[tuple[str, Column]]:
    """Rule name and the condition under which a feed line breaks it."""
    return [
        ("missing_date", F.col("date").isNull()),
        ("missing_store", F.col("store_id").isNull()),
        ("missing_product", F.col("product_id").isNull()),
        ("long_category", F.char_length("category") > MAX_CATEGORY_LENGTH),
        ("negative_units", F.col("units_sold") < 0),
        ("negative_inventory", F.col("inventory_level") < 0),
    ]


def broken_rules(feed: DataFrame) -> DataFrame:
    """Add ``broken_rules``: names of the rules each line breaks (possibly empty)."""
    flags = [F.when(cond, F.lit(name)) for name, cond in validation_rules()]
    return feed.withColumn("broken_rules", F.filter(F.array(*flags), lambda x: x.isNotNull()))


def feed_violations(feed: DataFrame) -> DataFrame:
    """One row per distinct (row_ord, rule) broken; exact repeats report once."""
    return (broken_rules(feed)
            .select("row_ord", F.explode("broken_rules").alias("rule"))
            .distinct())


def feed_dedupe(feed: DataFrame) -> DataFrame:
    """The current line of each (store, product, day): the one with the largest row_ord.

    ``max_by`` over a struct of the line is a partial aggregate: each task keeps
    one candidate per key before the shuffle, so repeats and corrections shrink
    the data early.
    """
    cols = feed.columns
    keyed = feed.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull() & F.col("date").isNotNull())
    latest = keyed.groupBy(*FEED_KEY).agg(F.max_by(F.struct(*cols), F.col("row_ord")).alias("line"))
    return latest.select(*[F.col(f"line.{c}").alias(c) for c in cols])


def product_stock_latest(feed: DataFrame) -> DataFrame:
    """Stock per product summed over each store's latest reported level.

    A store's latest level is its line with the greatest date, ties to the
    largest row_ord.
    """
    rows = feed.where(F.col("date").isNotNull() & F.col("store_id").isNotNull()
                      & F.col("product_id").isNotNull() & F.col("inventory_level").isNotNull())
    per_store = rows.groupBy("store_id", "product_id").agg(
        F.max_by(F.struct("date", "inventory_level"), F.struct("date", "row_ord")).alias("last"))
    return per_store.groupBy("product_id").agg(
        F.sum(F.col("last.inventory_level").cast("long")).cast("long").alias("current_stock"),
        F.count(F.lit(1)).alias("n_stores"),
        F.min("last.date").alias("oldest_date"),
        F.max("last.date").alias("latest_date"))


def late_arrival_report(feed: DataFrame) -> DataFrame:
    """Per business day: lines, lines arriving more than a day late, worst delay."""
    delay = F.datediff(F.to_date("received_at"), F.col("date"))
    return (feed.where(F.col("date").isNotNull())
            .withColumn("_delay", delay)
            .groupBy("date")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(F.col("_delay") > 1).alias("n_late"),
                 F.max("_delay").cast("int").alias("max_delay_days"))
            .withColumn("late_share", F.col("n_late") / F.col("n_lines")))


def feed_forecast_error(feed: DataFrame) -> DataFrame:
    """Accuracy of the feed's own demand forecast per product: MAPE and bias."""
    rows = feed.where(F.col("product_id").isNotNull() & F.col("units_sold").isNotNull()
                      & F.col("demand_forecast").isNotNull())
    u = F.col("units_sold").cast("double")
    f = F.col("demand_forecast")
    ape = F.when(F.col("units_sold") != 0, F.abs(u - f) / F.abs(u) * 100)
    return rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("units_sold") == 0).alias("n_zero"),
        F.avg(ape).alias("mape"),
        F.avg(f - u).alias("bias"))


def current_line_sales(feed: DataFrame) -> DataFrame:
    """Units per (product, day) over current lines only, with the number of stores."""
    return (feed_dedupe(feed)
            .groupBy("product_id", "date")
            .agg(F.coalesce(F.sum(F.col("units_sold").cast("long")), F.lit(0)).cast("long").alias("qty_sold"),
                 F.count_distinct("store_id").alias("n_stores")))


STOCK_COLUMNS = [*FEED_KEY, "row_ord", "units_sold", "inventory_level"]


def store_sell_through(feed: DataFrame, n_days: int = 28) -> DataFrame:
    """Per store and product over the feed's last ``n_days`` days: units sold against units available.

    Uses current lines only (latest correction of each store, product and
    day). ``closing_stock`` is the level on the latest of those days;
    ``sell_through = units_sold / (units_sold + closing_stock)``, null when
    that sum is not positive. The window is anchored to the feed's latest date.
    """
    start = F.date_sub(feed.select(F.max("date")).scalar(), int(n_days) - 1)
    # The date is part of the key, so older lines can go before corrections are resolved.
    recent = feed_dedupe(feed.select(*STOCK_COLUMNS).where(F.col("date") >= start))
    agg = recent.groupBy("store_id", "product_id").agg(
        F.coalesce(F.sum(F.col("units_sold").cast("long")), F.lit(0)).cast("long").alias("units_sold"),
        F.count(F.lit(1)).alias("n_days"),
        F.max_by(F.col("inventory_level"), F.col("date")).alias("closing_stock"))
    available = F.col("units_sold") + F.col("closing_stock")
    return agg.withColumn("sell_through", F.when(available > 0, F.col("units_sold") / available))


def stockout_days(feed: DataFrame) -> DataFrame:
    """Per store and product: days reported, days closing at zero or negative stock, first and last such day.

    Current lines only, so a corrected count replaces the original.
    """
    current = feed_dedupe(feed.select(*FEED_KEY, "row_ord", "inventory_level")).where(F.col("inventory_level").isNotNull())
    out = F.col("inventory_level") <= 0
    return current.groupBy("store_id", "product_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(out).alias("stockout_days"),
        F.min(F.when(out, F.col("date"))).alias("first_stockout"),
        F.max(F.when(out, F.col("date"))).alias("last_stockout"))


def lost_sales_estimate(feed: DataFrame) -> DataFrame:
    """Units a store likely lost on days it closed out of stock, per store and product.

    Current lines with known units and stock only. A day with stock above 0
    is in stock. The expected demand of a stock-out day is the in-stock mean
    of the same store, product and weekday, or of all the pair's in-stock
    days when that weekday has none; ``lost_units`` sums
    ``max(0, expected - units_sold)`` over stock-out days. Pairs without a
    stock-out day are absent; pairs never in stock get null estimates.
    """
    rows = (feed_dedupe(feed.select(*STOCK_COLUMNS))
            .where(F.col("units_sold").isNotNull() & F.col("inventory_level").isNotNull())
            .withColumn("_dow", F.dayofweek("date"))
            .withColumn("_in_stock", F.col("inventory_level") > 0))
    pair = ["store_id", "product_id"]
    in_stock = rows.where(F.col("_in_stock"))
    by_dow = in_stock.groupBy(*pair, "_dow").agg(
        (F.sum("units_sold").cast("double") / F.count(F.lit(1))).alias("_dow_mean"))
    overall = in_stock.groupBy(*pair).agg(
        (F.sum("units_sold").cast("double") / F.count(F.lit(1))).alias("baseline_daily"))
    outs = (rows.where(~F.col("_in_stock"))
            .join(by_dow, [*pair, "_dow"], "left")
            .join(overall, pair, "left")
            .withColumn("_expected", F.coalesce(F.col("_dow_mean"), F.col("baseline_daily"))))
    lost = F.when(F.col("_expected").isNotNull(),
                  F.greatest(F.lit(0.0), F.col("_expected") - F.col("units_sold")))
    return outs.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("stockout_days"),
        F.sum("units_sold").cast("long").alias("units_sold_on_stockout"),
        F.max("baseline_daily").alias("baseline_daily"),
        F.sum(lost).alias("lost_units"))
