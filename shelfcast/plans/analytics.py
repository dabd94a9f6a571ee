"""Inventory and demand reports read from the stored tables in ``base_dir``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions import MONTH_NAMES_ID
from shelfcast.operators import analytics as ops
from shelfcast.sources import Tables


def latest_sales_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest date in the stored daily sales, whatever the product (one row)."""
    return ops.latest_sales_date(Tables(spark, base_dir).daily_demand)


def current_stock(spark: SparkSession, base_dir: str, product_id: str | None = None) -> DataFrame:
    """Stored stock of every known product with its name and category."""
    t = Tables(spark, base_dir)
    return ops.current_stock(t.stock_levels, t.product_master, product_id)


def sales_history(spark: SparkSession, base_dir: str, n_months: int = 6,
                  product_id: str | None = None) -> DataFrame:
    """Daily sales rows of the trailing n_months up to the latest sale date, per product."""
    return ops.sales_history(Tables(spark, base_dir).daily_demand, n_months, product_id)


def sales_summary(spark: SparkSession, base_dir: str, n_months: int = 6,
                  product_id: str | None = None) -> DataFrame:
    """Total units and mean units per sales row over the trailing n_months, per product."""
    return ops.sales_summary(Tables(spark, base_dir).daily_demand, n_months, product_id)


def supplier_leadtime(spark: SparkSession, base_dir: str, product_id: str | None = None) -> DataFrame:
    """Lead time and minimum order of each product's supplier with the smallest id."""
    return ops.first_supplier(Tables(spark, base_dir).supply_terms, product_id)


def demand_trend(spark: SparkSession, base_dir: str, n_months: int = 3,
                 product_id: str | None = None) -> DataFrame:
    """First- vs second-half mean of recent sales, growth and the latest 7-row average, per product."""
    return ops.demand_trend(Tables(spark, base_dir).daily_demand, n_months, product_id)


def seasonality_index(spark: SparkSession, base_dir: str, month_names: Sequence[str] = MONTH_NAMES_ID,
                      product_id: str | None = None) -> DataFrame:
    """Per product and calendar month: mean sales over the mean of the monthly means."""
    return ops.seasonality_index(Tables(spark, base_dir).daily_demand, month_names, product_id).drop("overall_avg")


def seasonality_peak(spark: SparkSession, base_dir: str, month_names: Sequence[str] = MONTH_NAMES_ID,
                     product_id: str | None = None) -> DataFrame:
    """Overall monthly average, peak month and index, and the monthly indexes, per product."""
    return ops.seasonality_peak(Tables(spark, base_dir).daily_demand, month_names, product_id)


def days_of_stock(spark: SparkSession, base_dir: str, category: str | None = None) -> DataFrame:
    """Days of cover at all-time mean daily sales, per product and supplier; optional category."""
    t = Tables(spark, base_dir)
    return ops.days_of_stock(t.stock_levels, t.product_master, t.supply_terms, t.daily_demand, category)


def risk_ranking(spark: SparkSession, base_dir: str, category: str | None = None) -> DataFrame:
    """CRITICAL / WARNING / OVERSTOCK / OK per product and supplier, most urgent first."""
    t = Tables(spark, base_dir)
    return ops.risk_ranking(t.stock_levels, t.product_master, t.supply_terms, t.daily_demand, category)


def product_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales rows and total units per product, best seller first."""
    return ops.product_totals(Tables(spark, base_dir).daily_demand)


def stock_leadtime_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name, stock and supplier lead time of every stocked product, lowest stock first."""
    t = Tables(spark, base_dir)
    return ops.stock_leadtime_report(t.stock_levels, t.product_master, t.supply_terms)


def context_preview(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k earliest sales of each product with their weather and promotion."""
    t = Tables(spark, base_dir)
    return ops.context_preview(t.daily_demand, t.demand_context, k)
