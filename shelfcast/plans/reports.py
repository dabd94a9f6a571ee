"""Category reports and replenishment planning over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import analytics as an
from shelfcast.operators import categories as cats
from shelfcast.operators import features as feats
from shelfcast.operators import change_points, planning
from shelfcast.sources import Tables


def category_risk_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product-supplier pairs and products per category and risk label."""
    t = Tables(spark, base_dir)
    return cats.category_risk_summary(an.risk_rows(t.stock_levels, t.product_master, t.supply_terms, t.daily_demand))


def promo_uplift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean daily units on promotion days against other days, per category."""
    t = Tables(spark, base_dir)
    return cats.promo_uplift(t.daily_demand, t.demand_context, t.product_master)


def weather_demand_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean daily units per category and weather relative to the category mean."""
    t = Tables(spark, base_dir)
    return cats.weather_demand_profile(feats.feature_base(t.daily_demand, t.demand_context, t.product_master))


def competitor_price_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean own-minus-competitor price and share of days priced above, per product."""
    t = Tables(spark, base_dir)
    return cats.competitor_price_gap(t.daily_demand, t.demand_context)


def seasonality_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category and calendar month: mean units over the mean of monthly means."""
    t = Tables(spark, base_dir)
    return cats.seasonality_by_category(t.daily_demand, t.product_master)


def top_products_by_category(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k best-selling products of each category."""
    t = Tables(spark, base_dir)
    return cats.top_products_by_category(t.daily_demand, t.product_master, k)


def category_month_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units per category and month with category subtotals and a grand total."""
    t = Tables(spark, base_dir)
    return cats.category_month_rollup(t.daily_demand, t.product_master)


def month_over_month_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly units per product and the change from the preceding month."""
    return cats.month_over_month_growth(Tables(spark, base_dir).daily_demand)


def demand_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily units per product."""
    return cats.demand_quantiles_approx(Tables(spark, base_dir).daily_demand)


def cold_start_forecast(spark: SparkSession, base_dir: str, min_rows: int = 28) -> DataFrame:
    """Daily demand estimate: own recent mean, or the category mean for short histories."""
    t = Tables(spark, base_dir)
    return planning.cold_start_forecast(t.daily_demand, t.product_master, min_rows)


def safety_stock(spark: SparkSession, base_dir: str, n_months: int = 6, z: float = planning.DEFAULT_Z) -> DataFrame:
    """Safety stock from recent demand variability and the supplier lead time, per product."""
    t = Tables(spark, base_dir)
    return planning.safety_stock(t.daily_demand, t.supply_terms, n_months, z)


def reorder_quantity(spark: SparkSession, base_dir: str, n_months: int = 6,
                     z: float = planning.DEFAULT_Z) -> DataFrame:
    """Suggested order: lead-time demand plus safety stock minus stock, at least the minimum."""
    t = Tables(spark, base_dir)
    return planning.reorder_quantity(t.daily_demand, t.supply_terms, t.stock_levels, n_months, z)


def catalogue_health_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock, recent sales, trend, seasonal peak and risk of every catalogue product."""
    t = Tables(spark, base_dir)
    return planning.catalogue_health(t.product_master, t.stock_levels, t.supply_terms, t.daily_demand)


def demand_change_points(spark: SparkSession, base_dir: str, min_days: int = 7) -> DataFrame:
    """Dates on which each product's demand level changed, and by how much."""
    return change_points.demand_change_points(Tables(spark, base_dir).daily_demand, min_days)


def purchase_budget_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """All needed purchases in order of urgency, with their running cost."""
    t = Tables(spark, base_dir)
    return planning.purchase_budget_plan(t.product_master, t.stock_levels, t.supply_terms, t.daily_demand)
