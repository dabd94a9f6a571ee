"""Category-level demand reports: promotions, weather, prices, seasonality, rankings.

A null category is a group of its own; categories compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.analytics import _month_means, _seasonal, exact_mean

UNKNOWN_WEATHER = "unknown"


def _sales_with_category(demand: DataFrame, products: DataFrame) -> DataFrame:
    return demand.join(products.select("product_id", "category"), "product_id")


def category_risk_summary(risk: DataFrame) -> DataFrame:
    """Pairs and distinct products per (category, risk label) of the risk rows."""
    return risk.groupBy("category", "risk").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.count_distinct("product_id").alias("n_products"))


def promo_uplift(demand: DataFrame, context: DataFrame, products: DataFrame) -> DataFrame:
    """Mean daily units on promotion days against other days, per category."""
    rows = _sales_with_category(demand.join(context.select("sale_id", "is_holiday_promo"), "sale_id"), products)
    promo = F.col("is_holiday_promo")
    agg = rows.groupBy("category").agg(
        F.count_if(promo).alias("n_promo"),
        F.count_if(~promo).alias("n_regular"),
        exact_mean(F.when(promo, F.col("qty_sold"))).alias("promo_avg"),
        exact_mean(F.when(~promo, F.col("qty_sold"))).alias("regular_avg"))
    uplift = F.when(F.col("regular_avg") != 0,
                    (F.col("promo_avg") - F.col("regular_avg")) / F.col("regular_avg") * 100)
    return agg.withColumn("uplift_pct", uplift)


def weather_demand_profile(base: DataFrame) -> DataFrame:
    """Mean daily units per (category, weather) relative to the category's overall mean.

    Aggregates to (category, weather) first; the category totals then come
    from a window over those few rows.
    """
    weather = F.coalesce(F.col("weather_condition"), F.lit(UNKNOWN_WEATHER))
    agg = (base.withColumn("weather", weather)
           .groupBy("category", "weather")
           .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("qty_sold").alias("_sum")))
    by_cat = Window.partitionBy("category")
    cat_mean = F.sum("_sum").over(by_cat).cast("double") / F.sum("n_rows").over(by_cat)
    return (agg.withColumn("avg_qty", F.col("_sum").cast("double") / F.col("n_rows"))
            .withColumn("_cat_mean", cat_mean)
            .withColumn("weather_index", F.when(F.col("_cat_mean") != 0, F.col("avg_qty") / F.col("_cat_mean")))
            .select("category", "weather", "n_rows", "avg_qty", "weather_index"))


def competitor_price_gap(demand: DataFrame, context: DataFrame) -> DataFrame:
    """Mean own-minus-competitor price and the share of days priced above, per product.

    Prices are decimals, so the gap is summed exactly before one division.
    """
    rows = (demand.where(F.col("product_id").isNotNull())
            .join(context.select("sale_id", "price_at_sale", "competitor_pricing"), "sale_id")
            .where(F.col("price_at_sale").isNotNull() & F.col("competitor_pricing").isNotNull()))
    gap = F.col("price_at_sale") - F.col("competitor_pricing")
    return rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        (F.sum(gap).cast("double") / F.count(F.lit(1))).alias("avg_gap"),
        (F.count_if(F.col("price_at_sale") > F.col("competitor_pricing")) / F.count(F.lit(1))).alias("share_above"))


def seasonality_by_category(demand: DataFrame, products: DataFrame) -> DataFrame:
    """Per category and calendar month: mean units relative to the mean of monthly means."""
    monthly = _month_means(_sales_with_category(demand, products), "category")
    return _seasonal(monthly, "category").select("category", "month", "avg_qty", "overall_avg", "seasonal_index")


def top_products_by_category(demand: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products per category, ties to the smaller product id.

    Products are totalled first; ``row_number() <= k`` then lets Spark keep
    only ``k`` rows per category in each task before the shuffle.
    """
    totals = (_sales_with_category(demand, products)
              .groupBy("category", "product_id")
              .agg(F.sum("qty_sold").cast("long").alias("total_sold")))
    rank = F.row_number().over(Window.partitionBy("category").orderBy(F.desc("total_sold"), "product_id"))
    return (totals.withColumn("sales_rank", rank).where(F.col("sales_rank") <= int(k))
            .select("category", F.col("sales_rank").cast("int").alias("sales_rank"), "product_id", "total_sold"))


def category_month_rollup(demand: DataFrame, products: DataFrame) -> DataFrame:
    """Units per (category, month) with category subtotals and a grand total.

    One ROLLUP aggregate; ``grouping_id`` tells a null category from a total.
    """
    rows = _sales_with_category(demand, products).withColumn("month", F.trunc("date", "month"))
    agg = rows.rollup("category", "month").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("n_rows"),
        F.sum("qty_sold").cast("long").alias("total_sold"))
    grain = F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 1, "category").otherwise("all")
    return agg.select(grain.alias("grain"), "category", "month", "n_rows", "total_sold")


def month_over_month_growth(demand: DataFrame) -> DataFrame:
    """Monthly units per product and the change from the preceding calendar month.

    A product has one row per month here, so the window per product is
    bounded by the calendar.
    """
    monthly = (demand.where(F.col("product_id").isNotNull())
               .groupBy("product_id", F.trunc("date", "month").alias("month"))
               .agg(F.sum("qty_sold").cast("long").alias("total_qty")))
    w = Window.partitionBy("product_id").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_total = F.when(prev_month == F.add_months("month", -1), F.lag("total_qty").over(w))
    growth = F.when(F.col("prev_total") != 0,
                    (F.col("total_qty") - F.col("prev_total")) / F.col("prev_total") * 100)
    return (monthly.withColumn("prev_total", prev_total.cast("long"))
            .withColumn("growth_pct", growth.cast("double")))


def demand_quantiles_approx(demand: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of daily units per product, within half a rank.

    Rows are first counted per product and quantity, so the window runs over a
    product's distinct quantities. Each quantile is the quantity whose rank is
    nearest to ``p * n_rows``, the smaller one if two are equally near.
    """
    counts = (demand.where(F.col("product_id").isNotNull())
              .groupBy("product_id", "qty_sold").agg(F.count(F.lit(1)).alias("_n")))
    by_product = Window.partitionBy("product_id")
    ranked = counts.withColumns({
        "_last": F.sum("_n").over(by_product.orderBy("qty_sold").rowsBetween(Window.unboundedPreceding, 0)),
        "_total": F.sum("_n").over(by_product)})

    def nearest(percent: int):
        wanted = F.col("_total") * percent
        below, above = (F.col("_last") - F.col("_n") + 1) * 100 - wanted, wanted - F.col("_last") * 100
        return F.min_by("qty_sold", F.struct(F.greatest(below, above, F.lit(0)), F.col("qty_sold")))

    return ranked.groupBy("product_id").agg(
        F.sum("_n").alias("n_rows"), nearest(50).alias("q50"), nearest(90).alias("q90"), nearest(99).alias("q99"))


__all__ = [
    "category_month_rollup", "category_risk_summary", "competitor_price_gap", "demand_quantiles_approx",
    "month_over_month_growth", "promo_uplift", "seasonality_by_category",
    "top_products_by_category", "weather_demand_profile",
]
