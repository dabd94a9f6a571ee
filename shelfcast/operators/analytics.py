"""Stock, sales, trend, seasonality and risk reports over the stored tables.

Each report covers the whole catalogue in one job; an optional ``product_id``
(or ``category``) restricts the output. Dates are anchored to the whole
``daily_demand`` table, computed before any product filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions import MONTH_NAMES_ID, mean_half_even, month_label, ratio_half_even, round_half_even

RISK_LABELS = ["CRITICAL", "WARNING", "OVERSTOCK", "OK"]
# Days of cover are compared with the lead time and with this multiple of it.
WARNING_LEAD_MULTIPLE = 1.5
# Stock above this many days of average sales is overstock.
OVERSTOCK_DAYS = 90
STOCK_COLUMNS = ["product_id", "supplier_id", "name", "category", "current_stock", "avg_daily", "days_of_stock", "lead_time_days"]


def exact_mean(c: Column | str) -> Column:
    """Mean of an integer column as one division of its exact sum; null when empty."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast("double") / F.count(col)


def _for_product(df: DataFrame, product_id: str | None) -> DataFrame:
    return df if product_id is None else df.where(F.col("product_id") == F.lit(product_id))


def latest_sales_date(demand: DataFrame) -> DataFrame:
    """Greatest date over all stored daily sales (null ids included)."""
    return demand.agg(F.max("date").alias("latest_date"))


def current_stock(stock: DataFrame, products: DataFrame, product_id: str | None = None) -> DataFrame:
    """Stock rows of known products with name and category, as stored."""
    joined = _for_product(stock, product_id).join(
        products.select("product_id", "name", "category"), "product_id")
    return joined.select("product_id", "name", "category", "current_stock", "last_updated")


def history_start(demand: DataFrame, n_months: int) -> Column:
    """First day of the trailing window: latest sale date minus ``n_months`` months.

    ``add_months`` clamps the day to the end of a shorter month.
    """
    return F.add_months(demand.select(F.max("date")).scalar(), -int(n_months))


def sales_history(demand: DataFrame, n_months: int = 6, product_id: str | None = None) -> DataFrame:
    """Stored daily sales rows of the trailing ``n_months`` months, per product."""
    start = history_start(demand, n_months)
    rows = demand.where(F.col("product_id").isNotNull() & (F.col("date") >= start))
    return _for_product(rows, product_id).select("sale_id", "product_id", "date", "qty_sold")


def sales_summary(demand: DataFrame, n_months: int = 6, product_id: str | None = None) -> DataFrame:
    """Total units and mean units per sales row over the trailing window."""
    return (sales_history(demand, n_months, product_id)
            .groupBy("product_id")
            .agg(F.sum("qty_sold").cast("long").alias("total_sold"),
                 ratio_half_even(F.sum("qty_sold"), F.count("qty_sold"), 2).alias("avg_daily"))
            .select("product_id", F.lit(int(n_months)).alias("n_months"), "total_sold", "avg_daily"))


def first_supplier(supply: DataFrame, product_id: str | None = None) -> DataFrame:
    """Each product's supplier with the smallest supplier id and its terms.

    ``min`` over a struct led by the (unique) supplier id picks that supplier
    with a partial aggregate, so a product with many suppliers stays cheap.
    """
    rows = _for_product(supply.where(F.col("product_id").isNotNull()), product_id)
    first = rows.groupBy("product_id").agg(
        F.min(F.struct("supplier_id", "lead_time_days", "min_order_qty")).alias("s"))
    return first.select("product_id", "s.supplier_id", "s.lead_time_days", "s.min_order_qty")


def demand_trend(demand: DataFrame, n_months: int = 3, product_id: str | None = None) -> DataFrame:
    """First-half vs second-half mean of recent sales and the latest 7-row average.

    Rows are ordered by date then sale id; the first half holds ``floor(n/2)``
    rows, so an odd row goes to the second half. The window per product holds
    at most the rows of ``n_months`` months, bounded by the calendar.
    """
    rows = sales_history(demand, n_months, product_id)
    by_product = Window.partitionBy("product_id")
    ordered = by_product.orderBy("date", "sale_id")
    pos = (rows.withColumn("_rn", F.row_number().over(ordered))
           .withColumn("_n", F.count(F.lit(1)).over(by_product))
           .withColumn("_half", F.floor(F.col("_n") / 2)))
    parts = {"first": F.col("_rn") <= F.col("_half"), "second": F.col("_rn") > F.col("_half"),
             "ma7": (F.col("_n") >= 7) & (F.col("_rn") > F.col("_n") - 7)}
    agg = pos.groupBy("product_id").agg(*[
        total(F.when(rows_of, F.col("qty_sold"))).alias(f"{name}_{kind}")
        for name, rows_of in parts.items() for kind, total in (("sum", F.sum), ("n", F.count))])
    first, second = (F.col(f"{name}_sum").cast("double") / F.nullif(f"{name}_n", F.lit(0)) for name in ("first", "second"))
    growth = (F.when(first.isNull(), F.lit(None).cast("double")).when(first == 0, F.lit(0.0))
              .otherwise((second - first) / first * 100))
    return agg.select(
        "product_id",
        F.lit(int(n_months)).alias("n_months"),
        round_half_even(growth, 2).alias("growth_rate"),
        ratio_half_even("first_sum", "first_n", 2).alias("avg_first_half"),
        ratio_half_even("second_sum", "second_n", 2).alias("avg_second_half"),
        ratio_half_even("ma7_sum", "ma7_n", 2).alias("ma7_latest"))


def _month_means(demand: DataFrame, group: str) -> DataFrame:
    return (demand.groupBy(group, F.month("date").alias("month"))
            .agg(exact_mean("qty_sold").alias("avg_qty")))


def _seasonal(monthly: DataFrame, group: str) -> DataFrame:
    # At most twelve rows per group reach this window.
    overall = F.avg("avg_qty").over(Window.partitionBy(group))
    return (monthly.withColumn("overall_avg", overall)
            .withColumn("seasonal_index",
                        F.when(F.col("overall_avg") != 0,
                               mean_half_even(F.col("avg_qty") / F.col("overall_avg"), 3))))


def seasonality_index(demand: DataFrame, month_names: Sequence[str] = MONTH_NAMES_ID,
                      product_id: str | None = None) -> DataFrame:
    """Mean sales per calendar month relative to the mean of the product's monthly means."""
    rows = _for_product(demand.where(F.col("product_id").isNotNull()), product_id)
    seasonal = _seasonal(_month_means(rows, "product_id"), "product_id")
    return seasonal.select("product_id", "month", month_label("month", month_names).alias("month_name"),
                           "avg_qty", "seasonal_index", "overall_avg")


def seasonality_peak(demand: DataFrame, month_names: Sequence[str] = MONTH_NAMES_ID,
                     product_id: str | None = None) -> DataFrame:
    """Overall monthly average, peak month and index, and the monthly indexes per product.

    The peak is taken on the rounded index; ties go to the earliest month.
    """
    idx = seasonality_index(demand, month_names, product_id)
    return (idx.groupBy("product_id").agg(
                F.max("overall_avg").alias("overall_avg"),
                F.max_by("month_name", F.struct(F.col("seasonal_index"), -F.col("month"))).alias("peak_month"),
                F.max("seasonal_index").alias("peak_index"),
                F.array_sort(F.collect_list(F.struct(
                    F.col("month").cast("int").alias("month"), "month_name", "seasonal_index"))).alias("by_month"))
            .select("product_id",
                    mean_half_even("overall_avg", 2).alias("overall_avg"),
                    F.when(F.col("overall_avg") != 0, F.col("peak_month")).alias("peak_month"),
                    F.when(F.col("overall_avg") != 0, F.col("peak_index")).alias("peak_index"),
                    "by_month"))


def product_mean_daily(demand: DataFrame) -> DataFrame:
    """All-time mean quantity per sales row of every product, with its exact sum and count."""
    return (demand.where(F.col("product_id").isNotNull())
            .groupBy("product_id").agg(exact_mean("qty_sold").alias("avg_daily"), F.sum("qty_sold").alias("qty_sum"),
                                       F.count("qty_sold").alias("qty_rows")))


def days_of_cover(stock: Column, qty_sum: Column, qty_rows: Column) -> Column:
    """Stock over mean daily sales to 1 dp; the mean counts as 1 without sales, and a mean of 0 gives null."""
    known = F.coalesce(qty_rows, F.lit(0)) > 0
    return ratio_half_even(stock * F.when(known, qty_rows).otherwise(1), F.when(known, qty_sum).otherwise(1), 1)


def _stock_by_supplier(stock: DataFrame, products: DataFrame, supply: DataFrame, demand: DataFrame, category: str | None) -> DataFrame:
    """Known products with stock and a supplier, with their all-time sales and days of cover."""
    prod = products.select("product_id", "name", "category")
    if category is not None:
        prod = prod.where(F.col("category") == F.lit(category))
    pairs = (stock.select("product_id", "current_stock")
             .join(prod, "product_id")
             .join(supply.select("supplier_id", "product_id", "lead_time_days"), "product_id"))
    rated = (pairs.join(product_mean_daily(demand), "product_id", "left")
             .withColumn("avg_daily", F.coalesce(F.col("avg_daily"), F.lit(1.0))))
    return rated.withColumn("days_of_stock", days_of_cover(F.col("current_stock"), F.col("qty_sum"), F.col("qty_rows")))


def days_of_stock(stock: DataFrame, products: DataFrame, supply: DataFrame, demand: DataFrame,
                  category: str | None = None) -> DataFrame:
    """Days of cover per product and supplier at the all-time mean daily sales.

    A product appears once per supplier and not at all without stock or
    supplier. ``avg_daily`` is 1 for a product without sales; the ratio is
    rounded half to even to 1 dp and null when ``avg_daily`` is 0.
    """
    return _stock_by_supplier(stock, products, supply, demand, category).select(*STOCK_COLUMNS)


def risk_label(dos: Column, lead: Column, stock: Column, qty_sum: Column, qty_rows: Column) -> Column:
    """First rule that holds: CRITICAL, WARNING, OVERSTOCK, else OK (all strict).

    Mean daily sales are ``qty_sum / qty_rows``, or 1 without rows. Stock is
    compared with them in whole numbers, so exactly 90 days of it is not too much.
    """
    known = F.coalesce(qty_rows, F.lit(0)) > 0
    total, rows = F.when(known, qty_sum).otherwise(1), F.when(known, qty_rows).otherwise(1)
    return (F.when((total == 0) & (stock < 0), F.lit("CRITICAL"))
            .when(dos < lead, F.lit("CRITICAL"))
            .when(dos < lead * F.lit(WARNING_LEAD_MULTIPLE), F.lit("WARNING"))
            .when(stock * rows > total * F.lit(OVERSTOCK_DAYS), F.lit("OVERSTOCK"))
            .otherwise(F.lit("OK")))


def risk_rows(stock: DataFrame, products: DataFrame, supply: DataFrame, demand: DataFrame,
              category: str | None = None) -> DataFrame:
    """``days_of_stock`` rows with their risk label and its severity (unsorted)."""
    rated = _stock_by_supplier(stock, products, supply, demand, category)
    risk = risk_label(*map(F.col, ("days_of_stock", "lead_time_days", "current_stock", "qty_sum", "qty_rows")))
    severity = F.array_position(F.array(*[F.lit(x) for x in RISK_LABELS]), F.col("risk"))
    return rated.select(*STOCK_COLUMNS, risk.alias("risk")).withColumn("severity", severity)


def risk_ranking(stock: DataFrame, products: DataFrame, supply: DataFrame, demand: DataFrame,
                 category: str | None = None) -> DataFrame:
    """Risk label of every product-supplier pair, most urgent first."""
    return (risk_rows(stock, products, supply, demand, category)
            .orderBy("severity", "product_id", "supplier_id")
            .select("product_id", "supplier_id", "name", "category", "current_stock",
                    "days_of_stock", "lead_time_days", "risk"))


def product_totals(demand: DataFrame) -> DataFrame:
    """Rows and total units per product, best seller first."""
    return (demand.where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("n_days"), F.sum("qty_sold").cast("long").alias("total_sold"))
            .orderBy(F.desc("total_sold"), "product_id"))


def stock_leadtime_report(stock: DataFrame, products: DataFrame, supply: DataFrame) -> DataFrame:
    """Name, stock and lead time of every stocked product and supplier, lowest stock first."""
    return (stock.select("product_id", "current_stock")
            .join(products.select("product_id", "name"), "product_id")
            .join(supply.select("supplier_id", "product_id", "lead_time_days"), "product_id")
            .orderBy("current_stock", "product_id", "supplier_id")
            .select("product_id", "supplier_id", "name", "current_stock", "lead_time_days"))


def context_preview(demand: DataFrame, context: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` earliest sales of each product with their weather and promotion.

    ``row_number() <= k`` lets Spark cut each product to ``k`` rows before the
    shuffle (window group limit), so a product with a long history costs little.
    """
    joined = (demand.where(F.col("product_id").isNotNull())
              .join(context.select("sale_id", "weather_condition", "is_holiday_promo"), "sale_id"))
    first = Window.partitionBy("product_id").orderBy("date", "sale_id")
    return (joined.withColumn("_rn", F.row_number().over(first))
            .where(F.col("_rn") <= int(k))
            .select("product_id", "sale_id", "date", "qty_sold", "weather_condition", "is_holiday_promo"))
