"""Suppliers in practice: lead times measured from deliveries, and a replay of the reorder policy."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import mean_half_even, ratio_half_even
from shelfcast.operators import analytics as an
from shelfcast.operators.planning import DEFAULT_Z


def measured_supply_terms(supply: DataFrame, receipts: DataFrame) -> DataFrame:
    """Supplier terms with the mean lead time of actual deliveries, and how much it varies.

    A delivery has a supplier, an order date and a receipt date that is not
    before it. Its mean days are rounded half to even. Suppliers without
    deliveries keep their stored lead time. Deliveries are added up per supplier
    before they meet the terms, so a busy supplier costs no more than others.
    """
    days = F.datediff("received_on", "ordered_on")
    deliveries = receipts.where(F.col("supplier_id").isNotNull() & (days >= 0)).groupBy("supplier_id").agg(
        F.count("*").alias("n"), ratio_half_even(F.sum(days), F.count("*"), 0).cast("int").alias("mean_days"),
        F.stddev_samp(days).alias("lead_time_std"))
    return supply.join(deliveries, "supplier_id", "left").select(
        "supplier_id", "product_id", F.coalesce("mean_days", "lead_time_days").alias("lead_time_days"), "min_order_qty",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_deliveries"), "lead_time_std")


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, inside a fold."""
    return F.transform(F.array(value), then)[0]


def _next_day(state: Column, demand: Column) -> Column:
    """One day of a store room: orders arrive, customers buy, and what is missing up to the target is ordered.

    ``orders`` lists what was ordered on each day so far, so today's arrivals
    stand ``wait`` days back in it.
    """
    today = F.size(state["orders"])
    arrived = F.coalesce(F.get(state["orders"], today - F.col("wait")), F.lit(0))

    def serve(arrived: Column) -> Column:
        stock = state["stock"] + arrived
        return F.struct((stock - F.least(stock, demand)).alias("stock"), F.least(stock, demand).alias("served"),
                        (state["open"] - arrived).alias("open"))

    def order(after: Column) -> Column:
        need = F.col("target_stock") - after["stock"] - after["open"]
        return _with(F.when(need > 0, F.greatest(need, F.col("min_order"))).otherwise(0), lambda quantity: F.struct(
            after["stock"].alias("stock"), (after["open"] + quantity).alias("open"),
            F.concat(state["orders"], F.array(quantity)).alias("orders"),
            (state["served"] + after["served"]).alias("served"),
            (state["stockout_days"] + (after["served"] < demand).cast("long")).alias("stockout_days")))

    return _with(_with(arrived, serve), order)


def replenishment_backtest(demand: DataFrame, supply: DataFrame, n_months: int = 6, z: float = DEFAULT_Z) -> DataFrame:
    """What share of the last ``n_months`` of demand the reorder policy would have served, per product.

    The policy is set from the ``n_months`` before: stock is kept at mean daily
    sales over the lead time plus safety stock. Then every calendar day is played
    in turn, from a full store room with nothing on order. Days are folded inside
    each product's row, which holds one number for each day of the period.
    """
    # Two dates; as literals they reach the Parquet scan.
    end, start = demand.agg(F.max("date"), F.add_months(F.max("date"), -int(n_months))).first()
    known = demand.where(F.col("product_id").isNotNull())
    history = an.sales_history(demand.where(F.col("date") <= F.lit(start).cast("date")), n_months)
    before = history.groupBy("product_id").agg(an.exact_mean("qty_sold").alias("mean"),
                                               F.stddev_samp(F.col("qty_sold").cast("double")).alias("std"))
    level = F.col("mean") * F.col("lead_time_days") + F.coalesce(F.lit(float(z)) * F.col("std") * F.sqrt("lead_time_days"), F.lit(0.0))
    policy = before.join(an.first_supplier(supply), "product_id").select(
        "product_id", "lead_time_days", F.greatest(mean_half_even(level, 0).cast("long"), F.lit(0)).alias("target_stock"),
        F.greatest("lead_time_days", F.lit(1)).alias("wait"), F.coalesce("min_order_qty", F.lit(1)).cast("long").alias("min_order"))
    sold = known.where(F.col("date") > F.lit(start).cast("date")).groupBy("product_id", F.datediff("date", F.lit(start).cast("date")).alias("day")).agg(
        F.greatest(F.sum("qty_sold"), F.lit(0)).cast("long").alias("qty"))
    sold = sold.groupBy("product_id").agg(F.map_from_entries(F.collect_list(F.struct("day", "qty"))).alias("by_day"))
    calendar = F.array(*[F.lit(d + 1) for d in range((end - start).days if end else 0)]).cast("array<int>")
    daily = F.transform(calendar, lambda day: F.coalesce(F.try_element_at("by_day", day), F.lit(0).cast("long")))
    nothing = F.lit(0).cast("long")
    opening = F.struct(F.col("target_stock").alias("stock"), nothing.alias("open"), F.array().cast("array<long>").alias("orders"),
                       nothing.alias("served"), nothing.alias("stockout_days"))
    played = policy.join(sold, "product_id", "left").withColumn("daily", daily).withColumn("last", F.aggregate("daily", opening, _next_day))

    def total(values: Column | str) -> Column:
        return F.aggregate(values, nothing, lambda a, b: a + b)

    return played.select("product_id", "lead_time_days", "target_stock", total("daily").alias("demand"), "last.served", "last.orders",
                         "last.stockout_days", F.col("last.stock").alias("end_stock")).select(
        "product_id", "lead_time_days", "target_stock", "demand", "served", (F.col("demand") - F.col("served")).alias("lost"),
        F.size(F.filter("orders", lambda q: q > 0)).cast("long").alias("n_orders"), total("orders").alias("ordered"),
        "stockout_days", "end_stock", (F.col("served") / F.nullif("demand", nothing)).alias("service_level"))
