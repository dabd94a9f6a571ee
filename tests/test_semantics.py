"""Hand-derived cases on small invented rows, including odd ones (nulls, ties, zeros)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import analytics, features, feed
from shelfcast.sources.tables import FEED_SCHEMA, SCHEMAS

D0 = dt.date(2024, 1, 1)


def demand_rows(spark, series):
    """daily_demand rows: {product: [qty, ...]} on consecutive days from D0."""
    rows, sale_id = [], 1
    for pid, qtys in series.items():
        for i, q in enumerate(qtys):
            rows.append((sale_id, pid, D0 + dt.timedelta(days=i), q))
            sale_id += 1
    return spark.createDataFrame(rows, SCHEMAS["daily_demand"])


def feed_rows(spark, lines):
    """Feed lines from dicts; missing columns are null. Made-up values for the tests."""
    cols = [f.name for f in FEED_SCHEMA.fields]
    out = []
    for i, line in enumerate(lines, start=1):
        base = {"row_ord": i, "date": D0, "store_id": "S1", "product_id": "P1",
                "received_at": dt.datetime(2024, 1, 2)}
        base.update(line)
        out.append(tuple(base.get(c) for c in cols))
    return spark.createDataFrame(out, FEED_SCHEMA)


@pytest.mark.parametrize("qtys, first, second, growth, ma7", [
    ([10, 20, 30, 40, 50], 15.0, 40.0, 166.67, None),
    (list(range(1, 9)), 2.5, 6.5, 160.0, 5.0),
    ([0, 0, 5, 5], 0.0, 5.0, 0.0, None),
    ([7], None, 7.0, None, None),
])
def test_demand_trend_halves(spark, qtys, first, second, growth, ma7):
    row = analytics.demand_trend(demand_rows(spark, {"P1": qtys}), n_months=3).first()
    assert (row.avg_first_half, row.avg_second_half, row.growth_rate, row.ma7_latest) == (first, second, growth, ma7)


def test_seasonality_uses_mean_of_monthly_means(spark):
    rows = [(1, "P1", dt.date(2024, 1, d), 10) for d in (1, 2, 3)] + [(4, "P1", dt.date(2024, 5, 1), 30)]
    demand = spark.createDataFrame(rows, SCHEMAS["daily_demand"])
    idx = {r.month: r.seasonal_index for r in analytics.seasonality_index(demand).collect()}
    assert idx == {1: 0.5, 5: 1.5}
    peak = analytics.seasonality_peak(demand).first()
    assert (peak.overall_avg, peak.peak_month, peak.peak_index) == (20.0, "Mei", 1.5)
    assert [m.month for m in peak.by_month] == [1, 5]


def test_seasonality_tie_goes_to_earliest_month_and_zero_sales_have_no_peak(spark):
    rows = [(1, "P1", dt.date(2024, 2, 1), 20), (2, "P1", dt.date(2024, 8, 1), 20),
            (3, "P2", dt.date(2024, 3, 1), 0), (4, "P2", dt.date(2024, 4, 1), 0)]
    peaks = {r.product_id: r for r in analytics.seasonality_peak(
        spark.createDataFrame(rows, SCHEMAS["daily_demand"])).collect()}
    assert (peaks["P1"].peak_month, peaks["P1"].peak_index) == ("Feb", 1.0)
    assert (peaks["P2"].peak_month, peaks["P2"].peak_index, peaks["P2"].overall_avg) == (None, None, 0.0)


@pytest.mark.parametrize("stock, daily, dos, risk", [
    (99, [10], 9.9, "CRITICAL"),
    (100, [10], 10.0, "WARNING"),
    (249, [25], 10.0, "WARNING"),
    (150, [10], 15.0, "OK"),
    (900, [10], 90.0, "OK"),
    (901, [10], 90.1, "OVERSTOCK"),
    (5, [], 5.0, "CRITICAL"),
    (5, [0], None, "OVERSTOCK"),
    (0, [0], None, "OK"),
    (-3, [0], None, "CRITICAL"),
])
def test_risk_thresholds(spark, stock, daily, dos, risk):
    products = spark.createDataFrame([("P1", "Item", "Toys", None)], SCHEMAS["product_master"])
    stocks = spark.createDataFrame([("P1", stock, None)], SCHEMAS["stock_levels"])
    supply = spark.createDataFrame([(1, "P1", 10, 5)], SCHEMAS["supply_terms"])
    demand = demand_rows(spark, {"P1": daily})
    row = analytics.risk_ranking(stocks, products, supply, demand).first()
    assert (row.days_of_stock, row.risk) == (dos, risk)


def test_risk_category_filter_equals_filtered_full_result(spark, sf_dir):
    from shelfcast.sources import Tables
    t = Tables(spark, sf_dir)
    full = analytics.risk_ranking(t.stock_levels, t.product_master, t.supply_terms, t.daily_demand)
    toys = analytics.risk_ranking(t.stock_levels, t.product_master, t.supply_terms, t.daily_demand, "Toys")
    assert toys.collect() == full.where(F.col("category") == "Toys").collect()
    empty = analytics.risk_ranking(t.stock_levels, t.product_master, t.supply_terms, t.daily_demand, "")
    assert empty.count() == 0


def _feature_base(spark, qtys):
    rows = [(i + 1, "P1", D0 + dt.timedelta(days=i), q, "Sunny", False, 10.0, "Toys") for i, q in enumerate(qtys)]
    return spark.createDataFrame(rows, "sale_id long, product_id string, date date, qty_sold long, "
                                       "weather_condition string, is_holiday_promo boolean, "
                                       "price_at_sale double, category string")


def test_lags_and_rolling_values(spark):
    out = {r.sale_id: r for r in features.with_rolling(features.with_lags(_feature_base(spark, range(1, 31)))).collect()}
    assert (out[7].lag_1_week, out[7].lag_4_week, out[7].rolling_avg_4w) == (None, None, None)
    assert (out[8].lag_1_week, out[8].lag_4_week, out[8].rolling_avg_4w) == (1.0, None, 4.0)
    assert round(out[8].rolling_std_4w, 4) == 2.1602
    assert (out[29].lag_1_week, out[29].lag_4_week, out[29].rolling_avg_4w) == (22.0, 1.0, 14.5)
    assert round(out[29].rolling_std_4w, 4) == 8.2260
    assert (out[30].lag_1_week, out[30].lag_4_week, out[30].rolling_avg_4w) == (23.0, 2.0, 15.5)


def test_rolling_values_never_see_their_own_row(spark):
    qtys = list(range(1, 31))
    before = {r.sale_id: r for r in features.with_rolling(_feature_base(spark, qtys)).collect()}
    qtys[29] = 999_999
    after = {r.sale_id: r for r in features.with_rolling(_feature_base(spark, qtys)).collect()}
    assert (before[30].rolling_avg_4w, before[30].rolling_std_4w) == (after[30].rolling_avg_4w, after[30].rolling_std_4w)


def test_feature_matrix_drops_each_products_first_28_rows(spark):
    base = _feature_base(spark, range(1, 61))
    assert features.feature_matrix(base).count() == 60 - 28


def test_iso_week_numbers(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 1),), (dt.date(2021, 1, 1),), (dt.date(2024, 12, 30),)], "date date")
    assert [r.week_of_year for r in features.with_calendar(df).collect()] == [52, 53, 1]


def test_label_codes_sort_by_code_point_and_null_reads_unknown(spark):
    rows = [(1, "P1", D0, 1, w, False, 1.0, c) for w, c in
            [("Sunny", "Toys"), (None, "Toys"), ("sunny", None), ("Cloudy", "Electronics")]]
    base = spark.createDataFrame(rows, "sale_id long, product_id string, date date, qty_sold long, "
                                       "weather_condition string, is_holiday_promo boolean, "
                                       "price_at_sale double, category string")
    codes = {(r.column_name, r.label): r.code for r in features.encoder_mapping(base).collect()}
    assert codes == {("weather_condition", "Cloudy"): 0, ("weather_condition", "Sunny"): 1,
                     ("weather_condition", "sunny"): 2, ("weather_condition", "unknown"): 3,
                     ("category", "Electronics"): 0, ("category", "Toys"): 1, ("category", "unknown"): 2}


def test_dedupe_is_idempotent_and_keeps_latest_correction(spark):
    lines = feed_rows(spark, [{"units_sold": 5}, {"units_sold": 7}, {"store_id": None, "units_sold": 1}])
    once = feed.feed_dedupe(lines)
    assert [r.units_sold for r in once.collect()] == [7]
    assert sorted(once.collect()) == sorted(feed.feed_dedupe(once).collect())


def test_lost_sales_for_a_pair_never_in_stock_is_unknown(spark):
    lines = feed_rows(spark, [
        {"date": D0, "units_sold": 0, "inventory_level": 0},
        {"date": D0 + dt.timedelta(days=1), "units_sold": 1, "inventory_level": -2},
        {"store_id": "S2", "date": D0, "units_sold": 4, "inventory_level": 5},
        {"store_id": "S2", "date": D0 + dt.timedelta(days=7), "units_sold": 1, "inventory_level": 0},
    ])
    rows = {r.store_id: r for r in feed.lost_sales_estimate(lines).collect()}
    assert (rows["S1"].stockout_days, rows["S1"].baseline_daily, rows["S1"].lost_units) == (2, None, None)
    assert (rows["S2"].stockout_days, rows["S2"].baseline_daily, rows["S2"].lost_units) == (1, 4.0, 3.0)
