"""Brute-force checks of the exact rounding helpers against Decimal and NumPy."""

import random
from decimal import ROUND_HALF_EVEN, Decimal
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from shelfcast.functions import mean_cents_half_even, ratio_half_even, round_half_even
from shelfcast.operators.analytics import days_of_cover, risk_label, seasonality_index, seasonality_peak


def test_mean_of_cents_matches_decimal_half_even(spark):
    rng = random.Random(5)
    rows = []
    for g in range(3000):
        n = rng.randint(1, 6)
        # Small ranges make exact half-cent ties common; negatives included.
        for _ in range(n):
            rows.append((g, rng.randint(-250, 250)))
    df = spark.createDataFrame(rows, "g int, c long")
    got = {r.g: r.m for r in df.groupBy("g").agg(
        mean_cents_half_even(F.sum("c"), F.count("c")).alias("m")).collect()}
    groups = {}
    for g, c in rows:
        groups.setdefault(g, []).append(c)
    for g, cs in groups.items():
        want = (Decimal(sum(cs)) / Decimal(len(cs)) / 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)
        assert got[g] == want, (g, cs)


def test_double_rounding_matches_numpy(spark):
    rng = np.random.default_rng(9)
    values = np.concatenate([rng.integers(-100000, 100000, 2000) / 1000.0,
                             np.array([0.125, 0.545, 1.015, 2.675, -0.125, 2.5, 3.5])])
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = [r.r for r in df.select(round_half_even("v", 2).alias("r")).collect()]
    assert got == [float(np.round(v, 2)) for v in values]


def test_ratio_matches_decimal_half_even(spark):
    rng = random.Random(9)
    rows = [(rng.randint(-900, 900), rng.choice([1, 3, 8, 40, 200, -16, 0])) for _ in range(2000)]
    got = spark.createDataFrame(rows, "a long, b long").select("a", "b", ratio_half_even("a", "b", 2).alias("r")).collect()
    for r in got:
        want = None if r.b == 0 else float((Decimal(r.a) / Decimal(r.b)).quantize(Decimal("0.01"), ROUND_HALF_EVEN))
        assert r.r == want, r


def test_ties_of_days_of_cover(spark):
    rows = [(33, 12, 11, 1), (233, 20, 3, 35), (10, None, None, 1), (5, 0, 4, 1)]
    cover = days_of_cover(F.col("stock"), F.col("total"), F.col("n"))
    got = spark.createDataFrame(rows, "stock long, total long, n long, lead int").select(
        cover.alias("days"), risk_label(cover, F.col("lead"), F.col("stock"), F.col("total"), F.col("n")).alias("risk")).collect()
    assert [r.days for r in got] == [30.2, 35.0, 10.0, None] and got[1].risk == "WARNING"


def test_exactly_ninety_days_of_stock_is_not_too_much(spark):
    rows = [(126, 7, 5), (127, 7, 5), (90, None, None), (91, None, None), (5, 0, 3)]
    risk = risk_label(F.lit(1000.0), F.lit(3), F.col("stock"), F.col("total"), F.col("n"))
    got = spark.createDataFrame(rows, "stock long, total long, n long").select(risk.alias("risk")).collect()
    assert [r.risk for r in got] == ["OK", "OVERSTOCK", "OK", "OVERSTOCK", "OVERSTOCK"]


def half_even(value: Fraction, digits: int) -> float:
    return round(value * 10**digits) / 10**digits  # Python rounds fractions half to even


def test_seasonal_ties_match_fractions(spark):
    rng = random.Random(4)
    means = {"a": {1: (1, 20), 2: (16, 20)}, "b": {1: (7, 20), 2: (25, 20)}}  # 0.05 and 0.80, 0.35 and 1.25
    for i in range(400):
        means[f"p{i}"] = {m: (rng.randint(0, 60), rng.choice([1, 2, 4, 5, 8, 20])) for m in rng.sample(range(1, 13), rng.randint(1, 5))}
    rows = [(p, m, total if k == 0 else 0) for p, months in means.items() for m, (total, n) in months.items() for k in range(n)]
    demand = spark.createDataFrame(rows, "product_id string, m int, qty_sold long").select(
        "product_id", F.make_date(F.lit(2024), "m", F.lit(5)).alias("date"), "qty_sold")
    index = {(r.product_id, r.month): r.seasonal_index for r in seasonality_index(demand).collect()}
    peaks = {r.product_id: r for r in seasonality_peak(demand).collect()}
    for p, months in means.items():
        exact = {m: Fraction(total, n) for m, (total, n) in months.items()}
        overall = sum(exact.values()) / len(exact)
        assert peaks[p].overall_avg == half_even(overall, 2)
        for m, mean in exact.items():
            assert index[p, m] == (half_even(mean / overall, 3) if overall else None)
    assert peaks["a"].overall_avg == 0.42 and index["b", 1] == 0.438
