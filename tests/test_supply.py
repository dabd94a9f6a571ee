"""Measured lead times and the replayed reorder policy."""

import datetime as dt
import math
import statistics
from collections import defaultdict

import pytest

from shelfcast.operators import supply as ops
from shelfcast.plans import analytics, supply
from shelfcast.plans.oracle import reference_sql
from shelfcast.sources import Tables
from shelfcast.sources.tables import SCHEMAS
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_measured_terms_match_reference_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(supply.measured_supply_terms(spark, base), reference_sql("measured_supply_terms"), base)


def test_mean_days_round_half_to_even(spark):
    day = dt.date(2024, 1, 1)
    orders = [(1, 4), (1, 5), (2, 5), (2, 6), (3, -1), (9, 3)]
    rows = [(i, s, day, day + dt.timedelta(n), 1) for i, (s, n) in enumerate(orders)] + [(90, 1, None, day, 1), (91, None, day, day, 1)]
    terms = spark.createDataFrame([(s, "P", 30, None) for s in (1, 2, 3)], SCHEMAS["supply_terms"])
    got = ops.measured_supply_terms(terms, spark.createDataFrame(rows, SCHEMAS["supply_receipts"])).collect()
    assert {r.supplier_id: (r.lead_time_days, r.n_deliveries) for r in got} == {1: (4, 2), 2: (6, 2), 3: (30, 0)}


def test_other_jobs_use_measured_terms(spark, sf_dir, tmp_path):
    before = Tables(spark, sf_dir).supply_terms.collect()
    measured = {r.supplier_id: r.lead_time_days for r in supply.measured_supply_terms(spark, sf_dir, str(tmp_path / "a")).collect()}
    risk = analytics.risk_ranking(spark, str(tmp_path / "a")).collect()
    assert risk and all(r.lead_time_days == measured[r.supplier_id] for r in risk)
    assert Tables(spark, sf_dir).supply_terms.collect() == before
    assert any(r.lead_time_days != measured[r.supplier_id] for r in before)
    again = supply.measured_supply_terms(spark, str(tmp_path / "a"), str(tmp_path / "b"))  # an overlay over the first
    assert {r.supplier_id: r.lead_time_days for r in again.collect()} == measured


def replay_by_hand(base):
    con = duck(base)
    end, start = con.execute("SELECT max(date), CAST(max(date) - INTERVAL 6 MONTH AS DATE) FROM daily_demand").fetchall()[0]
    last, first = con.execute(f"SELECT max(date), CAST(max(date) - INTERVAL 6 MONTH AS DATE) FROM daily_demand WHERE date <= DATE '{start}'"
                              ).fetchall()[0]
    history, sold = defaultdict(list), defaultdict(int)
    for product, date, qty in con.execute("SELECT product_id, date, qty_sold FROM daily_demand WHERE product_id IS NOT NULL").fetchall():
        if first <= date <= last:
            history[product].append(qty)
        if date > start:
            sold[product, date] += qty
    terms = {}
    for supplier, product, lead, least in sorted(con.execute("SELECT * FROM supply_terms WHERE product_id IS NOT NULL").fetchall()):
        terms.setdefault(product, (lead, 1 if least is None else least))
    for product in history.keys() & terms.keys():
        rows, (lead, least) = history[product], terms[product]
        safety = 1.65 * statistics.stdev(rows) * math.sqrt(lead) if len(rows) > 1 else 0
        target = stock = max(0, round(sum(rows) / len(rows) * lead + safety))
        orders, demand, served, short = {}, 0, 0, 0
        for i in range((end - start).days):
            day = start + dt.timedelta(i + 1)
            stock += orders.get(i - max(1, lead), 0)
            wanted = max(0, sold[product, day])
            given = min(stock, wanted)
            stock, demand, served, short = stock - given, demand + wanted, served + given, short + (given < wanted)
            need = target - stock - sum(q for k, q in orders.items() if k > i - max(1, lead))
            if need > 0:
                orders[i] = max(need, least)
        yield (product, lead, target, demand, served, demand - served, len(orders), sum(orders.values()), short, stock,
               served / demand if demand else None)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_replay_equals_a_plain_loop(spark, request, which):
    base = request.getfixturevalue(which)
    want = sorted(replay_by_hand(base))
    assert want and sorted(map(tuple, supply.replenishment_backtest(spark, base).collect())) == want


def test_replay_without_sales(spark):
    demand, terms = (spark.createDataFrame([], SCHEMAS[t]) for t in ("daily_demand", "supply_terms"))
    assert ops.replenishment_backtest(demand, terms).count() == 0
