"""Demand levels against every possible cut of short series."""

import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from shelfcast.operators.change_points import cut_series, demand_change_points
from shelfcast.plans import reports
from shelfcast.sources.tables import SCHEMAS
from tests.oracle import duck


def cut_by_hand(values, min_days):
    n = len(values)
    noise = sum((a - b) ** 2 for a, b in zip(values, values[1:])) / (n - 1) / 2 if n > 1 else 0
    tried = []
    for k in range(n):
        for cuts in combinations(range(1, n), k):
            parts = [values[a:b] for a, b in zip((0, *cuts), (*cuts, n))]
            if k == 0 or min(map(len, parts)) >= min_days:
                cost = sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts)
                tried.append((cost + 2 * noise * math.log(n) * len(parts), len(parts), [*cuts, n]))
    least = min(tried)[0]
    return min((count, cuts) for cost, count, cuts in tried if cost <= least * (1 + 1e-9) + 1e-12)[1]


def test_short_series_match_all_cuts():
    rng = np.random.default_rng(6)
    several = 0
    for i in range(250):
        n, min_days = int(rng.integers(1, 13)), int(rng.integers(1, 5))
        values = rng.integers(0, 3, n) + 9 * (np.arange(n) >= rng.integers(0, n + 1)) * int(rng.integers(0, 2))
        want = cut_by_hand(values.tolist(), min_days)
        assert cut_series(values, min_days) == want == cut_series(values + 1000, min_days), (values, min_days)
        several += len(want) > 1
    assert several > 50


def test_plain_cases():
    assert cut_series(np.full(40, 5)) == [40]
    assert cut_series(np.repeat([10, 10, 30], 20) + np.arange(60) % 2) == [40, 60]


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_segments_cover_every_series(spark, request, which):
    base = request.getfixturevalue(which)
    found = defaultdict(list)
    for r in reports.demand_change_points(spark, base).collect():
        found[r.product_id].append(r)
    series = defaultdict(list)
    for product, date, qty in duck(base).execute("SELECT product_id, date, sum(qty_sold) FROM daily_demand WHERE product_id IS NOT NULL "
                                                 "GROUP BY ALL ORDER BY ALL").fetchall():
        series[product].append((date, int(qty)))
    assert found.keys() == series.keys()
    for product, rows in found.items():
        rows, values = sorted(rows, key=lambda r: r.segment), series[product]
        assert [r.segment for r in rows] == list(range(1, len(rows) + 1)) and sum(r.n_days for r in rows) == len(values)
        at, before = 0, None
        for r in rows:
            part = values[at:at + r.n_days]
            mean = sum(q for _, q in part) / len(part)
            assert (r.start_date, r.end_date) == (part[0][0], part[-1][0]) and math.isclose(r.avg_daily, mean)
            assert (r.change_pct is None) == (not before) and (not before or math.isclose(r.change_pct, (mean - before) / before * 100, abs_tol=1e-9))
            at, before = at + r.n_days, mean
    assert any(len(rows) > 1 for rows in found.values())


def test_no_sales(spark):
    assert demand_change_points(spark.createDataFrame([], SCHEMAS["daily_demand"])).count() == 0
