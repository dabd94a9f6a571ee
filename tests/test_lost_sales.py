"""Lost-sales estimate against a brute-force pandas computation."""

import math

import pandas as pd

from shelfcast.plans import etl
from tests.oracle import duck


def brute_force(base_dir):
    lines = duck(base_dir).execute("SELECT * FROM store_daily").df()
    lines = lines.dropna(subset=["store_id", "product_id", "date"])
    cur = lines.sort_values("row_ord").drop_duplicates(["store_id", "product_id", "date"], keep="last")
    cur = cur.dropna(subset=["units_sold", "inventory_level"])
    cur["dow"] = pd.to_datetime(cur["date"]).dt.dayofweek
    out = {}
    for (store, product), g in cur.groupby(["store_id", "product_id"]):
        stocked = g[g.inventory_level > 0]
        outs = g[g.inventory_level <= 0]
        if outs.empty:
            continue
        base = stocked.units_sold.mean() if len(stocked) else None
        lost = 0.0
        any_expected = False
        for _, r in outs.iterrows():
            same = stocked[stocked.dow == r.dow]
            expected = same.units_sold.mean() if len(same) else base
            if expected is not None and not (isinstance(expected, float) and math.isnan(expected)):
                lost += max(0.0, expected - r.units_sold)
                any_expected = True
        out[(store, product)] = (len(outs), int(outs.units_sold.sum()), base, lost if any_expected else None)
    return out


def test_lost_sales_matches_brute_force(spark, odd_dir):
    want = brute_force(odd_dir)
    got = {(r.store_id, r.product_id): r for r in etl.lost_sales_estimate(spark, odd_dir).collect()}
    assert set(got) == set(want)
    for key, (n, sold, base, lost) in want.items():
        r = got[key]
        assert (r.stockout_days, r.units_sold_on_stockout) == (n, sold)
        assert (r.baseline_daily is None) == (base is None) and (base is None or math.isclose(r.baseline_daily, base))
        assert (r.lost_units is None) == (lost is None) and (lost is None or math.isclose(r.lost_units, lost, abs_tol=1e-9))
