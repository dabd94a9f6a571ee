import pytest

from shelfcast.plans import reports
from shelfcast.plans.oracle import reference_sql
from tests.oracle import assert_same, duck

QUERIES = {
    "category_risk_summary": reports.category_risk_summary,
    "promo_uplift": reports.promo_uplift,
    "weather_demand_profile": reports.weather_demand_profile,
    "competitor_price_gap": reports.competitor_price_gap,
    "seasonality_by_category": reports.seasonality_by_category,
    "top_products_by_category": reports.top_products_by_category,
    "category_month_rollup": reports.category_month_rollup,
    "month_over_month_growth": reports.month_over_month_growth,
    "cold_start_forecast": reports.cold_start_forecast,
    "safety_stock": reports.safety_stock,
    "reorder_quantity": reports.reorder_quantity,
    "catalogue_health_report": reports.catalogue_health_report,
    "purchase_budget_plan": reports.purchase_budget_plan,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, name, which):
    base = request.getfixturevalue(which)
    assert_same(QUERIES[name](spark, base), reference_sql(name), base)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_quantiles_within_rank_error(spark, request, which):
    base = request.getfixturevalue(which)
    got = {r.product_id: r for r in reports.demand_quantiles_approx(spark, base).collect()}
    con = duck(base)
    values = {}
    for pid, q in con.execute(
            "SELECT product_id, qty_sold FROM daily_demand WHERE product_id IS NOT NULL").fetchall():
        values.setdefault(pid, []).append(q)
    assert set(got) == set(values)
    for pid, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[pid]
        assert row.n_rows == n
        assert row.q50 <= row.q90 <= row.q99
        for p, v in [(0.5, row.q50), (0.9, row.q90), (0.99, row.q99)]:
            # ranks (1-based) that value v occupies, one of them within half a rank of p * n
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            target = p * n
            slack = 0.5 + 1e-9 * n
            assert lo - slack <= target and hi + slack >= target, (pid, p, v)


def test_catalogue_health_combines_reports(spark, sf_dir):
    from shelfcast.plans import analytics
    health = {r.product_id: r for r in reports.catalogue_health_report(spark, sf_dir).collect()}
    con = duck(sf_dir)
    n_products = con.execute("SELECT count(*) FROM product_master").fetchall()[0][0]
    assert len(health) == n_products
    summary = {r.product_id: r for r in analytics.sales_summary(spark, sf_dir).collect()}
    trend = {r.product_id: r for r in analytics.demand_trend(spark, sf_dir).collect()}
    peak = {r.product_id: r for r in analytics.seasonality_peak(spark, sf_dir).collect()}
    risk = {}
    for r in analytics.risk_ranking(spark, sf_dir).collect():
        if r.product_id not in risk or r.supplier_id < risk[r.product_id].supplier_id:
            risk[r.product_id] = r
    for pid, row in health.items():
        s = summary.get(pid)
        assert row.total_sold_6m == (s.total_sold if s else None)
        assert row.avg_daily_6m == (s.avg_daily if s else None)
        t = trend.get(pid)
        assert row.growth_rate == (t.growth_rate if t else None)
        assert row.peak_month == (peak[pid].peak_month if pid in peak else None)
        k = risk.get(pid)
        assert row.risk == (k.risk if k else None)
        assert row.lead_time_days == (k.lead_time_days if k else None)
