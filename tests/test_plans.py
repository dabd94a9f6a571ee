"""Plan shape: reports stay inside the JVM and read only the columns they need."""

import contextlib
import io

import pytest

from shelfcast.plans import analytics, etl, features, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

JOBS = [analytics.risk_ranking, analytics.demand_trend, analytics.seasonality_peak, analytics.sales_summary,
        etl.product_dim, etl.sales_context, etl.feed_dedupe, etl.product_stock_latest,
        etl.store_sell_through, etl.stockout_days, etl.lost_sales_estimate,
        features.feature_matrix, features.chronological_split, reports.catalogue_health_report,
        reports.top_products_by_category, reports.category_month_rollup]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, sf_dir, job):
    text = plan_text(job(spark, sf_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_history_filter_and_columns_reach_the_scan(spark, sf_dir):
    text = plan_text(analytics.sales_summary(spark, sf_dir))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any("IsNotNull(product_id)" in line and "IsNotNull(date)" in line for line in pushed)
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("sale_id" not in line for line in schemas)
