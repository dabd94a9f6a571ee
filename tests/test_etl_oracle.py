import pytest

from shelfcast.plans import etl
from shelfcast.plans.oracle import reference_sql
from tests.oracle import assert_same

QUERIES = {
    "feed_ingest": etl.feed_ingest,
    "ingest_profile": etl.ingest_profile,
    "product_dim": etl.product_dim,
    "daily_sales": etl.daily_sales,
    "inventory_snapshot": etl.inventory_snapshot,
    "surrogate_keys": etl.surrogate_keys,
    "supplier_terms": etl.supplier_terms,
    "sales_context": etl.sales_context,
    "feed_dedupe": etl.feed_dedupe,
    "product_stock_latest": etl.product_stock_latest,
    "late_arrival_report": etl.late_arrival_report,
    "feed_forecast_error": etl.feed_forecast_error,
    "store_sell_through": etl.store_sell_through,
    "stockout_days": etl.stockout_days,
    "lost_sales_estimate": etl.lost_sales_estimate,
    "table_counts": etl.table_counts,
    "constraint_check": etl.constraint_check,
}

WRITING = {
    "feed_validation": etl.feed_validation,
}


@pytest.mark.parametrize("name", sorted(WRITING))
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_writing_jobs_match_reference_sql(spark, request, tmp_path, name, which):
    base = request.getfixturevalue(which)
    df = WRITING[name](spark, base, out_dir=str(tmp_path / "out"))
    assert_same(df, reference_sql(name), base)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_approximate_profile_within_five_percent(spark, request, which):
    base = request.getfixturevalue(which)
    exact = etl.ingest_profile(spark, base).first()
    approx = etl.ingest_profile_approx(spark, base).first()
    assert approx.n_rows == exact.n_rows
    for c in ("n_products", "n_stores"):
        assert abs(getattr(approx, c) - getattr(exact, c)) <= 0.05 * getattr(exact, c)


def test_validation_writes_each_outcome(spark, sf_dir, tmp_path):
    """Each outcome is written by itself, so both folders are there even if no line has it."""
    feed = spark.read.parquet(f"{sf_dir}/store_daily.parquet")
    feed.limit(0).write.parquet(f"{tmp_path}/feed/store_daily.parquet")
    assert etl.feed_validation(spark, f"{tmp_path}/feed", f"{tmp_path}/out").count() == 0
    assert {p.name for p in (tmp_path / "out").iterdir()} == {"outcome=clean", "outcome=quarantine"}
