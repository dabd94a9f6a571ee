import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import merge
from shelfcast.operators.features import next_day_features
from shelfcast.plans import incremental
from shelfcast.plans.oracle import reference_sql
from shelfcast.sources import read_feed
from shelfcast.streaming import feed_streams
from tests.oracle import assert_same, rows_of_spark


def _feed(spark, base):
    return read_feed(spark, os.path.join(base, "store_daily.parquet"))


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_merge_equals_rebuild_from_current_lines(spark, request, tmp_path, which):
    base = request.getfixturevalue(which)
    df = incremental.incremental_feed_merge(spark, base, state_dir=str(tmp_path / "state"))
    assert_same(df, reference_sql("incremental_feed_merge"), base)


def test_merge_does_not_depend_on_batch_split_replay_or_restart(spark, odd_dir, tmp_path):
    feed = _feed(spark, odd_dir)
    # A slice of arrival days keeps the day-by-day run short.
    days = list(incremental.batch_days(feed))
    first, last = days[0], days[0] + dt.timedelta(days=40)
    sliced = feed.where((F.to_date("received_at") >= F.lit(first)) & (F.to_date("received_at") <= F.lit(last)))

    one_by_one = incremental.merge_feed(spark, sliced, str(tmp_path / "daily"), days_per_commit=1)
    in_one = incremental.merge_feed(spark, sliced, str(tmp_path / "all"), days_per_commit=10_000)
    assert sorted(rows_of_spark(one_by_one)) == sorted(rows_of_spark(in_one))

    # Re-applying a committed batch changes nothing.
    state = str(tmp_path / "daily")
    replay_day = list(incremental.batch_days(sliced))[3]
    merge.apply_batch(spark, incremental._day_range(sliced, replay_day, replay_day), state, replay_day.isoformat(),
                      covers={replay_day.isoformat(): None})
    again = incremental.merge_feed(spark, sliced, state, days_per_commit=1)
    assert sorted(rows_of_spark(again)) == sorted(rows_of_spark(in_one))

    # A run stopped halfway resumes after its last committed batch.
    restart = str(tmp_path / "restart")
    half = sliced.where(F.to_date("received_at") <= F.lit(first + dt.timedelta(days=20)))
    incremental.merge_feed(spark, half, restart, days_per_commit=5)
    done_before = merge.committed_batches(spark, restart)
    resumed = incremental.merge_feed(spark, sliced, restart, days_per_commit=5)
    assert done_before <= merge.committed_batches(spark, restart)
    assert sorted(rows_of_spark(resumed)) == sorted(rows_of_spark(in_one))


def test_merge_applies_late_lines_of_old_days(spark, tmp_path):
    schema = "store_id string, product_id string, date date, row_ord long, units_sold int, received_at timestamp_ntz"
    day, state = dt.date(2024, 1, 1), "file://" + str(tmp_path / "state")

    def total(*lines):
        rows = [(store, "P", day, order, units, dt.datetime(2024, 1, arrived, 8)) for store, order, units, arrived in lines]
        merged = incremental.merge_feed(spark, spark.createDataFrame(rows, schema), state)
        return [r.qty_sold for r in merged.collect()]

    first, same_day, earlier_day = ("S1", 1, 5, 3), ("S2", 2, 7, 3), ("S3", 3, 4, 2)
    assert total(first) == [5]
    assert total(first, same_day) == [12]
    assert total(first, same_day, earlier_day) == [16]
    assert total(first, same_day, earlier_day) == [16]


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_stream_next_day_features(spark, request, tmp_path, which):
    base = request.getfixturevalue(which)
    df = feed_streams.stream_next_day_features(spark, base, state_dir=str(tmp_path / "s"))
    assert_same(df, reference_sql("stream_next_day_features"), base)


def test_next_day_features_after_a_restart(spark, odd_dir, tmp_path):
    src, state = tmp_path / "incoming", str(tmp_path / "state")
    for i, part in enumerate(_feed(spark, odd_dir).randomSplit([1.0, 1.0, 0.02], seed=5)):
        part.coalesce(1).write.parquet(str(src / f"delivery={i}"))
        feed_streams.run_next_day_features_stream(spark, str(src), state)
    assert_same(feed_streams.feature_store(spark, state).read().drop("batch"), reference_sql("stream_next_day_features"), odd_dir)


def test_next_day_features_of_a_plain_series(spark):
    rows = [("P", dt.date(2024, 1, 1) + dt.timedelta(2 * i), i + 1) for i in range(30)] + [("Q", dt.date(2024, 1, 1), 5)]
    got = {r.product_id: r for r in next_day_features(spark.createDataFrame(rows, "product_id string, date date, qty_sold long")).collect()}
    assert (got["P"].lag_1_week, got["P"].lag_4_week, got["P"].rolling_avg_4w, round(got["P"].rolling_std_4w, 4)) == (24, 3, 16.5, 8.226)
    assert got["Q"].n_days == 1 and got["Q"].lag_1_week is None and got["Q"].rolling_avg_4w is None
