"""The compact store under many commits and stops, and the change log kept in one."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import feed as feed_ops
from shelfcast.operators import merge
from shelfcast.plans import incremental
from shelfcast.plans.oracle import reference_sql
from shelfcast.sources import read_feed
from shelfcast.sources.compact_store import CompactStore
from tests.oracle import assert_same, rows_of_spark

SCHEMA = "k int, v int, o long"


def test_many_commits_leave_few_runs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("shelfcast.sources.compact_store.RUNS_PER_LEVEL", 3)
    store, rng, want = CompactStore(spark, str(tmp_path), SCHEMA, ["k"], ["o"]), random.Random(1), {}
    for commit in range(30):
        rows = [(rng.randrange(12), rng.randrange(99), rng.randrange(500) * 100 + i) for i in range(5)]
        for k, v, o in rows:
            want[k] = max(want.get(k, (-1, 0)), (o, v))
        store.commit(spark.createDataFrame(rows * 2, SCHEMA).coalesce(1), {"last": commit})
        assert len(store.state().runs) <= 2 * 4  # two runs on each of log3(30) levels
    assert store.state().notes == {"last": 29}
    assert {r.k: (r.o, r.v) for r in store.read().collect()} == want


def test_a_stop_while_merging_loses_nothing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("shelfcast.sources.compact_store.RUNS_PER_LEVEL", 2)
    store = CompactStore(spark, str(tmp_path), SCHEMA, ["k"], ["o"])
    assert store.read().count() == 0
    rows = [spark.createDataFrame([(i, i, i)], SCHEMA) for i in range(3)]
    store.commit(rows[0])
    write, calls = store._write, []

    def stops(df):
        calls.append(write(df))
        if len(calls) == 2:  # the commit's own run is written, and so is the merged one
            raise OSError("stopped")
        return calls[-1]

    monkeypatch.setattr(store, "_write", stops)
    with pytest.raises(OSError):
        store.commit(rows[1])
    monkeypatch.setattr(store, "_write", write)
    assert store.read().count() == 1
    (tmp_path / "states" / "000000000007").mkdir()  # a state that was begun, never written
    for df in rows[1:]:
        store.commit(df)
    assert sorted(r.k for r in store.read().collect()) == [0, 1, 2]


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_change_log_matches_reference_sql(spark, request, tmp_path, which):
    base = request.getfixturevalue(which)
    log = incremental.feed_change_log(spark, base, state_dir=str(tmp_path))
    assert_same(log, reference_sql("feed_change_log"), base)
    store = merge.feed_store(spark, str(tmp_path))
    assert_same(store.read(), reference_sql("feed_dedupe"), base)


def test_log_does_not_depend_on_split_or_stops(spark, odd_dir, tmp_path):
    feed = read_feed(spark, f"{odd_dir}/store_daily.parquet", all_columns=True)
    arrived = F.to_date("received_at")
    first = list(incremental.batch_days(feed))[0]
    feed = feed.where(arrived < F.lit(first + dt.timedelta(24)))
    at_once = incremental.log_feed(spark, feed, str(tmp_path / "all"))
    half = feed.where(arrived < F.lit(first + dt.timedelta(11)))
    incremental.log_feed(spark, half, str(tmp_path / "days"), days_per_commit=2)
    resumed = incremental.log_feed(spark, feed, str(tmp_path / "days"), days_per_commit=3)
    assert sorted(rows_of_spark(resumed)) == sorted(rows_of_spark(at_once))
    again = incremental.log_feed(spark, feed, str(tmp_path / "days"))
    assert sorted(rows_of_spark(again)) == sorted(rows_of_spark(at_once))
    stored = merge.feed_store(spark, str(tmp_path / "days")).read()
    assert sorted(map(str, stored.collect())) == sorted(map(str, feed_ops.feed_dedupe(feed).select(stored.columns).collect()))


def test_logging_a_commit_does_not_regroup_whole_lines(spark, odd_dir, tmp_path, monkeypatch):
    feed = read_feed(spark, f"{odd_dir}/store_daily.parquet", all_columns=True)
    days = dict(list(incremental.batch_days(feed, feed.columns).items())[:3])
    store, regrouped = merge.feed_store(spark, str(tmp_path)), []
    monkeypatch.setattr(store, "current", lambda rows: regrouped.append(rows.columns) or CompactStore.current(store, rows))
    merge.log_changes(store, feed.where(F.to_date("received_at").isin(list(days))), days)
    assert regrouped == [] and merge.change_log(store).count() == 3
