"""Dates on which a product's demand moved to another level: the best cut of its series into segments.

Segments of at least ``min_days`` values minimise the squared distances to their
means plus a penalty for each segment. The penalty follows the noise of the
series, so a change has to stand out from it. A series holds one value per date
and is therefore bounded by the calendar; products are cut side by side.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAME = 1e-9  # sums that differ by less than this share are equal


def cut_series(values: np.ndarray, min_days: int = 7) -> list[int]:
    """Where each segment ends. Among equal sums the fewest segments win, then the earliest first differing cut."""
    n = len(values)
    if n < 2 * min_days:
        return [n]
    x = (values - values[0]).astype(float)  # a constant added to all values makes no difference
    penalty = np.mean(np.diff(x) ** 2) * np.log(n)  # twice the noise, which is half this mean
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))

    def best_cuts(slack: float) -> tuple[float, list[int]]:
        # From the end: the best way to cut what follows a start is known before an earlier start needs it.
        total, count, cut = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
        total[n] = 0
        for start in range(n - min_days, -1, -1):
            end = np.arange(start + min_days, n + 1)
            cost = (squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)) + penalty + total[end]
            equal = np.flatnonzero(cost <= cost.min() + slack)
            chosen = equal[count[end[equal]].argmin()]
            total[start], count[start], cut[start] = cost[chosen], count[end[chosen]] + 1, end[chosen]
        cuts = [int(cut[0])]
        while cuts[-1] < n:
            cuts.append(int(cut[cuts[-1]]))
        return total[0], cuts

    return best_cuts(SAME * best_cuts(0.0)[0])[1]


def demand_change_points(demand: DataFrame, min_days: int = 7) -> DataFrame:
    """Segments of every product's daily sales with their dates, mean and change from the segment before.

    Missing dates are not filled. Sales without a product are left out.
    """
    def segments(series: pa.Table) -> pa.Table:
        series = series.sort_by("date")
        dates, values = series.column("date"), series.column("qty").to_numpy()
        ends = cut_series(values, min_days)
        starts = [0, *ends[:-1]]
        means = [float(values[a:b].sum() / (b - a)) for a, b in zip(starts, ends)]
        changes = [None] + [(now - before) / before * 100 if before else None for before, now in zip(means, means[1:])]
        return pa.table({
            "product_id": series.column("product_id").take(pa.array(starts)), "segment": pa.array(range(1, len(ends) + 1), pa.int32()),
            "start_date": dates.take(pa.array(starts)), "end_date": dates.take(pa.array([b - 1 for b in ends])),
            "n_days": pa.array([b - a for a, b in zip(starts, ends)], pa.int64()), "avg_daily": pa.array(means, pa.float64()),
            "change_pct": pa.array(changes, pa.float64())})

    daily = demand.where(F.col("product_id").isNotNull()).groupBy("product_id", "date").agg(
        F.coalesce(F.sum("qty_sold"), F.lit(0)).cast("long").alias("qty"))
    return daily.groupBy("product_id").applyInArrow(
        segments, "product_id string, segment int, start_date date, end_date date, n_days long, avg_daily double, change_pct double")
