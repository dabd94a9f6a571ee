"""Hard negatives against brute force on integers."""

import math

import numpy as np
from pyspark.sql import functions as F

from shelfcast.llm import hard_negatives
from shelfcast.llm.hard_negatives import angles_to, choose_references, mine_hard_negatives, score_bounds

ROWS = "vec_id long, embedding array<double>, label int"


def mined_by_hand(rows, anchor_ids, positives=5, negatives=10, low=30, high=90):
    rows = [(i, [math.floor(256 * x) for x in v], y) for i, v, y in rows
            if v and y is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, mine, label in rows:
        if anchor in anchor_ids:
            ranked = sorted((-sum(a * b for a, b in zip(mine, v)), i, y) for i, v, y in rows if i != anchor)
            for p, positive, _ in [r for r in ranked if r[2] == label][:positives]:
                inside = [r for r in ranked if r[2] != label and low * -p <= 100 * -r[0] <= high * -p][:negatives]
                found += [(anchor, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(inside, 1)]
    return sorted(found)


def mined(vectors, anchors, **settings):
    return sorted(map(tuple, mine_hard_negatives(vectors, anchors, **settings).collect()))


def test_whole_table_matches_brute_force(spark, sf_dir):
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding, r.label) for r in vectors.collect()]
    want = mined_by_hand(rows, {i for i, *_ in rows if i % 25 == 0})
    assert want and mined(vectors, vectors.where("vec_id % 25 = 0")) == want


def test_clusters_ties_and_blocks(spark, monkeypatch):
    # Made up for the test: three tight groups, many equal rows, and blocks that hold a few rows each.
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 10)
    rng = np.random.default_rng(3)
    x = np.eye(6)[rng.integers(0, 3, 600)] * 3 + rng.normal(0, 0.3, (600, 6)).round(1)
    x[100:300] = x[100]
    rows = [(i, v.tolist(), int(y)) for i, (v, y) in enumerate(zip(x, rng.integers(0, 4, 600)))]
    vectors = spark.createDataFrame(rows, ROWS)
    for settings in ({}, {"positives": 2, "negatives": 30, "low": 0, "high": 100}):
        asked = {k.replace("low", "low_percent").replace("high", "high_percent"): v for k, v in settings.items()}
        want = mined_by_hand(rows, set(range(0, 600, 12)), **settings)
        assert want and mined(vectors, vectors.where("vec_id % 12 = 0"), **asked) == want


def test_odd_rows(spark):
    nan, big = float("nan"), 1e6
    rows = [(i, [1.0, 0.1 * i], i % 2) for i in range(12)]
    rows += [(20, None, 1), (21, [nan, 1.0], 1), (22, [None, 1.0], 0), (23, [1.0, 1.0], None), (24, [], 1), (25, [0.0, 0.0], 1),
             (26, [-1.0, 0.0], 0), (27, [big, big], 1), (28, [big, big - 1], 1), (29, [big / 2, big / 2], 0)]
    vectors = spark.createDataFrame(rows, ROWS).withColumn("score", F.lit("clash"))
    want = mined_by_hand(rows, {i for i, *_ in rows})
    more = spark.createDataFrame([(None, [1.0, 1.0], 1), (30, [1.0], 1)], ROWS).withColumn("score", F.lit("clash"))
    assert want and mined(vectors.union(more), vectors.union(more)) == want
    assert mined(vectors, vectors.union(vectors)) == want
    assert mined(vectors.limit(0), vectors) == mined(vectors, vectors.limit(0)) == []
    assert mined(vectors.where("label = 1"), vectors) == []


def test_bounds_hold_and_rule_out_far_runs():
    rng = np.random.default_rng(5)
    rows = np.floor(256 * np.concatenate([np.eye(8)[i % 4] + rng.normal(0, 0.05, (32, 8)) for i in range(8)] + [np.zeros((1, 8))]))
    references = choose_references(rows)
    angles, norms, runs = angles_to(references, rows), np.linalg.norm(rows, axis=1), np.arange(0, len(rows), 32)
    low, high = score_bounds(angles, norms, angles, norms, runs)
    scores = rows @ rows.T
    assert (low <= np.minimum.reduceat(scores, runs, axis=1)).all() and (high >= np.maximum.reduceat(scores, runs, axis=1)).all()
    assert (high < 0.7 * 256**2).mean() > 0.5
