"""Rule statistics against a plain count, and the forest on planted junk."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shelfcast.llm.quality_rules import (
    COUNTS, add_statistics, best_threshold, fails_base_rules, fit_quality_forest, grow_forest, judge_quality)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts_by_hand(text):
    found, lines, repeated = WORD.findall(text), Counter(), set()
    windows = [tuple(found[i:i + 8]) for i in range(len(found) - 7)]
    times = Counter(windows)
    for i, window in enumerate(windows):
        if times[window] > 1:
            repeated.update(range(i, i + 8))
    lines.update(line for line in text.split("\n") if WORD.search(line))
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(repeated))


def test_statistics_match_a_plain_count(spark, sf_dir, odd_docs):
    # Made up for the test: repeated lines that differ in spaces, blank lines and line ends of other systems.
    more = spark.createDataFrame([(1, "a b\n a b\na b\n\n\n \na b\r\na b"), (2, "\n"), (3, "x " * 9), (4, "über|über <ü>\n" * 3)],
                                 "doc_id long, text string")
    for docs in (spark.read.parquet(f"{sf_dir}/documents.parquet"), odd_docs, more):
        texts = docs.select(F.monotonically_increasing_id().alias("row"), "text").checkpoint()
        want = {r.row: counts_by_hand(r.text or "") for r in texts.collect()}
        assert {r.row: tuple(r[c] for c in COUNTS) for r in add_statistics(texts).collect()} == want


def test_forest_finds_planted_junk(spark):
    # Made up for the test: plain sentences, some with symbols after every word.
    rng = np.random.default_rng(1)
    texts = [" ".join("abcdefgh"[:n] + ("$$$" if i % 20 == 0 else "") for n in rng.integers(2, 8, 60)) for i in range(800)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.where("doc_id % 3 = 0").select("doc_id", F.when(F.col("doc_id") % 20 == 0, 0).otherwise(1).alias("quality"))
    labels = labels.union(spark.createDataFrame([(None, 1), (1, None), (99_999, 0)], "doc_id long, quality int"))
    statistics = add_statistics(docs).where(~fails_base_rules())
    judged = judge_quality(statistics, fit_quality_forest(statistics, labels)).collect()
    rejected, junk = {r.doc_id for r in judged if not r.usual}, set(range(0, 800, 20))
    assert junk <= rejected and len(rejected - junk) < 0.02 * len(texts)


def test_odd_tables(spark, odd_docs):
    statistics = add_statistics(odd_docs.withColumn("n_words", F.lit("clash")))
    assert statistics.columns[:3] == ["doc_id", "kept_text", "n_words"]
    labels = spark.createDataFrame([(1, 1), (1, 0)], "doc_id long, quality int")
    assert judge_quality(statistics, fit_quality_forest(statistics, labels)).where("usual").count() == odd_docs.count()
    nothing = statistics.limit(0)
    assert judge_quality(nothing, fit_quality_forest(nothing, labels.limit(0))).count() == 0


def test_equal_rows_and_thresholds():
    forest = grow_forest(np.ones((50, 8), np.int64))
    assert np.allclose(forest.scores(np.ones((2, 8))), 0.5)
    good = np.array([True, True, False, False, True])
    assert best_threshold(np.array([0.1, 0.2, 0.9, 0.8, 0.3]), good, 1.0) == 0.55
    assert best_threshold(np.array([0.9, 0.9, 0.9, 0.8, 0.3]), good, 1.0) == np.inf
    assert best_threshold(np.ones(2), np.array([True, True])) == np.inf


def test_every_labelled_row_counts():
    # Made up for the test: one row that stands for many outweighs others.
    scores, good = np.array([0.9, 0.7, 0.6, 0.1]), np.array([False, True, False, True])
    assert best_threshold(scores, good, 0.5, np.array([1, 1, 1, 9])) == 0.35
    assert best_threshold(scores, good, 0.5, np.array([9, 9, 1, 1])) == 0.8
