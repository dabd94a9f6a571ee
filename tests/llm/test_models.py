"""Learned scores on held-out texts, and defined results for odd rows."""

import os
from collections import Counter
from math import log

import numpy as np
from pyspark.sql import functions as F

from shelfcast.llm.language_id import identify_language, learn_languages
from shelfcast.llm.lm_scoring import score_texts, train_models
from shelfcast.llm.toxicity import _forward, _gradients, _new_weights, _sigmoid, INPUTS, fit, fit_on, score_toxicity


def test_languages_of_held_out_texts(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = learn_languages(docs.where("doc_id % 3 > 0"))
    got = identify_language(docs.where("doc_id % 3 = 0"), model)
    assert got.where("lang = lang_pred").count() > 0.98 * got.count()
    assert got.where("lang_score < 0 or lang_score > 1").count() == 0


def test_language_of_odd_rows(spark, odd_docs):
    model = learn_languages(spark.createDataFrame([("word one text", "en"), (None, "fr"), ("été", None)], "text string, lang string"))
    rows = identify_language(odd_docs.withColumn("lang_pred", F.lit(1)), model).collect()
    assert {r.lang_pred for r in rows if not (r.text or "").strip()} == {"und"}
    assert {r.lang_pred for r in rows if (r.text or "").strip()} == {"en"}
    nothing = learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in identify_language(odd_docs, nothing).collect()} == {"und"}


def test_toxicity_of_held_out_texts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = fit_on(docs, labels.where("doc_id % 3 > 0"))
    rows = score_toxicity(docs.join(labels, "doc_id").where("doc_id % 3 = 0"), model).collect()
    toxic = np.array([r.score >= 0.7 for r in rows if r.toxic == 1])
    clean = np.array([r.score >= 0.7 for r in rows if r.toxic == 0])
    assert toxic.mean() > 0.75 and clean.mean() < 0.05


def test_toxicity_of_odd_rows(odd_docs):
    # Made up: a mild insult stands for toxic text.
    model = fit(["you silly goose today", "what a silly goose", "a nice day today", "what a day"] * 5, [1, 1, 0, 0] * 5)
    rows = score_toxicity(odd_docs, model).collect()
    assert all(0 <= r.score <= 1 for r in rows) and all(r.score == 0 for r in rows if not (r.text or "").strip())
    assert score_toxicity(odd_docs, fit([], [])).where("score > 0.01").count() == 0


def test_network_gradients():
    rng = np.random.default_rng(1)
    p = {k: v.astype(float) for k, v in _new_weights(rng).items()}
    x, present = rng.normal(size=(5, 3, INPUTS)), np.array([[1, 1, 1, 1, 1], [1, 1, 0, 0, 0], [1, 1, 1, 0, 0]], bool)
    target, cost = np.array([1.0, 0.0, 1.0]), np.ones(3)

    def loss():
        q = _sigmoid(_forward(p, x, present)[0])
        return -(target * np.log(q) + (1 - target) * np.log(1 - q)).mean()

    for name, gradient in _gradients(p, x, present, target, cost).items():
        at = tuple(rng.integers(0, n) for n in p[name].shape)
        p[name][at] += 1e-3
        up = loss()
        p[name][at] -= 2e-3
        down = loss()
        p[name][at] += 1e-3
        assert abs((up - down) / 2e-3 - gradient[at]) < 1e-3, name


def test_target_texts_score_lower(spark, odd_docs):
    rows = [(i, f"the cat sat on mat {i % 7}" if i % 2 else f"stocks fell by {i % 5} points today") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    models = train_models(docs, "doc_id % 2 = 1")
    means = {r.odd: r.d for r in score_texts(docs, models).groupBy((F.col("doc_id") % 2).alias("odd")).agg(
        F.avg("difference").alias("d")).collect()}
    assert means[1] < 0 < means[0]
    odd = score_texts(odd_docs, models).collect()
    assert all((r.difference is None) == (r.n_tokens == 0) for r in odd) and len(odd) == odd_docs.count()


def test_every_pair_has_its_own_count(spark):
    texts = [" ".join(f"w{i * j % 97}" for j in range(1, 40)) for i in range(1, 60)] + ["w1 w2"] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    single, pairs = [Counter(), Counter()], [Counter(), Counter()]
    for i, text in enumerate(texts):
        for model in (0, 1) if i % 2 else (1,):
            single[model].update(text.split())
            pairs[model].update(zip(text.split(), text.split()[1:]))

    def loss(model, text):
        total, before = 0, None
        for word in text.split():
            seen = single[model][before]
            share = 0.6 * seen / (seen + 1)
            chance = (single[model][word] + 0.5) / (single[model].total() + 0.5 * (len(single[1]) + 1))
            total -= log(share * pairs[model][before, word] / max(seen, 1) + (1 - share) * chance)
            before = word
        return total / len(text.split())

    for frequent in (20, 1 << 20):
        models = train_models(docs, "doc_id % 2 = 1", frequent=frequent)
        new = spark.createDataFrame([(-1, "w1 unseen w2 w1")], docs.schema)
        for row in score_texts(docs.union(new), models).collect():
            assert np.allclose([row.target_loss, row.background_loss], [loss(0, row.text), loss(1, row.text)])
