"""The whole pipeline on a small table."""

import base64
import random

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, drop_unknown_language, keep_one_of_each_group, run


def test_stages_keep_the_columns_of_documents(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    toxic = spark.read.parquet(f"{sf_dir}/labels.parquet").where("toxic = 1")
    counts = [docs.count()]
    rest = docs
    for _, stage in STAGES[:3]:
        rest = stage(spark, rest, sf_dir).checkpoint()
        assert rest.columns == docs.columns
        counts.append(rest.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.7 * counts[0]
    assert rest.join(toxic, "doc_id").count() < 0.2 * toxic.count()


def test_run(spark, sf_dir):
    packed = run(spark, sf_dir)
    assert packed.where("length > 2048").count() == 0 and packed.select("doc_id").distinct().count() > 700


def test_texts_in_no_learned_language_go(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").where("length(text) > 200")
    docs = docs.withColumn("lang", F.expr("nullif(lang, 'es')"))  # Spanish is not learned
    # Made up for the test: encoded bytes and random letters.
    noise = random.Random(3)
    junk = [base64.b64encode(noise.randbytes(1500)).decode(), noise.randbytes(1500).hex(" "),
            " ".join("".join(noise.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(300))]
    made = spark.createDataFrame([(-1 - i, text) for i, text in enumerate(junk)], "doc_id long, text string")
    docs = docs.unionByName(made, allowMissingColumns=True)
    kept = drop_unknown_language(spark, docs, sf_dir)
    total, left = ({r.learned: r["count"] for r in x.groupBy(F.col("lang").isNotNull().alias("learned")).count().collect()}
                   for x in (docs, kept))
    assert kept.where("doc_id < 0").count() == 0
    assert left.get(False, 0) < 0.05 * total[False] and left[True] > 0.98 * total[True]


def test_one_document_of_each_group_stays(spark, sf_dir):
    first, second, third = (" ".join(f"{name}{i}" for i in range(60)) for name in ("a", "b", "c"))
    rows = [(4, first), (4, first), (4, first + " end"), (None, first), (9, first), (None, second), (None, second),
            (None, second + " end"), (7, third), (8, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, (r.text or "")[:2]) for r in keep_one_of_each_group(spark, docs, sf_dir).collect()]
    assert sorted(kept, key=str) == [(4, "a0"), (7, "c0"), (8, ""), (8, ""), (None, "b0")]
