"""From raw documents to training sequences: filter, deduplicate and pack a corpus.

Each stage takes (spark, docs, base_dir) and works on what the stage before it
kept. ``run`` writes every stage's result to the shared folder and reads it
again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import queries
from shelfcast.llm.id_filter import split_by_ids
from shelfcast.llm.language_id import UNKNOWN, language_of, learn_languages, lowest_usual_score
from shelfcast.llm.packing import pack_documents
from shelfcast.llm.set_join import link_similar_documents
from shelfcast.llm.substring_dedup import remove_repeated_passages
from shelfcast.llm.toxicity import fit_on, toxicity_of
from shelfcast.session import new_work_dir


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _few_texts_at_a_time(stage: Stage) -> Stage:
    """Hand 1,000 rows at a time to Python, not Spark's 10,000: texts are long, and both sides hold whole batches.

    The setting stays in the session, because a stage runs only when its result is written.
    """
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
        return stage(spark, docs, base_dir)

    return run_stage


@_few_texts_at_a_time
def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that a model trained on the corpus labels does not take for toxic."""
    model = fit_on(docs, queries.table(spark, base_dir, "labels"))
    return docs.where(toxicity_of(model, F.col("text")) < queries.TOXIC_FROM)


@_few_texts_at_a_time
def drop_unknown_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents written in one of the corpus languages: those without letters, or unlike every language, go."""
    model = learn_languages(docs)
    least = lowest_usual_score(docs, model)
    found = language_of(model, F.col("text"))
    return docs.where((found["lang"] != UNKNOWN) & (found["score"] >= least))


@_few_texts_at_a_time
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; those without an id come last.

    Rows are named by a hash of id and text. Rows that repeat both share that
    name, and one of them stays.
    """
    rows = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = link_similar_documents(rows, "_key", shingle_words=5, percent=80).select("_key", "component_id").distinct()
    ids = rows.groupBy("_key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    named = groups.join(ids, "_key").checkpoint()
    first = named.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "_key")).alias("first"))
    later = named.join(first.select("first._key"), "_key", "left_anti").select("_key").checkpoint()
    grouped, alone = split_by_ids(rows, later.union(named.where("copies > 1").select("_key")), "_key")
    return grouped.dropDuplicates(["_key"]).join(later, "_key", "left_anti").select(docs.columns).union(
        alone.select(docs.columns))


@_few_texts_at_a_time
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; texts that keep everything stay as they are."""
    cut = remove_repeated_passages(docs).where((F.col("n_removed") < F.col("n_words")) | (F.col("n_removed") == 0))
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn(
        "n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


@_few_texts_at_a_time
def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Training sequences of power-of-two length."""
    # Worker processes go on to other stages, so they keep fewer words than where packing is all they do.
    return pack_documents(docs, queries.tokenizer_file("byte_bpe_50k.json"), remembered_runs=150_000)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the training sequences."""
    folder = new_work_dir(spark, "corpus")
    docs = queries.table(spark, base_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
