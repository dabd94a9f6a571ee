"""Jobs over the text tables: every function takes a session and the folder with the Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.id_filter import flag_by_ids
from shelfcast.llm.language_id import identify_language, learn_languages
from shelfcast.llm.lm_scoring import score_texts, train_models
from shelfcast.llm.packing import pack_documents
from shelfcast.llm.pieces import decode_pieces, encode_pieces
from shelfcast.llm.quality_rules import COUNTS, add_statistics, fails_base_rules, fit_quality_forest, judge_quality
from shelfcast.llm.set_join import link_similar_documents
from shelfcast.llm.substring_dedup import remove_repeated_passages
from shelfcast.llm.toxicity import fit_on, score_toxicity
from shelfcast.llm.vector_search import nearest_neighbours
from shelfcast.session import new_work_dir

TOXIC_FROM = 0.7


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, picked by id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    docs = table(spark, base_dir, "documents")
    model = learn_languages(docs.where(~held_out()))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def quality_likeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much more each document resembles those labelled as good than the whole corpus."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    good = table(spark, base_dir, "labels").where("quality = 1")
    models = train_models(flag_by_ids(docs, good, "doc_id", "good"), "good")
    return score_texts(docs, models).drop("text")


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """SentencePiece ids of every document as a checksum, and whether decoding restores the text."""
    path = tokenizer_file("piece_bpe_32k.model")
    docs = table(spark, base_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    coded = decode_pieces(encode_pieces(docs, path), path)
    return coded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"),
                        F.xxhash64("piece_ids").alias("ids_hash"), F.sha2("decoded", 256).alias("decoded_sha256"),
                        (F.col("decoded") == F.col("text")).alias("restored"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training sequences of all documents, each with a checksum of its token ids."""
    sequences = pack_documents(table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return sequences.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                            "sequence_id", "offset")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels of documents that are not held out."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    model = fit_on(docs, table(spark, base_dir, "labels").where(~held_out()))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                              (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that each document loses because an earlier document has the same 13-word passage."""
    cleaned = remove_repeated_passages(table(spark, base_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = table(spark, base_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of every document under links of at least 90 % shingle overlap."""
    return link_similar_documents(table(spark, base_dir, "documents"))


def documents_by_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule statistics of every document, and whether base rules and the isolation forest let it pass."""
    folder = new_work_dir(spark, "text-statistics")
    add_statistics(table(spark, base_dir, "documents").select("doc_id", "text")).write.parquet(folder)
    statistics = spark.read.parquet(folder).withColumn("base_failed", fails_base_rules())
    forest = fit_quality_forest(statistics.where("not base_failed"), table(spark, base_dir, "labels"))
    return judge_quality(statistics, forest).select(
        "doc_id", *COUNTS, "base_failed", (F.col("usual") & ~F.col("base_failed")).alias("kept"), "anomaly")
