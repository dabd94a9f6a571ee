"""Ids found through bitmaps are exact, also when every bit is shared by several ids."""

from pyspark.sql import functions as F

from shelfcast.llm import id_filter


def test_flags_are_exact_when_bits_collide(spark, monkeypatch):
    monkeypatch.setattr(id_filter, "BITS", 1 << 15)
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    wanted = docs.where("doc_id % 3 = 0").select("doc_id")
    got = id_filter.flag_by_ids(docs, wanted.union(wanted), "doc_id", "found")
    assert got.count() == 40_000
    assert got.where("found != (doc_id % 3 = 0)").count() == 0


def test_flags_of_odd_rows(spark, odd_docs):
    wanted = spark.createDataFrame([(2,), (9,), (None,), (77,)], "doc_id long")
    rows = id_filter.flag_by_ids(odd_docs, wanted, "doc_id", "found").collect()
    assert len(rows) == odd_docs.count()
    assert all(r.found == (r.doc_id in (2, 9)) for r in rows)
    assert id_filter.flag_by_ids(odd_docs, wanted.limit(0), "doc_id", "found").where("found").isEmpty()
