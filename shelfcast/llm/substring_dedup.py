"""Removal of passages that an earlier document already has, by level-wise doubling.

Windows repeated at one length alone are looked at again at twice that length:

1. Every window of ``window`` words is represented by one run of about half
   its length, the one with the smallest hash among those inside it. Equal
   windows contain the same run, so a window whose run occurs in one document
   only cannot be repeated and is dropped here. Few runs represent all
   windows, so this level moves a fraction of the text.
2. Windows of the full length are compared only where the half-length run
   survived. What survives here is repeated; a longer repeated passage is the
   union of such windows, so no further level can add a word.

Windows are compared by 64-bit hashes of their word sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.id_filter import IdMarks
from shelfcast.llm.shared_keys import rows_seen_earlier
from shelfcast.llm.text_arrays import first_windows, mix, window_hashes, words
from shelfcast.session import new_work_dir

WINDOW = 13
_NO_ID = (1 << 63) - 1


def _half_length_keys(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each window of ``window`` words, the smallest hash of the half-length runs inside it."""
    half = max(1, window // 2)
    lowest = mix(window_hashes(hashes, half))
    span = window - half + 1
    count, reach = len(hashes) - window + 1, 1
    while 2 * reach <= span:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    return np.minimum(lowest[:count], lowest[span - reach:span - reach + count])


def _text_windows(batch: pa.RecordBatch, window: int) -> Iterator[tuple]:
    docs = batch.column("_doc").to_numpy(zero_copy_only=False)
    for w in words(batch.column("_text")):
        position, text = first_windows(w.starts, window)
        if len(position):
            yield w, position, text, docs[w.first_row + text], _half_length_keys(w.hashes, window)[position]


def _runs_of_half_length(window: int):
    def keys_of(batches):
        for batch in batches:
            for _, _, text, doc, key in _text_windows(batch, window):
                new = np.ones(len(key), bool)
                new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
                yield key[new], doc[new], np.zeros(int(new.sum()), np.int64)
    return keys_of


def _surviving_windows(window: int):
    def keys_of(batches):
        for batch in batches:
            kept = batch.column("_keys")
            for w, position, text, doc, key in _text_windows(batch, window):
                bounds = np.searchsorted(text, np.arange(len(w.starts)))
                found = np.zeros(len(key), bool)
                tags = np.zeros(len(w.starts) - 1, np.int64)
                for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    if a < b:
                        shared = kept[w.first_row + i].values.to_numpy(zero_copy_only=False).view(np.uint64)
                        found[a:b] = np.isin(key[a:b], shared)
                        tags[i] = _tag(batch.column("_text")[w.first_row + i].as_py())
                place = (tags[text] << 32) | (position - w.starts[text])
                yield window_hashes(w.hashes, window)[position[found]], doc[found], place[found]
    return keys_of


def _tag(text: str) -> int:
    """31 bits that tell texts of one document id apart."""
    return zlib.crc32(text.encode()) >> 1


def _without_repeats(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, len(b), 1000)):
            kept, n_words, n_removed = [], [], []
            found = batch.column("_places") if "_places" in batch.schema.names else pa.nulls(len(batch))
            for text, places in zip(batch.column("_text"), found):
                text = text.as_py() or ""
                parts = text.encode().split()
                n_words.append(len(parts))
                if places.is_valid:
                    at = places.values.to_numpy(zero_copy_only=False)
                    at = at[(at >> 32) == _tag(text)] & 0xFFFFFFFF
                    steps = np.bincount(at, minlength=len(parts) + 1) - np.bincount(
                        at + window, minlength=len(parts) + 1)[:len(parts) + 1]
                    parts = list(compress(parts, np.cumsum(steps)[:-1] == 0))
                kept.append(b" ".join(parts).decode())
                n_removed.append(n_words[-1] - len(parts))
            rest = [c for n, c in zip(batch.schema.names, batch.columns) if n not in ("_text", "_places", "_doc")]
            names = [n for n in batch.schema.names if n not in ("_text", "_places", "_doc")]
            yield pa.RecordBatch.from_arrays(
                [*rest, pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                names=[*names, "kept_text", "n_words", "n_removed"])
    return cut


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW) -> DataFrame:
    """Cut every word that lies in a window of ``window`` words that a document with a smaller id also has.

    Returns the columns of ``docs`` (clashing ones replaced) plus ``kept_text``
    (the kept words, one space between), ``n_words`` and ``n_removed``. Windows
    are judged on the input, not on what is left.

    Null and empty texts have no words. Rows without an id come after all
    others. Rows that share an id never cut each other. Repeated rows stay.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "repeated-passages")
    docs = docs.drop("kept_text", "n_words", "n_removed")
    marked = docs.withColumn("_doc", F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID))).withColumn(
        "_text", F.col(text_col).cast("string"))
    texts = marked.select("_doc", "_text")
    (rows_seen_earlier(texts, _runs_of_half_length(window))
     .select("key", F.explode(F.array("doc", "first")).alias("_doc"))
     .groupBy("_doc").agg(F.collect_set("key").alias("_keys")).write.parquet(f"{folder}/half"))
    shared = spark.read.parquet(f"{folder}/half")
    candidates = IdMarks(shared, "_doc").select(texts, True)
    (rows_seen_earlier(candidates.join(shared, "_doc"), _surviving_windows(window))
     .groupBy(F.col("doc").alias("_doc")).agg(F.collect_list("place").alias("_places")).write.parquet(f"{folder}/full"))
    places = spark.read.parquet(f"{folder}/full")
    marks = IdMarks(places, "_doc")
    schema = docs.select("*", F.lit("").alias("kept_text"), F.lit(0).cast("long").alias("n_words"),
                         F.lit(0).cast("long").alias("n_removed")).schema
    # Only documents that lose words, and a few that share their hash, move for the join.
    touched = marks.select(marked, True).join(places, "_doc", "left").select(*marked.columns, "_places")
    return touched.mapInArrow(_without_repeats(window), schema).union(
        marks.select(marked, False, _without_repeats(window), schema))
