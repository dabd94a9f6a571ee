"""Cross-entropy difference: how much more a text resembles a target corpus than the background.

Two word models, one counted on target texts and one on all texts, share one
vocabulary of words and word pairs. Each token's loss mixes the pair and the
word estimate. The score is the mean of target loss minus background loss over
all tokens of a text: the lower, the closer to the target.

Every word and every pair has a count of its own, in a table that grows with the
corpus. The most frequent ones are sent to every task; for the others, each text
asks the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.text_arrays import mix, runs, words
from shelfcast.session import new_work_dir

#: Words and pairs whose counts every task holds (24 bytes each); changes the work, not the scores.
FREQUENT = 1 << 20
PAIR_SHARE = 0.6
#: Words and pairs that a task gathers before it adds them up.
BATCH_KEYS = 4_000_000
_COUNTS = ["target", "background"]


@dataclass
class LanguageModels:
    """Counts of the target and the background by key; the last bit of a key is 0 for words and 1 for pairs."""

    table: DataFrame
    totals: np.ndarray
    vocabulary: int
    keys: np.ndarray
    counts: np.ndarray


def _tokens(column: pa.Array) -> Iterator[tuple]:
    """(words, key of each word, key of each word with the one before, whether there is one before)."""
    for w in words(column, lower=True):
        word, pair = w.hashes & ~np.uint64(1), np.zeros(len(w.hashes), np.uint64)
        pair[1:] = mix(w.hashes[:-1] * np.uint64(3) + w.hashes[1:]) | np.uint64(1)
        follows = np.ones(len(word), bool)
        follows[w.starts[:-1][np.diff(w.starts) > 0]] = False
        yield w, word.view(np.int64), pair.view(np.int64), follows


def _added_up(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    keys, chosen = map(np.concatenate, zip(*held))
    order = np.argsort(keys)
    keys, bounds = keys[order], runs(keys[order])
    target = np.add.reduceat(chosen[order], bounds[:-1], dtype=np.int64)
    table = pa.RecordBatch.from_arrays([pa.array(keys[bounds[:-1]]), pa.array(target), pa.array(np.diff(bounds))],
                                       names=["key", *_COUNTS])
    for i in range(0, len(table), 100_000):
        yield table.slice(i, 100_000)


def _look_up(keys: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each key in the sorted ``known``, and whether it is there."""
    if not len(known):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return at, known[at] == keys


def train_models(docs: DataFrame, target: str, text_col: str = "text", frequent: int = FREQUENT) -> LanguageModels:
    """Count both models over all rows; the boolean SQL expression ``target`` marks target texts (null: not)."""
    spark = docs.sparkSession
    source = docs.select(F.col(text_col).cast("string"), F.coalesce(F.expr(target), F.lit(False)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            chosen = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for w, word, pair, follows in _tokens(batch.column(0)):
                mine = np.repeat(chosen[w.first_row:w.first_row + len(w.starts) - 1], np.diff(w.starts))
                held.append((np.concatenate([word, pair[follows]]), np.concatenate([mine, mine[follows]])))
                size += len(held[-1][0])
                if size >= BATCH_KEYS:
                    yield from _added_up(held)
                    held, size = [], 0
        if size:
            yield from _added_up(held)

    folder = new_work_dir(spark, "word-counts")
    (source.mapInArrow(count, "key long, target long, background long")
     .groupBy("key").agg(*[F.sum(c).alias(c) for c in _COUNTS]).write.parquet(folder))
    table = spark.read.parquet(folder)
    is_word = F.col("key").bitwiseAND(F.lit(1)) == 0
    rows, vocabulary, *totals = table.agg(F.count("*"), F.count_if(is_word), *[
        F.coalesce(F.sum(F.when(is_word, F.col(c))), F.lit(0)) for c in _COUNTS]).first()
    least = table.agg(F.percentile_approx("background", 1 - frequent / rows)).first()[0] if rows > frequent else 0
    top = table.where(F.col("background") > least).toArrow().sort_by("key")
    return LanguageModels(table, np.array(totals, float), vocabulary, top.column("key").to_numpy(),
                          np.stack([top.column(c).to_numpy() for c in _COUNTS]))


def score_texts(docs: DataFrame, models: LanguageModels, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, ``target_loss``, ``background_loss`` (means per token) and their ``difference``.

    Existing columns of these names are replaced. Texts without words (null,
    empty) have 0 tokens and null losses.
    """
    new = ["target_loss", "background_loss", "difference"]
    docs = docs.drop("n_tokens", *new)
    totals, vocabulary = models.totals, models.vocabulary
    shared = docs.sparkSession.sparkContext.broadcast((models.keys, models.counts))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).to_numpy()
            for w, word, pair, follows in _tokens(batch.column(1)):
                text = np.repeat(names[w.first_row:w.first_row + len(w.starts) - 1], np.diff(w.starts))
                keys, text = np.concatenate([word, pair[follows]]), np.concatenate([text, text[follows]])
                rare = ~_look_up(keys, shared.value[0])[1]
                yield pa.RecordBatch.from_arrays([pa.array(text[rare]), pa.array(keys[rare])], names=["_name", "key"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            answers = batch.column("_answers").flatten()
            asked, first = np.unique(answers.field("key").to_numpy(), return_index=True)
            told = np.stack([answers.field(c).to_numpy()[first] for c in _COUNTS])

            def counts_of(keys: np.ndarray) -> np.ndarray:
                found = np.repeat([[0], [1]], len(keys), axis=1)  # what the answers leave out
                for known, counts in (shared.value, (asked, told)):
                    at, there = _look_up(keys, known)
                    found[:, there] = counts[:, at[there]]
                return found

            tokens, sums = np.zeros(len(batch), np.int64), np.zeros((2, len(batch)))
            for w, word, pair, follows in _tokens(batch.column(text_col).cast(pa.string())):
                rows = slice(w.first_row, w.first_row + len(w.starts) - 1)
                tokens[rows] = np.diff(w.starts)
                text = np.repeat(np.arange(len(w.starts) - 1), np.diff(w.starts))
                single, together = counts_of(word), counts_of(pair)
                before = np.where(follows, np.roll(single, 1, axis=1), 0)
                share = PAIR_SHARE * before / (before + 1)
                chance = (single + 0.5) / (totals[:, None] + 0.5 * (vocabulary + 1))
                losses = -np.log(share * together / np.maximum(before, 1) + (1 - share) * chance)
                for total, loss in zip(sums, losses):
                    total[rows] = np.bincount(text, loss, minlength=len(w.starts) - 1)
            means = sums / np.maximum(tokens, 1)
            columns = [pa.array(x, mask=tokens == 0) for x in (means[0], means[1], means[0] - means[1])]
            kept = batch.select([n for n in batch.schema.names if n != "_answers"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(tokens), *columns],
                                             names=[*kept.schema.names, "n_tokens", *new])

    # Texts are named by their hash, so copies share the answers. Most rare pairs occur once, outside the target: no answer means that.
    named = docs.withColumn("_name", F.xxhash64(F.col(text_col).cast("string")))
    asked = named.select("_name", F.col(text_col).cast("string")).mapInArrow(ask, "_name long, key long")
    answers = (asked.join(models.table, "key", "left")
               .select("_name", "key", *[F.coalesce(c, F.lit(0)).alias(c) for c in _COUNTS])
               .where("target <> 0 or background <> 1").dropDuplicates(["_name", "key"])
               .groupBy("_name").agg(F.collect_list(F.struct("key", *_COUNTS)).alias("_answers")))
    missing = F.when(F.rand() < 2, F.lit(0.0))
    schema = docs.select("*", F.lit(0).cast("long").alias("n_tokens"), *[missing.alias(c) for c in new]).schema
    return named.join(answers, "_name", "left").select(*docs.columns, "_answers").mapInArrow(score, schema)
