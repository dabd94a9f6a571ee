"""Spelling variants: words that differ by one letter, found through pivotal bigrams.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. Bigrams are ranked by how many words have them, rare ones first. A word's
prefix holds its three rarest bigrams; its pivots are the two bigrams of the
prefix that do not overlap and are rarest together. One edit leaves at least one
pivot whole, so of two near words, the one whose prefix ends earlier in the
ranking has a pivot in the prefix of the other, shifted by one place at most.
Pairs that agree in such a bigram are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.text_arrays import byte_sums, range_hashes, text_slices
from shelfcast.session import new_work_dir, shared_dir

MIN_LETTERS = 5
MIN_COUNT = 3
#: A form has to be this many times as frequent as the word that it stands for.
FORM_RATIO = 2
PREFIX_GRAMS = 3
SLICE_BYTES = 2 << 20
_LATIN = 0xC3  # first byte of the letters from U+00C0 to U+00FF
_ASCII_LETTERS = np.zeros(256, bool)
_ASCII_LETTERS[[*range(65, 91), *range(97, 123)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def letter_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of every maximal run of the letters A-Z, a-z and U+00C0 to U+00FF in the texts of a slice."""
    solid = _ASCII_LETTERS[data] | (data == _LATIN)
    solid[1:] |= data[:-1] == _LATIN
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    opens[edges] = solid[edges]
    closes[edges - 1] = solid[edges - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def _strings(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    """The byte ranges ``begin:end`` as an Arrow text column."""
    offsets = np.concatenate([[0], np.cumsum(end - begin)])
    picked = np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], end - begin)
    return pa.Array.from_buffers(pa.large_string(), len(begin), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[picked])])


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS) -> DataFrame:
    """How often each word (``word``, ``n``) occurs in all texts; A-Z count as a-z, null texts have no words."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in text_slices(batch.column(0), SLICE_BYTES):
                data = _LOWER[data]
                begin, end = letter_runs(data, bounds)
                accents = np.concatenate([[0], np.cumsum(data == _LATIN)])
                long = end - begin - (accents[end] - accents[begin]) >= min_letters
                begin, end = begin[long], end[long]
                _, first, times = np.unique(range_hashes(byte_sums(data), begin, end), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [_strings(data, begin[first], end[first]).cast(pa.string()), pa.array(times)], names=["word", "n"])

    found = docs.select(F.col(text_col).cast("string")).mapInArrow(counted, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def choose_pivots(places: list[int], cost: list[int]) -> tuple[int, int]:
    """The two bigrams that do not overlap and cost least together; ``places`` rise and span at least two letters.

    Goes through the places once: the best pair that ends here is this bigram
    with the best single one that ended two or more places before.
    """
    best_one = best_pair = None
    ended = 0
    for here, price in zip(places, cost):
        while places[ended] <= here - 2:
            if best_one is None or cost[ended] < best_one[0]:
                best_one = cost[ended], places[ended]
            ended += 1
        if best_one and (best_pair is None or best_one[0] + price < best_pair[0]):
            best_pair = best_one[0] + price, best_one[1], here
    return best_pair[1:]


def _pivots_and_prefixes(rank: dict[str, tuple[int, int]]):
    """Rows for every word: its prefix bigrams, and whether each is a pivot. ``rank`` has place and count of each bigram."""
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 5000) for b in batches for i in range(0, len(b), 5000)):
            row, gram, place, pivot, last, letters = [], [], [], [], [], []
            for i, word in enumerate(batch.column("word").to_pylist()):
                ranks = [rank[word[p:p + 2]] for p in range(len(word) - 1)]
                border = sorted(ranks)[PREFIX_GRAMS - 1]  # a bigram that ends the prefix is in it wherever it occurs
                places = [p for p, r in enumerate(ranks) if r <= border]
                chosen = choose_pivots(places, [ranks[p][1] for p in places])
                marks = 0
                for letter in word:
                    marks ^= 1 << ord(letter) % 63
                for p in places:
                    row.append(i)
                    gram.append(ranks[p][0])
                    place.append(p)
                    pivot.append(p in chosen)
                    last.append(border[0])
                    letters.append(marks)
            yield pa.RecordBatch.from_arrays(
                [batch.column("word").take(pa.array(row, pa.int64())), pa.array(gram, pa.int32()), pa.array(place, pa.int32()),
                 pa.array(pivot, pa.bool_()), pa.array(last, pa.int32()), pa.array(letters, pa.int64())],
                names=["word", "gram", "place", "pivot", "last", "letters"])
    return described


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (``word``, ``near``), in both orders, of words in ``words`` that one edit apart.

    Words are distinct and have at least four letters. The driver gets one count
    for each pair of letters that occurs, 8,100 at most in the alphabet of ``count_words``.
    """
    grams = words.select(F.explode(F.transform(
        F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))).alias("gram"))
    counts = sorted((r.n, r.gram) for r in grams.groupBy("gram").agg(F.count("*").alias("n")).collect())
    rank = {gram: (i, n) for i, (n, gram) in enumerate(counts)}
    described = words.select("word").mapInArrow(
        _pivots_and_prefixes(rank), "word string, gram int, place int, pivot boolean, last int, letters long")
    folder = new_work_dir(words.sparkSession, "pivotal-grams")
    described.withColumn("length", F.length("word")).write.parquet(folder)
    described = words.sparkSession.read.parquet(folder)
    # An edit before the pivot shifts it by the difference of the lengths, an edit behind it does not.
    shifts = F.array(*[F.struct(F.lit(p).alias("place"), F.lit(n).alias("length")) for p, n in ((0, 0), (0, 1), (1, 1), (0, -1), (-1, -1))])
    asking = described.where("pivot").withColumn("shift", F.explode(shifts)).select(
        "gram", (F.col("place") + F.col("shift.place")).alias("place"), (F.col("length") + F.col("shift.length")).alias("length"),
        "word", "last", "letters")
    index = described.select("gram", "place", "length", F.col("word").alias("near"), F.col("last").alias("near_last"),
                             F.col("letters").alias("near_letters"))
    # One edit changes at most two letters of the parity mask, which spares most exact comparisons.
    close = ((F.col("last") <= F.col("near_last")) & (F.bit_count(F.col("letters").bitwiseXOR(F.col("near_letters"))) <= 2)
             & (F.levenshtein("word", "near", 1) == 1))
    same = [asking[c] == index[c] for c in ("gram", "place", "length")]
    pairs = asking.join(index, [*same, close]).select("word", "near")
    return pairs.union(pairs.select("near", "word")).distinct()


def group_spellings(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Every word of at least ``min_letters`` letters and ``min_count`` uses, with the spelling that it stands for.

    Returns ``word``, ``form`` (its most frequent near word, the first in
    code-point order among equals, if used at least twice as often; else null),
    ``root`` (the last word when forms are followed from ``word``), ``n``,
    ``n_near`` and ``form_n``. Words are runs of the letters A-Z, a-z and U+00C0 to
    U+00FF in whole texts; A-Z count as a-z. Null and empty texts have no words,
    repeated rows count each time, and an empty table gives no rows.
    """
    if min_letters < PREFIX_GRAMS + 1:
        raise ValueError(f"words need at least {PREFIX_GRAMS + 1} letters")
    spark = docs.sparkSession
    folder = new_work_dir(spark, "spellings")
    count_words(docs, text_col, min_letters).where(F.col("n") >= min_count).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    # A word has a bounded number of near words: letters of the alphabet times places.
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    form = -F.col("best.n") >= FORM_RATIO * F.col("n")
    (words.join(best, "word", "left").select(
        "word", F.when(form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(form, -F.col("best.n")).alias("form_n")).write.parquet(f"{folder}/forms"))
    forms = spark.read.parquet(f"{folder}/forms")
    roots = _follow(forms.where("form is not null").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _follow(links: DataFrame) -> DataFrame:
    """Replace each ``root`` by its own root until none has one. Uses double along a chain, so it is short, and rounds halve it."""
    shared_dir(links.sparkSession)
    links = links.checkpoint()
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        if moved.where("next is not null").isEmpty():
            return links
        links = moved.drop("next")
