"""Quality rules judged together: an isolation forest over the statistics that text rules look at.

Every document gets a row of statistics: words, symbols, repeated lines and word
sequences, letters and capitals. Two base rules reject texts that are too short
to judge or repeat themselves. The forest judges the others by the shares that
the remaining rules look at. Each tree splits random shares at random values; a
document that few splits set apart from the rest is an anomaly. An isolation
tree is by its nature grown on a few hundred rows, whatever the size of the
corpus: with more, anomalies hide each other. The score from which a document is
rejected is learned from all labelled rows: the one that tells good from poor
documents best, but high enough to keep nearly all good ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.text_arrays import first_windows, mix, range_hashes, text_slices, window_hashes, words

REPEAT_WINDOW = 8
TREES = 100
ROWS_PER_TREE = 256
#: Scores are told apart by so many decimals when the threshold is learned.
SCORE_DIGITS = 5
GOOD_KEPT = 0.995
MIN_WORDS = 20
MOST_REPEATED_PERCENT = 30
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_MORE = ["n_chars", "n_letters", "n_capitals"]


def _bytes(text: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(text.encode())] = True
    return table


_SYMBOLS = _bytes("#*$%&|<>")
_CAPITALS = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTERS = _CAPITALS | _bytes("abcdefghijklmnopqrstuvwxyz") | (np.arange(256) >= 0xC0)  # other scripts: their first bytes
_FIRST_BYTES = (np.arange(256) & 0xC0) != 0x80


def _times_in_text(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each key occurs in its own text, and whether it is the first one counted there."""
    own = mix(keys + mix(text.astype(np.uint64) + np.uint64(1)))
    _, first, place, times = np.unique(own, return_index=True, return_inverse=True, return_counts=True)
    is_first = np.zeros(len(keys), bool)
    is_first[first] = True
    return times[place], is_first


def text_statistics(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (first row, statistics): one row per text, one column for each name in ``COUNTS`` and ``_MORE``.

    A line counts as repeated if it holds a word and equals an earlier line of
    its text; a word, if a window of eight words around it occurs twice.
    """
    for (row, data, bounds), w in zip(text_slices(column), words(column)):
        n = len(bounds) - 1

        def per_text(marks: np.ndarray, starts: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
            return sums[starts[1:]] - sums[starts[:-1]]

        characters = np.concatenate([[0], np.cumsum(_FIRST_BYTES[data])])
        lengths = characters[w.end] - characters[w.begin]

        breaks = np.flatnonzero(data == 10)
        begin = np.unique(np.concatenate([bounds[:-1], breaks + 1]))
        begin = begin[begin < len(data)]
        text_of_line = np.searchsorted(bounds, begin, "right") - 1
        end = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, begin)], bounds[text_of_line + 1])
        filled = np.searchsorted(w.begin, end) > np.searchsorted(w.begin, begin)
        begin, end, text_of_line = begin[filled], end[filled], text_of_line[filled]
        _, new_line = _times_in_text(range_hashes(w.sums, begin, end), text_of_line)

        position, text = first_windows(w.starts, REPEAT_WINDOW)
        times, _ = _times_in_text(window_hashes(w.hashes, REPEAT_WINDOW)[position], text)
        steps = np.zeros(len(w.hashes) + 1, np.int64)
        np.add.at(steps, position[times > 1], 1)
        np.add.at(steps, position[times > 1] + REPEAT_WINDOW, -1)

        yield row, np.stack([
            np.diff(w.starts), per_text(lengths, w.starts), per_text(_SYMBOLS[data], bounds),
            np.bincount(text_of_line[~new_line], minlength=n), per_text(np.cumsum(steps)[:-1] > 0, w.starts),
            np.diff(characters[bounds]), per_text(_LETTERS[data], bounds), per_text(_CAPITALS[data], bounds)], axis=1)


def add_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with the statistics of each whole text; clashing columns are replaced.

    Null texts count as empty: all their statistics are 0.
    """
    names = [*COUNTS, *_MORE]
    kept = [c for c in docs.columns if c != text_col and c not in names]
    source = docs.select(*kept, F.col(text_col).cast("string").alias("_text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = batch.columns[:-1]
            for row, found in text_statistics(batch.column("_text")):
                yield pa.RecordBatch.from_arrays(
                    [*[c.slice(row, len(found)) for c in others], *[pa.array(x) for x in found.T.astype(np.int64)]],
                    names=[*kept, *names])

    return source.mapInArrow(counted, docs.select(*kept, *[F.lit(0).cast("long").alias(c) for c in names]).schema)


def fails_base_rules() -> Column:
    """Fewer than ``MIN_WORDS`` words, or more than ``MOST_REPEATED_PERCENT`` of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def _traits(counts: np.ndarray) -> np.ndarray:
    """What the trees split on: word length and shares of symbols, letters and capitals, whatever the size of the text."""
    n_words, word_chars, symbols, _, _, chars, letters, capitals = counts.astype(float).T
    some_words, some_chars = np.maximum(n_words, 1), np.maximum(chars, 1)
    return np.stack([word_chars / some_words, symbols / some_words, letters / some_chars, capitals / some_chars], axis=1)


def _usual_depth(n: np.ndarray | int) -> np.ndarray:
    """Mean path length of an unsuccessful search in a random binary tree of ``n`` rows."""
    n = np.maximum(n, 1).astype(float) if isinstance(n, np.ndarray) else max(float(n), 1.0)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, np.where(n == 2, 1.0, 0.0))


@dataclass
class IsolationForest:
    """Trees as arrays: the children of node ``i`` are ``2 i + 1`` and ``2 i + 2``; a trait of -1 marks a leaf."""

    trait: np.ndarray
    value: np.ndarray
    path: np.ndarray
    rows: int
    reject_from: float = np.inf

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Anomaly of each row of statistics from 0 to 1; about 0.5 is usual, and short paths score higher."""
        x, total = _traits(counts), np.zeros(len(counts))
        for trait, value, path in zip(self.trait, self.value, self.path):
            node = np.zeros(len(x), np.int64)
            for _ in range(int(np.log2(len(trait) + 1)) - 1):
                at = trait[node]
                child = 2 * node + 1 + (x[np.arange(len(x)), at] >= value[node])
                node = np.where(at >= 0, child, node)
            total += path[node]
        return 2 ** (-total / max(len(self.trait), 1) / max(float(_usual_depth(self.rows)), 1e-9))


def grow_forest(counts: np.ndarray, trees: int = TREES, rows_per_tree: int = ROWS_PER_TREE, seed: int = 3) -> IsolationForest:
    """Random trees over a sample of statistics rows, each over ``rows_per_tree`` of them."""
    rng, x = np.random.default_rng(seed), _traits(counts)
    rows = min(rows_per_tree, len(x))
    depth = int(np.ceil(np.log2(max(rows, 2))))
    size = 2 ** (depth + 1) - 1
    trait, value, path = np.full((trees, size), -1), np.zeros((trees, size)), np.zeros((trees, size))
    for tree in range(trees if rows else 0):
        todo = [(0, 0, rng.choice(len(x), rows, replace=False))]
        while todo:
            node, level, members = todo.pop()
            low, high = x[members].min(axis=0), x[members].max(axis=0)
            varied = np.flatnonzero(high > low)
            if level == depth or not len(varied):
                path[tree, node] = level + float(_usual_depth(len(members)))
                continue
            at = rng.choice(varied)
            cut = rng.uniform(low[at], high[at])
            cut = high[at] if cut <= low[at] else cut
            right = x[members, at] >= cut
            trait[tree, node], value[tree, node] = at, cut
            todo += [(2 * node + 1, level + 1, members[~right]), (2 * node + 2, level + 1, members[right])]
    return IsolationForest(trait, value, path, rows)


def best_threshold(scores: np.ndarray, good: np.ndarray, good_kept: float = GOOD_KEPT, times: np.ndarray | None = None) -> float:
    """The score, half-way between two rows, that tells poor from good rows best while ``good_kept`` of the good ones stay below it.

    A row counts ``times`` (once by default). Without good or without poor rows nothing is rejected.
    """
    if good.all() or not good.any():
        return np.inf
    order = np.argsort(-scores, kind="stable")
    ranked, is_good, times = scores[order], good[order], np.ones(len(good)) if times is None else times[order]
    lost = np.cumsum(times * is_good) / (times * is_good).sum()
    gain = np.cumsum(times * ~is_good) / (times * ~is_good).sum() - lost
    last_of_tie = np.append(ranked[1:] != ranked[:-1], True)
    gain = np.where(last_of_tie & (lost <= 1 - good_kept), gain, -1.0)
    best = int(gain.argmax())
    return float(ranked[best:best + 2].mean()) if gain[best] > 0 else np.inf


def fit_quality_forest(statistics: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                       label_col: str = "quality") -> IsolationForest:
    """Grow a forest and learn its threshold from all of ``labels`` (1: good, 0: poor).

    The driver gets ``TREES * ROWS_PER_TREE`` rows of statistics for the trees,
    picked by a hash of their values, and how many good and poor documents have
    each score. Null labels and labels without a document are ignored.
    """
    names = [*COUNTS, *_MORE]
    picked = statistics.select(F.xxhash64(id_col, *names).alias("_pick"), *names).orderBy("_pick").limit(TREES * ROWS_PER_TREE).toArrow()
    forest = grow_forest(np.stack([picked.column(c).to_numpy() for c in names], axis=1))
    known = labels.where(F.col(label_col).isNotNull()).groupBy(id_col).agg(F.min(label_col).cast("long").alias("_good"))
    counts = judge_quality(statistics.join(known, id_col), forest).groupBy(
        F.round("anomaly", SCORE_DIGITS).alias("score"), (F.col("_good") == 1).alias("good")).agg(F.count("*").alias("times")).toArrow()
    score, good, times = (counts.column(c).to_numpy() for c in ("score", "good", "times"))
    forest.reject_from = best_threshold(score, good.astype(bool), times=times)
    return forest


def judge_quality(statistics: DataFrame, forest: IsolationForest) -> DataFrame:
    """``statistics`` with ``anomaly`` (0 to 1) and ``usual`` (below the learned threshold); clashing columns are replaced."""
    shared = statistics.sparkSession.sparkContext.broadcast(forest)
    statistics = statistics.drop("anomaly", "usual")

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores(np.stack([batch.column(c).to_numpy() for c in (*COUNTS, *_MORE)], axis=1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), pa.array(scores < shared.value.reject_from)],
                names=[*batch.schema.names, "anomaly", "usual"])

    return statistics.mapInArrow(judged, statistics.select("*", F.lit(0.0).alias("anomaly"), F.lit(True).alias("usual")).schema)
