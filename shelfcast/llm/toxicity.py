"""Toxicity scores from a small bidirectional gated recurrent network, trained in NumPy.

Each word enters the network as evidence values: one for the word itself and
one for each of its first 3 to 7 bytes, so that unseen forms of a known insult
count too. An evidence value is the log-odds of toxic against clean training
texts that contain the word or beginning. The network reads overlapping windows
of words in both directions, attention pooling weighs the positions, and the
most toxic window decides the score of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.text_arrays import PUNCTUATION, Words, range_hashes, words

WINDOW, STRIDE, HIDDEN = 32, 16, 8
PREFIX_BYTES = (3, 4, 5, 6, 7)
TABLE_SIZE = 1 << 20
INPUTS = 2 + len(PREFIX_BYTES)  # evidence values and a flag that tells words from padding
#: Most labelled texts of each kind that a model is fitted on.
MAX_TOXIC, MAX_CLEAN = 3000, 6000
CLEAN_WINDOWS = 4


@dataclass
class ToxicityModel:
    """Evidence table, network weights and the calibration of the final score."""

    evidence: np.ndarray
    weights: dict[str, np.ndarray]
    slope: float = 1.0
    offset: float = 0.0


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _slots(w: Words) -> np.ndarray:
    """Evidence table slots of every word: the word and its beginnings, one column each."""
    keys = [w.hashes]
    for n in PREFIX_BYTES:
        keys.append(range_hashes(w.sums, w.begin, np.minimum(w.begin + n, w.end)) + np.uint64(n))
    return np.stack([(k % np.uint64(TABLE_SIZE)).astype(np.int32) for k in keys], axis=1)


def _windows(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word positions and presence of all overlapping windows, and the text of each window."""
    counts = np.diff(starts)
    per_text = np.where(counts > 0, np.maximum(-(-(counts - WINDOW) // STRIDE), 0) + 1, 0)
    text = np.repeat(np.arange(len(counts)), per_text)
    number = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    at = (starts[text] + number * STRIDE)[:, None] + np.arange(WINDOW)
    present = at < starts[text + 1][:, None]
    return np.where(present, at, 0), present, text


def _inputs(evidence: np.ndarray, at: np.ndarray, present: np.ndarray) -> np.ndarray:
    """Network inputs, positions first."""
    x = np.concatenate([evidence, np.ones((len(evidence), 1), np.float32)], axis=1)[at.T]
    return x * present.T[:, :, None]


def _new_weights(rng: np.random.Generator) -> dict[str, np.ndarray]:
    shapes = {"input": (2, INPUTS, 3 * HIDDEN), "state": (2, HIDDEN, 3 * HIDDEN), "bias": (2, 1, 3 * HIDDEN),
              "attention": (2 * HIDDEN,), "output": (2 * HIDDEN,), "output_bias": (1,)}
    return {k: (rng.normal(0, 0.25, s) * ("bias" not in k)).astype(np.float32) for k, s in shapes.items()}


def _forward(p: dict, x: np.ndarray, present: np.ndarray, keep: list | None = None):
    """Logit of each window; ``keep`` collects what the gradients need."""
    steps, n, _ = x.shape
    both = np.stack([x, x[::-1]], axis=1)  # second direction: last word first
    gates = both @ p["input"] + p["bias"]
    h = np.zeros((2, n, HIDDEN), np.float32)
    states = np.empty((steps, 2, n, HIDDEN), np.float32)
    for t in range(steps):
        inner = h @ p["state"]
        zr = _sigmoid(gates[t, :, :, :2 * HIDDEN] + inner[:, :, :2 * HIDDEN])
        z, r = zr[:, :, :HIDDEN], zr[:, :, HIDDEN:]
        new = np.tanh(gates[t, :, :, 2 * HIDDEN:] + r * inner[:, :, 2 * HIDDEN:])
        if keep is not None:
            keep.append((h, z, r, new, inner[:, :, 2 * HIDDEN:]))
        h = new + z * (h - new)
        states[t] = h
    joined = np.concatenate([states[:, 0], states[::-1, 1]], axis=2)
    weight = joined @ p["attention"]
    weight = np.exp(weight - weight.max(axis=0)) * present.T
    weight /= weight.sum(axis=0)
    pooled = np.einsum("tn,tnh->nh", weight, joined)
    return pooled @ p["output"] + p["output_bias"], both, joined, weight, pooled


def _gradients(p: dict, x: np.ndarray, present: np.ndarray, target: np.ndarray, cost: np.ndarray) -> dict:
    """Gradients of the weighted log loss."""
    keep: list = []
    logit, both, joined, weight, pooled = _forward(p, x, present, keep)
    d_logit = (_sigmoid(logit) - target) * cost / len(target)
    g = {"output": pooled.T @ d_logit, "output_bias": d_logit.sum(keepdims=True)}
    d_pooled = d_logit[:, None] * p["output"]
    spread = np.einsum("nh,tnh->tn", d_pooled, joined)
    d_weight = weight * (spread - (weight * spread).sum(axis=0))
    g["attention"] = np.einsum("tn,tnh->h", d_weight, joined)
    d_joined = weight[:, :, None] * d_pooled + d_weight[:, :, None] * p["attention"]
    d_states = np.stack([d_joined[:, :, :HIDDEN], d_joined[::-1, :, HIDDEN:]], axis=1)
    g |= {k: np.zeros_like(p[k]) for k in ("input", "state", "bias")}
    d_h = np.zeros_like(d_states[0])
    for t in range(len(x) - 1, -1, -1):
        h, z, r, new, inner = keep[t]
        d_h = d_h + d_states[t]
        d_new = d_h * (1 - z) * (1 - new * new)
        d_z = d_h * (h - new) * z * (1 - z)
        d_r = d_new * inner * r * (1 - r)
        d_gate = np.concatenate([d_z, d_r, d_new], axis=2)
        d_inner = np.concatenate([d_z, d_r, d_new * r], axis=2)
        g["input"] += both[t].transpose(0, 2, 1) @ d_gate
        g["bias"] += d_gate.sum(axis=1, keepdims=True)
        g["state"] += h.transpose(0, 2, 1) @ d_inner
        d_h = d_h * z + d_inner @ p["state"].transpose(0, 2, 1)
    return g


def _train_network(x: np.ndarray, present: np.ndarray, target: np.ndarray, steps: int = 400,
                   batch: int = 256, rate: float = 0.01, seed: int = 7) -> dict:
    """Fit the network with Adam; both labels get equal weight."""
    rng = np.random.default_rng(seed)
    p = _new_weights(rng)
    mean, square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    cost = np.where(target > 0, 0.5 / max(target.mean(), 1e-6), 0.5 / max(1 - target.mean(), 1e-6)).astype(np.float32)
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(target), min(batch, len(target)))
        for k, v in _gradients(p, x[:, rows], present[rows], target[rows], cost[rows]).items():
            v = np.clip(v, -1, 1)
            mean[k] = 0.9 * mean[k] + 0.1 * v
            square[k] = 0.99 * square[k] + 0.01 * v * v
            p[k] = (p[k] - rate * (1 - step / steps * 0.9) * mean[k] / (1 - 0.9**step)
                    / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return p


def _log_odds(toxic, clean, toxic_texts: int, clean_texts: int) -> np.ndarray:
    share = toxic_texts / (toxic_texts + clean_texts)
    return (np.log((toxic + share) / toxic_texts) - np.log((clean + 1 - share) / clean_texts)).astype(np.float32)


def fit(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Train on labelled texts (1: toxic). Without both labels, every text scores by the only label seen."""
    label = np.array(toxic, np.int64)
    if not len(label) or label.min() == label.max():
        constant = 12.0 if len(label) and label[0] else -12.0
        return ToxicityModel(np.zeros(TABLE_SIZE, np.float32), {}, 0.0, constant)
    column = pa.array(texts, pa.large_string())
    seen = np.zeros((2, TABLE_SIZE), np.float32)
    for w in words(column, True, PUNCTUATION):
        slots = _slots(w)
        for i in range(len(w.starts) - 1):
            seen[label[w.first_row + i], np.unique(slots[w.starts[i]:w.starts[i + 1]])] += 1
    n = np.bincount(label, minlength=2)
    best, more = [], []
    for w in words(column, True, PUNCTUATION):  # a slice at a time: only the chosen windows stay in memory
        if len(w.hashes):
            own = label[w.first_row:w.first_row + len(w.starts) - 1]
            for chosen, found in zip((best, more), _training_windows(w, own, seen, n)):
                chosen.append(found)
    parts = [[np.concatenate(c, axis=axis) for c, axis in zip(zip(*chosen), (1, 0, 0))] for chosen in (best, more)]
    x, present, target = (np.concatenate(c, axis=axis) for c, axis in zip(zip(*parts), (1, 0, 0)))
    weights = _train_network(x, present, target.astype(np.float32))
    slope, offset = _calibrate(_forward(weights, *parts[0][:2])[0], parts[0][2])
    return ToxicityModel(_log_odds(seen[1], seen[0], n[1], n[0]), weights, slope, offset)


def _training_windows(w: Words, label: np.ndarray, seen: np.ndarray, n: np.ndarray) -> list[tuple]:
    """Inputs, presence and label of each text's strongest window, and of further windows of clean texts.

    Labels are for whole texts, so the window with the strongest evidence
    stands for a toxic text. Every window of a clean text is clean, and the most
    suspicious ones teach the most.
    """
    # A text's own words say nothing about unseen texts, so each text's evidence leaves itself out.
    slots, owner = _slots(w), np.repeat(label, np.diff(w.starts))[:, None].astype(np.float32)
    evidence = _log_odds(seen[1][slots] - owner, seen[0][slots] - (1 - owner), n[1], n[0])
    at, present, text = _windows(w.starts)
    strength = np.where(present, evidence.max(axis=1)[at], -9).max(axis=1)
    order = np.lexsort((-strength, text))
    heads = np.flatnonzero(np.diff(text[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(heads, np.diff([*heads, len(order)]))
    further = order[(place > 0) & (place < CLEAN_WINDOWS) & (label[text[order]] == 0)]
    return [(_inputs(evidence, at[rows], present[rows]), present[rows], label[text[rows]]) for rows in (order[heads], further)]


def _calibrate(logit: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn window logits into probabilities (logistic regression by Newton steps)."""
    x = np.stack([logit, np.ones_like(logit)], axis=1).astype(float)
    beta = np.array([1.0, 0.0])
    for _ in range(25):
        q = _sigmoid(x @ beta)
        hessian = (x * (q * (1 - q))[:, None]).T @ x + np.diag([0.05, 0.05])
        beta = beta - np.linalg.solve(hessian, x.T @ (q - label) + 0.05 * (beta - [1.0, 0.0]))
    return float(max(beta[0], 0.05)), float(beta[1])


def score_column(model: ToxicityModel, column: pa.Array) -> np.ndarray:
    """Scores from 0 to 1 of a text column; texts without words get 0."""
    scores = np.zeros(len(column))
    for w in words(column, True, PUNCTUATION):
        if not len(w.hashes):
            continue
        at, present, text = _windows(w.starts)
        if model.weights:
            logit = np.concatenate([
                _forward(model.weights, _inputs(model.evidence[_slots(w)], at[i:i + 4096], present[i:i + 4096]),
                         present[i:i + 4096])[0] for i in range(0, len(at), 4096)])
        else:
            logit = np.zeros(len(at))
        begin = np.flatnonzero(np.diff(text, prepend=-1))
        scores[w.first_row + text[begin]] = _sigmoid(
            model.slope * np.maximum.reduceat(logit, begin) + model.offset)
    return scores


def fit_on(docs: DataFrame, labels: DataFrame, max_toxic: int = MAX_TOXIC, max_clean: int = MAX_CLEAN) -> ToxicityModel:
    """Train on labelled documents, at most ``max_toxic`` and ``max_clean`` of them.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0, 1 or null).
    Labels are picked by a hash of the document id.
    """
    chosen = [labels.where(F.col("toxic") == y).select("doc_id", "toxic").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for y, n in ((1, max_toxic), (0, max_clean))]
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").where(
        "text is not null").orderBy("doc_id", "toxic", "text").select("text", "toxic").toArrow()
    return fit(rows.column("text").to_pylist(), rows.column("toxic").to_pylist())


def toxicity_of(model: ToxicityModel, text: Column) -> Column:
    """Toxicity of each whole text from 0 to 1. Only the text goes to Python and only the score comes back."""
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(score_column(model, column))

    return score(text.cast("string"))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the toxicity of each whole text from 0 to 1 in ``score_col`` (replaced if it exists).

    Null, empty and wordless texts get 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(score_col)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(score_col, pa.array(score_column(shared.value, batch.column(text_col))))

    return docs.mapInArrow(scored, docs.select("*", F.lit(0.0).alias(score_col)).schema)
