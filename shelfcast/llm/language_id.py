"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A three-letter sequence is the
product of its letters' vectors, each rotated by its position (binding). A
text's vector is the sum over its sequences (bundling), and a language's
prototype the sum over its texts. Texts are compared with prototypes by cosine,
after the part that all prototypes have in common is taken away.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 512
UNKNOWN = "und"
_SYMBOLS = 1024  # letters beyond this many share vectors; 0 stands for a gap between words


@cache
def _letter_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = np.random.Generator(np.random.PCG64(11)).choice(np.array([-1, 1], np.int8), (_SYMBOLS, DIMENSIONS))
    return tuple(np.ascontiguousarray(np.roll(vectors, shift, axis=1)) for shift in range(3))


@cache
def _symbol_of_code_point() -> np.ndarray:
    letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    return np.where(letters, np.arange(0x110000) % (_SYMBOLS - 1) + 1, 0).astype(np.int32)


def text_vector(text: str | None) -> np.ndarray | None:
    """Unit vector of a whole text, or None if it has no letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    symbols = np.concatenate([[0], _symbol_of_code_point()[codes], [0]])
    kept = np.ones(len(symbols), bool)
    kept[1:] = (symbols[1:] > 0) | (symbols[:-1] > 0)
    symbols = symbols[kept]
    if len(symbols) < 3:
        return None
    grams, counts = np.unique((symbols[:-2] << 20) | (symbols[1:-1] << 10) | symbols[2:], return_counts=True)
    first, second, third = _letter_vectors()
    total = np.zeros(DIMENSIONS, np.float32)
    for i in range(0, len(grams), 8192):
        g = grams[i:i + 8192]
        bound = first[g >> 20] * second[(g >> 10) & 1023] * third[g & 1023]
        total += counts[i:i + 8192].astype(np.float32) @ bound.astype(np.float32)
    norm = np.linalg.norm(total)
    return total / norm if norm > 0 else None


@dataclass
class LanguageModel:
    """Unit prototypes of the learned languages around their common part."""

    languages: list[str]
    common: np.ndarray
    prototypes: np.ndarray

    def scores(self, text: str | None) -> np.ndarray | None:
        """Score of every language from 0 (opposite) to 1 (same direction as the prototype), or None without letters."""
        vector = text_vector(text)
        if vector is None or not self.languages:
            return None
        vector = vector - self.common
        cosine = self.prototypes @ vector / max(float(np.linalg.norm(vector)), 1e-9)
        return np.clip((1 + cosine) / 2, 0, 1)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with the highest score, and that score."""
        scores = self.scores(text)
        if scores is None:
            return UNKNOWN, 0.0
        best = int(scores.argmax())
        return self.languages[best], float(scores[best])


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Bundle all rows of ``labelled`` into one prototype per language.

    Every task sums its own texts, so a frequent language moves no more data
    than a rare one. The driver gets one vector per language. Rows with a null
    language or a text without letters are ignored.
    """
    def bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                vector = text_vector(text.as_py()) if lang is not None else None
                if vector is not None:
                    sums[lang] = sums.get(lang, 0) + vector.astype(np.float64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
            names=["lang", "vector"])

    parts = labelled.select(F.col(text_col).cast("string"), F.col(lang_col).cast("string")).mapInArrow(
        bundles, "lang string, vector array<double>")
    sums = (parts.select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("total"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "total"))).alias("vector"))
            .orderBy("lang").collect())
    languages = [row.lang for row in sums]
    prototypes = np.array([[x.total for x in row.vector] for row in sums]).reshape(len(sums), DIMENSIONS)
    prototypes /= np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9)
    common = prototypes.mean(axis=0) if len(languages) > 1 else np.zeros(DIMENSIONS)
    prototypes = prototypes - common
    prototypes /= np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9)
    return LanguageModel(languages, common.astype(np.float32), prototypes.astype(np.float32))


def lowest_usual_score(labelled: DataFrame, model: LanguageModel, share: float = 0.01,
                       text_col: str = "text", lang_col: str = "lang") -> float:
    """The score for their own language that all but ``share`` of the labelled texts reach.

    Some language is always the nearest, so only a text's score can tell that it
    is written in none of them. Without a labelled text the result is 0.
    """
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def own_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {lang: i for i, lang in enumerate(shared.value.languages)}
        for batch in batches:
            found = [(shared.value.scores(text.as_py()), place[lang])
                     for text, lang in zip(batch.column(0), batch.column(1).to_pylist()) if lang in place]
            yield pa.RecordBatch.from_arrays([pa.array([float(x[i]) for x, i in found if x is not None], pa.float64())],
                                             names=["score"])

    scores = labelled.select(F.col(text_col).cast("string"), F.col(lang_col).cast("string")).mapInArrow(own_scores, "score double")
    return scores.agg(F.percentile_approx("score", share)).first()[0] or 0.0


def language_of(model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang`` and ``score`` of each whole text. Only the text goes to Python and only these come back."""
    @F.arrow_udf("lang string, score double")
    def identify(column: pa.Array) -> pa.Array:
        found = [model.predict(text.as_py()) for text in column]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                                          names=["lang", "score"])

    return identify(text.cast("string"))


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1) of each whole text; existing ones are replaced.

    Null texts and texts without a letter get ``und`` and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "lang_score")

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column(text_col)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                names=[*batch.schema.names, "lang_pred", "lang_score"])

    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("lang_score")).schema
    return docs.mapInArrow(predicted, schema)
