"""Document fingerprints of a size that follows the text: all shingle hashes below a fixed threshold.

A shingle is a run of 16 bytes. Every shingle whose hash lies in the lowest
sixteenth is kept, whatever the document, so the same shingle is kept or dropped
everywhere. Fingerprints can therefore be merged by union, and the share of a
short text inside a very long one can be estimated without bias. A text that
would keep nothing keeps its smallest hash.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.text_arrays import byte_sums, mix, range_hashes, text_slices

SHINGLE_BYTES = 16
KEPT_BITS = 4  # one hash in 2**KEPT_BITS is kept


def _encode(hashes: np.ndarray) -> str:
    return base64.b64encode(np.unique(hashes).astype("<u4").tobytes()).decode()


def decode(fingerprint: str | None) -> np.ndarray:
    """The sorted distinct hashes in a fingerprint."""
    return np.frombuffer(base64.b64decode(fingerprint or ""), "<u4")


def merge(*fingerprints: str) -> str:
    """Fingerprint of the combined texts."""
    return _encode(np.concatenate([decode(f) for f in fingerprints])) if fingerprints else ""


def likeness(a: str | None, b: str | None) -> float:
    """Estimated share of common shingles among all shingles of both texts; two empty texts are alike."""
    if a == b or not (a or b):
        return 1.0
    a, b = decode(a), decode(b)
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common)


def containment(part: str | None, whole: str | None) -> float:
    """Estimated share of the shingles of ``part`` that ``whole`` has; an empty text is part of any."""
    part = decode(part)
    return len(np.intersect1d(part, decode(whole), assume_unique=True)) / len(part) if len(part) else 1.0


def fingerprint_column(column: pa.Array) -> list[str]:
    """Fingerprint of every text; null and empty texts get an empty one."""
    found = []
    for _, data, bounds in text_slices(column):
        sums = byte_sums(data)
        begin = np.arange(max(len(data) - SHINGLE_BYTES + 1, 0))
        hashes = mix(range_hashes(sums, begin, begin + SHINGLE_BYTES))
        low = np.flatnonzero(hashes >> np.uint64(64 - KEPT_BITS) == 0)
        kept = hashes[low]
        first, last = np.searchsorted(low, bounds[:-1]), np.searchsorted(low, bounds[1:] - SHINGLE_BYTES, "right")
        for a, b, i, j in zip(bounds[:-1], bounds[1:], first, last):
            if j > i:
                values = kept[i:j]
            elif b - a >= SHINGLE_BYTES:
                values = hashes[a:b - SHINGLE_BYTES + 1].min(keepdims=True)
            else:
                values = mix(range_hashes(sums, np.array([a]), np.array([b]))) if b > a else hashes[:0]
            found.append(_encode((values >> np.uint64(32 - KEPT_BITS)) & np.uint64(0xFFFFFFFF)))
    return found


def add_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``df`` with the fingerprint of each text column named in ``columns`` (text column: new column)."""
    df = df.drop(*columns.values())

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = [pa.array(fingerprint_column(batch.column(c)), pa.string()) for c in columns]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, *columns.values()])

    return df.mapInArrow(added, df.select("*", *[F.lit("").alias(c) for c in columns.values()]).schema)


def compare_texts(text: Column, *others: Column) -> Column:
    """Fingerprint of each text and of the other texts beside it, in one pass.

    Returns a struct of ``fingerprint`` and ``others``, an array with the
    ``fingerprint`` of each other text and its ``likeness`` to the first one
    (0 to 1). Null and empty texts have empty fingerprints.
    """
    @F.arrow_udf("fingerprint string, others array<struct<fingerprint: string, likeness: double>>")
    def compare(*columns: pa.Array) -> pa.Array:
        own, *rest = map(fingerprint_column, columns)
        beside = [[{"fingerprint": b, "likeness": likeness(a, b)} for b in row] for a, *row in zip(own, *rest)]
        kind = pa.list_(pa.struct([("fingerprint", pa.string()), ("likeness", pa.float64())]))
        return pa.StructArray.from_arrays([pa.array(own, pa.string()), pa.array(beside, kind)], names=["fingerprint", "others"])

    return compare(text, *others)
