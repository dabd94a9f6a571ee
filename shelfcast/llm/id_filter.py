"""Set aside the documents that a join cannot match, before their texts are shuffled.

A bitmap of fixed size marks the hashes of all wanted ids. A document whose bit
is not set is surely not wanted; the others still go through the join, so a full
bitmap costs time, never rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bits of the bitmap: 2 MB on the driver and in every task, whatever the number of ids.
BITS = 1 << 24


def _is_set(marks: np.ndarray, slots: pa.Array) -> np.ndarray:
    slot = slots.to_numpy()
    return (marks[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


class IdMarks:
    """A bitmap over the hashes of the ids in ``wanted`` (column ``id_col``, type long); ``within`` keeps only its bits."""

    def __init__(self, wanted: DataFrame, id_col: str, within: IdMarks | None = None):
        self.id_col = id_col
        value = self._slot() + 1  # Spark's bitmaps begin with 1
        parts = (wanted.select(F.bitmap_bucket_number(value).alias("part"), F.bitmap_bit_position(value).alias("bit"))
                 .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
        marks = np.zeros(BITS // 8, np.uint8)
        for row in parts:
            own = np.frombuffer(bytes(row.bits), np.uint8)
            marks[(row.part - 1) * len(own):row.part * len(own)] = own
        if within:
            marks &= within.shared.value
        self.shared = wanted.sparkSession.sparkContext.broadcast(marks)

    def _slot(self) -> Column:
        return F.pmod(F.xxhash64(self.id_col), F.lit(BITS))

    def select(self, docs: DataFrame, inside: bool, then: Callable = iter, schema: StructType | None = None) -> DataFrame:
        """Rows that may have a wanted id (``inside``) or surely have none, passed through ``then`` in the same task."""
        shared = self.shared

        def picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                marked = _is_set(shared.value, batch.column("_slot"))
                rest = batch.select([n for n in batch.schema.names if n != "_slot"])
                yield rest.filter(pa.array(marked == inside))

        return docs.withColumn("_slot", self._slot()).mapInArrow(lambda batches: then(picked(batches)), schema or docs.schema)


def split_by_ids(docs: DataFrame, wanted: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows that may have an id in ``wanted`` and rows that surely have none.

    Both tables have the column ``id_col`` of type long. A null id counts as any other value.
    """
    marks = IdMarks(wanted, id_col)
    return marks.select(docs, True), marks.select(docs, False)


def flag_by_ids(docs: DataFrame, wanted: DataFrame, id_col: str, flag: str) -> DataFrame:
    """``docs`` with the boolean column ``flag``: whether the id is in ``wanted``.

    A second bitmap marks the ids that are not wanted. Only documents whose bit
    is set in both are joined; the rest are known without moving their texts.
    A null id is never wanted. An existing column ``flag`` is replaced.
    """
    wanted = wanted.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    inside = IdMarks(wanted, id_col)
    both = IdMarks(docs.select(id_col).join(wanted, id_col, "left_anti"), id_col, within=inside)
    shared = inside.shared

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(batch.num_columns - 1, flag, pa.array(_is_set(shared.value, batch.column(flag))))

    docs = docs.drop(flag)
    known = both.select(docs.withColumn(flag, inside._slot()), False, look_up, docs.withColumn(flag, F.lit(True)).schema)
    joined = both.select(docs, True).join(wanted.withColumn(flag, F.lit(True)), id_col, "left")
    return known.unionByName(joined.withColumn(flag, F.coalesce(flag, F.lit(False))))
