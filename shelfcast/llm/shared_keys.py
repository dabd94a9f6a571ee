"""Find rows whose 64-bit key also occurs in an earlier document.

A key may occur in a third of all documents. Each task therefore first settles
what it can see itself: of a key's documents in one batch only the earliest
still has to meet the rest of the table, the others already know an earlier
one. Settled rows are spread over all partitions, so no partition collects a
frequent key. Most keys occur once, so there are many rows and few results:
rows travel packed, thousands of numbers in one binary value, dealt by ranges of
keys. A task settles a few ranges at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfcast.llm.text_arrays import mix, runs

#: Rows a task gathers before it settles them (32 bytes each).
BATCH_ROWS = 600_000
#: Ranges of keys, named by their highest bits. A task has to hold all open rows of one.
RANGE_BITS = 12
SETTLED_ROWS = 4096
_PACKED = "part int, settled boolean, key binary, doc binary, place binary, first binary"
_DDL = "key long, doc long, place long, first long"

Rows = tuple[np.ndarray, np.ndarray, np.ndarray]


def _in_order(key: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Order by key, then document; only keys that occur more than once need the second."""
    order = np.argsort(key)
    sizes = np.diff(runs(key[order]))
    repeated = np.repeat(sizes > 1, sizes)
    rows = order[repeated]
    order[repeated] = rows[np.lexsort((doc[rows], key[rows]))]
    return order


def _pack(part: np.ndarray, settled: bool, bounds: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One row for each stretch ``bounds[i]:bounds[i + 1]`` of the columns."""
    ends = pa.py_buffer((bounds * 8).astype(np.int32))
    packed = [pa.Array.from_buffers(pa.binary(), len(part), [None, ends, pa.py_buffer(np.ascontiguousarray(c))]) for c in columns]
    if len(packed) < 4:
        packed.append(pa.array([b""] * len(part), pa.binary()))
    return pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(np.full(len(part), settled)), *packed],
                                      names=["part", "settled", "key", "doc", "place", "first"])


def _unpack(column: pa.Array) -> np.ndarray:
    """The numbers of all rows of a packed column."""
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]].view(np.int64) if data and len(column) else np.zeros(0, np.int64)


def _gathered(parts: Iterable[Rows]) -> Iterator[Rows]:
    held, count = [], 0
    for part in parts:
        held.append(part)
        count += len(part[0])
        if count >= BATCH_ROWS:
            yield tuple(map(np.concatenate, zip(*held)))
            held, count = [], 0
    if count:
        yield tuple(map(np.concatenate, zip(*held)))


def _settle_locally(parts: Iterable[Rows]) -> Iterator[pa.RecordBatch]:
    for key, doc, place in _gathered(parts):
        order = _in_order(key, doc)
        key, doc, place = key[order], doc[order], place[order]
        bounds = runs(key)
        first = np.repeat(doc[bounds[:-1]], np.diff(bounds))
        known = doc > first
        if known.any():
            rows = [x[known] for x in (key, doc, place, first)]
            cuts = np.append(np.arange(0, len(rows[0]), SETTLED_ROWS), len(rows[0]))
            yield _pack(mix(rows[0] + rows[1].view(np.uint64))[cuts[:-1]] >> np.uint64(64 - RANGE_BITS), True, cuts, *rows)
        key, doc, place = key[~known], doc[~known], place[~known]
        part = key >> np.uint64(64 - RANGE_BITS)
        cuts = runs(part)
        yield _pack(part[cuts[:-1]], False, cuts, key, doc, place)


def _result(key: np.ndarray, doc: np.ndarray, place: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (key, doc, place, first)], names=["key", "doc", "place", "first"])


def _settle_ranges(held: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Results among all open rows of some ranges."""
    key, doc, place = map(np.concatenate, zip(*held))
    order = _in_order(key, doc)
    key, doc = key[order], doc[order]
    bounds = runs(key)
    first = np.repeat(doc[bounds[:-1]], np.diff(bounds))
    later = doc > first
    if later.any():
        yield _result(key[later], doc[later], place[order[later]], first[later])


def _settle_sorted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Results of a partition whose packed rows come in the order of their ranges."""
    held, count, last = [], 0, None
    for batch in batches:
        settled = batch.column("settled")
        known = batch.filter(settled)
        if len(known):
            yield _result(*[_unpack(known.column(c)) for c in ("key", "doc", "place", "first")])
        rest = batch.filter(pc.invert(settled))
        part = rest.column("part").to_numpy()
        cuts = runs(part)
        for a, b in zip(cuts[:-1], cuts[1:]):
            if part[a] != last and count >= BATCH_ROWS:
                yield from _settle_ranges(held)
                held, count = [], 0
            last = part[a]
            held.append([_unpack(rest.column(c).slice(a, b - a)).copy() for c in ("key", "doc", "place")])
            count += len(held[-1][0])
    if held:
        yield from _settle_ranges(held)


def rows_seen_earlier(source: DataFrame, keys_of: Callable[[Iterator[pa.RecordBatch]], Iterator[Rows]]) -> DataFrame:
    """Rows (key, doc, place) of ``source`` whose key also occurs in a smaller ``doc``, with one such as ``first``.

    ``keys_of`` turns the Arrow batches of a partition into arrays of keys
    (uint64), documents and places (int64). Rows of a key's smallest document
    are not returned; they appear as ``first`` if any other document has the
    key. ``first`` is the smallest document of the key that the row has met.
    """
    packed = source.mapInArrow(lambda batches: _settle_locally(keys_of(batches)), _PACKED)
    return packed.repartition("part").sortWithinPartitions("part").mapInArrow(_settle_sorted, _DDL)
