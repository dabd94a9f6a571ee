"""Candidate keys of the Jaccard join: similar sets always have enough of them in common."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import shared_keys
from shelfcast.llm.set_join import _describe, _families, _part_keys


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_similar_sets_share_the_promised_number_of_keys(percent):
    rng = np.random.default_rng(percent)
    for size in [1, 2, 3, 5, 9, 10, 20, 57, 150, 400, 1500]:
        for _ in range(20):
            pool = np.unique(rng.integers(0, 2**64, 2 * size + 4, dtype=np.uint64))
            rng.shuffle(pool)
            union = size + int(rng.integers(0, size * (100 - percent) // percent + 1))
            own = int(rng.integers(0, union - size + 1))  # shingles that only the first set has
            first, second = np.sort(pool[:size + own]), np.sort(np.concatenate([pool[:size], pool[size + own:union]]))
            starts = np.array([0, len(first), len(first) + len(second)])
            of, keys, least = _part_keys(starts, np.concatenate([first, second]), percent)
            common = np.intersect1d(keys[of == 0], keys[of == 1])
            shared = np.array([np.sum(common & np.uint64(1) == parity) for parity in (0, 1)])
            assert (shared >= least.max(axis=1)).any()


def test_no_sets():
    of, keys, least = _part_keys(np.array([0, 0]), np.zeros(0, np.uint64), 80)
    assert len(of) == len(keys) == 0 and least.tolist() == [[1], [1]]


def test_a_common_passage_does_not_join_families(spark):
    common = " ".join(f"all{i}" for i in range(14))
    texts = [f"{common} " + " ".join(f"p{pair}w{i}" for i in range(60)) + end for pair in range(40) for end in ("", " more")]
    rows = spark.createDataFrame(list(enumerate(texts)), "_doc long, _text string")
    sets = rows.mapInArrow(_describe(5, 80), "_doc long, n_shingles long, set_key long, least_even long, least_odd long").checkpoint()
    root = {r.node: r.root for r in _families(rows, sets, 5, 80).collect()}
    key = {r._doc: r.set_key for r in sets.collect()}
    assert all(root[key[i]] == root[key[i + 1]] for i in range(0, 80, 2))
    assert max(Counter(root.values()).values()) == 2


def test_packed_keys_find_every_later_document(monkeypatch):
    monkeypatch.setattr(shared_keys, "BATCH_ROWS", 1500)
    rng = np.random.default_rng(1)
    key = rng.integers(0, 2**64, 20_000, dtype=np.uint64)
    key = np.concatenate([key, key[:2000], key[:500], np.repeat(key[:1], 3000)])
    doc, place = rng.integers(-5, 400, len(key)), rng.integers(0, 9, len(key))
    parts = ((key[i:i + 100], doc[i:i + 100], place[i:i + 100]) for i in range(0, len(key), 100))
    packed = pa.Table.from_batches(list(shared_keys._settle_locally(parts)))
    packed = packed.take(pa.array(np.argsort(packed.column("part").to_numpy(), kind="stable"))).combine_chunks()
    found = pa.Table.from_batches(list(shared_keys._settle_sorted(packed.to_batches(max_chunksize=97))))
    rows = list(zip(key.view(np.int64).tolist(), doc.tolist(), place.tolist()))
    earliest = {}
    for k, d, _ in rows:
        earliest[k] = min(d, earliest.get(k, d))
    assert Counter(zip(*(found[c].to_pylist() for c in ("key", "doc", "place")))) == Counter(r for r in rows if r[1] > earliest[r[0]])


def test_keys_travel_packed():
    key = np.random.default_rng(2).integers(0, 2**64, 100_000, dtype=np.uint64)
    packed = shared_keys._settle_locally([(key, np.arange(len(key)), np.zeros(len(key), np.int64))])
    assert sum(len(b) for b in packed) <= 2**shared_keys.RANGE_BITS
