"""Packing without padding: every document is cut into pieces of power-of-two length.

A document of n tokens becomes as many pieces of the longest length as fit and
then one piece for each binary digit of the rest. Each piece is a sequence of
its own, so no sequence crosses documents, and batches are formed from one
length at a time.

Byte-level tokenizers treat every run of characters between white spaces on its
own. Such runs repeat, so each is encoded once and remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.text_arrays import text_slices

MAX_LENGTH = 2048
END_OF_TEXT = 1
#: Runs that a task remembers, about 200 bytes each.
REMEMBERED_RUNS = 800_000
#: Where byte-level BPE always cuts: a space belongs to the word after it.
_RUNS = re.compile(r" ?\S+|\s+(?!\S)|\s+")
#: Neighbours that may belong to one run, although plain texts are cut between them.
_JOINED = (",,", "..", ",.", ".,", "\n\n", "\0")


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class RunEncoder:
    """Encodes texts with a byte-level ``tokenizers`` file, remembering the ids of runs.

    Plain texts hold only letters, digits, commas, full stops, line feeds and
    single spaces. They are cut by string replacement, all others by a pattern.
    """

    def __init__(self, path: str, remembered_runs: int = REMEMBERED_RUNS):
        self.remembered_runs = remembered_runs
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Added tokens, and characters that only Python takes for white space, need the whole text.
        self.whole = re.compile("|".join(["[\x1c-\x1f]", *added]))
        self.letters = _byte_letters()
        self.forget()

    def forget(self) -> None:
        """Drop all remembered runs."""
        self.plain: dict[str, bytes] = {"": b""}
        self.other: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, runs: set[str]) -> None:
        """Remember new plain runs. The model can take runs of letters without the cutting step."""
        model, letters = self.tokenizer.model, self.letters
        rest = []
        for run in runs:
            if run.isalpha() or run[1:].isalpha() and run[0] == " ":
                ids = [t.id for t in model.tokenize(run.encode().decode("latin-1").translate(letters))]
                self.plain[run] = pack(f"<{len(ids)}I", *ids)
            else:
                rest.append(run)
        self.plain.update(zip(rest, self._encode(rest)))

    def _encode_other(self, text: str) -> bytes:
        if self.whole.search(text):
            return self._encode([text])[0]
        runs = _RUNS.findall(text)
        new = list(set(runs).difference(self.other))
        self.other.update(zip(new, self._encode(new)))
        ids = b"".join(map(self.other.__getitem__, runs))
        if len(self.other) > self.remembered_runs // 8:
            self.other.clear()
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        if any(pair in text for pair in _JOINED):
            return self._encode_other(text)
        runs = (text.replace(" ", "\0 ").replace(",", "\0,").replace(".", "\0.").replace("\n", "\0\n\0").split("\0"))
        new = set(runs).difference(self.plain)
        if not all(r.isalnum() or r[1:].isalnum() and r[0] == " " or r in ",.\n" for r in new):
            return self._encode_other(text)
        self._learn(new)
        ids = b"".join(map(self.plain.__getitem__, runs))
        if len(self.plain) > self.remembered_runs:  # frequent runs came early and stay
            for run in new:
                del self.plain[run]
        return ids


@cache
def _encoder(path: str, remembered_runs: int) -> RunEncoder:
    """One for each worker process, which keeps what it has learned from task to task."""
    return RunEncoder(path, remembered_runs)


def piece_lengths(tokens: int, max_length: int = MAX_LENGTH) -> list[int]:
    """Descending powers of two that add up to ``tokens``, none above ``max_length`` (itself a power of two)."""
    rest = tokens % max_length
    return [max_length] * (tokens // max_length) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   max_length: int = MAX_LENGTH, end_id: int = END_OF_TEXT, remembered_runs: int = REMEMBERED_RUNS) -> DataFrame:
    """Encode whole documents and cut them into sequences of power-of-two length.

    Returns one row per sequence: ``id_col``, ``start`` (tokens of the document
    before it), ``length`` (also the bucket of sequences to batch together),
    ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (always 0: a sequence holds one piece).

    ``end_id`` closes every document. Null texts count as empty: one sequence
    with ``end_id`` alone. Repeated rows are packed each for itself.
    ``remembered_runs`` trades memory of the worker processes for time.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    end = np.array([end_id], "<u4").tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path, remembered_runs)
        for batch in batches:
            for first, _, bounds in text_slices(batch.column(1)):
                row, start, length, ids, total = [], [], [], [], []
                for i in range(first, first + len(bounds) - 1):
                    encoded = encoder.encode(batch.column(1)[i].as_py() or "") + end
                    at, tokens = 0, len(encoded) // 4
                    for size in piece_lengths(tokens, max_length):
                        row.append(i)
                        start.append(at)
                        length.append(size)
                        ids.append(encoded[4 * at:4 * (at + size)])
                        total.append(tokens)
                        at += size
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                     pa.array(ids, pa.binary()), pa.array(total, pa.int64())],
                    names=[id_col, "start", "length", "ids", "doc_tokens"])

    source = docs.select(id_col, F.col(text_col).cast("string"))
    kind = source.schema[0].dataType.simpleString()
    pieces = source.mapInArrow(packed, f"`{id_col}` {kind}, start long, length long, ids binary, doc_tokens long")
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))


def write_length_buckets(sequences: DataFrame, folder: str) -> None:
    """Write sequences as Parquet, one sub-folder per length, so that a batch reads equal lengths only."""
    sequences.write.partitionBy("length").parquet(folder)
