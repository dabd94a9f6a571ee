"""SentencePiece encoding and decoding in one pass over each text.

An Aho-Corasick automaton over all pieces reports, at every position, the pieces
that end there by following its output links. Each reported piece relaxes the
best score of its end from the best score of its start (Viterbi), so a text is
read once. Characters without a piece of their own are written as byte pieces,
which makes decoding exact for every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
REMEMBERED_RUNS = 600_000
_RUNS = re.compile(r" *[^ ]+| +")


class PieceCoder:
    """Best segmentation by the sum of piece scores, for a SentencePiece model file with byte pieces."""

    def __init__(self, path: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.automaton = ahocorasick.Automaton()
        self.bytes: list[bytes] = []
        self.byte_ids = [0] * 256
        self.single: set[str] = set()
        lowest = 0.0
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.bytes.append(b"")
            else:
                text = piece.replace(SPACE, " ")
                self.bytes.append(text.encode())
                self.automaton.add_word(text, (i, len(text), model.get_score(i)))
                lowest = min(lowest, model.get_score(i))
                if len(text) == 1:
                    self.single.add(text)
        self.automaton.make_automaton()
        self.byte_score = lowest - 10
        # If no piece continues over a space, texts can be cut before spaces and the parts remembered.
        self.cuts = not any(b" " in p.lstrip(b" ") for p in self.bytes)
        self.known: dict[str, bytes] = {}

    def _best(self, text: str) -> bytes:
        score = [0.0] + [float("-inf")] * len(text)
        last: list[int | None] = [None] * (len(text) + 1)
        size = [1] * (len(text) + 1)
        at = 0

        def bytes_up_to(end: int) -> None:
            nonlocal at
            while at < end:
                if text[at] not in self.single and score[at] + self.byte_score > score[at + 1]:
                    score[at + 1], last[at + 1], size[at + 1] = score[at] + self.byte_score, None, 1
                at += 1

        for end, (i, length, gain) in self.automaton.iter(text):
            bytes_up_to(end + 1)
            total = score[end + 1 - length] + gain
            if total > score[end + 1]:
                score[end + 1], last[end + 1], size[end + 1] = total, i, length
        bytes_up_to(len(text))
        ids, end = [], len(text)
        while end:
            if last[end] is None:
                ids += [self.byte_ids[b] for b in reversed(text[end - 1].encode())]
            else:
                ids.append(last[end])
            end -= size[end]
        return np.array(ids[::-1], "<i4").tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a text."""
        runs = _RUNS.findall(text) if self.cuts else [text]
        new = set(runs).difference(self.known)
        for run in new:
            self.known[run] = self._best(run)
        ids = np.frombuffer(b"".join(map(self.known.__getitem__, runs)), "<i4")
        if len(self.known) > REMEMBERED_RUNS:
            for run in new:
                del self.known[run]
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text behind piece ids; control pieces are skipped."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@cache
def _coder(path: str) -> PieceCoder:
    return PieceCoder(path)


def encode_pieces(df: DataFrame, model_path: str, text_col: str = "text", ids_col: str = "piece_ids") -> DataFrame:
    """``df`` with the piece ids of each whole text in ``ids_col`` (replaced if it exists); null and empty texts have none."""
    df = df.drop(ids_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(model_path)
        for batch in batches:
            for a in range(0, len(batch), 500):
                part = batch.slice(a, 500)
                ids = [coder.encode(text.as_py() or "") for text in part.column(text_col)]
                bounds = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                yield part.append_column(ids_col, pa.ListArray.from_arrays(
                    pa.array(bounds), pa.array(np.concatenate(ids).astype(np.int32))))

    return df.mapInArrow(encode, df.select("*", F.array(F.lit(0)).alias(ids_col)).schema)


def decode_pieces(df: DataFrame, model_path: str, ids_col: str = "piece_ids", text_col: str = "decoded") -> DataFrame:
    """``df`` with the text behind ``ids_col`` in ``text_col`` (replaced if it exists); null ids give an empty text."""
    df = df.drop(text_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(model_path)
        for batch in batches:
            texts = [coder.decode(x.values.to_numpy()) if x.is_valid else "" for x in batch.column(ids_col)]
            yield batch.append_column(text_col, pa.array(texts, pa.string()))

    return df.mapInArrow(decode, df.select("*", F.lit("").alias(text_col)).schema)
