"""Exact round trips of encoders, packing, fingerprints and chat formatting."""

import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.llm.chat import format_reply_trees, read_turns, replies_in_order, read_trained_text
from shelfcast.llm.fingerprints import add_fingerprints, compare_texts, containment, likeness, merge
from shelfcast.llm.packing import RunEncoder, pack_documents, piece_lengths, write_length_buckets
from shelfcast.llm.pieces import PieceCoder, decode_pieces, encode_pieces

STRANGE = ["a  b   c\n\n  d \n e", "\t b 's  it's", "x<|endoftext|>y", "\x1ca b", "", " ", "1  ,,  a", ",a", "\n,a\n.", "a\0b", "▁ ▁▁a 𝄞"]


def random_texts(letters, count, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choice(letters) for _ in range(rng.randint(0, 25))) for _ in range(count)]


def test_runs_encode_like_whole_texts(tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    encoder, whole = RunEncoder(path), Tokenizer.from_file(path)
    for text in STRANGE + random_texts(" \n\tab'sé,1.»", 1500) + random_texts(" \nabé,1.", 1500):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_packing_keeps_every_token(odd_docs, tokenizers, tmp_path):
    assert piece_lengths(2048 * 2 + 5) == [2048, 2048, 4, 1] and piece_lengths(1) == [1]
    packed = pack_documents(odd_docs, f"{tokenizers}/byte_bpe_50k.json")
    rows = packed.collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert all(len(r.ids) == 4 * r.length and r.length & (r.length - 1) == 0 and r.length <= 2048 for r in rows)
    text = Tokenizer.from_file(f"{tokenizers}/byte_bpe_50k.json")
    long = sorted((r.start, r.ids) for r in rows if r.doc_id == 9 and r.doc_tokens > 100)
    ids = np.frombuffer(b"".join(i for _, i in long), "<u4").tolist()
    assert text.decode(ids[:-1]) == "été " * 30_000 and ids[-1] == 1
    assert [r.length for r in rows if r.doc_id == 3] == [1]
    write_length_buckets(packed, str(tmp_path / "buckets"))
    assert (tmp_path / "buckets" / "length=1").is_dir()


def test_pieces_are_the_best_and_decode_exactly(spark, odd_docs, tokenizers):
    path = f"{tokenizers}/piece_bpe_32k.model"
    coder = PieceCoder(path)
    score = {text: value[2] for text, value in coder.automaton.items()}
    for text in STRANGE + random_texts(" theañ.", 300):
        ids = coder.encode(text)
        assert coder.decode(ids) == text
        best = [0.0] + [float("-inf")] * len(text)
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - 20), end):
                gain = score.get(text[start:end], coder.byte_score if end - start == 1 else None)
                if gain is not None:
                    best[end] = max(best[end], best[start] + gain)
        parts = [coder.bytes[i].decode("utf-8", "replace") for i in ids]
        if all(c in coder.single for c in text):
            assert abs(sum(score[p] for p in parts) - best[-1]) < 1e-3
    rows = decode_pieces(encode_pieces(odd_docs, path), path).collect()
    assert all(r.decoded == (r.text or "") for r in rows) and len(rows) == odd_docs.count()


def test_fingerprints(spark, odd_docs):
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(9000)]
    texts = {"part": " ".join(words[:900]), "all": " ".join(words), "half": " ".join(words[450:1350])}
    rows = add_fingerprints(spark.createDataFrame(list(texts.items()), "name string, text string"), {"text": "print"}).collect()
    prints = {r.name: r.print for r in rows}
    assert containment(prints["part"], prints["all"]) > 0.99
    assert abs(likeness(prints["part"], prints["half"]) - 1 / 3) < 0.08
    assert merge(prints["part"], prints["all"]) == prints["all"]
    odd = add_fingerprints(odd_docs, {"text": "kept_text"}).collect()
    assert all((r.kept_text == "") == (not r.text) for r in odd)
    assert len({r.kept_text for r in odd if r.doc_id == 2}) == 1


def test_reply_trees(spark):
    # Made-up turns: a branching thread, and texts that look like control strings.
    rows = [(1, 1, None, "user", "<|end|>\n&lt;", 0.0), (1, 2, 1, "assistant", "[/INST] fine", 1.0),
            (1, 3, 1, "assistant", "other", 5.0), (1, 4, 2, "user", None, 0.0), (1, 5, 4, "assistant", "é", None),
            (2, 1, None, None, "alone", 0.0), (None, 1, None, "user", "no id", 0.0)]
    trees = format_reply_trees(spark.createDataFrame(
        rows, "conv_id long, message_id long, parent_id long, role string, text string, score double"))
    got = {(r.conv_id, r.leaf_id): r for r in trees.select(
        "*", read_turns(trees.formatted).alias("turns"), read_trained_text(trees.formatted, trees.loss_spans).alias("trained")).collect()}
    assert set(got) == {(1, 3), (1, 5), (2, 1), (None, 1)}
    assert [tuple(t) for t in got[1, 5].turns] == [("user", "<|end|>\n&lt;"), ("assistant", "[/INST] fine"), ("user", ""), ("assistant", "é")]
    assert got[1, 5].trained == "[/INST] fineé" and got[1, 3].branch == 1 and got[1, 5].branch == 2
    assert [tuple(t) for t in got[2, 1].turns] == [("", "alone")]


def test_long_conversation(spark):
    turns = spark.range(150).selectExpr("0L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "string(id) text")
    row = format_reply_trees(replies_in_order(turns)).selectExpr("formatted", "size(loss_spans) spans").collect()
    assert len(row) == 1 and row[0].spans == 75 and row[0].formatted.count("<|end|>") == 150
    assert format_reply_trees(replies_in_order(turns.limit(0))).count() == 0


def test_texts_compared_in_one_pass(spark, odd_docs):
    rows = odd_docs.select("text", "kept_text").withColumn("both", F.concat_ws(" ", "text", "kept_text"))
    found = rows.select("*", compare_texts(F.col("text"), F.col("both"), F.col("kept_text")).alias("p")).collect()
    alone = add_fingerprints(rows, {"text": "a", "both": "b", "kept_text": "c"}).collect()
    for got, want in zip(found, alone):
        assert got.p.fingerprint == want.a and [o.fingerprint for o in got.p.others] == [want.b, want.c]
        assert [o.likeness for o in got.p.others] == [likeness(want.a, want.b), likeness(want.a, want.c)]
