"""Piece ids against the sentencepiece library, whole and cut into chunks; exact round trips."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from shelfscope.llm.pieces import PieceModel, decode_pieces, encode_pieces


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def texts():
    rng = random.Random(11)
    some = [None, "", " ", "  a  b\nc ", "ﬁ Ａ　x​", "<s> </s> <0x0A>", "\n\n", "é 🙂🙂", "a" * 700, " " * 90]
    some += ["".join(rng.choice("etaoin srhé\n,.") for _ in range(rng.randrange(400))) for _ in range(60)]
    some += ["".join(rng.choice("abcdefghtheingion") for _ in range(500)) for _ in range(8)]
    some += ["中文字符日本語" * 60, "word " * 300, "internationalisation" * 40]
    return some


@pytest.mark.parametrize("chunk", [40, 97, 1 << 16])
def test_ids_equal_the_library_and_round_trip(spark, model, chunk):
    known = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, ids string")
    found = decode_pieces(encode_pieces(docs, model, chunk=chunk), model).collect()
    ids, text = {i: [] for i, _ in rows}, {i: "" for i, _ in rows}
    for r in sorted(found, key=lambda r: (r.doc_id, r.part)):
        ids[r.doc_id] += r.ids
        text[r.doc_id] += r.text
    for i, t in rows:
        assert ids[i] == known.encode(t or ""), (i, t)
        assert text[i] == (t or "")


def test_null_ids_repeated_rows_and_empty_table(spark, model):
    docs = spark.createDataFrame([(None, "a b " * 30), (1, "x"), (1, "x"), (2, "long one " * 9), (2, "long one " * 9)],
                                 "doc_id long, text string")
    found = encode_pieces(docs, model, chunk=50).collect()
    assert len([r for r in found if r.doc_id is None]) == 1 and len([r for r in found if r.doc_id == 1]) == 2
    assert sorted(r.part for r in found if r.doc_id == 2) == [0, 0, 1, 1]
    assert encode_pieces(docs.limit(0), model).count() == 0


def test_allowed_pairs_equal_merging_from_scratch(model):
    pieces = PieceModel(model)
    rng = random.Random(2)
    names = [n for n in pieces.names.values() if set(n) <= set("▁abenstrio-=.")]
    wrong = 0
    for _ in range(30_000):
        a, b = rng.choice(names), rng.choice(names)
        parts, best = list(a + b), 0.0
        while best is not None:
            pairs = [(pieces.scores[x + y], -i) for i, (x, y) in enumerate(zip(parts, parts[1:])) if x + y in pieces.scores]
            best = max(pairs, default=None)
            if best:
                parts[-best[1] : 2 - best[1]] = [parts[-best[1]] + parts[1 - best[1]]]
        wrong += pieces.allowed(pieces.ids[a], pieces.ids[b]) != (parts == [a, b])
    assert not wrong
