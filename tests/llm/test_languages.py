"""Language identification: weights against the kernel formula, held-out accuracy, odd rows."""

from __future__ import annotations

import os
import random
from zlib import crc32

import numpy as np
import pyarrow as pa

from shelfscope.llm.common import read
from shelfscope.llm.languages import fit, identify_languages, sequences

SCHEMA = "doc_id long, text string, lang string"


def present(text: str) -> set[bytes]:
    plain = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in text.encode())
    return {plain[i : i + n] for n in (1, 2, 3) for i in range(len(plain) - n + 1)}


def test_scores_equal_the_kernel_formula():
    rng = random.Random(4)
    texts = ["".join(rng.choices(letters, k=30)) for letters in ("abc é", "bcd 1", "cdeñ") for _ in range(9)]
    langs, sets = ["x"] * 9 + ["y"] * 9 + ["z"] * 9, [present(t) for t in texts]
    samples = [np.unique(np.concatenate(list(sequences(np.frombuffer(t.encode(), np.uint8))))) for t in texts]
    assert [len(s) for s in samples] == [len(s) for s in sets]
    model = fit(samples, langs, components=27, ridge=0.01)

    def kernel(a, b):
        return len(a & b) / (len(a) * len(b)) ** 0.5

    own = np.array([[lang == name for name in "xyz"] for lang in langs], float)
    matrix = np.array([[kernel(a, b) for b in sets] for a in sets])
    dual = np.linalg.solve(matrix + 0.01 * 27 * np.eye(27), own)
    new = ["".join(rng.choices("abcdeé ", k=40)) for _ in range(100)]
    known = set().union(*sets)
    expected = np.array([[kernel(present(t) & known, s) for s in sets] for t in new]) @ dual
    assert np.abs(model.scores(pa.array(new)) - expected).max() < 1e-3


def test_held_out_accuracy(spark, data_dir):
    docs = read(spark, os.path.join(data_dir, "sf0.01"), "documents")
    found = identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").collect()
    held = [r for r in found if r.held_out]
    assert len(found) == docs.count() and all(r.held_out == (crc32(str(r.doc_id).encode()) % 5 == 0) for r in found)
    assert sum(r.lang == r.lang_pred for r in held) >= 0.97 * len(held) and all(0 <= r.score <= 1 for r in found)


def test_held_out_labels_teach_nothing(spark):
    rows = [(i, "der die das und " * 5 if i % 2 else "the of and to " * 5, "de" if i % 2 else "en") for i in range(60)]
    rows += [(100, None, "en"), (101, "", "en"), (102, "12 -- 3!", "de"), (103, "und das " * 200_000, None), (None, "of the", "en")]
    found = {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[103].lang_pred == "de" and found[None].lang_pred == "en"
    assert all((found[i].lang_pred, found[i].score) == ("und", 0) for i in (100, 101, 102))
    changed = [(i, t, "xx" if i is not None and crc32(str(i).encode()) % 5 == 0 else lang) for i, t, lang in rows]
    again = {r.doc_id: r for r in identify_languages(spark.createDataFrame(changed, SCHEMA)).collect()}
    assert again == found


def test_nothing_to_learn_from(spark):
    assert identify_languages(spark.createDataFrame([], SCHEMA)).count() == 0
    found = identify_languages(spark.createDataFrame([(1, "some text", None)] * 3, SCHEMA)).collect()
    assert [(r.lang_pred, r.score) for r in found] == [("und", 0.0)] * 3
