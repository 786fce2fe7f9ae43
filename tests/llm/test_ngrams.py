"""Language-model scores against a direct calculation with dictionaries."""

from __future__ import annotations

import random
import time
from collections import Counter
from math import log
from pathlib import Path

import pytest

from shelfscope.llm.ngrams import score_documents


def direct(rows, backoff=0.4, least=2):
    texts = [(i, (t or "").encode().split()) for i, t in rows]
    one = Counter(w for _, t in texts for w in t)
    two = Counter(p for _, t in texts for p in zip(t, t[1:]))
    total = sum(one.values())
    out = {}
    for i, t in texts:
        score = log(one[t[0]] / total) if t else 0.0
        for a, b in zip(t, t[1:]):
            score += log(two[a, b] / one[a]) if two[a, b] >= least else log(backoff * one[b] / total)
        out[i] = (len(t), score)
    return out


@pytest.mark.parametrize("common", [1, 40, 10**6])
def test_scores_match_a_direct_calculation(spark, common):
    rng = random.Random(6)
    often = ["the", "of", "é"]
    rows = [
        (i, " ".join(rng.choice(often) if rng.random() < 0.6 else f"w{rng.randrange(400)}" for _ in range(rng.randrange(60))))
        for i in range(500)
    ]
    rows += [(600, None), (601, " "), (602, "once"), (603, "the of " * 20_000), (None, "the of w1")]
    rows += [(7, rows[7][1]), (7, rows[7][1]), (604, rows[7][1])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_words string")
    expected = direct(rows)
    scored = score_documents(docs, common=common).collect()
    assert Counter(r.doc_id for r in scored) == Counter(i for i, _ in rows)
    found = {r.doc_id: r for r in scored}
    assert set(found) == set(expected)
    for i, r in found.items():
        n, score = expected[i]
        assert r.n_words == n and abs(r.log_score - score) < 1e-6 * max(1, abs(score)), (i, r, score)
        assert (r.mean_log_score is None) == (n == 0)


def test_empty_table(spark):
    assert score_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def shuffled_bytes(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {path: path.stat().st_size for folder in folders for path in Path(folder.getPath()).rglob("shuffle_*.data")}


def test_shuffled_pairs_do_not_stay_on_disk(spark):
    rng = random.Random(8)
    n_words = 300_000
    rows = [(i, " ".join(f"w{rng.randrange(3000)}" for _ in range(300))) for i in range(n_words // 300)]
    earlier = shuffled_bytes(spark)
    scored = score_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sum(r.n_words for r in scored.collect()) == n_words
    for _ in range(20):
        left = sum(size for path, size in shuffled_bytes(spark).items() if path not in earlier)
        if left < 2 * n_words:
            break
        time.sleep(0.5)
    assert left < 2 * n_words
