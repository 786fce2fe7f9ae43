"""Importance resampling: checksums against zlib, scores and draws against a direct calculation."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from math import floor, log
from zlib import crc32

import numpy as np

from shelfscope.llm import resampling


def test_checksums_equal_zlib():
    rng = np.random.default_rng(1)
    text = rng.integers(0, 256, 60_000).astype(np.uint8)
    sizes = np.array([1, 2, 3, 4, 5, 63, 64, 65, 127, 128, 129, 1000, 30_000, *rng.integers(1, 200, 3000)])
    starts = rng.integers(0, 30_000, len(sizes))
    found = resampling.span_checksums(text, starts, starts + sizes)
    assert found.tolist() == [crc32(text[a : a + n].tobytes()) for a, n in zip(starts, sizes, strict=True)]


def direct(docs, target, share, least):
    """Word by word in plain Python; ids are unique here."""

    def features(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
        return len(words), [crc32(r.encode()) % 10_000 for r in runs]

    own = {i: features(text) for i, text in docs}
    s, t = Counter(b for _, f in own.values() for b in f), Counter(b for text in target for b in features(text)[1])
    all_s, all_t = s.total() + 10_000, t.total() + 10_000
    out = {}
    for i, (_, f) in own.items():
        gain = sum(floor(1000 * log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in f)
        weight = gain // len(f) if f else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        out[i] = (len(f), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296))))
    order = sorted((i for i in out if own[i][0] >= least), key=lambda i: (-out[i][2], i))
    ranks = {i: place for place, i in enumerate(order[: share * len(order) // 100], 1)}
    return {(i, *row, ranks.get(i)) for i, row in out.items()}


def test_draw_equals_a_direct_calculation(spark, monkeypatch):
    rng = random.Random(2)
    words = ["Apfel", "naïve", "x1", "der", "und", "日本語", "ÉTÉ", "a", "w" * 70, "Zebra"] + [f"t{i}" for i in range(300)]
    docs = [(i, "".join(rng.choice(words) + rng.choice([" ", ", ", "\n\n", "-", "\x00"]) for _ in range(rng.randrange(60)))) for i in range(900)]
    docs += [(1000, None), (1001, ""), (1002, "... !"), (1003, "long words " * 30_000), (1004, "e" * 200_000), (1005, "end")]
    target = [" ".join(rng.choices(words[:40], k=50)) for _ in range(20)] + [None]
    table = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, score int").repartition(4)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    expected = direct(docs, target, 25, 20)
    assert {tuple(r) for r in resampling.resample(table, wanted).collect()} == expected


def test_drawn_documents_resemble_the_target(spark):
    # Made-up texts of two subjects; the target has one of them.
    rng = random.Random(3)
    subjects = [[f"{kind}{i}" for i in range(80)] for kind in ("sea", "hill")]
    docs = [(i, " ".join(rng.choices(subjects[i % 2], k=40))) for i in range(600)]
    wanted = spark.createDataFrame([(" ".join(rng.choices(subjects[1], k=40)),) for _ in range(50)], "text string")
    found = resampling.resample(spark.createDataFrame(docs, "doc_id long, text string"), wanted).filter("rank is not null").collect()
    # By chance it would be half of them.
    assert len(found) == 150 and sum(r.doc_id % 2 for r in found) > 110


def test_repeated_and_missing_ids_and_empty_tables(spark):
    schema = "doc_id long, text string"
    text = "one two three four five " * 5
    docs = spark.createDataFrame([(1, text)] * 8 + [(None, text)] * 4, schema)
    wanted = spark.createDataFrame([], "text string")
    found = resampling.resample(docs, wanted).collect()
    assert len(found) == 12 and sorted(r.rank for r in found if r.rank) == [1, 2, 3]
    assert resampling.resample(spark.createDataFrame([], schema), wanted).count() == 0
