"""Exact duplicates against a dictionary of texts."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from shelfscope.llm.copies import mark_exact_copies

SCHEMA = "doc_id long, text string, `odd.name` string, kept string"


def expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    out = {}
    for text, ids in groups.items():
        best = max((i for i in ids if i is not None), default=None)
        for i in ids:
            out[i] = (best, len(ids), i == best, hashlib.sha256(text.encode()).hexdigest())
    return out


def check(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", "clash") for i, t in rows], SCHEMA)
    found = mark_exact_copies(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == expected(rows)
    assert {r.doc_id: r.text for r in found} == dict(rows) and {r["odd.name"] for r in found} <= {"x"}


def test_small_groups_and_odd_texts(spark):
    long = "long text " * 50_000
    texts = ["a", "a", "a ", "A", None, "", "é", "é", long, long, long + ".", "a" * 40 + "1", "a" * 40 + "2"]
    check(spark, list(enumerate(texts)))


def test_group_with_half_of_all_rows(spark):
    check(spark, [(i, "same" if i % 2 else f"text {i // 3}") for i in range(900)])


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")]
    found = mark_exact_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.filter("text = 'a' and kept").count() == 1
    assert found.filter("text = 'b' and kept").count() == 1
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert mark_exact_copies(empty).count() == 0


def test_normalised_texts_keep_the_original(spark):
    docs = spark.createDataFrame([(1, "A b"), (2, "a B")], "doc_id long, text string")
    found = mark_exact_copies(docs, normalise=F.lower).orderBy("doc_id").collect()
    assert [(r.text, r.keep_id, r.kept) for r in found] == [("A b", 2, False), ("a B", 2, True)]
