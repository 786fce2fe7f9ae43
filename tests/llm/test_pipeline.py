"""The corpus pipeline over a small made-up table with junk, copies and odd rows."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline


def test_stages_from_documents_to_ids(spark):
    rng = random.Random(7)
    text = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(80))
    rows = [(i, text(), "en", "a") for i in range(40)]
    rows += [(100, rows[0][1], "en", "a"), (101, rows[1][1] + " end", None, "a"), (102, None, "en", None), (103, "short", "en", "a")]
    rows += [(None, text(), "en", "a")]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    ids = [r.doc_id for r in corpus_pipeline.run(spark, folder).collect()]
    # Of equal texts the largest id stays, of near duplicates the smallest.
    assert ids.count(None) == 1
    assert sorted(i for i in ids if i is not None) == sorted({*range(1, 40), 100})


def test_shared_ids_and_clashing_columns(spark):
    rng = random.Random(8)
    text = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(80))
    good, near = [text() for _ in range(6)], text()
    rows = [(1, good[0]), (1, "short"), (None, good[1]), (None, "short"), (2, good[2]), (2, good[3])]
    rows += [(5, near), (6, near + " end"), (6, good[4]), (None, near + " fin"), (7, good[5]), (7, good[5])]
    table = spark.createDataFrame([(*r, "en", "a", 1, "x") for r in rows], "doc_id long, text string, lang string, source string, row int, document string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    labels.write.parquet(f"{folder}/labels.parquet")
    docs = table
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == table.columns
    assert sorted(r.text for r in docs.collect()) == sorted([*good, near])


def test_empty_table(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([], "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
