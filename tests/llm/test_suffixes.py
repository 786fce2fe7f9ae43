"""Shared passages: everything long enough is found, to the word; the rest is left alone."""

from __future__ import annotations

import collections
import contextlib
import random
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfscope.llm.suffixes import shared_passages
from shelfscope.session import checkpoint_root


@contextlib.contextmanager
def settings(spark, changed):
    before = {k: spark.conf.get(k) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def words(rng, n):
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


def test_planted_passages(spark):
    rng = random.Random(12)  # made-up words
    passages = [words(rng, 51 + i) for i in range(60)]
    rows, expected = [], {}
    for i in range(400):
        head, tail = words(rng, rng.randrange(90)), words(rng, rng.randrange(90))
        passage = passages[0] if i < 150 else passages[i % 60] if i < 300 else words(rng, 49)
        if i < 300:
            expected[i] = (len(head), len(head) + len(passage))
        rows.append((i, " ".join(head + passage + tail)))
    short = " ".join(words(rng, 49))
    long = " ".join(words(rng, 70_000))
    rows += [(900, None), (901, " "), (902, short), (903, short), (904, long), (905, "x " + long), (905, "x " + long), (None, long)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, begin int")
    for tasks in ("8", "90"):  # with 90, many neighbours lie in different tasks
        with settings(spark, {"spark.sql.shuffle.partitions": tasks, "spark.sql.adaptive.coalescePartitions.enabled": "false"}):
            found = shared_passages(docs).collect()
        assert len(found) == len({r.doc_id for r in found})
        spans = {r.doc_id: (r.begin, r.end) for r in found}
        assert spans.pop(904) == (0, 70_000) and spans.pop(905) == (1, 70_001)
        assert spans == expected
    assert shared_passages(docs.limit(0)).count() == 0


def test_texts_with_the_end_of_a_passage_do_not_hide_it(spark):
    rng = random.Random(3)  # made-up words
    rows, expected = [], {}
    for k in range(60):
        passage = words(rng, 55)
        for j in range(2 + (3 if k % 2 else 40)):
            head, i = words(rng, rng.randrange(30, 60)), len(rows)
            if j < 2:
                expected[i] = (len(head), len(head) + 55)
            rows.append((i, " ".join(head + (passage if j < 2 else passage[-49:]) + words(rng, 20))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for tasks in ("8", "90"):
        with settings(spark, {"spark.sql.shuffle.partitions": tasks, "spark.sql.adaptive.coalescePartitions.enabled": "false"}):
            assert {r.doc_id: (r.begin, r.end) for r in shared_passages(docs).collect()} == expected


def repeated_spans(rows, least=50):
    """Every place in a window of ``least`` words that stands at two places, joined into spans."""
    texts = {i: text.split() for i, text in rows}
    places = collections.defaultdict(list)
    for i, text in texts.items():
        for at in range(len(text) - least + 1):
            places[tuple(text[at : at + least])].append((i, at))
    spans = collections.defaultdict(list)
    for i, at in sorted(place for found in places.values() if len(found) > 1 for place in found):
        if spans[i] and at <= spans[i][-1][1]:
            spans[i][-1] = (spans[i][-1][0], at + least)
        else:
            spans[i].append((at, at + least))
    return {(i, *span) for i, found in spans.items() for span in found}


@pytest.mark.parametrize("common", [1, 10**6])
def test_passages_equal_a_search_of_all_windows(spark, common):
    rng = random.Random(21)  # made-up words
    parts = [words(rng, rng.randrange(10, 70)) for _ in range(60)]
    rows = []
    for i in range(250):
        chosen = [parts[0]] + [rng.choice(parts) if rng.random() < 0.6 else words(rng, 30) for _ in range(rng.randrange(1, 7))]
        rng.shuffle(chosen)
        rows.append((i, " ".join(w for part in chosen for w in part)))
    found = shared_passages(spark.createDataFrame(rows, "doc_id long, text string"), common=common).collect()
    expected = repeated_spans(rows)
    assert len(expected) > 60
    assert {(r.doc_id, r.begin, r.end) for r in found} == expected


def test_batches_without_any_match(spark):
    rng = random.Random(8)  # made-up words
    phrases = [words(rng, 12) for _ in range(20)]
    rows = [(i, " ".join(words(rng, 40) + rng.choice(phrases) + words(rng, 40))) for i in range(200)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("held, slices", [(1, 1), (7, 3)])
def test_slices_and_memory_leave_the_passages_alone(spark, held, slices):
    rng = random.Random(22)  # made-up words
    parts = [words(rng, rng.randrange(10, 70)) for _ in range(40)]
    rows = [(i, " ".join(w for part in rng.sample(parts, rng.randrange(1, 6)) for w in part + words(rng, i % 3))) for i in range(200)]
    found = shared_passages(spark.createDataFrame(rows, "doc_id long, text string"), held=held, slices=slices).collect()
    assert {(r.doc_id, r.begin, r.end) for r in found} == repeated_spans(rows)


def texts_around_a_passage(rng, n):
    passage = words(rng, 60)
    return [(i, " ".join(words(rng, 40) + passage + words(rng, 40))) for i in range(n)]


def test_sorted_suffixes_do_not_stay_on_disk(spark):
    docs = spark.createDataFrame(texts_around_a_passage(random.Random(5), 3000), "doc_id long, text string")  # made-up words
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()

    def shuffled():
        return {path: path.stat().st_size for folder in folders for path in Path(folder.getPath()).rglob("shuffle_*.data")}

    earlier = shuffled()
    shared_passages(docs)
    for _ in range(50):  # Spark removes them in the background
        left = sum(size for path, size in shuffled().items() if path not in earlier)
        if left < 100_000:
            break
        time.sleep(0.2)
    assert left < 100_000


def test_windows_that_stand_at_one_place_are_seldom_stored(spark):
    rng = random.Random(6)  # made-up words
    texts = [text for _ in range(60) for _, text in texts_around_a_passage(rng, 5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    earlier = set(root.glob("matches-*"))
    assert shared_passages(docs).count() == 300
    stored = [str(path) for path in set(root.glob("matches-*")) - earlier]
    assert stored
    # The passage takes the words 40 to 99. Only suffixes that begin like those of another task may bring other windows along.
    windows = spark.read.parquet(*stored).filter(F.col("digest").isNotNull())
    assert windows.filter(~F.col("begin").between(40, 50)).count() < 1000
