"""Near duplicates and connected components against brute force."""

from __future__ import annotations

import random

import numpy as np

from shelfscope.llm.components import connected_components
from shelfscope.llm.neighbours import near_duplicates, shingle_set, sketch


def roots(ids, links):
    """Smallest id reachable, by repeated relabelling."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def brute(rows):
    sets = {i: shingles(t) for i, t in rows}
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    label = roots(list(sets), links)
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def found(spark, rows, **options):
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n_shingles int")
    result = near_duplicates(docs, **options).collect()
    assert len(result) == len(rows)
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in result}


def edited(rng, words, edits):
    out = list(words)
    for _ in range(edits):
        out[rng.randrange(len(out))] = f"w{rng.randrange(10**6)}"
    return " ".join(out)


def test_chains_of_edits_match_brute_force_with_small_blocks(spark):
    # Made-up words: one base text edited a little or a lot, so links form chains and outliers.
    rng = random.Random(5)
    base = [f"b{i}" for i in range(160)]
    rows = [(i, edited(rng, base, rng.randrange(9))) for i in range(150)]
    rows += [(200 + i, edited(rng, [f"c{i}.{j}" for j in range(60)], 0)) for i in range(20)]
    expected = brute(rows)
    assert len({c for _, c, _ in expected.values()}) > 25
    assert found(spark, rows) == expected
    assert found(spark, rows, block=40) == expected


def test_odd_texts(spark):
    long = " ".join(f"x{i}" for i in range(60_000))
    texts = [None, "", " \n", "one", "ONE", "one two", "one two three", "Été un", "été un", long, long + " end", "one"]
    rows = list(enumerate(texts))
    assert found(spark, rows) == brute(rows)


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (2, "a b c d"), (None, "a b c d"), (None, None)]
    result = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in result) == [
        (0, 0, True), (0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False)
    ]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sketches_fill_and_estimate_similarity():
    a, b = shingle_set(" ".join(map(str, range(900))).encode(), 3), shingle_set(
        " ".join(map(str, range(100, 1000))).encode(), 3
    )
    true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    assert abs((sketch(a, 1024) == sketch(b, 1024)).mean() - true) < 0.06
    for n in (1, 2, 7):
        assert sketch(a[:n], 512).max() < np.iinfo(np.uint64).max


def test_components_of_a_path_a_hub_and_odd_links(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 300)] + [(7, 7), (500, 499), (499, 500)]
    table = spark.createDataFrame([*links, (None, 3)], "a long, b long")
    got = {r.id: r.component for r in connected_components(table).collect()}
    assert got == {k: v for k, v in roots({i for x in links for i in x}, links).items()}
    assert connected_components(table.limit(0)).count() == 0
