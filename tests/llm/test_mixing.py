"""Source mixing: targets against a direct calculation, sums near targets, odd rows."""

from __future__ import annotations

import random
from collections import Counter

from shelfscope.llm.mixing import mix_sources


def direct_targets(sizes, weights, most):
    """Share the total by weight, then the excess again, until no source is above its bound."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free = {}, set(order)
    while True:
        rest = sum(sizes.values()) - sum(target.values())
        total = sum(weight[s] for s in free)
        over = {s for s in free if rest * weight[s] / total >= most * sizes[s]}
        if not over:
            return target | {s: rest * weight[s] / total for s in free}
        target |= {s: float(most * sizes[s]) for s in over}
        free -= over


def test_targets_and_sums(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "b", "c", "c", "c", "c", "é", None]), "w " * rng.randrange(40)) for i in range(3000)]
    rows += [(9000, "tiny", "one\ttwo"), (9001, "void", None), (9002, "", " "), (9003, "huge", "x y " * 20_000)]
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len((text or "").encode().split())
    table = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, source string, text string, target string")
    found = {r.doc_id: r for r in mix_sources(table).collect()}
    assert len(found) == len(rows)
    assert found == {r.doc_id: r for r in mix_sources(table.repartition(5)).collect()}
    taken, target = Counter(), {}
    for i, source, text in rows:
        r = found[i]
        assert r.size == len((text or "").encode().split()) and r.source_size == sizes[source]
        assert r.taken == r.times * r.size <= 3 * r.size
        taken[source] += r.taken
        target[source] = r.target
    expected = direct_targets(sizes, (1, 2, 3), 3)
    for source, value in expected.items():
        assert abs(target[source] - value) < 1e-6 * max(1, value)
        # "huge" is one document: it is taken as often as fits whole.
        assert abs(taken[source] - value) <= (40_000 if source == "huge" else 2)


def test_repeated_ids_null_ids_and_empty_table(spark):
    rows = [(1, "a", "x y")] * 5 + [(None, "a", "z"), (None, None, None)]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert len(found) == 7 and len({r.times for r in found if r.doc_id == 1}) == 1
    assert mix_sources(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0
