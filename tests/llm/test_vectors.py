"""Vector codes: against a direct Lloyd calculation, cover-tree properties, odd rows."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np

from shelfscope.llm.vectors import CHILD, CHILDREN, HIGH, LOW, SPREAD, assign, compress_vectors, grow

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def direct(rows, n_parts, n_entries, rounds):
    """Every part compared with every entry, in plain integers."""
    rows = [(i, np.floor(np.array(v, np.float32).astype(float) * 256).astype(int), label) for i, v, label in rows]
    rows.sort(key=lambda r: r[0])
    parts = np.stack([v.reshape(n_parts, -1) for _, v, _ in rows])
    books = parts[:n_entries].swapaxes(0, 1).copy()
    for turn in range(rounds + 1):
        far = ((parts[:, :, None] - books[None]) ** 2).sum(-1)
        best = far.argmin(-1)
        if turn < rounds:
            for p in range(n_parts):
                for e in range(books.shape[1]):
                    if (best[:, p] == e).any():
                        own = parts[best[:, p] == e, p]
                        books[p, e] = own.sum(0) // len(own)
    error, by_label = far.min(-1).sum(-1), defaultdict(int)
    for (_, _, label), e in zip(rows, error, strict=True):
        by_label[label] += int(e)
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    return {
        (i, "".join(f"{x:02x}" for x in code), int(e), by_label[label], digest)
        for (i, _, label), code, e in zip(rows, best, error, strict=True)
    }


def test_codes_equal_a_direct_calculation(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 0.4, (12, 32))
    rows = [(i, (centres[i % 12] + rng.normal(0, 0.05, 32)).tolist(), i % 5 or None) for i in range(1500)]
    rows += [(2000 + i, rows[7][1], 3) for i in range(700)]  # a group of copies
    rows += [(3000 + i, rng.integers(-2, 3, 32).astype(float).tolist(), 9) for i in range(200)]  # many ties
    table = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(3)
    found = compress_vectors(table, n_parts=8, n_entries=20)
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert {tuple(r) for r in found.collect()} == direct(rows, 8, 20, 2)


def test_trees_cover_and_save_comparisons():
    rng = np.random.default_rng(6)
    vectors = np.repeat(rng.integers(-200, 200, (30, 8)), 100, 0) + rng.integers(-3, 4, (3000, 8))
    forest = grow(vectors, 2)
    assert sorted(forest.rows[:3000]) == sorted(forest.rows[3000:]) == list(range(3000))
    for node in forest.nodes:
        own = forest.points[node[LOW] : node[HIGH]]
        far = ((own - own[0]) ** 2).sum(1)
        assert far.max() <= node[SPREAD]
        if node[CHILDREN] > 0:
            below = forest.nodes[node[CHILD] : node[CHILD] + node[CHILDREN]]
            assert below[0][LOW] == node[LOW] and below[-1][HIGH] == node[HIGH]
            assert (below[1:, LOW] == below[:-1, HIGH]).all() and (4 * below[:, SPREAD] <= node[SPREAD]).all()
            centres = forest.points[below[:, LOW]]
            apart = ((centres[:, None] - centres) ** 2).sum(-1) + np.eye(len(centres), dtype=int) * (1 << 40)
            assert (4 * apart > node[SPREAD]).all()
    books = vectors[::100].reshape(30, 2, 4).swapaxes(0, 1)
    entry, counts, sums, compared = assign(forest, books)
    part = np.repeat([0, 1], 3000)
    assert (entry == ((forest.points[:, None] - books[part]) ** 2).sum(-1).argmin(-1)).all()
    assert counts.sum() == 6000 and (sums.sum(1) == vectors.reshape(3000, 2, 4).sum(0)).all()
    assert compared < 1500


def test_wide_parts_stay_exact():
    rng = np.random.default_rng(7)
    vectors = rng.integers(-100, 100, (900, 128))
    forest, books = grow(vectors, 2), vectors[:10].reshape(10, 2, 64).swapaxes(0, 1)
    part = np.repeat([0, 1], 900)
    assert (assign(forest, books)[0] == ((forest.points[:, None] - books[part]) ** 2).sum(-1).argmin(-1)).all()


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, [0.5] * 4, 1, ""), (1, [0.5] * 4, 1, ""), (None, [0.25] * 4, None, None), (2, None, 1, ""), (3, [nan] * 4, 1, ""),
        (4, [1.0, None, 1.0, 1.0], 1, ""), (5, [inf, 0.0, 0.0, 0.0], 1, ""), (6, [], 2, ""), (7, [0.5, 0.5, 0.5], 2, ""), (8, [1e30] * 4, 2, ""),
    ]
    found = compress_vectors(spark.createDataFrame(rows, SCHEMA), n_parts=2, n_entries=9).collect()
    assert sorted((r.vec_id or 0, r.error) for r in found) == [(0, 0), (1, 0), (1, 0), (6, 0), (7, 0), (8, 0)]
    assert compress_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert compress_vectors(spark.createDataFrame(rows[3:7], SCHEMA)).count() == 0
