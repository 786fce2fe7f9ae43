"""Quality measures against a plain version; cutoffs keep their bound on held-out documents."""

from __future__ import annotations

import random
import re
from math import comb

from shelfscope.llm.quality import binomial_tail, choose_cutoff, judge, measured, text_counts


def plain_counts(text):
    text = text or ""
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text).split(" ") if w]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = text.split("\n")
    repeats = sum(bool(line.strip(" \t\x0b\x0c\r")) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeats, len(inside)


def test_counts_match_a_plain_version():
    rng = random.Random(3)
    texts = [None, "", " \n\n ", "a", "a b c", "a b c a b c", "é è # x\n#\n#\n", "a a a a", "x\x1cy z"]
    texts += ["".join(rng.choice("ab é#|\n\t ") for _ in range(rng.randrange(200))) for _ in range(300)]
    for text in texts:
        assert text_counts(text) == plain_counts(text), text


def test_binomial_tail_is_exact():
    for k, n, p in [(0, 10, 0.1), (3, 40, 0.02), (7, 9, 0.5)]:
        assert abs(binomial_tail(k, n, p) - sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))) < 1e-12


def test_cutoffs_need_enough_labels():
    assert choose_cutoff([0, 50], [100, 0], [0, 40], 0.01, 0.01) is None
    assert choose_cutoff([0, 50, 60], [1000, 0, 0], [0, 40, 2], 0.01, 0.01) == 50


# Made-up texts: good ones are plain words, bad ones carry symbols.
def document(rng, bad):
    return " ".join(f"w{rng.randrange(10**6)}" + ("|" if bad and rng.random() < 0.5 else "") for _ in range(60))


def test_bad_documents_go_and_good_ones_stay(spark):
    rng = random.Random(8)
    rows = [(i, document(rng, i % 5 == 0), None if i % 2 else "en", "clash") for i in range(6000)]
    rows += [(9000, None, "en", ""), (9001, "short text", "xx", ""), (9002, "a b c " * 40, "en", "")]
    rows += [(9003, document(rng, True), "unlabelled", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string")
    labels = [(i, int(i % 5 != 0)) for i in range(0, 6000) if i % 7] + [(1, None), (None, 1), (3, 0), (3, 1)]
    found = {r.doc_id: r for r in judge(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()}
    assert len(found) == len(rows)
    held_out = [i for i in range(0, 6000, 7)]
    assert all(found[i].kept for i in held_out if i % 5) and not any(found[i].kept for i in held_out if i % 5 == 0)
    assert found[9000].base_failed and found[9001].base_failed and found[9002].base_failed
    assert found[9003].kept


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "word " * 3)], "doc_id long, text string").selectExpr("*", "'en' lang")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.kept for r in judge(docs, labels).collect()] == [False]
    assert judge(docs.limit(0), labels).count() == 0


# Made-up texts: every fifth has 40 repeated lines per 100 words, and a few good ones have 12.
def test_cutoffs_among_strong_signs(spark):
    rng = random.Random(9)
    lines = lambda n, more: "\n".join([f"w{rng.randrange(10**6)} x{rng.randrange(10**6)}" for _ in range(n)] + ["again"] * more)
    rows = [(i, lines(30, 41) if i % 5 == 0 else lines(44, 13) if i % 500 == 1 else lines(40, 0), "en") for i in range(5000)]
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(5000)], "doc_id long, quality int")
    found = judge(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels).collect()
    assert not any(r.base_failed for r in found)
    assert {r.doc_id for r in found if not r.kept} == set(range(0, 5000, 5))


def test_very_long_text_and_whole_rows(spark):
    rng = random.Random(10)
    long = " ".join(f"w{rng.randrange(10**9)}" for _ in range(300_000))
    rows = [(1, long, "en", "a"), (1, "short", "en", "b"), (None, "short", None, "c"), (None, long, None, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, `n.words` string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    found = judge(docs, labels, carry="document").filter("kept").select("document.*").collect()
    assert sorted(map(tuple, found), key=lambda r: r[3]) == [rows[0], rows[3]]


def test_only_texts_go_to_python(spark):
    docs = spark.createDataFrame([(1, "a b c a b c #", "en", "x"), (None, None, None, "y")], "doc_id long, text string, lang string, more string")
    found = measured(docs, "doc_id", "text", "lang", carry="document")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"(\w*(?:Python|InArrow|InPandas)) (.*?#)", plan) == [("ArrowEvalPython", "[counted(text#")]
    assert [tuple(r) for r in found.select("id", "document.more", "n_words", "n_symbols", "n_repeat_words").collect()] == [(1, "x", 7, 1, 6), (None, "y", 0, 0, 0)]
