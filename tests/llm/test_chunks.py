"""Repeated passages: chunks resist shifts, planted passages are found, clean documents are not."""

from __future__ import annotations

import random

from shelfscope.llm.chunks import chunk_ends, repeated_passages


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def test_chunks_cover_the_text_and_return_after_an_insertion():
    data = words(random.Random(1), 3000).encode()
    ends = chunk_ends(data, 32, 100)
    assert ends[-1] == len(data) and (ends[1:] > ends[:-1]).all() and max(ends[1:] - ends[:-1]) <= 100
    shifted = chunk_ends(b"inserted " + data, 32, 1024)
    plain = chunk_ends(data, 32, 1024)
    assert len({*(shifted - 9)} & {*plain}) >= len(plain) - 2


def test_planted_passages_are_found_and_clean_documents_left_alone(spark):
    rng = random.Random(4)  # made-up texts
    passages = [words(rng, 60) for _ in range(40)]
    rows = [(i, words(rng, 150)) for i in range(400)]
    planted = set()
    for i in range(200):
        passage = passages[0] if i < 100 else passages[i % 40]
        rows[i] = (i, rows[i][1] + " " + passage + " " + words(rng, rng.randrange(80)))
        planted.add(i)
    rows += [(900, None), (901, ""), (902, "x"), (903, "x" * 5000), (904, rows[399][1]), (904, rows[399][1]), (None, passages[0])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, end int")
    found = repeated_passages(docs).collect()
    texts = {i: (t or "").encode() for i, t in rows}
    hit = {r.doc_id for r in found}
    assert planted <= hit and hit - planted <= {399, 903, 904}
    for r in found:
        assert r.own == (r.doc_id == r.first_id)
        inner = texts[r.doc_id][r.begin : r.end]
        assert len(inner) >= 80
        assert r.doc_id == 903 or any(inner[-32:] in t for i, t in texts.items() if i != r.doc_id)
    assert sum(r.end - r.begin for r in found if r.doc_id == 904) == len(texts[904])
    assert repeated_passages(docs.limit(0)).count() == 0


def planted_pairs(spark):
    """Rows found by first document, and 300 passages of 51 words with the two documents and places that have them."""
    rng = random.Random(8)  # made-up texts that share common words and phrases
    common = [words(rng, 1) for _ in range(300)]
    text = lambda n: " ".join(common[int(300 * rng.random() ** 3)] for _ in range(n))
    rows = [[i, text(300)] for i in range(3000)]
    planted = []
    for k in range(300):
        passage = text(51)
        for i in (1000 + k, 2000 + k):
            head = text(rng.randrange(1, 200))
            rows[i][1] = f"{head} {passage} {text(100)}"
            planted.append((i, 1000 + k, len(head) + 1, len(head) + 1 + len(passage)))
    found = {}
    for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        found.setdefault((r.doc_id, r.first_id), []).append((r.begin, r.end))
    return found, planted


def test_passages_name_the_document_that_has_them(spark):
    found, planted = planted_pairs(spark)
    later = [(i, first) for i, first, _, _ in planted if i != first]
    assert sum(pair in found for pair in later) >= 0.99 * len(later)


def test_short_passages_are_found_whole_in_both_documents(spark):
    found, planted = planted_pairs(spark)
    whole = [any(a <= begin and end <= b for a, b in found.get((i, first), [])) for i, first, begin, end in planted]
    assert sum(whole) >= 0.99 * len(planted)
