"""WARC archives: exact round trips through Spark and through a plain Zstandard reader."""

from __future__ import annotations

import base64
import glob
import hashlib
import tempfile

import zstandard

from shelfscope.llm.warc import DICTIONARY, MARK, read_archives, write_archives


def test_round_trip_with_revisits_and_odd_rows(spark):
    # Made-up pages; some contain the bytes that mark frames.
    rows = [(i, f"http://a.test/{i % 70}", f"<p>page {i % 90} é</p>" * 30 + "\n", 0) for i in range(300)]
    rows += [(900, None, None, 0), (901, "a b\nc", "", 0), (902, "u", "x" * 2_000_000, 0), (903, "u", MARK * 9, 0)]
    rows += [(None, "u", "no id", 0), (905, "u", "twice", 0), (905, "u", "twice", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archive"
    write_archives(pages, path)
    found = read_archives(spark, path).collect()
    assert len(found) == len(rows)
    largest = {}
    for i, _, html, _ in rows:
        largest[html or ""] = max(largest.get(html or "", -1), i if i is not None else -1)
    texts = {i: html or "" for i, _, html, _ in rows}
    for r in found:
        payload, to = texts[r.page_id].encode(), largest[texts[r.page_id]]
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        own = r.page_id is None or r.page_id == to
        assert (r.record_type, r.refers_to) == (("response", None) if own else ("revisit", to))
        assert r.payload == (payload if own else None)

    records = 0
    for name in glob.glob(path + "/*/part-*"):
        with open(name, "rb") as f:
            data = f.read()
        if not data:
            continue
        assert data[:4] == DICTIONARY
        size = int.from_bytes(data[4:8], "little")
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8 : 8 + size]))
        records += reader.stream_reader(data, read_across_frames=True).read().count(b"WARC/1.1\r\n")
    assert records == len(rows)


def test_few_and_no_pages(spark):
    for n in (0, 1):
        pages = spark.createDataFrame([(1, "u", "t")][:n], "page_id long, url string, html string")
        path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archive"
        write_archives(pages, path)
        assert read_archives(spark, path).count() == n
