"""WARC archives with a Zstandard dictionary, written and read by Spark.

Every record is one Zstandard frame, so it can be read alone. Each archive
starts with a skippable frame that holds the dictionary. Between frames
stands an empty mark, itself a skippable frame, which other readers pass
over and at which Spark splits archives into records. Spark's own writer
and reader move the bytes: archives can lie in any store that Spark
reaches, and a lost task leaves no half-written file.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.common import column

#: First bytes of a skippable frame: one that holds a dictionary, and any other.
DICTIONARY, OTHER = b"]*M\x18", b"P*M\x18"
#: The mark between frames, but for its last 16 characters. They are random, so that no page can hold them.
MARK = (OTHER + (16).to_bytes(4, "little")).decode()


def train_dictionary(
    pages: DataFrame, id_col: str = "page_id", html_col: str = "html", size: int = 1 << 16, sample: int = 1000
) -> bytes:
    """A dictionary from the first 16 KB of about ``sample`` pages; empty if there are too few to learn from.

    Pages are drawn by a hash of their id, so that only the drawn ones come to the driver.
    """
    drawn = F.pmod(F.xxhash64(column(id_col)), F.lit(max(1, pages.count() // sample))) == 0
    text = F.substring(column(html_col), 1, 1 << 14).alias("text")
    rows = pages.filter(drawn).select(text).dropna().limit(2 * sample).collect()
    try:
        return zstandard.train_dictionary(size, [r.text.encode() for r in rows]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record of an HTTP answer. A revisit names the record that has the payload and carries none."""
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {name(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {re.sub(r'[\x00-\x20]', '%20', url or 'about:blank')}",
        f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if revisit:
        head += [
            f"WARC-Refers-To: {name(refers_to)}",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def revisits(pages: DataFrame, id_col: str, html_col: str, least_bytes: int) -> DataFrame:
    """Pages whose payload a page with a larger id has too: ``(id, digest, refers_to)``."""
    body = F.coalesce(column(html_col), F.lit("")).cast("binary")
    rows = pages.select(column(id_col).alias("id"), F.sha1(body).alias("digest"), F.octet_length(body).alias("size"))
    rows = rows.filter((F.col("size") >= least_bytes) & F.col("id").isNotNull())
    groups = rows.groupBy("digest", "size").agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    found = rows.join(groups.filter("n > 1"), ["digest", "size"]).filter("id < refers_to")
    return found.select("id", "digest", "refers_to").distinct()


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    least_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write a record per row of ``pages`` below a new folder ``path``, one archive for each Spark partition.

    Of rows with equal payloads (at least ``least_bytes`` long), the largest
    id has the payload and the others refer to it. A null payload is empty. A
    row with a null id always has its payload; so do rows that repeat the
    largest id. Other columns are ignored. An empty table gives an archive
    folder without records.
    """
    dictionary = train_dictionary(pages, id_col, html_col)
    rows = pages.select(
        column(id_col).cast("long").alias("id"), column(url_col).alias("url"),
        F.coalesce(column(html_col), F.lit("")).cast("binary").alias("body"),
    ).withColumn("digest", F.sha1("body"))
    rows = rows.join(revisits(pages, id_col, html_col, least_bytes), ["id", "digest"], "left").drop("digest")

    def frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        press = zstandard.ZstdCompressor(level=6, dict_data=known, write_checksum=True).compress
        head = [DICTIONARY + len(dictionary).to_bytes(4, "little") + dictionary] if dictionary else []
        for batch in batches:
            for i, url, body, to in zip(batch["id"], batch["url"], batch["body"], batch["refers_to"], strict=True):
                ids = [None if pd.isna(x) else int(x) for x in (i, to)]
                head.append(press(record(ids[0], url, bytes(body), ids[1], date)))
            yield pd.DataFrame({"frame": head})
            head = []

    written = rows.mapInPandas(frames, "frame binary").select(F.col("frame").cast("string").alias("value"))
    own = "m" + uuid.uuid4().hex[:15]
    written.write.option("lineSep", MARK + own).text(f"{path.rstrip('/')}/mark={own}")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive folder: ``page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload``.

    ``payload_bytes`` is the size of the full payload, for revisits too,
    whose ``payload`` is null.
    """
    own = spark.read.text(path).select("mark").first()
    mark = MARK + (own.mark if own else "")
    frames = spark.read.option("lineSep", mark).text(path).select(F.col("value").cast("binary").alias("frame"))
    first = frames.filter(F.substring("frame", 1, 4) == F.lit(bytearray(DICTIONARY))).limit(1).collect()
    dictionary = bytes(first[0].frame[8:]) if first else b""

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        unpack = zstandard.ZstdDecompressor(dict_data=known).decompress
        for batch in batches:
            out = []
            for frame in batch["frame"]:
                if frame[:4] == DICTIONARY:
                    continue
                head, _, block = unpack(frame).partition(b"\r\n\r\n")
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                http, _, body = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
                ids = [re.search(r"\d+", fields.get(f, "")) for f in ("WARC-Record-ID", "WARC-Refers-To")]
                size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                kind = fields["WARC-Type"]
                out.append(
                    (
                        int(ids[0][0]) if ids[0] else None, fields["WARC-Target-URI"], kind,
                        int(ids[1][0]) if ids[1] else None, fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                        size, body if kind == "response" else None,
                    )
                )
            yield pd.DataFrame(out, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
    return frames.mapInPandas(
        parsed,
        "page_id long, url string, record_type string, refers_to long, payload_digest string, "
        "payload_bytes long, payload binary",
    )
