"""Importance resampling: draw the documents that look most like a target collection.

Every run of one or two words is hashed into a bucket. Buckets that are more
frequent in the target than in the collection gain, others lose. A document
weighs the mean gain of its runs, and Gumbel noise on top makes the highest
scores a random draw without replacement in proportion to those weights.

The hash is CRC-32. For texts of one length it is linear: the checksum is the
XOR of what each byte adds at its distance from the end, and of a constant for
the length. So the runs of a whole batch are hashed at once: a table says
what every byte adds at every distance, and one XOR over each run's span
joins them. Spans longer than the table are folded block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfscope.functions.sequences import running_totals
from shelfscope.llm.common import column, stored

#: The distances from the end that the table covers.
BLOCK = 64
#: What a byte adds to the checksum, by distance from the end and value.
ADDED = np.array([[crc32(bytes([b]) + bytes(d)) ^ crc32(bytes(d + 1)) for b in range(256)] for d in range(BLOCK)], np.uint32)
#: Bytes hashed at once, and bytes of text taken from a batch at once (a longer text is taken whole).
AT_ONCE = 1 << 18

#: Bytes of words: digits, a-z, and everything outside ASCII. Capitals become small, any other byte is 0.
WORD_BYTES = np.array([b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalnum() else 0 for b in range(256)], np.uint8)


def _short_spans(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The XOR of what the bytes of each span add; spans have 1 to ``BLOCK`` bytes."""
    out, ends = np.empty(len(starts), np.uint32), np.cumsum(sizes)
    at = 0
    while at < len(starts):
        done = int(ends[at - 1]) if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + AT_ONCE)))
        size, first = sizes[at:to], ends[at:to] - sizes[at:to] - done
        step = np.arange(ends[to - 1] - done)
        value = text[step + np.repeat(starts[at:to] - first, size)]
        out[at:to] = np.bitwise_xor.reduceat(ADDED[np.repeat(first + size - 1, size) - step, value], first)
        at = to
    return out


def span_checksums(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of every span ``text[start:end]`` of a byte array; no span is empty."""
    sizes = ends - starts
    out = np.empty(len(starts), np.uint32)
    short = sizes <= BLOCK
    constants = np.array([crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32)
    out[short] = _short_spans(text, starts[short], sizes[short]) ^ constants[sizes[short]]
    for i in np.flatnonzero(~short):
        # A first block of what is left over, then full ones. Moving a checksum on by a block means
        # treating its four bytes as the first ones of that block.
        blocks = np.arange(ends[i], starts[i], -BLOCK)[::-1]
        first = np.maximum(blocks - BLOCK, starts[i])
        state = 0
        for added in _short_spans(text, first, blocks - first).tolist():
            for j in range(4):
                added ^= int(ADDED[BLOCK - 1 - j, state >> 8 * j & 255])
            state = added
        out[i] = state ^ crc32(bytes(int(sizes[i])))
    return out


def _slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts of about ``AT_ONCE`` bytes: the first one's place, their offsets and their bytes."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + AT_ONCE, "right")) - 1)
        yield at, offsets[at : to + 1] - offsets[at], data[offsets[at] : offsets[to]]
        at = to


def run_buckets(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of ``texts``: where they start and end, words per text, and each run's text and bucket."""
    for at, offsets, data in _slices(texts):
        n = len(offsets) - 1
        plain = WORD_BYTES[data]
        inside = np.concatenate([[False], plain > 0, [False]])
        new = np.zeros(len(data) + 1, bool)
        new[offsets] = True
        starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | new[:-1]))
        ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | new[1:])) + 1
        of = np.searchsorted(offsets, starts, "right") - 1
        # Of what separates words one byte stays, as a space.
        stays = inside[1:-1] | inside[:-2]
        joined = np.where(plain > 0, plain, 0x20)[stays]
        moved = np.cumsum(stays)[starts] - 1 if len(starts) else starts
        until = moved + ends - starts
        texts_of, hashes = [], []
        for more in range(min(longest, len(starts))):
            last = len(starts) - more
            together = of[:last] == of[more:]
            texts_of.append(of[:last][together])
            hashes.append(span_checksums(joined, moved[:last][together], until[more:][together]) % buckets)
        none = np.zeros(0, np.int64)
        yield at, at + n, np.bincount(of, minlength=n), np.concatenate([none, *texts_of]), np.concatenate([none, *hashes]).astype(np.int64)


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many runs of all texts (the column ``body``) fall into each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for *_, hashes in run_buckets(batch.column("body"), longest, buckets):
                total += np.bincount(hashes, minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    found = texts.select("body").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out[found["bucket"].to_numpy(np.int64)] = found["n"]
    return out


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more frequent each bucket is in the target, smoothed by one, rounded down."""
    all_raw, all_target = float(raw.sum() + len(raw)), float(target.sum() + len(target))
    pairs = zip(raw.tolist(), target.tolist(), strict=True)
    return np.array([floor(1000 * log((t + 1.0) * all_raw / ((s + 1.0) * all_target))) for s, t in pairs], np.int64)


def resample(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    share: int = 25,
    least_words: int = 20,
    longest: int = 2,
    buckets: int = 10_000,
    seed: int = 7,
) -> DataFrame:
    """One row per document: the id, ``n_features``, ``weight``, ``score`` and ``rank`` (all integers).

    Words are runs of digits, letters a-z (capitals count as small) and
    characters outside ASCII; features are all runs of up to ``longest``
    words, repeats counted. ``share`` percent of the documents with
    ``least_words`` words or more are drawn, those with the highest scores,
    ties to the smaller id; ``rank`` is null for the others.

    A null text has no words and weighs 0, as any text without words does. A
    null id draws its noise as an empty one and loses ties. Rows that repeat
    an id are scored and drawn one by one. An empty table gives an empty
    result; an empty target only favours rare buckets. A text is held in
    memory whole, with about 30 bytes for each of its bytes.
    """
    texts = docs.select(column(id_col).alias("id"), F.coalesce(column(text_col), F.lit("")).alias("body"))
    wanted = target.select(F.coalesce(column(text_col), F.lit("")).alias("body"))
    gains = bucket_gains(bucket_counts(texts, longest, buckets), bucket_counts(wanted, longest, buckets))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, total = np.zeros((3, batch.num_rows), np.int64)
            for at, to, n_words, of, hashes in run_buckets(batch.column("body"), longest, buckets):
                words[at:to], features[at:to] = n_words, np.bincount(of, minlength=to - at)
                # Sums of integers below 2**53 are exact.
                total[at:to] = np.bincount(of, gains[hashes], minlength=to - at)
            own = [pa.array(x) for x in (words, features, total // np.maximum(features, 1))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *own], ["id", "n_words", "n_features", "weight"])

    schema = StructType([StructField("id", texts.schema["id"].dataType)])
    for name in ("n_words", "n_features", "weight"):
        schema = schema.add(name, "long")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(drawn, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = stored(texts.mapInArrow(weighed, schema).withColumn("score", F.col("weight") + noise), "scores")

    enough = F.col("n_words") >= least_words
    places = scored.filter(enough).count() * share // 100
    order = [F.col("score").desc(), F.col("id").asc_nulls_last()]
    ranked = running_totals(scored.filter(enough), order, {"rank": F.lit(1)})
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= places, F.col("rank")))
    rest = scored.filter(~enough).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")
