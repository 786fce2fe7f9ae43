"""Passages that repeat across documents, found with content-defined chunks.

A rolling gear hash over the bytes of a text decides where chunks end. It
depends on the last ``WINDOW`` bytes only, so after an insertion the same
text falls into the same chunks again. Chunks are counted by digest, and a
repeated chunk names the first place that has it. The text around both
places is compared byte by byte, which gives the passage from end to end.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.common import column

#: Bytes that a chunk's end depends on. With 16 bits per hash, older bytes have left it.
WINDOW = 16
#: A shorter chunk is counted together with the text after it: a few bytes alone stand in unrelated texts too.
LEAST = 32
#: A pseudo-random number for each byte value.
GEAR = np.array([xxhash.xxh3_64_intdigest(bytes([b])) & 0xFFFF for b in range(256)], np.uint16)


def chunk_ends(data: bytes, mean: int, longest: int) -> np.ndarray:
    """Where the chunks of a text end, about ``mean`` and at most ``longest`` bytes apart."""
    rolling = GEAR[np.frombuffer(data, np.uint8)]
    for shift in (1, 2, 4, 8):  # doubles the number of bytes in the sum each time
        rolling[shift:] = rolling[shift:] + (rolling[:-shift] << np.uint16(shift))
    ends = np.flatnonzero(rolling < (1 << 16) // mean) + 1
    ends = np.unique(np.append(ends, len(data)))
    begins = np.append(0, ends[:-1])
    if (ends - begins).max(initial=0) > longest:
        ends = np.concatenate([np.append(np.arange(b + longest, e, longest), e) for b, e in zip(begins, ends, strict=True)])
    return ends


def _stretches(ends: np.ndarray, longest: int, begins, first_ids, places) -> Iterator[tuple[int, int, int, int]]:
    """What to compare with whom: ``first_id, shift, begin, end``, for the repeated chunks at ``begins``.

    A shared passage consists of repeated chunks and parts of the chunks
    beside them, so a stretch ends there, or where the other text ends. If
    a chunk comes back in a row of repeated ones, each place is compared as far as the
    next only, so periodic texts stay cheap; such stretches overlap.
    """
    order = np.argsort(begins)
    begins, first_ids, places = begins[order].astype(np.int64), first_ids[order], places[order]
    starts = np.append(0, ends[:-1])
    reach = np.minimum(np.maximum(ends, starts + LEAST), ends[-1])
    # Ends forced by ``longest`` depend on text far before them, so a passage may begin before such chunks.
    hashed = np.append(True, (ends - starts)[:-1] != longest)
    before = np.maximum.accumulate(np.where(hashed, starts, 0))
    at = np.searchsorted(starts, begins)
    run = np.cumsum(np.diff(at, prepend=-2) > 1)
    low, high = at[np.searchsorted(run, run)], at[np.searchsorted(run, run, "right") - 1]
    left = np.maximum(before[np.maximum(low - 1, 0)] - WINDOW, 0).tolist()
    right = reach[np.minimum(high + 1, len(ends) - 1)].tolist()
    shifts, sizes = (begins - (places >> 32)).tolist(), (places & 0xFFFFFFFF).tolist()
    runs, firsts, begins, reach = run.tolist(), first_ids.tolist(), begins.tolist(), reach[at].tolist()
    latest = {}
    for k, same in enumerate(zip(runs, firsts, places.tolist(), strict=True)):
        if same in latest:
            left[k] = begins[latest[same]]
            right[latest[same]] = reach[k]
        latest[same] = k
    found = {}
    for k, same in enumerate(zip(runs, firsts, shifts, strict=True)):
        a, b = max(left[k], shifts[k]), min(right[k], shifts[k] + sizes[k])
        c, d = found.get(same, (a, b))
        found[same] = min(a, c), max(b, d)
    for (_, first, shift), (a, b) in found.items():
        yield first, shift, a, b


def _equal_runs(one: bytes, other: bytes, least: int) -> list[tuple[int, int]]:
    """Where two texts of one length agree for at least ``least`` bytes."""
    if one == other:
        return [(0, len(one))] if len(one) >= least else []
    same = np.frombuffer(one, np.uint8) == np.frombuffer(other, np.uint8)
    edges = np.flatnonzero(np.diff(same.view(np.int8), prepend=0, append=0)).reshape(-1, 2)
    return [(a, b) for a, b in edges.tolist() if b - a >= least]


def repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    mean: int = 32,
    longest: int = 1024,
    least_bytes: int = 80,
) -> DataFrame:
    """One row per passage that occurs elsewhere too: ``id, begin, end, first_id, own``.

    ``begin`` and ``end`` are places in the UTF-8 text, exact to the byte.
    ``first_id`` is the smallest id of a document found with the passage;
    ``own`` marks the passages that this document was the first to have, and
    cutting all others leaves one copy of every passage. Passages have at
    least ``least_bytes`` and may overlap where they come from different
    documents; one inside another is left out, unless only the inner one is
    to be cut. A repeat within one document counts too. Null and empty texts
    have no passages. Ids are unique; a document whose row is repeated is
    a passage of its own. Rows with a null id are left out. An empty table
    gives an empty result.
    """
    rows = docs.select(column(id_col).cast("long").alias("id"), column(text_col).cast("binary").alias("body"))
    rows = rows.filter("id is not null and length(body) > 0")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Where chunks begin, with the text's length in the lower half, and their digests."""
        for batch in batches:
            found = []
            for i, body in zip(batch["id"], batch["body"], strict=True):
                ends = chunk_ends(body, mean, longest)
                at = [0, *ends.tolist()]
                keys = [xxhash.xxh3_64_intdigest(body[a : max(b, a + LEAST)]) for a, b in zip(at, at[1:], strict=False)]
                places = (np.array(at[:-1], np.int64) << 32) + len(body)
                found.append((i, places, np.array(keys, np.uint64).view(np.int64)))
            yield pd.DataFrame(found, columns=["id", "place", "key"])

    arrays = rows.mapInPandas(cut, "id long, place array<long>, key array<long>")
    chunks = arrays.select("id", F.inline(F.arrays_zip("place", "key")))
    # Counted by digest, combined before the shuffle; the rows of a frequent chunk are never gathered.
    often = chunks.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "place")).alias("first"))
    begins = chunks.select("id", "key", F.shiftright("place", 32).cast("int").alias("begin"))
    later = begins.join(often.filter("n > 1").select("key", "first"), "key").filter(
        (F.col("id") != F.col("first.id")) | (F.col("begin") != F.shiftright("first.place", 32))
    )
    mark = F.struct("begin", F.col("first.id").alias("first_id"), "first.place")
    marks = later.groupBy("id").agg(F.collect_set(mark).alias("marks"))
    marks = marks.select("id", *[F.col(f"marks.{c}").alias(c) for c in ("begin", "first_id", "place")])

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The texts to compare, packed for the way to the other document."""
        for batch in batches:
            for k in range(0, len(batch), 200):
                out = []
                for i, body, *marked in batch.iloc[k : k + 200].itertuples(index=False):
                    for first, shift, a, b in _stretches(chunk_ends(body, mean, longest), longest, *marked):
                        if b - a >= least_bytes:
                            out.append((i, first, shift, a, b - a, zlib.compress(body[a:b], 1)))
                yield pd.DataFrame(out, columns=["id", "first_id", "shift", "begin", "size", "mine"])

    texts = rows.dropDuplicates(["id"])  # moved once for both joins
    marked = texts.join(marks, "id").select("id", "body", "begin", "first_id", "place")
    asked = marked.mapInPandas(stretches, "id long, first_id long, shift int, begin int, size int, mine binary")
    others = texts.select(F.col("id").alias("first_id"), "body")
    theirs = F.expr("substring(body, begin - shift + 1, size)").alias("theirs")
    pairs = asked.join(others, "first_id").select("id", "first_id", "shift", "begin", "mine", theirs)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The passage in both documents; the first one owns it."""
        for batch in batches:
            out = []
            for i, first, shift, begin, mine, other in batch.itertuples(index=False):
                for a, b in _equal_runs(zlib.decompress(mine), other, least_bytes):
                    out.append((i, first, begin + a, begin + b))
                    out.append((first, first, begin + a - shift, begin + b - shift))
            yield pd.DataFrame(out, columns=["id", "first_id", "begin", "end"])

    matches = pairs.mapInPandas(compare, "id long, first_id long, begin int, end int")
    sizes = rows.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.max(F.length("body")).alias("end"))
    again = sizes.filter((F.col("n") > 1) & (F.col("end") >= least_bytes)).select(
        "id", F.col("id").alias("first_id"), F.lit(0).alias("begin"), "end"
    )
    # However many documents share a passage, its first document gets one row per place here.
    matches = matches.unionByName(again).groupBy("id", "first_id", "begin").agg(F.max("end").alias("end"))
    by_first = Window.partitionBy("id", "first_id").orderBy("begin")
    apart = F.col("begin") > F.max("end").over(by_first.rowsBetween(Window.unboundedPreceding, -1))
    joined = matches.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
    joined = joined.withColumn("passage", F.sum("new").over(by_first)).groupBy("id", "first_id", "passage").agg(
        F.min("begin").alias("begin"), F.max("end").alias("end")
    ).withColumn("own", F.col("id") == F.col("first_id"))
    longer = Window.partitionBy("id").orderBy("begin", F.desc("end"), "first_id").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.when(F.col("own"), F.max("end").over(longer)).otherwise(F.max(F.when(~F.col("own"), F.col("end"))).over(longer))
    passages = joined.withColumn("covered", covered).filter("covered is null or end > covered")
    return passages.select(F.col("id").alias(id_col), "begin", "end", "first_id", "own")
