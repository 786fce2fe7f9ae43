"""Repeated passages, found with a sparse suffix array over the whole collection.

A suffix array of every position would be many times the text. Here a text
keeps only suffixes that start at minimisers: of the phrases that begin in
each window of ``window`` words, the one with the smallest hash. Texts that
share ``window + phrase - 1`` words share such a position, wherever the
passage stands. Suffixes whose first phrase occurs once are dropped; the
others are sorted, neighbours are compared, and their match is extended to
the left and to the right. Texts that share only the end of a passage can
stand between two that share all of it, so where three or more suffixes
begin alike, the windows of words around them are also matched by hash.

The suffixes' words take more room than the texts. So they are sorted in
``slices`` by the hash of their first phrase, and Spark drops the shuffle
files of a slice before the next one starts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.common import column, shuffles_dropped, stored

_ODD = np.uint64(0x9E3779B97F4A7C15)


def minimisers(words: list[bytes], phrase: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the kept suffixes of a text and the hashes of the phrases there."""
    n = len(words) - phrase + 1
    if n < 1:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    one = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    hashes = np.zeros(n, np.uint64)
    for i in range(phrase):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * _ODD + one[i : i + n]
    hashes ^= hashes >> np.uint64(32)
    width = min(window, n)
    views = np.lib.stride_tricks.sliding_window_view(hashes, width)
    at = np.unique(np.concatenate([views[i : i + 50_000].argmin(axis=1) + np.arange(i, min(i + 50_000, len(views)))
                                   for i in range(0, len(views), 50_000)]))
    return at, hashes[at]


def _common(a: list[bytes], b: list[bytes]) -> int:
    """How many first words agree."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    return next(i for i in range(n) if a[i] != b[i])


def _matches(rows: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=["id", "begin", "end", "other_id", "edge", "digest"], dtype=object)
    edges = [None if e is None else dict(zip(("key", "right", "left", "id", "at"), e)) for e in out["edge"]]
    out["edge"] = pd.Series(edges, dtype=object)  # without rows pandas would take it for numbers
    return out


def _around(alike: list[tuple], after: int, whole: bool, least: int, window: int) -> list[tuple]:
    """Digests of windows of ``least`` words that begin before suffixes which begin alike, to find their other places.

    Left out are windows that the suffix before has too, and those that stand at one place only: they reach
    further right than the words shared with either neighbour, or, where all suffixes that begin alike are
    here (``whole``), further left than the words shared with any of them. ``after`` counts the words that
    the last suffix shares with the one after it.
    """
    lefts = [left_text.split() for _, _, _, left_text, _, _ in alike]
    furthest = [window - 1] * len(alike)
    if whole:
        order = sorted(range(len(alike)), key=lefts.__getitem__)
        shared = [0, *(_common(lefts[a], lefts[b]) for a, b in pairwise(order)), 0]
        for n, both in zip(order, pairwise(shared)):
            furthest[n] = min(window - 1, max(both))
    out = []
    following = [*(right for *_, right, _ in alike[1:]), after]
    for (i, at, right_text, _, right, left), left_words, most, then in zip(alike, lefts, furthest, following):
        nearest, most = max(1, least - max(right, then)), min(most, len(left_words))
        if nearest > most:
            continue
        right_words = right_text.split()
        words = left_words[::-1] + right_words
        for back in range(max(nearest, least - len(right_words)), most + 1):
            if back > left or least - back > right:
                begin = len(left_words) - back
                digest = xxhash.xxh3_128_digest(b" ".join(words[begin : begin + least]))
                out.append((i, at - back, None, None, None, digest))
    return out


def shared_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    least_words: int = 50,
    phrase: int = 8,
    window: int = 24,
    common: int = 10_000,
    held: int = 20_000,
    slices: int = 2,
) -> DataFrame:
    """One row per passage of at least ``least_words`` words that stands elsewhere too: ``id, begin, end, other_id``.

    ``begin`` and ``end`` count words (split at ASCII white space);
    overlapping matches of a document are joined. ``other_id`` is a document
    with part of the passage, maybe the same one. Null, empty and shorter
    texts have none. Ids are unique; rows that repeat one count once, and
    rows with a null id are left out. An empty table gives an empty result.

    The order covers the suffixes' words and the ids, so a passage in a third
    of all documents spans many tasks. Neighbours on either side of a border
    between two tasks are compared in a second step. A task keeps at most
    ``held`` suffixes that begin alike in memory. ``common``, ``held`` and
    ``slices`` change the plan, never the passages.
    """
    rows = docs.select(column(id_col).cast("long").alias("id"), column(text_col).cast("binary").alias("body"))
    rows = rows.filter("id is not null and length(body) > 0")

    def anchored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [minimisers(body.split(), phrase, window) for body in batch["body"]]
            yield pd.DataFrame(
                {"id": batch["id"], "at": [f[0].astype(np.int32) for f in found], "key": [f[1].view(np.int64) for f in found]}
            )

    with shuffles_dropped(docs.sparkSession):
        arrays = stored(rows.mapInPandas(anchored, "id long, at array<int>, key array<long>"), "anchors")
        anchors = arrays.select("id", F.inline(F.arrays_zip("at", "key")))
        often = stored(anchors.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "phrases")
        # At most ``common`` phrases can make up one in ``common`` of all positions each. Every task gets
        # these whole, so the positions of a very common phrase stay where they are.
        most = F.broadcast(often.filter(F.col("n") * common >= arrays.agg(F.sum(F.size("key"))).scalar()).select("key"))
        others = anchors.join(most, "key", "left_anti").join(often.select("key"), "key")
        repeated = anchors.join(most, "key").unionByName(others)
        repeated = stored(repeated.groupBy("id").agg(F.collect_set(F.struct("at", "key")).alias("starts")), "starts")

    order = ["key", "right", "left", "id", "at"]
    suffix_types = "key long, right binary, left binary, id long, at int"

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each suffix as far as a match must reach, and the words before it in reverse.

        A passage's first kept suffix begins within its first ``window`` words, so no more are needed before it.
        """
        for batch in batches:
            for begin in range(0, len(batch), 200):
                out = []
                for i, body, starts in batch.iloc[begin : begin + 200].itertuples(index=False):
                    words = body.split()
                    for s in starts:
                        at = s["at"]
                        # With white space at the end, texts that begin with the same words stand together in order.
                        right = b" ".join([*words[at : at + least_words], b""])
                        left = b" ".join(words[max(0, at - window) : at][::-1])
                        out.append((s["key"], right, left, i, at))
                yield pd.DataFrame(out, columns=order)

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Matches of neighbours, the first and last suffix of the task in ``edge``, and windows to match by ``digest``.

        Suffixes that share a window begin alike. Two alone are neighbours and need no digests; those at
        the task's ends may have more like them in other tasks.
        """
        before, alike, whole = None, [], False
        for batch in batches:
            out = []
            for r in batch.itertuples(index=False):
                now = r, r.right.split(), r.left.split()
                right = left = 0
                if before is None:
                    out.append((None, None, None, None, tuple(r), None))
                    right = least_words  # what it shares with the last suffix of another task is unknown
                elif before[0].key == r.key:
                    right, left = _common(before[1], now[1]), _common(before[2], now[2])
                    if right + left >= least_words:
                        for one, other in ((before[0], r), (r, before[0])):
                            out.append((one.id, one.at - left, one.at + right, other.id, None, None))
                if before and right <= least_words - window:
                    if len(alike) > 2 or not whole:
                        out += _around(alike, right, whole, least_words, window)
                    alike, whole = [], True
                elif len(alike) >= held:
                    out += _around(alike, right, False, least_words, window)
                    alike, whole = [], False
                alike.append((r.id, r.at, r.right, r.left, right, left))
                before = now
            yield _matches(out)
        if before:
            last = (None, None, None, None, tuple(before[0]), None)
            yield _matches([last, *_around(alike, least_words, False, least_words, window)])

    match_types = (
        "id long, begin int, end int, other_id long, "
        "edge struct<key:long, right:binary, left:binary, id:long, at:int>, digest binary"
    )
    texts, parts = rows.dropDuplicates(["id"]), []
    with shuffles_dropped(docs.sparkSession):
        for i in range(slices):
            starts = F.filter("starts", lambda start: F.pmod(start["key"], F.lit(slices)) == i)
            part = repeated.select("id", starts.alias("starts")).filter(F.size("starts") > 0)
            suffixes = texts.join(part, "id").select("id", "body", "starts").mapInPandas(cut, suffix_types)
            ordered = suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
            parts.append(stored(ordered.mapInPandas(compared, match_types), "matches"))
    found = reduce(DataFrame.unionByName, parts)
    # Two rows per task and slice, so one task can hold and sort them all.
    edges = found.filter("edge is not null").select("edge.*").repartition(1).sortWithinPartitions(*order)
    matches = found.unionByName(edges.mapInPandas(compared, match_types)).filter("end is not null").drop("edge", "digest")
    windows = found.filter("digest is not null").select("digest", "id", "begin")
    place = F.struct("id", "begin")
    shared = windows.groupBy("digest").agg(F.min(place).alias("low"), F.max(place).alias("high")).filter("low != high")
    other = F.when(place == F.col("low"), F.col("high.id")).otherwise(F.col("low.id"))
    apart = windows.join(shared, "digest").select("id", "begin", (F.col("begin") + least_words).alias("end"), other.alias("other_id"))
    matches = matches.unionByName(apart)
    earlier = Window.partitionBy("id").orderBy("begin", "end", "other_id").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("id").orderBy("begin", "end", "other_id").rowsBetween(Window.unboundedPreceding, 0)
    new = F.coalesce(F.col("begin") > F.max("end").over(earlier), F.lit(True)).cast("int")
    passages = matches.withColumn("new", new).withColumn("passage", F.sum("new").over(so_far))
    return passages.groupBy("id", "passage").agg(
        F.min("begin").alias("begin"), F.max("end").alias("end"), F.min("other_id").alias("other_id")
    ).select(F.col("id").alias(id_col), "begin", "end", "other_id")
