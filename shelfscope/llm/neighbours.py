"""Near-duplicate documents: fast similarity sketches, banding, and exact checks on whole shingle sets.

A document is the set of its word shingles (64-bit hashes). Sketching
throws every shingle into one of ``size`` bins, round after round; a bin
keeps the smallest value of the first round that reached it. After
``size`` rounds, one more round for each bin puts all shingles there, so
every coordinate fills however small the set is. Two sets agree on a
coordinate with a probability equal to their similarity.

Documents that agree on a whole band of coordinates become candidates.
Documents with equal sets are folded into one first, so a group of copies
costs one row from there on. Candidates are gathered into clusters by
their ids alone; then each cluster's full sets meet, in blocks of bounded
size, and every pair of a cluster is compared exactly. A block passes on
only the links that join its components, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.common import column, stored
from shelfscope.llm.components import connected_components

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_LOW = np.uint64(0xFFFFFFFF)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles of ``words`` words, A-Z lower-cased.

    A text with fewer words is one shingle as a whole; one without words has none.
    """
    found = text.lower().split() if text else []
    if not found:
        return np.empty(0, np.uint64)
    one = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(one))
    whole = np.full(len(one) - width + 1, np.uint64(width))
    for i in range(width):
        whole = _mixed(whole * _ODD + one[i : len(one) - width + 1 + i])
    return np.unique(whole)


def sketch(shingles: np.ndarray, size: int) -> np.ndarray:
    """``size`` coordinates (``size`` a power of two): the round in the upper half, the value in the lower."""
    bins = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    begin, at_once = 0, max(1, size * 8 // len(shingles))
    while begin < size:
        rounds = np.arange(begin, min(size, begin + at_once), dtype=np.uint64)
        hashed = _mixed(shingles[None, :] + (rounds[:, None] + np.uint64(1)) * _ODD)
        place = (hashed >> np.uint64(32)) & np.uint64(size - 1)
        np.minimum.at(bins, place.ravel(), ((rounds[:, None] << np.uint64(32)) | (hashed & _LOW)).ravel())
        begin += len(rounds)
        if bins.max() < np.iinfo(np.uint64).max:
            return bins
    for i in np.flatnonzero(bins == np.iinfo(np.uint64).max):
        last = np.array([size + i], np.uint64)
        bins[i] = (last << np.uint64(32))[0] | (_mixed(shingles + (last + np.uint64(1)) * _ODD) & _LOW).min()
    return bins


def _sketched(batches: Iterator[pd.DataFrame], words: int, bands: int, rows: int, size: int):
    salt = np.arange(bands, dtype=np.uint64) * _ODD
    for batch in batches:
        out = []
        for text in batch["body"]:
            shingles = shingle_set(text, words)
            if not len(shingles):
                out.append((0, None, None))
                continue
            key = salt.copy()
            for part in sketch(shingles, size)[: bands * rows].reshape(bands, rows).T:
                key = _mixed(key * _ODD + part)
            out.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), key.view(np.int64)))
        yield pd.DataFrame({"id": batch["id"], **dict(zip(("n", "digest", "bands"), zip(*out), strict=True))})


def _links(sets: list[np.ndarray], percent: int, columns: int = 4096) -> np.ndarray:
    """Which pairs reach the similarity: a square boolean matrix, from exact intersection sizes."""
    sizes = np.array([len(s) for s in sets], np.int64)
    values, index, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    member = np.repeat(np.arange(len(sets)), sizes)
    shared = counts > 1
    rank = np.cumsum(shared) - 1
    use = shared[index]
    member, index = member[use], rank[index[use]]
    order = np.argsort(index, kind="stable")
    member, index = member[order], index[order]
    common = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, int(shared.sum()), columns):
        a, b = np.searchsorted(index, [start, start + columns])
        part = np.zeros((len(sets), columns), np.float32)
        part[member[a:b], index[a:b] - start] = 1
        common += (part @ part.T).astype(np.int64)
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def _forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the components of a boolean matrix: fewer than it has rows."""
    open_, found = np.ones(len(linked), bool), []
    for root in range(len(linked)):
        if not open_[root]:
            continue
        open_[root], queue = False, [root]
        while queue:
            at = queue.pop()
            for other in np.flatnonzero(linked[at] & open_):
                open_[other] = False
                found.append((at, int(other)))
                queue.append(int(other))
    return found


def _members(sketched: DataFrame, block: int) -> DataFrame:
    """Documents that share a band with a different set: ``(id, cluster, slot, slots)``.

    A cluster is everything that shared bands connect. Its members are dealt
    over ``slots`` blocks of about ``block`` documents.
    """
    keys = sketched.select("id", F.explode("bands").alias("band"))
    least = keys.groupBy("band").agg(F.min("id").alias("b"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    clusters = connected_components(keys.join(least, "band").select(F.col("id").alias("a"), "b"))
    sizes = clusters.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / block).alias("slots"))
    return clusters.join(sizes, "component").select(
        "id", F.col("component").alias("cluster"), F.pmod(F.xxhash64("id"), "slots").alias("slot"), "slots"
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 3,
    percent: int = 85,
    bands: int = 48,
    rows: int = 8,
    block: int = 512,
) -> DataFrame:
    """One row per document: ``id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when ``100 * shared >= percent * all`` of their
    distinct shingles; ``component_id`` is the smallest id reachable over
    links and ``kept`` marks that document. Documents without words (null
    and empty texts too) are linked with nothing. ``bands`` of ``rows``
    coordinates miss a pair just at 85% with a probability of 2e-7.

    Ids are unique: rows that repeat one count as the same document, and come
    out as often as they went in. A row with a null id stands for itself
    alone (a null component, and it is kept). An empty table gives an empty
    result. Other columns aren't read.
    """
    size = 1 << (bands * rows - 1).bit_length()
    texts = docs.select(column(id_col).cast("long").alias("id"), column(text_col).cast("binary").alias("body"))
    sketched = stored(
        texts.mapInPandas(
            lambda batches: _sketched(batches, words, bands, rows, size),
            "id long, n long, digest binary, bands array<long>",
        ),
        "sketches",
    )
    known = sketched.filter("id is not null and n > 0")
    same = known.groupBy("digest").agg(F.min("id").alias("first"))
    copies = stored(known.select("id", "digest").distinct().join(same, "digest").select("id", "first"), "copies")
    one_each = known.join(copies.filter("id = first").select("id").distinct(), "id", "left_semi")
    members = stored(_members(one_each.dropDuplicates(["id"]), block), "members")

    def met(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, words).tobytes() for text in batch["body"]]
            yield batch.drop(columns="body").assign(shingles=sets)

    def compared(group: pd.DataFrame) -> pd.DataFrame:
        linked = _links([np.frombuffer(s, np.uint64) for s in group["shingles"]], percent)
        ids = group["id"].to_numpy()
        found = np.array(_forest(linked), np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})

    sets = texts.join(members, "id").dropDuplicates(["id"]).mapInPandas(
        met, "id long, cluster long, slot long, slots long, shingles binary"
    )
    # A member of a cluster of several blocks goes to each pair of blocks that its own is in.
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1)).alias("other")
    dealt = sets.select("id", "cluster", "slot", "slots", "shingles", other).filter("slots = 1 or other != slot")
    pair = [F.least("slot", "other").alias("left"), F.greatest("slot", "other").alias("right")]
    dealt = dealt.select("id", "cluster", "shingles", *pair)
    links = dealt.groupBy("cluster", "left", "right").applyInPandas(compared, "a long, b long")

    joined = copies.select(F.col("id").alias("a"), F.col("first").alias("b")).unionByName(links)
    parts = connected_components(joined)
    out = sketched.select("id", F.col("n").alias("n_shingles")).join(parts, "id", "left")
    component = F.coalesce("component", "id")
    return out.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )
