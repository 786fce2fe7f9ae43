"""Vector compression: every vector becomes a few bytes, one per part, that point into learned codebooks.

Vectors are cut into equal parts, and each part position has a codebook of
typical parts, improved in rounds: assign every part to its nearest entry,
then move each entry to the mean of its parts (Lloyd's method).

The assignment works on cover trees. Each block of vectors gets one tree per
part position, once: a node stands for the parts within its radius around a
centre, its children cover it with half that radius, and a node's parts lie
next to each other, so two cumulative sums give their total. In a round, a node
whose centre is so much nearer to one entry than to any other that the
radius can't change that (triangle inequality) is assigned whole. Only the
other nodes are opened, and only their last parts are compared one by one.

All components are integers, so sums and ties are exact and don't depend on
how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfscope.llm.common import column, stored

#: Integer components stay within this, so that squared distances fit 64 bits.
LARGEST = 1 << 26
#: A node with at most this many parts has no children.
LEAF = 4
#: Centres tried under one node; parts that none of them covers form a last child that is never opened further.
MOST_CHILDREN = 256
#: Distances held in memory at once.
AT_ONCE = 1 << 17


class Forest(NamedTuple):
    """The cover trees of a block, one per part position.

    ``points`` holds the parts of all positions in tree order and ``rows`` the
    vector each came from. A node covers ``points[low:high]``, has the first
    of them as its centre, and no point farther than the root of ``spread``.
    Its children are the nodes ``child`` to ``child + children``. The first
    nodes are the roots, one per part position.
    """

    points: np.ndarray
    rows: np.ndarray
    nodes: np.ndarray


LOW, HIGH, SPREAD, CHILD, CHILDREN = range(5)


def _ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    sizes = high - low
    return np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)


def grow(vectors: np.ndarray, n_parts: int) -> Forest:
    """Cover trees of ``vectors`` (rows of integers, their length a multiple of ``n_parts``)."""
    n = len(vectors)
    points = np.ascontiguousarray(vectors.reshape(n, n_parts, -1).swapaxes(0, 1)).reshape(n * n_parts, -1)
    order = np.arange(n * n_parts)
    starts = np.arange(n_parts) * n
    spread = ((points - np.repeat(points[starts], n, 0)) ** 2).sum(1).reshape(n_parts, n).max(1)
    level = np.stack([starts, starts + n, spread, starts * 0, starts * 0], 1)
    levels, count = [level], n_parts
    while True:
        open_ = np.flatnonzero((level[:, HIGH] - level[:, LOW] > LEAF) & (level[:, SPREAD] > 0) & (level[:, CHILDREN] == 0))
        if not len(open_):
            break
        low, high = level[open_, LOW], level[open_, HIGH]
        places = _ranges(low, high)
        of = np.repeat(np.arange(len(open_)), high - low)
        bound = level[open_, SPREAD]
        which, away = np.full(len(places), MOST_CHILDREN), np.zeros(len(places), np.int64)
        left = np.arange(len(places))
        for child in range(MOST_CHILDREN):
            # The first point of each node that no child covers yet becomes the centre of the next child.
            node = of[left]
            first = np.flatnonzero(np.diff(node, prepend=-1))
            centre = np.repeat(left[first], np.diff(first, append=len(left)))
            far = ((points[order[places[left]]] - points[order[places[centre]]]) ** 2).sum(1)
            near = 4 * far <= bound[node]
            which[left[near]], away[left[near]] = child, far[near]
            left = left[~near]
            if not len(left):
                break
        moved = np.lexsort((which, of))
        order[places] = order[places[moved]]
        of, which, away = of[moved], which[moved], away[moved]
        first = np.flatnonzero((np.diff(of, prepend=-1) != 0) | (np.diff(which, prepend=-1) != 0))
        ends = np.append(first[1:], len(of))
        below = np.zeros((len(first), 5), np.int64)
        below[:, LOW], below[:, HIGH] = places[first], places[ends - 1] + 1
        below[:, SPREAD] = np.maximum.reduceat(away, first)
        rest = which[first] == MOST_CHILDREN
        # Never opened: their points are compared one by one unless the parent is assigned whole.
        below[rest, SPREAD], below[rest, CHILDREN] = np.iinfo(np.int64).max, -1
        level[open_, CHILDREN] = np.bincount(of[first], minlength=len(open_))
        level[open_, CHILD] = count + np.cumsum(level[open_, CHILDREN]) - level[open_, CHILDREN]
        count += len(below)
        level = below
        levels.append(level)
    return Forest(points[order], order % max(n, 1), np.concatenate(levels))


def _nearest(points: np.ndarray, part: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each point's nearest entry (the first of equals), and its squared distance to that and to the next one."""
    out = np.empty((3, len(points)), np.int64)
    step = max(1, AT_ONCE // books.shape[1])
    for at in range(0, len(points), step):
        some, of = points[at : at + step], part[at : at + step]
        far = np.zeros((len(some), books.shape[1]), np.int64)
        for i in range(points.shape[1]):
            far += (some[:, i, None] - books[of, :, i]) ** 2
        best, each = far.argmin(1), np.arange(len(some))
        out[0, at : at + step], out[1, at : at + step] = best, far[each, best]
        far[each, best] = np.iinfo(np.int64).max
        out[2, at : at + step] = far.min(1)
    return out[0], out[1], out[2]


def assign(forest: Forest, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """The nearest entry of every point (in tree order), and the count and sum of points per part and entry.

    ``books`` has the entries by part position, entry and component. The last
    result says how many points were compared one by one.
    """
    n_parts, size, width = books.shape
    points, nodes = forest.points, forest.nodes
    per_part = max(len(points) // n_parts, 1)
    total = np.concatenate([np.zeros((1, width), np.int64), np.cumsum(points, 0)])
    entry = np.zeros(len(points), np.int64)
    counts, sums = np.zeros(n_parts * size, np.int64), np.zeros((n_parts * size, width), np.int64)
    compared = 0
    asked = np.arange(n_parts if len(points) else 0)
    while len(asked):
        node = nodes[asked]
        part = node[:, LOW] // per_part
        best, near, next_ = _nearest(points[node[:, LOW]], part, books)
        reach = 2 * np.sqrt(node[:, SPREAD].astype(float)) + 1e-3
        sure = (node[:, SPREAD] == 0) | (np.sqrt(next_.astype(float)) * (1 - 1e-9) > np.sqrt(near.astype(float)) + reach)
        whole, slot = node[sure], part[sure] * size + best[sure]
        entry[_ranges(whole[:, LOW], whole[:, HIGH])] = np.repeat(best[sure], whole[:, HIGH] - whole[:, LOW])
        np.add.at(counts, slot, whole[:, HIGH] - whole[:, LOW])
        np.add.at(sums, slot, total[whole[:, HIGH]] - total[whole[:, LOW]])
        last = node[~sure & (node[:, CHILDREN] <= 0)]
        if len(last):
            single = _ranges(last[:, LOW], last[:, HIGH])
            of = single // per_part
            entry[single] = _nearest(points[single], of, books)[0]
            np.add.at(counts, of * size + entry[single], 1)
            np.add.at(sums, of * size + entry[single], points[single])
            compared += len(single)
        more = node[~sure & (node[:, CHILDREN] > 0)]
        asked = _ranges(more[:, CHILD], more[:, CHILD] + more[:, CHILDREN])
    return entry, counts.reshape(n_parts, size), sums.reshape(n_parts, size, width), compared


def _integers(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists of floats as rows of ``floor(256 * x)``, filled up with zeros to ``width``."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), np.int64)
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * 256)
    out[np.arange(width) < sizes[:, None]] = np.clip(values, -LARGEST, LARGEST)
    return out


def compress_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    n_parts: int = 16,
    n_entries: int = 64,
    rounds: int = 2,
) -> DataFrame:
    """One row per usable vector: its id, ``code``, ``error``, ``label_error`` and ``codebooks_sha256``.

    ``code`` has two hex digits per part: the index of the part's entry.
    ``error`` is the squared distance between the vector's integers (the floor
    of 256 times each component) and its entries, ``label_error`` the sum over
    all vectors of the same label; null labels count as one. The digest covers
    all final entries.

    Vectors that are null or hold null or non-finite components give no row.
    Codebooks start with the parts of the ``n_entries`` (256 at most) smallest
    ids, a null id last and repeated ids ordered by their vectors; a table with
    fewer vectors has fewer entries. Shorter vectors, and lengths that are no
    multiple of ``n_parts``, are filled up with zeros; components beyond
    262,144 count as that. Repeated rows are coded one by one.
    """
    spark = vectors.sparkSession
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(
        column(id_col).alias("id"), column(label_col).alias("label"), column(vector_col).cast("array<double>").alias("vector")
    ).filter(usable)
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-longest // n_parts)) * n_parts
    # At most n_entries rows: the seeds of the codebooks.
    seeds = rows.select("id", "vector").orderBy(F.col("id").asc_nulls_last(), "vector").limit(n_entries).collect()
    books = _integers(pa.array([r.vector for r in seeds], pa.list_(pa.float64())), width)
    books = books.reshape(len(seeds), n_parts, width // n_parts).swapaxes(0, 1)

    def planted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                forest = grow(_integers(batch.column("vector"), width), n_parts)
                block = [forest.points.astype(np.int32), forest.rows.astype(np.int32), forest.nodes]
                own = [pa.ListArray.from_arrays([0, batch.num_rows], batch.column(c)) for c in ("id", "label")]
                yield pa.RecordBatch.from_arrays([*own, *[pa.array([x.tobytes()]) for x in block]], names)

    names = ["ids", "labels", "points", "rows", "nodes"]
    id_type, label_type = rows.schema["id"].dataType, rows.schema["label"].dataType
    kinds = [f"array<{id_type.simpleString()}>", f"array<{label_type.simpleString()}>", "binary", "binary", "binary"]
    blocks = stored(rows.mapInArrow(planted, ", ".join(map(" ".join, zip(names, kinds, strict=True)))), "cover-trees")

    def forests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Forest, pa.RecordBatch, int]]:
        for batch in batches:
            for i in range(batch.num_rows):
                points, of, nodes = (batch.column(c)[i].as_buffer() for c in names[-3:])
                yield Forest(
                    np.frombuffer(points, np.int32).reshape(-1, width // n_parts).astype(np.int64),
                    np.frombuffer(of, np.int32), np.frombuffer(nodes, np.int64).reshape(-1, 5),
                ), batch, i

    for _ in range(rounds if seeds else 0):

        def summed(batches: Iterator[pa.RecordBatch], books=books) -> Iterator[pa.RecordBatch]:
            counts, sums = 0, 0
            for forest, _, _ in forests(batches):
                _, more, added, _ = assign(forest, books)
                counts, sums = counts + more, sums + added
            if isinstance(counts, np.ndarray):
                slots = np.arange(books.size)
                of = np.repeat(counts.ravel(), books.shape[2])
                yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(of), pa.array(sums.ravel())], ["slot", "n", "total"])

        # One row per component of the codebooks, whatever the size of the table.
        means = blocks.select(names[-3:]).mapInArrow(summed, "slot long, n long, total long")
        means = means.groupBy("slot").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).filter("n > 0").toPandas()
        books = books.copy().ravel()
        books[means["slot"]] = means["total"].to_numpy() // means["n"].to_numpy()
        books = books.reshape(n_parts, len(seeds), width // n_parts)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for forest, batch, i in forests(batches):
            entry = assign(forest, books)[0]
            n = len(entry) // n_parts
            part = np.repeat(np.arange(n_parts), n)
            far = ((forest.points - books[part, entry]) ** 2).sum(1)
            error, codes = np.zeros(n, np.int64), np.zeros((n, n_parts), np.uint8)
            np.add.at(error, forest.rows, far)
            codes[forest.rows, part] = entry
            digits = codes.tobytes().hex()
            text = [digits[at : at + 2 * n_parts] for at in range(0, len(digits), 2 * n_parts)]
            own = [batch.column(c)[i].values for c in ("ids", "labels")]
            yield pa.RecordBatch.from_arrays([*own, pa.array(text), pa.array(error)], ["id", "label", "code", "error"])

    schema = StructType([StructField("id", id_type), StructField("label", label_type)]).add("code", "string").add("error", "long")
    found = stored(blocks.mapInArrow(coded, schema), "codes")
    # A table of its own, so that Spark knows its size when it chooses how to join.
    by_label = stored(found.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return found.join(by_label, F.col("label").eqNullSafe(F.col("of")), "left").select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
