"""Language identification with string kernels.

Two texts are similar when many short letter sequences occur in both: the
kernel counts the distinct sequences of one to three bytes that they share (a
blended spectrum, by presence), scaled by how many each has. A bounded
sample of labelled texts serves as landmarks. Through them every text becomes
a short vector whose products approximate the kernel (Nyström), and one ridge
regression per language, against all others, learns to tell it from the rest.

Landmarks, Nyström factors and regression weights are all linear in the
sequences that a text has. So they are multiplied out once, into one weight
per sequence and language, and a batch of texts is scored by a single product
of its presence matrix with these weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfscope.llm.common import column

#: The language of a text that tells nothing.
UNKNOWN = "und"
#: Bytes that count as letters: a-z and everything outside ASCII. All others are spaces.
LETTERS = np.array([b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)], np.uint8)
#: Texts scored in one matrix product.
ROWS = 64
#: Bytes of a long text looked at in one go.
AT_ONCE = 1 << 20


def sequences(text: np.ndarray) -> Iterator[np.ndarray]:
    """All sequences of one to three bytes of a text, as numbers: the bytes in base 256."""
    for at in range(0, len(text), AT_ONCE):
        one = LETTERS[text[at : at + AT_ONCE + 2]].astype(np.int32)
        two = one[:-1] << 8 | one[1:]
        yield from (one, two + 256, (two[:-1] << 8 | one[2:]) + 256 + 65_536)


#: One more than the largest number of a sequence.
ALL_SEQUENCES = 256 + 65_536 + (1 << 24)


def _bytes(texts: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of every text of an Arrow array without nulls."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        yield data[start:end]


class Model(NamedTuple):
    """Languages, the sequences that the landmarks have (sorted), and a weight for each sequence and language."""

    languages: list[str]
    known: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """How much each text looks like each language: about 1 for its own, 0 for others."""
        place = np.full(ALL_SEQUENCES, len(self.known), np.uint32)
        place[self.known] = np.arange(len(self.known))
        out = np.zeros((len(texts), len(self.languages)), np.float32)
        # The last column takes the sequences that no landmark has.
        seen = np.zeros((ROWS, len(self.known) + 1), np.float32)
        for at in range(0, len(texts), ROWS):
            some = texts.slice(at, ROWS)
            seen[:] = 0
            for row, text in zip(seen, _bytes(some), strict=False):
                for found in sequences(text):
                    row[place[found]] = 1
            present = seen[: len(some), :-1]
            out[at : at + ROWS] = present @ self.weights / np.sqrt(np.maximum(present.sum(1), 1))[:, None]
        return out


def fit(samples: list[np.ndarray], languages: list[str], components: int = 256, ridge: float = 1e-3) -> Model:
    """Learn from the distinct sequences of labelled texts, all of which become landmarks.

    ``components`` bounds how many directions the Nyström step keeps.
    """
    names = sorted(set(languages))
    known = np.unique(np.concatenate([np.zeros(0, np.int64), *samples])).astype(np.int64)
    present = np.zeros((len(samples), len(known)), np.float32)
    for row, sample in zip(present, samples, strict=True):
        row[np.searchsorted(known, sample)] = 1
    present /= np.sqrt(np.maximum(present.sum(1), 1))[:, None]
    values, vectors = np.linalg.eigh((present @ present.T).astype(float))
    kept = np.flatnonzero(values > 1e-6 * max(values.max(initial=0), 1e-9))[-components:]
    factors = vectors[:, kept] / np.sqrt(values[kept])
    features = vectors[:, kept] * np.sqrt(values[kept])
    own = np.array([[language == name for name in names] for language in languages], float).reshape(len(samples), len(names))
    # Every language counts the same, however many samples it has.
    share = own @ (1 / np.maximum(own.sum(0), 1)) * len(samples) / max(len(names), 1)
    weighted = features * share[:, None]
    solved = np.linalg.solve(features.T @ weighted + ridge * len(samples) * np.eye(len(kept)), weighted.T @ own)
    return Model(names, known, (present.T @ (factors @ solved)).astype(np.float32))


def sample_texts(labelled: DataFrame, per_language: int) -> tuple[list[np.ndarray], list[str]]:
    """Up to ``per_language`` different texts of each language and their distinct sequences.

    The texts with the smallest hashes are taken, so copies count once and
    the choice doesn't depend on how rows are stored.
    """
    rows = labelled.select("lang", "body", F.xxhash64("body").alias("mark"))
    counts = rows.groupBy("lang").agg(F.approx_count_distinct("mark").alias("texts"))
    # A first cut on the hash leaves about three times as many as needed, so little is sorted.
    # It has one row per language, and the model holds far more than that for each.
    part = F.least(F.lit(1.0), 3.0 * per_language / F.greatest("texts", F.lit(1)))
    cut = F.broadcast(counts.select("lang", (part * (2.0**64) - 2.0**63).alias("cut")))
    near = rows.join(cut, "lang").filter(F.col("mark").cast("double") <= F.col("cut"))
    texts = near.groupBy("lang", "mark").agg(F.min("body").alias("body"))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("mark"))
    chosen = texts.withColumn("place", first).filter(F.col("place") <= per_language)

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(np.concatenate([np.unique(x) for x in sequences(t)])).tobytes() for t in _bytes(batch.column("body"))]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(found, pa.binary())], ["lang", "found"])

    found = chosen.select("lang", "body").mapInArrow(distinct, "lang string, found binary").collect()
    found = sorted((r.lang, bytes(r.found)) for r in found)
    return [np.frombuffer(x, np.int32) for _, x in found], [lang for lang, _ in found]


def identify_languages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    folds: int = 5,
    per_language: int = 250,
) -> DataFrame:
    """One row per document: the id, ``held_out``, ``lang_pred`` and ``score`` (0 to 1).

    The model learns from at most ``per_language`` different texts of each
    language, never from held-out ones: those whose id's CRC-32, taken of it as
    text, is a multiple of ``folds``. Documents without a language don't teach
    either. Only a text's own characters decide its prediction; of equally good
    languages the first by name is taken.

    A text that is null or has no letter is ``und`` with a score of 0, and so
    is every text when there is nothing to learn from. A null id counts as
    empty text. Repeated rows are predicted one by one. An empty table gives
    an empty result.
    """
    held_out = F.crc32(F.coalesce(column(id_col).cast("string"), F.lit("")).cast("binary")) % folds == 0
    rows = docs.select(
        column(id_col).alias("id"), column(lang_col).cast("string").alias("lang"), held_out.alias("held_out"),
        F.lower(F.coalesce(column(text_col), F.lit(""))).alias("body"),
        F.coalesce(column(text_col).rlike(r"\p{L}"), F.lit(False)).alias("telling"),
    )
    model = fit(*sample_texts(rows.filter("not held_out and telling and lang is not null"), per_language))

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            telling = batch.column("telling").to_numpy(zero_copy_only=False) & bool(model.languages)
            names, score = np.full(len(telling), UNKNOWN, object), np.zeros(len(telling))
            if model.languages:
                found = model.scores(batch.column("body"))
                names[telling] = np.array(model.languages, object)[found.argmax(1)][telling]
                score[telling] = np.clip(found.max(1), 0, 1)[telling]
            own = [batch.column("id"), batch.column("held_out"), pa.array(names, pa.string()), pa.array(score)]
            yield pa.RecordBatch.from_arrays(own, ["id", "held_out", "lang_pred", "score"])

    schema = StructType([StructField("id", rows.schema["id"].dataType)])
    schema = schema.add("held_out", "boolean").add("lang_pred", "string").add("score", "double")
    return rows.select("id", "held_out", "body", "telling").mapInArrow(predicted, schema).withColumnRenamed("id", id_col)
