"""Ready-to-run queries of the text operators: each takes ``(spark, folder)`` and reads whole tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shelfscope.llm import (
    chunks, copies, languages, mixing, neighbours, ngrams, pieces, quality, resampling, suffixes, vectors, warc,
)
from shelfscope.llm.common import read, shared_folder


def exact_copies(spark, path):
    """Which documents are exact copies of another, and which one of each group stays."""
    found = copies.mark_exact_copies(read(spark, path, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(spark, path):
    """Groups of documents that share at least 85% of their three-word shingles; the smallest id stays."""
    return neighbours.near_duplicates(read(spark, path, "documents"))


def source_mix(spark, path):
    """How many words of each document a mix takes whose sources are weighed 1, 2, 3 in turn."""
    return mixing.mix_sources(read(spark, path, "documents"))


def quality_verdicts(spark, path):
    """Text measures of every document and whether the quality rules keep it."""
    return quality.judge(read(spark, path, "documents"), read(spark, path, "labels"))


def tokenizer_file(name: str = "piece_bpe_32k.model") -> bytes:
    """A vocabulary file of the folder that TOKENIZER_DIR names. The driver reads it and sends it along."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def piece_ids(spark, path):
    """SentencePiece ids of every document, with the size and digest of the text decoded from them."""
    model = tokenizer_file()
    encoded = pieces.encode_pieces(read(spark, path, "documents"), model)
    decoded = pieces.decode_pieces(encoded, model)
    return decoded.select(
        "doc_id", "part", F.size("ids").alias("n_pieces"), "ids", F.length("text").alias("n_chars"),
        F.sha2("text", 256).alias("text_sha256"),
    )


def page_archives(spark, path):
    """Every page archived as a WARC record and read back: its type, payload size and digest."""
    folder = shared_folder(spark, "archives")
    warc.write_archives(read(spark, path, "pages"), folder)
    found = warc.read_archives(spark, folder)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_chunks(spark, path):
    """Passages of documents that occur elsewhere too, found with content-defined chunks."""
    return chunks.repeated_passages(read(spark, path, "documents"))


def shared_passages(spark, path):
    """Passages of 50 words or more that documents share, found with sorted suffixes."""
    return suffixes.shared_passages(read(spark, path, "documents"))


def language_scores(spark, path):
    """How likely each document is under the corpus's own bigram model."""
    return ngrams.score_documents(read(spark, path, "documents"))


def resampled_documents(spark, path):
    """A quarter of the documents, drawn in proportion to how much they resemble the benchmark texts."""
    return resampling.resample(read(spark, path, "documents"), read(spark, path, "benchmark"))


def document_languages(spark, path):
    """The language of every document, learned from four fifths of the labelled ones."""
    return languages.identify_languages(read(spark, path, "documents"))


def vector_codes(spark, path):
    """Every embedding as 16 bytes that point into learned codebooks, with what the compression loses."""
    return vectors.compress_vectors(read(spark, path, "embeddings"))
