"""From raw documents to training ids: quality rules, two kinds of duplicates, source mix, tokenizing.

Every stage takes ``(spark, docs, folder)`` and returns a table, which is
written as Parquet and read again as the next stage's documents. Rows are
decided one by one: a null id or one that several documents share neither
saves a document nor costs one. An empty table passes through as such.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm import copies, mixing, neighbours, pieces, quality
from shelfscope.llm.common import column, read, shared_folder, stored
from shelfscope.llm.queries import tokenizer_file


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.judge(docs, read(spark, folder, "labels"), carry="document").filter("kept").select("document.*")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return copies.mark_exact_copies(docs).filter("kept").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: five-word shingles, 80% or more shared.

    That with the smallest id stays. Rows are told apart by a number of their own, stored with them.
    """
    rows = stored(docs.select(F.struct(*map(column, docs.columns)).alias("document"), F.monotonically_increasing_id().alias("row")), "rows")
    found = neighbours.near_duplicates(rows.select("row", "document.text"), id_col="row", words=5, percent=80, bands=72)
    ids = rows.select("row", F.struct(F.col("document.doc_id").isNull(), "document.doc_id", "row").alias("order"))
    stays = found.join(ids, "row").groupBy("component_id").agg(F.min("order").alias("first")).select("first.row")
    return rows.join(stays, "row", "left_semi").select("document.*")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target sizes."""
    times = mixing.mix_sources(docs, carry="document").filter("times > 0")
    return times.withColumn("copy", F.explode(F.expr("sequence(1, times)"))).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """SentencePiece ids of every document left, in parts for long ones."""
    return pieces.encode_pieces(docs, tokenizer_file())


STAGES = [
    ("quality rules", keep_good),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("piece ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; intermediate tables go to the shared folder."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        path = shared_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
