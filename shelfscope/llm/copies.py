"""Exact duplicate documents, found by sorting whole texts.

Rows are range-partitioned on a short sort key (the first characters and a
64-bit hash of the text) with splitters that Spark samples, sorted on disk
if need be, and neighbours are compared on their full text. The short key
keeps the sampled splitters small however long texts are.

A text with a large share of all rows would put that share in one
partition. Such texts are counted first (combined before the shuffle), and
their rows are dealt over several partitions; what the whole group shares,
its kept id and size, then comes from that count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelfscope.llm.common import column, shuffle_partitions

ADDED = ("keep_id", "group_size", "kept", "text_sha256")


def _frequent_texts(rows: DataFrame, partitions: int) -> DataFrame | None:
    """Texts that fill more than half an average partition, by hash, with their largest id and count.

    There are at most ``2 * partitions`` of them. A hash that two different
    texts share is left out, so equal hashes here mean equal texts.
    """
    spark = rows.sparkSession
    total = rows.count()
    often = rows.groupBy("mark").count().filter(F.col("count") * 2 * partitions > total).select("mark").collect()
    if not often:
        return None
    marks = spark.createDataFrame(often, StructType([StructField("mark", LongType())]))
    groups = (
        rows.join(F.broadcast(marks), "mark")
        .groupBy("mark", "body")
        .agg(F.max("id").alias("all_keep"), F.count(F.lit(1)).alias("all_size"))
    )
    one_text = groups.groupBy("mark").agg(
        F.count(F.lit(1)).alias("texts"), F.max("all_keep").alias("all_keep"), F.max("all_size").alias("all_size")
    )
    slices = F.ceil(F.col("all_size") * 2 * partitions / F.lit(total)).cast("long")
    found = one_text.filter("texts = 1").select("mark", "all_keep", "all_size", slices.alias("slices"))
    return spark.createDataFrame(found.collect(), found.schema)


def mark_exact_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Every row of ``docs`` with its group of equal texts; the largest id of a group is kept.

    Adds ``keep_id`` (the kept row's id), ``group_size``, ``kept`` and
    ``text_sha256`` (lower-case hex over the normalised text in UTF-8);
    input columns of these names are replaced. Texts are equal when they
    are identical after ``normalise`` (default: as they are); a null text
    counts as empty. Of rows that share both text and id exactly one is
    kept. A null id sorts below every other, so it is kept only where its
    whole group has null ids. An empty table gives an empty result.
    """
    partitions = shuffle_partitions(docs.sparkSession)
    text = column(text_col)
    # The text travels once: as the sort key, from which a null is restored by its flag.
    own = [c for c in docs.columns if c not in ADDED and (c != text_col or normalise)]
    rows = docs.select(
        column(id_col).alias("id"),
        F.coalesce(normalise(text) if normalise else text, F.lit("")).alias("body"),
        text.isNull().alias("absent"),
        F.struct(*[column(c).alias(f"c{i}") for i, c in enumerate(own)]).alias("own"),
    ).withColumn("mark", F.xxhash64("body"))

    frequent = _frequent_texts(rows.select("id", "body", "mark"), partitions)
    if frequent is None:
        rows = rows.withColumns({"all_keep": F.lit(None).cast("long"), "all_size": F.lit(None).cast("long")})
        key = ["lead", "mark"]
    else:
        rows = rows.join(F.broadcast(frequent), "mark", "left")
        rows = rows.withColumn("slice", F.coalesce(F.pmod(F.xxhash64("id"), "slices"), F.lit(0)))
        key = ["lead", "mark", "slice"]

    placed = rows.withColumn("lead", F.substring("body", 1, 16)).repartitionByRange(*key)
    # The range key is part of the grouping, so Spark sorts each partition and compares neighbours in place,
    # without a second exchange. (A constant in the range key would force one.)
    equal = Window.partitionBy(*key, "body")
    first = equal.orderBy(F.col("id").desc_nulls_last())
    marked = placed.withColumns(
        {
            "place": F.row_number().over(first),
            "slice_keep": F.first("id").over(first),
            "slice_size": F.count(F.lit(1)).over(equal),
        }
    )
    keep = F.when(F.col("all_size").isNull(), F.col("slice_keep")).otherwise(F.col("all_keep"))
    out = {c: F.col(f"own.c{i}") for i, c in enumerate(own)}
    if not normalise:
        out[text_col] = F.when(~F.col("absent"), F.col("body"))
    return marked.select(
        *[out[c].alias(c) for c in docs.columns if c in out],
        keep.alias("keep_id"),
        F.coalesce("all_size", "slice_size").alias("group_size"),
        ((F.col("place") == 1) & F.col("id").eqNullSafe(keep)).alias("kept"),
        F.sha2("body", 256).alias("text_sha256"),
    )
