"""Stupid-backoff language-model scores: n-grams joined with their counts, summed per document.

The model is a table of n-grams (as 64-bit hashes) with their counts and
weights. A word weighs what it scores when the model doesn't know the pair
it ends; a known pair weighs what it scores above that. So a document's
score is the sum of the weights of all words and pairs of its text that are
in the table.

A corpus has about as many pairs as words, and a shuffle of them takes more
room than the texts. So the pairs are counted and looked up in ``slices`` by
their hash, and Spark drops the shuffle files of a slice before the next one
starts.

Some words are everywhere. At most ``common`` words can make up one in
``common`` of all words each, and at most ``common`` squared one in that
many. The weights of the latter, and of pairs made of the former alone, are
tables of bounded size that every task gets whole, so they are looked up
where the texts are read. All other words and pairs are so rare that no
partition gets more than a small share of the rows.
"""

from __future__ import annotations

from functools import reduce
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.common import column, shuffles_dropped, stored


def hashed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``doc`` (a number of the row) and the hashes of the text's words in order, as a stored table."""
    body = F.coalesce(column(text_col).cast("string"), F.lit(""))
    words = F.filter(F.split(body, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    texts = docs.select(
        column(id_col).cast("long").alias("id"), F.monotonically_increasing_id().alias("doc"),
        F.transform(words, lambda w: F.xxhash64(w)).alias("words"),
    )
    # A dictionary of all words of a file makes it less than half as large as the hashes themselves.
    return stored(texts, "hashed-texts", **{"parquet.dictionary.page.size": 64 << 20})


def exploded_pairs(texts: DataFrame) -> DataFrame:
    """A row for each word: ``doc``, ``word``, the word ``before`` and the hash of both as ``pair``, which are null for a text's first one."""
    rows = texts.select("doc", "words", F.posexplode("words").alias("at", "word"))
    before = F.when(F.col("at") > 0, F.get("words", F.col("at") - 1))
    rows = rows.select("doc", "word", before.alias("before"))
    return rows.withColumn("pair", F.when(F.col("before").isNotNull(), F.xxhash64("before", "word")))


def score_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    backoff: float = 0.4,
    least_count: int = 2,
    common: int = 1000,
    slices: int = 4,
) -> DataFrame:
    """Per document the id, ``n_words``, ``log_score`` and ``mean_log_score`` under the corpus's own bigram model.

    A word after another scores ``pair count / count of the first word``.
    Pairs seen fewer than ``least_count`` times aren't part of the model:
    there the word scores ``backoff * its count / all words``, as a first
    word does without the factor. Scores are natural logarithms summed over
    the whole text. Documents without words have a score of 0 and no mean.
    Repeated rows and rows with a null id count for the model and are scored
    like any other. ``common`` and ``slices`` change the plan, never the
    scores. An empty table gives an empty result.
    """
    texts = hashed_texts(docs, id_col, text_col)
    rows = exploded_pairs(texts)
    with shuffles_dropped(docs.sparkSession):
        counts = stored(rows.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "word-counts")
        total = counts.agg(F.sum("n")).first()[0] or 1
        words = counts.select("word", "n", (F.log("n") + log(backoff) - log(total)).alias("of_word"))
        firsts = counts.select(F.col("word").alias("before"), F.log("n").alias("log_before"))
        often = F.col("n") * common >= total

        def known_pairs(found: DataFrame, seconds: DataFrame, firsts: DataFrame) -> DataFrame:
            known = found.filter(F.col("n_pair") >= least_count).join(firsts, "before").join(seconds.drop("n"), "word")
            return known.withColumn("of_pair", F.log("n_pair") - F.col("log_before") - F.col("of_word")).drop("log_before", "of_word", "n_pair")

        # Frequent words, and pairs of very frequent ones, are weighed where the texts are read.
        top = F.broadcast(counts.filter(often).select("word"))
        found = rows.join(top, "word", "left_semi").join(top.withColumnRenamed("word", "before"), "before", "left_semi")
        found = found.groupBy("before", "word").agg(F.count(F.lit(1)).alias("n_pair"))
        top_pairs = stored(known_pairs(found, words, firsts).select(F.xxhash64("before", "word").alias("pair"), "of_pair"), "pair-weights")
        frequent = F.col("n") * common * common >= total
        here = rows.join(F.broadcast(words.filter(frequent).drop("n")), "word", "left").join(F.broadcast(top_pairs), "pair", "left")
        weighed = [here.select("doc", (F.coalesce("of_word", F.lit(0.0)) + F.coalesce("of_pair", F.lit(0.0))).alias("weight"))]

        rare = rows.select("doc", "word").join(F.broadcast(words.filter(frequent).select("word")), "word", "left_anti")
        weighed.append(rare.join(words.filter(~frequent).hint("shuffle_hash"), "word").select("doc", F.col("of_word").alias("weight")))

        for i in range(slices):
            # One shuffle serves the count and the lookup; it can only if both read the same columns, so ``doc`` is counted.
            part = rows.filter(F.pmod("pair", F.lit(slices)) == i).join(F.broadcast(top_pairs.select("pair")), "pair", "left_anti")
            part = part.select("doc", "before", "word").repartition("before", "word")
            found = part.groupBy("before", "word").agg(F.count("doc").alias("n_pair"))
            known = known_pairs(found, words.hint("shuffle_hash"), firsts.hint("shuffle_hash"))
            weighed.append(part.join(known.hint("shuffle_hash"), ["before", "word"]).select("doc", F.col("of_pair").alias("weight")))
        sums = [stored(w.groupBy("doc").agg(F.sum("weight").alias("score")), "scores") for w in weighed]

    scores = reduce(DataFrame.unionByName, sums).groupBy("doc").agg((F.sum("score") - log(backoff)).alias("log_score"))
    out = texts.select("id", "doc", F.size("words").alias("n_words")).join(scores, "doc", "left")
    return out.select(
        F.col("id").alias(id_col), "n_words", F.coalesce("log_score", F.lit(0.0)).alias("log_score"),
        (F.col("log_score") / F.col("n_words")).alias("mean_log_score"),
    )
