"""Quality rules whose cutoffs come from labelled documents, with a bound on wrongly rejected ones.

Each rule is one measure of a text; larger is worse. For every stratum (by
default every language) the labelled good documents are a holdout: a cutoff
is allowed only if an exact binomial test shows that it rejects at most a
given share of good documents. Cutoffs are tried from the mildest one on
and the trials stop at the first failure, which needs no correction; the
test level is divided by the number of rules and strata. Where too few
labels exist to show anything, a rule rejects nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import exp, lgamma, log, log1p

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelfscope.llm.common import column, stored

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: The rules in the order they are applied: SQL over the counts, 0 for a text without words.
RULES = {
    "symbols per word": "n_symbols / greatest(n_words, 1)",
    "share of words in repeated phrases": "n_repeat_words / greatest(n_words, 1)",
    "repeated lines per 100 words": "100 * n_dup_lines / greatest(n_words, 1)",
}


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """``COUNTS`` of one text: words, their characters, symbols, repeated lines and words in repeated phrases.

    Words are split at ASCII white space. A line repeats when it has a word
    and equals an earlier line. A phrase is a window of three words; every
    word inside a window found twice or more counts once.
    """
    words = text.encode().split() if text else []
    n = len(words)
    if not n:
        return 0, 0, sum(map(text.count, SYMBOLS)) if text else 0, 0, 0
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    repeated = 0
    if n > 3:
        one = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, n)
        odd = np.uint64(0x9E3779B97F4A7C15)
        windows = (one[:-2] * odd + one[1:-1]) * odd + one[2:]
        _, index, times = np.unique(windows, return_inverse=True, return_counts=True)
        often = times[index] > 1
        covered = np.zeros(n, bool)
        for i in range(3):
            covered[i : n - 2 + i] |= often
        repeated = int(covered.sum())
    chars = len(text) - sum(map(text.count, SPACES))
    return n, chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated


@F.arrow_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def counted(texts: pa.Array) -> pa.Array:
    """``COUNTS`` of each text, as a struct."""
    counts = np.array([text_counts(text.as_py()) for text in texts], np.int64).reshape(-1, len(COUNTS))
    return pa.StructArray.from_arrays([pa.array(c) for c in counts.T], COUNTS)


def measured(docs: DataFrame, id_col: str, text_col: str, stratum_col: str, carry: str | None = None) -> DataFrame:
    """Rows ``(id, stratum, *COUNTS)``, one per document; ``carry`` adds a column with the whole input row.

    Only the texts are sent to Python. The other columns, and the rows carried along, stay with Spark.
    """
    own = [F.struct(*[column(c) for c in docs.columns]).alias(carry)] if carry else []
    rows = docs.select(
        column(id_col).cast("long").alias("id"), column(stratum_col).cast("string").alias("stratum"), *own,
        counted(column(text_col)).alias("counts"),
    )
    return rows.select("id", "stratum", *([column(carry)] if carry else []), "counts.*")


def binomial_tail(rejected: int, good: int, share: float) -> float:
    """The exact probability of at most ``rejected`` of ``good`` documents at a true rate of ``share``."""
    return sum(
        exp(lgamma(good + 1) - lgamma(k + 1) - lgamma(good - k + 1) + k * log(share) + (good - k) * log1p(-share))
        for k in range(rejected + 1)
    )


def choose_cutoff(steps: Sequence[int], good: Sequence[int], bad: Sequence[int], share: float, level: float):
    """The step from which on a rule rejects, or None.

    ``good`` and ``bad`` count labelled documents per step. Of the cutoffs
    that pass the test, the one with the largest lead of rejected bad over
    rejected good documents (as shares) is taken, the mildest of equals.
    """
    best, cutoff = 0.0, None
    all_good, all_bad, lost, caught = sum(good), sum(bad), 0, 0
    for step, g, b in sorted(zip(steps, good, bad, strict=True), reverse=True):
        lost, caught = lost + g, caught + b
        if step <= 0 or not all_good or binomial_tail(lost, all_good, share) > level:
            break
        lead = caught / max(all_bad, 1) - lost / all_good
        if lead > best:
            best, cutoff = lead, step
    return cutoff


def judge(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
    good_col: str = "quality",
    risk: float = 0.01,
    level: float = 0.05,
    carry: str | None = None,
) -> DataFrame:
    """One row per document: the id, ``COUNTS``, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of them in
    repeated phrases. Such documents go, and so do those that a rule rejects.
    With a confidence of ``1 - level`` the rules together reject at most the
    share ``risk`` of good documents in every stratum. ``labels`` has the id
    and ``good_col`` (1 or 0); null labels are ignored, and a document that
    is labelled twice is good if either label says so. A null text has no
    words; a null stratum is a stratum of its own. Rows are judged one by
    one, repeated ones too. An empty table gives an empty result. ``carry`` names
    a further column that holds the whole input row, so that no join by id is
    needed to get the documents, whose ids may be null or repeated.
    """
    rows = stored(measured(docs, id_col, text_col, stratum_col, carry), "counts")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)
    known = labels.select(column(id_col).alias("id"), column(good_col).cast("int").alias("good")).dropna()
    known = known.groupBy("id").agg(F.max("good").alias("good"))
    small = rows.drop(carry) if carry else rows
    holdout = stored(small.filter(~F.col("base_failed")).join(known, "id"), "holdout")
    strata = holdout.select("stratum").distinct().count()
    share, tested = risk / len(RULES), level / (len(RULES) * max(strata, 1))

    def chosen(group: pd.DataFrame) -> pd.DataFrame:
        cutoff = choose_cutoff(group["step"], group["good"], group["bad"], share, tested)
        return pd.DataFrame({"of": [group["stratum"].iloc[0]], "cutoff": [cutoff]}).dropna(subset="cutoff")

    rejected = F.lit(False)
    for measure in RULES.values():
        step = F.floor(100 * F.expr(measure)).cast("long")
        counts = holdout.groupBy("stratum", step.alias("step")).agg(
            F.count_if(F.col("good") > 0).alias("good"), F.count_if(F.col("good") <= 0).alias("bad")
        )
        cutoffs = stored(counts.groupBy("stratum").applyInPandas(chosen, "of string, cutoff long"), "cutoffs")

        def cut(table: DataFrame, step=step, cutoffs=cutoffs) -> DataFrame:
            found = table.join(cutoffs, table["stratum"].eqNullSafe(cutoffs["of"]), "left")
            over = F.coalesce(step >= F.col("cutoff"), F.lit(False))
            return found.withColumn("rejected", F.col("rejected") | over).drop("of", "cutoff")

        # A later rule is chosen on what the earlier ones let through.
        holdout = stored(cut(holdout.withColumn("rejected", rejected)).filter("not rejected").drop("rejected"), "holdout")
        rows = cut(rows if "rejected" in rows.columns else rows.withColumn("rejected", rejected))
    kept = ~F.col("base_failed") & ~F.col("rejected")
    own = [carry] if carry else []
    return rows.select(F.col("id").alias(id_col), *COUNTS, "base_failed", kept.alias("kept"), *own)
