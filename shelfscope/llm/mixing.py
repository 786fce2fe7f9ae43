"""Mixing sources to target weights with hash thresholds instead of a sort.

Every document gets a fixed pseudo-random key. A source that needs part of
its documents takes those whose key lies below a threshold. The threshold
comes from histograms: sizes are summed by source and key range, the range
in which the budget runs out is found, and only that range is summed again
in finer steps, until one document is left in it. No rows are sorted and no
source is gathered; each step reads only what the range before it holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.sequences import running_totals
from shelfscope.llm.common import WORD_PATTERN, column, stored

#: Keys have 60 bits, looked at in steps of 12.
KEY_BITS, STEP_BITS = 60, 12


def source_targets(sources: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Add ``target`` to a table of ``(source, source_size)``: the total shared by weight.

    Sources take the weights in turn, in code-point order with null last. No
    target exceeds ``most`` times its source; the excess is shared again by
    weight until none does. Each pass over the source table brings three
    numbers to the driver.
    """
    ranked = running_totals(sources, [F.col("source").asc_nulls_last()], {"place": F.lit(1)})
    turn = F.array(*[F.lit(float(w)) for w in weights])
    weighed = ranked.withColumn("weight", F.element_at(turn, ((F.col("place") - 1) % len(weights) + 1).cast("int")))
    weighed = stored(weighed.withColumn("most", F.col("source_size") * float(most)), "sources")
    total = weighed.agg(F.coalesce(F.sum("source_size"), F.lit(0)).alias("n")).first().n
    level, full_before = 0.0, -1
    while True:
        full = F.col("weight") * level >= F.col("most")
        seen = weighed.agg(
            F.count_if(full).alias("full"),
            F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0.0)).alias("spent"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)).alias("weight"),
        ).first()
        if seen.full == full_before or not seen.weight:
            break
        full_before, level = seen.full, (total - seen.spent) / seen.weight
    target = F.least(F.col("most"), F.col("weight") * level) if seen.weight else F.col("most")
    return weighed.select("source", "source_size", target.alias("target"))


def _thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source the largest ``cut`` whose documents with ``key < cut`` fit its ``budget``.

    ``rows`` has ``source``, ``key`` and ``size``. Also returns ``left``, what
    the budget still has then. Sources that fit whole get a cut above all keys.
    """
    on = lambda a, b: a["source"].eqNullSafe(b["source"])
    open_ = budgets.select("source", F.lit(0).cast("long").alias("cut"), F.col("budget").alias("left"))
    done = None
    for shift in range(KEY_BITS - STEP_BITS, -1, -STEP_BITS):
        inside = rows.join(open_, on(rows, open_)).filter(
            (F.shiftright("key", shift + STEP_BITS) == F.shiftright("cut", shift + STEP_BITS))
        )
        step = F.shiftright("key", shift).alias("step")
        sums = inside.select(rows["source"], "size", "left", step).groupBy("source", "left", "step").agg(
            F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")
        )
        so_far = Window.partitionBy("source").orderBy("step")
        sums = sums.withColumn("upto", F.sum("size").over(so_far))
        first = sums.filter("upto > left").groupBy("source").agg(
            F.min(F.struct("step", (F.col("left") - F.col("upto") + F.col("size")).alias("left"), "n")).alias("at")
        )
        cut = F.shiftleft(F.col("at.step"), shift).alias("cut")
        first = stored(first.select("source", cut, F.col("at.left").alias("left"), F.col("at.n").alias("n")), "cuts")
        last = F.lit(shift == 0) | (F.col("n") == 1)
        ended = first.filter(last).select("source", "cut", "left")
        done = ended if done is None else done.unionByName(ended)
        open_ = first.filter(~last).select("source", "cut", "left")
        if open_.isEmpty():
            break
    whole = F.lit(1 << KEY_BITS).cast("long")
    return budgets.join(done.withColumnRenamed("source", "of"), budgets["source"].eqNullSafe(F.col("of")), "left").select(
        "source", F.coalesce("cut", whole).alias("cut"), F.coalesce("left", F.lit(0.0)).alias("left")
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    weights: Sequence[float] = (1, 2, 3),
    most: int = 3,
    passes: int = 3,
    carry: str | None = None,
) -> DataFrame:
    """How often each document appears in a mix whose sources have sizes near their targets.

    One row per document: the id, ``size`` (words; 0 for a null text),
    ``source_size``, ``target``, ``times`` and ``taken`` (``size * times``).
    Targets share the size of the whole table by weight, see
    :func:`source_targets`. A source repeats whole as often as its target
    holds it, and documents below a key threshold appear once more. What the
    threshold leaves open is filled by further thresholds over the documents
    that still fit, so a source ends within one small document of its target
    where it has such documents. Keys depend on the id alone: reruns agree,
    and rows that repeat an id are taken or left together. A null source is a
    source of its own. An empty table gives an empty result. ``carry`` names a
    further column that holds the whole input row, so that no join by id is
    needed to get the documents, whose ids may be null or repeated.
    """
    top = F.shiftright(F.xxhash64(column(id_col), F.lit("mix")), 64 - KEY_BITS)
    rows = stored(
        docs.select(
            column(id_col).alias("id"),
            column(source_col).alias("source"),
            F.regexp_count(F.coalesce(column(text_col), F.lit("")), F.lit(WORD_PATTERN)).cast("long").alias("size"),
            top.bitwiseAND(F.lit((1 << KEY_BITS) - 1)).alias("key"),
            *([F.struct(*[column(c) for c in docs.columns]).alias("row")] if carry else []),
        ),
        "sizes",
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = source_targets(sizes, weights, most).withColumn("whole", rounds.cast("long"))
    plan = stored(plan.withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size")), "targets")

    cuts, added, left = plan, F.lit(False), F.col("budget")
    for i in range(passes):
        known = cuts.withColumnRenamed("source", "of")
        fits = rows.join(known, rows["source"].eqNullSafe(known["of"]))
        fits = fits.filter(~added & (F.col("size") <= left)) if i else fits
        found = _thresholds(fits.select("source", "key", "size"), cuts.select("source", left.alias("budget"))).select(
            F.col("source").alias("of"), F.col("cut").alias(f"cut{i}"), F.col("left").alias(f"left{i}")
        )
        cuts = stored(cuts.join(found, cuts["source"].eqNullSafe(found["of"])).drop("of"), "cuts")
        below = F.col("key") < F.col(f"cut{i}")
        added, left = added | (below & (F.col("size") <= left) if i else below), F.col(f"left{i}")
    cuts = cuts.withColumnRenamed("source", "of")
    times = F.col("whole") + F.when(added & (F.col("whole") < most), 1).otherwise(0)
    mixed = rows.join(cuts, rows["source"].eqNullSafe(cuts["of"])).withColumn("times", times)
    return mixed.select(
        F.col("id").alias(id_col), "size", "source_size", "target", "times",
        (F.col("size") * F.col("times")).alias("taken"),
        *([F.col("row").alias(carry)] if carry else []),
    )
