"""Running totals over a global order without funnelling rows through one task.

A plain ``sum().over(Window.orderBy(...))`` moves every row into a single
partition. Here rows are range-partitioned on the order instead; each
partition computes its local running sums, and the totals of all earlier
partitions (one row per partition, so a small frame with a known bound)
are added as an offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.session import required_checkpoint_root


def running_totals(
    df: DataFrame, order: Sequence[Column], values: dict[str, Column], partitions: int | None = None
) -> DataFrame:
    """Add running totals (this row included) of each ``values`` column along ``order``.

    ``order`` must be a total order (end it with a unique key). The range
    partitioning is checkpointed once, so both passes see the same
    partition boundaries; the session must name a ``spark.checkpoint.dir``.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = df.withColumns({f"_v_{k}": v for k, v in values.items()})
    ranged = staged.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id())
    required_checkpoint_root(spark)
    ranged = ranged.checkpoint()
    totals = ranged.groupBy("_pid").agg(*[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in values])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid", *[F.coalesce(F.sum(f"_t_{k}").over(before), F.lit(0)).alias(f"_o_{k}") for k in values]
    )
    local = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = ranged.join(F.broadcast(offsets), "_pid")
    out = out.withColumns({k: F.col(f"_o_{k}") + F.sum(f"_v_{k}").over(local) for k in values})
    return out.drop("_pid", *[f"_v_{k}" for k in values], *[f"_o_{k}" for k in values])


def sequence_within_groups(
    df: DataFrame, group: str, order: Sequence[Column], carry: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """Number each group's rows along ``order`` and attach the previous row's ``carry`` values.

    Adds ``_seq`` (1, 2, ... within the group) and ``_prev_<c>`` for each
    carried column (null on a group's first row), like ``row_number`` and
    ``lag`` over ``Window.partitionBy(group)``, but without ever placing a
    whole group in one task: rows are range-partitioned on (group, order),
    so a group holding a large share of all rows spans many partitions.
    Each partition numbers its rows locally; a summary with one row per
    (partition, group) then supplies the count of the group's rows in
    earlier partitions and the last row before this partition. ``order``
    must be a total order within each group.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, F.col(group), *order).withColumn("_pid", F.spark_partition_id())
    required_checkpoint_root(spark)
    ranged = ranged.checkpoint()
    local = Window.partitionBy("_pid", group).orderBy(*order)
    rows = ranged.withColumns(
        {"_lrn": F.row_number().over(local), **{f"_lprev_{c}": F.lag(c).over(local) for c in carry}}
    )
    last = F.max_by(F.struct(*carry), F.struct(*order))
    summary = rows.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("_cnt"), last.alias("_last"))
    earlier = Window.partitionBy(group).orderBy("_pid")
    summary = summary.select(
        "_pid",
        group,
        F.coalesce(F.sum("_cnt").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.lag("_last").over(earlier).alias("_before"),
    )
    out = rows.join(summary, ["_pid", group])
    first = F.col("_lrn") == 1
    out = out.withColumns(
        {
            "_seq": F.col("_off") + F.col("_lrn"),
            **{f"_prev_{c}": F.when(first, F.col(f"_before.{c}")).otherwise(F.col(f"_lprev_{c}")) for c in carry},
        }
    )
    return out.drop("_pid", "_lrn", "_off", "_before", *[f"_lprev_{c}" for c in carry])
