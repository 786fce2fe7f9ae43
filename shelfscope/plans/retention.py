"""Data retention: rows past the retention period move from the live tables into an archive."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.exprs import days_before, utc_date
from shelfscope.plans import storage
from shelfscope.plans.jobs import run_concurrently
from shelfscope.sources.schemas import PARTITION_BY

#: The date that decides when a row expires, by table.
ROW_DATES = {
    "sales_transactions": lambda: F.coalesce("sale_date", utc_date("sale_timestamp")),
    "inventory_snapshots": lambda: F.col("inventory_date"),
    "pos_events": lambda: utc_date("received_at"),
}


def apply_data_retention(live: Mapping[str, DataFrame], target: str, as_of: dt.date, keep_days: int = 90) -> DataFrame:
    """Archive rows dated before ``as_of - keep_days`` and publish each live table under ``target`` without them.

    The expired rows are written first, in a folder named after the live
    table's next version. They count as archived once that version is made
    current, a single step: a job that stops earlier leaves the live table
    whole, and its unfinished folder is never read. Rows without a date stay.

    Returns per table the rows before, kept and archived, and the oldest date kept.
    """
    cut = days_before(as_of, keep_days)

    def one(name: str) -> DataFrame:
        rows, date = live[name], ROW_DATES[name]()
        version, parts = f"v={uuid.uuid4().hex}", PARTITION_BY.get(name)
        expired = F.coalesce(date < F.lit(cut), F.lit(False))
        archived = f"{target}/{name}_archive/{version}"
        rows.filter(expired).write.parquet(archived)
        kept = storage.publish(rows.filter(~expired), target, name, version=version, partition_by=parts)
        n_archived = rows.sparkSession.read.schema(rows.schema).parquet(archived).agg(F.count(F.lit(1))).scalar()
        return kept.agg(F.count(F.lit(1)).alias("rows_kept"), F.min(date).alias("oldest_kept")).select(
            F.lit(name).alias("table_name"), (F.col("rows_kept") + n_archived).alias("rows_before"), "rows_kept",
            n_archived.alias("rows_archived"), "oldest_kept",
        )

    first, *others = run_concurrently([(lambda n=n: one(n)) for n in live])
    for other in others:
        first = first.unionByName(other)
    return first


def archived_rows(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Everything that was moved out of a live table so far."""
    folders = [f"{target}/{name}_archive/{version}" for version in storage.versions(spark, target, name)]
    return spark.read.parquet(*[folder for folder in folders if storage.exists(spark, folder)])
