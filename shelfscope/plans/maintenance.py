"""Upkeep of versioned tables: removing old versions after a retention period."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.plans import storage

log = logging.getLogger(__name__)


def vacuum(
    spark: SparkSession, target: str, names: Iterable[str], now: dt.datetime, keep: dt.timedelta = dt.timedelta(days=7)
) -> DataFrame:
    """Delete the versions of tables that were replaced more than ``keep`` before ``now``.

    What counts is when a version was replaced, not when it was written; the
    current one always stays. Only folders that this process wrote are
    deleted, so no path from outside can be: a session that refreshes tables
    cleans up after itself. Expired versions of earlier processes are logged, for an operator to delete.

    Returns each version still readable: ``mart_name``, ``last_updated`` (when
    it became current), ``row_count`` and ``is_current``.
    """
    out = spark.createDataFrame([], "mart_name string, last_updated timestamp, row_count bigint, is_current boolean")
    for name in names:
        versions = storage.history(spark, target, name)
        for version, following in zip(versions, [*versions[1:], None], strict=True):
            if following is not None and following.since < now - keep:
                if not storage.remove_version(spark, target, name, version.name):
                    log.warning("expired, but written by another process: %s/%s/%s", target, name, version.name)
            if storage.exists(spark, f"{target}/{name}/{version.name}"):
                out = out.unionByName(
                    storage.read_version(spark, target, name, version).agg(
                        F.lit(name).alias("mart_name"), F.lit(version.since).alias("last_updated"),
                        F.count(F.lit(1)).alias("row_count"), F.lit(following is None).alias("is_current"),
                    )
                )
    return out
