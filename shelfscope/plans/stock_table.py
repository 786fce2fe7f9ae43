"""Stock snapshots as a catalog table that is bucketed by store and product.

All rows of a store and product lie in one bucket, whatever their date. So
whatever works per store and product, such as the latest position or the
stock status, reads each bucket in one task and shuffles no snapshots. The
rows are shuffled once, when they arrive, instead of in every report.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from shelfscope.sources.tables import Tables, conform

KEYS = ("store_id", "product_id")


def bucket_count(spark: SparkSession, table: str) -> int | None:
    """The number of buckets of a catalog table, or None if there is no such table."""
    if not spark.catalog.tableExists(table):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter("col_name = 'Num Buckets'").collect()
    if not rows:
        raise ValueError(f"{table} is not bucketed")
    return int(rows[0].data_type)


def append_snapshots(inventory: DataFrame, table: str, location: str, bucket_bytes: int = 256 << 20) -> DataFrame:
    """Add stock snapshots to the bucketed catalog table ``table``; the first call creates it at ``location``.

    The first load sets the number of buckets: about ``bucket_bytes`` each, at
    least one per core, and no more than Spark allows. Later loads keep it, and
    each adds at most one file per bucket. A load that is repeated adds copies,
    which all reports count once. Rows without a store or product are kept.
    """
    spark = inventory.sparkSession
    rows = conform(inventory, "inventory_snapshots")
    n = bucket_count(spark, table)
    if n is None:
        size = int(str(inventory._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        most = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        n = min(most, max(spark.sparkContext.defaultParallelism, math.ceil(size / bucket_bytes)))
    order = (*KEYS, "inventory_date")
    # The same hash deals rows to tasks and to buckets, so each task writes one file.
    laid_out = rows.repartition(n, *KEYS).sortWithinPartitions(*order)
    writer = laid_out.write.mode("append").format("parquet").option("path", location)
    writer.bucketBy(n, *KEYS).sortBy(*order).saveAsTable(table)
    return spark.table(table)


def with_bucketed_stock(t: Tables, table: str) -> Tables:
    """The same tables, with the stock snapshots read from the bucketed table."""
    return t.replace(inventory_raw=t.spark.table(table))
