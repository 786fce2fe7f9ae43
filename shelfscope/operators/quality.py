"""Data-quality checks and operational alerts, returned as rows rather than printed.

Counts over several tables are built as one union of per-table
aggregates, so a whole check runs as a single Spark job.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.exprs import utc_date
from shelfscope.operators import views
from shelfscope.sources.schemas import BASE_TABLES, KEYS
from shelfscope.sources.tables import Tables

log = logging.getLogger(__name__)


def key_checks(t: Tables) -> DataFrame:
    """Per base table: rows, null keys and surplus copies of key values, as PASS or FAIL.

    A sales ``transaction_id`` names a basket and may repeat, so its
    duplicate count is not applicable (null).
    """
    out = None
    for name in BASE_TABLES:
        keys = KEYS[name]
        df = t.table(name)
        any_null = F.lit(False)
        for k in keys:
            any_null = any_null | F.col(k).isNull()
        totals = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(any_null, 1)).alias("null_keys"),
        )
        if name == "sales_transactions":
            dup = F.lit(None).cast("bigint")
            row = totals.select("rows", "null_keys", dup.alias("duplicate_keys"))
        else:
            distinct = df.filter(~any_null).select(*keys).distinct().agg(F.count(F.lit(1))).scalar()
            row = totals.select(
                "rows", "null_keys", (F.col("rows") - F.col("null_keys") - distinct).alias("duplicate_keys")
            )
        row = row.select(
            F.lit(name).alias("table_name"),
            F.lit(",".join(keys)).alias("key_columns"),
            "rows",
            "null_keys",
            F.col("duplicate_keys").cast("bigint").alias("duplicate_keys"),
        )
        out = row if out is None else out.unionByName(row)
    ok = (F.col("null_keys") == 0) & F.coalesce(F.col("duplicate_keys") == 0, F.lit(True))
    return out.withColumn("result", F.when(ok, "PASS").otherwise("FAIL"))


#: Columns that name a row of another table, by table: column and the table it refers to.
REFERENCES = {
    "sales_transactions": {
        "store_id": "stores", "product_id": "products", "customer_id": "customers", "promotion_id": "promotions",
    },
    "inventory_snapshots": {"store_id": "stores", "product_id": "products"},
    "products": {"category_id": "categories", "supplier_id": "suppliers"},
    "categories": {"parent_category_id": "categories"},
    "customers": {"preferred_store_id": "stores"},
}


def consistency_checks(t: Tables) -> DataFrame:
    """Do the base tables agree with each other, and do their amounts add up? One row per check.

    ``REFERENCE`` checks count rows that name an unknown store, product and so
    on; ``VALUE`` checks count rows that break a rule of calculation. Tables
    are taken as given, repeats counted. A column is reduced to its values
    before it meets the other table, so the join never sees single rows.
    """
    results = []
    for name, columns in REFERENCES.items():
        for c, other in columns.items():
            values = t.table(name).filter(F.col(c).isNotNull()).groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n"))
            known = t.table(other).select(F.col(KEYS[other][0]).alias("value"))
            errors = values.join(known, "value", "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("error_count"))
            results.append(errors.select(F.lit(f"{name}.{c}").alias("check_id"), F.lit("REFERENCE").alias("check_type"), "error_count"))

    def amount(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0))

    total = amount("unit_price") * amount("quantity") - amount("discount_amount") + amount("tax_amount")
    stock = amount("beginning_inventory") + amount("received_quantity") - amount("sold_quantity")
    stock = stock - amount("transferred_out") + amount("transferred_in") - amount("shrinkage")
    rules = {
        "sales_transactions": {
            "total_amount": F.abs(amount("total_amount") - total) <= F.lit("0.01").cast("decimal(3,2)"),
            "sale_date": F.col("sale_date") == utc_date("sale_timestamp"),
        },
        "inventory_snapshots": {"ending_inventory": F.col("ending_inventory") == F.greatest(F.lit(0), stock)},
    }
    for name, checks in rules.items():
        broken = [
            F.struct(
                F.lit(f"{name}.{c}").alias("check_id"), F.lit("VALUE").alias("check_type"),
                F.count_if(~F.coalesce(holds, F.lit(False))).alias("error_count"),
            )
            for c, holds in checks.items()
        ]
        results.append(t.table(name).agg(F.array(*broken).alias("checks")).select(F.inline("checks")))
    out = results[0]
    for one in results[1:]:
        out = out.unionByName(one)
    return out.select(
        "check_id", F.substring_index("check_id", ".", 1).alias("table_name"), "check_type", "error_count",
        (F.col("error_count") == 0).alias("check_result"),
    )


def sales_profile(t: Tables) -> DataFrame:
    """One profile row of the loaded sales table, every row counted.

    Each distinct count is a subquery of its own that reads a single column.
    """

    def distinct(c: str) -> F.Column:
        return t.sales_raw.select(c).distinct().agg(F.count(c)).scalar()

    return t.sales_raw.agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("total_amount").cast("decimal(20,2)").alias("revenue"),
        F.try_divide(F.sum("total_amount").cast("double"), F.count(F.lit(1))).alias("avg_line_amount"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
    ).select(
        "lines", "revenue", "avg_line_amount", distinct("customer_id").alias("customers"), distinct("store_id").alias("stores"),
        distinct("product_id").alias("products"), distinct("transaction_id").alias("transactions"), "first_date", "last_date",
    )


def mart_measures(name: str) -> dict[str, F.Column]:
    """The quality checks of one nightly mart as aggregates over its rows, all in one pass."""
    rows, count_if = F.count(F.lit(1)), F.count_if
    return {
        "daily_sales_agg": {
            "daily_sales_rows": rows, "latest_sale_date": F.max("sale_date"),
            "null_total_sales": count_if(F.col("total_sales").isNull()),
        },
        "store_performance": {"store_performance_rows": rows},
        "inventory_alerts": {"inventory_alert_rows": rows, "critical_alerts": count_if(F.col("priority") == "CRITICAL")},
        "customer_segments": {"customer_segment_rows": rows}
        | {f"segment:{label}": count_if(F.col("customer_segment") == label) for label in views.CUSTOMER_SEGMENTS},
        "product_performance": {"top_performers": count_if(F.col("performance_category") == "TOP_PERFORMER")},
    }[name]


def mart_quality_checks(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Nine measures over freshly built marts, one row per check; checks of marts that aren't given are left out.

    ``marts`` maps the mart names ``daily_sales_agg``, ``store_performance``,
    ``inventory_alerts``, ``customer_segments`` and ``product_performance``
    to their frames (views or materialized tables alike). Each is read once. A
    segment without customers gives no row.
    """
    out = None
    for name, mart in marts.items():
        checks = [
            F.struct(
                F.lit(check).alias("check_name"),
                F.lit(None).cast("bigint").alias("value") if check == "latest_sale_date" else value.cast("bigint").alias("value"),
                (value if check == "latest_sale_date" else F.lit(None)).cast("date").alias("value_date"),
            )
            for check, value in mart_measures(name).items()
        ]
        one = mart.agg(F.array(*checks).alias("checks")).select(F.inline("checks"))
        out = one if out is None else out.unionByName(one)
    return out.filter("not (check_name like 'segment:%' and value = 0)")


def core_marts(t: Tables) -> dict[str, DataFrame]:
    """The five nightly marts as views for ``as_of`` (daily mart over the last 90 days)."""
    return {
        "daily_sales_agg": views.daily_sales_agg(t, days=90),
        "store_performance": views.store_performance(t),
        "inventory_alerts": views.inventory_status(t),
        "customer_segments": views.customer_segments(t),
        "product_performance": views.product_performance(t),
    }


#: The core views, and the base tables that each reads.
CORE_VIEWS = {
    "daily_sales_agg": (views.daily_sales_agg, ("sales_transactions", "products")),
    "store_performance": (views.store_performance, ("sales_transactions", "stores")),
    "inventory_alerts": (
        views.inventory_alerts, ("inventory_snapshots", "stores", "products", "sales_transactions")
    ),
    "customer_segments": (views.customer_segments, ("sales_transactions", "products", "customers")),
    "product_performance": (
        views.product_performance, ("products", "categories", "sales_transactions", "inventory_snapshots")
    ),
}


def table_health(t: Tables) -> DataFrame:
    """Row count of every base table and core view; FAIL when a required one is missing or empty.

    A table that the bundle lacks has null ``rows``, and so has every view that reads it.
    """
    frames = {n: t.table(n) for n in BASE_TABLES}
    spark = next(df for df in frames.values() if df is not None).sparkSession
    for name, (view, reads) in CORE_VIEWS.items():
        frames[name] = None if any(frames[n] is None for n in reads) else view(t)
    out = None
    for name, df in frames.items():
        counted = spark.range(1).select(F.lit(None).alias("rows")) if df is None else df.agg(F.count(F.lit(1)).alias("rows"))
        part = counted.select(
            F.lit(name).alias("name"), F.col("rows").cast("bigint").alias("rows"), F.lit(name != "promotions").alias("required")
        )
        out = part if out is None else out.unionByName(part)
    fail = F.col("required") & (F.col("rows").isNull() | (F.col("rows") == 0))
    out = out.withColumn("status", F.when(fail, "FAIL").otherwise("OK"))
    every_row = Window.partitionBy(F.lit(1))
    return out.withColumn("overall_ok", F.min((F.col("status") != "FAIL").cast("int")).over(every_row) == 1)


def operational_alerts(t: Tables, max_stockouts: int = 10, max_stores: int = 2, emit_log: bool = True) -> DataFrame:
    """Two threshold alerts: too many CRITICAL stock items, too many stores below 0.8 of target.

    With ``emit_log`` the two rows are evaluated here, once: each raised alert
    is logged as a warning, and the returned frame holds those very rows.
    """
    crit = views.inventory_status(t).agg(F.count(F.when(F.col("priority") == "CRITICAL", 1)).alias("count"))
    low = views.store_performance(t).agg(F.count(F.when(F.col("sales_vs_target_ratio") < 0.8, 1)).alias("count"))
    out = crit.select(F.lit("critical_inventory").alias("alert"), "count", F.lit(max_stockouts).alias("threshold"))
    out = out.unionByName(
        low.select(F.lit("stores_below_target").alias("alert"), "count", F.lit(max_stores).alias("threshold"))
    ).withColumns({"threshold": F.col("threshold").cast("int"), "raised": F.col("count") > F.col("threshold")})
    if not emit_log:
        return out
    rows = out.collect()
    for r in rows:
        if r["raised"]:
            log.warning("operational alert %s: %d above threshold %d", r["alert"], r["count"], r["threshold"])
    return out.sparkSession.createDataFrame(rows, out.schema)
