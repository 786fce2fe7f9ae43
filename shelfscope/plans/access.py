"""Guarded tables and access rules for SQL users.

Every reader works in a session of their own. It knows the tables ``sales``
and ``customers`` only as views that apply the reader's rights, and offers
the same rules as SQL functions. Whoever hands out sessions decides who the
reader is; the views don't stop someone who can read the files themselves.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shelfscope.operators.policies import filter_rows_by_store
from shelfscope.sources.tables import Tables


def guard_session(t: Tables, user_name: str, groups: Collection[str]) -> SparkSession:
    """Set up the session of ``t`` for one reader; returns it.

    SQL then finds the views ``sales`` and ``customers`` with what the reader may see, and these functions:

    * ``store_access_filter(store_id)``: may the reader see this store?
    * ``mask_pii(text)``: a personal value as the reader may see it.
    * ``store_revenue_trend(store)``: a table of the store's revenue per day, from the guarded sales.
    """
    spark = t.spark
    stores = t.sales_raw.select("store_id").distinct()
    visible = filter_rows_by_store(stores, t.store_access, user_name, groups)
    visible.createOrReplaceTempView("visible_stores")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION store_access_filter(store STRING) RETURNS BOOLEAN "
        "RETURN EXISTS (SELECT 1 FROM visible_stores v WHERE v.store_id = store)"
    )
    shown = "text" if "customer_service" in groups else "concat(left(text, 3), '***')" if "analysts" in groups else "'***'"
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION mask_pii(text STRING) RETURNS STRING RETURN {shown}")
    # The sales view uses the rule itself, not the function: a semi-join on the grants, or no join at all.
    filter_rows_by_store(t.sales_raw, t.store_access, user_name, groups).createOrReplaceTempView("sales")
    t.customers.withColumn("email", F.expr("mask_pii(email)")).createOrReplaceTempView("customers")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION store_revenue_trend(store STRING) "
        "RETURNS TABLE (sale_date DATE, revenue DECIMAL(20,2)) RETURN "
        "SELECT sale_date, CAST(SUM(total_amount) AS DECIMAL(20,2)) FROM sales WHERE store_id = store GROUP BY sale_date"
    )
    return spark
