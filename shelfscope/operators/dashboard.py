"""Datasets behind the four role dashboards (store, supply, merchandising, executive).

Each is a small projection or aggregate over a view; variants that differ
only in window, limit or store filter share one function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.exprs import (
    add_months,
    daily_sales_target,
    month_start,
    money,
    ratio,
    top_k,
    utc_hour,
)
from shelfscope.operators import views
from shelfscope.sources.tables import Tables


def _store(df: DataFrame, store_id: str | None) -> DataFrame:
    return df if store_id is None else df.filter(F.col("store_id") == F.lit(store_id))


def today_snapshot(t: Tables, store_id: str | None = None) -> DataFrame:
    """One headline row for the reporting day: revenue, transactions, customers, mean line, returns."""
    lines = _store(t.sales_between(t.as_of), store_id)
    return lines.agg(
        money(F.coalesce(F.sum("total_amount"), F.lit(0))).alias("revenue"),
        F.count_distinct("transaction_id").alias("transactions"),
        F.count_distinct("customer_id").alias("customers"),
        F.avg(F.col("total_amount").cast("double")).alias("avg_line_amount"),
        F.count(F.when(F.col("return_flag"), 1)).alias("returned_lines"),
    )


def target_attainment(t: Tables, store_id: str | None = None) -> DataFrame:
    """Mean store sales-to-target ratio over 90 days, as a percentage with one decimal."""
    sp = _store(views.store_performance(t), store_id)
    return sp.agg(F.round(F.avg("sales_vs_target_ratio") * 100.0, 1).alias("attainment_pct"))


def today_vs_target_by_store(t: Tables) -> DataFrame:
    """Per store: the reporting day's revenue against its daily sales target."""
    today = t.sales_between(t.as_of).groupBy("store_id").agg(F.sum("total_amount").alias("_rev"))
    out = t.stores.select("store_id", "store_name", "square_footage").join(today, "store_id", "left")
    out = out.withColumns(
        {
            "today_revenue": money(F.coalesce("_rev", F.lit(0))),
            "daily_sales_target": daily_sales_target("square_footage"),
        }
    )
    return out.withColumn("attainment_pct", ratio("today_revenue", "daily_sales_target") * 100.0).select(
        "store_id", "store_name", "today_revenue", "daily_sales_target", "attainment_pct"
    )


def daily_revenue_trend(t: Tables, days: int = 30, store_id: str | None = None) -> DataFrame:
    """Revenue and transactions per day over the last 30 (or 90) days."""
    return (
        _store(t.sales_last(days), store_id)
        .groupBy("sale_date")
        .agg(money(F.sum("total_amount")).alias("revenue"), F.count_distinct("transaction_id").alias("transactions"))
    )


def hourly_sales_today(t: Tables, store_id: str | None = None) -> DataFrame:
    """Revenue and lines per UTC hour of the reporting day."""
    return (
        _store(t.sales_between(t.as_of), store_id)
        .groupBy(utc_hour("sale_timestamp").alias("hour"))
        .agg(money(F.sum("total_amount")).alias("revenue"), F.count(F.lit(1)).alias("lines"))
    )


def top_products(t: Tables, days: int = 30, k: int = 20, store_id: str | None = None) -> DataFrame:
    """Best-selling product names by revenue over a recent window, with units."""
    agg = (
        _store(t.sales_last(days), store_id)
        .groupBy("product_id")
        .agg(F.sum("total_amount").alias("_rev"), F.sum("quantity").alias("_units"))
    )
    by_name = agg.join(t.products.select("product_id", "product_name"), "product_id").groupBy("product_name").agg(
        money(F.sum("_rev")).alias("revenue"), F.sum("_units").cast("bigint").alias("units")
    )
    out = top_k(by_name, [F.col("revenue").desc_nulls_last(), F.col("product_name")], k)
    return out.select("rank", "product_name", "revenue", "units")


def alert_counters(t: Tables) -> DataFrame:
    """One row of stock alert counters: critical, stockout, low stock, overstock, slow moving."""
    a, p = F.col("alert_type"), F.col("priority")
    return views.inventory_status(t).agg(
        F.count(F.when(p == "CRITICAL", 1)).alias("critical"),
        F.count(F.when(a == "STOCKOUT", 1)).alias("stockout"),
        F.count(F.when(a == "LOW_STOCK", 1)).alias("low_stock"),
        F.count(F.when(a == "OVERSTOCK", 1)).alias("overstock"),
        F.count(F.when(a == "SLOW_MOVING", 1)).alias("slow_moving"),
    )


def alert_distribution(t: Tables) -> DataFrame:
    """Number of store-product positions per alert type, NORMAL included."""
    return views.inventory_status(t).groupBy("alert_type").agg(F.count(F.lit(1)).alias("positions"))


def _severity_first() -> list:
    return [
        F.when(F.col("priority") == "CRITICAL", 1).otherwise(2),
        F.col("ending_inventory").asc_nulls_last(),
        F.col("store_id"),
        F.col("product_id"),
    ]


def urgent_alerts(
    t: Tables, priorities: tuple[str, ...] = ("CRITICAL", "HIGH"), k: int = 20, store_id: str | None = None
) -> DataFrame:
    """The most urgent stock positions: most severe, then lowest stock first."""
    base = _store(views.inventory_status(t), store_id).filter(F.col("priority").isin(*priorities))
    out = top_k(base, _severity_first(), k)
    return out.select(
        "rank", "store_id", "store_name", "product_id", "product_name", "alert_type", "priority",
        "ending_inventory", "safety_stock", "reorder_point",
    )


def quick_reorder_list(t: Tables, cover_days: int = 7, k: int = 30) -> DataFrame:
    """Critical and high-priority selling positions with a quantity covering a week or the reorder gap."""
    v = F.col("avg_daily_sales")
    base = views.inventory_status(t).filter(F.col("priority").isin("CRITICAL", "HIGH") & (v > 0))
    cover = F.ceil(v * cover_days)
    gap = F.col("reorder_point") - F.col("ending_inventory")
    base = base.withColumn(
        "reorder_qty", F.when(gap.isNull(), cover).otherwise(F.greatest(gap.cast("bigint"), cover)).cast("bigint")
    )
    out = top_k(base, _severity_first(), k)
    return out.select(
        "rank", "store_id", "product_id", "product_name", "priority", "ending_inventory", "reorder_point",
        "avg_daily_sales", "reorder_qty",
    )


def slow_moving_stock(t: Tables, k: int = 15) -> DataFrame:
    """Store-product positions flagged slow moving with the most days on hand."""
    base = views.inventory_status(t).filter(F.col("alert_type") == "SLOW_MOVING")
    out = top_k(base, [F.col("days_on_hand").desc_nulls_last(), F.col("store_id"), F.col("product_id")], k)
    return out.select(
        "rank", "store_id", "store_name", "product_id", "product_name", "ending_inventory", "days_on_hand",
        "days_since_last_sale",
    )


def category_days_on_hand(t: Tables) -> DataFrame:
    """Per category: mean days on hand over latest positions and the number of stocked products."""
    return (
        views.inventory_status(t)
        .join(t.categories.select("category_id", "category_name"), "category_id")
        .groupBy("category_id", "category_name")
        .agg(
            F.avg(F.col("days_on_hand").cast("double")).alias("avg_days_on_hand"),
            F.count_distinct("product_id").alias("products"),
        )
    )


def category_revenue(t: Tables, days: int = 30, k: int | None = None) -> DataFrame:
    """Revenue and transactions per category name (any level) over the last 30 days."""
    prods = t.products.select("product_id", "category_id")
    cats = t.categories.select("category_id", "category_name")
    out = (
        t.sales_last(days)
        .join(prods, "product_id")
        .join(cats, "category_id")
        .groupBy("category_name")
        .agg(money(F.sum("total_amount")).alias("revenue"), F.count_distinct("transaction_id").alias("transactions"))
    )
    if k is not None:
        out = out.orderBy(F.col("revenue").desc_nulls_last(), "category_name").limit(k)
    return out


def product_matrix(t: Tables, k: int = 50) -> DataFrame:
    """The products with the highest positive 90-day revenue, with units, margin and class."""
    base = views.product_performance(t).filter(F.col("total_revenue") > 0)
    out = top_k(base, [F.col("total_revenue").desc(), F.col("product_id")], k)
    return out.select(
        "rank", "product_id", "product_name", "total_revenue", "total_units_sold", "margin_percentage",
        "performance_category",
    )


def slow_moving_products(t: Tables, k: int = 25) -> DataFrame:
    """Products with long stock cover or no sale for a month, most days on hand first."""
    base = views.product_performance(t).filter(
        (F.col("avg_days_on_hand") > 60) | (F.col("days_since_last_sale") > 30)
    )
    out = top_k(base, [F.col("avg_days_on_hand").desc_nulls_last(), F.col("product_id")], k)
    return out.select(
        "rank", "product_id", "product_name", "avg_days_on_hand", "days_since_last_sale", "current_inventory",
        "total_units_sold",
    )


def price_vs_volume(t: Tables, days: int = 30, min_units: int = 5) -> DataFrame:
    """Mean unit price against units sold per product name, for names selling more than five units."""
    agg = (
        t.sales_last(days)
        .groupBy("product_id")
        .agg(
            F.sum(F.col("unit_price").cast("double")).alias("_price_sum"),
            F.count(F.lit(1)).alias("_lines"),
            F.sum("quantity").alias("_units"),
        )
    )
    by_name = agg.join(t.products.select("product_id", "product_name"), "product_id").groupBy("product_name").agg(
        (F.sum("_price_sum") / F.sum("_lines")).alias("avg_unit_price"), F.sum("_units").cast("bigint").alias("units")
    )
    return by_name.filter(F.col("units") > min_units)


def promotion_leaderboard(
    t: Tables, statuses: tuple[str, ...] | None = ("ACTIVE", "COMPLETED"), k: int | None = None
) -> DataFrame:
    """Promotions of the last year by revenue, with target, attainment and rating."""
    base = views.promotional_performance(t)
    if statuses is not None:
        base = base.filter(F.col("promotion_status").isin(*statuses))
    out = top_k(base, [F.col("promotion_revenue").desc_nulls_last(), F.col("promotion_id")], k)
    return out.select(
        "rank", "promotion_id", "promotion_name", "promotion_status", "promotion_revenue", "target_revenue",
        "revenue_vs_target", "performance_rating",
    )


def supplier_directory(t: Tables) -> DataFrame:
    """Suppliers best rated first, with lead time, payment terms and active status."""
    return t.suppliers.select(
        "supplier_id", "supplier_name", "performance_rating", "lead_time_days", "payment_terms",
        F.when(F.col("is_active"), "Active").otherwise("Inactive").alias("status"),
    ).orderBy(F.col("performance_rating").desc_nulls_last(), "supplier_id")


def headline_kpis(t: Tables, days: int = 30) -> DataFrame:
    """One executive row: revenue, transactions, customers and mean line amount rounded to cents."""
    return t.sales_last(days).agg(
        money(F.coalesce(F.sum("total_amount"), F.lit(0))).alias("revenue"),
        F.count_distinct("transaction_id").alias("transactions"),
        F.count_distinct("customer_id").alias("customers"),
        money(F.round(F.try_divide(F.sum("total_amount"), F.count(F.lit(1))), 2)).alias("avg_line_amount"),
    )


def region_attainment(t: Tables) -> DataFrame:
    """Per region: stores, mean daily store sales and mean attainment of the sales target."""
    return views.store_performance(t).groupBy("region").agg(
        F.count(F.lit(1)).alias("stores"),
        F.avg("avg_daily_sales").alias("avg_daily_sales"),
        (F.avg("sales_vs_target_ratio") * 100.0).alias("attainment_pct"),
    )


def top_stores(t: Tables, k: int = 10) -> DataFrame:
    """The stores with the highest mean daily sales, with attainment and sales per square foot."""
    base = views.store_performance(t).filter(F.col("avg_daily_sales").isNotNull())
    out = top_k(base, [F.col("avg_daily_sales").desc(), F.col("store_id")], k)
    return out.select(
        "rank", "store_id", "store_name", "region", "avg_daily_sales", "sales_vs_target_ratio", "sales_per_sqft"
    )


def monthly_revenue(t: Tables, months: int = 12) -> DataFrame:
    """Chain revenue per calendar month over the last 12 (or 24) months; the first month is partial."""
    return (
        t.sales_between(add_months(t.as_of, -months))
        .groupBy(month_start("sale_date").alias("month"))
        .agg(money(F.sum("total_amount")).alias("revenue"), F.count_distinct("transaction_id").alias("transactions"))
    )


def segment_distribution(t: Tables) -> DataFrame:
    """Number of customers and mean spend per customer segment."""
    return views.customer_segments(t).groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"), F.avg(F.col("total_spent").cast("double")).alias("avg_spent")
    )


def store_directory(t: Tables) -> DataFrame:
    """Active stores by name, each with the number of stores of any status in its region."""
    counts = t.stores.groupBy("region").agg(F.count(F.lit(1)).alias("region_stores"))
    return (
        t.stores.filter(F.col("status") == "Active")
        .select("store_id", "store_name", "region")
        .join(counts, "region")
        .select("store_id", "store_name", "region", "region_stores")
        .orderBy("store_name", "store_id")
    )

