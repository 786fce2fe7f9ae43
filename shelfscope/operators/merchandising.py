"""Merchandising reports: categories, products, prices, promotions, launches, baskets, markdowns.

Most of these start from ``product_performance``, which is already one
row per product, so they work on product-grain frames and join only
dimension tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.exprs import add_months, ladder, month_start, money, ratio, top_k_per_group
from shelfscope.operators import views
from shelfscope.sources.tables import Tables


def _level2(t: Tables) -> DataFrame:
    return t.categories.filter(F.col("category_level") == 2)


def category_overview(t: Tables) -> DataFrame:
    """Per level-2 category and its department: product counts by class, stockouts, revenue, margin, cover.

    Only products filed directly under the category count.
    """
    cats = _level2(t).select("category_id", "category_name", "parent_category_id")
    dept = t.categories.select(
        F.col("category_id").alias("parent_category_id"), F.col("category_name").alias("department_name")
    )
    products = t.products.groupBy("category_id").agg(F.count(F.lit(1)).alias("products"))
    perf = views.product_performance(t).groupBy("category_id").agg(
        F.count(F.when(F.col("performance_category") == "TOP_PERFORMER", 1)).alias("top_performers"),
        F.count(F.when(F.col("performance_category") == "POOR_PERFORMER", 1)).alias("poor_performers"),
        F.count(F.when(F.col("stockout_stores") > 0, 1)).alias("stockout_products"),
        money(F.sum("total_revenue")).alias("revenue"),
        money(F.sum("gross_profit")).alias("profit"),
        F.sum("total_units_sold").cast("bigint").alias("units"),
        F.avg("margin_percentage").alias("avg_margin"),
        F.avg("avg_days_on_hand").alias("avg_days_on_hand"),
    )
    zero = F.lit(0).cast("bigint")
    return (
        cats.join(dept, "parent_category_id", "left")
        .join(products, "category_id", "left")
        .join(perf, "category_id", "left")
        .withColumns(
            {
                "products": F.coalesce("products", zero),
                "top_performers": F.coalesce("top_performers", zero),
                "poor_performers": F.coalesce("poor_performers", zero),
                "stockout_products": F.coalesce("stockout_products", zero),
            }
        )
        .select(
            "category_id", "category_name", "department_name", "products", "top_performers", "poor_performers",
            "stockout_products", "revenue", "profit", "units", "avg_margin", "avg_days_on_hand",
        )
    )


def margin_tier(m: F.Column) -> F.Column:
    return ladder([(m > 0.40, "High Margin"), (m > 0.25, "Medium Margin")], "Low Margin")


def velocity_tier(d: F.Column) -> F.Column:
    return ladder([(d > 60, "Slow Moving"), (d > 30, "Normal")], "Fast Moving")


def product_ranking(t: Tables, k: int = 20) -> DataFrame:
    """Top ``k`` products by 90-day revenue within each category, with margin and velocity tiers."""
    perf = views.product_performance(t)
    out = top_k_per_group(
        perf, ["category_id"], [F.col("total_revenue").desc_nulls_last(), F.col("product_id")], k, "category_rank"
    )
    return out.withColumns(
        {"margin_tier": margin_tier(F.col("margin_percentage")), "velocity_tier": velocity_tier(F.col("avg_days_on_hand"))}
    ).select(
        "category_id", "category_rank", "product_id", "product_name", "total_revenue", "total_units_sold",
        "margin_percentage", "avg_days_on_hand", "performance_category", "margin_tier", "velocity_tier",
    )


def _line_price() -> F.Column:
    q = F.col("quantity")
    return F.when(q != 0, F.col("total_amount").cast("double") / q)


def seasonal_trends(t: Tables, months: int = 12) -> DataFrame:
    """Monthly sales per level-2 category, season and seasonal flag over the last ``months`` months."""
    prods = t.products.select("product_id", "category_id", "season", "is_seasonal", "unit_cost")
    cats = _level2(t).select("category_id", "category_name")
    lines = t.sales_between(add_months(t.as_of, -months)).join(prods, "product_id").join(cats, "category_id")
    return lines.groupBy(month_start("sale_date").alias("month"), "category_id", "season", "is_seasonal").agg(
        F.first("category_name").alias("category_name"),
        money(F.sum("total_amount")).alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.avg(_line_price()).alias("avg_selling_price"),
        F.count_distinct("store_id").alias("stores"),
        F.count_distinct("customer_id").alias("customers"),
        money(F.sum(F.col("total_amount") - F.col("unit_cost") * F.col("quantity"))).alias("profit"),
    ).select(
        "month", "category_id", "category_name", "season", "is_seasonal", "revenue", "units",
        "avg_selling_price", "stores", "customers", "profit",
    )


def pricing_analysis(t: Tables, days: int = 90) -> DataFrame:
    """Per product: selling price against list, margin on selling price, discount depth and volatility.

    Selling price includes tax, as the chain's revenue does, so a product
    sold at list price can read as slightly underpriced.
    """
    lines = t.sales_last(days).filter(F.col("quantity") != 0)
    p = F.col("total_amount").cast("double") / F.col("quantity")
    agg = lines.groupBy("product_id").agg(
        F.avg(p).alias("avg_selling_price"),
        F.stddev_samp(p).alias("_sd"),
        F.sum("quantity").cast("bigint").alias("units"),
        money(F.sum("total_amount")).alias("revenue"),
        F.sum(F.when(F.col("discount_amount") > 0, F.col("quantity")).otherwise(0)).alias("_disc_units"),
        F.sum("discount_amount").alias("_disc"),
    )
    prods = t.products.select("product_id", F.col("retail_price").alias("list_price"), "unit_cost")
    out = agg.join(prods, "product_id")
    avgp, lst = F.col("avg_selling_price"), F.col("list_price").cast("double")
    vol = ratio("_sd", avgp)
    return out.withColumns(
        {
            "price_gap": lst - avgp,
            "price_gap_pct": ratio(lst - avgp, lst) * 100.0,
            "margin_pct": ratio(avgp - F.col("unit_cost").cast("double"), avgp) * 100.0,
            "discounted_units_pct": ratio("_disc_units", "units") * 100.0,
            "discount_pct_of_revenue": ratio("_disc", "revenue") * 100.0,
            "volatility": ladder([(vol > 0.15, "High Volatility"), (vol > 0.05, "Medium Volatility")], "Stable Pricing"),
            "positioning": ladder([(avgp > lst * 1.05, "Underpriced"), (avgp < lst * 0.95, "Overpriced")], "Optimal"),
        }
    ).select(
        "product_id", "list_price", "avg_selling_price", "price_gap", "price_gap_pct", "margin_pct", "units",
        "revenue", "discounted_units_pct", "discount_pct_of_revenue", "volatility", "positioning",
    )


def promotion_effectiveness(t: Tables) -> DataFrame:
    """Promotions of the last year with revenue per transaction, discount share, return on discount, advice."""
    perf = views.promotional_performance(t)
    disc = F.col("total_discount_given")
    return perf.withColumns(
        {
            "revenue_per_transaction": ratio("promotion_revenue", "promotion_transactions"),
            "discount_pct_of_revenue": ratio(disc, "promotion_revenue") * 100.0,
            "promotion_roi": F.when(disc.isNull() | (disc == 0), F.lit(0.0)).otherwise(
                F.col("incremental_daily_revenue") * F.col("promotion_duration_days") / disc.cast("double")
            ),
            "recommendation": ladder(
                [
                    (F.col("performance_rating") == "EXCELLENT", "Repeat"),
                    (F.col("performance_rating") == "GOOD", "Consider Repeat"),
                    (F.col("performance_rating") == "FAIR", "Optimize"),
                ],
                "Discontinue",
            ),
        }
    ).select(
        "promotion_id", "promotion_name", "promotion_type", "promotion_revenue", "total_discount_given",
        "incremental_daily_revenue", "promotion_duration_days", "performance_rating", "revenue_per_transaction",
        "discount_pct_of_revenue", "promotion_roi", "recommendation",
    )


def new_product_launches(t: Tables, days: int = 365) -> DataFrame:
    """Products launched in the last year with age, 90-day results and a launch verdict."""
    start = t.as_of - dt.timedelta(days=days)
    launched = t.products.filter(
        (F.col("launch_date") >= F.lit(start)) & (F.col("launch_date") <= F.lit(t.as_of))
    ).select("product_id", "product_name", "category_id", "launch_date")
    perf = views.product_performance(t).select(
        "product_id", "total_revenue", "total_units_sold", "margin_percentage"
    )
    out = launched.join(perf, "product_id", "left").withColumns(
        {
            "age_days": F.datediff(F.lit(t.as_of), F.col("launch_date")),
            "total_revenue": F.coalesce("total_revenue", F.lit(0).cast("decimal(20,2)")),
            "total_units_sold": F.coalesce("total_units_sold", F.lit(0).cast("bigint")),
        }
    )
    rev, age = F.col("total_revenue"), F.col("age_days")
    return out.withColumns(
        {
            "launch_status": ladder(
                [
                    (age < 90, "Too Early to Assess"),
                    (rev > 10000, "Successful Launch"),
                    (rev > 5000, "Moderate Success"),
                    (rev > 1000, "Slow Start"),
                ],
                "Poor Performance",
            ),
            "weekly_velocity": F.when(age != 0, rev.cast("double") / (age / 7.0)),
        }
    ).select(
        "product_id", "product_name", "category_id", "launch_date", "age_days", "total_revenue",
        "total_units_sold", "margin_percentage", "launch_status", "weekly_velocity",
    )


def price_positioning(t: Tables) -> DataFrame:
    """Each active product's list price against its category's mean and median active price."""
    active = t.products.filter(F.col("is_active") & F.col("retail_price").isNotNull()).select(
        "product_id", "product_name", "category_id", "retail_price"
    )
    stats = active.groupBy("category_id").agg(
        F.avg(F.col("retail_price").cast("double")).alias("category_avg_price"),
        F.percentile(F.col("retail_price").cast("double"), F.lit(0.5)).alias("category_median_price"),
    )
    perf = views.product_performance(t).select("product_id", "total_units_sold", "margin_percentage")
    out = active.join(stats, "category_id").join(perf, "product_id", "left")
    price, mean = F.col("retail_price").cast("double"), F.col("category_avg_price")
    r = ratio(price, mean)
    return out.withColumns(
        {
            "price_gap": price - mean,
            "price_gap_pct": ratio(price - mean, mean) * 100.0,
            "price_position": ladder(
                [
                    (r > 1.2, "Premium Pricing"),
                    (r > 1.1, "Above Market"),
                    (r < 0.8, "Value Pricing"),
                    (r < 0.9, "Below Market"),
                ],
                "Market Rate",
            ),
        }
    ).select(
        "product_id", "product_name", "category_id", "retail_price", "category_avg_price", "category_median_price",
        "price_gap", "price_gap_pct", "total_units_sold", "margin_percentage", "price_position",
    )


def category_inventory_turnover(t: Tables) -> DataFrame:
    """Per level-2 category: stock, revenue, days on hand, turnover, slow movers, stockouts, dead stock."""
    perf = views.product_performance(t, include_unsold=True)
    cats = _level2(t).select("category_id", "category_name")
    dohs = F.col("avg_days_on_hand")
    out = (
        perf.join(cats, "category_id")
        .groupBy("category_id", "category_name")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.sum("current_inventory").cast("bigint").alias("stock_units"),
            money(F.sum("total_revenue")).alias("revenue"),
            F.avg(dohs).alias("avg_days_on_hand"),
            F.sum("total_units_sold").alias("_units"),
            F.count(F.when(dohs > 60, 1)).alias("slow_movers"),
            F.coalesce(F.sum(F.when(dohs > 60, F.col("current_inventory"))), F.lit(0)).cast("bigint").alias("slow_units"),
            F.count(F.when(F.col("stockout_stores") > 0, 1)).alias("stockout_products"),
            F.count(F.when(F.col("total_units_sold") == 0, 1)).alias("dead_stock"),
        )
        .withColumn("turnover", ratio("_units", "stock_units"))
    )
    d = F.col("avg_days_on_hand")
    return out.withColumn(
        "stock_status", ladder([(d > 60, "Overstocked"), (d > 30, "Normal"), (d > 15, "Lean")], "Understocked")
    ).select(
        "category_id", "category_name", "products", "stock_units", "revenue", "avg_days_on_hand", "turnover",
        "slow_movers", "slow_units", "stockout_products", "dead_stock", "stock_status",
    )


def category_affinity(t: Tables, days: int = 90, min_count: int = 10, k: int = 20) -> DataFrame:
    """Market basket: pairs of level-2 categories bought in one transaction, with frequency and value.

    Pairs are counted between *lines*, but lines are first reduced to one
    row per (transaction, category) holding the line count ``n`` and
    amount ``a``. Two categories A < B of a basket then contribute
    ``n_A * n_B`` pairs with combined value ``a_A * n_B + a_B * n_A``, so
    the self-join pairs categories, never lines, and a basket with many
    lines of one category adds no extra rows. Even a single huge basket
    yields at most (level-2 categories)^2 join rows. Lines are
    reduced before they are shuffled, so a huge basket never meets in one task.
    """
    lines = t.sales_last(days)
    prods = t.products.select("product_id", "category_id")
    cats = _level2(t).select("category_id", "category_name")
    reduced = (
        lines.join(prods, "product_id")
        .join(cats, "category_id")
        .groupBy("transaction_id", "category_name")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("a"))
    )
    left = reduced.select(
        "transaction_id", F.col("category_name").alias("category_a"), F.col("n").alias("n1"), F.col("a").alias("a1")
    )
    right = reduced.select(
        "transaction_id", F.col("category_name").alias("category_b"), F.col("n").alias("n2"), F.col("a").alias("a2")
    )
    pairs = left.join(right, "transaction_id").filter(F.col("category_a") < F.col("category_b"))
    agg = pairs.groupBy("category_a", "category_b").agg(
        F.sum(F.col("n1") * F.col("n2")).cast("bigint").alias("pair_count"),
        F.sum(F.col("a1") * F.col("n2") + F.col("a2") * F.col("n1")).cast("double").alias("_value"),
    )
    total_tx = lines.agg(F.count_distinct("transaction_id")).scalar()
    out = agg.filter(F.col("pair_count") >= min_count).withColumns(
        {
            "avg_combined_value": F.col("_value") / F.col("pair_count"),
            "pct_of_transactions": F.col("pair_count") / total_tx * 100.0,
        }
    )
    out = out.orderBy(F.col("pair_count").desc(), "category_a", "category_b").limit(k)
    n = F.col("pair_count")
    return out.withColumn(
        "strength",
        ladder([(n > 100, "Strong Affinity"), (n > 50, "Moderate Affinity"), (n > 20, "Weak Affinity")], "Rare Combination"),
    ).select("category_a", "category_b", "pair_count", "avg_combined_value", "pct_of_transactions", "strength")


def markdown_candidates(t: Tables) -> DataFrame:
    """Active products with old stock or no recent sales, their value at retail and a markdown proposal."""
    perf = views.product_performance(t, include_unsold=True)
    active = t.products.filter(F.col("is_active")).select("product_id")
    h, d = F.col("avg_days_on_hand"), F.col("days_since_last_sale")
    out = perf.join(active, "product_id", "left_semi").filter((h > 60) | (d > 60))
    out = out.withColumns(
        {"stock": F.col("current_inventory"), "stock_value": (F.col("current_inventory") * F.col("retail_price")).cast("decimal(30,2)")}
    )
    stock = F.col("stock")
    return out.withColumns(
        {
            "recommendation": ladder(
                [
                    ((d > 90) & (stock > 10), "Immediate Clearance"),
                    (h > 120, "Heavy Markdown Needed"),
                    (h > 90, "Markdown Candidate"),
                    (h > 60, "Monitor for Markdown"),
                ],
                "No Action Needed",
            ),
            "price_factor": ladder([(d > 90, 0.5), (h > 120, 0.6), (h > 90, 0.7), (h > 60, 0.8)], 1.0),
        }
    ).withColumn("suggested_price", F.col("retail_price").cast("double") * F.col("price_factor")).select(
        "product_id", "product_name", "retail_price", "avg_days_on_hand", "days_since_last_sale", "stock",
        "stock_value", "recommendation", "price_factor", "suggested_price",
    )


__all__ = [
    "category_overview",
    "product_ranking",
    "seasonal_trends",
    "pricing_analysis",
    "promotion_effectiveness",
    "new_product_launches",
    "price_positioning",
    "category_inventory_turnover",
    "category_affinity",
    "markdown_candidates",
]
