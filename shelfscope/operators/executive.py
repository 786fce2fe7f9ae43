"""Executive reports: KPIs, trends, regions, category mix, segments, efficiency, promotions, exceptions.

Sales and profit are counted once per line (never re-multiplied by a
later join to products), floor area once per store, and the stacked
multi-row reports carry numbers, not pre-formatted text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.exprs import (
    add_months,
    first_of_month,
    first_of_quarter,
    growth_pct,
    ladder,
    money,
    pct,
    ratio,
)
from shelfscope.operators import views
from shelfscope.sources.tables import Tables


def _counted_lines(t: Tables, start: dt.date | None) -> DataFrame:
    """Lines as the daily sales aggregate counts them: distinct, with a known store, product and category."""
    stores = t.stores.select("store_id", "region", "square_footage")
    prods = t.products.select("product_id", "category_id", "unit_cost")
    cats = t.categories.select("category_id")
    return (
        t.sales_between(start)
        .join(prods, "product_id")
        .join(cats, "category_id", "left_semi")
        .join(stores, "store_id")
    )


def _profit() -> F.Column:
    return F.col("total_amount") - F.col("unit_cost") * F.col("quantity")


def executive_kpis(t: Tables) -> DataFrame:
    """Revenue, gross profit, margin and selling stores: month to date, whole previous month, year to date."""
    m0 = first_of_month(t.as_of)
    pm0 = add_months(m0, -1)
    y0 = dt.date(t.as_of.year, 1, 1)
    lines = _counted_lines(t, min(pm0, y0))
    d = F.col("sale_date")
    periods = {"mtd": d >= F.lit(m0), "pm": (d >= F.lit(pm0)) & (d < F.lit(m0)), "ytd": d >= F.lit(y0)}
    aggs = []
    for p, cond in periods.items():
        aggs.append(F.sum(F.when(cond, F.col("total_amount"))).cast("double").alias(f"rev_{p}"))
        aggs.append(F.sum(F.when(cond, _profit())).cast("double").alias(f"gp_{p}"))
    aggs.append(F.count_distinct(F.when(periods["mtd"], F.col("store_id"))).cast("double").alias("stores"))
    one = lines.agg(*aggs)

    def row(kpi, mtd, pm, change, ytd):
        return F.struct(
            F.lit(kpi).alias("kpi"), mtd.alias("mtd_value"), pm.alias("prev_month_value"),
            change.cast("double").alias("change"), ytd.alias("ytd_value"),
        )

    def _safe_margin(p):
        return F.try_divide(F.col(f"gp_{p}"), F.col(f"rev_{p}")) * 100.0

    rows = F.array(
        row("Revenue", F.col("rev_mtd"), F.col("rev_pm"), growth_pct("rev_mtd", "rev_pm"), F.col("rev_ytd")),
        row("Gross Profit", F.col("gp_mtd"), F.col("gp_pm"), growth_pct("gp_mtd", "gp_pm"), F.col("gp_ytd")),
        row(
            "Profit Margin", _safe_margin("mtd"), _safe_margin("pm"), _safe_margin("mtd") - _safe_margin("pm"),
            _safe_margin("ytd"),
        ),
        row("Active Stores", F.col("stores"), F.col("stores"), F.lit(0.0), F.col("stores")),
    )
    return one.select(F.inline(rows))


def revenue_trend_yoy(t: Tables) -> DataFrame:
    """Monthly revenue, profit, margin, stores and transactions for twelve months, against a year earlier.

    The year-earlier month is found by date (a join on ``month - 12``), so
    a month without sales cannot shift the comparison.
    """
    m0 = first_of_month(t.as_of)
    start = add_months(m0, -23)
    lines = _counted_lines(t, start)
    monthly = lines.groupBy(F.trunc("sale_date", "month").alias("month")).agg(
        money(F.sum("total_amount")).alias("revenue"),
        money(F.sum(_profit())).alias("profit"),
        F.count_distinct("store_id").alias("stores"),
        F.count_distinct("transaction_id").alias("transactions"),
    )
    prev = monthly.select(
        F.add_months("month", 12).alias("month"),
        F.col("revenue").alias("prev_year_revenue"),
        F.col("profit").alias("_prev_profit"),
    )
    out = monthly.filter(F.col("month") >= F.lit(add_months(m0, -11))).join(prev, "month", "left")
    return out.withColumns(
        {
            "margin_pct": pct("profit", "revenue"),
            "revenue_growth_pct": growth_pct("revenue", "prev_year_revenue"),
            "profit_growth_pct": growth_pct("profit", "_prev_profit"),
        }
    ).select(
        "month", "revenue", "profit", "margin_pct", "stores", "transactions", "prev_year_revenue",
        "revenue_growth_pct", "profit_growth_pct",
    )


def regional_performance(t: Tables, store_target: int = 150000) -> DataFrame:
    """Quarter-to-date results per region: stores, revenue, profit, margin, productivity, target and ranks.

    Floor area is summed once per selling store (from a store-grain
    frame), not once per joined line.
    """
    q0 = first_of_quarter(t.as_of)
    lines = _counted_lines(t, q0)
    per_store = lines.groupBy("region", "store_id").agg(
        F.sum("total_amount").alias("_rev"),
        F.sum(_profit()).alias("_gp"),
        F.first("square_footage").alias("_area"),
    )
    daily = views.daily_sales_agg(t, days=(t.as_of - q0).days).select(
        "region", F.try_divide(F.col("total_sales").cast("double"), F.col("transaction_count")).alias("_spt")
    )
    spt = daily.groupBy("region").agg(F.avg("_spt").alias("avg_sales_per_transaction"))
    out = per_store.groupBy("region").agg(
        F.count(F.lit(1)).alias("stores"),
        money(F.sum("_rev")).alias("revenue"),
        money(F.sum("_gp")).alias("profit"),
        F.sum("_area").alias("_area"),
    )
    out = out.join(spt, "region", "left").withColumns(
        {
            "margin_pct": pct("profit", "revenue"),
            "margin_target": F.lit(35).cast("int"),
            "revenue_per_store": ratio("revenue", "stores"),
            "revenue_per_sqft": ratio("revenue", "_area"),
            "target": (F.col("stores") * F.lit(store_target)).cast("bigint"),
        }
    ).withColumn("attainment", ratio("revenue", "target"))
    a = F.col("attainment")
    all_regions = Window.partitionBy(F.lit(1))
    return out.withColumns(
        {
            "status": ladder([(a >= 1.1, "Exceeding"), (a >= 1.0, "Meeting"), (a >= 0.9, "Close")], "Below Target"),
            "revenue_rank": F.rank().over(all_regions.orderBy(F.col("revenue").desc_nulls_last())).cast("int"),
            "margin_rank": F.rank().over(all_regions.orderBy(F.col("margin_pct").desc_nulls_last())).cast("int"),
            "per_store_rank": F.rank().over(all_regions.orderBy(F.col("revenue_per_store").desc_nulls_last())).cast("int"),
        }
    ).select(
        "region", "stores", "revenue", "profit", "margin_pct", "margin_target", "revenue_per_store",
        "revenue_per_sqft", "avg_sales_per_transaction", "target", "attainment", "status", "revenue_rank",
        "margin_rank", "per_store_rank",
    )


def category_mix(t: Tables) -> DataFrame:
    """Quarter-to-date mix of level-2 categories: revenue, profit, share, margin, reach, rank and role."""
    q0 = first_of_quarter(t.as_of)
    pq0 = add_months(q0, -3)
    cats = t.categories.filter(F.col("category_level") == 2).select("category_id", "category_name")
    prods = t.products.select("product_id", "category_id", "unit_cost")
    lines = t.sales_between(pq0).join(prods, "product_id").join(cats, "category_id")
    qtd = F.col("sale_date") >= F.lit(q0)
    agg = lines.groupBy("category_id", "category_name").agg(
        F.sum(F.when(qtd, F.col("total_amount"))).alias("revenue"),
        F.sum(F.when(qtd, _profit())).alias("profit"),
        F.sum(F.when(qtd, F.col("quantity"))).cast("bigint").alias("units"),
        F.count_distinct(F.when(qtd, F.col("store_id"))).alias("stores"),
        F.count(F.when(qtd, 1)).alias("_qtd_lines"),
        F.sum(F.when(~qtd, F.col("total_amount"))).alias("prev_quarter_revenue"),
    ).filter(F.col("_qtd_lines") > 0)
    list_price = t.products.groupBy("category_id").agg(
        F.avg(F.col("retail_price").cast("double")).alias("avg_list_price")
    )
    total = Window.partitionBy(F.lit(1))
    out = agg.join(list_price, "category_id", "left").withColumns(
        {
            "revenue": money("revenue"),
            "profit": money("profit"),
            "prev_quarter_revenue": money("prev_quarter_revenue"),
            "share_pct": F.col("revenue").cast("double") / F.sum(F.col("revenue").cast("double")).over(total) * 100.0,
            "margin_pct": pct("profit", "revenue"),
            "revenue_rank": F.rank().over(total.orderBy(F.col("revenue").desc())).cast("int"),
        }
    )
    s = F.col("share_pct")
    return out.withColumn(
        "role",
        ladder([(s >= 15, "Major Category"), (s >= 10, "Core Category"), (s >= 5, "Supporting Category")], "Niche Category"),
    ).select(
        "category_id", "category_name", "revenue", "profit", "share_pct", "margin_pct", "units", "stores",
        "avg_list_price", "revenue_rank", "prev_quarter_revenue", "role",
    )


def customer_segment_summary(t: Tables) -> DataFrame:
    """Per customer segment: size and revenue with shares, spend, frequency, basket, recency, churn, strategy."""
    seg = views.customer_segments(t)
    agg = seg.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        money(F.sum("total_spent")).alias("revenue"),
        F.avg(F.col("total_spent").cast("double")).alias("avg_spent"),
        F.avg(F.col("total_transactions").cast("double")).alias("avg_transactions"),
        F.avg("avg_transaction_value").alias("avg_basket"),
        F.avg(F.col("days_since_last_purchase").cast("double")).alias("avg_recency"),
        F.count(F.when(F.col("churn_risk") == "HIGH", 1)).alias("high_churn"),
    )
    total = Window.partitionBy(F.lit(1))
    out = agg.withColumns(
        {
            "customer_share_pct": F.col("customers") / F.sum("customers").over(total) * 100.0,
            "revenue_share_pct": F.col("revenue").cast("double") / F.sum(F.col("revenue").cast("double")).over(total)
            * 100.0,
            "high_churn_pct": pct("high_churn", "customers"),
        }
    )
    s = F.col("customer_segment")
    return out.withColumn(
        "strategy",
        ladder(
            [
                (s.isin("VIP_ACTIVE", "HIGH_VALUE"), "Retain & Grow"),
                (s == "FREQUENT_BUYER", "Upsell Opportunity"),
                (s.isin("AT_RISK", "DORMANT"), "Win-Back Campaign"),
                (s == "NEW_CUSTOMER", "Onboarding Focus"),
            ],
            "Standard Engagement",
        ),
    ).select(
        "customer_segment", "customers", "revenue", "customer_share_pct", "revenue_share_pct", "avg_spent",
        "avg_transactions", "avg_basket", "avg_recency", "high_churn", "high_churn_pct", "strategy",
    )


def operational_efficiency(t: Tables, days: int = 90) -> DataFrame:
    """Four efficiency rows, each against its cuts: sales per sq ft, stock turnover, in-stock rate, ATV."""
    sales = t.sales_last(days).agg(
        F.sum("total_amount").cast("double").alias("r"), F.count_distinct("transaction_id").alias("tx")
    )
    area = t.stores.agg(F.sum("square_footage").cast("double").alias("area"))
    stock = views.latest_snapshot(t).join(t.products.select("product_id", "unit_cost"), "product_id", "left").agg(
        F.sum(F.col("ending_inventory") * F.col("unit_cost")).cast("double").alias("stock_value")
    )
    instock = views.inventory_status(t).agg(
        ((1.0 - F.try_divide(F.count(F.when(F.col("alert_type") == "STOCKOUT", 1)), F.count(F.lit(1)))) * 100.0).alias("v")
    )
    r = sales.select("r").scalar()
    rows = [
        ("Sales per Sq Ft", F.try_divide(r * 4.0, area.select("area").scalar()), 400.0, 350.0),
        ("Inventory Turnover", F.try_divide(r * 4.0, stock.select("stock_value").scalar()), 6.0, 5.0),
        ("In-Stock Rate", instock.select("v").scalar(), 95.0, 90.0),
        ("Average Transaction Value", F.try_divide(r, sales.select("tx").scalar()), 45.0, 40.0),
    ]
    out = None
    spark = t.spark
    base = spark.range(1)
    for name, value, hi, lo in rows:
        one = base.select(
            F.lit(name).alias("metric"),
            value.cast("double").alias("value"),
            F.lit(hi).alias("exceeding_cut"),
            F.lit(lo).alias("meeting_cut"),
        )
        out = one if out is None else out.unionByName(one)
    v = F.col("value")
    return out.withColumn(
        "status",
        ladder([(v >= F.col("exceeding_cut"), "Exceeding"), (v >= F.col("meeting_cut"), "Meeting")], "Below Target"),
    )


def promotion_roi_by_type(t: Tables) -> DataFrame:
    """Promotion results per type: counts, revenue, discount, lift, attainment, rating mix, ROI, strategy."""
    perf = views.promotional_performance(t)
    rating = F.col("performance_rating")
    out = perf.groupBy("promotion_type").agg(
        F.count(F.lit(1)).alias("promotions"),
        money(F.sum("promotion_revenue")).alias("revenue"),
        money(F.sum("total_discount_given")).alias("discount"),
        F.avg("incremental_daily_revenue").alias("avg_daily_lift"),
        F.sum(F.col("incremental_daily_revenue") * F.col("promotion_duration_days")).alias("total_lift"),
        F.avg("revenue_vs_target").alias("avg_attainment"),
        F.count(F.when(rating == "EXCELLENT", 1)).alias("excellent"),
        F.count(F.when(rating.isin("FAIR", "POOR"), 1)).alias("fair_or_poor"),
    ).withColumn("roi", ratio("revenue", "discount"))
    roi, att = F.col("roi"), F.col("avg_attainment")
    return out.withColumns(
        {
            "roi_class": ladder([(roi >= 3, "High ROI"), (roi >= 2, "Good ROI"), (roi >= 1.5, "Acceptable ROI")], "Poor ROI"),
            "strategy": ladder(
                [(att >= 1.1, "Continue & Expand"), (att >= 0.9, "Continue with Optimization")], "Reevaluate Strategy"
            ),
        }
    )


def exception_report(t: Tables) -> DataFrame:
    """Four exception rows: critical stockouts, underperforming stores, valuable churn risks, weak suppliers."""
    stockouts = (
        views.inventory_alerts(t)
        .filter((F.col("alert_type") == "STOCKOUT") & (F.col("priority") == "CRITICAL"))
        .join(t.products.select("product_id", "retail_price"), "product_id", "left")
        .agg(
            F.count(F.lit(1)).alias("affected"),
            F.sum(
                F.col("days_since_last_sale") * F.col("avg_daily_sales") * F.col("retail_price").cast("double")
            ).alias("impact_value"),
        )
    )
    stores = (
        views.store_performance(t)
        .filter(F.col("sales_vs_target_ratio") < 0.8)
        .agg(
            F.count(F.lit(1)).alias("affected"),
            F.sum((F.col("daily_sales_target") - F.col("avg_daily_sales")) * 30.0).alias("impact_value"),
        )
    )
    churn = (
        views.customer_segments(t)
        .filter((F.col("churn_risk") == "HIGH") & (F.col("total_spent") >= 500))
        .agg(
            F.count(F.lit(1)).alias("affected"),
            F.sum(F.col("total_spent").cast("double") * 0.3).alias("impact_value"),
        )
    )
    suppliers = (
        t.suppliers.filter(F.col("is_active") & (F.col("performance_rating") < 3))
        .agg(F.count(F.lit(1)).alias("affected"), F.lit(0.0).alias("impact_value"))
    )
    urgency = {"HIGH": "Immediate Action Required", "MEDIUM": "Address This Week", "LOW": "Monitor and Plan"}

    def row(df, issue, impact_type, severity, action):
        return df.select(
            F.lit(issue).alias("issue_type"),
            F.col("affected").cast("bigint").alias("affected"),
            F.coalesce(F.col("impact_value").cast("double"), F.lit(0.0)).alias("impact_value"),
            F.lit(impact_type).alias("impact_type"),
            F.lit(severity).alias("severity"),
            F.lit(urgency[severity]).alias("urgency"),
            F.lit(action).alias("action"),
        )

    return (
        row(stockouts, "Critical Stockouts", "Lost Revenue", "HIGH", "Emergency replenishment and supplier escalation")
        .unionByName(
            row(stores, "Underperforming Stores", "Revenue Gap", "MEDIUM", "Store manager coaching and performance review")
        )
        .unionByName(
            row(churn, "Customer Churn Risk", "Customer Lifetime Value", "MEDIUM", "Targeted retention campaigns and outreach")
        )
        .unionByName(
            row(
                suppliers, "Supplier Issues", "Service Disruption", "LOW",
                "Supplier performance review and alternatives evaluation",
            )
        )
    )


def market_share(t: Tables) -> DataFrame:
    """Quarter-to-date share of the outside market per level-2 category name, with position and stance.

    Needs the ``market_sizes`` side input: quarterly market totals per
    category name.
    """
    if t.market_sizes is None:
        raise ValueError("market_share needs the market_sizes table")
    q0 = first_of_quarter(t.as_of)
    cats = t.categories.filter(F.col("category_level") == 2).select("category_id", "category_name")
    prods = t.products.select("product_id", "category_id", "retail_price")
    lines = t.sales_between(q0).join(prods.select("product_id", "category_id"), "product_id").join(cats, "category_id")
    sold = lines.groupBy("category_name").agg(
        money(F.sum("total_amount")).alias("sales"), F.count_distinct("store_id").alias("stores")
    )
    list_price = prods.join(cats, "category_id").groupBy("category_name").agg(
        F.avg(F.col("retail_price").cast("double")).alias("avg_list_price")
    )
    market = (
        t.market_sizes.filter(F.col("quarter_start") == F.lit(q0))
        .groupBy("category_name")
        .agg(F.max("total_market").alias("market_size"))
    )
    names = cats.select("category_name").distinct()
    out = (
        names.join(market, "category_name")
        .join(sold, "category_name", "left")
        .join(list_price, "category_name", "left")
        .withColumns(
            {
                "sales": F.coalesce("sales", F.lit(0).cast("decimal(20,2)")),
                "stores": F.coalesce("stores", F.lit(0).cast("bigint")),
            }
        )
        .withColumns(
            {
                "share_pct": pct("sales", "market_size"),
                "remaining_opportunity": money(F.col("market_size") - F.col("sales")),
            }
        )
    )
    s = F.col("share_pct")
    return out.withColumns(
        {
            "position": ladder(
                [(s >= 20, "Market Leader"), (s >= 15, "Strong Position"), (s >= 10, "Competitive"), (s >= 5, "Growing")],
                "Emerging",
            ),
            "stance": ladder(
                [(s < 10, "High Growth Potential"), (s < 20, "Moderate Growth Potential")], "Market Defense Strategy"
            ),
        }
    ).select(
        "category_name", "sales", "market_size", "share_pct", "remaining_opportunity", "stores", "avg_list_price",
        "position", "stance",
    )


def business_scorecard(t: Tables, growth_score: float = 4.0) -> DataFrame:
    """Four mean scores on a 1-4 scale: financial, operational, customer and a supplied growth score.

    Each score is an independent mean over its own frame (stores, stock
    positions, customers); the frames are never joined to each other.
    """
    rk = F.col("regional_ranking")
    fin = views.store_comparison_metrics(t).agg(
        F.avg(ladder([(rk == "TOP_PERFORMER", 4), (rk == "ABOVE_AVERAGE", 3), (rk == "AVERAGE", 2)], 1)).alias("score")
    )
    pr = F.col("priority")
    ops = views.inventory_status(t).agg(
        F.avg(ladder([(pr == "NONE", 4), (pr == "LOW", 3), (pr == "MEDIUM", 2)], 1)).alias("score")
    )
    ch = F.col("churn_risk")
    cust = views.customer_segments(t).agg(F.avg(ladder([(ch == "LOW", 4), (ch == "MEDIUM", 2)], 1)).alias("score"))
    growth = t.spark.range(1).select(F.lit(float(growth_score)).alias("score"))
    out = (
        fin.select(F.lit("Financial").alias("dimension"), F.col("score").cast("double").alias("score"))
        .unionByName(ops.select(F.lit("Operational").alias("dimension"), F.col("score").cast("double").alias("score")))
        .unionByName(cust.select(F.lit("Customer").alias("dimension"), F.col("score").cast("double").alias("score")))
        .unionByName(growth.select(F.lit("Growth").alias("dimension"), F.col("score").cast("double").alias("score")))
    )
    s = F.col("score")
    return out.withColumn(
        "rating", ladder([(s >= 3.5, "Excellent"), (s >= 3, "Good"), (s >= 2.5, "Fair")], "Needs Attention")
    )
