"""Supply-chain reports: stock health, suppliers, stockouts, forecasts, replenishment, turns, risk, logistics.

On-time delivery uses the inventory ``ordered_date``: a receipt is on time
when it arrived within the supplier's lead time of its order date. A
receipt without an order date counts as late.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.exprs import first_of_month, add_months, ladder, money, pct, ratio, top_k, week_start
from shelfscope.operators import views
from shelfscope.sources.tables import Tables


def _days_of_supply() -> F.Column:
    v = F.col("avg_daily_sales")
    return F.when(v.isNull() | (v == 0), F.lit(999.0)).otherwise(F.col("ending_inventory") / v)


def inventory_health(t: Tables) -> DataFrame:
    """Per region and store: alerted items by alert type, their stock value at cost, mean days of supply."""
    alerts = views.inventory_alerts(t).join(t.products.select("product_id", "unit_cost"), "product_id", "left")
    a = F.col("alert_type")
    return alerts.groupBy("region", "store_id").agg(
        F.first("store_name").alias("store_name"),
        F.count_distinct("product_id").alias("products"),
        F.count(F.when(a == "STOCKOUT", 1)).alias("stockout_count"),
        F.count(F.when(a == "LOW_STOCK", 1)).alias("low_stock_count"),
        F.count(F.when(a == "REORDER_NEEDED", 1)).alias("reorder_count"),
        F.count(F.when(a == "OVERSTOCK", 1)).alias("overstock_count"),
        F.count(F.when(a == "SLOW_MOVING", 1)).alias("slow_moving_count"),
        F.sum(F.col("ending_inventory") * F.col("unit_cost")).cast("decimal(30,2)").alias("stock_value_at_cost"),
        F.avg(_days_of_supply()).alias("avg_days_of_supply"),
    )


def _on_time(lead: F.Column) -> F.Column:
    """True when a receipt arrived within ``lead`` days of its order; a missing order date is late."""
    return F.coalesce(F.datediff("inventory_date", "ordered_date") <= lead, F.lit(False))


def supplier_scorecard(t: Tables, days: int = 90) -> DataFrame:
    """Per supplier: receipts, on-time delivery, returns and margin, combined into a score and a status.

    Both facts are reduced to one row per product first (receipts from
    inventory, returns and margins from sales), then rolled up per
    supplier through the product dimension.
    """
    start = t.as_of - dt.timedelta(days=days)
    prods = t.products.select("product_id", "supplier_id", "unit_cost")
    sup = t.suppliers.select("supplier_id", "supplier_name", "lead_time_days", "performance_rating")
    lead_by_product = prods.join(sup.select("supplier_id", "lead_time_days"), "supplier_id")
    recv = F.col("received_quantity")
    inv = (
        t.inventory_between(start)
        .join(lead_by_product, "product_id")
        .groupBy("supplier_id")
        .agg(
            F.sum("received_quantity").cast("bigint").alias("units_received"),
            F.count(F.when(recv > 0, 1)).alias("deliveries"),
            F.count(F.when((recv > 0) & _on_time(F.col("lead_time_days")), 1)).alias("_on_time"),
        )
    )
    total = F.col("total_amount")
    line_margin = F.when(total != 0, (total - F.col("unit_cost") * F.col("quantity")) / total * 100.0)
    sales = (
        t.sales_between(start)
        .join(prods, "product_id")
        .groupBy("supplier_id")
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            F.count(F.when(F.col("return_flag"), 1)).alias("_returns"),
            F.avg(line_margin.cast("double")).alias("_margin"),
        )
    )
    counts = t.products.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("products"))
    out = (
        sup.join(counts, "supplier_id", "left")
        .join(inv, "supplier_id", "left")
        .join(sales, "supplier_id", "left")
        .withColumns(
            {
                "products": F.coalesce("products", F.lit(0).cast("bigint")),
                "deliveries": F.coalesce("deliveries", F.lit(0).cast("bigint")),
                "on_time_pct": F.coalesce(pct("_on_time", "deliveries"), F.lit(0.0)),
                "returns_pct": F.coalesce(pct("_returns", "_lines"), F.lit(0.0)),
                "margin_pct": F.coalesce(F.col("_margin"), F.lit(0.0)),
            }
        )
    )
    rating = F.col("performance_rating").cast("double")
    lead, ret = F.col("lead_time_days"), F.col("returns_pct")
    score = (
        rating * 6.0
        + F.col("on_time_pct") * 0.3
        + F.when(ret < 5, 20.0).otherwise(20.0 - 2.0 * ret)
        + F.when(lead <= 14, 20.0).otherwise(34.0 - lead)
    )
    out = out.withColumn("score", F.when(rating.isNotNull() & lead.isNotNull(), score))
    s = F.col("score")
    return out.withColumn(
        "status", ladder([(s >= 80, "Preferred"), (s >= 60, "Approved")], "Under Review")
    ).select(
        "supplier_id", "supplier_name", "products", "lead_time_days", "performance_rating", "units_received",
        "deliveries", "on_time_pct", "returns_pct", "margin_pct", "score", "status",
    )


def _stockout_losses(t: Tables) -> DataFrame:
    """Every STOCKOUT alert with days since last sale > 0, with lost units, revenue and profit."""
    alerts = views.inventory_alerts(t).filter(
        (F.col("alert_type") == "STOCKOUT") & (F.col("days_since_last_sale") > 0)
    )
    out = alerts.join(t.products.select("product_id", "retail_price", "unit_cost"), "product_id")
    days = F.col("days_since_last_sale")
    out = out.withColumn("lost_units", days * F.coalesce(F.col("avg_daily_sales"), F.lit(0.0)))
    return out.withColumns(
        {
            "lost_revenue": F.col("lost_units") * F.col("retail_price").cast("double"),
            "lost_profit": F.col("lost_units") * (F.col("retail_price") - F.col("unit_cost")).cast("double"),
        }
    )


def stockout_impact(t: Tables, k: int = 50) -> DataFrame:
    """The ``k`` store-product stockouts with the largest estimated lost revenue since the last sale."""
    out = _stockout_losses(t)
    lr, d = F.col("lost_revenue"), F.col("days_since_last_sale")
    out = out.withColumns(
        {
            "impact_level": ladder(
                [(lr > 5000, "Critical Impact"), (lr > 2000, "High Impact"), (lr > 500, "Medium Impact")], "Low Impact"
            ),
            "action": ladder([(d > 14, "Emergency Reorder"), (d > 7, "Expedite Delivery")], "Standard Reorder"),
        }
    )
    out = top_k(out, [lr.desc_nulls_last(), F.col("store_id"), F.col("product_id")], k)
    return out.select(
        "rank", "store_id", "region", "product_id", "product_name", "days_since_last_sale", "avg_daily_sales",
        "lost_units", "lost_revenue", "lost_profit", "impact_level", "action",
    )


def regional_stockout_impact(t: Tables) -> DataFrame:
    """Stockout losses rolled up per region: count, lost revenue and profit, mean days without sales."""
    return _stockout_losses(t).groupBy("region").agg(
        F.count(F.lit(1)).alias("stockouts"),
        F.sum("lost_revenue").alias("lost_revenue"),
        F.sum("lost_profit").alias("lost_profit"),
        F.avg(F.col("days_since_last_sale").cast("double")).alias("avg_days_out"),
    )


def forecast_accuracy(t: Tables, weeks: int = 12, min_periods: int = 4) -> DataFrame:
    """Back-test of a naive forecast: each store-product week predicted by its previous week with sales.

    The lag runs over the pair's weeks *with lines*, so a gap is skipped
    rather than forecast as zero. Percent error divides by the forecast.
    """
    wk = (
        t.sales_last(7 * weeks)
        .groupBy("store_id", "product_id", week_start("sale_date").alias("week"))
        .agg(F.sum("quantity").alias("actual"))
    )
    w = Window.partitionBy("store_id", "product_id").orderBy("week")
    wk = wk.withColumn("forecast", F.lag("actual").over(w)).filter(F.col("forecast").isNotNull())
    err = F.abs(F.col("actual") - F.col("forecast"))
    out = wk.groupBy("store_id", "product_id").agg(
        F.count(F.lit(1)).alias("periods"),
        F.avg(F.col("actual").cast("double")).alias("avg_actual"),
        F.avg(F.col("forecast").cast("double")).alias("avg_forecast"),
        F.avg(err.cast("double")).alias("mae"),
        F.avg(ratio(err, "forecast") * 100.0).alias("mape"),
    ).filter(F.col("periods") >= min_periods)
    m = F.col("mape")
    return out.withColumn(
        "accuracy", ladder([(m <= 20, "Excellent"), (m <= 30, "Good"), (m <= 50, "Fair")], "Poor")
    )


def replenishment_plan(t: Tables) -> DataFrame:
    """Order proposals from the latest snapshot: cover lead-time demand above reorder point.

    Velocity is the product's chain-wide units per active day, applied to
    each store, as the chain defines it.
    """
    snap = views.latest_snapshot(t).select("store_id", "product_id", "ending_inventory", "reorder_point")
    prods = t.products.select("product_id", "supplier_id", "unit_cost")
    sup = t.suppliers.select("supplier_id", "lead_time_days")
    vel = views.product_performance(t).select("product_id", F.col("units_per_day").alias("daily_velocity"))
    out = snap.join(prods, "product_id").join(sup, "supplier_id").join(vel, "product_id")
    v, lead = F.col("daily_velocity"), F.col("lead_time_days")
    ending, rp = F.col("ending_inventory"), F.col("reorder_point")
    out = out.withColumn(
        "order_qty", F.when(v > 0, F.greatest(F.lit(0.0), rp + v * lead - ending)).otherwise(F.lit(0.0))
    ).filter(F.col("order_qty") > 0)
    out = out.withColumns(
        {"order_value": F.col("order_qty") * F.col("unit_cost").cast("double"), "days_to_stockout": ratio(ending, v)}
    )
    d = F.col("days_to_stockout")
    return out.withColumns(
        {
            "urgency": ladder(
                [(d <= lead, "Urgent"), (d <= lead * 1.5, "High Priority"), (ending <= rp, "Normal Priority")],
                "No Action Needed",
            ),
            "shipping": ladder([(d <= 3, "Express Delivery"), (d <= 7, "Expedited")], "Standard"),
        }
    ).select(
        "store_id", "product_id", "supplier_id", "ending_inventory", "reorder_point", "daily_velocity",
        "lead_time_days", "order_qty", "order_value", "days_to_stockout", "urgency", "shipping",
    )


def product_inventory_turns(t: Tables, stock_days: int = 30, sales_days: int = 90) -> DataFrame:
    """Per product: mean chain stock over 30 days, 90-day units, annual turns and a velocity class.

    Stock is first summed per product and day across stores, then
    averaged over days; units are counted once per product.
    """
    stock = (
        t.inventory_between(t.as_of - dt.timedelta(days=stock_days))
        .groupBy("product_id", "inventory_date")
        .agg(F.sum("ending_inventory").alias("_day_total"))
        .groupBy("product_id")
        .agg(F.avg(F.col("_day_total").cast("double")).alias("avg_stock"))
    )
    units = t.sales_last(sales_days).groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units_90d"))
    out = (
        stock.join(t.products.select("product_id", "category_id", "unit_cost"), "product_id")
        .join(units, "product_id", "left")
        .withColumns(
            {
                "units_90d": F.coalesce("units_90d", F.lit(0).cast("bigint")),
                "stock_value": F.col("avg_stock") * F.col("unit_cost").cast("double"),
            }
        )
        .withColumn("annual_turns", ratio(F.col("units_90d") * 4, "avg_stock"))
    )
    turns = F.col("annual_turns")
    # A per-category aggregate joined back, not a window: a category holding
    # most products would otherwise sit in one task.
    category_mean = out.groupBy("category_id").agg(F.avg("annual_turns").alias("category_avg_turns"))
    out = out.join(category_mean, "category_id", "left").withColumn(
        "turn_class",
        ladder([(turns >= 8, "Fast Moving"), (turns >= 4, "Medium Velocity"), (turns >= 2, "Slow Moving")], "Very Slow"),
    )
    cat = F.col("category_avg_turns")
    return out.withColumn(
        "vs_category", ladder([(turns > cat * 1.2, "Above Average"), (turns < cat * 0.8, "Below Average")], "Average")
    ).select(
        "product_id", "category_id", "avg_stock", "stock_value", "units_90d", "annual_turns", "turn_class",
        "category_avg_turns", "vs_category",
    )


def supply_risk(t: Tables) -> DataFrame:
    """Two stacked risk lists: supplier concentration per level-2 category and revenue exposure per country.

    The concentration share uses a per-category window total instead of
    a correlated subquery.
    """
    cats = t.categories.filter(F.col("category_level") == 2).select("category_id", "category_name")
    per_supplier = t.products.join(cats, "category_id").groupBy("category_id", "category_name", "supplier_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    cw = Window.partitionBy("category_id")
    conc = (
        per_supplier.withColumns({"_total": F.sum("n").over(cw), "_suppliers": F.count("supplier_id").over(cw)})
        .groupBy("category_id", "category_name")
        .agg(F.max("n").alias("_max"), F.first("_total").alias("_total"), F.first("_suppliers").alias("_suppliers"))
    )
    m = F.col("_max") / F.col("_total") * 100.0
    conc = conc.select(
        F.lit("Supplier Concentration").alias("risk_type"),
        F.col("category_id").alias("risk_key"),
        F.col("category_name").alias("risk_area"),
        F.concat(
            F.col("_suppliers").cast("string"), F.lit(" suppliers for "), F.col("_total").cast("string"),
            F.lit(" products"),
        ).alias("risk_detail"),
        m.alias("risk_metric"),
    )
    r = F.col("risk_metric")
    conc = conc.withColumns(
        {
            "risk_level": ladder([(r > 70, "High Risk"), (r > 50, "Medium Risk")], "Low Risk"),
            "recommendation": ladder(
                [(r > 70, "Diversify supplier base"), (r > 50, "Monitor concentration")], "Continue monitoring"
            ),
        }
    )
    rev = views.product_performance(t).select("product_id", "total_revenue")
    sup_rev = (
        t.products.select("product_id", "supplier_id")
        .join(rev, "product_id")
        .groupBy("supplier_id")
        .agg(F.sum("total_revenue").alias("_rev"))
    )
    geo = (
        t.suppliers.select("supplier_id", "country")
        .filter(F.col("country").isNotNull())
        .join(sup_rev, "supplier_id", "left")
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("_n"), F.coalesce(F.sum("_rev"), F.lit(0)).alias("_exposure"))
    )
    geo = geo.select(
        F.lit("Geographic Concentration").alias("risk_type"),
        F.col("country").alias("risk_key"),
        F.col("country").alias("risk_area"),
        F.concat(
            F.col("_n").cast("string"), F.lit(" suppliers, $"),
            F.round(F.col("_exposure"), 0).cast("decimal(38,0)").cast("string"), F.lit(" revenue exposure"),
        ).alias("risk_detail"),
        F.col("_exposure").cast("double").alias("risk_metric"),
    )
    geo = geo.withColumns(
        {
            "risk_level": ladder([(r > 100000, "High Risk"), (r > 50000, "Medium Risk")], "Low Risk"),
            "recommendation": ladder(
                [(r > 100000, "Diversify geographic sourcing"), (r > 50000, "Monitor geopolitical risks")],
                "Continue monitoring",
            ),
        }
    )
    return conc.unionByName(geo)


def logistics_metrics(t: Tables, weeks: int = 8) -> DataFrame:
    """Per store over eight weeks: weekly receipts and deliveries, lead time, on-time rate, transfer balance.

    Weekly means are taken over store x week x lead-time groups, so a week
    with receipts from suppliers of different lead times counts once per
    lead time, as the chain defines it. Stock of products that the chain doesn't list is left out.
    """
    inv = t.inventory_between(t.as_of - dt.timedelta(days=7 * weeks))
    lead = (
        t.products.select("product_id", "supplier_id")
        .join(t.suppliers.select("supplier_id", "lead_time_days"), "supplier_id", "left")
        .select("product_id", "lead_time_days")
    )
    rows = inv.join(lead, "product_id")
    recv = F.coalesce(F.col("received_quantity"), F.lit(0))
    delivered = recv > 0
    rows = rows.withColumns(
        {"_recv": recv, "_del": delivered.cast("int"), "_ontime": (delivered & _on_time(F.col("lead_time_days"))).cast("int")}
    )
    groups = rows.groupBy("store_id", week_start("inventory_date").alias("_wk"), "lead_time_days").agg(
        F.sum("_recv").alias("_received"),
        F.sum("_del").alias("_deliveries"),
        F.sum("_ontime").alias("_on_time"),
        F.sum("transferred_in").alias("_in"),
        F.sum("transferred_out").alias("_out"),
    )
    out = groups.groupBy("store_id").agg(
        F.avg(F.col("_received").cast("double")).alias("avg_weekly_receipts"),
        F.avg(F.col("_deliveries").cast("double")).alias("avg_weekly_deliveries"),
        F.avg(F.col("lead_time_days").cast("double")).alias("avg_lead_time"),
        pct(F.sum("_on_time"), F.sum("_deliveries")).alias("on_time_pct"),
        F.coalesce(F.sum("_in"), F.lit(0)).cast("bigint").alias("transfers_in"),
        F.coalesce(F.sum("_out"), F.lit(0)).cast("bigint").alias("transfers_out"),
    ).withColumn("net_transfers", F.col("transfers_in") - F.col("transfers_out"))
    o = F.col("on_time_pct")
    return out.withColumn(
        "rating", ladder([(o >= 95, "Excellent"), (o >= 90, "Good"), (o >= 85, "Fair")], "Poor")
    )


def supply_cost_analysis(t: Tables, carry_rate: float = 0.02) -> DataFrame:
    """Per level-2 category: cost, price, margin, lead time, cost of goods and carrying cost, with a finding."""
    cats = t.categories.filter(F.col("category_level") == 2).select("category_id", "category_name")
    perf = views.product_performance(t).select("product_id", "total_units_sold", "current_inventory")
    rows = (
        t.products.select("product_id", "category_id", "supplier_id", "unit_cost", "retail_price")
        .join(cats, "category_id")
        .join(t.suppliers.select("supplier_id", "lead_time_days"), "supplier_id", "left")
        .join(perf, "product_id", "left")
    )
    cost, price = F.col("unit_cost").cast("double"), F.col("retail_price").cast("double")
    units = F.coalesce(F.col("total_units_sold"), F.lit(0))
    stock = F.coalesce(F.col("current_inventory"), F.lit(0))
    out = rows.groupBy("category_id", "category_name").agg(
        F.count(F.lit(1)).alias("products"),
        F.avg(cost).alias("avg_unit_cost"),
        F.avg(price).alias("avg_retail_price"),
        F.avg(price - cost).alias("avg_margin"),
        F.avg(ratio(price - cost, price) * 100.0).alias("avg_margin_pct"),
        F.avg(F.col("lead_time_days").cast("double")).alias("avg_lead_time"),
        F.count_distinct("supplier_id").alias("suppliers"),
        F.coalesce(F.sum(units * cost), F.lit(0.0)).alias("cost_of_goods"),
        (F.coalesce(F.sum(stock * cost), F.lit(0.0)) * F.lit(carry_rate)).alias("monthly_carrying_cost"),
    )
    n, mg, lt, cc = F.col("suppliers"), F.col("avg_margin_pct"), F.col("avg_lead_time"), F.col("monthly_carrying_cost")
    return out.withColumns(
        {
            "finding": ladder(
                [
                    (n == 1, "Single source risk - consider alternatives"),
                    (mg < 25, "Low margin - negotiate better terms"),
                    (lt > 21, "Long lead time - find faster suppliers"),
                    (cc > 10000, "High carrying cost - optimize inventory"),
                ],
                "Optimized",
            ),
            "potential_monthly_savings": ladder(
                [(mg < 25, F.col("cost_of_goods") * 0.05), (cc > 10000, cc * 0.3)], 0.0
            ),
        }
    ).select(
        "category_id", "category_name", "products", "avg_unit_cost", "avg_retail_price", "avg_margin",
        "avg_margin_pct", "avg_lead_time", "suppliers", "cost_of_goods", "monthly_carrying_cost", "finding",
        "potential_monthly_savings",
    )


def supply_chain_kpis(t: Tables) -> DataFrame:
    """Stacked KPI rows: stock value and change, availability, turns, on-time delivery, cost of goods.

    Each KPI is a global aggregate over an already-reduced frame; the rows
    are stacked with ``unionByName`` and carry numbers only.
    """
    inv = t.inventory_between()
    dates = inv.select("inventory_date").distinct()
    d1 = dates.agg(F.max("inventory_date")).scalar()
    d2 = dates.filter(F.col("inventory_date") < d1).agg(F.max("inventory_date")).scalar()
    cost = t.products.select("product_id", "unit_cost", "supplier_id")
    two = inv.filter((F.col("inventory_date") == d1) | (F.col("inventory_date") == d2)).join(cost, "product_id", "left")
    value = two.agg(
        F.sum(F.when(F.col("inventory_date") == d1, F.col("ending_inventory") * F.col("unit_cost"))).cast("double").alias("cur"),
        F.sum(F.when(F.col("inventory_date") == d2, F.col("ending_inventory") * F.col("unit_cost"))).cast("double").alias("prev"),
    )
    status = views.inventory_status(t)
    avail = status.agg(
        ((1.0 - F.try_divide(F.count(F.when(F.col("alert_type") == "STOCKOUT", 1)), F.count(F.lit(1)))) * 100.0).alias("cur")
    )
    units = t.sales_last(90).groupBy("product_id").agg(F.sum("quantity").alias("_u"))
    latest_stock = inv.filter(F.col("inventory_date") == d1).groupBy("product_id").agg(
        F.sum("ending_inventory").alias("_s")
    )
    turns = latest_stock.join(units, "product_id", "left").agg(
        F.avg(
            F.when(F.col("_s") == 0, F.lit(0.0)).otherwise(F.coalesce(F.col("_u"), F.lit(0)) * 4.0 / F.col("_s"))
        ).alias("cur")
    )
    lead = cost.join(t.suppliers.select("supplier_id", "lead_time_days"), "supplier_id", "left")
    deliveries = (
        t.inventory_between(t.as_of - dt.timedelta(days=30))
        .filter(F.col("received_quantity") > 0)
        .join(lead.select("product_id", "lead_time_days"), "product_id", "left")
    )
    on_time = deliveries.agg(
        pct(F.count(F.when(_on_time(F.col("lead_time_days")), 1)), F.count(F.lit(1))).alias("cur")
    )
    m0 = first_of_month(t.as_of)
    pm0 = add_months(m0, -1)
    cogs_lines = t.sales_between(pm0).join(cost.select("product_id", "unit_cost"), "product_id")
    in_month = F.col("sale_date") >= F.lit(m0)
    cogs = cogs_lines.agg(
        F.sum(F.when(in_month, F.col("unit_cost") * F.col("quantity"))).cast("double").alias("cur"),
        F.sum(F.when(~in_month, F.col("unit_cost") * F.col("quantity"))).cast("double").alias("prev"),
    )

    def row(df: DataFrame, kpi: str, target: float | None, has_prev: bool) -> DataFrame:
        prev = F.col("prev") if has_prev else F.lit(None).cast("double")
        return df.select(
            F.lit(kpi).alias("kpi"),
            F.col("cur").cast("double").alias("current_value"),
            prev.alias("previous_value"),
            F.when(prev > 0, (F.col("cur") - prev) / prev * 100.0).alias("change_pct"),
            F.lit(target).cast("double").alias("target"),
        )

    return (
        row(value, "Inventory Value", None, True)
        .unionByName(row(avail, "Availability %", 95.0, False))
        .unionByName(row(turns, "Inventory Turns", 6.0, False))
        .unionByName(row(on_time, "On-Time Delivery %", 95.0, False))
        .unionByName(row(cogs, "Cost of Goods", None, True))
    )
