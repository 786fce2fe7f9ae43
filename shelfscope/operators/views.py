"""The core analytical views every report builds on.

Each function takes the table bundle and returns a lazy ``DataFrame``.
The pattern throughout is *aggregate each fact first, then attach
dimension attributes*: the large sales and inventory tables are reduced
to the report's grain before they meet a dimension, so joins touch
aggregated rows rather than raw lines whenever the semantics allow.

Definitions kept on purpose: revenue is the line ``total_amount`` (tax
included, returns counted as positive), and "transaction value" means the
mean amount per *line*.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.exprs import (
    daily_sales_target,
    daily_transaction_target,
    days_before,
    ladder,
    money,
    ratio,
    stock_alert,
)
from shelfscope.sources.tables import Tables


# ---------------------------------------------------------------- sales views
DAY_STORE = ("sale_date", "store_id")


def distinct_counts(lines: DataFrame, keys: list[str], measures: dict[str, F.Column]) -> DataFrame:
    """Per ``keys``: ``transactions`` and ``customers`` as exact distinct counts, plus per-basket ``measures``.

    Rather than one aggregate with several ``count_distinct`` (which Spark
    rewrites with an ``Expand`` that copies every row once per distinct
    column before shuffling), this takes two plain aggregates over the same
    lines: one per basket, one per customer. Each combines map-side before
    its shuffle, and the basket-level shuffle is keyed by the transaction as
    well, so even a store-day holding a large share of all lines is spread
    over many tasks. ``measures`` are aggregate expressions over lines, each
    summed across baskets.
    """
    per_basket = lines.groupBy(*keys, "transaction_id").agg(*[v.alias(k) for k, v in measures.items()])
    tx = per_basket.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("transactions"), *[F.sum(k).alias(k) for k in measures]
    )
    cust = (
        lines.groupBy(*keys, "customer_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(*keys)
        .agg(F.count("customer_id").alias("customers"))
    )
    # Both sides hold exactly the same keys (anonymous lines form their own
    # customer group), so an inner join is exact; it also lets Spark infer
    # the same filters on both sides and reuse a single shuffle for them.
    return tx.join(cust, keys)


def value_counts(lines: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """Per ``key`` the exact number of different values of some columns, given as ``{result: column}``.

    Each column takes two plain aggregates, which combine before their
    shuffles: one row per key and value, then one per key. So no line is copied
    for each count, and a key with a third of all lines is spread by its values.
    """
    out = None
    for name, c in columns.items():
        pairs = lines.groupBy(key, c).agg(F.count(F.lit(1)).alias("_n"))
        one = pairs.groupBy(key).agg(F.count(c).alias(name))
        out = one if out is None else out.join(one, key)
    return out


def few(c: str) -> F.Column:
    """The exact number of different values of a column that has few of them, such as stores: the set is held whole."""
    return F.size(F.collect_set(c)).cast("bigint")


def day_bits(day: F.Column, first: dt.date, days: int) -> dict[str, F.Column]:
    """Aggregates that mark each day from ``first`` on as one bit, 64 to a column; ``bit_total`` counts them."""
    at = F.datediff(day, F.lit(first))
    one = lambda i: F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(at, F.lit(64)).cast("int"))
    return {f"_days{i}": F.bit_or(F.when(F.floor(at / 64) == i, one(i))) for i in range(days // 64 + 1)}


def bit_total(names: Iterable[str]) -> F.Column:
    return sum((F.coalesce(F.bit_count(n), F.lit(0)) for n in names), F.lit(0)).cast("bigint")


def daily_store_summary(t: Tables) -> DataFrame:
    """Revenue, distinct customers and transactions per day and store over the whole history.

    Distinct counts do not add up across categories, so this cannot be
    rolled up from ``daily_sales_agg``; it is its own aggregate.
    """
    lines = t.sales_between()
    out = distinct_counts(
        lines, list(DAY_STORE), {"revenue": F.sum("total_amount"), "lines": F.count(F.lit(1))}
    )
    return out.select(
        "sale_date", "store_id", money("revenue").alias("revenue"), "customers", "transactions",
        F.col("lines").cast("bigint").alias("lines"),
    )


def _daily_store(t: Tables, days: int) -> DataFrame:
    start = t.as_of - dt.timedelta(days=days)
    return daily_store_summary(t).filter(F.col("sale_date") >= F.lit(start))


def daily_sales_agg(t: Tables, days: int | None = None) -> DataFrame:
    """Per day, store and product category: volume, revenue, discount, tax, returns, profit, promotions.

    Lines join their product (for the category and current unit cost) at
    line grain; store and category attributes are attached after the
    aggregate. A line whose store, product or category is unknown is left
    out, as an inner join would.
    """
    prod = t.products.select("product_id", "category_id", "unit_cost")
    lines = t.sales_last(days).join(prod, "product_id")
    returned = F.coalesce(F.col("return_flag"), F.lit(False))
    agg = distinct_counts(
        lines,
        ["sale_date", "store_id", "category_id"],
        {
            "total_quantity": F.sum("quantity"),
            "total_sales": F.sum("total_amount"),
            "_disc": F.sum("discount_amount"),
            "_tax": F.sum("tax_amount"),
            "_lines": F.count(F.lit(1)),
            "returns_amount": F.sum(F.when(returned, F.col("total_amount")).otherwise(F.lit(0))),
            "returns_count": F.count(F.when(returned, F.lit(1))),
            "gross_profit": F.sum(F.col("total_amount") - F.col("unit_cost") * F.col("quantity")),
            "promotional_transactions": F.max(F.col("promotion_id").isNotNull().cast("int")),
        },
    ).select(
        "sale_date", "store_id", "category_id",
        F.col("transactions").alias("transaction_count"),
        F.col("customers").alias("unique_customers"),
        F.col("total_quantity").cast("bigint").alias("total_quantity"),
        money("total_sales").alias("total_sales"),
        money(F.coalesce("_disc", F.lit(0))).alias("total_discounts"),
        money(F.coalesce("_tax", F.lit(0))).alias("total_tax"),
        (F.col("total_sales").cast("double") / F.col("_lines")).alias("avg_transaction_value"),
        money("returns_amount").alias("returns_amount"),
        F.col("returns_count").cast("bigint").alias("returns_count"),
        money("gross_profit").alias("gross_profit"),
        F.col("promotional_transactions").cast("bigint").alias("promotional_transactions"),
    )
    stores = t.stores.select("store_id", "store_name", "region", "district")
    cats = t.categories.select("category_id", "category_name", "parent_category_id")
    return agg.join(stores, "store_id").join(cats, "category_id").select(
        "sale_date",
        "store_id",
        "store_name",
        "region",
        "district",
        "category_id",
        "category_name",
        "parent_category_id",
        "transaction_count",
        "unique_customers",
        "total_quantity",
        "total_sales",
        "total_discounts",
        "total_tax",
        "avg_transaction_value",
        "returns_amount",
        "returns_count",
        "gross_profit",
        "promotional_transactions",
    )


def store_performance(t: Tables, days: int = 90, target_scale: float = 1.0) -> DataFrame:
    """Per store: mean daily sales, transactions and customers over days with sales, against targets.

    Targets come from floor area. ``target_scale`` multiplies the sales
    target for chains whose stores trade at a different level than the
    defaults assume. Stores without sales keep their row with null means.
    """
    per_store = _daily_store(t, days).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("days_with_sales"),
        F.avg(F.col("revenue").cast("double")).alias("avg_daily_sales"),
        F.avg(F.col("transactions").cast("double")).alias("avg_daily_transactions"),
        F.avg(F.col("customers").cast("double")).alias("avg_daily_customers"),
        F.avg(ratio("revenue", "customers")).alias("avg_sales_per_customer"),
    )
    target = daily_sales_target("square_footage")
    if target_scale != 1.0:
        target = F.round(target * F.lit(target_scale)).cast("int")
    return (
        t.stores.select("store_id", "store_name", "region", "district", "square_footage")
        .join(per_store, "store_id", "left")
        .withColumns(
            {
                "daily_sales_target": target,
                "daily_transaction_target": daily_transaction_target("square_footage"),
            }
        )
        .withColumns(
            {
                "sales_vs_target_ratio": ratio("avg_daily_sales", "daily_sales_target"),
                "transactions_vs_target_ratio": ratio("avg_daily_transactions", "daily_transaction_target"),
                "sales_per_sqft": ratio("avg_daily_sales", "square_footage"),
            }
        )
    )


def store_comparison_metrics(t: Tables) -> DataFrame:
    """Each store's daily sales against its region and the whole chain: means, medians, ratios, ranks.

    The input is one row per store, so the region and chain statistics are
    windows over a dimension-sized frame; the chain-wide window runs in a
    single partition by design and never sees raw sales.
    """
    sp = store_performance(t).select(
        "store_id", "store_name", "region", "avg_daily_sales", "avg_daily_transactions", "sales_per_sqft",
        "sales_vs_target_ratio",
    )
    s = F.col("avg_daily_sales")
    region = Window.partitionBy("region")
    chain = Window.partitionBy(F.lit(1))
    region_rank = Window.partitionBy("region").orderBy(s.desc_nulls_last())
    chain_rank = Window.partitionBy(F.lit(1)).orderBy(s.desc_nulls_last())
    out = sp.withColumns(
        {
            "region_avg_sales": F.avg(s).over(region),
            "region_avg_transactions": F.avg("avg_daily_transactions").over(region),
            "region_avg_sales_per_sqft": F.avg("sales_per_sqft").over(region),
            "region_median_sales": F.percentile(s, F.lit(0.5)).over(region),
            "company_avg_sales": F.avg(s).over(chain),
            "company_median_sales": F.percentile(s, F.lit(0.5)).over(chain),
            "region_sales_rank": F.rank().over(region_rank).cast("int"),
            "company_sales_rank": F.rank().over(chain_rank).cast("int"),
        }
    )
    vs_region = ratio(s, "region_avg_sales")
    out = out.withColumns(
        {"vs_region_performance": vs_region, "vs_company_performance": ratio(s, "company_avg_sales")}
    )
    v = F.col("vs_region_performance")
    out = out.withColumn(
        "regional_ranking",
        ladder(
            [(v > 1.2, "TOP_PERFORMER"), (v > 1.1, "ABOVE_AVERAGE"), (v > 0.9, "AVERAGE"), (v > 0.8, "BELOW_AVERAGE")],
            "UNDERPERFORMER",
        ),
    )
    return out.select(
        "store_id", "store_name", "region", "avg_daily_sales", "avg_daily_transactions", "sales_per_sqft",
        "sales_vs_target_ratio", "region_avg_sales", "region_avg_transactions", "region_avg_sales_per_sqft",
        "region_median_sales", "company_avg_sales", "company_median_sales", "vs_region_performance",
        "vs_company_performance", "region_sales_rank", "company_sales_rank", "regional_ranking",
    )


# ------------------------------------------------------------ inventory views
def latest_positions(t: Tables, lookback_days: int | None = None) -> DataFrame:
    """The newest inventory row of every store and product up to ``as_of``.

    Planned as a ``WindowGroupLimit``: each map task keeps only its newest
    row per pair before the shuffle, so even a pair holding a large share
    of all rows costs one row per task. Copies of the newest row are
    identical, so picking any one of them needs no de-duplication first.
    ``lookback_days`` bounds the history scanned for chains whose
    snapshots go back years.
    """
    start = None if lookback_days is None else t.as_of - dt.timedelta(days=lookback_days)
    w = Window.partitionBy("store_id", "product_id").orderBy(F.col("inventory_date").desc())
    return (
        t.inventory_rows_between(start)
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def latest_snapshot(t: Tables) -> DataFrame:
    """Inventory rows on the table-wide newest ``inventory_date`` up to ``as_of``.

    The newest date is a scalar subquery, evaluated once and applied as a
    plain filter, so the inventory is never shuffled to find it.
    """
    inv = t.inventory_between()
    return inv.filter(F.col("inventory_date") == inv.agg(F.max("inventory_date")).scalar())


def sales_velocity(t: Tables, days: int = 30) -> DataFrame:
    """Mean quantity per sales line of each store and product over the last ``days`` days."""
    return (
        t.sales_last(days)
        .groupBy("store_id", "product_id")
        .agg(F.avg(F.col("quantity").cast("double")).alias("avg_daily_sales"))
    )


INVENTORY_STATUS_COLUMNS = (
    "store_id", "product_id", "inventory_date", "store_name", "region", "product_name", "category_id",
    "ending_inventory", "safety_stock", "reorder_point", "max_stock", "days_on_hand", "stockout_flag",
    "overstock_flag", "last_sold_date", "avg_daily_sales", "days_since_last_sale", "alert_type", "priority",
)


def inventory_status(t: Tables, velocity_days: int = 30, lookback_days: int | None = None) -> DataFrame:
    """Latest stock position of every store and product, with sales velocity and one alert each.

    ``avg_daily_sales`` is the mean quantity per sales *line* over the
    velocity window, kept as the chain defines it.
    """
    pos = latest_positions(t, lookback_days)
    stores = t.stores.select("store_id", "store_name", "region")
    prods = t.products.select("product_id", "product_name", "category_id")
    out = (
        pos.join(stores, "store_id")
        .join(prods, "product_id")
        .join(sales_velocity(t, velocity_days), ["store_id", "product_id"], "left")
        .withColumn("days_since_last_sale", F.datediff(F.lit(t.as_of), F.col("last_sold_date")))
    )
    alert, prio = stock_alert(
        F.col("stockout_flag"), F.col("ending_inventory"), F.col("safety_stock"), F.col("reorder_point"),
        F.col("overstock_flag"), F.col("days_on_hand"),
    )
    return out.withColumns({"alert_type": alert, "priority": prio}).select(*INVENTORY_STATUS_COLUMNS)


def inventory_alerts(t: Tables) -> DataFrame:
    """Positions that are out of stock, overstocked, at or below reorder point, or slow moving.

    This is deliberately not ``alert_type != 'NORMAL'``: a position between
    its reorder point and safety stock with no other condition is
    LOW_STOCK in the status view but absent here.
    """
    cond = (
        F.coalesce(F.col("stockout_flag"), F.lit(False))
        | F.coalesce(F.col("overstock_flag"), F.lit(False))
        | F.coalesce(F.col("ending_inventory") <= F.col("reorder_point"), F.lit(False))
        | F.coalesce(F.col("days_on_hand") > 60, F.lit(False))
    )
    return inventory_status(t).filter(cond)


# ------------------------------------------------------------- customer views
CUSTOMER_SEGMENTS = ("VIP_ACTIVE", "HIGH_VALUE", "FREQUENT_BUYER", "AT_RISK", "DORMANT", "NEW_CUSTOMER", "REGULAR")


def customer_segments(t: Tables, days: int = 365) -> DataFrame:
    """Per customer who bought in the window: spend, frequency, recency, breadth, segment, churn risk.

    Anonymous lines (null customer) are dropped before the shuffle: they
    are a large share of all lines and would otherwise land in one task.
    """
    prods = t.products.select("product_id", "category_id")
    lines = t.sales_last(days).filter(F.col("customer_id").isNotNull()).join(prods, "product_id", "left")
    bits = day_bits(F.col("sale_date"), days_before(t.as_of, days), days)
    agg = lines.groupBy("customer_id").agg(
        money(F.sum("total_amount")).alias("total_spent"),
        F.avg(F.col("total_amount").cast("double")).alias("avg_transaction_value"),
        F.min("sale_date").alias("first_purchase_date"),
        F.max("sale_date").alias("last_purchase_date"),
        *[v.alias(k) for k, v in bits.items()],
        few("store_id").alias("stores_visited"),
        few("category_id").alias("categories_purchased"),
    ).withColumn("active_days", bit_total(bits))
    agg = agg.join(value_counts(lines, "customer_id", {"total_transactions": "transaction_id"}), "customer_id")
    cust = t.customers.select(
        "customer_id", "first_name", "last_name", "email", "loyalty_tier", "preferred_store_id"
    )
    out = cust.join(agg, "customer_id").withColumns(
        {
            "days_since_last_purchase": F.datediff(F.lit(t.as_of), F.col("last_purchase_date")),
            "customer_lifetime_days": F.datediff("last_purchase_date", "first_purchase_date"),
        }
    )
    spent, r, n = F.col("total_spent"), F.col("days_since_last_purchase"), F.col("total_transactions")
    return out.withColumns(
        {
            "customer_segment": ladder(
                [
                    ((spent >= 1000) & (r <= 30), "VIP_ACTIVE"),
                    ((spent >= 500) & (r <= 60), "HIGH_VALUE"),
                    ((n >= 10) & (r <= 90), "FREQUENT_BUYER"),
                    (r > 180, "AT_RISK"),
                    (r > 90, "DORMANT"),
                    (n <= 2, "NEW_CUSTOMER"),
                ],
                "REGULAR",
            ),
            "churn_risk": ladder([(r > 180, "HIGH"), (r > 90, "MEDIUM")], "LOW"),
            "annual_value": ratio("total_spent", "customer_lifetime_days") * 365.0,
            "purchase_frequency": ratio("total_transactions", "active_days"),
        }
    ).select(
        "customer_id", "first_name", "last_name", "email", "loyalty_tier", "preferred_store_id",
        "total_transactions", "total_spent", "avg_transaction_value", "first_purchase_date",
        "last_purchase_date", "active_days", "stores_visited", "categories_purchased",
        "days_since_last_purchase", "customer_lifetime_days", "customer_segment", "churn_risk",
        "annual_value", "purchase_frequency",
    )


def customer_lifetime_value(t: Tables) -> DataFrame:
    """All-time spend per customer with purchase span, daily value and a one-year projection."""
    agg = (
        t.sales_between()
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            money(F.sum("total_amount")).alias("total_spent"),
            F.min("sale_date").alias("first_purchase_date"),
            F.max("sale_date").alias("last_purchase_date"),
        )
        .withColumn("customer_days", F.datediff("last_purchase_date", "first_purchase_date"))
    )
    return agg.withColumn("daily_value", ratio("total_spent", "customer_days")).withColumn(
        "projected_clv", F.col("daily_value") * 365.0
    )


# -------------------------------------------------------------- product views
PRODUCT_PERFORMANCE_COLUMNS = (
    "product_id", "product_name", "category_id", "retail_price", "total_units_sold", "total_revenue",
    "total_discounts", "transaction_count", "unique_customers", "stores_sold_in", "avg_selling_price",
    "first_sale_date", "last_sale_date", "active_sales_days", "gross_profit", "margin_percentage",
    "units_per_day", "days_since_last_sale", "current_inventory", "avg_days_on_hand", "stockout_stores",
    "performance_category",
)


def product_performance(t: Tables, days: int = 90, include_unsold: bool = False) -> DataFrame:
    """Per product: sales, profit, margin, velocity, current chain stock and a performance class.

    Sales are reduced to one row per product *before* meeting the product
    table: profit is ``revenue - unit_cost * units``, which equals the
    per-line sum exactly because cost is a per-product constant. Stock
    comes from the newest snapshot, aggregated per product on its own, so
    no fact is ever joined to another fact at line grain.

    By default only products sold in the window appear. ``include_unsold``
    adds every other product with zero sales and its last sale ever.
    """
    qty = F.col("quantity")
    lines, bits = t.sales_last(days), day_bits(F.col("sale_date"), days_before(t.as_of, days), days)
    sales = lines.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        money(F.sum("total_amount")).alias("total_revenue"),
        money(F.sum("discount_amount")).alias("total_discounts"),
        F.avg(F.when(qty != 0, F.col("total_amount").cast("double") / qty)).alias("avg_selling_price"),
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
        *[v.alias(k) for k, v in bits.items()],
        few("store_id").alias("stores_sold_in"),
    ).withColumn("active_sales_days", bit_total(bits))
    distinct = {"transaction_count": "transaction_id", "unique_customers": "customer_id"}
    sales = sales.join(value_counts(lines, "product_id", distinct), "product_id")
    prods = t.products.select("product_id", "product_name", "category_id", "retail_price", "unit_cost")
    if include_unsold:
        out = prods.join(sales, "product_id", "left")
        ever = t.sales_raw.filter(
            F.col("sale_date").isNotNull() & (F.col("sale_date") <= F.lit(t.as_of))
        ).groupBy("product_id").agg(F.max("sale_date").alias("_last_ever"))
        out = out.join(ever, "product_id", "left").withColumns(
            {
                "total_units_sold": F.coalesce("total_units_sold", F.lit(0).cast("bigint")),
                "total_revenue": F.coalesce("total_revenue", F.lit(0).cast("decimal(20,2)")),
                "transaction_count": F.coalesce("transaction_count", F.lit(0).cast("bigint")),
                "unique_customers": F.coalesce("unique_customers", F.lit(0).cast("bigint")),
                "stores_sold_in": F.coalesce("stores_sold_in", F.lit(0).cast("bigint")),
                "active_sales_days": F.coalesce("active_sales_days", F.lit(0).cast("bigint")),
                "_last": F.coalesce("last_sale_date", "_last_ever"),
            }
        )
    else:
        out = prods.join(sales, "product_id").withColumn("_last", F.col("last_sale_date"))

    stock = (
        latest_snapshot(t)
        .groupBy("product_id")
        .agg(
            F.sum("ending_inventory").cast("bigint").alias("current_inventory"),
            F.avg(F.col("days_on_hand").cast("double")).alias("avg_days_on_hand"),
            F.count(F.when(F.col("stockout_flag"), F.lit(1))).alias("stockout_stores"),
        )
    )
    out = out.join(stock, "product_id", "left").withColumns(
        {
            "current_inventory": F.coalesce("current_inventory", F.lit(0).cast("bigint")),
            "avg_days_on_hand": F.coalesce("avg_days_on_hand", F.lit(0.0)),
            "stockout_stores": F.coalesce("stockout_stores", F.lit(0).cast("bigint")),
            "gross_profit": money(F.col("total_revenue") - F.col("unit_cost") * F.col("total_units_sold")),
            "units_per_day": ratio("total_units_sold", "active_sales_days"),
            "days_since_last_sale": F.datediff(F.lit(t.as_of), F.col("_last")),
        }
    ).withColumn("margin_percentage", ratio("gross_profit", "total_revenue"))
    units, rev = F.col("total_units_sold"), F.col("total_revenue")
    out = out.withColumn(
        "performance_category",
        ladder(
            [
                (units == 0, "NO_SALES"),
                ((units > 100) & (rev > 5000), "TOP_PERFORMER"),
                ((units > 50) & (rev > 2000), "GOOD_PERFORMER"),
                ((units < 10) | (rev < 500), "POOR_PERFORMER"),
            ],
            "AVERAGE_PERFORMER",
        ),
    )
    return out.select(*PRODUCT_PERFORMANCE_COLUMNS)


# ------------------------------------------------------------ promotion views
def promotional_performance(t: Tables, days: int = 365, baseline_days: int = 180) -> DataFrame:
    """Per promotion started in the window: results over all its tagged lines, lift, rating and status.

    The lift subtracts the chain-wide mean daily *unpromoted* revenue over
    the baseline window, evaluated once as a scalar subquery.
    """
    start = t.as_of - dt.timedelta(days=days)
    promos = t.promotions.filter((F.col("start_date") >= F.lit(start)) & (F.col("start_date") <= F.lit(t.as_of)))
    lines = t.sales_between().filter(F.col("promotion_id").isNotNull())
    distinct = {"promotion_transactions": "transaction_id", "unique_customers": "customer_id"}
    tagged = (
        lines.groupBy("promotion_id")
        .agg(
            money(F.sum("total_amount")).alias("promotion_revenue"),
            money(F.sum("discount_amount")).alias("total_discount_given"),
            F.avg(F.col("total_amount").cast("double")).alias("avg_transaction_value"),
            few("store_id").alias("participating_stores"),
        )
        .join(value_counts(lines, "promotion_id", distinct), "promotion_id")
    )
    baseline = (
        t.sales_last(baseline_days)
        .filter(F.col("promotion_id").isNull())
        .groupBy("sale_date")
        .agg(F.sum("total_amount").cast("double").alias("_rev"))
        .agg(F.avg("_rev"))
        .scalar()
    )
    out = (
        promos.select(
            "promotion_id", "promotion_name", "promotion_type", "start_date", "end_date", "target_revenue", "budget"
        )
        .join(tagged, "promotion_id", "left")
        .withColumns(
            {
                "promotion_transactions": F.coalesce("promotion_transactions", F.lit(0).cast("bigint")),
                "unique_customers": F.coalesce("unique_customers", F.lit(0).cast("bigint")),
                "participating_stores": F.coalesce("participating_stores", F.lit(0).cast("bigint")),
                "promotion_duration_days": (F.datediff("end_date", "start_date") + 1).cast("int"),
            }
        )
    )
    rev, tgt = F.col("promotion_revenue"), F.col("target_revenue")
    out = out.withColumns(
        {
            "revenue_vs_target": ratio(rev, tgt),
            "discount_vs_budget": ratio("total_discount_given", "budget"),
            "revenue_per_transaction": ratio(rev, "promotion_transactions"),
            "incremental_daily_revenue": ratio(rev, "promotion_duration_days") - baseline,
            "performance_rating": ladder(
                [(rev > tgt * 1.1, "EXCELLENT"), (rev > tgt * 0.9, "GOOD"), (rev > tgt * 0.7, "FAIR")], "POOR"
            ),
            "promotion_status": ladder(
                [
                    (F.col("end_date") < F.lit(t.as_of), "COMPLETED"),
                    ((F.col("start_date") <= F.lit(t.as_of)) & (F.lit(t.as_of) <= F.col("end_date")), "ACTIVE"),
                ],
                "SCHEDULED",
            ),
        }
    )
    return out.select(
        "promotion_id", "promotion_name", "promotion_type", "start_date", "end_date", "target_revenue", "budget",
        "promotion_transactions", "promotion_revenue", "total_discount_given", "unique_customers",
        "participating_stores", "avg_transaction_value", "promotion_duration_days", "revenue_vs_target",
        "discount_vs_budget", "revenue_per_transaction", "incremental_daily_revenue", "performance_rating",
        "promotion_status",
    )
