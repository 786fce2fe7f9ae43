"""Row derivations: the chain's business rules applied to whole tables.

* ``price_sale_lines`` prices sales lines from list price, promotion and tax.
* ``inventory_ledger`` rebuilds stock ledgers from opening stock and movements.
* ``clean_sales`` is the silver-sales transform.
* ``category_tree_paths`` resolves a category hierarchy of any depth.
* ``expand_product_variants`` expands product templates into variants.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.exprs import utc_date
from shelfscope.functions.sequences import running_totals
from shelfscope.session import required_checkpoint_root
from shelfscope.sources.schemas import SCHEMAS


def price_sale_lines(lines: DataFrame, products: DataFrame, promotions: DataFrame, tax_rate: float = 0.08) -> DataFrame:
    """Price each distinct sales line: subtotal, promotion discount, tax after discount and total.

    Each amount is rounded once to cents (half away from zero) from
    unrounded inputs; the promotion's dates and scope are not checked. A
    null or unknown promotion, or a null percentage, means no discount.
    """
    rate = F.lit(Decimal(str(tax_rate)))
    prods = products.select("product_id", F.col("retail_price").alias("list_price"))
    promo = promotions.select("promotion_id", F.col("discount_percentage").alias("_pct"))
    base = (
        lines.dropDuplicates()
        .select("transaction_id", "product_id", "quantity", "promotion_id")
        .join(prods, "product_id")
        .join(promo, "promotion_id", "left")
    )
    subtotal = F.col("list_price") * F.col("quantity")
    discount = subtotal * F.coalesce(F.col("_pct"), F.lit(Decimal("0"))) / F.lit(Decimal("100"))
    tax = (subtotal - discount) * rate
    total = subtotal - discount + tax

    def cents(c: F.Column) -> F.Column:
        return F.round(c, 2).cast("decimal(20,2)")

    return base.select(
        "transaction_id", "product_id", "quantity", "promotion_id", "list_price",
        cents(subtotal).alias("subtotal"), cents(discount).alias("discount_amount"), cents(tax).alias("tax_amount"),
        cents(total).alias("total_amount"),
    )


def inventory_ledger(inventory: DataFrame) -> DataFrame:
    """Rebuild each store-product ledger day by day from opening stock and movements.

    ``ending = max(0, beginning + net movement)`` with each beginning the
    previous ending is a clamped running sum. It has a closed form: with
    ``X_n`` the running sum of net movements and ``W_0`` the opening stock,
    ``ending_n = X_n - min(-W_0, min_{k<=n} X_k)``. So the whole ledger is
    two running window aggregates per pair, computed in one sorted pass;
    no row-by-row loop.
    """
    inv = inventory.dropDuplicates()

    def q(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    net = q("received_quantity") - q("sold_quantity") - q("transferred_out") + q("transferred_in") - q("shrinkage")
    pair = Window.partitionBy("store_id", "product_id").orderBy("inventory_date")
    upto = pair.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ledger = inv.withColumns(
        {
            "_x": F.sum(net).over(upto),
            "_w0": F.coalesce(F.first("beginning_inventory").over(upto), F.lit(0)).cast("bigint"),
            "_first_recv": F.first("last_received_date").over(upto),
            "_first_sold": F.first("last_sold_date").over(upto),
            "_recv": F.max(F.when(F.col("received_quantity") > 0, F.col("inventory_date"))).over(upto),
            "_sold": F.max(F.when(F.col("sold_quantity") > 0, F.col("inventory_date"))).over(upto),
        }
    )
    ledger = ledger.withColumn("_minx", F.min("_x").over(upto))
    ending = (F.col("_x") - F.least(-F.col("_w0"), F.col("_minx"))).cast("int")
    ledger = ledger.withColumn("ending_inventory", ending)
    ledger = ledger.withColumn(
        "beginning_inventory", F.coalesce(F.lag("ending_inventory").over(pair), F.col("_w0").cast("int"))
    )
    sold = F.coalesce(F.col("sold_quantity"), F.lit(0))
    return ledger.select(
        "store_id",
        "product_id",
        "inventory_date",
        "beginning_inventory",
        "ending_inventory",
        F.floor(F.col("ending_inventory") / F.greatest(sold, F.lit(1))).cast("int").alias("days_on_hand"),
        (F.col("ending_inventory") == 0).alias("stockout_flag"),
        F.coalesce(F.col("ending_inventory") > F.col("max_stock"), F.lit(False)).alias("overstock_flag"),
        F.coalesce("_recv", "_first_recv").alias("last_received_date"),
        F.coalesce("_sold", "_first_sold").alias("last_sold_date"),
    )


def clean_sales(sales: DataFrame) -> tuple[DataFrame, dict[str, F.Column]]:
    """Silver sales: re-derive ``sale_date`` from the UTC timestamp, keep dated lines with a positive total.

    Exact repeats (equal in all 18 columns) become one line. Returns the
    cleaned frame and nothing else changes: returns, odd payment text and
    future dates stay. Drop counts are computed by the job that writes it.
    """
    cols = [f.name for f in SCHEMAS["sales_transactions"].fields]
    derived = sales.select(*cols).withColumn("sale_date", utc_date("sale_timestamp"))
    kept = derived.filter(F.col("sale_date").isNotNull() & (F.col("total_amount") > 0))
    return kept.dropDuplicates(), {
        "no_date": F.col("sale_date").isNull(),
        "non_positive_total": F.col("sale_date").isNotNull() & ~F.coalesce(F.col("total_amount") > 0, F.lit(False)),
    }


def category_tree_paths(categories: DataFrame) -> DataFrame:
    """Resolve each category's root department, depth and full path, for a hierarchy of any depth.

    Uses pointer jumping: every round replaces each node's pending
    ancestor with that ancestor's own pending ancestor and prepends its
    path segment, so a chain of depth d resolves in ``ceil(log2 d)``
    rounds of an ordinary join. A node still pending after enough rounds
    for the longest possible chain sits on, or below, a parent cycle and
    gets nulls.

    Each round joins the state with itself, so its plan would double per
    round. Every round is therefore checkpointed in the session's
    ``spark.checkpoint.dir``, which must be set, and the loop stops after the
    first round that leaves no chain pending.
    """
    cats = categories.select("category_id", "category_name", "parent_category_id").dropDuplicates(["category_id"])
    known = cats.select(F.col("category_id").alias("parent_category_id"), F.lit(True).alias("_known"))
    state = cats.join(known, "parent_category_id", "left").select(
        F.col("category_id").alias("node"),
        F.when(F.col("_known"), F.col("parent_category_id")).alias("anc"),
        F.col("category_id").alias("top"),
        F.col("category_name").alias("seg"),
        F.lit(1).alias("dist"),
    )
    n = cats.count()
    rounds = max(1, math.ceil(math.log2(n + 1)) + 1)
    spark = categories.sparkSession
    required_checkpoint_root(spark)
    for _ in range(rounds):
        other = state.select(
            F.col("node").alias("anc"), F.col("anc").alias("a2"), F.col("top").alias("t2"), F.col("seg").alias("s2"),
            F.col("dist").alias("d2"),
        )
        moved = state.join(other, "anc", "left")
        pending = F.col("anc").isNotNull()
        state = moved.select(
            "node",
            F.when(pending, F.col("a2")).alias("anc"),
            F.when(pending, F.col("t2")).otherwise(F.col("top")).alias("top"),
            F.when(pending, F.concat_ws(" > ", F.col("s2"), F.col("seg"))).otherwise(F.col("seg")).alias("seg"),
            F.when(pending, F.col("dist") + F.col("d2")).otherwise(F.col("dist")).alias("dist"),
        )
        state = state.checkpoint()
        # A materialized round makes this check cheap: stop as soon as
        # every chain has reached its root (only cycles stay pending).
        if state.filter(F.col("anc").isNotNull()).isEmpty():
            break
    names = cats.select(F.col("category_id").alias("top"), F.col("category_name").alias("root_name"))
    resolved = F.col("anc").isNull()
    out = state.join(names, "top", "left").select(
        F.col("node").alias("category_id"),
        F.when(resolved, F.col("top")).alias("root_id"),
        F.when(resolved, F.col("root_name")).alias("root_name"),
        F.when(resolved, F.col("dist")).cast("int").alias("depth"),
        F.when(resolved, F.col("seg")).alias("path"),
    )
    return cats.select("category_id", "category_name").join(out, "category_id")


def season_of(month: F.Column) -> F.Column:
    """Season from a month number: 3-5 Spring, 6-8 Summer, 9-11 Fall, else Winter."""
    return (
        F.when(month.between(3, 5), "Spring")
        .when(month.between(6, 8), "Summer")
        .when(month.between(9, 11), "Fall")
        .otherwise("Winter")
    )


def _padded(number: F.Column, width: int) -> F.Column:
    """A number with leading zeros up to ``width`` digits; longer numbers stay whole."""
    text = number.cast("string")
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), F.lit("0"))


def listed_options(templates: DataFrame) -> DataFrame:
    """Templates whose colours and sizes name each value once; a missing or empty list means one standard variant."""
    def options(name: str, standard: str) -> F.Column:
        named = F.array_distinct(F.array_compact(name))
        return F.when(F.size(named) > 0, named).otherwise(F.array(F.lit(standard)))

    return templates.withColumns({"colors": options("colors", "Standard"), "sizes": options("sizes", "One Size")})


def expand_product_variants(templates: DataFrame, sku_base: int = 100000, first_id: int = 1) -> DataFrame:
    """One product per template x colour x size, with composed name and description and a six-digit SKU.

    ``templates`` holds ``template_id`` (int), ``product_name``,
    ``category_id``, ``supplier_id``, ``brand``, ``colors`` and ``sizes``
    (arrays of string), ``unit_cost``, ``retail_price``,
    ``wholesale_price`` and ``launch_date``. Variant ids and SKUs come from
    the template's offset in a cumulative variant count plus the colour
    and size positions, so they are unique and stable without any
    driver-side numbering. The cumulative count is a range-partitioned
    running total, so no single task ever holds every template.
    Ids start at ``first_id`` and SKUs at ``sku_base``; both get longer when
    their digits run out. ``template_id`` must be unique. Season follows the launch month.
    """
    n = F.greatest(F.coalesce(F.size("colors"), F.lit(0)), F.lit(0)) * F.greatest(
        F.coalesce(F.size("sizes"), F.lit(0)), F.lit(0)
    )
    counted = running_totals(templates.withColumn("_n", n.cast("bigint")), [F.col("template_id")], {"_end": F.col("_n")})
    base = counted.withColumn("_offset", F.col("_end") - F.col("_n"))
    v = (
        base.select("*", F.posexplode("colors").alias("_ci", "color"))
        .select("*", F.posexplode("sizes").alias("_si", "size"))
        .withColumn("_seq", F.col("_offset") + F.col("_ci") * F.size("sizes") + F.col("_si"))
    )
    month = F.month("launch_date")
    return v.select(
        F.concat(F.lit("P"), _padded(F.col("_seq") + F.lit(first_id), 7)).alias("product_id"),
        _padded(F.col("_seq") + F.lit(sku_base), 6).alias("sku"),
        F.concat_ws(" ", "brand", "product_name", "color", "size").alias("product_name"),
        F.concat_ws(" ", F.lit("The"), "product_name", F.concat(F.lit("by "), "brand"), F.lit("in"), "color",
                    F.lit("size"), "size").alias("description"),
        "category_id",
        "supplier_id",
        "brand",
        "size",
        "color",
        "unit_cost",
        "retail_price",
        "wholesale_price",
        "launch_date",
        F.lit(True).alias("is_seasonal"),
        season_of(month).alias("season"),
        F.lit(True).alias("is_active"),
        "template_id",
    )
