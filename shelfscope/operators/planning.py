"""Planning reports: price elasticity, store tests of promotions, stock levels and transfers, customer cohorts."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.exprs import days_before, first_of_month, ladder, money, monday_of, month_start, pct, week_start
from shelfscope.operators import views
from shelfscope.sources.tables import Tables


def price_elasticity(t: Tables, weeks: int = 52, least_weeks: int = 8, least_spread: float = 1.05) -> DataFrame:
    """How a product's weekly units answer to its price: the slope of ln(units) against ln(price).

    Uses full weeks (Monday to Sunday) up to ``as_of``. Products sold in
    fewer than ``least_weeks`` of them, or at nearly one price, say nothing
    about prices and are left out.
    """
    end = monday_of(t.as_of + dt.timedelta(days=1)) - dt.timedelta(days=1)
    lines = t.sales_between(end - dt.timedelta(days=7 * weeks - 1), end).filter("quantity > 0 and total_amount > 0")
    weekly = lines.groupBy("product_id", week_start("sale_date").alias("week")).agg(
        F.sum("quantity").cast("double").alias("units"), F.sum("total_amount").cast("double").alias("revenue")
    ).withColumn("price", F.col("revenue") / F.col("units"))
    slope = F.regr_slope(F.ln("units"), F.ln("price"))
    out = weekly.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("weeks"), F.round(slope, 6).alias("elasticity"),
        F.min("price").alias("lowest"), F.max("price").alias("highest"),
    )
    out = out.filter((F.col("weeks") >= least_weeks) & (F.col("highest") >= least_spread * F.col("lowest")))
    response = ladder([(F.col("elasticity") <= -1, "Elastic")], "Inelastic")
    return out.select("product_id", "weeks", "elasticity", response.alias("response"))


def promotion_store_test(t: Tables, t_cut: float = 1.96) -> DataFrame:
    """Whether promotions limited to certain stores worked, judged against all other stores.

    A store's change is its mean daily revenue during the promotion less that
    of the equally long period before it. Sales are summed by store and day
    first and then meet the promotions' days, so lines are read once however
    many promotions overlap, and none from before the first period compared.
    """
    named = F.trim("applicable_stores")
    days = F.datediff("end_date", "start_date") + 1
    tests = t.promotions.filter((F.col("end_date") <= t.as_of) & (F.upper(named) != "ALL")).select(
        "promotion_id", "start_date", "end_date", days.alias("days"),
        F.transform(F.split(named, ","), lambda store: F.trim(store)).alias("chosen"),
    ).filter("days > 0")
    on_days = tests.withColumn("sale_date", F.explode(F.expr("sequence(date_sub(start_date, days), end_date)")))
    period = tests.agg(F.min(F.date_sub("start_date", F.col("days"))).alias("first"), F.max("end_date").alias("last"))
    compared = t.sales_between().filter(F.col("sale_date").between(period.select("first").scalar(), period.select("last").scalar()))
    daily = compared.groupBy("store_id", "sale_date").agg(F.sum("total_amount").alias("revenue"))
    during = F.col("sale_date") >= F.col("start_date")
    change = F.sum(F.when(during, F.col("revenue")).otherwise(-F.col("revenue"))).cast("double")
    changes = (
        daily.join(on_days, "sale_date")
        .groupBy("promotion_id", "store_id", "days", "chosen")
        .agg(change.alias("change"), F.count_if(during).alias("n_during"), F.count_if(~during).alias("n_before"))
        .filter("n_during > 0 and n_before > 0")
        .join(t.stores.select("store_id"), "store_id")
        .select(
            "promotion_id", F.array_contains("chosen", F.col("store_id")).alias("test"),
            (F.col("change") / F.col("days")).alias("change"),
        )
    )
    sides = {"test": F.when(F.col("test"), F.col("change")), "control": F.when(~F.col("test"), F.col("change"))}
    out = changes.groupBy("promotion_id").agg(
        *[f(v).alias(f"{side}_{name}") for side, v in sides.items()
          for name, f in (("stores", F.count), ("change", F.avg), ("variance", F.var_samp))]
    ).filter("test_stores >= 2 and control_stores >= 2")
    spread = F.col("test_variance") / F.col("test_stores") + F.col("control_variance") / F.col("control_stores")
    out = out.withColumn("lift", F.col("test_change") - F.col("control_change"))
    out = out.withColumn("t_value", F.try_divide("lift", F.sqrt(spread)))
    significant = F.coalesce(F.abs("t_value") >= t_cut, F.lit(False))
    return out.select(
        "promotion_id", "test_stores", "control_stores", "test_change", "control_change", "lift", "t_value",
        significant.alias("significant"),
    )


def recommended_stock_levels(t: Tables, days: int = 30, least_days: int = 7, service_factor: float = 1.645) -> DataFrame:
    """Safety stock and reorder point that demand, its variation and the supplier's lead time call for.

    The present levels stand beside them. 1.645 standard deviations keep
    95% of lead times without a stockout. Missing days are not filled in.
    """
    levels = F.max_by(F.struct("safety_stock", "reorder_point"), "inventory_date")
    demand = (
        t.inventory_between(days_before(t.as_of, days)).filter("sold_quantity is not null")
        .groupBy("store_id", "product_id")
        .agg(
            F.count(F.lit(1)).alias("n"), F.avg("sold_quantity").alias("daily_demand"),
            F.stddev_samp("sold_quantity").alias("demand_sd"), levels.alias("levels"),
        )
        .filter(F.col("n") >= least_days)
    )
    lead = t.products.select("product_id", "supplier_id").join(
        t.suppliers.filter("lead_time_days is not null").select("supplier_id", "lead_time_days"), "supplier_id"
    )
    safety = F.lit(service_factor) * F.col("demand_sd") * F.sqrt("lead_time_days")
    return demand.join(lead, "product_id").select(
        "store_id", "product_id", "lead_time_days", "daily_demand", "demand_sd", "levels.safety_stock",
        "levels.reorder_point", safety.alias("recommended_safety_stock"),
        (F.col("daily_demand") * F.col("lead_time_days") + safety).alias("recommended_reorder_point"),
    )


def stock_transfer_plan(t: Tables) -> DataFrame:
    """Which stores send how many excess units of a product to the stores that run short of it.

    Units to give, largest store surplus first, are laid along a line, and
    units needed along another. Where a store's stretch begins on either line
    a new transfer may begin, so one pass over these points finds all
    transfers; givers and takers are never paired with each other.
    """
    gap = F.col("ending_inventory") - F.col("reorder_point")
    gives = F.col("alert_type").isin("OVERSTOCK", "SLOW_MOVING")
    units = F.when(gives, gap).when(F.col("alert_type").isin("STOCKOUT", "LOW_STOCK", "REORDER_NEEDED"), -gap)
    rows = views.inventory_status(t).select("product_id", "store_id", gives.alias("gives"), units.cast("long").alias("units"))
    rows = rows.filter("units > 0")
    side = Window.partitionBy("product_id", "gives")
    in_line = side.orderBy(F.desc("units"), "store_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    points = rows.withColumns(
        {"begin": F.sum("units").over(in_line) - F.col("units"), "total": F.sum("units").over(side)}
    )
    along = Window.partitionBy("product_id").orderBy("begin", "gives")
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = Window.partitionBy("product_id")
    store = lambda giving: F.when(F.col("gives") == giving, F.col("store_id"))
    moved = F.least(F.lead("begin").over(along), F.min("total").over(every)) - F.col("begin")
    return points.select(
        "product_id",
        F.last(store(True), ignorenulls=True).over(so_far).alias("from_store_id"),
        F.last(store(False), ignorenulls=True).over(so_far).alias("to_store_id"),
        moved.alias("quantity"),
    ).filter("quantity > 0 and from_store_id is not null and to_store_id is not null")


def retention_cohorts(t: Tables) -> DataFrame:
    """Of the customers who first bought in a month, how many come back in each later month, and what they spend."""
    monthly = (
        t.sales_between().filter("customer_id is not null")
        .groupBy("customer_id", month_start("sale_date").alias("month"))
        .agg(F.sum("total_amount").alias("revenue"))
    )
    since = lambda to: (F.year(to) - F.year("cohort_month")) * 12 + F.month(to) - F.month("cohort_month")
    monthly = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    found = monthly.groupBy("cohort_month", since("month").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active"), F.sum("revenue").alias("revenue")
    )
    # One entry per month of history, so a cohort's row stays small.
    entries = F.collect_list(F.struct("months_since", F.struct("active", "revenue")))
    cohorts = found.groupBy("cohort_month").agg(F.map_from_entries(entries).alias("seen"))
    last = since(F.lit(first_of_month(t.as_of)))
    out = cohorts.withColumn("months_since", F.explode(F.sequence(F.lit(0), last)))
    here = F.try_element_at("seen", F.col("months_since"))
    size = F.try_element_at("seen", F.lit(0))["active"]
    active = F.coalesce(here["active"], F.lit(0))
    return out.select(
        "cohort_month", "months_since", size.alias("cohort_size"), active.alias("active_customers"),
        pct(active, size).alias("retention_pct"), money(F.coalesce(here["revenue"], F.lit(0))).alias("revenue"),
    )


def product_bundles(t: Tables, days: int = 90, min_count: int = 10, min_share: float = 0.001) -> DataFrame:
    """Sets of products bought together more often than chance would have it: candidates for bundles.

    A basket is the set of products of one transaction. Reported are sets of
    two or more, of any size, that at least ``min_count`` baskets and a share
    of ``min_share`` of all baskets contain in full, if their ``lift`` is above 1:
    their share divided by the product of each product's own share. Frequent
    sets are mined with parallel FP-growth, which never lists the sets of a basket.
    """
    lines = t.sales_last(days).select("transaction_id", "product_id").distinct()
    baskets = lines.groupBy("transaction_id").agg(F.collect_set("product_id").alias("items")).select("items")
    n = lines.select("transaction_id").distinct().count()
    least = max(min_count, math.ceil(round(n * min_share, 6)))
    # The miner rounds share times baskets up; half a basket less makes that exact.
    found = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(n, 1))).fit(baskets).freqItemsets
    single = found.filter("size(items) = 1").select(F.col("items")[0].alias("item"), (F.col("freq") / n).alias("own"))
    sets = found.filter("size(items) > 1").select(F.array_sort("items").alias("items"), "freq")
    chance = sets.select("items", "freq", F.explode("items").alias("item")).join(single, "item")
    out = chance.groupBy("items", "freq").agg(F.product("own").alias("chance"))
    share = F.col("freq") / F.lit(n)
    return out.select(
        F.array_join("items", "+").alias("products"), F.size("items").alias("product_count"), F.col("freq").alias("baskets"),
        share.alias("share"), (share / F.col("chance")).alias("lift"),
    ).filter("lift > 1")
