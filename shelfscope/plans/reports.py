"""Ready-to-run entry points: each loads the tables under a folder and runs one report or job.

Every function takes ``(spark, path)`` where ``path`` is a folder holding
one Parquet dataset per table (``stores.parquet``, ``sales_transactions.parquet``
and so on), and uses the report's default arguments for the reporting
date ``DEFAULT_AS_OF``. Jobs that write (loads, marts, compaction,
backups, streams) write under a fresh folder inside the session's
``spark.checkpoint.dir``, the shared location a cluster names for such
output, and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators import analytics as A
from shelfscope.operators import dashboard as D
from shelfscope.operators import derive, policies, quality, views
from shelfscope.operators import executive as E
from shelfscope.operators import merchandising as M
from shelfscope.operators import store as S
from shelfscope.operators import supply as C
from shelfscope.operators import planning as P
from shelfscope.plans import access, jobs, retention, stock_table
from shelfscope.sources import pos_feed
from shelfscope.session import checkpoint_root
from shelfscope.streaming import pos_stream
from shelfscope.sources.tables import DEFAULT_AS_OF, Tables, load_tables

RUN_TIME = dt.datetime(DEFAULT_AS_OF.year, DEFAULT_AS_OF.month, DEFAULT_AS_OF.day, 6, 0, tzinfo=dt.timezone.utc)


def tables(spark: SparkSession, path: str) -> Tables:
    return load_tables(spark, path, DEFAULT_AS_OF)


def scratch_location(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the session's ``spark.checkpoint.dir`` for one job's output."""
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output")
    return f"{root.rstrip('/')}/shelfscope-{label}-{uuid.uuid4().hex}"


# ------------------------------------------------------------------- views
def daily_sales_agg(spark, path):
    return views.daily_sales_agg(tables(spark, path))


def store_performance(spark, path):
    return views.store_performance(tables(spark, path))


def inventory_status(spark, path):
    return views.inventory_status(tables(spark, path))


def inventory_alerts(spark, path):
    return views.inventory_alerts(tables(spark, path))


def customer_segments(spark, path):
    return views.customer_segments(tables(spark, path))


def product_performance(spark, path):
    return views.product_performance(tables(spark, path))


def promotional_performance(spark, path):
    return views.promotional_performance(tables(spark, path))


def store_comparison_metrics(spark, path):
    return views.store_comparison_metrics(tables(spark, path))


def daily_store_summary(spark, path):
    return views.daily_store_summary(tables(spark, path))


def customer_lifetime_value(spark, path):
    return views.customer_lifetime_value(tables(spark, path))


# ------------------------------------------------------------ store reports
def store_sales_vs_target(spark, path):
    return S.store_sales_vs_target(tables(spark, path))


def store_hourly_profile(spark, path):
    return S.store_hourly_profile(tables(spark, path))


def store_top_products(spark, path):
    return S.store_top_products(tables(spark, path))


def store_critical_inventory(spark, path):
    return S.store_critical_inventory(tables(spark, path))


def store_traffic_conversion(spark, path):
    return S.store_traffic_conversion(tables(spark, path))


def store_returns(spark, path):
    return S.store_returns(tables(spark, path))


def store_loyalty_breakdown(spark, path):
    return S.store_loyalty_breakdown(tables(spark, path))


def store_category_performance(spark, path):
    return S.store_category_performance(tables(spark, path))


def store_weekly_trend(spark, path):
    return S.store_weekly_trend(tables(spark, path))


def store_promotions(spark, path):
    return S.store_promotions(tables(spark, path))


# ---------------------------------------------------- merchandising reports
def category_overview(spark, path):
    return M.category_overview(tables(spark, path))


def product_ranking(spark, path):
    return M.product_ranking(tables(spark, path))


def seasonal_trends(spark, path):
    return M.seasonal_trends(tables(spark, path))


def pricing_analysis(spark, path):
    return M.pricing_analysis(tables(spark, path))


def promotion_effectiveness(spark, path):
    return M.promotion_effectiveness(tables(spark, path))


def new_product_launches(spark, path):
    return M.new_product_launches(tables(spark, path))


def price_positioning(spark, path):
    return M.price_positioning(tables(spark, path))


def category_inventory_turnover(spark, path):
    return M.category_inventory_turnover(tables(spark, path))


def category_affinity(spark, path):
    return M.category_affinity(tables(spark, path))


def markdown_candidates(spark, path):
    return M.markdown_candidates(tables(spark, path))


# ----------------------------------------------------- supply-chain reports
def inventory_health(spark, path):
    return C.inventory_health(tables(spark, path))


def supplier_scorecard(spark, path):
    return C.supplier_scorecard(tables(spark, path))


def stockout_impact(spark, path):
    return C.stockout_impact(tables(spark, path))


def forecast_accuracy(spark, path):
    return C.forecast_accuracy(tables(spark, path))


def replenishment_plan(spark, path):
    return C.replenishment_plan(tables(spark, path))


def product_inventory_turns(spark, path):
    return C.product_inventory_turns(tables(spark, path))


def supply_risk(spark, path):
    return C.supply_risk(tables(spark, path))


def logistics_metrics(spark, path):
    return C.logistics_metrics(tables(spark, path))


def supply_cost_analysis(spark, path):
    return C.supply_cost_analysis(tables(spark, path))


def supply_chain_kpis(spark, path):
    return C.supply_chain_kpis(tables(spark, path))


def regional_stockout_impact(spark, path):
    return C.regional_stockout_impact(tables(spark, path))


# -------------------------------------------------------- executive reports
def executive_kpis(spark, path):
    return E.executive_kpis(tables(spark, path))


def revenue_trend_yoy(spark, path):
    return E.revenue_trend_yoy(tables(spark, path))


def regional_performance(spark, path):
    return E.regional_performance(tables(spark, path))


def category_mix(spark, path):
    return E.category_mix(tables(spark, path))


def customer_segment_summary(spark, path):
    return E.customer_segment_summary(tables(spark, path))


def operational_efficiency(spark, path):
    return E.operational_efficiency(tables(spark, path))


def promotion_roi_by_type(spark, path):
    return E.promotion_roi_by_type(tables(spark, path))


def exception_report(spark, path):
    return E.exception_report(tables(spark, path))


def market_share(spark, path):
    return E.market_share(tables(spark, path))


def business_scorecard(spark, path):
    return E.business_scorecard(tables(spark, path))


# -------------------------------------------------------- dashboard datasets
def today_snapshot(spark, path):
    return D.today_snapshot(tables(spark, path))


def target_attainment(spark, path):
    return D.target_attainment(tables(spark, path))


def today_vs_target_by_store(spark, path):
    return D.today_vs_target_by_store(tables(spark, path))


def daily_revenue_trend(spark, path):
    return D.daily_revenue_trend(tables(spark, path))


def hourly_sales_today(spark, path):
    return D.hourly_sales_today(tables(spark, path))


def top_products(spark, path):
    return D.top_products(tables(spark, path))


def alert_counters(spark, path):
    return D.alert_counters(tables(spark, path))


def alert_distribution(spark, path):
    return D.alert_distribution(tables(spark, path))


def urgent_alerts(spark, path):
    return D.urgent_alerts(tables(spark, path))


def quick_reorder_list(spark, path):
    return D.quick_reorder_list(tables(spark, path))


def slow_moving_stock(spark, path):
    return D.slow_moving_stock(tables(spark, path))


def category_days_on_hand(spark, path):
    return D.category_days_on_hand(tables(spark, path))


def category_revenue(spark, path):
    return D.category_revenue(tables(spark, path))


def product_matrix(spark, path):
    return D.product_matrix(tables(spark, path))


def slow_moving_products(spark, path):
    return D.slow_moving_products(tables(spark, path))


def price_vs_volume(spark, path):
    return D.price_vs_volume(tables(spark, path))


def promotion_leaderboard(spark, path):
    return D.promotion_leaderboard(tables(spark, path))


def supplier_directory(spark, path):
    return D.supplier_directory(tables(spark, path))


def headline_kpis(spark, path):
    return D.headline_kpis(tables(spark, path))


def region_attainment(spark, path):
    return D.region_attainment(tables(spark, path))


def top_stores(spark, path):
    return D.top_stores(tables(spark, path))


def monthly_revenue(spark, path):
    return D.monthly_revenue(tables(spark, path))


def segment_distribution(spark, path):
    return D.segment_distribution(tables(spark, path))


def store_directory(spark, path):
    return D.store_directory(tables(spark, path))


# ------------------------------------------------- quality and policies
def key_checks(spark, path):
    return quality.key_checks(tables(spark, path))


def sales_profile(spark, path):
    return quality.sales_profile(tables(spark, path))


def mart_quality_checks(spark, path):
    return quality.mart_quality_checks(quality.core_marts(tables(spark, path)))


def table_health(spark, path):
    return quality.table_health(load_tables(spark, path, DEFAULT_AS_OF, partial=True))


def operational_alerts(spark, path):
    return quality.operational_alerts(tables(spark, path))


def filter_rows_by_store(spark, path):
    """Rows visible to the first store manager (by name) in the access table."""
    t = tables(spark, path)
    manager = t.store_access.agg(F.min("user_name")).scalar()
    return policies.filter_rows_by_store(t.sales_raw, t.store_access, manager, ["store_managers"])


def mask_pii(spark, path):
    """The customer extract as an analyst sees it."""
    return policies.mask_pii(tables(spark, path).customers, ["analysts"])


GUARDED_REVENUE = """
    SELECT s.store_id, c.email, count(*) AS lines, CAST(sum(s.total_amount) AS DECIMAL(20,2)) AS revenue
    FROM sales s LEFT JOIN customers c ON s.customer_id = c.customer_id
    GROUP BY s.store_id, c.email
"""


def guarded_tables(spark, path):
    """What one and the same SQL shows to a store manager, an executive and a guest, each in their own session."""
    manager = tables(spark, path).store_access.agg(F.min("user_name")).first()[0] or ""
    readers = {
        "manager": (manager, ["store_managers", "analysts"]),
        "executive": ("executive", ["executives", "customer_service"]),
        "guest": ("guest", []),
    }
    out = None
    for reader, (user, groups) in readers.items():
        session = access.guard_session(tables(spark.newSession(), path), user, groups)
        seen = session.sql(GUARDED_REVENUE).select(F.lit(reader).alias("reader"), "*")
        out = seen if out is None else out.unionByName(seen)
    return out


# ------------------------------------------------------------- derivations
def price_sale_lines(spark, path):
    t = tables(spark, path)
    return derive.price_sale_lines(t.sales_raw, t.products, t.promotions)


def inventory_ledger(spark, path):
    return derive.inventory_ledger(tables(spark, path).inventory_raw)


def category_tree_paths(spark, path):
    return derive.category_tree_paths(tables(spark, path).categories)


# -------------------------------------------------------------------- jobs
def clean_sales(spark, path):
    """Silver sales written under a scratch folder and read back."""
    written, _ = jobs.clean_sales_job(tables(spark, path).sales_raw, scratch_location(spark, "silver"))
    return written


def ingest_pos_feed(spark, path):
    t = tables(spark, path)
    return jobs.ingest_pos_feed(t.pos_events, scratch_location(spark, "pos"))


def reprocess_quarantine(spark, path):
    """Events of the point-of-sale feed that lack their product, recovered by SKU after the feed was ingested."""
    t, target = tables(spark, path), scratch_location(spark, "pos")
    jobs.ingest_pos_feed(t.pos_events, target)
    return jobs.reprocess_quarantine(spark, t.products, target)


def consistency_checks(spark, path):
    """Whether the base tables agree with each other; the results are also logged for audit."""
    return jobs.log_checks(quality.consistency_checks(tables(spark, path)), scratch_location(spark, "checks"), RUN_TIME)


def customer_erasure(spark, path):
    """Customers with their sales lines after the ``erasure_requests`` were carried out; both tables are written anew.

    Pseudonyms are salted with a random value that is not kept, so nobody can work them out again from the ids.
    """
    t = tables(spark, path)
    requests = spark.read.parquet(f"{path}/erasure_requests.parquet")
    target = scratch_location(spark, "erasure")
    return jobs.erase_customers(t.customers, t.sales_raw, requests, secrets.token_hex(16), target)


def expand_product_variants(spark, path):
    """The ``product_templates`` as products in every colour and size, numbered after the products there are."""
    templates = spark.read.parquet(f"{path}/product_templates.parquet").withColumnRenamed("template_name", "product_name")
    number = F.regexp_extract("product_id", r"(\d+)$", 1).try_cast("bigint")
    last = tables(spark, path).products.agg(
        F.coalesce(F.max(number), F.lit(0)).alias("id"), F.coalesce(F.max(F.col("sku").try_cast("bigint")), F.lit(99_999)).alias("sku")
    ).first()
    return derive.expand_product_variants(derive.listed_options(templates), sku_base=last.sku + 1, first_id=last.id + 1)


def load_base_tables(spark, path):
    return jobs.load_base_tables(spark, scratch_location(spark, "base"), RUN_TIME, base=path)


def refresh_marts(spark, path):
    return jobs.refresh_marts(tables(spark, path), scratch_location(spark, "marts"), RUN_TIME)


def publish_marts(spark, path):
    """The nightly marts as tables of a new catalog database, so that runs don't meet."""
    target = scratch_location(spark, "catalog")
    return jobs.publish_marts(tables(spark, path), target, RUN_TIME, f"retail_marts_{target[-8:]}")


def bucketed_inventory_status(spark, path):
    """The stock status of every store and product, from snapshots stored in buckets by both."""
    t, target = tables(spark, path), scratch_location(spark, "stock")
    name = f"inventory_snapshots_{target[-8:]}"
    stock_table.append_snapshots(t.inventory_raw, name, target)
    return views.inventory_status(stock_table.with_bucketed_stock(t, name))


def apply_data_retention(spark, path):
    t = tables(spark, path)
    live = {"sales_transactions": t.sales_raw, "inventory_snapshots": t.inventory_raw, "pos_events": t.pos_events}
    return retention.apply_data_retention(live, scratch_location(spark, "retention"), DEFAULT_AS_OF)


def initial_marts(spark, path):
    return jobs.initial_marts(tables(spark, path), scratch_location(spark, "marts"), RUN_TIME)


def compact_table(spark, path):
    t = tables(spark, path)
    return jobs.compact_table(t.sales_raw, scratch_location(spark, "compact"), "sales_transactions")


def backup_table(spark, path):
    t = tables(spark, path)
    return jobs.backup_table(t.inventory_raw, scratch_location(spark, "backup") + "/inventory_snapshots")


def register_views(spark, path):
    return jobs.register_views(tables(spark, path))


def dashboard_refresh(spark, path):
    return jobs.dashboard_refresh(tables(spark, path), scratch_location(spark, "dashboards"))


def pos_lines(spark, path) -> DataFrame:
    """The point-of-sale feed as clean sales lines (batch)."""
    return pos_feed.pos_sales_lines(tables(spark, path).pos_events)


# ---------------------------------------------------------------- planning
def product_bundles(spark, path):
    return P.product_bundles(tables(spark, path))


def price_elasticity(spark, path):
    return P.price_elasticity(tables(spark, path))


def promotion_store_test(spark, path):
    return P.promotion_store_test(tables(spark, path))


def recommended_stock_levels(spark, path):
    return P.recommended_stock_levels(tables(spark, path))


def stock_transfer_plan(spark, path):
    return P.stock_transfer_plan(tables(spark, path))


def retention_cohorts(spark, path):
    return P.retention_cohorts(tables(spark, path))


# --------------------------------------------------------------- analytics
def abc_analysis(spark, path):
    return A.abc_analysis(tables(spark, path))


def approx_unique_customers(spark, path):
    return A.approx_unique_customers(tables(spark, path))


def approx_basket_percentiles(spark, path):
    return A.approx_basket_percentiles(tables(spark, path))


def demand_forecast(spark, path):
    return A.demand_forecast(tables(spark, path))


def churn_propensity(spark, path):
    return A.churn_propensity(tables(spark, path))


def sales_anomalies(spark, path):
    return A.sales_anomalies(tables(spark, path))


def customer_journey(spark, path):
    return A.customer_journey(tables(spark, path))


# --------------------------------------------------------------- streaming
def _run_stream(spark, path, table, job, label):
    target = scratch_location(spark, label)
    query = job(spark, f"{path}/{table}.parquet", target, f"{target}/_checkpoint")
    query.awaitTermination()
    return target


def stream_pos_ingest(spark, path):
    """Runs the ingest stream over the whole feed, then returns the lines it wrote."""
    return pos_stream.ingested_lines(spark, _run_stream(spark, path, "pos_events", pos_stream.stream_pos_ingest, "pos-stream"))


def stream_store_hourly_revenue(spark, path):
    target = _run_stream(spark, path, "pos_events", pos_stream.stream_store_hourly_revenue, "hourly-stream")
    return pos_stream.store_hourly_revenue(spark, target)


def stream_stock_alerts(spark, path):
    target = _run_stream(spark, path, "inventory_snapshots", pos_stream.stream_stock_alerts, "alerts-stream")
    return pos_stream.current_stock_alerts(spark, target)
