"""Physical-plan checks: no pair-generating joins, no Python evaluation, and date windows reach the scan."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from shelfscope.plans import reports

# Queries that write files or run streams are planned only when run; they are covered elsewhere.
WRITES = {
    "clean_sales", "ingest_pos_feed", "load_base_tables", "refresh_marts", "initial_marts", "compact_table",
    "backup_table", "dashboard_refresh", "register_views", "stream_pos_ingest", "stream_store_hourly_revenue",
    "stream_stock_alerts", "operational_alerts", "category_tree_paths", "churn_propensity", "abc_analysis",
    "pos_lines", "publish_marts", "apply_data_retention", "bucketed_inventory_status",
}
READS = sorted(
    n for n, f in vars(reports).items()
    if callable(f) and getattr(f, "__module__", "") == reports.__name__ and not n.startswith("_")
    and n not in WRITES and n not in {"tables", "scratch_location"}
)
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")
WINDOWED = {
    "store_performance", "product_performance", "customer_segments", "store_top_products", "headline_kpis",
    "daily_revenue_trend", "category_revenue", "pricing_analysis", "seasonal_trends", "category_affinity",
    "store_returns", "store_hourly_profile", "monthly_revenue", "today_snapshot",
}


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", READS)
def test_plan_shape(spark, data_dir, name):
    text = plan_text(getattr(reports, name)(spark, os.path.join(data_dir, "sf0.001")))
    for node in FORBIDDEN:
        assert node not in text, f"{name} plans a {node}"
    if name in WINDOWED:
        assert "GreaterThanOrEqual(sale_date" in text, f"{name} does not push its date window to the scan"


def test_sizing_conf_scales_partitions_with_input():
    from shelfscope.session import sizing_conf

    assert sizing_conf(1 << 30)["spark.sql.shuffle.partitions"] == "200"
    ten_tb = sizing_conf(10 << 40)
    assert ten_tb["spark.sql.shuffle.partitions"] == str((10 << 40) // (256 << 20))
    assert ten_tb["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == ten_tb["spark.sql.shuffle.partitions"]
    assert sizing_conf(100 << 40)["spark.sql.shuffle.partitions"] == str((100 << 40) // (256 << 20))


@pytest.mark.parametrize("name", ["inventory_status", "inventory_alerts", "alert_counters", "replenishment_plan"])
def test_inventory_scans_read_only_needed_columns(spark, data_dir, name):
    # Snapshots are de-duplicated on their key, so columns no step uses never leave the scan.
    text = plan_text(getattr(reports, name)(spark, os.path.join(data_dir, "sf0.001")))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema:") and "inventory_date" in line]
    assert schemas and all("shrinkage" not in s and "transferred_in" not in s for s in schemas), schemas


def test_sizing_conf_bounds_broadcasts():
    from shelfscope.session import sizing_conf

    conf = sizing_conf(10 << 40, broadcast_bytes=256 << 20)
    assert conf["spark.sql.autoBroadcastJoinThreshold"] == str(64 << 20)
    assert conf["spark.sql.adaptive.autoBroadcastJoinThreshold"] == str(256 << 20)


def test_promotion_test_drops_other_days_before_the_first_shuffle(spark, data_dir):
    text = plan_text(reports.promotion_store_test(spark, os.path.join(data_dir, "sf0.001"))).split("\n\n")
    read = next(i for i, part in enumerate(text) if "Scan parquet" in part and "total_amount" in part)
    shuffled = next(i for i, part in enumerate(text) if i > read and "Exchange" in part)
    assert any("Filter" in part and "ubquery" in part and "sale_date" in part for part in text[read:shuffled])
