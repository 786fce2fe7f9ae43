"""Jobs that look after stored tables: retention, catalog tables, health and partial refreshes."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from shelfscope.operators import quality
from shelfscope.plans import jobs, retention, storage
from shelfscope.sources.tables import load_tables

AS_OF = dt.date(2026, 6, 30)
RUN = dt.datetime(2026, 6, 30, 6, 0, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return load_tables(spark, os.path.join(data_dir, "odd"), AS_OF)


def test_retention_moves_expired_rows_once(spark, t, scratch):
    live = {"sales_transactions": t.sales_raw, "pos_events": t.pos_events}
    report = {r.table_name: r for r in retention.apply_data_retention(live, scratch, AS_OF).collect()}
    sales = report["sales_transactions"]
    assert sales.rows_before == t.sales_raw.count() == sales.rows_kept + sales.rows_archived
    assert sales.rows_archived > 0 and sales.oldest_kept == AS_OF - dt.timedelta(days=90)
    left = storage.read_table(spark, scratch, "sales_transactions").select(*t.sales_raw.columns)
    both = left.unionByName(retention.archived_rows(spark, scratch, "sales_transactions"))
    assert both.exceptAll(t.sales_raw).isEmpty() and t.sales_raw.exceptAll(both).isEmpty()

    # A job that stopped before it made its version current left this folder: nobody reads it.
    t.sales_raw.limit(5).write.parquet(f"{scratch}/sales_transactions_archive/v=stopped")
    again = retention.apply_data_retention({"sales_transactions": left}, scratch, AS_OF).first()
    assert (again.rows_archived, again.rows_kept) == (0, sales.rows_kept)
    assert retention.archived_rows(spark, scratch, "sales_transactions").count() == sales.rows_archived


def test_marts_are_catalog_tables_that_a_new_run_replaces(spark, t, scratch):
    database = "marts_" + os.path.basename(scratch).replace("-", "_").lower()
    first = {r.mart_name: r.row_count for r in jobs.publish_marts(t, scratch, RUN, database).collect()}
    assert set(first) == set(jobs.MART_NAMES.values())
    fewer = t.replace(stores=t.stores.filter("region = 'North'"))
    second = {r.mart_name: r.row_count for r in jobs.publish_marts(fewer, scratch, RUN, database).collect()}
    name = "store_performance_materialized"
    assert second[name] < first[name]
    assert spark.sql(f"SELECT count(*) AS n FROM {database}.{name}").first().n == second[name]


def test_health_reports_a_missing_table(t):
    rows = {r.name: r for r in quality.table_health(t.replace(customers=None, promotions=None)).collect()}
    assert rows["customers"].rows is None and rows["customers"].status == "FAIL"
    assert rows["customer_segments"].rows is None and rows["promotions"].status == "OK"
    assert rows["stores"].rows > 0 and not rows["stores"].overall_ok


def test_partial_refresh_still_checks_its_marts(spark, t, scratch):
    jobs.refresh_marts(t, scratch, RUN, only=["daily_sales_agg"]).collect()
    summary = json.loads(spark.read.parquet(f"{scratch}/pipeline_run_log").first().summary_json)
    assert summary["daily_sales_rows"] > 0 and summary["latest_sale_date"] == "2026-06-30"
