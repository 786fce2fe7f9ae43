"""Stock snapshots in buckets: the same reports, without a shuffle of the snapshots."""

from __future__ import annotations

import logging
import os
import uuid

import pytest

from shelfscope.operators import quality, views
from shelfscope.plans import stock_table
from shelfscope.sources.tables import load_tables


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def t(spark, data_dir, request):
    return load_tables(spark, os.path.join(data_dir, request.param))


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_status_equals_that_of_the_plain_table_without_a_shuffle(t, scratch):
    name = f"stock_{uuid.uuid4().hex}"
    days = t.inventory_raw.agg({"inventory_date": "max"}).first()[0]
    newest = t.inventory_raw.inventory_date.eqNullSafe(days)
    stock_table.append_snapshots(t.inventory_raw.filter(~newest), name, f"{scratch}/stock")
    first = stock_table.bucket_count(t.spark, name)
    for _ in range(2):  # a repeated load changes no report
        stock_table.append_snapshots(t.inventory_raw.filter(newest), name, f"{scratch}/stock")
    assert stock_table.bucket_count(t.spark, name) == first
    bucketed = stock_table.with_bucketed_stock(t, name)

    assert "Exchange" in physical_plan(views.latest_positions(t))
    assert "Exchange" not in physical_plan(views.latest_positions(bucketed))
    for view in (views.inventory_status, views.inventory_alerts):
        expected, found = view(t), view(bucketed)
        assert expected.exceptAll(found).isEmpty() and found.exceptAll(expected).isEmpty()
    assert not views.inventory_status(bucketed).isEmpty()


def test_rows_without_a_store_stay_and_an_empty_load_makes_a_table(t, scratch):
    name = f"stock_{uuid.uuid4().hex}"
    assert stock_table.append_snapshots(t.inventory_raw.limit(0), name, f"{scratch}/stock").isEmpty()
    nameless = t.inventory_raw.limit(3).selectExpr("cast(null as string) as store_id", "product_id", "inventory_date")
    assert stock_table.append_snapshots(nameless, name, f"{scratch}/stock").filter("store_id is null").count() == 3


def test_alerts_are_evaluated_once_and_logged(t, caplog):
    lazy = quality.operational_alerts(t, max_stockouts=-1, max_stores=10**6, emit_log=False)
    with caplog.at_level(logging.WARNING):
        found = quality.operational_alerts(t, max_stockouts=-1, max_stores=10**6)
    assert "LocalTableScan" in physical_plan(found) or "ExistingRDD" in physical_plan(found)
    assert found.collect() == lazy.collect()
    assert [r.getMessage().split()[2] for r in caplog.records] == ["critical_inventory:"]
