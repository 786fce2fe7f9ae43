"""Streaming jobs: a stop and restart from the checkpoint neither loses nor repeats a row."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfscope.functions.exprs import stock_alert
from shelfscope.plans import jobs
from shelfscope.sources.schemas import SCHEMAS
from shelfscope.streaming import pos_stream


def _write_chunks(df, order_col, folder, chunks):
    """Write ``df`` as ``chunks`` files in ``order_col`` order, one write per chunk so files arrive in order."""
    ranked = df.withColumn("_bucket", F.ntile(chunks).over(Window.orderBy(order_col)))
    for i in range(1, chunks + 1):
        ranked.filter(F.col("_bucket") == i).drop("_bucket").coalesce(1).write.mode("append").parquet(folder)


def _run_in_two_phases(spark, source_df, order_col, job, scratch, chunks=4):
    first = f"{scratch}/src1"
    _write_chunks(source_df, order_col, first, chunks)
    target, checkpoint = f"{scratch}/out", f"{scratch}/ckpt"
    src = f"{scratch}/src"
    os.makedirs(src, exist_ok=True)
    files = sorted(f for f in os.listdir(first) if f.endswith(".parquet"))
    files.sort(key=lambda f: os.path.getmtime(os.path.join(first, f)))
    half = len(files) // 2
    for f in files[:half]:
        os.link(os.path.join(first, f), os.path.join(src, f))
    job(spark, src, target, checkpoint, files_per_batch=1).awaitTermination()
    for f in files[half:]:
        os.link(os.path.join(first, f), os.path.join(src, f))
    job(spark, src, target, checkpoint, files_per_batch=1).awaitTermination()
    return target


def test_hourly_revenue_forgets_closed_hours(spark, scratch):
    # Made-up events in four files: a redelivery, a late line that counts, one too late to, and two transactions of one hour.
    def event(event_id, received, sold, transaction="E1"):
        sale = {"transaction_id": transaction, "sale_timestamp": sold, "store_id": "S", "product_id": "P", "sku": "1",
                "quantity": 1, "unit_price": 1.1, "total_amount": 1.19}
        return event_id, dt.datetime.fromisoformat(received), "till", json.dumps(sale)

    batches = [
        [event(1, "2026-06-01T10:30", "2026-06-01T10:10:00Z"), event(2, "2026-06-01T10:31", "2026-06-01T12:10:00+02:00", "E2")],
        [event(1, "2026-06-01T11:00", "2026-06-01T10:10:00Z"), event(3, "2026-06-05T09:00", "2026-06-05T09:00:00Z")],
        [event(4, "2026-06-05T09:10", "2026-06-01T10:59:00Z"), event(5, "2026-06-09T09:10", "2026-06-09T09:10:00Z")],
        [event(6, "2026-06-09T09:20", "2026-06-01T10:20:00Z")],
    ]
    source = f"{scratch}/feed"

    def caught_up():
        pos_stream.stream_store_hourly_revenue(spark, source, f"{scratch}/out", f"{scratch}/progress", 1).awaitTermination()

    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMAS["pos_events"]).coalesce(1).write.mode("append").parquet(source)
        if i:  # the first run takes two batches, the others start again from the checkpoint
            caught_up()
    found = pos_stream.store_hourly_revenue(spark, f"{scratch}/out").orderBy("window_start").collect()
    assert [(r.window_start.day, r.window_start.hour, str(r.revenue), r.lines, r.transactions) for r in found] == [
        (1, 10, "3.57", 3, 2), (5, 9, "1.19", 1, 1), (9, 9, "1.19", 1, 1)]


def test_hourly_revenue_deletes_the_state_of_closed_days(spark, scratch):
    # Made-up events, one a day for a week.
    rows = []
    for day in range(1, 8):
        at = dt.datetime(2026, 6, day, 10)
        sale = {"transaction_id": "E", "sale_timestamp": at.isoformat(), "store_id": "S", "product_id": "P", "sku": "1",
                "quantity": 1, "unit_price": 1, "total_amount": 1}
        rows.append((day, at, "till", json.dumps(sale)))
    _write_chunks(spark.createDataFrame(rows, SCHEMAS["pos_events"]), "received_at", f"{scratch}/feed", 7)
    pos_stream.stream_store_hourly_revenue(spark, f"{scratch}/feed", f"{scratch}/out", f"{scratch}/progress", 1).awaitTermination()
    assert pos_stream.store_hourly_revenue(spark, f"{scratch}/out").count() == 7
    kept = {f for f in os.listdir(f"{scratch}/out/state") if f.startswith("sale_day") and os.listdir(f"{scratch}/out/state/{f}")}
    assert kept == {f"sale_day=2026-06-0{day}" for day in range(3, 8)}


def test_stock_alerts_restart_keep_newest_row(spark, odd_dir, scratch):
    inv = spark.read.parquet(os.path.join(odd_dir, "inventory_snapshots.parquet"))
    target = _run_in_two_phases(spark, inv, "created_at", pos_stream.stream_stock_alerts, scratch)
    got = pos_stream.current_stock_alerts(spark, target)
    newest = inv.groupBy("store_id", "product_id").agg(F.max("inventory_date").alias("inventory_date"))
    assert got.count() == newest.count() > 0
    assert got.select("store_id", "product_id", "inventory_date").exceptAll(newest).count() == 0
    changes = spark.read.parquet(f"{target}/alert_changes")
    assert changes.count() >= got.count()
    w = Window.partitionBy("store_id", "product_id").orderBy(F.col("inventory_date").desc())
    latest = inv.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    alert, prio = stock_alert(
        F.col("stockout_flag"), F.col("ending_inventory"), F.col("safety_stock"), F.col("reorder_point"),
        F.col("overstock_flag"), F.col("days_on_hand"),
    )
    want = latest.select(*got.columns[:4], alert.alias("alert_type"), prio.alias("priority"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # A pair's first upsert and every later change of its alert type are logged once each.
    firsts = changes.filter(F.col("previous_alert_type").isNull()).dropDuplicates(["store_id", "product_id"])
    assert firsts.count() == got.count()


def test_keep_newest_ignores_older_and_repeated_rows():
    # Made-up snapshot rows for one store-product, fed straight to the per-pair state function.
    import datetime as dt

    import pandas as pd

    class Held:
        def __init__(self):
            self.value = None

        @property
        def exists(self):
            return self.value is not None

        @property
        def get(self):
            return self.value

        def update(self, value):
            self.value = value

    def chunk(*rows):
        return pd.DataFrame(rows, columns=["store_id", "product_id", "inventory_date", "ending_inventory", "alert_type", "priority"])

    d = dt.date
    state, key = Held(), ("S1", "P1")
    first = list(pos_stream._keep_newest(key, iter([
        chunk(("S1", "P1", d(2026, 6, 1), 5, "LOW_STOCK", "HIGH")),
        chunk(("S1", "P1", d(2026, 6, 3), None, "NORMAL", "NONE"), ("S1", "P1", d(2026, 6, 2), 9, "NORMAL", "NONE")),
    ]), state))
    assert len(first) == 1 and first[0]["inventory_date"][0] == d(2026, 6, 3)
    assert pd.isna(first[0]["ending_inventory"][0]) and first[0]["previous_alert_type"][0] is None
    assert list(pos_stream._keep_newest(key, iter([chunk(("S1", "P1", d(2026, 6, 2), 1, "STOCKOUT", "CRITICAL"))]), state)) == []
    assert list(pos_stream._keep_newest(key, iter([chunk(("S1", "P1", d(2026, 6, 3), None, "NORMAL", "NONE"))]), state)) == []
    later = list(pos_stream._keep_newest(key, iter([chunk(("S1", "P1", d(2026, 6, 4), 0, "STOCKOUT", "CRITICAL"))]), state))
    assert later[0]["previous_alert_type"][0] == "NORMAL" and later[0]["alert_type"][0] == "STOCKOUT"
    assert state.get[0] == d(2026, 6, 4) and state.get[1] == 0


def test_replayed_alert_changes_count_once(spark, scratch):
    change = spark.createDataFrame([("S1", "P1", "LOW_STOCK")], "store_id string, product_id string, alert_type string")
    for _ in range(2):
        pos_stream._append(change, f"{scratch}/alert_changes", 7)
    assert pos_stream.stock_alert_changes(spark, scratch).collect() == change.collect()
