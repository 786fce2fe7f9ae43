"""Properties that hold for any data: learned models beat their baselines, sketches stay in bounds,
jobs round-trip exactly, and distributed running totals match a brute-force pass."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shelfscope.operators import analytics, views
from shelfscope.plans import jobs, storage
from shelfscope.sources.tables import load_tables

AS_OF = dt.date(2026, 6, 30)


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return load_tables(spark, os.path.join(data_dir, "sf0.01"), AS_OF)


def _abs_error(forecast, actual):
    joined = forecast.join(actual, ["store_id", "product_id", "week_start"], "left")
    return joined.agg(F.sum(F.abs(F.col("forecast_units") - F.coalesce("units", F.lit(0.0))))).first()[0]


def test_forecast_beats_naive_on_backtest(t):
    cut = t.at(AS_OF - dt.timedelta(days=28))
    history = cut.replace(sales_raw=t.sales_raw.filter(F.col("sale_date") <= F.lit(cut.as_of)))
    actual = (
        t.sales_between(cut.as_of + dt.timedelta(days=1))
        .groupBy("store_id", "product_id", F.trunc("sale_date", "week").alias("week_start"))
        .agg(F.sum("quantity").cast("double").alias("units"))
    )
    learned = _abs_error(analytics.demand_forecast(history), actual)
    naive = _abs_error(analytics.naive_forecast(history), actual)
    assert learned <= naive


def test_churn_model_beats_recency(spark, t):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    examples = analytics.churn_training_set(t)
    train, test = examples.randomSplit([0.8, 0.2], seed=7)
    model = analytics.fit_churn_model(train)
    scored = model.transform(analytics._log_features(test))
    ev = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    model_auc = ev.evaluate(scored)
    recency_auc = ev.evaluate(test.withColumn("rawPrediction", F.col("recency").cast("double")))
    assert model_auc >= recency_auc
    probs = analytics.churn_propensity(t, model=model).agg(F.min("churn_probability"), F.max("churn_probability")).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0


def test_approx_customers_within_five_percent(t):
    exact = (
        t.sales_between().filter(F.col("customer_id").isNotNull())
        .groupBy("store_id", F.trunc("sale_date", "month").alias("month"))
        .agg(F.count_distinct("customer_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    )
    rows = analytics.approx_unique_customers(t).join(exact, ["store_id", "month"]).collect()
    assert rows and all(abs(r.approx_customers - r.exact) <= 0.05 * r.exact and r.lines == r.n for r in rows)


def test_basket_percentiles_rank_bounds(t):
    baskets = t.sales_last(90).groupBy("store_id", "transaction_id").agg(F.sum("total_amount").cast("double").alias("v"))
    values = {}
    for r in baskets.collect():
        values.setdefault(r.store_id, []).append(r.v)
    for r in analytics.approx_basket_percentiles(t).collect():
        vs = sorted(values[r.store_id])
        n = len(vs)
        assert r.baskets == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and any(abs(k - q * n) <= tol + 1 for k in ranks)


def test_abc_running_share_matches_brute_force(t):
    rows = analytics.abc_analysis(t).orderBy("revenue_rank").collect()
    revenue = sorted(((float(r.revenue), r.product_id) for r in rows), key=lambda x: (-x[0], x[1]))
    total, running = sum(v for v, _ in revenue), 0.0
    for (v, pid), r in zip(revenue, rows):
        running += v
        assert r.product_id == pid and abs(r.cumulative_share - running / total) < 1e-9
    assert abs(rows[-1].cumulative_share - 1.0) < 1e-9 and rows[0].abc_class == "A"


def test_revenue_agrees_across_views(t):
    direct = t.sales_last(90).agg(F.sum("total_amount")).first()[0]
    summary = views.daily_store_summary(t).filter(F.col("sale_date") >= F.lit(AS_OF - dt.timedelta(days=90)))
    assert summary.agg(F.sum("revenue")).first()[0] == direct


def test_compact_and_backup_round_trip(spark, t, scratch):
    src = t.inventory_raw
    out = jobs.compact_table(src, scratch, "inventory", partition_by="inventory_date", target_file_bytes=100_000)
    assert out.exceptAll(src).count() == 0 and src.exceptAll(out).count() == 0
    copy = jobs.backup_table(src, f"{scratch}/backup")
    assert copy.exceptAll(src).count() == 0 and src.exceptAll(copy).count() == 0
    with pytest.raises(FileExistsError):
        jobs.backup_table(src, f"{scratch}/backup")


def test_refresh_is_repeatable_and_initial_marts_never_overwrite(spark, t, scratch):
    run = dt.datetime(2026, 6, 30, 6, 0, tzinfo=dt.timezone.utc)
    first = {r.mart_name: r.row_count for r in jobs.refresh_marts(t, scratch, run, log_run=False).collect()}
    again = {r.mart_name: r.row_count for r in jobs.refresh_marts(t, scratch, run, log_run=False).collect()}
    assert first == again and len(first) == 5
    init = {r.mart_name: r.written for r in jobs.initial_marts(t, scratch, run).collect()}
    assert init == {"daily_sales_agg_materialized": False, "inventory_alerts_materialized": False}
    assert storage.table_exists(spark, scratch, "store_performance_materialized")


def test_incremental_refresh_equals_full_rebuild(spark, t, scratch):
    cutoff = dt.datetime(2026, 6, 29, tzinfo=dt.timezone.utc)
    run = dt.datetime(2026, 6, 30, 6, 0, tzinfo=dt.timezone.utc)
    before = t.replace(sales_raw=t.sales_raw.filter(F.col("created_at") < F.lit(cutoff)))
    storage.publish(views.daily_sales_agg(before, days=90).withColumn("last_updated", F.lit(run)), scratch,
                    "daily_sales_agg_materialized", partition_by="sale_date")
    jobs.incremental_sales_refresh(t, scratch, cutoff, run).count()
    merged = storage.read_table(spark, scratch, "daily_sales_agg_materialized").drop("last_updated")
    full = views.daily_sales_agg(t, days=90)
    assert merged.exceptAll(full.select(*merged.columns)).count() == 0
    assert full.select(*merged.columns).exceptAll(merged).count() == 0


def test_load_base_tables_accounts_for_every_row(spark, data_dir, scratch):
    import datetime as _dt

    odd = os.path.join(data_dir, "odd")
    loaded_at = _dt.datetime(2026, 6, 30, 5, 0, tzinfo=_dt.timezone.utc)
    rows = {r.table_name: r for r in jobs.load_base_tables(spark, scratch, loaded_at, base=odd).collect()}
    assert set(rows) == {
        "stores", "categories", "suppliers", "products", "customers", "promotions", "sales_transactions",
        "inventory_snapshots",
    }
    for name, r in rows.items():
        source = spark.read.parquet(os.path.join(odd, f"{name}.parquet")).count()
        assert r.rows_read == source == r.rows_rejected + r.rows_written
    sales = storage.read_table(spark, scratch, "sales_transactions")
    assert sales.filter(F.col("discount_amount").isNull() | F.col("channel").isNull()).count() == 0
    assert sales.filter(F.col("sale_date").isNull()).count() == 0


def test_sequence_within_groups_splits_a_hot_group(spark):
    from pyspark.sql import Window

    from shelfscope.functions.sequences import sequence_within_groups

    # One group holds most rows, so it must span several range partitions.
    rows = [("hot", i, f"s{i % 3}") for i in range(300)] + [(f"g{i % 7}", i, f"s{i % 2}") for i in range(50)]
    df = spark.createDataFrame(rows, "grp string, ts int, store string")
    got = sequence_within_groups(df, "grp", [F.col("ts")], ["store"], partitions=6)
    # Adaptive execution would join partitions as small as these.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert got.filter(F.col("grp") == "hot").select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    w = Window.partitionBy("grp").orderBy("ts")
    want = df.withColumns({"_seq": F.row_number().over(w), "_prev_store": F.lag("store").over(w)})
    assert got.select(*want.columns).exceptAll(want).count() == 0 and got.count() == want.count()


def test_silver_sales_and_compaction_keep_every_row(spark, odd_dir, scratch):
    from shelfscope.operators import derive

    sales = load_tables(spark, odd_dir, AS_OF).sales_raw
    silver, report = jobs.clean_sales_job(sales, scratch)
    r = report.first()
    assert r.rows_read == sales.count()
    assert r.rows_read == r.dropped_no_date + r.dropped_non_positive_total + r.dropped_repeats + r.rows_written
    expected, _ = derive.clean_sales(sales)
    assert silver.select(*expected.columns).exceptAll(expected).count() == 0
    compacted = jobs.compact_table(sales, scratch, "sales_compacted", target_file_bytes=10_000)
    assert sales.filter(F.col("sale_date").isNull()).count() > 0
    assert compacted.exceptAll(sales).count() == 0 and sales.exceptAll(compacted).count() == 0


def test_staged_rows_are_gone_after_a_load(spark, scratch):
    # Made-up categories as text; the checks of a row run once, on the way into the staged table.
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def level(text):
        seen.add(1)
        return text

    raw = spark.createDataFrame([(f"C{i}", "x", str(i) if i else "no") for i in range(10)], "category_id string, category_name string, level string")
    raw = raw.select("category_id", "category_name", level.asNondeterministic()("level").alias("category_level"))
    kept, rejected = jobs.load_table(raw, "categories", scratch, dt.datetime(2026, 7, 1))
    assert (kept.count(), rejected.count(), seen.value) == (9, 1, 10)
    assert not [name for name in os.listdir(scratch) if name.startswith("_staged")]


def test_compaction_bounds_the_rows_of_a_task(spark, scratch):
    def tasks(days: int) -> int:
        rows = spark.range(4000).selectExpr(f"date'2026-01-01' + cast(id % {days} as int) as sale_date", "'S' as store_id", "id as product_id")
        out = jobs.compact_table(rows, scratch, f"sales_{days}", task_rows=100)
        assert out.exceptAll(rows).isEmpty() and out.count() == 4000
        names = [r[0] for r in out.select(F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1)).distinct().collect()]
        return len(names)

    cores = spark.sparkContext.defaultParallelism
    # Many small days are dealt to many tasks; a single day that fits one file isn't cut further.
    assert tasks(4 * cores) > 2 * cores and tasks(1) <= cores


def test_ingest_json_appends_each_file_once(spark, scratch):
    # Made-up sales lines in multi-line JSON files; one line lacks its store and one has a non-number quantity.
    import json

    def rec(tid, qty=1, store="S1"):
        r = {"transaction_id": tid, "sale_timestamp": "2026-06-29T10:00:00Z", "sale_date": "2026-06-29",
             "product_id": "P1", "sku": "000001", "quantity": qty, "unit_price": 2.5, "total_amount": 2.5}
        if store is not None:
            r["store_id"] = store
        return r

    feed, target = f"{scratch}/feed", f"{scratch}/out"
    os.makedirs(feed)
    with open(f"{feed}/a.json", "w") as f:
        json.dump([rec("T1"), rec("T2", qty=3), rec("T3", store=None)], f, indent=2)
    with open(f"{feed}/b.json", "w") as f:
        json.dump(rec("T4", qty="two"), f, indent=4)
    loaded = dt.datetime(2026, 6, 30, 6, 0)
    first = jobs.ingest_json(spark, feed, "sales_transactions", target, loaded).collect()[0]
    assert (first.files_read, first.rows_read, first.rows_rejected, first.rows_appended) == (2, 4, 2, 2)
    table = lambda: storage.read_table(spark, target, "sales_transactions")
    assert sorted((r.transaction_id, r.quantity, r.channel) for r in table().collect()) == [
        ("T1", 1, "In-Store"), ("T2", 3, "In-Store")]
    again = jobs.ingest_json(spark, feed, "sales_transactions", target, loaded).collect()[0]
    assert (again.rows_read, again.rows_appended) == (0, 0) and table().count() == 2
    with open(f"{feed}/c.json", "w") as f:
        json.dump([rec("T5", store="S2")], f, indent=2)
    third = jobs.ingest_json(spark, feed, "sales_transactions", target, loaded).collect()[0]
    assert (third.files_read, third.rows_appended) == (1, 1)
    assert sorted(r.transaction_id for r in table().collect()) == ["T1", "T2", "T5"]


def test_json_numbers_stay_exact(spark, scratch):
    # Made-up amounts, quoted and not, a cut-off file and an empty array.
    amounts = ['0.10', '"0.10"', "99999999.99", '"99999999.99"', "1234567.89", "7"]
    rows = ",\n".join(
        f'{{"transaction_id": "T{i}", "sale_timestamp": "2026-06-29T10:00:00Z", "sale_date": "2026-06-29", "store_id": "S",'
        f' "product_id": "P", "sku": "000001", "quantity": "{i}", "unit_price": {a},\n "total_amount": {a}, "more": [1]}}'
        for i, a in enumerate(amounts)
    )
    os.makedirs(f"{scratch}/feed")
    for name, text in {"a": f"\n [{rows}]", "b": '[{"transaction_id": "T', "c": "[]"}.items():
        with open(f"{scratch}/feed/{name}.json", "w") as f:
            f.write(text)
    found = jobs.ingest_json(spark, f"{scratch}/feed", "sales_transactions", f"{scratch}/out", dt.datetime(2026, 6, 30)).first()
    assert (found.files_read, found.rows_read, found.rows_rejected, found.rows_appended) == (2, 7, 1, 6)
    table = storage.read_table(spark, f"{scratch}/out", "sales_transactions").orderBy("quantity").collect()
    assert [str(r.total_amount) for r in table] == ["0.10", "0.10", "99999999.99", "99999999.99", "1234567.89", "7.00"]
    assert [r.reason for r in spark.read.parquet(f"{scratch}/out/_quarantine_json_sales_transactions").collect()] == ["file is not JSON"]
