"""Jobs for audit and recovery: run log, clean-up of versions, backups, restores, quarantine, guarded tables."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import os
import re
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shelfscope.functions.exprs import days_before
from shelfscope.operators import planning, quality
from shelfscope.plans import access, jobs, maintenance, storage
from shelfscope.sources.tables import load_tables

AS_OF = dt.date(2026, 6, 30)
RUN = dt.datetime(2026, 6, 30, 6, 0, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return load_tables(spark, os.path.join(data_dir, "odd"), AS_OF)


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_marts_equal_their_views_and_every_run_is_logged(spark, t, scratch):
    with pytest.raises(FileNotFoundError, match="sales_transactions"):
        jobs.refresh_marts(t.replace(sales_raw=None), scratch, RUN, execution_id="a")
    report = {r.mart_name: r.row_count for r in jobs.refresh_marts(t, scratch, RUN, execution_id="b").collect()}
    checks = {}
    for name, view in quality.core_marts(t).items():
        mart = storage.read_table(spark, scratch, jobs.MART_NAMES[name]).drop("last_updated")
        # Means may differ in their last digits, since sums of doubles depend on the order of rows.
        alike = [F.round(c, 6).alias(c) if kind == "double" else c for c, kind in view.dtypes]
        assert same_rows(mart.select(*alike), view.select(*alike)), name
        assert report[jobs.MART_NAMES[name]] == mart.count()
    for r in quality.mart_quality_checks(quality.core_marts(t)).collect():
        checks[r.check_name] = str(r.value_date) if r.value_date else r.value
    failed, done = jobs.run_log(spark, scratch).orderBy("execution_id").collect()
    assert (failed.status, failed.records_processed) == ("FAILED", 0) and "sales_transactions" in failed.error_message
    assert (done.status, done.records_processed, done.error_message) == ("SUCCESS", sum(report.values()), None)
    assert json.loads(done.summary_json) == checks
    assert failed.start_time <= failed.end_time <= done.start_time <= done.end_time
    # The sales lines that the marts were built from don't stay.
    staged = storage.current_path(spark, scratch, "_mart_sales")
    assert staged and not storage.exists(spark, staged)


def test_vacuum_keeps_what_was_replaced_lately(spark, scratch):
    day = dt.timedelta(days=1)
    for n, ago in enumerate((20, 9, 7, 0), 1):
        storage.publish(spark.range(n), scratch, "mart", since=RUN - ago * day)
    for _ in range(2):
        left = maintenance.vacuum(spark, scratch, ["mart"], RUN).orderBy("last_updated").collect()
        assert [(r.row_count, r.is_current) for r in left] == [(2, False), (3, False), (4, True)]
    assert len(os.listdir(f"{scratch}/mart")) == 4  # three versions and the pointers
    # What another process wrote is never deleted.
    storage._WRITTEN.clear()
    assert maintenance.vacuum(spark, scratch, ["mart"], RUN + 30 * day).count() == 3


def test_a_changed_copy_is_refused(spark, scratch):
    rows = [(1, "a", None), (1, "a", None), (2, None, "a"), (3, "", "b")]
    df = spark.createDataFrame(rows, "n int, a string, b string")

    def print_of(data):
        frame = spark.createDataFrame(data, df.schema)
        return frame.agg(*[v.alias(k) for k, v in storage.fingerprint(frame).items()]).first()

    assert print_of(rows) == print_of(rows[::-1])
    for other in (rows[1:], [*rows, rows[0]], [(1, None, "a"), *rows[1:]], [(1, "a", ""), *rows[1:]], [*rows[:3], (3, "", "c")]):
        assert print_of(other) != print_of(rows)
    assert same_rows(jobs.backup_table(df, f"{scratch}/copy"), df)


def test_restore_brings_back_lost_and_changed_lines(spark, t, scratch):
    cut, sales = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc), t.sales_raw
    older = F.coalesce(F.col("created_at") < F.lit(cut).cast("timestamp"), F.lit(True))
    backup = jobs.backup_table(sales.filter(older), f"{scratch}/backup")
    damaged = sales.filter(~older | (F.col("quantity") != 1)).withColumn("sku", F.when(~older, F.col("sku")))
    storage.publish(damaged, scratch, "sales_transactions", partition_by="sale_date")
    restored = jobs.restore_table(backup, scratch, "sales_transactions", cut)
    assert restored.columns == sales.columns and same_rows(restored, sales)
    assert same_rows(storage.read_table(spark, scratch, "sales_transactions").select(*sales.columns), sales)


def test_guarded_sessions(spark, data_dir):
    def session(user, *groups):
        tables = load_tables(spark.newSession(), os.path.join(data_dir, "odd"), AS_OF)
        return access.guard_session(tables, user, groups)

    plain = load_tables(spark, os.path.join(data_dir, "odd"), AS_OF)
    user, store = plain.store_access.orderBy("user_name", "store_id").first()[:2]
    manager, chief = session(user, "store_managers", "analysts"), session("x", "executives", "customer_service")
    ask = lambda s, sql: s.sql(sql).first()[0]
    own = plain.store_access.filter(F.col("user_name") == user).select("store_id").distinct()
    assert ask(manager, "SELECT count(*) FROM sales") == plain.sales_raw.join(own, "store_id", "left_semi").count() > 0
    assert ask(manager, "SELECT count(*) FROM sales WHERE NOT store_access_filter(store_id)") == 0
    assert ask(manager, f"SELECT store_access_filter('{store}')") and not ask(manager, "SELECT store_access_filter('none')")
    assert ask(manager, "SELECT mask_pii('someone@example.org')") == "som***"
    assert ask(manager, "SELECT count(*) FROM customers WHERE email NOT LIKE '%***'") == 0
    assert ask(chief, "SELECT mask_pii('someone@example.org')") == "someone@example.org"
    total = plain.sales_raw.filter(F.col("store_id") == store).agg(F.sum("total_amount")).first()[0]
    assert ask(chief, f"SELECT sum(revenue) FROM store_revenue_trend('{store}')") == total
    assert ask(session("x"), "SELECT count(*) FROM sales") == 0
    with pytest.raises(AnalysisException):
        spark.sql("SELECT mask_pii('a')")


def test_bundles_equal_a_direct_count(spark, t):
    found = {r.products: r for r in planning.product_bundles(t, min_count=3).collect()}
    lines = t.sales_raw.filter(F.col("sale_date").between(F.lit(days_before(AS_OF, 90)), F.lit(AS_OF)))
    baskets: dict[str, set[str]] = {}
    for r in lines.select("transaction_id", "product_id").collect():
        baskets.setdefault(r.transaction_id, set()).add(r.product_id)
    n, single = len(baskets), Counter(p for b in baskets.values() for p in b)
    frequent = {p for p, c in single.items() if c >= max(3, n / 1000)}
    sets = Counter(c for b in baskets.values() for k in range(2, 6) for c in itertools.combinations(sorted(b & frequent), k))
    expected = {}
    for items, c in sets.items():
        chance = 1.0
        for p in items:
            chance *= single[p] / n
        if c >= max(3, n / 1000) and c / n / chance > 1:
            expected["+".join(items)] = (len(items), c, c / n, pytest.approx(c / n / chance))
    assert expected and {k: (r.product_count, r.baskets, r.share, r.lift) for k, r in found.items()} == expected


def test_published_marts_carry_statistics(spark, t, scratch):
    database = "stats_" + os.path.basename(scratch).replace("-", "_").lower()
    jobs.publish_marts(t, scratch, RUN, database)
    table = f"{database}.store_performance_materialized"
    column = {r.info_name: r.info_value for r in spark.sql(f"DESCRIBE EXTENDED {table} store_id").collect()}
    assert int(column["distinct_count"]) > 0
    spark.conf.set("spark.sql.cbo.enabled", "true")
    try:
        joined = f"SELECT store_id FROM {table} JOIN {database}.daily_sales_agg_materialized USING (store_id)"
        plan = spark.sql(f"EXPLAIN COST {joined}").first()[0]
        expected = spark.sql(joined).count()
    finally:
        spark.conf.unset("spark.sql.cbo.enabled")
    rows = [float(x) for x in re.findall(r"rowCount=([\d.E+]+)", plan)]
    # The estimate of the join, which comes first, is of the right size.
    assert expected / 3 < rows[0] < expected * 3
