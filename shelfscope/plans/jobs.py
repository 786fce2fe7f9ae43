"""Batch jobs: loading, cleaning, ingesting, refreshing marts, compacting, backing up, registering views.

Every job writes through ``storage.publish`` (new version folder, then an
atomic pointer switch), so readers never see a half-written table. Each
job returns a ``DataFrame`` describing what it did; row counts are read
back from what was written, so they report the stored truth.
"""

from __future__ import annotations

import concurrent.futures
import contextlib
import datetime as dt
import json
import logging
import math
import uuid
from collections.abc import Callable, Iterator, Mapping
from typing import TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.exprs import utc_date
from shelfscope.operators import dashboard as D
from shelfscope.operators import analytics, derive, quality, views
from shelfscope.plans import storage
from shelfscope.session import required_checkpoint_root
from shelfscope.sources import pos_feed
from shelfscope.sources.schemas import BASE_TABLES, INVENTORY_QUANTITIES, PARTITION_BY, REQUIRED, SCHEMAS
from shelfscope.sources.tables import Tables, declared_columns, read_raw, resolve_sources

log = logging.getLogger(__name__)
T = TypeVar("T")


# ------------------------------------------------------------------ loading
def apply_defaults(df: DataFrame, name: str, loaded_at: dt.datetime) -> DataFrame:
    """Fill the documented defaults for nulls and stamp the load time.

    Discount and tax 0; channel 'In-Store'; return, opt-in and stock flags
    false; ``is_active`` true on categories and customers; the ten
    inventory quantities 0; ``created_at`` / ``updated_at`` the load time.
    """
    fills: dict[str, F.Column] = {}

    def fill(c: str, v) -> None:
        if c in df.columns:
            fills[c] = F.coalesce(F.col(c), F.lit(v).cast(SCHEMAS[name][c].dataType))

    if name == "sales_transactions":
        fill("discount_amount", 0)
        fill("tax_amount", 0)
        fill("channel", "In-Store")
        fill("return_flag", False)
    if name == "customers":
        fill("email_opt_in", False)
        fill("sms_opt_in", False)
        fill("is_active", True)
    if name == "categories":
        fill("is_active", True)
    if name == "inventory_snapshots":
        for c in INVENTORY_QUANTITIES:
            fill(c, 0)
        fill("stockout_flag", False)
        fill("overstock_flag", False)
    fill("created_at", loaded_at)
    fill("updated_at", loaded_at)
    return df.withColumns(fills) if fills else df


def with_rejects(raw: DataFrame, name: str, *also: str) -> DataFrame:
    """Rows in the declared types, with why a row is rejected in ``_reject`` (null: it is kept).

    Rejected are rows with a value that does not cast to its declared type
    and rows without a required value. ``also`` names further columns to keep.
    """
    cols, unreadable = declared_columns(raw, name)
    df = raw.select(*cols, *also, unreadable.alias("_reject"))
    missing = [F.when(F.col(c).isNull(), F.lit(f"null {c}")) for c in REQUIRED[name]]
    return df.withColumn("_reject", F.coalesce("_reject", *missing))


def load_table(raw: DataFrame, name: str, target: str, loaded_at: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Write ``raw``, whatever its column types, as base table ``name``; return it and the quarantined rows.

    Columns are found by name and cast. Rows that :func:`with_rejects`
    rejects are quarantined with the reason; the others get the defaults.
    """
    with storage.staged(with_rejects(raw, name), target, name) as flagged:
        rejected = flagged.filter(F.col("_reject").isNotNull()).select(
            F.lit(name).alias("table_name"), F.col("_reject").alias("reason"),
            F.to_json(F.struct(*SCHEMAS[name].names)).alias("row"),
        )
        kept = apply_defaults(flagged.filter(F.col("_reject").isNull()).drop("_reject"), name, loaded_at)
        written = storage.publish(kept, target, name, partition_by=PARTITION_BY.get(name))
        return written.select(*SCHEMAS[name].names), storage.publish(rejected, target, f"_quarantine_{name}")


def load_base_tables(
    spark: SparkSession,
    target: str,
    loaded_at: dt.datetime,
    base: str | None = None,
    mapping: Mapping[str, str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Load the eight raw tables, conform them, quarantine rows missing required values, write base tables.

    Sales are partitioned by ``sale_date`` and inventory by
    ``inventory_date``. Fails before writing anything if a source is
    missing. The eight tables are written concurrently. Returns rows read,
    rejected and written per table.
    """
    sources = resolve_sources(base, mapping, fmt)
    missing = [n for n in BASE_TABLES if n not in sources or not storage.exists(spark, sources[n])]
    if missing:
        raise FileNotFoundError(f"no source for tables: {', '.join(missing)}")

    def load_one(name: str) -> DataFrame:
        written, quarantined = load_table(read_raw(spark, sources[name], fmt, name), name, target, loaded_at)
        n_rejected = quarantined.agg(F.count(F.lit(1))).scalar()
        return written.agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(name).alias("table_name"),
            (F.col("rows_written") + n_rejected).alias("rows_read"),
            n_rejected.alias("rows_rejected"),
            "rows_written",
        )

    results = run_concurrently([(lambda n=n: load_one(n)) for n in BASE_TABLES])
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def clean_sales_job(sales: DataFrame, target: str, name: str = "sales_silver") -> tuple[DataFrame, DataFrame]:
    """Write silver sales partitioned by ``sale_date``; return it read back and the drop counts.

    Drop counts (lines without a date, lines with a total at most zero, and
    exact repeats removed) are published next to it as ``<name>_drop_counts``
    and logged.
    """
    cleaned, reasons = derive.clean_sales(sales)
    written = storage.publish(cleaned, target, name, partition_by="sale_date")
    cols = [f.name for f in SCHEMAS["sales_transactions"].fields]
    derived = sales.select(*cols).withColumn("sale_date", utc_date("sale_timestamp"))
    stats = derived.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(reasons["no_date"], 1)).alias("dropped_no_date"),
        F.count(F.when(reasons["non_positive_total"], 1)).alias("dropped_non_positive_total"),
    )
    report = stats.withColumn("rows_written", written.agg(F.count(F.lit(1))).scalar()).withColumn(
        "dropped_repeats",
        F.col("rows_read") - F.col("dropped_no_date") - F.col("dropped_non_positive_total") - F.col("rows_written"),
    )
    stored = storage.publish(report, target, f"{name}_drop_counts")
    for row in stored.collect():
        log.info("silver sales: %s", row.asDict())
    return written, stored


# -------------------------------------------------------------- pos ingest
def ingest_pos_feed(events: DataFrame, target: str, sales_name: str = "sales_transactions") -> DataFrame:
    """Parse the feed, quarantine bad events, and append new good lines to the sales table under ``target``.

    The first delivery of an event decides, also across runs: events that an
    earlier run appended (listed in ``_pos_ingested``) or quarantined are
    skipped, so a rerun adds nothing. A run that stops between the two writes
    leaves lines that the next run appends once more; they are exact repeats,
    which readers of the sales table drop.
    Returns the good distinct events of this feed as sales lines.
    """
    spark = events.sparkSession
    parsed = pos_feed.parse_events(pos_feed.first_deliveries(events))
    ledger, quarantine = f"{target}/_pos_ingested", f"{target}/_pos_quarantine"
    new = parsed
    for folder in (ledger, quarantine):
        if storage.exists(spark, folder):
            new = new.join(spark.read.parquet(folder).select("event_id"), "event_id", "left_anti")
    required_checkpoint_root(spark)
    batch = new.checkpoint()
    good = pos_feed.to_sales_lines(batch)
    storage.append(good.select(*pos_feed.SALES_COLUMNS), target, sales_name, PARTITION_BY["sales_transactions"])
    good.select("event_id", "received_at").write.mode("append").parquet(ledger)
    pos_feed.quarantine_rows(batch).write.mode("append").parquet(quarantine)
    return pos_feed.to_sales_lines(parsed)


def quarantined_events(spark: SparkSession, target: str) -> DataFrame:
    """The feed events in quarantine: bad ones that weren't recovered since."""
    bad = spark.read.parquet(f"{target}/_pos_quarantine")
    return bad.join(spark.read.parquet(f"{target}/_pos_ingested").select("event_id"), "event_id", "left_anti")


def reprocess_quarantine(
    spark: SparkSession, products: DataFrame, target: str, sales_name: str = "sales_transactions"
) -> DataFrame:
    """Recover quarantined events that lack only their product, where the SKU names exactly one.

    Their lines are appended to the sales table under ``target``, and their ids
    to the list of ingested events, which takes them out of quarantine; so a
    rerun finds nothing new. Returns the recovered events as sales lines.
    """
    one_each = products.groupBy("sku").agg(F.min("product_id").alias("_found"), F.count(F.lit(1)).alias("_n")).filter("_n = 1")
    lacking = pos_feed.parse_events(quarantined_events(spark, target)).filter("product_id is null")
    filled = lacking.join(one_each, "sku").withColumn("product_id", F.col("_found")).drop("_found", "_n")
    required_checkpoint_root(spark)
    found = pos_feed.to_sales_lines(filled.withColumn("_bad_reason", pos_feed.bad_reason())).checkpoint()
    storage.append(found.select(*pos_feed.SALES_COLUMNS), target, sales_name, PARTITION_BY["sales_transactions"])
    found.select("event_id", "received_at").write.mode("append").parquet(f"{target}/_pos_ingested")
    return found


def json_rows(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The objects of multi-line JSON files: the columns of table ``name`` as text, ``_file`` and ``_broken``.

    Each file is read as one ``VARIANT`` value, which keeps decimal numbers
    exact, whether they are quoted or not. A file that isn't JSON gives one
    row with ``_broken`` set; so does one beyond Spark's limit for a variant.
    """
    text = F.when(F.col("value").rlike(r"^\s*\["), F.col("value")).otherwise(F.concat(F.lit("["), "value", F.lit("]")))
    files = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("_file"), F.try_parse_json(text).alias("all"))
    files = files.withColumn("_broken", F.col("all").isNull())
    each = files.lateralJoin(spark.tvf.variant_explode_outer(F.col("all").outer()).select(F.col("value").alias("one")))
    fields = [F.try_variant_get("one", f"$.{c}", "string").alias(c) for c in SCHEMAS[name].names]
    return each.filter("_broken or one is not null").select(*fields, "_file", "_broken")


def ingest_json(spark: SparkSession, path: str, name: str, target: str, loaded_at: dt.datetime) -> DataFrame:
    """Append an external multi-line JSON feed to base table ``name`` under ``target``.

    Each file holds one JSON object or an array of objects, possibly
    spread over many lines; values are cast to the table's declared
    types. Rows with a value that does not cast or without a required value
    go to ``_quarantine_json_<name>``, as does a file that isn't JSON; the rest get the load defaults and
    are appended to the table's current version, partitioned as the table
    is (or published as its first version). Files already ingested are
    listed in a ledger (``_json_ingested_<name>``) and skipped, so a rerun
    appends nothing. A multi-line file cannot be split, so each file is
    read by one task: a feed should arrive as many files, not one.

    Returns one row: files and rows read, rows rejected and appended.
    """
    raw = json_rows(spark, path, name)
    ledger_path = f"{target}/_json_ingested_{name}"
    if storage.exists(spark, ledger_path):
        raw = raw.join(spark.read.parquet(ledger_path).select("_file"), "_file", "left_anti")
    required_checkpoint_root(spark)
    rows = with_rejects(raw, name, "_file", "_broken")
    rows = rows.withColumn("_reject", F.when(F.col("_broken"), "file is not JSON").otherwise(F.col("_reject")))
    with storage.staged(rows, target, name) as batch:
        kept = apply_defaults(batch.filter(F.col("_reject").isNull()).select(*SCHEMAS[name].names), name, loaded_at)
        batch.filter(F.col("_reject").isNotNull()).select(
            "_file", F.col("_reject").alias("reason"), F.to_json(F.struct(*SCHEMAS[name].names)).alias("row")
        ).write.mode("append").parquet(f"{target}/_quarantine_json_{name}")
        storage.append(kept, target, name, PARTITION_BY.get(name))
        files = batch.groupBy("_file").agg(F.count(F.lit(1)).alias("rows"), F.count("_reject").alias("rejected")).checkpoint()
    report = files.agg(
        F.count(F.lit(1)).alias("files_read"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows_read"),
        F.coalesce(F.sum("rejected"), F.lit(0)).alias("rows_rejected"),
    ).withColumn("rows_appended", F.col("rows_read") - F.col("rows_rejected"))
    files.select("_file").withColumn("loaded_at", F.lit(loaded_at)).write.mode("append").parquet(ledger_path)
    return report


def log_checks(checks: DataFrame, target: str, at: dt.datetime) -> DataFrame:
    """Append check results with their time to the audit table ``data_quality_checks``; return this run's."""
    required_checkpoint_root(checks.sparkSession)
    checks = checks.checkpoint()
    checks.withColumn("checked_at", F.lit(at).cast("timestamp")).write.mode("append").parquet(f"{target}/data_quality_checks")
    return checks


# --------------------------------------------------------------- erasure
def erase_customers(customers: DataFrame, sales: DataFrame, requests: DataFrame, salt: str, target: str) -> DataFrame:
    """Write customers and sales without the personal data of those who asked for erasure.

    Returns the new customers table with each customer's number of sales lines.
    """
    people, lines = analytics.erase_customers(customers, sales, requests, salt)
    people = storage.publish(people, target, "customers")
    lines = storage.publish(lines, target, "sales_transactions", partition_by=PARTITION_BY["sales_transactions"])
    counts = lines.filter("customer_id is not null").groupBy("customer_id").agg(F.count(F.lit(1)).alias("sales_lines"))
    return people.join(counts, "customer_id", "left").fillna(0, ["sales_lines"])


# ---------------------------------------------------------------- marts
def run_concurrently(tasks: list[Callable[[], T]], workers: int = 8) -> list[T]:
    """Run independent Spark actions from a thread pool; results keep the order of ``tasks``.

    Each action is its own Spark job; submitting them together lets the
    scheduler overlap many small jobs instead of running them one by one.
    """
    if len(tasks) <= 1:
        return [task() for task in tasks]
    with concurrent.futures.ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        return list(pool.map(lambda task: task(), tasks))


@contextlib.contextmanager
def shared_views(t: Tables, names: tuple[str, ...]) -> Iterator[None]:
    """Keep the named core views cached while a job computes several outputs from them.

    Spark substitutes a cached result wherever the same plan appears again,
    so every dataset that rebuilds, say, ``inventory_status`` reads the
    cached rows instead. Only aggregated views (store, product, customer or
    position grain) are cached, never raw lines.
    """
    frames = [VIEW_FUNCTIONS[n](t).persist() for n in names]
    run_concurrently([df.count for df in frames])
    try:
        yield
    finally:
        for df in frames:
            df.unpersist()


MART_NAMES = {
    "daily_sales_agg": "daily_sales_agg_materialized",
    "store_performance": "store_performance_materialized",
    "inventory_alerts": "inventory_alerts_materialized",
    "customer_segments": "customer_segments_materialized",
    "product_performance": "product_performance_materialized",
}


#: The longest look-back of a mart, in days.
MART_DAYS = 365
#: The base tables that the marts need.
MART_SOURCES = {
    "sales_raw": "sales_transactions", "inventory_raw": "inventory_snapshots",
    **{n: n for n in ("stores", "categories", "products", "customers")},
}
RUN_LOG_SCHEMA = (
    "execution_id string, execution_date date, pipeline_name string, start_time timestamp, end_time timestamp, "
    "status string, records_processed bigint, error_message string, tables_refreshed string, summary_json string"
)


def append_run_log(spark: SparkSession, target: str, **run: object) -> None:
    """Append one row to the run log; its columns are those of ``RUN_LOG_SCHEMA``, null where not given."""
    names = [part.split()[0] for part in RUN_LOG_SCHEMA.split(", ")]
    row = spark.createDataFrame([tuple(run.get(n) for n in names)], RUN_LOG_SCHEMA)
    row.write.mode("append").parquet(f"{target}/pipeline_run_log")


def run_log(spark: SparkSession, target: str) -> DataFrame:
    """Every run of the nightly refresh under ``target``, failed ones included."""
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(f"{target}/pipeline_run_log")


def refresh_marts(
    t: Tables, target: str, run_time: dt.datetime, only: list[str] | None = None, log_run: bool = True,
    execution_id: str | None = None,
) -> DataFrame:
    """Nightly refresh: rebuild the five marts for ``as_of``, check them, log the run, raise alerts.

    Each mart is published as a new version (daily mart partitioned by
    ``sale_date``), so readers switch atomically. Rows and quality measures are
    counted while the marts are written. A run that fails is logged with its
    error, which is then raised; marts that it did not reach stay as they were.
    Returns one row per rebuilt mart with its written row count.
    """
    spark, started = t.spark, dt.datetime.now(dt.timezone.utc)
    log_row = {
        "execution_id": execution_id or uuid.uuid4().hex, "execution_date": t.as_of,
        "pipeline_name": "daily_aggregations", "start_time": started,
    }
    names = [n for n in MART_NAMES if only is None or n in only or MART_NAMES[n] in only]
    try:
        missing = [source for field, source in MART_SOURCES.items() if getattr(t, field) is None]
        if missing:
            raise FileNotFoundError(f"no source for tables: {', '.join(missing)}")
        rows, checks = _write_marts(t, target, run_time, names)
    except Exception as error:
        if log_run:
            end = dt.datetime.now(dt.timezone.utc)
            append_run_log(spark, target, **log_row, end_time=end, status="FAILED", records_processed=0, error_message=str(error))
        raise
    if log_run:
        others = {n: storage.read_table(spark, target, MART_NAMES[n])
                  for n in MART_NAMES if n not in names and storage.table_exists(spark, target, MART_NAMES[n])}
        if others:
            found = quality.mart_quality_checks(others).collect()
            checks |= {r["check_name"]: r["value"] if r["value_date"] is None else r["value_date"] for r in found}
        append_run_log(
            spark, target, **log_row, end_time=dt.datetime.now(dt.timezone.utc), status="SUCCESS",
            records_processed=sum(rows.values()), tables_refreshed=",".join(MART_NAMES[n] for n in names),
            summary_json=json.dumps(checks, default=str),
        )
    return spark.createDataFrame(
        [(MART_NAMES[n], rows[n], run_time) for n in names], "mart_name string, row_count bigint, last_updated timestamp"
    )


def _write_marts(
    t: Tables, target: str, run_time: dt.datetime, names: list[str]
) -> tuple[dict[str, int], dict[str, object]]:
    """Publish the named marts; return their row counts and their quality measures, and raise alerts."""
    spark = t.spark
    staged = None
    if not t.deduplicated:
        # Repeated sales lines are removed once here, not by each mart for itself.
        staged = f"v={uuid.uuid4().hex}"
        lines = t.sales_last(MART_DAYS).sortWithinPartitions("sale_date")
        t = t.replace(sales_raw=storage.publish(lines, target, "_mart_sales", version=staged), deduplicated=True)
    stamp = F.lit(run_time).cast("timestamp")
    rows: dict[str, int] = {}
    checks: dict[str, object] = {}

    def write(name: str, mart: DataFrame) -> None:
        counted = Observation()
        measures = {"rows": F.count(F.lit(1))} | quality.mart_measures(name)
        storage.publish(
            mart.withColumn("last_updated", stamp), target, MART_NAMES[name], since=run_time, counts=(counted, measures),
            partition_by="sale_date" if name == "daily_sales_agg" else None,
        )
        found = counted.get
        rows[name] = found.pop("rows", 0)
        checks.update({k: v for k, v in found.items() if v or not k.startswith("segment:")})

    try:
        with shared_views(t, ("inventory_status", "store_performance")):
            marts = quality.core_marts(t)
            run_concurrently([(lambda n=n: write(n, marts[n])) for n in names])
            quality.operational_alerts(t, emit_log=True)
    finally:
        if staged:
            storage.remove_version(spark, target, "_mart_sales", staged)
    return rows, checks


def publish_marts(t: Tables, target: str, run_time: dt.datetime, database: str = "retail_marts") -> DataFrame:
    """Rebuild the five marts and make each a catalog table of ``database``, for SQL that names no path.

    The rows are written to a new folder under ``target`` first; then the
    table's location moves there in one step, so queries see the old rows or
    the new ones. Returns what an SQL count on each name gives.
    """
    spark = t.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{target}/{database}'")
    stamp = F.lit(run_time).cast("timestamp")

    def store(name: str, mart: DataFrame) -> str:
        storage.publish(mart.withColumn("last_updated", stamp), target, name)
        return storage.current_path(spark, target, name)

    with shared_views(t, ("inventory_status", "store_performance")):
        marts = {MART_NAMES[n]: mart for n, mart in quality.core_marts(t).items()}
        paths = run_concurrently([(lambda n=n, mart=mart: store(n, mart)) for n, mart in marts.items()])
    out = None
    for name, path in zip(marts, paths, strict=True):
        table = f"`{database}`.`{name}`"
        if spark.catalog.tableExists(table):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.catalog.refreshTable(table)
        else:
            spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
        # With row counts and column statistics Spark can order joins with the marts and pick their kind.
        spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR ALL COLUMNS")
        one = spark.table(table).agg(F.lit(name).alias("mart_name"), F.count(F.lit(1)).alias("row_count"))
        out = one if out is None else out.unionByName(one)
    return out


def initial_marts(t: Tables, target: str, run_time: dt.datetime) -> DataFrame:
    """First setup: write the daily sales mart and the alert mart only where no mart of that name exists."""
    spark = t.spark
    stamp = F.lit(run_time).cast("timestamp")
    plan = {
        "daily_sales_agg_materialized": (views.daily_sales_agg(t, days=90), "sale_date"),
        "inventory_alerts_materialized": (views.inventory_alerts(t), None),
    }
    parts = []
    for name, (df, part) in plan.items():
        wrote = not storage.table_exists(spark, target, name)
        if wrote:
            stored = storage.publish(df.withColumn("last_updated", stamp), target, name, partition_by=part)
        else:
            stored = storage.read_table(spark, target, name)
        parts.append(stored.agg(F.lit(name).alias("mart_name"), F.lit(wrote).alias("written"), F.count(F.lit(1)).alias("row_count")))
    return parts[0].unionByName(parts[1])


INCREMENTAL_COLUMNS = ("sale_date", "store_id", "category_id", "transaction_count", "unique_customers", "total_sales", "gross_profit")


def incremental_sales_refresh(
    t: Tables, target: str, cutoff: dt.datetime, run_time: dt.datetime, days: int = 90,
    mart: str = "daily_sales_agg_materialized",
) -> DataFrame:
    """Fold lines created at or after ``cutoff`` into the daily sales mart, replacing only touched groups.

    A group is (sale_date, store_id, category_id). Touched groups are
    recomputed from *all* their lines (distinct counts cannot be patched
    additively), restricted to the (date, store) pairs the new lines hit,
    so the recomputation reads only those partitions. Untouched mart rows
    are carried over unchanged. The merged mart is published as a new
    version. Returns the replaced or added rows.
    """
    spark = t.spark
    start = t.as_of - dt.timedelta(days=days)
    new_lines = t.sales_between(start).filter(F.col("created_at") >= F.lit(cutoff).cast("timestamp"))
    touched = (
        new_lines.join(t.products.select("product_id", "category_id"), "product_id")
        .select("sale_date", "store_id", "category_id")
        .distinct()
    )
    touched_days = touched.select("sale_date", "store_id").distinct()
    scoped = t.replace(sales_raw=t.sales_raw.join(touched_days, ["sale_date", "store_id"], "left_semi"))
    recomputed = (
        views.daily_sales_agg(scoped, days=days)
        .join(touched, ["sale_date", "store_id", "category_id"], "left_semi")
        .withColumn("last_updated", F.lit(run_time).cast("timestamp"))
    )
    existing = storage.read_table(spark, target, mart)
    kept = existing.join(touched, ["sale_date", "store_id", "category_id"], "left_anti")
    merged = kept.unionByName(recomputed.select(*existing.columns))
    stored = storage.publish(merged, target, mart, partition_by="sale_date")
    return stored.join(touched, ["sale_date", "store_id", "category_id"], "left_semi").filter(
        F.col("last_updated") == F.lit(run_time).cast("timestamp")
    ).select(*INCREMENTAL_COLUMNS, "last_updated")


# --------------------------------------------------------- table maintenance
def compact_table(
    df: DataFrame,
    target: str,
    name: str,
    partition_by: str = "sale_date",
    cluster_by: tuple[str, ...] = ("store_id", "product_id"),
    target_file_bytes: int = 128 << 20,
    task_rows: int = 500_000,
) -> DataFrame:
    """Rewrite a table into few large files, partitioned and clustered, at a new location.

    Rows are range-partitioned on (partition key, cluster keys) into tasks of
    about ``target_file_bytes`` of the source's files, so each writes one
    contiguous slice of a day into one file, sorted by the cluster keys; then
    readers are repointed. There are at least as many tasks as cores, which
    adds at most one file for each. Days smaller than a file are spread over
    more tasks, down to one a day, so that none sorts many more than
    ``task_rows`` rows in memory. The source is only read. The new files are
    compared with the rows that went into them before anyone gets to use the result.
    """
    spark = df.sparkSession
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    rows = max(1, df.count())
    files = F.sum(F.ceil(F.col("count") * (size / rows / target_file_bytes)))
    files = df.groupBy(partition_by).count().agg(files).first()[0] or 1
    n = max(spark.sparkContext.defaultParallelism, math.ceil(size / target_file_bytes), min(files, math.ceil(rows / task_rows)))
    keys = [partition_by, *cluster_by]
    laid_out = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    written = Observation()
    counts = (written, storage.fingerprint(df))
    copy = storage.publish(laid_out, target, name, partition_by=partition_by, arrange=False, counts=counts).select(*df.columns)
    storage.check_copy(written, copy, f"compacting {name}")
    return copy


def backup_table(df: DataFrame, location: str) -> DataFrame:
    """Copy a table in full to ``location``; fail if anything exists there or if the copy differs in any value.

    Both sides are compared by an order-free fingerprint of all rows, that of the source taken during the copy.
    """
    spark = df.sparkSession
    if storage.exists(spark, location):
        raise FileExistsError(f"backup location already exists: {location}")
    written = Observation()
    df.observe(written, *[v.alias(n) for n, v in storage.fingerprint(df).items()]).write.mode("errorifexists").parquet(location)
    copy = spark.read.schema(df.schema).parquet(location).select(*df.columns)
    storage.check_copy(written, copy, f"backup to {location}")
    return copy


def restore_table(backup: DataFrame, target: str, name: str, backup_time: dt.datetime) -> DataFrame:
    """Restore table ``name`` under ``target``: older lines from the backup, later ones from the damaged table.

    Lines with ``created_at`` at or after ``backup_time`` are kept as they are.
    The restored rows become a new version in one step, so readers never see
    half of them; the backup is only read.
    """
    live = storage.read_table(backup.sparkSession, target, name)
    since = live.filter(F.col("created_at") >= F.lit(backup_time).cast("timestamp")).select(*backup.columns)
    return storage.publish(backup.unionByName(since), target, name, partition_by=PARTITION_BY.get(name)).select(*backup.columns)


# ------------------------------------------------------------------ views
VIEW_FUNCTIONS = {
    "daily_sales_agg": views.daily_sales_agg,
    "store_performance": views.store_performance,
    "inventory_status": views.inventory_status,
    "inventory_alerts": views.inventory_alerts,
    "customer_segments": views.customer_segments,
    "product_performance": views.product_performance,
    "promotional_performance": views.promotional_performance,
    "store_comparison_metrics": views.store_comparison_metrics,
    "daily_store_summary": views.daily_store_summary,
    "customer_lifetime_value": views.customer_lifetime_value,
}


def register_views(t: Tables, cache: tuple[str, ...] = ()) -> DataFrame:
    """Register the base tables and analytical views as temp views for ad-hoc SQL; optionally cache some.

    Returns one row per registered name with the rows a query of it returns.
    """
    spark = t.spark
    parts = []
    for name in BASE_TABLES:
        t.table(name).createOrReplaceTempView(name)
        parts.append((name, "table"))
    for name, fn in VIEW_FUNCTIONS.items():
        fn(t).createOrReplaceTempView(name)
        parts.append((name, "view"))
    for name in cache:
        spark.catalog.cacheTable(name)
    out = None
    for name, kind in parts:
        one = spark.table(name).agg(F.lit(name).alias("name"), F.lit(kind).alias("kind"), F.count(F.lit(1)).alias("row_count"))
        out = one if out is None else out.unionByName(one)
    return out


DASHBOARD_DATASETS = {
    "today_snapshot": ("store", D.today_snapshot),
    "target_attainment": ("store", D.target_attainment),
    "today_vs_target_by_store": ("store", D.today_vs_target_by_store),
    "daily_revenue_trend": ("store", D.daily_revenue_trend),
    "hourly_sales_today": ("store", D.hourly_sales_today),
    "top_products": ("merchandising", D.top_products),
    "alert_counters": ("supply", D.alert_counters),
    "alert_distribution": ("supply", D.alert_distribution),
    "urgent_alerts": ("supply", D.urgent_alerts),
    "quick_reorder_list": ("supply", D.quick_reorder_list),
    "slow_moving_stock": ("supply", D.slow_moving_stock),
    "category_days_on_hand": ("supply", D.category_days_on_hand),
    "category_revenue": ("merchandising", D.category_revenue),
    "product_matrix": ("merchandising", D.product_matrix),
    "slow_moving_products": ("merchandising", D.slow_moving_products),
    "price_vs_volume": ("merchandising", D.price_vs_volume),
    "promotion_leaderboard": ("merchandising", D.promotion_leaderboard),
    "supplier_directory": ("supply", D.supplier_directory),
    "headline_kpis": ("executive", D.headline_kpis),
    "region_attainment": ("executive", D.region_attainment),
    "top_stores": ("executive", D.top_stores),
    "monthly_revenue": ("executive", D.monthly_revenue),
    "segment_distribution": ("executive", D.segment_distribution),
    "store_directory": ("store", D.store_directory),
}


def dashboard_refresh(t: Tables, target: str) -> DataFrame:
    """Recompute every dashboard dataset for ``as_of`` and publish each to its own table.

    The views several datasets share are computed once and cached for the
    duration of the job.
    """
    parts = []
    shared = ("inventory_status", "product_performance", "store_performance", "promotional_performance", "customer_segments")
    with shared_views(t, shared):
        tasks = [
            (lambda fn=fn, name=name: storage.publish(fn(t), target, f"dashboard_{name}"))
            for name, (board, fn) in DASHBOARD_DATASETS.items()
        ]
        stored = run_concurrently(tasks)
        for (name, (board, _)), df in zip(DASHBOARD_DATASETS.items(), stored):
            parts.append(
                df.agg(F.lit(name).alias("dataset"), F.lit(board).alias("dashboard"), F.count(F.lit(1)).alias("row_count"))
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
