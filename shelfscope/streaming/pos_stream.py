"""Continuous jobs over the point-of-sale feed and the stock snapshots (Structured Streaming).

All three jobs read their source with ``readStream``, keep progress in a
checkpoint folder and process each micro-batch in ``foreachBatch`` with
ordinary DataFrame operations; the stock-alert job first passes its rows
through a stateful step that holds the newest row per store and product
in Spark's state store. Each batch appends its rows tagged with the
batch id; nothing is ever overwritten. A batch replayed after a
failure reads the same input and appends the same rows again, and readers
drop exact repeats, so a stop and restart from the checkpoint neither loses
nor repeats a row.

Stored lines are also partitioned by the UTC day they were received (and
the hourly state by the UTC day of sale), so a micro-batch reads back only
the days its de-duplication memory and its touched hours cover, not the
whole history of the stream.
"""

from __future__ import annotations

import datetime as dt
import sys

from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfscope.functions.exprs import stock_alert, utc_date
from shelfscope.plans import storage
from shelfscope.sources import pos_feed
from shelfscope.sources.schemas import SCHEMAS

DEDUP_MEMORY = dt.timedelta(days=1)

# The per-pair state function below runs in Python workers. Pickle this
# module's functions by value so that workers need no installed copy of
# the package (otherwise ship it with ``--py-files``).
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _append(df: DataFrame, folder: str, batch_id: int, parts: tuple[str, ...] = ()) -> None:
    """Append one batch's rows under ``<folder>/<parts...>/batch=<id>`` (new files only)."""
    df.withColumn("batch", F.lit(batch_id)).write.mode("append").partitionBy(*parts, "batch").parquet(folder)


def _read_batches(spark: SparkSession, folder: str) -> DataFrame | None:
    """Every batch's rows, exact repeats from replayed batches removed."""
    if not storage.exists(spark, folder):
        return None
    return spark.read.parquet(folder).dropDuplicates()


def _unseen(events: DataFrame, folder: str, since: F.Column | None = None) -> DataFrame:
    """Events whose id is not among the rows stored in a folder (those that ``since`` selects)."""
    spark = events.sparkSession
    if not storage.exists(spark, folder):
        return events
    # With a schema, a folder that has no rows yet can be read too.
    stored = spark.read.schema("event_id bigint, received_at timestamp, received_day date, sale_day date").parquet(folder)
    return events.join((stored if since is None else stored.filter(since)).select("event_id"), "event_id", "left_anti")


def _source(spark: SparkSession, path: str, name: str, files_per_batch: int | None) -> DataFrame:
    """A file stream over a table folder, or over one file given as ``<folder>/<file>.parquet``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if path.endswith(".parquet") and not storage.is_directory(spark, path):
        folder, _, file_name = path.rpartition("/")
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def stream_pos_ingest(
    spark: SparkSession, source: str, target: str, checkpoint: str, files_per_batch: int | None = None,
    sales_name: str = "sales_transactions",
):
    """Ingest the feed continuously into the sales table under ``target``; quarantine bad events.

    ``<target>/lines`` and ``<target>/quarantine`` list the events taken so
    far. The first delivery of an event decides, good or bad; one that comes
    again within ``DEDUP_MEMORY`` is dropped, so only the newest days of both
    are read. Lines reach the sales table before they are listed: a batch
    replayed after a failure adds only what is missing, or exact repeats,
    which readers of the sales table drop.

    Returns the started ``StreamingQuery``, which ends when it has caught up.
    """
    lines_folder, bad_folder = f"{target}/lines", f"{target}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = batch.agg(F.min("received_at") - F.lit(DEDUP_MEMORY), utc_date(F.min("received_at") - F.lit(DEDUP_MEMORY))).first()
        if first[0] is None:
            return
        # The day prunes folders, so older output is never listed or read.
        recent = (F.col("received_day") >= F.lit(first[1])) & (F.col("received_at") >= F.lit(first[0]))
        new = pos_feed.first_deliveries(batch).withColumn("received_day", utc_date("received_at"))
        parsed = pos_feed.parse_events(_unseen(_unseen(new, lines_folder, recent), bad_folder, recent)).persist()
        lines = pos_feed.to_sales_lines(parsed)
        storage.append(lines.select(*pos_feed.SALES_COLUMNS), target, sales_name, "sale_date")
        for rows, folder in ((lines, lines_folder), (pos_feed.quarantine_rows(parsed), bad_folder)):
            _append(rows.withColumn("received_day", utc_date("received_at")), folder, batch_id, ("received_day",))
        parsed.unpersist()

    return (
        _source(spark, source, "pos_events", files_per_batch)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def ingested_lines(spark: SparkSession, target: str) -> DataFrame:
    """All lines the ingest stream has written, without the batch column."""
    return _read_batches(spark, f"{target}/lines").drop("batch", "received_day")


#: How far behind the newest sale a line may be and still count.
LATENESS = dt.timedelta(days=4)


def stream_store_hourly_revenue(
    spark: SparkSession, source: str, target: str, checkpoint: str, files_per_batch: int | None = None
):
    """Revenue, lines and transactions per store and UTC hour of sale, kept up to date per micro-batch.

    Each batch adds its new lines (store, hour, transaction, amount) to
    ``<target>/state`` and writes the refreshed totals of the hours it touched to
    ``<target>/updates/batch=<id>``; the newest total of an hour is the one that
    counts. State is partitioned by sale day, and only the days of the batch's own
    lines are read. Days that end ``LATENESS`` or more before the newest sale of earlier batches
    are closed: later lines for them are left out, and the lines in their state are deleted, as
    far as this process wrote them. An event counts once, and its first delivery decides; ids of those that first came
    broken are kept in ``<target>/bad``.
    """
    state_folder, bad_folder, updates_folder = f"{target}/state", f"{target}/bad", f"{target}/updates"
    newest = None
    if storage.exists(spark, updates_folder):
        newest = spark.read.parquet(updates_folder).agg(F.max("window_start")).first()[0]
    written: dict[dt.date, list[str]] = {}

    def handle(batch: DataFrame, batch_id: int) -> None:
        nonlocal newest
        open_since = (newest - LATENESS).date() if newest else dt.date(1970, 1, 1)
        parsed = pos_feed.parse_events(pos_feed.first_deliveries(batch)).persist()
        lines = pos_feed.to_sales_lines(parsed).select(
            "event_id", "store_id", F.date_trunc("hour", "sale_timestamp").alias("window_start"), "transaction_id", "total_amount",
            utc_date("sale_timestamp").alias("sale_day"),
        ).filter(F.col("sale_day") >= F.lit(open_since))
        days = [r[0] for r in lines.select("sale_day").distinct().collect()]
        same_days = F.col("sale_day").isin(days)
        bad = pos_feed.quarantine_rows(parsed).select("event_id", utc_date("received_at").alias("received_day"))
        first_day = parsed.agg(utc_date(F.min("received_at") - F.lit(LATENESS))).first()[0]
        # An event that counts already stays good when a later delivery of it is broken.
        new = _unseen(_unseen(lines, state_folder, same_days), bad_folder, F.col("received_day") >= F.lit(first_day))
        folders = {day: f"{state_folder}/sale_day={day}/batch={batch_id}" for day in days}
        fresh = {day: folder for day, folder in folders.items() if not storage.exists(spark, folder)}
        _append(new, state_folder, batch_id, ("sale_day",))
        _append(bad, bad_folder, batch_id, ("received_day",))
        for day, folder in fresh.items():
            written.setdefault(day, []).append(folder)
        if days:
            touched = lines.select("store_id", "window_start").distinct()
            state = spark.read.parquet(state_folder).filter(same_days)
            _append(hourly_totals(state.join(touched, ["store_id", "window_start"], "left_semi")), updates_folder, batch_id)
            newest = max(filter(None, [newest, lines.agg(F.max("window_start")).first()[0]]))
        parsed.unpersist()
        for day in [d for d in written if d < (newest - LATENESS).date()] if newest else []:
            for folder in written.pop(day):
                storage.delete(spark, folder)

    return (
        _source(spark, source, "pos_events", files_per_batch)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def hourly_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("store_id", "window_start").agg(
        F.sum("total_amount").cast("decimal(20,2)").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("transaction_id").alias("transactions"),
    )


def store_hourly_revenue(spark: SparkSession, target: str) -> DataFrame:
    """Current totals per store and hour: the newest update of each."""
    totals = F.struct("revenue", "lines", "transactions")
    last = spark.read.parquet(f"{target}/updates").groupBy("store_id", "window_start").agg(F.max_by(totals, "batch").alias("last"))
    return last.select("store_id", "window_start", "last.*")


def _alerted(df: DataFrame) -> DataFrame:
    alert, prio = stock_alert(
        F.col("stockout_flag"), F.col("ending_inventory"), F.col("safety_stock"), F.col("reorder_point"),
        F.col("overstock_flag"), F.col("days_on_hand"),
    )
    return df.withColumns({"alert_type": alert, "priority": prio})


STATE_COLUMNS = (
    "store_id", "product_id", "inventory_date", "ending_inventory", "safety_stock", "reorder_point",
    "overstock_flag", "stockout_flag", "days_on_hand",
)


UPSERT_SCHEMA = (
    "store_id string, product_id string, inventory_date date, ending_inventory int, "
    "previous_alert_type string, alert_type string, priority string"
)
HELD_SCHEMA = "inventory_date date, ending_inventory int, alert_type string, priority string"


def _keep_newest(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per store-product: hold the newest snapshot row; emit it only when it replaces an older one.

    The batch's rows of the pair arrive in Arrow chunks; only the newest row
    so far is kept, so memory stays one chunk however many rows a pair gets.
    Rows sharing the newest date are copies, so any one of them will do.
    """
    best = None
    for pdf in frames:
        if pdf.empty:
            continue
        newest = pdf["inventory_date"].max()
        if best is None or newest > best["inventory_date"]:
            best = pdf[pdf["inventory_date"] == newest].iloc[0].to_dict()
    held = state.get if state.exists else None
    if best is None or (held is not None and best["inventory_date"] <= held[0]):
        return
    ending = None if pd.isna(best["ending_inventory"]) else int(best["ending_inventory"])
    state.update((best["inventory_date"], ending, best["alert_type"], best["priority"]))
    yield pd.DataFrame(
        {
            "store_id": [key[0]], "product_id": [key[1]], "inventory_date": [best["inventory_date"]],
            "ending_inventory": pd.array([ending], dtype="Int32"),
            "previous_alert_type": [None if held is None else held[2]],
            "alert_type": [best["alert_type"]], "priority": [best["priority"]],
        }
    )


def stream_stock_alerts(
    spark: SparkSession, source: str, target: str, checkpoint: str, files_per_batch: int | None = None
):
    """Keep each store-product's current stock alert as snapshot rows stream in.

    The alert of a snapshot row depends on that row alone, so it is
    computed by Spark expressions as rows arrive. A stateful step keyed by
    (store, product) then holds the newest row seen (in Spark's state
    store, checkpointed for restart) and passes a row on only when a newer
    one replaces it; an older or repeated row changes nothing. Each batch
    appends those upserts to ``<target>/stock_alert_upserts`` and the ones
    whose alert type changed to ``<target>/alert_changes``. Work per batch
    grows with the batch, not with the number of pairs held.
    """
    upserts, changes = f"{target}/stock_alert_upserts", f"{target}/alert_changes"
    rows = _alerted(_source(spark, source, "inventory_snapshots", files_per_batch).select(*STATE_COLUMNS))
    newest = rows.select(
        "store_id", "product_id", "inventory_date", "ending_inventory", "alert_type", "priority"
    ).groupBy("store_id", "product_id").applyInPandasWithState(
        _keep_newest, UPSERT_SCHEMA, HELD_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _append(batch.drop("previous_alert_type"), upserts, batch_id)
        changed = F.col("previous_alert_type").isNull() | (F.col("previous_alert_type") != F.col("alert_type"))
        _append(
            batch.filter(changed).select(
                "store_id", "product_id", "inventory_date", "previous_alert_type", "alert_type", "priority"
            ),
            changes,
            batch_id,
        )
        batch.unpersist()

    return (
        newest.writeStream.outputMode("update").foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stock_alert_changes(spark: SparkSession, target: str) -> DataFrame:
    """Every change of a pair's alert type, once, also if a batch was replayed."""
    return _read_batches(spark, f"{target}/alert_changes").drop("batch")


def current_stock_alerts(spark: SparkSession, target: str) -> DataFrame:
    """The alerts table: per store and product, its newest upsert (one ``WindowGroupLimit`` pass)."""
    cols = ["store_id", "product_id", "inventory_date", "ending_inventory", "alert_type", "priority"]
    upserts = spark.read.parquet(f"{target}/stock_alert_upserts").select(*cols)
    w = Window.partitionBy("store_id", "product_id").orderBy(F.col("inventory_date").desc())
    return upserts.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
