"""Session settings the engine expects.

Reports pin the UTC calendar themselves, but a UTC session keeps
displayed timestamps consistent with them. Adaptive execution stays on:
it coalesces small shuffle partitions, splits skewed join partitions and
switches joins to broadcast when a side turns out small at run time.
PySpark's call-site capture for error messages is switched off: it
inspects the Python stack on every column call and makes building a
report's plan about a third slower.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Joins with published marts are planned by their row counts and column statistics.
    "spark.sql.cbo.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state (one row per store and product for live stock alerts)
    # lives in RocksDB on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def sizing_conf(
    input_bytes: int, partition_bytes: int = 256 << 20, broadcast_bytes: int = 256 << 20
) -> dict[str, str]:
    """Partition settings for a job reading about ``input_bytes`` of Parquet.

    Scan splits and shuffle partitions target ``partition_bytes`` each, so
    a task's share of a shuffle fits in executor memory without spilling
    at any scale. The initial shuffle partition count is sized for the
    whole input; adaptive execution then coalesces what the aggregates
    shrink and splits partitions that a hot key makes more than five times
    the median.

    Joins: when planning, Spark broadcasts a side whose estimated size
    (from file sizes or table statistics) is under a quarter of
    ``broadcast_bytes`` (estimates from compressed files run low), so a
    product or store dimension meets the sales lines without shuffling
    them at all. At run time adaptive execution also turns a sort-merge
    join into a broadcast one when a side's measured shuffle output stays
    under ``broadcast_bytes``, skipping the sort. Sides past these bounds
    are joined by sort-merge.
    """
    n = max(200, -(-int(input_bytes) // partition_bytes))
    return {
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes // 4),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(n),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(n),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
    }


def build_session(master: str | None = None, app_name: str = "shelfscope", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder for checkpoints and job output, or None when the session names none.

    A cluster names it with ``spark.checkpoint.dir`` at startup (Spark then
    also uses it for ``DataFrame.checkpoint``); a local session may set
    one with ``SparkContext.setCheckpointDir``.
    """
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def required_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints; an error when the session names none.

    For steps whose result would depend on a missing checkpoint.
    """
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return root


def ensure_checkpoint_root(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; only when it names none, set ``fallback`` (for local runs)."""
    current = checkpoint_root(spark)
    if current:
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir() or fallback
