"""Versioned table storage with atomic repointing.

Parquet folders have no transactions, so an overwrite in place would let
readers see a half-written table. Instead every write goes to a fresh
version folder ``<root>/<name>/v=<version>``; only after the write has
committed is a new pointer entry added under ``<root>/<name>/_CURRENT/``
(written under a temporary name, then renamed to a fresh one). Entry names
sort by creation time and the newest names the current version. Readers
resolve the newest entry, so they see the old version or the new one,
never a mix. Nothing is overwritten, so earlier versions stay readable
until ``maintenance.vacuum`` or an operator removes them. Works on any
Hadoop-compatible file system.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import json
import time
import uuid
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

POINTER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def _new_entry(spark: SparkSession, folder: str, text: str) -> None:
    """Add a pointer entry named after the current time; never replaces an existing file."""
    jvm = spark.sparkContext._jvm
    fs, _ = _fs(spark, folder)
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    tmp = jvm.org.apache.hadoop.fs.Path(f"{folder}/.{name}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")):
        raise OSError(f"could not add pointer entry {name} under {folder}")


def _entries(spark: SparkSession, folder: str) -> list[str]:
    """Names of the pointer entries, oldest first."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if not st.getPath().getName().startswith("."))


class Version(NamedTuple):
    """One version of a table: its folder name, when it became current, and its schema (None for old entries)."""

    name: str
    since: dt.datetime
    schema: StructType | None


def _entry(spark: SparkSession, folder: str, name: str) -> Version:
    """What a pointer entry says: a JSON object, or in old entries just the version's name."""
    jvm = spark.sparkContext._jvm
    fs, p = _fs(spark, f"{folder}/{name}")
    stream = fs.open(p)
    try:
        text = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()
    if not text.startswith("{"):
        return Version(text, dt.datetime.fromtimestamp(int(name.split("-")[0]) / 1e9, dt.timezone.utc), None)
    said = json.loads(text)
    return Version(said["version"], dt.datetime.fromisoformat(said["since"]), StructType.fromJson(said["schema"]))


def history(spark: SparkSession, root: str, name: str) -> list[Version]:
    """Everything that was ever the current version of a table, oldest first."""
    folder = f"{root}/{name}/{POINTER}"
    return [_entry(spark, folder, entry) for entry in _entries(spark, folder)]


def versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """The names of the versions of a table that were ever made current, oldest first."""
    return [version.name for version in history(spark, root, name)]


def _current(spark: SparkSession, root: str, name: str) -> Version | None:
    folder = f"{root}/{name}/{POINTER}"
    entries = _entries(spark, folder)
    return _entry(spark, folder, entries[-1]) if entries else None


def current_path(spark: SparkSession, root: str, name: str) -> str | None:
    """The folder of the table's current version, or None when the table does not exist."""
    current = _current(spark, root, name)
    return f"{root}/{name}/{current.name}" if current else None


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    return current_path(spark, root, name) is not None


def read_version(spark: SparkSession, root: str, name: str, version: Version) -> DataFrame:
    """One version of a table, in the schema it was written with (so an empty one can be read too)."""
    reader = spark.read.schema(version.schema) if version.schema else spark.read
    return reader.parquet(f"{root}/{name}/{version.name}")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of a table."""
    current = _current(spark, root, name)
    if current is None:
        raise FileNotFoundError(f"no table {name} under {root}")
    return read_version(spark, root, name, current)


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder. Callers pass only what they have written themselves, in this process."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


@contextlib.contextmanager
def staged(df: DataFrame, root: str, name: str) -> Iterator[DataFrame]:
    """Compute ``df`` once and keep it as a table under ``root`` while a job derives several outputs from it."""
    spark, path = df.sparkSession, f"{root}/_staged_{name}-{uuid.uuid4().hex}"
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        delete(spark, path)


#: Versions that this process has written. Nothing else is ever removed.
_WRITTEN: set[str] = set()


def remove_version(spark: SparkSession, root: str, name: str, version: str) -> bool:
    """Delete the files of a table's version, if this process wrote them; says whether they are gone."""
    path = f"{root}/{name}/{version}"
    if path in _WRITTEN:
        delete(spark, path)
        _WRITTEN.discard(path)
    return not exists(spark, path)


def append(df: DataFrame, root: str, name: str, partition_by: str | None = None) -> None:
    """Add rows to the current version of table ``name``, or publish them as its first version."""
    current = current_path(df.sparkSession, root, name)
    if current is None:
        publish(df, root, name, partition_by=partition_by)
        return
    writer = df.write.mode("append")
    if partition_by:
        writer = _arranged(df, [partition_by]).write.mode("append").partitionBy(partition_by)
    writer.parquet(current)


def _arranged(df: DataFrame, parts: list[str]) -> DataFrame:
    """Range-partition on the storage key, so each task writes a contiguous run of partition values.

    A day then lands in few files, not one per task; the row's hash lets a
    day with many rows span several tasks and files. The number of tasks is
    given, or adaptive execution would let one task write all files of a small table.
    """
    spread = F.xxhash64(*[F.col(c) for c in df.columns if c not in parts])
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *parts, spread)


def fingerprint(df: DataFrame) -> dict[str, Column]:
    """Aggregates that tell two tables apart whatever their order: rows, and the sum and XOR of all row hashes.

    Equal tables have equal values; one changed, missing or repeated row changes them.
    """
    columns = [F.col("`" + c.replace("`", "``") + "`") for c in sorted(df.columns)]
    # A hash passes over nulls, so it also gets told where they are.
    row = F.xxhash64(*columns, *[c.isNull() for c in columns])
    return {
        "rows": F.count(F.lit(1)), "hash_sum": F.coalesce(F.sum(row.cast("decimal(20,0)")), F.lit(0).cast("decimal(30,0)")),
        "hash_xor": F.coalesce(F.bit_xor(row), F.lit(0).cast("bigint")),
    }


def check_copy(written: Observation, copy: DataFrame, what: str) -> None:
    """Compare what was counted while writing (see ``fingerprint``) with the rows that can be read back."""
    wanted = written.get
    found = copy.agg(*[value.alias(name) for name, value in fingerprint(copy).items()]).first().asDict()
    if wanted != found:
        raise RuntimeError(f"{what}: the copy has {found}, its source {wanted}")


def publish(
    df: DataFrame,
    root: str,
    name: str,
    version: str | None = None,
    partition_by: str | list[str] | None = None,
    arrange: bool = True,
    since: dt.datetime | None = None,
    counts: tuple[Observation, Mapping[str, Column]] | None = None,
) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` and repoint readers to it; return the new version.

    With ``partition_by`` and ``arrange`` the rows are first range-partitioned
    on the storage key; pass ``arrange=False`` when ``df`` is already laid out.
    ``since`` says when the version counts as current (default: now). ``counts``
    names aggregates to be taken of the rows while they are written.
    """
    spark = df.sparkSession
    version = version or f"v={uuid.uuid4().hex}"
    path = f"{root}/{name}/{version}"
    parts = [] if not partition_by else ([partition_by] if isinstance(partition_by, str) else list(partition_by))
    if parts and arrange:
        df = _arranged(df, parts)
    if counts:
        # Right under the write, where every row passes exactly once.
        df = df.observe(counts[0], *[value.alias(of) for of, value in counts[1].items()])
    writer = df.write.mode("errorifexists")
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)
    _WRITTEN.add(path)
    own = [f for f in df.schema.fields if f.name not in parts]
    schema = StructType([*own, *[df.schema[p] for p in parts]])
    since = since or dt.datetime.now(dt.timezone.utc)
    said = {"version": version, "since": since.isoformat(), "schema": schema.jsonValue()}
    _new_entry(spark, f"{root}/{name}/{POINTER}", json.dumps(said))
    return spark.read.schema(schema).parquet(path)
