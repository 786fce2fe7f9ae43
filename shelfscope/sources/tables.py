"""The table bundle every report works on, and the loader that builds it.

``Tables`` holds the eight base tables (plus optional side inputs) and the
reporting date ``as_of``. Reports never read the clock: every look-back
window is anchored on ``as_of``, and fact rows dated after it are ignored.

Fact tables may arrive with exact repeated rows. ``sales_between`` and
``inventory_between`` apply the date window first (so the filter reaches
the Parquet scan and its partition pruning) and then drop exact repeats.
Stock snapshot rows that agree on (date, store, product) are copies, so
snapshots are de-duplicated on that key alone: the shuffle then carries
only the columns a report reads instead of every column of the table.
Sales lines have no such key and are compared in full.
When the sales table is known to hold no repeats, pass
``deduplicated=True`` to skip that shuffle; stock rows are not affected.
The output of ``clean_sales`` is no such table: it lacks returns and
other lines without a positive total, which reports count.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, StringType, StructField, StructType, TimestampType

from shelfscope.sources.schemas import BASE_TABLES, SCHEMAS, SIDE_TABLES

DEFAULT_AS_OF = dt.date(2026, 6, 30)
# One stock snapshot row per store and product and day; rows equal on these are copies.
INVENTORY_KEY = ["inventory_date", "store_id", "product_id"]


def _changed(name: str, own: DataType, value: F.Column, declared: DataType) -> F.Column:
    """Does the cast lose something, such as cents beyond the second or the time of a date?"""
    if isinstance(declared, StringType):
        return F.lit(False)
    # Text is compared in a type that holds all it can say; other values are cast back.
    exact = own
    if isinstance(own, StringType):
        exact = {DecimalType: DecimalType(38, 18), DateType: TimestampType()}.get(type(declared), declared)
    return F.coalesce(F.col(name).try_cast(exact) != value.try_cast(exact), F.lit(False))


def declared_columns(df: DataFrame, name: str) -> tuple[list[F.Column], F.Column]:
    """The declared columns of table ``name`` matched by name and cast, and what could not be cast.

    A column missing from the source becomes a typed null, so an optional
    column (such as ``ordered_date`` on inventory) never breaks a report. So
    does a value that does not cast; the second result then says which one, and
    also names a value that the cast rounds or cuts (null for a row without such values).
    """
    own = {f.name: f.dataType for f in df.schema.fields}
    cols, problems = [], []
    for f in SCHEMAS[name].fields:
        if f.name not in own:
            value = F.lit(None).cast(f.dataType)
        elif own[f.name] == f.dataType:
            value = F.col(f.name)
        else:
            value = F.col(f.name).try_cast(f.dataType)
            text = F.concat(F.lit(f"unreadable {f.name}: "), F.col(f.name).cast("string"))
            problems.append(F.when(F.col(f.name).isNotNull() & (value.isNull() | _changed(f.name, own[f.name], value, f.dataType)), text))
        cols.append(value.alias(f.name))
    return cols, F.coalesce(*problems) if problems else F.lit(None).cast("string")


def conform(df: DataFrame, name: str) -> DataFrame:
    """The declared columns of ``name`` in declared order and types; see ``declared_columns``."""
    return df.select(*declared_columns(df, name)[0])


class Tables:
    """The base tables, optional side inputs and the reporting date ``as_of``.

    Tables are given either as DataFrames or as zero-argument loaders; a
    loader runs on first use only, so a report that reads three tables
    never lists the files of the other eight.
    """

    NAMES = (
        "stores", "categories", "suppliers", "products", "customers", "promotions", "sales_raw", "inventory_raw",
        "market_sizes", "store_access", "pos_events",
    )

    def __init__(
        self,
        as_of: dt.date = DEFAULT_AS_OF,
        deduplicated: bool = False,
        loaders: Mapping[str, Callable[[], DataFrame]] | None = None,
        **frames: DataFrame | None,
    ) -> None:
        unknown = set(frames) - set(self.NAMES)
        if unknown:
            raise TypeError(f"unknown tables: {', '.join(sorted(unknown))}")
        self.as_of = as_of
        self.deduplicated = deduplicated
        self._loaders = dict(loaders or {})
        self._frames = dict(frames)

    def __getattr__(self, name: str):
        if name in Tables.NAMES:
            frames = self.__dict__["_frames"]
            if name not in frames:
                loader = self.__dict__["_loaders"].get(name)
                frames[name] = loader() if loader is not None else None
            return frames[name]
        raise AttributeError(name)

    def replace(self, **changes) -> Tables:
        """A copy with some tables (or ``as_of`` / ``deduplicated``) replaced."""
        out = Tables(
            as_of=changes.pop("as_of", self.as_of),
            deduplicated=changes.pop("deduplicated", self.deduplicated),
            loaders=self._loaders,
            **self._frames,
        )
        out._frames.update(changes)
        return out

    @property
    def spark(self) -> SparkSession:
        return next(df for df in map(self.__getattr__, self.NAMES) if df is not None).sparkSession

    def at(self, as_of: dt.date) -> Tables:
        """The same tables for another reporting date."""
        return self.replace(as_of=as_of)

    def _window(
        self,
        df: DataFrame,
        date_col: str,
        start: dt.date | None,
        end: dt.date | None,
        key: list[str] | None = None,
        dedup: bool = True,
    ) -> DataFrame:
        end = self.as_of if end is None else min(end, self.as_of)
        cond = F.col(date_col).isNotNull() & (F.col(date_col) <= F.lit(end))
        if start is not None:
            cond = cond & (F.col(date_col) >= F.lit(start))
        out = df.filter(cond)
        # The de-duplication combines copies map-side before its shuffle, so
        # even a row repeated millions of times costs one row per task.
        if not dedup or (self.deduplicated and date_col == "sale_date"):
            return out
        return out.dropDuplicates(key) if key else out.dropDuplicates()

    def sales_between(self, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
        """Distinct sales lines with ``start <= sale_date <= min(end, as_of)``."""
        return self._window(self.sales_raw, "sale_date", start, end)

    def sales_last(self, days: int | None) -> DataFrame:
        """Distinct sales lines of the last ``days`` days (``as_of - days`` to ``as_of``)."""
        return self.sales_between(None if days is None else self.as_of - dt.timedelta(days=days))

    def inventory_rows_between(self, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
        """Inventory rows in the window *with* any copies, for consumers that keep one row per key anyway.

        Copies agree in every column, so a step that picks a single row per
        (date, store, product) or coarser gives the same result with or
        without them, and needs no de-duplication shuffle before it.
        """
        return self._window(self.inventory_raw, "inventory_date", start, end, dedup=False)

    def inventory_between(self, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
        """Distinct inventory rows with ``start <= inventory_date <= min(end, as_of)``."""
        return self._window(self.inventory_raw, "inventory_date", start, end, INVENTORY_KEY)

    def table(self, name: str) -> DataFrame:
        """A base table by its logical name, as loaded."""
        return {
            "stores": self.stores,
            "categories": self.categories,
            "suppliers": self.suppliers,
            "products": self.products,
            "customers": self.customers,
            "promotions": self.promotions,
            "sales_transactions": self.sales_raw,
            "inventory_snapshots": self.inventory_raw,
        }[name]


def text_schema(name: str) -> StructType:
    """The declared columns of a table, all as text: JSON read this way keeps every value as written."""
    return StructType([StructField(f.name, StringType()) for f in SCHEMAS[name].fields])


def read_raw(spark: SparkSession, source: str, fmt: str = "parquet", name: str | None = None) -> DataFrame:
    """Read a table given either a catalog name or a path (a path contains a slash), in its own types.

    With a logical ``name`` the fields of a JSON source are read as text,
    which keeps quoted numbers and skips schema inference (a full extra pass).
    """
    if "/" in source or source.endswith(f".{fmt}"):
        reader = spark.read.format(fmt)
        if name is not None and fmt == "json":
            reader = reader.schema(text_schema(name))
        return reader.load(source)
    return spark.table(source)


def read_source(spark: SparkSession, source: str, fmt: str = "parquet", name: str | None = None) -> DataFrame:
    """Read a table; with a logical ``name``, in that table's declared columns and types."""
    df = read_raw(spark, source, fmt, name)
    return df if name is None else conform(df, name)


def resolve_sources(base: str | None, mapping: Mapping[str, str] | None, fmt: str = "parquet") -> dict[str, str]:
    """Map each logical table name to a source.

    ``mapping`` entries win; other names default to ``<base>/<name>.<fmt>``
    when ``base`` is a folder holding such a file, or ``<base>/<name>``.
    """
    out: dict[str, str] = {}
    for name in BASE_TABLES + SIDE_TABLES:
        if mapping and name in mapping:
            out[name] = mapping[name]
        elif base is not None:
            candidate = os.path.join(base, f"{name}.{fmt}")
            if os.path.exists(candidate) or "://" in base:
                out[name] = candidate
            elif os.path.exists(os.path.join(base, name)):
                out[name] = os.path.join(base, name)
    return out


def load_tables(
    spark: SparkSession,
    base: str | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
    mapping: Mapping[str, str] | None = None,
    fmt: str = "parquet",
    deduplicated: bool = False,
    partial: bool = False,
) -> Tables:
    """Resolve the logical tables to sources and return the bundle for ``as_of``.

    Every base table must resolve, or with ``partial`` is None if it doesn't; the side inputs (market sizes, store
    access, point-of-sale feed) are optional.
    """
    sources = resolve_sources(base, mapping, fmt)
    missing = [n for n in BASE_TABLES if n not in sources]
    if missing and not partial:
        raise FileNotFoundError(f"no source for tables: {', '.join(missing)}")
    field = {"sales_transactions": "sales_raw", "inventory_snapshots": "inventory_raw"}

    def loader(name: str, source: str) -> Callable[[], DataFrame]:
        return lambda: read_source(spark, source, fmt, name)

    loaders = {field.get(n, n): loader(n, src) for n, src in sources.items()}
    return Tables(as_of=as_of, deduplicated=deduplicated, loaders=loaders)
