"""Column-expression helpers shared by every report.

Everything here returns a ``Column`` built from built-in Spark functions, so
all of it stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ladder(branches: Sequence[tuple[Column, object]], default: object) -> Column:
    """First-match label ladder: ``[(cond, value), ...]`` then ``default``.

    A null condition counts as false, so null inputs fall through to the
    default, which is how every classification in the reports behaves.
    """
    out = None
    for cond, value in branches:
        v = value if isinstance(value, Column) else F.lit(value)
        out = F.when(cond, v) if out is None else out.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return d if out is None else out.otherwise(d)


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, null when ``den`` is zero or null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def pct(num: str | Column, den: str | Column) -> Column:
    return ratio(num, den) * F.lit(100.0)


def growth_pct(cur: str | Column, prev: str | Column) -> Column:
    """Percent change, 0 unless the base is positive."""
    p = col(prev)
    return F.when(p > 0, (col(cur).cast("double") - p.cast("double")) / p.cast("double") * 100.0).otherwise(
        F.lit(0.0)
    )


def money(c: str | Column, precision: int = 20) -> Column:
    return col(c).cast(f"decimal({precision},2)")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """UTC hour of day (0-23) of a timestamp, independent of the session time zone."""
    return F.pmod(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def week_start(d: str | Column) -> Column:
    """Monday on or before a date."""
    return F.trunc(col(d), "week")


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d), "month")


def days_before(as_of: dt.date, days: int) -> dt.date:
    return as_of - dt.timedelta(days=days)


def first_of_month(d: dt.date) -> dt.date:
    return d.replace(day=1)


def first_of_quarter(d: dt.date) -> dt.date:
    return dt.date(d.year, 3 * ((d.month - 1) // 3) + 1, 1)


def add_months(d: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic on a Python date, clamping the day like Spark's ``add_months``."""
    y, m = divmod(d.month - 1 + months, 12)
    y += d.year
    m += 1
    last = (dt.date(y + (m // 12), m % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(y, m, min(d.day, last))


def monday_of(d: dt.date) -> dt.date:
    return d - dt.timedelta(days=d.weekday())


def last_day_of_month(d: dt.date) -> dt.date:
    return add_months(first_of_month(d), 1) - dt.timedelta(days=1)


def daily_sales_target(area: str | Column, high: int = 15000, mid: int = 10000, low: int = 6000) -> Column:
    """Daily sales target by floor area: > 12,000 sq ft, > 8,000 sq ft, else (null too)."""
    a = col(area)
    return ladder([(a > 12000, high), (a > 8000, mid)], low).cast("int")


def daily_transaction_target(area: str | Column) -> Column:
    a = col(area)
    return ladder([(a > 12000, 100), (a > 8000, 75)], 50).cast("int")


def stock_alert(
    stockout: Column, ending: Column, safety: Column, reorder: Column, overstock: Column, days_on_hand: Column
) -> tuple[Column, Column]:
    """Alert type and priority of one stock position (first match wins)."""
    branches = [
        (stockout, ("STOCKOUT", "CRITICAL")),
        (ending <= safety, ("LOW_STOCK", "HIGH")),
        (ending <= reorder, ("REORDER_NEEDED", "MEDIUM")),
        (overstock, ("OVERSTOCK", "LOW")),
        (days_on_hand > 60, ("SLOW_MOVING", "LOW")),
    ]
    alert = ladder([(c, v[0]) for c, v in branches], "NORMAL")
    prio = ladder([(c, v[1]) for c, v in branches], "NONE")
    return alert, prio


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int | None, rank_col: str = "rank"
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order`` and number them 1..k.

    ``order`` must end with the grain's key so that the result is
    deterministic. Spark plans this as a ``WindowGroupLimit`` that also
    trims each map-side partition before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    out = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    if k is not None:
        out = out.filter(F.col(rank_col) <= k)
    return out


def top_k(df: DataFrame, order: Sequence[Column], k: int | None, rank_col: str = "rank") -> DataFrame:
    """Global top-k with a 1..k rank.

    With a ``k`` the input is first cut to ``k`` rows by a distributed
    ``TakeOrderedAndProject``-style limit, so the single-partition ranking
    only ever sees ``k`` rows.
    """
    base = df.orderBy(*order).limit(k) if k is not None else df
    return top_k_per_group(base, [], order, None, rank_col)
