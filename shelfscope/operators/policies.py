"""Audience policies for extracts: row filtering by store grants and masking of personal data.

These prepare data for an audience; they are not a security boundary. The
caller supplies the user's identity and groups.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_rows_by_store(df: DataFrame, access: DataFrame, user_name: str, groups: Iterable[str]) -> DataFrame:
    """Rows of ``df`` the user may see.

    Store managers see the stores granted to them in ``access``
    (``user_name``, ``store_id``); this test comes first, so a user who is
    also an executive stays restricted. Executives see every row; anyone
    else sees none. The grant list is reduced to distinct store ids and
    applied as a semi-join, so repeated grants never duplicate rows.
    """
    groups = set(groups)
    if "store_managers" in groups:
        granted = access.filter(F.col("user_name") == F.lit(user_name)).select("store_id").distinct()
        return df.join(granted, "store_id", "left_semi").select(*df.columns)
    if "executives" in groups:
        return df
    return df.filter(F.lit(False))


def mask_value(column: str, groups: Iterable[str], keep: int = 3) -> F.Column:
    """The masked form of a text column for the reader's groups.

    Customer service sees the value; analysts see its first ``keep``
    characters followed by ``***`` (null stays null); everyone else sees
    ``***``.
    """
    groups = set(groups)
    c = F.col(column)
    if "customer_service" in groups:
        return c
    if "analysts" in groups:
        return F.concat(F.substring(c, 1, keep), F.lit("***"))
    return F.lit("***")


def mask_pii(customers: DataFrame, groups: Iterable[str]) -> DataFrame:
    """Customer extract with the email masked for the reader's groups."""
    return customers.select(
        "customer_id", "first_name", "last_name", mask_value("email", groups).alias("email"), "loyalty_tier",
        "preferred_store_id",
    )
