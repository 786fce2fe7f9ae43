"""Tables from a few hand-written rows."""

from __future__ import annotations

import datetime as dt

from shelfscope.sources.schemas import SCHEMAS
from shelfscope.sources.tables import Tables, conform


def frame(spark, name: str, rows: list[dict]):
    """A table of declared schema from a few hand-written rows (unlisted columns null)."""
    schema = SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return conform(spark.createDataFrame(full, schema), name)


def bundle(spark, as_of: dt.date, **tables) -> Tables:
    """A ``Tables`` from hand-written rows; every table not given is empty."""
    names = {
        "stores": "stores", "categories": "categories", "suppliers": "suppliers", "products": "products",
        "customers": "customers", "promotions": "promotions", "sales_raw": "sales_transactions",
        "inventory_raw": "inventory_snapshots", "market_sizes": "market_sizes", "store_access": "store_access",
    }
    kwargs = {k: frame(spark, v, tables.get(k, [])) for k, v in names.items()}
    return Tables(as_of=as_of, **kwargs)
