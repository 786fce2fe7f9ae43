"""Declared schemas of the eight base tables and the side inputs.

Tables are conformed to these by column *name*: each declared column is
selected and cast, in declared order. ``REQUIRED`` lists the columns a
base-table load rejects a row for when null.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T


_SIMPLE = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


_FIELD = re.compile(r"\s*(\w+)\s+(decimal\(\d+,\d+\)|\w+)\s*(?:,|$)")


def _type(name: str) -> T.DataType:
    if name.startswith("decimal("):
        p, s = name[len("decimal(") : -1].split(",")
        return T.DecimalType(int(p), int(s))
    return _SIMPLE[name]


def _schema(spec: str) -> T.StructType:
    """Parse ``"name type, ..."`` into a nullable ``StructType``."""
    return T.StructType([T.StructField(n, _type(t), True) for n, t in _FIELD.findall(spec)])


SCHEMAS: dict[str, T.StructType] = {
    "stores": _schema(
        "store_id string, store_name string, region string, district string, address string, city string, "
        "state string, country string, postal_code string, latitude decimal(10,8), longitude decimal(11,8), "
        "store_type string, square_footage int, opening_date date, status string, manager_id string, "
        "created_at timestamp, updated_at timestamp"
    ),
    "categories": _schema(
        "category_id string, category_name string, parent_category_id string, category_level int, "
        "description string, is_active boolean, created_at timestamp, updated_at timestamp"
    ),
    "suppliers": _schema(
        "supplier_id string, supplier_name string, contact_person string, email string, phone string, "
        "address string, city string, country string, lead_time_days int, performance_rating decimal(3,2), "
        "payment_terms string, is_active boolean, created_at timestamp, updated_at timestamp"
    ),
    "products": _schema(
        "product_id string, sku string, product_name string, description string, category_id string, "
        "supplier_id string, brand string, size string, color string, weight decimal(10,2), "
        "unit_cost decimal(10,2), retail_price decimal(10,2), wholesale_price decimal(10,2), launch_date date, "
        "discontinue_date date, is_seasonal boolean, season string, is_active boolean, created_at timestamp, "
        "updated_at timestamp"
    ),
    "customers": _schema(
        "customer_id string, first_name string, last_name string, email string, phone string, "
        "date_of_birth date, gender string, address string, city string, state string, postal_code string, "
        "country string, registration_date date, loyalty_tier string, preferred_store_id string, "
        "email_opt_in boolean, sms_opt_in boolean, is_active boolean, created_at timestamp, updated_at timestamp"
    ),
    "promotions": _schema(
        "promotion_id string, promotion_name string, promotion_type string, description string, "
        "start_date date, end_date date, discount_percentage decimal(5,2), discount_amount decimal(10,2), "
        "min_purchase_amount decimal(10,2), applicable_products string, applicable_categories string, "
        "applicable_stores string, channel string, budget decimal(15,2), target_revenue decimal(15,2), "
        "is_active boolean, created_at timestamp, updated_at timestamp"
    ),
    "sales_transactions": _schema(
        "transaction_id string, sale_date date, sale_timestamp timestamp, store_id string, customer_id string, "
        "product_id string, sku string, quantity int, unit_price decimal(10,2), discount_amount decimal(10,2), "
        "tax_amount decimal(10,2), total_amount decimal(10,2), payment_method string, promotion_id string, "
        "sales_associate_id string, channel string, return_flag boolean, created_at timestamp"
    ),
    "inventory_snapshots": _schema(
        "inventory_date date, store_id string, product_id string, sku string, beginning_inventory int, "
        "received_quantity int, sold_quantity int, transferred_out int, transferred_in int, shrinkage int, "
        "ending_inventory int, safety_stock int, reorder_point int, max_stock int, last_received_date date, "
        "last_sold_date date, days_on_hand int, stockout_flag boolean, overstock_flag boolean, "
        "created_at timestamp, updated_at timestamp, ordered_date date"
    ),
    "market_sizes": _schema("category_name string, quarter_start date, total_market decimal(18,2)"),
    "store_access": _schema("user_name string, store_id string, granted_at timestamp"),
    "pos_events": _schema("event_id bigint, received_at timestamp, source string, payload string"),
}

BASE_TABLES = (
    "stores",
    "categories",
    "suppliers",
    "products",
    "customers",
    "promotions",
    "sales_transactions",
    "inventory_snapshots",
)

SIDE_TABLES = ("market_sizes", "store_access", "pos_events")

# Columns that may not be null in a loaded base table.
REQUIRED: dict[str, tuple[str, ...]] = {
    "stores": ("store_id", "store_name", "region"),
    "categories": ("category_id", "category_name"),
    "suppliers": ("supplier_id", "supplier_name"),
    "products": ("product_id", "sku", "product_name", "category_id"),
    "customers": ("customer_id",),
    "promotions": ("promotion_id", "promotion_name", "start_date", "end_date"),
    "sales_transactions": (
        "transaction_id",
        "sale_date",
        "sale_timestamp",
        "store_id",
        "product_id",
        "sku",
        "quantity",
        "unit_price",
        "total_amount",
    ),
    "inventory_snapshots": ("inventory_date", "store_id", "product_id", "sku"),
}

# Table keys, as used by the key checks and the latest-row logic.
KEYS: dict[str, tuple[str, ...]] = {
    "stores": ("store_id",),
    "categories": ("category_id",),
    "suppliers": ("supplier_id",),
    "products": ("product_id",),
    "customers": ("customer_id",),
    "promotions": ("promotion_id",),
    "sales_transactions": ("transaction_id",),
    "inventory_snapshots": ("inventory_date", "store_id", "product_id"),
}

# Storage partition column of each fact table.
PARTITION_BY: dict[str, str] = {"sales_transactions": "sale_date", "inventory_snapshots": "inventory_date"}

INVENTORY_QUANTITIES = (
    "beginning_inventory",
    "received_quantity",
    "sold_quantity",
    "transferred_out",
    "transferred_in",
    "shrinkage",
    "ending_inventory",
    "safety_stock",
    "reorder_point",
    "max_stock",
)
