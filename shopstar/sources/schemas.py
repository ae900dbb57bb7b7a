"""Declared schemas: the raw landing tables and the four star tables."""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_SIMPLE: dict[str, DataType] = {
    "string": StringType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "boolean": BooleanType(),
}


def _type(name: str) -> DataType:
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", name)
    return DecimalType(int(m.group(1)), int(m.group(2))) if m else _SIMPLE[name]


def columns(spec: str) -> StructType:
    """A nullable schema from ``"name type, name type, ..."`` (the types used here)."""
    fields = []
    for item in spec.split(", "):
        name, type_name = item.split(" ")
        fields.append(StructField(name, _type(type_name), True))
    return StructType(fields)

RAW_ORDERS = columns(
    "order_id string, customer_id string, product_id string, quantity string, order_date string, "
    "order_rating string, ingested_at timestamp, source_file string"
)
RAW_CUSTOMERS = columns(
    "customer_id string, city string, signup_date string, customer_tier string, "
    "prefered_contact_method string, ingested_at timestamp, source_file string"
)
RAW_PRODUCTS = columns(
    "product_id string, product_name string, gluten_free string, quantity string, cost string, "
    "sales_price string"
)
PRODUCT_ALIASES = columns("alias string, canonical_name string")

# The star's declared tables. Money is decimal(18,4): sums do not depend on
# partitioning, and four places keep a half-cent median exact.
STAR_TABLES: dict[str, StructType] = {
    "dim_customer": columns(
        "customer_id bigint, city string, signup_date date, signup_year int, signup_month int, "
        "signup_quarter int, customer_tier string, preferred_contact_method string, "
        "created_at timestamp, updated_at timestamp"
    ),
    "dim_product": columns(
        "product_id string, product_name string, gluten_free string, is_gluten_free int, quantity int, "
        "cost decimal(18,4), sales_price decimal(18,4), profit_margin decimal(18,4), "
        "total_value decimal(18,4), created_at timestamp, updated_at timestamp"
    ),
    "dim_date": columns(
        "date_id date, year int, quarter int, month int, month_name string, day int, day_name string, "
        "day_of_week int, is_weekend boolean"
    ),
    "fact_orders": columns(
        "order_id bigint, customer_id bigint, product_id string, order_date date, quantity int, "
        "order_rating decimal(3,2), total_amount decimal(18,4), order_year int, order_month int, "
        "order_quarter int, order_day_of_week string, created_at timestamp, updated_at timestamp"
    ),
}

# Keys the star declares (Parquet has no constraints; the key check reports them).
STAR_KEYS: dict[str, str] = {
    "dim_customer": "customer_id",
    "dim_product": "product_id",
    "dim_date": "date_id",
    "fact_orders": "order_id",
}
