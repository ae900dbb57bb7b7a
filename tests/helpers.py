"""Small builders for hand-made test inputs; every row passed to them is
made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

LANDED_AT = dt.datetime(2026, 1, 1, 12, 0, 0)


def text_frame(spark: SparkSession, columns: list[str], rows: list[tuple]) -> DataFrame:
    """A DataFrame of nullable text columns."""
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    return spark.createDataFrame(rows, schema)


def raw_orders(spark: SparkSession, rows: list[tuple], with_rating: bool = True) -> DataFrame:
    """Raw order rows: (order_id, customer_id, product_id, quantity, order_date[, order_rating])."""
    cols = ["order_id", "customer_id", "product_id", "quantity", "order_date"] + (["order_rating"] if with_rating else [])
    schema = ", ".join(f"{c} string" for c in cols) + ", ingested_at timestamp, source_file string"
    return spark.createDataFrame([(*r, LANDED_AT, "orders_20260101.csv") for r in rows], schema)


def raw_customers(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Raw customer rows: (customer_id, city, signup_date, customer_tier, prefered_contact_method)."""
    schema = ("customer_id string, city string, signup_date string, customer_tier string, "
              "prefered_contact_method string, ingested_at timestamp, source_file string")
    return spark.createDataFrame([(*r, LANDED_AT, "customers_20260101.csv") for r in rows], schema)


def raw_products(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Raw product rows: (product_id, product_name, gluten_free, quantity, cost, sales_price)."""
    return text_frame(spark, ["product_id", "product_name", "gluten_free", "quantity", "cost", "sales_price"], rows)


def column(df: DataFrame, name: str) -> list:
    return [r[name] for r in df.collect()]
