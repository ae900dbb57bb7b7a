"""Reading the landed raw tables.

Business columns are read as text exactly as exported, bound to the declared
schema by column name; missing-value tokens are nulled by the cleaning
expressions, not here, so the raw values stay inspectable.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopstar.operators.cleaning import null_missing_tokens
from shopstar.sources import schemas
from shopstar.sources.warehouse import path_exists, spread_scan

RAW_TABLES: dict[str, StructType] = {
    "customers": schemas.RAW_CUSTOMERS,
    "orders": schemas.RAW_ORDERS,
    "products": schemas.RAW_PRODUCTS,
}
TABLE_FILES = {
    "customers": "shop_customers",
    "orders": "shop_orders",
    "products": "shop_products",
    "aliases": "product_aliases",
}


class MissingInputError(FileNotFoundError):
    """A landed input is absent."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one landed table; fail if it is absent rather than yield no rows.

    With ``schema`` the declared columns are selected by name and cast, so a
    table whose columns are stored in another order still binds correctly.
    A table that arrives in fewer splits than the cluster has cores (one large
    row group, one unsplittable file) is spread first (``spread_scan``).
    """
    path = table_path(folder, name)
    if not path_exists(spark, path) and not os.path.exists(path):
        raise MissingInputError(f"landed table not found: {path}")
    df = spread_scan(spark.read.parquet(path))
    if schema is None:
        return df
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise MissingInputError(f"{path} lacks declared columns: {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, folder, TABLE_FILES["orders"], schemas.RAW_ORDERS)


def raw_customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, folder, TABLE_FILES["customers"], schemas.RAW_CUSTOMERS)


def raw_products(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, folder, TABLE_FILES["products"], schemas.RAW_PRODUCTS)


def product_aliases(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, folder, TABLE_FILES["aliases"], schemas.PRODUCT_ALIASES)


def extract_bundle(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three raw inputs of one landing folder, business columns as text
    with missing tokens as null. Every input must exist."""
    return {
        name: null_missing_tokens(read_landed(spark, folder, TABLE_FILES[name], schema))
        for name, schema in RAW_TABLES.items()
    }


def landed_between(rows: DataFrame, start: str | dt.date | None, end: str | dt.date | None) -> DataFrame:
    """Rows landed from the day ``start`` on and before the day ``end`` (UTC, either
    optional). Rows without a landing time count as landed before all others."""
    landed = F.col("ingested_at")
    midnight = lambda day: F.lit(dt.datetime.fromisoformat(str(day)).replace(tzinfo=dt.timezone.utc))
    if start is not None:
        rows = rows.where(landed >= midnight(start))
    if end is not None:
        rows = rows.where((landed < midnight(end)) | landed.isNull() if start is None else landed < midnight(end))
    return rows
