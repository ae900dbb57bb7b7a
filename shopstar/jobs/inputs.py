"""Shared inputs of the jobs: landed tables, cleaned tables, the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstar.operators.entities import clean_customers, clean_orders, clean_products
from shopstar.operators.star import build_dimensions, build_fact
from shopstar.rules import LoadWindow
from shopstar.sources import landing

WINDOW = LoadWindow()


def cleaned_customers(spark: SparkSession, folder: str) -> DataFrame:
    return clean_customers(landing.raw_customers(spark, folder))


def cleaned_orders(spark: SparkSession, folder: str, ratings: bool = True) -> DataFrame:
    """Cleaned orders; without ``ratings`` the rating column is neither read nor
    repaired and holds its default."""
    raw = landing.raw_orders(spark, folder)
    return clean_orders(raw if ratings else raw.drop("order_rating"))


def cleaned_products(spark: SparkSession, folder: str) -> DataFrame:
    return clean_products(landing.raw_products(spark, folder))


def fact(spark: SparkSession, folder: str, window: LoadWindow = WINDOW, ratings: bool = True) -> DataFrame:
    """The order fact of the load window, computed from the landed tables."""
    return build_fact(
        cleaned_orders(spark, folder, ratings), cleaned_customers(spark, folder), cleaned_products(spark, folder), window
    )


def fact_and_dimensions(spark: SparkSession, folder: str, window: LoadWindow = WINDOW, ratings: bool = True
                        ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The fact, ``dim_customer`` and ``dim_product`` from one set of cleaned
    tables, so the cleaners' statistics jobs run once."""
    customers, products = cleaned_customers(spark, folder), cleaned_products(spark, folder)
    dim_customer, dim_product = build_dimensions(customers, products, landing.product_aliases(spark, folder))
    return build_fact(cleaned_orders(spark, folder, ratings), customers, products, window), dim_customer, dim_product


def dimensions(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """``dim_customer`` and ``dim_product`` from the landed tables."""
    return build_dimensions(
        cleaned_customers(spark, folder), cleaned_products(spark, folder), landing.product_aliases(spark, folder)
    )
