"""Data-quality jobs: profiles, gates, audits, key checks and quarantines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstar.jobs.inputs import WINDOW, cleaned_customers, cleaned_orders, cleaned_products, fact_and_dimensions
from shopstar.jobs.inputs import fact as fact_rows
from shopstar.operators import quality
from shopstar.operators.cleaning import missing_profile as profile
from shopstar.operators.cleaning import null_missing_tokens
from shopstar.operators.star import dim_date
from shopstar.sources import landing
from shopstar.sources.warehouse import overwrite_table, read_table, run_folder


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile(null_missing_tokens(landing.raw_orders(spark, folder)))


def date_parse_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return quality.date_parse_coverage(landing.raw_orders(spark, folder))


def rating_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.rating_audit(landing.raw_orders(spark, folder))


def name_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.name_audit(landing.raw_products(spark, folder), landing.product_aliases(spark, folder))


def row_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows after each stage, raw exports to the fact. The three order stages
    are counted in one pass over the cleaned orders."""
    orders = quality.order_stage_counts(cleaned_orders(spark, folder), WINDOW)
    others = quality.stage_counts({
        "raw_customers": landing.raw_customers(spark, folder),
        "raw_orders": landing.raw_orders(spark, folder),
        "raw_products": landing.raw_products(spark, folder),
        "clean_customers": cleaned_customers(spark, folder),
        "clean_products": cleaned_products(spark, folder),
        "fact": fact_rows(spark, folder),
    })
    return others.unionByName(orders)


def future_date_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.future_date_audit(cleaned_orders(spark, folder), WINDOW)


def load_totals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.load_totals(fact_rows(spark, folder))


def primary_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Null or repeated keys of the four star tables."""
    fact, dim_customer, dim_product = fact_and_dimensions(spark, folder)
    return quality.primary_key_check({
        "dim_customer": (dim_customer, "customer_id"),
        "dim_product": (dim_product, "product_id"),
        "dim_date": (dim_date(spark, WINDOW.calendar_start, WINDOW.calendar_end), "date_id"),
        "fact_orders": (fact, "order_id"),
    })


def foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.foreign_key_check(
        cleaned_orders(spark, folder), cleaned_customers(spark, folder), cleaned_products(spark, folder), WINDOW
    )


def order_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write every raw order row that yields no fact row, with its reason, to
    the order quarantine table and return it."""
    rejected = quality.order_quarantine(
        landing.raw_orders(spark, folder), cleaned_customers(spark, folder), cleaned_products(spark, folder), WINDOW
    )
    path = f"{run_folder(spark, 'order_quarantine')}/quarantine/orders"
    overwrite_table(rejected, path)
    return read_table(spark, path)


def customer_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write raw customer rows with an unusable id, with the reason, to the
    customer quarantine table and return it."""
    rejected = quality.customer_quarantine(landing.raw_customers(spark, folder))
    path = f"{run_folder(spark, 'customer_quarantine')}/quarantine/customers"
    overwrite_table(rejected, path)
    return read_table(spark, path)


def duplicate_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_order_audit(cleaned_orders(spark, folder))


def order_landing_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Landing delay of cleaned orders per landing month."""
    return quality.order_landing_delay(cleaned_orders(spark, folder))


def product_price_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Product ids listed with more than one price in the cleaned catalogue."""
    return quality.product_price_conflicts(cleaned_products(spark, folder))
