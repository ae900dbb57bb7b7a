"""Jobs that show and apply the cleaning rules on the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar import rules
from shopstar.functions import clean_string, null_if_missing, parse_mixed_date, read_double, read_int, read_long, strip_space
from shopstar.jobs.inputs import cleaned_customers, cleaned_orders, cleaned_products
from shopstar.operators import cleaning as ops
from shopstar.operators.quality import distinct_value_report, drop_incomplete as drop_incomplete_rows, invalid_rating_rows
from shopstar.sources import landing


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Each column of the customer export: position, stored name, normalised name."""
    raw = landing.read_landed(spark, folder, landing.TABLE_FILES["customers"])
    ops.normalize_headers(raw)  # fails on a collision
    rows = [(i + 1, name, ops.normalized_name(name)) for i, name in enumerate(raw.columns)]
    return spark.createDataFrame(rows, "position int, source_name string, column_name string")


def clean_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct stored city and its cleaned form."""
    raw = landing.raw_customers(spark, folder)
    return distinct_value_report(raw, "city", cleaned=clean_string)


def standardize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct stored order date and the date it parses to."""
    raw = landing.raw_orders(spark, folder)
    return distinct_value_report(raw, "order_date", parsed=parse_mixed_date)


def impute_constants(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows with missing city, tier and contact method defaulted;
    other values exactly as stored."""
    raw = ops.normalize_headers(landing.raw_customers(spark, folder))
    cols = ["customer_id", "city", "customer_tier", "preferred_contact_method"]
    nulled = raw.select(*[null_if_missing(F.col(c)).alias(c) if c != "customer_id" else F.col(c) for c in cols])
    return ops.impute_constants(nulled, rules.CUSTOMER_FILLS)


def _products_as_numbers(spark: SparkSession, folder: str) -> DataFrame:
    raw = landing.raw_products(spark, folder)
    return raw.select("product_id", *[read_double(F.col(c)).alias(c) for c in ("quantity", "cost", "sales_price")])


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Product stock, cost and price with nulls filled by exact column medians."""
    return ops.impute_median(_products_as_numbers(spark, folder), ["quantity", "cost", "sales_price"])


def approx_median_impute(spark: SparkSession, folder: str) -> DataFrame:
    """As ``impute_median`` with approximate medians (rank within 0.1%)."""
    return ops.impute_median(_products_as_numbers(spark, folder), ["quantity", "cost", "sales_price"],
                             exact=False, accuracy=1000)


def repair_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every order row's stored rating and its repaired value."""
    raw = landing.raw_orders(spark, folder)
    repaired = ops.repair_ratings(raw, "order_rating", output="repaired")
    return repaired.select("order_id", F.col("order_rating").alias("raw_rating"),
                           F.col("repaired").alias("order_rating"))


def clean_product_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct stored product name and its early tidy form."""
    raw = landing.raw_products(spark, folder)
    return distinct_value_report(raw, "product_name", product_name=ops.clean_product_name)


def canonicalize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct tidy product name and its canonical spelling."""
    raw = landing.raw_products(spark, folder)
    names = raw.select(ops.clean_product_name(F.col("product_name")).alias("product_name")).distinct()
    mapped = ops.canonicalize_names(names.withColumn("canonical_name", F.col("product_name")),
                                    landing.product_aliases(spark, folder), column="canonical_name")
    return mapped.select("product_name", "canonical_name")


def normalize_product_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct stored order product key and its trimmed join key."""
    raw = landing.raw_orders(spark, folder)
    return distinct_value_report(raw, "product_id", product_key=lambda c: strip_space(null_if_missing(c)))


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned_customers(spark, folder)


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned_orders(spark, folder)


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned_products(spark, folder)


def cast_types(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids, customer ids and quantities read as truncated integers."""
    raw = landing.raw_orders(spark, folder)
    return raw.select(
        F.col("order_id").alias("raw_order_id"),
        read_long(F.col("order_id")).alias("order_id"),
        read_long(F.col("customer_id")).alias("customer_id"),
        read_int(F.col("quantity")).alias("quantity"),
    )


def signup_date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct stored sign-up date with its parsed date, year, month, quarter."""
    raw = landing.raw_customers(spark, folder)
    parsed = distinct_value_report(raw, "signup_date", signup_date=parse_mixed_date)
    return parsed.withColumns(ops.date_parts(F.col("signup_date"), "signup"))


def order_date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct stored order date with its parsed date and parts."""
    raw = landing.raw_orders(spark, folder)
    parsed = distinct_value_report(raw, "order_date", order_date=parse_mixed_date)
    return parsed.withColumns(ops.date_parts(F.col("order_date"), "order", weekday_name=True))


def profit_margin(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned_products(spark, folder).select("product_id", "cost", "sales_price", "profit_margin")


def stock_value(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned_products(spark, folder).select("product_id", "quantity", "sales_price", "total_value")


def flag_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct stored gluten-free flag, its cleaned value and 0/1 code."""
    raw = landing.raw_products(spark, folder)
    cleaned = distinct_value_report(
        raw, "gluten_free",
        gluten_free=lambda c: F.coalesce(clean_string(c), F.lit(rules.GLUTEN_FREE_FILL)),
    )
    return cleaned.withColumn("is_gluten_free", ops.flag_value(F.col("gluten_free")))


def validate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows whose id is a number above zero, with that number."""
    raw = landing.raw_customers(spark, folder)
    return raw.select(F.col("customer_id").alias("raw_id"),
                      ops.valid_id_value(F.col("customer_id")).alias("id_value")).filter(
        F.col("id_value").isNotNull())


def require_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The order export unchanged, after checking its mandatory columns."""
    return ops.require_columns(landing.raw_orders(spark, folder))


def invalid_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return invalid_rating_rows(landing.raw_orders(spark, folder))


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    return drop_incomplete_rows(landing.raw_orders(spark, folder))
