"""Data-quality checks: gates, audits, key checks and quarantines.

Each returns a DataFrame, so a run can store or compare it; gates fail the
Spark job itself (``raise_error``) rather than collecting anything.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar.functions import null_if_missing, parse_mixed_date, read_decimal, strip_space
from shopstar.operators.cleaning import (
    clean_product_name,
    is_invalid_rating,
    normalize_headers,
    rating_statistics,
    rating_value,
    repaired_rating,
)
from shopstar.operators.entities import incomplete_condition, typed_orders
from shopstar.operators.star import filter_year, load_window
from shopstar.rules import LoadWindow, RATING_HIGH, RATING_LOW
from shopstar.sources.warehouse import deal_out, materialize


def date_parse_coverage(raw_orders: DataFrame, column: str = "order_date", gate: bool = True) -> DataFrame:
    """How many order dates parse, out of all rows; with ``gate`` the job
    fails instead when none does."""
    df = normalize_headers(raw_orders)
    agg = df.agg(
        F.count(parse_mixed_date(F.col(column))).alias("valid_dates"),
        F.count(F.lit(1)).alias("total_rows"),
    )
    if gate:
        agg = agg.filter(
            F.when(F.col("valid_dates") > 0, F.lit(True)).otherwise(
                F.raise_error(F.lit("no order date could be parsed"))
            )
        )
    return agg.select(F.col("valid_dates").cast("bigint"), F.col("total_rows").cast("bigint"))


def rating_audit(raw_orders: DataFrame, column: str = "order_rating") -> DataFrame:
    """Invalid raw ratings, how many the repair fixed, and the repaired range."""
    df = normalize_headers(raw_orders)
    r = rating_value(F.col(column))
    stats = df.agg(F.struct(*rating_statistics(r)).alias("s")).scalar()
    repaired = repaired_rating(r, stats["invalid_ratings"], stats["rating_median"])
    rows = df.select(is_invalid_rating(r).alias("bad_before"), repaired.alias("after"))
    agg = rows.agg(
        F.count_if("bad_before").alias("invalid_count"),
        F.count_if(is_invalid_rating(F.col("after"))).alias("still_bad"),
        F.min("after").alias("min_rating"),
        F.max("after").alias("max_rating"),
    )
    return agg.select(
        F.col("invalid_count").cast("bigint"),
        (F.col("invalid_count") - F.col("still_bad")).cast("bigint").alias("fixed_count"),
        "min_rating",
        "max_rating",
    )


def name_audit(raw_products: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct product names after the early tidy (``cleaned``) and after
    alias canonicalisation (``canonical``), with each stage's count."""
    df = normalize_headers(raw_products)
    cleaned = df.select(clean_product_name(F.col("product_name")).alias("product_name")).distinct()
    lookup = F.broadcast(aliases.select(F.col("alias"), F.col("canonical_name")))
    canonical = (
        cleaned.join(lookup, cleaned["product_name"] == lookup["alias"], "left")
        .select(F.coalesce("canonical_name", "product_name").alias("product_name"))
        .distinct()
    )
    stages = cleaned.withColumn("stage", F.lit("cleaned")).unionByName(
        canonical.withColumn("stage", F.lit("canonical"))
    )
    counts = stages.groupBy("stage").agg(F.count(F.lit(1)).cast("bigint").alias("distinct_names"))
    return stages.join(F.broadcast(counts), "stage").select("stage", "product_name", "distinct_names")


def stage_counts(stages: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named stage with its row count, all counted in one union."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        F.lit(name).alias("stage"), "row_count") for name, df in stages.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_stages(window: LoadWindow) -> list[Column]:
    """Counts of cleaned orders, those of the load year, and those of the load year
    not after the as-of date."""
    d = F.col("order_date")
    in_year = d.between(F.lit(dt.date(window.year, 1, 1)), F.lit(dt.date(window.year, 12, 31)))
    not_future = in_year & (d <= F.lit(dt.date.fromisoformat(window.as_of)))
    return [
        F.count(F.lit(1)).cast("bigint").alias("clean_orders"),
        F.count_if(in_year).cast("bigint").alias("orders_in_year"),
        F.count_if(not_future).cast("bigint").alias("orders_not_future"),
    ]


def order_stage_counts(orders: DataFrame, window: LoadWindow) -> DataFrame:
    """One row for each of ``order_stages``, counted in one aggregate pass."""
    wide = orders.agg(*order_stages(window))
    return wide.unpivot([], wide.columns, "stage", "row_count")


def future_date_audit(orders: DataFrame, window: LoadWindow, sample: int = 5) -> DataFrame:
    """Orders of the load year dated after the as-of date: their number, on
    each of the ``sample`` earliest distinct such dates."""
    in_year = filter_year(orders, window.year)
    future = in_year.filter(F.col("order_date") > F.lit(dt.date.fromisoformat(window.as_of)))
    per_day = future.groupBy("order_date").agg(F.count(F.lit(1)).alias("n"))
    total = future.agg(F.count(F.lit(1)).cast("bigint").alias("future_orders")).scalar()
    return per_day.orderBy("order_date").limit(sample).select("order_date", total.alias("future_orders"))


def load_totals(fact: DataFrame) -> DataFrame:
    """Control totals of a fact: rows and revenue (0 when empty)."""
    agg = fact.agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.sum(F.col("total_amount").cast("decimal(38,6)")).alias("rev"),
    )
    return agg.select("row_count", F.coalesce(F.col("rev").cast("double"), F.lit(0.0)).alias("total_revenue"))


def primary_key_check(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Null or repeated key values of each (table, key); unique keys give no rows.

    Only the keys are dealt out to be counted, so every task holds a bounded share
    of them, and a key repeated in a third of the rows takes little room.
    """
    parts = []
    for name, (df, key) in tables.items():
        k = F.col(key)
        text = F.date_format(k, "yyyy-MM-dd") if dict(df.dtypes)[key] == "date" else k.cast("string")
        counted = deal_out(df.select(key), key).groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        parts.append(
            counted.filter(k.isNull() | (F.col("row_count") > 1)).select(
                F.lit(name).alias("table_name"), text.alias("key_value"), "row_count"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def foreign_key_check(orders: DataFrame, customers: DataFrame, products: DataFrame, window: LoadWindow) -> DataFrame:
    """Dated orders of the load window whose customer or product is unknown:
    one row per order row and missing reference."""
    dated = load_window(orders, window).select("order_id", "customer_id", "product_id")
    missing_customer = dated.join(customers.select("customer_id"), "customer_id", "left_anti").select(
        "order_id", F.lit("customer").alias("missing_reference")
    )
    missing_product = dated.join(products.select("product_id"), "product_id", "left_anti").select(
        "order_id", F.lit("product").alias("missing_reference")
    )
    return missing_customer.unionByName(missing_product)


def drop_incomplete(raw_orders: DataFrame) -> DataFrame:
    """Raw order rows that cleaning drops, with a flag per unusable field."""
    typed = typed_orders(raw_orders.drop("order_rating"), gate=False)
    return typed.filter(incomplete_condition()).select(
        "raw_order_id",
        "ingested_at",
        F.col("order_date").isNull().alias("missing_date"),
        F.col("order_id").isNull().alias("missing_order_id"),
        F.col("customer_id").isNull().alias("missing_customer_id"),
        F.col("quantity").isNull().alias("missing_quantity"),
    )


def order_quarantine(raw_orders: DataFrame, customers: DataFrame, products: DataFrame, window: LoadWindow) -> DataFrame:
    """Every raw order row that yields no fact row, with the first reason:
    incomplete, other_year, future, unknown_customer, unknown_product.

    Rows are judged by their own fields first and written; only those still
    open are looked up among the known keys, with joins that never repeat rows.
    """
    d = F.col("order_date")
    own_reason = (
        F.when(incomplete_condition(), F.lit("incomplete"))
        .when((d < F.lit(dt.date(window.year, 1, 1))) | (d > F.lit(dt.date(window.year, 12, 31))), F.lit("other_year"))
        .when(d > F.lit(dt.date.fromisoformat(window.as_of)), F.lit("future"))
    )
    traced = ["raw_order_id", "ingested_at", "source_file"]
    typed = typed_orders(raw_orders.drop("order_rating"), gate=False)
    judged = materialize(typed.select(*traced, "customer_id", "product_id", own_reason.alias("reason")))
    still_open = judged.filter(F.col("reason").isNull()).drop("reason")
    customer_ids, product_ids = customers.select("customer_id"), products.select("product_id")
    unknown_customer = still_open.join(customer_ids, "customer_id", "left_anti")
    unknown_product = still_open.join(customer_ids, "customer_id", "left_semi").join(product_ids, "product_id", "left_anti")
    return (
        judged.filter(F.col("reason").isNotNull()).select(*traced, "reason")
        .unionByName(unknown_customer.select(*traced, F.lit("unknown_customer").alias("reason")))
        .unionByName(unknown_product.select(*traced, F.lit("unknown_product").alias("reason")))
    )


def customer_quarantine(raw_customers: DataFrame, column: str = "customer_id") -> DataFrame:
    """Raw customer rows whose id is unusable, with the reason: missing,
    not_numeric or not_positive. With the cleaned customers they make up
    every raw row."""
    df = normalize_headers(raw_customers)
    raw = F.col(column)
    text = strip_space(null_if_missing(raw))
    value = read_decimal(raw)
    reason = (
        F.when(text.isNull() | (text == ""), F.lit("missing"))
        .when(value.isNull(), F.lit("not_numeric"))
        .when(value <= 0, F.lit("not_positive"))
    )
    return (
        df.select(raw.alias("raw_id"), "ingested_at", "source_file", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def duplicate_order_audit(orders: DataFrame) -> DataFrame:
    """Order ids on more than one cleaned row: how many rows, how many
    distinct versions of (customer, product, quantity, date, rating), and the
    first and last landing time.

    Two plain aggregations (per version, then per order id) replace a
    distinct count, and both combine map-side.
    """
    version_cols = ["customer_id", "product_id", "quantity", "order_date", "order_rating"]
    per_version = orders.groupBy("order_id", *version_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ingested_at").alias("first"),
        F.max("ingested_at").alias("last"),
    )
    per_order = per_version.groupBy("order_id").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.min("first").alias("first_ingested"),
        F.max("last").alias("last_ingested"),
    )
    return per_order.filter(F.col("row_count") > 1)


def invalid_rating_rows(raw_orders: DataFrame, column: str = "order_rating") -> DataFrame:
    """Raw order rows whose rating is missing or outside 1 to 5."""
    df = normalize_headers(raw_orders)
    r = rating_value(F.col(column))
    return df.select(
        F.col("order_id").alias("raw_order_id"), F.col(column).alias("raw_rating"), r.alias("rating")
    ).filter(is_invalid_rating(F.col("rating"), RATING_LOW, RATING_HIGH))


def distinct_value_report(df: DataFrame, column: str, **derived) -> DataFrame:
    """One row per distinct stored value of ``column`` (null once) with
    expressions derived from it; used to show a cleaning rule value by value."""
    values = df.select(F.col(column).alias("raw_value")).distinct()
    return values.select("raw_value", *[expr(F.col("raw_value")).alias(name) for name, expr in derived.items()])



def landing_date(ts) -> "F.Column":
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def order_landing_delay(orders: DataFrame, late_after_days: int = 7) -> DataFrame:
    """How late cleaned order rows land, per landing month: rows, rows landing
    more than ``late_after_days`` after their order date, pre-orders (dated
    after they landed), and the median and largest delay in days.

    The exact median keeps one count per distinct delay per month, which is
    bounded by the range of delays, so the aggregation stays small.
    """
    delay = F.datediff(landing_date(F.col("ingested_at")), F.col("order_date"))
    staged = orders.select(F.trunc(landing_date(F.col("ingested_at")), "month").alias("landing_month"),
                           delay.alias("delay_days"))
    return staged.groupBy("landing_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("delay_days") > late_after_days).cast("bigint").alias("late_rows"),
        F.count_if(F.col("delay_days") < 0).cast("bigint").alias("preorder_rows"),
        F.median("delay_days").cast("double").alias("median_delay_days"),
        F.max("delay_days").alias("max_delay_days"),
    )


def product_price_conflicts(products: DataFrame) -> DataFrame:
    """Catalogue product ids listed with more than one sales price: their
    rows, distinct prices and price range. Each such id multiplies every
    matching order line in the fact."""
    per_price = products.filter(F.col("product_id").isNotNull()).groupBy("product_id", "sales_price").agg(
        F.count(F.lit(1)).alias("n"))
    per_id = per_price.groupBy("product_id").agg(
        F.sum("n").cast("bigint").alias("catalogue_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_prices"),
        F.min("sales_price").alias("min_price"),
        F.max("sales_price").alias("max_price"),
    )
    return per_id.filter(F.col("distinct_prices") > 1)
