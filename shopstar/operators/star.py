"""The star model: calendar, date filters, the fact joins, the dimensions.

Joins are plain inner joins and keep the export's semantics: a customer or
product listed k times multiplies each matching order k times. Both sides come
straight from a shuffle, so adaptive execution can split a hot key (a walk-in
account or a best-selling product), or broadcast a side it measures as small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.operators.cleaning import canonicalize_names
from shopstar.rules import LoadWindow

FACT_COLUMNS = [
    "order_id", "customer_id", "product_id", "order_date", "quantity", "order_rating",
    "total_amount", "order_year", "order_month", "order_quarter", "order_day_of_week",
]
DIM_DATE_COLUMNS = [
    "date_id", "year", "quarter", "month", "month_name", "day", "day_name", "day_of_week", "is_weekend",
]


def _date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def dim_date(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive with its calendar
    attributes. Monday is day 1; Saturday and Sunday are the weekend.

    Days are generated by ``spark.range`` so the rows are produced in parallel.
    """
    first, last = _date(start), _date(end)
    n_days = (last - first).days + 1
    days = spark.range(max(n_days, 0)).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("date_id")
    )
    d = F.col("date_id")
    return days.select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day"),
        F.date_format(d, "EEEE").alias("day_name"),
        (F.weekday(d) + 1).alias("day_of_week"),
        (F.weekday(d) >= 5).alias("is_weekend"),
    )


def filter_dates(df: DataFrame, start: str | dt.date | None, end: str | dt.date | None,
                 column: str = "order_date") -> DataFrame:
    """Keep rows with ``start <= column <= end`` (either bound optional).

    Bounds are date literals, so the predicate can reach a Parquet scan. When
    the table also carries ``order_year`` (the fact, stored partitioned by it),
    the same bounds are stated on that column too: a redundant condition for
    the result, but one that lets Spark skip whole year partitions.
    """
    c = F.col(column)
    cond = F.lit(True)
    year_col = "order_year" if column == "order_date" and "order_year" in df.columns else None
    if start is not None:
        cond = cond & (c >= F.lit(_date(start)))
        if year_col:
            cond = cond & (F.col(year_col) >= F.lit(_date(start).year))
    if end is not None:
        cond = cond & (c <= F.lit(_date(end)))
        if year_col:
            cond = cond & (F.col(year_col) <= F.lit(_date(end).year))
    return df.filter(cond)


def filter_year(df: DataFrame, year: int, column: str = "order_date") -> DataFrame:
    """Orders of one calendar year, as a date range rather than ``year(d) = n``."""
    return filter_dates(df, dt.date(year, 1, 1), dt.date(year, 12, 31), column)


def filter_future(df: DataFrame, as_of: str | dt.date, column: str = "order_date") -> DataFrame:
    """Drop rows dated after ``as_of``; rows on ``as_of`` stay."""
    return filter_dates(df, None, as_of, column)


def load_window(df: DataFrame, window: LoadWindow, column: str = "order_date") -> DataFrame:
    """Rows of the load year that are not after the as-of date."""
    end = min(dt.date(window.year, 12, 31), _date(window.as_of))
    return filter_dates(df, dt.date(window.year, 1, 1), end, column)


def join_known_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders of known customers; a customer listed k times gives k copies."""
    return orders.join(customers.select("customer_id"), "customer_id")


def join_product_price(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each order with the price of every catalogue row of its product."""
    return orders.join(products.select("product_id", "sales_price"), "product_id")


def order_amount(priced: DataFrame) -> Column:
    """Line amount: order quantity times catalogue price, unrounded."""
    return (F.col("quantity") * F.col("sales_price")).alias("total_amount")


def build_fact(orders: DataFrame, customers: DataFrame, products: DataFrame, window: LoadWindow) -> DataFrame:
    """The order fact for one year up to the as-of date.

    Date filters come first so they reach the scan; then the known-customer
    and price joins; ``total_amount`` is quantity times price.
    """
    dated = load_window(orders, window)
    known = join_known_customers(dated, customers)
    priced = join_product_price(known, products)
    return priced.select(
        *[order_amount(priced) if c == "total_amount" else F.col(c) for c in FACT_COLUMNS]
    )


def build_dimensions(customers: DataFrame, products: DataFrame, aliases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``dim_customer`` is the cleaned customers; ``dim_product`` the cleaned
    products with names mapped to their canonical spelling."""
    return customers, canonicalize_names(products, aliases).select(*products.columns)


def join_fact_product(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Each fact row with the canonical name of every product row of its id."""
    return fact.join(dim_product.select("product_id", "product_name"), "product_id")


def join_fact_customer(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Each fact row with the tier of every customer row of its id."""
    return fact.join(dim_customer.select("customer_id", "customer_tier"), "customer_id")
