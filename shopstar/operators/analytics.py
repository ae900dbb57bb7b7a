"""Dashboard and daily-report queries over the fact.

Money is summed as ``decimal(38,6)`` and only turned into a double at the end,
so totals are exact and do not depend on how rows are partitioned. Dashboard
figures are unrounded; report figures are rounded to 2 places half away from
zero (Spark's ``round``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar.operators.star import (
    filter_dates,
    join_fact_product,
    join_fact_customer,
)
from shopstar.sources.warehouse import deal_out

MONEY = "decimal(38,6)"


def money_sum(c: Column) -> Column:
    """Exact sum of a money column (as a decimal)."""
    return F.sum(c.cast(MONEY))


def _double(c: Column) -> Column:
    return c.cast("double")


def rounded_mean(total: Column, count: Column) -> Column:
    """An exact decimal total divided by a count, rounded to 2 places half
    away from zero, as a double (null for a zero count). These widths leave the
    quotient 18 decimals, so it is rounded once only."""
    return _double(F.round(F.try_divide(total.cast("decimal(26,6)"), count.cast("decimal(12,0)")), 2))


def _totals_by_id(rows: DataFrame, ids: Sequence[str], groups: Sequence[str] = ()) -> DataFrame:
    """Sums of the rows by their first id, and one row for every other id, within each
    of ``groups``. Each row has one id only, so that counting an id's column gives its
    distinct number.

    The ids are dealt out before they are grouped: no task holds more than its share.
    """
    figures = {"total_amount": F.col("total_amount").cast(MONEY), "line": F.lit(1)}
    if "order_rating" in rows.columns:
        figures["order_rating"] = F.col("order_rating").cast(MONEY)
    alone = lambda k: F.struct(
        *[F.when(F.lit(at == k), F.col(c)).alias(c) for at, c in enumerate(ids)],
        *[F.when(F.lit(k == 0), value).alias(name) for name, value in figures.items()])
    each = rows.select(*groups, F.inline(F.array(*[alone(k) for k in range(len(ids))])))
    sums = [F.sum("total_amount").alias("rev"), F.count("line").alias("n")]
    if "order_rating" in figures:
        sums += [F.sum("order_rating").alias("rating_sum"), F.count("order_rating").alias("ratings")]
    return deal_out(each, *ids).groupBy(*groups, *ids).agg(*sums)


def kpi_summary(fact: DataFrame, start: str | dt.date, as_of: str | dt.date) -> DataFrame:
    """Headline figures for the period; zeros, never nulls, when it is empty.

    Means are over fact rows (lines), while order and customer counts are
    distinct.
    """
    period = _totals_by_id(filter_dates(fact, start, as_of), ["order_id", "customer_id"])
    agg = period.agg(
        F.count("customer_id").alias("c"),
        F.count("order_id").alias("o"),
        F.sum("rev").alias("rev"),
        F.sum("n").alias("n"),
        F.try_divide(_double(F.sum("rating_sum")), F.sum("ratings")).alias("rating"),
    )
    return agg.select(
        F.col("c").cast("bigint").alias("total_customers"),
        F.col("o").cast("bigint").alias("total_orders"),
        F.coalesce(_double(F.col("rev")), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(_double(F.col("rev")) / F.col("n"), F.lit(0.0)).alias("avg_order_value"),
        F.coalesce(F.col("rating"), F.lit(0.0)).alias("avg_rating"),
    )


def approx_kpi_summary(fact: DataFrame, start: str | dt.date, as_of: str | dt.date,
                       rsd: float = 0.01) -> DataFrame:
    """``kpi_summary`` with HyperLogLog++ distinct counts (relative standard
    deviation ``rsd``) for facts too large for exact distinct counting; sums
    and means stay exact."""
    period = filter_dates(fact, start, as_of)
    agg = period.agg(
        F.approx_count_distinct("customer_id", rsd).alias("c"),
        F.approx_count_distinct("order_id", rsd).alias("o"),
        money_sum(F.col("total_amount")).alias("rev"),
        F.count(F.lit(1)).alias("n"),
        F.avg("order_rating").alias("rating"),
    )
    return agg.select(
        F.col("c").cast("bigint").alias("total_customers"),
        F.col("o").cast("bigint").alias("total_orders"),
        F.coalesce(_double(F.col("rev")), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(_double(F.col("rev")) / F.col("n"), F.lit(0.0)).alias("avg_order_value"),
        F.coalesce(F.col("rating"), F.lit(0.0)).alias("avg_rating"),
    )


def monthly_trend(fact: DataFrame, start: str | dt.date, as_of: str | dt.date) -> DataFrame:
    """Distinct orders and revenue per calendar month with rows, oldest first."""
    period = deal_out(filter_dates(fact, start, as_of), "order_id")
    return (
        period.groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(
            F.count_distinct("order_id").cast("bigint").alias("orders"),
            _double(money_sum(F.col("total_amount"))).alias("revenue"),
        )
        .orderBy("month")
    )


def top_products(fact: DataFrame, dim_product: DataFrame, start: str | dt.date, as_of: str | dt.date,
                 k: int = 10) -> DataFrame:
    """The ``k`` canonical product names with the highest period revenue,
    ties by name. Grouping is by name, so several ids can share a row."""
    period = filter_dates(fact, start, as_of)
    named = join_fact_product(period, dim_product)
    return (
        named.groupBy("product_name")
        .agg(
            _double(money_sum(F.col("total_amount"))).alias("revenue"),
            F.sum("quantity").cast("bigint").alias("quantity"),
        )
        .orderBy(F.desc("revenue"), F.asc("product_name"))
        .limit(k)
    )


def tier_analysis(fact: DataFrame, dim_customer: DataFrame, start: str | dt.date, as_of: str | dt.date) -> DataFrame:
    """Buying customers, revenue and mean line amount per tier in the period,
    over the fact joined to every customer row of its id."""
    period = filter_dates(fact, start, as_of)
    w = _totals_by_id(join_fact_customer(period, dim_customer).drop("order_rating"), ["customer_id"], ["customer_tier"])
    agg = w.groupBy("customer_tier").agg(
        F.count("customer_id").alias("customers"),
        F.sum("rev").alias("rev"),
        F.sum("n").alias("n"),
    )
    return agg.select(
        "customer_tier",
        "customers",
        _double(F.col("rev")).alias("revenue"),
        (_double(F.col("rev")) / F.col("n")).alias("avg_order"),
    )


def recent_months(fact: DataFrame, months: int = 6) -> DataFrame:
    """The latest ``months`` months that have rows, newest first, labelled
    ``yyyy-MM``, with rounded revenue and mean line amount."""
    agg = deal_out(fact, "order_id").groupBy(F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        F.count_distinct("order_id").cast("bigint").alias("total_orders"),
        money_sum(F.col("total_amount")).alias("rev"),
        F.sum("quantity").cast("bigint").alias("total_items_sold"),
        F.count(F.lit(1)).alias("n"),
    )
    return (
        agg.orderBy(F.desc("month"))
        .limit(months)
        .select(
            "month",
            "total_orders",
            _double(F.round(F.col("rev"), 2)).alias("total_revenue"),
            "total_items_sold",
            rounded_mean(F.col("rev"), F.col("n")).alias("avg_order_value"),
        )
        .orderBy(F.desc("month"))
    )


def tier_report(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per tier: buying customers, orders, revenue, mean line amount and
    revenue per buying customer, highest revenue first."""
    w = _totals_by_id(join_fact_customer(fact, dim_customer), ["order_id", "customer_id"], ["customer_tier"])
    agg = w.groupBy("customer_tier").agg(
        F.count("customer_id").alias("customer_count"),
        F.count("order_id").alias("total_orders"),
        F.sum("rev").alias("rev"),
        F.sum("n").alias("n"),
    )
    return agg.select(
        "customer_tier",
        "customer_count",
        "total_orders",
        _double(F.round(F.col("rev"), 2)).alias("total_revenue"),
        rounded_mean(F.col("rev"), F.col("n")).alias("avg_order_value"),
        rounded_mean(F.col("rev"), F.col("customer_count")).alias("revenue_per_customer"),
    ).orderBy(F.desc_nulls_first("total_revenue"), F.asc("customer_tier"))


def report_summary(fact: DataFrame) -> DataFrame:
    """Whole-fact headline: distinct customers, orders and products, revenue
    and mean rating (rounded). Empty input gives zero counts and null measures."""
    agg = _totals_by_id(fact, ["order_id", "customer_id", "product_id"]).agg(
        F.count("customer_id").alias("total_customers"),
        F.count("order_id").alias("total_orders"),
        F.sum("rev").alias("rev"),
        F.sum("rating_sum").alias("rating_sum"),
        F.sum("ratings").alias("ratings"),
        F.count("product_id").alias("unique_products"),
    )
    return agg.select(
        "total_customers",
        "total_orders",
        _double(F.round(F.col("rev"), 2)).alias("total_revenue"),
        rounded_mean(F.col("rating_sum"), F.col("ratings")).alias("avg_rating"),
        "unique_products",
    )


def catalog_summary(dim_product: DataFrame) -> DataFrame:
    """Per canonical name: catalogue rows, total stock and mean price."""
    return (
        dim_product.groupBy("product_name")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("product_count"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            money_sum(F.col("sales_price")).alias("_price_sum"),
            F.count("sales_price").alias("_prices"),
        )
        .select("product_name", "product_count", "total_quantity",
                rounded_mean(F.col("_price_sum"), F.col("_prices")).alias("avg_price"))
        .orderBy(F.asc_nulls_last("product_name"))
    )


def weekday_sales(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct orders and revenue per weekday through the calendar dimension;
    facts dated outside the calendar drop. The calendar has one row per day
    of a bounded range, so it is broadcast."""
    days = F.broadcast(calendar.select("date_id", "day_of_week", "day_name", "is_weekend"))
    joined = fact.join(days, fact["order_date"] == days["date_id"], "inner")
    return (
        deal_out(joined, "order_id").groupBy("day_of_week", "day_name", "is_weekend")
        .agg(
            F.count_distinct("order_id").cast("bigint").alias("orders"),
            _double(money_sum(F.col("total_amount"))).alias("revenue"),
        )
        .orderBy("day_of_week")
    )
