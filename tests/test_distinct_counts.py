"""Reports that count distinct ids, on sales made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopstar.operators import analytics
from shopstar.operators.star import dim_date

START, END = "2026-01-01", "2026-09-15"


def made_up_sales(spark):
    """Few large parts, as a join leaves them: 300 rows of 100 orders and 7 customers."""
    n = F.col("id")
    return spark.range(300).coalesce(1).select(
        (n % 100).alias("order_id"), (n % 7).alias("customer_id"), F.concat(F.lit("P"), n % 5).alias("product_id"),
        F.date_add(F.lit(dt.date(2026, 1, 1)), (n % 60).cast("int")).alias("order_date"), F.lit(2).alias("quantity"),
        (n % 5 + 1).cast("double").alias("order_rating"), F.lit(1.5).alias("total_amount"), n.cast("timestamp").alias("ingested_at"))


def tiers(spark):
    return spark.range(7).select(F.col("id").alias("customer_id"), F.when(F.col("id") < 3, "Gold").otherwise("Bronze").alias("customer_tier"),
                                 F.concat(F.lit("City "), F.col("id") % 2).alias("city"))


def test_headline_figures(spark):
    fact = made_up_sales(spark)
    assert tuple(analytics.kpi_summary(fact, START, END).first()) == (7, 100, 450.0, 1.5, 3.0)
    assert tuple(analytics.report_summary(fact).first()) == (7, 100, 450.0, 3.0, 5)
    assert tuple(analytics.kpi_summary(fact.limit(0), START, END).first()) == (0, 0, 0.0, 0.0, 0.0)
    assert tuple(analytics.report_summary(fact.limit(0)).first()) == (0, 0, None, None, 0)


def test_tiers_count_each_id_once(spark):
    found = [tuple(r)[:3] for r in analytics.tier_report(made_up_sales(spark), tiers(spark)).collect()]
    assert found == [("Bronze", 4, 100), ("Gold", 3, 100)]
