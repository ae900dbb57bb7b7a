"""Dashboard and daily-report jobs over the fact of the load window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.jobs.inputs import WINDOW, dimensions, fact_and_dimensions
from shopstar.jobs.inputs import fact as fact_rows
from shopstar.operators import analytics
from shopstar.operators.star import dim_date
from shopstar.plans import pipeline
from shopstar.sources.warehouse import materialize


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.kpi_summary(fact_rows(spark, folder), WINDOW.period_start, WINDOW.as_of)


def approx_kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_kpi_summary(fact_rows(spark, folder), WINDOW.period_start, WINDOW.as_of)


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_trend(fact_rows(spark, folder, ratings=False), WINDOW.period_start, WINDOW.as_of)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    fact, _, dim_product = fact_and_dimensions(spark, folder, ratings=False)
    return analytics.top_products(fact, dim_product, WINDOW.period_start, WINDOW.as_of)


def tier_analysis(spark: SparkSession, folder: str) -> DataFrame:
    fact, dim_customer, _ = fact_and_dimensions(spark, folder, ratings=False)
    return analytics.tier_analysis(fact, dim_customer, WINDOW.period_start, WINDOW.as_of)


def recent_months(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.recent_months(fact_rows(spark, folder, ratings=False))


def tier_report(spark: SparkSession, folder: str) -> DataFrame:
    fact, dim_customer, _ = fact_and_dimensions(spark, folder, ratings=False)
    return analytics.tier_report(fact, dim_customer)


def report_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.report_summary(fact_rows(spark, folder))


def catalog_summary(spark: SparkSession, folder: str) -> DataFrame:
    _, dim_product = dimensions(spark, folder)
    return analytics.catalog_summary(dim_product)


def weekday_sales(spark: SparkSession, folder: str) -> DataFrame:
    calendar = dim_date(spark, WINDOW.calendar_start, WINDOW.calendar_end)
    return analytics.weekday_sales(fact_rows(spark, folder, ratings=False), calendar)


def _labelled(datasets: dict[str, DataFrame]) -> DataFrame:
    """The rows of all sets, with the set's name in ``dataset``. Columns that a
    set doesn't have are null."""
    parts = [df.select(F.lit(name).alias("dataset"), "*") for name, df in datasets.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def dashboard_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's four result sets, computed from one written fact."""
    fact, dim_customer, dim_product = fact_and_dimensions(spark, folder)
    return _labelled(pipeline.dashboard_datasets(materialize(fact), dim_product, dim_customer, WINDOW))


def report_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """The daily report's three result sets, computed from one written fact."""
    fact, dim_customer, _ = fact_and_dimensions(spark, folder)
    return _labelled(pipeline.report_datasets(materialize(fact), dim_customer))
