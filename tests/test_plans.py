"""Physical plans: native expressions only, pruned scans, pruned partitions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopstar.functions import read_double
from shopstar.jobs import cleaning, quality, reports, star
from shopstar.jobs.inputs import fact as fact_rows
from shopstar.operators.campaigns import buying_history
from shopstar.operators.cleaning import text_rating_statistics
from shopstar.operators.entities import order_statistics
from shopstar.operators.star import filter_dates, join_known_customers
from shopstar.sources import landing
from shopstar.sources.warehouse import write_partitioned_sorted
from shopstar.streaming.orders import row_level_orders

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def full_plan(df):
    qe = df._jdf.queryExecution()
    return qe.optimizedPlan().toString() + qe.executedPlan().toString()


@pytest.mark.parametrize("job", [
    cleaning.clean_customers, cleaning.clean_orders, cleaning.clean_products, star.join_fact_customer,
    reports.kpi_summary, reports.tier_report, reports.top_products, quality.order_quarantine,
    quality.duplicate_order_audit, star.incremental_fact_merge,
])
def test_no_python_evaluation(spark, data_dir, job):
    text = full_plan(job(spark, f"{data_dir}/sf0.001"))
    assert not any(node in text for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, data_dir):
    text = plan(cleaning.cast_types(spark, f"{data_dir}/sf0.001"))
    schema = text[text.index("ReadSchema"):].split("\n")[0]
    assert "order_id" in schema and "quantity" in schema
    assert "order_date" not in schema and "ingested_at" not in schema


def test_no_window_without_partitioning(spark, data_dir):
    for job in (star.incremental_fact_merge, quality.future_date_audit, reports.recent_months):
        text = plan(job(spark, f"{data_dir}/sf0.001"))
        for line in text.split("\n"):
            if "Window [" in line:
                assert "partitionspec=[]" not in line.replace(" ", "").lower()


def test_period_filter_prunes_fact_partitions(spark, data_dir, scratch):
    fact = star.build_fact(spark, f"{data_dir}/sf0.001")
    path = f"{scratch}/fact"
    write_partitioned_sorted(fact, path, ["order_year", "order_month"], ["order_date", "customer_id", "product_id"])
    stored = spark.read.parquet(path)
    text = plan(filter_dates(stored, "2026-03-01", "2026-03-31").agg(F.count(F.lit(1))))
    assert "PartitionFilters: [isnotnull(order_year" in text
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date,2026-03-01)" in text


def test_fact_has_no_cross_join(spark, data_dir):
    text = plan(fact_rows(spark, f"{data_dir}/sf0.001"))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_hot_customer_is_split(spark):
    """Half of the orders belong to one customer, who is listed twice."""
    limits = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k, None) for k in limits}
    try:
        for k, v in limits.items():
            spark.conf.set(k, v)
        orders = spark.range(0, 200_000, 1, 16).select(
            F.col("id").alias("order_id"), F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id")).alias("customer_id"))
        customers = spark.range(0, 1000).select(F.col("id").alias("customer_id"))
        joined = join_known_customers(orders, customers.union(customers.where("customer_id = 1")))
        assert len(joined.collect()) == 2 * 100_001 + 499
        assert "skew=true" in plan(joined)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_monthly_trend_reads_only_its_columns(spark, data_dir):
    text = plan(reports.monthly_trend(spark, f"{data_dir}/sf0.001"))
    schemas = [line.split("ReadSchema")[1] for line in text.split("\n") if "ReadSchema" in line and "order_date" in line]
    assert schemas and not any(c in s for s in schemas for c in ("order_rating", "ingested_at", "source_file"))


def test_feed_rows_are_filtered_by_values_already_parsed(spark, data_dir):
    text = plan(row_level_orders(landing.raw_orders(spark, f"{data_dir}/sf0.001")))
    filters = [line for line in text.split("\n") if "Filter" in line]
    assert filters and not any("RLIKE" in line for line in filters)


def test_rating_statistics_do_not_parse_dates(spark):
    ratings = spark.createDataFrame([("4",), ("2",), ("43",)], "_order_rating string")
    assert order_statistics(ratings).asDict() == {"invalid_ratings": 1, "rating_median": 3.0}


def test_repeated_ratings_are_read_once(spark):
    ratings = spark.createDataFrame([(r,) for r in ["4"] * 5 + ["2"] * 2 + ["1", "43", "43", "x", None]], "_order_rating string")
    found = text_rating_statistics(ratings, "_order_rating", read_double)
    assert found.first().asDict() == {"invalid_ratings": 4, "rating_median": 4.0}
    below = plan(found)
    assert "RLIKE" not in below[below.rindex("HashAggregate(keys=[_order_rating"):]  # rows are counted before a text is read
    assert text_rating_statistics(ratings.limit(0), "_order_rating", read_double).first().asDict() == {"invalid_ratings": 0, "rating_median": 3.0}


def test_buying_days_are_shuffled_before_they_are_repeated(spark):
    days = spark.createDataFrame([(1, dt.date(2026, 1, 5))], "customer_id long, order_date date")
    text = plan(buying_history(days, [dt.date(2026, 2, 1), dt.date(2026, 3, 1)], 30))
    assert "Exchange" not in text[:text.index("Generate")]
