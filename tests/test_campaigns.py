"""Scores of repeat buyers, and the report history, on landed tables and on rows made
up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from shopstar.operators.campaigns import repeat_buyer_scores
from shopstar.operators.history import report_history
from shopstar.rules import LoadWindow
from shopstar.sources.warehouse import WriteCounts

UTC = dt.timezone.utc


def test_scores_in_a_session_that_counted_writes(spark, scratch):
    counts = WriteCounts()
    counts.watch(spark.range(5), F.count(F.lit(1)).alias("n")).write.parquet(f"{scratch}/counted")
    assert counts.figures() == {"n": 5}
    rows = spark.range(300).select((F.col("id") % 40).alias("customer_id"), F.date_sub(F.lit(dt.date(2026, 8, 16)), (F.col("id") % 200).cast("int")).alias("order_date"))
    assert repeat_buyer_scores(rows, ["2026-08-16"], "2026-09-15", scratch).checkpoint().count() == 40


def test_later_sales_do_not_change_scores(spark, scratch):
    day = F.date_sub(F.lit(dt.date(2026, 8, 16)), ((F.col("id") * 37) % 400).cast("int"))
    past = spark.range(600).select((F.col("id") % 70).alias("customer_id"), day.alias("order_date"))
    later = spark.createDataFrame([(3, dt.date(2026, 8, 17)), (4, dt.date(2026, 9, 15)), (99, dt.date(2026, 9, 1)), (5, dt.date(2026, 9, 16))], past.schema)
    run = lambda rows, name: {r.customer_id: r for r in repeat_buyer_scores(rows, ["2026-08-16"], "2026-09-15", f"{scratch}/{name}").collect()}
    before, after = run(past, "a"), run(past.union(later), "b")
    assert before.keys() == after.keys()
    assert all(before[c].score == pytest.approx(after[c].score, abs=1e-6) for c in before)
    assert {c for c in after if after[c].bought} == {3, 4}


def test_scores_without_history(spark, scratch):
    rows = spark.createDataFrame([(1, dt.date(2026, 8, 10))], "customer_id long, order_date date")
    assert [tuple(r) for r in repeat_buyer_scores(rows, ["2026-08-16"], "2026-08-20", scratch).collect()] == [(dt.date(2026, 8, 16), 1, None, 0.5)]
    assert repeat_buyer_scores(rows.limit(0), ["2026-08-16"], "2026-09-15", scratch).isEmpty()


def test_report_history_shows_what_had_landed(spark):
    at = lambda day: dt.datetime(2026, 1, day, 23, tzinfo=UTC)
    orders = spark.createDataFrame(
        [
            (1, 7, "P1", 1, dt.date(2026, 1, 2), 4.0, at(3)),  # lands a day late
            (1, 7, "P1", 5, dt.date(2026, 1, 2), 2.0, at(5)),  # its correction
            (2, 7, "P1", 2, dt.date(2026, 1, 4), 3.0, at(1)),  # a pre-order
            (3, 8, "P1", 1, dt.date(2026, 1, 2), 5.0, at(2)),  # its customer lands on the 6th
            (3, 8, "P1", 1, dt.date(2025, 1, 2), 5.0, at(7)),  # and then it leaves the year
        ] * 2,
        "order_id long, customer_id long, product_id string, quantity int, order_date date, order_rating double, ingested_at timestamp",
    )
    customers = spark.createDataFrame([(7, at(1)), (7, at(6)), (8, at(6))], "customer_id long, ingested_at timestamp")
    products = spark.createDataFrame([("P1", 10.0)], "product_id string, sales_price double")
    found = [tuple(r)[1:] for r in report_history(orders, customers, products, LoadWindow(as_of="2026-01-08")).orderBy("report_date").collect()]
    nothing = (0, 0, None, None, 0)
    assert found == [
        nothing, nothing, (1, 1, 10.0, 4.0, 1), (1, 2, 30.0, 3.5, 1), (1, 2, 70.0, 2.5, 1),
        (2, 3, 80.0, pytest.approx(10 / 3), 1), (1, 2, 70.0, 2.5, 1), (1, 2, 70.0, 2.5, 1),
    ]
