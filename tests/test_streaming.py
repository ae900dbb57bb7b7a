"""Streaming jobs: restarts neither lose nor repeat rows."""

import os

import pytest
from pyspark.sql import functions as F

from shopstar.jobs import streams
from shopstar.jobs.inputs import WINDOW, cleaned_customers, cleaned_products
from shopstar.operators.entities import clean_orders
from shopstar.sources import landing
from shopstar.sources.releases import Releases
from shopstar.streaming import orders as feed_jobs
from shopstar.testing import compare


def test_landing_survives_restarts(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    source = os.path.join(scratch, "feed")
    raw = landing.raw_orders(spark, folder)
    parts = raw.randomSplit([0.5, 0.5], seed=3)
    out, ck = os.path.join(scratch, "landing"), os.path.join(scratch, "ck")
    for i, part in enumerate(parts):
        part.write.mode("overwrite").parquet(os.path.join(source, f"batch={i}"))
        for _ in range(2):
            feed_jobs.run_to_end(feed_jobs.land_orders(feed_jobs.order_feed(spark, source + "/*"), out, ck))
    assert compare(spark.read.parquet(out).collect(), raw.collect()) is None


def test_monthly_revenue_matches_batch(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    streamed = streams.stream_monthly_revenue(spark, folder)
    customers, products = cleaned_customers(spark, folder), cleaned_products(spark, folder)
    batch = feed_jobs.priced_feed(landing.raw_orders(spark, folder), customers, products, WINDOW.as_of)
    expected = batch.groupBy("month").agg(F.count_distinct("order_id").alias("orders"),
                                          F.sum("total_amount").cast("double").alias("revenue"))
    assert compare(streamed.collect(), expected.collect()) is None


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_clean_orders_stream_does_not_depend_on_how_files_land(spark, data_dir, scratch, order):
    raw = landing.raw_orders(spark, f"{data_dir}/odd")
    # made-up ratings, valid in the first file and invalid in the others
    parts = [part.withColumn("order_rating", F.lit(rating)) for part, rating in zip(raw.randomSplit([0.3, 0.3, 0.4], seed=5), ("4.5", "43", "-1"))]
    whole = parts[0].union(parts[1]).union(parts[2])
    rules = Releases(spark, f"{scratch}/rules")
    feed_jobs.store_rating_rule(rules, "v1", whole)
    for at in order:
        parts[at].write.parquet(f"{scratch}/feed/batch={at}")
        for _ in range(2):
            feed = feed_jobs.order_feed(spark, f"{scratch}/feed/*")
            feed_jobs.run_to_end(feed_jobs.clean_orders_per_batch(feed, feed_jobs.stored_rating_rule(rules, "v1"), f"{scratch}/out", f"{scratch}/ck"))
    found = spark.read.parquet(f"{scratch}/out").drop("batch_id")
    assert {r.order_rating for r in found.select("order_rating").distinct().collect()} == {4.0, 4.5}
    assert compare(found.collect(), clean_orders(whole).collect()) is None


def test_monthly_revenue_state_across_batches_and_restarts(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    raw = landing.raw_orders(spark, folder)
    customers, products = cleaned_customers(spark, folder), cleaned_products(spark, folder)
    source, out = os.path.join(scratch, "feed"), os.path.join(scratch, "monthly")
    # Repeated order ids land in different batches, so the running distinct
    # count must remember ids across batches and restarts.
    for i, part in enumerate(raw.randomSplit([0.4, 0.3, 0.3], seed=11)):
        part.write.mode("overwrite").parquet(os.path.join(source, f"batch={i}"))
        for _ in range(2):
            priced = feed_jobs.priced_feed(feed_jobs.order_feed(spark, source + "/*"), customers, products,
                                           WINDOW.as_of)
            feed_jobs.run_to_end(feed_jobs.running_monthly_revenue(priced, out))
    streamed = feed_jobs.monthly_revenue_result(spark, out)
    batch = feed_jobs.priced_feed(raw, customers, products, WINDOW.as_of)
    expected = batch.groupBy("month").agg(F.count_distinct("order_id").alias("orders"),
                                          F.sum("total_amount").cast("double").alias("revenue"))
    assert compare(streamed.collect(), expected.collect()) is None


@pytest.mark.parametrize("job", [streams.stream_order_landing, streams.stream_monthly_revenue])
def test_a_folder_of_part_files_gives_the_same_as_one_file(spark, data_dir, scratch, job):
    single = f"{data_dir}/sf0.001"
    for name in ("shop_orders", "shop_customers", "shop_products", "product_aliases"):
        spark.read.parquet(f"{single}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    rows = [sorted(map(str, job(spark, folder).collect())) for folder in (single, scratch)]
    assert rows[0] and rows[0] == rows[1]
