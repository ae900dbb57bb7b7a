"""Streaming jobs over the landed order table, each run to completion twice
(the second run is a restart that must neither lose nor repeat rows)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.jobs.inputs import WINDOW, cleaned_customers, cleaned_products
from shopstar.sources import landing
from shopstar.sources.releases import Releases
from shopstar.sources.warehouse import materialize, read_table, run_folder
from shopstar.streaming import orders as feed_jobs

# As a pattern the name matches a single file and a folder of part files alike.
ORDER_FILES = f"{{{landing.TABLE_FILES['orders']}.parquet}}"


def stream_order_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land the order feed into the raw landing table; return the table."""
    out = run_folder(spark, "stream_order_landing")
    for _ in range(2):
        feed = feed_jobs.order_feed(spark, f"{folder}/{ORDER_FILES}")
        feed_jobs.run_to_end(feed_jobs.land_orders(feed, f"{out}/landing/orders", f"{out}/_checkpoint"))
    return read_table(spark, f"{out}/landing/orders")


def stream_clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the order feed batch by batch into the processed order table, by the
    rating rule of all stored orders."""
    out = run_folder(spark, "stream_clean_orders")
    rules = Releases(spark, f"{out}/rating_rules")
    feed_jobs.store_rating_rule(rules, WINDOW.as_of, landing.raw_orders(spark, folder))
    for _ in range(2):
        ratings = feed_jobs.stored_rating_rule(rules, WINDOW.as_of)
        feed = feed_jobs.order_feed(spark, f"{folder}/{ORDER_FILES}")
        feed_jobs.run_to_end(
            feed_jobs.clean_orders_per_batch(feed, ratings, f"{out}/processed/orders", f"{out}/_checkpoint"))
    return read_table(spark, f"{out}/processed/orders").drop("batch_id")


def stream_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Running monthly orders and revenue over the order feed, priced against
    the cleaned customer and product tables."""
    out = run_folder(spark, "stream_monthly_revenue")
    # The static sides are re-read by every micro-batch: clean and project them
    # once and continue from the checkpointed copies.
    customers = materialize(cleaned_customers(spark, folder).select("customer_id"))
    products = materialize(cleaned_products(spark, folder).select("product_id", "sales_price"))
    for _ in range(2):
        feed = feed_jobs.order_feed(spark, f"{folder}/{ORDER_FILES}")
        priced = feed_jobs.priced_feed(feed, customers, products, WINDOW.as_of)
        feed_jobs.run_to_end(feed_jobs.running_monthly_revenue(priced, out))
    return feed_jobs.monthly_revenue_result(spark, out).orderBy(F.col("month"))
