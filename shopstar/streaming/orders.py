"""Streaming jobs over landed order files.

Exactly-once rests on two Spark mechanisms: the file source records which
files each micro-batch took, and every sink here is idempotent per batch (the
file sink commits a batch once; ``foreachBatch`` writes replace the partition
or table that the batch owns), so a batch replayed after a crash rewrites the
same output instead of adding to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstar.functions import clean_text, parse_mixed_date, read_int, read_long
from shopstar.operators.entities import ORDER_COLUMNS, RatingRule, clean_orders, rating_rule, typed_row
from shopstar.operators.star import join_known_customers, join_product_price
from shopstar.sources import schemas
from shopstar.sources.releases import Releases, read_named_table, replace_table
from shopstar.sources.warehouse import read_table


def order_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The order files landing at ``path``, a folder or a pattern, as a stream
    bound to the declared raw schema (the schema is enforced, never inferred).
    Files are taken oldest first."""
    reader = spark.readStream.schema(schemas.RAW_ORDERS).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def land_orders(feed: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Append the feed, unchanged, to the landing table. Runs until the files
    present at start are processed, then stops."""
    return (
        feed.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def store_rating_rule(rules: Releases, name: str, raw: DataFrame) -> None:
    """Keep the rating rule of all orders landed so far as version ``name``."""
    rule = rating_rule(raw)
    replace_table(rules, name, raw.sparkSession.createDataFrame([(rule.invalid_ratings, rule.rating_median)], "invalid_ratings long, rating_median double"))


def stored_rating_rule(rules: Releases, name: str) -> RatingRule:
    return RatingRule(**read_named_table(rules, name).first().asDict())


def clean_orders_per_batch(feed: DataFrame, ratings: RatingRule, table_path: str, checkpoint: str) -> StreamingQuery:
    """Clean each landed micro-batch and write it to the processed order table
    under its batch id. Replaying a batch replaces its partition.

    No batch holds the whole rating column, so all take the repair rule from
    ``ratings``. A stream that always gets the same version (``stored_rating_rule``)
    gives each row the same values whichever files land together.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        cleaned = clean_orders(batch, gate=False, ratings=ratings).select(*ORDER_COLUMNS)
        (
            cleaned.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(table_path)
        )

    return (
        feed.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def row_level_orders(feed: DataFrame) -> DataFrame:
    """The order cleaning rules that need no whole-column statistic: typed
    ids and quantity, trimmed product key, parsed date; incomplete rows
    dropped."""
    texts = ["order_id", "customer_id", "product_id", "quantity", "order_date"]
    typed = feed.select(*[clean_text(c).alias(c) for c in texts]).select(
        typed_row(
            read_long("order_id", cleaned=True).alias("order_id"),
            read_long("customer_id", cleaned=True).alias("customer_id"),
            read_int("quantity", cleaned=True).alias("quantity"),
            parse_mixed_date("order_date", cleaned=True).alias("order_date"),
        ),
        "product_id",
    )
    return typed.filter(
        F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()
        & F.col("quantity").isNotNull() & F.col("order_date").isNotNull()
    )


def priced_feed(feed: DataFrame, customers: DataFrame, products: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Cleaned feed rows dated on or before ``as_of``, paired with every
    matching customer and product row (stream-static joins) and priced."""
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    orders = row_level_orders(feed).filter(F.col("order_date") <= F.lit(day))
    priced = join_product_price(join_known_customers(orders, customers), products)
    return priced.select(
        F.trunc("order_date", "month").alias("month"),
        "order_id",
        (F.col("quantity") * F.col("sales_price")).cast("decimal(38,6)").alias("total_amount"),
    )


def running_monthly_revenue(priced: DataFrame, folder: str) -> list[StreamingQuery]:
    """Two stateful queries keep the monthly figures current as rows arrive.

    Revenue is a running sum per month. The distinct order count is a running
    count over a streaming de-duplication of (month, order id), whose state is
    spread over the shuffle partitions by key. Both emit their complete (small,
    one row per month) result each batch and replace their table with it, so
    a replayed batch rewrites the same rows.
    """

    def replace(path: str):
        def write(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(path)
        return write

    revenue = priced.groupBy("month").agg(F.sum("total_amount").alias("revenue"))
    orders = priced.select("month", "order_id").dropDuplicates(["month", "order_id"]).groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"))
    queries = []
    for name, frame in (("revenue", revenue), ("orders", orders)):
        queries.append(
            frame.writeStream.outputMode("complete")
            .foreachBatch(replace(f"{folder}/{name}"))
            .option("checkpointLocation", f"{folder}/_checkpoints/{name}")
            .trigger(availableNow=True)
            .start()
        )
    return queries


def monthly_revenue_result(spark: SparkSession, folder: str) -> DataFrame:
    """The current monthly figures, from the two tables the queries keep."""
    revenue = read_table(spark, f"{folder}/revenue")
    orders = read_table(spark, f"{folder}/orders")
    return orders.join(revenue, "month", "inner").select(
        F.col("month").cast("date").alias("month"),
        F.col("orders").cast("bigint").alias("orders"),
        F.col("revenue").cast("double").alias("revenue"),
    )


def run_to_end(queries: list[StreamingQuery] | StreamingQuery) -> None:
    """Wait for available-now queries to finish; re-raise a failure."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


__all__ = [
    "clean_orders_per_batch",
    "land_orders",
    "monthly_revenue_result",
    "order_feed",
    "priced_feed",
    "row_level_orders",
    "run_to_end",
    "running_monthly_revenue",
    "store_rating_rule",
    "stored_rating_rule",
]
