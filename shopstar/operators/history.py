"""The daily report's headline for every past day, each as known at that day's end.

Recomputing the report once per day would read all sales hundreds of times. But a
sale shows in the reports of one stretch of days only: from the day when its order,
that version of it and its customer had landed, until the order's next version lands.
So every sale is read once, and adds to the figures where its stretch begins and
takes away where it ends.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar.operators.analytics import money_sum
from shopstar.operators.quality import landing_date
from shopstar.operators.star import join_product_price, load_window, order_amount
from shopstar.rules import LoadWindow
from shopstar.sources.warehouse import materialize


def sale_stretches(orders: DataFrame, customers: DataFrame, products: DataFrame, window: LoadWindow) -> DataFrame:
    """Every version of a sale that some report of the year showed, with the first
    day that showed it (``start``) and the first that no longer did (``end``).

    ``orders`` and ``customers`` are all landed cleaned rows; exact repeats count once.
    """
    landed = landing_date(F.col("ingested_at"))
    # only an order's last landing of a day is ever reported: at most one row per day
    versions = orders.groupBy("order_id", landed.alias("landed")).agg(F.max("ingested_at").alias("ingested_at"))
    replaced = F.lead("landed").over(Window.partitionBy("order_id").orderBy("landed"))
    known = customers.groupBy("customer_id").agg(F.min(landed).alias("known"))
    dated = load_window(orders, window).dropDuplicates().join(versions.withColumn("replaced", replaced), ["order_id", "ingested_at"])
    priced = join_product_price(dated.join(known, "customer_id"), products)
    after = F.lit(dt.date.fromisoformat(window.as_of) + dt.timedelta(days=1))
    return priced.select(
        "order_id", "customer_id", "product_id", "order_rating", order_amount(priced),
        F.greatest("order_date", "landed", "known").alias("start"), F.least("replaced", after).alias("end"),
    ).where("start < end")


def _steps(stretches: DataFrame, **figures: F.Column) -> DataFrame:
    """How much each figure changes per day."""
    begin = F.struct(F.col("start").alias("day"), *[value.alias(name) for name, value in figures.items()])
    finish = F.struct(F.col("end").alias("day"), *[(-value).alias(name) for name, value in figures.items()])
    return stretches.select(F.inline(F.array(begin, finish))).groupBy("day").agg(*[money_sum(F.col(name)).alias(name) for name in figures])


def _distinct_steps(stretches: DataFrame, key: str, figure: str) -> DataFrame:
    """How the number of different keys changes per day. Overlapping stretches of a
    key are cut so that they follow each other. Of those that begin together only the
    longest matters, so a key has one row per day at most, however often it sells."""
    longest = stretches.groupBy(key, "start").agg(F.max("end").alias("end"))
    before = F.max("end").over(Window.partitionBy(key).orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    return _steps(longest.select(F.greatest("start", before).alias("start"), "end").where("start < end"), **{figure: F.lit(1)})


def report_history(orders: DataFrame, customers: DataFrame, products: DataFrame, window: LoadWindow) -> DataFrame:
    """One row per day of the year up to the as-of date: the headline that a report
    run at the end of that day showed. Days without sales have zeros and nulls."""
    stretches = materialize(sale_stretches(orders, customers, products, window))
    steps = _steps(stretches, revenue=F.col("total_amount").cast("decimal(38,6)"), rating=F.col("order_rating").cast("decimal(38,6)"), lines=F.lit(1))
    for key, figure in {"customer_id": "customers", "order_id": "orders", "product_id": "products"}.items():
        steps = steps.unionByName(_distinct_steps(stretches, key, figure), allowMissingColumns=True)
    first, last = dt.date(window.year, 1, 1), dt.date.fromisoformat(window.as_of)
    days = orders.sparkSession.range((last - first).days + 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("day"))
    names = ["customers", "orders", "revenue", "rating", "lines", "products"]
    daily = days.join(steps, "day", "left").groupBy("day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names])
    so_far = Window.partitionBy(F.year("day")).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # a year of days
    totals = daily.select("day", *[F.sum(c).over(so_far).alias(c) for c in names])
    sold = lambda value: F.when(F.col("lines") > 0, value)
    return totals.select(
        F.col("day").alias("report_date"), F.col("customers").cast("bigint").alias("total_customers"), F.col("orders").cast("bigint").alias("total_orders"),
        sold(F.col("revenue").cast("double")).alias("total_revenue"),
        sold(F.col("rating").cast("double") / F.col("lines").cast("double")).alias("avg_rating"),
        F.col("products").cast("bigint").alias("unique_products"),
    )
