"""The dashboard's figures kept as stored sums, to which changed sales are applied.

A mart holds customers, orders and revenue per item: the whole period, a month, a
tier or a product name. Revenue and orders change by the orders that changed. A
customer counts for an item as long as any sale is left, so the number of sales per
customer and item is stored too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.operators.analytics import money_sum
from shopstar.sources.warehouse import deal_out

ITEM = ["mart_name", "item"]


def with_tier(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales with their customer's tier. ``customers`` has one row per id."""
    return sales.join(customers.select("customer_id", "customer_tier"), "customer_id")


def by_item(sales: DataFrame) -> DataFrame:
    """Each signed sale once for every mart."""
    items = {"kpi_summary": F.lit("all"), "monthly_trend": F.date_format("order_date", "yyyy-MM"), "tier_analysis": F.col("customer_tier")}
    if "product_name" in sales.columns:
        items["top_products"] = F.col("product_name")
    each = F.inline(F.array(*[F.struct(F.lit(name).alias("mart_name"), item.alias("item")) for name, item in items.items()]))
    return sales.select("order_id", "customer_id", "total_amount", "sign", each)


def mart_changes(before: DataFrame, after: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What to add to stored marts when ``after`` takes the place of ``before``:
    sales per customer and item, and orders and revenue per item. Both tables
    hold all sales of the orders that they name.

    Sales are dealt out by order before they are repeated for every mart."""
    rows = before.withColumn("sign", F.lit(-1)).unionByName(after.withColumn("sign", F.lit(1)))
    buyers = by_item(rows).groupBy("customer_id", *ITEM).agg(F.sum("sign").alias("sales"))
    orders = by_item(deal_out(rows, "order_id")).groupBy("order_id", *ITEM).agg(
        (F.max(F.greatest("sign", F.lit(0))) + F.min(F.least("sign", F.lit(0)))).alias("orders"), money_sum(F.col("total_amount") * F.col("sign")).alias("revenue")
    )
    totals = orders.groupBy(*ITEM).agg(F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(38,6)").alias("revenue"))
    return buyers, totals.select(*ITEM, F.lit(0).cast("long").alias("customers"), "orders", "revenue")


def merge_buyers(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Sales per customer and item after the changes, and as ``sales_before``."""
    rows = stored.withColumn("sales_before", F.col("sales")).unionByName(changes.withColumn("sales_before", F.lit(0)))
    return rows.groupBy("customer_id", *ITEM).agg(F.sum("sales").alias("sales"), F.sum("sales_before").alias("sales_before"))


def merge_marts(stored: DataFrame, changes: DataFrame, buyers: DataFrame) -> DataFrame:
    """The marts after the changes; items without sales are gone. ``buyers`` comes
    from ``merge_buyers``."""
    count = (F.col("sales") > 0).cast("long") - (F.col("sales_before") > 0).cast("long")
    gained = buyers.groupBy(*ITEM).agg(F.sum(count).alias("customers"))
    rows = stored.unionByName(changes).unionByName(gained, allowMissingColumns=True)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    return rows.groupBy(*ITEM).agg(
        total("customers").alias("customers"), total("orders").alias("orders"), total("revenue").cast("decimal(38,6)").alias("revenue")
    ).where("orders > 0")


def compare_marts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every figure of two states side by side, 0 where an item has no sales."""
    figures = {"customers": "bigint", "orders": "bigint", "revenue": "double"}
    side = lambda marts, name: marts.select(*ITEM, *[F.col(c).alias(f"{c}_{name}") for c in figures])
    joined = side(before, "before").join(side(after, "after"), ITEM, "full")
    return joined.select(*ITEM, *[F.coalesce(f"{c}_{state}", F.lit(0)).cast(kind).alias(f"{c}_{state}") for c, kind in figures.items() for state in ("before", "after")])
