"""Keyed merges that keep the customer dimension and the fact current.

Parquet tables have no MERGE statement, so a merge is expressed as a keyed
reduction: the current state and the new batch are unioned and reduced to the
winning row(s) per key. The reduction is an ordinary grouped aggregation (or a
window on the key), so it is idempotent: merging a batch twice, or in pieces,
gives the same state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar.operators.star import load_window, order_amount
from shopstar.rules import LoadWindow

CUSTOMER_STATE_COLUMNS = [
    "customer_id", "city", "signup_date", "customer_tier", "preferred_contact_method", "ingested_at",
]
CUSTOMER_TIE_BREAK = ["city", "customer_tier", "preferred_contact_method", "signup_date"]


def latest_customers(records: DataFrame) -> DataFrame:
    """One row per customer id: the values of its latest landed record.

    Ties on ``ingested_at`` go to the greatest (city, tier, contact method,
    sign-up date), nulls lowest. ``max`` over a struct orders field by field
    with nulls first, which is exactly that rule, and it aggregates map-side,
    so a customer holding a third of all records costs one partial row per
    partition.
    """
    order = F.struct("ingested_at", *CUSTOMER_TIE_BREAK)
    latest = records.groupBy("customer_id").agg(F.max(order).alias("_w"))
    return latest.select(
        "customer_id",
        F.col("_w.city").alias("city"),
        F.col("_w.signup_date").alias("signup_date"),
        F.col("_w.customer_tier").alias("customer_tier"),
        F.col("_w.preferred_contact_method").alias("preferred_contact_method"),
        F.col("_w.ingested_at").alias("ingested_at"),
    )


def tier_history(records: DataFrame) -> DataFrame:
    """One row per customer and period in which a tier held.

    Records tied on ``ingested_at`` count as the one the upsert keeps.
    Successive records with one tier form a period, which ends where the next
    begins; the last is open.
    """
    tie = F.struct(*CUSTOMER_TIE_BREAK)
    steps = records.groupBy("customer_id", "ingested_at").agg(F.max(tie)["customer_tier"].alias("customer_tier"))
    in_order = Window.partitionBy("customer_id").orderBy("ingested_at")
    before = F.lag("customer_tier").over(in_order)
    changes = steps.withColumn("_before", before).filter(~F.col("customer_tier").eqNullSafe(F.col("_before")))
    return changes.select(
        "customer_id", "customer_tier", F.col("ingested_at").alias("valid_from"), F.lead("ingested_at").over(in_order).alias("valid_to")
    )


def customer_records(records: DataFrame) -> DataFrame:
    """One row per customer and landing time: of tied records, the one that the
    upsert keeps. The customer's current row and tier history follow from these
    rows, in whatever order and parts the records were merged."""
    kept = records.groupBy("customer_id", "ingested_at").agg(F.max(F.struct(*CUSTOMER_TIE_BREAK)).alias("kept"))
    return kept.select("customer_id", "ingested_at", "kept.*").select(*CUSTOMER_STATE_COLUMNS)


def upsert_customers(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of cleaned customer records into the current state."""
    incoming = batch.select(*CUSTOMER_STATE_COLUMNS)
    merged = incoming if current is None else current.select(*CUSTOMER_STATE_COLUMNS).unionByName(incoming)
    return latest_customers(merged)


def latest_order_versions(orders: DataFrame, key: str = "order_id") -> DataFrame:
    """For each order id, its rows with the greatest ``ingested_at``, exact
    repeats collapsed.

    The newest landing time per key is a grouped ``max`` (combined map-side,
    so an id repeated in a third of the rows sends one partial row per
    partition); joining it back keeps that landing's rows, and Spark's
    adaptive execution splits a skewed join partition. The final
    de-duplication is again an aggregation with map-side combining. A window
    per key would instead sort every row of a hot key in one task.
    """
    newest = orders.groupBy(key).agg(F.max("ingested_at").alias("_newest"))
    kept = orders.join(newest, (orders[key] == newest[key]) & (orders["ingested_at"] == newest["_newest"]), "left_semi")
    return kept.dropDuplicates()


def merged_sales(orders: DataFrame, customers: DataFrame, products: DataFrame, order_columns: Sequence[str] = (),
                 product_columns: Sequence[str] = ()) -> DataFrame:
    """Merged orders of known customers, each with every product row of its
    product id. Further columns of the order and product rows can be kept."""
    known = orders.join(customers.select("customer_id"), "customer_id", "left_semi")
    priced = known.join(products.select("product_id", "sales_price", *product_columns), "product_id")
    return priced.select(
        "order_id", "customer_id", "product_id", "order_date", "quantity", order_amount(priced), "ingested_at",
        *order_columns, *product_columns,
    )


def incremental_fact(order_state: DataFrame, customer_state: DataFrame, products: DataFrame,
                     window: LoadWindow, product_columns: Sequence[str] = ()) -> DataFrame:
    """The fact over the merged order state: load window, the customer's
    current record (one per id), every product row of the product id."""
    return merged_sales(load_window(order_state, window), customer_state, products, product_columns=product_columns)


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """The distinct rows that are not equally frequent in both tables, with by how
    many ``after`` has more of them as ``more``."""
    signed = before.withColumn("more", F.lit(-1)).unionByName(after.withColumn("more", F.lit(1)))
    return signed.groupBy(*before.columns).agg(F.sum("more").alias("more")).where("more <> 0")


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row with how many rows were added and removed, equal rows counting by
    their number."""
    more = F.col("more")
    total = lambda n: F.coalesce(F.sum(F.greatest(n, F.lit(0))), F.lit(0)).cast("bigint")
    return changed_rows(before, after).agg(total(more).alias("rows_added"), total(-more).alias("rows_removed"))
