"""Jobs that build and check the star model."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.jobs.inputs import WINDOW, cleaned_customers, cleaned_orders, cleaned_products, dimensions, fact_and_dimensions
from shopstar.jobs.inputs import fact as fact_rows
from shopstar.operators import marts, merge, star
from shopstar.operators.cleaning import canonicalize_names, date_parts
from shopstar.operators.entities import ORDER_COLUMNS
from shopstar.plans import pipeline
from shopstar.plans.increment import KEYS, IncrementalStar, StoredTables
from shopstar.sources import landing
from shopstar.sources.landing import landed_between
from shopstar.sources.warehouse import materialize, overwrite_table, read_table, run_folder

_ORDER_SHORT = ["order_id", "customer_id", "product_id", "quantity", "order_date"]


def _fact_as_cleaned_types(df: DataFrame) -> DataFrame:
    """A stored fact table with the fact's cleaned types (money as double)."""
    return df.select(
        *[F.col(c).cast("double").alias(c) if c in ("order_rating", "total_amount") else F.col(c)
          for c in star.FACT_COLUMNS]
    )


def build_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact of the load window, overwrite ``fact_orders`` with it and
    return the stored rows; the run's control totals are logged with the table."""
    out = run_folder(spark, "build_fact")
    frame = fact_rows(spark, folder)
    path = f"{out}/star/fact_orders"
    overwrite_table(pipeline.star_table_rows(frame, "fact_orders", pipeline.default_load_ts(WINDOW)), path)
    totals_path = f"{out}/load_totals"
    stored = read_table(spark, path)
    overwrite_table(stored.agg(F.count(F.lit(1)).alias("row_count"), F.sum("total_amount").alias("revenue")),
                    totals_path)
    return _fact_as_cleaned_types(stored)


def star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Create the four empty star tables and list their stored columns. The
    landed inputs must exist; the declared tables do not depend on their rows."""
    for read in (landing.raw_customers, landing.raw_orders, landing.raw_products):
        read(spark, folder)
    paths = pipeline.create_star_schema(spark, run_folder(spark, "star_schema"))
    rows = []
    for table, path in paths.items():
        stored = spark.read.parquet(path)
        for i, field in enumerate(stored.schema.fields):
            rows.append((table, field.name, i + 1, field.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string")


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite ``dim_date`` with the default calendar range and return it.
    The calendar serves the order dates; its rows do not depend on them."""
    landing.raw_orders(spark, folder)
    path = f"{run_folder(spark, 'dim_date')}/star/dim_date"
    overwrite_table(star.dim_date(spark, WINDOW.calendar_start, WINDOW.calendar_end), path)
    return read_table(spark, path)


def filter_year(spark: SparkSession, folder: str) -> DataFrame:
    return star.filter_year(cleaned_orders(spark, folder), WINDOW.year).select(*_ORDER_SHORT)


def filter_future(spark: SparkSession, folder: str) -> DataFrame:
    return star.filter_future(cleaned_orders(spark, folder), WINDOW.as_of).select(*_ORDER_SHORT)


def filter_period(spark: SparkSession, folder: str) -> DataFrame:
    return star.filter_dates(cleaned_orders(spark, folder), WINDOW.period_start, WINDOW.as_of).select(*_ORDER_SHORT)


def join_known_customers(spark: SparkSession, folder: str) -> DataFrame:
    joined = star.join_known_customers(cleaned_orders(spark, folder), cleaned_customers(spark, folder))
    return joined.select(*_ORDER_SHORT)


def join_product_price(spark: SparkSession, folder: str) -> DataFrame:
    joined = star.join_product_price(cleaned_orders(spark, folder), cleaned_products(spark, folder))
    return joined.select("order_id", "product_id", "quantity", "order_date", "sales_price")


def order_amount(spark: SparkSession, folder: str) -> DataFrame:
    priced = star.join_product_price(cleaned_orders(spark, folder), cleaned_products(spark, folder))
    return priced.select("order_id", "product_id", "quantity", "sales_price", star.order_amount(priced))


def join_fact_product(spark: SparkSession, folder: str) -> DataFrame:
    fact, _, dim_product = fact_and_dimensions(spark, folder)
    joined = star.join_fact_product(fact, dim_product)
    return joined.select("order_id", "product_id", "order_date", "total_amount", "product_name")


def join_fact_customer(spark: SparkSession, folder: str) -> DataFrame:
    fact, dim_customer, _ = fact_and_dimensions(spark, folder)
    joined = star.join_fact_customer(fact, dim_customer)
    return joined.select("order_id", "customer_id", "total_amount", "customer_tier")


def build_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite ``dim_customer`` and ``dim_product``; return the product
    dimension as stored, in its cleaned types."""
    out = run_folder(spark, "build_dimensions")
    dim_customer, dim_product = dimensions(spark, folder)
    stamp = pipeline.default_load_ts(WINDOW)
    overwrite_table(pipeline.star_table_rows(dim_customer, "dim_customer", stamp), f"{out}/star/dim_customer")
    overwrite_table(pipeline.star_table_rows(dim_product, "dim_product", stamp), f"{out}/star/dim_product")
    stored = read_table(spark, f"{out}/star/dim_product")
    cleaned = cleaned_products(spark, folder).schema
    return stored.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in cleaned.fields])


def customer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the cleaned customer records into the customer state table, then
    merge the same batch again; the second merge changes nothing."""
    path = f"{run_folder(spark, 'customer_upsert')}/dim_customer_current"
    batch = cleaned_customers(spark, folder)
    state = None
    for _ in range(2):
        merged = materialize(merge.upsert_customers(state, batch))
        overwrite_table(merged, path)
        state = read_table(spark, path)
    return state


def customer_tier_history(spark: SparkSession, folder: str) -> DataFrame:
    """The tier each customer held over time, for reports by tier at order time."""
    return merge.tier_history(cleaned_customers(spark, folder))


def _incremental_star(spark: SparkSession, folder: str, label: str, names: bool = False) -> tuple[IncrementalStar, DataFrame, DataFrame]:
    """New, empty stored tables, and the cleaned customers and orders to merge into
    them. With ``names``, the fact has canonical product names and feeds marts."""
    parts = date_parts(F.col("order_date"), "order", weekday_name=True)  # follow from the date, so they are not stored
    customers, orders = cleaned_customers(spark, folder), cleaned_orders(spark, folder).select(*[c for c in ORDER_COLUMNS if c not in parts])
    products = cleaned_products(spark, folder)
    if names:
        products = canonicalize_names(products, landing.product_aliases(spark, folder)).select("product_id", "product_name", "sales_price")
    else:
        products = products.select("product_id", "sales_price")
    stored = IncrementalStar(run_folder(spark, label), customers, orders, materialize(products), WINDOW, with_marts=names)
    return stored, customers, orders


DAY = dt.date.fromisoformat(WINDOW.as_of)
NEXT_DAY = DAY + dt.timedelta(days=1)


def incremental_fact_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the rows landed before the as-of day into the stored fact, then
    those landed since, by order id; the latest landing wins."""
    star_tables, customers, orders = _incremental_star(spark, folder, "incremental_fact_merge")
    for start, end in ((None, DAY), (DAY, None)):
        star_tables.merge(landed_between(customers, start, end), landed_between(orders, start, end))
    return star_tables.stored().read("fact")


def _day_before_and_after(star_tables: IncrementalStar, customers: DataFrame, orders: DataFrame
                          ) -> tuple[StoredTables, StoredTables, dict[str, DataFrame | None]]:
    """Merge all rows landed before the as-of day, then the day's; both states, and
    the ids that the day touched."""
    star_tables.merge(landed_between(customers, None, DAY), landed_between(orders, None, DAY))
    before = star_tables.stored()
    ids = star_tables.merge(landed_between(customers, DAY, NEXT_DAY), landed_between(orders, DAY, NEXT_DAY))
    return before, star_tables.stored(), ids


def daily_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the stored tables from the state before the as-of day to the state
    after it, and report how many rows of each were added and removed."""
    before, after, ids = _day_before_and_after(*_incremental_star(spark, folder, "daily_increment"))
    report = []
    for name, table in {"customer_upsert": "customers", "customer_tier_history": "tier_history", "incremental_fact_merge": "fact"}.items():
        count = lambda state: F.lit(state.read(table).count()).cast("bigint")
        changes = before.changes(table, after, before.schemas[table].names, ids[KEYS[table]])
        report.append(changes.select(F.lit(name).alias("table_name"), count(before).alias("rows_before"), "rows_added", "rows_removed", count(after).alias("rows_after")))
    return reduce(DataFrame.unionByName, report)


def mart_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Update the stored marts from the as-of day's changes; every figure before
    and after."""
    before, after, _ = _day_before_and_after(*_incremental_star(spark, folder, "mart_increment", names=True))
    return marts.compare_marts(before.read("marts"), after.read("marts"))
