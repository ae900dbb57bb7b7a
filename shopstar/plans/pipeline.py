"""The batch run: raw exports -> processed layer -> star -> marts and reports.

Each stage reads what the previous stage wrote, so lineage is cut at every
layer: a lost executor recomputes from the nearest written table, not from the
raw exports, and the star is built once from typed Parquet. Gates run before
anything is written, and the star's tables are published together.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.operators import analytics
from shopstar.operators.entities import (
    CUSTOMER_COLUMNS,
    ORDER_COLUMNS,
    PRODUCT_COLUMNS,
    clean_customers,
    clean_orders,
    clean_products,
)
from shopstar.operators.quality import order_stages, primary_key_check, stage_counts
from shopstar.operators.star import build_dimensions, build_fact, dim_date, filter_dates
from shopstar.rules import LoadWindow
from shopstar.sources import schemas
from shopstar.sources.landing import landed_between
from shopstar.sources.releases import Releases
from shopstar.sources.warehouse import (
    WriteCounts,
    create_empty_table,
    overwrite_table,
    read_table,
    write_dated_snapshot,
    write_partitioned_sorted,
)

PROCESSED_TABLES = ("customers", "products", "orders")
STAR_ORDER = ("dim_date", "dim_customer", "dim_product", "fact_orders")


def row_count(name: str) -> Column:
    return F.count(F.lit(1)).cast("bigint").alias(name)


def clean_all(raw: Mapping[str, DataFrame], folder: str, counts: WriteCounts | None = None,
              window: LoadWindow = LoadWindow()) -> dict[str, str]:
    """Clean customers, products and orders and overwrite one processed table
    each under ``folder``; returns the written paths. ``counts`` notes the rows of
    each, and how many orders the load ``window`` keeps. Fails, writing nothing,
    when the order export is unusable: the order cleaner checks its columns
    and date coverage while the plan is built, before the first write."""
    orders = clean_orders(raw["orders"], gate=True)  # raises here, before any write
    cleaned = {
        "customers": clean_customers(raw["customers"]),
        "products": clean_products(raw["products"]),
        "orders": orders,
    }
    if counts:
        figures = {name: [row_count(f"clean_{name}")] for name in PROCESSED_TABLES} | {"orders": order_stages(window)}
        cleaned = {name: counts.watch(rows, *figures[name]) for name, rows in cleaned.items()}
    paths = {}
    for name in PROCESSED_TABLES:
        path = f"{folder}/processed/{name}"
        overwrite_table(cleaned[name], path)
        paths[name] = path
    return paths


def read_processed(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    """Read the processed layer back, columns bound by name in cleaned order."""
    columns = {"customers": CUSTOMER_COLUMNS, "products": PRODUCT_COLUMNS, "orders": ORDER_COLUMNS}
    return {name: read_table(spark, path).select(*columns[name]) for name, path in paths.items()}


def default_load_ts(window: LoadWindow) -> dt.datetime:
    """Audit timestamp of a load: midnight of the as-of date, so a rerun of
    the same day writes identical rows."""
    return dt.datetime.combine(dt.date.fromisoformat(window.as_of), dt.time())


def star_table_rows(df: DataFrame, table: str, load_ts: dt.datetime | None) -> DataFrame:
    """Project ``df`` onto a declared star table, casting by name and
    stamping the audit columns."""
    cols = []
    for f in schemas.STAR_TABLES[table].fields:
        if f.name in ("created_at", "updated_at"):
            cols.append(F.lit(load_ts).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def create_star_schema(spark: SparkSession, folder: str) -> dict[str, str]:
    """Drop and create the four star tables, empty, with declared types."""
    paths = {}
    for table, schema in schemas.STAR_TABLES.items():
        path = f"{folder}/star/{table}"
        create_empty_table(spark, path, schema)
        paths[table] = path
    return paths


def star_releases(spark: SparkSession, folder: str) -> Releases:
    """The published stars under ``folder``, named by their as-of dates."""
    return Releases(spark, f"{folder}/star")


def star_dataframes(spark: SparkSession, cleaned: Mapping[str, DataFrame], aliases: DataFrame,
                    window: LoadWindow) -> dict[str, DataFrame]:
    """The four star tables as DataFrames (cleaned types, before storage typing)."""
    dim_customer, dim_product = build_dimensions(cleaned["customers"], cleaned["products"], aliases)
    return {
        "dim_date": dim_date(spark, window.calendar_start, window.calendar_end),
        "dim_customer": dim_customer,
        "dim_product": dim_product,
        "fact_orders": build_fact(cleaned["orders"], cleaned["customers"], cleaned["products"], window),
    }


class RepeatedKeysError(ValueError):
    """A dimension key is repeated, so the fact would multiply order lines."""


def check_unique_keys(frames: Mapping[str, DataFrame]) -> None:
    """Fail naming the dimensions whose declared key is null or repeated.
    One grouped count per dimension; only the offending keys come back, at
    most a few per table."""
    checks = {name: (frames[name], schemas.STAR_KEYS[name]) for name in ("dim_customer", "dim_product")}
    offending = primary_key_check(checks).limit(20).collect()
    if offending:
        sample = ", ".join(f"{r.table_name}:{r.key_value} x{r.row_count}" for r in offending)
        raise RepeatedKeysError(f"dimension keys are null or repeated: {sample}")


def load_star(spark: SparkSession, cleaned: Mapping[str, DataFrame], aliases: DataFrame, folder: str,
              window: LoadWindow, load_ts: dt.datetime | None = None, strict_keys: bool = False,
              counts: WriteCounts | None = None) -> dict[str, str]:
    """Write the four star tables, the fact partitioned by year and month, and
    publish them together as the release of the as-of date. Returns their paths.

    Until all four are written, readers of ``star_releases(spark, folder)`` see
    the release before; a load that is cut off changes nothing for them.

    Repeated dimension keys multiply facts, as an inner join does. With
    ``strict_keys`` the load instead fails before any table is written when
    a customer or product key is null or repeated. ``counts`` notes the fact's rows.
    """
    stamp = load_ts or default_load_ts(window)
    frames = star_dataframes(spark, cleaned, aliases, window)
    if strict_keys:
        check_unique_keys(frames)
    releases = star_releases(spark, folder)
    run = releases.new_run()
    paths = {table: releases.run_path(run, table) for table in STAR_ORDER}
    for table in STAR_ORDER:
        stamped = star_table_rows(frames[table], table, stamp) if table != "dim_date" else frames[table]
        if table == "fact_orders":
            watch = (lambda rows: counts.watch(rows, row_count("fact"))) if counts else (lambda rows: rows)
            write_partitioned_sorted(stamped, paths[table], ["order_year", "order_month"], ["order_date", "customer_id", "product_id"], watch)
        else:
            overwrite_table(stamped, paths[table])
    releases.publish(window.as_of, run, paths)
    return paths


def load_past_stars(spark: SparkSession, cleaned: Mapping[str, DataFrame], aliases: DataFrame, folder: str,
                    window: LoadWindow, days: Sequence[str]) -> None:
    """Publish the star of each day as it was then: from the customer and order
    rows landed by the end of the day (UTC) and the whole catalogue."""
    for day in days:
        known = {name: landed_between(cleaned[name], None, dt.date.fromisoformat(day) + dt.timedelta(days=1)) for name in ("customers", "orders")}
        load_star(spark, {**cleaned, **known}, aliases, folder, replace(window, as_of=day))


def release_totals(spark: SparkSession, folder: str) -> DataFrame:
    """``star_totals`` of every published release, and which one readers see."""
    releases = star_releases(spark, folder)
    names = releases.names()
    parts = [
        star_totals(spark, releases.paths(name)).select(
            F.lit(name).cast("date").alias("release"), "table_name", "row_count", "amount_sum", F.lit(name == names[-1]).alias("is_current"))
        for name in names
    ]
    return reduce(DataFrame.unionByName, parts)


def star_totals(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Per star table: stored rows, and for the fact the sum of its amounts."""
    parts = []
    for table in STAR_ORDER:
        if table == "fact_orders":
            # an empty partitioned table has no files to take a schema from
            agg = spark.read.schema(schemas.STAR_TABLES[table]).parquet(paths[table]).agg(
                F.count(F.lit(1)).cast("bigint").alias("row_count"),
                F.sum("total_amount").cast("double").alias("amount_sum"),
            )
        else:
            agg = read_table(spark, paths[table]).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"),
                         F.lit(None).cast("double").alias("amount_sum"))
        parts.append(agg.select(F.lit(table).alias("table_name"), "row_count", "amount_sum"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def processed_totals(spark: SparkSession, paths: Mapping[str, str], prefix: str = "") -> DataFrame:
    """Per processed table: stored rows."""
    parts = [
        read_table(spark, paths[name]).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(f"{prefix}{name}").alias("table_name"), "row_count")
        for name in PROCESSED_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_funnel(spark: SparkSession, raw: Mapping[str, DataFrame], counts: WriteCounts) -> DataFrame:
    """Rows after each stage of a run, as noted while its tables were written. Of the
    raw exports only the row counts in the file footers are read."""
    written = spark.createDataFrame(list(counts.figures().items()), "stage string, row_count bigint")
    return stage_counts({f"raw_{name}": raw[name] for name in PROCESSED_TABLES}).unionByName(written)


def full_etl_run(spark: SparkSession, raw: Mapping[str, DataFrame], aliases: DataFrame, folder: str,
                 window: LoadWindow, load_ts: dt.datetime | None = None) -> DataFrame:
    """Raw exports to processed layer to star; per-table control totals. The rows
    left after each stage are stored as ``row_funnel`` beside the tables."""
    counts = WriteCounts()
    processed = clean_all(raw, folder, counts, window)
    cleaned = read_processed(spark, processed)
    star = load_star(spark, cleaned, aliases, folder, window, load_ts, counts=counts)
    overwrite_table(run_funnel(spark, raw, counts), f"{folder}/row_funnel")
    totals = processed_totals(spark, processed, prefix="processed_").withColumn(
        "amount_sum", F.lit(None).cast("double"))
    return totals.unionByName(star_totals(spark, star))


def dashboard_datasets(fact: DataFrame, dim_product: DataFrame, dim_customer: DataFrame,
                       window: LoadWindow) -> dict[str, DataFrame]:
    """The dashboard's four result sets for the current period."""
    start, as_of = window.period_start, window.as_of
    period = filter_dates(fact, start, as_of)
    return {
        "kpi_summary": analytics.kpi_summary(period, start, as_of),
        "monthly_trend": analytics.monthly_trend(period, start, as_of),
        "top_products": analytics.top_products(period, dim_product, start, as_of),
        "tier_analysis": analytics.tier_analysis(period, dim_customer, start, as_of),
    }


def report_datasets(fact: DataFrame, dim_customer: DataFrame) -> dict[str, DataFrame]:
    """The daily report's three result sets over the whole fact."""
    return {
        "recent_months": analytics.recent_months(fact),
        "tier_report": analytics.tier_report(fact, dim_customer),
        "report_summary": analytics.report_summary(fact),
    }


def dataset_counts(spark: SparkSession, paths: Mapping[str, str], label: str = "mart_name") -> DataFrame:
    """One row per stored dataset with its row count."""
    parts = [
        read_table(spark, path).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(name).alias(label), "row_count")
        for name, path in paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_marts(datasets: Mapping[str, DataFrame], folder: str) -> dict[str, str]:
    """Overwrite one small table per dashboard result set."""
    paths = {}
    for name, df in datasets.items():
        path = f"{folder}/marts/{name}"
        overwrite_table(df, path)
        paths[name] = path
    return paths


def archive_reports(datasets: Mapping[str, DataFrame], folder: str, report_date: str) -> dict[str, str]:
    """Store each report dataset under ``report_date`` in its archive table;
    rerunning a date replaces only that date."""
    paths = {}
    for name, df in datasets.items():
        path = f"{folder}/report_archive/{name}"
        write_dated_snapshot(df, path, report_date)
        paths[name] = path
    return paths

