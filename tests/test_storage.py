"""Writers and readers: CSV round trips, overwrite, dated snapshots, layout."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shopstar.jobs.duckdb_sql import ROW_FUNNEL_SQL
from shopstar.operators.entities import clean_products
from shopstar.plans import pipeline
from shopstar.rules import LoadWindow
from shopstar.sources import landing
from shopstar.sources.warehouse import overwrite_table, read_table, write_dated_snapshot, write_partitioned_sorted
from shopstar.testing import compare, duckdb_rows
from tests.helpers import raw_products, text_frame


def test_overwrite_replaces(spark, scratch):
    path = os.path.join(scratch, "t")
    df = text_frame(spark, ["a"], [("x",), ("x",)])
    overwrite_table(df, path)
    overwrite_table(df, path)
    assert read_table(spark, path).count() == 2


def test_dated_snapshot_replaces_only_its_date(spark, scratch):
    path = os.path.join(scratch, "archive")
    write_dated_snapshot(text_frame(spark, ["a"], [("old",)]), path, "2026-09-14")
    write_dated_snapshot(text_frame(spark, ["a"], [("v1",), ("v1",)]), path, "2026-09-15")
    write_dated_snapshot(text_frame(spark, ["a"], [("v2",)]), path, "2026-09-15")
    rows = sorted((str(r.report_date), r.a) for r in spark.read.parquet(path).collect())
    assert rows == [("2026-09-14", "old"), ("2026-09-15", "v2")]


def test_partitioned_layout_keeps_every_row_sorted(spark, scratch):
    path = os.path.join(scratch, "fact")
    days = spark.range(500).select(
        F.date_add(F.lit(dt.date(2025, 12, 1)), (F.col("id") * 7 % 90).cast("int")).alias("d"), "id")
    df = days.select(F.year("d").alias("y"), F.month("d").alias("m"), "d", "id")
    write_partitioned_sorted(df, path, ["y", "m"], ["d", "id"])
    back = spark.read.parquet(path)
    assert back.count() == 500
    files = back.select(F.input_file_name().alias("f"), "d", "id").collect()
    by_file = {}
    for r in files:
        by_file.setdefault(r.f, []).append((r.d, r.id))
    for rows in by_file.values():
        assert rows == sorted(rows)


def test_full_run_is_repeatable_and_reload_matches(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    raw = {"customers": landing.raw_customers(spark, folder), "orders": landing.raw_orders(spark, folder),
           "products": landing.raw_products(spark, folder)}
    aliases = landing.product_aliases(spark, folder)
    window = LoadWindow()
    first = sorted(pipeline.full_etl_run(spark, raw, aliases, os.path.join(scratch, "a"), window).collect())
    second = sorted(pipeline.full_etl_run(spark, raw, aliases, os.path.join(scratch, "a"), window).collect())
    assert first == second
    processed = pipeline.clean_all(raw, os.path.join(scratch, "b"))
    star = pipeline.load_star(spark, pipeline.read_processed(spark, processed), aliases, os.path.join(scratch, "b"), window)
    reloaded = {r.table_name: (r.row_count, r.amount_sum) for r in pipeline.star_totals(spark, star).collect()}
    direct = {r.table_name: (r.row_count, r.amount_sum) for r in first}
    assert all(reloaded[t] == direct[t] for t in reloaded)
    stored = spark.read.parquet(star["fact_orders"])
    assert dict(stored.dtypes)["total_amount"] == "decimal(18,4)"
    assert all("/order_year=2026/order_month=" in file for file in stored.inputFiles())


def test_run_writes_nothing_when_no_date_parses(spark, scratch):
    orders = text_frame(spark, ["order_id", "customer_id", "product_id", "quantity", "order_date"],
                        [("1", "1", "P1", "1", "never")])
    raw = {"orders": orders, "customers": None, "products": None}
    with pytest.raises(ValueError):
        pipeline.clean_all(raw, os.path.join(scratch, "c"))
    assert not os.path.exists(os.path.join(scratch, "c"))


def test_strict_keys_refuses_repeated_dimension_keys(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    raw = {"customers": landing.raw_customers(spark, folder), "orders": landing.raw_orders(spark, folder),
           "products": landing.raw_products(spark, folder)}
    processed = pipeline.clean_all(raw, os.path.join(scratch, "p"))
    cleaned = pipeline.read_processed(spark, processed)
    aliases = landing.product_aliases(spark, folder)
    target = os.path.join(scratch, "strict")
    with pytest.raises(pipeline.RepeatedKeysError, match="dim_customer"):
        pipeline.load_star(spark, cleaned, aliases, target, LoadWindow(), strict_keys=True)
    assert not os.path.exists(target)


def test_spread_scan_only_spreads_under_split_inputs(spark, scratch):
    from shopstar.sources.warehouse import spread_scan

    one_file = os.path.join(scratch, "one")
    spark.range(200_000).selectExpr("id", "repeat('x', 20) AS pad").coalesce(1).write.parquet(one_file)
    single = spark.read.parquet(one_file)
    assert single.rdd.getNumPartitions() == 1
    spread = spread_scan(single, min_bytes_per_task=1)
    assert spread.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert spread.count() == 200_000
    many = os.path.join(scratch, "many")
    spark.range(1000).repartition(spark.sparkContext.defaultParallelism * 2).write.parquet(many)
    split = spark.read.parquet(many)
    assert spread_scan(split, min_bytes_per_task=1) is split


def test_a_cluster_needs_a_shared_folder():
    from types import SimpleNamespace

    from shopstar.sources.warehouse import shared_folder

    nothing = SimpleNamespace(get=lambda *_: None)
    context = SimpleNamespace(getConf=lambda: nothing, getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf=nothing))


def test_full_run_stores_its_row_funnel(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    raw = {"customers": landing.raw_customers(spark, folder), "orders": landing.raw_orders(spark, folder), "products": landing.raw_products(spark, folder)}
    pipeline.full_etl_run(spark, raw, landing.product_aliases(spark, folder), scratch, LoadWindow())
    stored = spark.read.parquet(f"{scratch}/row_funnel").collect()
    _, expected = duckdb_rows(folder, ROW_FUNNEL_SQL)
    assert compare(stored, expected) is None
