"""Exact medians, the clustered layout and counts taken while writing, on rows made
up for the test."""

import datetime as dt
import glob
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopstar.operators.medians import exact_medians
from shopstar.sources.warehouse import WriteCounts, files_per_value, write_clustered, write_partitioned_sorted

pick = random.Random(3)
COLUMNS = {
    "prices": [round(pick.uniform(0, 900), 2) for _ in range(3000)],
    "both signs": [pick.gauss(0, 1) * 10 ** pick.randint(-9, 9) for _ in range(2001)],
    "few values": [pick.choice([1.0, 2.0]) for _ in range(1000)],
    "two halves": [1.0] * 50 + [4.0] * 50,
    "extremes": [-1.7e308, 5e-324, 1e-323, 1.7e308, float("inf")],
    "one value": [7.0],
    "holes": [None, float("nan"), 3.0, 8.0],
    "nothing": [None, None],
}


@pytest.mark.parametrize("name", COLUMNS)
def test_exact_medians(spark, name):
    values = COLUMNS[name]
    frame = spark.createDataFrame([(v, 2.0) for v in values], "x double, y double").repartition(5)
    numbers = [v for v in values if v is not None and v == v]
    expected = None
    if numbers:
        ordered = sorted(numbers)
        expected = 0.5 * ordered[(len(ordered) - 1) // 2] + 0.5 * ordered[len(ordered) // 2]
    assert exact_medians(frame, ["x", "y"]) == {"x": expected, "y": 2.0}


@pytest.mark.parametrize("share", [0, 0.33])
def test_clustered_rows_are_found_in_few_places(spark, scratch, share):
    """64 files part each of three columns in four, so a value stands in 16 of them;
    in up to twice as many, since most files end inside a cell."""
    day = F.date_add(F.lit(dt.date(2026, 1, 1)), (F.col("id") % 240).cast("int")).alias("day")
    hot = lambda n, seed: F.when(F.rand(seed) < share, 1).otherwise((F.rand(seed + 9) * n).cast("long"))
    rows = spark.range(200_000).select("id", day, hot(5000, 1).alias("customer"), F.concat(F.lit("P"), hot(800, 2)).alias("product"))
    rows = rows.checkpoint()
    write_clustered(rows, scratch, "day", ["customer", "product"], at_most=64)
    stored = spark.read.parquet(scratch)
    assert stored.exceptAll(rows).isEmpty() and rows.exceptAll(stored).isEmpty()

    report = {r.column_name: r for r in files_per_value(stored, ["day", "customer", "product"]).collect()}
    assert report["day"].files == 64
    assert max(report[c].mean_files for c in report) <= 32
    sizes = [pq.read_metadata(f) for f in glob.glob(f"{scratch}/*.parquet")]
    assert max(m.num_rows for m in sizes) < 3 * 200_000 / 64  # the hot values are spread


def test_clustered_rows_are_computed_once(spark, scratch):
    computed = spark.sparkContext.accumulator(0)

    def row(k):
        computed.add(1)
        return dt.date(2026, 1, 1 + k % 30), k

    rows = spark.createDataFrame(spark.sparkContext.range(500).map(row), "day date, customer long")
    write_clustered(rows, scratch, "day", ["customer"], at_most=4)
    assert computed.value == 500 and spark.read.parquet(scratch).count() == 500


def test_bloom_filters_keep_lookups_from_reading_rows(spark, scratch):
    rows = spark.range(100_000).select((F.col("id") * 7919 % 5000).alias("customer"), F.date_add(F.lit(dt.date(2026, 1, 1)), (F.col("id") % 200).cast("int")).alias("day"))
    write_clustered(rows, scratch, "day", ["customer"], at_most=32)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        asked = spark.read.parquet(scratch).where("customer = 4321")
        asked._jdf.collect()  # this plan, so that its figures can be read
        plan = asked._jdf.queryExecution().executedPlan()
        read = plan.collectLeaves().head().metrics().apply("numOutputRows").value()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert asked.count() == 20
    assert 20 <= read < 40_000


def test_rows_are_counted_while_they_are_written(spark, scratch):
    counts = WriteCounts()
    rows = spark.range(1000).select("id", (F.col("id") % 3).alias("part"))
    n = F.count(F.lit(1))
    counts.watch(rows, n.alias("all"), F.count_if(F.col("id") < 10).alias("small")).write.parquet(f"{scratch}/a")
    write_partitioned_sorted(rows, f"{scratch}/b", ["part"], ["id"], lambda placed: counts.watch(placed, n.alias("sorted")))
    assert counts.figures() == {"all": 1000, "small": 10, "sorted": 1000}
