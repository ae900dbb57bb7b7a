"""Warehouse tables on a shared file system.

Tables are Parquet folders addressed by path. A write replaces the whole
table (``overwrite``), or only the partitions it carries (dynamic partition
overwrite), so a rerun never adds rows.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def shared_folder(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and written intermediate
    tables, from ``spark.checkpoint.dir``.

    When a single-machine session, such as a test, names none, a fresh folder
    is made and registered as the checkpoint folder. On a cluster such a folder
    would scatter tables over the workers' own disks, so there it is an error.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            configured = None
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        configured = tempfile.mkdtemp(prefix="shopstar-")
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run's tables."""
    return f"{shared_folder(spark)}/shopstar/{label}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark reads."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


# Below this much stored input per task, spreading a scan is not worth a shuffle.
SPREAD_MIN_BYTES_PER_TASK = 256 << 10


def stored_bytes(df: DataFrame) -> int:
    """Bytes stored in the files a DataFrame reads."""
    spark = df.sparkSession
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for f in df.inputFiles():
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f)
        total += int(path.getFileSystem(conf).getFileStatus(path).getLen())
    return total


def spread_scan(df: DataFrame, min_bytes_per_task: int = SPREAD_MIN_BYTES_PER_TASK) -> DataFrame:
    """Spread rows that arrive in too few splits over the cluster.

    A table stored as one large row group or one unsplittable file is read by
    a single task, and every row-level rule after it (trimming, parsing,
    casting) then runs on one core. When the cluster could run at least twice
    as many tasks as the scan has partitions, each with ``min_bytes_per_task``
    or more, the rows are redistributed round-robin (deterministically, so a
    retried task reads the same rows). A table landed as many files already has
    enough splits and is left alone: a few more tasks are not worth a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if splits >= parallelism:
        return df
    target = min(parallelism, stored_bytes(df) // max(min_bytes_per_task, 1))
    return df.repartition(int(target)) if target >= 2 * splits else df


def deal_out(df: DataFrame, *keys: str) -> DataFrame:
    """The rows dealt out by ``keys`` over all shuffle partitions.

    A count of distinct ids keeps the ids of its task in memory. What a scan or a
    join leaves behind can be a few large parts; dealt out first, every task holds
    only its share. The partitions are not merged again, and grouping by ``keys``
    needs no further shuffle.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


class WriteCounts:
    """Figures about rows, taken while tables are written, so that no table is read
    again to be counted. The last step before a write counts, which a lost executor
    cannot make count twice."""

    def __init__(self) -> None:
        self._writes: list[Observation] = []

    def watch(self, df: DataFrame, *figures: Column) -> DataFrame:
        """``df`` with the named aggregates noted when it is written."""
        self._writes.append(Observation())
        return df.observe(self._writes[-1], *figures)

    def figures(self) -> dict[str, int]:
        """All figures by name, once the watched tables are written."""
        return {name: value for write in self._writes for name, value in write.get.items()}


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a table; with ``schema``, columns are bound and cast by name."""
    df = spark.read.parquet(path)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def create_empty_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Drop the table at ``path`` and create it empty with ``schema``."""
    overwrite_table(spark.createDataFrame([], schema), path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the written
    copy, cutting its lineage: later reads do not recompute it and a lost
    executor does not send the plan back to the raw files."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def write_partitioned_sorted(df: DataFrame, path: str, partition_cols: list[str], sort_cols: list[str],
                             watch: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Write ``df`` partitioned by ``partition_cols`` with rows in each file
    ordered by ``sort_cols``. ``watch`` gets the rows as they are written.

    Rows are range-partitioned on the partition and sort columns, so a busy
    month is spread over several tasks instead of one, and each task's files
    hold a contiguous, sorted key range.
    """
    keys = [*partition_cols, *sort_cols]
    placed = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    watch(placed).write.mode("overwrite").partitionBy(*partition_cols).parquet(path)


def write_clustered(df: DataFrame, path: str, ranged: str, looked_up: Sequence[str], bits: int = 6,
                    row_group_bytes: int = 32 << 20, at_most: int | None = None) -> None:
    """Write ``df`` so that a lookup by any one of several columns reads few files.

    ``ranged`` is a date column, asked for by ranges; the columns ``looked_up`` are
    asked for by single values. Each column's values are dealt into ``2 ** bits``
    cells, and rows are stored along a Z-curve through the cells of all columns, so
    every stretch of the table holds few cells of each. Bloom filters then tell a
    reader which row groups cannot hold a key. A value that fills a third of all
    rows still spreads over the cells of the other columns.

    ``at_most`` bounds the number of files.

    The cells, the places of the files and the files themselves each take a pass
    over the rows, so these are computed once and kept.
    """
    df = materialize(df)
    days = F.unix_date(ranged)
    # equally full cells of days: at most 2 ** bits - 1 bounds come to the driver
    cuts = df.agg(F.percentile_approx(days, [k / 2**bits for k in range(1, 2**bits)], 1000)).first()[0] or []
    cells = [F.coalesce(F.size(F.filter(F.lit(cuts).cast("array<int>"), lambda cut: cut < days)), F.lit(0))]
    cells += [F.pmod(F.xxhash64(column), F.lit(2**bits)).cast("int") for column in looked_up]
    bit = lambda cell, k: F.shiftright(cell, k).bitwiseAND(F.lit(1)).cast("long")
    curve = reduce(Column.__add__, [F.shiftleft(bit(cell, k), k * len(cells) + at) for k in range(bits) for at, cell in enumerate(cells)])
    keys = ["_curve", ranged, *looked_up]
    rows = df.withColumn("_curve", curve)
    placed = rows.repartitionByRange(at_most, *keys) if at_most else rows.repartitionByRange(*keys)
    writer = placed.sortWithinPartitions(*keys).drop("_curve").write.mode("overwrite").option("parquet.block.size", row_group_bytes)
    for column in looked_up:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", True)
    writer.parquet(path)


def files_per_value(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each column of a stored table, its distinct values, the files of the
    table, and in how many of them a value stands on average and at most."""
    files = table.select(F.col("_metadata.file_path")).distinct().count()
    parts = []
    for column in columns:
        places = table.select(F.col(column).alias("value"), F.col("_metadata.file_path").alias("file")).distinct()
        each = places.groupBy("value").agg(F.count(F.lit(1)).alias("n"))
        parts.append(each.agg(
            F.lit(column).alias("column_name"), F.count(F.lit(1)).alias("distinct_values"), F.lit(files).cast("bigint").alias("files"),
            F.avg("n").alias("mean_files"), F.max("n").alias("most_files")))
    return reduce(DataFrame.unionByName, parts)


def write_dated_rows(df: DataFrame, path: str) -> None:
    """Store each row in the date-partitioned archive under its ``report_date``,
    replacing the dates that ``df`` has; other dates stay untouched."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("report_date").parquet(path)


def write_dated_snapshot(df: DataFrame, path: str, report_date: str | dt.date) -> None:
    """Store ``df`` under ``report_date`` in a date-partitioned archive,
    replacing that date's partition only; other dates stay untouched."""
    day = report_date if isinstance(report_date, dt.date) else dt.date.fromisoformat(report_date)
    write_dated_rows(df.withColumn("report_date", F.lit(day)), path)
