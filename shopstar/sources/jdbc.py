"""Publishing to and reading from a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               batch_size: int = 10000, num_partitions: int | None = None) -> None:
    """Replace ``table`` with ``df``: overwrite with ``truncate`` keeps the
    database's table definition and empties it instead of dropping it.
    ``num_partitions`` caps concurrent connections; inserts are batched."""
    out = df if num_partitions is None else df.coalesce(num_partitions)
    (
        out.write.mode("overwrite")
        .option("truncate", True)
        .option("batchsize", batch_size)
        .jdbc(url, table, properties=properties or {})
    )


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str,
              num_partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` in parallel, split into ``num_partitions`` ranges of the
    numeric ``partition_column``.

    The bounds come from a one-row ``min``/``max`` query on the database.
    Spark's range split sends values below the first bound to the first range
    and above the last to the last, and null keys to the first, so every row is
    read exactly once.
    """
    props = properties or {}
    bounds_query = f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b"
    row = spark.read.jdbc(url, bounds_query, properties=props).select(
        F.col("lo").cast("long"), F.col("hi").cast("long")
    ).first()
    lo, hi = (row[0], row[1]) if row is not None else (None, None)
    if lo is None or hi is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lo, upperBound=hi + 1,
        numPartitions=num_partitions, properties=props,
    )
