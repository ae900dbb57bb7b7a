"""Exact medians of columns with any number of distinct values.

Spark's own ``median`` keeps a count per distinct value and merges all of them in
one task. Here values are only counted by ranges, and the range that holds the
middle is counted again in finer ranges until a single value is left. Two passes
are usual for prices and stock levels; every pass returns a few thousand rows,
whatever the size of the table.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ranges that one pass cuts a range into.
CUTS = 4096


@dataclass(frozen=True)
class Sought:
    """The value at ``rank`` (from 0) among the values of ``column`` that lie
    between ``low`` and ``high``."""

    column: str
    rank: int
    low: float
    high: float

    def found(self) -> bool:
        return self.low == self.high


def _by_magnitude(value: Column) -> Column:
    """A coarse range that grows with the value and needs no bounds: a quarter of
    its natural logarithm's unit, mirrored for negative values."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * 4)


def _narrowed(sought: Sought, ranges: Sequence) -> Sought:
    """The range in which the sought rank lies. ``ranges`` ascend."""
    rank = sought.rank
    for found in ranges:
        if rank < found["n"]:
            return Sought(sought.column, rank, found["low"], found["high"])
        rank -= found["n"]
    raise ValueError(f"{sought.column} changed between two passes")


def _counted(values: DataFrame, keys: Sequence[str]) -> dict:
    """Number, least and greatest value of each range, ascending, by the first key."""
    rows = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).collect()
    ranges: dict = {}
    for row in sorted(rows, key=lambda r: r["low"]):
        ranges.setdefault(row[keys[0]], []).append(row)
    return ranges


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """The median of each numeric column, the mean of the two middle values for an
    even count. Nulls and NaN are left out; a column without values has None."""
    columns = list(dict.fromkeys(columns))
    each = F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.nanvl(F.col(c).cast("double"), F.lit(None)).alias("value")) for c in columns]))
    values = df.select(each).where("value is not null")
    ranges = _counted(values.withColumn("range", _by_magnitude(F.col("value"))), ["column", "range"])
    sought = []
    for column, found in ranges.items():
        total = sum(r["n"] for r in found)
        sought += [_narrowed(Sought(column, rank, -math.inf, math.inf), found) for rank in ((total - 1) // 2, total // 2)]
    while not all(s.found() for s in sought):
        sought = _next_pass(values, sought)
    middle: dict[str, float | None] = dict.fromkeys(columns)
    for lower, upper in zip(sought[::2], sought[1::2]):
        middle[lower.column] = 0.5 * lower.low + 0.5 * upper.low
    return middle


def _next_pass(values: DataFrame, sought: Sequence[Sought]) -> list[Sought]:
    """Count the ranges that are left in finer ranges. The least and the greatest
    value of a range always part, so every pass gets closer."""
    left = list(dict.fromkeys((s.column, s.low, s.high) for s in sought if not s.found()))
    inside = [(F.col("column") == column) & F.col("value").between(low, high) for column, low, high in left]
    place = lambda low, high: F.floor((F.col("value") - low) / (high - low) * CUTS)
    numbered = [F.when(here, F.struct(F.lit(k).alias("at"), place(low, high).alias("range"))) for k, (here, (_, low, high)) in enumerate(zip(inside, left))]
    rows = values.where(reduce(Column.__or__, inside)).select("value", F.inline(F.array_compact(F.array(*numbered))))
    ranges = _counted(rows, ["at", "range"])
    return [s if s.found() else _narrowed(s, ranges[left.index((s.column, s.low, s.high))]) for s in sought]


def fill_values(df: DataFrame, fills: Mapping[str, float | None]) -> DataFrame:
    """Fill the nulls of each column with its value; None leaves them."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast("double")) for c, v in fills.items()})
