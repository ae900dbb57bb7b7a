"""Table-level cleaning operators: DataFrame in, DataFrame out.

Statistics that a step needs over the whole column (medians, the rating gate,
date coverage) are computed as a one-row aggregate and attached as a scalar
subquery: Spark runs the partial aggregates on every partition, merges one row,
and evaluates it once, so no table row passes through the Python driver and
nothing is cross-joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar import rules
from shopstar.functions import (
    clean_string,
    null_if_missing,
    parse_mixed_date,
    read_decimal,
    read_double,
    round_half_even,
    strip_space,
)
from shopstar.operators.medians import exact_medians, fill_values


class MissingColumnsError(ValueError):
    """An export lacks columns that the cleaning needs."""


class HeaderCollisionError(ValueError):
    """Two source columns normalise to the same name."""


def normalized_name(name: str, fixes: Mapping[str, str] = rules.HEADER_FIXES) -> str:
    """Lower-case, every space to ``_`` (no trimming), then known spelling fixes."""
    lowered = name.lower().replace(" ", "_")
    return fixes.get(lowered, lowered)


def normalize_headers(df: DataFrame, fixes: Mapping[str, str] = rules.HEADER_FIXES) -> DataFrame:
    """Rename every column to its normalised name; fail on a collision.

    Normalising twice changes nothing because the fixed names are already
    lower-case with no spaces.
    """
    names = [normalized_name(c, fixes) for c in df.columns]
    seen: dict[str, str] = {}
    for source, target in zip(df.columns, names):
        if target in seen:
            raise HeaderCollisionError(
                f"columns {seen[target]!r} and {source!r} both normalise to {target!r}"
            )
        seen[target] = source
    return df.toDF(*names)


def null_missing_tokens(
    df: DataFrame,
    columns: Iterable[str] | None = None,
    tokens: Sequence[str] = rules.MISSING_TOKENS,
) -> DataFrame:
    """Turn whole-cell missing-value tokens into null in the given text columns
    (default: every string column)."""
    string_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    targets = set(columns) if columns is not None else string_cols
    return df.select(
        *[
            null_if_missing(F.col(c), tokens).alias(c) if c in targets else F.col(c)
            for c in df.columns
        ]
    )


def require_columns(df: DataFrame, required: Sequence[str] = rules.REQUIRED_ORDER_COLUMNS) -> DataFrame:
    """Return ``df`` unchanged if it has every required column, else fail at
    plan time naming the missing ones."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
    return df


def default_missing_column(df: DataFrame, name: str = "order_rating", value: float = rules.DEFAULT_RATING) -> DataFrame:
    """Add ``name`` as a constant when the export lacks it; otherwise unchanged."""
    if name in df.columns:
        return df
    return df.withColumn(name, F.lit(value).cast("double"))


def clean_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply ``clean_string`` to each listed column."""
    return df.withColumns({c: clean_string(F.col(c)) for c in columns})


def impute_constants(df: DataFrame, fills: Mapping[str, object]) -> DataFrame:
    """Fill nulls of each column present in ``fills`` with its constant."""
    present = {c: v for c, v in fills.items() if c in df.columns}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in present.items()})


def clean_product_name(c: Column, default: str = rules.UNKNOWN_PRODUCT) -> Column:
    """Strip; null or empty becomes ``default``. Case and Unicode form are kept."""
    stripped = strip_space(null_if_missing(c))
    return F.coalesce(F.nullif(stripped, F.lit("")), F.lit(default))


def clean_product_names(df: DataFrame, column: str = "product_name") -> DataFrame:
    """Early product-name tidy; a table without the column is returned as is."""
    if column not in df.columns:
        return df
    return df.withColumn(column, clean_product_name(F.col(column)))


def canonicalize_names(df: DataFrame, aliases: DataFrame, column: str = "product_name") -> DataFrame:
    """Replace each name by its canonical spelling from the alias list.

    The match is on the whole value, case-sensitive. The alias list is a
    hand-kept, fixed-size table with unique aliases, so it is broadcast: the
    join neither shuffles the products nor multiplies them.
    """
    lookup = F.broadcast(
        aliases.select(F.col("alias").alias("_alias"), F.col("canonical_name").alias("_canonical"))
    )
    joined = df.join(lookup, df[column] == lookup["_alias"], "left")
    return joined.withColumn(column, F.coalesce(F.col("_canonical"), F.col(column))).drop(
        "_alias", "_canonical"
    )


def valid_id_value(c: Column) -> Column:
    """The id read as a decimal when it is above zero, else null."""
    v = read_decimal(c)
    return F.when(v > 0, v)


def validate_ids(df: DataFrame, column: str = "customer_id") -> DataFrame:
    """Keep rows whose id reads as a finite number above zero (not yet truncated)."""
    return df.filter(valid_id_value(F.col(column)).isNotNull())


def impute_median(
    df: DataFrame,
    columns: Sequence[str],
    exact: bool = True,
    accuracy: int = 10000,
) -> DataFrame:
    """Fill each column's nulls with that column's median over all rows.

    ``exact`` finds the median in a few counting passes that run at once (see
    ``medians``). With ``exact=False`` the fill is ``percentile_approx``, found in
    one pass with the fill itself: a value present in the column whose rank is
    within ``1/accuracy`` of the median rank. A column with no values stays null.
    """
    if exact:
        return fill_values(df, exact_medians(df, columns))
    stats = [F.percentile_approx(F.col(c), 0.5, accuracy).cast("double").alias(c) for c in columns]
    medians = df.agg(F.struct(*stats).alias("m")).scalar()
    return df.withColumn("_medians", medians).withColumns(
        {c: F.coalesce(F.col(c), F.col("_medians")[c]) for c in columns}
    ).drop("_medians")


def rating_value(c: Column) -> Column:
    """A rating read as a number; missing and non-numeric text is null."""
    return read_double(c)


def is_invalid_rating(r: Column, low: float = rules.RATING_LOW, high: float = rules.RATING_HIGH) -> Column:
    """Null or outside ``[low, high]`` counts as invalid."""
    return F.coalesce(~r.between(low, high), F.lit(True))


def rating_statistics(ratings: Column, low: float = rules.RATING_LOW, high: float = rules.RATING_HIGH,
                      fallback: float = rules.DEFAULT_RATING, rows: Column | None = None) -> list[Column]:
    """Aggregates the repair needs: how many ratings are invalid, and the
    median of the valid ones (``fallback`` when there are none). A rating counts
    ``rows`` times, once unless given."""
    invalid, times = is_invalid_rating(ratings, low, high), F.lit(1) if rows is None else rows
    return [
        F.coalesce(F.sum(F.when(invalid, times)), F.lit(0)).cast("bigint").alias("invalid_ratings"),
        F.coalesce(F.percentile(F.when(~invalid, ratings), 0.5, times), F.lit(fallback)).alias("rating_median"),
    ]


def text_rating_statistics(df: DataFrame, column: str, read: Callable[[Column], Column]) -> DataFrame:
    """``rating_statistics`` of a text column in one row. Rows are counted by their
    text first, so that ``read`` turns each text into a number once, not once a row."""
    texts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    return texts.agg(*rating_statistics(read(F.col(column)), rows=F.col("_rows")))


def repaired_rating(r: Column, invalid_count: Column, median: Column,
                    low: int = rules.RATING_LOW, high: int = rules.RATING_HIGH) -> Column:
    """The repair rule for one rating, given the column's statistics.

    With no invalid rating the value is unchanged. Otherwise every value keeps
    the first digit of its integer part when that digit lies in ``[low, high]``
    (4.5 gives 4, 43 gives 4, 100 gives 1); null, negative and other first
    digits take the median. The result is rounded to one place, half to even.
    """
    first_digit = F.substring(F.floor(r).cast("string"), 1, 1).cast("int")
    fixed = (
        F.when(r.isNull() | (r < 0), median)
        .when(first_digit.between(low, high), first_digit.cast("double"))
        .otherwise(median)
    )
    return F.when(invalid_count == 0, r).otherwise(round_half_even(fixed, 1))


def repair_ratings(df: DataFrame, column: str = "order_rating", output: str | None = None) -> DataFrame:
    """Repair a rating column over the whole table (see ``repaired_rating``).

    The gate and the median look at every row of ``df``, so apply it before
    any row is dropped.
    """
    r = rating_value(F.col(column))
    stats = df.agg(F.struct(*rating_statistics(r)).alias("s")).scalar()
    out = output or column
    return (
        df.withColumn("_rating_stats", stats)
        .withColumn(out, repaired_rating(r, F.col("_rating_stats.invalid_ratings"),
                                         F.col("_rating_stats.rating_median")))
        .drop("_rating_stats")
    )


def invalid_ratings(df: DataFrame, column: str = "order_rating") -> DataFrame:
    """Rows whose rating is missing or outside 1 to 5, with the number read."""
    r = rating_value(F.col(column))
    return df.withColumn("rating", r).filter(is_invalid_rating(F.col("rating")))


def standardize_dates(df: DataFrame, column: str, output: str | None = None) -> DataFrame:
    """Parse a mixed-format text date column into a date column."""
    return df.withColumn(output or column, parse_mixed_date(F.col(column)))


def date_parts(date: Column, prefix: str, weekday_name: bool = False) -> dict[str, Column]:
    """Year, month and quarter of a date (null for a null date), optionally the
    full English weekday name (a lookup on the weekday number, cheaper per
    row than formatting the date)."""
    parts = {
        f"{prefix}_year": F.year(date),
        f"{prefix}_month": F.month(date),
        f"{prefix}_quarter": F.quarter(date),
    }
    if weekday_name:
        names = F.array(*[F.lit(n) for n in rules.WEEKDAY_NAMES])
        parts[f"{prefix}_day_of_week"] = F.when(date.isNotNull(), F.element_at(names, F.weekday(date) + 1))
    return parts


def flag_value(c: Column, yes: str = "Y") -> Column:
    """1 when the cleaned flag is exactly ``yes``, else 0 (``Yes`` gives 0)."""
    return F.when(c == yes, F.lit(1)).otherwise(F.lit(0))


def profit_margin(price: Column, cost: Column) -> Column:
    """(price - cost) / price * 100, to 2 places half to even; null for a zero price."""
    return round_half_even(F.when(price != 0, (price - cost) / price * F.lit(100.0)), 2)


def stock_value(quantity: Column, price: Column) -> Column:
    """Units in stock times unit price, to 2 places half to even."""
    return round_half_even(quantity * price, 2)


def numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Read text columns as doubles (non-numeric text is null)."""
    return df.withColumns({c: read_double(F.col(c)) for c in columns})


def missing_profile(df: DataFrame) -> DataFrame:
    """Null count and percentage for each column that has nulls, worst first.

    One pass computes every column's null count; the wide row is then unpivoted
    into one row per column.
    """
    counts = [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *counts)
    long = wide.unpivot("__rows", df.columns, "column_name", "Missing_Count")
    return (
        long.filter(F.col("Missing_Count") > 0)
        .select(
            "column_name",
            F.col("Missing_Count").cast("bigint").alias("Missing_Count"),
            (F.col("Missing_Count") / F.col("__rows") * F.lit(100.0)).alias("Missing_Percentage"),
        )
        .orderBy(F.desc("Missing_Percentage"), F.asc("column_name"))
    )
