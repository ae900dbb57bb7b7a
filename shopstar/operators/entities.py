"""Cleaners for the three landed exports: customers, orders and products.

Each is one narrow projection over the raw rows (no shuffle) plus, where a
rule depends on the whole column, one scalar-subquery statistic. The step
order matters and follows the cleaning rules: ratings are repaired over every
raw order before incomplete rows are dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar import rules
from shopstar.functions import (
    clean_text,
    finish_clean_string,
    parse_mixed_date,
    read_decimal,
    read_double,
    read_int,
    read_long,
    remove_placeholders,
)
from shopstar.operators.cleaning import (
    date_parts,
    flag_value,
    impute_median,
    normalize_headers,
    profit_margin,
    repaired_rating,
    require_columns,
    stock_value,
    text_rating_statistics,
)

CUSTOMER_COLUMNS = [
    "customer_id", "city", "signup_date", "customer_tier", "preferred_contact_method",
    "signup_year", "signup_month", "signup_quarter", "ingested_at", "source_file",
]
ORDER_COLUMNS = [
    "order_id", "customer_id", "product_id", "quantity", "order_date", "order_rating",
    "order_year", "order_month", "order_quarter", "order_day_of_week", "ingested_at", "source_file",
]
PRODUCT_COLUMNS = [
    "product_id", "product_name", "gluten_free", "quantity", "cost", "sales_price",
    "profit_margin", "total_value", "is_gluten_free",
]


@dataclass(frozen=True)
class RatingRule:
    """What the repair of one rating needs to know of the whole column: how many
    ratings are invalid, and the median of the others."""

    invalid_ratings: int
    rating_median: float


class NoParsableDatesError(ValueError):
    """No order date of the export could be parsed."""


def _passthrough(df: DataFrame, names: list[str]) -> list:
    return [F.col(c) for c in names if c in df.columns]


def _text_or_null(df: DataFrame, name: str, prepare) -> Column:
    return prepare(F.col(name)) if name in df.columns else F.lit(None).cast("string")


def clean_customers(raw: DataFrame) -> DataFrame:
    """Cleaned customer records, one per raw record with a usable id.

    Ids are read as decimals, kept when above zero, then truncated (12.5
    becomes 12 and may repeat another id). Text fields are tidied and
    defaulted; unparsable sign-up dates stay as null with the row kept.
    Repeated records are all kept: de-duplication is the upsert's job.

    Each raw cell is prepared (tokens nulled, stripped) once in a first
    projection; the rules then read the prepared columns.
    """
    df = normalize_headers(raw)
    require_columns(df, ["customer_id"])
    fills = rules.CUSTOMER_FILLS
    texts = ["city", "customer_tier", "preferred_contact_method"]
    staged = df.select(
        read_decimal(F.col("customer_id")).alias("_id"),
        _text_or_null(df, "signup_date", clean_text).alias("_signup"),
        *[_text_or_null(df, c, remove_placeholders).alias(f"_{c}") for c in texts],
        *_passthrough(df, ["ingested_at", "source_file"]),
    ).filter(F.col("_id") > 0)
    out = staged.select(
        F.col("_id").try_cast("bigint").alias("customer_id"),
        *[F.coalesce(finish_clean_string(F.col(f"_{c}")), F.lit(fills[c])).alias(c) for c in texts],
        parse_mixed_date(F.col("_signup"), cleaned=True).alias("signup_date"),
        *_passthrough(df, ["ingested_at", "source_file"]),
    )
    out = out.withColumns(date_parts(F.col("signup_date"), "signup"))
    return out.select(*[c for c in CUSTOMER_COLUMNS if c in out.columns])


def typed_row(*columns: Column) -> Column:
    """One output row per input row holding ``columns``, as a generator.

    Catalyst pushes a filter below a projection by copying the projected
    expressions into the filter, so a filter on parsed values would parse
    every date and number twice. Values produced by a generator cannot be
    copied that way: each is computed once, and the filter reads the result.
    """
    return F.inline(F.array(F.struct(*columns)))


def order_statistics(staged: DataFrame):
    """The whole-column figures the order rules need, in one aggregate pass
    over the prepared rating column: the invalid ratings and the median of valid
    ones. Partial aggregates run on every partition; the result is one row at
    any scale."""
    return text_rating_statistics(staged, "_order_rating", lambda c: read_double(c, cleaned=True)).first()


def _any_date(staged: DataFrame) -> bool:
    """Whether any order date parses; stops at the first that does."""
    return bool(staged.select(parse_mixed_date(F.col("_order_date"), cleaned=True).alias("d")).filter("d is not null").take(1))


def rating_rule(raw: DataFrame) -> RatingRule:
    """The rule that ``clean_orders`` applies to all of ``raw``."""
    df = normalize_headers(raw)
    found = text_rating_statistics(df, "order_rating", read_double).first()
    return RatingRule(**found.asDict())


def typed_orders(raw: DataFrame, gate: bool = True, ratings: RatingRule | None = None) -> DataFrame:
    """Every raw order row with its cleaned, typed values, before the
    incomplete rows are dropped.

    Ratings are repaired here: by ``ratings``, or by the rule of all rows. With
    ``gate`` the call fails before any row is processed when no order date
    parses. Raw ``order_id``
    is kept as ``raw_order_id`` so rejected rows can be traced. Each raw cell
    is prepared once in a first projection. The date check stops at the first date
    that parses; only the rating statistics take a pass over all rows.
    """
    df = normalize_headers(raw)
    require_columns(df)
    has_rating = "order_rating" in df.columns
    text_cols = list(rules.REQUIRED_ORDER_COLUMNS) + (["order_rating"] if has_rating else [])
    staged = df.select(
        F.col("order_id").alias("raw_order_id"),
        *[clean_text(F.col(c)).alias(f"_{c}") for c in text_cols],
        *_passthrough(df, ["ingested_at", "source_file"]),
    )
    if gate and not _any_date(staged):
        raise NoParsableDatesError("no order date could be parsed; refusing to clean the order export")
    if has_rating:
        rating = read_double(F.col("_order_rating"), cleaned=True)
        rule = ratings or RatingRule(**order_statistics(staged).asDict())
        repaired = repaired_rating(rating, F.lit(rule.invalid_ratings), F.lit(rule.rating_median))
        rating_out = F.coalesce(repaired, F.lit(rules.DEFAULT_RATING))
    else:
        rating_out = F.lit(rules.DEFAULT_RATING)
    typed = staged.select(
        # only values that rows are filtered by; columns beside them are pruned when unused
        typed_row(
            read_long(F.col("_order_id"), cleaned=True).alias("order_id"),
            read_long(F.col("_customer_id"), cleaned=True).alias("customer_id"),
            read_int(F.col("_quantity"), cleaned=True).alias("quantity"),
            parse_mixed_date(F.col("_order_date"), cleaned=True).alias("order_date"),
        ),
        "raw_order_id",
        F.col("_product_id").alias("product_id"),
        rating_out.cast("double").alias("order_rating"),
        *_passthrough(df, ["ingested_at", "source_file"]),
    )
    return typed.withColumns(date_parts(F.col("order_date"), "order", weekday_name=True))


def incomplete_condition():
    """Rows cleaning drops: no date, order id, customer id or quantity."""
    return (
        F.col("order_date").isNull() | F.col("order_id").isNull()
        | F.col("customer_id").isNull() | F.col("quantity").isNull()
    )


def clean_orders(raw: DataFrame, gate: bool = True, ratings: RatingRule | None = None) -> DataFrame:
    """Cleaned order lines: typed, dated, rated, incomplete rows removed. A part of
    an export is cleaned like the whole when given the whole's ``ratings``.

    Exact repeats and reused order ids are kept; the fact build and the merge
    decide what they mean.
    """
    typed = typed_orders(raw, gate, ratings)
    out = typed.filter(~incomplete_condition())
    return out.select(*[c for c in ORDER_COLUMNS if c in out.columns])


def clean_products(raw: DataFrame) -> DataFrame:
    """Cleaned catalogue rows: tidy names and flag, median-filled numbers,
    margin, stock value and a 0/1 gluten-free flag. Repeated ids stay."""
    df = normalize_headers(raw)
    require_columns(df, ["product_id", "quantity", "cost", "sales_price"])
    numbers = ["quantity", "cost", "sales_price"]
    staged = df.select(
        clean_text(F.col("product_id")).alias("product_id"),
        _text_or_null(df, "product_name", clean_text).alias("_name"),
        _text_or_null(df, "gluten_free", remove_placeholders).alias("_gluten"),
        *[clean_text(F.col(c)).alias(f"_{c}") for c in numbers],
    )
    read = staged.select(
        "product_id",
        F.coalesce(F.nullif(F.col("_name"), F.lit("")), F.lit(rules.UNKNOWN_PRODUCT)).alias("product_name"),
        F.coalesce(finish_clean_string(F.col("_gluten")), F.lit(rules.GLUTEN_FREE_FILL)).alias("gluten_free"),
        *[read_double(F.col(f"_{c}"), cleaned=True).alias(c) for c in numbers],
    )
    filled = impute_median(read, numbers)
    out = filled.select(
        "product_id",
        "product_name",
        "gluten_free",
        F.col("quantity").try_cast("int").alias("quantity"),
        "cost",
        "sales_price",
    )
    return out.select(
        *out.columns,
        profit_margin(F.col("sales_price"), F.col("cost")).alias("profit_margin"),
        stock_value(F.col("quantity"), F.col("sales_price")).alias("total_value"),
        flag_value(F.col("gluten_free")).alias("is_gluten_free"),
    )
