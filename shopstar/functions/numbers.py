"""Numeric reading and rounding expressions.

Text is read as a number only when it is plain decimal text (see
``rules.NUMBER_PATTERN``); everything else is null, never an error, so the
expressions are safe under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopstar import rules
from shopstar.functions.text import _col, clean_text

# Wide enough for every 64-bit integer id, with ten fractional digits.
ID_DECIMAL = "decimal(38,10)"


def _numeric_text(c: Column | str, cleaned: bool) -> Column:
    v = _col(c) if cleaned else clean_text(c)
    return F.when(v.rlike(rules.NUMBER_PATTERN), v)


def read_decimal(c: Column | str, cleaned: bool = False) -> Column:
    """Trimmed text read as an exact decimal; ids above 2^53 stay exact.
    ``cleaned`` says ``c`` already went through ``clean_text``."""
    return _numeric_text(c, cleaned).try_cast(ID_DECIMAL)


# Digit strings short enough to fit the integer type whatever the digits.
_PLAIN_INTEGER = {"bigint": r"^[+-]?[0-9]{1,18}$", "int": r"^[+-]?[0-9]{1,9}$"}


def _read_integer(c: Column | str, cleaned: bool, type_name: str) -> Column:
    v = _col(c) if cleaned else clean_text(c)
    exact = read_decimal(v, cleaned=True).try_cast(type_name)
    return F.when(v.rlike(_PLAIN_INTEGER[type_name]), v.try_cast(type_name)).otherwise(exact)


def read_long(c: Column | str, cleaned: bool = False) -> Column:
    """Text read as a number and truncated toward zero to a 64-bit integer;
    null when not a number or out of range. Plain digit strings take a direct
    integer cast; anything else (``12.0``, ``1e3``, 19 digits) goes through
    the exact decimal reading."""
    return _read_integer(c, cleaned, "bigint")


def read_int(c: Column | str, cleaned: bool = False) -> Column:
    """As ``read_long`` for a 32-bit integer."""
    return _read_integer(c, cleaned, "int")


def read_double(c: Column | str, cleaned: bool = False) -> Column:
    """Trimmed text read as a double; null when not plain number text."""
    return _numeric_text(c, cleaned).try_cast("double")


def round_half_even(c: Column | str, places: int) -> Column:
    """Round a double the way numpy does: scale, round half to even, unscale.

    This works on the binary value, so 1.015 gives 1.01; Spark's ``round`` and
    ``bround`` work on the decimal text and give 1.02.
    """
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)
