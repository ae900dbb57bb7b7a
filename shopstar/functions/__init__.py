"""Column expressions: built-in Spark functions only, so they stay inside
whole-stage code generation and never call back into Python."""

from shopstar.functions.dates import DATE_FORMATS, DateFormat, parse_mixed_date
from shopstar.functions.numbers import (
    read_decimal,
    read_double,
    read_int,
    read_long,
    round_half_even,
)
from shopstar.functions.text import (
    clean_string,
    clean_text,
    finish_clean_string,
    null_if_missing,
    remove_placeholders,
    strip_space,
    title_case_letters,
)

__all__ = [
    "DATE_FORMATS",
    "DateFormat",
    "clean_string",
    "clean_text",
    "finish_clean_string",
    "remove_placeholders",
    "null_if_missing",
    "parse_mixed_date",
    "read_decimal",
    "read_double",
    "read_int",
    "read_long",
    "round_half_even",
    "strip_space",
    "title_case_letters",
]
