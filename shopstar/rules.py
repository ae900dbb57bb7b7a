"""Default cleaning rules of the sales warehouse.

Every operator takes its rules as arguments; the values here are only the
defaults, chosen to match how the shop's exports have always been cleaned.
"""

from __future__ import annotations

from dataclasses import dataclass

# Whole-cell texts that a CSV export uses for "no value". These are the
# default missing-value markers of the pandas CSV reader, matched exactly and
# case-sensitively on the unstripped cell.
MISSING_TOKENS: tuple[str, ...] = (
    "", "NULL", "null", "None", "NA", "N/A", "n/a", "NaN", "nan", "-NaN",
    "-nan", "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND",
    "1.#QNAN", "-1.#QNAN",
)

# Characters that Python's str.strip() removes: ASCII whitespace, the four
# information separators, NEL, no-break space and the Unicode space separators.
# Written as a Java/RE2 character-class body so Spark and DuckDB share it.
WHITESPACE_CLASS = (
    r"\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}"
    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# The same set as a string of characters, derived from Python's own rule
# (every code point whose ``str.isspace()`` is true), for Spark's ``btrim``.
WHITESPACE_CHARS = "".join(ch for ch in map(chr, range(0x110000)) if ch.isspace())

# Plain decimal number text: optional sign, digits with an optional point,
# optional exponent. Infinity, NaN and hexadecimal forms are not numbers here.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# English weekday names, Monday first (Spark's weekday() numbers Monday 0).
WEEKDAY_NAMES: tuple[str, ...] = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# Substrings deleted by string cleaning, in this order (case-sensitive).
PLACEHOLDER_WORDS: tuple[str, ...] = ("NULL", "None")

# Cleaned strings that still mean "no value".
EMPTY_RESULTS: tuple[str, ...] = ("", "Nan")

# Header spelling fixes applied after lower-casing.
HEADER_FIXES: dict[str, str] = {"prefered_contact_method": "preferred_contact_method"}

# Constant fills for missing values.
CUSTOMER_FILLS: dict[str, str] = {
    "city": "Unknown",
    "customer_tier": "Bronze",
    "preferred_contact_method": "Email",
}
GLUTEN_FREE_FILL = "N"
DEFAULT_RATING = 3.0
UNKNOWN_PRODUCT = "Unknown Product"

# Columns an order export must carry.
REQUIRED_ORDER_COLUMNS: tuple[str, ...] = (
    "order_id", "customer_id", "product_id", "quantity", "order_date",
)

RATING_LOW = 1
RATING_HIGH = 5


@dataclass(frozen=True)
class LoadWindow:
    """The business window of one load: the year kept and the as-of date.

    ``as_of`` replaces the wall clock, so a rerun of a day gives the same star.
    """

    year: int = 2026
    as_of: str = "2026-09-15"
    period_start: str = "2026-01-01"
    calendar_start: str = "2020-01-01"
    calendar_end: str = "2026-12-31"
