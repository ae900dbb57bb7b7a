"""Mixed-format date parsing as one native column expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopstar.functions.text import _col, clean_text


@dataclass(frozen=True)
class DateFormat:
    """One accepted spelling of a date.

    ``shape`` is a regular expression the whole trimmed text must match; it
    pins digit counts (one or two for month and day, four for the year) that
    Spark's pattern letters alone would not. ``pattern`` is the Spark datetime
    pattern that then parses it strictly, so impossible dates give null.
    ``drop_prefix`` is removed before parsing (a weekday name that Spark cannot
    parse) and ``keep_chars`` keeps only the leading characters (the date part
    of a date-time).
    """

    name: str
    shape: str
    pattern: str
    drop_prefix: str | None = None
    keep_chars: int | None = None


_WEEKDAY = "(?:Mon|Tues|Wednes|Thurs|Fri|Satur|Sun)day"
_NUM_MDY = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_WORD_MDY = r"^\p{L}+ [0-9]{1,2}, [0-9]{4}$"
_WORD_DMY = r"^[0-9]{1,2} \p{L}+ [0-9]{4}$"

# Accepted spellings, tried in order; the first that yields a real calendar
# date wins. Ambiguous numeric dates are therefore read month-first.
DATE_FORMATS: tuple[DateFormat, ...] = (
    DateFormat("M/d/yyyy", _NUM_MDY, "M/d/yyyy"),
    DateFormat("yyyy-M-d", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    DateFormat(
        "weekday, MMMM d, yyyy",
        rf"^{_WEEKDAY}, \p{{L}}+ [0-9]{{1,2}}, [0-9]{{4}}$",
        "MMMM d, yyyy",
        drop_prefix=r"^\p{L}+, ",
    ),
    DateFormat("d/M/yyyy", _NUM_MDY, "d/M/yyyy"),
    DateFormat("yyyy/M/d", r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$", "yyyy/M/d"),
    DateFormat("yyyyMMdd", r"^[0-9]{8}$", "yyyyMMdd"),
    DateFormat("M-d-yyyy", r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "M-d-yyyy"),
    DateFormat("MMMM d, yyyy", _WORD_MDY, "MMMM d, yyyy"),
    DateFormat("MMM d, yyyy", _WORD_MDY, "MMM d, yyyy"),
    DateFormat("d MMMM yyyy", _WORD_DMY, "d MMMM yyyy"),
    DateFormat("d MMM yyyy", _WORD_DMY, "d MMM yyyy"),
    DateFormat(
        "yyyy-MM-ddTHH:mm:ss",
        r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$",
        "yyyy-MM-dd",
        keep_chars=10,
    ),
)


def _parse_one(text: Column, fmt: DateFormat) -> Column:
    value = text
    if fmt.drop_prefix is not None:
        value = F.regexp_replace(value, fmt.drop_prefix, "")
    if fmt.keep_chars is not None:
        value = F.substring(value, 1, fmt.keep_chars)
    return F.when(text.rlike(fmt.shape), F.try_to_date(value, fmt.pattern))


def parse_mixed_date(
    c: Column | str, formats: Sequence[DateFormat] = DATE_FORMATS, cleaned: bool = False
) -> Column:
    """Parse text written in any of ``formats`` into a date; null otherwise.

    Missing tokens and blanks are null; the text is trimmed first (pass
    ``cleaned=True`` when ``c`` already went through ``clean_text``, so the
    trim is not repeated in every branch). The result is one ``coalesce`` over
    per-format parses, evaluated lazily per row, so a value in the first
    format costs one pattern test and one parse.
    """
    text = _col(c) if cleaned else clean_text(_col(c))
    return F.coalesce(*[_parse_one(text, f) for f in formats])
