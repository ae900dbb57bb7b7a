"""Text expressions used by the cleaning operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopstar import rules

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c: Column | str, tokens: Sequence[str] = rules.MISSING_TOKENS) -> Column:
    """Null for a cell that is wholly a missing-value token, else the cell unchanged."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs, line breaks,
    no-break spaces included); plain ``trim`` only removes spaces. ``btrim``
    with an explicit character set does this without a regular expression."""
    return F.btrim(_col(c), F.lit(rules.WHITESPACE_CHARS))


def clean_text(c: Column | str, tokens: Sequence[str] = rules.MISSING_TOKENS) -> Column:
    """A raw cell with missing tokens as null, then stripped: the common first
    step of every text rule. Compute it once per column (its own projection)
    when several rules read the same cell."""
    return strip_space(null_if_missing(c, tokens))


def title_case_letters(c: Column | str) -> Column:
    """Upper-case the first letter of every maximal run of letters and
    lower-case the rest, leaving other characters alone.

    ``initcap`` starts words only after a space, so ``o'hara`` would stay
    ``O'hara``. Strings where a letter follows anything other than a letter or
    a space are split into letter and non-letter runs and re-joined; the rest
    take the cheaper ``initcap`` path, which gives the same result for them.
    """
    c = _col(c)
    runs = F.regexp_extract_all(c, F.lit(r"\p{L}+|\P{L}+"), F.lit(0))
    by_runs = F.array_join(F.transform(runs, F.initcap), "")
    return F.when(c.rlike(r"[^\p{L} ]\p{L}"), by_runs).otherwise(F.initcap(c))


def remove_placeholders(c: Column | str, placeholders: Sequence[str] = rules.PLACEHOLDER_WORDS,
                        tokens: Sequence[str] = rules.MISSING_TOKENS) -> Column:
    """First half of ``clean_string``: missing tokens to null, strip, then
    delete the placeholder words as substrings (``Nonesuch`` becomes ``such``)."""
    v = clean_text(c, tokens)
    for word in placeholders:
        v = F.replace(v, F.lit(word), F.lit(""))
    return v


def finish_clean_string(c: Column | str, empty_results: Sequence[str] = rules.EMPTY_RESULTS) -> Column:
    """Second half of ``clean_string``: title-case, and null out an empty
    result or ``Nan``."""
    v = title_case_letters(c)
    return F.when(~v.isin(*empty_results), v)


def clean_string(
    c: Column | str,
    placeholders: Sequence[str] = rules.PLACEHOLDER_WORDS,
    empty_results: Sequence[str] = rules.EMPTY_RESULTS,
    tokens: Sequence[str] = rules.MISSING_TOKENS,
) -> Column:
    """Tidy a free-text value: missing tokens to null, strip, delete the
    placeholder words, title-case, and null out an empty result or ``Nan``.
    There is deliberately no second strip, so a space left behind by a
    deleted word stays. In a wide projection, compute ``remove_placeholders``
    in one projection and ``finish_clean_string`` in the next, so the text is
    prepared once."""
    return finish_clean_string(remove_placeholders(c, placeholders, tokens), empty_results)
