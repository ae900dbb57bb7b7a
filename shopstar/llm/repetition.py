"""Quality rules that measure repetition inside a text.

Rolling hashes of runs of 5 to 10 words show which characters lie in a run that
occurs more than once in the same text; repeated lines are measured likewise.
A text made mostly of repeats, symbols or wordless tokens is rejected.

Texts that are null or empty have no words, so they are rejected. Repeated
rows are each judged alone; no row depends on another.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopstar.llm import words as w
from shopstar.llm.batches import filter_texts, map_texts

SYMBOLS = b"#*$%&|<>"
RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "repeated_share double, base_failed boolean, kept boolean"
)


@dataclass(frozen=True)
class Limits:
    """Largest accepted shares; a text beyond any of them is rejected."""

    min_words: int = 10
    #: Percent of words in repeated runs of five words.
    repeat_percent: int = 20
    #: Share of characters in runs that repeat an earlier one, by the run's
    #: length in words. First places don't count, so one repeated line in a
    #: short text is no reason to reject it.
    runs: dict[int, float] = field(default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10})
    #: Share of the text in lines that repeat an earlier line.
    line_chars: float = 0.20
    #: Symbols per word.
    symbols: float = 0.10
    #: Share of words without a letter, digit or non-ASCII character.
    wordless: float = 0.20
    #: Share of ASCII letters that are capitals.
    capitals: float = 0.60


def _table(of: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(of)] = True
    return table


_IS_SYMBOL = _table(SYMBOLS)
_IS_CAPITAL = _table(bytes(range(65, 91)))
_IS_LETTER = _table(bytes([*range(65, 91), *range(97, 123)]))
_HAS_CONTENT = w.ALPHANUMERIC != 0


def _repeated_words(words: w.Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Words inside a run of ``n`` words that its text holds more than once, and
    those inside a run that stands earlier in the text as well."""
    none = np.zeros(len(words.hash), bool)
    starts = w.windows_inside(words, n)
    if not len(starts):
        return none, none
    text = np.searchsorted(words.first, starts, "right").astype(np.uint64)
    keys = w.window_hashes(words.hash, n)[starts] ^ w.mix(text)
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return none, none
    found = np.flatnonzero(twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys)
    later = np.delete(found, np.unique(keys[found], return_index=True)[1])
    return w.covered(starts[found], n, len(words.hash)), w.covered(starts[later], n, len(words.hash))


def _repeated_lines(text: bytes) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and their bytes."""
    seen: set[bytes] = set()
    repeats = size = 0
    for line in text.split(b"\n"):
        if line.strip(w.WHITESPACE):
            if line in seen:
                repeats += 1
                size += len(line)
            else:
                seen.add(line)
    return repeats, size


def measure(texts: pa.Array, limits: Limits) -> dict[str, np.ndarray]:
    """The measures and verdict for each text of a run."""
    words = w.split_words(texts, w.PLAIN)
    data, offsets = w.text_bytes(texts)
    in_text = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[offsets])
    before = w.characters_before(data)
    size = before[words.end] - before[words.start]
    n_words, chars = np.diff(words.first), w.per_text(size, words)
    share = lambda part, whole: part / np.maximum(whole, 1)

    repeated, again = _repeated_words(words, 5)
    n_repeat = w.per_text(repeated, words)
    worst = np.zeros(len(texts))
    over = np.zeros(len(texts), bool)
    for n, most in limits.runs.items():
        inside = again if n == 5 or not again.any() else _repeated_words(words, n)[1]
        part = share(w.per_text(size * inside, words), chars)
        worst = np.maximum(worst, part)
        over |= part > most

    lines = np.array([_repeated_lines(data[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:])], np.int64).reshape(-1, 2)
    symbols = in_text(_IS_SYMBOL[data])
    content = np.concatenate(([0], np.cumsum(_HAS_CONTENT[data], dtype=np.int64)))
    wordless = w.per_text(content[words.end] == content[words.start], words)
    over |= share(lines[:, 1], np.diff(offsets)) > limits.line_chars
    over |= (share(symbols, n_words) > limits.symbols) | (share(wordless, n_words) > limits.wordless)
    over |= share(in_text(_IS_CAPITAL[data]), in_text(_IS_LETTER[data])) > limits.capitals
    failed = (n_words < limits.min_words) | (100 * n_repeat > limits.repeat_percent * n_words)
    return {
        "n_words": n_words, "word_chars": chars, "n_symbols": symbols, "n_dup_lines": lines[:, 0],
        "n_repeat_words": n_repeat, "repeated_share": worst, "base_failed": failed, "kept": ~failed & ~over,
    }


def repetition_report(docs: DataFrame, limits: Limits = Limits(), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measures and verdict for every document.

    ``n_symbols`` counts ``#*$%&|<>``; ``n_dup_lines`` the lines with a word
    that equal an earlier line; ``n_repeat_words`` the words in runs of five
    found twice or more, first places included; ``repeated_share`` the largest
    share of characters in runs of any length that repeat an earlier one. ``base_failed`` marks
    texts too short or too repetitive; ``kept`` those within every limit.
    """
    return map_texts(docs, lambda texts: list(measure(texts, limits).values()), RESULT, id_column, text_column)


def keep_readable(docs: DataFrame, limits: Limits = Limits(), text_column: str = "text") -> DataFrame:
    """The documents within every limit, with all their columns."""
    return filter_texts(docs, lambda texts: measure(texts, limits)["kept"], text_column)
