"""Finding stretches of words that repeat with a fixed period.

A word and an earlier occurrence of it, ``lag`` words before, lie on a diagonal.
Matches that follow each other on one diagonal add up to its match length, and a
diagonal that ends with enough matches is a run of that period.

A frequent word has too many earlier occurrences to follow them all. Inside a run of
period ``q``, however, the latest earlier occurrence of a block of ``q`` or more words
is always ``q`` words back. So blocks of 1, 2, 4, ... words are looked up in turn, each
for periods over half its size, and every block feeds one diagonal only. Blocks
whose halves occur once are left out, which leaves few in ordinary text.

Words are runs of anything but ASCII blanks, unchanged. Null and blank texts have none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopstar.llm import words as w
from shopstar.llm.batches import map_texts

RESULT = "n_words long, runs array<struct<start:long,length:long,period:long>>, text string"


def word_runs(words: w.Words, least_words: int, least_periods: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run, starts counted over all texts."""
    text = words.text_of_word()
    text_end = words.first[1:][text]
    longest = int(np.diff(words.first).max(initial=0))
    places = np.arange(len(words.hash))
    found = []
    size = 1
    while len(places) and (size // 2 + 1) * least_periods <= longest:
        places = places[places + size <= text_end[places]]
        blocks = w.mix(w.window_hashes(words.hash, size)[places]) + text[places].astype(np.uint64)
        order = np.argsort(blocks, kind="stable")
        again = blocks[order[1:]] == blocks[order[:-1]]
        lag = np.zeros(len(places), np.int64)
        lag[order[1:][again]] = (places[order[1:]] - places[order[:-1]])[again]

        fed = (lag > size // 2) & (lag <= size)
        at, period = places[fed], lag[fed]
        if len(at):
            new = np.concatenate(([True], (np.diff(at) != 1) | (np.diff(period) != 0)))
            first, last = np.flatnonzero(new), np.flatnonzero(np.append(new[1:], True))
            period = period[first]
            length = at[last] - at[first] + size + period
            enough = length >= np.maximum(least_words, least_periods * period)
            found.append(np.stack((at[first] - period, length, period))[:, enough])

        repeated = np.zeros(len(places), bool)
        repeated[order[1:][again]] = repeated[order[:-1][again]] = True
        places = places[repeated]
        size *= 2
    start, length, period = np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def find_runs(
    docs: DataFrame, least_words: int = 6, least_periods: int = 4, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """For every document its number of words, its runs by start, then period, and
    ``text``, the words without a run's repetitions, joined by blanks.

    A run is as long as its smallest period holds, has ``least_words`` words or more
    and goes through its period ``least_periods`` times or more (3 at least). Of each
    run, only the first period stays in ``text``.
    """
    if least_periods < 3:
        raise ValueError("a run must go through its period three times or more")

    def work(texts: pa.Array) -> list:
        words = w.split_words(texts, w.PLAIN)
        start, length, period = word_runs(words, least_words, least_periods)
        gone = w.covered(start + period, length - period, len(words.hash))
        of = np.searchsorted(start, words.first)
        runs, kept = [], []
        for k, value in enumerate(texts):
            low, high, first = of[k], of[k + 1], words.first[k]
            runs.append([{"start": s - first, "length": n, "period": q} for s, n, q in zip(start[low:high], length[low:high], period[low:high])])
            value = value.as_buffer().to_pybytes().split()
            if low < high:
                value = [value[i] for i in np.flatnonzero(~gone[first : words.first[k + 1]])]
            kept.append(b" ".join(value).decode())
        return [np.diff(words.first), runs, kept]

    return map_texts(docs, work, RESULT, id_column, text_column)
