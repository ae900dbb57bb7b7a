"""Removing passages that occur earlier in the corpus.

A passage is a run of ``window`` words. Each window is named by its anchor, the
least hash among its shorter runs, so equal windows have equal anchors. Only
windows whose anchor occurs more than once can repeat. Their surroundings are
dealt out by anchor, and each shard of them gets a compressed FM-index: backward
search over its wavelet tree finds the places of a window, the earliest first.

Words are runs of anything but ASCII blanks, unchanged. Earlier means a smaller
document id, or the same document and an earlier start. Null and blank texts have
no words. Every row is a document of its own: rows that share an id are ordered
by a number given to each row; null ids come first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from shopstar.llm import words as w
from shopstar.llm.batches import written

NULL_ID = -(1 << 63)
RESULT = "doc_id long, n_words long, n_removed long, text string"


@dataclass(frozen=True)
class Passages:
    window: int = 20
    #: Words in an anchor.
    anchor: int = 6
    #: Words indexed at a time.
    index_words: int = 1 << 20


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


def _regions(words: w.Words, p: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows grouped by anchor: each group's anchor hash, first window and
    number of windows. A group never crosses texts."""
    starts = w.windows_inside(words, p.window)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, starts
    hashes = w.window_hashes(words.hash, p.anchor)
    low = np.uint64((1 << max(20, len(hashes).bit_length())) - 1)
    placed = hashes & ~low | np.arange(len(hashes), dtype=np.uint64)
    at = (_sliding_least(placed, p.window - p.anchor + 1)[starts] & low).astype(np.int64)
    text = np.searchsorted(words.first, starts, "right")
    first = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1]) | (text[1:] != text[:-1]))))
    return hashes[at[first]], starts[first], np.diff(np.append(first, len(starts)))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts (the second column) compressed one by one, since every row is stored
    once and shuffled once more."""
    pack = ZstdCompressor(level=1).compress
    for batch in batches:
        for at, texts in w.text_slices(batch.column(1)):
            packed = pa.array([pack(text.as_buffer().to_pybytes()) for text in texts], pa.binary())
            part = batch.slice(at, len(texts))
            yield pa.RecordBatch.from_arrays([part.column(0), packed, part.column(2)], batch.schema.names)


def _text_runs(packed: pa.Array, limit: int = 4 * w.BLOCK) -> Iterator[tuple[int, pa.Array]]:
    """Packed texts in runs of up to ``limit`` bytes, or one longer text, with each
    run's first row."""
    unpack = ZstdDecompressor().decompress
    at, size, held = 0, 0, []
    for row, text in enumerate(packed):
        text = unpack(text.as_py())
        if held and size + len(text) > limit:
            yield at, pa.array(held, pa.large_binary()).cast(pa.large_string())
            at, size, held = row, 0, []
        held.append(text)
        size += len(text)
    if held:
        yield at, pa.array(held, pa.large_binary()).cast(pa.large_string())


def _anchors(batches: Iterator[pa.RecordBatch], p: Passages) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in _text_runs(batch.column(1)):
            words = w.split_words(texts, w.PLAIN)
            keys, start, _ = _regions(words, p)
            text = np.searchsorted(words.first, start, "right") - 1 + at
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column(0).take(pa.array(text))], ["anchor", "row"])


def _suspects(batch: pa.RecordBatch, p: Passages) -> Iterator[tuple[int, pa.Array, w.Words, tuple]]:
    """Runs of texts with the window groups whose anchors are marked as repeated."""
    for at, texts in _text_runs(batch.column(1)):
        words = w.split_words(texts, w.PLAIN)
        keys, start, count = _regions(words, p)
        marked = np.unique(batch.column(2).slice(at, len(texts)).flatten().to_numpy().view(np.uint64))
        # a key marked for any text of the run is repeated, wherever it stands
        hit = marked[np.minimum(np.searchsorted(marked, keys), len(marked) - 1)] == keys if len(marked) else np.zeros(len(keys), bool)
        yield at, texts, words, (keys[hit], start[hit], count[hit])


def _surroundings(batches: Iterator[pa.RecordBatch], p: Passages) -> Iterator[pa.RecordBatch]:
    """The words around each repeated anchor, once for each run of texts and
    wording: at its earliest place."""
    for batch in batches:
        for at, _, words, (keys, start, count) in _suspects(batch, p):
            short = words.hash >> np.uint64(16)
            text = np.searchsorted(words.first, start, "right") - 1
            row, ids = (batch.column(c).slice(at, len(words.first) - 1).to_numpy()[text] for c in (0, 3))
            place = start - words.first[text]
            packed = [_pack(short[a : a + n + p.window - 1]) for a, n in zip(start.tolist(), count.tolist())]
            earliest: dict[bytes, int] = {}
            for k in np.lexsort((place, row, ids)).tolist():
                earliest.setdefault(packed[k], k)
            rows = np.fromiter(earliest.values(), np.int64, len(earliest))
            for part in np.array_split(rows, len(rows) // 20_000 + 1):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[part].view(np.int64)), pa.array(ids[part]), pa.array(place[part]), pa.array([packed[k] for k in part], pa.binary()), pa.array(row[part])],
                    ["anchor", "doc_id", "start", "words", "row"],
                )


def _pack(words: np.ndarray) -> bytes:
    return (words >> np.uint64(16)).astype("<u4").tobytes() + words.astype("<u2").tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    n = len(packed) // 6
    return np.frombuffer(packed, "<u4", n).astype(np.uint64) << np.uint64(16) | np.frombuffer(packed, "<u2", n, 4 * n)


class WaveletTree:
    """A sequence of symbols, one bit level after another, that counts a symbol
    before any position."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.levels = []
        for shift in reversed(range(max(1, int(alphabet - 1).bit_length()))):
            bits = (symbols >> shift & 1).astype(bool)
            packed = np.packbits(np.append(bits, np.zeros(64 + -len(bits) % 64, bool)), bitorder="little").view(np.uint64)
            before = np.cumsum(np.bitwise_count(packed), dtype=np.int64) - np.bitwise_count(packed)
            zeros = len(bits) - int(bits.sum())
            self.levels.append((shift, packed, before, zeros))
            symbols = np.concatenate((symbols[~bits], symbols[bits]))
        self.begin = self._follow(np.arange(alphabet), np.zeros(alphabet, np.int64))

    def _follow(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, packed, before, zeros in self.levels:
            word = at >> 6
            mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(packed[word] & mask)
            at = np.where(symbol >> shift & 1, zeros + ones, at - ones)
        return at

    def count(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the position given with it."""
        return self._follow(symbol, at) - self.begin[symbol]


class PassageIndex:
    """FM-index of a text of symbols for patterns of up to ``depth`` symbols. The
    text ends with a 0, which no pattern holds.

    Suffixes are ordered by their first ``depth`` symbols, equal ones by place,
    which is all that backward search for such patterns needs."""

    def __init__(self, text: np.ndarray, alphabet: int, depth: int):
        rank, size, done, whole = text, 1, 0, None
        while True:  # ranks of runs of 1, 2, 4, ... symbols, joined to runs of depth
            if depth & size:
                whole = rank if whole is None else self._join(whole, rank, done)
                done += size
            size *= 2
            if size > depth:
                break
            rank = self._join(rank, rank, size // 2)
        self.places = np.argsort(whole, kind="stable")
        self.tree = WaveletTree(text[self.places - 1], alphabet)
        self.smaller = np.searchsorted(np.sort(text), np.arange(alphabet))

    @staticmethod
    def _join(first: np.ndarray, then: np.ndarray, gap: int) -> np.ndarray:
        shifted = np.zeros(len(then), np.int64)
        shifted[: max(0, len(then) - gap)] = then[gap:] + 1
        return np.unique(first.astype(np.int64) * (int(then.max(initial=0)) + 2) + shifted, return_inverse=True)[1]

    def earliest(self, text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
        """The first place in the indexed text of the ``depth`` symbols that begin
        at each start. A window found in one place only is its own first."""
        found = starts.copy()
        live = np.arange(len(starts))
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(text))
        for back in range(depth - 1, -1, -1):
            symbol = text[starts[live] + back]
            both = self.tree.count(np.concatenate((symbol, symbol)), np.concatenate((low, high)))
            low, high = self.smaller[symbol] + both[: len(live)], self.smaller[symbol] + both[len(live) :]
            several = high - low > 1
            live, low, high = live[several], low[several], high[several]
        found[live] = self.places[low]
        return found


def _first_windows(batches: Iterator[pa.RecordBatch], p: Passages) -> Iterator[pa.RecordBatch]:
    """For rows sorted by anchor: the windows that stand nowhere earlier, as
    ranges of starts."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        size += batch.column(3).nbytes // 6
        if size >= p.index_words:
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            keys = rows.column(0).to_numpy()
            whole = int(np.searchsorted(keys, keys[-1]))  # the last anchor may go on
            if whole:
                yield from _search(rows.slice(0, whole), p)
                held = [rows.slice(whole)]
                size = sum(map(len, rows.column(3).slice(whole).to_pylist())) // 6
    if held:
        yield from _search(pa.Table.from_batches(held).combine_chunks().to_batches()[0], p)


def _search(rows: pa.RecordBatch, p: Passages) -> Iterator[pa.RecordBatch]:
    ids, place, row = (rows.column(c).to_numpy() for c in (1, 2, 4))
    packed = rows.column(3).to_pylist()
    earliest: dict[bytes, int] = {}
    for k in np.lexsort((place, row, ids)).tolist():
        earliest.setdefault(packed[k], k)
    order = np.fromiter(earliest.values(), np.int64, len(earliest))
    parts = [_unpack(packed[k]) for k in order]
    sizes = np.array([len(x) for x in parts])
    begin = np.cumsum(sizes + 1) - sizes - 1
    known, symbols = np.unique(np.concatenate(parts), return_inverse=True)
    text = np.zeros(int(sizes.sum()) + len(sizes), np.int64)
    inside = np.ones(len(text), bool)
    inside[begin + sizes] = False
    text[inside] = symbols + 1

    windows = sizes - p.window + 1
    part = np.repeat(np.arange(len(order)), windows)
    shift = np.arange(len(part)) - np.repeat(np.cumsum(windows) - windows, windows)
    starts = begin[part] + shift
    first = PassageIndex(text, len(known) + 1, p.window).earliest(text, starts, p.window) == starts
    part, start = part[first], (place[order][part] + shift)[first]
    if len(part):
        new = np.flatnonzero(np.concatenate(([True], (part[1:] != part[:-1]) | (start[1:] != start[:-1] + 1))))
        count = np.diff(np.append(new, len(part)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(row[order][part[new]]), pa.array(start[new].astype(np.int64) << 16 | count)], ["row", "kept"]
        )


def _without_repeats(batches: Iterator[pa.RecordBatch], p: Passages) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts, words, (_, start, count) in _suspects(batch, p):
            total = len(words.hash)
            repeated = np.zeros(total + 1, np.int32)
            np.add.at(repeated, start, 1)
            np.add.at(repeated, start + count, -1)
            repeated = np.cumsum(repeated[:-1]) > 0
            kept = batch.column(3).slice(at, len(texts))
            ranges = kept.flatten().to_numpy()
            if len(ranges):
                text = np.repeat(np.arange(len(texts)), kept.value_lengths().fill_null(0).to_numpy())
                first, n = (ranges >> 16) + words.first[text], ranges & 0xFFFF
                repeated[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())] = False
            removed = w.covered(np.flatnonzero(repeated), p.window, total)
            out = []
            for k, value in enumerate(texts):
                value = value.as_buffer().to_pybytes().split()
                gone = removed[words.first[k] : words.first[k + 1]]
                if gone.any():
                    value = [value[i] for i in np.flatnonzero(~gone)]
                out.append(b" ".join(value))
            ids = batch.column(0).slice(at, len(texts))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids.to_numpy(), mask=ids.to_numpy() == NULL_ID),
                    pa.array(np.diff(words.first)),
                    pa.array(w.per_text(removed, words)),
                    pa.array(out, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "n_words", "n_removed", "text"],
            )


def remove_repeated_passages(docs: DataFrame, passages: Passages = Passages(), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every document its number of words, how many of them lie in a passage
    that occurs earlier, and ``text``, the other words joined by blanks."""
    p = passages
    ids = F.coalesce(docs[id_column].cast("long"), F.lit(NULL_ID)).alias("doc_id")
    # written, so that a row keeps its number in every step
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), docs[text_column].alias("text"), ids)
    docs = written(numbered.mapInArrow(_packed, "row long, text binary, doc_id long"), "numbered")
    anchors = docs.select("row", "text").mapInArrow(lambda b: _anchors(b, p), "anchor long, row long")
    repeated = anchors.groupBy("anchor").count().where("count > 1").select("anchor")
    marks = anchors.join(repeated, "anchor").groupBy("row").agg(F.collect_set("anchor").alias("anchors"))
    none = F.expr("cast(array() as array<long>)")
    marked = docs.join(marks, "row", "left").select("row", "text", F.coalesce("anchors", none).alias("anchors"), "doc_id")

    around = marked.mapInArrow(lambda b: _surroundings(b, p), "anchor long, doc_id long, start long, words binary, row long")
    shards = around.repartition("anchor").sortWithinPartitions("anchor")
    first = shards.mapInArrow(lambda b: _first_windows(b, p), "row long, kept long").groupBy("row").agg(F.collect_list("kept").alias("kept"))
    judged = marked.join(first, "row", "left").select("doc_id", "text", "anchors", F.coalesce("kept", none).alias("kept"))
    return judged.mapInArrow(lambda b: _without_repeats(b, p), RESULT)
