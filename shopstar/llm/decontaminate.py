"""Finding and removing benchmark passages in training documents.

The windows of ten consecutive words of all benchmark items form a hash set that
every task holds. Documents are scanned window by window; a hash hit counts
only after its words are compared. Words are runs of letters, digits and
non-ASCII characters, with A-Z lower-cased. An item of fewer than ten words is
one window.

A null or empty text has no words and is clean. Repeated benchmark items each
count by their id; a null item id counts as the text ``null``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.llm import words as w
from shopstar.llm.batches import filter_texts, map_texts, written

WINDOW = 10
#: A hash set is sent to the tasks for at most this many characters of
#: benchmark text; a larger benchmark takes one scan for each such block.
BLOCK_CHARS = 2_000_000
RESULT = "n_words long, spans array<struct<start:int,end:int>>, items array<string>"


class Windows:
    """The windows of a block of benchmark items."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        self.owners: dict[bytes, set[str]] = defaultdict(set)
        hashes: dict[int, list[np.ndarray]] = defaultdict(list)
        if items:
            words = w.split_words(pa.array([text for _, text in items], pa.large_string()), w.ALPHANUMERIC)
            for k, (item, _) in enumerate(items):
                a, b = int(words.first[k]), int(words.first[k + 1])
                n = min(window, b - a)
                if n:
                    hashes[n].append(w.window_hashes(words.hash[a:b], n))
                    for s in range(a, b - n + 1):
                        self.owners[_passage(words, s, n)].add(item)
        self.hashes = {n: np.unique(np.concatenate(parts)) for n, parts in hashes.items()}
        self.filters = {n: np.bincount((h & np.uint64(0xFFFFF)).astype(np.int64), minlength=1 << 20) > 0 for n, h in self.hashes.items()}

    def hits(self, words: w.Words) -> Iterator[tuple[int, int, set[str]]]:
        """First word, length and items of each benchmark window in the texts."""
        for n, known in self.hashes.items():
            found = w.window_hashes(words.hash, n)
            at = np.flatnonzero(self.filters[n][(found & np.uint64(0xFFFFF)).astype(np.int64)])
            at = at[known[np.minimum(np.searchsorted(known, found[at]), len(known) - 1)] == found[at]]
            at = at[at + n <= words.first[np.searchsorted(words.first, at, "right")]]
            for s in at.tolist():
                if owners := self.owners.get(_passage(words, s, n)):
                    yield s, n, owners


def _passage(words: w.Words, start: int, n: int) -> bytes:
    data = words.data
    return b" ".join(data[a:b].tobytes() for a, b in zip(words.start[start : start + n], words.end[start : start + n])).lower()


def _blocks(benchmark: DataFrame, id_column: str, text_column: str, limit: int) -> Iterator[list[tuple[str, str]]]:
    block, size = [], 0
    rows = benchmark.select(F.coalesce(F.col(id_column).cast("string"), F.lit("null")), F.coalesce(F.col(text_column), F.lit("")))
    for item, text in rows.toLocalIterator():
        if block and size + len(text) > limit:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    yield block


def _scan(texts: pa.Array, windows: Windows) -> tuple[np.ndarray, list, list]:
    words = w.split_words(texts, w.ALPHANUMERIC)
    spans: list[list] = [[] for _ in range(len(texts))]
    items: list[set] = [set() for _ in range(len(texts))]
    for start, n, owners in windows.hits(words):
        k = int(np.searchsorted(words.first, start, "right")) - 1
        at = start - int(words.first[k])
        spans[k].append({"start": at, "end": at + n})
        items[k] |= owners
    return np.diff(words.first), spans, [sorted(x) for x in items]


def find_passages(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text", block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """For every document its number of words, the word spans that are
    benchmark windows and the items they come from.

    A benchmark of more than ``block_chars`` characters is searched block by
    block, with the same result.
    """
    context = docs.sparkSession.sparkContext
    blocks = [context.broadcast(Windows(block)) for block in _blocks(benchmark, item_column, item_text_column, block_chars)]
    scan = lambda rows, windows, key: map_texts(rows, lambda texts: _scan(texts, windows.value), RESULT, key, text_column)
    if len(blocks) == 1:
        return scan(docs, blocks[0], id_column)
    # written, so that a row keeps its number in every scan
    numbered = written(docs.select(F.monotonically_increasing_id().alias("_row"), docs[id_column], docs[text_column]), "numbered")
    every = scan(numbered, blocks[0], "_row")
    for windows in blocks[1:]:
        every = every.unionByName(scan(numbered, windows, "_row"))
    found = every.groupBy("_row").agg(
        F.max("n_words").alias("n_words"),
        F.flatten(F.collect_list("spans")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    return numbered.select("_row", id_column).join(found, "_row").drop("_row")


def covered_words(spans: str = "spans") -> F.Column:
    """Number of words inside any of the spans."""
    step = """aggregate(array_sort({0}), named_struct('n', 0L, 'upto', 0),
        (a, s) -> named_struct('n', a.n + greatest(0, s.end - greatest(a.upto, s.start)), 'upto', greatest(a.upto, s.end)), a -> a.n)"""
    return F.expr(step.format(spans))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark window."""
    for block in _blocks(benchmark, "item_id", "text", block_chars):
        windows = docs.sparkSession.sparkContext.broadcast(Windows(block))
        docs = filter_texts(docs, lambda texts, windows=windows: [not s for s in _scan(texts, windows.value)[1]], text_column)
    return docs


def cut_passages(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """All documents, with the benchmark windows cut out of their texts; the
    rest of each text stays as it was. Null texts stay null."""
    at = docs.columns.index(text_column)
    for block in _blocks(benchmark, "item_id", "text", block_chars):
        windows = docs.sparkSession.sparkContext.broadcast(Windows(block))

        def run(batches: Iterator[pa.RecordBatch], windows=windows) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, texts in w.text_slices(batch.column(at)):
                    part = batch.slice(first, len(texts))
                    yield part.set_column(at, part.schema.field(at), _without(part.column(at), texts, windows.value))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def _without(original: pa.Array, texts: pa.Array, windows: Windows) -> pa.Array:
    words = w.split_words(texts, w.ALPHANUMERIC)
    change = {}
    for start, n, _ in windows.hits(words):
        change.setdefault(int(np.searchsorted(words.first, start, "right")) - 1, []).append((int(words.start[start]), int(words.end[start + n - 1])))
    if not change:
        return original
    values, (data, offsets) = original.to_pylist(), w.text_bytes(texts)
    for k, spans in change.items():
        at, parts = int(offsets[k]), []
        for a, b in sorted(spans):
            parts.append(data[at : max(at, a)].tobytes())
            at = max(at, b)
        values[k] = b"".join([*parts, data[at : offsets[k + 1]].tobytes()]).decode()
    return pa.array(values, original.type)


def items_digest(items: str = "items") -> F.Column:
    return F.sha2(F.array_join(items, ","), 256)
