"""Vectorised splitting and hashing of words over Arrow text columns.

Texts are handled as UTF-8 bytes. All separators are ASCII, so splitting
bytes gives the same words as splitting characters. Work proceeds in blocks of
about a megabyte, which keeps memory flat however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 3)
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_S29, _S32 = np.uint64(29), np.uint64(32)


class Words(NamedTuple):
    """Words of several texts, in order. ``first[d]`` is the index of the first
    word of text ``d``; ``start`` and ``end`` are byte positions in ``data``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; one-to-one."""
    x = (x ^ (x >> _S29)) * _M1
    x = (x ^ (x >> _S32)) * _M2
    return x ^ (x >> _S29)


def byte_classes(separators: bytes, lower: bool) -> np.ndarray:
    """Per byte the value it has in a word's hash, 0 for separators. With
    ``lower``, A-Z count as a-z."""
    values = np.arange(256, dtype=np.uint64)
    if lower:
        values[65:91] += np.uint64(32)
    codes = mix(values + np.uint64(1)) | np.uint64(1)
    codes[list(separators)] = 0
    return codes


WHITESPACE = bytes([32, *range(9, 14)])
#: Words are runs of anything but blanks, as written.
PLAIN = byte_classes(WHITESPACE, lower=False)
#: The same, letters A-Z lower-cased.
FOLDED = byte_classes(WHITESPACE, lower=True)
#: Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
ALPHANUMERIC = byte_classes(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)

_EVERY = byte_classes(b"", lower=False)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    up, down = np.full(n + 1, _BASE), np.full(n + 1, inverse)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def text_slices(column: pa.Array, limit: int = 4 * BLOCK) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into runs of rows of at most ``limit`` bytes, or one
    longer row; null texts become empty. Yields each run's first row."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = _offsets(column)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield at, column.slice(at, to - at)
        at = to


def _offsets(column: pa.Array) -> np.ndarray:
    return np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a run of texts and each text's offsets in them."""
    offsets = _offsets(column)
    buffer = column.buffers()[2]
    low, high = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(buffer, np.uint8, high - low, low) if high > low else np.zeros(0, np.uint8)
    return data, offsets - low


def split_words(column: pa.Array, codes: np.ndarray) -> Words:
    """Words of a run of texts (see ``text_slices``) under a byte table."""
    data, offsets = text_bytes(column)
    inside = codes != 0
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts, ends, hashes = [], [], []
    at = 0
    while at < len(data):
        to = min(at + BLOCK, len(data))
        if to < len(data):  # never cut a word
            gaps = np.flatnonzero(~inside[data[at:to]])
            if len(gaps):
                to = at + int(gaps[-1]) + 1
            else:
                while to < len(data) and inside[data[to]] and not edge[to]:
                    to += 1
        block = codes[data[at:to]]
        word = block != 0
        cut = edge[at : to + 1]
        before = np.concatenate(([False], word[:-1])) & ~cut[:-1]
        after = np.concatenate((word[1:], [False])) & ~cut[1:]
        start, end = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
        up, down = _powers(max(BLOCK, 1 << (len(block) - 1).bit_length()))
        total = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * up[: len(block)], out=total[1:])
        hashes.append(mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64)))
        starts.append(start + at)
        ends.append(end + at)
        at = to
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    start = join(starts, np.int64)
    return Words(data, start, join(ends, np.int64), join(hashes, np.uint64), np.searchsorted(start, offsets))


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * _M1 + (b ^ (b >> _S29)) * _M2
    return x ^ (x >> _S32)


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` consecutive words; the caller leaves out
    runs that cross from one text into the next."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    size, done, level, out = 1, 0, hashes, None
    while True:
        if n & size:
            if out is None:
                out = level
            else:
                tail = level[done:]
                out = _joined(out[: len(tail)], tail)
            done += size
        size *= 2
        if size > n:
            return out[: len(hashes) - n + 1]
        half = size // 2
        level = _joined(level[:-half], level[half:]) if len(level) > half else level[:0]


def windows_inside(words: Words, n: int) -> np.ndarray:
    """Starts of the runs of ``n`` words that lie within one text."""
    lengths = np.maximum(np.diff(words.first) - n + 1, 0)
    if not lengths.sum():
        return np.zeros(0, np.int64)
    shift = np.repeat(words.first[:-1] - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths)
    return np.arange(lengths.sum()) + shift


def covered(starts: np.ndarray, n: int | np.ndarray, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a run that begins at one of ``starts``."""
    change = np.zeros(total + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + n, -1)
    return np.cumsum(change[:-1]) > 0


def per_text(values: np.ndarray, words: Words) -> np.ndarray:
    """Sums of a per-word value over each text."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[words.first[1:]] - total[words.first[:-1]]


def characters_before(data: np.ndarray) -> np.ndarray:
    """For each byte position, the number of characters that begin before it."""
    return np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)))


def hash_pieces(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash for each of the consecutive pieces that data is cut into; pieces
    longer than a block get 0."""
    out = np.zeros(len(start), np.uint64)
    up, down = _powers(BLOCK)
    at = 0
    while at < len(start):
        to = int(np.searchsorted(end, start[at] + BLOCK, "right"))
        if to <= at:
            at += 1
            continue
        low, high = int(start[at]), int(end[to - 1])
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_EVERY[data[low:high]] * up[: high - low], out=total[1:])
        a, b = start[at:to] - low, end[at:to] - low
        out[at:to] = mix((total[b] - total[a]) * down[a] + (b - a).astype(np.uint64))
        at = to
    return out
