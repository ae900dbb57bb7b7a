"""Byte-level BPE encoding and decoding with the tokenizers library.

A text is cut before each blank that precedes a visible character. The split
pattern of byte-level BPE always splits there, so each piece has the same ids
wherever it stands. Every task keeps the ids of pieces it has met and gives the
library only new ones, which makes long corpora cheap to encode.

Ids are stored as little-endian unsigned 32-bit integers in a binary column.
Null and empty texts have no ids.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType
from tokenizers import Tokenizer, models, pre_tokenizers

from shopstar.llm import words as w
from shopstar.llm.batches import map_texts


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a vocabulary file:
    visible Latin-1 characters for themselves, the others from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + k) for k, b in enumerate(hidden)}


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: per line a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _halves(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two tokens whose merge gives ``token``: what merging its bytes by
    lower ranks leaves."""
    parts = [token[k : k + 1] for k in range(len(token))]
    while len(parts) > 2:
        _, at = min((ranks.get(parts[k] + parts[k + 1], len(ranks)), k) for k in range(len(parts) - 1))
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


def tokenizer_from_ranks(ranks: dict[bytes, int]) -> str:
    """A byte-level BPE tokenizer, as JSON, that encodes by these ranks."""
    shown = byte_characters()
    name = lambda token: "".join(map(shown.__getitem__, token))
    merges = [tuple(map(name, _halves(t, ranks))) for t in sorted(ranks, key=ranks.__getitem__) if len(t) > 1]
    made = Tokenizer(models.BPE({name(t): k for t, k in ranks.items()}, merges, ignore_merges=True))
    made.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return made.to_str()


def tokenizer_from_file(path: str) -> str:
    """A byte-level BPE tokenizer file's JSON."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class Codec:
    """Encodes runs of texts and decodes ids with one tokenizer."""

    SLOTS = 1 << 19
    #: Pieces longer than this are not remembered.
    LONGEST = 64
    #: Ids remembered before the memory is emptied.
    MOST_IDS = 4_000_000

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        added = {t["id"]: t["content"].encode() for t in json.loads(tokenizer).get("added_tokens", [])}
        byte = {c: b for b, c in byte_characters().items()}
        vocabulary = {k: bytes(byte[c] for c in t) for t, k in self.tokenizer.get_vocab(False).items() if k not in added} | added
        tokens = [vocabulary.get(k, b"") for k in range(max(vocabulary) + 1)]
        self.sizes = np.array([len(t) for t in tokens])
        self.places = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(self.SLOTS, np.uint64)
        self.begin = np.zeros(self.SLOTS, np.int64)
        self.count = np.zeros(self.SLOTS, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a run of texts and each text's offsets in them."""
        data, offsets = w.text_bytes(texts)
        start = self._cuts(data, offsets)
        end = np.append(start[1:], len(data))
        keys = w.hash_pieces(data, start, end)
        keys[end - start > self.LONGEST] = 0
        slot = (keys & np.uint64(self.SLOTS - 1)).astype(np.int64)
        known = (self.keys[slot] == keys) & (keys != 0)
        begin, count = self.begin[slot], self.count[slot]
        new = np.flatnonzero(~known)
        if len(new):
            short = new[keys[new] != 0]
            _, first, which = np.unique(keys[short], return_index=True, return_inverse=True)
            once = np.concatenate((short[first], new[keys[new] == 0]))
            ids, sizes = self._encode_pieces(data, start[once], end[once])
            place = len(self.ids) + np.cumsum(sizes) - sizes
            begin[once], count[once] = place, sizes
            begin[short], count[short] = place[which], sizes[which]
            self.ids = np.concatenate((self.ids, ids))
            self.keys[slot[short]], self.begin[slot[short]], self.count[slot[short]] = keys[short], begin[short], count[short]
        out = self.ids[_ranges(begin, count)]
        if len(self.ids) > self.MOST_IDS:
            self._forget()
        total = np.concatenate(([0], np.cumsum(count)))
        return out, total[np.searchsorted(start, offsets)]

    @staticmethod
    def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where pieces begin: at each text and at each blank before a character
        that is surely visible."""
        visible = np.zeros(256, bool)
        visible[33:127] = visible[0xC3:0xE1] = visible[0xE4:0xF5] = True  # the first bytes left out may begin a rare blank
        cut = np.zeros(len(data) + 1, bool)
        if len(data):
            cut[: len(data) - 1] = (data[:-1] == 32) & visible[data[1:]]
        cut[offsets] = True
        return np.flatnonzero(cut[:-1])

    def _encode_pieces(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each piece, in the order given. Pieces that begin with a blank
        are encoded joined, others alone."""
        joined = (data[start] == 32) & np.isin(data[np.minimum(start + 1, len(data) - 1)], (32, 9, 10, 11, 12, 13), invert=True) & (end - start > 1)
        order = np.concatenate((np.flatnonzero(joined), np.flatnonzero(~joined)))
        n = int(joined.sum())
        texts, at = [], 0
        size = np.cumsum((end - start)[order[:n]])
        while at < n:
            to = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + 100_000, "right")))
            texts.append(b"".join(data[a:b].tobytes() for a, b in zip(start[order[at:to]], end[order[at:to]])).decode())
            at = to
        texts += [data[a:b].tobytes().decode() for a, b in zip(start[order[n:]], end[order[n:]])]
        found = [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.concatenate([*found, np.zeros(0, np.uint32)])
        reached = np.concatenate(([0], np.cumsum(self.sizes[ids])))
        border = np.searchsorted(reached, np.concatenate(([0], np.cumsum((end - start)[order]))))
        sizes = np.empty(len(start), np.int64)
        sizes[order] = np.diff(border)
        begin = np.empty(len(start), np.int64)
        begin[order] = border[:-1]
        return ids[_ranges(begin, sizes)], sizes

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that ids stand for."""
        return self.bytes[_ranges(self.places[ids], self.sizes[ids])]


def _ranges(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers begin, begin + 1, ... of each range, one range after another."""
    total = np.cumsum(count)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(begin - total + count, count)


@lru_cache(maxsize=2)
def codec(tokenizer: str) -> Codec:
    return Codec(tokenizer)


def encode_texts(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", offsets: bool = False) -> DataFrame:
    """Each document's token ids. With ``offsets``, also the character in which
    each token begins; a character split over tokens is named by each of them.

    ``tokenizer`` is the JSON of a byte-level BPE tokenizer.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def work(texts: pa.Array) -> list:
        coder = codec(shared.value)
        ids, first = coder.encode(texts)
        out = [[ids[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]]
        if offsets:
            data, begin = w.text_bytes(texts)
            before = w.characters_before(data)
            place = np.cumsum(coder.sizes[ids]) - coder.sizes[ids]
            char = before[place + 1] - 1
            out.append([char[a:b] - before[t] for a, b, t in zip(first[:-1], first[1:], begin)])
        return out

    return map_texts(docs, work, "ids binary" + ", token_starts array<int>" * offsets, id_column, text_column)


def decode_ids(encoded: DataFrame, tokenizer: str, id_column: str = "doc_id") -> DataFrame:
    """``encoded`` with the bytes its ids stand for as column ``decoded``. Joining
    the bytes of tokens before reading characters restores split characters; a
    run of ids that ends inside a character leaves its first bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)
    rows = encoded.select(id_column, "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                out = [coder.decode(np.frombuffer(x or b"", np.uint32)).tobytes() for x in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(out, pa.binary())], [*part.schema.names, "decoded"])

    return rows.mapInArrow(run, StructType([*rows.schema, StructField("decoded", BinaryType())]))
