"""SentencePiece encoding and decoding through a table of distinct words.

SentencePiece marks each blank and then joins characters to pieces. When no piece
of a model goes on across a mark, a marked word has the same ids wherever it
stands. So each run of texts is cut into marked words, each distinct word is given
to the library once, and its ids are joined back to every place of the word. Models
whose pieces cross marks, or that rewrite characters first, get whole texts.

Null and empty texts have no ids but the end id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from shopstar.llm import words as w
from shopstar.llm.batches import map_texts

#: Stands for a blank in pieces. Written in a text, it counts as one.
MARK = "▁"


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def words_stand_alone(model: bytes) -> bool:
    """Whether marked words can be encoded one by one."""
    parsed = sentencepiece_model_pb2.ModelProto.FromString(model)
    normalizer = parsed.normalizer_spec
    plain = normalizer.name == "identity" and normalizer.add_dummy_prefix and not normalizer.remove_extra_whitespaces
    crossing = any(MARK in piece.piece.lstrip(MARK) for piece in parsed.pieces)
    return plain and not crossing and not parsed.trainer_spec.treat_whitespace_as_suffix


@lru_cache(maxsize=2)
def _processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def _marked_words(data: np.ndarray, offsets: np.ndarray, alone: bool) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each marked word, without the blank that the library puts
    before whatever it encodes."""
    cut = np.zeros(len(data) + 1, bool)
    if alone and len(data):
        blank = data == 32
        marks = blank.copy()
        a, b, c = MARK.encode()
        marks[2:] |= (data[:-2] == a) & (data[1:-1] == b) & (data[2:] == c)
        cut[1:-1] = blank[1:] & ~marks[:-1]  # a run of blanks stays with the word after it
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    start = np.flatnonzero((cut | first)[:-1])
    return start + ~first[start], np.append(start, len(data))[1:]


def _encode(texts: pa.Array, processor: SentencePieceProcessor, alone: bool) -> list[np.ndarray]:
    data, offsets = w.text_bytes(texts)
    start, end = _marked_words(data, offsets, alone)
    keys = w.hash_pieces(data, start, end)
    single = np.flatnonzero((keys == 0) & (end > start))  # too long to be hashed
    keys[single] = np.arange(1, len(single) + 1)
    _, distinct, place = np.unique(keys, return_index=True, return_inverse=True)
    strings = [data[a:b].tobytes().decode() for a, b in zip(start[distinct], end[distinct])]
    found = processor.encode(strings, num_threads=1) if strings else []
    blank = [processor.piece_to_id(MARK)]  # the one blank at the end of a text
    table = pa.array([ids if text else blank for ids, text in zip(found, strings)], pa.large_list(pa.int32()))
    ids = table.take(pa.array(place))
    reached = np.concatenate(([0], np.cumsum(ids.value_lengths().to_numpy())))
    first = reached[np.searchsorted(end, offsets, "right")]
    flat = ids.flatten().to_numpy()
    return [flat[a:b] for a, b in zip(first[:-1], first[1:])]


def encode_texts(docs: DataFrame, model: bytes, end: bool = True, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's piece ids as column ``ids``, with the model's end id last if
    ``end``. ``model`` is the content of a SentencePiece model file."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    alone = words_stand_alone(model)

    def work(texts: pa.Array) -> list:
        processor = _processor(shared.value)
        last = np.array([processor.eos_id()] if end else [], np.int32)
        return [[np.concatenate((ids, last)) for ids in _encode(texts, processor, alone)]]

    return map_texts(docs, work, "ids array<int>", id_column, text_column)


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with the text of its ids as column ``decoded``. Bytes that make no
    character become the replacement character; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    at_column = encoded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _processor(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = [processor.decode(ids.as_py() or []) for ids in part.column(at_column)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(run, StructType([*encoded.schema, StructField("decoded", StringType())]))
