"""Token-id files with constant-time access by document key.

A folder holds shards of raw little-endian ids, documents in ascending key order,
and for each shard an index: a minimal perfect hash of its keys that leads to
each document's place, with a stored fingerprint that exposes unknown keys. The
table ``manifest`` names the shards; files that a lost task left behind are not
in it and are never read.

Each document ends with the end id, also a null or empty one. Repeated keys keep
all their rows, one after another. A null key is stored as the smallest 64-bit
integer and comes first.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstar.llm import words as w
from shopstar.llm.bpe import codec

MANIFEST = "shard int, name string, width int, first_key long, last_key long, n_docs long, n_ids long"
NULL_KEY = -(1 << 63)
READ_IDS = 1 << 20


class KeyIndex:
    """Minimal perfect hash over distinct 64-bit keys. Each level keeps the keys
    that are alone in their cell; the others go on to the next level."""

    def __init__(self, levels: list[np.ndarray], prints: np.ndarray, places: np.ndarray):
        self.levels, self.prints, self.places = levels, prints, places
        self.ranks, base = [], 0
        for cells in levels:
            self.ranks.append(base + np.cumsum(cells) - 1)
            base += int(cells.sum())

    @staticmethod
    def _hash(keys: np.ndarray, level: int) -> np.ndarray:
        return w.mix(keys.astype(np.int64).view(np.uint64) + w.mix(np.full(1, level + 1, np.uint64)))

    @classmethod
    def build(cls, keys: np.ndarray, places: np.ndarray) -> KeyIndex:
        levels, left = [], np.arange(len(keys))
        while len(left):
            size = 64 + 2 * len(left)
            cell = (cls._hash(keys[left], len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(cell, minlength=size) == 1
            levels.append(alone)
            left = left[~alone[cell]]
        index = cls(levels, np.zeros(len(keys), np.uint32), np.zeros(len(keys), np.int64))
        slots = index._slots(keys)
        index.prints[slots], index.places[slots] = cls._print(keys), places
        return index

    @classmethod
    def _print(cls, keys: np.ndarray) -> np.ndarray:
        return (cls._hash(keys, 1 << 20) >> np.uint64(32)).astype(np.uint32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1)
        for level, (cells, ranks) in enumerate(zip(self.levels, self.ranks)):
            left = np.flatnonzero(slots < 0)
            if not len(left):
                break
            cell = (self._hash(keys[left], level) % np.uint64(len(cells))).astype(np.int64)
            slots[left] = np.where(cells[cell], ranks[cell], -1)
        return slots

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place, -1 for a key that is not in the index."""
        slots = self._slots(keys)
        if not len(self.prints):
            return slots
        return np.where((slots >= 0) & (self.prints[slots] == self._print(keys)), self.places[slots], -1)


class Shard:
    """One shard's index: keys and id offsets in file order, and the hash."""

    def __init__(self, keys: np.ndarray, offsets: np.ndarray, index: KeyIndex | None = None):
        self.keys, self.offsets = keys, offsets
        self.index = index or KeyIndex.build(*np.unique(keys, return_index=True))

    def save(self, files: fs.FileSystem, path: str) -> None:
        out = io.BytesIO()
        levels = {f"level{k}": np.packbits(x) for k, x in enumerate(self.index.levels)}
        sizes = np.array([len(x) for x in self.index.levels])
        np.savez(out, keys=self.keys, offsets=self.offsets, prints=self.index.prints, places=self.index.places, sizes=sizes, **levels)
        with files.open_output_stream(path) as stream:
            stream.write(out.getvalue())

    @classmethod
    def load(cls, files: fs.FileSystem, path: str) -> Shard:
        with files.open_input_stream(path) as stream:
            saved = np.load(io.BytesIO(stream.read()))
        levels = [np.unpackbits(saved[f"level{k}"], count=n).astype(bool) for k, n in enumerate(saved["sizes"])]
        return cls(saved["keys"], saved["offsets"], KeyIndex(levels, saved["prints"], saved["places"]))


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode every document and write the files to ``folder``, a new folder that
    all executors share."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    ordered = docs.select(docs[id_column].cast("long"), docs[text_column]).repartitionByRange(id_column).sortWithinPartitions(id_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        coder = codec(shared.value)
        width = 2 if max(len(coder.sizes), end_id + 1) <= 1 << 16 else 4
        name, keys, counts, out = uuid.uuid4().hex, [], [], None
        for batch in batches:
            for at, texts in w.text_slices(batch.column(1)):
                if out is None:
                    files.create_dir(root, recursive=True)
                    out = files.open_output_stream(f"{root}/{name}.ids")
                ids, first = coder.encode(texts)
                out.write(np.insert(ids, first[1:], end_id).astype(f"<u{width}").tobytes())
                keys.append(batch.column(0).slice(at, len(texts)).fill_null(NULL_KEY).to_numpy())
                counts.append(np.diff(first) + 1)
        if out is not None:
            out.close()
            every, offsets = np.concatenate(keys), np.concatenate(([0], np.cumsum(np.concatenate(counts))))
            Shard(every, offsets).save(files, f"{root}/{name}.index")
            row = (TaskContext.get().partitionId(), name, width, int(every[0]), int(every[-1]), len(every), int(offsets[-1]))
            types = (pa.int32(), pa.string(), pa.int32(), *[pa.int64()] * 4)
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], [c.split()[0] for c in MANIFEST.split(", ")])

    ordered.mapInArrow(run, MANIFEST).write.parquet(f"{folder}/manifest")


def _shards(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest, a row for each shard, with the number of ids before it."""
    before = F.sum("n_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    return spark.read.parquet(f"{folder}/manifest").withColumn("before", F.coalesce(before, F.lit(0)))


def _rows(shard: Shard, places: np.ndarray, payload: pa.NativeFile, width: int, before: int) -> Iterator[pa.RecordBatch]:
    """The documents at ascending places of a shard, read about a million ids at a time."""
    at = 0
    while at < len(places):
        begin = int(shard.offsets[places[at]])
        to = max(at + 1, int(np.searchsorted(shard.offsets[places + 1], begin + READ_IDS, "right")))
        part = places[at:to]
        payload.seek(begin * width)
        ids = np.frombuffer(payload.read((int(shard.offsets[part[-1] + 1]) - begin) * width), f"<u{width}").astype("<u4")
        start, end = shard.offsets[part], shard.offsets[part + 1]
        keys = shard.keys[part]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(keys, pa.int64(), mask=keys == NULL_KEY),
                pa.array(start + before),
                pa.array([ids[a:b].tobytes() for a, b in zip(start - begin, end - begin)], pa.binary()),
            ],
            ["doc_id", "start", "ids"],
        )
        at = to


def read_token_files(spark: SparkSession, folder: str, keys: DataFrame | None = None) -> DataFrame:
    """Documents read from the files: ``doc_id``, ``start`` (ids of all documents
    before it) and ``ids`` as unsigned 32-bit integers, end id included.

    With ``keys``, a one-column table, only those documents are looked up, each
    once; keys that are not in the files give no row.
    """
    shards = _shards(spark, folder)
    if keys is None:
        asked = shards.select("*", F.lit(None).cast("array<long>").alias("keys")).repartition(max(1, shards.count()))
    else:
        wanted = keys.select(F.coalesce(keys[keys.columns[0]].cast("long"), F.lit(NULL_KEY)).alias("key")).distinct()
        near = F.col("key").between(F.col("first_key"), F.col("last_key"))
        block = F.pmod(F.xxhash64("key"), F.lit(64)).alias("block")  # bounds the keys of one row
        asked = wanted.join(F.broadcast(shards), near).groupBy(*shards.columns, block).agg(F.collect_list("key").alias("keys"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.select(["name", "width", "before", "keys"]).to_pylist():
                shard = Shard.load(files, f"{root}/{row['name']}.index")
                first = shard.index.find(np.unique(shard.keys if row["keys"] is None else np.array(row["keys"], np.int64)))
                first = np.sort(first[first >= 0])
                last = np.searchsorted(shard.keys, shard.keys[first], "right")
                places = np.repeat(first - np.concatenate(([0], np.cumsum(last - first)[:-1])), last - first) + np.arange((last - first).sum())
                with files.open_input_file(f"{root}/{row['name']}.ids") as payload:
                    yield from _rows(shard, places, payload, row["width"], row["before"])

    return asked.mapInArrow(run, "doc_id long, start long, ids binary")
