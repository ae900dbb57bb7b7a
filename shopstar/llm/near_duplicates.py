"""Near-duplicate documents by an LSH forest over MinHash signatures.

Each distinct set of shingles gets a signature. The forest sorts all signatures
in several orders, each beginning at another place of the signature. Neighbours
that share a prefix are candidates. Where a prefix is shared by many, the
region is split by further signature values, and each row is compared with
its next neighbour and the first document of every part it belongs to. All
candidates are confirmed on their full shingle sets, and links are joined to
groups.

That joins most of a crowded region to one group. Where several groups remain
in it, the documents outside its largest group are compared with all others on
their full sets, in blocks, and only links come out. So any two documents that
share a prefix end in the same group or have been compared. With the defaults a
pair at the least similarity shares a prefix in some order with a chance of
1 - 5e-8. A crowded region whose documents are mostly below the least
similarity costs the square of its size in comparisons, spread over blocks.

Shingles are runs of words as written between blanks, A-Z lower-cased. A text
with fewer words than a shingle is one shingle; a null or blank text has none
and is linked with nothing. Rows that repeat a document's id are treated as
copies under one id. A null id is never linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.llm import words as w
from shopstar.llm.batches import map_texts, written


@dataclass(frozen=True)
class Forest:
    #: Words per shingle, and least similarity in percent.
    shingle: int = 5
    percent: int = 80
    #: Sort orders, and signature values that make the shortest shared prefix.
    trees: int = 32
    depth: int = 4
    #: Regions up to this size are compared pair by pair.
    small: int = 4
    #: Shingles of a crowded region that are compared in one block.
    block: int = 1 << 22

    @property
    def values(self) -> int:
        return self.trees * self.depth


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, as sorted 48-bit hashes."""
    words = w.split_words(texts, w.FOLDED)
    runs = w.window_hashes(words.hash, n)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        own = runs[a : b - n + 1] if b - a >= n else w.window_hashes(words.hash[a:b], b - a) if b > a else words.hash[:0]
        yield np.unique(own >> np.uint64(16))


def _signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    low = w.mix(shingles).astype(np.uint32)
    for at in range(0, len(low), 4096):
        np.minimum(least, (factors[:, None] * low[None, at : at + 4096]).min(axis=1), out=least)
    return least


def _signatures(texts: pa.Array, forest: Forest) -> list:
    factors = w.mix(np.arange(1, forest.values + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    sizes, prints, checks, signatures = [], [], [], []
    for shingles in shingle_sets(texts, forest.shingle):
        sizes.append(len(shingles))
        prints.append(int(w.mix(shingles).sum(dtype=np.uint64).view(np.int64)))
        checks.append(int(w.mix(~shingles).sum(dtype=np.uint64).view(np.int64)))
        signatures.append(_signature(shingles, factors).tobytes() if len(shingles) else None)
    return [sizes, prints, checks, signatures]


def _branches(batches: Iterator[pa.RecordBatch], forest: Forest) -> Iterator[pa.RecordBatch]:
    """For each signature a row per sort order: the shortest prefix, the next
    four values, and the document."""
    for batch in batches:
        signatures = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(-1, forest.trees, forest.depth).astype(np.uint64)
        prefix = np.broadcast_to(np.arange(forest.trees, dtype=np.uint64), signatures.shape[:2])
        for k in range(forest.depth):
            prefix = w.mix(prefix ^ signatures[:, :, k]) + np.uint64(k)
        following = np.roll(signatures, -1, axis=1)
        rest = np.zeros(prefix.shape, np.uint64)
        for k in range(4):
            rest = rest << np.uint64(16) | following[:, :, k % forest.depth] >> np.uint64(16)
        docs = np.repeat(batch.column(0).to_numpy(), forest.trees)
        yield pa.RecordBatch.from_arrays(
            [pa.array(prefix.ravel().view(np.int64)), pa.array(rest.ravel().view(np.int64)), pa.array(docs)], ["prefix", "rest", "doc"]
        )


def _neighbours(batches: Iterator[pa.RecordBatch], small: int) -> Iterator[pa.RecordBatch]:
    """Candidate pairs within one sorted stretch of an order, then the regions
    (a) and documents (b) that these pairs may not settle: crowded regions, and
    those at the ends of the stretch, which may go on in the next."""
    parts = [b for b in batches if len(b)]
    if not parts:
        return
    prefix, rest, doc = (np.concatenate([p.column(k).to_numpy() for p in parts]) for k in range(3))
    rest = rest.view(np.uint64)
    border = np.concatenate(([True], prefix[1:] != prefix[:-1]))
    start = np.flatnonzero(border)
    size = np.diff(np.append(start, len(doc)))
    of_row = np.repeat(size, size)
    pairs = []
    for gap in range(1, small):
        near = np.flatnonzero((prefix[gap:] == prefix[:-gap]) & ((of_row[gap:] <= small) | (gap == 1)))
        pairs.append((doc[near], doc[near + gap]))
    large = np.flatnonzero(of_row > small)
    unsettled = np.flatnonzero((of_row > small) | (prefix == prefix[0]) | (prefix == prefix[-1]))
    members = prefix[unsettled], doc[unsettled]
    if len(large):
        border, rest, doc = border[large], rest[large], doc[large]
        for depth in range(5):
            if depth:
                level = rest >> np.uint64(64 - 16 * depth)
                border = border | np.concatenate(([True], level[1:] != level[:-1]))
            start = np.flatnonzero(border)
            first = np.repeat(np.minimum.reduceat(doc, start), np.diff(np.append(start, len(doc))))
            pairs.append((first, doc))
    a, b = (np.concatenate([p[k] for p in pairs]) for k in range(2))
    both = np.unique(np.stack((np.minimum(a, b), np.maximum(a, b)), axis=1)[a != b], axis=0)
    for (a, b), is_pair in ((both.T, True), (members, False)):
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(np.full(len(a), is_pair))], ["a", "b", "is_pair"])


def _pack(shingles: np.ndarray) -> bytes:
    return (shingles >> np.uint64(16)).astype("<u4").tobytes() + shingles.astype("<u2").tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    n = len(packed) // 6
    return np.frombuffer(packed, "<u4", n).astype(np.uint64) << np.uint64(16) | np.frombuffer(packed, "<u2", n, 4 * n)


def _confirm(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        alike = []
        for x, y in zip(batch.column(2), batch.column(3)):
            x, y = _unpack(x.as_py()), _unpack(y.as_py())
            if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
                alike.append(False)
                continue
            both = np.sort(np.concatenate((x, y)))
            common = int((both[1:] == both[:-1]).sum())
            alike.append(100 * common >= percent * (len(both) - common))
        yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))


def _links_in_block(block: pa.Table, percent: int) -> pa.Table:
    """Links between a document that asks and those of other groups it is
    compared with. Shared shingles are counted through a sorted list of all
    shingles asked about."""
    doc, group, asks, asked = (block.column(name).to_numpy() for name in ("doc", "group", "asks", "asked"))
    sets = [_unpack(s) for s in block.column("shingles").to_pylist()]
    size = np.array([len(s) for s in sets])
    others = np.flatnonzero(asked)
    links = [np.zeros((0, 2), np.int64)]
    if len(others):
        every = np.concatenate([sets[k] for k in others])
        order = np.argsort(every)
        every, owner = every[order], np.repeat(np.arange(len(others)), size[others])[order]
        for one in np.flatnonzero(asks):
            low, high = np.searchsorted(every, sets[one]), np.searchsorted(every, sets[one], "right")
            n = high - low
            places = np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)
            common = np.bincount(owner[places], minlength=len(others))
            alike = 100 * common >= percent * (size[one] + size[others] - common)
            near = doc[others[alike & (group[others] != group[one])]]
            links.append(np.stack((np.minimum(doc[one], near), np.maximum(doc[one], near)), axis=1))
    both = np.unique(np.concatenate(links), axis=0)
    return pa.table({"a": both[:, 0], "b": both[:, 1]})


def _remaining_links(members: DataFrame, classes: DataFrame, groups: DataFrame, shingles: DataFrame, forest: Forest) -> DataFrame:
    """Links (a, b) between the groups that remain in one region.

    ``members`` has the documents (b) of each region (a), ``groups`` each linked
    document's component. A region's largest group does not ask, since the
    others ask it. A region is a grid of blocks, askers by rows and asked by columns.
    """
    members = members.select(F.col("a").alias("region"), F.col("b").alias("doc")).join(groups, "doc", "left").join(classes.select("doc", "n_shingles"), "doc")
    members = written(members.select("region", "doc", F.coalesce("component", "doc").alias("group"), "n_shingles"), "members")
    sizes = members.groupBy("region", "group").agg(F.sum("n_shingles").alias("n"))
    regions = sizes.groupBy("region").agg(F.sum("n").alias("n"), F.max(F.struct("n", "group")).alias("largest"), F.count(F.lit(1)).alias("n_groups"))
    blocks = lambda n: F.ceil(n / forest.block).cast("int")
    regions = regions.where("n_groups > 1").select(
        "region", F.col("largest.group").alias("largest"), blocks(F.col("n") - F.col("largest.n")).alias("n_rows"), blocks(F.col("n")).alias("n_columns")
    )
    place = lambda n: F.pmod(F.xxhash64("doc"), n).cast("int")
    placed = members.join(written(regions, "regions"), "region").select(
        "*", (F.col("group") != F.col("largest")).alias("outside"), place(F.col("n_rows")).alias("row"), place(F.col("n_columns")).alias("column")
    )
    cell = lambda i, j: F.struct(i.alias("i"), j.alias("j"))
    own_row = F.transform(F.sequence(F.lit(0), F.col("n_columns") - 1), lambda j: cell(F.col("row"), j))
    own_column = F.transform(F.sequence(F.lit(0), F.col("n_rows") - 1), lambda i: cell(i, F.col("column")))
    cells = F.when(F.col("outside"), F.array_union(own_row, own_column)).otherwise(own_column)
    rows = placed.withColumn("cell", F.explode(cells)).select(
        "region", "cell", "doc", "group", (F.col("outside") & (F.col("cell.i") == F.col("row"))).alias("asks"), (F.col("cell.j") == F.col("column")).alias("asked")
    )
    blocks_of_sets = rows.join(shingles.withColumnRenamed("doc_id", "doc"), "doc").groupBy("region", "cell")
    return written(blocks_of_sets.applyInArrow(lambda block: _links_in_block(block, forest.percent), "a long, b long"), "remaining_links")


def connected(links: DataFrame) -> DataFrame:
    """``doc`` and ``component``, the smallest document it is linked to, for
    every document in ``links`` (columns a, b) but the smallest of each group.

    Rounds of linking each document's neighbours to the smallest of them; every
    round is written, and the last is the one that changes nothing.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        edges = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = edges.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        edges = written(edges.distinct(), "components")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("doc"), F.col("v").alias("component"))
        before = now


def near_duplicates(docs: DataFrame, forest: Forest = Forest(), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every document ``n_shingles``, ``component_id``, the smallest id among
    the documents it is linked to directly or through others, and ``kept``,
    true for that smallest document."""
    docs = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))
    signed = written(
        map_texts(docs, lambda texts: _signatures(texts, forest), "n_shingles long, print long, check long, signature binary"), "signatures"
    )
    sets = signed.where("n_shingles > 0 and doc_id is not null").groupBy("n_shingles", "print", "check")
    classes = written(sets.agg(F.min("doc_id").alias("doc"), F.first("signature").alias("signature")), "classes")

    rows = classes.select("doc", "signature").mapInArrow(lambda b: _branches(b, forest), "prefix long, rest long, doc long")
    ordered = rows.repartitionByRange("prefix", "rest", "doc").sortWithinPartitions("prefix", "rest", "doc")
    found = written(ordered.mapInArrow(lambda b: _neighbours(b, forest.small), "a long, b long, is_pair boolean").distinct(), "candidates")
    pairs, members = found.where("is_pair").drop("is_pair"), found.where("not is_pair").drop("is_pair")

    # the candidates grow with the corpus, so they are never broadcast
    asked = pairs.select(F.col("a").alias("doc_id")).union(found.select("b")).distinct().hint("merge")
    shingles = written(
        map_texts(docs.join(asked, "doc_id", "left_semi"), lambda texts: [list(map(_pack, shingle_sets(texts, forest.shingle)))], "shingles binary"),
        "shingles",
    ).dropDuplicates(["doc_id"])
    side = lambda name: shingles.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"set_{name}"))
    compared = pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "set_a", "set_b")
    linked = connected(written(compared.mapInArrow(lambda b: _confirm(b, forest.percent), "a long, b long"), "links"))
    linked = connected(linked.toDF("a", "b").union(_remaining_links(members, classes, linked, shingles, forest)))

    groups = classes.join(linked, "doc", "left").select(
        "n_shingles", "print", "check", F.coalesce("component", "doc").alias("component_id")
    )
    rows = signed.drop("signature").join(groups, ["n_shingles", "print", "check"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def keep_one_of_each(docs: DataFrame, forest: Forest = Forest()) -> DataFrame:
    """The documents, with all their columns, without those that are near
    duplicates of one with a smaller id."""
    dropped = near_duplicates(docs, forest).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
