"""A prefix trie of conversations, with totals for each shared beginning.

Conversations that begin with the same turns share those turns' nodes, so a model
that keeps its state after a shared beginning reads it once.

Conversations become short paths of turn digests. Paths are sorted over the cluster,
which puts every subtree in one stretch, and each partition is a shard of the trie.
Totals go up by time-forward processing: a shard's nodes are sorted deepest level
first, and each node sends its totals to its parent through a priority queue, which
hands them over when the parent comes up. Only nodes on the first and last path of a
shard may go on in its neighbours. They keep what they have received, are put
together over all shards, and go through the same procedure once more.

All sorting is Spark's and spills to disk. A queue holds one level of one shard, at
most one entry for each of its conversations.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopstar.llm.batches import written

#: Bytes of a turn's digest.
STEP = 16
#: What is known of a node before its children report. ``shared`` nodes may go on in a
#: neighbouring shard; ``ends`` then lists the conversations that end in them.
NODE = (
    "depth int, key binary, parent binary, size long, shared boolean, first_end long, ends binary, ends_sha256 string, "
    "conv_id long, n_convs long, n_children long, n_leaves long, saved long"
)
#: The same after they have reported.
TOTALS = f"{NODE}, parent_conv_id long"
RESULT_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends_sha256"]
ROWS = 4096


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            yield from zip(*(column.to_pylist() for column in batch.slice(at, ROWS).columns))


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while held := list(islice(rows, ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _map_rows(frame: DataFrame, work: Callable[[Iterable[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """What ``work`` makes of the rows of each partition."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return frame.mapInArrow(lambda batches: _batches(work(_rows(batches)), arrow), schema)


def _shard_nodes(paths: Iterable[tuple]) -> Iterator[tuple]:
    """The nodes of sorted (path, conversation, turn sizes) rows. A node is complete
    when a path comes that does not go through it."""
    route: list[list] = []  # nodes of the current path: key, parent, size, on the first path, ends
    before = b""

    def done(depth: int, last: bool) -> tuple:
        key, parent, size, first, ends = route[depth]
        listed = ",".join(map(str, ends)).encode()
        shared = first or last
        sha = None if shared else hashlib.sha256(listed).hexdigest()
        least = ends[0] if ends else None
        return depth, key, parent, size, shared, least, listed if shared else None, sha, least, len(ends), 0, 0, 0

    for path, conversation, sizes in paths:
        same = 0
        if route:
            while before[same * STEP : (same + 1) * STEP] == path[same * STEP : (same + 1) * STEP] != b"":
                same += 1
            for depth in range(len(route) - 1, same, -1):
                yield done(depth, last=False)
            del route[same + 1 :]
            first = False
        else:
            route.append([hashlib.sha256().digest()[:STEP], None, 0, True, []])
            first = True
        for depth in range(same, len(path) // STEP):
            parent = route[-1][0]
            key = hashlib.sha256(parent + path[depth * STEP : (depth + 1) * STEP]).digest()[:STEP]
            route.append([key, parent, sizes[depth], first, []])
        route[-1][4].append(conversation)
        before = path
    for depth in range(len(route) - 1, -1, -1):
        yield done(depth, last=True)


def _pass_up(nodes: Iterable[tuple]) -> Iterator[tuple]:
    """Totals of nodes that come deepest level first, by key within a level. A node's
    row is given out with its parent's, which alone knows ``parent_conv_id``; below a
    shared parent that stays open."""
    queue: list[tuple] = []
    for depth, key, parent, size, shared, first_end, ends, sha, least, n_convs, n_children, n_leaves, saved in nodes:
        place, children = (-depth, key), []
        while queue and queue[0][0] == place:
            child = heapq.heappop(queue)[2]
            children.append(child)
            least = child[8] if least is None else min(least, child[8])
            n_convs, n_leaves, saved = n_convs + child[9], n_leaves + child[11], saved + child[12]
        n_children += len(children)
        for child in children:
            yield *child, None if shared else least
        if shared:
            yield depth, key, parent, size, True, first_end, ends, sha, least, n_convs, n_children, n_leaves, saved, None
            continue
        row = (depth, key, parent, size, False, None, None, sha, least, n_convs, n_children, n_leaves or 1, saved + (n_convs - 1) * size)
        if parent is None:
            yield *row, None
        else:
            heapq.heappush(queue, ((1 - depth, parent), key, row))


def _put_together(parts: Iterable[tuple]) -> Iterator[tuple]:
    """Shared nodes whose parts come one after another, by key and first end."""
    whole, digest = None, None
    for part in parts:
        if whole is None or whole[1] != part[1]:
            if whole is not None:
                yield *whole[:7], digest.hexdigest(), *whole[8:]
            whole, digest = [*part[:4], False, None, None, None, *part[8:13]], hashlib.sha256(part[6])
            seen = bool(part[6])
            continue
        if part[6]:
            digest.update(b"," * seen + part[6])
            seen = True
        whole[8] = min((x for x in (whole[8], part[8]) if x is not None), default=None)
        for k in range(9, 13):
            whole[k] += part[k]
    if whole is not None:
        yield *whole[:7], digest.hexdigest(), *whole[8:]


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's path of turn digests, and the length of each text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256), 1, 2 * STEP)
    steps = turns.select(turns["conv_id"].cast("long").alias("conv_id"), F.struct(turns["turn"].alias("turn"), digest.alias("digest"), F.length(text).alias("size")).alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select(conversations["conv_id"].cast("long").alias("conv_id")), allowMissingColumns=True)
    whole = steps.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    return whole.select(F.unhex(F.array_join("steps.digest", "")).alias("path"), "conv_id", F.col("steps.size").alias("sizes"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of ``turns`` (``conv_id``, ``turn``, ``role``,
    ``text``), from the empty one (``depth`` 0) on.

    ``conv_id`` is the smallest conversation that begins so and ``n_convs`` their
    number; ``parent_conv_id`` is that of the beginning one turn shorter.
    ``n_children`` counts the different next turns, ``n_leaves`` the different ends of
    whole conversations below. ``saved`` is the number of characters below and in the
    last turn that need not be read again. ``ends_sha256`` is the digest of the
    ascending, comma-joined ids of the conversations that end here.

    Turns are ordered by ``turn``, nulls first, ties by content. A null role or text is
    empty. Turns without a ``conv_id`` belong to no conversation and are left out. Ids in
    ``conversations`` count even if they have no turn. Other columns are not read.
    """
    paths = _paths(turns, conversations)
    sorted_paths = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = _map_rows(sorted_paths, _shard_nodes, NODE).sortWithinPartitions(F.desc("depth"), "key")
    stored = written(_map_rows(nodes, _pass_up, TOTALS), "trie")

    parts = stored.where("shared").drop("parent_conv_id").repartition("key").sortWithinPartitions("key", F.asc_nulls_first("first_end"))
    # at most two paths of each shard
    shared = _map_rows(parts, _put_together, NODE).repartition(1).sortWithinPartitions(F.desc("depth"), "key")
    roots = written(_map_rows(shared, _pass_up, TOTALS), "trie_roots")

    inner = stored.where("not shared")
    above = roots.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = inner.where("parent_conv_id is null").drop("parent_conv_id").join(above, "parent")
    return inner.where("parent_conv_id is not null").select(RESULT_COLUMNS).union(below.select(RESULT_COLUMNS)).union(roots.select(RESULT_COLUMNS))
