"""The trie of beginnings that conversations share, with figures for every node.

A node stands for a distinct sequence of first turns.  Where many conversations begin alike,
a model or a cache needs to read the shared turns only once; the trie tells how much that saves.

Conversations are sorted by their turns and dealt into ranges.  Only the beginnings of the
conversations at which one range ends and the next starts can lie in several ranges.  These
few nodes, the skeleton, are sent to all tasks.  Every other node lies in one range, where a
single pass over the sorted conversations finishes it.  For nodes of the skeleton each range
gives partial figures, which are summed over the ranges and then rolled up from the deepest
node to the root.  Equal conversations are dealt apart by their id, so a group of copies or a
common first turn may be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from termtally.workspace import materialize

DIGEST = 16  # bytes of a turn's digest, and of a node's key
BATCH_ROWS = 10_000
CHUNK_IDS = 4096

FIGURES = (
    "seq long, key binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_bytes long, size long, ends string, in_skeleton boolean"
)
NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_bytes long, ends_sha256 string"
)


def _child_key(parent: bytes, turn: bytes) -> bytes:
    return blake2b(parent + turn, digest_size=DIGEST).digest()


def _turns(path: bytes) -> list[bytes]:
    return [path[i : i + DIGEST] for i in range(0, len(path), DIGEST)]


def sorted_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, path, sizes): one row per conversation, in ranges of sorted paths.

    ``path`` holds a digest of each turn, ``sizes`` the bytes of its text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256), 1, 2 * DIGEST)
    rows = turns.select(
        "conv_id", F.struct(F.col("turn").isNotNull().alias("known"), "turn", digest.alias("digest"), F.octet_length(text).alias("size")).alias("t")
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    paths = (
        rows.where("conv_id is not null")
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list("t")).alias("turns"))
        .select(
            F.col("conv_id").cast("long").alias("conv_id"),
            F.unhex(F.array_join(F.transform("turns", lambda t: t["digest"]), "")).alias("path"),
            F.transform("turns", lambda t: t["size"]).alias("sizes"),
        )
    )
    return materialize(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id"))


def skeleton_parents(paths: DataFrame) -> dict[bytes, bytes]:
    """Each node on the first path of a range, with its parent; the root has itself.

    At most one path is fetched for each range.
    """
    firsts = paths.groupBy(F.spark_partition_id().alias("range")).agg(F.min("path").alias("path")).orderBy("range")
    parents = {b"": b""}
    for row in firsts.collect()[1:]:
        key = b""
        for turn in _turns(bytes(row.path)):
            parent, key = key, _child_key(key, turn)
            parents[key] = parent
    return parents


class Node:
    """A node whose subtree the pass over a range has not left yet."""

    __slots__ = ("key", "size", "shared", "conv_id", "n", "children", "leaves", "saved", "ends", "digest")

    def __init__(self, key: bytes, size: int, shared: bool) -> None:
        self.key, self.size, self.shared = key, size, shared
        self.conv_id: int | None = None
        self.n = self.children = self.leaves = self.saved = 0
        self.ends: list[str] = []  # ids not yet hashed or passed on
        self.digest = None

    def add(self, conv_id: int, n: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n += n

    def hash_ends(self) -> str:
        """SHA-256 of the ids of all conversations that end here, with commas between them."""
        if self.digest is None:
            self.digest = sha256(",".join(self.ends).encode())
        elif self.ends:
            self.digest.update(("," + ",".join(self.ends)).encode())
        self.ends = []
        return self.digest.hexdigest()


def _range_figures(batches: Iterator[pa.RecordBatch], skeleton: set[bytes]) -> Iterator[tuple]:
    """The nodes of one range of sorted conversations, each after all nodes below it.

    Nodes of the skeleton give the figures of this range, without those of other nodes of the
    skeleton below them, and the ids that end there; these may come in several rows.
    """
    stack: list[Node] = []
    before: list[bytes] = []

    def closed() -> tuple:
        node = stack.pop()
        if not node.shared:
            node.leaves, node.saved = node.leaves or 1, node.saved + (node.n - 1) * node.size
        if stack:
            above = stack[-1]
            above.add(node.conv_id, node.n)
            if not node.shared:
                above.children, above.leaves, above.saved = above.children + 1, above.leaves + node.leaves, above.saved + node.saved
        ends = (",".join(node.ends) or None) if node.shared else node.hash_ends()
        return node.key, len(stack), node.conv_id, node.n, node.children, node.leaves, node.saved, node.size, ends, node.shared

    for batch in batches:
        for conv_id, path, sizes in zip(*(c.to_pylist() for c in batch.columns)):
            turns, same = _turns(path), 0
            while same < min(len(before), len(turns)) and before[same] == turns[same]:
                same += 1
            while len(stack) > same + 1:
                yield closed()
            if not stack:
                stack.append(Node(b"", 0, True))
            for turn, size in zip(turns[same:], sizes[same:]):
                key = _child_key(stack[-1].key, turn)
                stack.append(Node(key, size, key in skeleton))
            node, before = stack[-1], turns
            node.add(conv_id, 1)
            node.ends.append(str(conv_id))
            if len(node.ends) == CHUNK_IDS:
                if node.shared:
                    yield node.key, len(turns), conv_id, 0, 0, 0, 0, node.size, ",".join(node.ends), True
                    node.ends = []
                else:
                    node.hash_ends()
    while stack:
        yield closed()


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, BATCH_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def _skeleton_nodes(figures: DataFrame, parents: dict[bytes, bytes]) -> dict[bytes, list]:
    """The final figures of the skeleton's nodes, by key, in the order of NODES."""
    parts = figures.where("in_skeleton")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest, out = None, None, []
        for batch in batches:
            for k, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if k == key:
                    digest.update(b"," + ends.encode())
                else:
                    out += [(key, digest.hexdigest())] if digest else []
                    key, digest = k, sha256(ends.encode())
        out += [(key, digest.hexdigest())] if digest else []
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in out], pa.binary()), pa.array([r[1] for r in out], pa.string())], ["key", "ends"])

    first = F.split_part("ends", F.lit(","), F.lit(1)).cast("long")
    ends = parts.where("ends is not null").repartition("key").sortWithinPartitions("key", first).select("key", "ends")
    ended = {bytes(r.key): r.ends for r in ends.mapInArrow(hashed, "key binary, ends string").collect()}
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    rows = parts.groupBy("key").agg(F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.max("size").alias("size"), *sums)
    found = {bytes(r.key): r.asDict() for r in rows.collect()}
    for key, node in sorted(found.items(), key=lambda item: -item[1]["depth"]):
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_bytes"] += (node["n_convs"] - 1) * node["size"]
        if key:
            above = found[parents[key]]
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_bytes"] += node["saved_bytes"]
    return {
        key: [node["conv_id"], node["depth"], found[parents[key]]["conv_id"] if key else None, node["n_convs"],
              node["n_children"], node["n_leaves"], node["saved_bytes"], ended.get(key, sha256(b"").hexdigest())]
        for key, node in found.items()
    }


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct sequence of first turns of the conversations, also the empty one.

    ``turns`` has conv_id, turn (its number), role and text.  Turns are ordered by number,
    nulls first, then by a digest; repeated rows are turns of their own.  A null role or text
    is empty.  Rows without conv_id are left out, other columns are not read.
    ``conversations`` may name further conv_ids, which have no turns.  Without any
    conversation there is no row.

    Columns: ``conv_id`` is the smallest of the conversations that begin so, ``depth`` the number
    of turns, ``parent_conv_id`` that of the node with one turn less, ``n_convs`` the number of
    these conversations, ``n_children`` and ``n_leaves`` count the nodes with one turn more and the
    childless ones from here on, ``saved_bytes`` is the text that conversations from here on
    share with an earlier one, and ``ends_sha256`` a digest of the ids of those that end here.

    One conversation is held in memory at a time, with some 20 bytes a turn.
    """
    spark = turns.sparkSession
    paths = sorted_paths(turns, conversations)
    parents = skeleton_parents(paths)
    known = spark.sparkContext.broadcast(set(parents))
    figures_schema = to_arrow_schema(spark.createDataFrame([], FIGURES).schema)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _in_batches(((i, *row) for i, row in enumerate(_range_figures(batches, known.value))), figures_schema)

    figures = materialize(paths.mapInArrow(finish, FIGURES))
    skeleton = _skeleton_nodes(figures, parents)
    shared = spark.sparkContext.broadcast({key: row[0] for key, row in skeleton.items()})
    nodes_schema = to_arrow_schema(spark.createDataFrame([], NODES).schema)

    def with_parents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """In backward order a node comes after the one above it, whose id is still known."""

        def rows() -> Iterator[tuple]:
            above: dict[int, int] = {}
            for batch in batches:
                for _, key, depth, conv_id, n, children, leaves, saved, _, ends, in_skeleton in zip(*(c.to_pylist() for c in batch.columns)):
                    above[depth] = shared.value[key] if in_skeleton else conv_id
                    if not in_skeleton:
                        yield conv_id, depth, above[depth - 1], n, children, leaves, saved, ends

        yield from _in_batches(rows(), nodes_schema)

    finished = figures.sortWithinPartitions(F.col("seq").desc()).mapInArrow(with_parents, NODES)
    return finished.unionByName(spark.createDataFrame([tuple(row) for row in skeleton.values()], NODES))
