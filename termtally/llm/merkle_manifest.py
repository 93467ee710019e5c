"""A Merkle manifest of a table: every row can prove that it belongs to one root digest.

Rows are leaves of one tree per group (for example per language), and the roots of the groups
are leaves of a last tree.  Leaves are packed into aligned blocks, whose trees are built where
the block lies.  Then blocks exchange digests like a butterfly: in each round, ``fanout``
blocks whose numbers differ in one digit swap the roots of their subtrees, and all of them hash
the common ancestor.  After the last round every block knows the root and its own path to it,
so no proof travels down from the top.  A round groups ``fanout`` small rows at a time,
however large the table or one of its groups is.

A node is the SHA-256 (lower-case hex) of its children's digests, written one after another.
A last run of fewer than ``fanout`` nodes gets a parent as well, even a single node does; a
tree of one leaf is that leaf.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.operators.joins import join_null_safe
from termtally.operators.ranking import with_global_position
from termtally.workspace import materialize

# Leaves of a block; the largest power of the fanout that is not above it.
BLOCK_LEAVES = 1024

PROOF = "array<struct<left:string,right:string>>"


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, ':' and itself, a null as '-'."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf digest and a proof lead to; equal to the true root if neither was changed."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings_digest(proof: Column | str) -> Column:
    """SHA-256 of all digests of a proof, from the leaf's siblings up to the root's children."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def with_proofs(leaves: DataFrame, group: str, order: Sequence[str], leaf: str = "leaf", fanout: int = 2) -> DataFrame:
    """Add ``subroot`` (of the row's group), ``root`` and ``proof`` to rows with a leaf digest.

    Leaves of a group stand in ascending ``order``, nulls first; equal ones are told apart by
    their digest, so repeated rows are leaves of their own and the result is the same in any
    input order.  Groups stand in ascending order, a null group first.  ``proof`` has a step for each level, with
    the digests to the left and to the right of the row's own node.  Columns of ``leaves``
    that are named like the added ones are replaced.  An empty table gives no rows.
    """
    depth = 1
    while fanout ** (depth + 1) <= BLOCK_LEAVES:
        depth += 1
    width = fanout**depth

    kept = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    rows = leaves.select(
        F.col(group).alias("g"), F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)]).alias("o"),
        F.col(leaf).alias("h"), F.struct(*kept).alias("row"),
    )
    placed = with_global_position(rows, [F.col("g"), F.col("o"), F.col("h")], "at")
    sizes = placed.groupBy("g").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    placed = join_null_safe(placed, sizes, ["g"]).withColumn("at", F.col("at") - F.col("first"))
    blocks = materialize(
        placed.groupBy("g", "n", F.floor(F.col("at") / width).alias("block"))
        .agg(F.array_sort(F.collect_list(F.struct("at", "h", "row"))).alias("leaves"))
    )

    levels = _block_levels(blocks.withColumn("level0", F.transform("leaves", lambda x: x["h"])), fanout, depth)
    tops = levels.select("g", "n", "block", F.element_at(f"level{depth}", 1).alias("node"))
    upper = _exchanged(tops, fanout, width)
    groups = with_global_position(upper.where("block = 0").select("g", "node"), [F.col("g")], "at")
    last = groups.select("g", (F.col("at") - 1).alias("block"), "node", F.lit(groups.count()).cast("long").alias("n"))
    last = _exchanged(last.withColumnRenamed("g", "name").withColumn("g", F.lit(0)), fanout, 1)
    last = last.select(F.col("name").alias("g"), F.col("node").alias("root"), F.col("steps").alias("last_steps"))

    joined = join_null_safe(levels, upper.select("g", "block", F.col("node").alias("subroot"), "steps"), ["g", "block"])
    joined = join_null_safe(joined, last, ["g"])
    steps = [_step(f"level{i}", F.floor((F.col("leaf.at") % width) / fanout**i).cast("int"), fanout) for i in range(depth)]
    own = F.slice(F.array(*steps), 1, F.size(F.filter(_powers(fanout, depth), lambda p: p < F.col("n"))))
    return joined.select("*", F.explode("leaves").alias("leaf")).select(
        "leaf.row.*", "subroot", "root", F.concat(own, "steps", "last_steps").alias("proof")
    )


def _powers(fanout: int, count: int) -> Column:
    return F.array(*[F.lit(fanout**i).cast("long") for i in range(count)])


def _step(level: str, index: Column, fanout: int) -> Column:
    """The digests beside node ``index`` of a level, within its run of ``fanout`` nodes."""
    place = index % fanout
    return F.struct(
        F.array_join(F.slice(level, index - place + 1, place), "").alias("left"),
        F.array_join(F.slice(level, index + 2, fanout - 1 - place), "").alias("right"),
    )


def _block_levels(blocks: DataFrame, fanout: int, depth: int) -> DataFrame:
    """Add level1 ... level<depth>: the nodes of each block's own tree, bottom to top."""
    for i in range(depth):
        below = F.col(f"level{i}")
        runs = F.sequence(F.lit(0), F.floor((F.size(below) - 1) / fanout).cast("int"))
        above = F.transform(runs, lambda j: F.sha2(F.array_join(F.slice(F.col(f"level{i}"), j * fanout + 1, fanout), ""), 256))
        blocks = blocks.withColumn(f"level{i + 1}", F.when(F.col("n") > fanout**i, above).otherwise(below))
    return blocks


def _exchanged(nodes: DataFrame, fanout: int, width: int) -> DataFrame:
    """Let the ``node`` of every block of a group ``g`` climb to the group's root.

    ``nodes`` has one row for each block, numbered from 0 without gaps, and ``n``, the leaves of
    the group at ``width`` a block.  Returns the rows with ``node`` as the root and ``steps``,
    the path to it.  Blocks are first filled up to a power of ``fanout`` with empty ones, so
    that every block finds its partners; empty ones pass on what they learn from others.
    """
    most = nodes.agg(F.max("n")).first()[0] or 0
    rounds = 0
    while width * fanout**rounds < most:
        rounds += 1
    count = F.floor((F.col("n") + width - 1) / width)
    full = F.element_at(_powers(fanout, rounds + 1), F.size(F.filter(_powers(fanout, rounds + 1), lambda p: p < count)) + 1)
    copies = F.filter(F.transform(F.sequence(F.lit(0), F.lit(fanout - 1)), lambda j: F.col("block") + j * count), lambda b: b < full)
    carried = [c for c in nodes.columns if c not in ("g", "n", "block", "node")]
    state = nodes.select("*", F.posexplode(copies).alias("copy", "at")).select(
        "g", "n", F.col("at").alias("block"), F.when(F.col("copy") == 0, F.col("node")).alias("node"),
        (F.col("copy") == 0).alias("real"), F.array().cast(PROOF).alias("steps"),
        *[F.when(F.col("copy") == 0, F.col(c)).alias(c) for c in carried],
    )
    for r in range(rounds):
        stride = fanout**r
        place = F.floor(F.col("block") / stride) % fanout
        met = state.groupBy("g", "n", (F.col("block") - place * stride).alias("base")).agg(
            F.array_sort(F.collect_list(F.struct(place.alias("place"), "block", "node", "real", "steps", *carried))).alias("all")
        )
        beside = lambda keep: F.array_join(F.transform(F.filter("all", keep), lambda x: x["node"]), "")
        step = F.struct(
            beside(lambda x: x["place"] < F.col("one.place")).alias("left"),
            beside(lambda x: x["place"] > F.col("one.place")).alias("right"),
        )
        joined = beside(lambda x: F.lit(True))
        climbs = F.col("n") > width * stride
        state = met.select("g", "n", "all", F.explode("all").alias("one")).select(
            "g", "n", "one.block",
            F.when(climbs, F.when(joined != "", F.sha2(joined, 256))).otherwise(F.col("one.node")).alias("node"),
            "one.real", F.when(climbs, F.concat("one.steps", F.array(step))).otherwise(F.col("one.steps")).alias("steps"),
            *[f"one.{c}" for c in carried],
        )
    return state.where("real").drop("real")
