"""Families of items that go together more often than chance would have it.

Items are nodes of a graph, weighted by how often baskets hold two of them.  Every item starts
as its own family.  In each round about half of the items move to the family with which they
share the most weight beyond what their frequencies alone would give (the gain in modularity),
until no move gains anything.  The graph is bounded by the number of items, not of baskets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.workspace import bounded_broadcast, materialize

MAX_ROUNDS = 60
LEAST_GAIN = 1e-6


def cooccurrence(members: DataFrame, key: str, item: str) -> DataFrame:
    """(a, b, weight): how much baskets link two items; every basket gives each of its items the same.

    Equal baskets are one row with their number before their pairs are formed.
    """
    baskets = members.groupBy(F.col(key).alias("key")).agg(F.array_sort(F.collect_set(item)).alias("items"))
    sets = baskets.groupBy("items").agg(F.count(F.lit(1)).alias("n")).where(F.size("items") > 1)
    one = sets.select("items", (F.col("n") / (F.size("items") - 1)).alias("weight"), F.explode("items").alias("a"))
    both = one.select("a", "weight", F.explode("items").alias("b")).where("a != b")
    return both.groupBy("a", "b").agg(F.round(F.sum("weight"), 6).alias("weight"))


def item_families(members: DataFrame, key: str, item: str) -> DataFrame:
    """(item, family, n_items): each item with the smallest item and the size of its family.

    ``members`` has a row for each item of a basket; repeated rows change nothing.  An item that
    goes with no other is a family of its own.
    """
    links = materialize(cooccurrence(members, key, item))
    degrees = links.groupBy("a").agg(F.sum("weight").alias("degree"))
    items = materialize(
        members.select(F.col(item).alias("a")).distinct().join(degrees, "a", "left").select("a", F.coalesce("degree", F.lit(0.0)).alias("degree"), F.col("a").alias("family"))
    )
    total = items.agg(F.sum("degree")).first()[0] or 1.0
    for turn in range(MAX_ROUNDS):
        families = items.groupBy("family").agg(F.sum("degree").alias("mass"))
        near = links.join(bounded_broadcast(items.select(F.col("a").alias("b"), "family")), "b")
        options = near.groupBy("a", "family").agg(F.sum("weight").alias("weight"))
        # The own family is an option too, even without any link into it.
        own = items.select("a", "family", F.lit(0.0).alias("weight"))
        options = options.unionByName(own).groupBy("a", "family").agg(F.sum("weight").alias("weight"))
        mine = items.select("a", "degree", F.col("family").alias("now"))
        scored = options.join(bounded_broadcast(mine), "a").join(bounded_broadcast(families), "family")
        others = F.col("mass") - F.when(F.col("family") == F.col("now"), F.col("degree")).otherwise(0.0)
        scored = scored.withColumn("gain", F.round(F.col("weight") - F.col("degree") * others / total, 6))
        best = scored.groupBy("a", "degree", "now").agg(
            F.min(F.struct((-F.col("gain")).alias("loss"), "family")).alias("best"),
            F.max(F.when(F.col("family") == F.col("now"), F.col("gain"))).alias("stay"),
        )
        gains = -F.col("best.loss") > F.col("stay") + LEAST_GAIN
        # Items that all move at once could change places for ever.
        moves = gains & (F.pmod(F.xxhash64("a", F.lit(turn)), F.lit(2)) == 0)
        moved = materialize(
            best.select("a", "degree", F.when(moves, F.col("best.family")).otherwise(F.col("now")).alias("family"), gains.alias("gains"))
        )
        items = moved.drop("gains")
        if moved.where("gains").isEmpty():
            break
    names = items.groupBy("family").agg(F.min("a").alias("name"), F.count(F.lit(1)).alias("n_items"))
    return items.join(names, "family").select(F.col("a").alias(item), F.col("name").alias("family"), "n_items")
