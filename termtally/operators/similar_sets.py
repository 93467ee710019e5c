"""Find pairs of similar sets without comparing all pairs, and jobs posted on several boards.

Two sets are similar if the items that both hold are at least a given share of those that
either holds.  The sizes of two sets tell how many items each may have that the other lacks.
Leaving out so many, in every way, must give the same rest once, so sets meet in an equi-join
on such rests.  Small sets keep all other items, and hardly any meet that are not similar,
however many sets there are.  Of larger ones only some of the rarest items are compared, and
every meeting is verified on the whole sets.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil, comb, floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.operators.components import components
from termtally.workspace import bounded_broadcast, materialize

# Rests of one set that are compared with sets of one size, if two items of each are not too few.
MAX_RESTS = 64
# Sets above this size are compared by pairs of rare items, whatever the sizes.
LARGE_SET = 20


def collect_sets(members: DataFrame, key: str, item: str) -> DataFrame:
    """(key, items): the distinct items of each key as an array, those with the fewest rows first.

    Any order that all sets share will do; one by rows needs no distinct members to count.
    """
    named = members.select(F.col(key).alias("key"), F.col(item).alias("item"))
    frequency = named.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    ranked = named.distinct().join(bounded_broadcast(materialize(frequency)), "item")
    return ranked.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("n", "item"))).alias("all")).select(
        "key", F.transform("all", lambda x: x["item"]).alias("items")
    )


def _rests(size: int, share: float) -> list[tuple[int, int, list[list[int]]]]:
    """(smaller, larger, rests) for each size of a similar set: positions that are left of this one.

    Sets of both sizes that are similar have an equal rest: each lacks at most ``size - common``
    items of the other, so their rarest common items are among so many more of its first ones.
    """
    found = []
    for other in range(ceil(size * share - 1e-9), floor(size / share + 1e-9) + 1):
        smaller, larger = sorted((size, other))
        common = ceil(share / (1 + share) * (size + other) - 1e-9)
        if smaller <= LARGE_SET and common < larger:  # else they are equal, and every set is there once
            compared = common
            while compared > 2 and comb(larger - common + compared, compared) > MAX_RESTS:
                compared -= 1
            first = range(size - common + compared)
            found.append((smaller, larger, [list(rest) for rest in combinations(first, compared)]))
    if size > LARGE_SET:
        first = range(size - ceil(size * share - 1e-9) + 2)
        found.append((0, 0, [list(rest) for rest in combinations(first, 2)]))
    return found


def meetings(sets: DataFrame, share: float) -> DataFrame:
    """(a, b): keys a < b of all sets that may be similar, as one of their rests is equal."""
    sizes = [row[0] for row in sets.select(F.size("items")).distinct().collect()]
    rests = sets.sparkSession.createDataFrame(
        [(size, *rest) for size in sizes for rest in _rests(size, share)], "n int, smaller int, larger int, rests array<array<int>>"
    )
    dealt = sets.withColumn("n", F.size("items")).join(F.broadcast(rests), "n").withColumn("rest", F.explode("rests"))
    rest = F.xxhash64("smaller", "larger", F.transform("rest", lambda i: F.get("items", i)))
    dealt = materialize(dealt.select("key", "n", "smaller", "larger", rest.alias("rest")))
    one = dealt.where("n = smaller OR smaller = 0").select("rest", "smaller", "larger", F.col("key").alias("one"))
    other = dealt.where("n = larger OR smaller = 0").select("rest", "smaller", "larger", F.col("key").alias("other"))
    met = one.join(other, ["rest", "smaller", "larger"]).where("smaller < larger OR one < other")
    return met.select(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")).distinct()


def similar_pairs(sets: DataFrame, share: float) -> DataFrame:
    """(a, b): keys a < b of sets whose common items are at least ``share`` of all their items.

    ``sets`` has key and items, an array in an order shared by all sets; every set is there
    once and has at least ``2 / share`` items.
    """
    met = meetings(sets, share)
    for k in "ab":
        met = met.join(sets.select(F.col("key").alias(k), F.col("items").alias(f"items_{k}")), k)
    common = F.size(F.array_intersect("items_a", "items_b"))
    return met.where(common >= share * (F.size("items_a") + F.size("items_b") - common) - 1e-9).select("a", "b")


def reposted(members: DataFrame, posting: str, board: Column, item: str, min_items: int, share: float) -> DataFrame:
    """(posting, job_id, n_postings, n_boards): postings that match one on another board.

    ``members`` has a row for each item of a posting.  Postings with equal items are one set
    first, so many copies are no burden.  A set takes part in a job if its postings, or those
    of a similar set together with them, lie on two boards; sets that match directly or through
    others are one job, named after its smallest posting.  Sets are compared and linked by
    numbers, which are shorter than the names of postings.
    """
    if min_items * share <= 1:
        raise ValueError("sets this small may be similar and share one item only; raise min_items or share")
    postings = materialize(
        collect_sets(members, posting, item).where(F.size("items") >= min_items).select(F.col("key").alias(posting), "items", board.alias("board"))
    )
    sets = materialize(
        postings.where(F.col(posting).isNotNull()).groupBy("items").agg(F.min("board").alias("first"), F.max("board").alias("last"))
        .withColumn("key", F.monotonically_increasing_id())
    )
    boards = lambda side: sets.select(F.col("key").alias(side), F.col("first").alias(f"first_{side}"), F.col("last").alias(f"last_{side}"))
    across = similar_pairs(sets.select("key", "items"), share).join(boards("a"), "a").join(boards("b"), "b").where(
        F.least("first_a", "first_b") != F.greatest("last_a", "last_b")
    )
    alone = sets.where("first != last").select(F.col("key").alias("node"), F.col("key").alias("component"))
    found = components(across.select("a", "b")).unionByName(alone).groupBy("node").agg(F.min("component").alias("job"))
    jobs = sets.join(found, sets["key"] == found["node"]).select("items", "job")
    placed = materialize(postings.join(materialize(jobs), "items").select(posting, "board", "job"))
    per_board = placed.groupBy("job", "board").agg(F.min(posting).alias("smallest"), F.count(F.lit(1)).alias("n"))
    named = materialize(per_board.groupBy("job").agg(
        F.min("smallest").alias("job_id"), F.sum("n").alias("n_postings"), F.count(F.lit(1)).alias("n_boards")
    ))
    return placed.join(named, "job").select(posting, "job_id", "n_postings", "n_boards")
