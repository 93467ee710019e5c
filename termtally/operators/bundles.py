"""Sets of items that many baskets hold together, of any size, each as large as it can be.

Baskets become bit sets over the items that are frequent enough in their group.  A set is
extended by one item at a time, in a fixed order of items; the items that all baskets with
the extended set have in common come in at once, which is one bitwise aggregate.  An extension
counts only if that brings in no item before the new one, so every set is found once, and
subsets that say nothing new are never listed.  Each round works on all sets of all groups.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtally.workspace import bounded_broadcast, materialize

BITS = 62  # items in a word, so that no mask overflows


def _below(c: int) -> Column:
    """The bits of word ``c`` that stand for items before item ``i``."""
    return F.expr(f"CASE WHEN i >= {BITS * (c + 1)} THEN -1L WHEN i > {BITS * c} THEN shiftleft(1L, i - {BITS * c}) - 1L ELSE 0L END")


def _holds(words: list[str], item: Column) -> Column:
    word = F.element_at(F.array(*words), F.floor(item / BITS).cast("int") + 1)
    return F.getbit(word, item % BITS) == 1


def item_bundles(members: DataFrame, group: str, key: str, item: str, min_share: float, min_count: int) -> DataFrame:
    """(group, items, n, share): sets of two or more items with the number of baskets that hold them.

    ``members`` has a row for each item of a basket ``key`` of a ``group`` (a null group is one
    too).  Listed are the sets that at least ``min_share`` of the group's baskets and
    ``min_count`` of them hold in full, and that no item can join without losing a basket.
    ``items`` are in ascending order.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))
    distinct = materialize(members.select(named.alias("g"), F.col(key).alias("key"), F.col(item).alias("item")).distinct())
    baskets = distinct.select("g", "key").distinct().groupBy("g").agg(F.count(F.lit(1)).alias("total"))
    enough = lambda n: (n / F.col("total") >= min_share) & (n >= min_count)
    by_number = Window.partitionBy("g").orderBy("n", "item")
    frequent = materialize(
        distinct.groupBy("g", "item").agg(F.count(F.lit(1)).alias("n"))
        .join(baskets, "g")
        .where(enough(F.col("n")))
        .select("g", "total", "item", (F.row_number().over(by_number) - 1).alias("i"))
    )
    size = (frequent.agg(F.max("i")).first()[0] or 0) // BITS + 1
    words, before, after = ([f"{name}{c}" for c in range(size)] for name in "bpq")

    bits = [F.expr(f"bit_or(CASE WHEN i div {BITS} = {c} THEN shiftleft(1L, i % {BITS}) ELSE 0L END)").alias(w) for c, w in enumerate(words)]
    rows = distinct.join(bounded_broadcast(frequent), ["g", "item"]).groupBy("g", "total", "key").agg(
        F.array_sort(F.collect_list("i")).alias("items"), *bits
    )
    # Baskets with the same frequent items are one row with their number.
    rows = rows.groupBy("g", "total", "items", *words).agg(F.count(F.lit(1)).alias("weight"))
    projected = materialize(rows.select("*", *[F.lit(0).cast("long").alias(p) for p in before], F.lit(-1).alias("last")))

    rounds = []
    while True:
        new = lambda x: (x > F.col("last")) & ~_holds(before, x)
        extended = projected.select("*", F.explode(F.filter("items", new)).alias("i"))
        common = [F.bit_and(w).alias(q) for w, q in zip(words, after)]
        found = extended.groupBy("g", "total", "i", *before).agg(F.sum("weight").alias("n"), *common).where(enough(F.col("n")))
        for c, (p, q) in enumerate(zip(before, after)):
            found = found.where(F.col(q).bitwiseAND(_below(c)) == F.col(p).bitwiseAND(_below(c)))
        found = materialize(found)
        if found.isEmpty():
            break
        rounds.append(found.select("g", "total", "n", *after))
        kept = extended.join(bounded_broadcast(found.drop("total", "n")), ["g", "i", *before])
        projected = materialize(
            kept.select("g", "total", "items", "weight", *words, *[F.col(q).alias(p) for p, q in zip(before, after)], F.col("i").alias("last"))
            .where(F.exists("items", new))
        )
    if not rounds:
        rounds.append(found.select("g", "total", "n", *after))
    every = F.sequence(F.lit(0), F.lit(size * BITS - 1))
    sets = reduce(DataFrame.unionByName, rounds).withColumn("held", F.filter(every, lambda x: _holds(after, x))).where(F.size("held") > 1)
    listed = sets.select("*", F.explode("held").alias("i")).join(bounded_broadcast(frequent.drop("total")), ["g", "i"])
    return listed.groupBy("g", "total", "n", *after).agg(F.array_sort(F.collect_list("item")).alias("items")).select(
        F.when(F.col("g") != "", F.substring("g", F.lit(2), F.length("g"))).alias(group), "items", "n", (F.col("n") / F.col("total")).alias("share")
    )
