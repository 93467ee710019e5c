"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.workspace import materialize


def components(links: DataFrame) -> DataFrame:
    """Label every node that has a link with the smallest node it can reach.

    ``links`` has a and b of one sortable type, in either direction.  Returns node and component.

    Alternates two steps until nothing changes: every node links its larger neighbours to
    its smallest one, then its smaller neighbours.  Both only rewire links, so their number
    never grows, and long chains shrink by more than half in each round.  Minima are
    aggregated before the shuffle, so a node with very many links is no bottleneck.
    """

    def rewired(edges: DataFrame, both_ways: bool) -> DataFrame:
        """``edges`` has a > b.  Each node's neighbours move to the smallest of them."""
        near = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
        if both_ways:
            near = near.unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        least = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        moved = near.join(least, "u")
        if both_ways:
            moved = moved.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        else:
            moved = moved.select(F.explode(F.array("u", "v")).alias("a"), F.col("m").alias("b"))
        return moved.where("a > b").distinct()

    def fingerprint(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    edges = materialize(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    )
    seen = fingerprint(edges)
    while seen[0]:
        edges = materialize(rewired(rewired(edges, True), False))
        now = fingerprint(edges)
        if now == seen:
            break
        seen = now
    # Now every node points to the smallest one of its component.
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
