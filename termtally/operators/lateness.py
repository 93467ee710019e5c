"""Late-arrival analysis of a feed, in arrival order, as a streaming watermark sees it.

A row is late when its event time is earlier than the largest event time of all rows
that arrived before it, minus the allowed delay.  The running maximum is a prefix scan
over arrival order: each partition computes its own running maximum, and only one
maximum per partition is combined centrally to carry the prefix across partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termtally.workspace import materialize

# Columns that tell in which order the rows of stored files arrived.
ARRIVAL = ("_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index")


def in_arrival_order(feed: DataFrame) -> DataFrame:
    """The rows of a feed read from files: older files first, rows in their stored order."""
    named = feed.select("*", *[F.col(c).alias(f"__at_{i}") for i, c in enumerate(ARRIVAL)])
    keys = [f"__at_{i}" for i in range(len(ARRIVAL))]
    return named.orderBy(*keys).drop(*keys)


def flag_late_rows(feed: DataFrame, event_time: str = "scraped_at", allowed_delay: str = "3 days") -> DataFrame:
    """Add ``arrival`` (order in the feed), ``max_seen_before`` and ``is_late`` to every row.

    Arrival order is the order of the rows in ``feed`` (see ``in_arrival_order``).
    """
    tagged = materialize(
        feed.withColumn("__pid", F.spark_partition_id()).withColumn("arrival", F.monotonically_increasing_id())
    )
    per_partition = tagged.groupBy("__pid").agg(F.max(event_time).alias("__pmax"))
    earlier = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_partition.select("__pid", F.max("__pmax").over(earlier).alias("__carry"))
    within = Window.partitionBy("__pid").orderBy("arrival").rowsBetween(Window.unboundedPreceding, -1)
    scanned = tagged.join(F.broadcast(carried), "__pid").withColumn("__local", F.max(event_time).over(within))
    seen = F.greatest(F.col("__carry"), F.col("__local"))
    late = F.coalesce(F.col(event_time) < seen - F.expr(f"INTERVAL {allowed_delay}"), F.lit(False))
    return (
        scanned.withColumn("max_seen_before", seen)
        .withColumn("is_late", late)
        .drop("__pid", "__carry", "__local")
    )
