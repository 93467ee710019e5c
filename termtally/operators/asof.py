"""As-of join: the last event of a key at or before each row's time.

Rows and events are sorted together by key and time over all partitions.  Within a partition
each row takes the event before it; a row at the beginning takes the last event of the
partitions before.  Only one event per partition is combined centrally, and a key with very
many rows or events is spread over as many partitions as it fills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termtally.workspace import materialize


def with_last_event(
    rows: DataFrame, events: DataFrame, key: tuple[str, str], at: tuple[str, str], tie: str, name: str = "event"
) -> DataFrame:
    """Add ``name``, a struct of the last event with the row's key and a time not after the row's.

    ``key`` and ``at`` name the columns of both sides; of events at the same time the one with
    the largest ``tie`` holds.  It is null if there is none, or the row's key or time is null.
    Every row stays, repeated ones too.
    """
    mine = rows.select(F.col(key[0]).alias("k"), F.col(at[0]).alias("t"), F.lit(1).alias("side"), F.struct("*").alias("row"))
    theirs = events.where(F.col(key[1]).isNotNull() & F.col(at[1]).isNotNull()).select(
        F.col(key[1]).alias("k"), F.col(at[1]).alias("t"), F.lit(0).alias("side"), F.col(tie).alias("tie"), F.struct("*").alias("event")
    )
    placed = materialize(
        mine.unionByName(theirs, allowMissingColumns=True)
        .orderBy("k", "t", "side", "tie")
        .select("k", "t", "row", "event", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place"))
    )
    seen = F.when(F.col("event").isNotNull(), F.struct("k", "event"))
    ends = placed.where("event is not null").groupBy("part").agg(F.max_by(seen, "place").alias("end"))
    parts = placed.select("part").distinct().join(ends, "part", "left")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("part", F.last("end", ignorenulls=True).over(earlier).alias("carried"))
    so_far = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    found = placed.withColumn("found", F.last(seen, ignorenulls=True).over(so_far)).where("row is not null")
    last = F.coalesce("found", "carried")
    return found.join(F.broadcast(carried), "part").select(
        "row.*", F.when((last["k"] == F.col("k")) & F.col("t").isNotNull(), last["event"]).alias(name)
    )


def with_previous(rows: DataFrame, key: str, order: list[str], columns: list[str], name: str = "previous") -> DataFrame:
    """Add ``name``, a struct of ``columns`` of the row before in ``order`` with the same key.

    It is null for the first row of a key.  Rows are spread like those of ``with_last_event``.
    """
    seen = F.struct(F.col(f"row.{key}").alias("k"), F.struct(*[f"row.{c}" for c in columns]).alias("values"))
    placed = materialize(
        rows.orderBy(key, *order).select(
            F.struct("*").alias("row"), F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")
        )
    )
    ends = placed.groupBy("part").agg(F.max_by(seen, "place").alias("end"))
    carried = ends.select("part", F.lag("end").over(Window.orderBy("part")).alias("carried"))
    before = F.coalesce(F.lag(seen).over(Window.partitionBy("part").orderBy("place")), F.col("carried"))
    found = placed.join(F.broadcast(carried), "part").withColumn("before", before)
    return found.select("row.*", F.when(F.col("before.k") == F.col(f"row.{key}"), F.col("before.values")).alias(name))
