"""Sorting, ranking, top-k, shares and chart series.

Ties are always settled explicitly (amount descending, then strings in binary order),
so every ranking is deterministic.  Top-k per category uses a window whose limit Spark
pushes below the shuffle (``WindowGroupLimit``); positions over a whole table are
computed from partition offsets instead of a single-partition window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtally.workspace import materialize

TOP_K = 40


def count_order(amount: str = "amount", label: str = "skill") -> list[Column]:
    """Largest amount first, ties by label ascending in binary order."""
    return [F.col(amount).desc(), F.col(label).asc()]


def rank_within(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    k: int | None = TOP_K,
    rank_col: str = "rank",
) -> DataFrame:
    """Add the 1-based place of each row in its partition; keep the first ``k`` if given.

    Ties at the cut are settled by the order, never by keeping extra rows.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= k) if k is not None else ranked


def top_terms_by_category(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """(job_category, skill, amount, rank): the ``k`` largest counts of every category."""
    return rank_within(counts, ["job_category"], count_order(), k).select(
        "job_category", "skill", "amount", "rank"
    )


def top_terms_one_category(counts: DataFrame, category: str | None, k: int = TOP_K) -> DataFrame:
    """The ``k`` largest counts of one category, compared exactly; null or unknown gives none."""
    chosen = counts.where(F.col("job_category") == F.lit(category))
    return rank_within(chosen, ["job_category"], count_order(), k).select(
        "job_category", "skill", "amount", "rank"
    )


def with_share(top: DataFrame, amount: str = "amount", group: Sequence[str] = ("job_category",)) -> DataFrame:
    """Add ``pct``, each amount's whole percentage of its group's shown total, and ``pct_label``.

    The division is done first, in doubles: 23 of 40 gives 57, not 58.
    """
    total = F.sum(F.col(amount)).over(Window.partitionBy(*group))
    pct = F.floor(F.col(amount).cast("double") / total.cast("double") * 100.0 + 0.5).cast("int")
    return top.withColumn("pct", pct).withColumn("pct_label", F.concat(F.col("pct").cast("string"), F.lit("%")))


def chart_arrays(
    ranked: DataFrame,
    order: Sequence[str],
    fields: dict[str, str],
    group: str = "job_category",
) -> DataFrame:
    """Fold ranked rows of each group into aligned arrays, one per entry of ``fields``.

    ``order`` names the columns that sort the elements; ``fields`` maps an output
    array name to the column it takes.  Each group holds at most the top-k rows.
    """
    names = list(order) + [c for c in fields.values() if c not in order]
    items = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in names])))
    folded = ranked.groupBy(group).agg(items.alias("__items"))
    return folded.select(group, *[_field_array("__items", c).alias(out) for out, c in fields.items()])


def _field_array(items: str, field: str) -> Column:
    return F.transform(items, lambda x: x.getField(field))


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add the 1-based place of every row in ``order`` over the whole table.

    The table is range-partitioned and sorted in parallel; each row's place is the
    number of rows in earlier partitions plus its index within its own partition.
    Only the per-partition row counts (one row per partition) are combined centrally.
    The sorted rows are checkpointed first so that the ids cannot change if a task is
    recomputed.
    """
    tagged = materialize(
        df.orderBy(*order)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
    )
    sizes = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "__pid")
        .withColumn(name, (F.col("__offset") + local + 1))
        .drop("__pid", "__mid", "__offset")
    )
