"""Join helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.workspace import DEFAULT_BROADCAST_ROWS


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key (null is its own group).

    The key columns appear once in the result, taken from the left side (or from the
    right side for rows only the right side has, in outer joins).
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    for k in keys:
        if how in ("full", "full_outer", "outer", "fullouter", "right", "right_outer", "rightouter"):
            joined = joined.withColumn(k, F.coalesce(left[k], joined[f"__r_{k}"]))
    return joined.drop(*[f"__r_{k}" for k in keys])


def join_in_place(wide: DataFrame, chosen: DataFrame, key: str, how: str = "inner", max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``wide`` with a narrow, stored table of numeric keys without moving the wide rows.

    ``how`` is ``inner`` or ``left_anti``.  Up to ``max_rows`` keys are broadcast at once.
    More are cut into ranges of keys; each range reads only the wide rows between its ends, which
    Parquet files in key order find by their statistics.
    """
    count = chosen.count()
    if count <= max_rows:
        return wide.join(F.broadcast(chosen), key, how)
    parts = -(-count // max_rows) + 1
    cuts = sorted(set(chosen.agg(F.percentile_approx(key, [i / parts for i in range(1, parts)], 100 * parts)).first()[0]))
    ranges = [F.col(key) < cuts[0], *[(F.col(key) >= a) & (F.col(key) < b) for a, b in zip(cuts, cuts[1:])], F.col(key) >= cuts[-1]]
    return reduce(DataFrame.unionByName, [wide.where(r).join(F.broadcast(chosen.where(r)), key, how) for r in ranges])
