"""Find the weeks in which a share jumps or drops to a new lasting level.

A series is split into stretches, each with one share.  A stretch costs what it takes to
describe its amounts with that share, and every break costs a fixed amount more, so a break is
set only where the level really changes.  All splits are weighed by dynamic programming.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.operators.joins import join_null_safe
from termtally.workspace import bounded_broadcast, materialize

MIN_WEEKS = 4
BREAK_COST = 10.0
EQUAL = 1e-9


def cheapest_split(amounts: Sequence[int], totals: Sequence[int], min_weeks: int, break_cost: float) -> tuple[int, ...]:
    """The places where new stretches begin; of equally cheap splits the one with fewer, then earlier breaks."""
    sums, all_sums = [0], [0]
    for amount, total in zip(amounts, totals):
        sums.append(sums[-1] + amount)
        all_sums.append(all_sums[-1] + total)

    def cost(start: int, end: int) -> float:
        amount = sums[end] - sums[start]
        return -amount * math.log(amount / (all_sums[end] - all_sums[start])) if amount else 0.0

    best: dict[int, tuple[float, tuple[int, ...]]] = {}
    for end in range(min_weeks, len(amounts) + 1):
        options = [(cost(0, end), ())]
        options += [(best[i][0] + break_cost + cost(i, end), (*best[i][1], i)) for i in range(min_weeks, end - min_weeks + 1)]
        least = min(options)[0]
        best[end] = min((o for o in options if o[0] <= least + EQUAL), key=lambda o: (len(o[1]), o[1]))
    return best[len(amounts)][1] if best else ()


def level_breaks(weekly: DataFrame, min_weeks: int = MIN_WEEKS, break_cost: float = BREAK_COST) -> DataFrame:
    """(job_category, skill, week_start, share_before, share_after): one row for each break.

    ``weekly`` has week_start, job_category, skill and amount.  A category's series runs over
    the weeks in which it has any amount; categories with fewer than two stretches' weeks have
    no breaks.  A series is as long as the number of weeks, however many rows lie behind it.
    """
    totals = weekly.groupBy("job_category", "week_start").agg(F.sum("amount").alias("total"))
    calendar = totals.groupBy("job_category").agg(F.array_sort(F.collect_list(F.struct("week_start", "total"))).alias("weeks"))
    calendar = bounded_broadcast(materialize(calendar.where(F.size("weeks") >= 2 * min_weeks)))
    series = weekly.groupBy("job_category", "skill").agg(F.map_from_entries(F.collect_list(F.struct("week_start", "amount"))).alias("found"))
    rows = join_null_safe(series, calendar, ["job_category"]).select(
        "job_category", "skill", F.transform("weeks", lambda w: w["week_start"]).alias("weeks"),
        F.transform("weeks", lambda w: w["total"]).alias("totals"),
        F.transform("weeks", lambda w: F.coalesce(F.try_element_at("found", w["week_start"]), F.lit(0))).alias("amounts"),
    )

    @F.pandas_udf("array<int>")
    def split(amounts: pd.Series, totals: pd.Series) -> pd.Series:
        return pd.Series([list(cheapest_split(a.tolist(), t.tolist(), min_weeks, break_cost)) for a, t in zip(amounts, totals)])

    edges = F.concat(F.array(F.lit(0)), "breaks", F.array(F.size("weeks")))
    found = rows.withColumn("breaks", split("amounts", "totals")).where(F.size("breaks") > 0).select("*", edges.alias("edges"))
    add = lambda values, start, end: F.aggregate(F.slice(values, start + 1, end - start), F.lit(0).cast("long"), lambda s, x: s + x)
    share = lambda start, end: add("amounts", start, end) / add("totals", start, end)
    at = lambda i: F.element_at("edges", i)
    each = found.select("*", F.posexplode("breaks").alias("i", "at"))
    return each.select(
        "job_category", "skill", F.element_at("weeks", F.col("at") + 1).alias("week_start"),
        share(at(F.col("i") + 1), F.col("at")).alias("share_before"), share(F.col("at"), at(F.col("i") + 3)).alias("share_after"),
    )
