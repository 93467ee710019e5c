"""Ordering skills so that each next one opens the most postings not reached before.

The order is the greedy one, step by step, but many steps are settled in each pass over the
data.  A pass looks at the most wanted skills of each category only: postings that agree in
which of these they ask for are added up, which leaves at most 2^CANDIDATES rows however
many postings there are.  Steps are taken from those rows for as long as no other skill can
come first, since a skill never gains postings as others are taken.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termtally.operators.joins import join_null_safe
from termtally.operators.ranking import rank_within
from termtally.workspace import bounded_broadcast, materialize, store

CANDIDATES = 16


def _candidates(open_sets: DataFrame, k: int) -> DataFrame:
    """(job_category, skills, next_n, next_skill): the top ``k`` skills and the one behind them."""
    counts = open_sets.select("job_category", "n", F.explode("terms").alias("skill"))
    counts = counts.groupBy("job_category", "skill").agg(F.sum("n").alias("n"))
    top = rank_within(counts, ["job_category"], [F.col("n").desc(), F.col("skill")], k + 1)
    behind = F.col("rank") == k + 1
    chosen = F.array_sort(F.collect_list(F.when(~behind, F.struct("rank", "skill"))))
    return top.groupBy("job_category").agg(
        F.transform(chosen, lambda x: x["skill"]).alias("skills"),
        F.max(F.when(behind, F.col("n"))).alias("next_n"),
        F.max(F.when(behind, F.col("skill"))).alias("next_skill"),
    )


def _take_steps(rows: pd.DataFrame) -> pd.DataFrame:
    """The sure next steps of one category, from its postings added up by wanted candidates."""
    first = rows.iloc[0]
    skills = list(first["skills"])
    behind = None if first["next_skill"] is None else (-int(first["next_n"]), first["next_skill"].encode())
    wanted, n = rows["wanted"].to_numpy(), rows["n"].to_numpy()
    steps = []
    while len(n):
        new = [int(n[(wanted >> i) & 1 == 1].sum()) for i in range(len(skills))]
        best = min(range(len(skills)), key=lambda i: (-new[i], skills[i].encode()))
        if new[best] == 0 or (behind is not None and (-new[best], skills[best].encode()) > behind):
            break
        steps.append((first["job_category"], len(steps), skills[best], new[best]))
        left = (wanted >> best) & 1 == 0
        wanted, n = wanted[left], n[left]
    return pd.DataFrame(steps, columns=["job_category", "place", "skill", "n_new"])


def coverage_plan(posting_terms: DataFrame, candidates: int = CANDIDATES) -> DataFrame:
    """(job_category, step, skill, n_new, covered_share) from distinct (job_category, posting_url, skill).

    Each step takes the skill of the most postings without any skill taken before, ties by
    name; steps end when every posting has one.  A null category is a group.
    """
    sets = posting_terms.groupBy("job_category", "posting_url").agg(F.array_sort(F.collect_list("skill")).alias("terms"))
    open_sets = store(sets.groupBy("job_category", "terms").agg(F.count(F.lit(1)).alias("n")), "open-sets")
    passes = []
    while not passes or not open_sets.isEmpty():
        top = bounded_broadcast(materialize(_candidates(open_sets, candidates)))
        wanted = F.aggregate(
            F.transform("skills", lambda s, i: F.when(F.array_contains("terms", s), F.pow(F.lit(2.0), i)).otherwise(0.0)),
            F.lit(0.0), lambda total, bit: total + bit,
        ).cast("bigint")
        added_up = (
            join_null_safe(open_sets, top, ["job_category"]).withColumn("wanted", wanted).where("wanted > 0")
            .groupBy("job_category", "wanted", "skills", "next_n", "next_skill").agg(F.sum("n").alias("n"))
        )
        steps = materialize(added_up.groupBy("job_category").applyInPandas(
            lambda rows: _take_steps(rows), "job_category string, place int, skill string, n_new bigint"))
        passes.append(steps.withColumn("pass", F.lit(len(passes))))
        taken = bounded_broadcast(steps.groupBy("job_category").agg(F.collect_list("skill").alias("taken")))
        left = join_null_safe(open_sets, taken, ["job_category"]).where(~F.arrays_overlap("terms", "taken"))
        open_sets = store(left.drop("taken"), "open-sets")
    in_order = Window.partitionBy("job_category").orderBy("pass", "place")
    reached = F.sum("n_new").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return reduce(DataFrame.unionByName, passes).select(
        "job_category", F.row_number().over(in_order).alias("step"), "skill", "n_new",
        (reached / F.sum("n_new").over(Window.partitionBy("job_category"))).alias("covered_share"),
    )
