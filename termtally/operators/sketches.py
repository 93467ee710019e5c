"""Bounded-error aggregates built on mergeable sketches, for very large feeds.

Every sketch is built map-side per task and merged in the final aggregate, so memory
per group is fixed whatever the group's size, and a hot category is never gathered
in one place.

* Theta sketches (k = 2^14 retained hashes) are exact while a group holds fewer than
  k distinct values and have a relative standard error of about 1/sqrt(k) beyond.
* ``approx_top_k`` keeps a frequent-items sketch whose count error is at most about
  3.5 / map size of the group's total.
* ``percentile_approx`` keeps a quantile summary with rank error 1 / accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

THETA_LG_ENTRIES = 14
TOP_K_MAP_SIZE = 8192
QUANTILE_ACCURACY = 10_000


def approx_distinct_terms(matched: DataFrame) -> DataFrame:
    """(job_category, n_skills_est): estimated distinct kept terms per category."""
    sketch = F.theta_sketch_agg(F.col("skill"), THETA_LG_ENTRIES)
    return matched.groupBy("job_category").agg(F.theta_sketch_estimate(sketch).cast("long").alias("n_skills_est"))


def approx_postings_per_term(matched: DataFrame) -> DataFrame:
    """(job_category, skill, n_postings_est): estimated distinct postings per category and term."""
    sketch = F.theta_sketch_agg(F.col("posting_url"), THETA_LG_ENTRIES)
    return matched.groupBy("job_category", "skill").agg(
        F.theta_sketch_estimate(sketch).cast("long").alias("n_postings_est")
    )


def approx_tag_quantiles(per_posting: DataFrame) -> DataFrame:
    """(job_category, p50, p90, p99) of tag rows per posting, with rank error 1e-4."""
    q = F.percentile_approx("n_tags", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return per_posting.groupBy("job_category").agg(q.alias("q")).select(
        "job_category",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def approx_top_terms(matched: DataFrame, k: int = 40, min_share: float = 0.005) -> DataFrame:
    """(job_category, skill, amount_est): up to ``k`` frequent terms per category, from a sketch.

    Items estimated below ``min_share`` of the category's total are left out; with the
    sketch's error under 0.001 of the total this keeps every term above 1% and drops
    every term below 0.1%.
    """
    top = F.expr(f"approx_top_k(skill, {k}, {TOP_K_MAP_SIZE})")
    per_cat = matched.groupBy("job_category").agg(top.alias("top"), F.count(F.lit(1)).alias("n"))
    items = per_cat.select("job_category", "n", F.explode("top").alias("item"))
    return items.where(F.col("item.count") >= F.col("n") * F.lit(min_share)).select(
        "job_category", F.col("item.item").alias("skill"), F.col("item.count").cast("long").alias("amount_est")
    )
