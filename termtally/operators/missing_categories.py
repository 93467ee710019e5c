"""Giving postings without a job category one: from their other mentions, or from their tags.

Tags are weighed as in naive Bayes.  Only categories that share a tag with the posting are
candidates, so the work is a join on the tag; a posting without a known tag gets the feed's
most frequent category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.workspace import materialize

# Weight of a tag that a category never had, in postings.  Small, so that a tag known from one
# small category alone outweighs the size of the others.
UNSEEN = 1e-3


def _most(amount: str, name: str):
    """Order for ``min_by``: the largest amount first, ties by name."""
    return F.struct(-F.col(amount), F.col(name))


def posting_categories(mentions: DataFrame) -> DataFrame:
    """(posting_url, n_missing, feed_category): rows without a category, and the category of most others."""
    rows = mentions.groupBy("posting_url", "job_category").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("job_category").isNotNull()
    return rows.groupBy("posting_url").agg(
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("n_missing"),
        F.min_by("job_category", F.when(known, _most("n", "job_category"))).alias("feed_category"),
    )


def predict_from_tags(tags: DataFrame, categories: DataFrame) -> DataFrame:
    """(posting_url, predicted) for postings that share a tag with a posting of known category.

    ``tags`` are distinct (posting_url, skill); ``categories`` (posting_url, feed_category)
    has a null for each posting to predict.
    """
    tagged = tags.join(categories.select("posting_url", "feed_category"), "posting_url")
    seen = materialize(
        tagged.where(F.col("feed_category").isNotNull())
        .groupBy("skill", F.col("feed_category").alias("category")).agg(F.count(F.lit(1)).alias("n"))
    )
    n_tags = seen.agg(F.count_distinct("skill").alias("n")).scalar()
    sizes = seen.groupBy("category").agg(F.sum("n").alias("tag_rows")).join(
        categories.groupBy(F.col("feed_category").alias("category")).agg(F.count(F.lit(1)).alias("postings")), "category"
    )
    # One row for each tag, so that a posting's tag rows do not multiply in the join.
    by_tag = seen.groupBy("skill").agg(F.collect_list(F.struct("category", "n")).alias("in"))
    shared = tagged.where(F.col("feed_category").isNull()).join(by_tag, "skill")
    n_known = shared.groupBy("posting_url").agg(F.count(F.lit(1)).alias("n_known"))
    evidence = shared.select("posting_url", F.inline("in")).groupBy("posting_url", "category").agg(
        F.sum(F.log((F.col("n") + UNSEEN) / UNSEEN)).alias("evidence")
    )
    rest = F.log(F.lit(UNSEEN) / (F.col("tag_rows") + UNSEEN * n_tags))
    score = F.log("postings") + F.col("evidence") + F.col("n_known") * rest
    scored = evidence.join(n_known, "posting_url").join(sizes, "category").select(
        "posting_url", "category", F.round(score, 9).alias("score"))
    return scored.groupBy("posting_url").agg(F.min_by("category", _most("score", "category")).alias("predicted"))


def fill_categories(mentions: DataFrame) -> DataFrame:
    """(posting_url, n_missing, feed_category, job_category) of each posting with a missing category."""
    categories = materialize(posting_categories(mentions))
    tags = mentions.where("skill <> ''").select("posting_url", "skill").distinct()
    sizes = categories.where("feed_category is not null").groupBy("feed_category").agg(F.count(F.lit(1)).alias("n"))
    usual = sizes.agg(F.min_by("feed_category", _most("n", "feed_category")).alias("usual")).scalar()
    return categories.where("n_missing > 0").join(predict_from_tags(tags, categories), "posting_url", "left").select(
        "posting_url", "n_missing", "feed_category", F.coalesce("feed_category", "predicted", usual).alias("job_category")
    )


def with_filled_categories(mentions: DataFrame, filled: DataFrame) -> DataFrame:
    """All mention rows with all their columns, each missing category replaced by its posting's."""
    found = filled.select("posting_url", F.col("job_category").alias("__filled"))
    joined = mentions.join(found, "posting_url", "left")
    return joined.withColumn("job_category", F.coalesce("job_category", "__filled")).select(mentions.columns)
