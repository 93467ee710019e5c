"""Aggregations over matched tokens and mention rows.

Every count here is a hash aggregate with a map-side partial step, so a very
frequent term or category is combined before the shuffle and cannot overload one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtally.operators.joins import join_null_safe


def count_terms(matched: DataFrame) -> DataFrame:
    """(job_category, skill, amount): occurrences per category and term; no zero rows."""
    return matched.groupBy("job_category", "skill").agg(F.count(F.lit(1)).alias("amount"))


def week_start(ts: str = "scraped_at"):
    """The UTC date of the Monday of the week holding ``ts``, whatever the session time zone."""
    days = F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int")
    # 1970-01-01 was a Thursday, three days after a Monday.
    return F.date_from_unix_date(days - F.pmod(days + 3, F.lit(7)))


def count_terms_weekly(matched: DataFrame, ts: str = "scraped_at") -> DataFrame:
    """(week_start, job_category, skill, amount): occurrences per week of ``ts``."""
    return (
        matched.withColumn("week_start", week_start(ts))
        .groupBy("week_start", "job_category", "skill")
        .agg(F.count(F.lit(1)).alias("amount"))
    )


def skill_trends(matched: DataFrame, last_week: Column, weeks: int = 4, ts: str = "scraped_at") -> DataFrame:
    """Per category and term: amounts and shares of the latest ``weeks`` weeks and of those before.

    The recent period ends with the week that starts on ``last_week``.  ``growth`` is the
    recent share divided by the earlier one, null where either period has nothing to compare.
    """
    age = F.date_diff(last_week, week_start(ts))
    counts = matched.where(age < 14 * weeks).groupBy("job_category", "skill").agg(
        F.count_if(age < 7 * weeks).alias("recent"), F.count_if(age >= 7 * weeks).alias("earlier")
    )
    category = Window.partitionBy("job_category")
    shares = counts.select(
        "*",
        *[F.try_divide(F.col(c).cast("double"), F.sum(c).over(category)).alias(f"{c}_share") for c in ("recent", "earlier")],
    )
    return shares.withColumn("growth", F.try_divide("recent_share", "earlier_share"))


def category_totals(counts: DataFrame) -> DataFrame:
    """Per category: total occurrences, number of terms, and the top term and its amount."""
    top = F.struct(-F.col("amount"), F.col("skill"))
    return counts.groupBy("job_category").agg(
        F.sum("amount").alias("total"),
        F.count(F.lit(1)).alias("n_terms"),
        F.min_by("skill", top).alias("top_skill"),
        F.min_by("amount", top).alias("top_amount"),
    )


def skill_category_spread(counts: DataFrame) -> DataFrame:
    """Per term: total over categories, number of categories, and where it is largest.

    Ties for the largest amount go to the smallest category, with null last.
    """
    top = F.struct(-F.col("amount"), F.col("job_category").isNull(), F.col("job_category"))
    return counts.groupBy("skill").agg(
        F.sum("amount").alias("total"),
        F.count(F.lit(1)).cast("int").alias("n_categories"),
        F.min_by("job_category", top).alias("top_category"),
        F.min_by("amount", top).alias("top_amount"),
    )


def posting_terms(matched: DataFrame) -> DataFrame:
    """(job_category, posting_url, skill): the distinct kept terms of each posting."""
    return matched.select("job_category", "posting_url", "skill").distinct()


def category_postings(mentions: DataFrame) -> DataFrame:
    """(job_category, n_category_postings): distinct postings per category, whatever their text."""
    return (
        mentions.select("job_category", "posting_url")
        .distinct()
        .groupBy("job_category")
        .agg(F.count(F.lit(1)).alias("n_category_postings"))
    )


def skill_posting_frequency(matched: DataFrame, mentions: DataFrame) -> DataFrame:
    """Per category and term: distinct postings with the term, and their share of the category."""
    per_term = (
        posting_terms(matched)
        .groupBy("job_category", "skill")
        .agg(F.count(F.lit(1)).alias("n_postings"))
    )
    joined = join_null_safe(per_term, category_postings(mentions), ["job_category"], "left")
    return joined.select(
        "job_category",
        "skill",
        "n_postings",
        "n_category_postings",
        (F.col("n_postings").cast("double") / F.col("n_category_postings").cast("double")).alias(
            "posting_share"
        ),
    )


def skill_pairs(matched: DataFrame) -> DataFrame:
    """(job_category, skill_a, skill_b, n_postings): postings asking for both terms.

    Pairs are formed only inside one posting's distinct kept terms, so a posting
    contributes at most (vocabulary size)^2 / 2 pairs however many rows it has.
    Postings are dealt out in ranges of categories: a task has few categories, meets the
    same pairs again and again, and adds them up before they are shuffled.  A large category
    is divided between tasks by URL.
    """
    terms = posting_terms(matched).where(F.col("posting_url").isNotNull())
    by_category = terms.repartitionByRange("job_category", "posting_url")
    postings = by_category.groupBy("job_category", "posting_url").agg(F.collect_list("skill").alias("skills"))
    return (
        postings.select("job_category", "skills", F.explode("skills").alias("skill_a"))
        .select("job_category", "skill_a", F.explode("skills").alias("skill_b"))
        .where("skill_a < skill_b")
        .groupBy("job_category", "skill_a", "skill_b")
        .agg(F.count(F.lit(1)).alias("n_postings"))
    )


def tags_per_posting(mentions: DataFrame) -> DataFrame:
    """(job_category, posting_url, n_tags): rows with a non-empty text per posting."""
    with_text = mentions.where(F.col("skill").isNotNull() & (F.col("skill") != ""))
    return with_text.groupBy("job_category", "posting_url").agg(F.count(F.lit(1)).alias("n_tags"))


def skills_per_posting_stats(mentions: DataFrame) -> DataFrame:
    """Per category: postings, tag rows, average and largest tag rows per posting."""
    return (
        tags_per_posting(mentions)
        .groupBy("job_category")
        .agg(
            F.count(F.lit(1)).alias("n_postings"),
            F.sum("n_tags").alias("n_rows"),
            F.max("n_tags").alias("max_tags"),
        )
        .select(
            "job_category",
            "n_postings",
            "n_rows",
            (F.col("n_rows").cast("double") / F.col("n_postings").cast("double")).alias("avg_tags"),
            "max_tags",
        )
    )


def mention_total(mentions: DataFrame) -> DataFrame:
    """(n, n_with_text): records, and records whose text is neither null nor empty."""
    has_text = F.col("skill").isNotNull() & (F.col("skill") != "")
    return mentions.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(has_text, F.lit(1))).alias("n_with_text"),
    )


def distinct_rows(df: DataFrame, copies: str = "n_copies") -> DataFrame:
    """One row per distinct combination of all columns, with the number of copies."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies))
