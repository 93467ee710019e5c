"""Profiles of the exported mention feed: totals, repeated rows and tags per posting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termtally.operators import counting, missing_categories
from termtally.sources import tables
from termtally.workspace import materialize, scratch_path

MENTION_TOTAL_SQL = """
SELECT count(*)::BIGINT AS n, count(*) FILTER (WHERE skill IS NOT NULL AND skill <> '')::BIGINT AS n_with_text
FROM skill_mentions
"""

DISTINCT_MENTION_ROWS_SQL = """
SELECT skill, posting_url, scraped_at, job_category, count(*)::BIGINT AS n_copies
FROM skill_mentions GROUP BY ALL
"""

SKILLS_PER_POSTING_STATS_SQL = """
WITH p AS (
  SELECT job_category, posting_url, count(*) AS n_tags FROM skill_mentions
  WHERE skill IS NOT NULL AND skill <> '' GROUP BY ALL
)
SELECT job_category, count(*)::BIGINT AS n_postings, sum(n_tags)::BIGINT AS n_rows,
  sum(n_tags)::DOUBLE / count(*) AS avg_tags, max(n_tags)::BIGINT AS max_tags
FROM p GROUP BY job_category
"""


def mention_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many mention records the feed holds, and how many carry text."""
    return counting.mention_total(tables.skill_mentions(spark, tables_dir))


def distinct_mention_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed without exact repeated rows, with the number of copies of each."""
    feed = tables.skill_mentions(spark, tables_dir).select(
        "skill", "posting_url", "scraped_at", "job_category"
    )
    return counting.distinct_rows(feed)


def skills_per_posting_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: postings, tag rows, and average and largest tag rows per posting."""
    return counting.skills_per_posting_stats(tables.skill_mentions(spark, tables_dir))


def fill_missing_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A job category for every posting that lacks one in some row; also writes the filled feed."""
    mentions = tables.skill_mentions(spark, tables_dir)
    filled = materialize(missing_categories.fill_categories(mentions))
    missing_categories.with_filled_categories(mentions, filled).write.parquet(scratch_path(spark, "filled-mentions"))
    return filled
