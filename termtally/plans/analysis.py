"""Counting vocabulary terms in the mention feed, and the reports built on the counts.

The core measure: tokenize each mention text, upper-case the tokens, keep those equal
to a vocabulary term (never all-digit ones), and count occurrences per job category
and term.  Everything else here ranks, folds or profiles those counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.operators import counting, coverage, phrases, ranking, tokens
from termtally.sources import tables

TOP_K = ranking.TOP_K

# DuckDB SQL stating the counting rules; DuckDB upper-cases 'ß' to 'ẞ' where Spark
# gives 'SS', so the statement folds it first.
TERM_COUNTS_SQL = r"""
WITH toks AS (
  SELECT upper(replace(t.tok, 'ß', 'ss')) AS skill, m.job_category
  FROM skill_mentions m, unnest(regexp_extract_all(m.skill, '[\p{L}\p{N}_'']+')) AS t(tok)
),
vocab AS (SELECT DISTINCT upper(replace(term, 'ß', 'ss')) AS skill FROM skill_terms)
SELECT job_category, skill, count(*)::BIGINT AS amount
FROM toks
WHERE skill IN (SELECT skill FROM vocab) AND NOT regexp_matches(skill, '^\p{Nd}+$')
GROUP BY job_category, skill
"""

TOP_TERMS_BY_CATEGORY_SQL = f"""
SELECT job_category, skill, amount, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY job_category ORDER BY amount DESC, skill) AS INTEGER) AS rank
  FROM ({TERM_COUNTS_SQL}) c
) WHERE rank <= {TOP_K}
"""

SORTED_COUNTS_SQL = f"""
SELECT job_category, skill, amount,
  CAST(row_number() OVER (ORDER BY amount DESC, job_category ASC NULLS LAST, skill) AS INTEGER) AS position
FROM ({TERM_COUNTS_SQL}) c
"""

TERM_SHARE_SQL = f"""
SELECT job_category, skill, amount, rank,
  CAST(floor(amount::DOUBLE / sum(amount) OVER (PARTITION BY job_category) * 100 + 0.5) AS INTEGER) AS pct,
  CAST(floor(amount::DOUBLE / sum(amount) OVER (PARTITION BY job_category) * 100 + 0.5) AS INTEGER)::VARCHAR || '%' AS pct_label
FROM ({TOP_TERMS_BY_CATEGORY_SQL}) t
"""

TOP_TERMS_BACKEND_SQL = f"""
SELECT * FROM ({TOP_TERMS_BY_CATEGORY_SQL}) t WHERE job_category = 'backend'
"""

CATEGORY_TOTALS_SQL = f"""
SELECT job_category, sum(amount)::BIGINT AS total, count(*)::BIGINT AS n_terms,
  arg_min(skill, (-amount, skill)) AS top_skill, max(amount)::BIGINT AS top_amount
FROM ({TERM_COUNTS_SQL}) c GROUP BY job_category
"""

SKILL_CATEGORY_SPREAD_SQL = f"""
SELECT skill, sum(amount)::BIGINT AS total, count(*)::INTEGER AS n_categories,
  arg_min_null(job_category, (-amount, job_category IS NULL, coalesce(job_category, ''))) AS top_category,
  max(amount)::BIGINT AS top_amount
FROM ({TERM_COUNTS_SQL}) c GROUP BY skill
"""

MATCHED_WITH_POSTING_SQL = r"""
WITH toks AS (
  SELECT upper(replace(t.tok, 'ß', 'ss')) AS skill, m.job_category, m.posting_url, m.scraped_at
  FROM skill_mentions m, unnest(regexp_extract_all(m.skill, '[\p{L}\p{N}_'']+')) AS t(tok)
),
vocab AS (SELECT DISTINCT upper(replace(term, 'ß', 'ss')) AS skill FROM skill_terms)
SELECT * FROM toks
WHERE skill IN (SELECT skill FROM vocab) AND NOT regexp_matches(skill, '^\p{Nd}+$')
"""

WEEKLY_TERM_COUNTS_SQL = f"""
SELECT CAST(date_trunc('week', timezone('UTC', scraped_at)) AS DATE) AS week_start,
  job_category, skill, count(*)::BIGINT AS amount
FROM ({MATCHED_WITH_POSTING_SQL}) m GROUP BY ALL
"""

SKILL_TRENDS_SQL = f"""
WITH last AS (SELECT CAST(date_trunc('week', timezone('UTC', max(scraped_at))) AS DATE) AS week FROM skill_mentions),
c AS (
  SELECT job_category, skill,
    coalesce(sum(amount) FILTER (WHERE week_start > week - 28), 0)::BIGINT AS recent,
    coalesce(sum(amount) FILTER (WHERE week_start <= week - 28), 0)::BIGINT AS earlier
  FROM ({WEEKLY_TERM_COUNTS_SQL}) w, last WHERE week_start > week - 56 GROUP BY job_category, skill
), s AS (
  SELECT *, recent::DOUBLE / nullif(sum(recent) OVER (PARTITION BY job_category), 0) AS recent_share,
    earlier::DOUBLE / nullif(sum(earlier) OVER (PARTITION BY job_category), 0) AS earlier_share
  FROM c
)
SELECT *, recent_share / nullif(earlier_share, 0) AS growth FROM s
"""

SKILL_POSTING_FREQUENCY_SQL = f"""
WITH per AS (
  SELECT job_category, skill, count(DISTINCT posting_url)::BIGINT AS n_postings
  FROM ({MATCHED_WITH_POSTING_SQL}) m GROUP BY job_category, skill
), cat AS (
  SELECT job_category, count(DISTINCT posting_url)::BIGINT AS n_category_postings
  FROM skill_mentions GROUP BY job_category
)
SELECT per.job_category, skill, n_postings, n_category_postings,
  n_postings::DOUBLE / n_category_postings AS posting_share
FROM per JOIN cat ON per.job_category IS NOT DISTINCT FROM cat.job_category
"""

SKILL_PAIRS_SQL = f"""
WITH pt AS (SELECT DISTINCT job_category, posting_url, skill FROM ({MATCHED_WITH_POSTING_SQL}) m)
SELECT a.job_category, a.skill AS skill_a, b.skill AS skill_b, count(*)::BIGINT AS n_postings
FROM pt a JOIN pt b ON a.job_category IS NOT DISTINCT FROM b.job_category
  AND a.posting_url = b.posting_url AND a.skill < b.skill
GROUP BY ALL
"""


def _mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.skill_mentions(spark, tables_dir)


def _terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.skill_terms(spark, tables_dir)


def count_mention_terms(mentions: DataFrame, terms: DataFrame) -> DataFrame:
    """(job_category, skill, amount) of a mention feed against a vocabulary."""
    return counting.count_terms(tokens.matched_mentions(tokens.as_mentions(mentions), terms))


def tokenize_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per upper-cased token occurrence of every mention text."""
    return tokens.tokenize_mentions(_mentions(spark, tables_dir))


def match_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token occurrences that are vocabulary terms, all-digit tokens dropped."""
    return tokens.matched_mentions(_mentions(spark, tables_dir), _terms(spark, tables_dir))


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each vocabulary term per job category: the measure behind every chart."""
    return count_mention_terms(
        _mentions(spark, tables_dir).select("skill", "job_category"), _terms(spark, tables_dir)
    )


def sorted_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All counts with their place in the order amount desc, category (nulls last), skill."""
    order = [F.col("amount").desc(), F.col("job_category").asc_nulls_last(), F.col("skill").asc()]
    placed = ranking.with_global_position(term_counts(spark, tables_dir), order, "position")
    return placed.select("job_category", "skill", "amount", F.col("position").cast("int"))


def top_terms_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 40 most frequent vocabulary terms of every job category, ranked."""
    return ranking.top_terms_by_category(term_counts(spark, tables_dir))


def top_terms_one_category(spark: SparkSession, tables_dir: str, category: str = "backend") -> DataFrame:
    """The 40 most frequent terms of one requested category, compared case-sensitively."""
    return ranking.top_terms_one_category(term_counts(spark, tables_dir), category)


def term_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shown term's whole percentage of its category's shown total, with a label."""
    return ranking.with_share(top_terms_by_category(spark, tables_dir))


def chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's ranked top terms folded into aligned label and value arrays."""
    return ranking.chart_arrays(
        top_terms_by_category(spark, tables_dir), ["rank"], {"labels": "skill", "data": "amount"}
    )


def category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: matched occurrences, distinct terms, and the most frequent term."""
    return counting.category_totals(term_counts(spark, tables_dir))


def skill_category_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term: how widely it is demanded across categories, and where most."""
    return counting.skill_category_spread(term_counts(spark, tables_dir))


def _matched_with_posting(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokens.matched_mentions(
        _mentions(spark, tables_dir),
        _terms(spark, tables_dir),
        keep=("job_category", "posting_url", "scraped_at"),
    )


def weekly_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term occurrences per category and UTC calendar week (Monday) of scraping."""
    return counting.count_terms_weekly(_matched_with_posting(spark, tables_dir))


def skill_posting_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct postings per category and term, and their share of the category's postings."""
    return counting.skill_posting_frequency(
        _matched_with_posting(spark, tables_dir), _mentions(spark, tables_dir)
    )


def skill_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings per category asking for two vocabulary terms together."""
    return counting.skill_pairs(_matched_with_posting(spark, tables_dir))


def skill_trends(spark: SparkSession, tables_dir: str, weeks: int = 4) -> DataFrame:
    """Skills that gain or lose share in a category: the latest weeks against as many before."""
    last_week = _mentions(spark, tables_dir).agg(F.max(counting.week_start()).alias("week")).scalar()
    return counting.skill_trends(_matched_with_posting(spark, tables_dir), last_week, weeks)


def whole_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per category of every vocabulary term, also of those made of several tokens."""
    return phrases.count_phrases(_mentions(spark, tables_dir), _terms(spark, tables_dir))


def skill_coverage_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, the order of skills in which each next one opens the most further postings."""
    return coverage.coverage_plan(counting.posting_terms(_matched_with_posting(spark, tables_dir)))
