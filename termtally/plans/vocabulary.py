"""Profiles of the vocabulary: which terms can match, which never do, and what is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.functions.text import fold_case, is_digits_only, is_single_token
from termtally.operators import ranking, tokens
from termtally.sources import tables

VOCABULARY_TERMS_SQL = r"""
SELECT DISTINCT upper(replace(term, 'ß', 'ss')) AS term,
  regexp_matches(upper(replace(term, 'ß', 'ss')), '^[\p{L}\p{N}_'']+$')
  AND NOT regexp_matches(upper(replace(term, 'ß', 'ss')), '^\p{Nd}+$') AS can_match
FROM skill_terms
"""

UNMATCHABLE_TERMS_SQL = r"""
SELECT upper(replace(term, 'ß', 'ss')) AS term,
  CASE WHEN upper(replace(term, 'ß', 'ss')) = '' THEN 'empty'
       WHEN regexp_matches(upper(replace(term, 'ß', 'ss')), '^\p{Nd}+$') THEN 'digits_only'
       ELSE 'not_one_token' END AS reason,
  count(*)::BIGINT AS n_lines
FROM skill_terms
WHERE NOT (regexp_matches(upper(replace(term, 'ß', 'ss')), '^[\p{L}\p{N}_'']+$')
           AND NOT regexp_matches(upper(replace(term, 'ß', 'ss')), '^\p{Nd}+$'))
GROUP BY 1, 2
"""

UNMATCHED_VOCABULARY_SQL = rf"""
WITH v AS ({VOCABULARY_TERMS_SQL}),
toks AS (
  SELECT DISTINCT upper(replace(t.tok, 'ß', 'ss')) AS tok
  FROM skill_mentions m, unnest(regexp_extract_all(m.skill, '[\p{{L}}\p{{N}}_'']+')) AS t(tok)
)
SELECT term FROM v WHERE can_match AND term NOT IN (SELECT tok FROM toks)
"""

TOP_UNMATCHED_TOKENS_SQL = r"""
WITH toks AS (
  SELECT upper(replace(t.tok, 'ß', 'ss')) AS token, m.job_category
  FROM skill_mentions m, unnest(regexp_extract_all(m.skill, '[\p{L}\p{N}_'']+')) AS t(tok)
),
vocab AS (SELECT DISTINCT upper(replace(term, 'ß', 'ss')) AS term FROM skill_terms),
c AS (
  SELECT job_category, token, count(*)::BIGINT AS n FROM toks
  WHERE token NOT IN (SELECT term FROM vocab) AND NOT regexp_matches(token, '^\p{Nd}+$')
  GROUP BY ALL
)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY job_category ORDER BY n DESC, token) AS INTEGER) AS rank FROM c
) WHERE rank <= 40
"""


def vocabulary_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct upper-cased terms, and whether a single token could ever equal each."""
    return tokens.vocabulary_terms(tables.skill_terms(spark, tables_dir))


def unmatchable_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms that can never match one token, why, and how many lines list each."""
    lines = tables.skill_terms(spark, tables_dir).select(fold_case("term").alias("term"))
    profiled = lines.groupBy("term").agg(F.count(F.lit(1)).alias("n_lines"))
    reason = (
        F.when(F.col("term") == "", F.lit("empty"))
        .when(is_digits_only("term"), F.lit("digits_only"))
        .otherwise(F.lit("not_one_token"))
    )
    can_match = is_single_token("term") & ~is_digits_only("term")
    return profiled.where(~can_match).select("term", reason.alias("reason"), "n_lines")


def unmatched_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matchable terms that equal no token of any mention: dead or misspelt entries.

    The distinct matched terms are found with a broadcast semi-join against the
    vocabulary, so the token stream itself is never shuffled.
    """
    terms = tables.skill_terms(spark, tables_dir)
    seen = tokens.keep_vocabulary(
        tokens.tokenize_mentions(tables.skill_mentions(spark, tables_dir), keep=()), terms
    ).distinct()
    matchable = tokens.matchable_terms(terms)
    return matchable.join(seen, "skill", "left_anti").select(F.col("skill").alias("term"))


def top_unmatched_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's 40 most frequent tokens that the vocabulary lacks."""
    toks = tokens.tokenize_mentions(tables.skill_mentions(spark, tables_dir))
    missing = tokens.drop_vocabulary(toks, tables.skill_terms(spark, tables_dir))
    counted = missing.groupBy("job_category", F.col("skill").alias("token")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return ranking.rank_within(
        counted, ["job_category"], ranking.count_order("n", "token"), ranking.TOP_K
    ).select("job_category", "token", "n", "rank")
