"""Jobs over the feed of partner boards: corrected counts, reposted jobs, bundles, families and breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.operators import breaks, bundles, counting, families, page_changes, similar_sets, spelling, tokens
from termtally.sources import tables
from termtally.workspace import materialize, scratch_path

# DuckDB SQL that compares every token with every term.
CORRECTED_SKILL_COUNTS_SQL = r"""
WITH toks AS (
  SELECT upper(replace(t.tok, 'ß', 'ss')) AS tok, m.job_category
  FROM partner_mentions m, unnest(regexp_extract_all(m.skill, '[\p{L}\p{N}_'']+')) AS t(tok)
),
words AS (SELECT tok, count(*) AS n FROM toks WHERE NOT regexp_matches(tok, '^\p{Nd}+$') GROUP BY tok),
vocab AS (SELECT DISTINCT upper(replace(term, 'ß', 'ss')) AS skill FROM skill_terms),
terms AS (SELECT tok AS term, n AS term_n FROM words WHERE tok IN (SELECT skill FROM vocab)),
misspelt AS (
  SELECT tok, arg_min(term, (-term_n, term)) AS meant
  FROM words, terms
  WHERE length(tok) >= 5 AND term_n >= 10 * n AND damerau_levenshtein(tok, term) = 1
    AND (tok NOT IN (SELECT skill FROM vocab) OR levenshtein(tok, term) = 2)
  GROUP BY tok
)
SELECT job_category, coalesce(meant, tok) AS skill, count(*)::BIGINT AS amount, count(meant)::BIGINT AS n_corrected
FROM toks LEFT JOIN misspelt USING (tok)
WHERE coalesce(meant, tok) IN (SELECT term FROM terms)
GROUP BY ALL
"""

PARTNER_TERMS_SQL = r"""
SELECT * FROM (
  SELECT upper(replace(t.tok, 'ß', 'ss')) AS skill, m.job_category, m.posting_url, m.scraped_at
  FROM partner_mentions m, unnest(regexp_extract_all(m.skill, '[\p{L}\p{N}_'']+')) AS t(tok)
) WHERE skill IN (SELECT upper(replace(term, 'ß', 'ss')) FROM skill_terms) AND NOT regexp_matches(skill, '^\p{Nd}+$')
"""

REPOSTED_JOBS_SQL = f"""
WITH RECURSIVE p AS (
  SELECT posting_url, list_sort(list(DISTINCT skill)) AS terms, lower(regexp_extract(posting_url, '^[^:/?#]+://([^/?#:]*)', 1)) AS board
  FROM ({PARTNER_TERMS_SQL}) t GROUP BY posting_url HAVING count(DISTINCT skill) >= 5
),
match AS (
  SELECT a.posting_url AS a, b.posting_url AS b FROM p a JOIN p b ON a.board <> b.board
    AND 5 * len(list_intersect(a.terms, b.terms)) >= 4 * len(list_distinct(a.terms || b.terms))
),
reach AS (SELECT a, b FROM match UNION SELECT r.a, m.b FROM reach r JOIN match m ON r.b = m.a),
job AS (SELECT a AS posting_url, least(a, min(b)) AS job_id FROM reach GROUP BY a)
SELECT posting_url, job_id, count(*) OVER (PARTITION BY job_id)::BIGINT AS n_postings,
  (SELECT count(DISTINCT q.board) FROM p q JOIN job k USING (posting_url) WHERE k.job_id = job.job_id)::BIGINT AS n_boards
FROM job
"""

TIME_TO_CLOSE_SQL = f"""
WITH o AS (SELECT url, min(checked_at) AS opened, max(checked_at) AS seen FROM page_checks WHERE http_status = 200 GROUP BY url),
c AS (SELECT url, min(checked_at) AS closed FROM page_checks JOIN o USING (url) WHERE http_status = 404 AND checked_at > opened GROUP BY url),
p AS (
  SELECT DISTINCT skill, url, closed IS NOT NULL AS gone, (epoch_us(coalesce(closed, seen)) - epoch_us(opened)) // 86400000000 AS days
  FROM o LEFT JOIN c USING (url) JOIN ({PARTNER_TERMS_SQL}) t ON t.posting_url = o.url
),
e AS (
  SELECT skill, days, sum(count(*)) OVER (PARTITION BY skill ORDER BY days DESC) AS r, count(*) FILTER (WHERE gone) AS c
  FROM p GROUP BY skill, days
),
s AS (SELECT *, product(1 - c / r) OVER (PARTITION BY skill ORDER BY days) AS still FROM e)
SELECT skill, (SELECT count(*) FROM p WHERE p.skill = s.skill)::BIGINT AS n_postings, sum(c)::BIGINT AS n_closed,
  coalesce(arg_max(still, days) FILTER (WHERE days <= 30), 1) AS open_30,
  (min(days) FILTER (WHERE still <= 0.5 + 1e-9))::INTEGER AS median_days
FROM s GROUP BY skill
"""


def correct_skill_counts_job(mentions: DataFrame, terms: DataFrame, misspelt_path: str) -> DataFrame:
    """Count skills with misspelt words under the skill they mean.

    Writes the list of misspelt words, (word, skill), to ``misspelt_path``.  Mention texts are
    read once; everything after works on the counts of distinct tokens.
    """
    counts = materialize(counting.count_terms(tokens.tokenize_mentions(mentions)))
    words = counts.groupBy("skill").sum("amount").withColumnRenamed("sum(amount)", "amount")
    spelling.misspelt_words(words, terms).write.parquet(misspelt_path)
    return spelling.count_corrected(counts, mentions.sparkSession.read.parquet(misspelt_path), terms)


def corrected_skill_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skill counts per category of the partner feed, typing errors corrected."""
    return correct_skill_counts_job(
        tables.partner_mentions(spark, tables_dir), tables.skill_terms(spark, tables_dir), scratch_path(spark, "misspelt-words")
    )


def partner_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(job_category, posting_url, scraped_at, skill): each kept term occurrence of the partner feed."""
    return tokens.matched_mentions(
        tables.partner_mentions(spark, tables_dir), tables.skill_terms(spark, tables_dir), keep=("job_category", "posting_url", "scraped_at")
    )


def reposted_jobs(spark: SparkSession, tables_dir: str, min_terms: int = 5, min_share: float = 0.8) -> DataFrame:
    """Postings of jobs that are posted on several boards, by the terms they ask for."""
    host = F.lower(F.regexp_extract("key", r"^[^:/?#]+://([^/?#:]*)", 1))
    return similar_sets.reposted(partner_terms(spark, tables_dir), "posting_url", host, "skill", min_terms, min_share)


def skill_bundles(spark: SparkSession, tables_dir: str, min_share: float = 0.02, min_postings: int = 2) -> DataFrame:
    """The sets of skills that many postings of a category ask for together."""
    found = bundles.item_bundles(partner_terms(spark, tables_dir), "job_category", "posting_url", "skill", min_share, min_postings)
    return found.select("job_category", F.col("items").alias("skills"), F.col("n").alias("n_postings"), F.col("share").alias("posting_share"))


def demand_breaks(spark: SparkSession, tables_dir: str, min_weeks: int = 4, break_cost: float = 10.0) -> DataFrame:
    """The weeks in which demand for a skill jumps or drops to a new lasting level."""
    weekly = materialize(counting.count_terms_weekly(partner_terms(spark, tables_dir)))
    return breaks.level_breaks(weekly, min_weeks, break_cost)


def skill_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Families of skills that postings ask for together, whatever their names look like."""
    terms = materialize(partner_terms(spark, tables_dir).select("posting_url", "skill").distinct())
    return families.item_families(terms, "posting_url", "skill").withColumnRenamed("n_items", "n_skills")


def refetch_plan(spark: SparkSession, tables_dir: str, share: float = 0.05) -> DataFrame:
    """The postings to fetch again first, a twentieth of all, so that most of the fetches find a change."""
    return page_changes.refetch_plan(tables.page_checks(spark, tables_dir), share)


def time_to_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long openings that ask for a skill stay open."""
    terms = partner_terms(spark, tables_dir).select(F.col("posting_url").alias("url"), "skill").distinct()
    opened = page_changes.open_times(tables.page_checks(spark, tables_dir))
    return page_changes.survival(terms.join(opened, "url"), "skill", 30)
