"""Checks and reports over count files and the serving table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termtally.operators import serving as ops
from termtally.sources import serving_store, tables

_SCANNED = """
SELECT * FROM count_files
WHERE starts_with(file_path, 'store/skill_counts/')
  AND position('/' IN substr(file_path, 20)) = 0 AND ends_with(file_path, 'csv')
"""

COUNT_PARTS_SCAN_SQL = _SCANNED

SERVING_CONSTRAINTS_SQL = f"""
SELECT job_category, skill, amount, file_path,
  CASE WHEN job_category IS NULL THEN 'null_category'
       WHEN skill IS NULL THEN 'null_skill'
       WHEN amount IS NULL THEN 'null_amount'
       WHEN length(job_category) > 10 THEN 'category_too_long'
       WHEN length(skill) > 40 THEN 'skill_too_long'
       WHEN amount < -2147483648 OR amount > 2147483647 THEN 'amount_out_of_range'
  END AS reason
FROM ({_SCANNED}) s
"""

REJECTED_COUNT_ROWS_SQL = f"SELECT * FROM ({SERVING_CONSTRAINTS_SQL}) c WHERE reason IS NOT NULL"

_VALID = f"SELECT job_category, skill, amount FROM ({SERVING_CONSTRAINTS_SQL}) c WHERE reason IS NULL"

INSERT_IF_ABSENT_SQL = f"""
SELECT DISTINCT job_category, skill, amount::INTEGER AS amount FROM ({_VALID}) v
WHERE NOT EXISTS (
  SELECT 1 FROM serving_skills s
  WHERE s.job_category = v.job_category AND s.skill = v.skill AND s.amount = v.amount)
"""

SERVING_LATEST_AMOUNT_SQL = """
SELECT job_category, skill, arg_max(amount, id) AS amount, count(*)::BIGINT AS n_rows,
  count(DISTINCT amount)::BIGINT AS n_amounts
FROM serving_skills GROUP BY job_category, skill
"""

SERVING_DUPLICATES_SQL = """
SELECT job_category, skill, amount, count(*)::BIGINT AS n_rows, min(id) AS min_id, max(id) AS max_id
FROM serving_skills GROUP BY ALL HAVING count(*) > 1
"""

CATEGORY_LIST_SQL = """
SELECT job_category, count(*)::BIGINT AS n_rows, count(DISTINCT skill)::BIGINT AS n_skills
FROM serving_skills GROUP BY job_category
"""

_CURRENT = f"SELECT job_category, skill, max(amount)::BIGINT AS new_amount FROM ({_VALID}) v GROUP BY ALL"

COUNT_RUN_DIFF_SQL = f"""
WITH old AS (SELECT job_category, skill, amount AS old_amount FROM ({SERVING_LATEST_AMOUNT_SQL}) l),
cur AS ({_CURRENT})
SELECT coalesce(old.job_category, cur.job_category) AS job_category, coalesce(old.skill, cur.skill) AS skill,
  old_amount::INTEGER AS old_amount, new_amount,
  (new_amount - old_amount)::BIGINT AS change,
  CASE WHEN old_amount IS NULL THEN 'new' WHEN new_amount IS NULL THEN 'gone'
       WHEN old_amount = new_amount THEN 'same' ELSE 'changed' END AS status
FROM old FULL OUTER JOIN cur ON old.job_category = cur.job_category AND old.skill = cur.skill
"""

RANK_CHANGE_SQL = f"""
WITH old AS (
  SELECT job_category, skill, row_number() OVER (PARTITION BY job_category ORDER BY amount DESC, skill) AS old_rank
  FROM ({SERVING_LATEST_AMOUNT_SQL}) l),
cur AS (
  SELECT job_category, skill, row_number() OVER (PARTITION BY job_category ORDER BY new_amount DESC, skill) AS new_rank
  FROM ({_CURRENT}) c)
SELECT coalesce(old.job_category, cur.job_category) AS job_category, coalesce(old.skill, cur.skill) AS skill,
  old_rank::INTEGER AS old_rank, new_rank::INTEGER AS new_rank, (old_rank - new_rank)::INTEGER AS rank_delta
FROM old FULL OUTER JOIN cur ON old.job_category = cur.job_category AND old.skill = cur.skill
WHERE old_rank <= 40 OR new_rank <= 40
"""

CHART_REPORT_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY job_category ORDER BY amount DESC, skill, id) AS rank
  FROM serving_skills
), t AS (
  SELECT *, CAST(floor(amount::DOUBLE / sum(amount) OVER (PARTITION BY job_category) * 100 + 0.5) AS INTEGER) AS pct
  FROM r WHERE rank <= 40
)
SELECT job_category, list(skill ORDER BY rank) AS labels, list(amount::BIGINT ORDER BY rank) AS data,
  list(pct ORDER BY rank) AS pct
FROM t GROUP BY job_category
"""


def _checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.check_serving(count_parts_scan(spark, tables_dir))


def _serving(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving_store.conform(tables.serving_skills(spark, tables_dir))


def count_parts_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the count files lying directly in the counts folder whose names end in csv."""
    return ops.exact_folder_rows(tables.count_files(spark, tables_dir))


def serving_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scanned count row with the first serving-table check it fails, or null."""
    return _checked(spark, tables_dir)


def insert_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid incoming triples the serving table does not yet hold, each once."""
    return ops.new_triples(ops.valid_rows(_checked(spark, tables_dir)), _serving(spark, tables_dir))


def surrogate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The new triples, numbered consecutively above the largest stored id."""
    serving = _serving(spark, tables_dir)
    return ops.assign_ids(insert_if_absent(spark, tables_dir), serving_store.max_id(serving))


def serving_latest_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recently loaded amount of every category and skill."""
    return ops.latest_amounts(_serving(spark, tables_dir))


def serving_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triples stored more than once, for auditing repeated loads."""
    return ops.repeated_triples(_serving(spark, tables_dir))


def category_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories a chart can be requested for, as stored in the serving table."""
    return ops.category_list(_serving(spark, tables_dir))


def chart_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart data of every served category: its 40 largest rows and their shares."""
    return ops.chart_report(_serving(spark, tables_dir))


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.current_amounts(ops.valid_rows(_checked(spark, tables_dir)))


def count_run_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skills new, gone, changed or unchanged between served counts and the current run."""
    return ops.count_run_diff(_current(spark, tables_dir), ops.latest_amounts(_serving(spark, tables_dir)))


def rank_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each category's top skills moved between served counts and the current run."""
    return ops.rank_change(_current(spark, tables_dir), ops.latest_amounts(_serving(spark, tables_dir)))
