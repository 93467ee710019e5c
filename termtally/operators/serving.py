"""Checking, de-duplicating and numbering count rows for the serving table.

The serving table keeps every load: a changed amount adds a second row for the same
category and skill, and nothing is deleted.  Loading is insert-if-absent on all three
of (job_category, skill, amount), so repeating a load changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.operators import ranking

COUNTS_FOLDER = "store/skill_counts/"
MAX_CATEGORY_CHARS = 10
MAX_SKILL_CHARS = 40
INT_MIN, INT_MAX = -(2**31), 2**31 - 1
TRIPLE = ["job_category", "skill", "amount"]


def exact_folder_rows(rows: DataFrame, folder: str = COUNTS_FOLDER, path_col: str = "file_path") -> DataFrame:
    """Rows whose file lies directly in ``folder`` and whose name ends in 'csv'.

    Sibling folders sharing the prefix (such as '<folder>_prev/') and files such as
    '*.csv.tmp' are skipped.
    """
    prefix = folder if folder.endswith("/") else folder + "/"
    rest = F.expr(f"substring({path_col}, {len(prefix) + 1})")
    return rows.where(
        F.col(path_col).startswith(prefix) & ~rest.contains("/") & F.col(path_col).endswith("csv")
    )


def check_serving(
    rows: DataFrame, max_category: int = MAX_CATEGORY_CHARS, max_skill: int = MAX_SKILL_CHARS
) -> DataFrame:
    """Add ``reason``: null for a row the serving table accepts, else the first failing check."""
    reason = (
        F.when(F.col("job_category").isNull(), F.lit("null_category"))
        .when(F.col("skill").isNull(), F.lit("null_skill"))
        .when(F.col("amount").isNull(), F.lit("null_amount"))
        .when(F.char_length("job_category") > max_category, F.lit("category_too_long"))
        .when(F.char_length("skill") > max_skill, F.lit("skill_too_long"))
        .when(
            (F.col("amount") < F.lit(INT_MIN)) | (F.col("amount") > F.lit(INT_MAX)),
            F.lit("amount_out_of_range"),
        )
    )
    return rows.withColumn("reason", reason)


def valid_rows(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull()).drop("reason")


def rejected_rows(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull())


def new_triples(valid: DataFrame, existing: DataFrame) -> DataFrame:
    """Distinct valid (job_category, skill, amount) triples the serving table does not hold."""
    incoming = valid.select(
        "job_category", "skill", F.col("amount").cast("int").alias("amount")
    ).distinct()
    stored = existing.select(*TRIPLE)
    return incoming.join(stored, TRIPLE, "left_anti")


def assign_ids(rows: DataFrame, start: int) -> DataFrame:
    """Give each row an id from ``start + 1`` to ``start + n``, consecutively and without gaps."""
    placed = ranking.with_global_position(rows, [F.col(c).asc() for c in rows.columns], "__position")
    return placed.select(
        (F.col("__position") + F.lit(start)).cast("long").alias("id"), *rows.columns
    )


def latest_amounts(serving: DataFrame) -> DataFrame:
    """Per (job_category, skill): the amount of the row with the largest id, rows and amounts."""
    return serving.groupBy("job_category", "skill").agg(
        F.max_by("amount", "id").alias("amount"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("amount").alias("n_amounts"),
    )


def repeated_triples(serving: DataFrame) -> DataFrame:
    """Triples stored in more than one row, with the count and the id range."""
    return (
        serving.groupBy(*TRIPLE)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("id").alias("min_id"), F.max("id").alias("max_id"))
        .where(F.col("n_rows") > 1)
    )


def category_list(serving: DataFrame) -> DataFrame:
    """Categories a chart can be requested for, with serving rows and distinct skills."""
    return serving.groupBy("job_category").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("skill").alias("n_skills")
    )


def current_amounts(valid: DataFrame) -> DataFrame:
    """Per (job_category, skill) of the current run: the largest valid amount."""
    return valid.groupBy("job_category", "skill").agg(F.max("amount").alias("new_amount"))


def count_run_diff(current: DataFrame, latest: DataFrame) -> DataFrame:
    """Which skills are new, gone, changed or unchanged between the served and current counts."""
    old = latest.select("job_category", "skill", F.col("amount").alias("old_amount"))
    joined = old.join(current, ["job_category", "skill"], "full_outer")
    status = (
        F.when(F.col("old_amount").isNull(), F.lit("new"))
        .when(F.col("new_amount").isNull(), F.lit("gone"))
        .when(F.col("old_amount") == F.col("new_amount"), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return joined.select(
        "job_category",
        "skill",
        F.col("old_amount").cast("int").alias("old_amount"),
        F.col("new_amount").cast("long").alias("new_amount"),
        (F.col("new_amount") - F.col("old_amount")).cast("long").alias("change"),
        status.alias("status"),
    )


def rank_change(current: DataFrame, latest: DataFrame, k: int = ranking.TOP_K) -> DataFrame:
    """Rank movement between served and current counts, for pairs in either top ``k``."""
    old = ranking.rank_within(
        latest.select("job_category", "skill", "amount"), ["job_category"], ranking.count_order(), None, "old_rank"
    ).select("job_category", "skill", "old_rank")
    new = ranking.rank_within(
        current.select("job_category", "skill", F.col("new_amount").alias("amount")),
        ["job_category"],
        ranking.count_order(),
        None,
        "new_rank",
    ).select("job_category", "skill", "new_rank")
    joined = old.join(new, ["job_category", "skill"], "full_outer")
    return joined.where((F.col("old_rank") <= k) | (F.col("new_rank") <= k)).select(
        "job_category",
        "skill",
        F.col("old_rank").cast("int"),
        F.col("new_rank").cast("int"),
        (F.col("old_rank") - F.col("new_rank")).cast("int").alias("rank_delta"),
    )


def chart_report(serving: DataFrame, k: int = ranking.TOP_K) -> DataFrame:
    """Per category: its ``k`` largest rows as aligned label, amount and percentage arrays.

    Rows are ordered by amount descending, skill ascending, id ascending; repeated
    skill rows are separate bars.  Percentages are of the shown total.
    """
    order = [F.col("amount").desc(), F.col("skill").asc(), F.col("id").asc()]
    top = ranking.rank_within(serving, ["job_category"], order, k)
    shared = ranking.with_share(top.withColumn("amount", F.col("amount").cast("long")))
    return ranking.chart_arrays(
        shared, ["rank"], {"labels": "skill", "data": "amount", "pct": "pct"}
    )


