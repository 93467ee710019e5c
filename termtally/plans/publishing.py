"""Publishing counts into the serving table, and the end-to-end run from crawl to chart.

Publishing is insert-if-absent on (job_category, skill, amount): rows failing the
table's limits are quarantined with a reason, the remaining distinct triples that the
table lacks are numbered above its largest id and appended.  The new rows are
checkpointed before the append, so they are never recomputed against the table they
were compared with; repeating a load inserts nothing.  Loads must not run concurrently
against one table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.operators import serving as ops
from termtally.plans import crawling, files
from termtally.sources import csv_files, serving_store, tables
from termtally.workspace import materialize, path_exists, scratch_path


@dataclass(frozen=True)
class Limits:
    """The serving table's column limits."""

    max_category: int = ops.MAX_CATEGORY_CHARS
    max_skill: int = ops.MAX_SKILL_CHARS


def quarantine(checked: DataFrame, quarantine_path: str, mode: str = "append") -> None:
    """Write the rejected rows, with their reason, to the quarantine folder.

    In ``append`` mode, rows that the folder already holds are left out, each as often as it
    is held, so publishing the same files again changes nothing.
    """
    rejected = ops.rejected_rows(checked)
    spark = rejected.sparkSession
    if mode == "append" and "file_path" in rejected.columns and path_exists(spark, f"{quarantine_path}/_SUCCESS"):
        rejected = materialize(rejected.exceptAll(spark.read.parquet(quarantine_path).select(rejected.columns)))
    rejected.write.mode(mode).parquet(quarantine_path)


def rejected_count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the stored count rows that the serving table refuses; return them with reason and file."""
    path = scratch_path(spark, "rejected-rows")
    quarantine(ops.check_serving(ops.exact_folder_rows(tables.count_files(spark, tables_dir))), path)
    return spark.read.parquet(path).select("job_category", "skill", "amount", "file_path", "reason")


def publish_counts_job(
    spark: SparkSession,
    incoming: DataFrame,
    serving_path: str,
    quarantine_path: str,
    limits: Limits = Limits(),
    quarantine_mode: str = "append",
) -> DataFrame:
    """Load count rows (job_category, skill, amount, ...) into the serving table at ``serving_path``.

    Returns the rows that were inserted, with their ids.
    """
    checked = ops.check_serving(incoming, limits.max_category, limits.max_skill)
    quarantine(checked, quarantine_path, quarantine_mode)
    existing = serving_store.read_serving(spark, serving_path)
    start = serving_store.max_id(existing)
    inserted = ops.assign_ids(ops.new_triples(ops.valid_rows(checked), existing), start)
    serving_store.append_serving(inserted, serving_path)
    return inserted


def publish_count_files_job(
    spark: SparkSession,
    counts_folder: str,
    serving_path: str,
    quarantine_path: str,
    limits: Limits = Limits(),
) -> DataFrame:
    """Load the csv part files lying directly in ``counts_folder`` into the serving table."""
    incoming = csv_files.read_counts_files(spark, counts_folder)
    return publish_counts_job(spark, incoming, serving_path, quarantine_path, limits)


def publish_latest_only_job(
    spark: SparkSession,
    incoming: DataFrame,
    serving_path: str,
    quarantine_path: str,
    limits: Limits = Limits(),
) -> None:
    """Replace the serving table with the distinct valid triples of ``incoming``, ids from 1."""
    checked = ops.check_serving(incoming, limits.max_category, limits.max_skill)
    quarantine(checked, quarantine_path)
    triples = ops.valid_rows(checked).select(
        "job_category", "skill", F.col("amount").cast("int").alias("amount")
    ).distinct()
    serving_store.overwrite_serving(ops.assign_ids(triples, 0), serving_path)


@dataclass(frozen=True)
class RunFolders:
    """Where one end-to-end run writes: mention feed, counts file and quarantine."""

    mentions_csv: str
    counts_dir: str
    quarantine: str


def crawl_to_chart_job(
    spark: SparkSession,
    state: crawling.CrawlState,
    vocabulary: DataFrame,
    serving_path: str,
    folders: RunFolders,
    limits: Limits = Limits(),
) -> DataFrame:
    """Harvest the crawl, count terms, publish the counts and return every category's chart.

    Stages run in order, each reading what the previous one wrote; an exception in a
    stage stops the run before the next one starts.
    """
    csv_files.write_mentions(state.mentions(), folders.mentions_csv)
    mentions = csv_files.read_mentions(spark, folders.mentions_csv)
    csv_files.write_counts_file(files.analyze_counts(mentions, vocabulary), folders.counts_dir)
    publish_count_files_job(spark, folders.counts_dir, serving_path, folders.quarantine, limits)
    return ops.chart_report(serving_store.read_serving(spark, serving_path))
