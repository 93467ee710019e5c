"""Interchange files: the mention feed as CSV, counts as one headerless CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally import schemas
from termtally.operators import counting, ranking, tokens
from termtally.plans import analysis, crawling
from termtally.sources import csv_files, tables
from termtally.workspace import scratch_path



def read_counts_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """(job_category, skill, amount, line): a counts folder read back with 1-based line numbers.

    Multi-line reading keeps each file in one task, so row order within the file is
    the order of the generated ids.
    """
    rows = (
        spark.read.schema(schemas.COUNTS)
        .options(header="false", quote='"', escape='"', multiLine="true", pathGlobFilter="*csv")
        .csv(path)
        .withColumn("__order", F.monotonically_increasing_id())
    )
    placed = ranking.with_global_position(rows, [F.col("__order").asc()], "line")
    return placed.select("job_category", "skill", "amount", F.col("line").cast("int"))


def analyze_counts(mentions: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(job_category, skill, amount) of a mention table (first column text, last category)."""
    return counting.count_terms(tokens.matched_mentions(tokens.as_mentions(mentions), vocabulary))


def analyze_skill_counts_job(
    spark: SparkSession, mentions_csv: str, vocabulary_txt: str, counts_dir: str, single_file: bool = True
) -> str:
    """Count vocabulary terms in a mention CSV and write them as headerless CSV.

    Reads the mentions CSV (header, quoted fields, multi-line records) and the
    vocabulary text file, and replaces ``counts_dir`` with counts sorted by amount
    descending, then category, then skill: one file, or with ``single_file`` off,
    parts written in parallel whose name order is the line order.  Returns ``counts_dir``.
    """
    mentions = csv_files.read_mentions(spark, mentions_csv)
    vocabulary = csv_files.read_vocabulary(spark, vocabulary_txt)
    csv_files.write_counts_file(analyze_counts(mentions, vocabulary), counts_dir, single_file)
    return counts_dir


def mentions_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mention feed written as CSV with a header and read back."""
    path = scratch_path(spark, "mentions-csv")
    feed = tables.skill_mentions(spark, tables_dir).select("skill", "job_category")
    csv_files.write_mentions(feed, path)
    return csv_files.read_mentions(spark, path)


def counts_csv_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term counts written as one headerless CSV file and read back with line numbers."""
    path = scratch_path(spark, "counts-csv")
    csv_files.write_counts_file(analysis.term_counts(spark, tables_dir), path)
    return read_counts_file_lines(spark, path)


def combined_mention_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per category in the bag union of the exported feed and the crawl harvest."""
    feed = tables.skill_mentions(spark, tables_dir).select("skill", "job_category", F.lit(1).alias("from_feed"))
    crawl = crawling.harvest_mentions(spark, tables_dir).select("skill", "job_category", F.lit(0).alias("from_feed"))
    both = feed.unionByName(crawl)
    return both.groupBy("job_category").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("from_feed").cast("long").alias("n_feed"),
        F.sum(1 - F.col("from_feed")).cast("long").alias("n_crawl"),
    )
