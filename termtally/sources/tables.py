"""Read the project's stored tables from a folder of Parquet files, one file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def skill_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "skill_mentions")


def skill_terms(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "skill_terms")


def crawl_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "crawl_pages")


def job_boards(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "job_boards")


def job_categories(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "job_categories")


def count_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "count_files")


def serving_skills(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "serving_skills")


def partner_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "partner_mentions")


def page_checks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "page_checks")


def restyled_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "restyled_pages")
