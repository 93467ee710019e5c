"""The serving table that charts read, stored as a Parquet folder.

Replacing its contents writes a new folder below ``_replaced``, which readers use once it is
complete.  Until then, and if the write fails, they see the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally import schemas
from termtally.workspace import numbered_folders, path_exists


def _current(spark: SparkSession, path: str) -> str:
    """The folder with the table's present contents."""
    replaced = f"{path.rstrip('/')}/_replaced"
    for number in numbered_folders(spark, replaced, "version"):
        if path_exists(spark, f"{replaced}/version={number}/_SUCCESS"):
            return f"{replaced}/version={number}"
    return path


def read_serving(spark: SparkSession, path: str) -> DataFrame:
    """Scan the serving table (id, job_category, skill, amount)."""
    return spark.read.schema(schemas.SERVING).parquet(_current(spark, path))


def conform(rows: DataFrame) -> DataFrame:
    """Cast rows to the serving table's column order and types."""
    return rows.select(
        F.col("id").cast("long"),
        F.col("job_category").cast("string"),
        F.col("skill").cast("string"),
        F.col("amount").cast("int"),
    )


def create_serving(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as a new serving table at ``path`` (which must not exist)."""
    conform(rows).write.mode("errorifexists").parquet(path)


def append_serving(rows: DataFrame, path: str) -> None:
    """Append new rows to the serving table."""
    conform(rows).write.mode("append").parquet(_current(rows.sparkSession, path))


def overwrite_serving(rows: DataFrame, path: str) -> None:
    """Replace the serving table's contents with ``rows`` in one step; earlier versions stay stored."""
    replaced = f"{path.rstrip('/')}/_replaced"
    number = max(numbered_folders(rows.sparkSession, replaced, "version"), default=0) + 1
    conform(rows).write.mode("errorifexists").parquet(f"{replaced}/version={number}")


def max_id(serving: DataFrame) -> int:
    """The largest id in the table, or 0 when it is empty (one scalar to the driver)."""
    value = serving.agg(F.max("id")).first()[0]
    return int(value) if value is not None else 0
