"""CSV interchange files: the mention feed (with a header) and count files (without).

Mention texts may hold commas, double quotes and line breaks, so fields are quoted
with doubled inner quotes and records may span lines.  White space at either end of a
value is kept on both write and read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally import schemas

_KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_mentions(mentions: DataFrame, path: str) -> None:
    """Write (skill, job_category) as CSV with a header line, replacing what ``path`` held."""
    (
        mentions.select("skill", "job_category")
        .write.mode("overwrite")
        .options(header="true", quote='"', escape='"', lineSep="\n", **_KEEP_SPACES)
        .csv(path)
    )


def read_mentions(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a mention CSV with a header into (skill, job_category) strings.

    ``multi_line`` lets quoted values span lines; such files are read whole, one task
    per file, so a feed should be written as several files for parallel reading.
    """
    return (
        spark.read.options(
            header="true", quote='"', escape='"', multiLine=str(multi_line).lower(), **_KEEP_SPACES
        )
        .schema(schemas.MENTIONS)
        .csv(path)
    )


def write_vocabulary(terms: DataFrame, path: str, term_col: str = "term") -> None:
    """Write the vocabulary as a text file, one term per line, replacing what ``path`` held."""
    terms.select(F.col(term_col).alias("value")).write.mode("overwrite").text(path)


def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """(term): one row per line of the vocabulary text file, raw and untrimmed."""
    return spark.read.text(path).select(F.col("value").alias("term"))


def write_counts_file(counts: DataFrame, path: str, single_file: bool = True) -> None:
    """Write counts as headerless CSV, largest amount first; ``path`` is replaced.

    Lines are ordered by amount descending, then category (nulls last), then skill, in
    binary order.  With ``single_file`` one task sorts the rows and writes exactly one
    file; without it every range partition writes its own part, and reading the parts in
    name order gives the same line order, so a very large result is written in parallel.
    """
    order = [F.col("amount").desc(), F.col("job_category").asc_nulls_last(), F.col("skill").asc()]
    rows = counts.select("job_category", "skill", "amount")
    # Coalescing sorted partitions could take them in another order, so sort after it.
    ordered = rows.repartition(1).sortWithinPartitions(*order) if single_file else rows.orderBy(*order)
    ordered.write.mode("overwrite").options(header="false", quote='"', escape='"', lineSep="\n", **_KEEP_SPACES).csv(path)


def read_counts_files(spark: SparkSession, path: str, glob: str = "*csv") -> DataFrame:
    """(job_category, skill, amount, file_path) of the headerless count files directly in ``path``.

    Only files whose names match ``glob`` are read, and sub-folders are not entered.
    """
    return (
        spark.read.schema(schemas.COUNTS)
        .options(header="false", quote='"', escape='"', multiLine="true", pathGlobFilter=glob, **_KEEP_SPACES)
        .csv(path)
        .select("job_category", "skill", "amount", F.col("_metadata.file_path").alias("file_path"))
    )
