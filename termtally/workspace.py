"""Where jobs put intermediate data, and how they bound what they broadcast.

Intermediate tables and checkpoints go under the folder the cluster names in
``spark.checkpoint.dir``.  It is read from the session, never invented here, so a
job on a cluster writes only to shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast after its size was checked.
DEFAULT_BROADCAST_ROWS = 1_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables of this session."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root, for one run of one job."""
    return f"{checkpoint_root(spark)}/termtally/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever file system the path names."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(at))


def numbered_folders(spark: SparkSession, path: str, name: str = "batch") -> list[int]:
    """The numbers of the folders ``<path>/<name>=<number>``, highest first, complete or not."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
    return sorted((int(n.partition("=")[2]) for n in names if n.startswith(f"{name}=")), reverse=True)


def last_batch(spark: SparkSession, path: str, before: int | None = None) -> str | None:
    """The complete folder ``<path>/batch=<number>`` with the highest number below ``before``."""
    for number in numbered_folders(spark, path):
        if (before is None or number < before) and path_exists(spark, f"{path}/batch={number}/_SUCCESS"):
            return f"{path}/batch={number}"
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used before a result is compared with the table it will be appended to, inside
    iterative loops, and wherever ids are derived from the physical partitioning.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet files to a new folder and read it from there.

    For loops that join what they made in earlier rounds.  A checkpoint keeps the size that was
    estimated for its plan, and the estimate for a join is the product of both sides: round
    after round such numbers get several times as many digits, until they fill the memory of
    the driver.  A stored table has the size of its files.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it holds at most ``max_rows`` rows.

    Beyond the bound the frame is returned unmarked and the join falls back to a
    shuffle join (which adaptive execution may still turn into a broadcast at runtime).
    """
    return F.broadcast(df) if df.count() <= max_rows else df
