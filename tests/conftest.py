import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["job_categories", "skill_terms", "job_boards", "crawl_pages", "skill_mentions", "count_files", "serving_skills",
          "partner_mentions", "page_checks", "restyled_pages"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("termtally-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    return con


def _fix(x):
    if isinstance(x, (list, tuple)):
        return tuple(_fix(v) for v in x)
    if getattr(x, "tzinfo", None) is not None:
        return x.replace(tzinfo=None)
    return x


def bag(rows):
    """Rows as a sorted list of plain tuples, for comparing results as multisets."""
    return sorted((tuple(_fix(v) for v in r) for r in rows), key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture
def tmp_dir(tmp_path):
    return str(tmp_path)
