"""Serving-table checks, insert-if-absent, ids and publishing, on hand-built and stored rows."""

import pytest

from conftest import bag
from termtally.operators import serving as ops
from termtally.plans import publishing, serving
from termtally.sources import serving_store


def test_publish_example_rows(spark, tmp_dir):
    existing = spark.createDataFrame([(1, "backend", "JAVA", 2), (2, "backend", "C", 3)],
                                     "id long, job_category string, skill string, amount int")
    incoming = spark.createDataFrame(
        [("backend", "JAVA", 2, "f.csv"), ("backend", "C", 4, "f.csv"), ("big-data", "SQL", 2, "f.csv"),
         ("big-data", "SQL", 2, "f.csv"), ("engineering", "SQL", 1, "f.csv"), (None, "SQL", 1, "f.csv"),
         ("backend", "JS", 2147483648, "f.csv")],
        "job_category string, skill string, amount long, file_path string")
    path = f"{tmp_dir}/serving"
    serving_store.create_serving(existing, path)
    inserted = publishing.publish_counts_job(spark, incoming, path, f"{tmp_dir}/q")
    assert bag((r.job_category, r.skill, r.amount) for r in inserted.collect()) == bag(
        [("backend", "C", 4), ("big-data", "SQL", 2)])
    table = serving_store.read_serving(spark, path).collect()
    assert len(table) == 4 and sorted(r.id for r in table) == [1, 2, 3, 4]
    rejected = spark.read.parquet(f"{tmp_dir}/q").collect()
    assert sorted(r.reason for r in rejected) == ["amount_out_of_range", "category_too_long", "null_category"]
    again = publishing.publish_counts_job(spark, incoming, path, f"{tmp_dir}/q")
    assert again.count() == 0 and serving_store.read_serving(spark, path).count() == 4


def test_reason_order(spark):
    rows = spark.createDataFrame(
        [(None, None, None), ("abcdefghijk", "x" * 41, 1), ("ok", "x" * 41, 1), ("ok", "s", -2147483649),
         ("ok", "s", 2147483647), ("żółćżółćżó", "s", 1)],
        "job_category string, skill string, amount long")
    got = [r.reason for r in ops.check_serving(rows).collect()]
    assert got == ["null_category", "category_too_long", "skill_too_long", "amount_out_of_range", None, None]


def test_exact_folder_rows(spark):
    rows = spark.createDataFrame(
        [("store/skill_counts/part-1-c000.csv",), ("store/skill_counts_prev/part-1-c000.csv",),
         ("store/skill_counts/part-2.csv.tmp",), ("store/skill_counts/sub/part-3.csv",), ("store/skill_counts/x.csv",)],
        "file_path string")
    got = sorted(r.file_path for r in ops.exact_folder_rows(rows).collect())
    assert got == ["store/skill_counts/part-1-c000.csv", "store/skill_counts/x.csv"]


def test_ids_are_consecutive_above_max(spark, sf001):
    rows = serving.surrogate_ids(spark, sf001).collect()
    stored = spark.read.parquet(f"{sf001}/serving_skills.parquet").agg({"id": "max"}).first()[0]
    assert sorted(r.id for r in rows) == list(range(stored + 1, stored + 1 + len(rows)))
    assert bag((r.job_category, r.skill, r.amount) for r in rows) == bag(serving.insert_if_absent(spark, sf001).collect())


@pytest.mark.parametrize("name", [
    "count_parts_scan", "serving_constraints", "insert_if_absent", "serving_latest_amount", "serving_duplicates",
    "category_list", "chart_report", "count_run_diff", "rank_change",
])
def test_serving_queries_match_sql(spark, sf001, duck, name):
    got = getattr(serving, name)(spark, sf001).collect()
    assert bag(got) == bag(duck.execute(getattr(serving, name.upper() + "_SQL")).fetchall())


def test_latest_only_replaces_table(spark, tmp_dir):
    existing = spark.createDataFrame([(7, "a", "X", 1)], "id long, job_category string, skill string, amount int")
    path = f"{tmp_dir}/serving"
    serving_store.create_serving(existing, path)
    incoming = spark.createDataFrame([("a", "X", 2, "f"), ("a", "X", 3, "f"), ("a", "X", 3, "f"), (None, "Y", 1, "f")],
                                     "job_category string, skill string, amount long, file_path string")
    for _ in range(2):
        publishing.publish_latest_only_job(spark, incoming, path, f"{tmp_dir}/q")
        rows = serving_store.read_serving(spark, path).collect()
        assert bag((r.job_category, r.skill, r.amount) for r in rows) == bag([("a", "X", 2), ("a", "X", 3)])
        assert len({r.id for r in rows}) == 2


def test_rejected_rows_are_those_with_a_reason(spark, sf001, duck, tmp_dir):
    # Rows made up to break each limit of the serving table, beside the stored ones.
    bad = [(None, "A", 1), ("a", None, 1), ("a", "A", None), ("a" * 11, "A", 1), ("a", "A" * 41, 1), ("a", "A", 1 << 31), ("a", "A", 1)]
    rows = spark.createDataFrame([(*r, "store/skill_counts/x.csv") for r in bad], "job_category string, skill string, amount long, file_path string")
    stored = spark.read.parquet(f"{sf001}/count_files.parquet").select(rows.columns)
    stored.unionByName(rows).coalesce(1).write.parquet(f"{tmp_dir}/count_files.parquet")
    got = publishing.rejected_count_rows(spark, tmp_dir).collect()
    con = duck.cursor()
    con.execute(f"CREATE TEMP VIEW count_files AS SELECT * FROM '{tmp_dir}/count_files.parquet/*.parquet'")
    assert len(got) >= 6 and bag(got) == bag(con.execute(serving.REJECTED_COUNT_ROWS_SQL).fetchall())
