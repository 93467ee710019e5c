"""Inputs that are broken, split over files or out of the ordinary must lose no rows."""

import datetime
import os

from pyspark.sql import functions as F

from termtally.operators import classify, crawl, lateness, page_scan
from termtally.plans import harvest, publishing
from termtally.plans import crawling
from termtally.sources import csv_files, tables
from termtally.workspace import scratch_path

from conftest import bag

LINK = '<a class="posting-list-item" href="/job/{}">x</a>'


def test_unknown_marked_section_keeps_the_rest_of_the_page():
    page = LINK.format(1) + "<![foo[x]]>" + LINK.format(2) + "<![if IE]>" + LINK.format(3) + "<![endif]>"
    assert [v for k, _, v, _ in page_scan.scan_page("https://h/", page) if k == "link"] == ["/job/1", "/job/2", "/job/3"]


def test_malformed_next_link_has_no_target():
    page = '<li class="page-item"><a href="http://[x">next</a></li>'
    assert page_scan.scan_page("https://h/", page) == [("next", 1, "http://[x", None)]


def test_first_of_repeated_class_attributes_counts():
    page = '<a class="posting-list-item" class="other" href="/job/1">x</a>'
    assert [r[2] for r in page_scan.scan_page("https://h/", page)] == ["/job/1"]


def test_seeds_of_a_long_category_list(spark):
    boards = spark.createDataFrame([(1, "https://h/")], "board_id long, base_url string")
    categories = spark.range(100_001).select(F.col("id").cast("string").alias("job_category"))
    assert crawl.seed_urls(boards, categories).count() == 100_001


def test_rare_and_missing_categories_get_a_prediction(spark):
    rows = [(f"u{i}", c, [t]) for i in range(60) for c, t in [("a", "X") if i % 2 else ("b", "Y")]]
    rows += [("new", "never seen", ["X"]), ("none", None, ["Y"])]
    docs = spark.createDataFrame(rows, "posting_url string, job_category string, terms array<string>")
    model = classify.train_category_model(docs.where("job_category in ('a', 'b')"))
    got = {r.posting_url: r.predicted for r in classify.predict_categories(model, docs).collect()}
    assert len(got) == 62 and got["new"] == "a" and got["none"] == "b"


def test_counts_file_is_sorted_after_its_last_shuffle(spark, tmp_dir):
    counts = spark.range(1000).select(F.lit("c").alias("job_category"), F.col("id").cast("string").alias("skill"), (F.col("id") % 97).alias("amount"))
    csv_files.write_counts_file(counts.repartition(7), f"{tmp_dir}/counts")
    (part,) = [f for f in os.listdir(f"{tmp_dir}/counts") if f.endswith(".csv")]
    lines = [line.rstrip("\n").split(",") for line in open(f"{tmp_dir}/counts/{part}")]
    assert lines == sorted(lines, key=lambda r: (-int(r[2]), r[1])) and len(lines) == 1000


def _in_parts(spark, source, target, names):
    for name in names:
        table = tables.read_table(spark, source, name)
        parts = 4 if name in ("skill_mentions", "crawl_pages") else 1
        table.repartition(parts).write.parquet(f"{target}/{name}.parquet")


def test_feed_files_in_time_order_have_no_late_rows(spark, tmp_dir):
    day = datetime.datetime(2026, 1, 1)
    for i, size in enumerate((20, 400)):  # the later file is larger, so Spark would read it first
        rows = [(f"s{k}", day + datetime.timedelta(days=20 * i, minutes=k)) for k in range(size)]
        spark.createDataFrame(rows, "skill string, scraped_at timestamp").coalesce(1).write.mode("append").parquet(f"{tmp_dir}/feed")
        for f in os.listdir(f"{tmp_dir}/feed"):
            if f.endswith(".parquet") and os.path.getmtime(f"{tmp_dir}/feed/{f}") > 2e6:
                os.utime(f"{tmp_dir}/feed/{f}", (1e6 + i, 1e6 + i))
    feed = lateness.in_arrival_order(spark.read.parquet(f"{tmp_dir}/feed"))
    flagged = lateness.flag_late_rows(feed)
    assert flagged.count() == 420 and flagged.where("is_late").count() == 0


def test_harvest_run_writes_feed_dead_links_and_count(spark, data_root, tmp_dir):
    folder = f"{data_root}/sf0.001"
    state = crawling.crawl_state(spark, folder)
    records = harvest.harvest_job(spark, state, f"{tmp_dir}/mentions", f"{tmp_dir}/dead")
    expected = crawling.harvest_mentions(spark, folder).collect()
    assert records == len(expected) == csv_files.read_mentions(spark, f"{tmp_dir}/mentions").count()
    assert bag(spark.read.parquet(f"{tmp_dir}/dead").collect()) == bag(crawling.dead_posting_links(spark, folder).collect())
    for folder in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        assert bag(harvest.harvest_mentions(spark, folder).collect()) == bag(crawling.harvest_mentions(spark, folder).collect())


def test_new_rejected_rows_of_a_known_file_are_quarantined(spark):
    path = scratch_path(spark, "quarantine")
    schema = "job_category string, skill string, amount long, file_path string, reason string"
    old, new = ("backend", None, 1, "a.csv", "no skill"), ("backend", "x" * 99, 2, "a.csv", "long skill")
    for rows in ([old], [old, old, new], [old, new]):
        publishing.quarantine(spark.createDataFrame(rows, schema), path)
    assert bag(spark.read.parquet(path).collect()) == bag([old, old, new])


def test_repeated_publish_keeps_the_quarantine(spark):
    from termtally.operators import serving as ops

    rows = [("c", None, 1, "store/skill_counts/a-c000.csv"), (None, "s", 2, "store/skill_counts/a-c000.csv")]
    checked = ops.check_serving(spark.createDataFrame(rows, "job_category string, skill string, amount long, file_path string"))
    path = scratch_path(spark, "quarantine")
    for _ in range(2):
        publishing.quarantine(checked, path)
        assert sorted(r.reason for r in spark.read.parquet(path).collect()) == ["null_category", "null_skill"]
