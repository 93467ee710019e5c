"""CSV interchange: mention feed round trip, the single counts file, and reading count parts."""

import os

from conftest import bag
from termtally.plans import files
from termtally.sources import csv_files


def test_mentions_roundtrip_keeps_awkward_text(spark, tmp_dir):
    rows = [("Java, SQL", "backend"), ('say "Java", twice', "backend"), ("Python\nSQL", "big-data"),
            ("a\r\nb", "x"), ("  padded  ", " cat "), ("żółw ß", "ü"), (None, None), ('"', ","), ("x", "y")]
    df = spark.createDataFrame(rows, "skill string, job_category string")
    path = f"{tmp_dir}/feed"
    csv_files.write_mentions(df, path)
    csv_files.write_mentions(df, path)
    back = csv_files.read_mentions(spark, path).collect()
    assert bag(back) == bag(rows)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.endswith(".csv"))
    assert text.startswith("skill,job_category\n")


def test_mentions_roundtrip_stored_feed(spark, sf001):
    back = files.mentions_csv_roundtrip(spark, sf001).collect()
    stored = spark.read.parquet(f"{sf001}/skill_mentions.parquet").select("skill", "job_category").collect()
    norm = lambda rows: bag((r[0] if r[0] != "" else None, r[1] if r[1] != "" else None) for r in rows)
    assert norm(back) == norm(stored)


def test_counts_file_is_one_sorted_headerless_file(spark, tmp_dir, sf001):
    from termtally.plans import analysis

    path = f"{tmp_dir}/counts"
    os.makedirs(path)
    open(f"{path}/stale.csv", "w").write("old,OLD,1\n")
    counts = analysis.term_counts(spark, sf001)
    csv_files.write_counts_file(counts, path)
    data = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(data) == 1
    back = files.read_counts_file_lines(spark, path).collect()
    assert bag((r.job_category, r.skill, r.amount) for r in back) == bag(counts.collect())
    ordered = [(-r.amount, r.job_category is None, r.job_category or "", r.skill) for r in sorted(back, key=lambda r: r.line)]
    assert ordered == sorted(ordered)
    assert sorted(r.line for r in back) == list(range(1, len(back) + 1))


def test_counts_parts_in_name_order_are_sorted(spark, tmp_dir, sf001):
    import csv

    from termtally.plans import analysis

    path = f"{tmp_dir}/parts"
    counts = analysis.term_counts(spark, sf001)
    # Small data would be merged into one sorted partition; keep the range partitions.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        csv_files.write_counts_file(counts, path, single_file=False)
    finally:
        spark.conf.set(key, before)
    parts = sorted(f for f in os.listdir(path) if f.endswith(".csv"))
    assert len(parts) > 1
    lines = []
    for name in parts:
        with open(os.path.join(path, name), encoding="utf-8", newline="") as f:
            lines.extend(csv.reader(f))
    got = [(c if c != "" else None, s, int(a)) for c, s, a in lines]
    assert bag(got) == bag(counts.collect())
    ordered = [(-a, c is None, c or "", s) for c, s, a in got]
    assert ordered == sorted(ordered)


def test_read_count_parts_only_csv_in_folder(spark, tmp_dir):
    base = f"{tmp_dir}/store/skill_counts"
    os.makedirs(base)
    os.makedirs(f"{tmp_dir}/store/skill_counts_prev")
    open(f"{base}/part-00000-c000.csv", "w").write("backend,JAVA,2\nbig-data,SQL,3\n")
    open(f"{base}/part-00001-c000.csv.tmp", "w").write("backend,C,9\n")
    open(f"{tmp_dir}/store/skill_counts_prev/part-00000-c000.csv", "w").write("backend,C,1\n")
    open(f"{base}/_SUCCESS", "w").write("")
    rows = csv_files.read_counts_files(spark, base).collect()
    assert bag((r.job_category, r.skill, r.amount) for r in rows) == bag([("backend", "JAVA", 2), ("big-data", "SQL", 3)])


def test_analyze_job_on_files(spark, tmp_dir):
    feed = spark.createDataFrame([("Java, java", "backend"), ("SQL\nsql", "data")], "skill string, job_category string")
    vocab = spark.createDataFrame([("JAVA",), ("sql",), ("sql",)], "term string")
    csv_files.write_mentions(feed, f"{tmp_dir}/m")
    csv_files.write_vocabulary(vocab, f"{tmp_dir}/v")
    files.analyze_skill_counts_job(spark, f"{tmp_dir}/m", f"{tmp_dir}/v", f"{tmp_dir}/c")
    lines = files.read_counts_file_lines(spark, f"{tmp_dir}/c").orderBy("line").collect()
    assert [(r.job_category, r.skill, r.amount) for r in lines] == [("backend", "JAVA", 2), ("data", "SQL", 2)]
