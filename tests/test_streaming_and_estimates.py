"""Streaming jobs against their batch results, resumable harvest, sketches and the category model."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import bag
from termtally.operators import counting, tokens
from termtally.plans import analysis, crawling, harvest, insights


def _write_parts(df, folder, n):
    """Write ``df`` as ``n`` files, one after another, so a file stream reads them in order."""
    parts = df.withColumn("__k", F.pmod(F.xxhash64(*df.columns), F.lit(n)))
    for i in range(n):
        parts.where(F.col("__k") == i).drop("__k").coalesce(1).write.parquet(f"{folder}/part-{i}")


def test_resumed_harvest_equals_one_run(spark, sf001, tmp_dir):
    whole = crawling.crawl_state(spark, sf001)
    last = F.pmod("page_id", F.lit(9)) == 8
    whole.pages.where(~last).repartition(6).write.parquet(f"{tmp_dir}/pages")
    progress, out = f"{tmp_dir}/progress", f"{tmp_dir}/out"

    def run(limit=None):
        state = crawling.CrawlState(spark.read.parquet(f"{tmp_dir}/pages"), whole.boards, whole.categories)
        return harvest.resumable_harvest(state, progress, out, max_parts_per_run=limit)

    assert not run(4) and not os.path.exists(out)
    assert run(2) and len(os.listdir(f"{progress}/index")) == 6
    # A file that arrives later is the only one to be parsed again.
    whole.pages.where(last).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/pages")
    assert run(1) and len(os.listdir(f"{progress}/index")) == 7
    assert bag(harvest.read_harvest(spark, out).collect()) == bag(whole.mentions().collect())


def test_sketch_bounds(spark, sf001):
    matched = tokens.matched_mentions(spark.read.parquet(f"{sf001}/skill_mentions.parquet"),
                                      spark.read.parquet(f"{sf001}/skill_terms.parquet"),
                                      keep=("job_category", "posting_url"))
    exact = {r.job_category: r.n for r in matched.groupBy("job_category").agg(F.count_distinct("skill").alias("n")).collect()}
    for r in insights.approx_distinct_skills(spark, sf001).collect():
        n = exact[r.job_category]
        assert r.n_skills_est == n if n < 100 else abs(r.n_skills_est - n) <= 0.05 * n
    counts = {(r.job_category, r.skill): r.amount for r in analysis.term_counts(spark, sf001).collect()}
    totals = {}
    for (c, _), a in counts.items():
        totals[c] = totals.get(c, 0) + a
    got = {(r.job_category, r.skill): r.amount_est for r in insights.approx_top_skills(spark, sf001).collect()}
    for key, est in got.items():
        assert abs(est - counts[key]) <= 0.001 * totals[key[0]]
        assert counts[key] >= 0.001 * totals[key[0]]
    for key, a in counts.items():
        per_cat = sum(1 for k in got if k[0] == key[0])
        if a > 0.01 * totals[key[0]] and per_cat < 40:
            assert key in got
    per_posting = counting.tags_per_posting(spark.read.parquet(f"{sf001}/skill_mentions.parquet")).collect()
    by_cat = {}
    for r in per_posting:
        by_cat.setdefault(r.job_category, []).append(r.n_tags)
    for r in insights.approx_tags_per_posting_quantiles(spark, sf001).collect():
        values = by_cat[r.job_category]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(1 for x in values if x <= v) / len(values)
            below_strict = sum(1 for x in values if x < v) / len(values)
            assert below_strict - 0.01 <= q <= below + 0.01


def test_classifier_learns_term_signal(spark):
    from termtally.operators import classify

    # Made-up postings: each category asks mostly for its own three terms.
    own = {"backend": ["JAVA", "SQL", "KAFKA"], "frontend": ["REACT", "CSS", "HTML"], "data": ["SPARK", "SCALA", "AIRFLOW"]}
    rows = []
    for i in range(600):
        cat = list(own)[i % 3]
        terms = own[cat][: 2 + i % 2] + [own[list(own)[(i + 1) % 3]][i % 3]] * (i % 5 == 0)
        for t in terms:
            rows.append((t, f"https://h/job/{i}", cat))
    matched = spark.createDataFrame(rows, "skill string, posting_url string, job_category string")
    documents = classify.posting_documents(matched)
    model = classify.train_category_model(documents.where(~classify.held_out()))
    pred = classify.predict_categories(model, documents.where(classify.held_out())).collect()
    assert len(pred) > 60 and sum(r.correct for r in pred) / len(pred) > 0.9


def test_classifier_runs_on_stored_feed(spark, sf001):
    pred = insights.category_classifier(spark, sf001).collect()
    assert len(pred) > 0 and all(r.predicted is not None for r in pred)


def test_synonym_groups_share_a_key(spark, sf001):
    rows = insights.skill_synonym_groups(spark, sf001).collect()
    for r in rows:
        assert r.term in r.members and r.n_members == len(r.members) >= 2
        assert r.basis in ("written", "context")


def test_synonym_groups_by_writing_and_context(spark):
    from termtally.operators import synonyms

    # A made-up vocabulary, counts and co-occurrence counts.
    vocabulary = spark.createDataFrame(
        [(t,) for t in ["NODE.JS", "NODEJS", "C++", "C#", "C", "POSTGRES", "POSTGRESQL", "POSTMAN", "SQL", "DOCKER",
                        "LINUX", "JIRA", "GIT", "KAFKA", "K8S", "KUBERNETES", "HELM"]], "term string")
    counts = spark.createDataFrame([("backend", "NODEJS", 5), ("data", "NODEJS", 2), ("backend", "POSTGRES", 3)],
                                   "job_category string, skill string, amount long")
    pairs = spark.createDataFrame(
        [("backend", "DOCKER", "POSTGRES", 4), ("backend", "POSTGRES", "SQL", 6), ("backend", "LINUX", "POSTGRES", 2),
         ("backend", "JIRA", "POSTGRES", 1), ("data", "DOCKER", "POSTGRESQL", 3), ("data", "POSTGRESQL", "SQL", 9),
         ("backend", "LINUX", "POSTGRESQL", 1), ("data", "LINUX", "POSTGRESQL", 1), ("backend", "GIT", "POSTMAN", 5),
         ("backend", "JIRA", "POSTMAN", 5), ("backend", "POSTMAN", "SQL", 1),
         *[("ops", *sorted((a, b)), 3) for a in ("K8S", "KUBERNETES", "HELM") for b in ("DOCKER", "GIT", "LINUX")],
         ("ops", "HELM", "K8S", 2), ("ops", "HELM", "KUBERNETES", 2)],
        "job_category string, skill_a string, skill_b string, n_postings long")
    postings = spark.createDataFrame(
        [("POSTGRES", 8), ("POSTGRESQL", 10), ("POSTMAN", 6), ("SQL", 40), ("DOCKER", 9), ("LINUX", 5), ("JIRA", 7),
         ("GIT", 9), ("K8S", 30), ("KUBERNETES", 30), ("HELM", 30)], "skill string, n_postings long")
    rows = synonyms.variant_groups(vocabulary, counts, pairs.withColumn("n_postings", F.col("n_postings") * 10), postings, 500).collect()
    groups = {(r.basis, tuple(r.members)) for r in rows}
    assert groups == {("written", ("NODE.JS", "NODEJS")), ("context", ("POSTGRES", "POSTGRESQL")),
                      ("context", ("K8S", "KUBERNETES"))}
    node = {r.term: (r.amount, r.group_amount) for r in rows if r.basis == "written"}
    assert node == {"NODE.JS": (0, 7), "NODEJS": (7, 7)}
