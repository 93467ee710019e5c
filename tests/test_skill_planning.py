"""Whole terms, coverage plans, trends and missing categories against plain recomputations."""

import random

import pytest
from pyspark.sql import functions as F

from conftest import bag
from termtally.operators import counting, coverage, missing_categories, phrases

MENTION = "skill string, job_category string"


def test_whole_terms_take_the_longest_phrase_and_read_on(spark):
    terms = ["Node.js", "node", "JS", "apache spark", "Apache-Spark SQL", "SQL", "11", "11 22", "web 2", "C++", "", "--",
             " Abc.js", "ABC-JS", "a b", "b c d"]
    texts = [("node js, NODE/JS node", "x"), ("Apache Spark SQL sql", "x"), ("Apache Spark, sql", None), ("11 22 11", "x"),
             ("Web 2.0", "x"), ("abc js", "x"), ("abc js", "x"), ("a b c d", "x"), ("c", "y"), ("", "x"), (None, "x")]
    got = phrases.count_phrases(spark.createDataFrame(texts, MENTION), spark.createDataFrame([(t,) for t in terms], "term string"))
    assert bag(got.collect()) == bag([
        ("x", "NODE.JS", 2), ("x", "NODE", 1), ("x", "APACHE-SPARK SQL", 1), ("x", "SQL", 1), (None, "APACHE-SPARK SQL", 1),
        ("x", "WEB 2", 1), ("x", " ABC.JS", 2), ("x", "A B", 1), ("y", "C++", 1), ("x", "C++", 1)])


def test_whole_terms_in_a_very_long_text_and_without_vocabulary(spark):
    text = spark.createDataFrame([("a b " * 20_000, "x")], MENTION)
    terms = spark.createDataFrame([("a-b",), ("b a b a",)], "term string")
    assert [tuple(r) for r in phrases.count_phrases(text, terms).collect()] == [("x", "A-B", 20_000)]
    assert phrases.count_phrases(text, terms.where("false")).collect() == []


def plain_plan(postings):
    """Greedy steps by trying every skill at each step."""
    rows = []
    for category in {c for c, _ in postings}:
        open_sets = [s for (c, _), s in postings.items() if c == category]
        total, step = len(open_sets), 0
        while open_sets:
            n, skill = min((-sum(s in x for x in open_sets), s) for s in set().union(*open_sets))
            open_sets, step = [x for x in open_sets if skill not in x], step + 1
            rows.append((category, step, skill, -n, (total - len(open_sets)) / total))
    return rows


@pytest.mark.parametrize("candidates", [1, 3, 16])
def test_coverage_plan_equals_step_by_step_search(spark, candidates):
    rng = random.Random(candidates)
    skills = [f"S{i}" for i in range(25)] + ["ŁÓDŹ", "Z"]
    postings = {(c, f"/job/{i}"): set(rng.choices(skills, weights=range(1, 28), k=rng.randint(1, 4)))
                for c in ("a", None) for i in range(60 if candidates > 1 else 12)}
    rows = [(*key, s) for key, wanted in postings.items() for s in wanted]
    terms = spark.createDataFrame(rows, "job_category string, posting_url string, skill string")
    assert bag(coverage.coverage_plan(terms, candidates).collect()) == bag(plain_plan(postings))


def test_coverage_plan_of_many_passes(spark):
    # One candidate settles one step in a pass; no two skills meet in a posting.
    postings = {("a", f"/job/{i}-{k}"): {f"S{i:02}"} for i in range(16) for k in range(i + 1)}
    rows = [(*key, s) for key, wanted in postings.items() for s in wanted]
    terms = spark.createDataFrame(rows, "job_category string, posting_url string, skill string")
    assert bag(coverage.coverage_plan(terms, 1).collect()) == bag(plain_plan(postings))


def test_coverage_plan_of_nothing(spark):
    empty = spark.createDataFrame([], "job_category string, posting_url string, skill string")
    assert coverage.coverage_plan(empty).collect() == []


def test_trends_compare_two_periods(spark):
    rows = [("x", "A", "2026-03-01"), ("x", "A", "2026-02-28"), ("x", "B", "2026-02-02"), ("x", "A", "2026-02-01"),
            ("x", "C", "2026-01-05"), ("x", "C", "2026-01-04"), ("y", "A", "2026-01-10"), (None, "A", "2026-02-10")]
    df = spark.createDataFrame(rows, "job_category string, skill string, day string").withColumn("scraped_at", F.to_timestamp("day"))
    got = counting.skill_trends(df, F.lit("2026-02-23").cast("date")).collect()
    assert bag(got) == bag([
        ("x", "A", 2, 1, 2 / 3, 0.5, 2 / 3 / 0.5), ("x", "B", 1, 0, 1 / 3, 0.0, None), ("x", "C", 0, 1, 0.0, 0.5, 0.0),
        ("y", "A", 0, 1, None, 1.0, None), (None, "A", 1, 0, 1.0, None, None)])


FEED = "skill string, posting_url string, job_category string"


def test_missing_categories_come_from_other_rows_first(spark):
    rows = [("t", "/1", None), ("t", "/1", None), ("t", "/1", "b"), ("t", "/1", "a"), ("u", "/2", "b"), ("u", "/3", None),
            (None, "/4", None), ("", "/5", None), ("unheard", "/5", None), ("t", "/6", "b")]
    feed = spark.createDataFrame(rows, FEED)
    filled = missing_categories.fill_categories(feed)
    assert bag(filled.collect()) == bag([("/1", 2, "a", "a"), ("/3", 1, None, "b"), ("/4", 1, None, "b"), ("/5", 2, None, "b")])
    whole = missing_categories.with_filled_categories(feed, filled)
    assert whole.columns == feed.columns and whole.count() == len(rows) and whole.where("job_category is null").isEmpty()
    unknown = feed.where("job_category is null")
    assert {r.job_category for r in missing_categories.fill_categories(unknown).collect()} == {None}


def test_missing_categories_are_predicted_from_tags_of_small_categories_too(spark):
    rng = random.Random(5)
    sizes = {"big": 3000, "Small ": 50, "small": 60}
    rows, truth = [], {}
    for category, n in sizes.items():
        for i in range(n + 20):
            url = f"/{category}/{i}"
            truth[url] = category
            for _ in range(rng.randint(1, 3)):
                rows.append((f"{category}-tag{rng.randrange(n // 12)}", url, category if i < n else None))
    filled = missing_categories.fill_categories(spark.createDataFrame(rows, FEED)).collect()
    assert len(filled) == 60 and sum(r.job_category == truth[r.posting_url] for r in filled) >= 57
