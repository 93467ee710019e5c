"""Counting rules on hand-built mentions, and the counting queries against DuckDB statements."""

import pytest
from pyspark.sql import functions as F

from conftest import bag
from termtally.operators import counting, ranking, tokens
from termtally.plans import analysis, feed, vocabulary

VOCAB = ["java", "JAVA", "C", "JS", "NODE.JS", ".NET", "APACHE", "APACHE-SPARK", "SQL", "PYTHON", "EC2", "11",
         "SASS", "JĘZYK"]
MENTIONS = [
    ("Java 11 / java", "backend"), ("C++, C#, C", "backend"), ("Node.js or .NET", "backend"),
    ("Java's my_sql", "backend"), ("saß język", "backend"), ("", "backend"), (None, "backend"),
    ("Apache Spark", "big-data"), ("Python/SQL", "big-data"), ("sql on EC2", "big-data"),
]


@pytest.fixture
def small(spark):
    terms = spark.createDataFrame([(t,) for t in VOCAB], "term string")
    mentions = spark.createDataFrame(MENTIONS, "skill string, job_category string")
    return mentions, terms


def test_counts_follow_the_token_rules(small):
    mentions, terms = small
    got = counting.count_terms(tokens.matched_mentions(mentions, terms)).collect()
    assert bag(got) == bag([
        ("backend", "C", 3), ("backend", "JAVA", 2), ("big-data", "SQL", 2), ("backend", "JS", 1),
        ("backend", "JĘZYK", 1), ("backend", "SASS", 1), ("big-data", "APACHE", 1), ("big-data", "EC2", 1),
        ("big-data", "PYTHON", 1),
    ])


def test_tokenizer_edges(spark):
    df = spark.createDataFrame([("C++, C#", "x"), ("Java's", "x"), ("straße x²", "x"), ("ét", "x")],
                               "skill string, job_category string")
    got = [r.skill for r in tokens.tokenize_mentions(df).collect()]
    assert sorted(got) == sorted(["C", "C", "JAVA'S", "STRASSE", "X²", "E", "T"])


def test_top2_and_share_and_series(small):
    mentions, terms = small
    counts = counting.count_terms(tokens.matched_mentions(mentions, terms))
    top = ranking.with_share(ranking.top_terms_by_category(counts, 2))
    rows = [(r.job_category, r.skill, r.amount, r.pct) for r in top.collect()]
    assert bag(rows) == bag([("backend", "C", 3, 60), ("backend", "JAVA", 2, 40),
                             ("big-data", "SQL", 2, 67), ("big-data", "APACHE", 1, 33)])
    series = ranking.chart_arrays(ranking.top_terms_by_category(counts, 2), ["rank"],
                                  {"labels": "skill", "data": "amount"}).collect()
    assert bag(series) == bag([("backend", ["C", "JAVA"], [3, 2]), ("big-data", ["SQL", "APACHE"], [2, 1])])


def test_share_divides_first(spark):
    df = spark.createDataFrame([("a", "x", 23, 1), ("a", "y", 17, 2)], "job_category string, skill string, amount long, rank int")
    assert sorted(r.pct for r in ranking.with_share(df).collect()) == [43, 57]


def test_unknown_category_and_empty_vocabulary(small, spark):
    mentions, terms = small
    counts = counting.count_terms(tokens.matched_mentions(mentions, terms))
    for cat in ("Backend", "frontend", None):
        assert ranking.top_terms_one_category(counts, cat).count() == 0
    empty = spark.createDataFrame([], "term string")
    result = counting.count_terms(tokens.matched_mentions(mentions, empty))
    assert result.count() == 0 and result.columns == ["job_category", "skill", "amount"]


def test_laws_order_and_repeated_terms(small, spark):
    mentions, terms = small
    base = bag(counting.count_terms(tokens.matched_mentions(mentions, terms)).collect())
    shuffled = mentions.orderBy(F.rand(7)).repartition(3)
    doubled = terms.unionByName(terms)
    assert bag(counting.count_terms(tokens.matched_mentions(shuffled, doubled)).collect()) == base


def test_pairs_of_odd_rows(spark):
    postings = [("a", "/1", "XYZ"), ("a", "/2", "ZYX"), ("a", "/3", "X"), ("a", None, "XY"), (None, "/1", "XY"), (None, None, "XY"), ("b", "/1", "Z"), ("", "/1", "XZ")]
    rows = [(c, url, skill) for c, url, skills in postings for skill in skills * 2]
    matched = spark.createDataFrame(rows, "job_category string, posting_url string, skill string").repartition(3)
    got = counting.skill_pairs(matched)
    assert bag(got.collect()) == bag([("a", "X", "Y", 2), ("a", "X", "Z", 2), ("a", "Y", "Z", 2), (None, "X", "Y", 1), ("", "X", "Z", 1)])
    assert counting.skill_pairs(matched.limit(0)).collect() == []


def test_pairs_are_added_up_by_category_before_their_shuffle(spark, sf001):
    plan = analysis.skill_pairs(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange rangepartitioning(job_category" in plan
    assert plan.count("FileScan") == 2  # the mentions and the vocabulary, each once


@pytest.mark.parametrize("name", [
    "term_counts", "top_terms_by_category", "sorted_counts", "term_share", "category_totals",
    "skill_category_spread", "weekly_term_counts", "skill_posting_frequency", "skill_pairs", "skill_trends",
])
def test_analysis_queries_match_sql(spark, sf001, duck, name):
    got = getattr(analysis, name)(spark, sf001).collect()
    assert bag(got) == bag(duck.execute(getattr(analysis, name.upper() + "_SQL")).fetchall())


def test_top_terms_one_category_matches_sql(spark, sf001, duck):
    got = analysis.top_terms_one_category(spark, sf001, "backend").collect()
    assert bag(got) == bag(duck.execute(analysis.TOP_TERMS_BACKEND_SQL).fetchall())


@pytest.mark.parametrize("name", ["vocabulary_terms", "unmatchable_terms", "unmatched_vocabulary", "top_unmatched_tokens"])
def test_vocabulary_queries_match_sql(spark, sf001, duck, name):
    got = getattr(vocabulary, name)(spark, sf001).collect()
    assert bag(got) == bag(duck.execute(getattr(vocabulary, name.upper() + "_SQL")).fetchall())


@pytest.mark.parametrize("name", ["mention_total", "distinct_mention_rows", "skills_per_posting_stats"])
def test_feed_queries_match_sql(spark, sf001, duck, name):
    got = getattr(feed, name)(spark, sf001).collect()
    assert bag(got) == bag(duck.execute(getattr(feed, name.upper() + "_SQL")).fetchall())


def test_sorted_positions_are_a_permutation(spark, sf001):
    rows = analysis.sorted_counts(spark, sf001).collect()
    assert sorted(r.position for r in rows) == list(range(1, len(rows) + 1))
    by_pos = sorted(rows, key=lambda r: r.position)
    keys = [(-r.amount, r.job_category is None, r.job_category or "", r.skill) for r in by_pos]
    assert keys == sorted(keys)


def test_top_terms_is_prefix_of_sorted_counts(spark, sf001):
    top = analysis.top_terms_by_category(spark, sf001).collect()
    counts = analysis.term_counts(spark, sf001).collect()
    per_cat = {}
    for r in counts:
        per_cat.setdefault(r.job_category, []).append((-r.amount, r.skill))
    for r in top:
        assert sorted(per_cat[r.job_category])[r.rank - 1] == (-r.amount, r.skill)


def test_flagship_plan_broadcasts_vocabulary_without_python(spark, sf001):
    plan = analysis.term_counts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    topk = analysis.top_terms_by_category(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in topk
