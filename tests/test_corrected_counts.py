"""Counts that correct themselves: misspelt words, and pages that are fetched again."""

import random
from termtally.operators import spelling
from termtally.plans import  partners

from conftest import bag


def one_error_apart(a, b):
    """Plain check of one inserted, dropped or replaced character or one swap."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    if len(a) < len(b):
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))
    apart = [i for i in range(len(a)) if a[i] != b[i]]
    return len(apart) == 1 or len(apart) == 2 and apart[1] == apart[0] + 1 and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]]


def is_swap(a, b):
    return len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 2 and one_error_apart(a, b)


def test_misspelt_words_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    terms = ["POSTGRESQL", "PYTHON", "TYPHON", "ŻÓŁĆ1", "KAFKA", "SPARK", "SPRAK", "DOCKER", "JAVA'S", "AAAA", "AAAAA", "12345", "GO"]
    words = {t: rng.choice([3, 40, 400]) for t in terms} | {"PYTHON": 500, "KAFKA": 500, "ŻÓŁĆ1": 90, "AAAA": 400}
    for term in terms:
        for _ in range(25):
            i, c = rng.randrange(len(term)), rng.choice("AÓKŻ1_")
            made = rng.choice([term[:i] + term[i + 1 :], term[:i] + c + term[i:], term[:i] + c + term[i + 1 :],
                               term[:i] + term[i + 1 : i + 2] + term[i] + term[i + 2 :], c + term[::-1]])
            words.setdefault(made, rng.choice([1, 4, 9, 60]))
    want = {}
    for word, n in words.items():
        if len(word) >= 5 and not word.isdecimal():
            fits = [(-m, t) for t, m in words.items() if t in terms and not t.isdecimal() and m >= 10 * n
                    and (is_swap(word, t) if word in terms else one_error_apart(word, t))]
            if fits:
                want[word] = min(fits)[1]
    counts = spark.createDataFrame(list(words.items()), "skill string, amount long")
    got = spelling.misspelt_words(counts, spark.createDataFrame([(t,) for t in terms], "term string")).collect()
    assert len(want) > 30 and dict(map(tuple, got)) == want and len(got) == len(want)


def test_corrected_counts_equal_sql(spark, sf001, duck):
    got = partners.corrected_skill_counts(spark, sf001)
    assert bag(got.collect()) == bag(duck.execute(partners.CORRECTED_SKILL_COUNTS_SQL).fetchall())
    assert got.where("n_corrected > 0").count() > 0
