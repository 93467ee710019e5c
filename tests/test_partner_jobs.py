"""Jobs over the partner feed and page versions against plain versions of their rules."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from conftest import bag
from termtally.operators import asof, breaks, bundles, components, families, similar_sets
from termtally.plans import crawling, partners


@pytest.mark.parametrize(
    "query,sql",
    [(partners.reposted_jobs, partners.REPOSTED_JOBS_SQL), (crawling.mention_page_version, crawling.MENTION_PAGE_VERSION_SQL)],
)
def test_query_equals_its_sql(spark, sf001, duck, query, sql):
    assert bag(query(spark, sf001).collect()) == bag(duck.execute(sql).fetchall())


def test_last_event_equals_a_plain_search(spark):
    rng = random.Random(8)
    keys = [None, "a", "b", "hot", "hot", "hot", "hot", "never"]
    rows = [(i, rng.choice(keys), rng.choice([None, *range(40)])) for i in range(600)]
    rows += rows[:20]
    events = [(i, rng.choice(keys[:-1]), rng.choice([None, *range(0, 40, 3)])) for i in range(120)]
    got = asof.with_last_event(
        spark.createDataFrame(rows, "i int, k string, at int").repartition(7), spark.createDataFrame(events, "id int, k string, at int"),
        ("k", "k"), ("at", "at"), "id",
    ).select("i", "k", "at", "event.id").collect()

    def plain(key, at):
        fits = [(t, i) for i, k, t in events if None not in (key, at, t) and k == key and t <= at]
        return max(fits)[1] if fits else None

    assert bag(got) == bag((*row, plain(*row[1:])) for row in rows)


@pytest.mark.parametrize("share", [0.5, 0.8, 1.0])
def test_similar_pairs_equal_all_pairs(spark, share):
    rng = random.Random(4)
    sets = {f"s{i}": frozenset(rng.sample("abcdefghijklmnop", rng.randint(5, 12))) for i in range(150)}
    sets |= {f"{k}x": v - {min(v)} for k, v in sets.items() if len(v) > 6}
    sets = {k: v for v, k in {v: k for k, v in sets.items()}.items()}  # every set once
    members = spark.createDataFrame([(k, x) for k, v in sets.items() for x in v], "key string, item string")
    got = similar_sets.similar_pairs(similar_sets.collect_sets(members, "key", "item"), share).collect()
    want = {tuple(sorted(p)) for p in combinations(sets, 2) if len(sets[p[0]] & sets[p[1]]) >= share * len(sets[p[0]] | sets[p[1]])}
    assert len(got) == len(want) and set(map(tuple, got)) == want and (want or share == 1)


def test_sets_share_an_order_by_rows(spark):
    rows = [("a", "x")] * 3 + [("a", "y"), ("b", "y"), ("a", "z"), ("b", None), (None, "z"), (None, "x")]
    got = similar_sets.collect_sets(spark.createDataFrame(rows, "key string, item string"), "key", "item").collect()
    assert bag(got) == bag([("a", ["y", "z", "x"]), ("b", ["y"]), (None, ["z", "x"])])


def test_sets_with_the_same_rare_items_only_do_not_meet(spark):
    sets = {f"s{i}": ["x", "y", *(f"{i}-{n}" for n in range(4))] for i in range(300)}
    sets |= {f"s{i}x": sets[f"s{i}"][:-1] for i in range(0, 300, 50)}
    got = similar_sets.meetings(spark.createDataFrame(list(sets.items()), "key string, items array<string>"), 0.8).collect()
    assert bag(got) == bag((f"s{i}", f"s{i}x") for i in range(0, 300, 50))


def test_large_similar_sets_are_found(spark):
    sets = {f"s{i}": [f"{i % 3}-{n:02}" for n in range(30) if n % 9 != i] for i in range(9)} | {"t": [f"0-{n:02}" for n in range(20)]}
    sets |= {"u": sets["t"][:-3], "v": [f"0-{n:02}" for n in range(24)]}
    got = similar_sets.similar_pairs(spark.createDataFrame(list(sets.items()), "key string, items array<string>"), 0.8).collect()
    want = [p for p in combinations(sorted(sets), 2) if len({*sets[p[0]]} & {*sets[p[1]]}) >= 0.8 * len({*sets[p[0]]} | {*sets[p[1]]})]
    assert bag(got) == bag(want) and {("t", "u"), ("t", "v"), ("s3", "s6")} <= set(want)


def test_copies_on_one_board_are_no_repost(spark):
    jobs = {"x/1": "abcde", "x/2": "abcde", "y/1": "vwxyz", "z/1": "vwxyz", "x/3": "vwxyz", "y/2": "abcdf", "x/4": "abcd", "z/2": "abcd"}
    members = spark.createDataFrame([(url, item) for url, items in jobs.items() for item in items * 2], "url string, item string")
    got = similar_sets.reposted(members, "url", F.split_part("key", F.lit("/"), F.lit(1)), "item", 5, 0.8).collect()
    assert bag(got) == bag([(url, "x/3", 3, 3) for url in ("x/3", "y/1", "z/1")])
    with pytest.raises(ValueError):
        similar_sets.reposted(members, "url", F.col("key"), "item", 1, 0.8)


def test_jobs_are_linked_by_numbers_and_named_after_postings(spark, monkeypatch):
    linked = []
    monkeypatch.setattr(similar_sets, "components", lambda links: linked.append(links) or components.components(links))
    jobs = {"z/1": "abcdef", "y/1": "abcde", "x/9": "abcdefg", "w/1": "vwxyz", None: "vwxyz", "v/1": "vwxyzu", "u/1": "klmno", "u/2": "klmno"}
    members = spark.createDataFrame([(url, item) for url, items in jobs.items() for item in items], "url string, item string")
    got = similar_sets.reposted(members, "url", F.split_part("key", F.lit("/"), F.lit(1)), "item", 5, 0.8).collect()
    assert bag(got) == bag([(url, "x/9", 3, 3) for url in ("x/9", "y/1", "z/1")] + [(url, "v/1", 3, 3) for url in ("v/1", "w/1", None)])
    assert [kind for _, kind in linked[0].dtypes] == ["bigint", "bigint"]


def test_bundles_equal_counting_all_subsets(spark):
    rng = random.Random(6)
    baskets = {(g, k): set(rng.sample("abcdefg", rng.randint(1, 6))) for g in (None, "", "x") for k in range(25)}
    baskets |= {("wide", k): {f"i{k % 3}{j:03}" for j in range(70)} | {"common"} for k in range(6)}  # more items than bits in a word
    rows = [(g, k, item) for (g, k), items in baskets.items() for item in items] * 2
    got = bundles.item_bundles(spark.createDataFrame(rows, "g string, k int, item string"), "g", "k", "item", 0.1, 2).collect()
    want = []
    for group in (None, "", "x"):
        mine = [items for (g, _), items in baskets.items() if g == group]
        count = {s: sum(set(s) <= b for b in mine) for n in range(1, 8) for s in combinations("abcdefg", n)}
        for s, n in count.items():
            whole = all(count[tuple(sorted({*s, more}))] < n for more in set("abcdefg") - set(s))
            if len(s) > 1 and whole and n >= 2 and n / len(mine) >= 0.1:
                want.append((group, s, n, n / len(mine)))
    want += [("wide", tuple(sorted({f"i{c}{j:03}" for j in range(70)} | {"common"})), 2, 2 / 6) for c in range(3)]
    assert bag(got) == bag(want)


def test_cheapest_split_equals_trying_all_splits():
    rng = random.Random(1)

    def splits(start, n):
        yield ()
        for at in range(start + 2, n - 1):
            for rest in splits(at, n):
                yield (at, *rest)

    def cost(amounts, totals, split):
        edges = [0, *split, len(amounts)]
        parts = [(sum(amounts[a:b]), sum(totals[a:b])) for a, b in zip(edges, edges[1:])]
        return sum(-a * math.log(a / t) for a, t in parts if a) + 3 * len(split)

    for _ in range(60):
        n = rng.randint(4, 11)
        at = rng.randrange(n)
        levels = [rng.choice([0, 2, 30])] * at + [rng.choice([0, 9, 60])] * (n - at)
        amounts = [rng.randint(0, level) for level in levels]
        totals = [a + rng.randint(40, 90) for a in amounts]
        least = min(cost(amounts, totals, s) for s in splits(0, len(amounts)))
        want = min((s for s in splits(0, len(amounts)) if cost(amounts, totals, s) <= least + 1e-9), key=lambda s: (len(s), s))
        assert breaks.cheapest_split(amounts, totals, 2, 3.0) == want


def test_breaks_are_found_where_planted_and_nowhere_else(spark):
    weeks = [f"2026-{1 + w // 4:02}-{1 + 7 * (w % 4):02}" for w in range(20)]
    amounts = {"jumps": [5] * 8 + [40] * 12, "steady": [20] * 20, "rest": [900] * 20, "peak": [10] * 9 + [30] * 2 + [10] * 9}
    rows = [(w, c, s, a[i]) for c in ("x", None) for s, a in amounts.items() for i, w in enumerate(weeks)]
    rows += [(w, "short", "jumps", 1 + 90 * (i > 3)) for i, w in enumerate(weeks[:7])]
    weekly = spark.createDataFrame(rows, "w string, job_category string, skill string, amount long").withColumn("week_start", F.to_date("w"))
    got = breaks.level_breaks(weekly).collect()
    assert {(r.job_category, r.skill, str(r.week_start)) for r in got} == {("x", "jumps", weeks[8]), (None, "jumps", weeks[8])} and len(got) == 2
    assert got[0].share_before == pytest.approx(40 / (8 * 935 + 4 * 0 + 0), rel=0.05) and got[0].share_after > 7 * got[0].share_before


@pytest.mark.parametrize("sizes", [[10, 20, 50, 15], [12] * 15])
def test_families_follow_planted_groups(spark, sizes):
    """Names share no beginning within a group; a quarter of each basket is drawn from everywhere."""
    rng = random.Random(3)
    groups = [[f"{rng.randrange(10**6):06}-{g}" for _ in range(n)] for g, n in enumerate(sizes)]
    everywhere = [x for g in groups for x in g] + [f"hub{i}" for i in range(10)]
    rows = []
    for basket in range(150 * len(sizes)):
        group = rng.choice(groups)
        rows += [(basket, rng.choice(group if rng.random() < 0.75 else everywhere)) for _ in range(rng.randint(3, 11))]
    found = families.item_families(spark.createDataFrame(rows + [(-1, "alone")], "k int, item string"), "k", "item").collect()
    assert Counter(r.item for r in found) == Counter({x for _, x in rows} | {"alone"})
    members = defaultdict(list)
    for r in found:
        members[r.family].append(r.item)
    assert all(min(m) == f and {r.n_items for r in found if r.family == f} == {len(m)} for f, m in members.items())
    assert members["alone"] == ["alone"]
    family, group = {r.item: r.family for r in found}, {x: g for g, xs in enumerate(groups) for x in xs}
    pairs = [(family[a] == family[b], group[a] == group[b]) for a, b in combinations([x for x in family if x in group], 2)]
    together = sum(f and g for f, g in pairs)
    assert together >= 0.9 * sum(g for _, g in pairs) and together >= 0.9 * sum(f for f, _ in pairs)
