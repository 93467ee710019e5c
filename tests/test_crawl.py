"""Page scanning, URL functions and link traversal over a small site and the stored crawl."""

import datetime as dt
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from conftest import bag
from termtally.functions.urls import category_from_url
from termtally.operators import crawl, page_scan
from termtally.operators.joins import join_in_place
from termtally.plans import crawling, harvest
from termtally.sources import csv_files

ORIGIN = "https://jobs.example"
TAG = ("<common-posting-requirements><h3><common-posting-item-tag><button>{}</button>"
       "</common-posting-item-tag></h3></common-posting-requirements>")
SITE = {
    "/list/backend?page=1": '<a class="posting-list-item--new" href="/job/1"></a><a href="/job/9"></a>'
                            '<li class="page-item"><a href="?page=1"></a></li><li class="x page-item"><a href="?page=2"></a></li>',
    "/list/backend?page=2": '<a class="posting-list-item" href="/job/2"></a><a class="posting-list-item" href="/job/404"></a>'
                            '<li class="page-item"><a href="?page=1"></a></li>',
    "/list/big-data?page=1": '<a class="posting-list-item" href="/job/2#top"></a><a class="posting-list-item" href="/job/3"></a>',
    "/job/1": TAG.format(" Java 11 ") + "<button>Apply</button>",
    "/job/2": TAG.format("SQL<b>skip</b>R&amp;D"),
    "/job/3": TAG.format("Python") + TAG.format(" "),
    "/job/9": TAG.format("Cobol"),
}


@pytest.fixture
def site(spark):
    t0 = dt.datetime(2026, 1, 5)
    rows = [(i + 1, ORIGIN + path, 1, t0 + dt.timedelta(minutes=i), 200, "text/html", html)
            for i, (path, html) in enumerate(SITE.items())]
    pages = spark.createDataFrame(rows, "page_id long, url string, board_id long, fetched_at timestamp, "
                                        "http_status int, content_type string, html string")
    boards = spark.createDataFrame([(1, ORIGIN + "/list/", "Jobs", t0)], "board_id long, base_url string, board_name string, onboarded_at timestamp")
    cats = spark.createDataFrame([("backend", "Backend"), ("big-data", "Big Data")], "job_category string, display_name string")
    return crawling.CrawlState(pages, boards, cats)


def test_small_site_harvest(site):
    assert bag(site.mentions().collect()) == bag(
        [("Java 11", "backend"), ("SQL", "backend"), ("R&D", "backend"), ("Python", "big-data"), ("", "big-data")])
    dead = site.owner.join(site.latest_exact, F.col("posting_url") == F.col("key"), "left_anti").collect()
    assert [r.posting_url for r in dead] == [ORIGIN + "/job/404"]
    reach = {(r.seed_url.split("/")[-1], r.url.split("/")[-1], r.depth) for r in site.reach.collect()}
    assert reach == {("backend?page=1", "backend?page=1", 0), ("backend?page=1", "backend?page=2", 1),
                     ("big-data?page=1", "big-data?page=1", 0)}


def test_next_urls_lead_to_a_whole_crawl(spark, site):
    def wanted(state):
        dead = crawl.dead_posting_links(state.owner, state.latest_exact)
        return crawl.next_urls(state.seeds, state.reach, state.latest_by_key, state.nexts, dead)

    cats = site.categories.union(spark.createDataFrame([("qa", "QA")], "job_category string, display_name string"))
    failed = site.pages.withColumn("http_status", F.when(F.col("url").endswith("/job/3"), 500).otherwise(F.col("http_status")))
    found = wanted(crawling.CrawlState(failed, site.boards, cats))
    assert bag(found.collect()) == bag([
        (ORIGIN + "/list/qa?page=1", "listing", "qa", "missing"), (ORIGIN + "/job/404", "posting", "backend", "missing"),
        (ORIGIN + "/job/3", "posting", "big-data", "status_500")])
    fetched = found.select((F.lit(100) + F.monotonically_increasing_id()).alias("page_id"), "url", F.lit(1).alias("board_id"),
                           F.lit(dt.datetime(2027, 1, 1)).alias("fetched_at"), F.lit(200).alias("http_status"),
                           F.lit("text/html").alias("content_type"), F.lit("<p>").alias("html"))
    assert wanted(crawling.CrawlState(failed.unionByName(fetched), site.boards, cats)).collect() == []


def test_harvest_report_counts_what_it_wrote(spark, site, tmp_dir):
    cats = site.categories.union(spark.createDataFrame([("qa", "QA")], "job_category string, display_name string"))
    state = crawling.CrawlState(site.pages, site.boards, cats)
    for _ in range(2):
        got = harvest.harvest_report_job(spark, state, tmp_dir + "/run").collect()
        assert bag(got) == bag([("backend", 1, 0, 2, 3, 1, 3), ("big-data", 1, 0, 1, 1, 0, 2), ("qa", 1, 1, 0, 0, 0, 0)])
        assert spark.read.parquet(tmp_dir + "/run/total").collect()[0].records == 5
        assert csv_files.read_mentions(spark, tmp_dir + "/run/mentions").count() == 5
        assert [r.reason for r in spark.read.parquet(tmp_dir + "/run/dead-links").collect()] == ["missing"]


def test_scan_page_rules():
    rows = page_scan.scan_page(ORIGIN + "/list/x/y?page=1",
                               '<script>var a="</p><a class=posting-list-item href=/job/x>";</script><p>open'
                               '<ul><li class="page-items"><a href="./y?page=9">n</a></li>'
                               '<li class="page-item"><a href="./y?page=2#t">n</a><li class="page-items"><a href="zz">x</a></ul></div>'
                               '<a class="a posting-list-item" href="/job/1?x=1&amp;y=2">')
    assert rows == [("link", 1, "/job/1?x=1&y=2", None), ("next", 1, "./y?page=2#t", ORIGIN + "/list/x/y?page=2")]
    assert page_scan.scan_page(ORIGIN + "/list/a", '<li class="page-item"><a href="">x</a></li>') == [("next", 1, "", None)]
    nested = TAG.format("<button>inner</button>")
    assert page_scan.scan_page(ORIGIN, nested) == [("tag", 1, "inner", None)]
    assert page_scan.scan_page(ORIGIN, TAG.format("a&nbsp;\n")) == [("tag", 1, "a", None)]
    assert page_scan.scan_page(ORIGIN, "<button>Java</button>") == []


def test_category_from_url(spark):
    cases = [("https://jobs.example/list/backend?page=2", "backend"),
             ("https://jobs.example/list/big%2Ddata/#top", "big-data"), ("https://jobs.example/list/c++", "c++"),
             ("https://jobs.example/list/a%2Fb", "b"), ("https://jobs.example/list/data science", "data science"),
             ("https://jobs.example/list/100%", "100%"), ("https://jobs.example/list/qa;v=1", "qa"),
             ("https://jobs.example/", None), ("https://jobs.example/list/./x/.", "x"), ("https://h/l/%C5%BC", "ż")]
    df = spark.createDataFrame([(u,) for u, _ in cases], "url string")
    got = [r.c for r in df.select(category_from_url("url").alias("c")).collect()]
    assert got == [c for _, c in cases]


def _brute_force_reach(seeds, latest, nexts):
    """Per-seed walk along next links, in plain Python."""
    edges = {}
    for key, (page_id, status, body) in latest.items():
        if status == 200 and body and page_id in nexts and nexts[page_id] is not None:
            dst = nexts[page_id].split("#")[0]
            if dst in latest:
                edges[key] = dst
    out = set()
    for seed_url, cat in seeds:
        if seed_url is None or seed_url not in latest:
            continue
        seen, node, depth = set(), seed_url, 0
        while node is not None and node not in seen:
            seen.add(node)
            out.add((seed_url, cat, node, depth))
            node, depth = edges.get(node), depth + 1
    return out


def test_pagination_reach_matches_brute_force(spark, sf001):
    state = crawling.crawl_state(spark, sf001)
    latest = {}
    for r in state.pages.select("url", "page_id", "fetched_at", "http_status", "html").collect():
        key = r.url.split("#")[0]
        cand = (r.fetched_at, r.page_id, r.http_status, r.html is not None)
        if key not in latest or cand[:2] > latest[key][:2]:
            latest[key] = cand
    latest = {k: (v[1], v[2], v[3]) for k, v in latest.items()}
    nexts = {r.page_id: r.next_url for r in state.nexts.collect()}
    seeds = [(r.url, r.job_category) for r in state.seeds.collect()]
    expected = _brute_force_reach(seeds, latest, nexts)
    got = {(r.seed_url, r.job_category, r.url, r.depth) for r in state.reach.collect()}
    assert got == expected and len(got) > 0


def test_owner_and_harvest_match_brute_force(spark, sf001):
    state = crawling.crawl_state(spark, sf001)
    links = defaultdict(list)
    for r in state.links.collect():
        links[r.page_id].append(r.posting_url.split("#")[0])
    latest_key = {r.key: r for r in state.latest_by_key.collect()}
    cats = {r.url: r.c for r in state.reach.select("url", category_from_url("url").alias("c")).distinct().collect()}
    linked = defaultdict(set)
    for url, cat in cats.items():
        for p in links.get(latest_key[url].page_id, []):
            linked[p].add(cat)
    owner = {p: min(c for c in cs if c is not None) for p, cs in linked.items()}
    assert {(r.posting_url, r.job_category) for r in state.owner.collect()} == set(owner.items())
    tags = defaultdict(list)
    for r in state.tags.collect():
        tags[r.page_id].append(r.skill)
    latest_exact = {r.key: r for r in state.latest_exact.collect()}
    expected = []
    for p, cat in owner.items():
        lf = latest_exact.get(p)
        if lf is not None and lf.http_status == 200 and lf.has_body:
            expected.extend((t, cat) for t in tags.get(lf.page_id, []))
    assert bag(state.mentions().collect()) == bag(expected)


def test_closure_is_breadth_first(spark, sf001):
    state = crawling.crawl_state(spark, sf001)
    latest = {r.key: r for r in state.latest_by_key.collect()}
    out = defaultdict(set)
    for r in state.nexts.where("next_url is not null").collect():
        out[r.page_id].add(r.next_url.split("#")[0])
    for r in state.links.collect():
        out[r.page_id].add(r.posting_url.split("#")[0])
    depth = {}
    queue = deque()
    for r in state.seeds.collect():
        if r.url in latest and r.url not in depth:
            depth[r.url] = 0
            queue.append(r.url)
    while queue:
        u = queue.popleft()
        lf = latest[u]
        if lf.http_status != 200 or not lf.has_body:
            continue
        for v in out.get(lf.page_id, ()):
            if v in latest and v not in depth:
                depth[v] = depth[u] + 1
                queue.append(v)
    got = {r.url: r.depth for r in crawl.crawl_closure(state.seeds, state.latest_by_key, state.nexts, state.links).collect()}
    assert got == depth


@pytest.mark.parametrize("name", ["seed_urls", "dead_seeds", "latest_page_fetch", "board_crawl_summary"])
def test_crawl_queries_match_sql(spark, sf001, duck, name):
    got = getattr(crawling, name)(spark, sf001).collect()
    assert bag(got) == bag(duck.execute(getattr(crawling, name.upper() + "_SQL")).fetchall())


def test_odd_tables_run(spark, data_root):
    odd = f"{data_root}/odd"
    assert crawling.harvest_mentions(spark, odd).count() > 0
    assert crawling.unreachable_listing_pages(spark, odd).count() >= 0


@pytest.mark.parametrize("rounds", [0, 3])
def test_pagination_reach_by_doubling_matches_brute_force(spark, sf001, monkeypatch, rounds):
    monkeypatch.setattr(crawl, "BREADTH_FIRST_ROUNDS", rounds)
    test_pagination_reach_matches_brute_force(spark, sf001)


def test_refetch_tag_changes_on_made_up_fetches(spark):
    t0 = dt.datetime(2026, 1, 5)

    def tags(*texts):
        return "".join(TAG.format(x) for x in texts)

    # Made-up fetches: (page_id, url path, minutes after t0, status, html)
    rows = [
        (1, "/job/a", 0, 200, tags("Java", "SQL", "SQL", " ")),
        (2, "/job/a", 5, 200, tags("Kotlin", "Kotlin")),
        (3, "/job/a", 9, 200, tags("SQL", "Go", "Java")),  # the last fetch of /job/a
        (4, "/job/a", 20, 500, tags("Rust")),  # failed: not a successful fetch
        (5, "/job/a", 30, 200, None),  # no body: not a successful fetch
        (6, "/job/b", 0, 200, tags("Python")),
        (7, "/job/b", 1, 200, tags(" Python ")),  # equal sets give no row
        (8, "/job/c", 0, 200, tags("Scala")),  # fetched once
        (10, "/job/d", 3, 200, tags("sql")),
        (9, "/job/d", 3, 200, tags("SQL")),  # same time: page_id orders, 9 is first
        (11, "/job/e", 0, 200, ""),
        (12, "/job/e", 1, 200, tags("C#")),
    ]
    pages = spark.createDataFrame(
        [(i, ORIGIN + p, 1, t0 + dt.timedelta(minutes=m), s, "text/html", h) for i, p, m, s, h in rows],
        "page_id long, url string, board_id long, fetched_at timestamp, http_status int, content_type string, html string",
    )
    got = {tuple(r) for r in crawl.refetch_tag_changes(pages).collect()}
    assert got == {
        (ORIGIN + "/job/a", "Go", "added"),
        (ORIGIN + "/job/d", "sql", "added"),
        (ORIGIN + "/job/d", "SQL", "removed"),
        (ORIGIN + "/job/e", "C#", "added"),
    }


@pytest.mark.parametrize("bound", [0, 1_000_000])
def test_refetch_changes_match_brute_force(spark, sf001, monkeypatch, bound):
    # A bound of 0 takes the path for many refetched URLs: parse every page, join tags.
    monkeypatch.setattr(crawl, "DEFAULT_BROADCAST_ROWS", bound)
    per_page = defaultdict(set)
    for r in crawling.requirement_tags(spark, sf001).collect():
        if r.skill != "":
            per_page[r.page_id].add(r.skill)
    ok = spark.read.parquet(f"{sf001}/crawl_pages.parquet").where("http_status = 200 and html is not null")
    fetches = defaultdict(list)
    for r in ok.select("page_id", "url", "fetched_at").collect():
        fetches[r.url].append((r.fetched_at, r.page_id))
    expected = set()
    for url, fs in fetches.items():
        if len(fs) >= 2:
            first, last = per_page[min(fs)[1]], per_page[max(fs)[1]]
            expected |= {(url, s, "added") for s in last - first} | {(url, s, "removed") for s in first - last}
    got = crawling.refetch_changes(spark, sf001).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == expected


@pytest.mark.parametrize("how", ["inner", "left_anti"])
def test_wide_rows_stay_in_place_whatever_the_number_of_keys(spark, how):
    wide = spark.range(1000).selectExpr("id * 3 as page_id", "repeat('x', 5) as html")
    chosen = spark.range(500).selectExpr("id * 2 as page_id", "id as n").repartition(3)
    got = join_in_place(wide, chosen, "page_id", how, max_rows=60)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") > 5
    assert not any("html" in line for line in plan.split("\n") if "Exchange" in line)
    assert bag(got.collect()) == bag(wide.join(chosen, "page_id", how).collect())


def test_one_row_group_in_many_splits_is_parsed_by_all_cores(spark, tmp_dir):
    spark.range(2000).selectExpr("id AS page_id", "sha2(string(id), 512) AS html").coalesce(1).write.parquet(f"{tmp_dir}/pages")
    cores = spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        pages = spark.read.parquet(f"{tmp_dir}/pages")
        assert pages.rdd.getNumPartitions() >= cores
        tasks = page_scan.spread_for_parsing(pages).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(tasks) == cores and sum(n for _, n in tasks) == 2000


def test_streamed_pages_of_one_row_group_are_parsed_by_all_cores(spark, tmp_dir):
    pages = spark.range(200).selectExpr("id AS page_id", "'<p>' AS html").coalesce(1)
    pages.write.parquet(f"{tmp_dir}/pages")
    tasks = []
    stream = page_scan.spread_for_parsing(spark.readStream.schema(pages.schema).parquet(f"{tmp_dir}/pages"))
    writer = stream.withColumn("task", F.spark_partition_id()).writeStream.option("checkpointLocation", f"{tmp_dir}/ckpt")
    writer.foreachBatch(lambda batch, number: tasks.append(batch.select("task").distinct().count())).trigger(
        availableNow=True).start().awaitTermination()
    assert tasks == [spark.sparkContext.defaultParallelism]
