"""Jobs over the stored crawl: seeds, page extraction, pagination and posting ownership.

Each job first builds the crawl index (one lenient HTML pass, map-side) and then works
on narrow tables only.  ``CrawlState`` holds the shared intermediate results of one run
so that a harvest computes each of them once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.functions.urls import category_from_url, strip_fragment
from termtally.operators import crawl, markup, page_scan
from termtally.operators.asof import with_last_event
from termtally.operators.joins import join_in_place
from termtally.sources import tables
from termtally.workspace import materialize

SEED_URLS_SQL = """
SELECT b.board_id, c.job_category, b.base_url || c.job_category || '?page=1' AS url
FROM job_boards b, (SELECT DISTINCT job_category FROM job_categories) c
"""

DEAD_SEEDS_SQL = f"""
SELECT * FROM ({SEED_URLS_SQL}) s WHERE url IS NULL OR url NOT IN (SELECT url FROM crawl_pages)
"""

LATEST_PAGE_FETCH_SQL = """
SELECT page_id, url, board_id, fetched_at, http_status, content_type, html, n_fetches FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn,
    count(*) OVER (PARTITION BY url) AS n_fetches
  FROM crawl_pages) WHERE rn = 1
"""

BOARD_CRAWL_SUMMARY_SQL = """
WITH p AS (SELECT *, regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*([^?#]*)', 1) AS path FROM crawl_pages)
SELECT b.board_id, count(p.page_id)::BIGINT AS n_fetches, count(DISTINCT p.url)::BIGINT AS n_urls,
  count(DISTINCT CASE WHEN starts_with(path, '/list/') THEN p.url END)::BIGINT AS n_listing_urls,
  count(DISTINCT CASE WHEN starts_with(path, '/job/') THEN p.url END)::BIGINT AS n_posting_urls,
  count(*) FILTER (WHERE p.http_status <> 200)::BIGINT AS n_errors,
  min(p.fetched_at) AS first_fetch, max(p.fetched_at) AS last_fetch
FROM job_boards b LEFT JOIN p ON p.board_id = b.board_id GROUP BY b.board_id
"""

MENTION_PAGE_VERSION_SQL = """
WITH f AS (SELECT url, page_id, fetched_at FROM crawl_pages WHERE http_status = 200 AND html IS NOT NULL),
m AS (SELECT *, row_number() OVER () AS n FROM skill_mentions),
v AS (
  SELECT n, max((fetched_at, page_id)) AS v FROM m JOIN f ON url = posting_url AND fetched_at <= scraped_at GROUP BY n
),
last AS (SELECT url, max(fetched_at) AS last_at FROM f GROUP BY url)
SELECT skill, posting_url, scraped_at, job_category, v[2] AS page_id, v[1] AS fetched_at, last_at > v[1] AS outdated
FROM m LEFT JOIN v USING (n) LEFT JOIN last ON url = posting_url
"""


@dataclass
class CrawlState:
    """The intermediate tables of one pass over a stored crawl."""

    pages: DataFrame
    boards: DataFrame
    categories: DataFrame
    saved_index: DataFrame | None = None

    @cached_property
    def index(self) -> DataFrame:
        """The crawl index, parsed once per run (or read from saved progress)."""
        if self.saved_index is not None:
            return self.saved_index
        return materialize(page_scan.index_pages(self.pages))

    @cached_property
    def fetches(self) -> DataFrame:
        return crawl.fetches(self.index)

    @cached_property
    def latest_by_key(self) -> DataFrame:
        return materialize(crawl.latest_fetches(self.fetches, strip_fragment("url")))

    @cached_property
    def latest_exact(self) -> DataFrame:
        return materialize(crawl.latest_fetches(self.fetches))

    @cached_property
    def seeds(self) -> DataFrame:
        return crawl.seed_urls(self.boards, self.categories)

    @cached_property
    def nexts(self) -> DataFrame:
        return crawl.next_links(self.index)

    @cached_property
    def links(self) -> DataFrame:
        return crawl.posting_links(self.index)

    @cached_property
    def tags(self) -> DataFrame:
        return crawl.requirement_tags(self.index)

    @cached_property
    def reach(self) -> DataFrame:
        return crawl.pagination_reach(self.seeds, self.latest_by_key, self.nexts)

    @cached_property
    def linked(self) -> DataFrame:
        return materialize(crawl.listing_links(self.reach, self.latest_by_key, self.links))

    @cached_property
    def owner(self) -> DataFrame:
        return crawl.posting_owner(self.linked)

    def mentions(self) -> DataFrame:
        return crawl.harvest(self.owner, self.latest_exact, self.tags)


def crawl_state(spark: SparkSession, tables_dir: str) -> CrawlState:
    """The crawl tables of ``tables_dir``, ready for traversal."""
    return CrawlState(
        tables.crawl_pages(spark, tables_dir),
        tables.job_boards(spark, tables_dir),
        tables.job_categories(spark, tables_dir),
    )


def seed_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first listing URL of every category on every board."""
    return crawl.seed_urls(tables.job_boards(spark, tables_dir), tables.job_categories(spark, tables_dir))


def dead_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed URLs that name no fetched page."""
    seeds = seed_urls(spark, tables_dir)
    fetched = tables.crawl_pages(spark, tables_dir).select("url")
    return seeds.join(fetched, "url", "left_anti").select("board_id", "job_category", "url")


def url_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job category each fetched page's URL names."""
    pages = tables.crawl_pages(spark, tables_dir)
    return pages.select("page_id", "url", category_from_url("url").alias("job_category"))


def latest_page_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest fetch of every URL with all its columns, and how often it was fetched.

    The latest fetches are chosen by a narrow aggregate; page bodies are read where they are
    stored and never cross a shuffle.
    """
    pages = tables.crawl_pages(spark, tables_dir)
    narrow = pages.select(
        "page_id", "url", "board_id", "fetched_at", "http_status", F.lit(True).alias("has_body")
    )
    latest = materialize(crawl.latest_fetches(narrow).select("page_id", "n_fetches"))
    return join_in_place(pages, latest, "page_id").select(
        "page_id", "url", "board_id", "fetched_at", "http_status", "content_type", "html", "n_fetches"
    )


def board_crawl_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per board: fetches, distinct URLs, listing and posting URLs, failures and time range."""
    fetch_rows = tables.crawl_pages(spark, tables_dir).select("board_id", "url", "http_status", "fetched_at")
    return crawl.board_summary(tables.job_boards(spark, tables_dir), fetch_rows)


def listing_posting_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting links of every fetched page, in document order, made absolute."""
    index = page_scan.index_pages(tables.crawl_pages(spark, tables_dir), kinds=("link",))
    return crawl.posting_links(index)


def listing_next_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fetched page's next-page link, resolved against the page URL."""
    index = page_scan.index_pages(tables.crawl_pages(spark, tables_dir), kinds=("next",))
    return crawl.next_links(index)


def requirement_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requirement tag texts of every fetched page, one row per direct text node."""
    index = page_scan.index_pages(tables.crawl_pages(spark, tables_dir), kinds=("tag",))
    return crawl.requirement_tags(index)


def pagination_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings reachable from each seed through next-page links, with the fewest steps."""
    return crawl_state(spark, tables_dir).reach


def posting_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every posting linked from reached listings, owned by the smallest linking category."""
    return crawl_state(spark, tables_dir).owner


def shared_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings linked under several categories, with all of them and the owner."""
    return crawl.shared_postings(crawl_state(spark, tables_dir).linked)


def posting_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each owned posting with its latest fetched page and the owner category."""
    state = crawl_state(spark, tables_dir)
    chosen = crawl.owned_latest(state.owner, state.latest_exact).select("posting_url", "job_category", "page_id")
    pages = state.pages.select("page_id", "fetched_at", "http_status", "html")
    return join_in_place(pages, materialize(chosen), "page_id").select(
        "posting_url", "job_category", "page_id", "fetched_at", "http_status", "html"
    )


def dead_posting_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owned postings whose page cannot give tags: missing, failed or empty."""
    state = crawl_state(spark, tables_dir)
    return crawl.dead_posting_links(state.owner, state.latest_exact)


def next_crawl_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every URL a crawler must fetch next: known seeds, next pages and postings without a usable page."""
    state = crawl_state(spark, tables_dir)
    dead = crawl.dead_posting_links(state.owner, state.latest_exact)
    return crawl.next_urls(state.seeds, state.reach, state.latest_by_key, state.nexts, dead)


def unreachable_listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched listing pages that no seed reaches through next-page links."""
    state = crawl_state(spark, tables_dir)
    fetch_rows = state.pages.select("url", "board_id")
    return crawl.unreachable_listings(fetch_rows, state.reach)


def crawl_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetched page a full crawl from the seeds visits, with the fewest link steps."""
    state = crawl_state(spark, tables_dir)
    return crawl.crawl_closure(state.seeds, state.latest_by_key, state.nexts, state.links)


def harvest_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skill mentions harvested from the stored crawl: (skill, job_category)."""
    return crawl_state(spark, tables_dir).mentions()


def refetch_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requirement tags added or removed between a posting's first and latest successful fetch."""
    return crawl.refetch_tag_changes(tables.crawl_pages(spark, tables_dir))


def page_versions(mentions: DataFrame, pages: DataFrame) -> DataFrame:
    """Add page_id, fetched_at and outdated to ``mentions``: the fetch each was scraped from.

    That is the last fetch of exactly its URL with status 200 and a body, not after the
    mention; it is outdated once a later such fetch exists.
    """
    usable = pages.where((F.col("http_status") == 200) & F.col("html").isNotNull()).select("url", "page_id", "fetched_at")
    latest = materialize(usable.groupBy("url").agg(F.max("fetched_at").alias("last_at")))
    fetches = usable.join(latest, "url").withColumn("outdated", F.col("last_at") > F.col("fetched_at"))
    traced = with_last_event(mentions, fetches, ("posting_url", "url"), ("scraped_at", "fetched_at"), "page_id", "version")
    return traced.select(*mentions.columns, "version.page_id", "version.fetched_at", "version.outdated")


def mention_page_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every mention with the version of the page it was scraped from."""
    mentions = tables.skill_mentions(spark, tables_dir).select("skill", "posting_url", "scraped_at", "job_category")
    return page_versions(mentions, tables.crawl_pages(spark, tables_dir))


def restyled_board_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requirement tags of pages whose board has changed its markup."""
    restyled = tables.restyled_pages(spark, tables_dir)
    selectors = materialize(markup.learn_selectors(restyled, tables.crawl_pages(spark, tables_dir)))
    return markup.extract_tags(restyled, selectors)
