"""Link traversal over a stored crawl: seeds, latest fetches, pagination and posting ownership.

A crawl is re-aimed from live fetching to a table of stored fetches.  Pages are
identified by URL without fragment, and a URL's content is its latest fetch (largest
fetched_at, then largest page_id).  Everything here works on the narrow crawl index
(see ``page_scan.index_pages``), never on HTML.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.operators import chains, page_scan
from termtally.functions.urls import category_from_url, strip_fragment, url_kind, url_origin, url_path
from termtally.workspace import DEFAULT_BROADCAST_ROWS, bounded_broadcast, materialize

# Next-page chains are followed 2^PATH_STEP_LOG pages per round for this many rounds,
# then by doubling.
PATH_STEP_LOG = 3
BREADTH_FIRST_ROUNDS = 16


def seed_urls(boards: DataFrame, categories: DataFrame, first_page: str = "?page=1") -> DataFrame:
    """(board_id, job_category, url): the first listing URL of every category on every board.

    Plain concatenation of base URL, category and first-page query, with no escaping,
    trimming or slash added.  The output is by definition boards x categories; the
    category side is broadcast if it is small.
    """
    cats = bounded_broadcast(categories.select("job_category").distinct())
    return boards.select("board_id", "base_url").crossJoin(cats).select(
        "board_id", "job_category", F.concat("base_url", "job_category", F.lit(first_page)).alias("url")
    )


def fetches(index: DataFrame) -> DataFrame:
    """(page_id, url, board_id, fetched_at, http_status, has_body): one row per stored fetch."""
    return index.where(F.col("kind") == "fetch").select(
        "page_id", "url", "board_id", "fetched_at", "http_status", "has_body"
    )


def latest_fetches(fetch_rows: DataFrame, key: Column | None = None) -> DataFrame:
    """(key, page_id, fetched_at, http_status, has_body, n_fetches): the latest fetch per key.

    ``key`` defaults to the exact URL.  A narrow aggregate with a map-side partial
    step, so a URL fetched very often does not overload one task.
    """
    key = F.col("url") if key is None else key
    order = F.struct("fetched_at", "page_id")
    latest = F.max_by(F.struct("page_id", "fetched_at", "http_status", "has_body"), order)
    agg = fetch_rows.groupBy(key.alias("key")).agg(latest.alias("l"), F.count(F.lit(1)).alias("n_fetches"))
    return agg.select(
        "key",
        F.col("l.page_id").alias("page_id"),
        F.col("l.fetched_at").alias("fetched_at"),
        F.col("l.http_status").alias("http_status"),
        F.col("l.has_body").alias("has_body"),
        "n_fetches",
    )


def usable(latest: DataFrame) -> Column:
    return (latest["http_status"] == 200) & latest["has_body"]


def next_links(index: DataFrame) -> DataFrame:
    """(page_id, url, href, next_url): the pager's last link of each parsed page."""
    return index.where(F.col("kind") == "next").select(
        "page_id", "url", F.col("value").alias("href"), F.col("target").alias("next_url")
    )


def posting_links(index: DataFrame) -> DataFrame:
    """(page_id, url, pos, href, posting_url): marked links, made absolute with the page's origin."""
    return index.where(F.col("kind") == "link").select(
        "page_id", "url", "pos", F.col("value").alias("href"), F.concat(url_origin("url"), F.col("value")).alias("posting_url")
    )


def requirement_tags(index: DataFrame) -> DataFrame:
    """(page_id, url, pos, skill): stripped requirement tag texts of each parsed page."""
    return index.where(F.col("kind") == "tag").select("page_id", "url", "pos", F.col("value").alias("skill"))


def pagination_edges(latest_by_key: DataFrame, nexts: DataFrame) -> DataFrame:
    """(src, dst): next-page links of usable latest contents that point at fetched URLs."""
    sources = latest_by_key.where(usable(latest_by_key)).select(F.col("key").alias("src"), "page_id")
    links = nexts.where(F.col("next_url").isNotNull()).select("page_id", strip_fragment("next_url").alias("dst"))
    fetched = latest_by_key.select(F.col("key").alias("dst"))
    return materialize(sources.join(links, "page_id").select("src", "dst").join(fetched, "dst", "left_semi"))


def pagination_reach(seeds: DataFrame, latest_by_key: DataFrame, nexts: DataFrame) -> DataFrame:
    """(seed_url, job_category, url, depth): listings reachable from each seed by next-page links."""
    fetched = latest_by_key.select(F.col("key").alias("url"))
    start = (
        seeds.where(F.col("url").isNotNull())
        .select(F.col("url").alias("seed_url"), "job_category", strip_fragment("url").alias("url"))
        .join(fetched, "url", "left_semi")
    )
    carry = ["seed_url", "job_category"]
    edges = pagination_edges(latest_by_key, nexts)
    reached, frontier = chains.walk_rounds(start, edges, carry, PATH_STEP_LOG, BREADTH_FIRST_ROUNDS)
    if frontier is not None:
        # Long chains: finish the walks from the frontier by pointer doubling.
        rest = chains.walk_chains(frontier.select(*carry, "url"), edges, carry)
        at = frontier.select(*carry, "url", F.col("depth").alias("base"))
        continued = rest.join(at.withColumnRenamed("url", "from_url"), carry, "inner")
        # Each seed has one frontier page, so the join on the seed adds its depth.
        continued = continued.select(*carry, "url", (F.col("depth") + F.col("base")).cast("int").alias("depth"))
        reached = reached.unionByName(continued).groupBy(*carry, "url").agg(F.min("depth").alias("depth"))
    return reached.select("seed_url", "job_category", "url", "depth")


def listing_links(reach: DataFrame, latest_by_key: DataFrame, links: DataFrame) -> DataFrame:
    """(posting_url, job_category): posting links of reached listings' latest contents.

    The posting is identified without its fragment; the category is the one the
    listing URL names.
    """
    listings = reach.select("url").distinct()
    latest = latest_by_key.join(listings, latest_by_key["key"] == listings["url"], "left_semi").select(
        F.col("key").alias("listing_url"), "page_id"
    )
    return latest.join(links, "page_id").select(
        strip_fragment("posting_url").alias("posting_url"),
        category_from_url("listing_url").alias("job_category"),
    )


def posting_owner(linked: DataFrame) -> DataFrame:
    """(posting_url, job_category, n_categories): the smallest linking category owns a posting."""
    pairs = linked.distinct()
    return pairs.groupBy("posting_url").agg(
        F.min("job_category").alias("job_category"),
        F.count_distinct("job_category").cast("int").alias("n_categories"),
    )


def shared_postings(linked: DataFrame) -> DataFrame:
    """(posting_url, categories, owner): postings linked under two or more categories."""
    grouped = linked.distinct().groupBy("posting_url").agg(
        F.array_sort(F.collect_set("job_category")).alias("categories")
    )
    return grouped.where(F.size("categories") >= 2).select(
        "posting_url", "categories", F.element_at("categories", 1).alias("owner")
    )


def owned_latest(owner: DataFrame, latest_exact: DataFrame) -> DataFrame:
    """Owned postings joined with the latest fetch of exactly their URL (inner)."""
    return owner.join(latest_exact, owner["posting_url"] == latest_exact["key"]).drop("key", "n_categories")


def fetch_fault() -> Column:
    """Why a URL left-joined with its latest fetch has no usable page; null if it has one."""
    return (
        F.when(F.col("key").isNull(), F.lit("missing"))
        .when(F.col("http_status") != 200, F.concat(F.lit("status_"), F.col("http_status").cast("string")))
        .when(~F.col("has_body"), F.lit("empty"))
    )


def dead_posting_links(owner: DataFrame, latest_exact: DataFrame) -> DataFrame:
    """(posting_url, job_category, reason): owned postings whose page cannot give tags."""
    joined = owner.join(latest_exact, owner["posting_url"] == latest_exact["key"], "left")
    return joined.select("posting_url", "job_category", fetch_fault().alias("reason")).where("reason is not null")


def next_urls(seeds: DataFrame, reach: DataFrame, latest_by_key: DataFrame, nexts: DataFrame, dead: DataFrame) -> DataFrame:
    """(url, kind, job_category, reason): URLs the crawl knows of but has no usable page for.

    Listings are the seeds and the next pages of reached listings, postings the ``dead``
    ones; a URL that is both counts as a listing.
    """
    reached = latest_by_key.join(reach.select(F.col("url").alias("key")), "key", "left_semi").select("page_id")
    listings = seeds.select(strip_fragment("url").alias("url")).union(
        nexts.join(reached, "page_id", "left_semi").select(strip_fragment("next_url"))
    ).where("url is not null").distinct()
    wanted = listings.join(latest_by_key, listings["url"] == latest_by_key["key"], "left").select(
        "url", F.lit("listing").alias("kind"), category_from_url("url").alias("job_category"), fetch_fault().alias("reason")
    ).where("reason is not null")
    postings = dead.select(F.col("posting_url").alias("url"), F.lit("posting").alias("kind"), "job_category", "reason")
    return wanted.unionByName(postings.join(wanted.select("url"), "url", "left_anti"))


def harvest(owner: DataFrame, latest_exact: DataFrame, tags: DataFrame) -> DataFrame:
    """(skill, job_category): one row per tag text of each owned posting's usable latest page."""
    pages = owned_latest(owner, latest_exact).where(usable(latest_exact)).select("page_id", "job_category")
    return pages.join(tags.select("page_id", "skill"), "page_id").select("skill", "job_category")


def posting_edges(latest_by_key: DataFrame, links: DataFrame) -> DataFrame:
    """(src, dst): posting links of usable latest contents that point at fetched URLs."""
    sources = latest_by_key.where(usable(latest_by_key)).select(F.col("key").alias("src"), "page_id")
    targets = links.select("page_id", strip_fragment("posting_url").alias("dst"))
    fetched = latest_by_key.select(F.col("key").alias("dst"))
    return sources.join(targets, "page_id").select("src", "dst").distinct().join(fetched, "dst", "left_semi")


def crawl_closure(seeds: DataFrame, latest_by_key: DataFrame, nexts: DataFrame, links: DataFrame) -> DataFrame:
    """(url, depth, kind): every fetched page a full crawl from the seeds would visit.

    The crawl follows next-page and posting links of usable latest contents; depth is
    the fewest link steps from any seed.  Next-page chains are crossed eight pages per
    round (see ``chains.fewest_steps``), posting links one step at a time.
    """
    fetched = latest_by_key.select(F.col("key").alias("url"))
    start = seeds.where(F.col("url").isNotNull()).select(strip_fragment("url").alias("url")).join(
        fetched, "url", "left_semi"
    )
    next_edges = pagination_edges(latest_by_key, nexts)
    other = materialize(posting_edges(latest_by_key, links).join(next_edges, ["src", "dst"], "left_anti"))
    reached = chains.fewest_steps(start, next_edges, other, PATH_STEP_LOG)
    return reached.select("url", "depth", url_kind("url").alias("kind"))


def unreachable_listings(fetch_rows: DataFrame, reach: DataFrame) -> DataFrame:
    """(url, board_id, job_category): fetched listing URLs no seed reaches."""
    listings = (
        fetch_rows.where(url_path("url").startswith("/list/"))
        .groupBy("url")
        .agg(F.min("board_id").alias("board_id"))
    )
    return listings.join(reach.select("url").distinct(), "url", "left_anti").select(
        "url", "board_id", category_from_url("url").alias("job_category")
    )


def board_summary(boards: DataFrame, fetch_rows: DataFrame) -> DataFrame:
    """Per board: fetches, distinct URLs, listing and posting URLs, errors and fetch time range."""
    path = url_path("url")
    per_url = fetch_rows.groupBy("board_id", "url").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("http_status") != 200, F.lit(1))).alias("errors"),
        F.min("fetched_at").alias("first"),
        F.max("fetched_at").alias("last"),
    )
    per_board = per_url.groupBy("board_id").agg(
        F.sum("n").alias("n_fetches"),
        F.count(F.lit(1)).alias("n_urls"),
        F.count(F.when(path.startswith("/list/"), F.lit(1))).alias("n_listing_urls"),
        F.count(F.when(path.startswith("/job/"), F.lit(1))).alias("n_posting_urls"),
        F.sum("errors").alias("n_errors"),
        F.min("first").alias("first_fetch"),
        F.max("last").alias("last_fetch"),
    )
    joined = boards.select("board_id").join(per_board, "board_id", "left")
    return joined.select(
        "board_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
          ("n_fetches", "n_urls", "n_listing_urls", "n_posting_urls", "n_errors")],
        "first_fetch",
        "last_fetch",
    )


def refetched_ends(fetch_rows: DataFrame) -> DataFrame:
    """(url, first_page_id, last_page_id): URLs with two or more successful fetches.

    ``fetch_rows`` (page_id, url, fetched_at) holds only fetches with status 200 and a
    body.  First and last are ordered by fetched_at, then page_id; one narrow aggregate
    with a map-side partial step, so an often refetched URL is combined before the shuffle.
    """
    order = F.struct("fetched_at", "page_id")
    ends = fetch_rows.groupBy("url").agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by("page_id", order).alias("first_page_id"),
        F.max_by("page_id", order).alias("last_page_id"),
    )
    return ends.where(F.col("n") >= 2).select("url", "first_page_id", "last_page_id")


def tag_set_changes(ends: DataFrame, tags: DataFrame) -> DataFrame:
    """(url, skill, change): tags only in the last fetch are 'added', only in the first 'removed'.

    ``tags`` (page_id, skill) may hold other pages too; only the two ends of each URL
    are used, and empty tag texts are ignored.  Each side is a set, so repeats count once.
    """
    sides = ends.select(
        "url",
        F.inline(
            F.array(
                F.struct(F.col("first_page_id").alias("page_id"), F.lit(False).alias("is_last")),
                F.struct(F.col("last_page_id").alias("page_id"), F.lit(True).alias("is_last")),
            )
        ),
    )
    texts = tags.where(F.col("skill") != "").select("page_id", "skill").distinct()
    per_skill = sides.join(texts, "page_id").groupBy("url", "skill").agg(
        F.max(~F.col("is_last")).alias("in_first"), F.max("is_last").alias("in_last")
    )
    return per_skill.where(F.col("in_first") != F.col("in_last")).select(
        "url", "skill", F.when(F.col("in_last"), F.lit("added")).otherwise(F.lit("removed")).alias("change")
    )


def refetch_tag_changes(pages: DataFrame) -> DataFrame:
    """(url, skill, change) for URLs with two or more successful fetches (status 200, a body).

    The two ends of each refetched URL are chosen from narrow columns.  When their page
    ids are few enough to broadcast (checked by counting), only those pages are parsed;
    otherwise every successful page is parsed where it is read and the narrow tag rows
    are joined, so page bodies never cross a shuffle either way.
    """
    ok = pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())
    ends = materialize(refetched_ends(ok.select("page_id", "url", "fetched_at")))
    chosen = ends.select(F.explode(F.array("first_page_id", "last_page_id")).alias("page_id"))
    if chosen.count() <= DEFAULT_BROADCAST_ROWS:
        ok = ok.join(F.broadcast(chosen), "page_id", "left_semi")
    tags = requirement_tags(page_scan.index_pages(ok, kinds=("tag",)))
    return tag_set_changes(ends, tags)
