"""Tags of restyled pages: stored pages get new elements and class names and must keep their tags."""

import pyarrow as pa
from pyspark.sql import functions as F

from conftest import bag
from termtally.operators import markup, page_scan
from termtally.plans import crawling
from termtally.sources import tables


def restyled(pages, rename):
    """The same pages with other elements, their names different on every board."""
    html = F.col("html")
    for old, new in rename.items():
        html = F.regexp_replace(html, F.lit(f"<{old}( [^>]*)?>"), F.concat(F.lit(f'<{new} class="{old[-3:]}'), "board_id", F.lit('">')))
        html = F.regexp_replace(html, f"</{old}>", f"</{new}>")
    return pages.withColumn("html", html)


def test_restyled_pages_keep_their_tags(spark, sf001):
    pages = tables.crawl_pages(spark, sf001).where(F.col("url").contains("/job/"))
    new = restyled(pages, {"common-posting-requirements": "section", "common-posting-item-tag": "div", "button": "em"})
    known = pages.where(F.crc32("url") % 3 == 0)
    selectors = markup.learn_selectors(new.drop("content_type"), known)
    got = markup.extract_tags(new, selectors).collect()
    boards = [r.board_id for r in selectors.collect()]
    ids = pages.where(F.col("board_id").isin(boards)).select("page_id")
    want = crawling.requirement_tags(spark, sf001).join(ids, "page_id").select("page_id", "url", "pos", "skill").collect()
    assert boards and len(want) > 1000
    right = len(set(map(tuple, got)) & set(map(tuple, want)))
    assert right >= 0.99 * len(want) and right >= 0.99 * len(got)


def test_selectors_tell_requirements_from_similar_offers(spark):
    """Made-up pages whose similar offers use the same elements in another place."""
    skills = ["Go", "Rust", "C#", "SQL", "R", "Lua", "Perl", "Ada"]
    old, new = [], []
    for i in range(20):
        tags, others = [skills[i % 8], skills[(i + 3) % 8], " "], [skills[(i + 5) % 8], skills[(i + 6) % 8]]
        body = "".join(f"<button>{t}</button>" for t in tags)
        old.append((i, f"u{i}", "2026-01-01", 200, f"<common-posting-requirements><h3><common-posting-item-tag>{body}</common-posting-item-tag></h3></common-posting-requirements>"))
        item = lambda t: f'<li class="t x">{t}</li>'
        new.append((100 + i, f"u{i}", 7, "2026-02-01", 200 if i else 500,
                    f"<p>Go<ul class=must>{''.join(map(item, tags))}</ul><h2>Go</h2><ul class=more>{''.join(map(item, others))}</ul>" if i != 1 else None))
    new.append((500, "unknown", 7, "2026-02-01", 200, '<ul class="must"><li class="x t">a<b>new</b>b</li></ul>'))
    new.append((501, "unknown", 8, "2026-02-01", 200, "<li>another board</li>"))
    columns = "fetched_at string, http_status int, html string"
    pages = spark.createDataFrame(new, f"page_id long, url string, board_id long, {columns}")
    earlier = spark.createDataFrame(old, f"page_id long, url string, {columns}").withColumn("board_id", F.lit(7)).withColumn("fetched_at", F.to_timestamp("fetched_at"))
    selectors = markup.learn_selectors(pages, earlier)
    assert bag(selectors.collect()) == [(7, 2, ("ul.must li.t.x",))]
    got = markup.extract_tags(pages, selectors).collect()
    want = [(100 + i, f"u{i}", pos, t) for i in range(2, 20) for pos, t in enumerate([skills[i % 8], skills[(i + 3) % 8], ""], 1)]
    assert bag(got) == bag([*want, (500, "unknown", 1, "a"), (500, "unknown", 2, "b")])
    assert markup.extract_tags(pages, markup.learn_selectors(pages, earlier.limit(0))).count() == 0


def test_rows_of_few_pages_are_held_at_a_time():
    pages = pa.RecordBatch.from_pydict({"page_id": list(range(1_050)), "n": [i % 3 for i in range(1_050)]})
    read = page_scan.page_batches(lambda page_id, n: [(page_id,)] * n, pa.schema({"page_id": pa.int64()}))
    found = [part.column(0).to_pylist() for part in read(iter([pages, pages.slice(0, 1)]))]
    assert sum(found, []) == [i for i in range(1_050) for _ in range(i % 3)]
    assert max(len(set(part)) for part in found) <= page_scan.PAGES_AT_A_TIME
