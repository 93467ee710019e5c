"""One lenient pass over stored HTML pages, run inside Spark tasks.

Spark's XPath functions need well-formed XML, and stored pages are not: they have
unclosed tags, stray end tags and markup inside scripts.  Each task therefore feeds its
pages, in Arrow batches, to the standard library's tolerant ``html.parser`` and emits
narrow rows of what it found; the HTML itself never crosses a shuffle.

Three kinds of rows come out of the pass, numbered per page in document order:

* ``link``: an ``a`` with an ``href`` whose class contains a marker substring
  (``posting-list-item``); ``value`` is the decoded href.
* ``next``: the last ``a`` with an ``href`` inside an ``li`` whose class has the pager
  token (``page-item``); ``value`` is the href, ``target`` the URL it resolves to
  against the page URL (null for an empty or malformed href, which ends a chain).
* ``tag``: a text node directly inside a ``button`` that lies, inner to outer, within
  ``common-posting-item-tag``, ``h3`` and ``common-posting-requirements``; ``value``
  is the text with Unicode white space stripped from both ends.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser
from urllib.parse import urljoin, urldefrag

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Ship this module's code with the tasks, so that Python workers need not have the
# package installed; it depends only on the standard library and pyarrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Start tags that implicitly close an open <p>.
CLOSES_P = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul li".split()
)
# Elements a <p> may be nested in without blocking the implicit close.
PHRASING = frozenset("a abbr b bdi bdo cite code em font i kbd mark q s samp small span strong sub sup u".split())


@dataclass(frozen=True)
class ScanRules:
    """Selectors of the pass; the defaults describe the job boards' markup."""

    link_class_part: str = "posting-list-item"
    pager_item_class: str = "page-item"
    tag_path: tuple[str, ...] = ("common-posting-requirements", "h3", "common-posting-item-tag", "button")


class _PageScanner(HTMLParser):
    def __init__(self, rules: ScanRules, kinds: frozenset[str]):
        super().__init__(convert_charrefs=True)
        self.rules = rules
        self.kinds = kinds
        self.stack: list[tuple[str, bool]] = []  # (tag, is pager item)
        self.pager_depth = 0
        self.links: list[str] = []
        self.next_href: str | None = None
        self.tags: list[str] = []
        self.text: list[str] = []
        self.text_is_tag = False

    # -- text nodes -------------------------------------------------------------
    def _flush(self) -> None:
        if self.text:
            if self.text_is_tag:
                self.tags.append("".join(self.text).strip())
            self.text = []
        self.text_is_tag = False

    def _in_tag_path(self) -> bool:
        path = self.rules.tag_path
        if not self.stack or self.stack[-1][0] != path[-1]:
            return False
        want = len(path) - 2
        for tag, _ in reversed(self.stack[:-1]):
            if want >= 0 and tag == path[want]:
                want -= 1
        return want < 0

    def handle_data(self, data: str) -> None:
        if not self.text:
            self.text_is_tag = "tag" in self.kinds and self._in_tag_path()
        self.text.append(data)

    # -- elements ---------------------------------------------------------------
    def _pop_to(self, index: int) -> None:
        while len(self.stack) > index:
            _, pager = self.stack.pop()
            if pager:
                self.pager_depth -= 1

    def _implicit_close(self, tag: str) -> None:
        if tag in CLOSES_P:
            for i in range(len(self.stack) - 1, -1, -1):
                name = self.stack[i][0]
                if name == "p":
                    self._pop_to(i)
                    break
                if name not in PHRASING:
                    break
        if tag == "li":
            for i in range(len(self.stack) - 1, -1, -1):
                name = self.stack[i][0]
                if name == "li":
                    self._pop_to(i)
                    break
                if name in ("ul", "ol", "menu"):
                    break

    def _anchor(self, attrs: list[tuple[str, str | None]]) -> None:
        href = None
        has_href = False
        cls = next((v or "" for k, v in attrs if k == "class"), "")
        for name, value in attrs:
            if name == "href" and not has_href:
                has_href, href = True, value or ""
        if not has_href:
            return
        if "link" in self.kinds and self.rules.link_class_part in cls:
            self.links.append(href)
        if "next" in self.kinds and self.pager_depth > 0:
            self.next_href = href

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._flush()
        self._implicit_close(tag)
        if tag == "a":
            self._anchor(attrs)
        if tag in VOID_ELEMENTS:
            return
        pager = False
        if tag == "li":
            cls = next((v or "" for k, v in attrs if k == "class"), "")
            pager = self.rules.pager_item_class in cls.split()
        self.stack.append((tag, pager))
        if pager:
            self.pager_depth += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._flush()
        self._implicit_close(tag)
        if tag == "a":
            self._anchor(attrs)

    def handle_endtag(self, tag: str) -> None:
        self._flush()
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                self._pop_to(i)
                return
        # An end tag with no open element is ignored.

    def handle_comment(self, data: str) -> None:
        self._flush()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip a section such as ``<![if x]>``, known or not, and parse on after it."""
        end = self.rawdata.find(">", i + 3)
        return end + 1 if end >= 0 else -1

    def close(self) -> None:
        super().close()
        self._flush()


def scan_page(
    url: str | None, html: str | None, kinds: Sequence[str] = ("link", "next", "tag"), rules: ScanRules = ScanRules()
) -> list[tuple[str, int, str, str | None]]:
    """(kind, pos, value, target) rows found in one page."""
    if html is None:
        return []
    scanner = _PageScanner(rules, frozenset(kinds))
    scanner.feed(html)
    scanner.close()
    rows: list[tuple[str, int, str, str | None]] = []
    for i, href in enumerate(scanner.links, 1):
        rows.append(("link", i, href, None))
    if scanner.next_href is not None:
        href = scanner.next_href
        try:
            target = urldefrag(urljoin(url or "", href))[0] if href != "" else None
        except ValueError:  # no URL, such as one with an unclosed [ in its host
            target = None
        rows.append(("next", 1, href, target))
    for i, text in enumerate(scanner.tags, 1):
        rows.append(("tag", i, text, None))
    return rows


# Pages read between two outputs, so that a task holds the rows of few pages however many it reads.
PAGES_AT_A_TIME = 100


def page_batches(rows_of: Callable[..., Iterable[tuple]], fields: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Apply ``rows_of``, which takes the values of one page and gives rows, to Arrow batches of pages."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_AT_A_TIME):
                part = batch.slice(start, PAGES_AT_A_TIME)
                rows = [row for page in zip(*(column.to_pylist() for column in part.columns)) for row in rows_of(*page)]
                columns = zip(*rows) if rows else [()] * len(fields)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields)

    return read


def map_pages(pages: DataFrame, rows_of: Callable[..., Iterable[tuple]], schema: str) -> DataFrame:
    """The rows that ``rows_of`` gives for the columns of each page, made where the pages are read."""
    kinds = StructType.fromDDL(schema)
    return pages.mapInArrow(page_batches(rows_of, to_arrow_schema(kinds)), kinds)


def _index_rows(kinds: tuple[str, ...], rules: ScanRules) -> Callable[..., Iterator[tuple]]:
    def rows(page_id, url, board_id, fetched_us, status, html) -> Iterator[tuple]:
        page = (page_id, url, board_id, fetched_us, status, html is not None)
        yield (*page, "fetch", 0, None, None)
        if status == 200 and html is not None:
            for found in scan_page(url, html, kinds, rules):
                yield (*page, *found)

    return rows


_INDEX_SCHEMA = (
    "page_id bigint, url string, board_id bigint, fetched_us bigint, http_status int, has_body boolean, "
    "kind string, pos int, value string, target string"
)


def spread_for_parsing(pages: DataFrame) -> DataFrame:
    """Give the parse at least one task with pages per core.

    A large crawl is parsed where it is read.  Only when fewer tasks than the session has cores
    would get any pages are the rows dealt round-robin over that many tasks first.  A file gives
    its pages to one task for each row group, however many splits it is read in, so tasks with
    pages are counted, not splits.  In a stream they can't be, so its pages are always dealt.
    """
    cores = pages.sparkSession.sparkContext.defaultParallelism
    if pages.isStreaming or pages.rdd.getNumPartitions() < cores or pages.select(F.spark_partition_id()).distinct().count() < cores:
        return pages.repartition(cores)
    return pages


def index_pages(
    pages: DataFrame, kinds: Sequence[str] = ("link", "next", "tag"), rules: ScanRules = ScanRules()
) -> DataFrame:
    """The crawl index: one ``fetch`` row per stored fetch plus the rows found in its body.

    Columns: page_id, url, board_id, fetched_at, http_status, has_body, kind, pos,
    value, target.  Only fetches with status 200 and a body are parsed.  The pass runs
    map-side in Arrow batches, so the HTML is read once and never shuffled; everything
    downstream (latest fetches, links, pagination, tags) works on this narrow table.
    """
    source = spread_for_parsing(
        pages.select(
            "page_id",
            "url",
            "board_id",
            F.unix_micros("fetched_at").alias("fetched_us"),
            "http_status",
            "html",
        )
    )
    scanned = map_pages(source, _index_rows(tuple(kinds), rules), _INDEX_SCHEMA)
    return scanned.select(
        "page_id",
        "url",
        "board_id",
        F.timestamp_micros("fetched_us").alias("fetched_at"),
        "http_status",
        "has_body",
        "kind",
        "pos",
        "value",
        "target",
    )
