"""Learn where restyled pages hold their tags, from pages whose tags are known already.

Every text of a page has a path of elements with their classes.  On pages whose tags are known
from an earlier fetch, the ends of those paths that mostly lead to known tags are selectors of
their board.  How many elements an end needs is learned too: as few as possible, but enough
to tell requirement tags from other places that use the same elements.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termtally.operators import crawl, page_scan
from termtally.workspace import bounded_broadcast, materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Pages of a board that selectors are learned from, and elements of a path they may name.
SAMPLE_PAGES = 500
MAX_STEPS = 8


class _PathScanner(page_scan._PageScanner):
    """Collects every text with the path of the element it lies in directly."""

    def __init__(self) -> None:
        super().__init__(page_scan.ScanRules(), frozenset())
        self.path: list[str] = []
        self.found: list[tuple[str, str]] = []

    def _flush(self) -> None:
        if self.text:
            self.found.append((" ".join(self.path[-MAX_STEPS:]), "".join(self.text).strip()))
        super()._flush()

    def _pop_to(self, index: int) -> None:
        super()._pop_to(index)
        del self.path[index:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        super().handle_starttag(tag, attrs)
        if len(self.stack) > len(self.path):
            names = next((v or "" for k, v in attrs if k == "class"), "").split()
            self.path.append(".".join([tag, *sorted(names)]))


def texts_with_paths(html: str) -> list[tuple[str, str]]:
    """(path, text) of every text node, in document order."""
    scanner = _PathScanner()
    scanner.feed(html)
    scanner.close()
    return scanner.found


def path_end(path: str, steps: int) -> str:
    return " ".join(path.split(" ")[-steps:])


def _usable(pages: DataFrame) -> DataFrame:
    return pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())


def learn_selectors(restyled: DataFrame, earlier: DataFrame, sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """(board_id, steps, ends): for each board, the path ends that hold requirement tags.

    ``earlier`` has fetches of some of the same URLs with the old markup.  At most
    ``sample_pages`` of a board's known pages are read; boards without any have no row.
    """
    order = F.struct("fetched_at", "page_id")
    old = _usable(earlier).groupBy("url").agg(F.max_by("page_id", order).alias("old_id"))
    new = _usable(restyled).groupBy("url", "board_id").agg(F.max_by("page_id", order).alias("new_id"))
    chosen = Window.partitionBy("board_id").orderBy(F.xxhash64("url"), "url")
    sample = materialize(new.join(old, "url").withColumn("n", F.row_number().over(chosen)).where(F.col("n") <= sample_pages))
    sample = bounded_broadcast(sample)

    old_pages = earlier.join(sample.select(F.col("old_id").alias("page_id")), "page_id", "left_semi")
    known = crawl.requirement_tags(page_scan.index_pages(old_pages, kinds=("tag",))).where("skill != ''")
    known = known.select("url", F.col("skill").alias("text"), F.lit(1).alias("hit")).distinct()

    def read(url: str, board: int, html: str) -> Iterator[tuple]:
        for path, text in texts_with_paths(html):
            if text:
                for steps in range(1, min(MAX_STEPS, path.count(" ") + 1) + 1):
                    yield url, board, steps, path_end(path, steps), text

    new_pages = restyled.join(sample.select(F.col("new_id").alias("page_id")), "page_id", "left_semi")
    texts = page_scan.map_pages(
        new_pages.select("url", "board_id", "html"), read, "url string, board_id long, steps int, path string, text string"
    )
    counted = texts.join(known, ["url", "text"], "left").groupBy("board_id", "steps", "path").agg(
        F.count("hit").alias("hits"), F.count(F.lit(1)).alias("n")
    )
    # Known tags that a number of steps finds, less the other texts that it takes along.
    ends = counted.where("2 * hits > n").groupBy("board_id", "steps").agg(
        F.sum(2 * F.col("hits") - F.col("n")).alias("gain"), F.array_sort(F.collect_list("path")).alias("ends")
    )
    return ends.groupBy("board_id").agg(F.max_by(F.struct("steps", "ends"), F.struct("gain", -F.col("steps"))).alias("s")).select(
        "board_id", "s.steps", "s.ends"
    )


def extract_tags(pages: DataFrame, selectors: DataFrame) -> DataFrame:
    """(page_id, url, pos, skill): texts at their board's selectors, stripped, in document order.

    Bodies are read where they are stored.  Failed and empty pages give no rows, nor do boards
    without selectors.
    """

    def read(page_id: int, url: str, html: str, steps: int, ends: list[str]) -> Iterator[tuple]:
        wanted = set(ends)
        texts = [text for path, text in texts_with_paths(html) if path_end(path, steps) in wanted]
        return ((page_id, url, pos, text) for pos, text in enumerate(texts, 1))

    source = _usable(pages).join(bounded_broadcast(selectors), "board_id").select("page_id", "url", "html", "steps", "ends")
    return page_scan.map_pages(source, read, "page_id long, url string, pos int, skill string")
