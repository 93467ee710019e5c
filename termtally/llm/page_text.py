"""The main text of web pages, by rules over their blocks in two passes.

A page is cut into blocks at block-level tags.  The first pass decides by itself where it
can: blocks of menus, forms, adverts and the like, and blocks that are mostly links, are
left out; long blocks with many function words are text.  On pages in a language whose
function words aren't known, length and links decide.  The second pass gives each undecided,
mostly short block the label of the nearest decided one in the same article or other section.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from .batches import map_texts
from .quality_rules import STOP_WORDS

LINK_SHARE = 0.33
SHORT = 70
STOP_WORD_SHARE = 0.12

#: Elements whose content is never text of the page.
HIDDEN = frozenset(
    "script style title noscript template textarea select datalist button iframe svg object canvas audio video".split()
)
#: Elements that hold other blocks.
CONTAINERS = frozenset(
    "html body div section article main nav header footer aside form ul ol dl table fieldset figure menu dialog".split()
)
#: Elements that start and end a block without holding others.
BLOCKS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr td th blockquote pre hr address figcaption caption legend summary details thead tbody tfoot head option".split()
)
BOILERPLATE = frozenset("nav footer aside form menu dialog".split())
#: Elements that hold the text or name a part of it, whatever their class says.
UNMARKED = frozenset("html body main article h1 h2 h3 h4 h5 h6".split())
_AROUND = (
    "ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe"
    "|menu|nav|navbar|navigation|breadcrumbs?|sidebar|related|share|social|comments?|disqus|footer|copyright|login|search"
)
#: Names (class, id or role) that mark what is around the text.  All parts of a name must say
#: so or be neutral: site-footer and cookie-banner do, has-sidebar and search-api do not.
MARKS = re.compile(
    rf"(?<!\S)(?:(?:site|page|main|global|top|bottom|primary|secondary)[_-])*(?:{_AROUND})"
    rf"(?:[_-](?:{_AROUND}|container|wrapper|wrap|box|bar|list|links|widget|block|area|section|buttons|posts))*(?!\S)",
    re.IGNORECASE,
)
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][A-Za-z0-9:-]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<[/A-Za-z!?][^>]*(?:>|\Z)""", re.DOTALL
)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_STOP = frozenset(STOP_WORDS)


@dataclass
class Block:
    """Text between two block-level tags."""

    section: int = 0  # number of the article or other container that it belongs to
    in_article: bool = False
    outside: bool = False  # in a menu, form, advert ...
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""

    def stop_words(self) -> tuple[int, int]:
        """The number of function words and of all words, if the block is long and may be text."""
        if self.outside or len(self.text) < SHORT or self.linked > LINK_SHARE * len(self.text):
            return 0, 0
        words = self.text.lower().split()
        return sum(w in _STOP for w in words), len(words)

    def label(self, known_language: bool) -> bool | None:
        """True: text, False: not, None: not to be told by itself."""
        if self.outside or self.linked > LINK_SHARE * len(self.text):
            return False
        if len(self.text) < SHORT:
            return None
        stop, words = self.stop_words()
        if not known_language or stop >= STOP_WORD_SHARE * words:
            return True
        return None if self.in_article else False


def blocks_of(page: str) -> list[Block]:
    """The blocks of a page that have text, in order.  Broken markup is read as it comes."""
    found: list[Block] = []
    block = Block()
    open_: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]  # tag, section, in an article, outside
    count = Counter([""])  # open containers by tag
    endless: set[str] = set()  # hidden elements without an end tag further on
    sections = at = 0
    links = 0  # containers that were open where the present link began; 0: no link

    def add(text: str) -> None:
        if text:
            text = html.unescape(text) if "&" in text else text
            block.parts.append(text)
            if links:
                block.linked += len(text.strip())

    def ended(outside: bool = False) -> Block:
        block.text = " ".join("".join(block.parts).split())
        if block.text:
            found.append(block)
        _, section, article, out = open_[-1]
        return Block(section, article, out or outside)

    while m := _TAG.search(page, at):
        add(page[at : m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag, closing = m[2].lower(), bool(m[1])
        if tag == "a":
            links = 0 if closing else len(open_)
        elif tag == "br":
            block.parts.append(" ")
        elif tag in HIDDEN:
            if not closing and not m[3].endswith("/") and tag not in endless:
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
                if end:
                    at = end.end()
                else:
                    endless.add(tag)
        elif tag in CONTAINERS or tag in BLOCKS:
            names = "" if closing or tag in UNMARKED or "=" not in m[3] else " ".join(filter(None, sum(_NAMES.findall(m[3]), ())))
            marked = tag == "option" and not closing or bool(names and MARKS.search(names))
            if tag in CONTAINERS:
                if closing:
                    while count[tag]:
                        last = open_.pop()[0]
                        count[last] -= 1
                        if last == tag:
                            break
                    if links > len(open_):  # the link was not ended
                        links = 0
                else:
                    _, section, article, out = open_[-1]
                    if tag in ("article", "main") or (tag in BOILERPLATE or marked):
                        sections += 1
                        section = sections
                    article = article or tag in ("article", "main")
                    out = out or marked or tag in BOILERPLATE or tag == "header" and not article
                    open_.append((tag, section, article, out))
                    count[tag] += 1
                marked = False
            block = ended(marked)
    add(page[at:])
    ended()
    return found


def main_text(page: str) -> str:
    """The text blocks of a page, joined by an empty line."""
    blocks = blocks_of(page)
    stop, words = map(sum, zip((0, 0), *(b.stop_words() for b in blocks)))
    labels = [b.label(stop >= STOP_WORD_SHARE / 2 * words) for b in blocks]
    # Nearest decided neighbour before and after, as (distance, label), within a section.
    before: list[tuple[int, bool] | None] = []
    seen: dict[int, tuple[int, bool]] = {}
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        seen.clear()
        near = []
        for i in order:
            s = blocks[i].section
            near.append((abs(i - seen[s][0]), seen[s][1]) if s in seen else None)
            if labels[i] is not None:
                seen[s] = i, labels[i]
        before, after = (near, before) if order.step > 0 else (before, near[::-1])
    kept = []
    for b, label, *near in zip(blocks, labels, before, after):
        if label is None:
            # At equal distance text wins; without a decided neighbour an article is text.
            decided = [n for n in near if n]
            label = min(decided, key=lambda n: (n[0], not n[1]))[1] if decided else b.in_article
        if label:
            kept.append(b.text)
    return "\n\n".join(kept)


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars: the main text of every page.

    Character references are decoded, white space within a block becomes one space, and
    blocks are joined by an empty line.  A page that is null, empty or without text has an
    empty text.  Each input row gives one row, repeated rows too.
    """

    def work():
        def do(keys: list, texts: list) -> list[list]:
            found = [main_text(t) if t else "" for t in texts]
            return [[k["page_id"] for k in keys], [k["url"] for k in keys], found, list(map(len, found))]

        return do

    from pyspark.sql import functions as F

    kinds = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}
    keyed = pages.select(F.struct("page_id", "url").alias("key"), "html")
    schema = f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars bigint"
    return map_texts(keyed, work, schema, "key", "html")
