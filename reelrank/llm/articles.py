"""Main text of web pages by comparing each page with its nearest neighbour.

Pages of one host share their template. Each page is paired with the page of
other content whose URL path is nearest in its host, the two pages' text blocks,
menus and footers included, are aligned by their longest common subsequence, and
shared blocks are deleted. Copies of a page say nothing about its template, so
they are never paired. What a page marks up as its article is content even where
another page repeats it (reprints, quoted passages), so deletion spares it.

Menus that list other entries on every page, adverts and reader comments are not
shared, so a second step removes what the markup names as such among the blocks
that are left.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import batched, chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pages of one range, which one task orders.
PAGES_PER_RANGE = 2_000
# Articles that a task hands over together.
PAGES_AT_ONCE = 500
# Cells of an alignment whose rows are kept; larger ones are split first.
CELLS_AT_ONCE = 1 << 24

# Elements whose text a reader does not see as part of the page.
HIDDEN = frozenset("script style noscript template iframe object svg canvas head title".split())
# Elements that stand around an article.
AROUND = frozenset("nav header footer aside select button textarea dialog menu".split())
# Elements that may stand in a page's head; any other one ends it.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
# Elements with no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stand inside a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
# Names in a class, id or role that stand for parts around an article. Names
# like "with-sidebar" or "no-comments" describe what they enclose and do not count.
ASIDE = re.compile(
    r"(?:^|\s)(?:(?:site|main|page|post|article|entry|top|bottom|global|primary|secondary|user)[_-])?"
    r"(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|masthead|menu|"
    r"modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|related|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)"
    r"(?:[_-](?:area|banner|bar|block|body|box|buttons?|form|items?|links?|list|menu|notice|posts?|section|text|thread|top|bottom|\d+))*(?=$|\s)",
    re.I,
)
SPACE = re.compile(r"\s+")


@dataclass(frozen=True)
class Part:
    """Where in a page a text stands.

    ``outside`` is what the markup names as no part of the article.
    ``doubtful`` names an element that usually stands around an article but
    may enclose it: a form, or an aside with an article inside.
    """

    hidden: bool = False
    outside: bool = False
    article: bool = False
    doubtful: str = ""


Block = tuple[str, Part]


class PageBlocks(HTMLParser):
    """The visible text blocks of a page and where each one stands."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, Part]] = []
        self.text: list[str] = []

    def part(self) -> Part:
        return self.open[-1][1] if self.open else Part()

    def end_block(self) -> None:
        text = SPACE.sub(" ", "".join(self.text)).strip()
        self.text = []
        if text and not self.part().hidden:
            self.blocks.append((text, self.part()))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or tag not in IN_HEAD and self.open and self.open[-1][0] == "head":
            self.handle_endtag("head")
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        around = self.part()
        if tag == "main":
            inside = Part(around.hidden, article=True)
        elif tag == "article":
            inside = Part(
                around.hidden, around.outside and around.article, True, "aside" if around.outside or around.doubtful == "aside" else ""
            )
        else:
            named = " ".join([value for name, value in attrs if name in ("class", "id", "role") and value])
            hidden = tag in HIDDEN
            now = hidden or tag in AROUND and not (tag == "header" and around.article) or bool(named and tag not in ("html", "body") and ASIDE.search(named))
            inside = Part(around.hidden or hidden, around.outside or now, around.article, around.doubtful or ("form" if tag == "form" else ""))
        if tag not in INLINE or inside.outside and not around.outside:
            self.end_block()
        if tag == "p" and self.open and self.open[-1][0] == "p":
            self.open.pop()
        self.open.append((tag, inside))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        elif tag not in INLINE:
            self.end_block()

    def handle_endtag(self, tag: str) -> None:
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place][0] == tag:
                changes = any(part.outside for _, part in self.open[place:]) != (place > 0 and self.open[place - 1][1].outside)
                if tag not in INLINE or changes:
                    self.end_block()
                del self.open[place:]
                return

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self.handle_endtag("head")
        self.text.append(data)

    @classmethod
    def of(cls, html: str) -> list[Block]:
        page = cls()
        page.feed(html)
        page.close()
        page.end_block()
        return page.blocks


def inside_blocks(blocks: Iterable[Block]) -> list[str]:
    """The texts that the markup does not name as parts around an article.

    Those of a doubtful part stay only where it encloses the page's content.
    An aside does if no article stands elsewhere, and a form does if it holds
    more text than the rest of the page.
    """
    inside = [(text, part) for text, part in blocks if not part.outside]
    sizes = {"": 0, "form": 0, "aside": 0}
    for text, part in inside:
        sizes[part.doubtful] += len(text)
    taken = {""}
    if not any(part.article and not part.doubtful for _, part in inside):
        taken.add("aside")
    if sizes["form"] > sum(sizes[kind] for kind in taken):
        taken.add("form")
    return [text for text, part in inside if part.doubtful in taken]


def alignment_rows(page: Sequence[str], other: Sequence[str]) -> Iterator[int]:
    """One number per block of ``page``: bit j is 0 where block j of ``other`` makes the common subsequence longer."""
    places: dict[str, list[int]] = {}
    for place, block in enumerate(other):
        places.setdefault(block, []).append(place)

    def mask(block: str) -> int:
        flags = bytearray(len(other) // 8 + 1)
        for place in places.get(block, ()):
            flags[place >> 3] |= 1 << (place & 7)
        return int.from_bytes(flags, "little")

    # Few blocks can be frequent, so their masks are kept; the others are quickly made anew.
    frequent = {block: mask(block) for block, found in places.items() if len(found) > math.isqrt(len(other))}
    whole = (1 << len(other)) - 1
    row = whole
    for block in page:
        here = row & (frequent[block] if block in frequent else mask(block))
        row = (row + here | row - here) & whole
        yield row


def common_lengths(page: Sequence[str], other: Sequence[str]) -> np.ndarray:
    """How many blocks ``page`` has in common, in order, with the first 0, 1, 2 ... blocks of ``other``."""
    row = (1 << len(other)) - 1
    for row in alignment_rows(page, other):
        pass
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(other) // 8 + 1, "little"), np.uint8), bitorder="little")[: len(other)]
    return np.concatenate([[0], np.cumsum(1 - bits.astype(np.int64))])


def common_blocks(page: Sequence[str], other: Sequence[str], cells_at_once: int = CELLS_AT_ONCE) -> set[int]:
    """Places in ``page`` of a longest common subsequence with ``other``.

    Long pages are halved where the halves' common subsequences are longest
    together, so memory grows with the number of blocks, not with its square.
    """
    shared = set(page) & set(other)
    left = [place for place, block in enumerate(page) if block in shared]
    right = [block for block in other if block in shared]
    kept: set[int] = set()
    parts = [(left, right)]
    while parts:
        left, right = parts.pop()
        same = next((place for place, (mine, block) in enumerate(zip(left, right)) if page[mine] != block), min(len(left), len(right)))
        kept.update(left[:same])
        left, right = left[same:], right[same:]
        if not left or not right:
            continue
        blocks = [page[place] for place in left]
        if len(left) > 1 and len(left) * len(right) > cells_at_once:
            half = len(left) // 2
            together = common_lengths(blocks[:half], right) + common_lengths(blocks[half:][::-1], right[::-1])[::-1]
            cut = int(together.argmax())
            parts += [(left[:half], right[:cut]), (left[half:], right[cut:])]
            continue
        rows = [(1 << len(right)) - 1, *alignment_rows(blocks, right)]
        at, column = len(left), len(right)
        while at and column:
            if rows[at] >> column - 1 & 1:
                column -= 1
            elif not rows[at - 1] >> column - 1 & 1:
                at -= 1
            else:
                at, column = at - 1, column - 1
                kept.add(left[at])
    return kept


def url_host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*", ""), r"[?#].*$", "")


def shared_start(path: str, other: str) -> int:
    """How many characters two paths have in common from their start."""
    return next((place for place, (a, b) in enumerate(zip(path, other)) if a != b), min(len(path), len(other)))


@dataclass
class Page:
    """A parsed page."""

    page_id: int | None
    url: str | None
    host: str
    path: str
    blocks: list[Block]

    def content(self) -> tuple[str, list[str], list[str]]:
        """What copies have in common: menus, adverts and comments around it may differ."""
        forms = [text for text, part in self.blocks if part.doubtful == "form" and not part.outside]
        return self.host, inside_blocks(self.blocks), forms

    def own_blocks(self, before: Page | None, after: Page | None) -> list[Block]:
        """The page's blocks without those it shares with the nearer of its neighbours in the host."""
        near = [other for other in (before, after) if other is not None and other.host == self.host]
        if not near:
            return self.blocks
        nearest = max(near, key=lambda other: shared_start(self.path, other.path))
        shared = common_blocks([text for text, _ in self.blocks], [text for text, _ in nearest.blocks])
        return [(text, part) for place, (text, part) in enumerate(self.blocks) if place not in shared or part.article and not part.outside]

    def article(self, before: Page | None, after: Page | None) -> str:
        return "\n\n".join(inside_blocks(self.own_blocks(before, after)))


def page_articles(pages: Iterable[Page]) -> Iterator[tuple[int | None, str | None, str]]:
    """``page_id``, ``url`` and article of each page; copies that follow each other share one article."""

    def copies() -> Iterator[tuple[Page, list[tuple[int | None, str | None]]]]:
        for _, equal in groupby(pages, key=Page.content):
            first = next(equal)
            yield first, [(first.page_id, first.url), *((page.page_id, page.url) for page in equal)]

    before = here = None
    for after in chain(copies(), [None]):
        if here is not None:
            text = here[0].article(before and before[0], after and after[0])
            yield from ((page_id, url, text) for page_id, url in here[1])
        before, here = here, after


def article_texts(pages: DataFrame, pages_per_range: int = PAGES_PER_RANGE) -> DataFrame:
    """The article of every page, as blocks of text joined by blank lines.

    ``pages`` needs ``page_id``, ``url`` and ``html``. Returns ``page_id``,
    ``url`` and ``text``; a null or empty page gives an empty text. Character
    references are decoded and white space inside a block becomes one space.
    Pages without a URL are compared with each other. A page alone in its
    host is only cleared of what its markup names. Repeated rows stay.

    Pages are ordered by host and path over ranges of even size, so a host of
    any size is spread over many tasks and each task holds three parsed pages
    at a time. A page at the edge of a range has its only neighbour inside it,
    and a range with nothing but copies of one page keeps that page's blocks.
    """
    url = F.col("url")
    located = pages.select(F.col("page_id").cast("long"), "url", "html", url_host(url).alias("host"), url_path(url).alias("path"))
    order = ["host", "path", "page_id"]

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[Page]:
        for batch in batches:
            for page_id, address, host, path, html in zip(*[batch[name] for name in ("page_id", "url", "host", "path", "html")]):
                yield Page(page_id.as_py(), address.as_py(), host.as_py(), path.as_py(), PageBlocks.of(html.as_py() or ""))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(page_articles(parsed(batches)), PAGES_AT_ONCE):
            ids, urls, texts = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(urls, pa.string()), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    ranges = max(1, pages.count() // pages_per_range)
    return located.repartitionByRange(ranges, *order).sortWithinPartitions(*order).mapInArrow(extract, "page_id long, url string, text string")
