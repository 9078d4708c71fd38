"""Main text of web pages, after removing the templates of their sites.

Every element of a page is hashed with all it holds. Spark counts on how many
pages of a host each hash occurs, and what recurs on many of them (menus,
notices, adverts, page footers) is deleted as part of the site's template, also
inside articles. Near copies of a page count as one there, so that a text that
was published several times stays, and so do lists without links, which
different articles may share. Of the rest, elements made for something other
than reading go by their tag or name, and the blocks of all articles are the text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolake.llm.common import store
from cardiolake.llm.url_filter import url_parts

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*>|<[a-zA-Z][^>]*>", re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Elements that an opening tag ends if they are still open, up to the elements that hold them.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
#: Elements that aren't for reading, by tag and by class, id or role: names made of these words alone, or with a word for a shape.
NOT_TEXT = frozenset("head nav footer aside form button select menu dialog object audio video canvas".split()) | RAW
NOT_TEXT_NAMES = frozenset(
    "nav navbar navigation menu header footer sidebar aside complementary contentinfo ad ads advert adverts advertisement "
    "advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices popup modal overlay "
    "newsletter subscribe signup login search form comment comments reply replies disqus share sharing social related "
    "recommended breadcrumb breadcrumbs pagination pager widget toolbar skip".split())
SHAPES = frozenset("area bar block box buttons container icons inner links list main outer panel posts section slot thread top bottom "
                   "left right unit wrap wrapper".split())
#: Readers' comments go by their names also where they are longer than all else.
COMMENTS = frozenset("comment comments reply replies disqus".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ITEMS = frozenset(("li", "dt", "dd"))
CONTENT = frozenset(("article", "main"))
#: Elements that may belong to the template inside an article; its paragraphs, headings, quotes and tables are the author's.
CONTAINERS = frozenset("address details div dl fieldset figure ol section ul".split())
#: Words from which a block is running text; shorter ones are mostly menus and labels.
RUNNING = 10


@dataclass
class Element:
    """An element, where its content begins and ends in the page's elements and pieces, and a hash of all it holds."""

    tag: str
    attributes: str
    first_piece: int
    last_piece: int = -1
    last_element: int = -1
    digest: int | None = None  # none without text
    held: list[str] = field(default_factory=list)


@dataclass
class Page:
    """Elements in page order, and all pieces: texts, and an element's tag where a block begins or ends."""

    elements: list[Element] = field(default_factory=list)
    pieces: list[tuple[str, bool]] = field(default_factory=list)  # with True for a text


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def parse(html: str) -> Page:
    """Read a page tolerantly: what is left open ends with its parent, and stray end tags are ignored."""
    page, stack = Page(), []
    elements, pieces = page.elements, page.pieces

    def read(text: str) -> None:
        pieces.append((text, True))
        if stack and (words := " ".join(text.split())):
            elements[stack[-1]].held.append(words)

    def close(depth: int) -> None:
        while len(stack) > depth:
            e = elements[stack.pop()]
            if e.tag not in INLINE:
                pieces.append((e.tag, False))
            e.last_piece, e.last_element = len(pieces), len(elements)
            if e.held:
                e.digest, e.held = _hash("\0".join([e.tag, *e.held])), []
                if stack:
                    elements[stack[-1]].held.append(str(e.digest))

    def open_at(tags: set[str], within: set[str]) -> int | None:
        for depth in range(len(stack) - 1, -1, -1):
            tag = elements[stack[depth]].tag
            if tag in tags:
                return depth
            if tag in within:
                return None
        return None

    at = 0
    while found := _MARKUP.search(html, at):
        if found.start() > at:
            read(html[at:found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            if (depth := open_at({tag}, set())) is not None:
                close(depth)
            continue
        ends = ENDS.get(tag) or (({"p"}, {"table", "button", "object"}) if tag not in INLINE and tag not in VOID else None)
        if ends and (depth := open_at(*ends)) is not None:
            close(depth)
        if tag not in INLINE:
            pieces.append((tag, False))
        elif tag == "br":
            pieces.append((" ", True))
        if tag in VOID:
            continue
        elements.append(Element(tag, found[3] or "", len(pieces) - (tag not in INLINE)))
        stack.append(len(elements) - 1)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            close(len(stack) - 1)
    if at < len(html):
        read(html[at:])
    close(0)
    return page


def _holding_article(page: Page) -> list[bool]:
    """For each element, whether an article begins inside it."""
    articles = [i for i, e in enumerate(page.elements) if e.tag in CONTENT]
    return [bisect_left(articles, i + 1) < bisect_left(articles, e.last_element) for i, e in enumerate(page.elements)]


def _in_article(page: Page) -> list[bool]:
    """For each element, whether it is, holds or lies in an article."""
    out, until = [], 0
    for i, (e, holds) in enumerate(zip(page.elements, _holding_article(page), strict=True)):
        if e.tag in CONTENT:
            until = max(until, e.last_element)
        out.append(i < until or holds)
    return out


def _removable(page: Page) -> list[bool]:
    """For each element, whether it could belong to the site's template: blocks outside articles, and containers in them."""
    items, links = ([i for i, e in enumerate(page.elements) if e.tag in tags] for tags in (ITEMS, ("a",)))

    def has(places: list[int], i: int) -> bool:
        return bisect_left(places, i) < bisect_left(places, page.elements[i].last_element)

    return [e.tag in CONTAINERS and not holds and (has(links, i) or not has(items, i)) if inside
            else e.tag not in INLINE and e.tag not in RAW
            for i, (e, inside, holds) in enumerate(zip(page.elements, _in_article(page), _holding_article(page), strict=True))]


def _blocks(page: Page, span: range, read: list[bool] | None = None) -> Iterator[str]:
    """The texts between the borders of blocks, of the pieces to read."""
    block: list[str] = []
    for i in span:
        piece, is_text = page.pieces[i]
        if not is_text:
            yield " ".join(unescape("".join(block)).split())
            block = []
        elif read is None or read[i]:
            block.append(piece)
    yield " ".join(unescape("".join(block)).split())


def template_parts(html: str | None) -> tuple[list[int], dict[int, int]]:
    """Hashes of all elements that could belong to the site's template, and the texts that show near copies of the page.

    These are hashes and lengths of the blocks of its articles, or of its
    running text where it has none. A page with nothing removable in its
    articles needs no such texts.
    """
    page = parse(html or "")
    inside = _in_article(page)
    found = [i for i, removable in enumerate(_removable(page)) if removable and page.elements[i].digest is not None]
    articles = [e for e in page.elements if e.tag in CONTENT]
    texts: list[str] = []
    if not articles:
        texts = [t for t in _blocks(page, range(len(page.pieces))) if len(t.split()) >= RUNNING]
    elif any(inside[i] for i in found):
        texts = [t for e in articles for t in _blocks(page, range(e.first_piece, e.last_piece)) if t]
    return sorted({page.elements[i].digest for i in found}), {_hash(t): len(t) for t in texts}


def _named(e: Element, names: frozenset[str]) -> bool:
    """Whether a whole class name, id or role of an element says that it is one of `names`."""
    for found in _NAMES.finditer(e.attributes):
        for name in (found[1] or found[2] or found[3] or "").lower().split():
            words = set(re.split(r"[^a-z]+", name)) - {""}
            if words & names and words <= names | SHAPES:
                return True
    return False


def _for_reading(e: Element, holds: bool, inside: bool, most: bool) -> bool:
    """Whether an element is for reading; `most` if it has most of the page's text, which no name can take away."""
    if e.tag in NOT_TEXT or _HIDDEN.search(e.attributes):
        return False
    if e.tag == "header":
        return inside
    if e.tag in ("html", "body", "main") or e.tag in HEADINGS or holds:
        return True
    if _named(e, COMMENTS):
        return False
    # an article, or a part of one that has an id to link to, may be about any of these things
    return most or e.tag in CONTENT or inside and e.tag == "section" or not _named(
        e, NOT_TEXT_NAMES - {"header"} if inside else NOT_TEXT_NAMES)


def main_text(html: str | None, template: frozenset[int] | set[int] = frozenset()) -> str:
    """The blocks of all articles, joined by empty lines; of the whole page where it has no article."""
    page = parse(html or "")
    removable, holds = _removable(page), _holding_article(page)
    read = [True] * len(page.pieces)
    before = [0, *accumulate(len(piece) if is_text else 0 for piece, is_text in page.pieces)]
    articles, until, inner = [], 0, 0
    for i, e in enumerate(page.elements):
        if i < until:
            continue
        most = 2 * (before[e.last_piece] - before[e.first_piece]) > before[-1]
        if removable[i] and e.digest in template or not _for_reading(e, holds[i], i < inner, most):
            until = e.last_element
            read[e.first_piece:e.last_piece] = [False] * (e.last_piece - e.first_piece)
        elif e.tag in CONTENT:
            inner = max(inner, e.last_element)
            articles.append(e)
    # what is left of all articles, and of <main> around them, is the page's text
    spans: list[range] = []
    for e in articles:
        if not spans or e.first_piece >= spans[-1].stop:
            spans.append(range(e.first_piece, e.last_piece))
    return "\n\n".join(t for span in spans or [range(len(page.pieces))] for t in _blocks(page, span, read) if t)


def extract_text(pages: DataFrame, html: str = "html", url: str = "url", least: int = 3, share: float = 0.01) -> DataFrame:
    """Add the main `text` of every page, and `n_chars`, its code points.

    An element is part of a host's template if at least `least` different pages
    of the host and at least `share` of them have it. If half of a page's text
    is also on other pages of the host, they are near copies and count as one.
    A null or empty page has an empty text; pages without a host share one
    template. Columns of the same names are replaced, rows are all kept.
    """
    @F.pandas_udf("hashes array<bigint>, texts array<struct<text: bigint, size: int>>")
    def parts_of(content: pd.Series) -> pd.DataFrame:
        found = [template_parts(c) for c in content]
        return pd.DataFrame({"hashes": pd.Series([h for h, _ in found], dtype=object),
                             "texts": pd.Series([[{"text": t, "size": n} for t, n in texts.items()] for _, texts in found], dtype=object)})

    @F.pandas_udf("string")
    def texts(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for content, template in batches:
            yield pd.Series([main_text(c, set() if t is None else set(t.tolist())) for c, t in zip(content, template, strict=True)],
                            dtype=object)

    host = url_parts(F.col(url))[0]
    keyed = pages.withColumns({"__host": host, "__page": F.xxhash64(host, F.coalesce(html, F.lit("")))})
    # copies of a page on its host count once
    pages_read = store(keyed.select("__host", "__page", parts_of.asNondeterministic()(F.col(html)).alias("parts"))
                       .select("__host", "__page", "parts.*").dropDuplicates(["__host", "__page"]), "page-parts")
    parts = pages_read.select("__host", "__page", F.explode("hashes").alias("hash"))
    # and of near copies, each counts as its share of them: of the pages that have the middle character of its text
    comparable = pages_read.where(F.size("texts") > 0)
    blocks = comparable.select("__host", "__page", F.inline("texts"))
    pages_with = blocks.groupBy("__host", "text").agg(F.count("*").alias("pages"))
    shares = (blocks.join(pages_with, ["__host", "text"]).groupBy("__page")
              .agg((1 / F.percentile("pages", F.lit(0.5), F.col("size"))).alias("counts")))
    less = (comparable.select("__host", "__page", F.explode("hashes").alias("hash")).join(shares, "__page")
            .select("__host", "hash", (F.col("counts") - 1).alias("counts")))
    counted = parts.select("__host", "hash", F.lit(1.0).alias("counts")).union(less)
    sizes = pages_read.groupBy("__host").agg((F.count("*") * share).alias("many"))
    recurring = (counted.groupBy("__host", "hash").agg(F.round(F.sum("counts"), 6).alias("count"))
                 .where(F.col("count") >= least).join(sizes, "__host")
                 .where(F.col("count") >= F.col("many")).select("__host", "hash"))
    template = parts.join(recurring, ["__host", "hash"]).groupBy("__page").agg(F.collect_set("hash").alias("__template"))
    others = [c for c in pages.columns if c not in ("text", "n_chars")]
    return (keyed.join(template, "__page", "left")
            .select(*others, texts.asNondeterministic()(F.col(html), F.col("__template")).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
