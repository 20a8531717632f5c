"""Main text of web pages, without the site's template.

Navigation, forms and the like are known by their tags and class names.  What
else belongs to a site's template is found in the data: every element's
subtree is hashed, the hashes are counted per host, and subtrees that recur on
a good share of a host's pages are deleted.  Prose, table cells and list parts
recur by chance or by quotation, so they only go with what surrounds them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flock.operators.common import materialize, small
from flock.session import run_folder

MIN_PAGES = 5
MIN_SHARE = 0.1  # of a host's pages
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt rtc s "
             "samp small span strike strong sub sup time tt u var wbr br".split())
NEVER_TEXT = set("head script style noscript template nav footer aside button select textarea iframe svg object "
                 "audio video canvas dialog menu".split())
PROSE = set("p h1 h2 h3 h4 h5 h6 blockquote pre li".split())
CONTENT = PROSE | INLINE | set("td th tr thead tbody tfoot caption dt dd figure figcaption".split())
ARTICLE = {"article", "main"}
WHOLE_PAGE = ARTICLE | {"html", "body"}
# Parts of class names, ids and roles that name what surrounds an article.
SURROUNDINGS = set("ad ads advert advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb "
                   "breadcrumbs footer sidebar aside complementary cookie cookies consent notice alert popup modal overlay "
                   "newsletter subscribe signup login search share sharing social related recommended comment comments "
                   "disqus reply replies respond contentinfo widget pagination pager".split())
# What may stand beside them in such a name.  In an article, a name with any other part is about the article's subject.
LAYOUT = set("area bar block body box btn button buttons card container content divider embed footer form group header heading icon "
             "icons inline inner item items link links list main middle module outer panel placeholder post posts row section "
             "slot space story stories text thread title top bottom left right unit units wrap wrapper article articles page "
             "user reader site web google".split())
PAGE_HEADS = set("header masthead topbar".split())
CLOSED_BY_SAME = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"},
                  "th": {"tr", "table"}, "option": {"select"}}
HOLDS_PARAGRAPHS = ARTICLE | {"div", "section", "td", "li", "blockquote", "body"}
# Comments, declarations, elements whose content is not markup, and tags.  A quote opens a value only after an equals sign.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|textarea|title|template|noscript)\b.*?(?:</\1\s*>|\Z)
    |<(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>|<[a-z/!?][^>]*>?""", re.S | re.I | re.X)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_MASK = (1 << 64) - 1


class _Element:
    __slots__ = ("tag", "parent", "hash", "chars", "headings", "never_text", "surrounds", "page_head", "article", "within")

    def __init__(self, tag: str, parent: _Element | None, names: list[set[str]]) -> None:
        self.tag, self.parent = tag, parent
        self.hash = xxhash.xxh64_intdigest(tag)
        self.chars, self.headings = 0, int(tag == "h1")
        self.never_text = tag in NEVER_TEXT
        self.article = tag in ARTICLE
        self.within = parent is not None and (parent.within or parent.article)
        self.surrounds = tag == "form" or any(n & SURROUNDINGS and (not self.within or n <= SURROUNDINGS | LAYOUT) for n in names)
        self.page_head = tag == "header" or any(n & PAGE_HEADS for n in names)


class _Page:
    """Lists a page's elements, parents first, and its texts with their element and block."""

    def __init__(self, html: str) -> None:
        self.root = _Element("", None, [])
        self.elements, self.open = [self.root], [self.root]
        self.texts: list[tuple[_Element, int, str]] = []
        self.block, at = 0, 0
        for found in MARKUP.finditer(html):
            if found.start() > at:
                self._text(html[at: found.start()])
            at = found.end()
            closing, tag, attributes = found.group("closing", "tag", "attributes")
            if tag and closing:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
        if at < len(html):
            self._text(html[at:])
        while len(self.open) > 1:
            self._end()

    def _end(self) -> None:
        done = self.open.pop()
        self.block += done.tag not in INLINE
        parent = self.open[-1]
        parent.hash = (parent.hash * 31 + done.hash) & _MASK
        parent.chars += done.chars
        parent.headings += done.headings

    def _end_through(self, tag: str, within: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                while len(self.open) > i:
                    self._end()
                return
            if self.open[i].tag in within:
                return

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in VOID:
            if tag == "br" or tag not in INLINE:
                self.texts.append((self.open[-1], self.block, " "))
            return
        if tag not in INLINE:
            self._end_through("p", HOLDS_PARAGRAPHS)
            if tag in CLOSED_BY_SAME:
                self._end_through(tag, CLOSED_BY_SAME[tag])
            self.block += 1
        names = []
        if attributes:
            named = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower()
            names = [set(re.split(r"[^a-z]+", name)) - {""} for name in named.split()]
        element = _Element(tag, self.open[-1], names)
        self.elements.append(element)
        self.open.append(element)

    def _end_tag(self, tag: str) -> None:
        self._end_through(tag, ARTICLE if tag in PROSE or tag in INLINE else set())

    def _text(self, raw: str) -> None:
        text = unescape(raw) if "&" in raw else raw
        own = self.open[-1]
        self.texts.append((own, self.block, text))
        if not text.isspace():
            own.chars += len(text)
            own.hash = (own.hash * 31 + xxhash.xxh64_intdigest(text.strip())) & _MASK


def _article_parts(page: _Page, template: set[int]) -> dict[_Element, bool]:
    """For each element that stays, whether it lies in an article; what a page says outside its articles goes."""
    inside: dict[_Element, bool] = {page.root: False}
    for e in page.elements[1:]:
        if e.parent in inside:
            within = inside[e.parent] or e.article
            by_name = e.surrounds or (e.page_head and not within and not e.headings)
            if not (e.never_text or (by_name and not _holds_content(page, e)) or
                    (_signed(e.hash) in template and _may_be_template(page, e))):
                inside[e] = within
    if any(inside.get(e) for e, _, text in page.texts if text.strip()):
        return {e: True for e, within in inside.items() if within}
    return inside


def _holds_content(page: _Page, e: _Element) -> bool:
    """Whether an element is the page, an article, or around the headline or most of the text, whatever its name says."""
    return e.tag in WHOLE_PAGE or 0 < page.root.headings == e.headings or e.chars > page.root.chars / 2


def _may_be_template(page: _Page, e: _Element) -> bool:
    """Prose, parts of tables and lists, the headline and the bulk of a page are not template, however often they recur."""
    return 0 < e.chars <= page.root.chars / 2 and not e.headings and e.tag not in CONTENT


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def subtree_hashes(html: str | None) -> list[int]:
    """The distinct hashes of the subtrees that could belong to a template."""
    page = _Page(html or "")
    inside = _article_parts(page, set())
    return sorted({_signed(e.hash) for e in page.elements[1:]
                   if e in inside and _may_be_template(page, e)})


def main_text(html: str | None, template: set[int]) -> str:
    """The page's article: one line per block, white space in a block as single spaces."""
    page = _Page(html or "")
    kept = _article_parts(page, template)
    blocks: dict[int, list[str]] = {}
    for element, block, text in page.texts:
        if element in kept:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", text_col: str = "text",
                      min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """``pages`` with the column ``text_col`` in place of the html.

    A subtree is template if at least ``min_pages`` different pages of a host
    and a share ``min_share`` of them have it; exact copies of a page count once.  Pages without a readable url
    count as one host.  Null and empty html give an empty text; an existing
    column named ``text_col`` is replaced.
    """
    host = F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    # The whole row travels as one column, so that its names can't clash with those used here.
    keyed = pages.select(F.struct("*").alias("row"), F.col(html_col).alias("html"), host.alias("host"), F.xxhash64(html_col).alias("page"))

    @F.pandas_udf("array<bigint>")
    def subtrees(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            yield pd.Series([subtree_hashes(x if isinstance(x, str) else None) for x in html], dtype=object)

    @F.pandas_udf("string")
    def texts(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for html, template in batches:
            yield pd.Series([main_text(x if isinstance(x, str) else None, set() if t is None else set(t))
                             for x, t in zip(html, template, strict=True)], dtype=object)

    found = (keyed.select("host", "page", subtrees("html").alias("subtrees")).dropDuplicates(["host", "page"]))
    found = materialize(found, run_folder(pages.sparkSession, "subtrees"))
    each = found.select("host", "page", F.explode("subtrees").alias("subtree"))
    sizes = found.groupBy("host").agg((F.count("*") * min_share).alias("least")).filter(F.col("least") > min_pages)
    common = (each.groupBy("host", "subtree").agg(F.count("*").alias("n")).filter(F.col("n") >= min_pages)
              .join(small(sizes), "host", "left").filter("least is null or n >= least").select("host", "subtree"))
    marks = materialize(each.join(common, ["host", "subtree"]).groupBy("host", "page")
                        .agg(F.collect_set("subtree").alias("template")), run_folder(pages.sparkSession, "templates"))
    cleaned = keyed.join(small(marks), ["host", "page"], "left").withColumn("text", texts("html", "template"))
    kept = [F.col("row")[c].alias(c) for c in pages.columns if c not in (html_col, text_col)]
    return cleaned.select(*kept, F.col("text").alias(text_col))
