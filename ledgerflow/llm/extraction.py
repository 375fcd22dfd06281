"""Main text of web pages: page furniture goes by its role, site templates by their recurrence.

A page is read as text blocks and the elements that span them.  Menus, forms,
scripts, adverts and other elements that say what they are are dropped at once.
What is left is compared across the pages of its host: an element whose text
stands on many different pages belongs to the site, not to the article.  Only
(host, element hash) counts are shuffled for that.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.batches import rows_from, with_columns
from ledgerflow.session import stored

MIN_PAGES = 5
MIN_SHARE = 0.1
# So many different pages are enough on any host, however large.
SURE_PAGES = 100
PRIME = (1 << 61) - 1

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var".split())
PROSE = set("p h1 h2 h3 h4 h5 h6 li blockquote pre dt dd td th tr figcaption".split())
SENTENCE_ENDS = ".!?…。！？"
FURNITURE = set(
    "head script style noscript template nav footer aside form button select textarea iframe object svg canvas audio video dialog menu title".split()
)
# Names of page furniture in class, id and role values.
MARKS = set(
    "ad ads adsbygoogle adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist consent cookie cookies copyright "
    "disclaimer disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices overlay pager pagination popup promo "
    "promoted related reply replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget contentinfo complementary".split()
)
# Words that may stand beside them: "sidebar-left" is a sidebar, "has-sidebar" and "category-social" are not.
BESIDE = set(
    "area articles bar block body bottom box button buttons center container desktop form google group icons inner item items left link links list main mobile "
    "outer page panel placeholder posts primary reader right row secondary section site slot sticky top unit user v wrap wrapper x".split()
)
HEADERS = set("header masthead banner".split())
PLAIN, ARTICLE, SPARE = range(3)


def _names_furniture(named: str, article: bool) -> bool:
    """Whether a whole name in ``named`` stands for page furniture; headers inside an article hold its headings."""
    marks = MARKS - HEADERS if article else MARKS
    for name in re.sub("([a-z])([A-Z])", r"\1-\2", named).lower().split():
        words = set(re.findall("[a-z]+", name))
        if words & marks and words <= marks | BESIDE:
            return True
    return False


class Element(NamedTuple):
    first: int
    last: int
    tag: str
    article: bool


class Page(HTMLParser):
    """Text blocks of a page without its furniture, whether each lies in an article, and the elements over them.

    An article in an element that only its name marks as furniture is spare:
    it counts if the page has no other.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[str] = []
        self.inside: list[int] = []
        self.elements: list[Element] = []
        self.text: list[str] = []
        self.stack: list[tuple[str, str, int, int]] = []
        self.open: Counter[str] = Counter()
        self.feed(html)
        self.close()
        while self.stack:
            self._pop()
        self._flush()

    def _flush(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            self.blocks.append(text)
            self.inside.append(self.stack[-1][2] if self.stack else PLAIN)

    def _pop(self) -> str:
        tag, dropped, article, first = self.stack[-1]
        if tag not in INLINE:
            self._flush()
        self.stack.pop()
        self.open[tag] -= 1
        if not dropped and tag not in INLINE and len(self.blocks) > first:
            self.elements.append(Element(first, len(self.blocks), tag, article != PLAIN))
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.text.append(" ")
            return
        if tag not in INLINE:
            while self.open["p"] and self._pop() != "p":
                pass
            if tag == "li" and self.stack and self.stack[-1][0] == "li":
                self._pop()
            self._flush()
        _, dropped, article, _ = self.stack[-1] if self.stack else ("", "", PLAIN, 0)
        if tag in FURNITURE or tag == "header" and not article:
            dropped = "tag"
        outermost = tag == "main" or tag == "article" and not self.open["article"]
        if outermost and dropped != "tag":
            article = article or (SPARE if dropped else ARTICLE)
            dropped = ""
        elif not dropped and tag not in ("html", "body"):
            named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
            dropped = "name" if named and _names_furniture(named, article != PLAIN) else ""
        self.stack.append((tag, dropped, article or (ARTICLE if tag == "article" else PLAIN), len(self.blocks)))
        self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.open[tag]:
            while self._pop() != tag:
                pass

    def parse_comment(self, i: int, report: int = 1) -> int:
        """A comment that never ends takes the rest of the page."""
        end = super().parse_comment(i, report)
        return end if end >= 0 else len(self.rawdata)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections such as ``<![if x]>`` mean nothing in a page and end at the next ``>``."""
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def handle_data(self, data: str) -> None:
        if not (self.stack and self.stack[-1][1]):
            self.text.append(data)

    def hashed(self) -> Iterator[tuple[Element, int]]:
        """Elements that may belong to a template, with a hash of their tag and blocks.

        Prose inside an article is never one: articles may quote each other.
        A sentence is prose in any element.
        """
        sums, powers = [0], [1]
        for block in self.blocks:
            sums.append((sums[-1] * 1_000_003 + _text_hash(block)) % PRIME)
            powers.append(powers[-1] * 1_000_003 % PRIME)
        for e in self.elements:
            if e.tag not in ("html", "body", "main", "article") and not (e.article and (e.tag in PROSE or e.last - e.first == 1 and self.blocks[e.first][-1] in SENTENCE_ENDS)):
                yield e, (sums[e.last] - sums[e.first] * powers[e.last - e.first] + _text_hash(e.tag)) % PRIME

    def main_text(self, templates: set[int]) -> str:
        gone = {i for e, h in self.hashed() if h in templates for i in range(e.first, e.last)} if templates else set()
        kept = [i for i in range(len(self.blocks)) if i not in gone]
        article, spare = ([i for i in kept if self.inside[i] == kind] for kind in (ARTICLE, SPARE))
        return "\n".join(self.blocks[i] for i in article or spare or kept)


def _text_hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=7).digest(), "little")


def site_templates(pages: DataFrame) -> DataFrame:
    """(host, templates) for ``pages`` (host, html): hashes of elements on SURE_PAGES different pages, or on MIN_PAGES and MIN_SHARE of the host's."""

    def elements(htmls: pa.Array, hosts: pa.Array) -> dict:
        out = {"host": [], "element": [], "page": []}
        for html, host in zip(htmls.to_pylist(), hosts.to_pylist()):
            page = Page(html or "")
            whole = _text_hash("\n".join(page.blocks))
            found = {h for _, h in page.hashed()} | {-1}
            out["host"].extend([host] * len(found))
            out["element"].extend(found)
            out["page"].extend([whole] * len(found))
        return out

    seen = rows_from(pages, ["html", "host"], "host string, element long, page long", elements).distinct()
    counts = seen.groupBy("host", "element").agg(F.count("*").alias("n"))
    totals = counts.where("element = -1").select("host", F.col("n").alias("pages"))
    common = counts.where((F.col("element") >= 0) & (F.col("n") >= MIN_PAGES)).join(totals, "host").where(F.col("n") >= F.least(F.col("pages") * MIN_SHARE, F.lit(SURE_PAGES)))
    return common.groupBy("host").agg(F.collect_list("element").alias("templates"))


def extract_main_text(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``pages`` (url, html) with ``text``, the main text of each page, blocks joined by a newline.

    The blocks of ``article`` and ``main`` elements are the text if a page has
    any, else all that is not furniture or template.  Null, empty and
    text-free pages give an empty text.  A page that is served again under
    other addresses counts once for templates.  A column named text is
    replaced.
    """
    hosted = pages.withColumn("_host", F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1), F.lit(""))))
    # Stored first, so that their real size decides whether pages must be shuffled to meet them.
    templates = stored(site_templates(hosted.select(F.col("_host").alias("host"), "html")), "templates")
    joined = hosted.join(templates.select(F.col("host").alias("_host"), F.col("templates").alias("_templates")), "_host", "left")

    def extract(htmls: pa.Array, known: pa.Array) -> list:
        return [[Page(html or "").main_text(set(gone or ())) for html, gone in zip(htmls.to_pylist(), known.to_pylist())]]

    return with_columns(joined, ["html", "_templates"], "text string", extract, keep or pages.columns)
