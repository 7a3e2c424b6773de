"""Main text of web pages by removing the templates of their sites.

Every element but the article itself and its single headings, paragraphs, items and
cells, which may well be alike, is a candidate for a template. Its subtree is hashed; a
subtree that recurs across many pages of one host belongs to the site, not to the page,
and is deleted. A host with few pages shows no templates, so
markup that never carries page text (menus, forms, adverts) is deleted as well.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.tables import map_rows
from tally.session import run_folder

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup "
                    "time tt u var wbr".split())
#: Elements that never hold page text.
_OTHER = frozenset("head title script style noscript template textarea nav footer aside button select dialog menu "
                   "iframe object svg canvas audio video".split())
#: Elements that hold the page's text, whatever their class names say of the layout; so does all that holds one of them.
_WHOLE = frozenset("html body main article".split())
#: Parts of a running text. In an article they are no boxes of their own.
_PARTS = frozenset("h1 h2 h3 h4 h5 h6 p blockquote pre li dt dd tr td th thead tbody tfoot caption figcaption".split())
#: Words in class, id or role that mark menus, notices, adverts and reader comments.
_MARKED = frozenset("ad ads advert adverts advertisement banner sponsor sponsored promo menu navbar navigation nav "
                    "breadcrumb breadcrumbs sidebar footer masthead cookie cookies consent notice notices popup modal "
                    "newsletter subscribe share social related comment comments disqus complementary contentinfo".split())
#: Those of them that mark blocks inside an article too. The others may be part of what an article says.
_MARKED_WITHIN = frozenset("ad ads advert adverts advertisement sponsor sponsored comment comments disqus".split())
#: Open elements that a new one of the name ends, besides an open paragraph.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


def _is_marked(attributes: dict[str, str | None], words: frozenset[str]) -> bool:
    names = " ".join(attributes.get(a) or "" for a in ("class", "id", "role")).lower()
    return not words.isdisjoint(re.split(r"[\W_]+", names))


@dataclass(slots=True)
class _Element:
    """An open element: its first block, the hash that its content goes to, and what makes it other than page text."""
    name: str
    first: int
    article: bool
    hash: xxhash.xxh64
    hashed: bool = False
    candidate: bool = False
    other: bool = False
    marked: bool = False
    wholes: int = 0


class Page(HTMLParser):
    """Cuts a page into ``blocks`` of text, NULL where markup shows that they are none of the page's text.

    ``subtrees`` lists the candidates that hold page text: a hash of element names and text, and the range of blocks.
    Each element is hashed once, when it ends, and passes that hash on to the one around it."""

    def __init__(self, source: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[str | None] = []
        self.subtrees: list[tuple[int, int, int]] = []
        self.open = [_Element("html", 0, False, xxhash.xxh64())]
        self.names: Counter[str] = Counter()
        self.text: list[str] = []
        self.article = xxhash.xxh64()
        self.wholes = 0
        self.others: list[tuple[int, int]] = []
        self.forms: list[tuple[int, int]] = []
        self.feed(source)
        self.close()
        self._end_block()
        self._leave(1)
        self._drop(self.others)
        # Some frameworks put the whole page into a form, so one with most of the text stays.
        held = self._held(lambda block: len(block or ""))
        self._drop([(first, end) for first, end in self.forms if 2 * (held[end] - held[first]) <= held[-1]])
        held = self._held(lambda block: block is not None)
        self.subtrees = [s for s in self.subtrees if held[s[2]] > held[s[1]]]

    def _held(self, weight: Callable[[str | None], int]) -> list[int]:
        return list(accumulate(map(weight, self.blocks), initial=0))

    def _drop(self, ranges: list[tuple[int, int]]) -> None:
        reached = 0
        for first, end in sorted(ranges):
            first, reached = max(first, reached), max(end, reached)
            self.blocks[first:end] = [None] * (end - first)

    def _end_block(self) -> None:
        words = " ".join("".join(self.text).split())
        self.text.clear()
        if words:
            self.open[-1].hash.update(words)
            if self.open[-1].article:
                self.article.update(words)
            self.blocks.append(words)

    def _leave(self, depth: int) -> None:
        while len(self.open) > depth:
            element, end = self.open.pop(), len(self.blocks)
            self.names[element.name] -= 1
            if element.hashed:
                self.open[-1].hash.update(f"<{element.name}>{element.hash.hexdigest()}")
            if element.first == end:
                continue
            span = element.first, end
            # An element around nothing but the candidate before is deleted with it.
            if element.candidate and (not self.subtrees or self.subtrees[-1][1:] != span):
                self.subtrees.append((element.hash.intdigest() - 2**63, *span))
            if element.other or element.marked and element.wholes == self.wholes:
                (self.forms if element.name == "form" and not element.other else self.others).append(span)

    def _end_implied(self, name: str) -> None:
        ends = {"p"} | _ENDS.get(name, set())
        left, depth = sum(self.names[n] for n in ends), len(self.open)
        for i in range(len(self.open) - 1, 0, -1):
            if not left:
                break
            if self.open[i].name in ends:
                depth, left = i, left - 1
            elif self.open[i].name not in _INLINE:
                break
        self._leave(depth)

    def handle_starttag(self, name: str, attrs: list[tuple[str, str | None]]) -> None:
        if name in _VOID:
            self.text.append("" if name == "wbr" else " ")
            return
        attributes, inline = dict(attrs), name in _INLINE
        within = self.open[-1].article
        other = name in _OTHER or "hidden" in attributes or name == "form" and within
        marked = name == "form" or name == "header" and not within or bool(attrs) and name not in _WHOLE and not (within and inline) \
            and _is_marked(attributes, _MARKED_WITHIN if within else _MARKED)
        if not inline or other or marked:
            self._end_block()
        if not inline:
            self._end_implied(name)
        around = self.open[-1]
        article = around.article or name in ("article", "main")
        self.wholes += name in _WHOLE
        if inline:
            around.hash.update(f"<{name}>")
        self.names[name] += 1
        self.open.append(_Element(name, len(self.blocks), article, around.hash if inline else xxhash.xxh64(), not inline,
                                  not (inline or name in _WHOLE or article and name in _PARTS), other, marked, self.wholes))

    def handle_endtag(self, name: str) -> None:
        if self.names[name] <= 0:
            return
        depth = next(i for i in range(len(self.open) - 1, 0, -1) if self.open[i].name == name)
        if name not in _INLINE or self.open[depth].other or self.open[depth].marked:
            self._end_block()
        self._leave(depth)

    def handle_data(self, data: str) -> None:
        self.text.append(data)


def extract(pages: DataFrame, many: int = 5) -> DataFrame:
    """Main text of every row of ``pages`` (``page_id``, ``url``, ``html``), from the whole page.

    A candidate subtree is a template if it stands on at least ``many`` pages of
    its host whose articles differ, so copies of one page make no template, and
    an article is never deleted however often it is published. Character
    references are decoded, white space becomes single spaces, and blocks are
    joined by one space. A NULL or empty page gives an empty text; pages without
    a host in their url form one site; repeated rows each give a result; other
    columns are ignored.
    """
    def make():
        def work(ids: list, urls: list, sources: list) -> Iterator[tuple]:
            for page_id, url, source in zip(ids, urls, sources):
                page = Page(source or "")
                yield (page_id, url, page.article.intdigest() - 2**63, page.blocks,
                       [dict(zip(("subtree", "first", "end"), subtree)) for subtree in page.subtrees])
        return work

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^:/?#]+://([^/?#:]+)", 1))
    blocks = (
        map_rows(pages.select("page_id", "url", "html"),
                 "page_id long, url string, article long, "
                 "blocks array<string>, subtrees array<struct<subtree: long, first: int, end: int>>", make)
        .withColumn("host", host).withColumn("row", F.monotonically_increasing_id()))
    path = run_folder(pages.sparkSession, "page-blocks")
    blocks.write.option("compression", "zstd").parquet(path)
    parsed = pages.sparkSession.read.schema(blocks.schema).parquet(path)
    subtrees = parsed.select("row", "host", "article", F.inline("subtrees"))
    templates = (subtrees.select("host", "subtree", "article").distinct()
                 .groupBy("host", "subtree").count().where(F.col("count") >= many).select("host", "subtree"))
    deleted = subtrees.join(templates, ["host", "subtree"]).groupBy("row").agg(F.collect_set(F.struct("first", "end")).alias("deleted"))
    # Only pages with text that may belong to a template have to meet the list of deleted subtrees.
    open_ = F.size("subtrees") > 0
    met = parsed.where(open_).join(deleted, "row", "left").unionByName(parsed.where(~open_), allowMissingColumns=True)
    kept = F.filter("blocks", lambda text, i: text.isNotNull() & ~F.coalesce(
        F.exists("deleted", lambda span: (span["first"] <= i) & (i < span["end"])), F.lit(False)))
    return (met.select("page_id", "url", F.array_join(kept, " ").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
