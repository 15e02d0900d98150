"""Main text of web pages, without what a site repeats on its pages.

Pages are parsed once into blocks of text and the element subtrees around them.
Spark counts the subtrees per host: one that recurs around many different articles
is the site's template, and its blocks are deleted. Menus, adverts and the like that
recur too rarely to be told by counting are then dropped by tag, role or class name.
Names are no proof, though: an element that wraps the page's article is kept, and so
are paragraphs, headings and inline elements, whose names often come from their words.

Articles, paragraphs and headings are never taken for template themselves, as articles
of one host do quote the same passages.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.storage import saved

#: So many templates at most are sent to every task, about 30 MB; more of them meet their pages in shuffles.
BROADCAST_TEMPLATES = 200_000
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not shown as text.
UNSEEN = frozenset(
    "head title script style noscript template button select textarea iframe object svg canvas audio video".split()
)
#: Elements that hold text, but never the article's.
DROPPED = frozenset("nav footer aside dialog menu".split())
#: Words in class, id or role that mark menus, notices, adverts and reader comments.
DROPPED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert|adverts|advertisement|banner|sponsored|promo|nav|navigation|navbar|menu|menubar"
    r"|breadcrumb|breadcrumbs|sidebar|footer|complementary|contentinfo|cookie|cookies|consent|notice|popup|modal"
    r"|newsletter|subscribe|signup|share|sharing|social|related|recommended|comment|comments|disqus|search)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Those of them that authors also give to parts of an article, such as warnings.
ARTICLE_NAMES = re.compile(r"(?:^|[\s_-])(?:notice|search|banner|consent)(?:$|[\s_-])", re.IGNORECASE)
#: Those of them that mark reader comments, which may be longer than the article.
COMMENT_NAMES = re.compile(r"(?:^|[\s_-])(?:comment|comments|disqus)(?:$|[\s_-])", re.IGNORECASE)
#: Elements that run inside a block; all others begin and end one.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
#: Elements whose end tag may be missing: an opening one of the set closes it.
CLOSED_BY = {
    "p": frozenset(
        "address article blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre"
        " section table ul".split()
    ),
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr"]),
    "td": frozenset(["td", "th", "tr"]),
    "th": frozenset(["td", "th", "tr"]),
    "option": frozenset(["option"]),
}
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
ARTICLE = frozenset(["article", "main"])


class _Element:
    __slots__ = ("tag", "parent", "unseen", "dropped", "doubtful", "unsure", "comments", "article", "prose", "digest", "first", "end")

    def __init__(self, tag: str, parent: _Element | None, dropped: bool, names: str, first: int) -> None:
        self.tag = tag
        self.parent = parent
        self.unseen = tag in UNSEEN or (parent is not None and parent.unseen)
        self.dropped = dropped or self.unseen or (parent is not None and parent.dropped)
        #: Whether the element is to be dropped unless it wraps the article.
        self.doubtful = bool(names) or tag == "form"
        #: Whether it is doubtful or in an element that is.
        self.unsure = self.doubtful or (parent is not None and parent.unsure)
        self.comments = bool(COMMENT_NAMES.search(names)) or (parent is not None and parent.comments)
        self.article = tag in ARTICLE or (parent is not None and parent.article)
        self.prose = tag in PROSE or (parent is not None and parent.prose)
        self.digest = hashlib.blake2b(tag.encode(), digest_size=8)
        #: The blocks inside, from first up to end.
        self.first = self.end = first


class PageParser(HTMLParser):
    """Collects blocks: text and the element that holds it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.top = self.here = _Element("html", None, False, "", 0)
        self.blocks: list[tuple[str, _Element]] = []
        self.pieces: list[str] = []
        self.elements: list[_Element] = []
        #: How many elements of each tag are open.
        self.open: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        hidden = any(name == "hidden" for name, _ in attrs)
        if tag in INLINE:
            if tag == "br":
                self.pieces.append(" ")
            if tag in VOID or not hidden:
                return
        self._end_block()
        while tag in CLOSED_BY.get(self.here.tag, ()):
            self._leave()
        if tag in VOID or tag in ("html", "body"):
            return
        header = tag == "header" and not self.here.article
        names = "" if tag in INLINE or tag in PROSE else self._names(attrs)
        self.here = _Element(tag, self.here, tag in DROPPED or header or hidden, names, len(self.blocks))
        self.elements.append(self.here)
        self.open[tag] += 1

    def _names(self, attrs: list[tuple[str, str | None]]) -> str:
        """Class, id and role, if they have a listed word; inside an article, ids are made from headings."""
        found = [value for name, value in attrs if name in ("class", "role") and value]
        if self.here.article:
            found = [ARTICLE_NAMES.sub(" ", value) for value in found]
        else:
            found += [value for name, value in attrs if name == "id" and value]
        return " ".join(value for value in found if DROPPED_NAMES.search(value))

    def handle_endtag(self, tag: str) -> None:
        if not self.open[tag]:
            if tag not in INLINE:
                self._end_block()
            return
        self._end_block()
        while self.here.tag != tag:
            self._leave()
        self._leave()

    def _leave(self) -> None:
        parent = self.here.parent
        if parent is not None:
            self.here.end = len(self.blocks)
            self.open[self.here.tag] -= 1
            parent.digest.update(self.here.digest.digest())
            self.here = parent

    def handle_data(self, data: str) -> None:
        self.pieces.append(data)

    def _end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        self.pieces.clear()
        if text and not self.here.unseen:
            self.here.digest.update(text.encode("utf-8", "surrogatepass"))
            self.blocks.append((text, self.here))

    def close(self) -> None:
        super().close()
        self._end_block()
        while self.here is not self.top:
            self._leave()
        if any(element.doubtful for element in self.elements):
            self._drop_doubtful()

    def _drop_doubtful(self) -> None:
        """Drop forms and elements with listed names, except those around the page's article.

        The article is the longest article or main element, if it is longer than the
        prose outside all doubtful elements. On pages without these elements, it is in
        whatever holds most of the prose.
        """
        counted = [not element.dropped for _, element in self.blocks]
        prose = [count and element.prose for count, (_, element) in zip(counted, self.blocks, strict=True)]
        counted = prose if any(prose) else counted
        sizes = [len(text) * count for count, (text, _) in zip(counted, self.blocks, strict=True)]
        before = [0, *accumulate(sizes)]
        outside = sum(size for size, (_, element) in zip(sizes, self.blocks, strict=True) if not element.unsure)

        def held(element: _Element) -> int:
            return before[element.end] - before[element.first]

        articles = [
            e for e in self.elements if e.tag in ARTICLE and not (e.dropped or e.doubtful or (e.parent and e.parent.comments))
        ]
        article = max(articles, key=held, default=None)
        kept = set(_around(article)) if article and held(article) > outside else set()
        first = set(_around(self.blocks[counted.index(True)][1])) if any(counted) else set()
        for element in self.elements:
            most = not articles and 2 * held(element) > before[-1]
            wraps = element in kept or (most and (element in first or not element.comments))
            element.dropped |= (element.doubtful and not wraps) or (element.parent is not None and element.parent.dropped)

    def kept(self) -> list[bool]:
        """Which blocks are outside dropped elements, and in the page's article if it has one."""
        articles = any(element.tag in ARTICLE and not element.dropped for element in self.elements)
        return [not element.dropped and (element.article or not articles) for _, element in self.blocks]

    def subtrees(self) -> list[tuple[int, int, int]]:
        """(hash, first block, end) of every element with text that a template may hold."""
        return [
            (int.from_bytes(element.digest.digest(), "little", signed=True), element.first, element.end)
            for element in self.elements
            if element.end > element.first and not element.prose and element.tag not in ARTICLE
        ]


def _around(element: _Element | None) -> Iterator[_Element]:
    """An element and all that it is in."""
    while element is not None:
        yield element
        element = element.parent


def parsed(html: str | None) -> PageParser:
    parser = PageParser()
    parser.feed(html or "")
    parser.close()
    return parser


def main_text(html: str | None) -> str:
    """The main text of a single page, of whose site nothing is known."""
    page = parsed(html)
    return "\n\n".join(text for (text, _), keep in zip(page.blocks, page.kept(), strict=True) if keep)


def host_of(url: Column) -> Column:
    """The lower-case host of a URL; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


_PARSED = (
    "row long, page_id long, url string, host string, article long, blocks array<string>, kept array<boolean>,"
    " subtrees array<struct<subtree:long,first:int,end:int>>"
)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    subtree = pa.struct([("subtree", pa.int64()), ("first", pa.int32()), ("end", pa.int32())])
    for batch in batches:
        articles, blocks, kept, subtrees = [], [], [], []
        for html in batch.column(4).to_pylist():
            page = parsed(html)
            texts, keep = [text for text, _ in page.blocks], page.kept()
            article = hashlib.blake2b(digest_size=8)
            for text in (text for text, good in zip(texts, keep, strict=True) if good):
                article.update(text.encode("utf-8", "surrogatepass") + b"\n")
            articles.append(int.from_bytes(article.digest(), "little", signed=True))
            blocks.append(texts)
            kept.append(keep)
            subtrees.append([dict(zip(("subtree", "first", "end"), found, strict=True)) for found in page.subtrees()])
        yield pa.RecordBatch.from_arrays(
            [
                *batch.columns[:4],
                pa.array(articles, pa.int64()),
                pa.array(blocks, pa.list_(pa.string())),
                pa.array(kept, pa.list_(pa.bool_())),
                pa.array(subtrees, pa.list_(subtree)),
            ],
            ["row", "page_id", "url", "host", "article", "blocks", "kept", "subtrees"],
        )


def site_templates(pages: DataFrame, least_articles: int) -> DataFrame:
    """(host, subtree): the subtrees of parsed pages that stand around enough different articles of a host.

    Copies of one article count once, so what they share is not taken for template.
    """
    seen = pages.select("host", "article", F.explode("subtrees.subtree").alias("subtree")).distinct()
    return seen.groupBy("host", "subtree").count().where(F.col("count") >= least_articles).drop("count")


def _assemble(templates: Broadcast | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Joins the kept blocks outside template: parts with a subtree among a host's templates, or all parts without them."""

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, repeated = [], []
            for host, blocks, kept, parts in zip(*(column.to_pylist() for column in batch.columns[2:]), strict=True):
                # Each part adds one where it starts and takes it away where it ends.
                steps = [0] * (len(blocks) + 1)
                for part in parts or ():
                    if templates is None or (host, part["subtree"]) in templates.value:
                        steps[part["first"]] += 1
                        steps[part["end"]] -= 1
                inside = list(accumulate(steps))[:-1]
                texts.append("\n\n".join(t for t, keep, n in zip(blocks, kept, inside, strict=True) if keep and not n))
                repeated.append(sum(n > 0 for n in inside))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(texts, pa.string()), pa.array(repeated, pa.int64())],
                ["page_id", "url", "text", "n_template_blocks"],
            )

    return assemble


def extract_main_text(pages: DataFrame, least_articles: int = 10) -> DataFrame:
    """(page_id, url, text, n_template_blocks) with the main text of every page.

    ``pages`` has page_id, url and html. A subtree is template if it recurs with
    ``least_articles`` different articles of its host; n_template_blocks counts a
    page's blocks inside such subtrees. Blocks are joined by an empty line; white
    space inside a block becomes one space. Pages that are NULL, empty or all
    template have an empty text. Pages without a host are counted together as one
    site. Repeated rows and page_ids each keep their own row.
    """
    wanted = pages.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("page_id").cast("long"),
        "url",
        host_of(F.col("url")).alias("host"),
        "html",
    )
    found = saved(wanted.mapInArrow(_parse, _PARSED), "parsed-pages")
    templates = saved(site_templates(found, least_articles), "site-templates")
    known = None
    if templates.count() <= BROADCAST_TEMPLATES:
        known = pages.sparkSession.sparkContext.broadcast({tuple(row) for row in templates.collect()})
    else:
        parts = found.select("row", "host", F.inline("subtrees")).join(templates, ["host", "subtree"])
        repeated = parts.groupBy("row").agg(F.collect_list(F.struct("subtree", "first", "end")).alias("subtrees"))
        found = found.drop("subtrees").join(saved(repeated, "template-parts"), "row", "left")
    return found.select("page_id", "url", "host", "blocks", "kept", "subtrees").mapInArrow(
        _assemble(known), "page_id long, url string, text string, n_template_blocks long"
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page, its length in characters, and how many blocks its site repeats."""
    texts = extract_main_text(spark.read.parquet(f"{tables}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_template_blocks")
