"""The main text of web pages, found by scoring the containers of the page's tree.

Each paragraph earns points for its length and commas and passes them on to the elements
around it.  A container's points are discounted by the share of its text that is links.  The
best container is kept, with siblings that score close to it.  Elements marked as none of the
article's are left out, unless they hold most of the page.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"([a-zA-Z-]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no markup.
RAW = frozenset("script style textarea title xmp".split())
# Elements that never hold an article's text.
OUTSIDE = frozenset(
    "head script style noscript template nav button select textarea iframe object svg canvas menu audio video".split()
)
# Elements that hold it only where they hold most of the page.
DOUBTFUL = frozenset("header footer aside form dialog".split())
# Names in class, id or role that mark an element as none of the article's.
MARKS = frozenset(
    "ad ads adbox adsense advert adverts advertisement advertising banner sponsor sponsored promo promotion menu nav "
    "navbar navigation sidebar footer breadcrumb breadcrumbs comment comments disqus respond replies cookie cookies "
    "consent gdpr notice notification alert popup modal overlay newsletter subscribe subscription signup login share "
    "sharing social related recommended widget toolbar pagination pager contentinfo complementary search".split()
)
# Parts that such a name may have beside these.  With any other part it tells what a text is
# about or how it looks, as in "social-history", "table-widget" and "has-sidebar".
PLACES = frozenset(
    "site page main top bottom left right global primary secondary mobile desktop sticky fixed bar box area block "
    "section region wrapper wrap container inner outer row column list item items link links slot unit post posts "
    "article blog icon icons button buttons form header".split()
)
HEADER_MARKS = frozenset("header masthead topbar".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote td th figcaption address summary".split())
# A start tag of these ends an open element of the same group.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table div section article main body".split())
SIBLING_SHARE = 0.2
MOST_LINKS = 0.5
# What the points in a doubtful element count that holds most of the page; a form says nothing about its text.
DOUBT = 0.2


class Element:
    __slots__ = ("tag", "parent", "outside", "article", "doubtful", "inside", "weight", "points", "chars", "links")

    def __init__(self, tag: str, parent: Element | None, marks: set[str] = frozenset(), hidden: bool = False):
        self.tag, self.parent = tag, parent
        self.article = tag in ("article", "main") or bool(parent and parent.article)
        self.outside = bool(parent and parent.outside) or hidden or tag in OUTSIDE
        doubtful = tag in DOUBTFUL and not (tag == "header" and self.article)
        if tag not in ("html", "body"):
            doubtful = doubtful or bool(marks & MARKS) or (bool(marks & HEADER_MARKS) and not self.article)
        # The innermost doubtful element around the text, this one included.
        self.doubtful = self if doubtful else parent and parent.doubtful
        self.weight = DOUBT if marks & (MARKS | HEADER_MARKS) or tag != "form" else 1.0
        self.inside = self.points = 0.0
        self.chars = self.links = 0

    def trust(self, total: float) -> float:
        """What points in this element count, of a page with ``total`` points."""
        trust, element = 1.0, self.doubtful
        while element:
            if element.inside <= total / 2:
                return 0.0
            trust *= element.weight
            element = element.parent and element.parent.doubtful
        return trust

    def score(self) -> float:
        return self.points * (1 - self.links / max(self.chars, 1))


@functools.lru_cache(maxsize=10_000)
def _marks_of(name: str) -> frozenset[str]:
    """The marks in one name, such as "ad" and "site-footer"; none if it has other parts."""
    parts = [part for part in re.split(r"[^a-z]+", name) if part]
    marks = frozenset(parts) & (MARKS | HEADER_MARKS)
    return marks if all(part in marks or part in PLACES for part in parts) else frozenset()


def _marks(tag: str, attributes: str) -> tuple[set[str], bool]:
    """What class, id and role mark an element as, and whether it is hidden.

    The id of a heading or paragraph is often made from its words, so it says nothing.
    """
    marks, hidden = set(), False
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name in ("class", "role") or (name == "id" and tag not in PARAGRAPHS):
            marks.update(*map(_marks_of, value.split()))
        hidden |= name == "hidden" or (name == "style" and re.search(r"display\s*:\s*none", value) is not None)
    return marks, hidden


def blocks_of(html: str, marked: bool = True) -> list[tuple[Element, str, float]]:
    """Runs of text between block elements, each with the element it stands in and its trust.

    Without ``marked``, names in class, id and role and doubtful tags say nothing.  A marked inline
    element is left out where it is all that its block has.
    """
    blocks: list[tuple[Element, str, int]] = []
    stack = [Element("html", None)]
    text: list[str] = []
    linked, aside = [0], [0]
    # Open inline elements: the tag, how deep it stands, and whether it is hidden or marked.
    inline: list[tuple[str, int, bool, bool]] = []

    def close_block() -> None:
        if text:
            joined = " ".join("".join(text).split())
            trusted = not aside[0] or aside[0] < len(joined.replace(" ", ""))
            if joined and trusted and not stack[-1].outside:
                blocks.append((stack[-1], joined, min(linked[0], len(joined))))
        text.clear()
        linked[0] = aside[0] = 0

    def pop_to(tags: set[str]) -> None:
        """Close the innermost open element of these, if no other container stands inside it."""
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in tags:
                del stack[i:]
                return
            if stack[i].tag in SCOPES:
                return

    def add(raw: str) -> None:
        if raw and not any(hidden for _, _, hidden, _ in inline):
            value = unescape(raw) if "&" in raw else raw
            text.append(value)
            if in_link:
                linked[0] += len(value)
            if any(mark for *_, mark in inline):
                aside[0] += len("".join(value.split()))

    at, in_link = 0, False
    while True:
        found = TOKEN.search(html, at)
        add(html[at : found.start() if found else len(html)])
        if not found:
            break
        at = found.end()
        tag = found["tag"] and found["tag"].lower()
        if not tag:
            continue
        if tag in INLINE:
            in_link = not found["end"] if tag == "a" else in_link
            if tag == "br":
                text.append("\n")
            elif found["end"]:
                same = [i for i, (open_tag, *_) in enumerate(inline) if open_tag == tag]
                if same:
                    del inline[same[-1] :]
            elif tag not in VOID:
                marks, hidden = _marks(tag, found["attributes"]) if found["attributes"].strip() else ((), False)
                inline.append((tag, len(stack), hidden, marked and not MARKS.isdisjoint(marks)))
            continue
        close_block()
        in_link = False
        if found["end"]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in VOID and tag not in ("html",):
            pop_to({"p"} | ENDS.get(tag, set()))
            if tag == "body":
                del stack[1:]
            marks, hidden = _marks(tag, found["attributes"])
            stack.append(Element(tag, stack[-1], marks, hidden))
            if not marked:
                stack[-1].doubtful = None
        # The end of a block element ends the inline ones that were left open in it.
        while inline and inline[-1][1] > len(stack):
            inline.pop()
    close_block()
    return _score(blocks)


def _score(blocks: list[tuple[Element, str, int]]) -> list[tuple[Element, str, float]]:
    """Pass the blocks' points on to the elements around them; blocks without trust are left out."""
    points = [1 + text.count(",") + min(len(text) / 100, 3) for _, text, _ in blocks]
    total = sum(points)
    for (element, _, _), own in zip(blocks, points):
        around = element.doubtful
        while around:
            around.inside += own
            around = around.parent and around.parent.doubtful
    kept = []
    for (block, text, links), own in zip(blocks, points):
        trust = block.trust(total) if block.doubtful else 1.0
        if not trust:
            continue
        kept.append((block, text, trust))
        element = block.parent if block.tag in PARAGRAPHS and block.parent else block
        for share in (1.0, 0.5):
            if element:
                element.points += own * share * trust
                element = element.parent
        element = block
        while element:
            element.chars += len(text)
            element.links += links
            element = element.parent
    return kept


def main_text(html: str | None) -> str:
    """The text of the best container and its kept siblings, one line for each block."""
    blocks = blocks_of(html or "") or blocks_of(html or "", marked=False)
    elements: dict[int, Element] = {}
    for element, _, _ in blocks:
        while element:
            elements.setdefault(id(element), element)
            element = element.parent
    scored = [e for e in elements.values() if e.tag not in PARAGRAPHS]
    if not scored:
        return ""
    best = max(scored, key=Element.score)
    # A page that marks its article says where the container's parts belong.
    around = best
    while around:
        if around.tag in ("article", "main"):
            best = around
            break
        around = around.parent
    least = SIBLING_SHARE * best.score()

    def kept(element: Element) -> bool:
        while element:
            if element is best:
                return True
            if element.parent is best.parent and best.tag not in ("article", "main", "body", "html"):
                few_links = element.links <= MOST_LINKS * element.chars
                return few_links and (element.tag in PARAGRAPHS or element.score() >= least)
            element = element.parent
        return False

    chosen = [(text, trust) for element, text, trust in blocks if kept(element)]
    # Doubtful parts beside trusted ones, such as long comments, are none of the article's.
    most = max((trust for _, trust in chosen), default=0)
    return "\n".join(text for text, trust in chosen if trust == most)


def extract_text(pages: DataFrame, html_column: str = "html", output_column: str = "text") -> DataFrame:
    """Add the main text of each page in ``output_column``; other columns are kept.

    Character references are decoded, white space inside a block becomes one space, and
    blocks are joined in page order by newlines.  Null and empty pages have an empty text.
    An existing column of that name is replaced.
    """
    kept = [c for c in pages.columns if c != output_column]
    pages = pages.select(*kept, F.col(html_column).alias("_html"))
    schema = pages.drop("_html").withColumn(output_column, F.lit("")).schema

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column("_html")], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*kept, output_column])

    return pages.mapInArrow(emit, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
