"""The main text of web pages, found by how text is spread over tag paths.

Every block of text has a path, the tags from the root to it.  Blocks with an
equal path play an equal part in the page, so text length and punctuation are
taken per path: articles have long, punctuated blocks, menus and notices do not.
Each path's figures are smoothed with those of its siblings, fused into one
score, and paths with a good share of the best score are content.  The article
is the nearest element around all content; what else lies in it (headings, lists,
tables) belongs to it.

Elements whose tag never holds content take no part.  A class or id such as
"sidebar" is only a hint: the element takes no part unless its text shows that
it is a wrapper around the article or one of the article's titled sections.

A page is kept as lists of elements and blocks, each element after the one it
lies in, so that sums over all nested elements take one pass.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.tables import read_table

THRESHOLD = 0.2  # of the best path's score

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
LOOSE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)>?")
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
PUNCTUATION = re.compile(r"[.,;:!?…。、！？]")

RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg", "object", "select", "annotation"}
VOID = {"br", "hr", "img", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
          # formulas
          "math", "semantics", "mrow", "mstyle", "mi", "mn", "mo", "ms", "mtext", "mspace", "mfrac", "msqrt", "mroot", "msub", "msup",
          "msubsup", "munder", "mover", "munderover", "mpadded", "menclose", "mfenced"}
#: Elements that hold no article text.
OUTSIDE = {"nav", "footer", "aside", "form", "button", "dialog", "menu", "head"}
#: What readers write; it can be longer than the article.
REPLIES = {"comment", "comments", "discussion", "disqus", "reactions", "replies", "responses"}
#: Words in a class, id or role that hint at elements without article text.
OUTSIDE_WORDS = REPLIES | {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "consent", "cookie", "cookies",
    "footer", "gdpr", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup",
    "promo", "promotion", "related", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe",
    "toolbar", "widget"}
#: Words that say nothing of what an element holds.  A name with any other word ("share-price") is no hint.
PLAIN_WORDS = {
    "area", "article", "articles", "bar", "block", "body", "bottom", "box", "button", "buttons", "card", "center", "column", "container",
    "content", "desktop", "first", "form", "global", "group", "header", "holder", "icon", "icons", "inner", "item", "items", "js", "last",
    "left", "link", "links", "list", "main", "media", "message", "mobile", "module", "news", "outer", "overlay", "page", "panel", "post",
    "posts", "primary", "reader", "region", "right", "row", "secondary", "section", "side", "site", "slot", "small", "stories", "story",
    "text", "thread", "top", "unit", "user", "window", "wrap", "wrapper"}
#: With one of these, a class tells the state of a page or its layout ("has-sidebar", "comments-open").
STATES = {"has", "with", "without", "no", "open", "closed", "enabled", "disabled", "layout"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
RUNNING = 80  # characters outside links that make a punctuated block running text
TEASER = 0.2  # an <article> with less of the largest one's text is a teaser
#: Opening one of these ends an open element named here.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "article", "section", "main", "div", "body"}


def words_of(text: str) -> list[str]:
    return [w for w in re.split(r"[^a-z0-9]+", text.lower()) if w]


def hint_words(names: list[str]) -> frozenset[str]:
    """The `OUTSIDE_WORDS` in class names or ids made of such and plain words only."""
    hints: set[str] = set()
    for name in names:
        words = {w for w in words_of(name) if not w.isdigit()}
        if not words - OUTSIDE_WORDS - PLAIN_WORDS:
            hints |= words & OUTSIDE_WORDS
    return frozenset(hints)


@dataclass
class Element:
    parent: int
    tag: str
    path: int  # the same for elements with equal tags and names up to the root
    outside: bool  # it or an element around it holds no article text
    inner: bool  # it is, or lies in, an <article> or <main>
    hints: frozenset[str] = frozenset()
    title: tuple[str, ...] = ()  # the words of its id if its class gives no hint


@dataclass
class Block:
    element: int
    text: str
    linked: int  # characters inside links

    @property
    def running(self) -> int:
        """Its length if it is running text: long, punctuated and mostly outside links."""
        return len(self.text) if len(self.text) - 2 * self.linked >= RUNNING and PUNCTUATION.search(self.text) else 0


@dataclass
class Page:
    """All elements, the first for the page itself, and the text blocks in page order."""

    elements: list[Element] = field(default_factory=lambda: [Element(-1, "", 0, False, False)])
    blocks: list[Block] = field(default_factory=list)
    above: list[int] = field(default_factory=lambda: [-1])  # per path, the path it continues
    _paths: dict[tuple[int, str], int] = field(default_factory=dict)
    _open: list[int] = field(default_factory=lambda: [0])
    _held: dict[str, int] = field(default_factory=lambda: defaultdict(int))  # open elements per tag
    _parts: list[str] = field(default_factory=list)
    _linked: int = 0
    in_link: bool = False

    def end_block(self) -> None:
        text = " ".join(html.unescape("".join(self._parts)).split())
        if text:
            self.blocks.append(Block(self._open[-1], text, self._linked))
        self._parts, self._linked = [], 0

    def add(self, text: str) -> None:
        self._parts.append(text)
        if self.in_link:
            self._linked += len(text.strip())

    def _cut(self, depth: int) -> None:
        for element in self._open[depth:]:
            self._held[self.elements[element].tag] -= 1
        del self._open[depth:]

    def open(self, tag: str, attributes: str) -> None:
        self.end_block()
        for depth in range(len(self._open) - 1, 0, -1):
            name = self.elements[self._open[depth]].tag
            if name == "p" or name in ENDS.get(tag, ()):
                self._cut(depth)
            elif name in SCOPES:
                break
        number, around = self._open[-1], self.elements[self._open[-1]]
        names = [(kind.lower(), value.strip("\"'")) for kind, value in NAMES.findall(attributes)]
        of = lambda wanted: [x for kind, value in names if kind == wanted for x in value.split()]
        outside = (tag in OUTSIDE or (tag == "header" and not around.inner)
                   or (tag != "body" and not OUTSIDE_WORDS.isdisjoint(w for x in of("role") for w in words_of(x))))
        step = around.path, ".".join([tag, *sorted({w for _, value in names for w in words_of(value)})])
        if step not in self._paths:
            self._paths[step] = len(self.above)
            self.above.append(around.path)
        by_class = hint_words([x for x in of("class") if STATES.isdisjoint(words_of(x))])
        title = tuple(w for x in of("id") for w in words_of(x))
        by_id = frozenset() if tag in HEADINGS or not STATES.isdisjoint(title) else OUTSIDE_WORDS & set(title)
        self._open.append(len(self.elements))
        self._held[tag] += 1
        self.elements.append(Element(number, tag, self._paths[step], around.outside or outside, around.inner or tag in ("article", "main"),
                                     frozenset() if tag == "body" else by_class | by_id, () if by_class else title))

    def close(self, tag: str) -> None:
        self.end_block()
        if self._held[tag]:
            depth = len(self._open) - 1
            while self.elements[self._open[depth]].tag != tag:
                depth -= 1
            self._cut(depth)

    def sums(self, per_block: list[int]) -> list[int]:
        """Per element, the sum of a figure over all blocks in it."""
        totals = [0] * len(self.elements)
        for block, figure in zip(self.blocks, per_block):
            totals[block.element] += figure
        for number in range(len(self.elements) - 1, 0, -1):
            totals[self.elements[number].parent] += totals[number]
        return totals

    def within(self, chosen: set[int]) -> list[bool]:
        """Per element, whether it is or lies in a chosen one."""
        inside: list[bool] = []
        for number, element in enumerate(self.elements):
            inside.append(number in chosen or (number > 0 and inside[element.parent]))
        return inside


def read_page(source: str) -> Page:
    """The elements and text blocks of a page, white space folded, references decoded."""
    page, at, size = Page(), 0, len(source)
    while at < size:
        start = source.find("<", at)
        if start < 0:
            page.add(source[at:])
            break
        if start > at:
            page.add(source[at:start])
        if source.startswith("<!--", start):
            end = source.find("-->", start + 4)
            at = end + 3 if end >= 0 else size
            continue
        if source.startswith(("<!", "<?"), start):
            end = source.find(">", start)
            at = end + 1 if end >= 0 else size
            continue
        m = TAG.match(source, start) or LOOSE_TAG.match(source, start)
        if not m:
            page.add("<")
            at = start + 1
            continue
        closing, tag, attributes = m[1], m[2].lower(), m[3]
        at = m.end()
        if tag == "a":
            page.in_link = not closing
        elif tag in RAW:
            if not closing and not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}[\s/>]", re.I).search(source, at)
                at = source.find(">", end.start()) + 1 or size if end else size
            page.add(" ")
        elif tag in VOID:
            if tag == "hr":
                page.end_block()
            page.add(" ")
        elif tag not in INLINE:
            page.close(tag) if closing else page.open(tag, attributes)
            page.in_link = False
    page.end_block()
    return page


def drop_blocks(page: Page, dropped: set[int]) -> None:
    """Take the blocks in these elements out of the page."""
    if dropped:
        inside = page.within(dropped)
        page.blocks = [b for b in page.blocks if not inside[b.element]]


def hinted(page: Page) -> set[int]:
    """The elements with a hint, except those that their text shows to be content.

    Content is what wraps elements with most of the page's running text; equal
    neighbours are judged together.  Replies can be longer than the article, so
    they count only if no other text runs.  A section whose id repeats its title
    is content too, unless it lists links.
    """
    elements = page.elements
    named = [n for n, e in enumerate(elements) if e.hints]
    if not named:
        return set()
    replies = page.within({n for n in named if elements[n].hints & REPLIES})
    running = [0 if replies[b.element] else b.running for b in page.blocks]
    if not any(running):
        running = [b.running for b in page.blocks]
    wrapped, lengths, linked = page.sums(running), page.sums([len(b.text) for b in page.blocks]), page.sums([b.linked for b in page.blocks])
    total = wrapped[0]
    for block, figure in zip(page.blocks, running):
        wrapped[block.element] -= figure  # what it holds itself is not wrapped
    first = [len(page.blocks)] * len(elements)
    for at, block in reversed(list(enumerate(page.blocks))):
        first[block.element] = at
    for number in range(len(elements) - 1, 0, -1):
        parent = elements[number].parent
        first[parent] = min(first[parent], first[number])
    groups: dict[tuple, int] = defaultdict(int)
    group = lambda e: (e.parent, e.tag, e.hints)
    for number in named:
        groups[group(elements[number])] += wrapped[number]

    def is_content(number: int) -> bool:
        element = elements[number]
        if element.title and first[number] < len(page.blocks) and _is_title(element.title, page.blocks[first[number]].text):
            return 2 * linked[number] <= lengths[number]
        return 2 * groups[group(element)] > total

    return {n for n in named if not is_content(n)}


def _is_title(words: tuple[str, ...], text: str) -> bool:
    """Whether an id was made from a title; a section number or a count may tell them apart."""
    title = tuple(words_of(text[:1000]))
    bare = tuple(words_of(re.sub(r"^\d+\.[\d.]*\s", "", text[:1000])))
    return words in (title, bare) or (words[-1].isdigit() and words[:-1] in (title, bare))


def teasers(page: Page) -> set[int]:
    """Outermost articles that hold little text beside the largest one."""
    inside = page.within({n for n, e in enumerate(page.elements) if e.tag == "article"})
    outermost = [n for n, e in enumerate(page.elements) if e.tag == "article" and not inside[e.parent]]
    if len(outermost) < 2:
        return set()
    size = page.sums([len(b.text) - b.linked for b in page.blocks])
    return {n for n in outermost if size[n] < TEASER * max(size[m] for m in outermost)}


def path_scores(page: Page) -> dict[int, float]:
    """A score per tag path: mean text length x mean punctuation, each smoothed over siblings."""
    figures: dict[int, list[float]] = defaultdict(lambda: [0, 0, 0])
    for b in page.blocks:
        own = figures[page.elements[b.element].path]
        own[0] += 1
        own[1] += max(0, len(b.text) - 2 * b.linked)
        own[2] += len(PUNCTUATION.findall(b.text)) if 2 * b.linked < len(b.text) else 0
    siblings: dict[int, list[float]] = defaultdict(lambda: [0, 0, 0])
    for path, own in figures.items():
        for i, x in enumerate(own):
            siblings[page.above[path]][i] += x
    scores = {}
    for path, (n, length, marks) in figures.items():
        all_n, all_length, all_marks = siblings[page.above[path]]
        scores[path] = (length / n + all_length / all_n) / 2 * (1 + (marks / n + all_marks / all_n) / 2)
    return scores


def article_blocks(page: Page) -> list[Block]:
    """The blocks of the nearest element around all content, with the headings right before it."""
    scores = path_scores(page)
    limit = THRESHOLD * max(scores.values())
    content = [scores[page.elements[b.element].path] >= limit for b in page.blocks]
    held = page.sums([int(c) for c in content])
    around = max(n for n, held_here in enumerate(held) if held_here == held[0])
    whole = around
    while whole and page.elements[whole].tag not in ("article", "main"):
        whole = page.elements[whole].parent
    if whole:
        inside = page.within({whole})
        return [b for b in page.blocks if inside[b.element]]
    if page.elements[around].tag in HEADINGS | {"p", "li"}:
        around = page.elements[around].parent
    inside = page.within({around})
    if page.elements[around].tag in ("", "html", "body"):
        # Nothing but the page itself is around the article: take what stands between its first and last block, without lists of links.
        lengths, linked = page.sums([len(b.text) for b in page.blocks]), page.sums([b.linked for b in page.blocks])
        links = page.within({n for n, e in enumerate(page.elements) if e.parent == around and 2 * linked[n] > lengths[n]})
        last = max(i for i, c in enumerate(content) if c)
        begun = list(accumulate(content, lambda a, b: a or b))
        between = [begun[i] and i <= last and not links[b.element] for i, b in enumerate(page.blocks)]
    else:
        between = [inside[b.element] for b in page.blocks]
    first = between.index(True) if True in between else 0
    parents = set()
    at = around
    while at > 0:
        parents.add(at := page.elements[at].parent)
    parents.add(around)
    title = [i < first and page.elements[b.element].tag in HEADINGS and page.elements[b.element].parent in parents
             for i, b in enumerate(page.blocks)]
    return [b for b, *kept in zip(page.blocks, between, content, title) if any(kept)]


def main_text(source: str | None) -> str:
    """The article of a page, a line per block; empty if there is none."""
    page = read_page(source or "")
    drop_blocks(page, {n for n, e in enumerate(page.elements) if e.outside})
    drop_blocks(page, hinted(page))
    drop_blocks(page, teasers(page))
    return "\n".join(b.text for b in article_blocks(page)) if page.blocks else ""


def with_main_text(df: DataFrame, source: str = "html") -> DataFrame:
    """Replace the page source by `text`, its main text.

    A null or empty page, and one without text outside menus and the like,
    gives an empty text.  Pages are read to their end, however long; broken
    markup is read as far as it can be told.  Repeated rows give repeated rows.
    """
    df = df.drop("text") if source != "text" else df
    kept = [f for f in df.schema.fields if f.name != source]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py()) for x in batch.column(source)], pa.string())
            rest = batch.drop_columns([source])
            yield pa.RecordBatch.from_arrays([*rest.columns, texts], names=[*rest.schema.names, "text"])

    return df.mapInArrow(run, T.StructType([*kept, T.StructField("text", T.StringType())]))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every stored page."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", "html")
    return with_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
