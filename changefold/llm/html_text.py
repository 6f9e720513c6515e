"""Main text of web pages by minimum-cut labelling.

A page is cut into blocks of text.  A naive Bayes classifier, trained on pages
whose tags say what their parts are, gives each block a cost for either label;
these are its edges to source and sink.  Blocks that follow each other, or stand in
the same element, are joined by smoothness edges.  The minimum cut then
separates content from boilerplate.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?>[^>\"']+|\"[^\"]*\"|'[^']*')*(?<=/)>"
    r"|<(script|style|noscript|template|svg|textarea|select|title|iframe|object)(?=[\s/>])(?>[^>\"']+|\"[^\"]*\"|'[^']*'|[\"'])*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?>[^>\"']+|\"[^\"]*\"|'[^']*'|[\"'])*)>|<[!?][^>]*>|([^<]+|<)", re.I | re.S
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Elements that only change how text in a line looks.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MAIN = frozenset("article main".split())
ASIDE = frozenset("nav header footer aside form dialog menu button head".split())
#: What can stand in a head; anything else ends it, as its end tag is optional.
IN_HEAD = frozenset("html head base basefont bgsound link meta".split())
#: Parts of a page whose articles are comments or teasers, not the page's own.
APART = frozenset("nav footer aside dialog menu".split())
REPLIES = r"comments?|disqus|related|replies|reply"
KINDS = (
    rf"(?:ads?|advert[a-z]*|banner|breadcrumbs?|complementary|contentinfo|cookies?|footer|header|login|masthead|menu|modal|nav[a-z]*|newsletter|notices?|pager"
    rf"|pagination|popup|promo[a-z]*|search|share|sharing|sidebar|social|sponsor[a-z]*|subscribe|toolbar|widgets?|{REPLIES})"
)
#: Whole names (class, id or role) of elements that hold no main text.  Names like no-sidebar
#: or sidebar-first only tell how a page is laid out, and entry-header holds a title.
NOTED = re.compile(
    rf"(?:(?:site|global|main|top|bottom|primary|secondary|mobile|google|user)[_-]|(?:page|post|entry|article|blog)[_-](?!header)|{KINDS}[_-])*{KINDS}"
    r"(?:[_-]+(?:area|articles|bar|block|body|bottom|box|buttons?|consent|container|content|copyright|dialog|form|icons?|inner|items?|label|links?|list|main|overlay"
    r"|posts?|respond|section|signup|slot|stories|text|thread|title|top|trail|unit|wrap|wrapper|\d+(?:x\d+)?))*", re.I
)
REPLYING = re.compile(rf"(?:[a-z]+[_-])?(?:{REPLIES})(?:[_-].*)?", re.I | re.S)
FOLLOWS, SIBLINGS = 0.7, 0.4
#: Capacities below this are used up.
LEAST = 1e-9


@dataclass
class Block:
    """One run of text: the element that holds it, and what tells content from boilerplate."""

    parent: int
    tag: str
    main: bool
    aside: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""

    def traits(self) -> list[str]:
        share = self.linked / max(1, len(self.text))
        return [
            "aside" if self.aside else "main" if self.main else "open", f"tag {self.tag}", f"length {min(9, len(self.text).bit_length())}",
            f"links {min(3, int(share * 4))}", f"sentence {self.text[-1:] in '.!?:'}",
        ]


@dataclass
class Element:
    """An element of a page: the number of the one around it, and what its tag and names say of its text."""

    around: int
    tag: str
    main: bool = False
    aside: bool = False
    apart: bool = False
    size: int = 0


def names_of(attributes: str | None) -> list[str]:
    return [name for found in NAMES.findall(attributes) for name in "".join(found).split()] if attributes else []


def mark_asides(elements: list[Element], blocks: list[Block]) -> None:
    """Set which blocks lie beside the main text: those in an element made for something else.

    An element that holds the main element or the page's article is none of these, nor is a form around most of the text.
    """

    def clear(number: int) -> None:
        while number:
            elements[number].aside = False
            number = elements[number].around

    def inherit() -> None:
        beside = [False] * len(elements)
        for i, e in enumerate(elements):
            beside[i] = e.aside or beside[e.around]
        for b in blocks:
            b.aside = beside[b.parent]

    for b in blocks:
        elements[b.parent].size += len(b.text)
    for e in reversed(elements[1:]):
        elements[e.around].size += e.size
    article = 0
    for i, e in enumerate(elements):
        if e.tag == "main":
            clear(i)
        elif e.tag == "form" and 2 * e.size > elements[0].size:
            e.aside = False
        elif e.tag == "article" and not e.apart and (not article or e.size > elements[article].size):
            article = i
    inherit()
    if article and elements[article].size > sum(len(b.text) for b in blocks if b.main and not b.aside):
        clear(article)
        inherit()


def page_blocks(page: str) -> list[Block]:
    """The page's blocks of text in order, with character references decoded and white space reduced."""
    blocks: list[Block] = []
    elements = [Element(0, "")]
    # The name and number of each open element.
    path, links, current = [("", 0)], 0, None
    for found in TOKEN.finditer(page):
        closing, tag, attributes, text = found[2], found[3], found[4], found[5]
        if path[-1][0] == "head" and (not text.isspace() if text else tag and not closing and tag.lower() not in IN_HEAD):
            path.pop()
            current = None
        if text is not None:
            if current is None:
                name, at = path[-1]
                current = Block(at, name, elements[at].main, False)
                blocks.append(current)
            current.parts.append(text)
            if links:
                current.linked += len(text)
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            links = 0 if closing else 1
        names = names_of(attributes)
        noted = any(map(NOTED.fullmatch, names))
        if tag in INLINE and not noted:
            if tag == "br" and current:
                current.parts.append(" ")
            if not (closing and any(p[0] == tag for p in path)):
                continue
        current = None
        if closing:
            for i in range(len(path) - 1, 0, -1):
                if path[i][0] == tag:
                    del path[i:]
                    break
        elif tag not in VOID:
            if path[-1][0] in ("p", "li", "dt", "dd", "td", "th", "tr", "option") and tag in ("p", path[-1][0]):
                path.pop()
            at = path[-1][1]
            around = elements[at]
            own_title = tag == "header" and around.main
            aside = tag not in ("html", "body") and (noted or tag in ASIDE and not own_title)
            apart = around.apart or aside and (tag in APART or any(map(REPLYING.fullmatch, names)))
            path.append((tag, len(elements)))
            elements.append(Element(at, tag, around.main or tag in MAIN, aside, apart))
    for b in blocks:
        b.text = " ".join(html.unescape("".join(b.parts)).split())
    blocks = [b for b in blocks if b.text]
    mark_asides(elements, blocks)
    return blocks


def content_side(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes a minimum cut leaves with the source.

    A positive score is a node's capacity from the source, a negative one that
    to the sink; ``edges`` hold both ways.  Each turn measures all nodes' distances
    from the source and then pushes flow along all shortest paths at once.
    """
    if all(s > 0 for s in scores) or all(s <= 0 for s in scores):
        return [s > 0 for s in scores]
    left, near = list(scores), [{} for _ in scores]
    for a, b, capacity in edges:
        near[a][b] = near[a].get(b, 0.0) + capacity
        near[b][a] = near[b].get(a, 0.0) + capacity
    while True:
        starts = [i for i, s in enumerate(left) if s > LEAST]
        far, queue, end = dict.fromkeys(starts, 0), list(starts), None
        for a in queue:
            if end is not None and far[a] >= end:
                break
            if left[a] < -LEAST:
                end = far[a]
            for b, capacity in near[a].items():
                if capacity > LEAST and b not in far:
                    far[b] = far[a] + 1
                    queue.append(b)
        if end is None:
            return [i in far for i in range(len(scores))]
        onward: dict[int, list[int]] = {}  # steps of a node that may still lead to an end
        for start in starts:
            path = [start]
            while path and left[start] > LEAST:
                at = path[-1]
                if left[at] < -LEAST:
                    steps = list(zip(path, path[1:]))
                    push = min(left[start], -left[at], *(near[a][b] for a, b in steps))
                    left[start] -= push
                    left[at] += push
                    for a, b in steps:
                        near[a][b] -= push
                        near[b][a] += push
                    path = [start]
                    continue
                if at not in onward:
                    onward[at] = [b for b in near[at] if far.get(b) == far[at] + 1 <= end]
                while onward[at] and near[at][onward[at][-1]] <= LEAST:
                    onward[at].pop()
                if onward[at]:
                    path.append(onward[at][-1])
                else:
                    path.pop()
                    if path:
                        onward[path[-1]].pop()


def main_text(page: str, weights: dict[str, float]) -> str:
    """The page's content blocks, joined by empty lines."""
    blocks = page_blocks(page)
    scores = [sum(weights.get(t, 0.0) for t in b.traits()) for b in blocks]
    edges = [(i, i + 1, FOLLOWS) for i in range(len(blocks) - 1)]
    last: dict[int, int] = {}
    for i, b in enumerate(blocks):
        if b.parent in last:
            edges.append((last[b.parent], i, SIBLINGS))
        last[b.parent] = i
    return "\n\n".join(b.text for b, content in zip(blocks, content_side(scores, edges)) if content)


def fit_weights(pages: DataFrame, most: int = 2000) -> dict[str, float]:
    """Log-odds of content for every trait, from up to ``most`` pages picked by a hash of their url.

    Blocks inside an article or main element, and blocks in elements made for other things, are the examples.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for page in batch.column("html").to_pylist():
                for b in page_blocks(page or ""):
                    if b.main or b.aside:
                        seen.update((t, b.main and not b.aside) for t in b.traits())
        traits = list(seen)
        yield pa.RecordBatch.from_pydict({"trait": pa.array([t for t, _ in traits], pa.string()), "content": pa.array([c for _, c in traits], pa.bool_()), "n": pa.array([seen[t] for t in traits], pa.int64())})

    picked = pages.select(F.xxhash64("url", "html").alias("pick")).orderBy("pick").limit(most).agg(F.max("pick").alias("last"))
    sample = pages.filter(F.xxhash64("url", "html") <= picked.scalar()).select("html")
    rows = sample.mapInArrow(counts, "trait string, content boolean, n long").groupBy("trait", "content").agg(F.sum("n").alias("n")).collect()
    table: dict[str, dict[bool, int]] = defaultdict(lambda: {True: 0, False: 0})
    for r in rows:
        table[r.trait][r.content] += r.n
    total = {c: sum(v[c] for t, v in table.items() if t in ("aside", "main")) for c in (True, False)}
    return {t: log((v[True] + 0.5) / (total[True] + 1)) - log((v[False] + 0.5) / (total[False] + 1)) for t, v in table.items()}


def extract_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page; empty for null and empty pages."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(p.as_py() or "", weights) for p in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(rows, f"page_id {kind}, url string, text string")
