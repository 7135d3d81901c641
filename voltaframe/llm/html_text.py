"""Main text of web pages by a minimum cut between content and boilerplate.

A page is a row of text blocks. Each block has a cost for being called content
and one for being called boilerplate; blocks that follow each other, or sit in
the same element, pay for being labelled differently. The cheapest labelling of
all blocks together is a minimum cut, found by max-flow.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaframe.sources.tables import read_table

_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr br".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_UNSEEN = frozenset("script style noscript template title svg iframe object select option textarea button head".split())
_FRAME = frozenset("nav footer aside menu dialog".split())


def _named(words: str) -> re.Pattern[str]:
    return re.compile(rf"(?:^|[-_])(?:{words})(?:$|[-_])", re.IGNORECASE)


#: Names that say what an element is for; the vague ones are also given to parts of articles.
_FRAME_NAME = _named(
    r"ads?|advert\w*|breadcrumbs?|cookies?|consent|footer|menu|nav\w*|newsletter|notice|promo\w*|sidebar|site-header|sponsor\w*|subscribe"
)
_COMMENT_NAME = _named("comments?|disqus|replies")
_VAGUE_NAME = _named("banner|masthead|popup|related|share|sharing|social|widget")
#: Names that tell how a page is laid out, such as "has-sidebar" or "comments-open".
_LAYOUT_NAME = re.compile(r"(?:^|[-_])(?:has|no|with|without|show|hide)[-_]|[-_](?:open|closed|enabled|disabled)$", re.IGNORECASE)
_SPACE = re.compile(r"\s+")

#: Costs in units of the cut; whole numbers, so that the flow ends.
_IN_FRAME, _IN_VAGUE_FRAME, _IN_ARTICLE, _LINKED, _HEADING = 60, 14, 15, 12, 4
_NEXT_BLOCK, _SAME_PARENT = 2, 3


@dataclass(frozen=True)
class Frame:
    """An element marked as boilerplate; ``wraps`` if its mark may be wrong about an article inside."""

    element: int
    cost: int
    wraps: bool


@dataclass
class Block:
    text: str
    parent: int
    frames: tuple[Frame, ...]
    article: int
    heading: int
    linked: float

    def lean(self, wrappers: frozenset[Frame]) -> int:
        """Above 0: cost of calling the block boilerplate; below 0: of calling it content."""
        long = min(len(self.text) // 20, 10) - 2
        own = long + _HEADING * (self.heading > 0) - round(_LINKED * self.linked)
        cost = max((f.cost for f in self.frames if f not in wrappers), default=0)
        return own - cost if cost else own + _IN_ARTICLE * (self.article > 0)


def wrappers(blocks: list[Block]) -> frozenset[Frame]:
    """Marked elements that hold the page's main article, and so are no boilerplate.

    The main article is the article element with the most text outside links or,
    on pages without one, the element with the most text that shares the marked
    element with a main heading. Text counts a tenth for each mark around it, so
    long comments do not pass for the article.
    """
    articles = any(b.article for b in blocks)
    sizes: dict[int, float] = {}
    around: dict[int, frozenset[Frame]] = {}
    for b in blocks:
        home = b.article if articles else b.parent
        if home and not b.heading:
            sizes[home] = sizes.get(home, 0.0) + len(b.text) * (1 - b.linked) / 10 ** len(b.frames)
            around[home] = around.get(home, frozenset(b.frames)) & frozenset(b.frames)
    if not sizes:
        return frozenset()
    found = around[max(sizes, key=lambda home: sizes[home])]
    if not articles:
        found &= frozenset(f for b in blocks if b.heading == 1 for f in b.frames)
    return frozenset(f for f in found if f.wraps)


def marked(tag: str, names: str, element: int, in_article: bool) -> Frame | None:
    """How an element's tag and names mark it as boilerplate, if they do."""
    if tag in _FRAME or (tag == "header" and not in_article):
        return Frame(element, _IN_FRAME, False)
    own = [] if tag in ("html", "body", "main") else [n for n in names.split() if not _LAYOUT_NAME.search(n)]
    if any(_COMMENT_NAME.search(n) for n in own):
        return Frame(element, _IN_FRAME, False)
    if tag == "form" or any(_FRAME_NAME.search(n) for n in own):
        return Frame(element, _IN_FRAME, True)
    if any(_VAGUE_NAME.search(n) for n in own):
        return Frame(element, _IN_VAGUE_FRAME, True)
    return None


class _Blocks(HTMLParser):
    """Splits a page into blocks at the edges of block-level elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, int, tuple[Frame, ...], int, bool]] = [("", 0, (), 0, False)]
        self.count = 0
        self.parts: list[str] = []
        self.link_chars = self.links = 0

    def finish_block(self) -> None:
        text = _SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            at = next(x for x in reversed(self.open) if x[0] not in _INLINE)
            parent = next((x[1] for x in reversed(self.open) if x[0] not in _INLINE and x[0] not in ("p", "li")), 0)
            heading = int(at[0][1]) if at[0] in ("h1", "h2", "h3", "h4", "h5", "h6") else 0
            self.blocks.append(Block(text, parent, at[2], at[3], heading, min(self.link_chars / len(text), 1.0)))
        self.parts, self.link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag not in _INLINE:
            self.finish_block()
            if tag in ("p", "li", "tr", "td", "th", "dd", "dt"):
                self.close_open(tag)
        if tag in _VOID:
            return
        _, _, frames, article, unseen = self.open[-1]
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        self.count += 1
        frame = marked(tag, names, self.count, article > 0)
        self.links += tag == "a"
        article = self.count if tag in ("article", "main") else article
        self.open.append((tag, self.count, (*frames, frame) if frame else frames, article, unseen or (tag in _UNSEEN)))

    def close_open(self, tag: str) -> None:
        """End an element left open by a sibling, not looking beyond its container."""
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                self.drop_from(k)
                return
            if self.open[k][0] not in _INLINE and self.open[k][0] != "p":
                return

    def drop_from(self, k: int) -> None:
        self.links -= sum(x[0] == "a" for x in self.open[k:])
        del self.open[k:]

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.finish_block()
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                self.drop_from(k)
                return
            if tag in _INLINE and self.open[k][0] not in _INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1][4]:
            self.parts.append(data)
            self.link_chars += len(data) if self.links else 0


def page_blocks(html: str | None) -> list[Block]:
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.finish_block()
    return parser.blocks


def content_side(leans: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Minimum cut: True for each node on the content side.

    ``leans`` are the terminal capacities, above 0 towards content. ``edges``
    are (node, node, cost of separating them). Surplus of content nodes is pushed
    along shortest open paths to boilerplate nodes. Nodes from which none can be
    reached any more are content; no later path enters and leaves them.
    """
    room: list[dict[int, int]] = [{} for _ in leans]
    for a, b, cost in edges:
        room[a][b] = room[a].get(b, 0) + cost
        room[b][a] = room[b].get(a, 0) + cost
    left, content = list(leans), [False] * len(leans)
    for start in range(len(leans)):
        while left[start] > 0 and not content[start]:
            came, queue, end = {start: start}, deque([start]), -1
            while queue and end < 0:
                at = queue.popleft()
                for to, free in room[at].items():
                    if free > 0 and to not in came and not content[to]:
                        came[to] = at
                        if left[to] < 0:
                            end = to
                            break
                        queue.append(to)
            if end < 0:
                for at in came:
                    content[at] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            steps = list(zip(path[1:], path, strict=False))
            flow = min(left[start], -left[end], *(room[a][b] for a, b in steps))
            left[start] -= flow
            left[end] += flow
            for a, b in steps:
                room[a][b] -= flow
                room[b][a] += flow
    return content


def main_text(html: str | None) -> str:
    """The content blocks of a page in page order, joined by empty lines."""
    blocks = page_blocks(html)
    edges = [(i - 1, i, _NEXT_BLOCK) for i in range(1, len(blocks))]
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if block.parent in last:
            edges.append((last[block.parent], i, _SAME_PARENT))
        last[block.parent] = i
    wrapping = wrappers(blocks)
    kept = content_side([b.lean(wrapping) for b in blocks], edges)
    return "\n\n".join(b.text for b, keep in zip(blocks, kept, strict=True) if keep)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text`` and ``n_chars`` in place of ``html``.

    A null or empty page, and one without content, gives an empty text.
    """

    def extract(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for htmls in series:
            yield htmls.map(main_text, na_action=None).astype(object)

    text = F.pandas_udf(extract, "string")(F.col("html"))
    return pages.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).drop("html")


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", "n_chars")
