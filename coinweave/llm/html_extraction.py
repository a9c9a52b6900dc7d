"""Main text of web pages by minimum cut.

A page is read into blocks of text. A linear classifier turns each block's place in the page, its
links and its length into two costs: of calling it content and of calling it boilerplate. They become
the capacities of edges from the source and to the sink. Neighbouring blocks, and blocks under the
same parent element, are joined by smoothness edges. The minimum cut is the cheapest labelling.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from dataclasses import dataclass
from html import unescape

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from coinweave.llm.batches import append_columns, load

# One comment, declaration or tag. Quoted attribute values may hold ">".
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^'">]++|"[^"]*"|'[^']*')*+|[^>]*)>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_NAMING = frozenset("class id role itemprop aria-label".split())
# What a class name says an element has or lacks, such as with-sidebar, is not what it is.
_ABOUT_OTHERS = re.compile(r"(?<![A-Za-z0-9])(?:(?:with|has|no)[-_][^\s\"']*|(?:with|has|no)[A-Z][^\s\"']*)")
_NAME_PARTS = re.compile(r"[a-z]+|[A-Z][a-z]*")

# Elements whose inside is no text of the page.
SKIPPED = frozenset("script style title noscript template textarea select svg iframe object canvas head annotation annotation-xml".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr img td th math mi mo mn ms mtext mrow mfrac msup msub msubsup msqrt mroot "
                   "munder mover munderover mtable mtr mtd mstyle mpadded semantics".split())
BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog button".split())
MAIN_TAGS = frozenset("article main".split())
# Class names, ids and roles that name what surrounds the main text, alone, with each other or with words
# for a place or a shape: cookie-notice and site-footer do, related-work and share-price don't.
BOILERPLATE_NAMES = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar side aside complementary widget widgets ad ads adv advert adverts "
    "advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices notification alert "
    "popup modal dialog overlay newsletter subscribe subscription signup login search share sharing social related recommended "
    "comment comments disqus respond reply replies pagination pager footer contentinfo copyright disclaimer form toolbar skip".split())
SHAPES = frozenset(
    "site page global top bottom left right upper lower inner outer box block blocks bar bars container wrapper wrap section area list links link item "
    "items button buttons icon icons panel panels group col column row header main primary secondary tertiary post posts entry article content form "
    "text message js the region module card cards policy info".split())
# Remarks of readers are often marked up as articles, and stay remarks.
REMARK_NAMES = frozenset("comment comments disqus respond reply replies".split())
HEADER_NAMES = frozenset("header masthead topbar".split())
MAIN_NAMES = frozenset("article articlebody main content post entry story".split())

# Weights of the classifier, in natural-log odds of being content.
IN_MAIN, IN_BOILERPLATE, NEUTRAL = 4.0, -6.0, -0.8
NAMED_IN_MAIN = -3.5  # a name alone inside an article: a few thousand characters of running text outweigh it
PER_LOG_LENGTH, LINK_SHARE, HEADING = 0.45, -5.0, 0.8
IN_WRAPPED_MAIN = -0.9  # an article inside what looks like surroundings: left to its length and links
NEVER = -9.0
NEXT_TO, SAME_PARENT = 0.3, 0.5
# A wrapper with more than this share of a page's text outside links is not what surrounds the main text.
MOST_TEXT = 0.5


@dataclass
class Block:
    text: str
    zone: float
    parent: int
    link_share: float
    heading: bool


@dataclass
class _Open:
    tag: str
    zone: float
    number: int


# What an element says about its text: nothing, main text by name or by tag, page header, surroundings
# by name or by tag, or text that is no main text whatever is inside.
_PLAIN, _NAMED_MAIN, _MAIN, _HEADER, _WRAPPER, _ASIDE, _NEVER = range(7)


def _label(tag: str, attributes: str) -> int:
    if tag in ("html", "body"):
        return _PLAIN
    names: set[str] = set()
    telling: set[str] = set()
    for key, value in _ATTRIBUTE.findall(attributes) if attributes else ():
        key = key.lower()
        if key == "hidden":
            return _NEVER
        if key in _NAMING:
            value = _ABOUT_OTHERS.sub(" ", value.strip("\"'"))
            for name in value.split():
                parts = {x.lower() for x in _NAME_PARTS.findall(name)} | {name.lower()}
                names |= parts
                own = parts - {name.lower()} or parts
                if own <= BOILERPLATE_NAMES | SHAPES:
                    telling |= own & BOILERPLATE_NAMES
    if telling & REMARK_NAMES:
        return _NEVER
    if tag in BOILERPLATE_TAGS and tag != "form":
        return _ASIDE
    if tag == "form" or telling:
        return _WRAPPER
    if tag == "header" or names & HEADER_NAMES:
        return _HEADER
    return _MAIN if tag in MAIN_TAGS else _NAMED_MAIN if names & MAIN_NAMES else _PLAIN


def _zone(label: int, outer: float) -> float:
    """The zone of an element inside the zone ``outer``."""
    if outer == NEVER or label == _NEVER:
        return NEVER
    if label == _WRAPPER and outer in (IN_MAIN, NAMED_IN_MAIN):
        return NAMED_IN_MAIN
    if label in (_WRAPPER, _ASIDE) or label == _HEADER and outer != IN_MAIN:
        return IN_BOILERPLATE
    if outer in (IN_BOILERPLATE, NAMED_IN_MAIN):
        return IN_WRAPPED_MAIN if label == _MAIN else outer
    return IN_MAIN if label in (_MAIN, _NAMED_MAIN) and outer != IN_WRAPPED_MAIN else outer


def _settle(blocks: list[Block], inside: list[int], elements: list[tuple[int, int]]) -> None:
    """Sets the zones of ``blocks`` anew, without the labels of wrappers that hold most of the text.

    ``elements`` has the outer element and the label of each, ``inside`` the element of each block.
    """
    zones = [NEUTRAL]
    for outer, label in elements[1:]:
        zones.append(_zone(label, zones[outer]))
    held = [0.0] * len(elements)
    for b, element in zip(blocks, inside):
        if zones[element] != NEVER:
            held[element] += len(b.text) * (1 - b.link_share)
    for i in range(len(elements) - 1, 0, -1):
        held[elements[i][0]] += held[i]
    for i, (outer, label) in enumerate(elements[1:], 1):
        wraps = label in (_WRAPPER, _HEADER) and held[i] > MOST_TEXT * held[0]
        zones[i] = zones[outer] if wraps else _zone(label, zones[outer])
    for b, element in zip(blocks, inside):
        b.zone = zones[element]


def blocks_of(page: str) -> list[Block]:
    """Blocks of text in page order, white space reduced and character references decoded."""
    blocks: list[Block] = []
    stack = [_Open("", NEUTRAL, 0)]
    inside: list[int] = []
    elements = [(0, _PLAIN)]
    parts: list[str] = []
    open_tags: Counter[str] = Counter()
    linked = opened = links = 0
    heading = False

    def flush() -> None:
        nonlocal linked, heading
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(text, stack[-1].zone, stack[-2].number if len(stack) > 1 else 0,
                                min(1.0, linked / len(text)), heading))
            inside.append(stack[-1].number)
        parts.clear()
        linked = 0

    def enter(tag: str, label: int) -> None:
        nonlocal opened
        opened += 1
        elements.append((stack[-1].number, label))
        stack.append(_Open(tag, _zone(label, stack[-1].zone), opened))
        open_tags[tag] += 1

    def leave() -> str:
        tag = stack.pop().tag
        open_tags[tag] -= 1
        return tag

    def say(raw: str) -> None:
        nonlocal linked
        if raw:
            text = unescape(raw) if "&" in raw else raw
            parts.append(text)
            if links:
                linked += len(text)

    at, size = 0, len(page)
    last = page.rfind(">")  # after it only a comment can be markup
    while at < size:
        if at > last:
            say(page[at:].partition("<!--")[0])
            break
        m = _MARKUP.search(page, at)
        if m is None:
            say(page[at:])
            break
        say(page[at : m.start()])
        at = m.end()
        if m[2] is None:
            continue
        tag = m[2].lower()
        if tag in INLINE:
            if tag == "a":
                links = 0 if m[1] else 1
            elif tag in ("td", "th"):
                parts.append(" ")
            if not m[1] and tag not in VOID and m[3]:
                label = _label(tag, m[3])
                if label in (_WRAPPER, _ASIDE, _NEVER) or label == _HEADER and stack[-1].zone != IN_MAIN:  # such as a marked span inside a paragraph
                    flush()
                    enter(tag, label)
            elif m[1] and stack[-1].tag == tag:
                flush()
                leave()
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if not m[1] and tag in SKIPPED and tag != "head":
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = end.end() if end else size
            continue
        flush()
        links = 0
        heading = not m[1] and len(tag) == 2 and tag[0] == "h" and tag[1].isdigit()
        if m[1]:
            if open_tags[tag]:
                while leave() != tag:
                    pass
        elif tag not in VOID:
            if tag in ("p", "li") and stack[-1].tag == tag or stack[-1].tag == "p":
                leave()  # these end without an end tag
            enter(tag, _label(tag, m[3]))
    flush()
    _settle(blocks, inside, elements)
    return blocks


class FlowNetwork:
    """Maximum flow by blocking flows in level graphs; nodes 0 (source) and 1 (sink) are terminals."""

    def __init__(self, nodes: int):
        self.edges: list[list[int]] = [[] for _ in range(nodes)]
        self.to: list[int] = []
        self.room: list[float] = []

    def join(self, a: int, b: int, there: float, back: float = 0.0) -> None:
        for x, y, room in ((a, b, there), (b, a, back)):
            self.edges[x].append(len(self.to))
            self.to.append(y)
            self.room.append(room)

    def levels(self) -> list[int]:
        level = [-1] * len(self.edges)
        level[0] = 0
        queue = deque([0])
        while queue:
            a = queue.popleft()
            for e in self.edges[a]:
                if self.room[e] > 1e-9 and level[self.to[e]] < 0:
                    level[self.to[e]] = level[a] + 1
                    queue.append(self.to[e])
        return level

    def source_side(self) -> list[bool]:
        """Saturates the network; says which nodes the source still reaches."""
        while (level := self.levels())[1] >= 0:
            tried = [0] * len(self.edges)
            path: list[int] = []
            a = 0
            while True:
                if a == 1:
                    flow = min(self.room[e] for e in path)
                    for e in path:
                        self.room[e] -= flow
                        self.room[e ^ 1] += flow
                    path, a = [], 0
                    continue
                while tried[a] < len(self.edges[a]):
                    e = self.edges[a][tried[a]]
                    if self.room[e] > 1e-9 and level[self.to[e]] == level[a] + 1:
                        break
                    tried[a] += 1
                else:
                    if not path:
                        break
                    a = self.to[path.pop() ^ 1]
                    tried[a] += 1
                    continue
                path.append(e)
                a = self.to[e]
        return [x >= 0 for x in level]


def content_blocks(blocks: list[Block]) -> list[bool]:
    """The cheapest labelling of the blocks of one page: True for content."""
    odds = [b.zone + PER_LOG_LENGTH * math.log(len(b.text)) + LINK_SHARE * b.link_share * (b.zone != IN_MAIN) + HEADING * b.heading
            for b in blocks]
    if all(x > 0 for x in odds):
        return [True] * len(blocks)
    network = FlowNetwork(len(blocks) + 2)
    # Only the difference of a block's two costs matters to the cut.
    for i, x in enumerate(odds, 2):
        network.join(*((0, i) if x > 0 else (i, 1)), abs(x))
    last: dict[int, int] = {}
    for i, b in enumerate(blocks, 2):
        if i > 2:
            network.join(i - 1, i, NEXT_TO, NEXT_TO)
        if b.parent in last:
            network.join(last[b.parent], i, SAME_PARENT, SAME_PARENT)
        last[b.parent] = i
    return network.source_side()[2:]


def main_text(page: str | None) -> str:
    """The content blocks of a page, one per line; empty for a null or empty page."""
    blocks = blocks_of(page or "")
    return "\n".join(b.text for b, keep in zip(blocks, content_blocks(blocks)) if keep)


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each row in ``text_col``, which it replaces if it exists.

    Every row is read whole and on its own: repeated rows give repeated texts, an empty table an
    empty one. Markup that is not closed ends with the page.
    """
    return append_columns(pages, [html_col], StructType([StructField(text_col, StringType())]),
                          lambda: lambda values: [[main_text(v) for v in values]])


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    found = extract_text(load(spark, root, "pages", "page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
