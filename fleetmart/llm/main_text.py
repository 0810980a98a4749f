"""Main text of web pages by minimum-cut labelling.

A page is cut into text blocks.  A small classifier says from each block's surroundings, links and
length what it would cost to call it content or boilerplate.  Those costs are edges to two
terminals; further edges join neighbouring blocks and blocks with the same parent element, and cost
something when the two get different labels.  The minimum cut, found by maximum flow, is the
cheapest labelling of the whole page.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements that start and end a text block.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_TAGS = HEADINGS | {"p", "li"}  # hold one block each; their parent tells which blocks belong together
# Elements whose content is never text of the page.
SKIPPED_TAGS = frozenset("script style noscript template title textarea select button iframe svg annotation annotation-xml object canvas audio video".split())
# Elements that hold raw text in which "<" starts no other tag.
RAW_TAGS = frozenset("script style title textarea noscript iframe".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Open elements that a new one of the same kind ends.
CLOSED_BY_ITSELF = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "option": {"option"}}
BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie "
    "cookies disqus footer login menu modal nav navbar navigation newsletter notice notices notification outbrain pager pagination "
    "popup promo promoted promotion recommended related reply replies respond search share sharing sidebar signup skip social "
    "sponsor sponsored subscribe subscription taboola tags toc toolbar warning widget widgets".split()
)
CONTENT_TAGS = frozenset("article main".split())
CONTENT_NAMES = frozenset("article articlebody body content entry main post story text".split())

# Weights of the classifier: evidence for content is positive.
BIAS = -0.4
INSIDE_BOILERPLATE = -9.0
INSIDE_CONTENT = 5.0
LINKED = -3.0  # times the share of characters inside links
LENGTH = 1.0  # times the logarithm of the words, from five words on positive
SENTENCE = 1.0  # ends like a sentence
HEADING = 0.6
SCALE = 100  # capacities are integers
NEXT_BLOCK = 20
SAME_PARENT = 80

# A quote begins a value only right after "="; if it never ends, the tag ends at the next ">".
_markup = re.compile(
    r"""<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)|<[!?][^>]*(?:>|$)|"""
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')|=)*)(?:>|$)""",
    re.S,
)
_names = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_hidden = re.compile(r"""\shidden\b|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_name_parts = re.compile(r"[a-z]+")
_about_others = re.compile(r"\b(?:has|with|without|no|is)-\S+")  # as in "has-sidebar", on what stands beside it


@dataclass
class Block:
    text: str
    linked: int  # characters inside links
    parent: int
    kind: int  # -1 inside boilerplate, 1 inside content, else 0
    heading: bool


def _kind(tag: str, attributes: str, outer: int, inside_article: bool) -> int:
    """What an element's tag and names say about its text; boilerplate stays boilerplate further inside."""
    if outer < 0 or tag in BOILERPLATE_TAGS or (tag == "header" and not inside_article):
        return -1
    if attributes:
        if _hidden.search(attributes):
            return -1
        parts = {p for m in _names.finditer(attributes) for p in _name_parts.findall(_about_others.sub("", (m[1] or m[2] or m[3] or "").lower()))}
        if tag not in ("body", "html") and parts & BOILERPLATE_NAMES and not (tag in CONTENT_TAGS and parts & CONTENT_NAMES):
            return -1
        if parts & CONTENT_NAMES:
            return 1
        if parts & {"header", "masthead"} and not inside_article:
            return -1
    return 1 if tag in CONTENT_TAGS else outer


def text_blocks(html: str) -> list[Block]:
    """The page's text blocks in order, references decoded and white space made single."""
    blocks: list[Block] = []
    open_tags: list[tuple[str, int, int, bool]] = [("", 0, 0, False)]  # tag, number, kind, inside an article
    pieces: list[str] = []
    linked = links = number = at = skipping = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            parent = next((e for e in reversed(open_tags) if e[0] not in TEXT_TAGS), open_tags[0])
            blocks.append(Block(text, linked, parent[1], open_tags[-1][2], open_tags[-1][0] in HEADINGS))
        pieces.clear()
        linked = 0

    while at < len(html):
        found = _markup.search(html, at)
        if found is None or found.start() > at:
            text = unescape(html[at : found.start() if found else len(html)])
            if not skipping:
                pieces.append(text)
                linked += len(text) if links else 0
        if found is None:
            break
        at = found.end()
        if not found[2]:
            continue
        closing, tag, attributes = found[1], found[2].lower(), found[3]
        if tag in BLOCK_TAGS:
            end_block()
        elif tag in ("br", "td", "th"):
            pieces.append(" ")
        if closing:
            links -= tag == "a" and links > 0
            depth = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == tag), 0)
            if depth:
                skipping -= sum(e[0] in SKIPPED_TAGS for e in open_tags[depth:])
                del open_tags[depth:]
            continue
        links += tag == "a" and not links
        if tag in RAW_TAGS:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif (tag in BLOCK_TAGS or tag in SKIPPED_TAGS or attributes) and tag not in VOID_TAGS and not attributes.endswith("/") and tag != "a":
            if open_tags[-1][0] in CLOSED_BY_ITSELF.get(tag, ()) or (open_tags[-1][0] == "p" and tag in BLOCK_TAGS):
                open_tags.pop()
            _, _, outer, inside = open_tags[-1]
            number += 1
            open_tags.append((tag, number, _kind(tag, attributes, outer, inside), inside or tag in CONTENT_TAGS))
            skipping += tag in SKIPPED_TAGS
    end_block()
    return blocks


def content_evidence(block: Block) -> float:
    """The classifier's log odds that a block is content."""
    words = block.text.count(" ") + 1
    odds = BIAS + LENGTH * max(-0.7, math.log(words / 5)) + LINKED * min(1, block.linked / len(block.text))
    odds += SENTENCE * (block.text[-1] in ".!?…:\"”»。") + HEADING * block.heading
    return odds + (INSIDE_BOILERPLATE if block.kind < 0 else INSIDE_CONTENT * block.kind)


def label_blocks(blocks: list[Block]) -> list[bool]:
    """True for the blocks on the content side of the minimum cut."""
    costs = [content_evidence(b) for b in blocks]
    # Log loss of either label; what both terminals could send through a block at once is already cancelled.
    excess = [round(SCALE * x) for x in costs]
    room: list[dict[int, int]] = [{} for _ in blocks]
    last_of: dict[int, int] = {}
    for i, block in enumerate(blocks):
        for j, weight in ((i - 1, NEXT_BLOCK), (last_of.get(block.parent, -1), SAME_PARENT)):
            if j >= 0:
                room[i][j] = room[j][i] = room[i].get(j, 0) + weight
        last_of[block.parent] = i
    while True:
        came_from, ends = _reach([i for i, x in enumerate(excess) if x > 0], room, excess)
        sent = False
        for end in ends:
            path, i = [end], end
            while came_from[i] != i:
                i = came_from[i]
                path.append(i)
            amount = min([excess[i], -excess[end], *(room[a][b] for b, a in zip(path, path[1:]))])
            if amount > 0:
                excess[i] -= amount
                excess[end] += amount
                for b, a in zip(path, path[1:]):
                    room[a][b] -= amount
                    room[b][a] += amount
                sent = True
        if not sent:
            return [i in came_from for i in range(len(blocks))]


def _reach(sources: list[int], room: list[dict[int, int]], excess: list[int]) -> tuple[dict[int, int], list[int]]:
    """All blocks with a path from the sources that has room left, and those among them that can take flow."""
    came_from = {i: i for i in sources}
    waiting, ends = deque(sources), []
    while waiting:
        i = waiting.popleft()
        if excess[i] < 0:
            ends.append(i)
        for j, left in room[i].items():
            if left > 0 and j not in came_from:
                came_from[j] = i
                waiting.append(j)
    return came_from, ends


def extract(html: str | None) -> str:
    """The content blocks of one page, two line breaks between them."""
    blocks = text_blocks(html or "")
    return "\n\n".join(b.text for b, content in zip(blocks, label_blocks(blocks)) if content)


def main_text(html: Column) -> Column:
    """Main text of each page; empty for null, for empty pages and for pages without content."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(extract).astype(object)

    return F.pandas_udf(run, "string")(html)
