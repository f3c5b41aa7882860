"""Main text of web pages by minimum cut.

Every block of text is a node.  What a classifier holds against calling it boilerplate or
content becomes its capacity to the content or boilerplate terminal; neighbours in page
order and blocks of one parent element are tied by edges that cost something to cut, the
more the closer they stand in the document tree.  The cheapest cut labels all blocks at
once, so a short line inside an article follows its surroundings, while a block with strong
evidence of its own does not.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from dataclasses import dataclass
from html import unescape

from pyspark.sql import Column
from pyspark.sql import types as T

from wellplan.llm.frames import text_struct

TOKENS = re.compile(
    r"<!--.*?(?:-->|(?P<endless>\Z))"
    r"|<(?P<raw>script|style|noscript|template|textarea|select|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|(?P<unclosed>\Z))"
    r"|<[!?][^>]*>"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/<>]*+)"
    r"""(?P<attributes>(?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?P<closed>>?+)""",
    re.DOTALL | re.IGNORECASE,
)
INLINE = frozenset(
    "a abbr b bdi bdo cite code del dfn em font i ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr br img".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
CLOSED_BY_BLOCK = frozenset("p".split())
CLOSED_BY_OWN = frozenset("li dt dd tr td th option".split())
CONTENT_TAGS = frozenset("article main".split())
BOILERPLATE_TAGS = frozenset("head nav footer aside header form button menu dialog title".split())
CONTENT_NAMES = re.compile(r"\b(article|post|entry|story|content|main)([-_]?(body|text|content))?\b", re.I)
BOILERPLATE_NAMES = re.compile(
    r"(?<![a-z])(ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|footer|header|"
    r"masthead|menu|modal|nav\w*|newsletter|notice|popup|promo\w*|related|share|sharing|sidebar|social|"
    r"sponsor\w*|subscribe|widget)(?![a-z])",
    re.I,
)
# The title block of an article, not the header of its site.
TITLE_NAMES = re.compile(r"(?<![a-z])(?:entry|post|article|story)[-_]+header(?![a-z])", re.I)
HEADER_NAMES = re.compile(r"(?<![a-z])header(?![a-z])", re.I)
ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]++))?+""")
NAMING = frozenset("class id role".split())
WHOLE_PAGE = frozenset("html body main article".split())
STATES = re.compile(r"""(?<![a-z])(?:has|no|with|without)[-_][^\s"']*""", re.I)
SPACES = re.compile(r"\s+")

BESIDE = 0.5
SAME_PARENT = 0.5
STRONG = 8.0


@dataclass
class Block:
    """One run of text between block-level tags, with what surrounds it."""

    text: str
    linked: int
    parent: int
    inside_content: bool
    inside_boilerplate: bool


def element_names(attributes: str) -> str:
    """Classes, id and role of an element; markup inside other attributes doesn't count.

    Names such as ``has-sidebar`` tell what stands elsewhere on the page and are left out.
    """
    names = " ".join(value for name, value in ATTRIBUTE.findall(attributes) if name.lower() in NAMING)
    return STATES.sub("", names)


def page_blocks(html: str) -> list[Block]:
    """Text blocks in page order; scripts, styles, comments and form controls have none.

    A quote that is never closed is a plain character, and a tag that never ends is text.  Tags
    are looked for up to the last ``>`` only, so no search for the end of one is in vain.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]
    opened: Counter[str] = Counter()
    pieces: list[str] = []
    linked = elements = links = 0

    def close_block() -> None:
        nonlocal linked
        text = SPACES.sub(" ", unescape("".join(pieces))).strip()
        if text:
            _, parent, content, boilerplate = stack[-1]
            blocks.append(Block(text, linked, parent, content, boilerplate))
        pieces.clear()
        linked = 0

    at, last = 0, None
    for token in TOKENS.finditer(html, 0, html.rfind(">") + 1):
        last = token
        if token["tag"] and not token["closed"]:
            continue
        if token.start() > at:
            piece = html[at : token.start()]
            pieces.append(piece)
            linked += len(piece) * (links > 0)
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                links = max(0, links - 1) if token["end"] else links + 1
            elif tag == "br":
                pieces.append(" ")
            continue
        close_block()
        links = 0
        if token["end"]:
            while opened[tag]:
                closed = stack.pop()[0]
                opened[closed] -= 1
                if closed == tag:
                    break
            continue
        while stack[-1][0] in CLOSED_BY_BLOCK or stack[-1][0] == tag in CLOSED_BY_OWN:
            opened[stack.pop()[0]] -= 1
        if tag in VOID:
            continue
        _, _, content, boilerplate = stack[-1]
        names = "" if tag in WHOLE_PAGE else element_names(token["attributes"])
        in_content = tag in CONTENT_TAGS or bool(CONTENT_NAMES.search(names))
        titles = content or bool(TITLE_NAMES.search(names))
        if titles:
            names = HEADER_NAMES.sub("", names)
        in_boilerplate = bool(BOILERPLATE_NAMES.search(names)) or (
            tag in BOILERPLATE_TAGS and not (tag == "header" and titles)
        )
        elements += 1
        opened[tag] += 1
        stack.append((tag, elements, content or in_content, boilerplate or in_boilerplate))
    if last is None or (last["endless"] is None and last["unclosed"] is None):
        pieces.append(html[at:])
    close_block()
    return blocks


def block_costs(block: Block) -> tuple[float, float]:
    """Cost of calling a block boilerplate, and of calling it content."""
    if block.inside_boilerplate:
        return 0.0, STRONG
    words = block.text.count(" ") + 1
    keep = 0.3 + min(2.0, words / 20) + 4.0 * block.inside_content
    drop = 1.0 / words + 3.0 * min(1.0, block.linked / len(block.text))
    return keep, drop


def smallest_cut(costs: list[tuple[float, float]], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the content terminal in a minimum cut.

    A node whose own costs differ by more than all its edges could outweigh is settled
    first; shortest augmenting paths then run over the undecided ones only.
    """
    size = len(costs)
    tied = [0.0] * size
    for a, b, weight in edges:
        tied[a] += weight
        tied[b] += weight
    settled = [abs(keep - drop) > tied[i] for i, (keep, drop) in enumerate(costs)]
    kept = [keep > drop for keep, drop in costs]
    if all(settled):
        return kept
    source, sink = size, size + 1
    room: list[dict[int, float]] = [{} for _ in range(size + 2)]

    def tie(a: int, b: int, there: float, back: float) -> None:
        room[a][b] = room[a].get(b, 0.0) + there
        room[b][a] = room[b].get(a, 0.0) + back

    for i, (keep, drop) in enumerate(costs):
        if not settled[i]:
            both = min(keep, drop)
            tie(source, i, keep - both, 0.0)
            tie(i, sink, drop - both, 0.0)
    for a, b, weight in edges:
        ends = [(source if kept[x] else sink) if settled[x] else x for x in (a, b)]
        if ends[0] != ends[1] and not (settled[a] and settled[b]):
            tie(*ends, weight, weight)
    reached = _push_flow(room, source, sink)
    return [kept[i] if settled[i] else i in reached for i in range(size)]


def _push_flow(room: list[dict[int, float]], source: int, sink: int) -> dict[int, int]:
    """Saturate ``room`` from source to sink, all shortest paths of a length at a time.

    Returns the nodes the source still reaches, which are its side of the minimum cut.
    """
    while True:
        level = {source: 0}
        waiting = deque([source])
        while waiting:
            here = waiting.popleft()
            for there, free in room[here].items():
                if free > 1e-9 and there not in level:
                    level[there] = level[here] + 1
                    waiting.append(there)
        if sink not in level:
            return level
        ways = {node: iter(list(room[node])) for node in level}
        path = [source]
        while path:
            here = path[-1]
            if here == sink:
                steps = list(zip(path, path[1:]))
                flow = min(room[a][b] for a, b in steps)
                for a, b in steps:
                    room[a][b] -= flow
                    room[b][a] += flow
                full = next(i for i, (a, b) in enumerate(steps) if room[a][b] <= 1e-9)
                del path[full + 1 :]
                continue
            for there in ways[here]:
                if room[here][there] > 1e-9 and level.get(there) == level[here] + 1:
                    path.append(there)
                    break
            else:
                path.pop()


def main_text(html: str) -> str:
    """Content blocks joined by blank lines; empty when the page has none."""
    blocks = page_blocks(html)
    edges = [
        (i, i + 1, BESIDE + SAME_PARENT * (blocks[i].parent == blocks[i + 1].parent))
        for i in range(len(blocks) - 1)
    ]
    latest: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if latest.get(block.parent, i - 1) < i - 1:
            edges.append((latest[block.parent], i, SAME_PARENT))
        latest[block.parent] = i
    kept = smallest_cut([block_costs(b) for b in blocks], edges)
    return "\n\n".join(b.text for b, keep in zip(blocks, kept, strict=True) if keep)


_text = text_struct(lambda: lambda html: (main_text(html),), T.StructType().add("text", "string"))


def extract_main_text(html: Column) -> Column:
    """Main text of each page; empty for a null or empty page."""
    return _text(html)["text"]
