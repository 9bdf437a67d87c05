"""A small tolerant HTML tree for text extraction."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style noscript template textarea select svg iframe object title head".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var".split())
#: An opening tag of the first kind ends an open element of the second.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
_SCOPES = frozenset("ul ol dl table article section main aside nav header footer div body form blockquote".split())

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[!?][^>]*>""", re.S)
_NAMING = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_TOKENS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True)
class Node:
    """A block, or an inline element that carries a name; other inline elements belong to the node around them."""

    tag: str
    parent: int
    depth: int
    names: frozenset[str] = frozenset()
    children: list[int] = field(default_factory=list)
    linked: int = 0


def attribute_tokens(attributes: str) -> frozenset[str]:
    """Lower-case words of the class, id and role attributes."""
    if "=" not in attributes:
        return frozenset()
    return frozenset(t.lower() for m in _NAMING.finditer(attributes) for t in _TOKENS.findall(m[1]))


def parse(source: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """The nodes of a page in order, the root first, and its text as (node, piece) in page order.

    Comments, scripts, styles and the head are left out, and character
    references are decoded. A piece of one space stands for the edge of a block.
    """
    nodes, pieces = [Node("#root", -1, 0)], []
    stack: list[tuple[str, int]] = [("#root", 0)]
    at, links = 0, 0

    def add_text(end: int) -> None:
        if end > at:
            text = source[at:end]
            text = html.unescape(text) if "&" in text else text
            pieces.append((stack[-1][1], text))
            if links:
                nodes[stack[-1][1]].linked += len(text)

    def close(index: int) -> None:
        nonlocal links
        for tag, _ in stack[index:]:
            links -= tag == "a"
        if any(tag not in INLINE for tag, _ in stack[index:]):
            pieces.append((stack[index - 1][1], " "))
        del stack[index:]

    while m := _MARKUP.search(source, at):
        add_text(m.start())
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            found = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if found:
                close(found)
            continue
        if tag in RAW and not (tag == "head"):
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(source, at)
            at = end.end() if end else len(source)
            continue
        if tag in VOID:
            if tag in ("br", "hr"):
                pieces.append((stack[-1][1], " "))
            continue
        if tag not in INLINE:
            ends = CLOSED_BY.get(tag, set()) | {"p"}
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in ends:
                    close(i)
                    break
                if stack[i][0] in _SCOPES:
                    break
        names, parent = attribute_tokens(m[3]), stack[-1][1]
        if tag in INLINE:
            links += tag == "a"
            if not names:
                stack.append((tag, parent))
                continue
        else:
            pieces.append((parent, " "))
        nodes.append(Node(tag, parent, nodes[parent].depth + 1, names))
        nodes[parent].children.append(len(nodes) - 1)
        stack.append((tag, len(nodes) - 1))
    add_text(len(source))
    return nodes, pieces
