"""Main text of web pages: boosted trees over page nodes, decoded top-down.

Every block of a page is described by its tag, the words in its class, id
and role, the text and links in its subtree, its depth and its siblings, and
by what its ancestors are. Boosted trees give the odds that main text lies in
it. A node can only be kept below kept ancestors, so the kept nodes are
those that maximise the sum of log odds under this rule.

The trees learn from pages made up from common layouts, in which it is known
what the article is.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventmart.llm import boosting
from eventmart.llm.common import broadcast_value, map_batches
from eventmart.llm.dom import Node, parse

#: Words in class, id and role attributes, by what they usually name.
NAMES = {
    "main": "article articlebody body content entry main post story text",
    "menu": "breadcrumb breadcrumbs links menu nav navbar navigation pagination pager tabs toc",
    "frame": "banner contentinfo copyright footer header masthead topbar",
    "side": "aside complementary more popular recommended related sidebar trending widget",
    "advert": "ad ads advert advertisement promo promotion sponsor sponsored",
    "notice": "alert consent cookie cookies gdpr modal notice newsletter overlay popup subscribe",
    "form": "button form login search share sharing signup social",
    "reader": "comment comments discussion disqus feedback replies reply respond reviews",
}
TAGS = {
    "main": {"article", "main"},
    "frame": {"nav", "header", "footer", "aside", "menu", "dialog"},
    "form": {"form", "button", "fieldset", "input", "label"},
    "heading": {"h1", "h2", "h3", "h4", "h5", "h6"},
    "paragraph": {"p", "blockquote", "pre", "figcaption"},
    "list": {"ul", "ol", "li", "dl", "dt", "dd"},
}
_NAMES = {kind: frozenset(words.split()) for kind, words in NAMES.items()}
TRAINING_PAGES = 400


def features(nodes: list[Node], pieces: list[tuple[int, str]]) -> np.ndarray:
    """One row for each node: own kind, ancestors' kinds, text and links below it, depth and siblings."""
    n = len(nodes)
    text, links, blocks = np.zeros(n), np.array([node.linked for node in nodes], float), np.ones(n)
    for node, piece in pieces:
        text[node] += len(piece)
    own = np.zeros((n, len(_NAMES) + len(TAGS)))
    for i, node in enumerate(nodes):
        if node.names:
            own[i, :len(_NAMES)] = [not words.isdisjoint(node.names) for words in _NAMES.values()]
        own[i, len(_NAMES):] = [node.tag in tags for tags in TAGS.values()]
    above = np.zeros_like(own)
    place = np.zeros((n, 2))
    for i in range(1, n):
        parent = nodes[i].parent
        np.maximum(above[parent], own[parent], out=above[i])
    for node in nodes:
        for order, child in enumerate(node.children):
            place[child] = order, len(node.children)
    for i in range(n - 1, 0, -1):
        for total in (text, links, blocks):
            total[nodes[i].parent] += total[i]
    parent = np.array([max(node.parent, 0) for node in nodes])
    depth = np.array([node.depth for node in nodes])
    return np.column_stack([own, above, np.log1p(text), links / (text + 1), np.log1p(text / blocks), np.log(blocks),
                            text / (text[parent] + 1), text / (text[0] + 1), depth, place])


def kept_nodes(nodes: list[Node], log_odds: np.ndarray) -> np.ndarray:
    """The set of nodes with the largest sum of log odds in which every node's parent is kept too."""
    gain = log_odds.copy()
    gain[0] = 0
    for i in range(len(nodes) - 1, 0, -1):
        gain[nodes[i].parent] += max(gain[i], 0)
    kept = np.zeros(len(nodes), bool)
    kept[0] = True
    for i in range(1, len(nodes)):
        kept[i] = kept[nodes[i].parent] and gain[i] > 0
    return kept


def _page(rng: np.random.Generator) -> str:
    """A made-up page; elements of its article carry the word ``truth`` in their class."""
    def words(low: int, high: int) -> str:
        return " ".join("lorem"[:size] for size in rng.integers(1, 6, rng.integers(low, high)))

    def named(*kinds: str) -> str:
        return " ".join(rng.choice(sorted(_NAMES[kind])) for kind in kinds)

    def links(kind: str) -> str:
        items = "".join(f"<li><a href='/x'>{words(1, 4)}</a></li>" for _ in range(rng.integers(3, 12)))
        return f"<{kind}><ul>{items}</ul></{kind.split()[0]}>"

    def noise(kind: str) -> str:
        tag = {"menu": "nav", "frame": rng.choice(["header", "footer"]), "side": "aside", "form": "form"}.get(kind, "section")
        opening = tag if rng.random() < 0.5 and tag != "section" else f"{rng.choice(['div', 'section'])} class='{named(kind)}'"
        if kind in ("menu", "side") and rng.random() < 0.7:
            return links(opening)
        inside = "".join(f"<p>{words(2, 50)}</p>" for _ in range(rng.integers(1, 4))) if rng.random() < 0.5 else words(1, 30)
        return f"<{opening}>{inside}</{opening.split()[0]}>"

    def block() -> str:
        kind = rng.choice(["p", "h2", "ul", "blockquote", "div", "table"], p=[0.8, 0.06, 0.05, 0.03, 0.03, 0.03])
        inside = words(1, 8) if kind == "h2" or rng.random() < 0.4 else words(8, 200)
        if rng.random() < 0.2:
            inside += f" <a href='/y'>{words(1, 5)}</a> {words(1, 9)}"
        if kind == "ul":
            return "<ul class='truth'>" + "".join(f"<li class='truth'>{words(1, 20)}" for _ in range(3)) + "</ul>"
        if kind == "table":
            return f"<table class='truth'><tr class='truth'><td class='truth'>{words(1, 9)}<td class='truth'>{words(1, 9)}</table>"
        return f"<{kind} class='truth'>{inside}</{kind}>"

    blocks = [f"<h1 class='truth'>{words(2, 12)}</h1>"] + [block() for _ in range(rng.integers(1, 20))]
    for kind in ("advert", "side", "form", "notice"):
        if rng.random() < 0.15:
            blocks.insert(int(rng.integers(1, len(blocks) + 1)), noise(kind))
    tag = rng.choice(["article", "main", "div", "section"])
    body = f"<{tag} class='truth {named('main') if tag in ('div', 'section') else ''}'>{''.join(blocks)}</{tag}>"
    if rng.random() < 0.3:
        body += noise("reader")
    if rng.random() < 0.5:
        body = f"<div class='truth'>{body}{noise('side') if rng.random() < 0.5 else ''}</div>"
    before = "".join(noise(k) for k in ("frame", "menu", "notice", "advert") if rng.random() < 0.6)
    after = "".join(noise(k) for k in ("reader", "side", "advert", "form", "frame") if rng.random() < 0.5)
    return f"<html><body class='truth'>{before}{body}{after}</body></html>"


@lru_cache(maxsize=1)
def train(pages: int = TRAINING_PAGES, seed: int = 5) -> boosting.Trees:
    """Trees fitted on ``pages`` made-up pages."""
    rng = np.random.default_rng(seed)
    rows, labels = [], []
    for _ in range(pages):
        nodes, pieces = parse(_page(rng))
        labels += ["truth" in node.names for node in nodes[1:]]
        for node in nodes:
            node.names -= {"truth"}
        rows.append(features(nodes, pieces)[1:])
    return boosting.fit(np.concatenate(rows), np.array(labels, float))


def _joined(pieces: list[tuple[int, str]], kept: np.ndarray) -> str:
    return " ".join("".join(text if kept[node] else " " for node, text in pieces).split())


def extract_texts(sources: list[str | None], model: boosting.Trees) -> list[str]:
    """Main text of each page, white space turned into single spaces; empty for null and for pages without any."""
    parsed = [parse(source or "") for source in sources]
    if not parsed:
        return []
    rows = [features(*page) for page in parsed]
    odds = np.split(model.log_odds(np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1])
    return [_joined(pieces, kept_nodes(nodes, o)) for (nodes, pieces), o in zip(parsed, odds, strict=True)]


def extract_main_text(pages: DataFrame, html: str = "html", model: boosting.Trees | None = None) -> DataFrame:
    """All columns of ``pages`` but ``html``, with ``text``: the page's main text.

    Null and empty pages, and pages without main text, give an empty text.
    Broken markup is read as browsers do where that is simple. An existing
    column ``text`` is replaced; an empty table gives an empty result.
    """
    shared = broadcast_value(pages.sparkSession, model or train())
    others = [c for c in pages.columns if c not in (html, "text")]

    def extract(batch: pa.RecordBatch) -> pa.RecordBatch:
        found: list[str] = []
        sources = batch.column(html)
        for start in range(0, len(sources), 200):
            found += extract_texts(sources[start:start + 200].to_pylist(), shared.value)
        return pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(found, pa.string())],
                                          names=[*others, "text"])

    return map_batches(pages.select(*others, html), extract, pages.select(*others).selectExpr("*", "'' text").schema)
