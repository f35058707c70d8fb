"""Main text of web pages: flat text blocks classified by a small decision tree.

A page becomes a flat list of text blocks.  Each is described by its number of words
and its link density, by those of its neighbours, by how it ends and by the landmark it lies
in.  The tree is trained on the labelled pages of :mod:`gaugeflow.llm.page_examples`.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugeflow.llm.page_examples import labelled_pages

#: A comment, the start of an element without readable text, a tag, or text; in this order.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|title|textarea|select|iframe)(?=[\s/>])([^>]*)>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*>"
    r"|((?:[^<]|<(?![a-zA-Z/!?]))+|<)",
    re.S | re.I,
)
#: Without an end tag, these reach to the end of the page; of others only the tag is skipped.
RAW = frozenset(("script", "style", "title", "textarea", "iframe"))
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
MAIN, ASIDE = frozenset(("article", "main")), frozenset(("nav", "header", "footer", "aside", "form", "menu", "dialog", "button"))
NAMED = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer "
    "masthead menu nav navigation navbar newsletter notice popup promo related share sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)
#: Words that may stand beside those in a name.  Others, as in ``no-sidebar`` or ``comments-open``, tell of a page's layout.
BESIDE = frozenset(
    "area article bar block blog bottom box button buttons form global icons inner item items link links list main message "
    "post primary secondary section site text top".split()
)


class Block(NamedTuple):
    text: str
    words: int
    linked: float  # share of the words that lie in links
    region: int  # 1 in the main landmark, -1 in one for other matter, 0 in neither
    keep: str | None  # the label, on training pages only


def _names_aside(name: str) -> bool:
    """Whether a whole class, id or role names other matter: ``sidebar`` and ``site-footer`` do, ``has-sidebar`` does not."""
    words = set(re.findall(r"(?<![a-z0-9])[a-z]+", name))
    return not ASIDE_NAMES.isdisjoint(words) and words <= ASIDE_NAMES | BESIDE


def _region(tag: str, attributes: str, around: int) -> int:
    """What a container says of its blocks; a header within the main text belongs to it.

    An article among comments or in a sidebar is no main text.
    """
    if around == -1:
        return -1
    if tag in MAIN:
        return 1
    if tag in ASIDE:
        return around if tag == "header" and around == 1 else -1
    if tag in ("html", "body") or not attributes:
        return around
    names = (name for value in NAMED.findall(attributes) for name in value.strip("\"'").lower().split())
    return -1 if any(map(_names_aside, names)) else around


def blocks(html: str) -> list[Block]:
    """The page's text blocks in order, with character references decoded and white space joined."""
    found: list[Block] = []
    open_tags: list[tuple[str, int, str | None]] = [("", 0, None)]
    parts: list[str] = []
    linked, in_link = 0, False

    def close() -> None:
        nonlocal linked
        words = unescape("".join(parts)).split()
        if words:
            found.append(Block(" ".join(words), len(words), min(linked / len(words), 1.0), *open_tags[-1][1:]))
        parts.clear()
        linked = 0

    at, endless = 0, set()  # what has no end tag is looked for once, however often it starts
    while match := TOKEN.match(html, at):
        at = match.end()
        if match[1]:
            hidden = match[1].lower()
            if hidden in endless or hidden == "svg" and match[2].endswith("/"):
                continue
            if end := re.compile(rf"</{hidden}\s*>", re.I).search(html, at):
                at = end.end()
            elif hidden in RAW:
                break
            else:
                endless.add(hidden)
            continue
        text = match[6]
        if text is not None:
            parts.append(text)
            linked += len(text.split()) if in_link else 0
            continue
        tag = (match[4] or "").lower()
        if tag in INLINE:
            in_link = not match[3] if tag == "a" else in_link
        elif tag == "br":
            parts.append(" ")
        elif tag:
            close()
            if match[3]:
                opened = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == tag), 0)
                if opened:
                    del open_tags[opened:]
            elif tag not in ("hr", "input", "meta", "link", "source", "col", "area", "base", "embed", "param", "track"):
                if tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and open_tags[-1][0] == tag:
                    open_tags.pop()  # these end where the next one begins
                label = re.search(r"keep=\"(\d)\"", match[5])
                open_tags.append((tag, _region(tag, match[5], open_tags[-1][1]), label[1] if label else None))
    close()
    return found


def features(page: list[Block]) -> np.ndarray:
    """A row for each block: words and link density of it and of the two on either side, and what it is like.

    The latter is its landmark, whether it ends as a sentence does, and whether it speaks of
    cookies.  Neighbours in another landmark count as none.
    """
    own = np.array([(b.words, b.linked) for b in page], float).reshape(-1, 2)
    region = np.array([b.region for b in page], float)
    around = []
    for step in (1, 2):
        same = (region[step:] == region[:-step])[:, None]
        edge = np.zeros((min(len(page), step), 2))
        around += [np.vstack([edge, own[:-step] * same]), np.vstack([own[step:] * same, edge])]
    like = np.array([(b.text[-1] in ".!?:;…。！？\"”»)", "cookie" in b.text.lower()) for b in page], float).reshape(-1, 2)
    return np.hstack([own, *around, region[:, None], like])


def grow(x: np.ndarray, y: np.ndarray, depth: int = 9, least: int = 6):
    """A decision tree by Gini impurity: a boolean, or (feature, border, tree up to it, tree above)."""
    if depth == 0 or len(y) < 2 * least or y.all() or not y.any():
        return bool(2 * y.sum() > len(y))
    best = None
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        for border in (values[:-1] + values[1:]) / 2:
            low = x[:, f] <= border
            sides = [y[low], y[~low]]
            if min(map(len, sides)) >= least:
                impurity = sum(len(s) * s.mean() * (1 - s.mean()) for s in sides)
                if best is None or impurity < best[0] - 1e-12:
                    best = (impurity, f, float(border), low)
    if best is None:
        return bool(2 * y.sum() > len(y))
    _, f, border, low = best
    return f, border, grow(x[low], y[low], depth - 1, least), grow(x[~low], y[~low], depth - 1, least)


def train(count: int = 600):
    """The tree fitted on the blocks of ``count`` labelled pages."""
    pages = [blocks(page) for page in labelled_pages(count)]
    x = np.vstack([features(page) for page in pages])
    return grow(x, np.array([b.keep == "1" for page in pages for b in page]))


def decide(tree, row: np.ndarray) -> bool:
    while not isinstance(tree, bool):
        f, border, low, high = tree
        tree = low if row[f] <= border else high
    return tree


def main_text(html: str | None, tree) -> str:
    """The blocks that the tree keeps, in page order, joined by one space."""
    page = blocks(html or "")
    return " ".join(b.text for b, row in zip(page, features(page)) if decide(tree, row))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages`` with ``html``.

    The text is empty where ``html`` is null, empty or has no main text; nothing is cut
    off, however long the page.
    """
    tree = train()
    source = pages.select("page_id", "url", "html")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py(), tree) for h in batch.column(2)]
            columns = [*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    kind = dict(pages.dtypes)
    return source.mapInArrow(read, f"page_id {kind['page_id']}, url {kind['url']}, text string, n_chars long")
