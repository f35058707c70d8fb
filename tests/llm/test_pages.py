"""Main text of pages of many layouts; all pages are made up for the tests."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from gaugeflow.llm import pages
from gaugeflow.llm.page_examples import labelled_pages

BRIEF = "<h1>Soup</h1><p>Cut the onions.</p><p>Boil them.</p><ul><li>two onions</li><li>salt</li></ul><p>Eat.</p>"
TEXT = "Soup Cut the onions. Boil them. two onions salt Eat."
MENU = "".join(f'<li><a href="/{i}">{name}</a></li>' for i, name in enumerate(("Home", "News", "Shop", "About us")))
COOKIES = "We and our partners use cookies to store data on your device, to measure how this site is used and to show you offers that may interest you."


@pytest.fixture(scope="module")
def tree():
    return pages.train()


@pytest.mark.parametrize("page", [
    f"<div>{BRIEF}</div>",
    f"<main><ul>{MENU}</ul>{BRIEF}</main>",
    f"<article>{BRIEF}<h3>More from this site</h3><ul>{MENU}</ul></article>",
    f'<article>{BRIEF}</article><div class="comments"><article><p>I cook it in another way, with leeks and a little cream.</p></article></div>',
    f'<div><p>{COOKIES}</p><p><a href="/ok">Accept</a></p></div><article>{BRIEF}</article>',
    f"<nav><article>{COOKIES}</article></nav><main>{BRIEF}</main><footer>All rights reserved.</footer>",
], ids=["no landmark", "menu in main", "links in article", "article in comments", "cookie notice", "article in nav"])
def test_short_texts_are_found_among_other_matter(tree, page):
    assert pages.main_text(f"<html><body>{page}</body></html>", tree) == TEXT


def accuracy(examples: list[str], tree) -> float:
    judged = [
        pages.decide(tree, row) == (block.keep == "1")
        for found in map(pages.blocks, examples) for block, row in zip(found, pages.features(found)) if block.keep
    ]
    return sum(judged) / len(judged)


def test_blocks_of_pages_that_the_tree_has_not_seen(tree):
    assert accuracy(labelled_pages(200, seed=9), tree) > 0.99
    written = Path(__file__).with_name("labelled_pages.html").read_text()
    assert accuracy(re.findall(r"<page>(.*?)(?:</page>|\Z)", written, re.S), tree) > 0.85


def test_long_and_empty_pages(tree):
    paragraph = "<p>" + "many words " * 20 + "end.</p>"
    assert pages.main_text(f"<article>{paragraph * 5000}</article>", tree).count("end.") == 5000
    assert pages.blocks("") == [] and pages.features([]).shape[0] == 0 and pages.main_text("<p></p>", tree) == ""
