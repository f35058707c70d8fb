"""Labelled example pages for the block classifier, composed at random from the parts that pages have.

Only lengths, links, punctuation and containers matter to the classifier, so the words mean
nothing.  ``keep="1"`` marks blocks of the main text and ``keep="0"`` all others.
"""

from __future__ import annotations

import random


class Composer:
    """Builds the parts of one page after another from a seeded generator."""

    def __init__(self, seed: int) -> None:
        self.rng = random.Random(seed)

    def words(self, low: int, high: int, end: str = "") -> str:
        return " ".join(["lorem"] * self.rng.randint(low, high)) + end

    def links(self, items: int, low: int, high: int) -> str:
        tag = self.rng.choice(("li", "p", "div"))
        return "".join(f'<{tag} keep="0"><a href="/x">{self.words(low, high)}</a></{tag}>' for _ in range(items))

    def menu(self) -> str:
        return self.inside(self.links(self.rng.randint(3, 9), 1, 2), ("nav", "div", "ul", 'div class="menu"'))

    def inside(self, html: str, containers: tuple[str, ...]) -> str:
        container = self.rng.choice(containers)
        return f"<{container}>{html}</{container.split()[0]}>"

    def story(self, linked: bool) -> str:
        """Headings, paragraphs long and short, lists, and now and then a paragraph that is a link."""
        parts = [f'<h1 keep="1">{self.words(1, 10)}</h1>']
        brief = self.rng.random() < 0.3
        for _ in range(self.rng.randint(2, 12)):
            kind = self.rng.random()
            if kind < 0.1:
                parts.append(f'<h2 keep="1">{self.words(1, 6)}</h2>')
            elif kind < 0.2:
                parts += [f'<li keep="1">{self.words(1, 9)}</li>' for _ in range(self.rng.randint(2, 6))]
            elif kind < 0.25 and linked:
                parts.append(f'<p keep="1"><a href="/x">{self.words(3, 9)}</a></p>')
            elif kind < 0.4 or brief:
                parts.append(f'<p keep="1">{self.words(1, 9, self.rng.choice((".", ".", "!", "")))}</p>')
            else:
                some = f' <a href="/x">{self.words(1, 3)}</a> ' if self.rng.random() < 0.3 else " "
                told = "cookies " if self.rng.random() < 0.02 else ""
                parts.append(f'<p keep="1">{told}{self.words(8, 60)}{some}{self.words(2, 30, ".")}</p>')
        return "".join(parts)

    def more(self) -> str:
        """A heading and links to other pages."""
        return f'<h3 keep="0">{self.words(1, 5)}</h3>' + self.links(self.rng.randint(3, 7), 2, 10)

    def notice(self) -> str:
        asked = f'<p keep="0">{self.words(3, 12)} cookies {self.words(4, 40, ".")}</p>'
        return asked + f'<p keep="0"><a href="/x">{self.words(1, 2)}</a></p>' * self.rng.randint(0, 2)

    def comments(self) -> str:
        said = [f'<p keep="0">{self.words(1, 45, ".")}</p>' for _ in range(self.rng.randint(1, 5))]
        said = [f"<article>{p}</article>" if self.rng.random() < 0.5 else p for p in said]
        return self.inside("".join(said), ('div class="comments"', 'section id="comments"', "aside"))

    def page(self) -> str:
        chance = self.rng.random
        container = self.rng.choice(("article", "main", "div", "div", 'div class="content"'))
        story = self.story(linked=container in ("article", "main"))
        top = self.menu() if chance() < 0.15 else ""
        end = self.more() if chance() < 0.3 else ""
        parts = [f"<{container}>{top}{story}{end}</{container.split()[0]}>"]
        for part, share in ((self.menu, 0.8), (self.notice, 0.3)):
            if chance() < share:
                parts.insert(0, part())
        if chance() < 0.5:
            parts.insert(0, self.inside(f'<p keep="0">{self.words(1, 9)}</p>', ("header", 'div class="banner"')))
        if chance() < 0.4:
            parts.insert(-1, self.inside(f'<p keep="0">{self.words(4, 25, ".")}</p>', ('div class="ad"', "aside")))
        for part, share in ((self.comments, 0.4), (self.more, 0.3), (self.menu, 0.3)):
            if chance() < share:
                parts.append(part())
        if chance() < 0.8:
            parts.append(self.inside(f'<p keep="0">{self.words(1, 14, ".")}</p>', ("footer", 'div class="footer"')))
        return f"<body>{''.join(parts)}</body>"


def labelled_pages(count: int, seed: int = 0) -> list[str]:
    composer = Composer(seed)
    return [composer.page() for _ in range(count)]
