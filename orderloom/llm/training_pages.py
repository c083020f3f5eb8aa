"""Labelled web pages to learn from: common page layouts filled with chance words.

The parts of a page stand in the order in which sites put them; every page draws its own
selection, wording and names of elements.
"""

from __future__ import annotations

import random

# Names that sites give to the elements of each part of a page.
NAMES = {
    "menu": "nav navbar navigation menu topnav mainmenu breadcrumb breadcrumbs links skip toc pagination pager tabs",
    "header": "header masthead banner top topbar branding logo site-header page-header toolbar",
    "footer": "footer bottom copyright colophon site-footer legal imprint credits foot",
    "sidebar": "sidebar aside side widget related recommended trending popular more-stories rail secondary tags archive",
    "notice": "notice cookie cookies consent gdpr alert message popup modal overlay subscribe newsletter paywall announcement",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promotion banner-ad adsense dfp",
    "comments": "comments comment discussion replies reply responses disqus reader-comments thread respond",
    "share": "share social sharing follow byline meta author-box tools print",
    "article": "article content post entry story main body text post-content entry-content article-body page hentry",
}
LETTERS = "abcdefghijklmnoprstuvwäéñß"
SENTENCE_ENDS = [".", ".", ".", "!", "?", ""]


class _Page:
    def __init__(self, rng: random.Random):
        self.rng, self.html, self.main = rng, [], []
        self.vocabulary = ["".join(rng.choices(LETTERS, k=rng.randint(1, 9))) for _ in range(200)]

    def words(self, low: int, high: int) -> str:
        found = self.rng.choices(self.vocabulary, k=self.rng.randint(low, high))
        return " ".join(found).capitalize() + self.rng.choice(SENTENCE_ENDS)

    def attributes(self, part: str, chance: float = 0.8) -> str:
        name = self.rng.choice(NAMES[part].split())
        return f' {self.rng.choice(["class", "id"])}="{name}"' if self.rng.random() < chance else ""

    def prose(self) -> str:
        """A paragraph of any length, now and then of a word or two."""
        return self.words(*self.rng.choice([(1, 3), (4, 15), (15, 60), (60, 120)]))

    def text(self, tag: str, text: str, main: bool = False):
        ending = "" if tag == "p" and self.rng.random() < 0.2 else f"</{tag}>"
        start = self.rng.choice(["", "", "", "<b>", "<a href='/x'>"]) if tag != "h1" else ""
        self.html.append(f"<{tag}>{start}{text}{start and '</' + start[1] + '>'}{ending}")
        if main:
            self.main.append(text)

    def links(self, part: str, tag: str):
        items = "".join(f'<li><a href="/x">{self.words(1, 4)}</a></li>' for _ in range(self.rng.randint(2, 9)))
        self.html.append(f"<{tag}{self.attributes(part)}><ul>{items}</ul></{tag}>")

    def aside(self, part: str, tags: list[str]):
        """A part that isn't the article: a few texts of any length, in one element."""
        tag = self.rng.choice(tags)
        name = self.attributes(part, 1.0 if tag in ("div", "section", "article", "p") else 0.6)
        self.html.append(f"<{tag}{name}>")
        if self.rng.random() < 0.5:
            self.html.append(self.prose())
        for _ in range(self.rng.randint(0, 3)):
            self.text(self.rng.choice(["p", "p", "h3", "div"]), self.prose())
        self.html.append(f"</{tag}>")

    def article(self):
        rng = self.rng
        outer = rng.choice([("article", 0.3), ("article", 0.3), ("main", 0.3), ("div", 1.0), ("section", 1.0)])
        self.html.append(f"<{outer[0]}{self.attributes('article', outer[1])}>")
        heading_in_header = rng.random() < 0.2
        self.html.append("<header>" if heading_in_header else "")
        if rng.random() < 0.9:
            self.text("h1", self.words(1, 12), main=True)
        self.html.append("</header>" if heading_in_header else "")
        for _ in range(rng.randint(0, 14)):
            kind = rng.random()
            if kind < 0.75:
                self.text(rng.choice(["p"] * 8 + ["h2", "h3", "blockquote", "pre"]), self.prose(), main=True)
            elif kind < 0.8:
                self.html.append("<ul>")
                for _ in range(rng.randint(1, 5)):
                    self.text("li", self.words(1, 15), main=True)
                self.html.append("</ul>")
            else:
                part = rng.choice(["advert", "share", "notice", "sidebar", "comments", "menu"])
                self.aside(part, ["div", "div", "aside"] if part != "comments" else ["div", "section"])
        if rng.random() < 0.15:
            self.aside("share", ["footer"])
        self.html.append(f"</{outer[0]}>")


def training_pages(number: int, seed: int = 0) -> list[tuple[str, str]]:
    """Pages of common layouts, each as its html and the text of its article, a line per block."""
    rng, found = random.Random(seed), []
    for _ in range(number):
        page = _Page(rng)
        parts = [
            (0.4, lambda: page.aside("header", ["header", "div"])), (0.8, lambda: page.links("menu", rng.choice(["nav", "nav", "div"]))),
            (0.2, lambda: page.aside("notice", ["div", "section", "dialog"])), (0.4, lambda: page.aside("advert", ["div", "div", "aside", "p"])),
            (0.97, page.article), (0.2, lambda: page.aside("advert", ["div"])),
            (0.4, lambda: page.aside("comments", ["div", "section", "article"])), (0.2, lambda: page.aside("comments", ["form", "div"])),
            (0.4, lambda: page.aside("sidebar", ["aside", "aside", "div"])), (0.1, lambda: page.aside("notice", ["form", "div"])),
            (0.8, lambda: page.aside("footer", ["footer", "footer", "div"])),
        ]
        for chance, add in parts:
            if rng.random() < chance:
                add()
        found.append(("<html><body>" + "".join(page.html) + "</body></html>", "\n".join(page.main)))
    return found
