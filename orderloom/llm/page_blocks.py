"""Web pages as a sequence of text blocks, each with the elements around it."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that start a new block of text; all others run within one.
BLOCKS = frozenset("""
address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search
section select summary table tbody td textarea tfoot th thead tr ul
""".split())
# Elements whose text is never shown as part of the page.
HIDDEN = frozenset("head iframe noembed noframes noscript object script style svg template title".split())
# Elements without an end tag.
EMPTY = frozenset("area base br col embed frame hr img input link meta param source track wbr".split())
# An open element of the first kind ends where one of the second kind starts.
IMPLIED_END = {
    "p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option", "optgroup"},
    "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "head": BLOCKS,
}
_NAME_PARTS = re.compile(r"[a-z]+")
_CUT_OFF = re.compile("<[a-zA-Z/!?]")


@dataclass(frozen=True)
class Surroundings:
    """The elements around a block, outermost first, and the words of their names.

    ``closest`` holds the words of the innermost element that has a name.
    """

    tags: tuple[str, ...] = ()
    names: tuple[str, ...] = ()
    closest: tuple[str, ...] = ()

    def within(self, tag: str, attributes: list) -> Surroundings:
        named = " ".join(value for key, value in attributes if value and key in ("class", "id", "role"))
        words = tuple(_NAME_PARTS.findall(named.lower()))
        return Surroundings((*self.tags, tag), (*self.names, *words), words or self.closest)


@dataclass
class Block:
    text: str
    linked: int  # characters of the text that belong to links
    around: Surroundings


class _BlockReader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open = [Surroundings()]
        self.hidden: list[str] = []
        self.parts: list[str] = []
        self.linked, self.in_link = 0, False

    def end_block(self):
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self.linked, self.open[-1]))
        self.parts, self.linked, self.in_link = [], 0, False

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            if self.hidden == ["head"]:
                self.hidden = []
            self.end_block()
            while len(self.open) > 1 and tag in IMPLIED_END.get(self.open[-1].tags[-1], ()):
                self.open.pop()
            if tag not in EMPTY:
                self.open.append(self.open[-1].within(tag, attrs))
        elif tag in HIDDEN:
            self.hidden.append(tag)
        elif tag == "br":
            self.parts.append(" ")
        elif tag == "a":
            self.in_link = True

    def handle_startendtag(self, tag, attrs):
        # A slash does not close an element in HTML.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in HIDDEN:
            if tag in self.hidden:
                del self.hidden[self.hidden.index(tag) :]
        elif tag == "a":
            self.in_link = False
        elif tag in BLOCKS:
            self.end_block()
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].tags[-1] == tag:
                    del self.open[depth:]
                    break

    def handle_data(self, data):
        if not self.hidden:
            self.parts.append(data)
            self.linked += len(data) if self.in_link else 0


def page_blocks(html: str | None) -> list[Block]:
    """The blocks of text of a page in order, with character references decoded.

    White space within a block becomes one space. Unclosed and wrongly nested elements
    are read as browsers read them, roughly; a missing page has no blocks.
    """
    reader = _BlockReader()
    reader.feed(html or "")
    if _CUT_OFF.match(reader.rawdata):
        reader.rawdata = ""  # the page ends within a tag or comment
    reader.close()
    reader.end_block()
    return reader.blocks
