"""Reading web pages as trees of blocks.

``read_page`` keeps what matters for telling an article from what surrounds it:
one node per block-level element and one per piece of text between block
borders.  Markup inside a block, such as bold type and links, belongs to its
text.  Unclosed and misnested tags are read as browsers read them in the common
cases: a new paragraph, list item or table cell ends the one before.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

TEXT = "#text"
#: Elements that stand apart from the text around them.
BLOCKS = (
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav ol p pre search section summary "
    "table tbody td tfoot th thead tr ul"
).split()
KINDS = [TEXT, *BLOCKS]
#: Elements whose text a reader never sees as part of the page, or only as a control.
SILENT = frozenset(
    "audio button canvas datalist iframe math noframes noscript object script select style svg template textarea title video".split()
)
#: Which open elements a new one ends, and how far up it looks for them.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody"}, {"table"}), "tfoot": ({"thead", "tbody"}, {"table"}),
}
_KIND = {kind: number for number, kind in enumerate(KINDS)}
_SENTENCE = re.compile(r"[.!?;:,。，](?:\s|$)")


@lru_cache(65536)
def name_words(names: str) -> tuple[str, ...]:
    """The words of class names, ids and roles: ``siteFooter top-nav`` has four."""
    return tuple(dict.fromkeys(word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", names) if len(word) < 24))


@dataclass
class Page:
    """Nodes in page order, each after its parent.  ``ends[i]`` is the first node
    after node i and all inside it.  Node 0 is the page."""

    kinds: list[int] = field(default_factory=lambda: [_KIND["html"]])
    parents: list[int] = field(default_factory=lambda: [-1])
    ends: list[int] = field(default_factory=lambda: [0])
    names: list[tuple[str, ...]] = field(default_factory=lambda: [()])
    texts: list[str] = field(default_factory=lambda: [""])
    linked: list[int] = field(default_factory=lambda: [0])
    stops: list[int] = field(default_factory=lambda: [0])

    def add(self, kind: str, parent: int, names: tuple[str, ...] = (), text: str = "", linked: int = 0) -> int:
        self.kinds.append(_KIND[kind])
        self.parents.append(parent)
        self.names.append(names)
        self.texts.append(text)
        self.linked.append(linked)
        self.stops.append(len(_SENTENCE.findall(text)))
        self.ends.append(len(self.kinds))
        return len(self.kinds) - 1


class _Reader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.page = Page()
        # Open elements by tag and node; silent ones, and all inside them, have no node.
        self.open: list[tuple[str, int | None]] = [("", 0)]
        self.counts: Counter[str] = Counter()
        self.silent = 0
        self.pieces: list[str] = []
        self.linked, self.in_link = 0, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.in_link = True
        elif tag == "br":
            self.pieces.append(" ")
        elif tag in SILENT:
            self.open.append((tag, None))
            self.counts[tag] += 1
            self.silent += 1
        elif tag in _KIND:
            if self.open[-1][0] in ("button", "select"):  # left open: neither holds blocks
                self._close()
            if not self.silent:
                self._make_room(tag)
                self._end_block()
            if tag in ("hr", "html", "body"):
                return
            node = None
            if not self.silent:
                names = " ".join(value for name, value in attrs if value and name in ("class", "id", "role"))
                node = self.page.add(tag, self._parent(), name_words(names) if names else ())
            self.open.append((tag, node))
            self.counts[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # The slash counts only in drawings, formulas and elements without content.
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "math"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif self.counts[tag]:
            while self._close() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.pieces.append(data)
            if self.in_link:
                self.linked += len(data)

    def finish(self) -> Page:
        self.close()
        while len(self.open) > 1:
            self._close()
        self._end_block()
        self.page.ends[0] = len(self.page.kinds)
        return self.page

    def _parent(self) -> int:
        return self.open[-1][1]

    def _make_room(self, tag: str) -> None:
        if self.open[-1][0] == "p":
            self._close()
        ended, border = ENDS.get(tag, ((), ()))
        if any(self.counts[other] for other in ended):
            depth = len(self.open) - 1
            while depth and self.open[depth][0] not in border and self.open[depth][0] not in ended:
                depth -= 1
            if self.open[depth][0] in ended:
                while len(self.open) > depth:
                    self._close()

    def _close(self) -> str:
        tag, node = self.open[-1]
        if node is not None:
            self._end_block()
        self.open.pop()
        self.counts[tag] -= 1
        if node is not None:
            self.page.ends[node] = len(self.page.kinds)
        elif tag in SILENT:
            self.silent -= 1
        return tag

    def _end_block(self) -> None:
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            if text:
                self.page.add(TEXT, self._parent(), text=text, linked=min(self.linked, len(text)))
            self.pieces = []
        self.linked, self.in_link = 0, False


def read_page(html: str | None) -> Page:
    """The blocks of a page.  Character references are decoded, and white space
    inside a text is one space.  A null or empty page has one node without text."""
    reader = _Reader()
    reader.feed(html or "")
    return reader.finish()
