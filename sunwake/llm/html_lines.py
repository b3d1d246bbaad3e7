"""Parse a web page into lines of text with the standard library's streaming HTML parser.

No DOM tree is built. Each text block becomes a ``Line`` that records its tag count, and each
layout element becomes a ``Box`` that spans a range of lines.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

# HTML elements grouped by role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("article center div main section td".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | BOILERPLATE_TAGS
    | frozenset(
        "address blockquote body br caption dd details dl dt fieldset figcaption figure header hr html "
        "li ol p pre summary table th tr ul".split()
    )
)
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SIBLING_CLOSED_TAGS = frozenset("a dd dt li p tr".split())
CELL_TAGS = ("td", "th")
# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies "
    "copyright dialog disqus foot footer gdpr masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies reply respond responses share sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Modifier classes such as "has-sidebar" or "tag-social" do not indicate the element's own role.
_MODIFIER_CLASS = re.compile(r"(?:^|-)(?:has|with|no|tag|category)[-_]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MARKUP_START = re.compile("<[A-Za-z/!?]")
# The parser fails on decimal character references with thousands of digits. Eight digits already
# exceed the Unicode range, so truncating is safe.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Box:
    """A layout element spanning lines ``[first, end)``. Boxes of one ``kind`` share a class path.

    ``role`` is 'furniture' (boilerplate), 'header' or 'main' when the markup indicates it, and the
    tag name otherwise.
    """

    role: str
    kind: int
    has_class: bool
    parent: Box | None = field(repr=False)
    first: int
    end: int = 0

    @property
    def lines(self) -> range:
        """The indices of the lines in this box."""
        return range(self.first, self.end)

    def outwards(self) -> Iterator[Box]:
        """Yield this box and its ancestors, up to the page root."""
        box = self
        while box:
            yield box
            box = box.parent


class Line(NamedTuple):
    """A text block with its link density, tag count since the last line, tag and enclosing box."""

    text: str
    link_share: float
    tags: int
    block: str
    box: Box


class Page(NamedTuple):
    """A page's lines and boxes in document order. The first box spans the whole page."""

    title: str
    lines: list[Line]
    boxes: list[Box]

    def inside(self, boxes: Iterable[Box]) -> np.ndarray:
        """Return a mask of the lines contained in any of ``boxes``."""
        depth_deltas = np.zeros(len(self.lines) + 1, int)
        for box in boxes:
            depth_deltas[box.first] += 1
            depth_deltas[box.end] -= 1
        return depth_deltas.cumsum()[:-1] > 0

    def marked_as(self, *roles: str) -> np.ndarray:
        """Return a mask of the lines contained in a box with any of ``roles``."""
        return self.inside(box for box in self.boxes if box.role in roles)


class _Scope(NamedTuple):
    """The parser context for an open element, including state inherited from its ancestors."""

    box: Box
    tag: str = ""
    block: str = ""
    cell: str = ""
    unseen: bool = False
    link: bool = False


def _infer_role(tag: str, attributes: dict[str, str]) -> str:
    if tag in ("html", "body"):
        return tag
    if tag == "main" or attributes.get("role") == "main":
        return "main"
    labels = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    role_labels = " ".join(
        label for label in labels if not _MODIFIER_CLASS.search(label)
    )
    keywords = {word.lower() for word in _NAME_WORD.findall(role_labels)}
    if tag in BOILERPLATE_TAGS or not keywords.isdisjoint(BOILERPLATE_KEYWORDS):
        return "furniture"
    return "header" if "header" in keywords and tag in CONTAINER_TAGS else tag


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.title = ""
        self.lines: list[Line] = []
        self.boxes = [Box("page", 0, False, None, 0)]
        self._kinds: dict[tuple, int] = {}
        self._scopes = [_Scope(self.boxes[0])]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not self._scopes[-1].unseen:
            self._end_line()
            if tag != "br":
                self._leave("p")
        if tag in (*CELL_TAGS, "tr"):
            self._leave(self._scopes[-1].cell)
        if tag == self._scopes[-1].tag and tag in SIBLING_CLOSED_TAGS:
            self._leave(tag)
        self._tags += 1
        if tag not in VOID_TAGS:
            self._scopes.append(
                self._enter(tag, {name: value or "" for name, value in attrs})
            )
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS and not self._scopes[-1].unseen:
            self._end_line()
        self._leave(tag)

    def handle_data(self, data: str) -> None:
        scope = self._scopes[-1]
        if scope.tag == "title":
            self.title = self.title or " ".join(data.split())
        elif not scope.unseen:
            self._parts.append(data)
            self._link_chars += len("".join(data.split())) if scope.link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class rejects unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Drop unterminated markup as browsers do; the base class takes quadratic time on it."""
        if not _MARKUP_START.match(self.rawdata):
            super().close()
        self._end_line()
        for scope in self._scopes:
            scope.box.end = len(self.lines)

    def _enter(self, tag: str, attributes: dict[str, str]) -> _Scope:
        parent = self._scopes[-1]
        role = _infer_role(tag, attributes)
        is_hidden = "hidden" in attributes or _HIDING_STYLE.search(
            attributes.get("style", "")
        )
        is_skipped = (
            tag in SKIPPED_TAGS
            or bool(is_hidden)
            or (role == "furniture" and tag not in BLOCK_TAGS)
        )
        box = parent.box
        if role in CONTAINER_TAGS or role in ("furniture", "header"):
            css_class = attributes.get("class", "")
            kind = self._kinds.setdefault(
                (box.kind, tag, css_class), len(self._kinds) + 1
            )
            self.boxes.append(
                box := Box(role, kind, bool(css_class), box, len(self.lines))
            )
        return _Scope(
            box=box,
            tag=tag,
            block=tag if tag in BLOCK_TAGS else parent.block,
            cell=tag if tag in CELL_TAGS else "" if tag == "table" else parent.cell,
            unseen=parent.unseen or is_skipped,
            link=parent.link or (tag == "a" and "href" in attributes),
        )

    def _leave(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, along with its unclosed descendants."""
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            scope = self._scopes.pop()
            closed_tag, scope.box.end = scope.tag, len(self.lines)
            self._open[closed_tag] -= 1

    def _end_line(self) -> None:
        if words := "".join(self._parts).split():
            text, scope = " ".join(words), self._scopes[-1]
            link_density = self._link_chars / (len(text) - len(words) + 1)
            self.lines.append(
                Line(text, link_density, max(1, self._tags), scope.block, scope.box)
            )
            self._tags = 0
        self._parts, self._link_chars = [], 0


def parse_page(html: str) -> Page:
    """Parse any HTML into visible lines, decoding character references and collapsing whitespace."""
    parser = _LineParser()
    parser.feed(_LONG_REFERENCE.sub(r"&#\1", html))
    parser.close()
    return Page(parser.title, parser.lines, parser.boxes)
