"""Extract the visible text of an HTML page as one line per block, annotated with markup metadata."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
BLOCK_TAGS = TEXT_BLOCK_TAGS | frozenset(
    "address article aside body br center details dialog div dl fieldset figure footer form header hgroup hr html "
    "legend main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
NON_CONTENT_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class/id keywords that indicate boilerplate rather than article content.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sidebar social sponsor sponsored subscribe widget".split()
)


class Line(NamedTuple):
    """A block of text and its markup metadata.

    Attributes:
        text: The visible text, with whitespace normalised.
        furniture: Whether the markup flags it as boilerplate, which includes being outside the main content.
        linked: Whether it is mostly link text.
        heading: The heading level, or 0 if it is not a heading.
        style: The tag and classes of a text block such as a paragraph; empty for bare text.
        container: The index of the enclosing element.
        article: The index of the enclosing article element, or 0 if there is none.
    """

    text: str
    furniture: bool
    linked: bool
    heading: int
    style: str
    container: int
    article: int


class Page(NamedTuple):
    """A parsed page: its ``lines`` in document order and the line range of each element (``extents``)."""

    lines: list[Line]
    extents: list[tuple[int, int]]


def read_page(html: str) -> Page:
    """Parse HTML into lines, decoding character references, dropping hidden content and collapsing whitespace."""
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    return parser.page()


@dataclass(slots=True)
class _Element:
    tag: str
    attributes: dict[str, str | None]
    number: int
    parent: _Element | None
    start: int
    stop: int = 0
    unseen: bool = False
    block: _Element | None = None
    has_lead: bool = False
    furniture: bool = False
    in_main: bool = False
    article: int = 0

    @property
    def is_article(self) -> bool:
        return self.tag == "article" or self.attributes.get("itemprop") == "articleBody"

    @property
    def is_main(self) -> bool:
        return "main" in (self.tag, self.attributes.get("role"))

    def names(self) -> set[str]:
        class_and_id = (
            f"{self.attributes.get('class') or ''} {self.attributes.get('id') or ''}"
        )
        return (
            {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", class_and_id)}
            if self.attributes
            else set()
        )


class _LineParser(HTMLParser):
    """Track open elements and end a line at every block boundary, tolerating missing and unmatched end tags."""

    def __init__(self) -> None:
        super().__init__()
        root = _Element("", {}, 0, None, 0)
        root.block = root
        self.elements = [root]
        self.open = [root]
        self.open_tags = Counter()
        self.found: list[tuple[str, _Element, bool]] = []
        self.pieces: list[str] = []
        self.linked_size = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
        if tag in VOID_TAGS:
            return
        while tag in BLOCK_TAGS and (
            open_tag := self.open[-1].block.tag
        ) in IMPLIED_END_TAGS.get(tag, set()) | {"p"}:
            self.handle_endtag(open_tag)
        parent, attributes = self.open[-1], dict(attrs)
        element = _Element(tag, attributes, len(self.elements), parent, len(self.found))
        element.block = element if tag in BLOCK_TAGS else parent.block
        element.unseen = (
            parent.unseen or tag in NON_CONTENT_TAGS or _is_hidden(attributes)
        )
        element.has_lead = tag == "h1" or element.is_main
        self.elements.append(element)
        self.open.append(element)
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
        remaining = self.open_tags[tag] - 1
        while self.open_tags[tag] > max(remaining, 0):
            self._end_element()

    def handle_data(self, data: str) -> None:
        if not self.open[-1].unseen:
            self.pieces.append(data)
            self.linked_size += len(data.strip()) if self.open_tags["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def page(self) -> Page:
        self._end_line()
        while len(self.open) > 1:
            self._end_element()
        self._end_line()
        self.elements[0].stop = len(self.found)
        self._mark_elements()
        has_main = any(
            block.in_main and not block.furniture for _, block, _ in self.found
        )
        lines = [
            _build_line(text, block, is_link_text, has_main)
            for text, block, is_link_text in self.found
        ]
        return Page(lines, [(element.start, element.stop) for element in self.elements])

    def _end_element(self) -> None:
        if self.open[-1].tag in BLOCK_TAGS:
            self._end_line()
        element = self.open.pop()
        element.stop = len(self.found)
        element.parent.has_lead |= element.has_lead
        self.open_tags[element.tag] -= 1

    def _end_line(self) -> None:
        if self.pieces and not self.open[-1].unseen:
            if text := " ".join("".join(self.pieces).split()):
                self.found.append(
                    (text, self.open[-1].block, 3 * self.linked_size > 2 * len(text))
                )
            self.pieces, self.linked_size = [], 0

    def _mark_elements(self) -> None:
        """Propagate boilerplate, main-content and article flags from parents to children.

        A form or keyword match that contains the headline or main content is a page wrapper, not boilerplate.
        """
        for element in self.elements[1:]:
            parent = element.parent
            keywords = (
                element.names()
                if element.tag not in HEADING_TAGS | {"html", "body"}
                else set()
            )
            is_boilerplate = (
                element.tag in BOILERPLATE_TAGS
                or element.attributes.get("role") in BOILERPLATE_ROLES
            )
            is_likely_boilerplate = (
                element.tag == "form" or not BOILERPLATE_KEYWORDS.isdisjoint(keywords)
            ) and not element.has_lead
            is_header = element.tag == "header" or keywords in (
                {"header"},
                {"site", "header"},
            )
            is_page_header = is_header and not (parent.article or parent.in_main)
            element.furniture = (
                parent.furniture
                or is_boilerplate
                or is_likely_boilerplate
                or is_page_header
            )
            element.in_main = parent.in_main or element.is_main
            element.article = parent.article or element.number * element.is_article


def _build_line(text: str, block: _Element, is_link_text: bool, has_main: bool) -> Line:
    is_text_block = block.tag in TEXT_BLOCK_TAGS
    return Line(
        text,
        furniture=block.furniture or (has_main and not block.in_main),
        linked=is_link_text,
        heading=int(block.tag[1]) if block.tag in HEADING_TAGS else 0,
        style=(
            " ".join([block.tag, *(block.attributes.get("class") or "").split()])
            if is_text_block
            else ""
        ),
        container=(block.parent if is_text_block else block).number,
        article=block.article,
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )
