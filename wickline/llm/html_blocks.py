"""Parse an HTML page into text blocks attached to a tree of block-level elements."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "tbody": ("td", "th", "tr", "thead", "tbody"),
}

# Keywords in classes, ids and other attributes that commonly identify headers and boilerplate.
_HEADER_NAMES = frozenset("header masthead".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus footer "
    "gdpr login menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "respond search share sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_NAME_PARTS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Ignore hashes and names like "has-comments" or "tag-social", since neither describes the element's role.
_IGNORED_NAMES = re.compile(
    r"\b[A-Za-z]*+[0-9]++[A-Za-z][A-Za-z0-9]*|(?<!\S)(?:has|no|with|tag|category)[-_]\S+"
)
# Python rejects integers with thousands of digits. Eight digits are enough to express any code point or exceed them all.
_OVERLONG_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_MARKUP_START = re.compile("<[A-Za-z/!?]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Element(NamedTuple):
    """A block-level element. ``role`` is "header", "furniture" (boilerplate) or empty."""

    parent: int
    tag: str
    names: tuple[str, ...]
    role: str


class Block(NamedTuple):
    element: int
    text: str
    link_chars: int


@dataclass
class Page:
    """A parsed page. Elements and blocks are in document order, so parents precede children; element 0 is the root."""

    title: str = ""
    elements: list[Element] = field(default_factory=lambda: [Element(0, "", (), "")])
    blocks: list[Block] = field(default_factory=list)

    def where(self, predicate: Callable[[Element], bool]) -> set[int]:
        return {
            index for index, element in enumerate(self.elements) if predicate(element)
        }

    def below(self, roots: set[int]) -> set[int]:
        """Return the indices of ``roots`` and all their descendants."""
        descendants = set(roots)
        for index, element in enumerate(self.elements if roots else ()):
            if element.parent in descendants:
                descendants.add(index)
        return descendants

    def above(self, leaves: Iterable[int]) -> set[int]:
        """Return the indices of ``leaves`` and all their ancestors."""
        ancestors = set()
        for index in leaves:
            while index not in ancestors:
                ancestors.add(index)
                index = self.elements[index].parent
        return ancestors


def parse_page(html: str) -> Page:
    """Parse HTML, tolerating malformed markup and skipping invisible content such as scripts and hidden elements.

    As in a browser, an unclosed tag or comment extends to the end of the page.
    """
    parser = _PageParser()
    parser.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html))
    # Closing the parser would emit any unterminated markup as text, and would take quadratic time.
    if not _MARKUP_START.match(parser.rawdata):
        parser.close()
    parser.handle_endtag("")
    return parser.page


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.page = Page()
        # Stack of open tags, each with the index of the block-level element that owns its text, or None if skipped.
        self._open: list[tuple[str, int | None]] = [("", 0)]
        self._depths = Counter([""])
        self._parts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self._end_block()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            self._end_implied(tag)
        elif tag == "a":
            self.handle_endtag("a")

        attributes = {name: value or "" for name, value in attrs}
        names = _names(tag, attributes)
        role = _classify_role(tag, attributes, names)
        element_index = self._open[-1][1]
        elements = self.page.elements
        if (
            tag in _NON_CONTENT_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style", ""))
        ):
            element_index = None
        elif tag in _BLOCK_TAGS and element_index is not None:
            self._end_block()
            elements.append(
                Element(
                    element_index,
                    "main" if attributes.get("role") == "main" else tag,
                    names,
                    role,
                )
            )
            element_index = len(elements) - 1
        elif role == "furniture" and not self._depths["pre"] + self._depths["code"]:
            element_index = None
        self._open.append((tag, element_index))
        self._depths[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._depths[tag]:
            return
        closed_tag = None
        while closed_tag != tag:
            if (closed_tag := self._open[-1][0]) in _BLOCK_TAGS or not closed_tag:
                self._end_block()
            self._depths[self._open.pop()[0]] -= 1

    def handle_data(self, data: str) -> None:
        tag, element_index = self._open[-1]
        if element_index is not None:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._depths["a"] else 0
        elif tag == "title":
            self.page.title = self.page.title or " ".join(data.split())

    def parse_html_declaration(self, start: int) -> int:
        """Treat ``<![`` as a comment that ends at the next ``>``, as browsers do. The base class may reject it."""
        if self.rawdata.startswith("<![", start) and not self.rawdata.startswith(
            "<![CDATA[", start
        ):
            return self.parse_bogus_comment(start)
        return super().parse_html_declaration(start)

    def _end_block(self) -> None:
        if self._parts and (element_index := self._open[-1][1]) is not None:
            if text := " ".join("".join(self._parts).split()):
                self.page.blocks.append(
                    Block(element_index, text, min(self._link_chars, len(text)))
                )
            self._parts, self._link_chars = [], 0

    def _end_implied(self, tag: str) -> None:
        if self._open[-1][0] == "p":
            self.handle_endtag("p")
        tags_to_close = (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
            *(HEADING_TAGS if tag == "p" or tag in HEADING_TAGS else ()),
        )
        while (element_index := self._open[-1][1]) and (
            open_tag := self.page.elements[element_index].tag
        ) in tags_to_close:
            self.handle_endtag(open_tag)


def _classify_role(tag: str, attributes: dict[str, str], names: tuple[str, ...]) -> str:
    has_boilerplate_label = (
        attributes.get("aria-label", "").lower() in _BOILERPLATE_NAMES
    )
    is_aria_hidden = tag in _BLOCK_TAGS and attributes.get("aria-hidden") == "true"
    if (
        tag in _BOILERPLATE_TAGS
        or has_boilerplate_label
        or is_aria_hidden
        or _BOILERPLATE_NAMES.intersection(names)
    ):
        return "furniture"
    return "header" if tag == "header" or _HEADER_NAMES.intersection(names) else ""


def _names(tag: str, attributes: dict[str, str]) -> tuple[str, ...]:
    """Extract lowercase tokens from an element's identifying attributes.

    Digits are dropped because they would make every tag path unique, and heading ids because they only repeat the text.
    """
    keys = (
        ("class", "role")
        if tag in HEADING_TAGS
        else ("class", "id", "role", "itemprop")
    )
    raw_names = " ".join(attributes[key] for key in keys if key in attributes)
    return (
        tuple(map(str.lower, _NAME_PARTS.findall(_IGNORED_NAMES.sub("", raw_names))))
        if raw_names
        else ()
    )
