"""Strip the markup from an HTML page, producing one line of text per block element.

Most pages are minified, so source line breaks do not reflect layout. Lines are therefore split at
block tags, and each records the number of container boundaries between it and the previous line.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from enum import IntEnum
from typing import NamedTuple

_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s>])(?:[^>]*/>|.*?(?:</\1\s*>|\Z))"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)"""
    r"|[!?][^>]*+(?:>|\Z))",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav section".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address blockquote caption dd details dialog dl dt fieldset figcaption figure"
    " h1 h2 h3 h4 h5 h6 hr html li menu ol p pre summary table td th tr ul".split()
)
# Elements with optional end tags, and the start tags that implicitly close them.
_CELL_CLOSING_TAGS = {"td", "th", "tr"}
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "td": _CELL_CLOSING_TAGS,
    "th": _CELL_CLOSING_TAGS,
    "tr": {"tr"},
}

# Tags, and keywords in a class, id or role, that identify boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select svg"
    " template video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar"
    " navigation newsletter notice pagination popup promo related replies reply share sidebar"
    " social sponsor sponsored subscribe widget".split()
)
# Names such as "has-sidebar" or "tag-social" are modifiers and do not identify an element's role.
_MODIFIER_KEYWORDS = frozenset("category has no tag with without".split())


class Region(IntEnum):
    """Semantic page region, ordered by how strongly the markup indicates main content."""

    UNMARKED = 0
    MAIN = 1
    ARTICLE = 2


class Line(NamedTuple):
    """A block's ``text``, ``length`` excluding links and ``distance`` from the previous line."""

    text: str
    length: int
    distance: int
    tag: str
    region: Region


class _Element(NamedTuple):
    tag: str
    block: str = ""
    depth: int = 0
    in_link: bool = False
    region: Region = Region.UNMARKED
    is_furniture: bool = False


def extract_text_lines(page: str) -> list[Line]:
    """Extract the text blocks of ``page``, excluding scripts, styles, comments and boilerplate.

    Accepts any string and runs in linear time. Unmatched end tags are ignored, and an end tag
    also closes any unclosed elements nested inside its element.
    """
    reader = _LineReader()
    position = 0
    for match in _MARKUP.finditer(page):
        reader.add_text(page[position : match.start()])
        position = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            reader.close(tag.lower())
        elif tag:
            reader.open(tag.lower(), attributes)
    reader.add_text(page[position:])
    reader.end_line()
    return reader.lines


class _LineReader:
    def __init__(self) -> None:
        self.lines: list[Line] = []
        self._stack = [_Element("")]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_length = 0
        self._after_break = False
        self._last_depth = self._least_depth = 0

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._stack[-1].is_furniture:
            text = _decode_references(raw_text)
            self._pieces.append(text)
            self._after_break &= text.isspace()
            if self._stack[-1].in_link:
                self._link_length += len(" ".join(text.split()))

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br" and not self._after_break:
            self._pieces.append(" ")
            self._after_break = True
        elif tag == "br" or tag in _BLOCK_TAGS:
            self.end_line()
        while tag in _IMPLICITLY_CLOSED_BY.get(self._stack[-1].block, ()):
            self.close(self._stack[-1].block)
        if tag not in _VOID_TAGS and not (
            attributes.endswith("/") and attributes[-2:-1] in "\"' "
        ):
            self._stack.append(_open_element(self._stack[-1], tag, attributes))
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        while self._open_tags[tag]:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self.end_line()
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1
            self._least_depth = min(self._least_depth, self._stack[-1].depth)
            if closed_tag == tag:
                return

    def end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._stack[-1]
            distance = self._last_depth + element.depth - 2 * self._least_depth
            length = max(len(text) - self._link_length, 0)
            self.lines.append(
                Line(text, length, distance, element.block, element.region)
            )
            self._last_depth = self._least_depth = element.depth
        self._pieces, self._link_length, self._after_break = [], 0, False


def _open_element(parent: _Element, tag: str, raw_attributes: str) -> _Element:
    """Build a child element of ``parent`` from a start tag and its raw attribute string."""
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE.findall(raw_attributes)
    }
    keywords = set()
    for name in " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split():
        parts = {part.lower() for part in _NAME_PART.findall(name)}
        if parts.isdisjoint(_MODIFIER_KEYWORDS):
            keywords |= parts
    # Avoid false positives: heading ids derive from their text, and code has "comment" classes.
    check_keywords = (
        tag not in ("html", "body", "h1", "h2", "h3", "h4") and parent.block != "pre"
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or "hidden" in attributes
        or _INVISIBLE.search(attributes.get("style", "")) is not None
        or (check_keywords and not keywords.isdisjoint(_BOILERPLATE_KEYWORDS))
        or (check_keywords and "header" in (tag, *keywords) and not parent.region)
    )
    is_main = tag == "main" or attributes.get("role") == "main"
    region = (
        Region.ARTICLE
        if tag == "article"
        else Region.MAIN if is_main else Region.UNMARKED
    )
    return _Element(
        tag,
        block=tag if tag in _BLOCK_TAGS else parent.block,
        depth=parent.depth + (tag in _CONTAINER_TAGS),
        in_link=parent.in_link or (tag == "a" and "href" in attributes),
        region=max(parent.region, region),
        is_furniture=(parent.is_furniture or is_boilerplate) and not is_main,
    )


def _decode_references(raw_text: str) -> str:
    """Decode HTML character references. Out-of-range numeric references become U+FFFD."""
    if "&" not in raw_text:
        return raw_text
    return html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", raw_text))
