"""A lenient HTML parser that builds an element tree and a list of text blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

from reelwise.session import register_pickle_by_value

register_pickle_by_value(__name__)

# HTML element categories.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "address blockquote caption dd dt figcaption li p pre td th".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | set(
    "article aside body center details dialog div dl fieldset figure footer form header hgroup hr "
    "html main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
# Tags and ARIA roles that never contain article text.
NON_CONTENT_TAGS = set(
    "aside audio button canvas dialog footer iframe menu nav noscript object script select style "
    "svg template textarea title video".split()
)
NON_CONTENT_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes like "has-comments" and "category-social" don't identify an element's role.
MODIFIER_CLASS = re.compile(
    r"(?<!\S)(?:category|has|is|no|tag|topic|with|without)[-_]\S*"
)
# Suffixes that are often appended to a name without a separator, as in "commentlist".
GENERIC_SUFFIX = re.compile(
    r"(?<=..)(?:area|block|box|buttons|form|links|list|section|wrapper)$"
)


@dataclass(eq=False)
class Element:
    """An HTML element with aggregate statistics for its visible text.

    ``names`` holds the tokens of its class and id. A section's multi-word id is usually generated
    from its heading, so those tokens are stored in ``topic`` instead.
    """

    tag: str
    parent: Element | None
    names: frozenset[str] = frozenset()
    topic: frozenset[str] = frozenset()
    n_chars: int = 0
    n_link_chars: int = 0
    has_headline: bool = False
    has_main: bool = False

    @property
    def link_density(self) -> float:
        return self.n_link_chars / max(self.n_chars, 1)


class Block(NamedTuple):
    text: str
    element: Element


class _OpenTag(NamedTuple):
    """An open tag, its own or enclosing block element, and the inline names in effect there."""

    tag: str
    element: Element
    is_hidden: bool = False
    inline_names: frozenset[str] = frozenset()


class Page(HTMLParser):
    """A parsed page: block-level ``elements``, parents first, and text ``blocks`` in page order.

    Text in hidden elements is skipped. An inline element matching one of ``non_content_names`` is
    excluded from the surrounding text, and any blocks nested in it inherit that name. The parser
    never recurses or scans the tag stack, so it runs in linear time even on malformed nesting.
    """

    def __init__(self, html: str, non_content_names: set[str]):
        super().__init__()
        self._telling_names = non_content_names
        self.elements = [Element("", None)]
        self.blocks = []
        # A tag closed out of order leaves a None placeholder, so later open tags keep their depth.
        self._stack: list[_OpenTag | None] = [_OpenTag("", self.elements[0])]
        self._depths = defaultdict(list, {"": [0]})
        self._pieces = []
        self._n_link_chars = 0
        self._is_link = False
        self.feed(html)
        self.close()
        self._end_block()
        for element in reversed(self.elements[1:]):
            element.parent.n_chars += element.n_chars
            element.parent.n_link_chars += element.n_link_chars
            element.has_headline |= element.tag == "h1" and element.n_chars > 0
            element.parent.has_headline |= element.has_headline
            element.parent.has_main |= element.has_main or element.tag == "main"

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        if tag in BLOCK_TAGS:
            self._end_block()
            while (enclosing_tag := self._stack[-1].element.tag) in {
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            }:
                self._close(enclosing_tag)
        elif tag == "a":
            self.handle_endtag("a")
            self._is_link = "href" in attributes
        if tag in VOID_TAGS:
            self._pieces.append(" " * (tag == "br"))
            return

        _, element, is_hidden, inline_names = self._stack[-1]
        is_hidden = is_hidden or tag in NON_CONTENT_TAGS or _is_hidden(attributes)
        names, topic = _parse_names_and_topic(tag, attributes)
        if tag in BLOCK_TAGS:
            is_hidden = is_hidden or (
                tag == "header" and not self._is_in("article", "main")
            )
            element = Element(tag, element, names | inline_names, topic)
            inline_names = frozenset()
            self.elements.append(element)
        elif names and not self._is_in("pre", "code"):
            inline_names |= names & self._telling_names
        self._depths[tag].append(len(self._stack))
        self._stack.append(_OpenTag(tag, element, is_hidden, inline_names))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if not self._depths[tag]:
            return
        is_in_same_block = (
            self._depths[tag][-1] > self._depths[self._stack[-1].element.tag][-1]
        )
        if tag in BLOCK_TAGS or tag in NON_CONTENT_TAGS or is_in_same_block:
            self._close(tag)
        else:
            self._stack[self._depths[tag].pop()] = None

    def handle_data(self, data: str) -> None:
        if not (self._stack[-1].is_hidden or self._stack[-1].inline_names):
            self._pieces.append(data)
            self._n_link_chars += (
                len(data.strip()) if self._is_link and self._depths["a"] else 0
            )

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def _is_in(self, *tags: str) -> bool:
        return any(self._depths[tag] for tag in tags)

    def _close(self, tag: str) -> None:
        depth = self._depths[tag][-1]
        while len(self._stack) > depth or self._stack[-1] is None:
            if closed := self._stack.pop():
                self._depths[closed.tag].pop()

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            element = self._stack[-1].element
            element.n_chars += len(text)
            element.n_link_chars += min(self._n_link_chars, len(text))
            self.blocks.append(Block(text, element))
        self._pieces, self._n_link_chars = [], 0


def _parse_names_and_topic(
    tag: str, attributes: dict[str, str | None]
) -> tuple[frozenset, frozenset]:
    class_tokens = _words(attributes.get("class"))
    id_tokens = _words(attributes.get("id"))
    return (
        (class_tokens, id_tokens)
        if tag == "section" and len(id_tokens) > 1
        else (class_tokens | id_tokens, frozenset())
    )


def _words(value: str | None) -> frozenset[str]:
    words = NAME_WORD.findall(MODIFIER_CLASS.sub("", value)) if value else ()
    return frozenset([GENERIC_SUFFIX.sub("", word.lower()) for word in words])


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or attributes.get("role") in NON_CONTENT_ROLES
        or bool(HIDDEN_STYLE.search(attributes.get("style") or ""))
    )
