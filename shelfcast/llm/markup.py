"""Lenient single-pass HTML parser that extracts a page's element tree and text blocks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Elements that start a new block of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
_BREAK_TAGS = frozenset("body br hr".split())
_VOID_TAGS = frozenset(
    "area base col embed head html img input link meta source track wbr".split()
)
# Tags that are never article content, and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer header label menu nav select".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog disclaimer foot footer gdpr "
    "header masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo related replies reply share sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)
# Classes with one of these prefixes, such as "has-sidebar" or "tag-ads", do not imply boilerplate.
_MODIFIER_WORDS = frozenset("category has no tag topic with without".split())
# Classes, ids and roles treated as equivalent to the <article> tag.
_ARTICLE_LABELS = frozenset("article entry hentry post story".split())
# Open elements that a start tag implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# As in browsers, elements that would nest deeper than this become siblings instead.
_MAX_DEPTH = 512

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    rf"|(iframe|noscript|script|style|svg|template|textarea|title)(?=[\s>]){_ATTRIBUTES}(?<!/)>"
    r".*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_LABEL_WORD = re.compile(r"ads(?=by)|[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """An HTML element. `role` hashes the tags and classes on its path, so is stable across pages."""

    tag: str
    role: int
    parent: Element | None
    position: int
    is_furniture: bool = False
    is_article: bool = False

    def lineage(self) -> Iterator[Element]:
        """Yield this element and then each ancestor up to the root."""
        element = self
        while element:
            yield element
            element = element.parent


class Block(NamedTuple):
    """Unescaped, whitespace-normalized text. `token` hashes the text with its element's role."""

    text: str
    token: int
    element: Element
    position: int
    link_chars: int


class _AttributeHints(NamedTuple):
    """Hints parsed from an element's attributes. `name` is its normalized first class or id."""

    name: str = ""
    is_furniture: bool = False
    is_article: bool = False


_NO_HINTS = _AttributeHints()


class Page:
    """A parsed HTML page, with its `elements` and text `blocks` in document order.

    Scripts, styles and comments are skipped. Unmatched end tags are ignored and unclosed elements
    extend to the end of the input, so any string can be parsed.
    """

    def __init__(self, html: str):
        self.elements = [Element("body", 0, None, 0)]
        self.blocks: list[Block] = []
        self._current = self.elements[0]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

        parts = _MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}"))
        self._pieces.append(unescape(parts[0]))
        in_link = False
        for closing, name, attributes, text in zip(
            *(parts[n::5] for n in (2, 3, 4, 5))
        ):
            if name:
                tag = name.lower()
                in_link = (
                    not closing if tag == "a" else in_link and tag not in _BLOCK_TAGS
                )
                if tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
                    self._end_block()
                if closing:
                    self._close(tag)
                else:
                    self._start(tag, attributes)
            # Inline elements are only kept open if they are boilerplate, so drop their text.
            if text and (self._current.tag in _BLOCK_TAGS or not self._current.parent):
                self._pieces.append(unescape(text))
                self._link_chars += len(text.strip()) if in_link else 0
        self._end_block()
        self._settle_furniture()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BREAK_TAGS or tag in _VOID_TAGS:
            return
        hints = _parse_attributes(attributes) if attributes else _NO_HINTS
        is_boilerplate = hints.is_furniture or tag in _BOILERPLATE_TAGS or tag == "form"
        if tag in _BLOCK_TAGS:
            self._close("p")
            while self._current.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._current.tag)
        elif attributes.endswith("/") or not (
            is_boilerplate or tag == self._current.tag
        ):
            return
        if len(self.elements) > _MAX_DEPTH and self._open.total() >= _MAX_DEPTH:
            self._close(self._current.tag)
        parent = self._current
        is_article = hints.is_article or tag == "article"
        role = _hash(f"<{tag} {hints.name}", parent.role)
        self._current = Element(
            tag, role, parent, self._position(), is_boilerplate, is_article
        )
        self.elements.append(self._current)
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        if self._open.get(tag):
            for element in self._current.lineage():
                self._open[element.tag] -= 1
                if element.tag == tag:
                    self._current = element.parent
                    return

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                container = self._current
                while container.parent and container.tag not in _BLOCK_TAGS:
                    container = container.parent
                link_chars = min(self._link_chars, len(text))
                token = _hash(f">{text}", container.role)
                self.blocks.append(
                    Block(text, token, container, self._position(), link_chars)
                )
            self._pieces, self._link_chars = [], 0

    def _position(self) -> int:
        return len(self.elements) + len(self.blocks)

    def _settle_furniture(self) -> None:
        """Unflag page wrappers misclassified as boilerplate, then propagate flags to descendants.

        A headline in an article's header counts as article content. An <article> nested in another
        that already has its own headline and text is treated as a user comment.
        """
        char_counts: Counter[Element] = Counter()
        for block in self.blocks:
            char_counts[block.element] += len(block.text) - block.link_chars
        has_main, has_h1 = set(), set()
        for element in reversed(self.elements[1:]):
            char_counts[element.parent] += char_counts[element]
            for tag, ancestors in (("main", has_main), ("h1", has_h1)):
                if element.tag == tag or element in ancestors:
                    ancestors.add(element.parent)
        half = char_counts[self.elements[0]] / 2
        for comment in self._nested_comments():
            comment.is_furniture = True
        nearest_article: dict[Element, Element | None] = {self.elements[0]: None}
        for element in self.elements[1:]:
            article = nearest_article[element.parent]
            nearest_article[element] = element if element.is_article else article
            is_wrapper = element in has_main or (
                element in has_h1 and char_counts[element] > half
            )
            if element.tag == "main" or (
                is_wrapper and element.tag not in _BOILERPLATE_TAGS
            ):
                element.is_furniture = False
            ancestor = article if article and element.tag == "h1" else element.parent
            element.is_furniture = element.is_furniture or ancestor.is_furniture

    def _nested_comments(self) -> list[Element]:
        nearest: dict[Element | None, Element | None] = {None: None}
        for element in self.elements:
            nearest[element] = (
                element if element.tag == "article" else nearest[element.parent]
            )
        nested = [e for e in self.elements if e.tag == "article" and nearest[e.parent]]
        if not nested:
            return []
        containers = [block.element for block in self.blocks]
        with_headline = {nearest[e] for e in containers if e.tag == "h1"}
        with_text = {
            nearest[e] for e in containers if e.tag == "p" and not e.parent.is_furniture
        }
        complete_articles = with_headline & with_text
        return [
            element
            for element in nested
            if nearest[element.parent] in complete_articles
        ]


def _parse_attributes(attributes: str) -> _AttributeHints:
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    labels = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    words = [[word.lower() for word in _LABEL_WORD.findall(label)] for label in labels]
    non_modifier_labels = (
        label for label in words if _MODIFIER_WORDS.isdisjoint(label[:1])
    )
    is_boilerplate = (
        any(not _BOILERPLATE_WORDS.isdisjoint(label) for label in non_modifier_labels)
        or any(name == "hidden" or name.startswith("data-ad-") for name in values)
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(values.get("style", "")) is not None
    )
    name = "-".join(words[0]) if words else ""
    return _AttributeHints(name, is_boilerplate, not _ARTICLE_LABELS.isdisjoint(labels))


def _hash(text: str, seed: int) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1
