"""Infer a host's page template and extract the article text from the non-template slots."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

from shelfcast.llm.markup import Block, Element, Page

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags whose text is attributed to the enclosing element when locating the article.
_PROSE_TAGS = _HEADINGS.union(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
# Weight multiplier for text inside <article> or <main>, applied again next to the headline.
_EMPHASIS_WEIGHT = 4
_MENU_LINK_SHARE = 0.8
# Pages sharing a headline are near-duplicates if less than this fraction of their prose varies.
_MAX_DUPLICATE_CHANGE = 0.1


class Token(NamedTuple):
    """An element token (`tag` is set) or text token, with counts for one page or a whole host.

    `parent` is the role of the enclosing element. `chars` is the prose character count of a text
    token or, for an element, of its texts that are not separate tokens.
    """

    token: int
    parent: int | None
    tag: str | None
    pages: int
    occurrences: int
    position: int
    chars: int


@dataclass
class Template:
    """Valid equivalence classes containing boilerplate, each in page order, and the article role.

    `records` are the roles of repeating structures, such as reader comments. `holders` are the
    roles of the article's paragraphs; a page matches the template if any of them contains text.
    """

    classes: list[list[int]] = field(default_factory=list)
    article: int | None = None
    records: list[int] = field(default_factory=list)
    holders: list[int] = field(default_factory=list)


def page_tokens(page: Page) -> list[Token]:
    """Return a page's distinct tokens with their counts and first positions."""
    counts = Counter(element.role for element in page.elements)
    counts.update(block.token for block in page.blocks)
    tokens = []
    for element in page.elements:
        if count := counts.pop(element.role, 0):
            parent = element.parent and element.parent.role
            tokens.append(
                Token(element.role, parent, element.tag, 1, count, element.position, 0)
            )
    for block in page.blocks:
        if count := counts.pop(block.token, 0):
            role = block.element.role
            chars = count * _prose_length(block)
            tokens.append(
                Token(block.token, role, None, 1, count, block.position, chars)
            )
    return tokens


def infer_template(classes: Iterable[list[Token]]) -> Template:
    """Infer a template from the nesting of a host's token equivalence classes.

    A text is boilerplate only if it is nested in an element of the same class. This excludes
    tokens that co-occur by coincidence, such as the paragraphs of a reposted article. Also excluded
    are headlines, texts specific to one story, and texts that together make up most of a slot that
    also contains variable text.
    """
    classes = [sorted(tokens, key=lambda token: token.position) for tokens in classes]
    tokens = [token for members in classes for token in members]
    elements = {token.token: token for token in tokens if token.tag}

    nested_texts = []
    for members in classes:
        member_ids = {token.token for token in members}
        texts = {token for token in members if not token.tag}
        unnested = {
            text
            for text in texts
            if member_ids.isdisjoint(_ancestor_roles(text.parent, elements))
        }
        tags = {elements[text.parent].tag for text in unnested if text.chars}
        is_story = tags & _HEADINGS and tags - _HEADINGS
        if not is_story:
            nested_texts += texts - unnested
    boilerplate_chars: Counter[int] = Counter()
    for text in nested_texts:
        boilerplate_chars[text.parent] += text.chars

    def is_boilerplate(text: Token) -> bool:
        slot = elements[text.parent]
        return slot.tag != "h1" and not 0 < slot.chars < boilerplate_chars[text.parent]

    boilerplate = {text.token for text in nested_texts if is_boilerplate(text)}
    if _are_near_duplicates(tokens, elements):
        return (
            Template()
        )  # A template cannot be inferred when all pages are duplicates.
    valid_classes = [
        [t.token for t in members if t.tag or t.token in boilerplate]
        for members in classes
    ]
    article_role, content_roles = _find_article_slot(
        [token for token in tokens if token.token not in boilerplate]
    )
    return Template(
        [members for members in valid_classes if not boilerplate.isdisjoint(members)],
        article_role,
        _record_roles(classes, elements, elements[article_role]),
        content_roles,
    )


def select_template(page: Page, templates: Mapping[str, Template]) -> Template:
    """Return the template of the most specific host layout that the page belongs to.

    The layout key "" covers the whole host. Appending 1 or 0 selects the pages of a layout that do
    or do not match its template.
    """
    roles = {block.element.role for block in page.blocks}
    layout, template = "", Template()
    while layout in templates:
        template = templates[layout]
        layout += "0" if roles.isdisjoint(template.holders) else "1"
    return template


def main_text(page: Page, template: Template) -> str:
    """Extract the article text, one block per line.

    An equivalence class applies if the page contains all its tokens in order. If the page lacks the
    template's article slot, or there is no template, the slot is inferred from this page alone.
    """
    positions = {element.role: element.position for element in reversed(page.elements)}
    positions |= {block.token: block.position for block in reversed(page.blocks)}
    boilerplate = set()
    for members in template.classes:
        member_positions = [positions.get(token) for token in members]
        if None not in member_positions and all(
            a < b for a, b in pairwise(member_positions)
        ):
            boilerplate.update(members)
    candidates = [
        b
        for b in page.blocks
        if b.token not in boilerplate and not b.element.is_furniture
    ]

    article = _drop_trailing_records(
        page, _blocks_within_roles(page, candidates, template.article), template.records
    )
    if not article:
        content_tokens = [
            token
            for token in page_tokens(page)
            if token.tag or token.token not in boilerplate
        ]
        article = _blocks_within_roles(
            page, candidates, _find_article_slot(content_tokens)[0]
        )
    return "\n".join(
        block.text
        for block in _find_headline(candidates, article) + _drop_menus(article)
    )


def _prose_length(block: Block) -> int:
    return 0 if block.element.is_furniture else len(block.text) - block.link_chars


def _ancestor_roles(role: int | None, elements: dict[int, Token]) -> Iterator[int]:
    while role is not None:
        yield role
        role = elements[role].parent


def _is_repeated(element: Token) -> bool:
    return element.occurrences > 1.5 * element.pages


def _are_near_duplicates(tokens: list[Token], elements: dict[int, Token]) -> bool:
    """Check for identical prose, or a shared headline with only minor changes, such as a counter."""
    variable_chars = sum(element.chars for element in elements.values())
    has_shared_headline = any(
        t.chars and elements[t.parent].tag == "h1" for t in tokens if not t.tag
    )
    headings_vary = any(e.chars for e in elements.values() if e.tag in _HEADINGS)
    is_minor_change = variable_chars < _MAX_DUPLICATE_CHANGE * sum(
        token.chars for token in tokens
    )
    return not variable_chars or (
        has_shared_headline and not headings_vary and is_minor_change
    )


def _record_roles(
    classes: list[list[Token]], elements: dict[int, Token], article: Token
) -> list[int]:
    """Return the roles of records: optional elements that repeat in a separate list.

    Each record has a field alongside other content. A field, such as the author's name, occurs once
    per record and therefore belongs to the record's equivalence class.
    """
    child_role_counts = Counter(element.parent for element in elements.values())

    def is_record(element: Token) -> bool:
        is_list_item = element.tag in ("div", "li") and element.parent != article.token
        is_optional = element.pages < article.pages
        return (
            is_list_item
            and is_optional
            and _is_repeated(element)
            and child_role_counts[element.token] > 1
        )

    roles = []
    for members in classes:
        field_parents = {
            t.parent for t in members if t.tag and t.tag not in _PROSE_TAGS
        }
        roles += [t.token for t in members if t.token in field_parents and is_record(t)]
    return sorted(roles)


def _find_article_slot(tokens: list[Token]) -> tuple[int | None, list[int]]:
    """Find the element with the most direct prose per occurrence, or its enclosing <article>.

    Repeating records, such as reader comments, are scored individually rather than summed. A slot
    shared by many layouts is skipped if their layout-specific slots have more weight per page.
    Return the element's role and the roles containing its prose, which include headings only if
    there is no other content.
    """
    elements = {token.token: token for token in tokens if token.tag}
    direct_chars: Counter[int] = Counter()
    for token in tokens:
        direct_chars[token.token if token.tag else token.parent] += token.chars
    parents = {element.parent for element in elements.values()}
    headline_parents = {
        e.parent for e in elements.values() if e.tag == "h1" and direct_chars[e.token]
    }

    def is_prose(element: Token) -> bool:
        is_section_or_leaf = element.tag == "section" or element.token not in parents
        return element.tag in _PROSE_TAGS or (
            is_section_or_leaf and _is_repeated(element)
        )

    def walk_to_root(role: int) -> Iterator[Token]:
        return map(elements.get, _ancestor_roles(role, elements))

    def score_slot(role: int) -> tuple[float, int]:
        element = elements[role]
        in_main_content = any(
            ancestor.tag in ("article", "main") for ancestor in walk_to_root(role)
        )
        near_headline = role in headline_parents or element.parent in headline_parents
        normalized_chars = slot_chars[role] * element.pages / element.occurrences
        return (
            normalized_chars * _EMPHASIS_WEIGHT ** (in_main_content + near_headline),
            role,
        )

    slot_chars: Counter[int] = Counter()
    slot_by_role = {
        role: next(e.token for e in walk_to_root(role) if not is_prose(e))
        for role in +direct_chars
    }
    for role, slot in slot_by_role.items():
        slot_chars[slot] += direct_chars[role]
    if not slot_chars:
        return None, []
    candidates, cumulative_pages = [], 0
    for role in sorted(
        slot_chars,
        key=lambda r: (score_slot(r)[0] / elements[r].pages, r),
        reverse=True,
    ):
        if elements[role].pages > cumulative_pages:
            candidates.append(role)
        cumulative_pages += elements[role].pages
    best_slot = max(candidates, key=score_slot)
    non_repeated = next(
        ancestor for ancestor in walk_to_root(best_slot) if not _is_repeated(ancestor)
    )
    article = next(
        (ancestor for ancestor in walk_to_root(best_slot) if ancestor.tag == "article"),
        non_repeated,
    )
    content_roles = sorted(
        role for role, slot in slot_by_role.items() if slot == best_slot
    )
    return (
        article.token,
        [r for r in content_roles if elements[r].tag not in _HEADINGS] or content_roles,
    )


def _blocks_within_roles(
    page: Page, blocks: list[Block], *roles: int | None
) -> list[Block]:
    subtree_elements: set[Element | None] = set()
    for element in page.elements:
        if element.role in roles or element.parent in subtree_elements:
            subtree_elements.add(element)
    return [block for block in blocks if block.element in subtree_elements]


def _drop_trailing_records(
    page: Page, article: list[Block], roles: list[int]
) -> list[Block]:
    """Drop the records and their headings that follow the article's last paragraph."""
    record_blocks = set(_blocks_within_roles(page, article, *roles)) if roles else set()
    if not record_blocks or article[-1] not in record_blocks:
        return article
    body_positions = (
        b.position
        for b in article
        if b not in record_blocks and b.element.tag not in _HEADINGS
    )
    end = max(body_positions, default=article[-1].position)
    return [block for block in article if block.position <= end]


def _find_headline(candidates: list[Block], article: list[Block]) -> list[Block]:
    """Return the nearest preceding headline and its lead paragraphs if the article has no <h1>."""
    if not article or any(block.element.tag == "h1" for block in article):
        return []
    preceding = [block for block in candidates if block.position < article[0].position]
    title = next(
        (
            b.element
            for b in reversed(preceding)
            if b.element.tag == "h1" and _prose_length(b)
        ),
        None,
    )
    siblings = (b for b in preceding if title and b.element.parent is title.parent)
    return [
        b
        for b in siblings
        if b.position > title.position and b.element.tag in _PROSE_TAGS
    ]


def _drop_menus(blocks: list[Block]) -> list[Block]:
    """Drop slots with high link density, except for paragraphs and headings."""
    excess_link_chars: Counter[int] = Counter()
    for block in blocks:
        if block.element.tag != "p" and block.element.tag not in _HEADINGS:
            excess_link_chars[
                block.element.role
            ] += block.link_chars - _MENU_LINK_SHARE * len(block.text)
    return [
        block for block in blocks if excess_link_chars.get(block.element.role, 0) <= 0
    ]
