"""Parse a web page into layout elements and text blocks in a single pass, tolerating malformed markup."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from typing import NamedTuple

from xxhash import xxh64_intdigest

from millrace.llm import html_marks
from millrace.llm.html_marks import ANYWHERE, BOILERPLATE_TAGS, SCOPES
from millrace.llm.html_tokens import (
    START,
    TEXT,
    parse_attributes,
    is_self_closing,
    tokens,
)

_DIGITS_PATTERN = re.compile("[0-9]+")
_WORD_CHAR_PATTERN = re.compile(r"\w")
_SCOPE_TAG_PATTERN = re.compile(
    rf"<(/?(?:{'|'.join(SCOPES)}))(?![^\s/>])", re.IGNORECASE
)

# HTML tag categories.
_IGNORED_TAGS = frozenset(
    "html head body area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_RANKS = {f"h{level}": 7 - level for level in range(1, 7)}
_PARAGRAPH_TAGS = frozenset("p pre blockquote figcaption".split())
_CONTAINER_TAGS = BOILERPLATE_TAGS | frozenset(
    "main article section div center fieldset details".split()
)
_LIST_TAGS = frozenset("ul ol dl table".split())
_ITEM_TAGS = frozenset("li dt dd tr th td caption".split())
_OTHER_BLOCK_TAGS = frozenset("address figure summary legend hgroup hr".split())
_BLOCK_TAGS = _OTHER_BLOCK_TAGS.union(
    _HEADING_RANKS, _PARAGRAPH_TAGS, _CONTAINER_TAGS, _LIST_TAGS, _ITEM_TAGS
)
_NON_TEXT_TAGS = frozenset(
    "button select datalist template svg canvas object audio video annotation annotation-xml".split()
)
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

TOP_HEADING_RANK = _HEADING_RANKS["h1"]


class Element(NamedTuple):
    """A page layout element. Plain paragraphs and headings count as the direct text of their enclosing element."""

    # Index of the parent element, or -1 for the root.
    parent: int
    # Hashes of the element's path in the host's tree and of the tags of its direct child blocks.
    node: int
    style: int
    # Character counts of its direct text: total, and excluding links.
    n_chars: int
    n_prose: int
    # Non-link character count of its subtree. n similar siblings, such as comments, are each weighted by 1/sqrt(n).
    bulk: float
    # Rank of its highest direct heading, or 0 if there is none.
    heading: int
    has_paragraphs: bool
    # Whether it is mostly links and lies outside the body text.
    is_menu: bool
    # Whether it is a fragment of a larger text: a paragraph, or one of several siblings with the same name.
    is_part: bool
    is_furniture: bool
    scope: int


class Page(NamedTuple):
    """A parsed page: elements with parents before children, and (element index, text) blocks in document order."""

    elements: list[Element]
    blocks: list[tuple[int, str]]


def parse_page(host: str, html: str, trust_markup: bool = True) -> Page:
    """Parse a page of any nesting depth, decoding character references and collapsing whitespace and line breaks.

    If `trust_markup` is false, tags, roles and names are not used to flag boilerplate or assign scopes.
    """
    parser = _PageParser(trust_markup, _well_closed(html))
    for token_type, value, raw_attributes in tokens(html):
        if token_type == TEXT:
            parser.text(value)
        elif token_type == START or value == "br":
            parser.open(value, raw_attributes)
        else:
            parser.close(value)
    parser.end_block()
    _mark_boilerplate_sections(parser.drafts)
    return Page(_build_elements(host, parser.drafts), parser.blocks)


def text_hash(text: str, seed: int = 0) -> int:
    """Hash text to a value that fits in a signed 64-bit integer."""
    return xxh64_intdigest(text.encode(), seed) >> 1


@dataclass(slots=True)
class _ElementBuilder:
    """Mutable state of an element being parsed. `name` combines its first class and its ID, with digits removed."""

    parent: int = -1
    tag: str = ""
    name: str = ""
    is_furniture: bool = False
    scope: int = ANYWHERE
    is_in_text: bool = False
    style: list[str] = field(default_factory=list)
    n_blocks: int = 0
    n_chars: int = 0
    n_link_chars: int = 0
    heading: int = 0
    has_paragraphs: bool = False


class _OpenTag(NamedTuple):
    """A stack entry for an open tag, with the indexes of its element and of the innermost open block."""

    tag: str
    element: int
    block: int
    is_unread: bool
    is_linked: bool


@dataclass(slots=True)
class _TextBlock:
    """Mutable state of a text block being parsed."""

    pieces: list[str] = field(default_factory=list)
    n_links: int = 0
    n_link_chars: int = 0
    has_label: bool = False
    # Whether it contains a word outside links and form labels.
    has_plain_word: bool = False


class _PageParser:
    """A stack-based HTML parser. Elements whose tag is in `balanced_tags` are closed only by their own end tag."""

    def __init__(self, trust_markup: bool, balanced_tags: list[str]) -> None:
        self.drafts = [_ElementBuilder()]
        self.blocks: list[tuple[int, str]] = []
        self._trust_markup = trust_markup
        self._well_closed = balanced_tags
        self._stack = [_OpenTag("", 0, 0, False, False)]
        self._open_at: dict[str, list[int]] = defaultdict(list)
        # Deferred closes from premature end tags: maps a stack index to the depth to unwind to once it is popped.
        self._overdue: dict[int, int] = {}
        self._block = _TextBlock()

    def text(self, text: str) -> None:
        if self._stack[-1].is_unread:
            return
        self._block.pieces.append(text)
        if self._stack[-1].is_linked:
            self._block.n_link_chars += len(" ".join(text.split()))
        elif self._innermost("label") > self._stack[-1].block:
            self._block.has_label = True
        elif not self._block.has_plain_word:
            self._block.has_plain_word = _WORD_CHAR_PATTERN.search(text) is not None

    def end_block(self) -> None:
        """Flush the current text block.

        Form labels are kept only as part of a sentence. A row of links before any body text becomes its own element.
        """
        if not (self._block.pieces or self._block.n_links):
            return
        block, self._block = self._block, _TextBlock()
        text = " ".join("".join(block.pieces).split())
        if not text or (block.has_label and not block.has_plain_word):
            return
        element_idx = self._stack[-1].element
        tag = self._stack[self._stack[-1].block].tag
        builder = self.drafts[element_idx]
        is_in_text = (
            builder.is_in_text
            or builder.has_paragraphs
            or builder.heading
            or tag in _HEADING_RANKS
        )
        if block.n_links > 1 and not (block.has_plain_word or is_in_text):
            self.blocks.append((len(self.drafts), text))
            self.drafts.append(
                _ElementBuilder(
                    element_idx, "a", n_chars=len(text), n_link_chars=len(text)
                )
            )
            return
        self.blocks.append((element_idx, text))
        builder.n_blocks += 1
        builder.n_chars += len(text)
        builder.n_link_chars += block.n_link_chars
        builder.heading = max(builder.heading, _HEADING_RANKS.get(tag, 0))
        builder.has_paragraphs |= tag in _PARAGRAPH_TAGS

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS or (
            html_marks.is_custom_boilerplate_tag(tag)
            and not is_self_closing(raw_attributes)
        ):
            self._open_block(tag, parse_attributes(raw_attributes))
        elif tag == "br":
            self._block.pieces.append(" ")
        elif tag not in _IGNORED_TAGS and not is_self_closing(raw_attributes):
            self._open_inline(tag, parse_attributes(raw_attributes))

    def close(self, tag: str) -> None:
        """Handle an end tag.

        A stray end tag cannot close anything outside its table, and an inline end tag cannot close a block that was
        opened after its start tag.
        """
        depth = self._innermost(tag)
        if tag in _BLOCK_TAGS or html_marks.is_custom_boilerplate_tag(tag):
            self.end_block()
        elif tag not in _NON_TEXT_TAGS and depth < self._stack[-1].block:
            return
        if not depth or depth < self._innermost("table"):
            return
        if (
            tag not in self._well_closed
            and (
                balanced_depth := max(
                    map(self._innermost, self._well_closed), default=0
                )
            )
            > depth
        ):
            self._overdue[balanced_depth] = min(
                depth, self._overdue.get(balanced_depth, depth)
            )
        else:
            self._pop_to(depth)

    def _open_inline(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == "a":
            self.close(tag)
        _, element_idx, block_idx, is_skipped, is_in_link = self._stack[-1]
        is_link = tag == "a" and "href" in attributes
        is_skipped = (
            is_skipped or tag in _NON_TEXT_TAGS or html_marks.is_hidden(attributes)
        )
        self._block.n_links += is_link
        self._push(
            _OpenTag(tag, element_idx, block_idx, is_skipped, is_in_link or is_link)
        )

    def _open_block(self, tag: str, attributes: dict[str, str]) -> None:
        self.end_block()
        while self._stack[self._stack[-1].block].tag in _IMPLIED_END_TAGS.get(
            tag, ("p",)
        ):
            self._pop_to(self._stack[-1].block)
        _, element_idx, _, is_skipped, is_in_link = self._stack[-1]
        parent = self.drafts[element_idx]
        parent.style.append(tag)
        if tag in _IGNORED_TAGS:
            return
        first_class = attributes.get("class", "").strip().partition(" ")[0]
        name = (
            ""
            if tag in _HEADING_RANKS
            else _DIGITS_PATTERN.sub(
                "", f"{first_class}#{attributes.get('id', '')}"
            ).strip("#")
        )
        is_boilerplate = html_marks.is_hidden(attributes)
        scope = parent.scope
        if self._trust_markup and tag not in _HEADING_RANKS:
            is_boilerplate |= html_marks.is_furniture(
                tag, attributes, scope, self._is_inside
            )
            scope = max(scope, html_marks.get_scope(tag, attributes))
        # Some frameworks wrap the whole page in a single form, which must not be treated as boilerplate.
        if scope > parent.scope and (form_depth := self._innermost("form")):
            self.drafts[self._stack[form_depth].element].is_furniture = False
        # Within body text, a list or table is classified as a whole; elsewhere it is treated as page layout.
        is_in_text = (
            scope != ANYWHERE
            or parent.is_in_text
            or (element_idx > 0 and parent.has_paragraphs)
        )
        is_layout = (
            (name and tag not in _ITEM_TAGS)
            if is_in_text
            else (name or tag in _LIST_TAGS or tag == "td")
        )
        if (
            is_layout
            or is_boilerplate
            or tag in _CONTAINER_TAGS
            or tag not in _BLOCK_TAGS
        ):
            self.drafts.append(
                _ElementBuilder(
                    element_idx, tag, name, is_boilerplate, scope, is_in_text
                )
            )
            element_idx = len(self.drafts) - 1
        self._push(_OpenTag(tag, element_idx, len(self._stack), is_skipped, is_in_link))

    def _innermost(self, tag: str) -> int:
        """Return the stack index of the innermost open `tag`, or 0 if it is not open."""
        return depths[-1] if (depths := self._open_at.get(tag)) else 0

    def _is_inside(self, *tags: str) -> bool:
        return any(map(self._innermost, tags))

    def _push(self, entry: _OpenTag) -> None:
        self._open_at[entry.tag].append(len(self._stack))
        self._stack.append(entry)

    def _pop_to(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._open_at[self._stack.pop().tag].pop()
            depth = min(depth, self._overdue.pop(len(self._stack), depth))


def _well_closed(html: str) -> list[str]:
    """Return the `SCOPES` tags that appear in the page with equal numbers of start and end tags."""
    counts = Counter(map(str.lower, _SCOPE_TAG_PATTERN.findall(html)))
    return [tag for tag in SCOPES if 0 < counts[tag] == counts[f"/{tag}"]]


def _mark_boilerplate_sections(builders: list[_ElementBuilder]) -> None:
    """Flag sections that contain only a subheading, such as "Comments", and boilerplate children."""
    boilerplate_counts = Counter(
        builder.parent for builder in builders if builder.is_furniture
    )
    for parent_idx, count in boilerplate_counts.items():
        section = builders[parent_idx]
        has_one_content_block = (
            section.tag == "section"
            and len(section.style) == count + 1
            and section.n_blocks == 1
        )
        section.is_furniture |= (
            has_one_content_block
            and 0 < section.heading < builders[section.parent].heading
        )


def _build_elements(host: str, builders: list[_ElementBuilder]) -> list[Element]:
    """Build the final elements and hash their paths in the host's tree.

    Siblings with the same tag and name match across pages only if both pages have the same number of them.
    """
    sibling_keys = [(builder.parent, builder.tag, builder.name) for builder in builders]
    styles = [text_hash(" ".join(builder.style)) for builder in builders]
    n_siblings = Counter(sibling_keys)
    n_similar = Counter(zip(sibling_keys, styles, strict=True))
    n_seen = Counter()

    prose_lengths = [
        max(0, builder.n_chars - builder.n_link_chars) for builder in builders
    ]
    weights = list(map(float, prose_lengths))
    for i in range(len(builders) - 1, 0, -1):
        n_records = (
            1
            if builders[i].tag in _PARAGRAPH_TAGS
            else n_similar[sibling_keys[i], styles[i]]
        )
        weights[i] /= math.sqrt(n_records)
        weights[builders[i].parent] += weights[i]

    elements: list[Element] = []
    for builder, key, style, n_prose, weight in zip(
        builders, sibling_keys, styles, prose_lengths, weights, strict=True
    ):
        parent_hash = elements[builder.parent].node if elements else text_hash(host)
        is_standalone = n_siblings[key] == 1 or (
            not builder.name and builder.tag in ("div", "td", "table")
        )
        is_near_text = builder.is_in_text or (
            builder.parent > 0 and builders[builder.parent].has_paragraphs
        )
        is_mostly_links = 2 * n_prose < builder.n_chars
        elements.append(
            Element(
                parent=builder.parent,
                node=text_hash(
                    f"{builder.tag}.{builder.name} {n_seen[key]}/{n_siblings[key]}",
                    parent_hash,
                ),
                style=style,
                n_chars=builder.n_chars,
                n_prose=n_prose,
                bulk=weight,
                heading=builder.heading,
                has_paragraphs=builder.has_paragraphs,
                is_menu=builder.tag == "a"
                or (is_mostly_links and not (builder.has_paragraphs or is_near_text)),
                is_part=builder.tag in _PARAGRAPH_TAGS or not is_standalone,
                is_furniture=builder.is_furniture,
                scope=builder.scope,
            )
        )
        n_seen[key] += 1
    return elements
