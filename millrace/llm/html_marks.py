"""Heuristics that classify HTML elements as main content or boilerplate by tag, role, class and ID."""

from __future__ import annotations

import re
from collections.abc import Callable

# Content scopes declared by the markup, from widest to narrowest.
ANYWHERE, IN_MAIN, IN_ARTICLE = range(3)
SCOPES = {"main": IN_MAIN, "article": IN_ARTICLE}

BOILERPLATE_TAGS = frozenset("nav menu search header footer aside form dialog".split())
# Role, class and ID keywords that identify the page chrome around an article, and the widgets inside or below it.
_PAGE_CHROME_WORDS = frozenset(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination search "
    "header masthead banner footer contentinfo sidebar complementary "
    "cookie cookies consent gdpr notice alert dialog popup modal".split()
)
_WIDGET_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo newsletter subscribe "
    "comment comments commentlist replies share sharing social related".split()
)
_BOILERPLATE_WORDS = _PAGE_CHROME_WORDS | _WIDGET_WORDS
# Generic words that are ignored when matching because they do not change a name's meaning.
_LAYOUT_WORDS = frozenset(
    "section area box bar block list item items wrap wrapper container inner body overlay slot unit widget form "
    "buttons links top bottom left right site page main primary global user reader posts articles stories signup "
    "thread info law".split()
)

_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def get_scope(tag: str, attributes: dict[str, str]) -> int:
    """Return the scope declared by an element's own tag or role."""
    return max(SCOPES.get(tag, ANYWHERE), SCOPES.get(attributes.get("role"), ANYWHERE))


def is_hidden(attributes: dict[str, str]) -> bool:
    """Return whether an element is hidden. Content collapsed with `hidden="until-found"` counts as visible."""
    has_hidden_style = (
        "style" in attributes
        and _HIDDEN_STYLE_PATTERN.search(attributes["style"]) is not None
    )
    has_hidden_attribute = attributes.get("hidden", "until-found") != "until-found"
    return (
        has_hidden_style
        or has_hidden_attribute
        or attributes.get("aria-hidden") == "true"
    )


def is_custom_boilerplate_tag(tag: str) -> bool:
    """Return whether a custom element's tag ends in a boilerplate keyword, e.g. `site-header`."""
    return "-" in tag and tag.rpartition("-")[2] in _BOILERPLATE_WORDS


def is_furniture(
    tag: str, attributes: dict[str, str], scope: int, is_inside: Callable[..., bool]
) -> bool:
    """Return whether a block's tag or attributes identify it as boilerplate within `scope`.

    `is_inside` checks whether any of the given tags encloses the block. Article and section headers count as content,
    as do footers that attribute a quotation. An article can be boilerplate only when nested in another, e.g. a comment.
    A name matches only if all its non-layout words are keywords: `comment-list` does, but `comments-open` and
    `social-policy` do not.
    """
    if tag == "header" or tag.endswith("-header"):
        return scope == ANYWHERE and not is_inside("section")
    if tag == "footer":
        return not is_inside("blockquote", "figure")
    if tag in BOILERPLATE_TAGS or is_custom_boilerplate_tag(tag):
        return True
    if not attributes or SCOPES.get(tag, ANYWHERE) > scope:
        return False
    names = [attributes.get(name, "") for name in ("class", "role", "itemprop")]
    element_id = attributes.get("id", "")
    if scope == ANYWHERE:
        return _any_name_matches([*names, element_id], _BOILERPLATE_WORDS)
    # Within content, cell names describe columns and section IDs describe topics, so they can match by accident.
    if tag in ("td", "th"):
        return False
    keywords = _BOILERPLATE_WORDS - {"header"}
    return _any_name_matches(names, keywords) or _any_name_matches(
        [element_id], _WIDGET_WORDS if tag == "section" else keywords
    )


def _any_name_matches(names: list[str], keywords: frozenset[str]) -> bool:
    word_sets = (
        set(map(str.lower, _NAME_WORD_PATTERN.findall(name))) - _LAYOUT_WORDS
        for name in " ".join(names).split()
    )
    return any(words and words <= keywords for words in word_sets)
