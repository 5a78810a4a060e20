"""Tokenize HTML or XHTML into tags and text in linear time, even for malformed input."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

TEXT, START, END = range(3)

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+>?"""
    r"""|(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Valid code points have at most seven digits, and Python refuses to parse integers with thousands of digits.
_OVERLONG_CHARREF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Raw text elements, whose content is neither markup nor page text.
_CODE_TAGS = ("script", "style")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])", re.IGNORECASE)
    for tag in (
        *_CODE_TAGS,
        "title",
        "textarea",
        "noscript",
        "iframe",
        "noembed",
        "noframes",
    )
}
_SCRIPT_DELIMITER_PATTERN = re.compile(
    r"<!(?=--)|-->|</?script(?![^\s/>])", re.IGNORECASE | re.ASCII
)
_TEXT_RUN_PATTERN = re.compile("[^<]*+")


def tokens(html: str) -> Iterator[tuple[int, str, str]]:
    """Yield `TEXT` tokens with character references decoded, `START` tags with their raw attributes, and `END` tags.

    Comments, declarations and raw text elements such as scripts and styles are skipped, including their content.
    """
    html, pos, unclosed_tags = _OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html), 0, set()
    while markup := _MARKUP_PATTERN.search(html, pos):
        if markup.start() > pos:
            yield TEXT, unescape(html[pos : markup.start()]), ""
        pos = markup.end()
        closing, tag, raw_attributes = markup.groups()
        if not tag:
            continue
        if (tag := tag.lower()) not in _RAW_TEXT_END_PATTERNS:
            yield END if closing else START, tag, raw_attributes
        elif not closing:
            pos = _find_raw_text_end(html, pos, tag, raw_attributes, unclosed_tags)
    if pos < len(html):
        yield TEXT, unescape(html[pos:]), ""


def parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse a start tag's attributes into a dict keyed by lowercase name."""
    return (
        {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        if raw_attributes
        else {}
    )


def is_self_closing(raw_attributes: str) -> bool:
    """Return whether a start tag ends in a slash that is not part of an unquoted value."""
    return raw_attributes == "/" or raw_attributes.endswith((" /", '"/', "'/"))


def _find_raw_text_end(
    html: str, pos: int, tag: str, raw_attributes: str, unclosed_tags: set[str]
) -> int:
    """Return the offset where a raw text element's content ends.

    An unclosed script or style is assumed to be truncated and runs to the end of the page. Other unclosed elements
    end at the next tag.
    """
    if not is_self_closing(raw_attributes) and tag not in unclosed_tags:
        if end_tag := (
            _find_script_end(html, pos)
            if tag == "script"
            else _RAW_TEXT_END_PATTERNS[tag].search(html, pos)
        ):
            return end_tag.start()
        if tag in _CODE_TAGS:
            return len(html)
        unclosed_tags.add(tag)
    return _TEXT_RUN_PATTERN.match(html, pos).end()


def _find_script_end(html: str, pos: int) -> re.Match | None:
    """Find a script's end tag, skipping the end tags of nested scripts written inside an HTML comment."""
    first_end_tag = _RAW_TEXT_END_PATTERNS["script"].search(html, pos)
    if not first_end_tag or html.find("<!--", pos, first_end_tag.start()) < 0:
        return first_end_tag
    is_in_comment = is_in_nested_script = False
    for delimiter in _SCRIPT_DELIMITER_PATTERN.finditer(html, pos):
        match delimiter[0].lower():
            case "<!":
                is_in_comment = True
            case "-->":
                is_in_comment = is_in_nested_script = False
            case "<script":
                is_in_nested_script = is_in_comment
            case _ if is_in_nested_script:
                is_in_nested_script = False
            case _:
                return delimiter
    return None
