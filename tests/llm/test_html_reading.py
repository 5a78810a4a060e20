"""Test that HTML tokenization matches html.parser and that article extraction handles malformed or unusual markup."""

from __future__ import annotations

from html.parser import HTMLParser
from time import process_time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.html_tokens import END, START, TEXT, parse_attributes, tokens
from millrace.llm.html_tree import parse_page
from tests.llm.support import ARTICLE_BLOCKS, ARTICLE_BODY_HTML, alone

ARTICLE_HTML = f"<article>{ARTICLE_BODY_HTML}</article>"

WELL_FORMED_FRAGMENTS = [
    *(
        "<p>",
        "</p>",
        "<DIV class=a>",
        "</div >",
        "<a href='x>y' title=\"it's\">",
        "<input disabled>",
    ),
    "<!DOCTYPE html>",
    *(
        "word",
        " ",
        "&amp;",
        "&#233;",
        "1 < 2",
        "<!-- <p> -->",
        "<script>a = '</p>'</script>",
        "<style>p{}</style>",
    ),
]
TAGS = "div article main table td li p h1 form nav label x-ad".split()
ARBITRARY_FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    *(
        "<a href=x>",
        "</a>",
        "<b hidden>",
        "</b>",
        "<title>",
        "<script/>",
        "<",
        "word",
        "|",
    ),
]


class ReferenceParser(HTMLParser):
    def __init__(self, html: str) -> None:
        super().__init__()
        self.found = []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag not in ("script", "style"):
            self.found.append(
                (START, tag, {name: value or "" for name, value in attrs})
            )

    def handle_endtag(self, tag):
        if tag not in ("script", "style"):
            self.found.append((END, tag, {}))

    def handle_data(self, data):
        if not self.cdata_elem:
            self.found.extend(data)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(WELL_FORMED_FRAGMENTS)).map("".join))
def test_tokens_match_stdlib_parser(html):
    actual = []
    for kind, value, source in tokens(html):
        actual.extend(
            value if kind == TEXT else [(kind, value, parse_attributes(source))]
        )
    assert actual == ReferenceParser(html).found


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.sampled_from(ARBITRARY_FRAGMENTS), min_size=5, max_size=60).map("".join)
)
def test_arbitrary_markup_produces_tree_consistent_with_blocks(html):
    elements, blocks = parse_page("host", html)
    for i, element in enumerate(elements):
        assert element.parent < i
        assert element.n_chars == sum(
            len(text) for element_index, text in blocks if element_index == i
        )
    assert set(alone(html)) <= {text for _, text in blocks}


@pytest.mark.parametrize(
    "before",
    [
        '<script src="a.js"/>',
        "<svg><title/></svg>",
        "<title>Our site</head><body>",
        "<noscript>Turn scripts on",
        '<iframe src="a"/>No frames here</iframe>',
        '<script><!-- write("<script>a</script>"); b = 1; --></script>',
        "<script><!-- a = 1;</script>",
        "<site-header>Our site</site-header><app-footer>Small print</app-footer>",
        '<amp-ad type="x"/>',
        "<search>Find things</search>",
        "<p><label>Your name</label>: <input></p>",
        "<datalist><option>A choice</datalist>",
        '<a href="#text">Skip</a> <a href=/>Home</a>',
        "<p><a href=/>Home</a> | <a href=/about>About</a></p>",
        '<div id="cookie-law-info-bar"><p>We use cookies.</p></div>',
        '<div class="gdpr-overlay"><p>We use cookies.</p></div>',
        "<a name=top>",
    ],
)
def test_ignores_boilerplate_before_body_without_article_tag(before):
    assert alone(before + ARTICLE_BODY_HTML) == ARTICLE_BLOCKS


@pytest.mark.parametrize(
    ("inside", "blocks"),
    [
        ('<iframe src="film"/><p>More.', ["More."]),
        ("<p>Tick the <label>Remember me</label> box.", ["Tick the Remember me box."]),
        ("<p>a</br>b", ["a b"]),
        ("a<legend>b</legend>c", ["a", "b", "c"]),
        (
            "<blockquote><p>A saying.<footer>Its source</footer></blockquote>",
            ["A saying.", "Its source"],
        ),
        (
            '<section id="search"><h2>Search</h2><p>How it works.</section>',
            ["Search", "How it works."],
        ),
        ('<table><tr><td class="comment">a<td>b</table>', ["a", "b"]),
        ('<div hidden="until-found"><p>More.</div>', ["More."]),
        ("<p><a href=1>One source</a>, <a href=2>another</a>", ["One source, another"]),
        ("<p>a <math><mi>x</mi><annotation>x^1</annotation></math> b", ["a x b"]),
        (
            '<section><h2>Part</h2><p>More.<div class="ad">Buy</div></section>',
            ["Part", "More."],
        ),
        (
            '<section><h2>Part</h2>More.<div class="ad">Buy</div></section>',
            ["Part", "More."],
        ),
        ('<article class="update"><p>Later news.</article>', ["Later news."]),
        (
            '<section><h2>Comments</h2><article class="comment"><p>Nice!</article></section>',
            [],
        ),
        ('<section id="comments"><h2>Comments</h2><p>Nice!</section>', []),
        ('<div itemprop="comment"><p>Nice!</div>', []),
        ('<div class="comment-body"><p>Nice!</div>', []),
    ],
)
def test_keeps_content_and_drops_boilerplate_inside_article(inside, blocks):
    assert (
        alone(f"<article>{ARTICLE_BODY_HTML}{inside}</article>")
        == ARTICLE_BLOCKS + blocks
    )


@pytest.mark.parametrize(
    "stray",
    ["</div>", "</section>", "</div></div>", "<table><tr><td></div></td></table>"],
)
def test_unmatched_end_tag_does_not_close_article(stray):
    html = f"<section><div><article>{ARTICLE_BODY_HTML}{stray}<p>The end.</p></article><p>Our site</p></div></section>"
    assert alone(html) == [*ARTICLE_BLOCKS, "The end."]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            f'<div class="related"><article><p>A teaser.</div></article><div>{ARTICLE_BODY_HTML}</div>',
            ARTICLE_BLOCKS,
        ),
        (
            f'<div class="related"><article><p>A teaser.</div>{ARTICLE_HTML}',
            ARTICLE_BLOCKS,
        ),
        (
            "<form><nav>Home</nav><article><h2>t</h2><p>a</article></form><div>All about our site.</div>",
            ["t", "a"],
        ),
        (
            f"<div>{ARTICLE_BODY_HTML}<section><header><h2>Part</h2></header><p>a</section></div>",
            [*ARTICLE_BLOCKS, "Part", "a"],
        ),
        ("<div><a name=top><div>Plain words.</div></div>", ["Plain words."]),
        (f"{ARTICLE_HTML}<script>cut = '<p>off", ARTICLE_BLOCKS),
    ],
)
def test_extracts_main_content_from_full_pages(html, blocks):
    assert alone(html) == blocks


@pytest.mark.parametrize(
    "piece",
    [
        "<title>",
        "<script><!--<script></script>",
        "<script><!--</script>",
        "<div><article></div>",
        "<form><main>",
    ],
)
def test_parses_unclosed_tags_in_linear_time(piece):
    start_time = process_time()
    assert alone(ARTICLE_HTML + piece * 30_000) == ARTICLE_BLOCKS
    assert process_time() - start_time < 10
