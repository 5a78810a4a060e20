"""Tests for the site style tree and for main-text extraction, with and without markup hints."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict
from html import unescape
from random import Random
from statistics import geometric_mean

import pytest
from pyspark.sql.functions import regexp_replace

from millrace.llm import jobs
from millrace.llm.html_tree import parse_page
from millrace.llm.main_branch import Node
from millrace.llm.style_tree import (
    extract_main_text,
    parse_pages,
    build_site_style_tree,
)
from tests.llm.support import (
    ARTICLE_BLOCKS,
    ARTICLE_BODY_HTML,
    alone,
    prose,
    table,
    add_conflicting_columns,
)
from tests.support import collect_by_key, collect_rows, written_frames

PAGES_SCHEMA = "page_id long, url string, html string"


def make_article(number: int, n_words: int = 120) -> tuple[str, str]:
    """Return the HTML and plain text of a synthetic article."""
    blocks = [f"Title {number}", *prose(number, n_words).split("\n")]
    return f"<h1>{blocks[0]}</h1>" + "".join(
        f"<p>{block}</p>" for block in blocks[1:]
    ), "\n\n".join(blocks)


def unlabelled_page(number: int) -> tuple[str, str]:
    """Return the HTML and expected main text of a page with no semantic markup."""
    blocks = [
        f"Title {number}",
        "A line that every article repeats.",
        *prose(number, 24 + number).split("\n"),
    ]
    article = f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}" for block in blocks[1:])
    html = (
        f"<div class=a>Welcome to our site</div><div class=b><div class=c>{article}</div>"
        f"<div class=d>{prose(1000)}<div>Visitor {number}</div></div></div>"
        f"<div class=e>Special offer number {number % 2}</div>Small print"
    )
    return html, "\n\n".join(blocks)


def extract_texts_by_host(
    spark, pages_by_host: dict[str, list[str]], **options
) -> dict[str, list[str]]:
    """Return the extracted main texts for each host, in page order."""
    rows = [
        (page_id, f"http://{host}/", html)
        for host, pages in pages_by_host.items()
        for page_id, html in enumerate(pages)
    ]
    texts = defaultdict(list)
    for _, url, text in sorted(
        collect_rows(extract_main_text(table(spark, rows, PAGES_SCHEMA), **options))
    ):
        texts[url[7:-1]].append(text)
    return texts


def extract_marked_article(html: str) -> str:
    blocks = re.split(
        "<[^>]*>", html.partition("<article>")[2].partition("</article>")[0]
    )
    return "\n\n".join(
        " ".join(unescape(block).split()) for block in blocks if block.strip()
    )


@pytest.mark.parametrize("chunk_bytes", [8 << 20, 3_000])
def test_entropy_removes_boilerplate_without_markup_hints(spark, chunk_bytes):
    pages, texts = zip(*map(unlabelled_page, range(24)), strict=True)
    pages_by_host = {"one": pages[:12], "two": pages[12:], "other": pages[:1]}
    actual = extract_texts_by_host(
        spark, pages_by_host, trust_markup=False, chunk_bytes=chunk_bytes
    )
    assert actual["other"][0].startswith("Welcome to our site")
    assert actual["one"] + actual["two"] == list(texts)


def test_style_tree_matches_reference_implementation(spark):
    rng = Random(0)

    def make_subtree(depth: int) -> str:
        texts = (
            f"<{rng.choice(['p', 'h2'])}>{'x' * rng.randint(1, 6)}"
            for _ in range(rng.randrange(3))
        )
        class_names = rng.choices("ab", k=rng.randrange(depth))
        return "".join(
            [
                *texts,
                *(
                    f"<div class={name}>{make_subtree(depth - 1)}</div>"
                    for name in class_names
                ),
            ]
        )

    distinct_pages = sorted(
        {(rng.choice("gh"), f"<p>page {i}</p>{make_subtree(4)}") for i in range(150)}
    )
    elements_by_node = defaultdict(list)
    text_counts = defaultdict(Counter)
    ancestors = {}
    for host, html in distinct_pages:
        elements, blocks = parse_page(host, html)
        for i, element in enumerate(elements):
            elements_by_node[element.node].append(element)
            text_counts[element.node].update(
                {text for element_index, text in blocks if element_index == i}
            )
            ancestors[element.node] = (
                elements[max(0, element.parent)].node,
                elements[0].node,
            )

    expected = {}
    for node, occurrences in elements_by_node.items():
        n, style_counts = len(occurrences), Counter(
            element.style for element in occurrences
        )
        style_entropy = -sum(
            count / n * math.log(count / n, n + 1) for count in style_counts.values()
        )
        n_parent, n_host = (
            len(elements_by_node[ancestor]) for ancestor in ancestors[node]
        )
        log_base = n_host + 1 if n < 8 else 8 * n_parent / n
        text_entropies = [
            math.log(min(count, 8), log_base)
            for text, count in text_counts[node].items()
            for _ in text * count
        ]
        importance = (
            0.9 * (1 - sum(text_entropies) / max(1, len(text_entropies)))
            + 0.1 * style_entropy
        )
        mean_sizes = (
            geometric_mean(1 + getattr(element, name) for element in occurrences) - 1
            for name in ("n_prose", "bulk")
        )
        if n > 1:
            expected[node] = pytest.approx((n, importance, *mean_sizes), abs=1e-6)

    rows = [
        (0, f"http://{host}/", html)
        for host, html in distinct_pages + distinct_pages[:40]
    ]
    assert len(expected) > 50
    assert (
        collect_by_key(
            build_site_style_tree(parse_pages(table(spark, rows, PAGES_SCHEMA))),
            "node",
            *Node._fields,
        )
        == expected
    )


def test_importances_match_hand_computed_values(spark):
    bodies = ["<p>aaaa", "<p>bbbb", "<p>cc<p>dd"]
    pages_df = table(
        spark,
        [(0, "http://h/", f"<div>same</div><div>{body}</div>") for body in bodies],
        PAGES_SCHEMA,
    )
    boilerplate_importance = 0.9 * (1 - math.log(3, 4))
    content_importance = 0.9 + 0.1 * -(
        2 / 3 * math.log(2 / 3, 4) + 1 / 3 * math.log(1 / 3, 4)
    )
    importances = sorted(
        importance
        for (importance,) in collect_rows(
            build_site_style_tree(parse_pages(pages_df)), "importance"
        )
    )
    assert importances == pytest.approx(
        [boilerplate_importance, 0.9, content_importance]
    )


def test_cross_page_statistics_separate_content_from_boilerplate(spark):
    def make_comments(number: int, count: int) -> str:
        return "".join(
            f"<div>{prose(1000 * number + i, 12)}</div>" for i in range(1, count + 1)
        )

    def make_quotation_page(number: int) -> tuple[str, str]:
        html, text = make_article(number, 24)
        if number < 14:
            wrapper = "<figure class=wide>" if number < 2 else ""
            html = f"{html}{wrapper}<blockquote class=quote>A saying.</blockquote>"
            text = text + "\n\nA saying."
        return f"<article>{html}</article>", text

    def make_recipe_page(number: int) -> tuple[str, str]:
        html, text = make_article(number, 24)
        ingredients = f"<section><h2>You need</h2><ul class=needs><li>{prose(number + 700, 12)}</ul></section>"
        facts = f"<table class=facts><tr><th>Vegan<td class=flag>Yes<tr><th>Note<td>{prose(number + 800, 12)}</table>"
        extra_blocks = [
            "You need",
            prose(number + 700, 12),
            "Vegan",
            "Yes",
            "Note",
            prose(number + 800, 12),
        ]
        return (
            f"<div>Our kitchen</div><div>{html}{ingredients}{facts}</div>",
            "\n\n".join([text, *extra_blocks]),
        )

    def make_duplicate_article_page(number: int) -> tuple[str, str]:
        if number >= 10:
            return (
                f"<aside>Advert</aside><article>{prose(number, 12)}</article>",
                prose(number, 12),
            )
        article = f'<article><p>{prose(99, 12)}<blockquote class="quote">A quotation.</blockquote></article>'
        return (
            f"<aside>Advert {number}</aside>{article}",
            f"{prose(99, 12)}\n\nA quotation.",
        )

    def render_pages(
        layout: str, count: int, n_words: int = 120
    ) -> list[tuple[str, str]]:
        articles = (make_article(i, n_words if i else 12) for i in range(count))
        return [
            (
                layout.format(
                    story=html,
                    remarks=make_comments(i, i % 4 if i else 30),
                    unique=prose(i + 500, 12),
                ),
                text,
            )
            for i, (html, text) in enumerate(articles)
        ]

    pages_by_host = {
        "advert-pool": [
            (f"<div>Advert {i % 40}</div><div>{prose(i, 12)}</div>", prose(i, 12))
            for i in range(400)
        ],
        "shared-quotation": list(map(make_quotation_page, range(200))),
        "recipes": list(map(make_recipe_page, range(20))),
        "copies": list(map(make_duplicate_article_page, range(40))),
        "only-copies": [
            (f"<aside>{prose(i, 12)}</aside><article><p>Brief.</article>", "Brief.")
            for i in range(10)
        ],
        # The first page has a one-line article and 30 comments, but must be extracted the same way as the others.
        "unmarked-remarks": render_pages("<div>{story}</div><div>{remarks}</div>", 30),
        "marked-remarks": render_pages(
            "<div>{story}<div class=ad>{unique}</div></div><div id=comments>{remarks}",
            200,
            12,
        ),
        "template-in-article": render_pages(
            "<article>{story}<div>Sign up for more.</div></article>", 10
        ),
        "article-is-template": render_pages(
            "<article><h1>Our paper</h1><p>Since 1900.</article><div>{story}</div>", 10
        ),
        "story-called-sidebar": [
            (f"<p>Hello<div class=sidebar>{prose(i, 12)}", prose(i, 12))
            for i in range(10)
        ],
        "title-in-header": [
            (
                f"<header><h1>Title {i}</h1></header><article><p>{prose(i, 12)}</article>",
                make_article(i, 12)[1],
            )
            for i in range(10)
        ],
    }
    actual = extract_texts_by_host(
        spark,
        {host: [html for html, _ in pages] for host, pages in pages_by_host.items()},
    )
    assert [
        host
        for host, pages in pages_by_host.items()
        if actual[host] != [text for _, text in pages]
    ] == []


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a &amp;amp; <b>b</b>c&#x21;\n d<br>e<p>1 < 2",
            ["a &amp; bc! d e", "1 < 2"],
        ),
        (
            '<title>t</title><script>"</p><p>x"</script><!-- <p>y --><style>p{}</style><P title="a>b">z',
            ["z"],
        ),
        ("<p>a</p><!--><p>b</p><!---><p>c</p><!-- x --!><p>d", list("abcd")),
        (
            "<div>a<p>b</div>c<ul><li>d<li>e</ul><table><tr><td>f<td>g</table>",
            list("abcdefg"),
        ),
        (
            "<header>h</header><nav>n</nav><p>a<aside>s</aside><form>f<input></form><footer>f</footer>",
            ["a"],
        ),
        (
            '<p>a<div class="cookie-notice">c</div><div id="userComments"><p>long remark</div><p hidden>h',
            ["a"],
        ),
        (
            "<div>x</div><article><header><h1>t</h1></header><p>a<button>b</button><footer>f</article>y",
            ["t", "a"],
        ),
        (
            '<article><h2 id="related">r</h2><pre><i class="comment">c</i></pre><div class="ad">x</div>',
            ["r", "c"],
        ),
        (
            '<form><div class="sidebar-layout"><main><p>a <a href=x>link</a></main></div></form>',
            ["a link"],
        ),
        (
            "<div><a href=1>Home</a> <a href=2>About</a></div><div>Some words.</div>",
            ["Some words."],
        ),
        (
            "<article>teaser</article><div>" + "long " * 20,
            ["teaser", ("long " * 20).strip()],
        ),
        (
            f"<article><h2>Also read</h2><p>A teaser.</article><div>{ARTICLE_BODY_HTML}</div>",
            ARTICLE_BLOCKS,
        ),
        ("<form><div><h1>t</h1><p>a</div></form>", ["t", "a"]),
        ("<form><nav>n</nav><h2>t</h2><p>a</form>", ["t", "a"]),
        ('<div id="header"><h1>Site</h1></div><p>a', ["a"]),
        (
            '<div class="sidebar"><article><h1>x</h1></article></div><article><h1>t</h1></article>',
            ["t"],
        ),
        (
            '<main><section id="related-work">a</section><div id="comments-section">long remark</div></main>',
            ["a"],
        ),
        ("<nav>only a menu</nav>", []),
        (
            "<nav>a menu</nav><footer><p>Small print, and no article at all.</footer>",
            [],
        ),
        ('<p>cut <a href="off', ["cut"]),
        ("<div>one half</div><div>the rest</div>", ["one half", "the rest"]),
        ('<article class="post comments-open"><p>a</article>', ["a"]),
        (
            '<div>Our site</div><article class="post social-policy comments"><p>a</article>',
            ["a"],
        ),
        (
            f'<div class="content-sidebar-wrap">{ARTICLE_BODY_HTML}</div><div>Our site</div>',
            ARTICLE_BLOCKS,
        ),
        (
            f'<div class="sidebar">{ARTICLE_BODY_HTML}</div><div>Our site</div>',
            ARTICLE_BLOCKS,
        ),
        (
            'A <span class="search-term">river</span>, said <a class="social">Ann</a>.',
            ["A river, said Ann."],
        ),
        (
            f'<div>{ARTICLE_BODY_HTML}<p class="source">By <a href=x>the long report</a></div>',
            [*ARTICLE_BLOCKS, "By the long report"],
        ),
        (
            f'<div>{ARTICLE_BODY_HTML}<ul class="notes"><li><a href=x>A source</a></ul></div>',
            [*ARTICLE_BLOCKS, "A source"],
        ),
        (
            f"<div><section>{ARTICLE_BODY_HTML}</section><section><p>End.</section></div>",
            [*ARTICLE_BLOCKS, "End."],
        ),
        (
            f'<div><p class="lead">Lead.</p><div>{ARTICLE_BODY_HTML}</div></div>',
            ["Lead.", *ARTICLE_BLOCKS],
        ),
    ],
)
def test_single_page_extraction(html, blocks):
    assert alone(html) == blocks


@pytest.mark.parametrize("depth", [0, 47, 48, 5_000])
def test_extraction_is_independent_of_nesting_depth(depth):
    boilerplate = "<div>All about our site.</div><div><a href=1>Home</a> <a href=2>About</a></div>"
    assert (
        alone("<div>" * depth + f"{boilerplate}<article>{ARTICLE_BODY_HTML}</article>")
        == ARTICLE_BLOCKS
    )


@pytest.mark.parametrize("remark", ["<p>{}</p>", "<div>{}</div>"])
@pytest.mark.parametrize("count", [3, 30, 3_000])
def test_comments_are_excluded_from_short_article(remark, count):
    comments = "".join(remark.format(prose(i, 12)) for i in range(count))
    for layout in ("{}{}", "{}<div>{}</div>", "<main>{}<div>{}</div></main>"):
        assert alone(
            layout.format("<article><h2>t</h2><p>a</p></article>", comments)
        ) == ["t", "a"]


def test_pathological_html_does_not_hang_or_raise():
    assert alone("&#" + "9" * 5_000 + ";&#" + "0" * 5_000 + "65;") == ["�A"]
    assert alone(
        "<div><b>" * 50_000 + "deep" + "</i>" * 50_000 + "<a =' " * 50_000
    ) == ["deep"]


def test_extracts_complete_articles_from_crawl(spark, sample):
    pages = collect_by_key(
        jobs.read_corpus_table(spark, sample, "pages"), "page_id", "html"
    )
    expected = {
        page_id: (extract_marked_article(html), len(extract_marked_article(html)))
        for page_id, html in pages.items()
    }
    assert (
        collect_by_key(jobs.page_texts(spark, sample), "page_id", "text", "n_chars")
        == expected
    )


def test_style_tree_extracts_articles_from_crawl_without_semantic_markup(
    spark, tmp_path
):
    pages_df = jobs.read_corpus_table(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "pages"
    )
    div_only_df = pages_df.withColumn(
        "html",
        regexp_replace("html", "<(/?)(?:nav|article|footer|div)[^>]*>", "<$1div>"),
    )
    div_only_df.write.parquet(f"{tmp_path}/pages.parquet")
    expected = {
        page_id: extract_marked_article(html)
        for page_id, html in collect_rows(pages_df, "page_id", "html")
    }
    assert (
        collect_by_key(jobs.page_texts(spark, str(tmp_path)), "page_id", "text")
        == expected
    )
    matches_without_tree = (
        "\n\n".join(alone(html)) == expected[page_id]
        for page_id, html in collect_rows(div_only_df, "page_id", "html")
    )
    assert sum(matches_without_tree) < 0.95 * len(expected)


def test_pages_are_parsed_once_and_no_text_is_shuffled(spark, sample, capsys):
    with written_frames() as writes:
        texts_df = jobs.page_texts(spark, sample)
    for df in [texts_df, *(df for _, df in writes)]:
        df.explain("formatted")
        plan = capsys.readouterr().out
        shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
        assert shuffle_inputs and not any(
            name in columns
            for columns in shuffle_inputs
            for name in ("html#", "blocks#", "row#")
        )
        assert "pages.parquet" not in plan and "MapInArrow" not in plan
    assert not any(
        entry.name.startswith("millrace_stage") for entry in spark.catalog.listTables()
    )


@pytest.mark.parametrize("chunk_bytes", [8 << 20, 1_000])
def test_handles_edge_case_rows_and_conflicting_columns(spark, chunk_bytes):
    duplicate_row = (
        1,
        "http://copies.example/",
        "<div><p>The same story.<ul><li>Its list</ul></div>",
    )
    rows = [
        *[duplicate_row] * 50,
        (2, None, "<p>No host"),
        (3, "http://a.example/", None),
        (None, "", "word " * 200_000),
    ]
    pages_df = add_conflicting_columns(
        table(spark, rows, PAGES_SCHEMA), "TEXT", "chunk", "row", "a.b"
    )
    actual = collect_rows(
        extract_main_text(pages_df, chunk_bytes=chunk_bytes), "page_id", "chunk", "text"
    )
    assert len(actual) == len(rows)
    assert set(actual) == {
        (1, "own chunk", "The same story.\n\nIts list"),
        (2, "own chunk", "No host"),
        (3, "own chunk", ""),
        (None, "own chunk", ("word " * 200_000).strip()),
    }
    assert (
        extract_main_text(
            table(spark, [], PAGES_SCHEMA), chunk_bytes=chunk_bytes
        ).collect()
        == []
    )
