"""Test that token-indexed rule lookup is equivalent to matching every rule against every URL."""

from __future__ import annotations

import re
from random import Random

from millrace.llm import jobs
from millrace.llm.url_rules import index_rules, apply_url_rules, create_rules_df
from tests.llm.support import assert_no_python_udfs, table, add_conflicting_columns
from tests.support import collect_by_key, collect_rows

PAGES_SCHEMA = "page_id long, url string"


def test_site_rules_take_precedence_over_general_patterns(spark, tmp_path):
    cases = {
        "https://WWW.Example.ORG/es/1?x=/de/": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17#top": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "x://com/de/://a.org/": ("com", "/de/://a.org/", "com/de/", "block"),
        "http://big-casino.example.com/fr/": (
            "big-casino.example.com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        "http://big-casino.example.com/en/": (
            "big-casino.example.com",
            "/en/",
            None,
            "block",
        ),
        "http://roads.example.net/cartoon": (
            "roads.example.net",
            "/cartoon",
            None,
            "allow",
        ),
        "http://É.example.net/a\n/cart/1": (
            "É.example.net",
            "/a\n/cart/1",
            None,
            "block",
        ),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    table(spark, list(enumerate(cases)), PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    verdicts_df = jobs.url_verdicts(spark, str(tmp_path))
    assert collect_by_key(
        verdicts_df, "page_id", "host", "path", "rule", "verdict"
    ) == dict(enumerate(cases.values()))
    assert_no_python_udfs(verdicts_df)


def test_indexed_lookup_matches_brute_force(spark):
    rng = Random(0)

    def make_random_string(alphabet: list[str], max_symbols: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(1, max_symbols)))

    def to_regex(pattern: str) -> str:
        return (
            re.escape(pattern)
            .replace(r"\*", ".*")
            .replace(r"\^", r"(?:(?<!\w)|(?!\w))")
        )

    host_alphabet = ["a", "b", "ab", ".", "-"]
    path_alphabet = ["a", "B", "/", "/", "(", "\\"]
    wildcards = ["*", "^"]
    urls = [
        (
            make_random_string(host_alphabet, 5),
            "/" + make_random_string(path_alphabet, 5),
        )
        for _ in range(500)
    ]
    rules = [
        (
            make_random_string(host_alphabet + wildcards, 3),
            make_random_string(path_alphabet + wildcards, 4),
            rng.choice(["allow", "block"]),
            i % 2,
        )
        for i in range(300)
    ]
    compiled_rules = [
        (
            re.compile(rf"(.*\.)?{to_regex(host)}"),
            re.compile(to_regex(path)),
            (priority, len(host + path), verdict),
        )
        for host, path, verdict, priority in rules
    ]
    pages_df = table(
        spark,
        [
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(urls)
        ],
        PAGES_SCHEMA,
    )
    verdicts_df = apply_url_rules(
        pages_df,
        table(spark, rules, "host string, path string, verdict string, priority int"),
    )
    actual = collect_by_key(verdicts_df, "page_id", "priority", "rule", "verdict")
    for page_id, (host, path) in enumerate(urls):
        matches = [
            rank
            for host_regex, path_regex, rank in compiled_rules
            if host_regex.fullmatch(host) and path_regex.match(path)
        ]
        priority, rule, verdict = actual[page_id]
        assert (priority, len(rule or ""), verdict) == max(
            matches, default=(None, 0, "allow")
        )
    assert len({rule for _, rule, _ in actual.values()}) > 10


def test_rule_is_indexed_by_rarest_complete_token(spark):
    rules = [
        ("shop.example.com", "/sale/", "block", 0),
        ("com", "/sal", "block", 0),
        ("*shop*", "", "block", 0),
    ]
    token_counts_df = table(
        spark,
        [("com", 90), ("example", 50), ("shop", 7), ("sale", 3)],
        "token string, count long",
    )
    index_df = index_rules(create_rules_df(spark, rules), token_counts_df).select(
        "decision.rule", "token"
    )
    assert collect_by_key(index_df, "rule", "token") == {
        "shop.example.com/sale/": "sale",
        "com/sal": "com",
        "*shop*": "",
    }


def test_handles_edge_case_rows_and_rules(spark):
    long_url = "http://a.example/" + "x/" * 100_000
    pages_df = table(
        spark, [(1, long_url), (1, long_url), (None, "http://b.example/")], PAGES_SCHEMA
    )
    rules = [
        ("a.example", None, "allow", None),
        *[("a.example", "", "block", 0)] * 2,
        (None, None, None, 9),
    ]
    verdicts_df = apply_url_rules(
        add_conflicting_columns(pages_df, "address", "Verdict", "token"),
        create_rules_df(spark, rules),
        default="ask",
    )
    assert collect_rows(
        verdicts_df.orderBy("page_id"), "page_id", "address", "verdict"
    ) == [
        (None, "own address", "ask"),
        *[(1, "own address", "block")] * 2,
    ]
    assert (
        apply_url_rules(
            table(spark, [], PAGES_SCHEMA), create_rules_df(spark, rules)
        ).collect()
        == []
    )
    assert set(
        collect_rows(apply_url_rules(pages_df, create_rules_df(spark, [])), "verdict")
    ) == {("allow",)}
