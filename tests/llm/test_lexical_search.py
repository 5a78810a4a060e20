"""Test that BM25 search matches exhaustive scoring regardless of block and shard size, and terminates early."""

from __future__ import annotations

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from millrace.llm import jobs
from millrace.llm.best_position import ImpactLists
from millrace.llm.lexical_search import Bm25, search
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql_statement,
    documents,
    table,
    add_conflicting_columns,
)
from tests.support import collect_rows

QUERIES_SCHEMA = "query_id long, text string"


def reference_search(
    corpus: list[tuple], queries: list[tuple], k: int, k1: int = 8, b: int = 90
) -> Counter:
    def count_terms(text: str | None) -> Counter:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        return Counter(
            re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowercased)
        )

    docs = [(doc_id, count_terms(text)) for doc_id, text in corpus if count_terms(text)]
    total_terms = sum(term_freqs.total() for _, term_freqs in docs)
    doc_freqs = Counter(term for _, term_freqs in docs for term in term_freqs)

    def compute_impact(term: str, term_freqs: Counter) -> int:
        idf = math.floor(
            1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1))
        )
        length_norm = 100 - b + b * term_freqs.total() * len(docs) // total_terms
        return idf * (
            10**9 * term_freqs[term] // (1000 * term_freqs[term] + k1 * length_norm)
        )

    results = Counter()
    for query_id, text in queries:
        query_terms = count_terms(text)
        scored = [
            (
                doc_id,
                sum(
                    compute_impact(term, term_freqs)
                    for term in query_terms
                    if term in term_freqs
                ),
            )
            for doc_id, term_freqs in docs
        ]
        ranked = sorted(
            (row for row in scored if row[1]),
            key=lambda row: (-row[1], row[0] is None, row[0]),
        )
        results.update((query_id, rank, *row) for rank, row in enumerate(ranked[:k], 1))
    return results


def make_impact_lists(impacts: np.ndarray) -> ImpactLists:
    """Build impact lists from a term-document matrix (one row per term, one column per document)."""
    terms, doc_indices = np.indices(impacts.shape).reshape(2, -1)
    return ImpactLists(terms, doc_indices, impacts.ravel(), len(impacts))


@pytest.mark.parametrize("highest", [2, 5, 1000])
def test_top_k_matches_exhaustive_scoring(highest):
    rng = np.random.default_rng(highest)
    impacts = rng.integers(highest, size=(12, 700)) * (
        rng.random((12, 700)) < rng.random((12, 1)) ** 3
    )
    impact_lists = make_impact_lists(impacts)
    for _ in range(100):
        terms, k = rng.permutation(12)[: rng.integers(13)], rng.choice([1, 3, 10, 1000])
        scores = impacts[terms].sum(axis=0)
        expected = [i for i in np.argsort(-scores, kind="stable")[:k] if scores[i]]
        result = impact_lists.top(terms, k)
        assert (result.documents.tolist(), result.scores.tolist()) == (
            expected,
            scores[expected].tolist(),
        )


def test_best_position_bound_terminates_earlier_than_threshold_algorithm():
    # One sorted access per list finds documents 0 to 2. The entries read sum to 30 and the next ones to 27, so neither
    # bound is below the best score. But the top three entries of each list have now been seen, so the best-position
    # bound is the sum of the entries after them, which is 3.
    impacts = np.array([[10, 9, 8, 1, 1], [8, 10, 9, 1, 1], [9, 8, 10, 1, 1]])
    result = make_impact_lists(impacts).top(np.arange(3), k=1)
    assert (result.documents.tolist(), result.scores.tolist(), result.n_scored) == (
        [0],
        [27],
        3,
    )


def test_search_continues_when_bound_equals_kth_score():
    result = make_impact_lists(np.array([[2, 4, 0], [2, 0, 4]])).top(np.arange(2), k=1)
    assert (result.documents.tolist(), result.scores.tolist()) == ([0], [4])


def test_scores_few_documents_when_rare_terms_dominate():
    rng = np.random.default_rng(0)
    doc_fractions = np.array([[0.9], [0.8], [0.5], [0.005], [0.002]])
    impacts = (rng.random((5, 20_000)) < doc_fractions) * (
        rng.uniform(500, 1000, (5, 20_000)) * -np.log(doc_fractions)
    )
    assert (
        make_impact_lists(impacts.astype(int)).top(np.arange(5), k=10).n_scored < 1_000
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"query_block_bytes": 300, "shard_bytes": 1_000}]
)
def test_search_matches_reference(spark, sizes):
    rng = Random(0)
    words = [
        "the",
        "The",
        "of",
        "a1",
        "É",
        "é",
        "中文",
        "x_y",
        "😀",
        *(f"w{i}" for i in range(40)),
    ]

    def generate_text(max_words: int) -> str:
        sampled_words = rng.choices(
            words, [1 / (1 + i) for i in range(len(words))], k=rng.randint(0, max_words)
        )
        return "".join(
            word + rng.choice([" ", ", ", "\n", "-", "\xa0"]) for word in sampled_words
        )

    texts = [generate_text(30) for _ in range(200)] + [generate_text(30)] * 100
    corpus = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    queries = [*enumerate(generate_text(8) for _ in range(20)), (20, texts[-1])]
    docs_df = table(spark, corpus, "doc_id long, text string")
    result_df = search(
        docs_df,
        table(spark, queries, QUERIES_SCHEMA),
        k=7,
        scoring=Bm25(12, 75),
        **sizes,
    )
    assert Counter(collect_rows(result_df)) == reference_search(
        corpus, queries, 7, k1=12, b=75
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    corpus = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (3, "one"),
        (None, "one"),
        (99, "one"),
    ]
    queries = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one line"),
        (3, "one"),
        (3, "words"),
        (50, "unheard"),
    ]
    docs_df = add_conflicting_columns(
        table(spark, corpus, "doc_id long, text string"),
        "score",
        "terms",
        "length",
        "held",
    )
    queries_df = add_conflicting_columns(
        table(spark, queries, QUERIES_SCHEMA), "query", "block", "doc_id", "rank"
    )
    assert Counter(collect_rows(search(docs_df, queries_df))) == reference_search(
        corpus, queries, 10
    )


@pytest.mark.parametrize(
    ("texts", "queries"),
    [([], ["a"]), (["a"], []), ([None, ""], ["a"]), (["a"], [None, "?"])],
)
def test_no_matches_returns_empty_result_with_expected_schema(spark, texts, queries):
    result_df = search(
        documents(spark, texts), table(spark, list(enumerate(queries)), QUERIES_SCHEMA)
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert result_df.collect() == []


def test_supports_string_ids(spark):
    docs_df = table(
        spark, [("b", "oak"), ("a", "oak"), ("c", "elm")], "doc_id string, text string"
    )
    result_df = search(
        docs_df, table(spark, [("q", "Oak")], "query_id string, text string")
    ).orderBy("rank")
    assert collect_rows(result_df, "query_id", "doc_id") == [("q", "a"), ("q", "b")]


def test_benchmark_neighbours_match_sql(spark, sample):
    assert_matches_sql_statement(
        jobs.benchmark_neighbours(spark, sample), sample, "benchmark_neighbours"
    )
