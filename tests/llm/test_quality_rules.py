"""Tests for text quality metrics, the label model's rule accuracy estimates, and the resulting verdicts."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from millrace.llm import jobs
from millrace.llm.quality_rules import (
    ABSTAIN,
    BAD,
    GOOD,
    fit_label_model,
    score_quality,
    filter_by_quality,
    with_measures,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    prose,
    add_conflicting_columns,
)
from tests.support import collect_by_key, collect_rows

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def counted_plainly(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_hand_computed_values(spark):
    metrics_df = with_measures(documents(spark, ["a b c #\n\na b c #\n \nd <e> a b"]))
    assert collect_rows(metrics_df, *BASE_METRIC_COLUMNS) == [(12, 14, 4, 1, 8)]
    assert_no_python_udfs(metrics_df)


def test_metrics_match_reference_implementation(spark):
    rng = Random(0)
    texts = [
        "".join(rng.choices(["a", "b", "a ", "b ", " ", "\n", "#"], k=40))
        for _ in range(200)
    ]
    # The last text has enough distinct trigrams to cause 32-bit hash collisions.
    texts += [*EDGE_CASE_TEXTS, " ".join(map(str, range(300_000)))]
    actual = collect_by_key(
        with_measures(documents(spark, texts)), "doc_id", *BASE_METRIC_COLUMNS
    )
    assert actual == dict(enumerate(map(counted_plainly, texts)))


def test_label_model_estimates_accuracies_without_labels():
    rng = Random(0)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]

    def sample_votes(label: int) -> tuple:
        return tuple(
            rng.choices([label, -label, ABSTAIN], [accuracy, 1 - accuracy, 0.4])[0]
            for accuracy in accuracies
        )

    model = fit_label_model(
        Counter(
            sample_votes(GOOD if rng.random() < 0.7 else BAD) for _ in range(40_000)
        ),
        5,
    )
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert (
        model.log_odds((GOOD, ABSTAIN, ABSTAIN, BAD, BAD))
        > 0
        > model.log_odds((BAD, ABSTAIN, ABSTAIN, GOOD, GOOD))
    )


def test_posteriors_match_per_document_expectation_maximization(spark, sample):
    scored_df = score_quality(jobs.read_corpus_table(spark, sample, "documents"))
    votes, actual = map(
        np.array,
        zip(*collect_rows(scored_df, "votes", "quality_probability"), strict=True),
    )
    one_hot_votes = votes[:, :, None] == [BAD, ABSTAIN, GOOD]
    posteriors = 0.2 ** (votes == BAD).sum(axis=1)

    def compute_vote_likelihoods(
        weights: np.ndarray, pseudocounts: list[int]
    ) -> np.ndarray:
        counts = np.tensordot(weights, one_hot_votes, 1) + pseudocounts
        return (one_hot_votes * counts).sum(axis=2) / counts.sum(axis=1)

    for _ in range(500):
        ratios = compute_vote_likelihoods(
            posteriors, [2, 4, 4]
        ) / compute_vote_likelihoods(1 - posteriors, [4, 4, 2])
        prior_odds = (posteriors.sum() + 1) / ((1 - posteriors).sum() + 1)
        odds = prior_odds * np.where(np.sign(ratios - 1) == votes, ratios, 1).prod(
            axis=1
        )
        posteriors = odds / (1 + odds)
    assert actual == pytest.approx(posteriors, abs=1e-4)


def test_rejection_requires_multiple_bad_votes(spark):
    clean_texts = [prose(seed) for seed in range(60)]
    noisy_texts = [prose(seed).replace(" ", "### ") for seed in range(60, 70)]
    verdicts = collect_by_key(
        score_quality(
            documents(spark, [prose(99).replace(".", ""), *clean_texts, *noisy_texts])
        ),
        "doc_id",
        "votes",
        "kept",
    )
    assert BAD in verdicts[0][0]
    assert [verdicts[doc_id][1] for doc_id in range(71)] == [True] * 61 + [False] * 10


@pytest.mark.parametrize("spoil", [False, True])
def test_single_class_corpus_gets_uniform_verdict(spark, spoil):
    texts = [prose(seed).replace(" ", "### " if spoil else " ") for seed in range(300)]
    assert set(collect_rows(score_quality(documents(spark, texts)), "kept")) == {
        (not spoil,)
    }


def test_verdicts_agree_with_ground_truth_labels(spark, sample):
    labeled_df = jobs.quality_verdicts(spark, sample).join(
        jobs.read_corpus_table(spark, sample, "labels"), "doc_id"
    )
    rows = collect_rows(
        labeled_df, "n_words", "n_repeat_words", "base_failed", "kept", "quality"
    )
    assert all(
        failed == (n_words < 50 or 2 * n_repeat_words > n_words)
        for n_words, n_repeat_words, failed, *_ in rows
    )
    assert sum(
        kept == (quality == 1 and not failed) for *_, failed, kept, quality in rows
    ) >= 0.99 * len(rows)


def test_filter_preserves_duplicates_null_ids_and_conflicting_columns(spark):
    clean_text = prose(1)
    input_df = documents(
        spark,
        [clean_text, clean_text, clean_text, "short", None, ""],
        ids=[1, 1, None, 1, 2, None],
    )
    filtered_df = filter_by_quality(
        add_conflicting_columns(input_df, "kept", "document_key")
    )
    assert Counter(collect_rows(filtered_df)) == {
        (1, clean_text, "own kept", "own document_key"): 2,
        (None, clean_text, "own kept", "own document_key"): 1,
    }
    assert filter_by_quality(documents(spark, [])).collect() == []
