"""Tests for fitting the ordinal regression model and grading unseen documents."""

from __future__ import annotations

import math
import os
import re
from itertools import pairwise
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr

from millrace.llm import jobs
from millrace.llm.lbfgs import minimize
from millrace.llm.quality_classifier import (
    cumulative_link_loss,
    fit_ordinal_model,
    grade_documents,
    filter_by_predicted_grade,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    add_conflicting_columns,
)
from tests.support import collect_by_key, collect_rows

RATINGS_SCHEMA = "doc_id long, grade int"
GRADE_KEYWORDS = ("dreadful", "mediocre", "decent", "superb")


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, [f"{prose(i)} {GRADE_KEYWORDS[i % 4]}" for i in range(400)])


@pytest.fixture(scope="module")
def model(spark, corpus):
    invalid_ratings = [(None, 1), (1, None), (2, 17), (9999, 0), (0, 3)]
    return fit_ordinal_model(
        corpus,
        table(
            spark, [*((i, i % 4) for i in range(300)), *invalid_ratings], RATINGS_SCHEMA
        ),
        3,
    )


def test_loss_matches_cumulative_logit_nll_and_gradients_match_finite_differences():
    scores = np.array([-1.0, 0.3, 0.5, 4.0])
    thresholds = np.array([-0.5, 0.2, 2.0])
    grades = np.array([1, 0, 2, 3])
    tail_probs = np.column_stack(
        [np.ones(4), 1 / (1 + np.exp(thresholds - scores[:, None])), np.zeros(4)]
    )
    loss, score_grad, threshold_grad = cumulative_link_loss(scores, thresholds, grades)
    assert loss == pytest.approx(-np.log(-np.diff(tail_probs)[range(4), grades]).sum())
    perturbed_losses = [
        cumulative_link_loss(scores + step[:4], thresholds + step[4:], grades)[0]
        for step in 1e-6 * np.eye(7)
    ]
    assert (np.array(perturbed_losses) - loss) / 1e-6 == pytest.approx(
        np.append(score_grad, threshold_grad), abs=1e-4
    )


def test_minimize_converges_on_ill_conditioned_quadratic():
    coefficients = np.array([1.0, 30.0, 900.0])
    solution = minimize(
        lambda x: (coefficients @ (x - 2) ** 2, 2 * coefficients * (x - 2)), np.zeros(3)
    )
    assert solution == pytest.approx([2, 2, 2], abs=1e-3)


def test_predicts_grades_of_unseen_documents(corpus, model):
    assert np.all(np.diff(model.thresholds) > 0)
    graded_df = grade_documents(corpus.where("doc_id >= 300"), model, min_grade=2)
    rows = collect_rows(graded_df, "doc_id", "expected_grade", "kept")
    assert (
        sum(
            round(expected_grade) == doc_id % 4 and kept == (doc_id % 4 >= 2)
            for doc_id, expected_grade, kept in rows
        )
        >= 95
    )


def test_grades_match_reference_implementation(spark, model):
    def reference_prediction(text: str | None) -> tuple[float, float]:
        tokens = re.findall(r"\w+|[^\w\s]+", text or "")
        stems = [token[:4] for token in tokens if len(token) > 4]
        features = (
            tokens
            + stems
            + [
                "same again"
                for previous, current in pairwise(tokens)
                if previous == current
            ]
        )
        score = sum(
            model.weights[crc32(feature.encode()) % 2**20]
            * math.sqrt(features.count(feature) / len(tokens))
            for feature in set(features)
        )
        tail_probs = [
            1,
            *(1 / (1 + math.exp(threshold - score)) for threshold in model.thresholds),
            0,
        ]
        return (
            sum(
                grade * (tail_probs[grade] - tail_probs[grade + 1])
                for grade in range(4)
            ),
            tail_probs[2],
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{prose(i, 240)} {GRADE_KEYWORDS[i % 4]} so so!!" for i in range(500, 540)),
    ]
    actual = collect_rows(
        grade_documents(documents(spark, texts), model, min_grade=2),
        "expected_grade",
        "tail_probability",
    )
    assert actual == [
        pytest.approx(reference_prediction(text), abs=1e-4) for text in texts
    ]


def test_predictions_agree_with_held_out_labels(spark, sample):
    documents_df, labels_df = (
        jobs.read_corpus_table(spark, sample, name) for name in ("documents", "labels")
    )
    ratings_df = labels_df.withColumn("grade", expr("quality * (2 - toxic)"))
    fitted_model = fit_ordinal_model(
        documents_df, ratings_df.where("doc_id % 3 > 0"), top_grade=2
    )
    held_out_df = grade_documents(
        documents_df.join(ratings_df.where("doc_id % 3 = 0"), "doc_id"), fitted_model
    )
    keep_rates = collect_by_key(
        held_out_df.groupBy("grade").agg(avg(col("kept").cast("int")).alias("share")),
        "grade",
        "share",
    )
    assert keep_rates[0] <= 0.05
    assert keep_rates[2] >= 0.97


def test_small_training_set_rejects_most_toxic_documents(spark):
    corpus_path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents_df, labels_df = (
        jobs.read_corpus_table(spark, corpus_path, name)
        for name in ("documents", "labels")
    )
    ratings_df = labels_df.withColumn("grade", expr("quality * (2 - toxic)"))
    fitted_model = fit_ordinal_model(
        documents_df, ratings_df.where("doc_id % 2 = 0"), top_grade=2, max_documents=400
    )
    held_out_df = grade_documents(
        documents_df.join(ratings_df.where("doc_id % 2 = 1"), "doc_id"), fitted_model
    )
    keep_rates = collect_by_key(
        held_out_df.groupBy("grade").agg(avg(col("kept").cast("int")).alias("share")),
        "grade",
        "share",
    )
    assert keep_rates[1] <= 0.25
    assert keep_rates[2] >= 0.99


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, corpus):
    ratings_df = corpus.select("doc_id", (col("doc_id") % 4).alias("grade"))
    model_a, model_b = (
        fit_ordinal_model(corpus.repartition(n), ratings_df, 3, max_entries=5_000)
        for n in (1, 5)
    )
    assert np.array_equal(model_a.weights, model_b.weights)
    assert not fit_ordinal_model(corpus, ratings_df, 3, max_documents=1).weights.any()


def test_handles_edge_case_texts_and_conflicting_columns(spark, model):
    input_df = add_conflicting_columns(
        documents(
            spark, [*EDGE_CASE_TEXTS, "superb", "superb"], [*range(9), None, None]
        ),
        "kept",
        "row",
    )
    graded_rows = collect_rows(
        grade_documents(input_df, model), "text", "expected_grade", "kept"
    )
    assert all(
        0 <= expected_grade <= 3 and kept == (text == "superb")
        for text, expected_grade, kept in graded_rows
    )
    assert (
        collect_rows(filter_by_predicted_grade(input_df, model))
        == [(None, "superb", "own kept", "own row")] * 2
    )


def test_empty_training_set_gives_uniform_grade_distribution(spark):
    untrained_model = fit_ordinal_model(
        documents(spark, []), table(spark, [], RATINGS_SCHEMA), top_grade=3
    )
    assert untrained_model.tail_probabilities("anything") == pytest.approx(
        [0.75, 0.5, 0.25], abs=0.01
    )
    assert grade_documents(documents(spark, []), untrained_model).collect() == []
