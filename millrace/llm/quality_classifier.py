"""A quality classifier for graded ratings: ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector over hashed text features gives each text a score s, and ordered thresholds t1 < t2 < ... convert
it to tail probabilities: P(grade >= k) = sigmoid(s - tk). Their sum is the expected grade, and documents are filtered
on the tail probability of the minimum acceptable grade.

The model is fitted on a bounded sample of the rated documents. Scoring reads each text in full and needs no shuffle.

Null text is treated as empty; a text with no tokens is scored from the thresholds alone and is never kept. Ratings with
no grade or no matching document are ignored, and a document with multiple ratings takes the lowest grade. With no
ratings, all grades are equally likely. Duplicate documents get the same grade, and each is a training example if its ID
is rated. The probability cutoff is inclusive. Time and memory are linear in text length, and empty input gives no rows.
"""

from __future__ import annotations

import operator
import re
from collections import Counter
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, broadcast, col, lit, size, struct

from millrace.llm.batches import map_values
from millrace.llm.lbfgs import minimize
from millrace.llm.sampling import hash_sample
from millrace.llm.text import sanitize_text
from millrace.sources.scratch import materialize

_TOKEN_PATTERN = re.compile(r"\w+|[^\w\s]+")
_STEM_LENGTH = 4
# Lower bound on a bucket's inverse document frequency, so even the most common words can get a non-zero weight.
_MIN_RARITY = 0.05
_ENTRY_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class OrdinalModel:
    """Feature weights shared by all grades, and ascending thresholds for grades 1, 2 and so on."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tail_probabilities(self, text: str) -> list[float]:
        """Return P(grade >= k) for each k from 1 to the top grade."""
        buckets, values = hashed_features(text, len(self.weights))
        return _sigmoid(self.weights[buckets] @ values - self.thresholds).tolist()


def grade_documents(
    documents_df: DataFrame,
    model: OrdinalModel,
    min_grade: int | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add or replace the `expected_grade`, `tail_probability` and `kept` columns.

    `tail_probability` is P(grade >= `min_grade`), where `min_grade` defaults to the top grade.
    """
    top_grade = len(model.thresholds)
    if min_grade is not None and not 1 <= min_grade <= top_grade:
        raise ValueError(f"min_grade must be from 1 to {top_grade}")
    tail_probs = map_values(
        sanitize_text("text"), model.tail_probabilities, "array<double>"
    )
    min_grade_prob = tail_probs[(min_grade or top_grade) - 1]
    return documents_df.withColumns(
        {
            "expected_grade": aggregate(
                tail_probs, lit(0.0), lambda acc, prob: acc + prob
            ),
            "tail_probability": min_grade_prob,
            "kept": (min_grade_prob >= min_probability)
            & sanitize_text("text").rlike(r"\S"),
        }
    )


def filter_by_predicted_grade(
    documents_df: DataFrame,
    model: OrdinalModel,
    min_grade: int | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that `grade_documents` marks as `kept`, preserving the input schema."""
    nested_df = documents_df.select("text", struct("*").alias("row"))
    return (
        grade_documents(nested_df, model, min_grade, min_probability)
        .where("kept")
        .select("row.*")
    )


def fit_ordinal_model(
    documents_df: DataFrame,
    ratings_df: DataFrame,
    top_grade: int,
    max_documents: int = 20_000,
    max_entries: int = 5_000_000,
    dimension: int = 1 << 20,
    penalty: float = 0.003,
) -> OrdinalModel:
    """Fit a model on documents (`doc_id`, `text`) and ratings (`doc_id`, `grade`) with grades from 0 to `top_grade`.

    Rated documents are sampled in ID hash order, up to `max_documents` documents and `max_entries` non-zero features
    in total. The sample is therefore independent of partitioning, and its size is bounded regardless of corpus size.
    """
    valid_ratings_df = ratings_df.where(col("grade").between(0, top_grade))
    labels_df = valid_ratings_df.groupBy("doc_id").agg(
        F.min("grade").cast("short").alias("grade")
    )
    features = map_values(
        sanitize_text("text"),
        partial(hashed_features, dimension=dimension),
        "buckets array<int>, values array<float>",
    )
    examples_df = materialize(
        documents_df.select("doc_id", "text")
        .join(broadcast(hash_sample(labels_df, "doc_id", max_documents)), "doc_id")
        .select("draw", "grade", features.alias("features"))
        .select("draw", "grade", "features.*")
    )
    return _fit_sparse(
        *_build_sparse_matrix(examples_df, max_entries), top_grade, dimension, penalty
    )


def hashed_features(text: str, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of a text's words and punctuation runs, and the square roots of their term frequencies.

    Longer words are also counted under their stem, so rare inflections share a weight. A synthetic token counts
    consecutive repeated tokens, which a bag of words cannot otherwise capture.
    """
    tokens = _TOKEN_PATTERN.findall(text)
    counts = Counter(tokens)
    counts.update(
        [token[:_STEM_LENGTH] for token in tokens if len(token) > _STEM_LENGTH]
    )
    if n_repeats := sum(map(operator.eq, tokens, tokens[1:])):
        counts["same again"] = n_repeats
    buckets = (
        np.fromiter(map(crc32, map(str.encode, counts)), np.uint32, len(counts))
        % dimension
    )
    term_freqs = np.fromiter(counts.values(), np.float32, len(counts)) / max(
        1, len(tokens)
    )
    return buckets.astype(np.int32), np.sqrt(term_freqs)


def _build_sparse_matrix(
    examples_df: DataFrame, max_entries: int
) -> tuple[np.ndarray, ...]:
    """Collect examples in `draw` order, up to `max_entries`, as grades and COO (row, bucket, value) arrays."""
    entry_counts = sorted(
        examples_df.groupBy("draw").agg(F.sum(size("buckets") + 1)).collect()
    )
    running_totals = accumulate(count for _, count in entry_counts)
    cutoff = next(
        (
            draw
            for (draw, _), total in zip(entry_counts, running_totals, strict=True)
            if total > max_entries
        ),
        None,
    )
    table = (
        examples_df if cutoff is None else examples_df.where(col("draw") < cutoff)
    ).toArrow()
    order = np.argsort(table["draw"].to_numpy(), kind="stable")
    buckets, values = (table[name].to_numpy()[order] for name in ("buckets", "values"))
    return (
        table["grade"].to_numpy()[order],
        np.repeat(np.arange(len(order), dtype=np.int32), list(map(len, buckets))),
        np.concatenate([np.empty(0, np.int32), *buckets]),
        np.concatenate([np.empty(0, np.float32), *values]),
    )


def _fit_sparse(
    grades: np.ndarray,
    rows: np.ndarray,
    buckets: np.ndarray,
    values: np.ndarray,
    top_grade: int,
    dimension: int,
    penalty: float,
) -> OrdinalModel:
    """Fit by penalised maximum likelihood on a sparse matrix in COO (row, bucket, value) format.

    Rare, relevant buckets are penalised least. A second fit also penalises buckets that got small weights in the
    first, as in adaptive ridge regression, so that noise weights do not outweigh the few informative words.
    """
    counts = _counts(buckets, dimension)
    selected_buckets, relevance = _select_relevant_buckets(
        grades, rows, buckets, counts, top_grade
    )
    scales = relevance * np.maximum(
        np.log((len(grades) + 1) / (counts[selected_buckets] + 1)), _MIN_RARITY
    )
    bucket_to_column = np.full(dimension, -1, np.int32)
    bucket_to_column[selected_buckets] = np.arange(len(selected_buckets))
    is_selected = (bucket_to_column >= 0)[buckets]
    fit = partial(
        _fit_scaled,
        grades,
        rows[is_selected],
        bucket_to_column[buckets[is_selected]],
        values[is_selected],
        top_grade,
        penalty,
    )

    selected_weights, thresholds = fit(scales)
    if selected_weights.any():
        importance = np.abs(selected_weights) / np.abs(selected_weights).max()
        selected_weights, thresholds = fit(np.sqrt(scales * scales.max() * importance))
    weights = np.zeros(dimension, np.float32)
    weights[selected_buckets] = selected_weights
    return OrdinalModel(weights, thresholds)


def _fit_scaled(
    grades: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    top_grade: int,
    penalty: float,
    scales: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds with an L2 penalty on each weight divided by its column's scale."""
    # Add one featureless example per grade to keep the thresholds finite when a grade is missing.
    grades = np.append(grades, np.arange(top_grade + 1))

    def unpack_thresholds(params: np.ndarray) -> np.ndarray:
        return params[0] + np.append(0, np.cumsum(np.exp(params[1:top_grade])))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[top_grade:]
        scores = _sparse_matvec(rows, columns, values, scales * weights, len(grades))
        loss, score_grad, threshold_grad = cumulative_link_loss(
            scores, unpack_thresholds(params), grades
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, np.exp(params[1:top_grade])
        )
        weight_grad = (
            scales * _sparse_matvec(columns, rows, values, score_grad, len(scales))
            + penalty * weights
        )
        return loss + penalty * (weights @ weights) / 2, np.append(
            gap_grad, weight_grad
        )

    fitted_params = minimize(objective, np.zeros(top_grade + len(scales)))
    return scales * fitted_params[top_grade:], unpack_thresholds(fitted_params)


def cumulative_link_loss(
    scores: np.ndarray, thresholds: np.ndarray, grades: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of the grades and its gradients with respect to the scores and thresholds.

    The probability of a grade, sigmoid(a) - sigmoid(b), is computed as sigmoid(a) sigmoid(-b) (1 - exp(b - a)), which
    is numerically stable far into the tails.
    """
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower_margin = scores - edges[grades]
    upper_margin = edges[grades + 1] - scores
    width = np.diff(edges)[grades]
    width_factor = -np.expm1(-width)
    loss = (
        np.logaddexp(0, -lower_margin)
        + np.logaddexp(0, -upper_margin)
        - np.log(width_factor)
    )
    lower_grad = _sigmoid(-lower_margin) + (1 - width_factor) / width_factor
    upper_grad = -_sigmoid(-upper_margin) - (1 - width_factor) / width_factor
    edge_grad = np.bincount(grades, lower_grad, len(edges)) + np.bincount(
        grades + 1, upper_grad, len(edges)
    )
    return loss.sum(), -lower_grad - upper_grad, edge_grad[1:-1]


def _select_relevant_buckets(
    grades: np.ndarray,
    rows: np.ndarray,
    buckets: np.ndarray,
    counts: np.ndarray,
    top_grade: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets associated with the grade, and a 0-1 relevance score for each (higher is penalised less).

    Grades often depend on a few words in a long text, which the many uninformative words would outweigh under a
    uniform penalty. Relevance is based on the likelihood-ratio statistic minus an allowance for chance.
    """
    nonempty_buckets = np.flatnonzero(counts)
    statistic = np.zeros(len(nonempty_buckets))
    for grade in np.unique(grades):
        observed = _counts(buckets[(grades == grade)[rows]], len(counts))[
            nonempty_buckets
        ]
        statistic += (
            2
            * observed
            * np.log(
                np.maximum(observed, 1)
                / (counts[nonempty_buckets] * np.mean(grades == grade))
            )
        )
    excess = statistic - top_grade * max(3, np.log1p(len(grades)) / 2)
    relevant_buckets = nonempty_buckets[excess > 0]
    excess = excess[excess > 0]
    return relevant_buckets, excess / (excess + 1 + len(grades) / 100)


def _sparse_matvec(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    vector: np.ndarray,
    n_rows: int,
) -> np.ndarray:
    """Multiply a sparse COO matrix by a dense vector."""
    product = np.zeros(n_rows)
    for batch in _parts(len(values)):
        np.add.at(product, rows[batch], vector.take(columns[batch]) * values[batch])
    return product


def _counts(buckets: np.ndarray, dimension: int) -> np.ndarray:
    counts = np.zeros(dimension, np.int32)
    for batch in _parts(len(buckets)):
        np.add.at(counts, buckets[batch], np.int32(1))
    return counts


def _parts(n_entries: int) -> list[slice]:
    """Return batch slices. NumPy upcasts index arrays, so a single batch would take twice the sample's memory."""
    return [
        slice(start, start + _ENTRY_BATCH_SIZE)
        for start in range(0, n_entries, _ENTRY_BATCH_SIZE)
    ]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
