"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) that scores lines in batches.

A labelling segments each line into bounded-length entities and single non-entity tokens. Its score is the sum of the
entity scores and the transition scores between adjacent entities. An entity's score has two components: token-level
weights for the tokens in and around it, and span-level weights for features of the whole span.

Every span is a candidate, but span features are only computed for a few. Training constrains span and transition
weights to be non-positive, so the token-level score is an upper bound. A span with a non-positive bound is not needed
in the best labelling, since leaving its tokens unlabelled scores at least as well. Decoding prunes only those spans,
so it remains exact.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter
from random import Random
from typing import NamedTuple, Protocol

import numpy as np
import pandas as pd

# The side a role is anchored to: an entity's first token, each of its tokens, or its last token.
OPENING, INSIDE, CLOSING = range(3)

# Span features penalise a label until seen in its entities, so that unfamiliar shapes are not tagged as entities.
_INITIAL_SPAN_WEIGHT = -4.0
# Every Nth training step replaces the span score with this constant, so the token-level bound is tight on its own.
_STEPS_PER_BLIND_ONE, _BLIND_SPAN_SCORE = 4, -4.0
# A span has far more token features than span features, so token features use a lower learning rate.
_TOKEN_RATE, _SPAN_RATE = 0.12, 1.0
# False negatives cost more than false positives, so training requires gold entities to win by this margin.
_MARGIN = 1.0
_LOG_ZERO = -1e4
# Minimum number of training lattices a feature must occur in to get its own weights.
_MIN_LATTICES = 5


class Lattice(Protocol):
    """A batch of tokenised lines. Identical tokens share a type. Features are hashes, with one column per template."""

    # For each role, its side and the token type that fills the role at each position.
    roles: Sequence[tuple[int, np.ndarray]]
    type_features: np.ndarray
    # Mask of line-break tokens. They are never part of an entity, and a training lattice starts and ends with one.
    is_break: np.ndarray

    def span_features(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray: ...


class Segment(NamedTuple):
    """A labelled entity span with inclusive first and last token indices."""

    first: int
    last: int
    label: int


Example = Callable[[], tuple[Lattice, Sequence[Segment]]]
"""Factory for a lattice and its gold entities. Called on each use, so only one lattice is in memory at a time."""


@dataclass(frozen=True)
class Weights:
    """A weight table: one row of `values` per known feature, followed by one out-of-vocabulary row per template."""

    known: pd.Index
    values: np.ndarray

    @classmethod
    def uniform(
        cls, features: Iterable[np.ndarray], shape: Sequence[int], value: float
    ) -> Weights:
        seen = array("Q")
        for n_tables, table in enumerate(features, 1):
            seen.frombytes(pd.unique(table.ravel()).tobytes())
        # Most features occur only once, so find the frequent ones with an in-place sort instead of counting them all.
        hashes = np.frombuffer(seen, np.uint64)
        offset = min(_MIN_LATTICES, n_tables) - 1
        hashes.sort()
        vocabulary = pd.Index(
            np.unique(
                hashes[offset:][hashes[offset:] == hashes[: len(hashes) - offset]]
            )
        )
        return cls(
            vocabulary,
            np.full((len(vocabulary) + table.shape[1], *shape), value, np.float32),
        )

    def rows(self, features: np.ndarray) -> np.ndarray:
        rows = self.known.get_indexer(features.ravel()).reshape(features.shape)
        return np.where(
            rows < 0, len(self.known) + np.arange(rows.shape[1]), rows
        ).astype(np.int32)

    def summed(self, rows: np.ndarray) -> np.ndarray:
        total = self.values.take(rows[:, 0], axis=0)
        for template_rows in rows.T[1:]:
            total += self.values.take(template_rows, axis=0)
        return total


@dataclass(frozen=True)
class SemiCrf:
    """Token weights by (role, label), span weights by label, and `transitions[prev, next]` for adjacent entities."""

    tokens: Weights
    spans: Weights
    transitions: np.ndarray
    max_tokens: int

    def gaining_segments(self, lattice: Lattice) -> dict[Segment, float]:
        """Return all segments with a positive score, mapped to that score."""
        opening, inside, closing = token_scores = self.token_scores(lattice)
        # After n iterations, `best_suffix` holds the best score of a suffix of up to n + 1 tokens from each position.
        best_suffix = inside + closing
        for _ in range(self.max_tokens - 1):
            np.add(
                inside[:-1],
                np.maximum(closing[:-1], best_suffix[1:]),
                out=best_suffix[:-1],
            )
        candidate_starts = np.unique(
            np.flatnonzero(opening + best_suffix > 0) // len(self.transitions)
        )

        scores = self.token_parts(token_scores, candidate_starts)
        rows, offsets = np.nonzero(scores.max(axis=2) > 0)
        starts = candidate_starts[rows]
        ends = candidate_starts[rows] + offsets
        scores = scores[rows, offsets] + self.spans.summed(
            self.spans.rows(lattice.span_features(starts, ends))
        )
        spans, labels = np.nonzero(scores > 0)
        segments = map(
            Segment, starts[spans].tolist(), ends[spans].tolist(), labels.tolist()
        )
        return dict(zip(segments, scores[spans, labels].tolist(), strict=True))

    def best_labelling(self, segments: dict[Segment, float]) -> list[Segment]:
        """Return the best labelling's entities in order, using Viterbi decoding over boundaries and labels jointly."""
        # A path is (score, linked list of entities). `best_paths[n]` is the best path ending at or before `ends[n]`.
        ends = [-2]
        best_paths = [(0.0, None)]
        paths_by_end = defaultdict(dict)
        transitions = self.transitions.tolist()
        for segment in sorted(segments, key=itemgetter(1)):
            start, end, label = segment
            non_adjacent = best_paths[bisect_left(ends, start - 1) - 1]
            adjacent = [
                (score + transitions[prev][label], tail)
                for prev, (score, tail) in paths_by_end[start - 1].items()
            ]
            score, tail = max([non_adjacent, *adjacent], key=itemgetter(0))
            path = score + segments[segment], (segment, tail)
            paths_by_end[end][label] = max(
                paths_by_end[end].get(label, path), path, key=itemgetter(0)
            )
            ends.append(end)
            best_paths.append(max(best_paths[-1], path, key=itemgetter(0)))

        entities, tail = [], best_paths[-1][1]
        while tail:
            entity, tail = tail
            entities.append(entity)
        return entities[::-1]

    def token_scores(self, lattice: Lattice) -> np.ndarray:
        """Return token scores indexed by (side, token, label), plus a final padding token that no entity can include."""
        by_type = self.tokens.summed(self.tokens.rows(lattice.type_features))
        by_role = np.ascontiguousarray(by_type.transpose(1, 0, 2))
        scores = np.zeros(
            (3, len(lattice.is_break) + 1, len(self.transitions)), np.float32
        )
        for (side, types), weights in zip(lattice.roles, by_role, strict=True):
            scores[side, :-1] += weights.take(types, axis=0)
        scores[INSIDE, np.append(lattice.is_break, True)] = _LOG_ZERO
        return scores

    def token_parts(self, token_scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the token-level component of each segment's score, indexed by (start, length - 1, label)."""
        opening, inside, closing = token_scores
        ends = np.minimum(starts[:, None] + np.arange(self.max_tokens), len(inside) - 1)
        return (
            opening[starts, None]
            + inside.take(ends, axis=0).cumsum(axis=1)
            + closing.take(ends, axis=0)
        )


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, is_break: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute segment marginals and expected transition counts by forward-backward, vectorised across lines.

    `scores` and the marginals are indexed by (start, length - 1, label).
    """
    n_tokens, max_tokens, n_labels = scores.shape
    tokens = np.arange(n_tokens)
    offsets = np.arange(max_tokens)
    padded_transitions = np.pad(transitions, (0, 1))
    line_starts = np.maximum.accumulate(np.where(np.roll(is_break, 1), tokens, 0))
    positions = np.where(is_break, -1, tokens - line_starts)
    steps = [
        np.flatnonzero(positions == position) for position in range(positions.max() + 1)
    ]

    # Forward (alpha) and backward (beta) log sums at the boundary before each token, indexed by the label that starts
    # or ends there. The last label is the outside (non-entity) label.
    alpha_start, beta_end = np.zeros(
        (2, n_tokens + max_tokens, n_labels + 1), scores.dtype
    )
    alpha_end, beta_start = np.zeros((2, *alpha_start.shape), scores.dtype)
    alpha_end[:, :-1] = beta_start[:, :-1] = _LOG_ZERO
    for idx in steps:
        starts = np.maximum(idx[:, None] - offsets, 0)
        alpha_end[idx + 1, :-1] = _logsumexp(
            alpha_start[starts, :-1] + scores[starts, offsets]
        )
        alpha_end[idx + 1, -1] = alpha_start[idx, -1]
        alpha_start[idx + 1] = _logsumexp(
            alpha_end[idx + 1, :, None] + padded_transitions
        )
    for idx in reversed(steps):
        beta_start[idx, :-1] = _logsumexp(
            scores[idx] + beta_end[idx[:, None] + offsets + 1, :-1]
        )
        beta_start[idx, -1] = beta_end[idx + 1, -1]
        beta_end[idx] = _logsumexp(beta_start[idx, :, None] + padded_transitions.T)

    log_z = beta_end[line_starts, -1, None, None]
    marginals = np.exp(
        alpha_start[tokens, None, :-1]
        + scores
        + beta_end[tokens[:, None] + offsets + 1, :-1]
        - log_z
    )
    return marginals, np.exp(
        alpha_end[tokens, :-1, None]
        + transitions
        + beta_start[tokens, None, :-1]
        - log_z
    ).sum(axis=0)


def fit_semi_crf(
    examples: Sequence[Example], n_labels: int, max_tokens: int, epochs: int = 2
) -> SemiCrf:
    """Maximise the conditional likelihood of the gold entities with AdaGrad, taking one step per example."""

    def iter_lattices() -> Iterator[Lattice]:
        return (example()[0] for example in examples)

    sides = [side for side, _ in next(iter_lattices()).roles]
    span_features = (
        lattice.span_features(*_enumerate_spans(lattice.is_break, max_tokens))
        for lattice in iter_lattices()
    )
    model = SemiCrf(
        Weights.uniform(
            (lattice.type_features for lattice in iter_lattices()),
            (len(sides), n_labels),
            0,
        ),
        Weights.uniform(span_features, (n_labels,), _INITIAL_SPAN_WEIGHT),
        np.zeros((n_labels, n_labels), np.float32),
        max_tokens,
    )
    # Cap inside-token weights at zero; otherwise a long run of one symbol would accumulate enough score to be an entity.
    max_token_weights = np.array([[0 if side == INSIDE else np.inf] for side in sides])
    token_optimizer = _AdaGrad(model.tokens.values, _TOKEN_RATE, max_token_weights)
    span_optimizer = _AdaGrad(model.spans.values, _SPAN_RATE, 0)
    transition_optimizer = _AdaGrad(model.transitions, _SPAN_RATE, 0)
    shuffled = (
        example()
        for epoch in range(epochs)
        for example in Random(epoch).sample(examples, len(examples))
    )
    for step, (lattice, entities) in enumerate(shuffled):
        starts, ends = _enumerate_spans(lattice.is_break, max_tokens)
        is_token_only = step % _STEPS_PER_BLIND_ONE == 0
        span_rows = (
            None
            if is_token_only
            else model.spans.rows(lattice.span_features(starts, ends))
        )
        scores = model.token_parts(
            model.token_scores(lattice), np.arange(len(lattice.is_break))
        )
        scores[starts, ends - starts] += (
            _BLIND_SPAN_SCORE if is_token_only else model.spans.summed(span_rows)
        )
        span_grads, transition_grads = _compute_gradients(
            scores, model.transitions, lattice.is_break, entities
        )
        span_grads = span_grads[starts, ends - starts]
        active = np.flatnonzero(np.abs(span_grads).sum(axis=1) > 1e-4)
        type_grads = _gradients_by_token_type(
            lattice, starts[active], ends[active], span_grads[active]
        )
        token_optimizer.step(model.tokens.rows(lattice.type_features), type_grads)
        transition_optimizer.step(np.arange(n_labels)[:, None], transition_grads)
        if not is_token_only:
            span_optimizer.step(span_rows[active], span_grads[active])
    return model


class _AdaGrad:
    """AdaGrad optimiser that updates weights in place and clips them to an upper bound."""

    def __init__(
        self, values: np.ndarray, learning_rate: float, upper_bound: np.ndarray | float
    ) -> None:
        self._values = values
        self._squares = np.full_like(values, 4)
        self._rate = learning_rate
        self._ceiling = upper_bound

    def step(self, rows: np.ndarray, grads: np.ndarray) -> None:
        """Apply one update. `rows[i]` holds the indices of the weights that receive the gradient `grads[i]`."""
        unique_rows, inverse = np.unique(rows, return_inverse=True)
        # Clip so that large early gradients do not stall learning for the most frequent features.
        gradient = np.clip(
            _sum_by_group(
                inverse.ravel(),
                np.repeat(grads, rows.shape[1], axis=0),
                len(unique_rows),
            ),
            -4,
            4,
        )
        self._squares[unique_rows] += gradient**2
        updated = self._values[unique_rows] - self._rate * gradient / np.sqrt(
            self._squares[unique_rows]
        )
        self._values[unique_rows] = np.minimum(updated, self._ceiling)


def _enumerate_spans(
    is_break: np.ndarray, max_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the inclusive start and end indices of every span of up to `max_tokens` tokens within a line."""
    lookahead = np.minimum(
        np.arange(len(is_break))[:, None] + np.arange(max_tokens), len(is_break) - 1
    )
    starts, offsets = np.nonzero(
        np.logical_and.accumulate(~is_break[lookahead], axis=1)
    )
    return starts.astype(np.int32), (starts + offsets).astype(np.int32)


def _compute_gradients(
    scores: np.ndarray,
    transitions: np.ndarray,
    is_break: np.ndarray,
    entities: Sequence[Segment],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the loss gradient for each segment and transition: its expected count minus its gold count."""
    for start, end, label in entities:
        scores[start, end - start, label] -= _MARGIN
    span_grads, transition_grads = compute_marginals(scores, transitions, is_break)
    label_by_end = {entity.last: entity.label for entity in entities}
    for start, end, label in entities:
        span_grads[start, end - start, label] -= 1
        if start - 1 in label_by_end:
            transition_grads[label_by_end[start - 1], label] -= 1
    return span_grads, transition_grads


def _gradients_by_token_type(
    lattice: Lattice, starts: np.ndarray, ends: np.ndarray, span_grads: np.ndarray
) -> np.ndarray:
    """Backpropagate span gradients to the (type, role, label) of each token in and around the spans."""
    opening, closing = (
        _sum_by_group(tokens, span_grads, len(lattice.is_break))
        for tokens in (starts, ends)
    )
    side_grads = opening, (opening - closing).cumsum(axis=0) + closing, closing
    return np.stack(
        [
            _sum_by_group(types, side_grads[side], len(lattice.type_features))
            for side, types in lattice.roles
        ],
        axis=1,
    )


def _sum_by_group(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum the rows of `values` by group."""
    width = int(np.prod(values.shape[1:]))
    flat_indices = groups[:, None] * width + np.arange(width)
    return np.bincount(flat_indices.ravel(), values.ravel(), n_groups * width).reshape(
        n_groups, *values.shape[1:]
    )


def _logsumexp(log_values: np.ndarray) -> np.ndarray:
    """Compute a numerically stable log-sum-exp along axis 1."""
    max_values = log_values.max(axis=1)
    return max_values + np.log(np.exp(log_values - max_values[:, None]).sum(axis=1))
