"""Exact top-k search of one shard using the Best Position Algorithm (Akbarinia, Pacitti and Valduriez, 2007).

Each term has a posting list sorted by descending impact. A direct access reads the postings just after a list's best
position. Each document found there is scored by random access to all of the query's lists, which also marks its
positions in them as seen. A list's best position is the end of its contiguous prefix of seen positions. It is at least
as deep as the last position read, and often deeper, so the impacts just after the best positions sum to a tighter upper
bound on the score of any unseen document. The search stops once that bound is strictly below the k-th score: if they
are equal, an unseen document could still tie and win on document id.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Maximum postings read from a list per direct access, and maximum (document, term) lookups per batch.
_MAX_READ_LENGTH = 256
_LOOKUP_BATCH_SIZE = 1 << 20


class Ranking(NamedTuple):
    """The top `documents` and their `scores` in rank order, and the number of documents scored during the search."""

    documents: np.ndarray
    scores: np.ndarray
    n_scored: int


class ImpactLists:
    """Concatenated, impact-ordered posting lists. Term and document ids are 0-based, and each pair must be unique."""

    def __init__(
        self,
        terms: np.ndarray,
        documents: np.ndarray,
        impacts: np.ndarray,
        n_terms: int,
    ) -> None:
        terms, documents, impacts = (
            values[impacts > 0].astype(np.int64)
            for values in (terms, documents, impacts)
        )
        impact_order = np.lexsort((-impacts, terms))
        self._documents = documents[impact_order]
        self._impacts = impacts[impact_order]
        self._starts = np.searchsorted(terms[impact_order], np.arange(n_terms + 1))

        keys = terms[impact_order] << 32 | self._documents
        self._positions = np.argsort(keys)
        # A sentinel key larger than all others keeps binary search results in bounds.
        self._keys = np.append(keys[self._positions], np.iinfo(np.int64).max)

    def top(self, terms: np.ndarray, k: int) -> Ranking:
        """Return the k documents with the highest positive impact sums over distinct terms. Lower ids win ties."""
        is_seen = np.zeros(len(self._documents) + 1, bool)
        cursors = self._starts[terms]
        top_k = Ranking(np.empty(0, np.int64), np.empty(0, np.int64), 0)
        depth = 1
        while True:
            is_active = cursors < self._starts[terms + 1]
            terms, cursors = terms[is_active], cursors[is_active]
            threshold = self._impacts[cursors].sum()
            if not threshold or (
                len(top_k.scores) == k and threshold < top_k.scores[-1]
            ):
                return top_k

            positions = self._ahead(terms, cursors, depth)
            candidates = np.unique(
                self._documents[positions[(positions >= 0) & ~is_seen[positions]]]
            )
            batches = np.array_split(
                candidates, len(candidates) * len(terms) // _LOOKUP_BATCH_SIZE + 1
            )
            scores = np.concatenate(
                [
                    top_k.scores,
                    *(self._score(batch, terms, is_seen) for batch in batches),
                ]
            )
            documents = np.append(top_k.documents, candidates)
            top_indices = np.lexsort((documents, -scores))[:k]
            top_k = Ranking(
                documents[top_indices],
                scores[top_indices],
                top_k.n_scored + len(candidates),
            )

            depth = min(depth + depth // 2 + 1, _MAX_READ_LENGTH)
            cursors = self._first_unseen(terms, cursors, is_seen, depth)

    def _ahead(self, terms: np.ndarray, cursors: np.ndarray, depth: int) -> np.ndarray:
        """Return one row of `depth` consecutive positions per posting list, padded with -1 past the end of the list."""
        positions = cursors[:, None] + np.arange(depth)
        return np.where(positions < self._starts[terms + 1, None], positions, -1)

    def _score(
        self, documents: np.ndarray, terms: np.ndarray, is_seen: np.ndarray
    ) -> np.ndarray:
        """Sum each document's impacts by random access, marking the matched positions in `is_seen`."""
        lookup_keys = terms[:, None] << 32 | documents
        key_indices = np.searchsorted(self._keys, lookup_keys)
        is_match = self._keys[key_indices] == lookup_keys
        positions = self._positions[key_indices[is_match]]
        is_seen[positions] = True
        impacts = np.zeros_like(lookup_keys)
        impacts[is_match] = self._impacts[positions]
        return impacts.sum(axis=0)

    def _first_unseen(
        self, terms: np.ndarray, cursors: np.ndarray, is_seen: np.ndarray, stride: int
    ) -> np.ndarray:
        """Advance each list's cursor to its first unseen position, also skipping positions seen via other lists."""
        cursors = cursors.copy()
        active = np.arange(len(terms))
        while len(active):
            seen = is_seen[self._ahead(terms[active], cursors[active], stride)]
            run_lengths = np.logical_and.accumulate(seen, axis=1).sum(axis=1)
            cursors[active] += run_lengths
            active = active[run_lengths == stride]
        return cursors
