"""Exact inner-product threshold join on one shard of integer vectors, based on L2AP (Anastasiu and Karypis, 2014).

A row's trailing dimensions contribute at most their norm times the query norm to a score. If that bound is below the
threshold, they cannot produce a match on their own and are omitted from the inverted index. Queries accumulate partial
scores over the posting lists, pairs that the residual norms cannot bring into range are pruned, and exact scores are
computed only for the remaining candidates.
"""

from collections.abc import Iterator

import numpy as np

from filinglake.llm.vectors import compute_pair_dot_products, pad_or_truncate

# Adjacent dimensions share a posting list so that it can be scanned with a single matrix multiplication.
DIMENSIONS_PER_LIST = 16

_MAX_SCORES_PER_BATCH = 2**19
# Safety margin that exceeds any rounding error in a bound, as a fraction of the maximum possible score.
_SCORE_TOLERANCE = 1e-5


class ThresholdJoin:
    """Joins each query to the rows that score between its minimum and maximum score, inclusive."""

    def __init__(
        self,
        rows: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
    ):
        # Sort dimensions by descending sum of squares so that the suffix norms decrease fastest.
        dim_order = np.argsort(-np.square(rows, dtype=float).sum(axis=0), kind="stable")
        rows = rows[:, dim_order]
        queries = pad_or_truncate(queries, len(dim_order))[:, dim_order]
        row_norms = _suffix_norms(rows)
        query_norms = _suffix_norms(queries)
        score_limits = row_norms[:, 0].max() * query_norms[:, 0]
        exact_dtype = _select_exact_dtype(
            max(score_limits.max(), row_norms.max(), query_norms.max())
        )

        # All queries share the index, so build it for the least restrictive one.
        min_norm = (min_scores / np.maximum(query_norms[:, 0], 1)).min() * (
            1 - _SCORE_TOLERANCE
        )
        self.cuts = np.count_nonzero(row_norms[:, :-1] >= max(min_norm, 1), axis=1)
        indexed = np.where(
            np.arange(len(dim_order)) < self.cuts[:, None], rows, 0
        ).astype(exact_dtype)
        self._lists = []
        for start in range(0, self.cuts.max(), DIMENSIONS_PER_LIST):
            dimensions = slice(start, start + DIMENSIONS_PER_LIST)
            postings = np.flatnonzero(indexed[:, dimensions].any(axis=1))
            postings = postings if len(postings) < len(rows) else slice(None)
            self._lists.append(
                (
                    dimensions,
                    postings,
                    np.ascontiguousarray(indexed[postings, dimensions]),
                )
            )

        self._omitted = np.ascontiguousarray(
            (rows.astype(exact_dtype) - indexed)[:, self.cuts.min() :]
        )
        self._omitted_norms = row_norms[np.arange(len(rows)), self.cuts, None].astype(
            np.float32
        )
        self._queries = np.ascontiguousarray(queries, exact_dtype)
        self._query_norms = query_norms.T.astype(np.float32)
        self._floors = min_scores
        self._ceilings = max_scores
        low, high = (
            np.clip(bound, -score_limits - 1, score_limits + 1)
            for bound in (min_scores, max_scores)
        )
        self._middles = ((low + high) / 2).astype(np.float32)
        self._radii = ((high - low) / 2 + _SCORE_TOLERANCE * score_limits).astype(
            np.float32
        )

    def matches(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, row indices, exact scores). A query's matches never span batches."""
        query_suffixes = np.ascontiguousarray(self._queries[:, self.cuts.min() :])
        for query_idx, row_idx, partial_scores in self.candidates():
            scores = (
                partial_scores
                + compute_pair_dot_products(
                    query_suffixes, self._omitted, query_idx, row_idx
                )
            ).astype(np.int64)
            in_range = (self._floors[query_idx] <= scores) & (
                scores <= self._ceilings[query_idx]
            )
            yield query_idx[in_range], row_idx[in_range], scores[in_range]

    def candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of the pairs that remain after pruning, with their scores over the indexed dimensions."""
        batch_size = max(16, _MAX_SCORES_PER_BATCH // len(self.cuts))
        for start in range(0, len(self._queries), batch_size):
            batch = slice(start, start + batch_size)
            partial_scores = np.zeros(
                (len(self.cuts), len(self._queries[batch])), self._queries.dtype
            )
            for dimensions, postings, values in self._lists:
                partial_scores[postings] += values @ self._queries[batch, dimensions].T
            residual_bounds = (
                self._omitted_norms * self._query_norms[:, batch][self.cuts]
            )
            row_idx, query_idx = np.nonzero(
                np.abs(partial_scores - self._middles[batch]) - residual_bounds
                <= self._radii[batch]
            )
            yield start + query_idx, row_idx, partial_scores[row_idx, query_idx]


def _suffix_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of every suffix of each row, with a trailing column of zeros."""
    squares = np.pad(np.square(vectors, dtype=float), ((0, 0), (0, 1)))
    return np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1])


def _select_exact_dtype(max_value: float) -> type:
    """Return the fastest dtype that represents integer sums up to ``max_value`` exactly."""
    return (
        np.float32
        if max_value < 2**23
        else np.float64 if max_value < 2**52 else np.int64
    )
