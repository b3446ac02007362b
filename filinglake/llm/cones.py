"""Cones around pivot directions, used to assign vectors to shards and to prune shards at query time.

By the triangle inequality, the angle from a query to any vector in a cone is at least its angle to the pivot minus the
cone's half-angle. Together with the cone's norm range, this gives an upper bound on its inner products. A cone whose
bound is below the k-th best score in the sample cannot contain any of the k nearest neighbours.
"""

from dataclasses import dataclass

import numpy as np

from filinglake.llm.arrays import concat_ranges
from filinglake.llm.vectors import pad_or_truncate

# Exceeds the rounding error of an angle, which near zero is the square root of the rounding error of its cosine.
_TOLERANCE = 1e-6


def normalize_vectors(vectors: np.ndarray, dim: int) -> np.ndarray:
    """L2-normalize the vectors, then pad or truncate them to ``dim``. Zero vectors stay zero."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return pad_or_truncate(vectors / np.where(norms > 0, norms, 1), dim)


def fit_pivots(
    sample: np.ndarray, max_pivots: int, num_iterations: int = 3
) -> np.ndarray:
    """Fit up to ``max_pivots`` distinct unit vectors using spherical k-means with farthest-first initialization."""
    points = normalize_vectors(sample, sample.shape[1])
    pivot_idx = []
    max_similarity = np.full(len(points), -np.inf)
    while (
        len(pivot_idx) < max_pivots and max_similarity.min(initial=1) < 1 - _TOLERANCE
    ):
        pivot_idx.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, points @ points[pivot_idx[-1]])
    pivots = points[pivot_idx] if pivot_idx else np.ones((1, 1))
    for _ in range(num_iterations):
        sums = pivots.copy()
        np.add.at(sums, nearest_pivots(points, pivots)[0], points)
        pivots = normalize_vectors(sums, sums.shape[1])
    return pivots


def nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest pivot and the angle to that pivot."""
    points = normalize_vectors(vectors, pivots.shape[1])
    batches = np.array_split(points, len(points) // 1024 + 1)
    pivot_idx = np.concatenate([(batch @ pivots.T).argmax(axis=1) for batch in batches])
    return pivot_idx, _angle((points * pivots[pivot_idx]).sum(axis=1))


@dataclass(frozen=True)
class ConeIndex:
    """A sample of the indexed rows, plus the pivot, half-angle, norm range and shard range of each non-empty cone."""

    sample_ids: np.ndarray
    sample: np.ndarray
    pivots: np.ndarray
    angle: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray
    first_shard: np.ndarray
    last_shard: np.ndarray

    def shards_in_reach(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> list[np.ndarray]:
        """Return the shards that may contain each query's k nearest neighbours, excluding rows with its own id."""
        queries = normalize_vectors(queries, self.sample.shape[1])
        sample_scores = np.where(
            query_ids[:, None] == self.sample_ids, -np.inf, queries @ self.sample.T
        )
        kth_score = (
            np.partition(sample_scores, -k)[:, [-k]]
            if len(self.sample) >= k
            else -np.inf
        )
        max_cosines = (
            np.cos(np.maximum(_angle(queries @ self.pivots.T) - self.angle, 0))
            + _TOLERANCE
        )
        is_pruned = (
            np.maximum(max_cosines * self.shortest, max_cosines * self.longest)
            < kth_score
        )
        shard_counts = self.last_shard - self.first_shard + 1
        return [
            np.unique(concat_ranges(self.first_shard[mask], shard_counts[mask]))
            for mask in ~is_pruned
        ]


def _angle(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))
