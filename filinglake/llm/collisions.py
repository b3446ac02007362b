"""Query-aware LSH using collision counting over sorted random projections (Huang et al., 2015).

For two unit vectors at distance d, the difference of their Gaussian projections is normal with standard deviation d. The
number of projections on which one falls in a window around the other is therefore binomial regardless of the data, and
the minimum collision count follows from the target recall at the similarity threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

# Half-width of the collision window, in standard deviations for a pair at the similarity threshold.
WINDOW_DEVIATIONS = 1.6

_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class CollisionLSH:
    """Finds pairs at cosine similarity ``threshold`` with at least the given ``recall``, and closer pairs more often.

    The false negative budget is split evenly between collision counting and the LSH bucketing that precedes it.
    """

    threshold: float = 0.95
    recall: float = 0.998
    projections: int = 40
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")
        if self.needed < 1:
            raise ValueError(
                f"{self.projections} projections are too few for a recall of {self.recall}"
            )

    @property
    def window(self) -> float:
        return WINDOW_DEVIATIONS * math.sqrt(2 - 2 * self.threshold)

    @property
    def needed(self) -> int:
        """The required collision count: the highest that still meets the target recall for a pair at the threshold."""
        p = math.erf(WINDOW_DEVIATIONS / math.sqrt(2))
        n = self.projections
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= (1 - self.recall) / 2 for cdf in accumulate(pmf))

    def cuttings(self, num_planes: int) -> int:
        """Return the number of random hyperplane hash tables needed for a pair at the threshold to share a bucket."""
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** num_planes
        return (
            math.ceil(math.log((1 - self.recall) / 2) / math.log1p(-collision_prob))
            if num_planes
            else 1
        )

    def cells(self, vectors: np.ndarray, num_planes: int) -> np.ndarray:
        """Return each unit vector's bucket id in every hash table. Bucket ids are unique across tables."""
        num_tables = self.cuttings(num_planes)
        bits = (
            self._project(vectors, num_tables * num_planes, stream=1).reshape(
                len(vectors), num_tables, num_planes
            )
            > 0
        )
        return bits @ (1 << np.arange(num_planes)) + (
            np.arange(num_tables) << num_planes
        )

    def passing(
        self, queries: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query index, row index) pairs whose unit vectors reach the required collision count.

        The rows in a window form a bitset, the XOR of two prefixes of the sorted projection. Counts are bit-sliced,
        with one bitset per binary digit, so each operation updates 64 pairs.
        """
        num_words = len(rows) // 64 + 1
        positions = np.arange(len(rows))
        # Counters start at a power of two minus the required count, so reaching it overflows into ``passed``.
        bit_planes = np.zeros(
            (self.needed.bit_length(), len(queries), num_words), np.uint64
        )
        bit_planes[
            [bool(-self.needed >> bit & 1) for bit in range(len(bit_planes))]
        ] = ~np.uint64(0)
        passed = np.zeros_like(bit_planes[0])
        batches = [
            slice(start, start + _QUERY_BATCH_SIZE)
            for start in range(0, len(queries), _QUERY_BATCH_SIZE)
        ]
        for centres, values in zip(
            *(
                self._project(vectors, self.projections, stream=0).T
                for vectors in (queries, rows)
            )
        ):
            order = np.argsort(values)
            prefixes = np.zeros((len(rows) + 1, num_words), np.uint64)
            prefixes[positions + 1, order // 64] = np.uint64(1) << (order % 64).astype(
                np.uint64
            )
            np.bitwise_or.accumulate(prefixes, out=prefixes)
            starts, ends = np.searchsorted(
                values[order], [centres - self.window, centres + self.window]
            )
            for batch in batches:
                carry = prefixes[starts[batch]] ^ prefixes[ends[batch]]
                for bit_plane in bit_planes[:, batch]:
                    bit_plane ^= carry
                    carry &= ~bit_plane
                passed[batch] |= carry

        for batch in batches:
            query_idx, word_idx = np.nonzero(passed[batch])
            bits = np.flatnonzero(
                np.unpackbits(
                    passed[batch][query_idx, word_idx].view(np.uint8), bitorder="little"
                )
            )
            yield batch.start + query_idx[bits // 64], 64 * word_idx[
                bits // 64
            ] + bits % 64

    def _project(self, vectors: np.ndarray, count: int, stream: int) -> np.ndarray:
        """Project onto random directions, drawn one dimension at a time so that trailing zeros have no effect."""
        return vectors @ np.random.default_rng([self.seed, stream]).standard_normal(
            (vectors.shape[1], count)
        )
