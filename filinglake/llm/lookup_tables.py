"""In-memory tables for vectorized key lookups within a task."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from filinglake.llm.arrays import hash_bytes, mix64

# A worker's token id cache is cleared once it exceeds this size.
CACHE_BYTES = 96 * 1024 * 1024


class PerfectHash:
    """A minimal perfect hash table that uses hash-and-displace to map n distinct 64-bit keys to exactly n slots.

    Keys are hashed into buckets. Multi-key buckets, largest first, are assigned the first seed that maps all their keys
    to free slots. Single-key buckets store their slot directly, encoded as a negative seed.
    """

    def __init__(self, keys: np.ndarray):
        keys, indices = np.unique(keys, return_index=True)
        self._size = size = max(len(keys), 1)
        self._seeds = np.zeros(size, np.int32)
        self._keys = np.zeros(size, np.uint64)
        self._places = np.full(size, -1, np.int32)

        buckets = self._slots(keys, 0)
        bucket_sizes = np.bincount(buckets)[buckets]
        occupied = np.zeros(size, bool)
        for bucket_size in range(bucket_sizes.max(initial=0), 1, -1):
            members = np.flatnonzero(bucket_sizes == bucket_size)
            pending = members[np.argsort(buckets[members])].reshape(-1, bucket_size)
            seed = 0
            while len(pending):
                seed += 1
                slots = self._slots(keys[pending], seed)
                _, inverse, slot_counts = np.unique(
                    slots, return_inverse=True, return_counts=True
                )
                collision_free = (
                    ~occupied[slots] & (slot_counts[inverse].reshape(slots.shape) == 1)
                ).all(axis=1)
                occupied[slots[collision_free]] = True
                self._seeds[buckets[pending[collision_free, 0]]] = seed
                pending = pending[~collision_free]
        singleton_buckets = buckets[bucket_sizes == 1]
        self._seeds[singleton_buckets] = ~np.flatnonzero(~occupied)[
            : len(singleton_buckets)
        ]

        slots = self.slots(keys)
        self._keys[slots], self._places[slots] = keys, indices

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot for each key. A key that is not in the table maps to another key's slot."""
        seeds = self._seeds[self._slots(keys, 0)]
        return np.where(seeds < 0, ~seeds, self._slots(keys, seeds.astype(np.uint64)))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index in the array used to build the table, or -1 if not found."""
        slots = self.slots(keys)
        return np.where(self._keys[slots] == keys, self._places[slots], -1)

    def _slots(self, keys: np.ndarray, seeds: np.ndarray | int) -> np.ndarray:
        return ((mix64(keys + (seeds << 40)) >> 32) * self._size >> 32).view(np.int64)


class Lexicon:
    """A fixed list of byte strings indexed by a minimal perfect hash. Matches are verified by comparing the bytes."""

    def __init__(self, words: pa.Array):
        self.words = words
        self._table = PerfectHash(hash_bytes(words))

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the lexicon, or -1 if not found."""
        return _verify_matches(self._table.find(hash_bytes(words)), self.words, words)


class TokenIdCache:
    """Caches token ids by word so that a worker does not re-encode repeated words."""

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], max_bytes: int = CACHE_BYTES
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._forget()

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the list of token ids for each word. ``words`` must be distinct."""
        if (
            self._words.nbytes
            + self._ids.nbytes
            + self._hashes.nbytes
            + self._places.nbytes
            > self._max_bytes
        ):
            self._forget()
        hashes = hash_bytes(words)
        order = np.argsort(hashes)
        insertion_points = np.empty(len(words), np.int64)
        insertion_points[order] = np.searchsorted(self._hashes, hashes[order])
        indices = _verify_matches(self._places[insertion_points], self._words, words)

        misses = order[indices[order] < 0]
        if len(misses):
            indices[misses] = len(self._words) + np.arange(len(misses))
            self._ids = pa.concat_arrays([self._ids, self._encode(words.take(misses))])
            self._words = pa.concat_arrays([self._words, words.take(misses)])
            self._hashes = np.insert(
                self._hashes, insertion_points[misses], hashes[misses]
            )
            self._places = np.insert(
                self._places, insertion_points[misses], indices[misses]
            )
        return self._ids.take(indices)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )
        # Hashes stay sorted and end with a max-value sentinel, which keeps binary search results in bounds.
        self._hashes, self._places = np.array([2**64 - 1], np.uint64), np.array(
            [-1], np.int32
        )


def _verify_matches(
    indices: np.ndarray, stored_words: pa.Array, words: pa.Array
) -> np.ndarray:
    is_match = pc.equal(
        stored_words.take(pa.array(indices, mask=indices < 0)), words
    ).fill_null(False)
    return np.where(is_match.to_numpy(zero_copy_only=False), indices, -1)
