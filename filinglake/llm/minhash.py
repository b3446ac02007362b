"""MinHash signatures of word shingles, and the sequential Bayesian test of Satuluri and Parthasarathy (2012)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from filinglake.llm.arrays import (
    sizes_to_offsets,
    from_buffers,
    hash_bytes,
    mix64,
    concat_ranges,
    runs,
    split_words,
)

SKETCH_TYPE = "struct<n_shingles: bigint, digest: binary, signature: binary>"

# Sized so that a batch of shingles stays in the CPU cache while all hash functions are applied.
_SHINGLE_BATCH_SIZE = 65_536


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    Text is ASCII-lowercased and split on ASCII whitespace. Its shingle set is its distinct n-grams of ``shingle_words``
    words; a shorter text forms a single shingle. Two texts are near duplicates if the Jaccard similarity of their
    shingle sets is at least ``percent`` / 100.

    A pair exactly at the threshold shares no band with probability (1 - t^band_rows)^bands, or 3 in a million by
    default. A candidate is pruned once its probability of reaching the threshold falls below ``miss_probability``.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 5
    batch: int = 32
    miss_probability: float = 1e-6

    def shingle_hashes(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle set as sorted 64-bit hashes."""
        words = split_words(pc.ascii_lower(texts))
        columns, offsets = self._shingle_words(hash_bytes(words.values), words.bounds)
        return _distinct_per_segment(
            mix64(
                reduce(lambda acc, column: acc * 0x9E3779B97F4A7C15 + column, columns)
            ),
            offsets,
        )

    def shingle_ids(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle set as compact, collision-free ids, comparable only within this call."""
        words = split_words(pc.ascii_lower(texts))
        columns, offsets = self._shingle_words(
            _dictionary_encode(words.values) + 1, words.bounds
        )
        return _distinct_per_segment(
            reduce(
                lambda acc, column: _dictionary_encode(pa.array(acc << 32 | column)),
                columns,
            ),
            offsets,
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, 128-bit shingle set digest and signature (low 16 bits of each min-hash)."""
        shingle_sets = self.shingle_hashes(texts)
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        signatures = np.zeros((len(shingle_sets), len(self._multipliers)), "<u2")
        for start, end in runs(sizes_to_offsets(sizes), _SHINGLE_BATCH_SIZE):
            nonempty = start + np.flatnonzero(sizes[start:end])
            if len(nonempty):
                hashes, offsets = (
                    np.concatenate(shingle_sets[start:end]).astype(np.uint32),
                    sizes_to_offsets(sizes[nonempty])[:-1],
                )
                min_hashes = [
                    np.minimum.reduceat(hashes * multiplier, offsets)
                    for multiplier in self._multipliers
                ]
                signatures[nonempty] = np.column_stack(min_hashes)
        digests = pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets], pa.binary()
        )
        packed = from_buffers(
            signatures, np.arange(len(shingle_sets) + 1) * 2 * len(self._multipliers)
        )
        return pa.StructArray.from_arrays(
            [sizes, digests, packed], ["n_shingles", "digest", "signature"]
        )

    def band_keys(self, signature: Column) -> Column:
        width = 2 * self.band_rows
        bands = (
            F.xxhash64(F.lit(band), F.substring(signature, 1 + band * width, width))
            for band in range(self.bands)
        )
        return F.array(*bands)

    def band_hashes(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature for candidate generation within a task."""
        bands = signatures.reshape(len(signatures), self.bands, self.band_rows)
        return (bands * self._multipliers[: self.band_rows]).sum(
            axis=2, dtype=np.uint32
        )

    def survivors(
        self, signatures: np.ndarray, query_index: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Prune candidates against the query signature batch by batch, and return the rest by descending match count."""
        matches = np.zeros(len(candidates), np.int64)
        for start, min_matches in self.fewest_matches.items():
            batch = signatures[:, start : start + self.batch]
            matches += (batch[candidates] == batch[query_index]).sum(axis=1)
            keep_mask = matches >= min_matches
            candidates = candidates[keep_mask]
            matches = matches[keep_mask]
        return candidates[np.argsort(-matches, kind="stable")]

    @cached_property
    def fewest_matches(self) -> dict[int, int]:
        """Minimum cumulative match count a pair needs to avoid pruning, keyed by each batch's start offset.

        Under a uniform prior, m matches out of n give a Beta(m + 1, n - m + 1) posterior for the similarity.
        P(similarity >= t) equals the probability of at most m successes in n + 1 trials with success probability t.
        """
        t = self.percent / 100
        n_hashes = len(self._multipliers)
        min_matches = {}
        for start in range(0, n_hashes, self.batch):
            trials = min(start + self.batch, n_hashes) + 1
            posterior = np.cumsum(
                [
                    math.comb(trials, m) * t**m * (1 - t) ** (trials - m)
                    for m in range(trials - 1)
                ]
            )
            min_matches[start] = int(np.searchsorted(posterior, self.miss_probability))
        return min_matches

    def _shingle_words(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[Iterator[np.ndarray], np.ndarray]:
        """Return the shingles as one array per word position, along with the offsets of each text's shingles."""
        word_counts = np.diff(offsets)
        shingle_counts = np.maximum(
            word_counts - self.shingle_words + 1, np.minimum(word_counts, 1)
        )
        # Zero-pad each text so that a short text still produces one full-length shingle.
        text_starts = offsets + self.shingle_words * np.arange(len(offsets))
        padded = np.zeros(text_starts[-1], words.dtype)
        padded[concat_ranges(text_starts[:-1], word_counts)] = words
        shingle_starts = concat_ranges(text_starts[:-1], shingle_counts)
        return (
            padded[i:][shingle_starts] for i in range(self.shingle_words)
        ), sizes_to_offsets(shingle_counts)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            mix64(
                np.arange(1, self.bands * self.band_rows + 1, dtype=np.uint64)
            ).astype(np.uint32)
            | 1
        )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _distinct_per_segment(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    sorted_segments = (
        np.sort(values[start:end]) for start, end in pairwise(offsets.tolist())
    )
    return [
        np.concatenate([segment[:1], segment[1:][segment[1:] != segment[:-1]]])
        for segment in sorted_segments
    ]
