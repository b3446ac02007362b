"""Word-level edit distance search using the CGK embedding (Chakraborty, Goldenberg and Koucky, 2016).

A random walk scans a window word by word. At each step it emits the current word, and a random bit derived from the
step and the word decides whether it advances. Two walks misaligned by an edit soon resynchronize, so a small edit
distance becomes a small Hamming distance, and a few sampled steps form a locality-sensitive hashing (LSH) key.

Two lossless optimizations reduce the embedding work. First, k edits leave one of an item's k + 1 parts intact and alter
at most 2k of its bigrams, so a window that fails this prefilter for every item is skipped. Second, some piece of a long
item has at most its proportional share of the edits, so the pieces are indexed, which keeps windows short.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from filinglake.llm.arrays import (
    Words,
    sizes_to_offsets,
    hash_bytes,
    to_list_array,
    concat_ranges,
    runs,
    split_unicode_words,
)

_MATCH_FIELDS = ["item_id", "edit_distance", "first_word", "n_words"]
MATCHES_TYPE = (
    f"array<struct<{', '.join(f'{name}: bigint' for name in _MATCH_FIELDS)}>>"
)

# Random walks per LSH repetition, steps sampled per key, length of the sampled span, and stride between spans.
WALKS = 4
STEPS_PER_KEY = 5
SPAN_STEPS = 10
STRIDE_STEPS = 4

# Maximum length ratio between items that share a window, and the word count above which an item is indexed in pieces.
SIZE_SPREAD, PIECE_WORDS = 1.25, 64

# Number of edited items used to estimate recall for each combination of edit type and edit placement.
PROBES = 150
_KINDS = ("delete", "replace", "insert", "mixed")
_PLACINGS = ("evenly", "in a burst", "at random")

# Each time this many repetitions miss the target recall, keys sample one step fewer. At zero steps, all items collide.
_REPETITIONS_PER_KEY_SIZE = 12

_MARK_BITS, _PAIR_BITS = 23, 11
_MAX_PART_WORDS = 5
_WINDOW_BATCH_SIZE = 1024
_MAX_BATCH_ELEMENTS = 2**18
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts in any script into lowercase words, so that case, punctuation and spacing do not count as edits."""
    return split_unicode_words(pc.utf8_lower(texts))


def size_classes(texts: pa.Array) -> pa.Array:
    """Bucket texts by word count so that items in a bucket can share a window. Texts without words get null."""
    sizes = np.diff(split_normalized_words(texts).bounds)
    return pa.array(
        (np.log(np.clip(sizes, 1, PIECE_WORDS)) / math.log(SIZE_SPREAD)).astype(
            np.int32
        ),
        mask=sizes == 0,
    )


@dataclass(frozen=True)
class WindowTable:
    """LSH index over items of one size class. Holds only arrays, so it can be built in one task and sent to others.

    ``pieces`` has rows for item index, offset in the item, and size. ``pair_bits`` is a bitset of bigram hashes per
    piece. ``parts`` holds the sorted part hashes, and ``part_places`` each part's piece and offset in that piece.
    """

    ids: pa.Array
    words: pa.Array
    bounds: np.ndarray
    edit_share: float
    pieces: np.ndarray
    pair_bits: np.ndarray
    parts: np.ndarray
    part_places: np.ndarray
    part_sizes: list[int]
    repetitions: list[tuple] = field(default_factory=list)

    @classmethod
    def build(
        cls, ids: pa.Array, texts: pa.Array, edit_share: float, recall: float
    ) -> "WindowTable":
        """Index items of at least one word, adding LSH repetitions until every edit type reaches the target recall."""
        words = split_normalized_words(texts)
        hashes = np.pad(hash_bytes(words.values), (0, PIECE_WORDS))
        sizes = np.diff(words.bounds)
        items, offsets, sizes = pieces = _split_evenly(sizes, -(-sizes // PIECE_WORDS))
        starts = words.bounds[items] + offsets
        piece_idx, part_offsets, part_sizes = _split_evenly(
            sizes, _max_edits(sizes, edit_share) + 1
        )
        part_sizes = np.minimum(part_sizes, _MAX_PART_WORDS)
        parts = np.zeros(len(piece_idx), np.uint64)
        for size, ngrams in _iter_ngram_hashes(hashes):
            parts[part_sizes == size] = ngrams[
                (starts[piece_idx] + part_offsets)[part_sizes == size]
            ]
        order = np.argsort(parts)
        pair_bits = np.zeros((len(sizes), 2**_PAIR_BITS), bool)
        pair_bits[
            np.repeat(np.arange(len(sizes)), sizes - 1),
            _hash_bigrams(hashes)[concat_ranges(starts, sizes - 1)],
        ] = True
        prefilter = (
            np.packbits(pair_bits, axis=1),
            parts[order],
            np.array([piece_idx, part_offsets])[:, order],
        )
        table = cls(
            ids, *words, edit_share, pieces, *prefilter, np.unique(part_sizes).tolist()
        )

        rng = np.random.default_rng(0)
        source_pieces = np.tile(
            np.resize(rng.permutation(len(starts)), PROBES),
            len(_KINDS) * len(_PLACINGS),
        )
        edited, bounds = _generate_edited_probes(
            hashes, starts[source_pieces], sizes[source_pieces], edit_share, rng
        )
        edited = _pad_hashes(edited)
        probes, windows = table.windows(
            edited,
            *_find_candidate_ngrams(edited, _marks([table]), table.part_sizes),
            bounds,
        )
        found = np.zeros(len(source_pieces), bool)
        # Add two standard errors, since recall is estimated from a sample.
        target_recall = min(1.0, recall + 2 * math.sqrt(recall * (1 - recall) / PROBES))
        while found.reshape(-1, PROBES).mean(axis=1).min() < target_recall:
            table._repeat(hashes, starts, rng)
            probes, windows = probes[~found[probes]], windows[~found[probes]]
            for window, piece in table.collisions(
                edited, windows, table.repetitions[-1:]
            ):
                found[probes[window][source_pieces[probes[window]] == piece]] = True
        return table

    def windows(
        self,
        hashes: np.ndarray,
        positions: np.ndarray,
        ngrams: np.ndarray,
        bounds: np.ndarray,
    ) -> np.ndarray:
        """Return the text index and start of each window that passes the prefilter, given the candidate n-grams."""
        candidates = [np.zeros((2, 0), int)]
        for hits, parts in _iter_matching_indices(ngrams, self.parts):
            pieces, offsets = self.part_places[:, parts]
            texts = np.searchsorted(bounds, positions[hits] - PIECE_WORDS, "right") - 1
            starts = positions[hits] - offsets
            is_candidate = self._shares_pairs(hashes, starts, pieces)
            candidates.append(
                _distinct_pairs(texts[is_candidate], starts[is_candidate])
            )
        return _distinct_pairs(*np.hstack(candidates))

    def collisions(
        self, hashes: np.ndarray, starts: np.ndarray, repetitions: Sequence[tuple]
    ) -> Iterator[np.ndarray]:
        """Yield batches of (window, piece) pairs that share an LSH key. Windows are indices into ``starts``."""
        for offset, (seeds, samples, sorted_keys, pieces) in product(
            range(0, len(starts), _WINDOW_BATCH_SIZE), repetitions
        ):
            keys, _ = _embed_windows(
                hashes, starts[offset : offset + _WINDOW_BATCH_SIZE], seeds, samples
            )
            for query_idx, match_idx in _iter_matching_indices(
                keys.ravel(), sorted_keys
            ):
                yield _distinct_pairs(
                    offset + query_idx % keys.shape[-1], pieces[match_idx]
                )

    def matches(
        self,
        words: Words,
        hashes: np.ndarray,
        ngram_hits: tuple[np.ndarray, np.ndarray],
    ) -> Iterator[np.ndarray]:
        """Yield batches of verified matches, with rows for text, item, edit distance, first word and word count."""
        texts, starts = self.windows(hashes, *ngram_hits, words.bounds)
        collisions = [
            np.zeros((2, 0), int),
            *self.collisions(hashes, starts, self.repetitions),
        ]
        windows, pieces = _distinct_pairs(*np.hstack(collisions))
        windows, pieces = np.array([windows, pieces])[
            :, self._shares_pairs(hashes, starts[windows], pieces)
        ]
        texts, (items, offsets, _) = texts[windows], self.pieces[:, pieces]
        sizes = np.diff(self.bounds)[items]
        text_starts = words.bounds[texts]
        edits = _max_edits(sizes, self.edit_share)
        # A match starts within ``edits`` words of its estimated position. Bucket nearby collisions to verify them once.
        bucket_starts = (
            (starts[windows] - PIECE_WORDS - offsets - text_starts)
            // (2 * edits + 1)
            * (2 * edits + 1)
        )
        spans = np.clip(
            [bucket_starts - edits, bucket_starts + sizes + 3 * edits],
            0,
            np.diff(words.bounds)[texts],
        )
        candidates = _sort_and_deduplicate_columns(
            [sizes, texts, items, *spans], key_rows=5
        )
        for size in np.unique(candidates[0]):
            group = candidates[1:, candidates[0] == size]
            batch_size = _MAX_BATCH_ELEMENTS // size + 1
            for i in range(0, group.shape[1], batch_size):
                yield self._verified(words, *group[:, i : i + batch_size])

    def _verified(
        self,
        words: Words,
        texts: np.ndarray,
        items: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return the matches of equal-length items in the given text spans, using exact word-level edit distance."""
        sizes = np.diff(self.bounds)[items]
        positions = starts[:, None] + np.arange((ends - starts).max())
        edits = _max_edits(sizes, self.edit_share)
        in_bounds = positions < ends[:, None]
        item_words = self.words.take(concat_ranges(self.bounds[items], sizes))
        span_words = words.values.take(
            (words.bounds[texts, None] + positions)[in_bounds]
        )
        word_ids = (
            pa.concat_arrays([item_words, span_words])
            .dictionary_encode()
            .indices.to_numpy()
        )
        patterns = word_ids[: len(item_words)].reshape(len(items), -1)
        passages = np.full(positions.shape, -1, np.int32)
        passages[in_bounds] = word_ids[len(item_words) :]
        distances, offsets, lengths = find_closest_passages(patterns, passages, edits)
        return np.array([texts, items, distances, starts + offsets, lengths])[
            :, distances <= edits
        ]

    def _shares_pairs(
        self, hashes: np.ndarray, starts: np.ndarray, pieces: np.ndarray
    ) -> np.ndarray:
        """Check whether the text around each start shares enough bigrams with its piece to be within the edit limit."""
        sizes = self.pieces[2, pieces]
        shared_counts = np.zeros(len(pieces), int)
        edits = _max_edits(sizes, self.edit_share)
        offsets = np.arange(-edits.max(initial=0), (sizes + edits).max(initial=0))
        for batch in (
            slice(i, i + _WINDOW_BATCH_SIZE)
            for i in range(0, len(pieces), _WINDOW_BATCH_SIZE)
        ):
            bigrams = _hash_bigrams(
                hashes.take(starts[batch, None] + offsets, mode="clip")
            )
            bitset_bytes = self.pair_bits.take(
                pieces[batch, None] * self.pair_bits.shape[1] + (bigrams >> 3)
            )
            shared_counts[batch] = (
                bitset_bytes << (bigrams.astype(np.uint8) & 7) >> 7
            ).sum(axis=1)
        return shared_counts >= sizes - 1 - 2 * edits

    def _repeat(
        self, hashes: np.ndarray, starts: np.ndarray, rng: np.random.Generator
    ) -> None:
        sizes = self.pieces[2]
        seeds = rng.integers(0, 2**32, (2 * sizes.max(), WALKS, 1), np.uint32) | 1
        # The first span ends within the shortest piece even for the fastest walk, so an exact copy always collides.
        ends = np.arange(min(SPAN_STEPS, sizes.min()), len(seeds) + 1, STRIDE_STEPS)
        spans = np.minimum(ends, SPAN_STEPS)
        count = STEPS_PER_KEY - len(self.repetitions) // _REPETITIONS_PER_KEY_SIZE
        fractions = (
            np.arange(count)[:, None, None] + rng.random((count, WALKS, len(ends)))
        ) / max(count, 1)
        samples = ends - spans + (fractions * spans).astype(int)
        keys, last_read = _embed_windows(hashes, starts, seeds, samples)
        in_piece = last_read < starts + sizes
        order = np.argsort(keys[in_piece])
        self.repetitions.append(
            (
                seeds,
                samples,
                keys[in_piece][order],
                np.nonzero(in_piece)[-1][order].astype(np.int32),
            )
        )


class PassageIndex:
    """Finds passages within the allowed edit distance of any item indexed in the given tables."""

    def __init__(self, tables: Sequence[WindowTable]):
        self._tables = tables
        self._marks = None

    def find(self, texts: pa.Array) -> pa.Array:
        """Return the closest passage for each item matched in each text, breaking ties by earliest position."""
        self._marks = _marks(self._tables) if self._marks is None else self._marks
        words = split_normalized_words(texts)
        hashes = _pad_hashes(hash_bytes(words.values))
        ngram_hits = _find_candidate_ngrams(
            hashes,
            self._marks,
            {size for table in self._tables for size in table.part_sizes},
        )
        ids = [pa.array([], pa.int64())]
        matches = [np.zeros((5, 0), int)]
        for table in self._tables:
            matches.append(
                _sort_and_deduplicate_columns(
                    np.hstack([matches[0], *table.matches(words, hashes, ngram_hits)]),
                    key_rows=2,
                )
            )
            ids.append(table.ids.take(matches[-1][1]))
        text_idx, _, *match_fields = np.hstack(matches)
        leaks = pa.StructArray.from_arrays(
            [pa.concat_arrays(ids), *match_fields], _MATCH_FIELDS
        )
        return to_list_array(
            leaks.take(np.argsort(text_idx)),
            sizes_to_offsets(np.bincount(text_idx, minlength=len(texts))),
        )


def find_closest_passages(
    patterns: np.ndarray, texts: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """For each (pattern, text) pair, return the edit distance, start and length of the closest passage in the text.

    The dynamic programming table is vectorized across pairs. A pair that is certain to exceed its limit is pruned and
    reported with a distance of limit + 1.
    """
    # Each cell stores distance * ``edit_cost`` plus the length of the shortest passage at that distance.
    edit_cost = texts.shape[1] + 1
    insertion_costs = (edit_cost + 1) * np.arange(edit_cost)
    pairs = np.arange(len(patterns))
    row = np.zeros((len(pairs), edit_cost), np.int64)
    result = np.array([limits + 1, 0 * pairs, 0 * pairs])
    for i in range(patterns.shape[1]):
        diagonal = row[:, :-1] + np.where(
            texts == patterns[pairs, i, None], 1, edit_cost + 1
        )
        row += edit_cost
        np.minimum(row[:, 1:], diagonal, out=row[:, 1:])
        row = np.minimum.accumulate(row - insertion_costs, axis=1) + insertion_costs
        if not (within_limit := row.min(axis=1) // edit_cost <= limits[pairs]).all():
            pairs = pairs[within_limit]
            row = row[within_limit]
            texts = texts[within_limit]
        if not len(pairs):
            return result
    ends = (row // edit_cost).argmin(axis=1)
    distances, lengths = np.divmod(row[np.arange(len(pairs)), ends], edit_cost)
    result[:, pairs] = distances, ends - lengths, lengths
    return result


def _embed_windows(
    hashes: np.ndarray, starts: np.ndarray, seeds: np.ndarray, samples: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Embed all windows at once. Return each LSH key and the last position it sampled, by walk, span and window."""
    positions = np.tile(starts, (len(seeds) + 1, WALKS, 1))
    last = starts + len(seeds) // 2 - 1
    for step, seed in enumerate(seeds):
        np.minimum(
            positions[step] + (hashes[positions[step]].astype(np.uint32) * seed >> 31),
            last,
            out=positions[step + 1],
        )
    shape = (*samples.shape[1:], len(starts))
    keys = np.broadcast_to(
        np.arange(1, shape[0] * shape[1] + 1, dtype=np.uint64).reshape(*shape[:2], 1),
        shape,
    )
    last_read = np.broadcast_to(starts, shape)
    for steps in samples:
        last_read = positions[steps, np.arange(WALKS)[:, None]]
        keys = keys * _HASH_MULTIPLIER + hashes[last_read]
    return (keys * _HASH_MULTIPLIER >> 32).astype(np.uint32), last_read


def _generate_edited_probes(
    hashes: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    edit_share: float,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Return maximally edited copies of the pieces, ``PROBES`` per edit type and placement, and their offsets."""
    edit_types, placements = np.divmod(
        np.arange(len(sizes))[:, None] // PROBES, len(_PLACINGS)
    )
    positions = np.arange(sizes.max())
    edits = _max_edits(sizes, edit_share)[:, None]
    jitter = rng.random((len(sizes), 1))
    in_bounds = positions < sizes[:, None]
    even_mask = (
        np.diff(
            np.floor(np.arange(len(positions) + 1) * edits / sizes[:, None] + jitter)
        )
        > 0
    )
    burst_offsets = positions - np.floor(jitter * (sizes[:, None] - edits + 1))
    random_mask = (
        np.argsort(np.argsort(rng.random(in_bounds.shape) - in_bounds)) < edits
    )
    is_edited = np.choose(
        placements,
        [even_mask, (0 <= burst_offsets) & (burst_offsets < edits), random_mask],
    )[in_bounds]
    # An edited word is deleted, replaced by a random word, or followed by an inserted random word.
    counts = np.where(
        is_edited,
        np.where(edit_types < 3, edit_types, rng.integers(0, 3, in_bounds.shape))[
            in_bounds
        ],
        1,
    )
    edited = np.repeat(hashes[concat_ranges(starts, sizes)], counts)
    ends = sizes_to_offsets(counts)
    new_word_idx = ends[1:][is_edited & (counts > 0)] - 1
    edited[new_word_idx] = rng.integers(0, 2**64, len(new_word_idx), np.uint64)
    return edited, ends[sizes_to_offsets(sizes)]


def _pad_hashes(hashes: np.ndarray) -> np.ndarray:
    """Pad both ends for windows that run out of bounds. The padding is nonzero because a walk never advances on zero."""
    return np.pad(hashes, PIECE_WORDS, constant_values=1)


def _max_edits(sizes: np.ndarray, edit_share: float) -> np.ndarray:
    return (sizes * edit_share + 1e-9).astype(int)


def _split_evenly(sizes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Split each size into ``counts`` near-equal parts and return each part's parent index, offset and size."""
    parent_idx = np.repeat(np.arange(len(sizes)), counts)
    part_idx = concat_ranges(0, counts)
    offsets, ends = (
        np.array([part_idx, part_idx + 1]) * sizes[parent_idx] // counts[parent_idx]
    )
    return np.array([parent_idx, offsets, ends - offsets])


def _hash_bigrams(hashes: np.ndarray) -> np.ndarray:
    return (
        hashes[..., :-1] * _HASH_MULTIPLIER + hashes[..., 1:] >> 64 - _PAIR_BITS
    ).view(np.int64)


def _iter_matching_indices(
    values: np.ndarray, sorted_keys: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Equi-join ``values`` with ``sorted_keys`` and yield batches of matching index pairs."""
    order = np.argsort(values)
    starts = np.searchsorted(sorted_keys, values[order])
    order, starts = np.array([order, starts])[
        :, sorted_keys.take(starts, mode="clip") == values[order]
    ]
    counts = np.searchsorted(sorted_keys, values[order], "right") - starts
    for batch in (
        slice(*run) for run in runs(sizes_to_offsets(counts), _MAX_BATCH_ELEMENTS)
    ):
        yield np.repeat(order[batch], counts[batch]), concat_ranges(
            starts[batch], counts[batch]
        )


def _distinct_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Deduplicate pairs of integers below 2^31 and return them as two rows."""
    pairs = np.sort(left << 32 | right)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return np.array([pairs >> 32, pairs & 2**32 - 1])


def _sort_and_deduplicate_columns(
    rows: Sequence[np.ndarray], key_rows: int
) -> np.ndarray:
    """Sort columns lexicographically and deduplicate on the first ``key_rows`` rows, keeping the smallest per key."""
    columns = np.array(rows)[:, np.lexsort(rows[::-1])]
    return columns[:, np.diff(columns[:key_rows], prepend=-1).any(axis=0)]


def _iter_ngram_hashes(hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    ngrams = hashes
    for size in range(1, _MAX_PART_WORDS + 1):
        yield size, ngrams
        ngrams = ngrams[:-1] * _HASH_MULTIPLIER + hashes[size:]


def _marks(tables: Sequence[WindowTable]) -> np.ndarray:
    """Build a bitmap of the hash prefixes of all indexed parts, for use as a fast prefilter."""
    bitmap = np.zeros(2**_MARK_BITS, bool)
    for table in tables:
        bitmap[table.parts >> 64 - _MARK_BITS] = True
    return bitmap


def _find_candidate_ngrams(
    hashes: np.ndarray, bitmap: np.ndarray, sizes: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of each n-gram of the given sizes that hits the prefix bitmap, skipping padding."""
    positions = [np.zeros(0, int)]
    candidates = [hashes[:0]]
    for size, ngrams in _iter_ngram_hashes(hashes):
        if size in sizes:
            prefixes = (
                ngrams[PIECE_WORDS : len(hashes) - PIECE_WORDS] >> 64 - _MARK_BITS
            )
            positions.append(
                np.flatnonzero(bitmap[prefixes.view(np.int64)]) + PIECE_WORDS
            )
            candidates.append(ngrams[positions[-1]])
    return np.concatenate(positions), np.concatenate(candidates)
