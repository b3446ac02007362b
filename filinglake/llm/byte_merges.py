"""Byte-pair encoding (BPE) merges using a heap and a doubly linked list, in O(n log n) for a piece of any length.

The lowest-ranked pair is merged, leftmost first, until no adjacent pair forms a token. A token is identified by the
offset of its first byte; ``ends`` links it to the next token and ``starts`` to the previous one.
"""

import heapq
from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from filinglake.llm.arrays import buffers, to_list_array, concat_ranges
from filinglake.llm.lookup_tables import PerfectHash

# Pieces shorter than this are common, so they are batched by length and vectorized. The rest are merged one at a time.
LONG_PIECE_BYTES = 64

# Sized so that the heaps for one batch fit in the CPU cache.
_BATCH_BYTES = 32 * 1024
_NO_PART, _NO_PAIR = -1, 2**31


class ByteMerger:
    """Encodes text pieces as token ids. The vocabulary must use ranks as ids and have a token for every byte."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = dict(ranks)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        pairs = {
            ranks[lhs] << 32 | ranks[rhs]: rank
            for lhs, rhs, rank in splits
            if lhs in ranks and rhs in ranks
        }
        self._pairs = PerfectHash(np.array(list(pairs), np.uint64))
        self._pair_ranks = np.array([*pairs.values(), _NO_PAIR])

    def __call__(self, pieces: pa.Array) -> pa.Array:
        data, offsets = buffers(pieces)
        ids = self._byte_ids[data]
        sizes = np.diff(offsets)
        for depth in range(2, LONG_PIECE_BYTES.bit_length()):
            bucket = np.flatnonzero(sizes >> depth - 1 == 1)
            for i in range(0, len(bucket), _BATCH_BYTES >> depth):
                batch = bucket[i : i + (_BATCH_BYTES >> depth)]
                positions = concat_ranges(offsets[batch], sizes[batch])
                ids[positions] = self._merge_together(
                    ids[positions], sizes[batch], depth
                )
        for i in np.flatnonzero(sizes >= LONG_PIECE_BYTES).tolist():
            ids[offsets[i] : offsets[i + 1]] = self._merge_alone(pieces[i].as_py())
        token_starts = np.flatnonzero(ids != _NO_PART)
        return to_list_array(ids[token_starts], np.searchsorted(token_starts, offsets))

    def _merge_together(
        self, byte_ids: np.ndarray, sizes: np.ndarray, depth: int
    ) -> np.ndarray:
        """Merge a batch of pieces shorter than 2 ** depth and return the id of the token starting at each byte.

        Each piece has a tournament tree stored at its base offset. A leaf holds the rank and position of one pair, and
        node n holds the minimum of nodes 2n and 2n + 1, so the root (node 1) is the next pair to merge.
        """
        width = 2**depth
        bases, positions = 2 * width * np.arange(len(sizes)), np.tile(
            np.arange(2 * width), len(sizes)
        )
        ends = positions + 1
        starts = (positions - 1) & (width - 1)
        ids = np.full(len(positions), _NO_PART)
        heaps = np.full(len(positions), _NO_PAIR << depth)
        occupied = concat_ranges(bases, sizes)
        ids[occupied] = byte_ids
        heaps[occupied + width] = (
            self._ranks_of(ids[occupied], ids[occupied + 1]) << depth
            | positions[occupied]
        )
        for node in reversed(range(1, width)):
            heaps[bases + node] = np.minimum(
                heaps[bases + 2 * node], heaps[bases + 2 * node + 1]
            )

        def update_pair_rank(position: np.ndarray, rank: np.ndarray | int) -> None:
            node = width + position
            entry = rank << depth | position
            for _ in range(depth):
                heaps[bases + node] = entry
                node, entry = node >> 1, np.minimum(entry, heaps[bases + (node ^ 1)])
            heaps[bases + 1] = entry

        while len(bases := bases[heaps[bases + 1] >> depth != _NO_PAIR]):
            rank, start = np.divmod(heaps[bases + 1], width)
            prev_start = starts[bases + start]
            middle = ends[bases + start]
            end = ends[bases + start] = ends[bases + middle]
            ids[bases + start], ids[bases + middle], starts[bases + end] = (
                rank,
                _NO_PART,
                start,
            )
            update_pair_rank(middle, _NO_PAIR)
            update_pair_rank(prev_start, self._ranks_of(ids[bases + prev_start], rank))
            update_pair_rank(start, self._ranks_of(rank, ids[bases + end]))
        return ids[occupied]

    def _merge_alone(self, piece: bytes) -> list[int]:
        """Merge a single piece and return the id of the token starting at each byte.

        A token's end is 0 once it has been merged into its predecessor. A heap entry is stale if either token changed.
        """
        get_rank, size = self._ranks.get, len(piece)
        ends = list(range(1, size + 1))
        starts = list(range(-1, size))
        heap = [
            (rank, i, i + 1, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(piece[i : i + 2], -1)) >= 0
        ]
        heapq.heapify(heap)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], starts[end] = end, 0, start
            if start and (rank := get_rank(piece[starts[start] : end], -1)) >= 0:
                heapq.heappush(heap, (rank, starts[start], start, end))
            if end < size and (rank := get_rank(piece[start : ends[end]], -1)) >= 0:
                heapq.heappush(heap, (rank, start, end, ends[end]))
        return [
            get_rank(piece[start:end]) if end else _NO_PART
            for start, end in enumerate(ends)
        ]

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[self._pairs.find((left << 32 | right).view(np.uint64))]
