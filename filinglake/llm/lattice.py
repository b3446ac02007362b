"""Unigram subword language model that computes a word's probability by marginalizing over its segmentations."""

import copy
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece

from filinglake.llm.arrays import buffers, concat_ranges, iter_slices, wrap_values
from filinglake.llm.lookup_tables import PerfectHash

# A lattice has several edges per input byte, so it uses a smaller batch size than other operations.
_LATTICE_BYTES = 256 * 1024


class _Lattice(NamedTuple):
    """Segmentation lattice for a batch of words, with one node per byte boundary and one edge per matching piece."""

    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray
    depths: np.ndarray
    bounds: np.ndarray


class PieceModel:
    """Byte-level unigram model over space-prefixed words. Every byte is a piece, so any word can be segmented."""

    def __init__(self, weights: Mapping[bytes, float]):
        weights = dict.fromkeys(
            (bytes([byte]) for byte in range(256)), min(weights.values())
        ) | dict(weights)
        self.pieces = list(weights)
        self.log_chances = np.log(
            np.array(list(weights.values())) / sum(weights.values())
        )

        # Build a trie with one state per piece prefix. Transitions are keyed by (parent state, next byte).
        states = {b"": 0}
        for piece in self.pieces:
            for length in range(1, len(piece) + 1):
                states.setdefault(piece[:length], len(states))
        self._moves = PerfectHash(
            np.array(
                [states[prefix[:-1]] << 8 | prefix[-1] for prefix in states if prefix],
                np.uint64,
            )
        )
        self._piece_of = np.full(len(states), -1, np.int32)
        self._piece_of[[states[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> "PieceModel":
        """Load the pieces and scores from a SentencePiece model file.

        Unigram scores are log probabilities. BPE scores are integer ranks, which are converted to probabilities using
        Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_token_checks)
        ]
        scores = np.array(model.get_score(ids))
        are_ranks = (scores == scores.round()).all()
        weights = (
            1 / (10 + np.argsort(np.argsort(-scores, kind="stable")))
            if are_ranks
            else np.exp(scores)
        )
        pieces = (piece.replace("▁", " ").encode() for piece in model.id_to_piece(ids))
        return cls(dict(zip(pieces, weights.tolist())))

    def refitted(self, counts: np.ndarray) -> "PieceModel":
        """Return a copy refitted to ``counts``, with the current weights as a prior worth one pseudocount per piece."""
        weights = counts + len(counts) * np.exp(self.log_chances)
        return self._weighted(np.log(weights / weights.sum()))

    def stopping(self, end_prob: float) -> "PieceModel":
        """Return a copy that reserves probability ``end_prob`` for the end token at every step."""
        return self._weighted(self.log_chances + np.log1p(-end_prob))

    def log10_chances(self, words: pa.Array) -> np.ndarray:
        """Compute the log10 probability of each word with the forward algorithm."""
        lattices = map(self._lattice, iter_slices(words, _LATTICE_BYTES))
        return np.concatenate(
            [self._forward(lattice)[lattice.bounds[1:] - 1] for lattice in lattices]
        ) / np.log(10)

    def expected_uses(self, words: pa.Array, word_counts: np.ndarray) -> np.ndarray:
        """Compute the expected count of each piece in ``words`` with the forward-backward algorithm."""
        counts, offset = np.zeros(len(self.pieces)), 0
        for batch in iter_slices(words, _LATTICE_BYTES):
            lattice = sources, targets, pieces, depths, bounds = self._lattice(batch)
            log_probs = self.log_chances[pieces]
            ends = bounds[1:] - 1
            forward = self._forward(lattice)
            backward = np.full(len(depths), -np.inf)
            backward[ends] = (
                np.log(word_counts[offset : offset + len(batch)]) - forward[ends]
            )
            _accumulate_log_paths(
                backward,
                targets,
                sources,
                log_probs,
                depths.max(initial=0) - depths[targets],
            )
            counts += np.bincount(
                pieces,
                np.exp(forward[sources] + log_probs + backward[targets]),
                len(counts),
            )
            offset += len(batch)
        return counts

    def _weighted(self, log_probs: np.ndarray) -> "PieceModel":
        model = copy.copy(self)
        model.log_chances = log_probs
        return model

    def _forward(self, lattice: _Lattice) -> np.ndarray:
        sources, targets, pieces, depths, _ = lattice
        return _accumulate_log_paths(
            np.where(depths == 0, 0.0, -np.inf),
            sources,
            targets,
            self.log_chances[pieces],
            depths[sources],
        )

    def _lattice(self, words: pa.Array) -> _Lattice:
        """Build the lattice by traversing the trie from all bytes at once. A padding byte is each word's final node."""
        data, bounds = buffers(wrap_values(words, b" ", b" "))
        depths = concat_ranges(0, np.diff(bounds))
        is_last = np.roll(depths == 0, -1)
        starts = np.flatnonzero(~is_last)
        ends = starts
        states = np.zeros(len(starts), np.int64)
        edges = [(starts[:0],) * 3]
        while len(starts):
            states = (
                self._moves.find((states << 8 | data[ends]).view(np.uint64)).astype(
                    np.int64
                )
                + 1
            )
            ends, pieces = ends + 1, self._piece_of[states]
            matched = np.flatnonzero(pieces >= 0)
            active = np.flatnonzero((states > 0) & ~is_last[ends])
            edges.append((starts[matched], ends[matched], pieces[matched]))
            starts = starts[active]
            ends = ends[active]
            states = states[active]
        return _Lattice(*map(np.concatenate, zip(*edges)), depths, bounds)


def _accumulate_log_paths(
    log_totals: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    steps: np.ndarray,
) -> np.ndarray:
    """Sum the weights of all paths to each node in log space. Edges in the same step must have distinct targets."""
    order = np.argsort(
        steps.astype(np.min_scalar_type(steps.max(initial=0))), kind="stable"
    )
    sources = sources[order]
    targets = targets[order]
    weights = weights[order]
    ends = np.cumsum(np.bincount(steps)).tolist()
    for start, end in zip([0, *ends], ends):
        nodes = targets[start:end]
        log_totals[nodes] = np.logaddexp(
            log_totals[nodes], log_totals[sources[start:end]] + weights[start:end]
        )
    return log_totals
