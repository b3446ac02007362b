"""Detect periodic runs: consecutive repeats of a word sequence, as produced by looping generators and scrapers.

Every run contains a copy of its period that is the longest Lyndon word at its position, under either the word order or
its inverse (Bannai et al., 2017). Each position therefore yields two candidates, which are extended right and left in
constant time using suffix trees of the text and its reverse. The cost is independent of the period.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglake.llm.arrays import sizes_to_offsets, to_list_array, mix64, split_words
from filinglake.llm.frames import make_text_udf
from filinglake.llm.suffix_tree import SuffixIndex

_RUN_TYPE = "struct<start: bigint, length: bigint, period: bigint>"
_RESULT_TYPE = f"struct<n_words: bigint, runs: array<{_RUN_TYPE}>, collapsed: string>"
_PHRASE_BITS = 36


@dataclass(frozen=True)
class RunThresholds:
    """A run must span at least ``min_words`` words and ``min_repeats`` full repeats of its smallest period."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self):
        if self.min_words < 1 or self.min_repeats < 2:
            raise ValueError("a run has at least one word and two repeats")


def find_runs(
    docs: DataFrame,
    wanted: RunThresholds = RunThresholds(),
    text_col: str = "text",
    output_col: str = "repeats",
) -> DataFrame:
    """Add a struct column with ``n_words``, all maximal ``runs`` and the ``collapsed`` text, without a shuffle.

    Words are split on ASCII whitespace and compared exactly. Runs have a start (0-based), length and period in words,
    and are sorted by start, then period. The collapsed text drops every word after the first period of any run and
    joins the rest with single spaces. Null or empty texts have no words and no runs. Each text is searched in full,
    using memory proportional to its length. All rows are preserved, including duplicates, and empty input gives empty
    output. An existing ``output_col`` column is overwritten.
    """
    return docs.withColumn(
        output_col,
        make_text_udf(
            docs.sparkSession, partial(_find_runs_in_batch, wanted=wanted), _RESULT_TYPE
        )(text_col),
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the highest exact length/period ratio, the first on ties, or null if there are no runs."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_repeats)


def find_maximal_runs(symbols: list[int], wanted: RunThresholds) -> np.ndarray:
    """Return a (start, length, period) row for each run in a sequence of non-negative symbols."""
    forward = SuffixIndex(symbols)
    backward = SuffixIndex(symbols[::-1])
    size = len(symbols)
    # The longest Lyndon word at a position ends where the next smaller suffix starts.
    roots = np.tile(np.arange(size + 1), 2)
    ends = np.array(
        _next_smaller(forward.ranks.tolist()) + _next_smaller((-forward.ranks).tolist())
    )
    roots, ends = roots[ends > roots], ends[ends > roots]
    starts = roots - backward.common(size - roots, size - ends)
    lengths = ends + forward.common(roots, ends) - starts
    periods = ends - roots
    is_run = lengths >= np.maximum(wanted.min_words, wanted.min_repeats * periods)
    return np.unique(np.column_stack([starts, periods, lengths])[is_run], axis=0)[
        :, [0, 2, 1]
    ]


def _find_runs_in_batch(texts: pa.Array, wanted: RunThresholds) -> pa.Array:
    words = split_words(texts)
    symbols = words.values.dictionary_encode().indices.to_numpy()
    run_arrays = [np.zeros((0, 3), np.int64)]
    counts = np.zeros(len(texts), np.int64)
    keep_mask = np.ones(len(symbols), bool)
    for text_idx in _find_candidate_texts(symbols, words.bounds, wanted).tolist():
        text_start, text_end = words.bounds[text_idx : text_idx + 2]
        run_arrays.append(
            find_maximal_runs(symbols[text_start:text_end].tolist(), wanted)
        )
        counts[text_idx] = len(run_arrays[-1])
        for start, length, period in run_arrays[-1].tolist():
            keep_mask[text_start + start + period : text_start + start + length] = False

    runs = pa.StructArray.from_arrays(
        np.concatenate(run_arrays).T, ["start", "length", "period"]
    )
    collapsed = pc.binary_join(
        to_list_array(
            words.values.filter(keep_mask), sizes_to_offsets(keep_mask)[words.bounds]
        ),
        b" ",
    )
    columns = [
        np.diff(words.bounds),
        to_list_array(runs, sizes_to_offsets(counts)),
        collapsed.cast(pa.string()),
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "runs", "collapsed"])


def _find_candidate_texts(
    symbols: np.ndarray, bounds: np.ndarray, wanted: RunThresholds
) -> np.ndarray:
    """Return the indices of texts that need suffix trees: those with an n-gram that occurs ``min_repeats`` times.

    There are no false negatives: a run's first ``min_words / min_repeats`` words form such an n-gram for any period.
    """
    ngram_size = math.ceil(wanted.min_words / wanted.min_repeats)
    repeats = wanted.min_repeats
    word_hashes = np.pad(mix64(symbols.astype(np.uint64) + 1), (0, ngram_size))
    ngram_hashes = np.zeros(len(symbols), np.uint64)
    for offset in range(ngram_size):
        ngram_hashes *= 0x9E3779B97F4A7C15
        ngram_hashes += word_hashes[offset : offset + len(symbols)]
    text_idx = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    keys = np.sort(text_idx << _PHRASE_BITS | ngram_hashes >> 64 - _PHRASE_BITS)
    return np.unique(
        keys[repeats - 1 :][keys[repeats - 1 :] == keys[: 1 - repeats]] >> _PHRASE_BITS
    )


def _next_smaller(values: list[int]) -> list[int]:
    """Return the index of the next smaller value for each element, or 0 if there is none."""
    result, stack = [0] * len(values), []
    for i, value in enumerate(values):
        while stack and values[stack[-1]] > value:
            result[stack.pop()] = i
        stack.append(i)
    return result
