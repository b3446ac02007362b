"""Train a pair of Zstandard dictionaries, one per class, to distinguish toxic from ordinary text.

Most windows in a toxic text are benign, so Zstandard's built-in trainer fills both dictionaries with common words whose
sampling noise outweighs the few discriminative ones. Instead, the toxic dictionary is seeded with windows that are rare
in ordinary texts. Both dictionaries are then extended iteratively, based on how well each compresses a window.

A window is a single word with a space on either side. With wider windows, spurious matches on neighbouring words
outweigh the three or four bytes saved on a short insult.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from filinglake.llm.arrays import LETTERS_AND_DIGITS, Words, split_words, wrap_values

# Minimum ratio of a window's toxic frequency to its ordinary frequency for it to be a toxic candidate.
MIN_LIFT = 10
# Minimum log-likelihood ratio for a candidate to be significant enough to seed the toxic dictionary.
MIN_EVIDENCE = 8.0
# Compressed sizes are rounded up to whole bytes, so smaller savings may be noise.
CLEAR_SAVING = 2
# A candidate that is too rare to be significant is added if the toxic dictionary saves at least this many bytes on it.
RELATED_SAVING = 3
# Minimum document frequency, per training round, of the windows considered for the ordinary dictionary.
ROUNDS = (10, 3, 1)

# Zstandard never starts a match in the last eight bytes of its input.
WINDOW_SUFFIX = b" " + bytes(range(8))
# It also stores input uncompressed if the gain is small, masking savings on short words. This prefix always matches.
WINDOW_PREFIX = bytes(range(8, 32)) + b" "
# The ends of a dictionary are not searched, so pad them with bytes that never occur in text.
_PADDING = b"\xff" * 8


def extract_windows(texts: pa.Array) -> Words:
    """Lowercase each text and split it into single-word windows."""
    return split_words(pc.utf8_lower(texts), LETTERS_AND_DIGITS)


def compression_savings(
    windows: pa.Array, ordinary_dict: Sequence[bytes], toxic_dict: Sequence[bytes]
) -> np.ndarray:
    """Return the bytes saved per window by compressing with the toxic dictionary instead of the ordinary one."""
    encoded = windows.dictionary_encode()
    padded = wrap_values(encoded.dictionary, WINDOW_PREFIX, WINDOW_SUFFIX).to_numpy(
        zero_copy_only=False
    )
    sizes = (
        np.fromiter(map(len, map(make_compressor(entries), padded)), np.int32)
        for entries in (ordinary_dict, toxic_dict)
    )
    return np.subtract(*sizes)[encoded.indices.to_numpy()]


def make_compressor(windows: Sequence[bytes]) -> Callable[[bytes], bytes]:
    """Return a Zstandard compression function that uses a dictionary built from ``windows``."""
    content = b" ".join([_PADDING, *windows, WINDOW_PREFIX[:-1] + _PADDING])
    # Scale the search tables with the dictionary so that its earliest windows are not evicted.
    table_log = max(14, len(content).bit_length() + 1)
    table_params = {
        "window_log": table_log + 3,
        "hash_log": table_log,
        "chain_log": table_log,
        "search_log": 6,
    }
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY, min_match=5, **table_params
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress


def train_dictionaries(doc_freqs: pa.Table) -> tuple[list[bytes], list[bytes]]:
    """Return the windows of the ordinary and toxic dictionaries. Both are empty if either class has no texts.

    ``doc_freqs`` has one row per distinct ``window``, with the number of ``ordinary`` and ``toxic`` texts containing
    it. The row for the empty window holds the total number of texts in each class.
    """
    is_empty = pc.field("window") == b""
    class_totals = doc_freqs.filter(is_empty)
    doc_freqs = doc_freqs.filter(~is_empty)
    doc_freqs = doc_freqs.sort_by(
        [("ordinary", "descending"), ("toxic", "ascending"), ("window", "ascending")]
    )
    windows = doc_freqs["window"].combine_chunks()
    ordinary_counts = doc_freqs["ordinary"].to_numpy()
    toxic_counts = doc_freqs["toxic"].to_numpy()
    if not ordinary_counts.any() or not toxic_counts.any():
        return [], []
    is_candidate = (
        toxic_counts / toxic_counts.sum()
        >= MIN_LIFT * ordinary_counts / ordinary_counts.sum()
    )
    is_selected = is_candidate & (
        _log_likelihood_ratio(doc_freqs, class_totals) >= MIN_EVIDENCE
    )
    ordinary_dict = []
    toxic_dict = windows.filter(is_selected).to_pylist()
    for round_idx, min_doc_freq in enumerate(ROUNDS):
        if round_idx:
            is_pending = is_candidate & ~is_selected
            is_selected[is_pending] = (
                compression_savings(
                    windows.filter(is_pending), ordinary_dict, toxic_dict
                )
                >= RELATED_SAVING
            )
            toxic_dict = windows.filter(is_selected).to_pylist()
        ordinary_dict = _corrected(
            ordinary_dict,
            toxic_dict,
            windows.filter(~is_candidate & (ordinary_counts >= min_doc_freq)),
        )
    return ordinary_dict, toxic_dict


def _corrected(
    ordinary_dict: list[bytes], toxic_dict: list[bytes], benign_windows: pa.Array
) -> list[bytes]:
    """Greedily extend the ordinary dictionary with benign windows that still compress better with the toxic one."""
    compress_ordinary = make_compressor(ordinary_dict)
    compress_toxic = make_compressor(toxic_dict)
    for window in benign_windows.filter(
        compression_savings(benign_windows, ordinary_dict, toxic_dict) >= CLEAR_SAVING
    ).to_pylist():
        if (
            len(compress_ordinary(WINDOW_PREFIX + window + WINDOW_SUFFIX))
            - len(compress_toxic(WINDOW_PREFIX + window + WINDOW_SUFFIX))
            >= CLEAR_SAVING
        ):
            # Match offsets are relative to the end, so prepending leaves the cost of existing entries unchanged.
            ordinary_dict = [window, *ordinary_dict]
            compress_ordinary = make_compressor(ordinary_dict)
    return ordinary_dict


def _log_likelihood_ratio(doc_freqs: pa.Table, class_totals: pa.Table) -> np.ndarray:
    """Return each window's log-likelihood ratio against the null hypothesis of equal frequency in both classes."""
    observed, totals = (
        np.array([table[label].to_numpy() for label in ("ordinary", "toxic")])
        for table in (doc_freqs, class_totals)
    )
    expected = totals / totals.sum() * observed.sum(axis=0)
    return (observed * np.log(np.maximum(observed, 1) / expected)).sum(axis=0)
