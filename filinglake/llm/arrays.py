"""Work on a whole Arrow batch of texts at once, inside a task: slicing, splitting into words, hashing."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A task works on about this much text at a time, which bounds its memory. A longer text is worked on alone.
SLICE_BYTES = 2 * 1024 * 1024

# Which bytes make up a word. Every character beyond ASCII counts as a letter.
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
LETTERS = np.array([byte > 127 or bytes([byte]).isalpha() for byte in range(256)])
LETTERS_AND_DIGITS = np.array(
    [byte > 127 or bytes([byte]).isalnum() for byte in range(256)]
)

# The scripts that put no spaces between words.
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Bopomofo}\p{Yi}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """The words of several texts in one binary array. Those of text i lie from ``bounds[i]`` to ``bounds[i + 1]``."""

    values: pa.Array
    bounds: np.ndarray


def split_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """The longest runs of word bytes in each text."""
    data, offsets = buffers(wrap_values(texts, b"", b" "))
    inside = word_bytes[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    return Words(
        from_buffers(data[inside], sizes_to_offsets(ends - starts)),
        np.searchsorted(starts, offsets),
    )


def split_unicode_words(texts: pa.Array) -> Words:
    """The longest runs of Unicode letters, marks and digits. In a script without spaces, each character is a word."""
    data, offsets = buffers(wrap_values(texts, b"", b" "))
    wide = np.flatnonzero(data > 127)
    bounds = np.append(np.flatnonzero(data[wide] >= 0xC0), len(wide))
    characters = from_buffers(data[wide], bounds).cast(pa.string()).dictionary_encode()
    in_word, alone = (
        pc.match_substring_regex(characters.dictionary, kind)
        .take(characters.indices)
        .to_numpy(zero_copy_only=False)
        for kind in (r"[\pL\pM\pN]", _UNSPACED_SCRIPT_PATTERN)
    )
    inside = LETTERS_AND_DIGITS[data]
    inside[wide] = np.repeat(in_word, np.diff(bounds))
    cuts = np.diff(inside, prepend=False)
    cuts[wide[bounds[:-1][alone]]] = cuts[wide[bounds[1:][alone] - 1] + 1] = True
    edges = np.flatnonzero(cuts)
    words = np.flatnonzero(inside[edges])
    starts, ends = edges[words], edges[words + 1]
    return Words(
        from_buffers(data[inside], sizes_to_offsets(ends - starts)),
        np.searchsorted(starts, offsets),
    )


def wrap_values(values: pa.Array, before: bytes, after: bytes) -> pa.Array:
    return pc.binary_join_element_wise(before, values.cast(pa.binary()), after, b"")


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array, and the offsets of its values in them."""
    if len(values) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    parts = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, parts)


def to_list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def list_offsets(values: pa.Array) -> np.ndarray:
    """Where each list starts in ``values.flatten()``. A null list counts as empty."""
    return sizes_to_offsets(pc.list_value_length(values).fill_null(0).to_numpy())


def iter_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a string or binary array into runs of about ``limit`` bytes. There is always at least one run."""
    return (values[start:end] for start, end in runs(buffers(values)[1], limit))


def runs(bounds: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive segments that together have a size of about ``limit``."""
    cuts = np.flatnonzero(np.diff(bounds[:-1] // limit)) + 1
    return zip([0, *cuts.tolist()], [*cuts.tolist(), len(bounds) - 1])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where segments of these sizes start when laid end to end, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, laid end to end."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each segment, which is 0 for an empty one and does not depend on its neighbours."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    filled = np.diff(bounds) > 0
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled])
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, with the finalizer of SplitMix64."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_bytes(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each value of a string or binary array, read eight bytes at a time."""
    data, offsets = buffers(values)
    sizes = np.diff(offsets)
    counts = sizes // 8 + 1
    done = 8 * concat_ranges(0, counts)
    left = np.minimum(np.repeat(sizes, counts) - done, 8)
    eights = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)
    chunks = eights[np.repeat(offsets[:-1], counts) + done] & _LOW_BYTE_MASKS[left]
    return segment_sums(
        mix64(mix64(chunks) + (done + left).view(np.uint64)), sizes_to_offsets(counts)
    )
