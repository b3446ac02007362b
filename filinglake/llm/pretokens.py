"""Pre-tokenization: split texts into the pre-tokens within which BPE merges are applied."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from filinglake.llm.arrays import Words, buffers, from_buffers, list_offsets

# The pre-tokenization pattern used to train the public GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
# Characters with the Unicode White_Space property.
_WHITE_SPACE = r"[\t-\r\x85\pZ]"
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def split_pretokens(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> Words:
    """Return the pattern's matches in each text as bytes.

    The default pattern is vectorized over the whole array using Arrow's Unicode tables, whose letter and number classes
    match tiktoken's. Other patterns use the regex module, which recognizes some letters and numbers tiktoken does not.
    """
    if pattern != SPLIT_PATTERN:
        finditer = regex.compile(pattern).finditer
        tokens = pa.array(
            [[match[0] for match in finditer(text)] for text in texts.to_pylist()],
            pa.list_(pa.string()),
        )
        return Words(tokens.flatten().cast(pa.binary()), list_offsets(tokens))

    data, offsets = buffers(texts)
    char_offsets = _character_bounds(data)
    lead_bytes = data[char_offsets[:-1]]
    non_ascii_bytes = data[data > 127]
    char_classes = np.pad(
        _classify_characters(np.arange(128, dtype=np.uint8)), (0, 128)
    )[lead_bytes]
    char_classes[lead_bytes > 127] = _classify_characters(non_ascii_bytes)
    is_text_boundary = np.zeros(len(char_offsets), bool)
    is_text_boundary[np.searchsorted(char_offsets, offsets)] = True
    token_offsets = char_offsets[
        _is_pretoken_start(lead_bytes, char_classes, is_text_boundary)
    ]
    return Words(
        from_buffers(data, token_offsets), np.searchsorted(token_offsets, offsets)
    )


def _is_pretoken_start(
    lead_bytes: np.ndarray, char_classes: np.ndarray, is_text_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of pre-token starts, given each character's lead byte, class and text boundary flag."""
    # A pre-token is a run of one character class. The last whitespace character before a word is a separate pre-token,
    # unless it is an ASCII space, which attaches to the word.
    before_word = (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_text_boundary[1:-1]
    )
    is_start = is_text_boundary.copy()
    is_start[1:-1] |= (char_classes[:-1] != char_classes[1:]) & ~(
        before_word & (lead_bytes[:-1] == ord(" "))
    )
    is_start[:-2] |= before_word

    apostrophes = np.flatnonzero(is_start[:-1] & (lead_bytes == ord("'")))
    for contraction in _CONTRACTIONS:
        starts = apostrophes
        for offset in range(1, len(contraction)):
            starts = starts[~is_text_boundary[starts + offset]]
            starts = starts[lead_bytes[starts + offset] == contraction[offset]]
        is_start[starts + 1], is_start[starts + len(contraction)] = False, True
    return is_start


def _character_bounds(data: np.ndarray) -> np.ndarray:
    """Return the start offset of each character in a UTF-8 buffer, followed by the end offset of the last one."""
    return np.flatnonzero(np.append(data & 0xC0 != 0x80, True))


def _classify_characters(data: np.ndarray) -> np.ndarray:
    """Classify each character in a UTF-8 buffer as letter, number, whitespace or other."""
    characters = from_buffers(data, _character_bounds(data)).dictionary_encode()
    distinct = characters.dictionary.cast(pa.string())
    masks = (
        pc.utf8_is_alpha(distinct),
        pc.utf8_is_numeric(distinct),
        pc.match_substring_regex(distinct, _WHITE_SPACE),
    )
    classes = np.select(
        [mask.to_numpy(zero_copy_only=False) for mask in masks],
        [_LETTER, _NUMBER, _SPACE],
        _OTHER,
    )
    return classes.astype(np.uint8)[characters.indices.to_numpy()]
