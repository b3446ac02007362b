"""Encode text to token ids from a ``tokenizers`` file, minimising library calls without changing the output."""

import string
import unicodedata
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from filinglake.llm.arrays import (
    SLICE_BYTES,
    buffers,
    from_buffers,
    list_offsets,
    to_list_array,
    iter_slices,
    split_words,
)
from filinglake.llm.lookup_tables import TokenIdCache

# If this text gives the same ids whole and word by word, per-word encoding is assumed to be safe for all input.
_PROBE_TEXT = " It's  1 2,\t3 .\r\nA\x0bé \u0301x\x0c 中 文 ' s of the New York. MacÉtoile, ΟΔΟΣ! straße? 中文: end;\n\n"


class TokenEncoder:
    """Encodes texts without special tokens and appends ``end_id`` to each.

    If the tokenizer encodes words independently, each distinct word is encoded once. Normalisation and pre-tokenization
    then dominate the library's runtime, so plain alphabetic words are normalised with a per-character lookup table and
    passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._end_id = end_id
        self._remembered = TokenIdCache(self._new_ids)
        self._spellings = {ord(" "): " "}

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [self._encode(batch) for batch in iter_slices(texts, 4 * SLICE_BYTES)]
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        if self._works_by_word:
            words = split_words(texts)
            dict_encoded = words.values.dictionary_encode()
            ids = self._word_ids(dict_encoded.dictionary).take(dict_encoded.indices)
            offsets = list_offsets(ids)[words.bounds]
        else:
            ids = pa.array(
                list(map(self._library_ids, texts.to_pylist())), pa.list_(pa.int32())
            )
            offsets = list_offsets(ids)
        return to_list_array(
            np.insert(ids.flatten().to_numpy(), offsets[1:], self._end_id),
            offsets + np.arange(len(offsets)),
        )

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Encode distinct words, looking up stems and trailing punctuation separately to improve the cache hit rate."""
        words = words.cast(pa.string())
        stems = pc.ascii_rtrim(words, string.punctuation)
        data, offsets = buffers(words)
        last_chars = pc.utf8_slice_codeunits(stems, -1)
        plain_chars = [
            char
            for char in pc.unique(last_chars).to_pylist()
            if "\0" not in self._spelled(char)
        ]
        can_split = pc.and_(
            pc.utf8_is_alpha(stems),
            pc.is_in(last_chars, pa.array(plain_chars, pa.string())),
        )
        stem_sizes = pc.binary_length(pc.if_else(can_split, stems, words)).to_numpy()
        split_offsets = np.append(
            np.column_stack([offsets[:-1], offsets[:-1] + stem_sizes]), offsets[-1]
        )
        segments = from_buffers(data, split_offsets).dictionary_encode()
        ids = self._remembered(segments.dictionary).take(segments.indices)
        return to_list_array(ids.flatten(), list_offsets(ids)[::2])

    def _new_ids(self, words: pa.Array) -> pa.Array:
        words = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        tokenize = self._tokenizer.model.tokenize
        ids, offsets = [], [0]
        for word, normalized in zip(words, self._spelled(" ".join(words)).split(" ")):
            use_fast_path = "\0" not in normalized and unicodedata.is_normalized(
                "NFKC", word
            )
            ids += (
                [token.id for token in tokenize(normalized)]
                if use_fast_path
                else self._library_ids(word)
            )
            offsets.append(len(ids))
        return to_list_array(pa.array(ids, pa.int32()), np.array(offsets))

    def _spelled(self, text: str) -> str:
        self._spellings |= {
            ord(char): self._spell(char)
            for char in set(text)
            if ord(char) not in self._spellings
        }
        return text.translate(self._spellings)

    def _spell(self, char: str) -> str:
        """Return a character's normalised form inside a word, or NUL if it is not a letter or splits the word."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if not (char.isalpha() and normalizer and pre_tokenizer):
            return "\0"
        pre_tokens = pre_tokenizer.pre_tokenize_str(
            normalizer.normalize_str(f"a{char}a")
        )
        return pre_tokens[0][0][1:-1] if len(pre_tokens) == 1 else "\0"

    def _library_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    @cached_property
    def _works_by_word(self) -> bool:
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join(
            [_PROBE_TEXT, *(f"{token} a{token}a" for token in added_tokens)]
        )
        return (
            self._library_ids(probe)
            == self._word_ids(split_words(pa.array([probe])).values)
            .flatten()
            .to_pylist()
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer
