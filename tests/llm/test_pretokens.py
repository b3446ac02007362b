from itertools import pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from filinglake.llm.pretokens import SPLIT_PATTERN, split_pretokens

TEXT_FRAGMENTS = [
    "'",
    "'s",
    "'re",
    "'ll",
    "'ve",
    "'T",
    *"stmdrelv  \n\t\x1c\x85\xa0 　é中1²٣.!😀́",
]


def split(texts, pattern=SPLIT_PATTERN):
    values, bounds = split_pretokens(
        pa.array(["skipped", *texts], pa.string())[1:], pattern
    )
    return [
        values[start:end].cast(pa.string()).to_pylist()
        for start, end in pairwise(bounds)
    ]


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)))
def test_pretokens_match_reference_regex(texts):
    assert split(texts) == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_pretokens_do_not_cross_document_boundaries():
    assert split(["it'", "s", "we'l", "", "l ", "a  ", "b"]) == [
        ["it", "'"],
        ["s"],
        ["we", "'", "l"],
        [],
        ["l", " "],
        ["a", "  "],
        ["b"],
    ]


@pytest.mark.parametrize(
    "kind, example", [(r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", "\n")]
)
def test_character_classes_match_tiktoken(kind, example):
    characters = [chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000]
    ranks = {bytes([byte]): byte for byte in range(256)}
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=kind, mergeable_ranks=ranks, special_tokens={}
    )
    bounds = split_pretokens(
        pa.array([example + character for character in characters])
    ).bounds.tolist()
    same_class_chars = [
        character
        for character, (start, end) in zip(characters, pairwise(bounds))
        if end - start == 1
    ]
    assert set(same_class_chars) == set(
        bytes(reference_encoding.encode_ordinary("".join(characters))).decode()
    )


def test_custom_pattern_with_capture_groups_returns_full_matches():
    assert split(["12345 ab", ""], r"(\d){1,3}|\D+") == [["123", "45", " ab"], []]
