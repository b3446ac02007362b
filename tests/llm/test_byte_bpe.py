import base64
import hashlib
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from filinglake.llm import queries
from filinglake.llm.byte_bpe import BytePairCodec, decode, encode, round_trip
from filinglake.llm.byte_merges import LONG_PIECE_BYTES
from filinglake.llm.pretokens import SPLIT_PATTERN
from tests.llm.made_up import (
    make_documents,
    make_edge_case_rows,
    get_executed_plan,
    with_conflicting_columns,
)

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def library(tokenizers):
    lines = (
        line.split()
        for line in (tokenizers / "byte_bpe_multi_50k.tiktoken")
        .read_bytes()
        .splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec(tokenizers):
    return queries.load_multilingual_codec(str(tokenizers))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.text(st.characters(max_codepoint=0x7FF)) | st.text("ab '\nsé1.")
    )
)
def test_token_ids_match_tiktoken(codec, library, texts):
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == [
        library.encode_ordinary(text) for text in texts
    ]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5).map(str.encode), unique=True),
    st.randoms(use_true_random=True),
)
def test_merges_match_tiktoken_for_any_piece_length_and_ranks(tokens, rng):
    ranks = BYTE_VOCAB | {token: rank for rank, token in enumerate(tokens, start=256)}
    reference = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    words = ["".join(rng.choices("ab", k=size)) for size in range(2 * LONG_PIECE_BYTES)]
    assert BytePairCodec(ranks).encode(pa.array(words)).to_pylist() == list(
        map(reference.encode_ordinary, words)
    )


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    small_codec = BytePairCodec(
        BYTE_VOCAB | {b"bc": 256, b"ab": 257, b"aa": 258, b"xyz": 259}
    )
    assert small_codec.encode(pa.array(["abc", "aaa", "xyz", "xyzx"])).to_pylist() == [
        [97, 256],
        [258, 97],
        [259],
        [120, 121, 122, 120],
    ]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError):
        BytePairCodec({b"a": 0})


def test_edge_case_rows_round_trip_without_shuffle(spark, codec, library):
    result_df = decode(
        encode(
            with_conflicting_columns(make_documents(spark, make_edge_case_rows())),
            codec,
        ),
        codec,
    )
    rows = result_df.collect()
    assert [(row.doc_id, row.text) for row in rows] == make_edge_case_rows()
    assert [row.token_ids for row in rows] == [
        library.encode_ordinary(row.text or "") for row in rows
    ]
    assert [row.decoded.decode() for row in rows] == [row.text or "" for row in rows]
    assert "Exchange" not in get_executed_plan(result_df)
    single_pass_rows = round_trip(
        result_df.drop("token_ids", "decoded"), codec
    ).collect()
    assert [(row.tokens.ids, row.tokens.decoded) for row in single_pass_rows] == [
        (row.token_ids, row.decoded) for row in rows
    ]


def test_invalid_ids_and_bytes_become_replacement_characters(spark):
    small_codec = BytePairCodec(BYTE_VOCAB)
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([97, None, -1, 999, 98],)], "token_ids array<int>"
    )
    assert [row.decoded.decode() for row in decode(ids_df, small_codec).collect()] == [
        "",
        "",
        "a���b",
    ]
    # The text is deliberately invalid UTF-8.
    assert encode(
        spark.sql("SELECT string(X'61FF') AS text"), small_codec
    ).first().token_ids == list("a�".encode())


def test_empty_input(spark, codec):
    assert decode(encode(make_documents(spark, []), codec), codec).collect() == []


def test_query_digests(spark, corpus, library):
    expected = {}
    for row in pq.read_table(f"{corpus}/documents.parquet").to_pylist():
        ids = library.encode_ordinary(row["text"] or "")
        packed_ids = struct.pack(f"<{len(ids)}I", *ids)
        text_bytes = (row["text"] or "").encode()
        expected[row["doc_id"]] = (
            len(ids),
            hashlib.sha256(packed_ids).hexdigest(),
            hashlib.sha256(text_bytes).hexdigest(),
        )
    assert {
        row[0]: row[1:] for row in queries.byte_bpe_round_trip(spark, corpus).collect()
    } == expected
