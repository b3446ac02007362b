import itertools
import random
import struct
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from filinglake.llm import queries
from filinglake.llm.token_encoder import TokenEncoder
from filinglake.llm.token_files import (
    FileLayout,
    read_token_range,
    read_tokens,
    write_tokens,
)
from tests.llm.made_up import (
    make_documents,
    make_edge_case_rows,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)


def expected_rows(rows, tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], (row[1] or "").encode())
    )
    ids_per_doc = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for _, text in rows
    ]
    offsets = itertools.accumulate(map(len, ids_per_doc), initial=0)
    return [
        (row[0], offset, len(token_ids), token_ids)
        for row, offset, token_ids in zip(rows, offsets, ids_per_doc)
    ]


def collect_sorted_by_offset(df):
    return sorted(map(tuple, df.collect()), key=lambda row: row[1])


@pytest.fixture(scope="module")
def store(spread, tokenizers, tmp_path_factory):
    rng = random.Random(0)
    store_dir = tmp_path_factory.mktemp("store")
    tokenizer_file = tokenizers / "word_bpe_49k.json"
    rows = [
        (doc_id, prose(rng, rng.randint(0, 60)))
        for doc_id in rng.sample(range(3000), 3000)
    ]
    layout = FileLayout(row_group_bytes=16_000, page_bytes=2000)
    write_tokens(
        make_documents(spread, rows),
        str(store_dir),
        TokenEncoder(str(tokenizer_file), 2),
        layout,
    )
    return store_dir, expected_rows(rows, tokenizer_file)


@pytest.mark.parametrize(
    "name, encoding, packed_as",
    [
        ("word_bpe_49k.json", "dictionary", "RLE_DICTIONARY"),
        ("byte_bpe_50k.json", "delta", "DELTA_BINARY_PACKED"),
    ],
)
def test_edge_case_rows_round_trip(
    spark, tokenizers, tmp_path, name, encoding, packed_as
):
    docs = with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    encoder = TokenEncoder(str(tokenizers / name), 2)
    write_tokens(docs, str(tmp_path), encoder, FileLayout(encoding))
    assert collect_sorted_by_offset(read_tokens(spark, str(tmp_path))) == expected_rows(
        make_edge_case_rows(), tokenizers / name
    )
    [parquet_path] = (tmp_path / "tokens").glob("*.parquet")
    assert packed_as in pq.read_metadata(parquet_path).row_group(0).column(4).encodings
    with pytest.raises(AnalysisException):
        write_tokens(docs, str(tmp_path), encoder)


def test_encoder_matches_reference_tokenizer_for_unicode_in_any_word_position(
    tokenizers,
):
    rng = random.Random(1)
    tokenizer_file = tokenizers / "word_bpe_49k.json"
    chars = [
        chr(code)
        for code in (
            *range(0x3400),
            *range(0xA000, 0xAC40),
            *range(0xF900, 0x10000),
            0x1D400,
            0x1F600,
        )
    ]
    texts = [
        f"{char} {char}. x{char}y, {char}{char}s {''.join(rng.choices(chars, k=3))}{char}"
        for char in chars
    ]
    texts += ["".join(rng.choices("aSt'.,1é <|>", k=12)) for _ in range(3000)]
    texts.append("\u1100\u1161 \uac00\u11a8 ΟΔΟΣ. it's.")
    expected = [row[3] for row in expected_rows(enumerate(texts), tokenizer_file)]
    assert TokenEncoder(str(tokenizer_file), 2)(pa.array(texts)).to_pylist() == expected


def test_files_are_sorted_with_multiple_row_groups_and_page_indexes(spark, store):
    store_dir, expected = store
    assert collect_sorted_by_offset(read_tokens(spark, str(store_dir))) == expected
    files = [
        pq.ParquetFile(path)
        for path in sorted((store_dir / "tokens").glob("*.parquet"))
    ]
    assert len(files) == 5 and all(file.num_row_groups > 1 for file in files)
    assert [ids for file in files for ids in file.read()["token_ids"].to_pylist()] == [
        row[3] for row in expected
    ]
    row_group = files[0].metadata.row_group(0)
    assert all(
        row_group.column(i).has_column_index and row_group.column(i).has_offset_index
        for i in range(5)
    )


def test_reads_use_predicate_pushdown_and_column_pruning(spark, store):
    store_dir, expected = store
    filtered_df = (
        read_tokens(spark, str(store_dir))
        .filter("doc_id = 1234")
        .select("start", "n_tokens")
    )
    assert tuple(filtered_df.first()) == expected[1234][1:3]
    assert "EqualTo(doc_id,1234)" in get_executed_plan(
        filtered_df
    ) and "token_ids" not in get_executed_plan(filtered_df)


@pytest.mark.parametrize(
    "start, end",
    [
        (0, 1),
        (777, 790),
        (30_001, 150_003),
        (500, 500),
        (200_000, 10**9),
        (10**8, 10**9),
    ],
)
def test_range_read_matches_token_stream_slice(spark, store, start, end):
    store_dir, expected = store
    segments = collect_sorted_by_offset(
        read_token_range(spark, str(store_dir), start, end)
    )
    assert [token_id for segment in segments for token_id in segment[3]] == [
        token_id for row in expected for token_id in row[3]
    ][start:end]
    assert all(segment[2] == len(segment[3]) > 0 for segment in segments)


def test_handles_empty_input(spark, tokenizers, tmp_path):
    write_tokens(
        make_documents(spark, []),
        str(tmp_path),
        TokenEncoder(str(tokenizers / "word_bpe_49k.json"), 2),
    )
    assert (
        read_tokens(spark, str(tmp_path)).collect()
        == read_token_range(spark, str(tmp_path), 0, 9).collect()
        == []
    )


def test_query_checksums_match_reference(spark, corpus, tokenizers):
    rows = zip(
        *pq.read_table(f"{corpus}/documents.parquet", columns=["doc_id", "text"])
        .to_pydict()
        .values()
    )
    expected = expected_rows(rows, tokenizers / "word_bpe_49k.json")
    checksums = [
        (*row[:3], zlib.crc32(struct.pack(f"<{row[2]}I", *row[3]))) for row in expected
    ]
    assert (
        collect_sorted_by_offset(queries.token_file_checksums(spark, corpus))
        == checksums
    )
