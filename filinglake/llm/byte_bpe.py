"""Byte-level BPE encoding and decoding from a merge ranks file, producing the same token ids as tiktoken.

Lookup has two tiers. A minimal perfect hash resolves pre-tokens that exactly match a vocabulary entry. The rest are
merged using a heap over a linked list of their bytes, in O(n log n) time for a pre-token of any length.
"""

import base64
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.llm.arrays import buffers, from_buffers, list_offsets, to_list_array
from filinglake.llm.byte_merges import ByteMerger
from filinglake.llm.frames import BroadcastModel, make_text_udf
from filinglake.llm.lookup_tables import TokenIdCache, Lexicon
from filinglake.llm.pretokens import SPLIT_PATTERN, split_pretokens


class BytePairCodec:
    """A byte-level BPE tokenizer in which a token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._pattern = pattern
        self._vocabulary = Lexicon(pa.array(list(ranks), pa.binary()))
        self._whole_ids = to_list_array(
            pa.array(list(ranks.values()), pa.int32()), np.arange(len(ranks) + 1)
        )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self._merged = TokenIdCache(ByteMerger(ranks))

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "BytePairCodec":
        """Load a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        pretokens = split_pretokens(texts, self._pattern)
        dict_encoded = pretokens.values.dictionary_encode()
        lookup_indices = self._vocabulary.find(dict_encoded.dictionary)
        oov_indices = np.flatnonzero(lookup_indices < 0)
        lookup_indices[oov_indices] = len(self._whole_ids) + np.arange(len(oov_indices))
        id_lookup = pa.concat_arrays(
            [self._whole_ids, self._merged(dict_encoded.dictionary.take(oov_indices))]
        )
        ids = id_lookup.take(lookup_indices[dict_encoded.indices.to_numpy()])
        return to_list_array(ids.flatten(), list_offsets(ids)[pretokens.bounds])

    def decode(self, ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        data, offsets = buffers(
            tokens.fill_null("\ufffd".encode()) if tokens.null_count else tokens
        )
        return from_buffers(data, offsets[list_offsets(ids)])


def encode(
    docs: DataFrame,
    codec: BytePairCodec,
    text_col: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Add a column with the token ids of each full text. Adds no special tokens and requires no shuffle.

    Null or empty text produces no ids. All rows are preserved, including duplicates, and empty input produces empty
    output. An existing ``output_col`` is overwritten.
    """
    return docs.withColumn(
        output_col,
        make_text_udf(docs.sparkSession, codec.encode, "array<int>")(text_col),
    )


def decode(
    df: DataFrame,
    codec: BytePairCodec,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add a column with the decoded bytes of each id list. They are valid UTF-8 if the ids encode a complete text.

    A null or empty list decodes to empty bytes, and a null or unknown id to the Unicode replacement character. All rows
    are preserved, and an existing ``output_col`` is overwritten.
    """
    broadcast_codec = BroadcastModel(df.sparkSession, codec)

    @F.arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return broadcast_codec.value.decode(id_lists)

    return df.withColumn(output_col, decode_udf(ids_col))


def round_trip(
    docs: DataFrame,
    codec: BytePairCodec,
    text_col: str = "text",
    output_col: str = "tokens",
) -> DataFrame:
    """Encode and decode in a single pass, which is cheaper than two. Edge cases are handled as in ``encode``.

    Adds a struct with the token ``ids``, those ids ``packed`` as little-endian 32-bit integers, and ``decoded`` bytes.
    """

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        packed = from_buffers(
            ids.flatten().to_numpy().astype("<u4"), 4 * list_offsets(ids)
        )
        return pa.StructArray.from_arrays(
            [ids, packed, codec.decode(ids)], ["ids", "packed", "decoded"]
        )

    return_type = "struct<ids: array<int>, packed: binary, decoded: binary>"
    return docs.withColumn(
        output_col,
        make_text_udf(docs.sparkSession, encode_and_decode, return_type)(text_col),
    )
