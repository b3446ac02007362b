import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from filinglake.llm.arrays import hash_bytes, iter_slices, split_words
from filinglake.llm.frames import bounded_sample
from filinglake.llm.lookup_tables import TokenIdCache, Lexicon, PerfectHash


@settings(deadline=None)
@given(st.lists(st.text(" \t\n\x0b\x1caé中")), st.integers(0, 2))
def test_split_words_matches_bytes_split(texts, offset):
    words = split_words(pa.array(texts, pa.string())[offset:])
    actual = [
        words.values[start:end].to_pylist()
        for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [text.encode().split() for text in texts[offset:]]


@settings(deadline=None)
@given(
    st.lists(
        st.binary(max_size=20)
        | st.lists(st.sampled_from([b"\0", b"a" * 8, b"b" * 8])).map(b"".join)
    )
)
def test_hashes_are_equal_iff_values_are_equal(values):
    hashes = hash_bytes(pa.array(values, pa.binary())).tolist()
    assert len(set(hashes)) == len(set(values)) == len(set(zip(hashes, values)))


def test_slices_cover_all_values_in_order():
    texts = pa.array(["abc", "", "x" * 50, "de", "f" * 9, "g"])
    slices = list(iter_slices(texts, 10))
    assert len(slices) > 1 and pa.concat_arrays(slices) == texts


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 50_000])
def test_perfect_hash_is_minimal_and_detects_unknown_keys(count):
    keys = np.random.default_rng(count).permutation(2 * count + 5).astype(np.uint64)
    table = PerfectHash(keys[:count])
    assert sorted(table.slots(keys[:count])) == list(range(count))
    assert table.find(keys).tolist() == [*range(count), *[-1] * (count + 5)]


def test_lexicon_lookup_returns_indices():
    lexicon = Lexicon(pa.array([b"a", b"", b"long enough for two chunks"]))
    assert lexicon.find(
        pa.array([b"", b"b", b"long enough for two chunks", b"a"])
    ).tolist() == [1, -1, 2, 0]


@pytest.mark.parametrize("max_bytes, asked_for", [(10_000, 3), (1, 5)])
def test_cache_encodes_each_word_once_until_full(max_bytes, asked_for):
    cache_misses = []

    def encode(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [list(word) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = TokenIdCache(encode, max_bytes)
    assert cache(pa.array([b"ab", b"c"])).to_pylist() == [[97, 98], [99]]
    assert cache(pa.array([b"c", b"", b"ab"])).to_pylist() == [[99], [], [97, 98]]
    assert len(cache_misses) == asked_for


def test_sample_is_bounded_per_label_and_independent_of_partitioning(spark):
    label = F.when(F.col("id") < 30, "rare").when(F.col("id") < 5030, "common")
    df = spark.range(6000).withColumn("label", label)
    sample = sorted(bounded_sample(df, "label", 100).collect())
    assert [(row.label, row.weight) for row in sample] == [("rare", 1.0)] * 30 + [
        ("common", 50.0)
    ] * 100
    assert sorted(bounded_sample(df.repartition(3), "label", 100).collect()) == sample
