import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filinglake.llm import decontamination, queries
from filinglake.llm.cgk import (
    PassageIndex,
    WindowTable,
    find_closest_passages,
    size_classes,
)
from filinglake.llm.decontamination import LeakConfig, drop_contaminated, find_leaks
from filinglake.session import materialize
from tests.llm.made_up import (
    make_documents,
    make_numbered_documents,
    make_edge_case_rows,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_edit_distances(pattern, text, match_substring=True):
    """Return the last row of the Levenshtein DP table: the pattern's edit distance at each end position in the text."""
    row = [0 if match_substring else j for j in range(len(text) + 1)]
    for i, pattern_token in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def build_passage_index(ids, texts, max_edit_ratio=0.2, recall=0.97):
    ids, texts = pa.array(ids, pa.int64()), pa.array(texts)
    masks = (
        pc.equal(size_classes(texts), size_class)
        for size_class in pc.unique(size_classes(texts))
    )
    return PassageIndex(
        [
            WindowTable.build(
                ids.filter(mask), texts.filter(mask), max_edit_ratio, recall
            )
            for mask in masks
        ]
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for i in sorted(rng.sample(range(len(words)), num_edits), reverse=True):
        words[i : i + 1] = rng.choice([[], [prose(rng, 1)], [prose(rng, 1), words[i]]])
    return " ".join(words)


@settings(deadline=None, max_examples=500)
@given(st.text("abc", min_size=1, max_size=70), st.text("abcd", max_size=90))
def test_verification_matches_reference_edit_distance(pattern, text):
    codepoint_arrays = (np.array([list(map(ord, chars))]) for chars in (pattern, text))
    distance, start, length = find_closest_passages(
        *codepoint_arrays, np.array([len(pattern)])
    )[:, 0]
    assert (
        distance
        == min(reference_edit_distances(pattern, text))
        == reference_edit_distances(pattern, text[start : start + length], False)[-1]
    )


@pytest.mark.parametrize(
    "share, least_recall", [(0, 1), (0.1, 0.99), (0.2, 0.97), (0.35, 0)]
)
def test_recall_and_distances_against_brute_force(share, least_recall):
    rng = random.Random(0)
    items = [prose(rng, rng.randint(8, 70)) for _ in range(300)]
    index = build_passage_index(range(len(items)), items)
    variants = (
        apply_random_edits(rng, item, int(share * len(item.split()) + 1e-9))
        for item in items
    )
    texts = [
        f"{prose(rng, rng.choice([0, 40]))} {variant} {prose(rng, rng.choice([0, 40]))}"
        for variant in variants
    ]
    min_distances = [
        min(reference_edit_distances(item.split(), text.split()))
        for item, text in zip(items, texts)
    ]
    expected = {
        (i, i, distance)
        for i, distance in enumerate(min_distances)
        if 5 * distance <= len(items[i].split())
    }
    matches_per_text = index.find(pa.array(texts)).to_pylist()
    actual = {
        (i, match["item_id"], match["edit_distance"])
        for i, matches in enumerate(matches_per_text)
        for match in matches
    }
    assert actual <= expected and len(actual) >= least_recall * len(expected)


def test_supports_full_recall_with_very_short_items():
    index = build_passage_index([1, 2], ["yes", "a b c"], 1 / 3, 1.0)
    matches_per_text = index.find(pa.array(["oh yes", "a x c", "no"])).to_pylist()
    assert [
        [(match["item_id"], match["edit_distance"]) for match in matches]
        for matches in matches_per_text
    ] == [[(1, 0)], [(2, 1)], []]


def test_cjk_text_and_unicode_punctuation():
    # These sentences and their edits are synthetic.
    items = [
        "河边的老磨坊每天早上磨多少袋面粉",
        "かわのそばの水車はいつまわりますか",
        "how many sacks does the mill grind",
    ]
    index = build_passage_index(range(3), items)
    texts = [
        f"请问{items[0]}呢",
        "请问：河边的旧磨坊，每天早上磨多少袋面粉？",
        f"Q1{items[1]}ね",
        "«How\u00a0many sacks—does the “mill” grind…»",
        "山上的新学校今天下午没有课",
    ]
    actual = [
        [tuple(match.values()) for match in matches]
        for matches in index.find(pa.array(texts)).to_pylist()
    ]
    assert actual == [
        [(0, 0, 2, 16)],
        [(0, 1, 2, 16)],
        [(1, 0, 1, 17)],
        [(2, 0, 0, 7)],
        [],
    ]


@pytest.mark.parametrize("in_a_burst", [False, True])
@pytest.mark.parametrize("edit", ["", "other", "{} other"])
def test_meets_target_recall_for_each_edit_type(edit, in_a_burst):
    rng = random.Random(4)
    items = [prose(rng, rng.randint(15, 60)) for _ in range(300)]
    variants = []
    for words in map(str.split, items):
        start = rng.randrange(len(words) // 2 if in_a_burst else 5)
        edit_positions = range(start, len(words), 1 if in_a_burst else 5)[
            : len(words) // 5
        ]
        variants.append(
            " ".join(
                edit.format(word) if i in edit_positions else word
                for i, word in enumerate(words)
            )
        )
    matches_per_text = build_passage_index(range(300), items).find(
        pa.array(f"{prose(rng, 9)} {variant} {prose(rng, 9)}" for variant in variants)
    )
    assert (
        sum(
            [match["item_id"] for match in matches] == [i]
            for i, matches in enumerate(matches_per_text.to_pylist())
        )
        >= 0.97 * 300
    )


def test_matches_very_long_item():
    rng = random.Random(5)
    item = prose(rng, 3000)
    with_deletions = " ".join(word for i, word in enumerate(item.split()) if i % 5 != 2)
    matches_per_text = (
        build_passage_index([1], [item])
        .find(
            pa.array([f"so {item}", with_deletions, with_deletions.partition(" ")[2]])
        )
        .to_pylist()
    )
    assert [
        [tuple(match.values()) for match in matches] for matches in matches_per_text
    ] == [[(1, 0, 1, 3000)], [(1, 600, 0, 2400)], []]


def test_short_items_are_flagged_and_min_words_controls_dropping(spark):
    benchmark_df = spark.createDataFrame(
        [(1, "the old mill"), (2, "a b c d"), (3, "?!")], BENCHMARK_SCHEMA
    )
    docs_df = make_numbered_documents(
        spark, ["by the old mill", "A, b, c, d."]
    ).coalesce(1)
    assert [row.leaks for row in find_leaks(docs_df, benchmark_df).collect()] == [
        [(1, 0, 1, 3, True)],
        [(2, 0, 0, 4, False)],
    ]
    assert [
        drop_contaminated(docs_df, benchmark_df, config).count()
        for config in (LeakConfig(), LeakConfig(min_words=1))
    ] == [1, 0]


def test_item_split_across_texts_or_reordered_is_not_a_leak():
    rng = random.Random(1)
    words = prose(rng, 40).split()
    index = build_passage_index([7], [" ".join(words)])
    texts = [
        " ".join(words[:20]),
        " ".join(words[20:]),
        " ".join(rng.sample(words, 40)),
    ]
    assert index.find(pa.array(texts)).to_pylist() == [[], [], []]


@pytest.mark.parametrize("block_chars", [4_000_000, 500])
def test_edge_case_rows_and_items_in_single_or_multiple_blocks(spark, block_chars):
    rng = random.Random(2)
    short_item = prose(rng, 10)
    long_item = prose(rng, 150)
    items = [
        (1, short_item),
        (1, short_item),
        (2, short_item),
        (None, long_item),
        (3, None),
        (4, ""),
        (5, "a"),
    ]
    contaminated_rows = [
        (50, f"{prose(rng, 30_000)} {short_item.upper().replace(' ', ',\n')}"),
        (51, f"{long_item} {long_item}"),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, make_edge_case_rows() + contaminated_rows)
    )
    config = LeakConfig(block_chars=block_chars)
    benchmark_df = with_conflicting_columns(
        spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    rows = find_leaks(docs_df, benchmark_df, config).collect()
    assert [
        (row.doc_id, row.text) for row in rows
    ] == make_edge_case_rows() + contaminated_rows
    assert {row.doc_id: list(map(tuple, row.leaks)) for row in rows if row.leaks} == {
        3: [(5, 0, 0, 1, True)],
        50: [(1, 0, 30_000, 10, False), (2, 0, 30_000, 10, False)],
        51: [(None, 0, 0, 150, False)],
    }
    assert (
        drop_contaminated(docs_df, benchmark_df, config).collect()
        == docs_df.collect()[:-2]
    )


def test_multiple_blocks_materialize_only_matches_even_without_broadcast(
    shuffling, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    rng = random.Random(3)
    items = [prose(rng, 12) for _ in range(4)]
    texts = [
        *items,
        *items,
        " ".join(items),
        None,
        *(prose(rng, 30) for _ in range(40)),
    ]
    docs_df = make_numbered_documents(shuffling, texts)
    benchmark_df = shuffling.createDataFrame(list(enumerate(items)), BENCHMARK_SCHEMA)
    multi_block_config = LeakConfig(block_chars=1)
    assert sorted(
        find_leaks(docs_df, benchmark_df, multi_block_config).collect()
    ) == sorted(find_leaks(docs_df, benchmark_df).collect())
    assert (
        sorted(drop_contaminated(docs_df, benchmark_df, multi_block_config).collect())
        == sorted(docs_df.collect())[9:]
    )
    assert materialized_dfs and all(
        df.count() <= 4 and "text" not in df.columns for df in materialized_dfs
    )


def test_empty_documents_or_benchmark(spark):
    empty_benchmark_df = spark.createDataFrame([], BENCHMARK_SCHEMA)
    single_item_df = spark.createDataFrame([(1, "a b c d e")], BENCHMARK_SCHEMA)
    assert (
        find_leaks(make_numbered_documents(spark, ["a b c d e"]), empty_benchmark_df)
        .first()
        .leaks
        == []
    )
    assert (
        find_leaks(
            make_numbered_documents(spark, ["a"]),
            spark.createDataFrame([(1, None)], BENCHMARK_SCHEMA),
        )
        .first()
        .leaks
        == []
    )
    assert find_leaks(make_documents(spark, []), single_item_df).collect() == []


def test_query_finds_every_verbatim_item_without_shuffle(spark, corpus):
    def read_normalized_texts(table_name):
        rows = queries.read_table(spark, corpus, table_name).collect()
        return {
            row[0]: " ".join(
                ["", *re.findall(r"[^\W_]+", (row.text or "").lower()), ""]
            )
            for row in rows
        }

    docs = read_normalized_texts("documents")
    items = read_normalized_texts("benchmark")
    result_df = queries.benchmark_leaks(spark, corpus)
    distances = {
        (row.doc_id, leak.item_id): leak.edit_distance
        for row in result_df.collect()
        for leak in row.leaks
    }
    verbatim_pairs = {
        (doc_id, item_id)
        for doc_id, text in docs.items()
        for item_id, passage in items.items()
        if passage in text
    }
    assert verbatim_pairs and verbatim_pairs == {
        pair for pair, distance in distances.items() if distance == 0
    }
    assert all(
        min(reference_edit_distances(items[item_id].split(), docs[doc_id].split()))
        == distances[doc_id, item_id]
        for doc_id, item_id in distances
    )
    input_dfs = (
        spark.read.parquet(f"{corpus}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    assert "Exchange" not in get_executed_plan(find_leaks(*input_dfs))
