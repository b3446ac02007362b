"""Test periodic run detection against a brute-force search over all periods. All texts are synthetic."""

import random
from itertools import product
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from filinglake.llm.periodic_runs import (
    RunThresholds,
    find_runs,
    find_maximal_runs,
    most_repeated_run,
)
from filinglake.llm.suffix_tree import SuffixIndex
from tests.llm.made_up import (
    make_documents,
    make_numbered_documents,
    make_edge_case_rows,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)


def brute_force_runs(words, wanted=RunThresholds()) -> list[tuple[int, int, int]]:
    symbols = np.unique(np.array(words, object), return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(words) // wanted.min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(symbols[period:] == symbols[:-period], prepend=False, append=False)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        meets_thresholds = lengths >= max(wanted.min_words, wanted.min_repeats * period)
        for span in zip(
            starts[meets_thresholds].tolist(), lengths[meets_thresholds].tolist()
        ):
            min_periods.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def brute_force_collapse(text: str | None, wanted=RunThresholds()) -> tuple:
    words = (text or "").encode().split()
    runs = brute_force_runs(words, wanted)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return (
        len(words),
        runs,
        b" ".join(
            word for pos, word in enumerate(words) if pos not in dropped_positions
        ).decode(),
    )


def assert_matches_brute_force(docs, wanted=RunThresholds()):
    rows = find_runs(docs, wanted).select("text", "repeats.*").collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert (
            row.n_words,
            list(map(tuple, row.runs)),
            row.collapsed,
        ) == brute_force_collapse(row.text, wanted)


@given(st.lists(st.integers(0, 2), min_size=1, max_size=40))
def test_suffix_index_computes_ranks_and_longest_common_extensions(symbols):
    index = SuffixIndex(symbols)
    positions = range(len(symbols) + 1)
    assert np.argsort(index.ranks).tolist() == sorted(
        positions, key=lambda start: symbols[start:]
    )
    pairs = [(i, j) for i, j in product(positions, positions) if i != j]
    expected = [len(commonprefix([symbols[i:], symbols[j:]])) for i, j in pairs]
    assert index.common(*np.array(pairs).T).tolist() == expected


def test_runs_match_brute_force_on_all_short_binary_sequences():
    for size in range(11):
        for symbols in map(list, product((0, 1), repeat=size)):
            assert list(
                map(tuple, find_maximal_runs(symbols, RunThresholds(1, 2)))
            ) == brute_force_runs(symbols, RunThresholds(1, 2))


@pytest.mark.parametrize(
    "wanted", [RunThresholds(), RunThresholds(5, 2), RunThresholds(10, 4)]
)
def test_handles_nested_overlapping_and_near_threshold_runs(spark, wanted):
    rng, fibonacci = random.Random(0), ["a", "a b"]
    while len(fibonacci) < 15:
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    texts = [*fibonacci, ("x " * 30 + "y ") * 4, "a b " * 15 + "a b c " * 15]
    for period, length in product(range(1, 14), range(20, 42)):
        run_words = (prose(rng, period).split() * length)[:length]
        texts.append(
            " ".join(
                [
                    prose(rng, rng.randint(0, 2)),
                    *run_words,
                    prose(rng, rng.randint(0, 2)),
                ]
            )
        )
    assert_matches_brute_force(make_numbered_documents(spark, texts), wanted)


def test_collapses_runs_and_selects_most_repeated(spark):
    text = "Buy " + "now\tor never " * 8 + "now! " + "ha\n" * 24 + "HA " + "ho " * 24
    runs_df = find_runs(make_numbered_documents(spark, [text, "no run"])).select(
        "repeats.*"
    )
    repetitive_row, plain_row = runs_df.withColumn(
        "best", most_repeated_run(F.col("runs"))
    ).collect()
    assert list(map(tuple, repetitive_row.runs)) == [
        (1, 24, 3),
        (26, 24, 1),
        (51, 24, 1),
    ]
    assert (repetitive_row.collapsed, tuple(repetitive_row.best), plain_row.best) == (
        "Buy now or never now! ha HA ho",
        (26, 24, 1),
        None,
    )


def test_finds_long_period_run_at_end_of_long_text(spark):
    prefix, pattern = (
        " ".join(f"{letter}{i}" for i in range(size))
        for letter, size in (("h", 100_000), ("w", 50_000))
    )
    result = (
        find_runs(
            make_numbered_documents(
                spark, [f"{prefix} {pattern} {pattern} {pattern} w0"]
            )
        )
        .first()
        .repeats
    )
    assert (
        list(map(tuple, result.runs)) == [(100_000, 150_001, 50_000)]
        and result.collapsed == f"{prefix} {pattern}"
    )


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        make_documents(spark, make_edge_case_rows())
    ).withColumn("repeats", F.lit(1))
    assert_matches_brute_force(docs)
    assert find_runs(
        docs
    ).columns == docs.columns and "Exchange" not in get_executed_plan(find_runs(docs))
    assert find_runs(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        RunThresholds(min_repeats=1)


def test_runs_match_brute_force_on_sample_corpus(spark, corpus):
    assert_matches_brute_force(spark.read.parquet(f"{corpus}/documents.parquet"))
