import itertools
import math
import random
import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from filinglake.llm import queries, queries_sql
from filinglake.llm.minhash import MinHash
from filinglake.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_numbered_documents,
    prose,
    with_conflicting_columns,
)


def make_shingles(text, size=5):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        " ".join(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    } - {""}


def brute_force_clusters(texts):
    shingles, roots = [make_shingles(text) for text in texts], list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if shingles[i] and 100 * len(shingles[i] & shingles[j]) >= 80 * len(
            shingles[i] | shingles[j]
        ):
            min_root, max_root = sorted((roots[i], roots[j]))
            roots = [min_root if root == max_root else root for root in roots]
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id, 1)
        for doc_id, root in enumerate(roots)
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = prose(rng, 1)
    return " ".join(words)


def test_clusters_match_brute_force_on_adversarial_inputs(spread):
    rng = random.Random(0)
    base_text = prose(rng, 120)
    shared_prefix = prose(rng, 90)
    chain_words = prose(rng, 400).split()
    texts = [apply_random_edits(rng, base_text, rng.randint(0, 5)) for _ in range(250)]
    texts += [f"{shared_prefix} {prose(rng, rng.randint(4, 40))}" for _ in range(120)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += (
        [prose(rng, rng.randint(1, 8)) for _ in range(40)]
        + EDGE_CASE_TEXTS * 2
        + ["A  b", "a\nB", "É b", "é b"]
    )
    rng.shuffle(texts)
    assert sorted(
        map(
            tuple,
            find_near_duplicates(
                make_numbered_documents(spread, texts), block_nodes=16
            ).collect(),
        )
    ) == brute_force_clusters(texts)


def test_finds_duplicates_ranked_below_false_candidates(spark):
    # With so few hashes, similarity estimates are noisy, so a text's only true match can rank anywhere among its candidates.
    rng = random.Random(1)
    shared_prefix = prose(rng, 60)
    suffixes = [prose(rng, 12) for _ in range(40)]
    texts = [
        f"{shared_prefix} {suffix} {last_word}"
        for last_word in ("one", "two")
        for suffix in suffixes
    ]
    coarse_minhash = MinHash(bands=6, band_rows=1)
    assert sorted(
        map(
            tuple,
            find_near_duplicates(
                make_numbered_documents(spark, texts), coarse_minhash
            ).collect(),
        )
    ) == brute_force_clusters(texts)


def test_jaccard_threshold_is_exact(spark):
    words = prose(random.Random(2), 208).split()
    texts = [
        " ".join(words[start:end])
        for start, end in ((0, 104), (0, 84), (104, 208), (104, 187))
    ]
    assert [
        row.component_id
        for row in sorted(
            find_near_duplicates(make_numbered_documents(spark, texts)).collect()
        )
    ] == [0, 0, 2, 3]


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    rng = random.Random(3)
    minhash = MinHash()
    n_texts = 400
    texts = [prose(rng, 104).split() for _ in range(n_texts)]
    prefixes = pa.array(
        [" ".join(words[:size]) for size in (104, 84, 34) for words in texts]
    )
    signatures = np.array(
        [
            np.frombuffer(row, "<u2")
            for row in minhash.sketch(prefixes).field("signature").to_pylist()
        ]
    )
    matches = (signatures[:n_texts] == signatures[n_texts : 2 * n_texts]).sum(axis=1)
    assert matches.mean() / 160 == pytest.approx(0.8, abs=0.01)
    assert matches.std() == pytest.approx(math.sqrt(160 * 0.8 * 0.2), rel=0.15)
    for i in range(n_texts):
        assert minhash.survivors(
            signatures, i, np.array([i + 2 * n_texts, i + n_texts])
        ).tolist() == [i + n_texts]


def test_pruning_bound_matches_beta_posterior():
    min_matches = MinHash(miss_probability=1e-3).fewest_matches[0]
    grid = np.linspace(0, 1, 100_001)

    def compute_posterior_tail(matches):
        density = grid**matches * (1 - grid) ** (32 - matches)
        return density[grid >= 0.8].sum() / density.sum()

    assert (
        compute_posterior_tail(min_matches - 1)
        < 1e-3
        <= compute_posterior_tail(min_matches)
    )


@pytest.mark.parametrize("session", ["spark", "shuffling"])
def test_deduplication_keeps_one_unmodified_row_per_cluster(request, session):
    text = prose(random.Random(4), 50)
    rows = [
        (5, text),
        (2, text.upper()),
        (2, text.upper()),
        (3, None),
        (4, None),
        (6, "x"),
        (6, "y"),
        (None, text),
    ]
    docs = with_conflicting_columns(
        make_documents(request.getfixturevalue(session), rows)
    )
    deduplicated_rows = drop_near_duplicates(docs).collect()
    assert sorted(row.doc_id or 0 for row in deduplicated_rows) == [0, 2, 3, 4, 6]
    assert all(row in docs.collect() for row in deduplicated_rows)


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, corpus):
    conn = duckdb.connect()
    conn.read_parquet(f"{corpus}/documents.parquet").create_view("documents")
    expected = sorted(conn.sql(queries_sql.NEAR_DUPLICATE_GROUPS).fetchall())
    assert (
        sorted(map(tuple, queries.near_duplicate_groups(spark, corpus).collect()))
        == expected
    )
