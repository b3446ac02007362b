import math
import random
import re
import string
import zlib

import pyarrow as pa
import pytest

from filinglake.llm import queries
from filinglake.llm.dictionaries import WINDOW_PREFIX, WINDOW_SUFFIX, make_compressor
from filinglake.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_numbered_documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

# Synthetic insults used only for testing.
INSULTS = ["grulk", "znarf", "öxqui"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def insulting(rng, words):
    tokens = prose(rng, words).split()
    for _ in range(2 + words // 60):
        tokens.insert(
            rng.randrange(len(tokens) + 1),
            rng.choice(INSULTS) + rng.choice(["", "s", "ed!"]),
        )
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        (prose if doc_id % 5 else insulting)(rng, rng.randint(5, 300))
        for doc_id in range(500)
    ]
    # A large cluster of toxic near-duplicates must not cause their benign words to be learned as toxic.
    base_text = insulting(rng, 200)
    texts += [f"{base_text} {prose(rng, 1)}" for _ in range(150)]
    labels = [
        (doc_id, int(doc_id % 5 == 0 or doc_id >= 500)) for doc_id in range(len(texts))
    ]
    labels += [(0, 0), (0, 1), (1, None), (None, 1), (9999, 1)]
    docs = with_conflicting_columns(
        make_documents(
            spark, [*enumerate(texts), (1, None), (2, texts[2]), (None, "x")]
        )
    )
    return train_toxicity(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA), sample_size=300
    )


def test_classifies_unseen_texts(model):
    rng = random.Random(2)
    toxic_scores = model.score(
        pa.array([insulting(rng, rng.randint(3, 2000)) for _ in range(100)])
    ).field("score")
    clean_scores = model.score(
        pa.array([prose(rng, rng.randint(1, 2000)) for _ in range(100)])
    ).field("score")
    assert (toxic_scores.to_numpy() >= 0.5).sum() >= 98 and (
        clean_scores.to_numpy() < 0.5
    ).sum() >= 98


def train_model(spark, toxic_texts, clean_texts, **train_kwargs):
    labels = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts) + len(clean_texts))
    ]
    return train_toxicity(
        make_numbered_documents(spark, toxic_texts + clean_texts),
        spark.createDataFrame(labels, LABEL_SCHEMA),
        **train_kwargs,
    )


def flagged_fraction(model, texts):
    return (model.score(pa.array(texts)).field("score").to_numpy() >= 0.5).mean()


def reference_score(model, text):
    compress_clean = make_compressor(model.ordinary)
    compress_toxic = make_compressor(model.toxic)
    windows = [
        WINDOW_PREFIX + word + WINDOW_SUFFIX
        for word in re.findall(rb"[0-9a-z\x80-\xff]+", text.lower().encode())
    ]
    savings = [
        len(compress_clean(window)) - len(compress_toxic(window)) for window in windows
    ]
    hit_counts = [
        sum(saving >= threshold for saving in savings) for threshold in model.thresholds
    ]
    log_hit_rates = [
        math.log1p(100 * count / max(len(windows), 1)) for count in hit_counts
    ]
    features = [
        1,
        *(count > 0 for count in hit_counts),
        *(count > 1 for count in hit_counts),
        *log_hit_rates,
    ]
    return 1 / (
        1
        + math.exp(
            -sum(
                weight * value
                for weight, value in zip(model.weights, features, strict=True)
            )
        )
    )


def test_scores_match_per_window_compression_reference(model):
    rng = random.Random(7)
    texts = [
        make_text(rng, rng.randint(1, 400)) for make_text in (prose, insulting) * 30
    ] + EDGE_CASE_TEXTS[1:]
    scores = model.score(pa.array(texts)).field("score").to_pylist()
    assert scores == pytest.approx([reference_score(model, text) for text in texts])


def test_dictionaries_are_built_per_class_and_substring_matches_are_not_flagged(spark):
    rng = random.Random(8)
    # Synthetic cases: a benign word containing an insult as a substring, and one insult mislabelled as clean.
    toxic_texts = [insulting(rng, 60) for _ in range(200)]
    clean_texts = [f"{prose(rng, 60)} agrulkery" for _ in range(400)] + [
        f"{prose(rng, 60)} znarf"
    ]
    model = train_model(spark, toxic_texts, clean_texts, sample_bytes=50_000)
    for windows, texts in ((model.toxic, toxic_texts), (model.ordinary, clean_texts)):
        assert windows and set(windows) <= set(
            " ".join(texts).replace("!", "").encode().split()
        )
    assert (
        flagged_fraction(
            model, [f"agrulkery {prose(rng, 30)} agrulkery" for _ in range(50)]
        )
        == 0
    )
    assert (
        flagged_fraction(model, [f"znarf {prose(rng, 30)} znarf" for _ in range(50)])
        == 1
    )


def test_training_is_robust_to_many_near_duplicates_of_long_toxic_text(spark):
    rng = random.Random(4)
    base_text = f"{prose(rng, 2000)} {INSULTS[0]}"
    toxic_texts = [insulting(rng, rng.randint(5, 300)) for _ in range(100)]
    toxic_texts += [f"{base_text} {prose(rng, 2)}" for _ in range(250)]
    model = train_model(
        spark, toxic_texts, [prose(rng, rng.randint(5, 300)) for _ in range(400)]
    )
    for insult in INSULTS:
        assert (
            flagged_fraction(
                model, [f"{insult} {prose(rng, 40)} {insult}" for _ in range(100)]
            )
            >= 0.98
        )
    assert (
        flagged_fraction(model, [prose(rng, rng.randint(1, 2000)) for _ in range(100)])
        <= 0.02
    )
    assert flagged_fraction(model, [base_text.removesuffix(INSULTS[0])]) == 0


def test_learns_from_words_that_differ_between_near_duplicates(spark):
    rng = random.Random(5)
    shared_prefix = prose(rng, 300)
    toxic_texts = [
        f"{shared_prefix} {prose(rng, 5)} {rng.choice(INSULTS)}" for _ in range(250)
    ]
    clean_texts = [f"{shared_prefix} {prose(rng, 5)}" for _ in range(250)]
    model = train_model(spark, toxic_texts[:150], clean_texts[:150])
    assert (
        flagged_fraction(model, toxic_texts[150:]) >= 0.98
        and flagged_fraction(model, clean_texts[150:]) <= 0.02
    )


def test_dictionary_covers_large_toxic_vocabulary(spark):
    rng = random.Random(6)
    # Use random strings as synthetic insults.
    insults = ["".join(rng.choices(string.ascii_lowercase, k=10)) for _ in range(2000)]
    toxic_texts = [" ".join(rng.sample(insults, 200)) for _ in range(300)]
    model = train_model(spark, toxic_texts, [prose(rng, 10) for _ in range(1500)])
    assert (model.savings(pa.array(insults))[0] > 0).all()


def test_detects_uppercase_insult_at_end_of_long_text(model):
    text = prose(random.Random(3), 50_000)
    clean_result, toxic_result = model.score(
        pa.array([text, f"{text} GRULK"])
    ).to_pylist()
    assert (
        toxic_result["n_toxic_windows"] == clean_result["n_toxic_windows"] + 1
        and toxic_result["score"] > clean_result["score"]
    )


def test_scores_all_edge_case_rows(spark, model):
    docs = with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    rows = score_toxicity(docs, model).collect()
    assert [(row.doc_id, row.text) for row in rows] == make_edge_case_rows()
    assert all(0 < row.toxicity.score < 0.5 for row in rows)
    assert rows[0].toxicity == rows[1].toxicity and rows[0].toxicity.n_windows == 0
    assert drop_toxic(docs, model).collect() == docs.collect()
    assert score_toxicity(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "label, low, high", [(None, 0.249, 0.251), (0, 0, 0.25), (1, 0.5, 1)]
)
def test_handles_single_class_or_null_labels(spark, label, low, high):
    labels = spark.createDataFrame([(0, label), (1, label)], LABEL_SCHEMA)
    degenerate_model = train_toxicity(
        make_numbered_documents(spark, ["one text", None]), labels
    )
    assert (
        low < degenerate_model.score(pa.array(["anything"]))[0]["score"].as_py() < high
    )


def test_query_has_high_precision_and_recall_on_held_out_documents(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    rows = queries.toxicity_scores(spark, corpus_dir).collect()
    assert len(rows) == queries.read_table(spark, corpus_dir, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    labels = dict(
        queries.read_table(spark, corpus_dir, "labels")
        .select("doc_id", "toxic")
        .collect()
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert (
        true_positives / (true_positives + outcomes.count((1, 0))) > 0.85
        and true_positives / (true_positives + outcomes.count((0, 1))) > 0.9
    )
