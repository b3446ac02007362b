import math
import random
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from filinglake.llm import queries
from filinglake.llm.language import (
    build_codewords,
    identify_language,
    filter_by_language,
    train_language_identifier,
)
from tests.llm.made_up import (
    make_documents,
    make_numbered_documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

SCHEMA = "text string, lang string"

# Nine synthetic languages, which exceeds the class limit for an exhaustive error-correcting output code.
SYNTHETIC_LANGUAGES = {
    f"l{i}": [
        "".join(random.Random(100 * i + j).choices(string.ascii_lowercase, k=2))
        for j in range(25)
    ]
    for i in range(9)
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (prose(rng, 60, syllables), lang)
        for lang, syllables in SYNTHETIC_LANGUAGES.items()
        for _ in range(40)
    ]
    rows += [(None, "l0"), ("123", "digits"), ("unlabelled", None), rows[0]]
    return train_language_identifier(
        with_conflicting_columns(make_documents(spark, rows, SCHEMA)), sample_size=30
    )


@pytest.mark.parametrize(
    "count, distance", [(2, 1), (4, 4), (6, 16), (9, 12), (60, 16)]
)
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(count, distance):
    codes = build_codewords(count)
    assert (codes[:, None] != codes).sum(axis=2)[
        np.triu_indices(count, 1)
    ].min() >= distance
    assert (codes.max(axis=0) == 1).all() and (codes.min(axis=0) == -1).all()


def test_predicts_language_of_unseen_texts(model):
    rng = random.Random(2)
    predictions = model.predict(
        pa.array(
            [prose(rng, 12, syllables) for syllables in SYNTHETIC_LANGUAGES.values()]
        )
    ).to_pylist()
    assert [(row["lang"], row["ambiguous"]) for row in predictions] == [
        (lang, False) for lang in SYNTHETIC_LANGUAGES
    ]


def test_corrects_bit_errors(model):
    margins = 5.0 * model.codes
    margins[:, :4] *= -1
    assert model.chances(margins).argmax(axis=1).tolist() == list(
        range(len(SYNTHETIC_LANGUAGES))
    )


def test_prediction_uses_full_text(model):
    rng = random.Random(3)
    text = f"{prose(rng, 5000, SYNTHETIC_LANGUAGES['l1'])} {prose(rng, 40_000, SYNTHETIC_LANGUAGES['l2'])}"
    assert model.predict(pa.array([text]))[0]["lang"].as_py() == "l2"


def test_flags_only_mixed_language_texts_as_ambiguous(model):
    rng = random.Random(5)
    for second_lang, expected in (("l1", False), ("l2", True)):
        sizes = [rng.randint(12, 600) for _ in range(100)]
        texts = [
            f"{prose(rng, size, SYNTHETIC_LANGUAGES['l1'])} {prose(rng, size, SYNTHETIC_LANGUAGES[second_lang])}"
            for size in sizes
        ]
        predictions = model.predict(pa.array(texts)).to_pylist()
        assert (
            sum(
                row["ambiguous"] == (row["score"] < 0.75) == expected
                for row in predictions
            )
            >= 98
        )


def test_scores_match_reference_decoder(model):
    rng = random.Random(6)
    for text in (
        prose(rng, 2, syllables) for syllables in SYNTHETIC_LANGUAGES.values()
    ):
        suffixes = [
            f" {word}   "[start:]
            for word in text.split()
            for start in range(len(word) + 1)
        ]
        ngrams = [suffix[:size] for suffix in suffixes for size in (2, 3, 4)]
        buckets = [
            int.from_bytes(ngram.encode(), "little") * 0x9E3779B1 % 2**32 >> 14
            for ngram in ngrams
        ]
        margins = [
            sum(float(bit_weights[bucket]) for bucket in buckets)
            / math.sqrt(len(buckets))
            for bit_weights in model.weights
        ]
        likelihoods = [
            math.prod(
                (1 + math.exp(-model.scale * bit * margin)) ** -reliability
                for bit, reliability, margin in zip(*row, margins)
            )
            for row in zip(model.codes, model.trust)
        ]
        assert model.predict(pa.array([text]))[0]["score"].as_py() == pytest.approx(
            max(likelihoods) / sum(likelihoods), rel=1e-4
        )


def test_supports_hundreds_of_languages(spark):
    rng = random.Random(7)
    languages = {
        f"t{i}": ["".join(rng.choices(string.ascii_lowercase, k=3)) for _ in range(8)]
        for i in range(300)
    }
    large_model = train_language_identifier(
        make_documents(
            spark,
            [
                (prose(rng, 60, syllables), lang)
                for lang, syllables in languages.items()
            ],
            SCHEMA,
        )
    )
    predictions = large_model.predict(
        pa.array([prose(rng, 40, syllables) for syllables in languages.values()])
    )
    assert predictions.field("lang").to_pylist() == list(languages)


def test_corpus_without_language_labels_is_not_emptied(spark):
    docs_df = make_documents(
        spark, [("hello", None), ("123", None), (None, None)], SCHEMA
    )
    assert [
        row.text
        for row in corpus_pipeline.keep_clear_languages(
            spark, docs_df, "unused"
        ).collect()
    ] == ["hello"]


def test_edge_case_rows(spark, model):
    rows = identify_language(
        with_conflicting_columns(make_documents(spark, make_edge_case_rows())), model
    ).collect()
    assert [(row.doc_id, row.text) for row in rows] == make_edge_case_rows()
    assert [tuple(row.language) for row in rows[:3]] == [("und", 0.0, True)] * 3
    assert all(
        row.language.lang in SYNTHETIC_LANGUAGES and 0 < row.language.score <= 1
        for row in rows[3:]
    )
    assert identify_language(make_documents(spark, []), model).collect() == []


def test_filter_keeps_only_unambiguous_and_allowed_languages(spark, model):
    rng = random.Random(4)
    docs_df = make_numbered_documents(
        spark,
        [
            prose(rng, 20, SYNTHETIC_LANGUAGES["l0"]),
            prose(rng, 20, SYNTHETIC_LANGUAGES["l5"]),
            "12 😀 …",
            "汉字",
            None,
        ],
    )
    assert [row.doc_id for row in filter_by_language(docs_df, model).collect()] == [
        0,
        1,
    ]
    assert [
        row.doc_id for row in filter_by_language(docs_df, model, ["l5"]).collect()
    ] == [1]
    mixed_df = make_numbered_documents(
        spark,
        [
            f"{prose(rng, 120, SYNTHETIC_LANGUAGES['l0'])} {prose(rng, 80, SYNTHETIC_LANGUAGES['l5'])}"
        ],
    )
    assert [
        filter_by_language(mixed_df, model, allow_mixed=allow_mixed).count()
        for allow_mixed in (False, True)
    ] == [0, 1]


@pytest.mark.parametrize(
    "rows, expected",
    [([], ("und", 0.0, True)), ([("hello there", "xx")], ("xx", 1.0, False))],
)
def test_training_with_zero_or_one_language(spark, rows, expected):
    small_model = train_language_identifier(make_documents(spark, rows, SCHEMA))
    assert (
        tuple(
            identify_language(make_numbered_documents(spark, ["hello"]), small_model)
            .first()
            .language
        )
        == expected
    )


def test_query_accuracy_on_held_out_documents(spark, corpus):
    true_labels = dict(
        queries.read_table(spark, corpus, "documents")
        .select("doc_id", "lang")
        .collect()
    )
    rows = queries.language_predictions(spark, corpus).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
