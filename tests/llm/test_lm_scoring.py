import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from filinglake.llm import queries
from filinglake.llm.lattice import PieceModel
from filinglake.llm.lm_scoring import score_texts, train_scorer
from tests.llm.made_up import (
    make_documents,
    make_numbered_documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

PIECE_MODEL = PieceModel(
    {
        b" a": 5,
        b"ab": 3,
        b"b": 2,
        b"ba": 4,
        b" ab": 1,
        b"aba": 2,
        b"a": 6,
        b" ": 1,
        "é".encode(): 0.5,
    }
)


def enumerate_segmentations(text):
    if not text:
        yield []
    for piece_id, piece in enumerate(PIECE_MODEL.pieces):
        if text.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(text[len(piece) :])
            )


def reference_forward_score(scorer, text):
    """Return the log10 probability from running the forward algorithm byte by byte over the whole text."""
    log_probs = dict(
        zip(
            scorer.pieces.pieces,
            scorer.pieces.log_chances + math.log1p(-scorer.end_chance),
        )
    )
    normalized = b"".join(b" " + word for word in tokens(text)[:-1])
    forward = [0.0]
    for end in range(1, len(normalized) + 1):
        starts = (
            start
            for start in range(max(0, end - 3), end)
            if normalized[start:end] in log_probs
        )
        forward.append(
            np.logaddexp.reduce(
                [forward[start] + log_probs[normalized[start:end]] for start in starts]
            )
        )
    return (forward[-1] + math.log(scorer.end_chance)) / math.log(10)


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def train_reference_word_model(train_texts):
    counts = Counter(token for text in train_texts for token in tokens(text))
    total = counts.total() + len(counts) + 1

    def score_text(text):
        token_counts = [counts[token] for token in tokens(text)]
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            pytest.approx(
                sum(math.log10((count + 1) / total) for count in token_counts)
            ),
        )

    return score_text


def test_forward_and_backward_sum_over_all_segmentations():
    words = [b"ababa", b"b", "abé".encode(), b"\xff\x00"]
    frequencies = np.array([2, 1, 5, 1])
    expected_counts = np.zeros(len(PIECE_MODEL.pieces))
    expected_log_probs = []
    for word, frequency in zip(words, frequencies):
        path_probs = {
            tuple(path): math.exp(PIECE_MODEL.log_chances[path].sum())
            for path in enumerate_segmentations(b" " + word)
        }
        expected_log_probs.append(math.log10(sum(path_probs.values())))
        for path, prob in path_probs.items():
            np.add.at(
                expected_counts, list(path), frequency * prob / sum(path_probs.values())
            )
    assert PIECE_MODEL.log10_chances(pa.array(words)) == pytest.approx(
        expected_log_probs
    )
    assert PIECE_MODEL.expected_uses(pa.array(words), frequencies) == pytest.approx(
        expected_counts
    )


@pytest.mark.parametrize("common_words", [0, 3, 1000])
def test_edge_case_scores_are_independent_of_common_word_limit(spread, common_words):
    rows = [
        *make_edge_case_rows(),
        (20, "ABA ab É é unseen"),
        (21, "ab ab baba"),
        (21, "ab ab baba"),
        (None, "ab"),
    ]
    train_texts = [text for _, text in rows[::2]]
    scorer = train_scorer(
        with_conflicting_columns(make_numbered_documents(spread, train_texts)),
        PIECE_MODEL,
    )
    actual = score_texts(
        with_conflicting_columns(make_documents(spread, rows)), scorer, common_words
    ).collect()
    score_baseline = train_reference_word_model(train_texts)
    expected = [
        (
            doc_id,
            *score_baseline(text),
            pytest.approx(reference_forward_score(scorer, text)),
        )
        for doc_id, text in rows
    ]
    assert len(actual) == len(rows) and all(
        row in list(map(tuple, actual)) for row in expected
    )


def test_handles_empty_input(spark):
    scorer = train_scorer(make_documents(spark, []), PIECE_MODEL)
    assert scorer.pieces.log_chances == pytest.approx(PIECE_MODEL.log_chances)
    assert score_texts(make_documents(spark, []), scorer).collect() == []
    row = score_texts(make_numbered_documents(spark, ["ab a"]), scorer).first()
    assert tuple(row) == (
        0,
        3,
        0,
        0.0,
        pytest.approx(reference_forward_score(scorer, "ab a")),
    )


def test_training_improves_held_out_likelihood_and_scores_scrambled_text_lower(
    spark, tokenizers
):
    rng = random.Random(0)
    initial_model = PieceModel.from_sentencepiece(
        str(tokenizers / "piece_bpe_32k.model")
    )
    trained_model = train_scorer(
        make_numbered_documents(spark, [prose(rng, 200) for _ in range(200)]),
        initial_model,
    ).pieces
    words = prose(rng, 300).split()
    scrambled = pa.array(["".join(rng.sample(word, len(word))) for word in words])
    assert np.exp(trained_model.log_chances).sum() == pytest.approx(1)
    assert (
        trained_model.log10_chances(pa.array(words)).sum()
        > 0.8 * initial_model.log10_chances(pa.array(words)).sum()
    )
    assert (
        trained_model.log10_chances(pa.array(words)).sum()
        > 0.8 * trained_model.log10_chances(scrambled).sum()
    )


def test_query_counts_only_training_documents(spark, corpus):
    texts = dict(
        queries.read_table(spark, corpus, "documents")
        .select("doc_id", "text")
        .collect()
    )
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in texts}
    train_texts = [text for doc_id, text in texts.items() if not held_out[doc_id]]
    score_baseline = train_reference_word_model(train_texts)
    n_train_tokens = sum(len(tokens(text)) for text in train_texts)
    rows = queries.language_model_scores(spark, corpus).collect()
    actual = {
        row.doc_id: (
            row.held_out,
            row.train_tokens,
            row.n_tokens,
            row.n_known,
            row.base_score,
        )
        for row in rows
    }
    assert actual == {
        doc_id: (held_out[doc_id], n_train_tokens, *score_baseline(text))
        for doc_id, text in texts.items()
    }
    assert all(-math.inf < row.score < 0 for row in rows)
