import random
import re
from collections import defaultdict

import pytest

from filinglake.llm.chat import ChatTemplate, format_chats, parse_formatted_chats
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    get_executed_plan,
    with_conflicting_columns,
)

# All conversation turns in this file are synthetic.
SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def round_trip_conversations(spark, rows, **options):
    """Format and parse the chats, returning (formatted text, parsed turns, loss texts) per conversation."""
    pieces_df = parse_formatted_chats(
        format_chats(
            with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)), **options
        )
    )
    conversations = defaultdict(lambda: ("", [], []))
    for row in sorted(pieces_df.collect(), key=lambda row: row.piece):
        text, turns, loss_texts = conversations[row.conv_id]
        conversations[row.conv_id] = (
            text + row.formatted,
            turns + list(map(tuple, row.turns)),
            loss_texts + row.loss_texts,
        )
    return dict(conversations)


def test_turns_are_sorted_merged_and_masked(spark):
    rows = [
        (1, 7, "assistant", "Bye"),
        (1, 0, "user", "Hi"),
        (1, 2, "assistant", "😀 </s>"),
        (1, 1, "user", "there"),
    ]
    [piece] = format_chats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert piece.formatted == (
        "<|start|>user<|body|>Hi<|more|>there<|end|><|start|>assistant<|body|>😀 <\\/s><|more|>Bye<|end|>"
    )
    assert [
        piece.formatted[start : start + length] for start, length in piece.loss_spans
    ] == ["😀 <\\/s>", "Bye"]


def test_adversarial_texts_round_trip_for_any_piece_size(spread):
    rng, template = random.Random(0), ChatTemplate()
    fragments = [
        *template.controls,
        "<\\|end|>",
        "[\\\\INST]",
        "<",
        "[",
        "\\",
        "|end|>",
        "/s>",
        "$1",
        "\n",
        "é",
        "",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 5)))

    roles = ["user", "assistant", "assistant", "<|body|>odd<"]
    sizes = [600, *(rng.randint(1, 12) for _ in range(40))]
    rows = [
        (conv_id, turn - 3, rng.choice(roles), make_adversarial_text())
        for conv_id, size in enumerate(sizes)
        for turn in range(size)
    ]
    conversations = round_trip_conversations(spread, rng.sample(rows, len(rows)))
    assert conversations == round_trip_conversations(spread, rows, piece_turns=2)
    for conv_id, (text, turns, loss_texts) in conversations.items():
        assert turns == [row[2:] for row in rows if row[0] == conv_id]
        assert loss_texts == [content for role, content in turns if role == "assistant"]
        assert text.count(template.start) + text.count(template.more) == len(turns)
        assert not any(token in text for token in template.reserved)


def test_edge_case_rows(spark):
    rows = [(1, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (2, None, "user", "last"),
        (2, 5, "user", "b"),
        (2, 5, "user", "a"),
        (2, 5, "user", "a"),
    ]
    conversations = round_trip_conversations(
        spark, [*rows, (2, 5, None, "c"), (None, None, None, None)]
    )
    assert conversations[1][2] == [text or "" for text in EDGE_CASE_TEXTS]
    assert conversations[2][1] == [
        ("", "c"),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert conversations[None] == ("<|start|><|body|><|end|>", [("", "")], [])
    assert round_trip_conversations(spark, []) == {}


def test_splits_large_conversation_with_duplicate_turn_numbers(spread):
    rows = [(None, i % 2, "user", f"{i:04d}") for i in range(2000)] + [
        (None, 1, "assistant", "same")
    ] * 12_000
    rows.append((7, 0, "user", "alone"))
    pieces = (
        parse_formatted_chats(format_chats(spread.createDataFrame(rows, SCHEMA)))
        .orderBy("conv_id", "piece")
        .collect()
    )
    assert max(len(piece.turns) for piece in pieces) == 256
    expected = [row[2:] for row in sorted(rows[:-1], key=lambda row: row[1:])] + [
        ("user", "alone")
    ]
    assert [tuple(turn) for piece in pieces for turn in piece.turns] == expected


def test_no_python_runs_on_executors(spark, corpus):
    pieces_df = parse_formatted_chats(
        format_chats(spark.read.parquet(f"{corpus}/conversations.parquet"))
    )
    assert not re.search("Python|Pandas|Arrow|RDD", get_executed_plan(pieces_df))


@pytest.mark.parametrize(
    "settings", [{"end": "<|start|>"}, {"more": "\n"}, {"reserved": ("<<SYS>>",)}]
)
def test_rejects_template_that_cannot_round_trip(settings):
    with pytest.raises(ValueError):
        ChatTemplate(**settings)
