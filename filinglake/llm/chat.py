"""Chat formatting for supervised fine-tuning, using only native Spark expressions.

Consecutive turns with the same role are merged into one message, with a separator so that the turns can be parsed back
out. Each conversation is split into pieces with a bounded number of turns, to spread very long ones across tasks.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filinglake.operators.joins import broadcast_if_fits
from filinglake.operators.ranking import with_running_count
from filinglake.session import materialize

TURNS_PER_CHUNK = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the message format: ``start``, the role, ``body``, the turn texts separated by ``more``, then ``end``.

    These four delimiters and the ``reserved`` strings are control strings. In a role or text, they are escaped with a
    backslash after the first character. Already escaped forms are escaped again, so content cannot inject a turn and
    escaping is reversible.
    """

    start: str = "<|start|>"
    body: str = "<|body|>"
    more: str = "<|more|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"

    def __post_init__(self):
        well_formed = all(
            re.fullmatch(r"[<\[][^<>\[\]\\]+[>\]]", control)
            for control in self.controls
        )
        if not well_formed or len({self.start, self.body, self.more, self.end}) < 4:
            raise ValueError(
                "control strings must differ and be one name in <> or [], without a backslash"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.start, self.body, self.more, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._openings(""), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.when(
            text.contains("\\"), F.regexp_replace(text, self._openings(r"\\"), "$1")
        ).otherwise(text)

    def _openings(self, suffix: str) -> str:
        """Build a regex for the first character of a control string, at any escape depth, followed by ``suffix``."""
        escaped = "|".join(
            re.escape(control[0]) + r"\\*+" + re.escape(control[1:])
            for control in self.controls
        )
        return rf"(?=[<\[])(?={escaped})(.){suffix}"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    piece_turns: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows into one row per conversation and ``piece`` of consecutive turn numbers.

    Concatenating ``formatted`` in piece order gives the full conversation, regardless of piece size. ``loss_spans`` is
    the loss mask: the zero-based start and length, in code points within the piece, of each text of the trained role.
    ``continued_role`` is set when a piece continues the previous message. ``is_whole`` flags single-piece conversations.

    A null text or role is treated as empty. Null turn numbers sort last, ties are broken by role and then text, and
    duplicate rows are kept as separate turns. Rows with a null conv_id form one conversation. Other columns are ignored,
    and empty input gives empty output.
    """
    turn_number = F.coalesce(F.col("turn").cast("bigint"), F.lit(2**63 - 1))
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    piece = F.call_function("div", F.col("number"), F.lit(piece_turns)).alias("piece")
    df = _renumber_tied_turns(
        turns.select("conv_id", turn_number.alias("number"), role, text),
        piece,
        2 * piece_turns,
    )
    df = df.select("conv_id", piece, F.struct("number", "role", "text").alias("turn"))
    pieces = (
        df.unionByName(_get_adjacent_roles(df), allowMissingColumns=True)
        .groupBy("conv_id", "piece")
        .agg(
            F.sort_array(F.collect_list("turn")).alias("turns"),
            F.max("role_before").alias("role_before"),
            F.max("role_after").alias("role_after"),
        )
    )
    first_role, last_role = (
        F.try_element_at("turns", F.lit(index))["role"] for index in (1, -1)
    )
    merged = pieces.select(
        "conv_id",
        "piece",
        _merge_turns(F.col("turns")).alias("messages"),
        F.when(F.col("role_before") == first_role, first_role).alias("continued_role"),
        F.col("role_after").eqNullSafe(last_role).alias("stays_open"),
        F.expr("role_before IS NULL AND role_after IS NULL AS is_whole"),
    )
    rendered = merged.select(
        "conv_id",
        "piece",
        "continued_role",
        "is_whole",
        _build_segments(template).alias("segments"),
    )
    return rendered.select(
        "conv_id",
        "piece",
        F.array_join("segments.text", "").alias("formatted"),
        _loss_spans(F.col("segments")).alias("loss_spans"),
        "continued_role",
        "is_whole",
    )


def parse_formatted_chats(
    pieces: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each formatted piece and add its unescaped ``turns`` (role and text) and ``loss_texts`` as columns."""
    with_header = F.concat(
        _format_header(template, F.col("continued_role")),
        F.substr("formatted", F.lit(len(template.more) + 1)),
    )
    without_end_markers = F.replace(
        F.coalesce(with_header, "formatted"), F.lit(template.end)
    )
    messages = F.array_remove(
        F.split(without_end_markers, re.escape(template.start)), ""
    )
    separator = f"{re.escape(template.body)}|{re.escape(template.more)}"

    def parse_turns(parts: Column) -> Column:
        role = template.unescape(parts[0]).alias("role")
        texts = F.slice(parts, 2, F.size(parts))
        return F.transform(
            texts, lambda text: F.struct(role, template.unescape(text).alias("text"))
        )

    def extract_span_text(span: Column) -> Column:
        return F.substr("formatted", span["start"] + 1, span["length"])

    return pieces.withColumns(
        {
            "turns": F.flatten(
                F.transform(
                    F.transform(messages, lambda message: F.split(message, separator)),
                    parse_turns,
                )
            ),
            "loss_texts": F.transform(
                F.transform("loss_spans", extract_span_text), template.unescape
            ),
        }
    )


def _renumber_tied_turns(df: DataFrame, piece: Column, max_turns: int) -> DataFrame:
    """Renumber the turns of conversations where tied turn numbers would make a piece exceed ``max_turns``."""
    df = df.withColumn("key", F.struct("conv_id"))
    piece_sizes = df.groupBy("key", piece).count()
    skewed_keys = materialize(
        piece_sizes.filter(F.col("count") > max_turns).select("key").distinct()
    )
    if skewed_keys.isEmpty():
        return df
    skewed_keys = broadcast_if_fits(skewed_keys)
    order_cols = ["number", "role", "text"]
    counts = (
        df.join(skewed_keys, "key", "semi")
        .groupBy("key", "conv_id", *order_cols)
        .agg(F.count("*").alias("ties"))
    )
    # Explode duplicate rows in two stages, since there may be too many for a single array.
    last_number = F.col("below") + F.col("ties") - 1
    run_starts = F.explode(F.sequence("below", last_number, F.lit(10_000)))
    runs = with_running_count(counts, ["key"], order_cols).withColumn("run", run_starts)
    turn_numbers = F.explode(
        F.sequence("run", F.least(F.col("run") + 9_999, last_number))
    )
    renumbered = (
        runs.repartition("key", "run")
        .withColumn("number", turn_numbers)
        .select(df.columns)
    )
    return df.join(skewed_keys, "key", "anti").unionByName(renumbered)


def _get_adjacent_roles(df: DataFrame) -> DataFrame:
    """Return the roles just before and after each piece of a multi-piece conversation, without reading any text."""
    turn_role = F.struct("turn.number", "turn.role")
    boundaries = df.groupBy("conv_id", "piece").agg(
        F.min(turn_role).alias("first"), F.max(turn_role).alias("last")
    )
    window = Window.partitionBy("conv_id").orderBy("piece")
    prev_role = F.lag("last.role").over(window)
    next_role = F.lead("first.role").over(window)
    adjacent_roles = boundaries.select(
        "conv_id",
        "piece",
        prev_role.alias("role_before"),
        next_role.alias("role_after"),
    )
    return adjacent_roles.dropna("all", subset=["role_before", "role_after"])


def _merge_turns(turns: Column) -> Column:
    """Merge sorted turns into messages, each holding a role and the texts of its consecutive turns."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last = F.try_element_at(messages, F.lit(-1))
        same_role = last["role"] == turn["role"]
        texts = F.when(
            same_role, F.concat(last["texts"], F.array(turn["text"]))
        ).otherwise(F.array(turn["text"]))
        completed = F.when(
            same_role, F.slice(messages, 1, F.size(messages) - 1)
        ).otherwise(messages)
        return F.concat(
            completed,
            F.array(F.struct(turn["role"].alias("role"), texts.alias("texts"))),
        )

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role: string, texts: array<string>>>"),
        append_turn,
    )


def _format_header(template: ChatTemplate, role: Column) -> Column:
    return F.concat(F.lit(template.start), template.escape(role), F.lit(template.body))


def _build_segments(template: ChatTemplate) -> Column:
    """Return a piece's delimiters and escaped texts in order, each with a ``trained`` flag for the loss mask."""

    def make_segment(text: Column, trained: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(trained).alias("trained"))

    def render_message(message: Column, message_idx: Column) -> Column:
        is_continued = (message_idx == 0) & F.col("continued_role").isNotNull()
        stays_open = (message_idx == F.size("messages") - 1) & F.col("stays_open")

        def render_turn(text: Column, turn_idx: Column) -> Column:
            prefix = F.when(is_continued | (turn_idx > 0), template.more).otherwise(
                _format_header(template, message["role"])
            )
            return F.array(
                make_segment(prefix),
                make_segment(
                    template.escape(text), message["role"] == template.trained_role
                ),
            )

        suffix = make_segment(F.when(stays_open, "").otherwise(template.end))
        return F.concat(
            F.flatten(F.transform(message["texts"], render_turn)), F.array(suffix)
        )

    return F.flatten(F.transform("messages", render_message))


def _loss_spans(segments: Column) -> Column:
    def add_segment(acc: Column, segment: Column) -> Column:
        length = F.length(segment["text"])
        span = F.struct(acc["at"].alias("start"), length.alias("length"))
        spans = F.when(
            segment["trained"], F.concat(acc["spans"], F.array(span))
        ).otherwise(acc["spans"])
        return F.struct((acc["at"] + length).alias("at"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    return F.aggregate(
        segments,
        F.struct(F.lit(0).alias("at"), empty_spans.alias("spans")),
        add_segment,
    )["spans"]
