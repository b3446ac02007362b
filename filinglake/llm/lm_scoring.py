"""Language model scoring: the probability of a whole text, marginalized over all subword segmentations.

Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Pieces never cross word
boundaries, so a text's lattice is a chain of word lattices and its probability is the product of theirs. Pieces come
from an existing vocabulary, whose scores are the initial values and the prior for weights fitted to the training texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.llm.arrays import (
    Words,
    sizes_to_offsets,
    to_list_array,
    segment_sums,
    split_words,
)
from filinglake.llm.frames import (
    TEXT_SETTINGS,
    BroadcastModel,
    make_text_udf,
    sanitize_text,
)
from filinglake.llm.lattice import PieceModel
from filinglake.llm.lookup_tables import Lexicon
from filinglake.operators.joins import lookup, prevent_broadcast
from filinglake.session import materialize, apply_default_settings

# Limits on the number and byte length of the frequent words broadcast to every task. Other words are looked up by join.
MAX_COMMON_WORDS = 2**18
MAX_COMMON_WORD_BYTES = 48

# The end token is counted as the empty word, which cannot occur in any text.
_END_TOKEN = b""
_PARTIAL_SCORES_TYPE = "struct<n_words: bigint, n_common: bigint, common_logs: double, log10_chance: double, rare: array<binary>>"


@dataclass(frozen=True)
class LanguageScorer:
    """A fitted subword model, with the training word frequency table (``word``, ``uses``) and its totals."""

    pieces: PieceModel
    end_chance: float
    words: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int


def train_scorer(
    docs: DataFrame, vocabulary: PieceModel, em_steps: int = 1, text: str = "text"
) -> LanguageScorer:
    """Count word frequencies, then fit the piece weights by expectation maximization over the distinct words.

    Null text is treated as empty, and rows are not deduplicated. Empty input leaves the vocabulary's scores unchanged.
    """
    apply_default_settings(docs.sparkSession, TEXT_SETTINGS)
    partial_counts = docs.select(sanitize_text(text)).mapInArrow(
        _count_words, "word binary, uses bigint"
    )
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    )
    is_end = F.col("word") == _END_TOKEN
    totals = word_counts.select(
        F.sum(F.when(is_end, F.col("uses"))), F.sum("uses"), F.count("*")
    ).first()
    n_texts, n_tokens, n_distinct = (total or 0 for total in totals)

    pieces, n_pieces = vocabulary, n_tokens - n_texts
    for _ in range(em_steps):
        piece_counts = _expected_piece_counts(word_counts.filter(~is_end), pieces)
        pieces = vocabulary.refitted(piece_counts)
        n_pieces = float(piece_counts.sum())
    return LanguageScorer(
        pieces,
        (n_texts + 1) / (n_texts + n_pieces + 2),
        word_counts,
        n_texts,
        n_tokens,
        n_distinct,
    )


def score_texts(
    docs: DataFrame, scorer: LanguageScorer, max_common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Score each (doc_id, text) row, returning doc_id, n_tokens, n_known (seen in training), base_score and score.

    ``score`` is the text's log10 probability under the subword model. ``base_score`` is the baseline from a word-level
    model with add-one smoothing. Null or empty text is scored as just the end token. Rows with null or duplicate ids are
    scored normally, and other columns are ignored.
    """
    common_words = _most_frequent_words(scorer.words, max_common_words)
    score_udf = make_text_udf(
        docs.sparkSession,
        _PartialScorer(scorer.pieces.stopping(scorer.end_chance), common_words),
        _PARTIAL_SCORES_TYPE,
    )
    text = sanitize_text("text")
    partial_scores = docs.select(
        "doc_id", F.xxhash64(text).alias("version"), score_udf(text).alias("sums")
    )
    partial_scores = materialize(partial_scores.select("doc_id", "version", "sums.*"))

    rare_words = partial_scores.select(
        "doc_id", "version", F.explode("rare").alias("word")
    )
    rare_words = lookup(
        rare_words, prevent_broadcast(scorer.words), ["word"], "inner"
    ).drop("word")
    # Duplicate rows share a group and each contributes its rare words, so divide those totals by the number of copies.
    n_copies = F.count("n_words")
    totals = (
        partial_scores.drop("rare")
        .unionByName(rare_words, allowMissingColumns=True)
        .groupBy("doc_id", "version")
        .agg(
            n_copies.cast("int").alias("copies"),
            (F.max("n_words") + 1).alias("n_tokens"),
            (
                F.max("n_common") + F.call_function("div", F.count("uses"), n_copies)
            ).alias("known_words"),
            (
                F.max("common_logs")
                + F.coalesce(F.sum(F.log10(F.col("uses") + 1)) / n_copies, F.lit(0))
            ).alias("logs"),
            F.max("log10_chance").alias("log10_chance"),
        )
    )
    log_total = math.log10(scorer.tokens + scorer.distinct_tokens + 1)
    return totals.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "doc_id",
        "n_tokens",
        (F.col("known_words") + min(scorer.texts, 1)).alias("n_known"),
        (
            F.col("logs") + math.log10(scorer.texts + 1) - F.col("n_tokens") * log_total
        ).alias("base_score"),
        (F.col("log10_chance") + math.log10(scorer.end_chance)).alias("score"),
    )


def _words(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            pc.value_counts(_words(batch[0]).values).flatten(), ["word", "uses"]
        )
        yield pa.record_batch({"word": [_END_TOKEN], "uses": [batch.num_rows]})


def _expected_piece_counts(word_counts: DataFrame, pieces: PieceModel) -> np.ndarray:
    broadcast_model = BroadcastModel(word_counts.sparkSession, pieces)

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            broadcast_model.value.expected_uses(batch["word"], batch["uses"].to_numpy())
            for batch in batches
        )
        if len(piece_ids := np.flatnonzero(counts)):
            yield pa.record_batch({"piece": piece_ids, "uses": counts[piece_ids]})

    totals = (
        word_counts.mapInArrow(count_pieces, "piece bigint, uses double")
        .groupBy("piece")
        .sum("uses")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), len(pieces.pieces))


def _most_frequent_words(word_counts: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` of the most frequent words. The cutoff comes from a histogram to avoid a global sort."""
    word_counts = word_counts.filter(F.length("word") <= MAX_COMMON_WORD_BYTES)
    bucket = F.floor(8 * F.log2("uses"))
    running_total, cutoff = 0, -1
    for cutoff, count in sorted(
        word_counts.groupBy(bucket).count().collect(), reverse=True
    ) + [(-1, limit + 1)]:
        if (running_total := running_total + count) > limit:
            break
    return word_counts.filter(bucket > cutoff).toArrow()


class _PartialScorer:
    """Computes each text's partial scores from broadcast data and lists the ``rare`` words whose counts need a join."""

    def __init__(self, pieces: PieceModel, common_words: pa.Table):
        self._pieces = pieces
        self._common = Lexicon(common_words["word"].combine_chunks())
        # The extra last entry is a sentinel for all rare words. Each worker scores and caches common words on first use.
        self._logs = np.append(np.log10(common_words["uses"].to_numpy() + 1), 0)
        self._chances = np.full(len(self._logs), np.nan)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = _words(texts)
        encoded = words.values.dictionary_encode()
        common_ids = self._common.find(encoded.dictionary)
        log_probs = self._chances[common_ids]
        misses = np.flatnonzero(np.isnan(log_probs) | (common_ids < 0))
        log_probs[misses] = self._chances[common_ids[misses]] = (
            self._pieces.log10_chances(encoded.dictionary.take(misses))
        )

        word_ids = encoded.indices.to_numpy().astype(np.intp)
        is_rare = (common_ids < 0)[word_ids]
        n_words = np.diff(words.bounds)
        n_rare = segment_sums(is_rare.astype(np.int64), words.bounds)
        fields = {
            "n_words": n_words,
            "n_common": n_words - n_rare,
            "common_logs": segment_sums(self._logs[common_ids][word_ids], words.bounds),
            "log10_chance": segment_sums(log_probs[word_ids], words.bounds),
            "rare": to_list_array(
                words.values.filter(is_rare), sizes_to_offsets(n_rare)
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))
