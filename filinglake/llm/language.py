"""Language identification using error-correcting output codes (ECOC).

Each language has a binary codeword. For each bit, a classifier over hashed byte n-grams separates the languages with a
1 from those with a 0. A text is assigned the language whose codeword is nearest to the classifier margins, using the
loss-weighted decoding of Escalera, Pujol and Radeva (2008): each bit is weighted by its reliability for that language.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglake.llm.arrays import (
    LETTERS,
    sizes_to_offsets,
    buffers,
    concat_ranges,
    segment_sums,
    iter_slices,
    split_words,
    wrap_values,
)
from filinglake.llm.frames import bounded_sample, make_text_udf, sanitize_text
from filinglake.operators.rows import repartition_for_compute
from filinglake.session import materialize

UNDETERMINED = "und"
BUCKET_BITS = 18

# Smoothing probability for n-grams absent from a language's training sample.
UNSEEN_PROBABILITY = 1e-6

# A text is ambiguous unless the top language leads the runner-up by at least MIN_LEAD in probability, and at least
# a MIN_FAMILIAR fraction of its n-grams was seen in training.
MIN_LEAD, MIN_FAMILIAR = 0.1, 0.4

# It is also ambiguous if decoding windows of about WINDOW_WORDS words assigns over MIXED_SHARE to another language.
WINDOW_WORDS, MIXED_SHARE = 24, 0.3

_NGRAM_MASKS = np.array([0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """ECOC classifier. ``codes`` (1 or -1) and ``trust`` are shaped (languages, bits); ``weights`` has a row per bit."""

    languages: Sequence[str]
    codes: np.ndarray
    weights: np.ndarray
    seen: np.ndarray
    trust: np.ndarray
    scale: float = 1.0
    mixed_share: float = MIXED_SHARE

    def window_sums(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-window sums (n-grams, seen n-grams, per-bit log-likelihood ratios) and per-text window offsets."""
        words = split_words(pc.utf8_lower(texts), LETTERS)
        word_counts = np.diff(words.bounds)
        window_counts = word_counts // WINDOW_WORDS + 1
        relative_offsets = (
            concat_ranges(0, window_counts)
            * np.repeat(word_counts, window_counts)
            // np.repeat(window_counts, window_counts)
        )
        window_offsets = np.append(
            np.repeat(words.bounds[:-1], window_counts) + relative_offsets,
            words.bounds[-1],
        )
        encoded_words = words.values.dictionary_encode()
        word_indices = encoded_words.indices.to_numpy().astype(np.intp)
        buckets, ngram_offsets = _hash_ngrams(encoded_words.dictionary)
        word_sums = (
            segment_sums(weights[buckets], ngram_offsets)
            for weights in (self.seen, *self.weights)
        )
        sums = [
            segment_sums(values[word_indices], window_offsets)
            for values in chain([np.diff(ngram_offsets)], word_sums)
        ]
        return np.column_stack(sums), sizes_to_offsets(window_counts)

    def chances(self, margins: np.ndarray) -> np.ndarray:
        """Return language probabilities for each row of margins, as a softmax over negated codeword distances."""
        loss_if_one = np.logaddexp(0, -self.scale * margins)
        loss_if_zero = np.logaddexp(0, self.scale * margins)
        distances = (
            loss_if_one @ (self.trust * (self.codes > 0)).T
            + loss_if_zero @ (self.trust * (self.codes < 0)).T
        )
        exp_scores = np.exp(distances.min(axis=1, keepdims=True) - distances)
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> pa.Array:
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        # The first two columns are "undetermined" placeholders that serve as the top two when all others are zero.
        probs = np.zeros((len(texts), 2 + len(self.languages)))
        window_sums, offsets = self.window_sums(texts)
        text_sums = segment_sums(window_sums, offsets)
        other_lang_share = np.zeros(len(texts))
        if self.languages:
            probs[has_letter, 2:] = self.chances(_compute_margins(text_sums))[
                has_letter
            ].round(12)
            ngrams_by_lang = segment_sums(
                (self.chances(_compute_margins(window_sums)) > 0.5)
                * window_sums[:, :1],
                offsets,
            )
            ngrams_by_lang[np.arange(len(texts)), probs[:, 2:].argmax(axis=1)] = 0
            other_lang_share = ngrams_by_lang.max(axis=1)
        second_prob, top_prob = np.sort(probs)[:, -2:].T
        predicted_langs = pa.array([UNDETERMINED, UNDETERMINED, *self.languages]).take(
            probs.argmax(axis=1)
        )
        seen_share, other_lang_share = np.array(
            [text_sums[:, 1], other_lang_share]
        ) / np.maximum(text_sums[:, 0], 1)
        is_ambiguous = (
            (top_prob - second_prob < MIN_LEAD)
            | (seen_share < MIN_FAMILIAR)
            | (other_lang_share > self.mixed_share)
        )
        return pa.StructArray.from_arrays(
            [predicted_langs, top_prob * (1 - other_lang_share), is_ambiguous],
            ["lang", "score", "ambiguous"],
        )


def train_language_identifier(
    df: DataFrame,
    sample_size: int = 2000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a model on at most ``sample_size`` distinct full texts per language. Any number of languages is supported.

    Rows with no language label or no letters are ignored. Without training data, every text is undetermined.
    """
    labelled_df = df.select(
        F.col(lang_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    )
    sample_df = bounded_sample(labelled_df, "lang", sample_size).filter(
        F.col("text").rlike(r"\p{L}")
    )
    sample_df = materialize(repartition_for_compute(sample_df, "text"))
    ngram_counts = sample_df.mapInArrow(
        _count_ngrams, "lang string, bucket bigint, uses double"
    )
    ngram_counts = (
        ngram_counts.groupBy("lang", "bucket")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )

    languages = sorted(pc.unique(ngram_counts["lang"]).to_pylist())
    lang_indices = _places(ngram_counts["lang"], languages)
    buckets = ngram_counts["bucket"].to_numpy()
    counts = ngram_counts["uses"].to_numpy()
    frequencies = counts / np.bincount(lang_indices, counts)[lang_indices]
    codes = build_codewords(len(languages))

    def compute_log_probs(lang_mask: np.ndarray) -> np.ndarray:
        return np.log(
            np.bincount(buckets, frequencies * lang_mask[lang_indices], 2**BUCKET_BITS)
            / lang_mask.sum()
            + UNSEEN_PROBABILITY
        )

    weights = np.array(
        [
            np.float32(compute_log_probs(bit > 0) - compute_log_probs(bit < 0))
            for bit in codes.T
        ]
    )
    seen = np.float32(np.bincount(buckets, minlength=2**BUCKET_BITS) > 0)
    model = LanguageModel(languages, codes, weights, seen, np.ones(codes.shape))
    return _calibrate(model, sample_df) if len(languages) > 1 else model


def identify_language(
    df: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    output_col: str = "language",
) -> DataFrame:
    """Add a struct column with ``lang``, its ``score`` (0 to 1) and an ``ambiguous`` flag, without a shuffle.

    The full text is scored. Texts that are null or have no letters are ``und``, score 0 and are ambiguous. Ties (broken
    by language name), unknown scripts and mixed-language texts are also ambiguous; a mixed text's score is reduced by
    the other language's share. All rows are preserved, empty input yields empty output, and an existing ``output_col``
    is replaced.
    """
    return df.withColumn(output_col, _predict_language(df, model, text_col))


def filter_by_language(
    df: DataFrame,
    model: LanguageModel,
    wanted: Sequence[str] | None = None,
    text_col: str = "text",
    allow_mixed: bool = False,
) -> DataFrame:
    """Return the original rows whose language is unambiguous and, if ``wanted`` lists any languages, among them.

    With ``allow_mixed``, a text in two known languages is assigned the more probable one. If the model has no
    languages, all rows containing a letter are kept, and a non-empty ``wanted`` raises ``ValueError``.
    """
    if not model.languages:
        if wanted:
            raise ValueError("no text had a language to learn from")
        return df.filter(sanitize_text(text_col).rlike(r"\p{L}"))
    prediction = _predict_language(
        df, replace(model, mixed_share=1) if allow_mixed else model, text_col
    )
    return df.filter(
        ~prediction["ambiguous"]
        & prediction["lang"].isin(list(wanted or model.languages))
    )


def build_codewords(num_classes: int) -> np.ndarray:
    """Build one codeword per class: an exhaustive code for a few classes, otherwise the best of many random codes."""
    if num_classes <= 6:
        splits = np.arange(1, 2 ** max(num_classes - 1, 0))
        return 2 * (splits >> np.arange(num_classes)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    balanced_codes = np.tile(
        2 * (np.arange(num_classes) % 2) - 1,
        (math.ceil(10 * math.log2(num_classes)), 1),
    ).T
    candidates = (rng.permuted(balanced_codes, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda codes: (codes @ codes.T)[np.triu_indices(num_classes, 1)].max(),
    )


def _predict_language(df: DataFrame, model: LanguageModel, text_col: str) -> Column:
    return_type = "struct<lang: string, score: double, ambiguous: boolean>"
    return make_text_udf(df.sparkSession, model.predict, return_type)(text_col)


def _calibrate(model: LanguageModel, sample_df: DataFrame) -> LanguageModel:
    """Fit decoding weights and margin scale on one short phrase per text, since full texts are never misclassified."""
    phrases = F.regexp_extract_all("text", F.lit(r"\p{L}{1,40}(?: \p{L}{1,40})?"), 0)
    phrases = sample_df.select(
        "lang", F.xxhash64("text").alias("luck"), phrases.alias("phrases")
    )
    calibration_set = phrases.select(
        "lang", F.get("phrases", F.pmod("luck", F.size("phrases")).cast("int"))
    ).toArrow()
    labels = _places(calibration_set["lang"], model.languages)
    margins = _compute_margins(
        segment_sums(*model.window_sums(calibration_set[1].combine_chunks()))
    )

    correct_counts = np.ones(model.codes.shape)
    np.add.at(correct_counts, labels, margins * model.codes[labels] > 0)
    bit_weights = correct_counts / correct_counts.mean(axis=1, keepdims=True)
    candidates = (
        replace(model, trust=bit_weights, scale=scale)
        for scale in np.geomspace(0.002, 1, 28).tolist()
    )
    return max(
        candidates,
        key=lambda candidate: np.log(
            candidate.chances(margins)[np.arange(len(labels)), labels] + 1e-4
        ).sum(),
    )


def _compute_margins(sums: np.ndarray) -> np.ndarray:
    """Divide each bit's log-likelihood ratio by the square root of the n-gram count."""
    return sums[:, 2:] / np.sqrt(np.maximum(sums[:, :1], 1))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            for texts in iter_slices(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                words, word_counts = pc.value_counts(
                    split_words(pc.utf8_lower(texts), LETTERS).values
                ).flatten()
                buckets, offsets = _hash_ngrams(words)
                bucket_counts = np.bincount(
                    buckets, np.repeat(word_counts.to_numpy(), np.diff(offsets))
                )
                nonzero_buckets = np.flatnonzero(bucket_counts)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(nonzero_buckets)),
                        "bucket": nonzero_buckets,
                        "uses": bucket_counts[nonzero_buckets],
                    }
                )


def _hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the 2-, 3- and 4-byte n-grams of each space-padded word, returning the buckets and per-word offsets."""
    data, offsets = buffers(wrap_values(words, b" ", b"   "))
    counts = np.diff(offsets) - 3
    four_grams = np.ndarray(len(data), "<u4", np.pad(data, (0, 4)), strides=1)[
        concat_ranges(offsets[:-1], counts)
    ]
    buckets = (four_grams[:, None] & _NGRAM_MASKS) * 0x9E3779B1 >> 32 - BUCKET_BITS
    return buckets.ravel().astype(np.intp), sizes_to_offsets(len(_NGRAM_MASKS) * counts)


def _places(labels: pa.ChunkedArray, languages: Sequence[str]) -> np.ndarray:
    return pc.index_in(labels, pa.array(languages, labels.type)).to_numpy()
