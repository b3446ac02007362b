"""Licence detection: a sparse logistic regression predicts each paragraph's family, and template matching confirms it.

The model is trained with MLlib on augmented templates and sampled negative paragraphs. Inference uses native Spark
expressions, so scanning needs no Python on the executors and does not shuffle the text.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglake.llm import license_templates as wording
from filinglake.llm.frames import bounded_sample, sanitize_text
from filinglake.llm.license_templates import (
    STOP_WORDS,
    NOTICE_PREFIXES,
    NAMES,
    TEMPLATES,
)
from filinglake.operators.rows import with_columns_evaluated_once
from filinglake.session import materialize

UNKNOWN = "unknown"

# To confirm a prediction, a paragraph must contain at least this fraction of both a template's bigrams and its
# distinctive bigrams (those absent from the notices of the unknown class).
MIN_SIMILARITY = 0.7

# Data augmentation: the number of prefixed copies of each template, and the fraction of their words to mask.
COPIES, BLOTTED_WORDS = 15, 0.1

# Keep wrapped lines together. Split after a line that ends a sentence, at a line without words (such as a bare comment
# marker), and before a line that starts with a field name.
PARAGRAPH_BREAK = r"\n(?:[^\p{L}\p{N}\n]*+\n|(?<=[.!?][ \t\r]{0,3}\n)|(?=[^\p{L}\p{N}\n]*+[\w-]++:\s))"

_TEMPLATES_TYPE = "array<array<array<string>>>"

# Matches negated licence clauses, such as "not licensed under the GPL".
_NEGATION_PATTERN = r"\bn(?:ot|ever|o longer)\W++(?:\w++\W++){0,2}?under\b[^.,;]*+"


@dataclass(frozen=True)
class LicenseModel:
    """Trained licence classifier.

    ``families`` starts with the unknown class, and each n-gram has one weight per family. Each template is stored as
    its bigrams and their distinctive subset. ``slope`` and ``shift`` calibrate the log odds of the unknown class.
    """

    families: Sequence[str]
    intercepts: Sequence[float]
    weights: Mapping[str, Sequence[float]]
    templates: Mapping[str, Sequence[Sequence[Sequence[str]]]]
    slope: float = 1.0
    shift: float = 0.0


def train_license_classifier(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    names: Mapping[str, Sequence[str]] = NAMES,
    sample_size: int = 2000,
    separator: str = PARAGRAPH_BREAK,
) -> LicenseModel:
    """Train a classifier on the templates, notices generated from ``names``, and up to ``sample_size`` paragraphs.

    The unknown class consists of hard negatives, unsupported licences and the sampled paragraphs (one per document)
    that match no template. It is calibrated on held-out notice formats, licences and paragraphs.
    """

    def build_notices(
        formats: Sequence[str], unknown_names: Sequence[str]
    ) -> dict[str, list[str]]:
        by_family = {family: names.get(family, []) for family in templates} | {
            UNKNOWN: unknown_names
        }
        return {
            family: [fmt.format(name) for name in aliases for fmt in formats]
            for family, aliases in by_family.items()
        }

    generated = build_notices(wording.NOTICE_FORMATS, wording.OTHER_NAMES)
    curated = {**templates, UNKNOWN: wording.HARD_NEGATIVES}
    labeled = _tokenize_examples(
        docs.sparkSession,
        {family: [*texts, *generated[family]] for family, texts in curated.items()},
    )
    sentences = labeled.select(
        "family", "words", F.array_distinct(_pairs(F.col("words"))).alias("pairs")
    ).collect()
    generic_bigrams = {
        bigram for row in sentences if row.family == UNKNOWN for bigram in row.pairs
    }
    bigrams = {family: [] for family in templates}
    for row in (row for row in sentences if row.family != UNKNOWN and row.pairs):
        bigrams[row.family].append(
            [row.pairs, sorted(set(row.pairs) - generic_bigrams) or row.pairs]
        )
    ngrams = {ngram for row in sentences for ngram in row.words + row.pairs}
    vocabulary = sorted(
        ngram for ngram in ngrams if not set(ngram.split()) <= set(STOP_WORDS)
    )
    families = [UNKNOWN, *sorted(templates)]

    held_out = build_notices(wording.UNSEEN_NOTICE_FORMATS, wording.UNSEEN_NAMES)
    held_out[UNKNOWN] += build_notices(wording.NOTICE_FORMATS, wording.UNSEEN_NAMES)[
        UNKNOWN
    ]
    copies = labeled.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(COPIES))))
    augmented = copies.select(
        "family", _augment_words().alias("words"), F.lit(False).alias("held_out")
    )
    augmented = augmented.union(
        _tokenize_examples(docs.sparkSession, held_out).withColumn(
            "held_out", F.lit(True)
        )
    )
    negatives = _sample_negative_paragraphs(
        docs,
        [template for group in bigrams.values() for template in group],
        sample_size,
        separator,
    )
    examples = materialize(
        augmented.unionByName(negatives)
        .repartition(1)
        .sortWithinPartitions("family", "words")
    )

    label = F.array_position(F.lit(families), F.col("family")) - 1
    training = examples.filter("NOT held_out").select(
        label.alias("label"), _ngrams(F.col("words")).alias("ngrams")
    )
    features = CountVectorizerModel.from_vocabulary(
        vocabulary, "ngrams", "features", binary=True
    ).transform(training)
    lr_model = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40
    ).fit(features)
    weights = dict(
        zip(vocabulary, lr_model.coefficientMatrix.toArray().T.round(3).tolist())
    )
    model = LicenseModel(
        families, lr_model.interceptVector.toArray().round(3).tolist(), weights, bigrams
    )
    return _calibrate(model, examples.filter("held_out"))


def classify_paragraphs(
    docs: DataFrame, model: LicenseModel, separator: str = PARAGRAPH_BREAK
) -> DataFrame:
    """Classify every paragraph of each document, returning doc_id, paragraph (zero-based), text, family and probability.

    ``similarity`` is the paragraph's highest bigram overlap with a template of the predicted family, and determines
    whether the prediction is ``confirmed``. Null text yields one empty paragraph of the unknown class. Ties are broken
    by family name. Columns other than doc_id and text are ignored.
    """
    df = docs.select(
        "doc_id",
        F.posexplode(F.split(sanitize_text("text"), separator)).alias(
            "paragraph", "text"
        ),
    )
    df = _with_odds(with_columns_evaluated_once(df, words=_words(F.col("text"))), model)
    df = with_columns_evaluated_once(
        df, known=1 - _unknown_probability(F.lit(model.slope), F.lit(model.shift))
    )
    is_known = F.col("known") > 0.5
    max_odds = F.array_max("odds")
    best_family = F.get(
        F.lit(list(model.families)), F.array_position("odds", max_odds).cast("int")
    )
    df = with_columns_evaluated_once(
        df,
        family=F.when(is_known, best_family).otherwise(UNKNOWN),
        probability=F.when(
            is_known, F.col("known") * max_odds / _array_sum("odds")
        ).otherwise(1 - F.col("known")),
    )
    templates = F.try_element_at(
        _nested_literal(model.templates, f"map<string, {_TEMPLATES_TYPE}>"), "family"
    )
    df = with_columns_evaluated_once(
        df, similarity=_template_similarity(_pairs(F.col("words")), templates)
    )
    confirmed = F.coalesce(F.col("similarity") >= MIN_SIMILARITY, F.lit(False)).alias(
        "confirmed"
    )
    return df.select(
        "doc_id", "paragraph", "text", "family", "probability", "similarity", confirmed
    )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, separator: str = PARAGRAPH_BREAK
) -> DataFrame:
    """Return one row per doc_id with has_license, confirmed ``licenses``, ``unconfirmed`` families and n_paragraphs.

    "All rights reserved" marks a document as proprietary only if no other licence is confirmed. Rows with the same
    doc_id, including null, are treated as one document. Null or empty text has no licence; empty input returns no rows.
    """
    confirmed = F.collect_set(F.when(F.col("confirmed"), F.col("family")))
    is_rights_reserved = (F.col("family") == "proprietary") & F.col("text").rlike(
        r"(?i)all\W+rights\W+reserved"
    )
    explicit_licenses = F.collect_set(
        F.when(F.col("confirmed") & ~is_rights_reserved, F.col("family"))
    )
    predicted = F.collect_set(F.nullif("family", F.lit(UNKNOWN)))
    return (
        classify_paragraphs(docs, model, separator)
        .groupBy("doc_id")
        .agg(
            F.bool_or("confirmed").alias("has_license"),
            F.sort_array(
                F.when(F.size(explicit_licenses) > 0, explicit_licenses).otherwise(
                    confirmed
                )
            ).alias("licenses"),
            F.sort_array(F.array_except(predicted, confirmed)).alias("unconfirmed"),
            F.count("*").alias("n_paragraphs"),
        )
    )


def _augment_words() -> Column:
    """Add a notice prefix and mask some words. Short notices are not masked, as one word may be the only identifier."""

    def mask_word(word: Column, index: Column) -> Column:
        is_sampled = (
            F.pmod(F.xxhash64("words", "copy", index), F.lit(100)) < 100 * BLOTTED_WORDS
        )
        return F.when(is_sampled & (F.size("words") > 10), "?").otherwise(word)

    prefix = F.get(F.lit(NOTICE_PREFIXES), F.col("copy") % len(NOTICE_PREFIXES))
    return F.concat(_words(prefix), F.transform("words", mask_word))


def _sample_negative_paragraphs(
    docs: DataFrame, templates: Sequence, sample_size: int, separator: str
) -> DataFrame:
    texts = docs.select(
        F.lit(UNKNOWN).alias("family"), sanitize_text("text").alias("text")
    )
    text_hash = F.xxhash64("text")
    paragraphs = F.split("text", separator)
    words = _words(F.get(paragraphs, F.pmod(text_hash, F.size(paragraphs)).cast("int")))
    df = with_columns_evaluated_once(
        bounded_sample(texts, "family", sample_size), words=words
    )
    template_bigrams = sorted(
        {bigram for template in templates for bigram in template[0]}
    )
    df = with_columns_evaluated_once(
        df,
        pairs=F.filter(
            _pairs(F.col("words")), lambda bigram: bigram.isin(template_bigrams)
        ),
    )
    df = df.filter(
        _template_similarity(
            F.col("pairs"), _nested_literal(templates, _TEMPLATES_TYPE)
        )
        < MIN_SIMILARITY
    )
    return df.select(
        "family",
        "words",
        (F.pmod(F.shiftright(text_hash, 32), F.lit(4)) == 0).alias("held_out"),
    )


def _calibrate(model: LicenseModel, held_out: DataFrame) -> LicenseModel:
    """Apply Platt scaling, using a grid search for the slope and shift that minimize held-out log loss."""
    grid = (
        _with_odds(held_out, model)
        .withColumn("slope", F.explode(F.lit([0.5, 0.75, 1.0, 1.5, 2.0])))
        .withColumn("shift", F.explode(F.lit([step / 2 for step in range(-6, 7)])))
    )
    unknown_prob = _unknown_probability(F.col("slope"), F.col("shift"))
    loss = -F.log(
        F.when(F.col("family") == UNKNOWN, unknown_prob).otherwise(1 - unknown_prob)
        + 1e-9
    )
    best = (
        grid.groupBy("slope", "shift")
        .agg(F.sum(loss).alias("loss"))
        .sort("loss", "slope", "shift")
        .first()
    )
    return replace(model, slope=best.slope, shift=best.shift)


def _with_odds(df: DataFrame, model: LicenseModel) -> DataFrame:
    """Add the ``odds`` of each family against the unknown class, using the in-vocabulary n-grams of ``words``."""
    weights = _nested_literal(model.weights, "map<string, array<double>>")
    features = F.array_distinct(
        F.filter(_ngrams(F.col("words")), lambda ngram: ngram.isin(*model.weights))
    )
    odds = F.aggregate(
        features,
        _nested_literal(model.intercepts, "array<double>"),
        lambda acc, ngram: F.zip_with(
            acc, weights[ngram], lambda logit, weight: logit + weight
        ),
        lambda logits: F.transform(
            F.slice(logits, 2, len(model.families)),
            lambda logit: F.exp(F.least(logit - logits[0], F.lit(600))),
        ),
    )
    return with_columns_evaluated_once(df, odds=odds)


def _unknown_probability(slope: Column, shift: Column) -> Column:
    return 1 / (1 + F.pow(_array_sum("odds"), slope) * F.exp(-shift))


def _template_similarity(bigrams: Column, templates: Column) -> Column:
    def overlap_ratio(template_bigrams: Column) -> Column:
        return F.size(F.array_intersect(bigrams, template_bigrams)) / F.size(
            template_bigrams
        )

    return F.array_max(
        F.transform(
            templates,
            lambda template: F.array_min(F.transform(template, overlap_ratio)),
        )
    )


def _tokenize_examples(
    spark: SparkSession, sentences: Mapping[str, Sequence[str]]
) -> DataFrame:
    families = F.explode(
        _nested_literal(sentences, "map<string, array<string>>")
    ).alias("family", "texts")
    return (
        spark.range(1)
        .select(families)
        .select("family", F.explode(F.transform("texts", _words)).alias("words"))
    )


def _words(text: Column) -> Column:
    """Lowercase and tokenize text, dropping punctuation and negated clauses and normalizing "licence" and numbers."""
    cleaned = F.replace(
        F.regexp_replace(F.lower(text), _NEGATION_PATTERN, " "),
        F.lit("licenc"),
        F.lit("licens"),
    )
    normalized = F.regexp_replace(cleaned, r"[0-9]++(?:\.[0-9]++)*+", "0")
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)


def _pairs(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return F.array_compact(
        F.zip_with(
            words, next_words, lambda left, right: F.concat(left, F.lit(" "), right)
        )
    )


def _ngrams(words: Column) -> Column:
    return F.concat(words, _pairs(words))


def _array_sum(column: str) -> Column:
    return F.aggregate(column, F.lit(0.0), lambda acc, x: acc + x)


def _nested_literal(value: Mapping | Sequence, schema: str) -> Column:
    """Build a nested literal from JSON. The optimizer constant-folds it, so it is parsed only once."""
    return F.from_json(F.lit(json.dumps(value)), schema)
