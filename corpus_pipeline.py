"""Corpus preprocessing: language and toxicity filters, near-deduplication, decontamination, then byte-level BPE.

A corpus directory contains the ``documents``, ``labels`` and ``benchmark`` Parquet tables. Each stage consumes the full
output of the previous one, and all but the last return document rows unchanged, including any extra columns. No stage
truncates text, and empty input produces empty output. Duplicate rows get the same result in every stage except
near-deduplication, which keeps one of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglake.llm import byte_bpe
from filinglake.llm.decontamination import drop_contaminated
from filinglake.llm.frames import sanitize_text
from filinglake.llm.language import filter_by_language, train_language_identifier
from filinglake.llm.near_duplicates import drop_near_duplicates
from filinglake.llm.queries import load_multilingual_codec, read_table
from filinglake.llm.toxicity import drop_toxic, train_toxicity
from filinglake.session import new_scratch_path


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or do not confidently match a language labelled in the corpus.

    A text may mix two of those languages. If the corpus has no language labels, every text with a letter is kept.
    """
    return filter_by_language(docs, train_language_identifier(docs), allow_mixed=True)


def keep_civil_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts with a toxicity probability above 0.5. Null and empty texts are scored as having no toxic words."""
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, sf_dir, "labels")))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that share 80% of their five-word shingles, keeping the lowest id.

    Rows with no words or no id are always kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that contain a benchmark item with up to 20% of its words edited. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's doc_id, token_ids, n_tokens and whether the ids decode to its text. Null text has no ids."""
    return byte_bpe.round_trip(docs, load_multilingual_codec()).select(
        "doc_id",
        F.col("tokens.ids").alias("token_ids"),
        F.size("tokens.ids").cast("bigint").alias("n_tokens"),
        (F.col("tokens.decoded") == sanitize_text("text").cast("binary")).alias(
            "round_trip"
        ),
    )


STAGES = [
    ("language_id", keep_clear_languages),
    ("toxicity", keep_civil_texts),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages in order, materializing each result under ``output`` (default: a new shared scratch directory)."""
    output = output or new_scratch_path(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output}/{name}")
    return docs
