"""Queries that run each operator over the full tables of a corpus directory with production settings.

The directory contains the ``documents``, ``labels``, ``benchmark`` and ``embeddings`` Parquet tables. Vocabularies are
read from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable.
"""

import os
import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglake.llm import byte_bpe, neighbours
from filinglake.llm.arrays import list_offsets
from filinglake.llm.decontamination import find_leaks
from filinglake.llm.embedding_dedup import find_embedding_duplicates
from filinglake.llm.frames import in_fold
from filinglake.llm.language import identify_language, train_language_identifier
from filinglake.llm.lattice import PieceModel
from filinglake.llm.licenses import scan_licenses, train_license_classifier
from filinglake.llm.lm_scoring import score_texts, train_scorer
from filinglake.llm.minhash import MinHash
from filinglake.llm.near_duplicates import find_near_duplicates
from filinglake.llm.token_encoder import TokenEncoder
from filinglake.llm.token_files import read_tokens, write_tokens
from filinglake.llm.toxicity import score_toxicity, train_toxicity
from filinglake.session import new_scratch_path
from filinglake.sources.files import repartition_small_scan


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    df = spark.read.parquet(f"{corpus_dir}/{name}.parquet")
    return repartition_small_scan(df) if name == "documents" else df


def load_multilingual_codec(tokenizer_dir: str | None = None) -> byte_bpe.BytePairCodec:
    return byte_bpe.BytePairCodec.from_file(
        _vocabulary(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    )


def byte_bpe_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every text, returning its token count and digests of the token ids and decoded bytes."""
    return byte_bpe.round_trip(
        read_table(spark, corpus_dir, "documents"),
        load_multilingual_codec(tokenizer_dir),
    ).select(
        "doc_id",
        F.size("tokens.ids").cast("bigint").alias("n_tokens"),
        F.sha2("tokens.packed", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every text for toxicity, with the labels of one of five folds ``held_out`` from training."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = in_fold("doc_id", 5, 0)
    model = train_toxicity(
        docs, read_table(spark, corpus_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
        "toxicity.n_windows",
        "toxicity.n_toxic_windows",
    )


def nearest_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, corpus_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def language_predictions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict every text's language, with one of four folds ``held_out`` from training."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    return identify_language(
        docs, train_language_identifier(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
        "language.ambiguous",
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 80%."""
    return find_near_duplicates(
        read_table(spark, corpus_dir, "documents"), MinHash(shingle_words=4)
    ).drop("n_rows")


def token_file_checksums(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all token ids to a new store in the shared directory and read back each document's offset and checksum."""
    store = new_scratch_path(spark)
    encoder = TokenEncoder(_vocabulary(tokenizer_dir, "word_bpe_49k.json"), end_id=2)
    write_tokens(read_table(spark, corpus_dir, "documents"), store, encoder)
    checksum = F.arrow_udf(_checksums, "bigint")("token_ids")
    return read_tokens(spark, store).select(
        "doc_id", "start", "n_tokens", checksum.alias("ids_crc32")
    )


def license_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the licence families mentioned in each document."""
    docs = read_table(spark, corpus_dir, "documents")
    return scan_licenses(docs, train_license_classifier(docs))


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the match positions."""
    leaks_df = find_leaks(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )
    return leaks_df.select(
        "doc_id",
        F.array_contains("leaks.is_short", False).alias("contaminated"),
        "leaks",
    )


def language_model_scores(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score every text using a language model, with one of seven folds ``held_out`` from training."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = in_fold("doc_id", 7, 2)
    piece_model = PieceModel.from_sentencepiece(
        _vocabulary(tokenizer_dir, "piece_bpe_32k.model")
    )
    scorer = train_scorer(docs.filter(~held_out), piece_model)
    train_tokens = F.lit(scorer.tokens).cast("bigint").alias("train_tokens")
    return score_texts(docs, scorer).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def embedding_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster vectors connected by a cosine similarity of at least 0.95."""
    return find_embedding_duplicates(read_table(spark, corpus_dir, "embeddings"))


def _vocabulary(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _checksums(ids: pa.Array) -> pa.Array:
    """Compute the CRC-32 of each list of ids, encoded as little-endian unsigned 32-bit integers."""
    flat_ids = ids.flatten().to_numpy().astype("<u4")
    return pa.array(
        [zlib.crc32(flat_ids[start:end]) for start, end in pairwise(list_offsets(ids))],
        pa.int64(),
    )
