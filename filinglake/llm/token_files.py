"""Parquet storage for token ids, with efficient reads of single documents, token ranges or metadata only.

A store is a directory with two datasets. ``tokens`` has one file per shard and one row per document, sorted by
ascending doc_id: doc_id, shard, offset (the token offset within the shard), n_tokens and the token_ids array.
``shards`` holds the global token offset of each shard and is written last. Row groups and pages are kept small so that
readers can use the statistics and page indexes on the sorted columns to skip irrelevant pages.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filinglake.llm.arrays import list_offsets
from filinglake.llm.frames import BroadcastModel, sanitize_text
from filinglake.llm.token_encoder import TokenEncoder

TOKENS_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, token_ids array<int>"
)
SHARDS_SCHEMA = "shard int, shard_start bigint, shard_tokens bigint"


@dataclass(frozen=True)
class FileLayout:
    """Parquet writer settings for a token store.

    ``dictionary`` encoding suits vocabulary ids; ``delta`` lets a single page be read without a dictionary page.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 32 * 1024 * 1024
    page_bytes: int = 256 * 1024
    page_documents: int = 128

    def options(self) -> dict[str, str]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError("the encoding must be 'dictionary' or 'delta'")
        return {
            "compression": "zstd",
            "parquet.compression.codec.zstd.level": "1",
            # The v2 writer delta-encodes integers when dictionary encoding is disabled.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": str(self.encoding == "dictionary").lower(),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_documents),
            "parquet.page.size.row.check.min": "1",
            # Size statistics add overhead for every token id, and none of our readers use them.
            "parquet.size.statistics.enabled": "false",
        }


def write_tokens(
    docs: DataFrame, path: str, encoder: TokenEncoder, layout: FileLayout = FileLayout()
) -> None:
    """Tokenize the full text of each (doc_id, text) row and write a new store. The texts are shuffled once.

    A null or empty text encodes to just the end id. Every row is written: null doc_ids sort first, and duplicate
    doc_ids are ordered by text. Empty input produces an empty store, and other columns are ignored. An existing store
    is never overwritten.
    """
    spark = docs.sparkSession
    broadcast_encoder = BroadcastModel(spark, encoder)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_offset = 0
        for batch in batches:
            ids = broadcast_encoder.value(batch["text"])
            offsets = next_offset + list_offsets(ids)
            next_offset = offsets[-1]
            columns = {
                "offset": offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": ids,
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "shard": batch["shard"], **columns}
            )

    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    partitioned_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    tokens_df = partitioned_df.withColumn("shard", F.spark_partition_id()).mapInArrow(
        encode_shard, TOKENS_SCHEMA
    )
    tokens_df.write.options(**layout.options()).parquet(f"{path}/tokens")

    shard_sizes_df = (
        _stored(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("shard_tokens"))
    )
    shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
        "shard_tokens"
    )
    shard_sizes_df.select(
        "shard", shard_start.alias("shard_start"), "shard_tokens"
    ).write.parquet(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a store's documents as doc_id, start (the global token offset), n_tokens and token_ids.

    Filters on doc_id skip pages that cannot match, and no token ids are read unless token_ids is selected.
    """
    return _with_global_offsets(_stored(spark, path), _read_shards(spark, path))


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the documents that overlap the global token range ``[start, end)``, clipped to that range."""
    shard_end = F.col("shard_start") + F.col("shard_tokens")
    shards_df = _read_shards(spark, path).filter(
        (F.col("shard_start") < end) & (shard_end > start)
    )
    first_shard, last_shard, last_shard_start = shards_df.select(
        F.min("shard"), F.max("shard"), F.max("shard_start")
    ).first()
    tokens_df = _stored(spark, path).filter(
        F.col("shard").between(first_shard, last_shard)
    )

    # Locate the start of the range from the metadata columns first, to avoid reading the token ids before it.
    overlaps = (F.col("start") + F.col("n_tokens") > start) & (
        F.greatest("start", F.lit(start)) < end
    )
    first_shard_df = _with_global_offsets(
        tokens_df.filter(F.col("shard") == first_shard), shards_df, "offset"
    ).filter(overlaps)
    after_start = (F.col("shard") > first_shard) | (
        F.col("offset") >= first_shard_df.select(F.min("offset")).first()[0]
    )
    before_end = (F.col("shard") < last_shard) | (
        F.col("offset") < end - (last_shard_start or 0)
    )
    overlapping_df = _with_global_offsets(
        tokens_df.filter(after_start & before_end), shards_df
    ).filter(overlaps)

    slice_start = F.greatest("start", F.lit(start))
    slice_end = F.least(F.col("start") + F.col("n_tokens"), F.lit(end))
    ids = F.slice(
        "token_ids",
        (slice_start - F.col("start") + 1).cast("int"),
        (slice_end - slice_start).cast("int"),
    )
    return overlapping_df.select(
        "doc_id",
        slice_start.alias("start"),
        (slice_end - slice_start).alias("n_tokens"),
        ids.alias("token_ids"),
    )


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TOKENS_SCHEMA).parquet(f"{path}/tokens")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHARDS_SCHEMA).parquet(f"{path}/shards")


def _with_global_offsets(
    tokens_df: DataFrame, shards_df: DataFrame, *extra_cols: str
) -> DataFrame:
    # Safe to broadcast: there is at most one shard per shuffle partition.
    start = (F.col("shard_start") + F.col("offset")).alias("start")
    return tokens_df.join(F.broadcast(shards_df), "shard").select(
        "doc_id", start, "n_tokens", "token_ids", *extra_cols
    )
