"""Benchmark decontamination: find documents that contain an exact or lightly edited copy of a test item.

Every window of every document is looked up in an index of the items, and each collision is verified by exact edit
distance. The index is built on the executors and broadcast in blocks of about 20,000 items, with one corpus scan per
block. Only matches are kept between scans, and the corpus is shuffled only if the matches from earlier blocks are too
large to broadcast.
"""

import math
import pickle
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglake.llm.cgk import MATCHES_TYPE, PassageIndex, WindowTable, size_classes
from filinglake.llm.frames import make_text_udf, sanitize_text
from filinglake.operators.joins import broadcast_if_fits
from filinglake.operators.rows import with_columns_evaluated_once, union_all
from filinglake.session import materialize

# Index overhead per item, expressed as an equivalent number of text characters.
_ITEM_OVERHEAD = 200


@dataclass(frozen=True)
class LeakConfig:
    """Match thresholds and search settings for benchmark leak detection.

    A passage leaks an item if at most ``max_edit_share`` of the item's words must be inserted, deleted or replaced.
    Exact matches are always found. Passages at the edit limit are found with the given ``recall``, which is measured
    for each edit type with evenly spaced, contiguous and random edits. Every item with at least one word is searched
    for, but a match of fewer than ``min_words`` words may be coincidental, so it is flagged as short and does not cause
    its row to be dropped. In scripts without spaces, each character counts as a word.
    """

    max_edit_share: float = 0.2
    recall: float = 0.97
    min_words: int = 4
    block_chars: int = 8_000_000

    def __post_init__(self):
        if not (0 <= self.max_edit_share <= 1 / 3 and 0 < self.recall <= 1):
            raise ValueError(
                "max_edit_share must lie between 0 and a third, and recall above 0 and up to 1"
            )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakConfig = LeakConfig(),
    text: str = "text",
    output_col: str = "leaks",
) -> DataFrame:
    """Add an array column of leaks, each with item_id, edit_distance, first_word (zero-based), n_words and is_short.

    ``benchmark`` must have item_id and text columns. Null and empty texts never match, on either side. An item with a
    null id is reported with a null item_id, and duplicate items are reported once. Texts and items are never truncated.
    All input rows are preserved, including duplicates. Empty input gives empty output, an empty benchmark gives no
    leaks, and an existing ``output_col`` column is overwritten.
    """
    df, matches, temp_cols = _build_leak_search(docs, benchmark, config, text)
    flagged = F.transform(
        matches,
        lambda leak: leak.withField("is_short", leak["n_words"] < config.min_words),
    )
    return df.withColumn(output_col, flagged).drop(*temp_cols)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakConfig = LeakConfig(),
    text: str = "text",
) -> DataFrame:
    """Drop rows with a leak of at least ``min_words`` words. Edge cases are handled as in ``find_leaks``."""
    df, matches, temp_cols = _build_leak_search(docs, benchmark, config, text)
    return df.filter(
        F.coalesce(F.array_max(matches["n_words"]) < config.min_words, F.lit(True))
    ).drop(*temp_cols)


def _build_leak_search(
    docs: DataFrame, benchmark: DataFrame, config: LeakConfig, text: str
) -> tuple[DataFrame, Column, list[str]]:
    """Return the documents, a column expression for each row's leaks, and the names of any temporary columns added.

    The expression searches the last block. Matches from earlier blocks are joined in on a digest of the text.
    """
    digest = F.unhex(F.sha2(sanitize_text(text), 256))
    no_matches = F.array().cast(MATCHES_TYPE)
    matches, block_results = no_matches, []
    for block, search in enumerate(_iter_block_searchers(benchmark, config)):
        if block:
            contaminated = with_columns_evaluated_once(
                docs.select(text), _found=matches
            ).filter(F.size("_found") > 0)
            block_results.append(
                materialize(
                    contaminated.select(digest.alias("digest"), "_found").distinct()
                )
            )
        matches = search(text)
    if not block_results:
        return docs, F.sort_array(matches), []

    join_key, prior_matches_col = temp_cols = [
        f"{name}_{uuid.uuid4().hex}" for name in ("digest", "found")
    ]
    prior_matches = (
        union_all(block_results)
        .groupBy("digest")
        .agg(F.flatten(F.collect_list("_found")))
        .toDF(*temp_cols)
    )
    joined = docs.join(
        broadcast_if_fits(materialize(prior_matches)), digest == F.col(join_key), "left"
    )
    return (
        joined,
        F.sort_array(F.concat(F.coalesce(prior_matches_col, no_matches), matches)),
        temp_cols,
    )


def _iter_block_searchers(
    benchmark: DataFrame, config: LeakConfig
) -> Iterator[Callable[[str], Column]]:
    """Yield a search UDF for each block of items. The driver only relays the built tables, one block at a time."""

    def build_window_table(items: pa.Table) -> pa.Table:
        sorted_items = items.sort_by([("text", "ascending"), ("item_id", "ascending")])
        ids, texts = (
            sorted_items[name].combine_chunks() for name in ("item_id", "text")
        )
        table = WindowTable.build(ids, texts, config.max_edit_share, config.recall)
        return pa.table(
            {"block": items["block"][:1], "packed": [pickle.dumps(vars(table))]}
        )

    spark = benchmark.sparkSession
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    num_items, total_chars = items.select(
        F.count("*"), F.sum(F.length("text") + _ITEM_OVERHEAD)
    ).first()
    if not num_items:
        return
    num_blocks = min(num_items, math.ceil(total_chars / config.block_chars))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    size_class = F.arrow_udf(size_classes, "int")("text")
    items = with_columns_evaluated_once(
        items, block=block, size_class=size_class
    ).dropna(subset="size_class")
    items = items.repartition(
        max(num_blocks, spark.sparkContext.defaultParallelism), "block", "size_class"
    ).distinct()
    tables = items.groupBy("block", "size_class").applyInArrow(
        build_window_table, "block bigint, packed binary"
    )
    table_rows = (
        tables.repartition(num_blocks, "block")
        .sortWithinPartitions("block")
        .toLocalIterator()
    )
    for _, rows in groupby(table_rows, lambda row: row.block):
        index = PassageIndex([WindowTable(**pickle.loads(row.packed)) for row in rows])
        yield make_text_udf(spark, index.find, MATCHES_TYPE)
