"""Skew-tolerant many-to-one joins and size-checked broadcasts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglake.operators.counts import Counts
from filinglake.session import materialize

# Session config: the broadcast threshold, compared with a DataFrame's measured size. Zero disables these broadcasts.
BROADCAST_BYTES = "spark.filinglake.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Salting splits a hot key into buckets of at least this many rows.
ROWS_PER_SALT = 500

# The hot key table is broadcast, so its size is capped. Any key beyond the cap has under a millionth of the rows.
MAX_SALTED_KEYS = 1_000_000

# Number of 64-bit words per Bloom filter block, and a block's approximate broadcast size in bytes.
_BLOCK_WORDS, _BLOCK_BYTES = 16, 200

# The false positive rate is 1 in 200 at the minimum number of keys per block, and over 50% at the maximum.
_FEWEST_BLOCK_KEYS, _MOST_BLOCK_KEYS = 64, 512


def lookup(
    df: DataFrame, other_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to one that has few rows per key but may be large.

    AQE splits a skewed partition only if both sides come directly from a shuffle, which is not the case when
    ``other_df`` was just aggregated by the same key. Adding the key's hash to the join keys forces that shuffle, and
    lets the sort compare a single long instead of strings with long common prefixes.
    """
    key_hash = F.xxhash64(*join_keys)
    joined_df = df.withColumn("_hash", key_hash).join(
        other_df.withColumn("_hash", key_hash), ["_hash", *join_keys], how
    )
    return joined_df.drop("_hash")


def salted_lookup(
    df: DataFrame,
    other_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Run a ``lookup`` that first detects hot keys and salts them by ``spread_by``, columns that vary within a key.

    AQE detects skew from a join's input bytes, so it misses a hot key whose narrow rows each join to a whole
    document. ``other_df`` is never broadcast, and only its rows for salted keys are replicated.
    """
    return _join_with_salt(
        df, other_df, join_keys, how, spread_by, _find_hot_keys(df, join_keys)
    )


def join_worklist(
    worklist_df: DataFrame,
    large_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Inner join a narrow, materialized worklist to a wide table, shuffling the table only if necessary.

    The worklist is broadcast if it is small enough and has no hot keys. Otherwise the matching rows are shuffled once.
    """
    hot_keys_df = _find_hot_keys(worklist_df, join_keys)
    if hot_keys_df is None and fits_broadcast(worklist_df):
        return large_df.join(F.broadcast(worklist_df), list(join_keys))
    return _join_with_salt(
        worklist_df,
        prefilter(large_df, worklist_df.select(*join_keys)),
        join_keys,
        "inner",
        spread_by,
        hot_keys_df,
    )


def anti_join(
    df: DataFrame,
    other_df: DataFrame,
    join_keys: Sequence[str],
    may_be_hot: bool = True,
) -> DataFrame:
    """Return the rows whose key is absent from ``other_df``, typically those not yet processed.

    Skew handling costs a second shuffle of ``other_df``. Pass ``may_be_hot=False`` to skip it if no key can be hot.
    """
    if may_be_hot:
        return lookup(
            df, other_df.select(*join_keys).distinct(), join_keys, "left_anti"
        )
    # Use a left join: Spark would push an anti join, and the shuffle of its right side, into every branch of a union.
    keys_df = other_df.select(*join_keys, F.lit(True).alias("_found"))
    return (
        df.join(keys_df, list(join_keys), "left")
        .filter("_found IS NULL")
        .drop("_found")
    )


def flag_present(
    df: DataFrame, other_df: DataFrame, join_keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in ``other_df``."""
    keys_df = other_df.select(*join_keys).distinct().withColumn(flag_col, F.lit(True))
    return lookup(df, keys_df, join_keys).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def join_dimension(
    df: DataFrame,
    dimension_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    spread_by: str,
) -> DataFrame:
    """Join ``df`` to a much smaller dimension table, such as one with a row per ticker.

    The dimension is materialized and measured. If small enough, it is broadcast and ``df`` is not shuffled.
    Otherwise hot keys are salted by ``spread_by``, a column that varies within a key.
    """
    dimension_df, can_broadcast = materialize_and_check_size(dimension_df)
    if can_broadcast:
        return df.join(F.broadcast(dimension_df), list(join_keys), how)
    return salted_lookup(df, dimension_df, join_keys, how, [spread_by])


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Prevent Spark from broadcasting parsed or exploded data that is much larger than its file size suggests."""
    return df.hint("merge")


def broadcast_if_fits(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small enough, to avoid shuffling the other side."""
    return F.broadcast(df) if fits_broadcast(df) else df


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame is small enough to broadcast."""
    return df.select(_fits_broadcast_expr(df)).first()[0]


def materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize the DataFrame and check in the same pass whether it is small enough to broadcast."""
    size_check = Counts(fits=_fits_broadcast_expr(df))
    return materialize(df, size_check), size_check["fits"]


def prefilter(
    df: DataFrame, wanted: DataFrame, *key_exprs: Column, how: str = "left_semi"
) -> DataFrame:
    """Filter a large table to the rows whose key is in ``wanted``, or with ``left_anti``, those whose key is not.

    The join key is ``key_exprs``, defaulting to the column names of ``wanted``. If the distinct keys can be broadcast,
    rows are filtered at the scan. Otherwise a Bloom filter of the keys is broadcast, and only the rows that pass it
    are shuffled for an exact match. All rows are shuffled only if an effective filter is also too large to broadcast.
    """
    key_cols = [f"_wanted_{i}" for i in range(len(wanted.columns))]
    keys_df, can_broadcast = materialize_and_check_size(
        wanted.toDF(*key_cols).distinct()
    )
    keyed_df = df.withColumns(
        dict(zip(key_cols, key_exprs or map(F.col, wanted.columns)))
    )
    filtered_df = (
        keyed_df.join(F.broadcast(keys_df), key_cols, how)
        if can_broadcast
        else _bloom_filter_join(keyed_df, keys_df, how)
    )
    return filtered_df.drop(*key_cols)


def _bloom_filter_join(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Semi or anti join to materialized keys, using a Bloom filter to avoid shuffling rows that cannot match."""
    num_keys = keys_df.count()
    num_blocks = min(
        num_keys // _FEWEST_BLOCK_KEYS + 1,
        _get_broadcast_limit(keys_df) // _BLOCK_BYTES,
    )
    if num_keys >= num_blocks * _MOST_BLOCK_KEYS:
        return lookup(df, prevent_broadcast(keys_df), keys_df.columns, how)

    # Disjoint bit ranges of the key's hash select a block, a word in that block, and four bits in that word.
    block_index = F.expr(f"pmod(shiftright(_sift, 32), {num_blocks})")
    word_index_sql = f"int(pmod(shiftright(_sift, 24), {_BLOCK_WORDS}))"
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(_sift, {shift}) & 63))"
        for shift in range(0, 24, 6)
    )
    words_sql = ", ".join(
        f"bit_or(if(_word = {i}, _bits, 0L))" for i in range(_BLOCK_WORDS)
    )
    key_hash = F.xxhash64(*keys_df.columns).alias("_sift")
    key_hashes_df = keys_df.select(key_hash).repartition(block_index)
    bitmasks_df = key_hashes_df.select(
        block_index.alias("_block"),
        F.expr(f"{word_index_sql} AS _word"),
        F.expr(f"{bitmask_sql} AS _bits"),
    )
    bloom_df = F.broadcast(
        bitmasks_df.groupBy("_block").agg(F.expr(f"array({words_sql}) AS _words"))
    )

    hashed_df = df.select("*", key_hash)
    might_contain = (block_index == F.col("_block")) & F.expr(
        f"(({bitmask_sql}) & ~_words[{word_index_sql}]) = 0"
    )
    candidates_df, unmatched_df = (
        hashed_df.join(bloom_df, might_contain, join_type).drop("_sift")
        for join_type in ("left_semi", "left_anti")
    )
    joined_df = lookup(candidates_df, prevent_broadcast(keys_df), keys_df.columns, how)
    return joined_df.unionByName(unmatched_df) if how == "left_anti" else joined_df


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_BYTES, str(DEFAULT_BROADCAST_BYTES)))


def _fits_broadcast_expr(df: DataFrame) -> Column:
    """Build an aggregate that checks the data size, conservatively measured as JSON, against the broadcast limit."""
    return F.coalesce(
        F.sum(F.octet_length(F.to_json(F.struct(*df.columns)))), F.lit(0)
    ) < _get_broadcast_limit(df)


def _find_hot_keys(df: DataFrame, join_keys: Sequence[str]) -> DataFrame | None:
    """Return the hash and salt count of each hot key, or None if there are no hot keys."""
    max_salts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts_df = (
        df.groupBy(F.xxhash64(*join_keys).alias("_hot"))
        .count()
        .filter(F.col("count") >= 2 * ROWS_PER_SALT)
    )
    num_salts = F.least(
        F.floor(F.col("count") / ROWS_PER_SALT), F.lit(max_salts)
    ).alias("_salts")
    hot_keys = (
        key_counts_df.sort(F.desc("count"))
        .limit(MAX_SALTED_KEYS)
        .select("_hot", num_salts)
        .toArrow()
    )
    return (
        F.broadcast(df.sparkSession.createDataFrame(hot_keys))
        if hot_keys.num_rows
        else None
    )


def _join_with_salt(
    df: DataFrame,
    other_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    hot_keys_df: DataFrame | None,
) -> DataFrame:
    if hot_keys_df is None:
        return lookup(df, prevent_broadcast(other_df), join_keys, how)

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = (
            side_df.withColumn("_hot", F.xxhash64(*join_keys))
            .join(hot_keys_df, "_hot", "left")
            .fillna(1, "_salts")
        )
        return joined_df.withColumn("_salt", salt).drop("_hot", "_salts")

    salted_df = with_salt(df, F.pmod(F.hash(*spread_by), F.col("_salts")))
    replicated_df = with_salt(
        other_df, F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return lookup(
        salted_df, prevent_broadcast(replicated_df), [*join_keys, "_salt"], how
    ).drop("_salt")
