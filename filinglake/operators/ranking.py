"""Top-k rows, exact ranks and exact medians, without sorting an entire group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filinglake.session import materialize

# Number of salt buckets per group in the optional first stage of ``top_k``.
NUM_SALTS = 32


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest ``order_by`` values for each key, using map-side aggregation."""
    return _reduce_per_key(df, key_cols, order_by, F.min)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the largest ``order_by`` values for each key, using map-side aggregation."""
    return _reduce_per_key(df, key_cols, order_by, F.max)


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    spread_by: str | None = None,
) -> DataFrame:
    """Return the first k rows of each group, numbered in ``rank``.

    Spark applies a small k on the map side, so each task shuffles at most k rows per group. If a group spans very
    many tasks, pass a ``spread_by`` column to salt it: each salt bucket is then reduced to k rows first.
    """

    def rank_and_limit(input_df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        ranked_df = input_df.withColumn(
            "rank",
            F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by)),
        )
        return ranked_df.filter(F.col("rank") <= k)

    if spread_by:
        df = rank_and_limit(
            df, *group_cols, F.pmod(F.hash(spread_by), F.lit(NUM_SALTS))
        )
    return rank_and_limit(df, *group_cols)


def assign_queue_positions(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Add a 1-based ``queue_position`` and keep the first ``limit`` rows, or all rows if ``limit`` is 0."""
    if limit:
        top_df = df.orderBy(*order_by).limit(limit)
        return top_df.withColumn(
            "queue_position", F.row_number().over(Window.orderBy(*order_by))
        )
    running_counts_df = with_running_count(
        df.withColumns({"_queue": F.lit(0), "ties": F.lit(1)}), ["_queue"], order_by
    )
    return running_counts_df.select(
        *df.columns, (F.col("below") + 1).cast("int").alias("queue_position")
    )


def compute_value_ranks(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """For each group and distinct value, count the rows equal to it (``ties``), ``below`` it and in ``total``."""
    return with_running_count(
        df.groupBy(*group_cols, value_col).agg(F.count("*").alias("ties")),
        group_cols,
        [value_col],
    )


def compute_median_bounds(
    ranks_df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's ``lower_median`` and ``upper_median`` from the output of ``compute_value_ranks``."""
    twice_cumulative_count = 2 * (F.col("below") + F.col("ties"))
    return ranks_df.groupBy(*group_cols).agg(
        F.min(F.when(twice_cumulative_count >= F.col("total"), F.col(value_col))).alias(
            "lower_median"
        ),
        F.min(F.when(twice_cumulative_count > F.col("total"), F.col(value_col))).alias(
            "upper_median"
        ),
    )


def with_running_count(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add the sum of ``ties`` over the group's preceding rows as ``below``, and over all its rows as ``total``.

    Range partitioning splits a large group into ordered, evenly sized partitions. Each computes a local running sum,
    offset by the totals of the preceding partitions. Range boundaries are sampled, so a checkpoint fixes them before
    use. Group columns must not be null, and ``order_by`` must be unique within a group.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group_cols)
    partition_totals_df = partitioned_df.groupBy(*group_cols, "_slice").agg(
        F.sum("ties").alias("_size")
    )
    offsets_df = partition_totals_df.select(
        *group_cols,
        "_slice",
        (F.sum("_size").over(group_window.orderBy("_slice")) - F.col("_size")).alias(
            "_offset"
        ),
        F.sum("_size").over(group_window).alias("total"),
    )
    partition_window = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_counts_df = partitioned_df.withColumn(
        "below", F.sum("ties").over(partition_window) - F.col("ties")
    ).join(offsets_df, [*group_cols, "_slice"])
    return local_counts_df.withColumn("below", F.col("below") + F.col("_offset")).drop(
        "_slice", "_offset"
    )


def _reduce_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], agg_func
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*key_cols, *order_by)]
    return (
        df.groupBy(*key_cols)
        .agg(agg_func(F.struct(*order_by, *other_cols)).alias("_row"))
        .select(*key_cols, "_row.*")
    )
