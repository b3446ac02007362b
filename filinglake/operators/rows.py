"""Row-level helpers: single evaluation of expressions, named condition checks and status counts."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Approximate maximum input size per task when repartitioning for compute-heavy work.
TASK_BYTES = 16 * 1024 * 1024


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated only once per row.

    The optimizer inlines a regular column's expression into every filter and join condition that uses it. It does not
    inline through a generator, so the columns are added through a single-row generator.
    """
    columns_struct = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    return rows.select("*", F.inline(F.array(columns_struct)))


def repartition_for_compute(
    rows: DataFrame, *key_cols: str, size: int | None = None
) -> DataFrame:
    """Repartition evenly by a unique key for work that is far more expensive than the data size suggests.

    Unless the input is known to be small, pass its ``size`` in bytes so that the partition count scales with it.
    """
    return rows.repartition(
        max(
            rows.sparkSession.sparkContext.defaultParallelism, (size or 0) // TASK_BYTES
        ),
        *key_cols
    )


def total(rows: DataFrame, column: Column | str) -> int:
    """Return the sum of a column over all rows, or 0 if there are no values."""
    return rows.select(F.sum(column)).first()[0] or 0


def partial_merge_key() -> Column:
    """Return a grouping key for merging sketches in two stages, so that no single task has to merge them all."""
    return F.pmod(F.spark_partition_id(), F.lit(256)).alias("task_group")


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that dependent operations are pruned from the plan."""
    return spark.createDataFrame([], schema).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def first_match(conditions: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the name of the first true condition, or ``default`` if there is none."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items()),
        F.lit(default)
    )


def all_matches(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of all true conditions, in the given order."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def count_by(rows: DataFrame, status_col: str = "status") -> dict[str, int]:
    """Return the row count for each value of a low-cardinality status column."""
    return dict(rows.groupBy(status_col).count().collect())
