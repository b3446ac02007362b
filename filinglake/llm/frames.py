"""Spark helpers shared by the operators: model broadcasting, text UDFs, sampling and fold assignment."""

import pickle
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglake.llm.arrays import iter_slices
from filinglake.operators.joins import join_dimension
from filinglake.operators.ranking import top_k
from filinglake.session import REQUIRED_SETTINGS, apply_default_settings

# Documents are large, so cap the Arrow batches sent to Python by bytes, well before they reach the row limit.
TEXT_SETTINGS = REQUIRED_SETTINGS | {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 1024 * 1024)
}


class BroadcastModel[T]:
    """A bounded-size model that is broadcast with its code once per executor and deserialized once per worker."""

    def __init__(self, spark: SparkSession, value: T):
        self._box = apply_default_settings(spark, TEXT_SETTINGS).sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> T:
        cache = self._box.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["packed"])
        return cache["value"]


def sanitize_text(text_col: Column | str) -> Column:
    """Sanitize text for all operators: nulls become empty strings and invalid UTF-8 becomes replacement characters."""
    text_col = F.col(text_col) if isinstance(text_col, str) else text_col
    return F.make_valid_utf8(F.coalesce(text_col.cast("string"), F.lit("")))


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Wrap a vectorized function that returns one result per text in an Arrow UDF that processes batches in slices."""
    broadcast_func = BroadcastModel(spark, func)

    @F.arrow_udf(return_type)
    def process_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [broadcast_func.value(chunk) for chunk in iter_slices(texts)]
        )

    return lambda text_col: process_texts(sanitize_text(text_col))


def bounded_sample(df: DataFrame, label_col: str, limit: int) -> DataFrame:
    """Draw a hash-based stratified training sample of at most ``limit`` distinct rows per non-null label.

    ``weight`` is the number of input rows each sampled row represents. Only about twice the sample size is shuffled.
    """
    df = df.filter(F.col(label_col).isNotNull())
    weights_df = df.groupBy(label_col).agg(
        F.greatest(F.count("*") / limit, F.lit(1.0)).alias("weight")
    )
    hashed_df = df.withColumn(
        "_luck", F.shiftrightunsigned(F.xxhash64(*df.columns), 1) / 2.0**63
    )
    candidates_df = join_dimension(
        hashed_df, weights_df, [label_col], "inner", "_luck"
    ).filter("_luck * weight < 2")
    return top_k(candidates_df.distinct(), [label_col], ["_luck"], limit).select(
        *df.columns, "weight"
    )


def in_fold(key_col: str, num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of the key string modulo ``num_folds`` equals ``fold``. Null keys are in every fold."""
    return F.coalesce(
        F.crc32(F.col(key_col).cast("string")) % num_folds == fold, F.lit(True)
    )
