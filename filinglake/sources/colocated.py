"""Read and write bucketed Parquet folders for shuffle-free joins and aggregations on the bucket column.

Spark only supports bucketing through a catalog, so each folder is registered in the session catalog just long enough
to plan one read or write. The tables are external, so dropping them does not delete the data files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from filinglake.sources.files import literal

# Session config for the number of buckets in newly written folders. Each bucket is read by one task.
NUM_BUCKETS_CONF = "spark.filinglake.buckets"
DEFAULT_NUM_BUCKETS = 8


def write_bucketed(
    rows: DataFrame, path: str, bucket_col: str, num_buckets: int, **options: str
) -> None:
    """Write rows to a new bucketed folder. Input already partitioned by ``bucket_col`` yields one file per bucket."""
    # Spark resolves the path after writing and would otherwise interpret it as a glob pattern.
    options["__globPaths__"] = "false"
    with _temp_catalog_table(rows.sparkSession) as table_name:
        rows.write.bucketBy(num_buckets, bucket_col).sortBy(bucket_col).saveAsTable(
            table_name, "parquet", path=path, **options
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: str, bucket_col: str, num_buckets: int
) -> DataFrame:
    """Read a bucketed folder. ``bucket_col`` and ``num_buckets`` must match the values used to write it."""
    with _temp_catalog_table(spark) as table_name:
        storage_clause = f"USING parquet CLUSTERED BY ({bucket_col}) SORTED BY ({bucket_col}) INTO {num_buckets} BUCKETS"
        location = literal(path).replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) {storage_clause} LOCATION '{location}'"
        )
        return spark.table(table_name)


def get_bucket_count(spark: SparkSession) -> int:
    return int(spark.conf.get(NUM_BUCKETS_CONF, str(DEFAULT_NUM_BUCKETS)))


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.filinglake_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
