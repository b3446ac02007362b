"""Spark session configuration and shared storage for checkpoints and trial runs."""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from filinglake.operators.counts import Counts

# Settings the jobs require in every session.
REQUIRED_SETTINGS = {
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Accept statement documents with duplicate keys and keep the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Recommended settings for a session dedicated to these jobs.
PREFERRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Choose broadcast joins from runtime statistics only. Size estimates from compressed files are far too low.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    # Daily batches are small but involve heavy parsing and many files, so small shuffles should still use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Unlike the default encoding, this one has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams accept arbitrarily late files, so state grows with the number of filings and should be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Defer eviction of expired state until the next non-empty micro-batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# Static settings that must be set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # These two settings reduce the overhead of the many small query plans in a daily run.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for the jobs. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("filinglake").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    return apply_default_settings(spark, REQUIRED_SETTINGS | PREFERRED_SETTINGS)


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str] = REQUIRED_SETTINGS
) -> SparkSession:
    """Apply settings without overriding values already set on the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="filinglake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/trial-{uuid.uuid4().hex}"


def materialize(df: DataFrame, counts: Counts | None = None) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder so it is computed once and survives executor loss."""
    get_shared_folder(df.sparkSession)
    return counts.settle(counts.watch(df).checkpoint()) if counts else df.checkpoint()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results once all have finished."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
