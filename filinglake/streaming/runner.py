"""Helpers for starting streaming queries that write micro-batches to the lake."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from filinglake.jobs.run import JobRun
from filinglake.sources.lake import Lake


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. Without an ``interval``, such as "1 minute", the query processes available data and stops."""

    files_per_batch: int | None = None
    interval: str | None = None


def start(
    lake: Lake,
    name: str,
    df: DataFrame,
    handler: Callable[[DataFrame, JobRun], object],
    config: TriggerConfig,
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and a run whose label is stable across replays."""

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so labels stay unique when a new checkpoint resets the batch IDs.
        query_id = lake.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        handler(batch, JobRun(lake, name, f"{query_id}-{batch_id:08d}"))

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    return (
        df.writeStream.outputMode("update")
        .foreachBatch(handle_batch)
        .trigger(**trigger)
        .start(checkpointLocation=f"{lake.output}/streams/{name}")
    )


def upsert_streaming_aggregate(
    lake: Lake, table_name: str, aggregate: DataFrame, config: TriggerConfig
) -> StreamingQuery:
    """Upsert the rows of a streaming aggregate into a table whenever they change.

    Replayed batches are not skipped, since they must run to restore the state. They just upsert the same rows again.
    """
    return start(
        lake,
        table_name,
        aggregate,
        lambda updates, _: lake.table(table_name).upsert(updates),
        config,
    )
