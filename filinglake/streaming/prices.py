"""Streaming jobs for incoming price bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filinglake.functions.times import day_start, utc_day
from filinglake.jobs.run import JobRun
from filinglake.operators.counts import Counts
from filinglake.operators.joins import broadcast_if_fits
from filinglake.plans import bars
from filinglake.session import materialize
from filinglake.sources.lake import Lake
from filinglake.sources.table import Table
from filinglake.streaming.runner import TriggerConfig, upsert_streaming_aggregate, start


def append_prices(lake: Lake, pace: TriggerConfig = TriggerConfig()) -> StreamingQuery:
    """Append bars past each ticker's high-water mark to the price table and the ``appended_bars`` log.

    Deliveries must arrive in order but may be split across files and batches arbitrarily: each bar is checked against
    the high-water mark from strictly earlier deliveries. Each batch summary counts the bars rejected as late.
    """
    price_table = lake.table("price_data")
    log_table = lake.table("appended_bars")

    def write_batch(batch: DataFrame, run: JobRun) -> None:
        batch = materialize(batch.withColumn("is_new", F.lit(True)))
        stored_prices = price_table.read_partitioned(before=run.label)
        partial_delivery = _get_partial_delivery(log_table, batch, run.label)
        if partial_delivery is not None:
            # Reclassify the delivery's stored bars with this batch, and exclude them from the high-water mark.
            batch = batch.join(partial_delivery, "bar_id", "anti").unionByName(
                partial_delivery.withColumn("is_new", F.lit(False))
            )
            stored_prices = stored_prices.join(
                broadcast_if_fits(partial_delivery), bars.PRICE_KEY, "anti"
            )
        high_water_marks = bars.get_high_water_marks(
            _prune_stored_prices(stored_prices, batch)
        )
        status_counts = Counts.per_value(
            "if(is_new, status, NULL)", ("accepted", "late", "future", "too_old")
        )
        classified = materialize(
            bars.classify_deliveries(batch, high_water_marks), status_counts
        )
        accepted = bars.get_latest_versions(
            classified.filter("status = 'accepted'").drop("status")
        ).filter("is_new")
        has_corrections = (
            partial_delivery is not None
            and not accepted.join(partial_delivery, bars.PRICE_KEY, "semi").isEmpty()
        )
        write = Table.upsert if has_corrections else Table.append
        logged_bars = write(log_table, accepted, run.label)
        write(
            price_table, logged_bars, run.label, write_counts := Counts("rows_written")
        )
        run.finish(logged_bars, **write_counts, bars=status_counts.nonzero())

    return start(
        lake,
        "price_append",
        bars.standardize(lake.stream("price_bars", pace.files_per_batch)),
        write_batch,
        pace,
    )


def track_latest_prices(
    lake: Lake, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Maintain each ticker's latest close in ``latest_prices``, even if bars and corrections arrive out of order."""
    bar_stream = bars.standardize(lake.stream("price_bars", pace.files_per_batch))
    return upsert_streaming_aggregate(
        lake, "latest_prices", bars.get_latest_closes(bar_stream), pace
    )


def _get_partial_delivery(
    log_table: Table, batch: DataFrame, label: str
) -> DataFrame | None:
    """Return the bars that earlier batches appended from this batch's first delivery, or None if there are none."""
    if not log_table.exists():
        return None
    min_fetched_at = F.timestamp_micros(
        F.lit(batch.select(F.unix_micros(F.min("fetched_at"))).first()[0]).cast(
            "bigint"
        )
    )
    partial_delivery = log_table.read(before=label).filter(
        F.col("fetched_at") == min_fetched_at
    )
    return (
        None
        if partial_delivery.isEmpty()
        else partial_delivery.withColumn("price_date", utc_day("price_time"))
    )


def _prune_stored_prices(stored_prices: DataFrame, batch: DataFrame) -> DataFrame:
    """Keep only the prices needed for a batch's high-water marks, so a daily delivery does not scan years of history.

    Rows before the batch's earliest date cannot cause a rejection. They only matter for bars too old for an initial load.
    """
    age_days = F.datediff(utc_day("fetched_at"), "price_date")
    start_seconds, max_age_days = batch.select(
        F.unix_seconds(day_start(F.min("price_date"))), F.max(age_days)
    ).first()
    if max_age_days is not None and max_age_days > bars.HISTORY_DAYS:
        return stored_prices
    start_time = F.timestamp_seconds(F.lit(start_seconds))
    return stored_prices.filter(
        (F.col("price_time") >= start_time)
        & (F.col("month") >= F.trunc(utc_day(start_time), "month"))
    )
