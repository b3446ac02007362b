"""Time-based joins and window operations.

Each operator first reduces its input to one row per key and date, so even for a skewed key, the size of a window
partition or join group is bounded by the number of dates.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filinglake.functions.times import day_bucket
from filinglake.operators.joins import lookup, prefilter, prevent_broadcast
from filinglake.operators.rows import union_all

# As-of join bucket size as a multiple of the tolerance, large enough that few probes span two buckets.
_TOLERANCE_SPANS_PER_BLOCK = 16


def as_of_join(
    df: DataFrame, series: DataFrame, probes: Mapping[str, Column], tolerance_days: int
) -> DataFrame:
    """For each probe date in a row, add the latest series value on or up to ``tolerance_days`` before that date.

    ``series`` has three columns (key, date, value) and is unique on key and date; ``df`` has the same key column.
    A probe NAME adds the matched value as NAME, even if null, and its date as NAME_date. All probes share one pass over
    the series: they are unioned with it, sorted within date buckets, and forward-filled from the last series row.
    Prefilter a large series with ``prefilter_by_windows``.
    """
    key, date_col, value_col = series.columns
    with_probes = df.withColumn("_days", F.array(*probes.values()))
    probe_dates = (
        with_probes.select(key, "_days")
        .distinct()
        .select("*", F.posexplode("_days").alias("_probe", date_col))
    )
    bucket_days = _TOLERANCE_SPANS_PER_BLOCK * (tolerance_days + 1)
    bucket = day_bucket(date_col, bucket_days)
    probe_buckets = F.explode(
        F.sequence(
            day_bucket(F.date_sub(date_col, tolerance_days), bucket_days), bucket
        )
    )
    timeline = union_all(
        [
            probe_dates.withColumn("_block", probe_buckets),
            series.withColumn("_block", bucket),
        ]
    )

    is_probe = F.isnotnull("_probe")
    running_window = (
        Window.partitionBy(key, "_block")
        .orderBy(date_col, "_probe")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    last_observation = F.last(
        F.when(~is_probe, F.struct(date_col, value_col)), ignorenulls=True
    ).over(running_window)
    candidates = (
        timeline.dropna(subset=[key, date_col])
        .withColumn("_last", last_observation)
        .filter(
            is_probe
            & (F.datediff(date_col, F.col("_last")[date_col]) <= tolerance_days)
        )
        .select(key, "_days", "_probe", "_last.*")
    )
    agg_exprs = []
    for index, name in enumerate(probes):
        matched_date = F.when(F.col("_probe") == index, F.col(date_col))
        agg_exprs += [
            F.max_by(value_col, matched_date).alias(name),
            F.max(matched_date).alias(f"{name}_date"),
        ]
    matches = candidates.groupBy(key, "_days").agg(*agg_exprs)
    return lookup(with_probes, prevent_broadcast(matches), [key, "_days"]).drop("_days")


def forward_fill_max(dates: DataFrame, changes: DataFrame) -> DataFrame:
    """Add the running maximum of all values effective on or before each date, with no lookback limit.

    ``changes`` has three columns (key, date, value). ``dates`` has one row per key and date.
    """
    key, date_col, value_col = changes.columns
    daily_max = changes.groupBy(key, date_col).agg(F.max(value_col).alias(value_col))
    timeline = union_all([dates.withColumn("_asks", F.lit(True)), daily_max])
    running_window = (
        Window.partitionBy(key)
        .orderBy(date_col, "_asks")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn(value_col, F.max(value_col).over(running_window))
        .filter("_asks")
        .drop("_asks")
    )


def get_previous_period(
    history: DataFrame,
    group_cols: Sequence[str],
    date_col: str,
    value: Column,
    output_col: str,
) -> DataFrame:
    """For each group and date, return the maximum ``value`` on the group's closest strictly earlier date."""
    periods = (
        history.dropna(subset=[*group_cols, date_col])
        .groupBy(*group_cols, date_col)
        .agg(F.max(value).alias(output_col))
    )
    return periods.withColumn(
        output_col,
        F.lag(output_col).over(Window.partitionBy(*group_cols).orderBy(date_col)),
    )


def find_gaps(df: DataFrame, key: str, date_col: str, max_gap_days: int) -> DataFrame:
    """Return gaps over ``max_gap_days`` between a key's consecutive dates, as key, day_before, day_after and gap_days.

    Buckets are too short to contain such a gap, so only each bucket's first and last dates are shuffled.
    """
    buckets = df.dropna(subset=[key, date_col]).groupBy(
        key, day_bucket(date_col, max_gap_days + 1)
    )
    bucket_bounds = buckets.agg(
        F.min(date_col).alias("day_after"), F.max(date_col).alias("last_day")
    )
    date_pairs = bucket_bounds.select(
        key,
        F.lag("last_day")
        .over(Window.partitionBy(key).orderBy("day_after"))
        .alias("day_before"),
        "day_after",
    )
    return date_pairs.withColumn(
        "gap_days", F.datediff("day_after", "day_before")
    ).filter(F.col("gap_days") > max_gap_days)


def prefilter_by_windows(
    events: DataFrame, windows: DataFrame, date_col: Column | str, lookback_days: int
) -> DataFrame:
    """Filter out most events outside all windows at scan time. See ``trailing_join`` for the ``windows`` schema."""
    key, end_col = windows.columns
    bucket_days = lookback_days // 2 + 1
    buckets = F.explode(
        F.sequence(
            day_bucket(F.date_sub(end_col, lookback_days), bucket_days),
            day_bucket(end_col, bucket_days),
        )
    )
    return prefilter(
        events,
        windows.select(key, buckets),
        F.col(key),
        day_bucket(date_col, bucket_days),
    )


def trailing_join(
    windows: DataFrame, events: DataFrame, date_col: str, lookback_days: int
) -> DataFrame:
    """Range-join each distinct window to its key's events from ``lookback_days`` before its end through its end.

    ``windows`` has two columns (key, end date). Both sides are bucketed by the window length, so a skewed key is spread
    across buckets and each event matches at most ``lookback_days + 1`` windows. Pre-aggregate the events by day.
    """
    key, end_col = windows.columns
    start_date = F.date_sub(end_col, lookback_days)
    buckets = F.sequence(
        day_bucket(start_date, lookback_days + 1),
        day_bucket(end_col, lookback_days + 1),
    )
    bucketed_windows = (
        windows.dropna().distinct().withColumn("_block", F.explode(buckets))
    )
    joined = bucketed_windows.join(
        events.withColumn("_block", day_bucket(date_col, lookback_days + 1)),
        [key, "_block"],
    )
    return joined.filter(F.col(date_col).between(start_date, F.col(end_col))).drop(
        "_block"
    )
