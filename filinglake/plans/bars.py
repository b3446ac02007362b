"""Standardize incoming price bars and select which ones to load into the price table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filinglake.functions.numbers import number, whole_number
from filinglake.functions.times import parse_time, utc_day
from filinglake.operators.joins import join_dimension, lookup, prefilter
from filinglake.operators.ranking import last_per_key
from filinglake.operators.rows import with_columns_evaluated_once, first_match
from filinglake.plans.prices import get_daily_closes
from filinglake.session import materialize

# Lookback for a ticker's initial load: ten years.
HISTORY_DAYS = 3652

PRICE_KEY = ["ticker", "price_time"]
RAW_PRICE_COLUMNS = {
    "open_price": "open_text",
    "high_price": "high_text",
    "low_price": "low_text",
    "adj_close": "close_text",
}
VALUE_COLUMNS = [*RAW_PRICE_COLUMNS, "volume"]


def standardize(raw_bars: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert bars with a valid timestamp to the price table schema. Unparseable values become null."""
    valid_bars = with_columns_evaluated_once(
        raw_bars, price_time=parse_time("bar_time")
    ).filter("price_time IS NOT NULL")
    return valid_bars.select(
        "bar_id",
        "fetched_at",
        *PRICE_KEY,
        utc_day("price_time").alias("price_date"),
        *(number(raw_col).alias(name) for name, raw_col in RAW_PRICE_COLUMNS.items()),
        whole_number("volume_text").alias("volume"),
        *extra_cols,
    )


def filter_invalid_timestamps(raw_bars: DataFrame) -> DataFrame:
    """Return the raw bars that ``standardize`` drops because their timestamp cannot be parsed."""
    return raw_bars.filter(parse_time("bar_time").isNull())


def with_null_count(bars: DataFrame) -> DataFrame:
    """Add the number of nulls across each bar's five value columns."""
    return bars.withColumn(
        "null_count",
        F.expr(" + ".join(f"int({name} IS NULL)" for name in VALUE_COLUMNS)),
    )


def get_latest_versions(
    bars: DataFrame, key_cols: Sequence[str] = PRICE_KEY
) -> DataFrame:
    """Keep the last delivered bar per ticker and timestamp. ``key_cols`` may also include columns derived from those."""
    return last_per_key(bars.drop("price_date"), key_cols, ["fetched_at", "bar_id"])


def get_high_water_marks(prices: DataFrame) -> DataFrame:
    """Return the latest stored price date for each ticker."""
    return (
        prices.filter("ticker != ''")
        .groupBy("ticker")
        .agg(utc_day(F.max("price_time")).alias("last_price_date"))
    )


def compute_load_windows(
    metadata: DataFrame, high_water_marks: DataFrame, run_date: date
) -> DataFrame:
    """Return the date range to load for each ticker with a filing: start_date inclusive, end_date exclusive."""
    today = F.lit(run_date)
    load_kinds = {
        "full": F.isnull("last_price_date"),
        "up_to_date": F.col("last_price_date") >= today,
    }
    tickers = metadata.filter("ticker != ''").select("ticker").distinct()
    return tickers.join(high_water_marks, "ticker", "left").select(
        "ticker",
        "last_price_date",
        F.coalesce(
            F.date_add("last_price_date", 1), F.date_sub(today, HISTORY_DAYS)
        ).alias("start_date"),
        F.date_add(today, 1).alias("end_date"),
        first_match(load_kinds, "incremental").alias("load_kind"),
    )


def filter_after_high_water_marks(
    bars: DataFrame, windows: DataFrame, is_delivered: Column
) -> DataFrame:
    """Return bars past their ticker's high-water mark, if any. ``is_due`` flags delivered bars in the load window."""
    with_windows = join_dimension(
        bars, windows.drop("load_kind"), ["ticker"], "left", "bar_id"
    )
    is_due = is_delivered & F.expr(
        "coalesce(start_date <= price_date AND price_date < end_date, false)"
    )
    new_bars = with_windows.filter(
        "ticker != '' AND (last_price_date IS NULL OR price_date > last_price_date)"
    )
    return new_bars.select(*bars.columns, is_due.alias("is_due"))


def get_deferred_date_ranges(bars: DataFrame) -> DataFrame:
    """Return the first_day and last_day of bars that are not due, per file and ticker."""
    deferred = bars.filter("NOT is_due").groupBy("file_path", "ticker")
    return deferred.agg(
        F.min("price_date").alias("first_day"), F.max("price_date").alias("last_day")
    )


def summarize_loads(windows: DataFrame, appended: DataFrame) -> DataFrame:
    """Add the number of appended bars and their latest close to each load window."""
    load_stats = appended.groupBy("ticker").agg(
        F.count("*").alias("bars_appended"),
        F.max_by("adj_close", "price_time").alias("last_close"),
    )
    return windows.join(load_stats, "ticker", "left").fillna(0, "bars_appended")


def classify_deliveries(bars: DataFrame, high_water_marks: DataFrame) -> DataFrame:
    """Assign each bar a ``status`` as if deliveries were loaded in order, each advancing the high-water mark.

    No loop over deliveries is needed: a delivery can load a date if no earlier one contained that date or a later one.
    A ticker without a stored high-water mark gets one from its first bar within the initial load's lookback.
    """
    bars = bars.filter("ticker != ''").withColumn(
        "age", F.datediff(utc_day("fetched_at"), "price_date")
    )
    daily_cutoffs = (
        bars.filter("age >= 0")
        .groupBy("ticker", "price_date")
        .agg(
            F.min("fetched_at").alias("open_until"),
            F.min(F.when(F.col("age") <= HISTORY_DAYS, F.col("fetched_at"))).alias(
                "marked_at"
            ),
        )
    )
    ticker_window = Window.partitionBy("ticker")
    daily_cutoffs = daily_cutoffs.withColumns(
        {
            "open_until": F.min("open_until").over(
                ticker_window.orderBy(F.desc("price_date"))
            ),
            "marked_at": F.min("marked_at").over(ticker_window),
        }
    ).join(high_water_marks, "ticker", "left")
    has_high_water_mark = F.expr(
        "last_price_date IS NOT NULL OR coalesce(marked_at < fetched_at, false)"
    )
    rejection_rules = {
        "future": F.col("age") < 0,
        "too_old": ~has_high_water_mark & (F.col("age") > HISTORY_DAYS),
        "late": F.expr("price_date <= last_price_date OR fetched_at > open_until"),
    }
    classified = lookup(bars, daily_cutoffs, ["ticker", "price_date"]).withColumn(
        "status", first_match(rejection_rules, "accepted")
    )
    return classified.drop("age", "open_until", "marked_at", "last_price_date")


def summarize_late_bars(bars: DataFrame, prices: DataFrame) -> DataFrame:
    """Count bars at or before each ticker's high-water mark by whether they fill a gap, correct a close, or neither."""
    with_high_water_marks = join_dimension(
        bars, get_high_water_marks(prices), ["ticker"], "inner", spread_by="bar_id"
    )
    late_bars = materialize(
        with_high_water_marks.filter("price_date <= last_price_date").select(
            "ticker", "price_date", "adj_close", "last_price_date"
        )
    )
    candidate_prices = prefilter(
        prices,
        late_bars.select("ticker", "price_date"),
        F.col("ticker"),
        utc_day("price_time"),
    )
    stored_closes = get_daily_closes(candidate_prices).selectExpr(
        "ticker", "price_date", "adj_close AS stored_close", "true AS is_stored"
    )
    is_correction = "adj_close IS NOT NULL AND NOT adj_close <=> stored_close"
    return (
        lookup(late_bars, stored_closes, ["ticker", "price_date"])
        .groupBy("ticker", "last_price_date")
        .agg(
            F.count("*").alias("late_bars"),
            F.expr("count_if(is_stored IS NULL) AS hole_bars"),
            F.expr(f"count_if(is_stored AND {is_correction}) AS corrected_bars"),
            F.expr(f"count_if(is_stored AND NOT ({is_correction})) AS unchanged_bars"),
            F.min("price_date").alias("oldest_late_date"),
        )
    )


def get_corrections(bars: DataFrame) -> DataFrame:
    """Return the last delivered bar with a non-null close per ticker and timestamp, regardless of its date."""
    return get_latest_versions(
        bars.filter("ticker != '' AND adj_close IS NOT NULL")
    ).select(*PRICE_KEY, *VALUE_COLUMNS)


def plan_upserts(corrections: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the corrections that would change the price table, labelled as inserts or updates."""
    # Values are only compared for keys with exactly one stored row, so the choice of aggregate does not matter.
    stored_prices = prices.groupBy(*PRICE_KEY).agg(
        F.count("*").alias("rows_replaced"),
        F.struct(*(F.max(name).alias(name) for name in VALUE_COLUMNS)).alias("stored"),
    )
    joined = corrections.join(stored_prices, PRICE_KEY, "left").fillna(
        0, "rows_replaced"
    )
    return joined.filter(
        (F.col("rows_replaced") != 1) | (F.col("stored") != F.struct(*VALUE_COLUMNS))
    ).selectExpr(
        *PRICE_KEY,
        "if(rows_replaced = 0, 'insert', 'update') AS merge_action",
        *VALUE_COLUMNS,
        "rows_replaced",
    )


def get_latest_closes(bars: DataFrame) -> DataFrame:
    """Return each ticker's latest bar and bar count, excluding bars with a null close or dated after their delivery."""
    return (
        bars.filter(
            "ticker != '' AND adj_close IS NOT NULL AND price_time <= fetched_at"
        )
        .groupBy("ticker")
        .agg(
            F.expr("max(struct(price_time, fetched_at, bar_id, adj_close)) AS newest"),
            F.count("*").alias("bars_seen"),
        )
        .select(
            "ticker",
            "newest.price_time",
            "newest.adj_close",
            "newest.bar_id",
            "bars_seen",
        )
    )
