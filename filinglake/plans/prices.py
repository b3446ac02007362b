"""Transformations of stored prices: daily closes, as-of lookups, trends and returns."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filinglake.functions.numbers import finite_or_null
from filinglake.functions.ratios import compute_ratio
from filinglake.functions.times import utc_day
from filinglake.operators.joins import lookup, prefilter
from filinglake.operators.ranking import last_per_key
from filinglake.operators.rows import (
    repartition_for_compute,
    partial_merge_key,
    union_all,
)
from filinglake.operators.temporal import (
    as_of_join,
    find_gaps,
    prefilter_by_windows,
    trailing_join,
)
from filinglake.schemas import FILING_KEY
from filinglake.session import materialize

# Prices are forward-filled for at most this many calendar days.
MAX_FORWARD_FILL_DAYS = 7

# The price trend compares the prices this many days before filing.
TREND_LAGS = {"price_20": 20, "price_50": 50}

RETURN_DAYS = 90

# Sketches of 2^14 entries are exact up to that cardinality and have a 0.8% standard error above it.
_SKETCH_BITS = 14

# Approximate size of one (ticker, date, close) row.
_CLOSE_BYTES = 40


def has_key() -> Column:
    """Check that a price row has a non-empty ticker and a timestamp. The result is never null."""
    return F.expr("ticker IS NOT NULL AND ticker != '' AND price_time IS NOT NULL")


def get_daily_closes(prices: DataFrame) -> DataFrame:
    """Return the close from the latest row per ticker and day, even if null, breaking ties by highest close."""
    latest_quote = F.max(
        F.struct("price_time", finite_or_null("adj_close").alias("adj_close"))
    )
    daily_groups = prices.filter(has_key()).groupBy(
        "ticker", utc_day("price_time").alias("price_date")
    )
    return daily_groups.agg(latest_quote["adj_close"].alias("adj_close"))


def get_latest_closes(prices: DataFrame) -> DataFrame:
    """Return each ticker's latest non-null daily close and its date.

    This is almost always in the ticker's latest row, found by map-side aggregation. Daily closes are computed only for
    tickers whose latest row has no close, which avoids shuffling the full price table.
    """
    latest_rows = last_per_key(
        prices.filter(has_key()).select(
            "ticker", "price_time", finite_or_null("adj_close").alias("adj_close")
        ),
        ["ticker"],
        ["price_time", "adj_close"],
    )
    latest_closes = materialize(
        latest_rows.select(
            "ticker", utc_day("price_time").alias("price_date"), "adj_close"
        )
    )
    fallback_closes = get_daily_closes(
        prefilter(prices, latest_closes.filter("adj_close IS NULL").select("ticker"))
    )
    return last_per_key(
        latest_closes.union(fallback_closes).dropna(), ["ticker"], ["price_date"]
    )


def aggregate_daily_bars(prices: DataFrame) -> DataFrame:
    """Aggregate daily OHLCV bars per ticker. Rows sharing a timestamp are merged first, so duplicates have no effect."""
    quotes = (
        prices.filter(has_key())
        .groupBy("ticker", "price_time")
        .agg(
            *(
                F.max(finite_or_null(name)).alias(name)
                for name in ("open_price", "high_price", "low_price", "adj_close")
            ),
            F.max("volume").alias("volume"),
        )
    )
    return quotes.groupBy("ticker", utc_day("price_time").alias("price_date")).agg(
        F.min_by("open_price", "price_time").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("adj_close", "price_time").alias("adj_close"),
        F.sum(F.col("volume").cast("decimal(28,0)")).try_cast("bigint").alias("volume"),
        F.count("*").alias("quote_count"),
    )


def with_prices(
    df: DataFrame, prices: DataFrame, probes: Mapping[str, Column]
) -> DataFrame:
    """Add the ticker's price as of each named probe date, within the forward-fill limit.

    Most prices fall outside every probe's lookback window and are filtered out before any sort or shuffle. ``df`` is
    read three times, so it should be materialized.
    """
    probe_dates = df.select("ticker", F.explode(F.array(*probes.values())).alias("day"))
    candidate_prices = prefilter_by_windows(
        prices, probe_dates, utc_day("price_time"), MAX_FORWARD_FILL_DAYS
    )
    return as_of_join(
        df, get_daily_closes(candidate_prices), probes, MAX_FORWARD_FILL_DAYS
    )


def get_probe_months(worklist: DataFrame, probes: Mapping[str, Column]) -> DataFrame:
    """Return the first day of each ``month`` needed for a worklist's price lookups, limited to Python's date range."""
    boundary_dates = F.array(
        *(
            F.date_sub(probe, offset)
            for probe in probes.values()
            for offset in (0, MAX_FORWARD_FILL_DAYS)
        )
    )
    boundary_dates = worklist.select(F.explode(boundary_dates).alias("day")).filter(
        F.year("day").between(date.min.year, date.max.year)
    )
    return boundary_dates.select(F.trunc("day", "month").alias("month")).distinct()


def trend_probes() -> dict[str, Column]:
    """Return the two probe dates used to compute a filing's price trend."""
    return {name: F.date_sub("filed_date", days) for name, days in TREND_LAGS.items()}


def compute_trends(filings: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute price_20, price_50 and their ratio, price_trend_ratio, for filings with a filed_date."""
    dated_filings = materialize(filings.select(*FILING_KEY, "filed_date").dropna())
    filing_prices = with_prices(dated_filings, prices, trend_probes())
    return filing_prices.select(
        *dated_filings.columns,
        *TREND_LAGS,
        compute_ratio("price_trend_ratio").alias("price_trend_ratio"),
    )


def get_report_end_prices(filings: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the price as of each filing's report_end_date and its staleness in days."""
    dated_filings = materialize(filings.select(*FILING_KEY, "report_end_date").dropna())
    return with_prices(
        dated_filings, prices, {"price": F.col("report_end_date")}
    ).selectExpr(
        *dated_filings.columns,
        "price_date",
        "price AS adj_close",
        "datediff(report_end_date, price_date) AS days_stale",
    )


def with_forward_return(filings: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the prices at filing and 90 days later, plus forward_return and went_up when both are positive."""
    probes = {
        "price_at_filing": F.col("filed_date"),
        "price_after_90": F.date_add("filed_date", RETURN_DAYS),
    }
    has_valid_prices = F.expr("price_at_filing > 0 AND price_after_90 > 0")
    return with_prices(
        materialize(filings.dropna(subset="filed_date")), prices, probes
    ).select(
        *filings.columns,
        *probes,
        F.when(
            has_valid_prices, F.try_divide("price_after_90", "price_at_filing") - 1
        ).alias("forward_return"),
        F.when(has_valid_prices, F.expr("price_after_90 > price_at_filing")).alias(
            "went_up"
        ),
    )


def compute_month_end_returns(prices: DataFrame) -> DataFrame:
    """Compute the 90-day forward_return and went_up flag per ticker and month end (test_date).

    A price's date alone determines which return periods it can start or end, which allows map-side aggregation.
    """
    shifted_date = F.date_sub(utc_day("price_time"), "lag")
    quotes = prices.filter(has_key()).withColumn(
        "lag", F.explode(F.lit([0, RETURN_DAYS]))
    )
    quotes = quotes.withColumn("test_date", F.last_day(shifted_date)).filter(
        F.datediff("test_date", shifted_date) <= MAX_FORWARD_FILL_DAYS
    )
    quote = F.struct("price_time", finite_or_null("adj_close").alias("close"))
    start_price, end_price = (
        F.max(F.when(F.col("lag") == lag, quote))["close"] for lag in (0, RETURN_DAYS)
    )
    returns = quotes.groupBy("ticker", "test_date").agg(
        F.when(
            (start_price > 0) & (end_price > 0),
            finite_or_null(F.try_divide(end_price, start_price) - 1),
        ).alias("forward_return"),
        (end_price > start_price).alias("went_up"),
    )
    return returns.dropna(subset="forward_return")


def find_repriced_rows(
    df: DataFrame, prices: DataFrame, bars: DataFrame, probes: Mapping[str, Column]
) -> DataFrame:
    """Return the filing key and created_at of rows whose price on a probe date is changed by late-arriving bars.

    Both the merge of bars into prices and the as-of lookup keep the latest quote by (price_time, fetched_at, bar_id).
    Each lookback window can therefore be reduced to one quote per fetch, and the latest quote overall compared with
    the latest one available at the row's created_at. ``df`` should be materialized.
    """
    filing_probes = df.select(
        *FILING_KEY, "created_at", F.explode(F.array(*probes.values())).alias("day")
    )
    probe_dates = filing_probes.select("ticker", "day")
    stored_quotes = prices.select(
        "ticker", "price_time", finite_or_null("adj_close").alias("adj_close")
    )
    fetched_quotes = bars.dropna(subset="adj_close").select(
        *stored_quotes.columns, "fetched_at", "bar_id"
    )
    quotes = prefilter_by_windows(
        union_all([stored_quotes, fetched_quotes]).filter(has_key()),
        probe_dates,
        utc_day("price_time"),
        MAX_FORWARD_FILL_DAYS,
    )
    daily_quotes = quotes.groupBy(
        "ticker", utc_day("price_time").alias("price_date"), "fetched_at"
    ).agg(
        F.max(F.struct("price_time", "fetched_at", "bar_id", "adj_close")).alias(
            "quote"
        )
    )
    fetch_groups = trailing_join(
        probe_dates, daily_quotes, "price_date", MAX_FORWARD_FILL_DAYS
    ).groupBy("ticker", "day", "fetched_at")
    quote_history = (
        fetch_groups.agg(F.max("quote").alias("quote"))
        .groupBy("ticker", "day")
        .agg(F.collect_list("quote").alias("quotes"), F.max("quote").alias("now"))
    )
    quote_at_creation = F.expr(
        "array_max(filter(quotes, quote -> quote.fetched_at IS NULL OR quote.fetched_at <= created_at))"
    )
    with_history = lookup(
        filing_probes,
        quote_history.filter("now.fetched_at IS NOT NULL"),
        ["ticker", "day"],
        "inner",
    )
    return with_history.filter(
        ~quote_at_creation["adj_close"].eqNullSafe(F.col("now.adj_close"))
    ).select(*FILING_KEY, "created_at")


def compute_daily_trend(prices: DataFrame) -> DataFrame:
    """Compute the forward-filled price and its trend for each calendar day within the forward-fill limit.

    Both windows run over one row per ticker and day and share a single shuffle. Partitions are sized by row count:
    Spark would use the compressed size, which greatly underestimates the cost of sorting the rows and then the
    exploded calendar days.
    """
    ticker_window = Window.partitionBy("ticker")
    gap_days = (
        F.datediff(
            F.lead("price_date").over(ticker_window.orderBy("price_date")), "price_date"
        )
        - 1
    )
    filled_prices = (
        repartition_for_compute(
            get_daily_closes(prices), "ticker", size=prices.count() * _CLOSE_BYTES
        )
        .withColumn("carried", F.least(gap_days, F.lit(MAX_FORWARD_FILL_DAYS)))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "carried")))
        .withColumn("calendar_date", F.date_add("price_date", "offset"))
    )
    date_window = ticker_window.orderBy(F.unix_date("calendar_date"))
    lagged_prices = {
        name: F.max("adj_close").over(date_window.rangeBetween(-days, -days))
        for name, days in TREND_LAGS.items()
    }
    return filled_prices.withColumns(lagged_prices).select(
        "ticker",
        "calendar_date",
        "price_date",
        "adj_close",
        compute_ratio("price_trend_ratio").alias("price_trend_ratio"),
    )


def find_coverage_gaps(prices: DataFrame) -> DataFrame:
    """Find gaps in each ticker's price history that exceed the forward-fill limit."""
    dated_prices = prices.filter(has_key()).withColumn(
        "price_date", utc_day("price_time")
    )
    return find_gaps(
        dated_prices, "ticker", "price_date", MAX_FORWARD_FILL_DAYS + 1
    ).selectExpr(
        "ticker",
        "day_before AS last_date_before",
        "day_after AS first_date_after",
        f"gap_days - {MAX_FORWARD_FILL_DAYS + 1} AS uncovered_days",
    )


def estimate_monthly_coverage(prices: DataFrame) -> DataFrame:
    """Estimate the number of distinct tickers and ticker-days with a valid price, per month and overall.

    The table is scanned once, as the overall estimates come from unions of the monthly sketches. Theta sketches depend
    only on the set of values, so row order and duplicates have no effect.
    """
    valid_prices = prices.filter(
        has_key() & finite_or_null("adj_close").isNotNull()
    ).withColumn("day", utc_day("price_time"))
    monthly_sketches = (
        valid_prices.select("*", partial_merge_key())
        .groupBy(F.trunc("day", "month").alias("month"), "task_group")
        .agg(
            F.count("*").alias("row_count"),
            F.theta_sketch_agg("ticker", _SKETCH_BITS).alias("ticker_count"),
            F.theta_sketch_agg(F.xxhash64("ticker", "day"), _SKETCH_BITS).alias(
                "ticker_day_count"
            ),
        )
    )
    period_sketches = monthly_sketches.withColumn(
        "period_label",
        F.explode(F.array(F.date_format("month", "yyyy-MM"), F.lit("all"))),
    )
    # Emit the overall row even for an empty table, so a completely failed load is still reported.
    overall_row = prices.sparkSession.sql(
        "SELECT 'all' AS period_label, 0L AS row_count"
    )
    return (
        union_all([period_sketches, overall_row])
        .groupBy("period_label")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_BITS)).alias(
                    name
                )
                for name in ("ticker_count", "ticker_day_count")
            ),
        )
    )
