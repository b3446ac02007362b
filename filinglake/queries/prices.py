"""Queries on incoming price bars and stored prices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from filinglake.jobs import prices as jobs
from filinglake.plans import bars, event_study, filings, prices
from filinglake.schemas import FILING_KEY
from filinglake.sources.lake import Lake

# Queries default to a fixed run date so that their results are reproducible.
RUN_DATE = date(2025, 6, 30)


def price_loader_job(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the rows that the price load job appends."""
    return jobs.load_prices(Lake.trial(spark, folder), run_date).rows


def price_restatement_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inserts and updates from upserting late-arriving and corrected bars into the price table."""
    return jobs.merge_price_corrections(Lake.trial(spark, folder)).rows


def price_daily_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate prices to one bar per ticker and day."""
    return jobs.compact_prices(Lake.trial(spark, folder)).rows


def standardize_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Rename and cast the raw bar columns to match the price table schema."""
    return jobs.import_bars(Lake.trial(spark, folder)).rows.drop("fetched_at")


def price_load_windows(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each watched ticker's high-water mark and the date range to request."""
    lake = Lake(spark, folder)
    return bars.compute_load_windows(
        lake.read("filing_metadata"),
        bars.get_high_water_marks(lake.read("price_data")),
        run_date,
    )


def late_bar_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per ticker, the late-arriving bars the loader rejects and how many would fill a gap or correct a close."""
    lake = Lake(spark, folder)
    return bars.summarize_late_bars(
        bars.standardize(lake.read("price_bars")), lake.read("price_data")
    )


def price_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find price history gaps that exceed the seven-day lookback window."""
    return prices.find_coverage_gaps(Lake(spark, folder).read("price_data"))


def approx_monthly_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct tickers and ticker-days with a price, per month and overall, to detect failed loads."""
    return prices.estimate_monthly_coverage(Lake(spark, folder).read("price_data"))


def daily_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the forward-filled price and the ratio of its 20-day to 50-day lag, per ticker and calendar day."""
    return prices.compute_daily_trend(Lake(spark, folder).read("price_data"))


def price_at_report_end(spark: SparkSession, folder: str) -> DataFrame:
    """Return each filing's price as of its report end date, looking back up to seven days."""
    lake = Lake(spark, folder)
    return prices.get_report_end_prices(
        filings.get_filings(lake.read("filing_metadata")), lake.read("price_data")
    )


def price_trend_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ratio of the price 20 days before each filing to the price 50 days before it."""
    lake = Lake(spark, folder)
    return prices.compute_trends(
        filings.get_filings(lake.read("filing_metadata")), lake.read("price_data")
    )


def forward_return_90d(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each report's forward return over the 90 days after filing."""
    lake = Lake(spark, folder)
    reports_df = filings.get_reports(lake.read("filing_metadata")).select(
        *FILING_KEY, "filed_date"
    )
    return prices.with_forward_return(reports_df, lake.read("price_data"))


def filing_event_study(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each report's abnormal returns at filing and over the next 90 days."""
    lake = Lake(spark, folder)
    return event_study.compute_abnormal_returns(
        filings.get_reports(lake.read("filing_metadata")), lake.read("price_data")
    )
