"""Queries on the filing feed and the ticker profiles."""

from pyspark.sql import DataFrame, SparkSession

from filinglake.jobs import filings as jobs
from filinglake.jobs.schedule import run_due_polls
from filinglake.models import local_text
from filinglake.operators.inference import TextModel
from filinglake.plans import feed, tickers
from filinglake.schemas import URI_COLUMNS
from filinglake.sources.lake import Lake

WATCHED_FORMS = " 10-K, 10-Q,,10-K/A,8-K"


def fetch_filings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the new reports that the ingestion job appends to the filing table."""
    return jobs.fetch_filings(Lake.trial(spark, folder)).rows.drop(*URI_COLUMNS)


def scheduled_filing_runs(
    spark: SparkSession, folder: str, model: TextModel | None = local_text.MODEL
) -> DataFrame:
    """Run the five filing jobs after each poll and return every file written, with its job and run."""
    return run_due_polls(Lake.trial(spark, folder), model).rows


def missed_filing_catchup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reports that the catch-up job appends because no poll fetched them in time."""
    return jobs.catch_up_filings(Lake.trial(spark, folder)).rows.selectExpr(
        "accession_number",
        "ticker",
        "form_type",
        "report_end_date",
        "filed_date",
        "filing_url",
        "fetched_at AS first_seen_at",
        "delay_seconds",
    )


def feed_watchlist_filter(
    spark: SparkSession, folder: str, forms: str | None = WATCHED_FORMS
) -> DataFrame:
    """Filter the feed to on-time records of the given form types whose ticker is in the ticker cache."""
    lake = Lake(spark, folder)
    watched_df = feed.filter_watched(
        feed.parse(lake.read("filing_feed")), forms, lake.read("ticker_cache")
    )
    return watched_df.select(
        "feed_id", "ticker", "accession_number", "form_type", "filed_time"
    )


def feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed records that fail validation, with all rejection reasons."""
    return jobs.split_feed(Lake.trial(spark, folder)).rows.select(
        "feed_id", "ticker", "accession_no", "reasons"
    )


def feed_newest_per_poll(
    spark: SparkSession, folder: str, page_size: int = feed.PAGE_SIZE
) -> DataFrame:
    """Return the latest `page_size` reports per poll, with the number of reports beyond that limit."""
    return feed.get_latest_page_per_poll(
        feed.parse(Lake(spark, folder).read("filing_feed")), page_size
    )


def feed_poll_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count each poll's records by outcome: out of scope, rejected, already known or inserted."""
    lake = Lake(spark, folder)
    return feed.summarize_polls(
        feed.parse(lake.read("filing_feed")),
        lake.read("filing_metadata"),
        lake.read("ticker_cache"),
    )


def ticker_cache_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the refreshed ticker cache, with the source of each profile."""
    return jobs.refresh_ticker_cache(Lake.trial(spark, folder)).rows


def ticker_sic_map_read(spark: SparkSession, folder: str) -> DataFrame:
    """Return one SIC code per ticker from the bulk mapping table."""
    return tickers.get_bulk_sic_codes(Lake(spark, folder).read("ticker_sic_map"))


def ticker_reference_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each reference ticker by sector and industry, using both the first and the most specific matching rule."""
    lake = Lake(spark, folder)
    return tickers.classify_listings(
        lake.read("ticker_reference"), lake.read("sic_ranges")
    )
