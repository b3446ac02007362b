"""Queries that run each stream over all available input and return its sink table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from filinglake.plans.bars import PRICE_KEY, VALUE_COLUMNS
from filinglake.sources.lake import Lake
from filinglake.streaming import filings, prices, statements


def stream_filing_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the new reports, each ingested exactly once despite overlap in the feed."""
    ingested_df = _run_stream_and_read(
        spark, folder, filings.ingest_filings, "ingested_filings"
    )
    return ingested_df.select(
        "accession_number",
        "ticker",
        "form_type",
        "report_end_date",
        "filed_date",
        "filing_url",
        "fetched_at",
    )


def stream_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the price trend for each announced report."""
    return _run_stream_and_read(
        spark, folder, filings.track_price_trends, "announced_price_trends"
    )


def stream_news_window(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 30-day article count for each announced report."""
    return _run_stream_and_read(
        spark, folder, filings.track_news_counts, "announced_news_counts"
    )


def stream_price_append(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bars appended incrementally past each ticker's high-water mark."""
    return _run_stream_and_read(
        spark, folder, prices.append_prices, "appended_bars"
    ).select(*PRICE_KEY, *VALUE_COLUMNS, "fetched_at")


def stream_latest_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest closing price for each ticker."""
    return _run_stream_and_read(
        spark, folder, prices.track_latest_prices, "latest_prices"
    )


def stream_statement_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Return the statement values for reports whose documents have arrived."""
    return _run_stream_and_read(
        spark, folder, statements.extract_documents, "streamed_statement_values"
    ).drop("period_end_date")


def stream_statement_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Return the seven statement ratios for each filing."""
    return _run_stream_and_read(
        spark, folder, statements.track_statement_ratios, "statement_ratios"
    )


def stream_artifact_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Return each filing's missing artifacts and, if complete, the time all six became available."""
    return _run_stream_and_read(
        spark, folder, statements.track_readiness, "artifact_readiness"
    )


def _run_stream_and_read(
    spark: SparkSession,
    folder: str,
    stream: Callable[[Lake], StreamingQuery],
    table: str,
) -> DataFrame:
    lake = Lake.trial(spark, folder)
    stream(lake).awaitTermination()
    return lake.read(table)
