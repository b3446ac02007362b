"""Queries on the filing table."""

from pyspark.sql import DataFrame, SparkSession

from filinglake.jobs import filings as jobs
from filinglake.plans import filings
from filinglake.sources.lake import Lake


def filing_metadata_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the filing table compacted to one row per filing."""
    return jobs.compact_filings(Lake.trial(spark, folder)).rows


def filing_sector_reclassify(spark: SparkSession, folder: str) -> DataFrame:
    """Return the filings whose sector or industry changes under the most specific SIC rule."""
    return jobs.reclassify_sectors(Lake.trial(spark, folder)).rows


def filing_metadata_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored rows that would fail job validation, by rejection reason."""
    return filings.find_rejected_rows(Lake(spark, folder).read("filing_metadata"))


def prior_filing(spark: SparkSession, folder: str) -> DataFrame:
    """Link each filing to its prior filing, both across form types and within the same form type."""
    return filings.link_prior_filings(
        filings.get_filings(Lake(spark, folder).read("filing_metadata"))
    )


def filing_period_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing quarters, which distort growth ratios, and count the feed reports that could fill each gap."""
    lake = Lake(spark, folder)
    return filings.find_period_gaps(
        filings.get_reports(lake.read("filing_metadata")), lake.read("filing_feed")
    )


def company_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group tickers by shared CIKs to track a company across renames and joint filings."""
    lake = Lake(spark, folder)
    return filings.group_tickers_by_cik(
        lake.read("filing_metadata"), lake.read("filing_feed")
    )
