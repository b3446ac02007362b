"""Queries that compute ratios and growth, and queries on the stored ratios."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from filinglake.jobs import ratios as jobs
from filinglake.jobs.daily import daily_run
from filinglake.jobs.schedule import run_due_deliveries
from filinglake.jobs.statements import load_readable_files
from filinglake.plans import (
    filings,
    metrics,
    ratios,
    statements,
    stored_ratios,
    worklists,
)
from filinglake.queries.prices import RUN_DATE
from filinglake.schemas import FILING_KEY, RATIOS
from filinglake.sources.lake import Lake


def ratio_calculator_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ratio rows appended for filings that have no ratios yet."""
    return jobs.calculate_ratios(Lake.trial(spark, folder)).rows


def daily_run_all_jobs(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the ratio rows appended by a full daily run, which also loads new filings, statements and prices."""
    return daily_run(Lake.trial(spark, folder), run_date, run_id="trial").rows


def scheduled_price_ratio_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Run the price and ratio jobs after each batch of bars and report the bars and ratios added per watched ticker."""
    return run_due_deliveries(Lake.trial(spark, folder)).rows


def ratio_full_recompute(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute every filing's ratios and return them with the prior filing and price used."""
    recomputed_df = jobs.recompute_ratios(Lake.trial(spark, folder)).rows
    return recomputed_df.select(
        *FILING_KEY, "prior_accession", "report_end_price", *RATIOS
    )


def ratio_matched_recompute(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute every filing's ratios, falling back to company-specific tags where standard tags are missing."""
    return jobs.recompute_ratios(
        Lake.trial(spark, folder), match_tags=True
    ).rows.select(*FILING_KEY, *RATIOS)


def ratio_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Return all filings pending ratio calculation, ranked with the most recently filed first."""
    lake = Lake(spark, folder)
    return worklists.build_ratio_queue(
        lake.read("filing_metadata"), lake.read("financial_ratios")
    )


def ratio_null_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored ratio rows whose nulls can now be backfilled."""
    return jobs.backfill_ratios(Lake.trial(spark, folder)).rows.select(
        *FILING_KEY, *RATIOS, "filled_count"
    )


def stored_ratio_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored ratios that differ substantially from their recomputed values."""
    return stored_ratios.audit(
        *jobs.get_stored_and_recomputed_ratios(Lake.trial(spark, folder))
    )


def same_form_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue and earnings growth against the prior filing of the same form type."""
    lake = Lake(spark, folder)
    return ratios.compute_same_form_growth(
        filings.get_reports(lake.read("filing_metadata")),
        statements.extract_figures(load_readable_files(lake)),
    )


def metric_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute six key metrics per report, with their year-over-year change and its trend."""
    lake = Lake(spark, folder)
    return metrics.compute_trends(
        filings.get_reports(lake.read("filing_metadata")),
        statements.extract_figures(load_readable_files(lake)),
    )


def ratio_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count each filing's valid stored ratios and list the missing ones."""
    return stored_ratios.compute_coverage(Lake(spark, folder).read("financial_ratios"))


def ratio_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile null and non-finite values for each stored ratio, by month written and data source."""
    return stored_ratios.profile_nulls(Lake(spark, folder).read("financial_ratios"))


def ratio_outlier_clipping(spark: SparkSession, folder: str) -> DataFrame:
    """Find outliers of implausible magnitude in the stored ratios."""
    return stored_ratios.find_outliers(Lake(spark, folder).read("financial_ratios"))


def sector_ratio_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each report's ratios within its sector and quarter, and include the sector median."""
    lake = Lake(spark, folder)
    return stored_ratios.compute_sector_ranks(
        lake.read("financial_ratios"), filings.get_reports(lake.read("filing_metadata"))
    )


def approx_sector_ratio_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of each ratio per sector."""
    lake = Lake(spark, folder)
    return stored_ratios.estimate_sector_quantiles(
        lake.read("financial_ratios"), filings.get_filings(lake.read("filing_metadata"))
    )


def point_in_time_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Join each trading day to the ratios available before it, to avoid look-ahead bias in backtests."""
    lake = Lake(spark, folder)
    return stored_ratios.join_point_in_time(
        lake.read("price_data"), lake.read("financial_ratios")
    )


def stale_ratio_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored ratios whose current statements, prior statements or prices changed after the ratios were written."""
    return jobs.list_stale_ratios(Lake.trial(spark, folder)).rows


def stale_ratio_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the new versions appended for stale ratios, recomputed from the latest statements and corrected prices."""
    return jobs.refresh_stale_ratios(Lake.trial(spark, folder)).rows


def ratio_quintile_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest 90-day forward returns of ticker quintiles for each ratio, using point-in-time values at each month end."""
    lake = Lake(spark, folder)
    return stored_ratios.run_quintile_backtest(
        lake.read("price_data"), lake.read("financial_ratios")
    )


def trailing_year_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize annual and quarterly reports to single-quarter and trailing twelve-month (TTM) figures."""
    lake = Lake(spark, folder)
    reports_df = filings.get_reports(lake.read("filing_metadata"))
    return metrics.compute_ttm(
        reports_df, statements.extract_figures(load_readable_files(lake))
    )
