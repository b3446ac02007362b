"""Data mart queries that join filings, ratios, prices and texts for warehouse users."""

from pyspark.sql import DataFrame, SparkSession

from filinglake.jobs import publish
from filinglake.jobs.ratios import read_linked_statement_files
from filinglake.operators.joins import anti_join
from filinglake.plans import filings, marts, ratios, texts
from filinglake.sources.lake import Lake


def model_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per report with its ratios, sector, news volume and 90-day forward return."""
    return publish.publish_features(Lake.trial(spark, folder)).rows


def company_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per ticker with its latest report, ratios, price and analysis."""
    return publish.publish_snapshot(Lake.trial(spark, folder)).rows


def outlook_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hit rate of analysis outlooks against subsequent price moves, by sector."""
    lake = Lake(spark, folder)
    analyses_df = texts.extract_plain_texts(
        lake.bucket.objects("analysis"), lake.layout, "analysis"
    )
    return marts.compute_outlook_hit_rate(
        filings.get_filings(lake.read("filing_metadata")),
        analyses_df,
        lake.read("price_data"),
    )


def ratio_request_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned current and prior statement values for each filing that has no ratios yet."""
    lake = Lake(spark, folder)
    filings_df = filings.get_filings(lake.read("filing_metadata"))
    pending_df = anti_join(
        filings_df,
        filings.get_accessions(lake.read("financial_ratios")),
        ["accession_number"],
    )
    linked_df = ratios.link_to_prior(pending_df, filings_df)
    return marts.build_ratio_requests(
        linked_df, read_linked_statement_files(lake, linked_df), lake.read("price_data")
    )
