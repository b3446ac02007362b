"""Queries on the bucket listing, stored PDFs and job backlogs."""

from pyspark.sql import DataFrame, SparkSession

from filinglake.jobs import pdfs, publish
from filinglake.plans import artifacts, filings, worklists
from filinglake.sources.lake import Lake

QUEUE_LIMIT = 200


def download_pdf_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the PDF download job in trial mode and return each filing's outcome."""
    return pdfs.download_pdfs(Lake.trial(spark, folder)).rows.drop("problem")


def pdf_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each stored PDF and return the result with its checksum and copy count."""
    return pdfs.check_pdfs(Lake.trial(spark, folder)).rows


def pdf_worklist_limit_before(
    spark: SparkSession,
    folder: str,
    forms: str | None = "10-K, 10-Q",
    limit: int = QUEUE_LIMIT,
) -> DataFrame:
    """Return the download queue: take the latest ``limit`` filings, then exclude those that already have a PDF."""
    lake = Lake(spark, folder)
    stored_filings = filings.get_filings(lake.read("filing_metadata"))
    return worklists.build_download_queue(
        stored_filings, lake.bucket.listing("pdf"), lake.layout, forms, limit
    )


def headline_worklist_limit_after(
    spark: SparkSession, folder: str, limit: int = QUEUE_LIMIT
) -> DataFrame:
    """Return the assessment queue: exclude reports that are already assessed, then take the latest ``limit``."""
    lake = Lake(spark, folder)
    reports = filings.get_reports(lake.read("filing_metadata"))
    return worklists.build_assessment_queue(
        reports, lake.bucket.listing("headline"), lake.layout, limit
    )


def job_backlog_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the completed, unprocessable and pending filings per job."""
    return publish.report_backlog(Lake.trial(spark, folder)).rows


def object_name_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the bucket's object paths into folders, file names, tickers and accession numbers."""
    return artifacts.parse_object_paths(Lake(spark, folder).bucket.listing())


def filing_artifact_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report which artifacts (statements, PDF, texts and ratios) exist for each filing."""
    lake = Lake(spark, folder)
    stored_filings = filings.get_filings(lake.read("filing_metadata"))
    return artifacts.compute_coverage(
        stored_filings,
        lake.bucket.listing(),
        lake.read("financial_ratios"),
        lake.layout,
    )


def orphan_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Find objects that match no stored filing, with the reason for each."""
    lake = Lake(spark, folder)
    return artifacts.find_orphans(
        lake.bucket.listing(), lake.read("filing_metadata"), lake.layout
    )
