"""Queries on the ingested financial statement documents."""

from pyspark.sql import DataFrame, SparkSession

from filinglake.jobs.statements import import_facts
from filinglake.operators.flatten import flatten_json
from filinglake.plans import documents, filings
from filinglake.sources.lake import Lake


def xbrl_flatten_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each document's JSON into one row per leaf value, with its dotted path."""
    return flatten_json(
        Lake(spark, folder).read("filing_documents", spread=True),
        "filing_url",
        "xbrl_json",
    )


def xbrl_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return all XBRL facts in long format, with their periods and segments."""
    return import_facts(Lake.trial(spark, folder)).rows


def xbrl_tag_names(spark: SparkSession, folder: str) -> DataFrame:
    """Map each tag to its column name and report name collisions."""
    return documents.summarize_tag_names(_read_valid_documents(spark, folder))


def approx_frequent_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent tags, as candidates for fixed schema columns."""
    return documents.find_frequent_tags(_read_valid_documents(spark, folder))


def consolidate_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact that extraction selects for each tag, with the selection rule applied."""
    return documents.select_consolidated_facts(_read_valid_documents(spark, folder))


def consolidate_facts_whole_company(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tag's unsegmented (company-wide) value for the reporting period."""
    return documents.get_unsegmented_values(_read_valid_documents(spark, folder))


def shares_outstanding_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shares outstanding and the source of the value."""
    return documents.extract_share_counts(_read_valid_documents(spark, folder))


def restated_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Find facts that a later filing restates with a different value for the same period."""
    return documents.find_restatements(
        filings.get_filings(Lake(spark, folder).read("filing_metadata")),
        _read_valid_documents(spark, folder),
    )


def _read_valid_documents(spark: SparkSession, folder: str) -> DataFrame:
    return documents.filter_valid(
        Lake(spark, folder).read("filing_documents", spread=True)
    )
