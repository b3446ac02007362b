"""Queries for the statement files and the jobs that write them."""

from pyspark.sql import DataFrame, SparkSession

from filinglake.jobs import statements as jobs
from filinglake.jobs.facts import sync_facts
from filinglake.plans import concepts, statements
from filinglake.sources.lake import Lake


def financial_extraction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the values written by the extraction job, one row per filing, statement and tag."""
    return jobs.extract_statements(Lake.trial(spark, folder)).rows


def extraction_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Return the statement values rebuilt for partially extracted reports."""
    return jobs.resume_extractions(Lake.trial(spark, folder)).rows.drop(
        "period_end_date"
    )


def statement_uri_update(spark: SparkSession, folder: str) -> DataFrame:
    """Return the updates that reconcile the filing table's statement URIs with the bucket."""
    return jobs.update_statement_uris(Lake.trial(spark, folder)).rows


def statement_csv_import(spark: SparkSession, folder: str) -> DataFrame:
    """Return the values from all statement files in long format."""
    return jobs.import_statement_files(Lake.trial(spark, folder)).rows


def statement_fact_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact table amounts that change when all reports are re-extracted."""
    lake = Lake.trial(spark, folder)
    sync_facts(lake)
    jobs.correct_statements(lake)
    return sync_facts(lake).rows.drop("sync_no")


def merge_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each filing's three statements, returning both the last-write-wins and last non-null amounts."""
    return statements.merge_statement_values(
        jobs.load_readable_files(Lake(spark, folder))
    )


def statement_figures_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Return the twelve figures used to compute ratios, one row per filing."""
    return statements.extract_figures(jobs.load_readable_files(Lake(spark, folder)))


def statement_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the usage and numeric coverage of each statement column."""
    return statements.profile_columns(jobs.load_readable_files(Lake(spark, folder)))


def concept_tag_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Return the figure matched to each statement tag, if any, with the supporting evidence."""
    return jobs.build_tag_matches(Lake(spark, folder))


def statement_figures_matched(spark: SparkSession, folder: str) -> DataFrame:
    """Return the twelve figures per filing, falling back to matched tags when standard tags are missing."""
    lake = Lake(spark, folder)
    return concepts.resolve_figures(
        statements.values(jobs.load_readable_files(lake)), jobs.build_tag_matches(lake)
    )
