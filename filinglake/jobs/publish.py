"""Jobs that publish tables and reports for warehouse users."""

from filinglake.jobs.run import JobResult, JobRun
from filinglake.operators.counts import Counts
from filinglake.plans import artifacts, filings, marts, news, worklists
from filinglake.schemas import TABLES
from filinglake.session import materialize
from filinglake.sources.lake import Lake


def publish_features(lake: Lake) -> JobResult:
    """Overwrite ``model_features``: one row per report with its ratios, sector, news volume and 90-day return."""
    run = JobRun(lake, "model_feature_table")
    rows = marts.build_report_features(
        filings.get_reports(lake.read("filing_metadata")),
        lake.read("financial_ratios"),
        lake.read("price_data"),
        news.prepare_articles(lake.read("news_articles")),
    )
    counts = Counts("rows_written")
    return run.finish(
        lake.table("model_features").replace(rows, counts=counts), **counts
    )


def publish_snapshot(lake: Lake) -> JobResult:
    """Overwrite ``company_snapshot``: one row per ticker with its latest report, ratios, price and analysis."""
    run = JobRun(lake, "company_snapshot")
    rows = marts.build_ticker_snapshot(
        filings.get_reports(lake.read("filing_metadata")),
        lake.read("financial_ratios"),
        lake.read("price_data"),
        artifacts.filter_by_naming_convention(
            lake.bucket.listing("analysis"), lake.layout, "analysis"
        ),
    )
    counts = Counts("rows_written")
    return run.finish(
        lake.table("company_snapshot").replace(rows, counts=counts), **counts
    )


def report_backlog(lake: Lake) -> JobResult:
    """Write one JSON object per job with its counts of completed, unprocessable and pending filings."""
    run = JobRun(lake, "job_backlog_summary")
    stored_filings = filings.get_filings(lake.read("filing_metadata"))
    rows = materialize(
        worklists.summarize_backlog(
            stored_filings,
            lake.bucket.listing(),
            lake.read("financial_ratios"),
            lake.layout,
        )
    )
    return run.finish(rows, report=run.export(rows))


def rewrite_table(lake: Lake, table: str) -> JobResult:
    """Compact a table into a single directory, for faster reads and for use by external tools."""
    run = JobRun(lake, "rewrite_table")
    rows = lake.table(table).compact(counts := Counts("rows_written"))
    return run.finish(rows, **counts, folder=lake.table(table).versions()[-1].path)


def tidy_tables(lake: Lake, most_folders: int = 32) -> JobResult:
    """Compact each job table that appends and upserts have fragmented into more than ``most_folders`` directories."""
    run = JobRun(lake, "tidy_tables")
    fragmented_tables = [
        name for name in TABLES if lake.table(name).folder_count() > most_folders
    ]
    for name in fragmented_tables:
        lake.table(name).compact()
    return run.finish(
        lake.spark.createDataFrame(zip(fragmented_tables), "table string"),
        rewritten=fragmented_tables,
    )


def list_bucket(lake: Lake) -> JobResult:
    """Overwrite ``bucket_listing`` with each object's path, size and modification time. For external tools only."""
    run = JobRun(lake, "list_bucket")
    counts = Counts("rows_written")
    return run.finish(
        lake.table("bucket_listing").replace(lake.bucket.listing(), counts=counts),
        **counts,
    )
