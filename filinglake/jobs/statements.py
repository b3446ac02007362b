"""Jobs that extract statement files from statement documents and load those files into tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.functions.text import is_ascii
from filinglake.jobs.filings import update_filings
from filinglake.jobs.run import JobResult, JobRun, check_not_negative
from filinglake.operators.counts import Counts
from filinglake.operators.joins import flag_present, anti_join, prefilter
from filinglake.plans import (
    artifacts,
    concepts,
    documents,
    filings,
    statements,
    worklists,
)
from filinglake.schemas import FILING_KEY, STATEMENTS
from filinglake.session import materialize
from filinglake.sources.lake import Lake


def extract_statements(
    lake: Lake, limit: int = 0, run_id: str | None = None
) -> JobResult:
    """Write the three statements of every report that has none, and record their URIs in the filing table.

    Returns one row per filing, statement and tag. ``limit`` selects the latest reports and is applied before already
    extracted reports are skipped.
    """
    check_not_negative(limit=limit)
    run = JobRun(lake, "financial_extraction", run_id)
    journal = StatementJournal(lake, "extracted_statements")
    journal.finish_interrupted()

    reports = filings.get_reports(lake.read("filing_metadata"))
    worklist = materialize(
        worklists.plan_extractions(
            reports, lake.bucket.listing(*STATEMENTS), lake.layout, limit
        )
    )
    extracted_df, write_statuses = journal.store(
        _extract_statements(lake, worklists.filter_pending(worklist)), run.label
    )
    _, totals = run.record(
        worklists.resolve_final_statuses(
            worklist, write_statuses, F.lit("failed_document")
        )
    )
    return run.finish(documents.explode_statement_values(extracted_df), **totals)


def resume_extractions(lake: Lake) -> JobResult:
    """Rebuild missing and unreadable statements of partially extracted reports, which regular extraction never retries.

    Reports that still cannot be completed are written to ``incomplete_extractions``.
    """
    run = JobRun(lake, "extraction_resume")
    journal = StatementJournal(lake, "rebuilt_statements", replace=True)
    journal.finish_interrupted()

    files = statements.parse_files(lake.bucket.objects(*STATEMENTS), lake.layout)
    partial_counts = Counts("started")
    failed_counts = Counts("failed")
    partial_df = materialize(
        worklists.find_partial_extractions(
            filings.get_reports(lake.read("filing_metadata")), files
        ),
        partial_counts,
    )
    missing_df = _extract_statements(lake, partial_df).filter(
        "NOT array_contains(readable, statement_name)"
    )
    rebuilt_df, write_statuses = journal.store(missing_df, run.label)
    completed_df = write_statuses.filter("status = 'processed'")
    lake.table("incomplete_extractions").replace(
        partial_df.join(completed_df, FILING_KEY, "left_anti"), counts=failed_counts
    )
    return run.finish(
        documents.explode_statement_values(rebuilt_df),
        processed=partial_counts["started"] - failed_counts["failed"],
        **failed_counts
    )


def correct_statements(lake: Lake) -> JobResult:
    """Re-extract every report that has a valid document and overwrite its stored statements.

    An empty statement never overwrites a file. Files whose content is unchanged are not rewritten.
    """
    run = JobRun(lake, "statement_correction")
    journal = StatementJournal(lake, "corrected_statements", replace=True)
    journal.finish_interrupted()

    reports = filings.get_reports(lake.read("filing_metadata")).filter(
        is_ascii(*FILING_KEY)
    )
    extracted_df = _extract_statements(
        lake, materialize(reports.select(*FILING_KEY, "filed_date", "filing_url"))
    )
    with_paths_df = extracted_df.withColumn(
        "object_path", statements.file_path(lake.layout)
    )
    to_write_df = flag_present(
        with_paths_df, lake.bucket.listing(*STATEMENTS), ["object_path"], "is_stored"
    )
    to_write_df = to_write_df.filter("size(amounts) > 0 OR NOT is_stored").select(
        extracted_df.columns
    )
    _, write_statuses = journal.store(to_write_df, run.label)
    outcomes, totals = run.record(write_statuses)
    return run.finish(outcomes, **totals)


def update_statement_uris(lake: Lake) -> JobResult:
    """Reconcile the filing table's statement URIs with the files in the bucket."""
    run = JobRun(lake, "statement_uri_update")
    uris = artifacts.derive_stored_uris(lake.bucket.listing(*STATEMENTS), lake.layout)
    changes = materialize(
        artifacts.find_uri_changes(lake.read("filing_metadata"), uris)
    )
    return run.finish(
        changes,
        rows_written=update_filings(lake, changes.drop("rows_changed"), run.label),
    )


def import_statement_files(lake: Lake) -> JobResult:
    """Import all statement files into long-format ``statement_values``; log failures in ``unreadable_statements``."""
    run = JobRun(lake, "statement_csv_import")
    parsed_df = materialize(
        statements.values(
            statements.parse_files(lake.bucket.objects(*STATEMENTS), lake.layout)
        )
    )
    valid_df = parsed_df.filter("problem IS NULL").drop("merge_order", "problem")
    written_counts = Counts("rows_written")
    values = lake.table("statement_values").replace(valid_df, counts=written_counts)
    invalid_df = parsed_df.select(*FILING_KEY, "statement_name", "problem").dropna()
    quarantined_counts = Counts("set_aside")
    lake.table("unreadable_statements").replace(invalid_df, counts=quarantined_counts)
    return run.finish(values, **written_counts, **quarantined_counts)


def import_facts(lake: Lake) -> JobResult:
    """Import all statement documents into long-format ``facts``; quarantine malformed ones in ``broken_documents``."""
    run = JobRun(lake, "xbrl_fact_import")
    raw_docs = lake.read("filing_documents", spread=True).dropna(subset="xbrl_json")
    written_counts = Counts("rows_written")
    quarantined_counts = Counts("set_aside")
    exploded_df = documents.explode_facts(documents.filter_valid(raw_docs)).drop(
        "is_whole_company"
    )
    facts = lake.table("facts").replace(exploded_df, counts=written_counts)
    # Reparse only the few documents that produced no facts, to distinguish malformed documents from empty ones.
    docs_without_facts = prefilter(
        raw_docs, anti_join(raw_docs.select("filing_url"), facts, ["filing_url"])
    )
    malformed_docs = (
        documents.parse(docs_without_facts)
        .filter("document IS NULL")
        .select("filing_url", "xbrl_json")
    )
    lake.table("broken_documents").replace(
        documents.with_failure_reason(malformed_docs), counts=quarantined_counts
    )
    return run.finish(facts, **written_counts, **quarantined_counts)


def load_readable_files(lake: Lake) -> DataFrame:
    """Load all readable statement files from the lake's bucket."""
    return statements.parse_readable_files(
        lake.bucket.objects(*STATEMENTS), lake.layout
    )


def build_tag_matches(lake: Lake) -> DataFrame:
    """Map each statement tag to a financial figure, inferred from all documents and statement files in the lake."""
    return concepts.match_tags(
        documents.filter_valid(lake.read("filing_documents", spread=True)),
        load_readable_files(lake),
    )


class StatementJournal:
    """Write-ahead log that prevents an interrupted run from leaving a filing partially extracted.

    A single file is enough for a filing to count as extracted. Statements are therefore appended to a journal table in
    one write, then written as files, and finally their URIs are recorded under the same label. A journal entry whose
    label is missing from the filing table was interrupted and is replayed.
    """

    def __init__(self, lake: Lake, name: str, replace: bool = False):
        self._lake = lake
        self._table = lake.table(name)
        self._replace = replace

    def store(self, extracted_df: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
        """Write the statements, and return the journaled rows and each filing's ``status`` and ``problem``."""
        journaled_df = self._table.append(extracted_df, label)
        return journaled_df, self._deliver(journaled_df, label)

    def finish_interrupted(self) -> None:
        for version in [
            entry for entry in self._table.versions() if entry.kind == "append"
        ][-1:]:
            if self._lake.table("filing_metadata").written(version.label) is None:
                self._deliver(self._table.written(version.label), version.label)

    def _deliver(self, journaled_df: DataFrame, label: str) -> DataFrame:
        lake = self._lake
        write_results = lake.bucket.put(
            statements.render_files(journaled_df, lake.layout), self._replace
        )
        outcomes = write_results.groupBy(*FILING_KEY).agg(
            F.expr("if(count(write_error) = 0, 'processed', 'failed_write') AS status"),
            F.max("write_error").alias("problem"),
        )
        update_filings(
            lake,
            artifacts.build_complete_uris(
                outcomes.filter("status = 'processed'"), lake.layout
            ),
            label,
        )
        return outcomes


def _extract_statements(lake: Lake, worklist: DataFrame) -> DataFrame:
    raw_docs = prefilter(
        lake.read("filing_documents", spread=True), worklist.select("filing_url")
    )
    return documents.build_filing_statements(
        worklist, documents.build_extracts(documents.filter_valid(raw_docs))
    )
