"""Build each job's worklist. A row's ``status`` is null while pending and otherwise says why it is resolved."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglake.functions import paths, pdf
from filinglake.functions.paths import Layout
from filinglake.functions.text import normalize_accession, is_ascii, matches_allowlist
from filinglake.operators.counts import Counts
from filinglake.operators.joins import flag_present, anti_join
from filinglake.operators.ranking import assign_queue_positions
from filinglake.operators.rows import first_match
from filinglake.plans import artifacts
from filinglake.plans.filings import get_accessions, merge_duplicate_rows, is_report
from filinglake.schemas import BUCKET_KEY, FILING_KEY, STATEMENTS
from filinglake.session import materialize

Forms = str | Iterable[str] | None


def filter_pending(worklist: DataFrame) -> DataFrame:
    """Return the rows that still need processing."""
    return worklist.filter("status IS NULL").drop("status")


def filter_resolved(worklist: DataFrame) -> DataFrame:
    """Return the rows whose status is known without processing."""
    return worklist.filter("status IS NOT NULL")


def resolve_final_statuses(
    worklist: DataFrame, results: DataFrame, default_status: Column
) -> DataFrame:
    """Take each filing's final status from ``results``, falling back to its planned status, then ``default_status``."""
    planned = worklist.withColumn("status", F.coalesce("status", default_status))
    joined = planned.selectExpr(*FILING_KEY, "status AS planned").join(
        results, FILING_KEY, "left"
    )
    return joined.withColumn("status", F.coalesce("status", "planned")).drop("planned")


def newest_first() -> list[Column | str]:
    """Return the queue sort order: filed_date descending with nulls last, then the filing key."""
    return [F.desc_nulls_last("filed_date"), *FILING_KEY]


def get_latest_filings(filings: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most recent filings, or all filings if ``limit`` is 0."""
    return filings.orderBy(*newest_first()).limit(limit) if limit else filings


def plan_downloads(
    metadata: DataFrame,
    listing: DataFrame,
    layout: Layout,
    forms: Forms = None,
    limit: int = 0,
) -> DataFrame:
    """Build the PDF download worklist, including incomplete filing keys. The limit applies before status checks."""
    filings = get_latest_filings(
        merge_duplicate_rows(metadata).filter(matches_allowlist("form_type", forms)),
        limit,
    )
    filings = flag_present(
        filings.withColumn("object_path", layout.path("pdf")),
        listing,
        ["object_path"],
        "is_stored",
    )
    status_rules = {
        "failed_missing_data": F.expr("object_path IS NULL OR filing_url IS NULL"),
        "skipped": F.col("is_stored"),
    }
    return filings.select(
        *FILING_KEY,
        "filing_url",
        "object_path",
        first_match(status_rules).alias("status"),
    )


def build_download_queue(
    filings: DataFrame,
    listing: DataFrame,
    layout: Layout,
    forms: Forms = None,
    limit: int = 0,
) -> DataFrame:
    """Queue the latest filings, then drop those with a PDF. The limit applies first, so positions can have gaps."""
    candidates = filings.filter(matches_allowlist("form_type", forms)).select(
        *FILING_KEY, "filed_date", "filing_url"
    )
    queued = assign_queue_positions(candidates, newest_first(), limit).withColumn(
        "object_path", layout.path("pdf")
    )
    return anti_join(queued, listing, ["object_path"]).select(
        *FILING_KEY, "queue_position", "filed_date", "filing_url", "object_path"
    )


def plan_extractions(
    reports: DataFrame, listing: DataFrame, layout: Layout, limit: int = 0
) -> DataFrame:
    """Build the extraction worklist: apply the limit, then mark accessions with any statement file as skipped."""
    status_rules = {
        "skipped": F.col("is_extracted"),
        "failed_non_ascii": ~is_ascii(*FILING_KEY),
    }
    return _flag_extracted(get_latest_filings(reports, limit), listing, layout).select(
        *FILING_KEY,
        "filed_date",
        "filing_url",
        first_match(status_rules).alias("status"),
    )


def find_partial_extractions(
    reports: DataFrame, statement_files: DataFrame
) -> DataFrame:
    """Find reports with a statement file but fewer than three readable statements, listing those in ``readable``."""
    readable = F.expr(
        "collect_set(if(problem IS NULL, statement_name, NULL)) AS readable"
    )
    incomplete = (
        statement_files.groupBy(*FILING_KEY)
        .agg(readable)
        .filter(F.size("readable") < len(STATEMENTS))
    )
    return reports.join(incomplete, FILING_KEY).select(
        *FILING_KEY, "filed_date", "filing_url", "readable"
    )


def plan_assessments(
    reports: DataFrame, listing: DataFrame, layout: Layout
) -> DataFrame:
    """Build the assessment worklist. Reports with a matching text file at any depth in the folder are skipped."""
    assessed_stems = artifacts.filter_by_folder_and_suffix(
        listing, layout, "headline"
    ).select(paths.stem("object_path").alias("stem"))
    status_rules = {"skipped": F.col("is_assessed")}
    return flag_present(
        reports.withColumn("stem", paths.filing_stem()),
        assessed_stems,
        ["stem"],
        "is_assessed",
    ).select(*FILING_KEY, "filed_date", first_match(status_rules).alias("status"))


def build_assessment_queue(
    reports: DataFrame, listing: DataFrame, layout: Layout, limit: int = 0
) -> DataFrame:
    """Queue unassessed reports with the total pending count. The limit applies after filtering and counting."""
    counts = Counts("waiting")
    pending = materialize(
        filter_pending(plan_assessments(reports, listing, layout)), counts
    )
    total = F.lit(counts["waiting"]).cast("bigint")
    return assign_queue_positions(pending, newest_first(), limit).select(
        *FILING_KEY, "queue_position", "filed_date", total.alias("pending_total")
    )


def derive_analysis_paths(listing: DataFrame, layout: Layout) -> DataFrame:
    """Parse the filing key from each stored PDF's file name and derive the ``output_path`` of its analysis."""
    stem = paths.stem("object_path")
    ticker = F.upper(paths.before_first_underscore(stem))
    accession = paths.after_first_underscore(stem)
    return (
        artifacts.filter_by_folder_and_suffix(listing, layout, "pdf")
        .withColumns(
            {
                "ticker": F.when(accession.isNotNull(), ticker),
                "accession_number": F.when(ticker.isNotNull(), accession),
            }
        )
        .withColumn("output_path", layout.path("analysis"))
    )


def plan_analyses(listing: DataFrame, layout: Layout) -> DataFrame:
    """Build the analysis worklist. PDFs with an existing analysis at the exact output path are skipped."""
    pdfs = derive_analysis_paths(listing, layout)
    existing_outputs = artifacts.filter_by_folder_and_suffix(
        listing, layout, "analysis"
    ).selectExpr("object_path AS output_path")
    status_rules = {
        "skipped_parse": F.isnull("output_path"),
        "skipped_existing": F.col("is_analysed"),
        "error_worker": F.col("size_bytes") < pdf.MIN_PDF_BYTES,
    }
    return flag_present(pdfs, existing_outputs, ["output_path"], "is_analysed").select(
        "object_path",
        *FILING_KEY,
        "output_path",
        first_match(status_rules).alias("status"),
    )


def plan_ratio_calculations(metadata: DataFrame, stored_ratios: DataFrame) -> DataFrame:
    """Build the ratio worklist, including incomplete keys. Accessions with ratios under any ticker are skipped."""
    required_cols = [*FILING_KEY, "report_end_date", "filed_date"]
    status_rules = {
        "skipped": F.col("has_ratios"),
        "failed_missing_data": F.expr(
            " OR ".join(f"{name} IS NULL" for name in required_cols)
        ),
    }
    return _flag_has_ratios(merge_duplicate_rows(metadata), stored_ratios).select(
        *required_cols, "form_type", first_match(status_rules).alias("status")
    )


def build_ratio_queue(metadata: DataFrame, stored_ratios: DataFrame) -> DataFrame:
    """Return the filings pending ratio calculation, each with its ``queue_position``."""
    return assign_queue_positions(
        filter_pending(plan_ratio_calculations(metadata, stored_ratios)),
        newest_first(),
        limit=0,
    )


def summarize_backlog(
    filings: DataFrame, listing: DataFrame, stored_ratios: DataFrame, layout: Layout
) -> DataFrame:
    """Count the completed, unprocessable and pending filings for each filing-level job."""
    with_files = filings.join(
        artifacts.get_arrival_times(listing, layout, ["pdf", "headline"]),
        FILING_KEY,
        "left",
    )
    flagged = _flag_has_ratios(
        _flag_extracted(with_files, listing, layout), stored_ratios
    ).withColumns({"is_report": is_report(), "is_ascii": is_ascii(*FILING_KEY)})
    # SQL predicates per job: (filing is in scope, is already done, has the required inputs).
    job_predicates = {
        "download_pdf": ("true", "pdf_at IS NOT NULL", "filing_url IS NOT NULL"),
        "financial_extraction": (
            "is_report",
            "is_extracted",
            "filing_url IS NOT NULL AND is_ascii",
        ),
        "headline_assessment": (
            "is_report",
            "headline_at IS NOT NULL",
            "filed_date IS NOT NULL",
        ),
        "ratio_calculator": (
            "true",
            "has_ratios",
            "filed_date IS NOT NULL AND report_end_date IS NOT NULL",
        ),
    }
    count_exprs = [f"""struct(
            '{name}' AS job_name,
            count_if({in_scope}) AS total_checked,
            count_if({in_scope} AND {is_done}) AS skipped,
            count_if({in_scope} AND NOT ({is_done}) AND NOT ({has_inputs})) AS failed
        )""" for name, (in_scope, is_done, has_inputs) in job_predicates.items()]
    return (
        flagged.agg(F.array(*map(F.expr, count_exprs)).alias("jobs"))
        .select(F.inline("jobs"))
        .selectExpr(
            "*",
            "total_checked - skipped - failed AS pending",
            "if(failed > 0, 'completed_with_errors', 'completed') AS status",
        )
    )


def _flag_extracted(
    filings: DataFrame, listing: DataFrame, layout: Layout
) -> DataFrame:
    return flag_present(
        filings,
        artifacts.filter_by_naming_convention(listing, layout, *STATEMENTS),
        ["accession_number"],
        "is_extracted",
    )


def _flag_has_ratios(filings: DataFrame, stored_ratios: DataFrame) -> DataFrame:
    """Add ``has_ratios``. Bucketed tables are joined on the bucket key alone to avoid shuffling either side."""
    if BUCKET_KEY not in filings.columns:
        return flag_present(
            filings, get_accessions(stored_ratios), ["accession_number"], "has_ratios"
        )
    keys_with_ratios = (
        stored_ratios.filter(normalize_accession("accession_number").isNotNull())
        .select(BUCKET_KEY)
        .distinct()
    )
    return filings.join(
        keys_with_ratios.withColumn("has_ratios", F.lit(True)), BUCKET_KEY, "left"
    ).fillna(False, "has_ratios")
