"""Jobs that store, validate and chunk filing PDFs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.functions.pdf import MIN_PDF_BYTES, MAX_CHUNK_CHARS
from filinglake.jobs.run import JobResult, JobRun, check_not_negative
from filinglake.operators.counts import Counts
from filinglake.operators.joins import join_worklist
from filinglake.operators.rows import first_match, union_all
from filinglake.plans import analyses, artifacts, worklists
from filinglake.schemas import FILING_KEY
from filinglake.session import materialize
from filinglake.sources.lake import Lake

_MIN_HTTP_ERROR_STATUS = 400


def download_pdfs(
    lake: Lake, forms: worklists.Forms = None, limit: int = 0, run_id: str | None = None
) -> JobResult:
    """Store the landed PDF for each filing that is missing one, and return each filing's outcome.

    ``limit`` selects the newest filings and is applied before skipping those that already have a PDF.
    """
    check_not_negative(limit=limit)
    run = JobRun(lake, "download_pdf", run_id)
    listing = lake.bucket.listing("pdf")
    worklist = materialize(
        worklists.plan_downloads(
            lake.read("filing_metadata"), listing, lake.layout, forms, limit
        )
    )
    attempted = _store_pdfs(lake, worklists.filter_pending(worklist))
    outcomes, totals = run.record(
        union_all([attempted, worklists.filter_resolved(worklist).drop("filing_url")])
    )
    return run.finish(outcomes, **totals)


def check_pdfs(lake: Lake) -> JobResult:
    """Validate each stored PDF's size, type and completeness, writing results to ``valid_pdfs`` and ``invalid_pdfs``."""
    run = JobRun(lake, "pdf_file_check")
    validated = artifacts.validate_pdfs(lake.bucket.objects("pdf"), lake.layout)
    valid_counts = Counts("valid")
    invalid_counts = Counts("invalid")
    valid = lake.table("valid_pdfs").replace(
        validated.filter("verdict = 'ok'"), counts=valid_counts
    )
    invalid = lake.table("invalid_pdfs").replace(
        validated.filter("verdict != 'ok'"), counts=invalid_counts
    )
    return run.finish(valid.unionByName(invalid), **valid_counts, **invalid_counts)


def split_prose(lake: Lake, passage_chars: int = MAX_CHUNK_CHARS) -> JobResult:
    """Chunk the text of each filing's PDF into passages of bounded length and write them to ``filing_passages``.

    Passages end at line boundaries where possible. PDFs that are invalid or have no text are listed in ``unsplit_pdfs``.
    """
    run = JobRun(lake, "filing_prose_passages")
    snapshot = lake.bucket.look("pdf")
    unsplit_counts = Counts("set_aside")
    written_counts = Counts(
        "rows_written", processed=F.expr("count_if(passage_no = 1)")
    )
    passages = analyses.extract_passages(snapshot.objects(), lake.layout, passage_chars)
    passages = lake.table("filing_passages").replace(passages, counts=written_counts)
    # Reread only the few PDFs that produced no passages, to determine the failure reason.
    listing = artifacts.filter_by_naming_convention(
        snapshot.listing, lake.layout, "pdf"
    )
    unsplit = snapshot.objects(
        listing.join(passages.filter("passage_no = 1"), FILING_KEY, "left_anti")
    )
    failure_reason = F.coalesce(
        analyses.pdf_validation_error(), F.lit("no_prose")
    ).alias("problem")
    lake.table("unsplit_pdfs").replace(
        unsplit.select("object_path", failure_reason), counts=unsplit_counts
    )
    return run.finish(passages, **written_counts, **unsplit_counts)


def _store_pdfs(lake: Lake, pending: DataFrame) -> DataFrame:
    """Write the landed PDFs of pending filings to the bucket and return each filing's status, size and checksum."""
    responses = lake.read("filing_documents").filter(
        F.col("pdf_status") < _MIN_HTTP_ERROR_STATUS
    )
    responses = responses.select(
        "filing_url",
        "pdf_status",
        F.when(F.length("pdf_body") > MIN_PDF_BYTES, F.col("pdf_body")).alias(
            "payload"
        ),
    )
    files = join_worklist(pending, responses, ["filing_url"], FILING_KEY)
    write_results = lake.bucket.put(
        files.withColumns(
            {"size": F.length("payload"), "digest": F.sha2("payload", 256)}
        )
    )
    write_results = pending.join(write_results.drop("object_path"), FILING_KEY, "left")
    failure_conditions = {
        "failed_download": F.isnull("pdf_status"),
        "failed_too_small": F.isnull("size"),
        "failed_write": F.isnotnull("write_error"),
    }
    return write_results.select(
        *FILING_KEY,
        "object_path",
        first_match(failure_conditions, "processed").alias("status"),
        F.expr("if(write_error IS NULL, bigint(size), NULL) AS bytes_written"),
        F.expr("if(write_error IS NULL, digest, NULL) AS sha256"),
        F.col("write_error").alias("problem"),
    )
