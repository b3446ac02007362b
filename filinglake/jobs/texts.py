"""Jobs that generate news assessments and analyses for filings.

Both accept a text model (a ``BatchModel`` or a function from request to response) and a per-call ``time_limit`` in
seconds. Without a model, the text is generated from word lists and counts using only Spark expressions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.functions import paths, pdf
from filinglake.functions.text import normalize_accession, null_if_empty
from filinglake.jobs.facts import get_current_facts
from filinglake.jobs.run import JobResult, JobRun, check_not_negative
from filinglake.operators.counts import Counts
from filinglake.operators.inference import (
    BatchModel,
    PdfReader,
    TextModel,
    run_inference,
    is_unreadable,
)
from filinglake.operators.joins import (
    flag_present,
    lookup,
    prefilter,
    prevent_broadcast,
)
from filinglake.operators.rows import (
    repartition_for_compute,
    with_columns_evaluated_once,
    first_match,
    union_all,
)
from filinglake.plans import (
    analyses,
    assessments,
    facts,
    filings,
    news,
    texts,
    worklists,
)
from filinglake.plans.metrics import METRIC_FIGURES
from filinglake.schemas import FILING_KEY
from filinglake.session import materialize, run_concurrently
from filinglake.sources.lake import Lake

_READER_REQUIRED_MESSAGE = (
    "this PDF may hold text that cannot be read without a PDF reader"
)


def assess_headlines(
    lake: Lake,
    lookback_days: int = news.LOOKBACK_DAYS,
    limit: int = 0,
    model: TextModel | None = None,
    time_limit: float | None = None,
    run_id: str | None = None,
) -> JobResult:
    """Write a news assessment for each report that has none.

    ``limit`` selects the latest reports and is applied after already assessed reports are skipped. No file is written
    for a failed report, so the next run retries it.
    """
    check_not_negative(lookback_days=lookback_days, limit=limit)
    run = JobRun(lake, "headline_assessment", run_id)
    model = model and BatchModel.of(model, time_limit)
    reports = filings.get_reports(lake.read("filing_metadata"))
    worklist = materialize(
        worklists.plan_assessments(
            reports, lake.bucket.listing("headline"), lake.layout
        )
    )
    attempts = _write_assessments(
        lake,
        worklists.get_latest_filings(worklists.filter_pending(worklist), limit),
        lookback_days,
        model,
    )
    fallback_status = first_match(
        {"failed_missing_date": F.isnull("filed_date")}, "beyond_limit"
    )
    _, totals = run.record(
        worklists.resolve_final_statuses(
            worklist, attempts.select(*FILING_KEY, "status", "problem"), fallback_status
        )
    )
    return run.finish(
        attempts.filter("status = 'processed'").drop("status", "problem"), **totals
    )


def requeue_assessments(lake: Lake) -> JobResult:
    """Find assessments that are empty or contain only an error, and queue their filings in ``assessment_retries``."""
    run = JobRun(lake, "failed_assessment_requeue")
    filings_df = filings.get_filings(lake.read("filing_metadata"))
    failed_df = texts.find_failed_assessments(
        lake.bucket.objects("headline"), filings_df, lake.layout
    )
    counts = Counts(
        queued=F.count_if("can_retry"), not_retryable=F.count_if(~F.col("can_retry"))
    )
    return run.finish(
        lake.table("assessment_retries").replace(failed_df, counts=counts), **counts
    )


def retry_assessments(
    lake: Lake,
    lookback_days: int = news.LOOKBACK_DAYS,
    model: TextModel | None = None,
    time_limit: float | None = None,
) -> JobResult:
    """Requeue failed assessments and regenerate the retryable ones."""
    run = JobRun(lake, "headline_retry")
    model = model and BatchModel.of(model, time_limit)
    retryable_df = (
        requeue_assessments(lake)
        .rows.filter("can_retry")
        .select(*FILING_KEY, "filed_date")
    )
    outcomes, totals = run.record(
        _write_assessments(lake, retryable_df, lookback_days, model, replace=True)
    )
    return run.finish(outcomes, **totals)


def analyse_filings(
    lake: Lake,
    model: TextModel | None = None,
    pdf_reader: PdfReader | None = None,
    time_limit: float | None = None,
    passage_chars: int = pdf.MAX_CHUNK_CHARS,
    run_id: str | None = None,
) -> JobResult:
    """Write an analysis for each stored PDF that has none, and return each file's outcome.

    Each analysis starts with the filing's six key metrics. The full text is sent to the model in chunks of at most
    ``passage_chars`` characters per request. Uncompressed PDFs are parsed directly; others require a ``pdf_reader``.
    No file is written if a PDF has no text or the model fails on it, so the next run retries it.
    """
    run = JobRun(lake, "qualitative_analysis", run_id)
    model, pdf_reader = (
        fn and BatchModel.of(fn, time_limit) for fn in (model, pdf_reader)
    )
    counts = Counts(
        size=F.sum(F.octet_length("prose")),
        most=F.max(F.size(pdf.chunk_text("prose", passage_chars))),
    )

    def read_pdfs() -> tuple[DataFrame, DataFrame]:
        snapshot = lake.bucket.look("pdf", "analysis")
        worklist = materialize(worklists.plan_analyses(snapshot.listing, lake.layout))
        return worklist, materialize(
            _extract_pdf_text(
                snapshot.objects(worklists.filter_pending(worklist)), pdf_reader
            ),
            counts,
        )

    (worklist, pdf_texts), stored_facts = run_concurrently(
        lake.spark, read_pdfs, lambda: get_current_facts(lake)
    )
    pending_df = materialize(
        _with_metrics(
            lake,
            _flag_path_collisions(worklists.filter_pending(worklist)),
            stored_facts,
        )
    )
    repartitioned_df = repartition_for_compute(
        pdf_texts.withColumnRenamed("error", "read_error"),
        "object_path",
        size=counts["size"],
    )
    pdfs = analyses.with_metric_lines(
        pending_df.join(prevent_broadcast(repartitioned_df), "object_path", "left")
    )
    if model:
        responses = analyses.generate_model_answers(
            pdfs, model, passage_chars, counts["most"] or 0, counts["size"]
        )
        text = F.concat(analyses.format_metrics_section(), F.lit("\n"), "answer")
    else:
        responses = _as_model_response(analyses.with_analysis(pdfs), "analysis")
        text = F.when(F.isnotnull("prose"), F.col("answer"))
    error = F.coalesce("read_error", "error")
    attempts = responses.select(
        *pending_df.columns, "remark", text.alias("answer"), error.alias("error")
    )
    outcomes, totals = run.record(
        union_all(
            [
                _write_analyses(lake, materialize(attempts)),
                worklists.filter_resolved(worklist),
            ]
        )
    )
    return run.finish(outcomes, **totals)


def _write_assessments(
    lake: Lake,
    reports: DataFrame,
    lookback_days: int,
    model: BatchModel | None,
    replace: bool = False,
) -> DataFrame:
    """Write an assessment for each dated report and return its text and status. ``reports`` must be materialized."""
    articles = news.prepare_articles(lake.read("news_articles", spread=True))
    if model is None:
        findings = assessments.with_findings(
            assessments.build_news_digests(reports, articles, lookback_days)
        )
        responses = _as_model_response(findings, "body")
    else:
        responses = assessments.model_answers(reports, articles, model, lookback_days)

    files = responses.select(
        *FILING_KEY,
        F.date_sub("filed_date", lookback_days).alias("window_start"),
        F.col("filed_date").alias("window_end"),
        "article_count",
        lake.layout.path("headline").alias("object_path"),
        assessments.format_assessment("answer", lookback_days).alias("assessment"),
        "error",
    )
    write_results = lake.bucket.put(
        files.withColumn("payload", F.col("assessment").cast("binary")), replace
    )
    failure_conditions = {
        "failed_model": F.isnotnull("error"),
        "failed_write": F.isnotnull("write_error"),
    }
    outcome_cols = {
        "status": first_match(failure_conditions, "processed"),
        "problem": F.coalesce("error", "write_error"),
    }
    return write_results.withColumns(outcome_cols).drop("error", "write_error")


def _extract_pdf_text(objects: DataFrame, reader: BatchModel | None) -> DataFrame:
    """Extract each complete PDF's text into ``prose`` (null if empty), with any extraction ``error`` or ``remark``."""
    complete_pdfs = objects.filter(pdf.is_complete("payload"))
    null_string = F.lit(None).cast("string")
    if reader:
        text_df = run_inference(
            complete_pdfs.selectExpr("object_path", "payload AS request"),
            reader,
            may_be_empty=True,
        )
        text_df = text_df.withColumn("remark", null_string)
    else:
        text_df = with_columns_evaluated_once(
            complete_pdfs, answer=pdf.extract_tj_text("payload")
        )
        text_df = text_df.withColumns(
            {
                "error": null_string,
                "remark": F.when(
                    pdf.may_have_unextracted_text("payload"), _READER_REQUIRED_MESSAGE
                ),
            }
        )
    return text_df.select(
        "object_path", null_if_empty("answer").alias("prose"), "error", "remark"
    )


def _flag_path_collisions(pdfs: DataFrame) -> DataFrame:
    """Add a ``has_rivals`` flag that is true when another PDF maps to the same analysis output path."""
    duplicate_paths = pdfs.groupBy("output_path").count().filter("count > 1")
    return flag_present(pdfs, duplicate_paths, ["output_path"], "has_rivals")


def _with_metrics(lake: Lake, pdfs: DataFrame, stored_facts: DataFrame) -> DataFrame:
    """Add each filing's metrics, using the filing key parsed from the output path."""
    filing_key = paths.parse_filing_key("output_path")
    keyed_pdfs = pdfs.select(
        F.struct(*pdfs.columns).alias("pdf"),
        filing_key["ticker"].alias("ticker"),
        normalize_accession(filing_key["accession_number"]).alias("accession_number"),
    )
    tickers = keyed_pdfs.select("ticker")
    figures, reports = run_concurrently(
        lake.spark,
        lambda: materialize(
            facts.extract_figures(prefilter(stored_facts, tickers)).select(
                *FILING_KEY, *METRIC_FIGURES
            )
        ),
        lambda: filings.get_reports(prefilter(lake.read("filing_metadata"), tickers)),
    )
    return analyses.with_metrics(keyed_pdfs, figures, reports).select(
        "pdf.*", "metrics"
    )


def _write_analyses(lake: Lake, attempts: DataFrame) -> DataFrame:
    """Write one analysis per output path, from the first PDF by path with a response, and return every PDF's status."""
    # Only PDFs with colliding output paths need deduplication. All other responses are written without a shuffle.
    colliding_df = attempts.filter("has_rivals")
    unique_df = attempts.filter("NOT has_rivals")
    first_paths = (
        colliding_df.dropna(subset="answer")
        .groupBy("output_path")
        .agg(F.min("object_path").alias("first_path"))
    )
    resolved_df = union_all(
        [
            unique_df.withColumn("first_path", F.col("object_path")),
            lookup(colliding_df, first_paths, ["output_path"]),
        ]
    )
    files = resolved_df.select(
        F.col("object_path").alias("pdf_path"),
        F.col("output_path").alias("object_path"),
        *FILING_KEY,
        "metrics",
        "error",
        "remark",
        F.isnotnull("answer").alias("is_answered"),
        F.expr("if(object_path = first_path, answer, NULL) AS analysis"),
    )
    write_results = lake.bucket.put(
        files.withColumn("payload", F.col("analysis").cast("binary"))
    )
    status_conditions = {
        "error_worker": F.isnotnull("write_error"),
        "success": F.isnotnull("analysis"),
        "skipped_existing": F.col("is_answered"),
        "error_generate": ~is_unreadable("error"),
    }
    return write_results.withColumn(
        "status", first_match(status_conditions, "error_generate_bad_pdf")
    ).selectExpr(
        "pdf_path AS object_path",
        *FILING_KEY,
        "metrics",
        "object_path AS output_path",
        "status",
        "if(write_error IS NULL, analysis, NULL) AS analysis",
        "coalesce(write_error, error, remark) AS problem",
    )


def _as_model_response(rows: DataFrame, text: str) -> DataFrame:
    """Add ``answer`` and ``error`` columns so that rule-based text matches the model response schema."""
    return rows.withColumns(
        {"answer": F.col(text), "error": F.lit(None).cast("string")}
    )
