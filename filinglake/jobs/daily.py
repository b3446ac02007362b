"""Daily pipeline: run seven jobs in sequence, each reading the tables and files as updated by the earlier jobs."""

from collections.abc import Iterable
from datetime import UTC, date, datetime
from functools import partial
from itertools import count

from filinglake.functions.text import parse_list_setting
from filinglake.jobs import filings, pdfs, prices, ratios, statements, texts
from filinglake.jobs.run import (
    JobResult,
    JobRun,
    check_not_negative,
    fingerprint,
    run_unfinished,
)
from filinglake.operators.inference import BatchModel, PdfReader, TextModel
from filinglake.plans.feed import LOOKBACK_HOURS
from filinglake.plans.news import LOOKBACK_DAYS
from filinglake.schemas import INPUTS, REPORT_FORMS, WAREHOUSE_TABLES
from filinglake.session import get_shared_folder
from filinglake.sources.lake import Lake


def daily_run(
    lake: Lake,
    run_date: date | None = None,
    lookback_hours: int = LOOKBACK_HOURS,
    forms: str | Iterable[str] | None = REPORT_FORMS,
    watchlist: str | Iterable[str] | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    limit: int = 0,
    model: TextModel | None = None,
    pdf_reader: PdfReader | None = None,
    time_limit: float | None = None,
    match_tags: bool = False,
    run_id: str | None = None,
) -> JobResult:
    """Process the landed feed, documents and price bars into stored ratios, and return the ratios appended.

    Rerunning with the same id resumes the run, skipping jobs that already wrote a summary. Without an id, the latest
    run with the same date and settings resumes if it was interrupted; otherwise a new incremental run starts.
    """
    run_date = run_date or datetime.now(UTC).date()
    forms = parse_list_setting(forms)
    watchlist = parse_list_setting(watchlist)
    settings = (
        lookback_hours,
        forms,
        watchlist,
        lookback_days,
        limit,
        bool(model),
        bool(pdf_reader),
        match_tags,
    )
    run = (
        JobRun(lake, "daily_run", run_id)
        if run_id
        else _get_unfinished_run(lake, f"{run_date}-{fingerprint(settings)}")
    )
    check_not_negative(
        lookback_hours=lookback_hours, lookback_days=lookback_days, limit=limit
    )
    model, pdf_reader = (
        model_arg and BatchModel.of(model_arg, time_limit)
        for model_arg in (model, pdf_reader)
    )
    _validate_lake(lake)

    for name in WAREHOUSE_TABLES:
        lake.table(name).create()
    jobs = {
        "fetch_filings": partial(
            filings.fetch_filings,
            lookback_hours=lookback_hours,
            forms=forms,
            watchlist=watchlist,
        ),
        "download_pdf": partial(pdfs.download_pdfs, limit=limit),
        "financial_extraction": partial(statements.extract_statements, limit=limit),
        "headline_assessment": partial(
            texts.assess_headlines,
            lookback_days=lookback_days,
            limit=limit,
            model=model,
        ),
        "qualitative_analysis": partial(
            texts.analyse_filings, model=model, pdf_reader=pdf_reader
        ),
        "price_loader": partial(prices.load_prices, run_date=run_date),
        "ratio_calculator": partial(ratios.calculate_ratios, match_tags=match_tags),
    }
    summaries = run_unfinished(lake, run.run_id, jobs)
    appended_df = lake.table("financial_ratios").written(
        JobRun(lake, "ratio_calculator", run.run_id).label
    )
    return run.finish(
        appended_df,
        jobs=summaries,
        failed=sum(summary["failed"] for summary in summaries),
    )


def _get_unfinished_run(lake: Lake, run_id_prefix: str) -> JobRun:
    """Return the first unfinished run among the sequentially numbered runs with this id prefix."""
    runs = (
        JobRun(lake, "daily_run", f"{run_id_prefix}-{run_number}")
        for run_number in count(1)
    )
    return next(run for run in runs if not run.has_finished(run.run_id))


def _validate_lake(lake: Lake) -> None:
    """Fail before any writes if an input is missing, a table's schema is invalid or there is no shared folder."""
    get_shared_folder(lake.spark)
    for name in INPUTS:
        lake.locate(name)
    for name in WAREHOUSE_TABLES:
        lake.table(name).check()
