"""Catch-up scheduling: run the jobs for every unprocessed filing feed poll and price bar delivery."""

from dataclasses import replace
from datetime import datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.functions import pdf
from filinglake.functions.paths import FILE_KINDS
from filinglake.functions.times import from_micros
from filinglake.jobs import filings, pdfs, prices, ratios, statements, texts
from filinglake.jobs.run import JobResult, JobRun, Report, run_unfinished
from filinglake.operators.counts import Counts
from filinglake.operators.inference import PdfReader, TextModel
from filinglake.operators.joins import anti_join
from filinglake.operators.rows import union_all
from filinglake.plans import feed, worklists
from filinglake.schemas import RATIOS, STATEMENTS
from filinglake.session import materialize
from filinglake.sources.bucket import BucketSnapshot
from filinglake.sources.lake import Lake

# The job that writes each kind of file.
WRITER_JOBS = {
    "pdf": "download_pdf_job",
    **dict.fromkeys(STATEMENTS, "financial_extraction_job"),
    "headline": "headline_assessment_job",
    "analysis": "qualitative_analysis_job",
}

_CONSUMER_NAME = "schedule"


def run_due_polls(
    lake: Lake, model: TextModel | None = None, pdf_reader: PdfReader | None = None
) -> JobResult:
    """Run the five filing jobs for all unprocessed feed polls and return the files they wrote.

    Overdue polls are processed in a single batch. ``scheduled_objects`` attributes each file to the poll that fetched
    its filing, and backlog files to the first poll. ``finished_polls`` maps each poll to the run that holds its job
    summaries. An interrupted batch is resumed first.
    """
    run = JobRun(lake, "scheduled_runs")
    started_table = lake.table("started_polls")
    finished_table = lake.table("finished_polls")
    run_ids = [
        latest.label
        for latest in started_table.versions()[-1:]
        if finished_table.written(latest.label) is None
    ]
    summaries = [
        summary
        for run_id in run_ids
        for summary in _resume_pass(lake, run_id, model, pdf_reader)
    ]

    due_polls = materialize(
        _find_due_runs(lake, "filing_feed", finished_table.name),
        counts := Counts("polls"),
    )
    if counts["polls"]:
        run_ids.append(f"polls-{started_table.version + 1:08d}")
        started_table.replace(due_polls, run_ids[-1])
        summaries += _resume_pass(lake, run_ids[-1], model, pdf_reader)
    objects_table = lake.table("scheduled_objects")
    new_objects = union_all(
        [objects_table.rows_of([]), *map(objects_table.written, run_ids)]
    )
    return run.finish(
        new_objects,
        jobs=summaries,
        failed=sum(summary["failed"] for summary in summaries),
    )


def run_due_deliveries(lake: Lake) -> JobResult:
    """Load prices and compute point-in-time ratios for every unprocessed price bar delivery.

    Before each delivery, the polls up to its timestamp are fetched and their statements extracted. Remaining polls are
    processed last. ``delivery_loads`` gets one row per delivery and watched ticker, and ``extracted_polls`` and
    ``finished_deliveries`` reference the runs that hold the job summaries. The result is the same whether the runs are
    on time, overdue or resumed.
    """
    run = JobRun(lake, "scheduled_deliveries")
    poll_times = _collect_sorted_run_times(
        _find_due_runs(lake, "filing_feed", "extracted_polls")
    )
    summaries, load_dfs = [], [lake.table("delivery_loads").rows_of([])]
    for delivery_time in _collect_sorted_run_times(
        _find_due_runs(lake, "price_bars", "finished_deliveries")
    ):
        summaries += _extract_polls(
            lake, [poll_time for poll_time in poll_times if poll_time <= delivery_time]
        )
        poll_times = [
            poll_time for poll_time in poll_times if poll_time > delivery_time
        ]
        summaries += _load_delivery(lake, delivery_time)
        load_dfs.append(
            lake.table("delivery_loads").written(_run_id("delivery", delivery_time))
        )
    summaries += _extract_polls(lake, poll_times)
    result = run.finish(
        union_all(load_dfs),
        jobs=summaries,
        failed=sum(summary["failed"] for summary in summaries),
    )
    return replace(result, report=Report(result.rows, ["run_at", "ticker"]))


def _find_due_runs(lake: Lake, source_name: str, finished_table_name: str) -> DataFrame:
    """Return the ``run_at`` of each poll or delivery missing from the finished-runs table. Reads only new files."""
    ledger = lake.ledger(source_name, _CONSUMER_NAME)
    times_table = lake.table(f"{source_name}_times")
    if (new_batch := ledger.open()).count:
        times_table.append(
            new_batch.rows.selectExpr("fetched_at AS run_at", "file_path")
            .dropna()
            .distinct()
        )
        ledger.enter(new_batch.files)
    return (
        times_table.read()
        .select("run_at")
        .distinct()
        .join(lake.read(finished_table_name), "run_at", "left_anti")
    )


def _collect_sorted_run_times(due_runs: DataFrame) -> list[datetime]:
    """Collect the timestamps of overdue runs in ascending order. There are only a few per missed day."""
    return sorted(
        from_micros(row[0])
        for row in due_runs.select(F.unix_micros("run_at")).collect()
    )


def _run_id(prefix: str, run_time: datetime) -> str:
    return f"{prefix}-{run_time:%Y%m%dT%H%M%S.%f}"


def _mark_finished(
    lake: Lake, table_name: str, run_times: list[datetime], run_id: str
) -> None:
    runs = pa.table({"run_at": run_times, "run_id": [run_id] * len(run_times)})
    lake.table(table_name).append(lake.spark.createDataFrame(runs).coalesce(1), run_id)


def _extract_polls(lake: Lake, poll_times: list[datetime]) -> list[dict]:
    """Fetch filings and extract statements for consecutive polls in one batch, and return the job summaries."""
    if not poll_times:
        return []
    run_id = _run_id("poll", poll_times[-1])
    jobs = {
        "fetch_filings": partial(filings.fetch_filings, until=poll_times[-1]),
        "financial_extraction": statements.extract_statements,
    }
    summaries = run_unfinished(lake, run_id, jobs)
    _mark_finished(lake, "extracted_polls", poll_times, run_id)
    return summaries


def _load_delivery(lake: Lake, delivery_time: datetime) -> list[dict]:
    """Load prices and compute ratios as of one delivery, log per-ticker counts, and return the job summaries."""
    run_id = _run_id("delivery", delivery_time)
    jobs = {
        "price_loader": partial(
            prices.load_prices, run_date=delivery_time.date(), until=delivery_time
        ),
        "ratio_calculator": ratios.calculate_ratios,
    }
    summaries = run_unfinished(lake, run_id, jobs)
    price_label, ratio_label = (
        JobRun(lake, job_name, run_id).label for job_name in jobs
    )
    ratio_counts = (
        lake.table("financial_ratios")
        .written(ratio_label)
        .groupBy("ticker")
        .agg(
            F.count("*").alias("ratio_rows"),
            sum(map(F.count, RATIOS)).alias("valid_ratios"),
        )
    )
    loads = (
        lake.table("price_loads")
        .written(price_label)
        .join(ratio_counts, "ticker", "left")
    )
    loads = loads.fillna(0, ["ratio_rows", "valid_ratios"]).withColumn(
        "run_at", F.lit(delivery_time)
    )
    lake.table("delivery_loads").append(loads, run_id)
    _mark_finished(lake, "finished_deliveries", [delivery_time], run_id)
    return summaries


def _resume_pass(
    lake: Lake, run_id: str, model: TextModel | None, pdf_reader: PdfReader | None
) -> list[dict]:
    """Run the remaining steps of the poll batch started under ``run_id`` and return its job summaries."""
    polls = lake.table("started_polls").written(run_id)
    existing_objects = lake.table("objects_before_polls").replace(
        lake.bucket.listing().select("object_path"), run_id
    )
    first_poll, last_poll = map(
        from_micros,
        polls.select(
            F.unix_micros(F.min("run_at")), F.unix_micros(F.max("run_at"))
        ).first(),
    )
    jobs = {
        "fetch_filings": partial(filings.fetch_filings, until=last_poll),
        "download_pdf": pdfs.download_pdfs,
        "financial_extraction": statements.extract_statements,
        "headline_assessment": partial(texts.assess_headlines, model=model),
        "qualitative_analysis": partial(
            texts.analyse_filings, model=model, pdf_reader=pdf_reader
        ),
    }
    summaries = run_unfinished(lake, run_id, jobs)

    # Derive the batch's output from the bucket listing, so files written by an interrupted attempt are included.
    snapshot = lake.bucket.look()
    current_objects = snapshot.listing.select("object_path")
    new_objects = materialize(
        anti_join(current_objects, existing_objects, ["object_path"], may_be_hot=False)
    )
    writer_job = F.coalesce(
        *(
            F.when(
                F.startswith("object_path", F.lit(lake.layout.folder(k))),
                WRITER_JOBS[k],
            )
            for k in FILE_KINDS
        )
    )
    attributed_df = new_objects.join(
        _find_deferred_paths(lake, run_id, snapshot, new_objects), "object_path", "left"
    ).select(
        "object_path",
        writer_job.alias("job_name"),
        F.greatest("fetched_at", F.lit(first_poll)).alias("run_at"),
    )
    lake.table("scheduled_objects").append(attributed_df.dropna(), run_id)
    lake.table("finished_polls").append(
        polls.withColumn("run_id", F.lit(run_id)), run_id
    )
    return summaries


def _find_deferred_paths(
    lake: Lake, run_id: str, snapshot: BucketSnapshot, new_objects: DataFrame
) -> DataFrame:
    """Return the paths that depended on a new filing, with the ``fetched_at`` of the poll that fetched it."""
    existing_filings = lake.table("filing_metadata").read(
        before=JobRun(lake, "fetch_filings", run_id).label
    )
    poll_files = lake.read("filing_feed_times").join(
        lake.table("started_polls").written(run_id), "run_at", "left_semi"
    )
    feed_df = lake.ledger("filing_feed", _CONSUMER_NAME).open(again=poll_files).rows
    records = feed.parse(feed_df).filter(feed.is_allowed_form() & feed.is_timely())
    paths = F.explode(
        F.array(*(lake.layout.path(kind) for kind in FILE_KINDS if kind != "analysis"))
    ).alias("object_path")
    new_filing_paths = materialize(
        feed.get_new_records(records, existing_filings)
        .select(paths, "fetched_at")
        .join(new_objects, "object_path", "semi")
    )

    # An analysis depends on its filing's PDF, unless a valid PDF under another name was already available to analyse.
    deferred_df = worklists.derive_analysis_paths(new_filing_paths, lake.layout)
    other_pdfs = anti_join(
        worklists.derive_analysis_paths(snapshot.listing, lake.layout),
        new_filing_paths,
        ["object_path"],
    )
    colliding_pdfs = materialize(
        other_pdfs.join(deferred_df, "output_path", "semi").select(
            "object_path", "output_path"
        )
    )
    if not colliding_pdfs.isEmpty():
        pdf_objects = snapshot.objects(colliding_pdfs)
        valid_pdfs = pdf_objects.filter(
            (F.col("size_bytes") >= pdf.MIN_PDF_BYTES) & pdf.is_complete("payload")
        )
        deferred_df = deferred_df.join(
            colliding_pdfs.join(valid_pdfs, "object_path", "semi"),
            "output_path",
            "anti",
        )
    analysis_paths = deferred_df.selectExpr("output_path AS object_path", "fetched_at")
    return (
        new_filing_paths.unionByName(analysis_paths)
        .groupBy("object_path")
        .agg(F.min("fetched_at").alias("fetched_at"))
    )
