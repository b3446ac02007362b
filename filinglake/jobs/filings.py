"""Jobs that load and maintain the filing table and the ticker cache."""

from collections.abc import Iterable
from datetime import datetime
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.functions.text import normalize_accession, parse_list_setting
from filinglake.functions.times import is_fetched_by
from filinglake.jobs.run import JobResult, JobRun, check_not_negative, fingerprint
from filinglake.operators.counts import Counts
from filinglake.operators.joins import lookup, prefilter, prevent_broadcast
from filinglake.plans import feed, filings, tickers
from filinglake.schemas import FILING_KEY, REPORT_FORMS
from filinglake.session import materialize, run_concurrently
from filinglake.sources.lake import Lake
from filinglake.sources.table import Version


def fetch_filings(
    lake: Lake,
    lookback_hours: int = feed.LOOKBACK_HOURS,
    forms: str | Iterable[str] | None = REPORT_FORMS,
    watchlist: str | Iterable[str] | None = None,
    until: datetime | None = None,
    reread: bool = False,
    run_id: str | None = None,
) -> JobResult:
    """Append new filings from the feed to the filing table, enriched with sector, industry and exchange.

    Feed files already processed by a run with the same settings are skipped unless ``reread`` is set. Polls after
    ``until`` are deferred to a later run. Incomplete records go to ``feed_quarantine``. The summary's ``handover``
    folder lists the URLs of the new filings, plus any that an interrupted run appended but did not report.
    """
    check_not_negative(lookback_hours=lookback_hours)
    run = JobRun(lake, "fetch_filings", run_id)
    forms, watchlist = sorted(parse_list_setting(forms)), sorted(
        parse_list_setting(watchlist)
    )
    checkpoint = lake.ledger(
        "filing_feed",
        f"{run.job_name}-{fingerprint([lookback_hours, forms, watchlist])}",
    )
    batch = checkpoint.open(everything=reread)
    is_within_cutoff = is_fetched_by(until)
    watchlist_df = (
        lake.spark.createDataFrame([(ticker,) for ticker in watchlist], "ticker string")
        if watchlist
        else None
    )
    records_df = feed.filter_watched(
        feed.parse(batch.rows.filter(is_within_cutoff)),
        forms,
        watchlist_df,
        lookback_hours,
    )

    processed_counts, quarantined_counts, exported_counts = map(
        Counts, ("processed", "set_aside", "handed_over")
    )
    # A resumed run skips the append, so files that arrived after the interruption must not be marked as processed.
    is_resumed = lake.table("filing_metadata").written(run.label) is not None

    def append_new_filings() -> DataFrame:
        deduplicated_df = materialize(feed.deduplicate(records_df))
        new_df, _ = run_concurrently(
            lake.spark,
            lambda: find_new_filings(lake, deduplicated_df),
            lambda: upsert_profiles(lake, deduplicated_df),
        )
        return append_filings(lake, new_df, run.label, processed_counts)

    def quarantine_rejected_records() -> None:
        lake.table("feed_quarantine").append_new(
            feed.get_rejected_records(records_df), counts=quarantined_counts
        )

    appended_df, _ = run_concurrently(
        lake.spark, append_new_filings, quarantine_rejected_records
    )
    if batch.count and not is_resumed:
        pending_files_df = (
            batch.rows.filter(~is_within_cutoff).select("file_path").distinct()
        )
        checkpoint.enter(batch.files.join(pending_files_df, "file_path", "left_anti"))
    export_path = run.export(
        _get_unreported_filings(lake, run).select(*FILING_KEY, "filing_url"),
        exported_counts,
    )
    return run.finish(
        appended_df,
        files_read=batch.count,
        **processed_counts,
        **quarantined_counts,
        **exported_counts,
        handover=export_path,
    )


def catch_up_filings(
    lake: Lake, lookback_hours: int = feed.LOOKBACK_HOURS
) -> JobResult:
    """Backfill reports that fell outside every poll's lookback window, such as those filed on a Friday evening."""
    run = JobRun(lake, "missed_filing_catchup")
    missed_df = materialize(
        feed.find_missed_reports(
            feed.parse(lake.read("filing_feed")),
            lake.read("filing_metadata"),
            lookback_hours,
        )
    )
    upsert_profiles(lake, missed_df)
    append_filings(lake, missed_df, run.label, counts := Counts("processed"))
    return run.finish(missed_df, **counts)


def split_feed(lake: Lake) -> JobResult:
    """Split the full feed into ``feed_accepted`` and ``feed_rejected``, recording all rejection reasons per record."""
    run = JobRun(lake, "feed_split")
    records_df = feed.parse(lake.read("filing_feed"))
    accepted_counts = Counts("processed")
    rejected_counts = Counts("set_aside")
    lake.table("feed_accepted").replace(
        feed.get_accepted_records(records_df), counts=accepted_counts
    )
    rejected_df = lake.table("feed_rejected").replace(
        feed.get_rejected_records(records_df), counts=rejected_counts
    )
    return run.finish(rejected_df, **accepted_counts, **rejected_counts)


def refresh_ticker_cache(lake: Lake) -> JobResult:
    """Add profiles for uncached feed tickers and refresh cached profiles that have no industry code."""
    run = JobRun(lake, "ticker_cache_upsert")
    new_profiles_df = materialize(
        _build_new_profiles(lake, lake.read("filing_feed")),
        counts := Counts("processed"),
    )
    merged_df = tickers.merged_cache(lake.read("ticker_cache"), new_profiles_df)
    lake.table("ticker_cache").replace(merged_df)
    return run.finish(merged_df, **counts)


def compact_filings(lake: Lake) -> JobResult:
    """Rewrite the filing table with one row per filing. Rows without a key move to ``filing_quarantine``."""
    run = JobRun(lake, "filing_metadata_compact")
    table = lake.table("filing_metadata")
    metadata_df = table.read()
    processed_counts = Counts("processed")
    quarantined_counts = Counts("set_aside")
    # Label the write with the source table version so that a retry does not quarantine the same rows twice.
    lake.table("filing_quarantine").append(
        metadata_df.filter(~filings.has_key()),
        f"from-{table.version}",
        quarantined_counts,
    )
    compacted_df = materialize(filings.compact(metadata_df))
    table.replace(compacted_df, counts=processed_counts)
    return run.finish(compacted_df, **processed_counts, **quarantined_counts)


def reclassify_sectors(lake: Lake) -> JobResult:
    """Update the sector and industry of stored filings using the most specific rule for their SIC code."""
    run = JobRun(lake, "filing_sector_reclassify")
    changes_df = materialize(
        tickers.find_reclassified_filings(
            filings.get_filings(lake.read("filing_metadata")), lake.read("sic_ranges")
        )
    )
    updated_count = update_filings(
        lake, changes_df.select(*FILING_KEY, "sector", "industry"), run.label
    )
    return run.finish(changes_df, rows_written=updated_count)


def find_new_filings(lake: Lake, records_df: DataFrame) -> DataFrame:
    """Return the first complete record per accession not yet in the filing table. Expects materialized feed records."""
    existing_df = prefilter(
        filings.get_accessions(lake.read("filing_metadata")),
        records_df.select("accession_number"),
    )
    return feed.get_new_records(records_df, existing_df)


def upsert_profiles(lake: Lake, records_df: DataFrame) -> None:
    """Upsert the best available profile for each ticker in ``records_df`` into the ticker cache."""
    lake.table("ticker_cache").upsert(_build_new_profiles(lake, records_df))


def append_filings(
    lake: Lake, records_df: DataFrame, label: str, counts: Counts
) -> DataFrame:
    """Append feed records to the filing table, enriched with cached ticker profiles."""
    filings_df = feed.to_filing_rows(
        records_df, tickers.normalize_cached_profiles(lake.read("ticker_cache"))
    )
    return lake.table("filing_metadata").append(filings_df, label, counts)


def update_filings(lake: Lake, updates_df: DataFrame, label: str) -> int:
    """Apply ``updates_df`` to all rows with a matching filing key and return the number of rows updated.

    ``updates_df`` must have one row per filing. Its nulls also overwrite existing values.
    """
    table = lake.table("filing_metadata")
    update_columns = [name for name in updates_df.columns if name not in FILING_KEY]
    join_keys = ["ticker", "plain_accession"]
    source_df = updates_df.select(*FILING_KEY, F.struct(*update_columns)).toDF(
        *join_keys, "new"
    )
    target_df = prefilter(
        table.read().withColumn(
            "plain_accession", normalize_accession("accession_number")
        ),
        source_df.select(*join_keys),
    )
    matched_df = lookup(target_df, prevent_broadcast(source_df), join_keys, "inner")
    updated_df = matched_df.withColumns(
        {name: F.col(f"new.{name}") for name in update_columns}
    ).select(*table.spec.columns)
    table.upsert(updated_df, label, counts := Counts("rows"))
    return counts["rows"]


def _get_unreported_filings(lake: Lake, run: JobRun) -> DataFrame:
    """Return the filings this job has appended since its last run that wrote a summary."""
    table = lake.table("filing_metadata")
    prefix = f"{run.job_name}-"

    def is_unreported(version: Version) -> bool:
        return not run.has_finished(version.label.removeprefix(prefix))

    job_versions = (
        version
        for version in reversed(table.versions())
        if version.label.startswith(prefix)
    )
    return table.rows_of(list(takewhile(is_unreported, job_versions)))


def _build_new_profiles(lake: Lake, wanted: DataFrame) -> DataFrame:
    source_dfs = map(
        lake.read, ("ticker_cache", "ticker_sic_map", "ticker_reference", "sic_ranges")
    )
    return tickers.build_new_profiles(wanted, *source_dfs)
