"""Jobs that load and maintain the price table."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglake.functions.times import is_fetched_by, in_months, utc_day
from filinglake.jobs.run import JobResult, JobRun, Report
from filinglake.operators.counts import Counts
from filinglake.operators.joins import lookup, anti_join, prefilter
from filinglake.operators.rows import union_all
from filinglake.plans import bars, prices
from filinglake.session import materialize
from filinglake.sources.files import repartition_small_scan
from filinglake.sources.lake import Lake
from filinglake.sources.table import COMPACTED


def load_prices(
    lake: Lake,
    run_date: date | None = None,
    until: datetime | None = None,
    reread: bool = False,
    run_id: str | None = None,
) -> JobResult:
    """Append each watched ticker's bars after its high-water mark, or ten years of history for a new ticker.

    ``run_date`` (default: today) is the last day loaded, and bars delivered after ``until`` are deferred. Unless
    ``reread`` is set, only new bar files and older files that overlap a ticker's load window are read. Each ticker's
    window and load outcome are written to ``price_loads`` and returned as the run's report.
    """
    run = JobRun(lake, "price_loader", run_id)
    table = lake.table("price_data")
    appended, files_read = table.written(run.label), 0
    watermarks = (
        refresh_watermarks(lake)
        if appended is None
        else bars.get_high_water_marks(table.read(before=run.label))
    )
    windows = materialize(
        bars.compute_load_windows(
            lake.read("filing_metadata"),
            watermarks,
            run_date or datetime.now(UTC).date(),
        )
    )
    if appended is None:
        appended, files_read = _append_due_bars(lake, windows, until, reread, run.label)
    counts = Counts(
        tickers_processed=F.expr("count_if(bars_appended > 0)"),
        rows_written=F.expr("coalesce(sum(bars_appended), 0)"),
    )
    loads = lake.table("price_loads").replace(
        bars.summarize_loads(windows, appended), run.label, counts
    )
    return replace(
        run.finish(appended, files_read=files_read, **counts),
        report=Report(loads, ["ticker"]),
    )


def import_bars(lake: Lake) -> JobResult:
    """Load all landed bars into the typed ``standard_bars`` table. Bars without a timestamp go to ``bar_quarantine``."""
    run = JobRun(lake, "standardize_bars")
    raw_bars = lake.read("price_bars", spread=True)
    written_counts = Counts("rows_written")
    quarantined_counts = Counts("set_aside")
    standardized = lake.table("standard_bars").replace(
        bars.with_null_count(bars.standardize(raw_bars)), counts=written_counts
    )
    lake.table("bar_quarantine").append_new(
        bars.filter_invalid_timestamps(raw_bars), counts=quarantined_counts
    )
    return run.finish(standardized, **written_counts, **quarantined_counts)


def merge_price_corrections(lake: Lake) -> JobResult:
    """Upsert late-arriving and corrected bars, which the incremental loader skips, into the price table."""
    run = JobRun(lake, "price_restatement_merge")
    table = lake.table("price_data")
    corrections = materialize(
        bars.get_corrections(bars.standardize(lake.read("price_bars", spread=True)))
    )
    candidate_prices = read_prices_for_probes(
        lake, corrections, {"price_date": utc_day("price_time")}
    )
    affected_prices = prefilter(candidate_prices, corrections.select(*bars.PRICE_KEY))
    counts = Counts("rows_written")
    return run.finish(
        table.upsert(bars.plan_upserts(corrections, affected_prices), counts=counts),
        **counts,
    )


def compact_prices(lake: Lake) -> JobResult:
    """Aggregate duplicate and intraday price rows into one bar per ticker and day in ``daily_prices``."""
    run = JobRun(lake, "price_daily_compact")
    stored = lake.read("price_data")
    counts = Counts(rows_written=F.count("ticker"), ignored=F.sum("keyless"))
    # Carry the missing-key count in an extra row, which is dropped once the metrics have been observed.
    rows = union_all(
        [
            prices.aggregate_daily_bars(stored),
            stored.select(F.count_if(~prices.has_key()).alias("keyless")),
        ]
    )
    daily = counts.watch(counts.settle(rows)).dropna(subset="ticker").drop("keyless")
    return run.finish(lake.table("daily_prices").replace(daily), **counts)


def read_prices_for_probes(
    lake: Lake, worklist: DataFrame, probes: Mapping[str, Column]
) -> DataFrame:
    """Read stored prices for the months a worklist's probes need. Dynamic partition pruning skips the other months."""
    table = lake.table("price_data")
    months = prices.get_probe_months(worklist, probes)
    if not table.rests_on_seed():
        return (
            table.read_partitioned()
            .join(F.broadcast(months), "month", "left_semi")
            .drop("month")
        )
    # Seed data is unpartitioned. Predicate pushdown can skip its row groups, but only for ranges known at planning time.
    month_values = [row.month for row in months.collect()]
    return (
        table.read_partitioned()
        .filter(
            in_months("price_time", month_values) & F.col("month").isin(month_values)
        )
        .drop("month")
    )


def refresh_watermarks(lake: Lake) -> DataFrame:
    """Incrementally update ``price_marks`` and return each ticker's last stored price date.

    The watermarks are labelled with the count of table versions they cover and the latest version number. A full scan
    is needed only on the first run and after the price table is overwritten, other than by compaction.
    """
    table = lake.table("price_data")
    watermark_table = lake.table("price_marks")
    versions = table.versions()
    labels = [
        "after-0",
        *(
            f"after-{count}-{version.number}"
            for count, version in enumerate(versions, start=1)
        ),
    ]
    covered_count = next(
        (
            labels.index(latest.label)
            for latest in watermark_table.versions()[-1:]
            if latest.label in labels
        ),
        None,
    )
    new_versions = [
        version
        for version in versions[covered_count:]
        if not version.label.startswith(COMPACTED)
    ]
    if covered_count is None or any(
        version.kind == "replace" for version in new_versions
    ):
        return watermark_table.replace(
            bars.get_high_water_marks(table.read()), labels[-1]
        )
    watermarks = watermark_table.read().union(
        bars.get_high_water_marks(table.rows_of(new_versions))
    )
    return watermark_table.replace(
        watermarks.groupBy("ticker").agg(
            F.max("last_price_date").alias("last_price_date")
        ),
        labels[-1],
    )


def _append_due_bars(
    lake: Lake, windows: DataFrame, until: datetime | None, reread: bool, label: str
) -> tuple[DataFrame, int]:
    """Append the landed bars within the load windows. Return the appended rows and the number of files read.

    Each file's deferred bars (unwatched tickers or dates not yet due) are tracked as date ranges in ``waiting_bars``.
    Overwriting the price table can move its watermarks back, so the load then starts a new ledger.
    """
    table = lake.table("price_data")
    deferred_table = lake.table("waiting_bars")
    data_versions = (
        version
        for version in table.versions()
        if not version.label.startswith(COMPACTED)
    )
    last_replace_version = max(
        (version.number for version in data_versions if version.kind == "replace"),
        default=0,
    )
    ledger = lake.ledger("price_bars", f"price_loader-{last_replace_version}")
    deferred_ranges = lookup(deferred_table.read(), windows, ["ticker"]).filter(
        "last_price_date IS NULL OR last_day > last_price_date"
    )
    batch = ledger.open(
        again=deferred_ranges.filter("first_day < end_date AND last_day >= start_date"),
        everything=reread,
    )

    standardized = bars.standardize(repartition_small_scan(batch.rows), "file_path")
    new_bars = materialize(
        bars.filter_after_high_water_marks(standardized, windows, is_fetched_by(until))
    )
    due_bars = table.arranged(new_bars.filter("is_due").drop("file_path", "is_due"))
    appended = table.append_arranged(
        bars.get_latest_versions(due_bars, table.spec.file_order), label
    )
    if batch.count:
        unread_ranges = anti_join(deferred_ranges, batch.files, ["file_path"])
        deferred_table.replace(
            union_all([unread_ranges, bars.get_deferred_date_ranges(new_bars)])
        )
        ledger.enter(batch.files)
    return appended, batch.count
