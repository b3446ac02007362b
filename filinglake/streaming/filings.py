"""Streaming jobs for the filing feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filinglake.jobs.filings import append_filings, upsert_profiles, find_new_filings
from filinglake.jobs.prices import read_prices_for_probes
from filinglake.jobs.run import JobRun
from filinglake.operators.counts import Counts
from filinglake.operators.joins import lookup, anti_join, prefilter
from filinglake.operators.rows import first_match, union_all
from filinglake.plans import feed, news, prices
from filinglake.schemas import FILING_KEY
from filinglake.session import materialize
from filinglake.sources.lake import Lake
from filinglake.streaming.runner import TriggerConfig, start

ANNOUNCEMENT_COLUMNS = [*FILING_KEY, "filed_date"]


def ingest_filings(
    lake: Lake,
    pace: TriggerConfig = TriggerConfig(),
    lookback_hours: int = feed.LOOKBACK_HOURS,
    memory: str = "7 days",
) -> StreamingQuery:
    """Append newly announced reports to the filing table and the ``ingested_filings`` log.

    Overlapping polls duplicate most reports, so accession numbers are kept in state for up to ``memory``, and a batch
    of duplicates never touches the filing table. Remaining records are checked against that table, so even very late
    duplicates are dropped. Each batch summary counts late and incomplete records.
    """

    def write_batch(updates: DataFrame, run: JobRun) -> None:
        status_aggs = {
            status: F.expr(f"sum(if(status = '{status}', records, 0))")
            for status in (*rejection_rules, "timely")
        }
        updates = materialize(
            updates, counts := Counts(first_seen=F.count("record"), **status_aggs)
        )
        new_filings = updates.dropna(subset="record").select("record.*")
        write_counts = {"processed": 0}
        if counts["first_seen"]:
            # Write the log first: once the rows are in the filing table, a replay could not identify them as new.
            new_filings = lake.table("ingested_filings").append(
                find_new_filings(lake, new_filings), run.label
            )
            upsert_profiles(lake, new_filings)
            append_filings(
                lake, new_filings, run.label, write_counts := Counts("processed")
            )
        if status_counts := {
            status: counts[status] for status in status_aggs if counts[status]
        }:
            run.finish(
                new_filings,
                **write_counts,
                first_seen=counts["first_seen"],
                records=status_counts,
            )

    rejection_rules = {
        "other_form": ~feed.is_allowed_form(),
        "incomplete": ~feed.is_complete(),
        "late": ~feed.is_timely(lookback_hours),
    }
    records = feed.parse(lake.stream("filing_feed", pace.files_per_batch)).drop("raw")
    return start(
        lake,
        "filing_ingest",
        _deduplicate_accessions(
            records, first_match(rejection_rules, "timely"), memory
        ),
        write_batch,
        pace,
    )


def track_price_trends(
    lake: Lake, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Compute each announced report's price trend from stored prices and append it to ``announced_price_trends``."""
    table = lake.table("announced_price_trends")

    def write_batch(announcements: DataFrame, run: JobRun) -> None:
        new_reports = materialize(
            anti_join(announcements.distinct(), table.read(), ANNOUNCEMENT_COLUMNS)
        )
        probe_prices = read_prices_for_probes(lake, new_reports, prices.trend_probes())
        table.append(prices.compute_trends(new_reports, probe_prices), run.label)

    return start(lake, table.name, _stream_announcements(lake, pace), write_batch, pace)


def track_news_counts(
    lake: Lake, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Maintain each announced report's 30-day article count in ``announced_news_counts``.

    An article may arrive any time before or after its report, so a stream-stream join would need unbounded state.
    Instead, articles are aggregated by ticker and day in ``news_days``, and each batch recounts only affected reports.
    """
    counts_table = lake.table("announced_news_counts")
    daily_table = lake.table("news_days")

    def write_batch(batch: DataFrame, run: JobRun) -> None:
        batch = materialize(batch)
        new_daily_totals = daily_table.append(
            news.compute_daily_totals(batch.dropna(subset=news.DAY_KEY)), run.label
        )
        affected_reports = batch.select(*ANNOUNCEMENT_COLUMNS).dropna()
        if counts_table.exists():
            existing = prefilter(
                news.with_window_key(counts_table.read()),
                new_daily_totals.select("news_ticker"),
            )
            affected_windows = (
                news.join_to_windows(existing, new_daily_totals)
                .select(*news.WINDOW_KEY)
                .distinct()
            )
            affected_reports = affected_reports.union(
                lookup(existing, affected_windows, news.WINDOW_KEY, "left_semi").select(
                    *ANNOUNCEMENT_COLUMNS
                )
            )
        affected_reports = materialize(affected_reports.distinct())
        daily_totals = prefilter(
            daily_table.read(),
            news.with_window_key(affected_reports).select("news_ticker"),
        )
        counts_table.upsert(
            news.with_window_totals(affected_reports, daily_totals), run.label
        )

    articles = news.prepare_articles(
        lake.stream("news_articles", pace.files_per_batch)
    ).select(*news.DAY_KEY, "published_at")
    return start(
        lake,
        counts_table.name,
        union_all([_stream_announcements(lake, pace), articles]),
        write_batch,
        pace,
    )


def _deduplicate_accessions(
    records: DataFrame, status: Column, memory: str
) -> DataFrame:
    """Emit, per batch, the first timely ``record`` of each accession not in state, and a ``records`` count per status.

    State is kept per arrival window and evicted once the watermark passes it. Windows use processing time rather than
    poll time, so late feed files are never dropped. Duplicates are partially aggregated before the shuffle.
    """
    events = records.select(
        F.struct("*").alias("record"),
        status.alias("status"),
        F.now().alias("arrived_at"),
    )
    events = events.withColumn("batch", F.unix_micros("arrived_at")).withWatermark(
        "arrived_at", "0 seconds"
    )
    grouping_keys = """array_compact(array(
        struct(status, batch, string(NULL) AS accession),
        if(status = 'timely', struct(string(NULL) AS status, 0L AS batch, record.accession_number AS accession), NULL)
    ))"""
    aggregated = (
        events.withColumn("key", F.explode(F.expr(grouping_keys)))
        .groupBy(F.window("arrived_at", memory), "key")
        .agg(
            F.count("*").alias("records"),
            F.expr(
                "min(struct(batch, record.fetched_at, record.feed_id, record)) AS earliest"
            ),
            F.max("batch").alias("last_batch"),
        )
    )
    is_first_seen = "key.accession IS NOT NULL AND earliest.batch = last_batch"
    return aggregated.selectExpr(
        "key.status", "records", f"if({is_first_seen}, earliest.record, NULL) AS record"
    )


def _stream_announcements(lake: Lake, pace: TriggerConfig) -> DataFrame:
    return feed.get_announced_reports(
        feed.parse(lake.stream("filing_feed", pace.files_per_batch))
    )
