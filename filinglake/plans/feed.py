"""Parse, validate and deduplicate the filing feed.

Polls overlap, so most filings appear several times, sometimes with different values.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglake.functions.text import (
    normalize_accession,
    matches_allowlist,
    normalize_ticker,
    null_if_empty,
)
from filinglake.functions.times import parse_date, parse_time
from filinglake.operators.joins import join_dimension
from filinglake.operators.ranking import first_per_key, top_k
from filinglake.operators.rows import all_matches, with_columns_evaluated_once
from filinglake.plans.filings import get_accessions, is_report
from filinglake.schemas import (
    AMENDED_FORMS,
    FILING_KEY,
    INPUTS,
    REPORT_FORMS,
    URI_COLUMNS,
)
from filinglake.session import materialize

LOOKBACK_HOURS = 24
PAGE_SIZE = 200

_MICROS_PER_SECOND = 1_000_000


def parse(feed: DataFrame) -> DataFrame:
    """Parse the feed into typed records with ``delay_micros``, rejection ``reasons`` and the ``raw`` input struct."""
    typed = with_columns_evaluated_once(
        feed,
        filed_time=parse_time("filed_at"),
        report_end_date=parse_date("period_of_report"),
    )
    records = typed.select(
        "feed_id",
        "fetched_at",
        F.upper(null_if_empty("ticker")).alias("ticker"),
        normalize_accession("accession_no").alias("accession_number"),
        *(
            null_if_empty(name).alias(name)
            for name in (
                "form_type",
                "filing_url",
                "company_name",
                "cik",
                "primary_exchange",
            )
        ),
        "report_end_date",
        "filed_time",
        # Use the filer's local date, which can differ from the UTC date.
        parse_date("filed_at").alias("filed_date"),
        F.expr("unix_micros(fetched_at) - unix_micros(filed_time) AS delay_micros"),
        F.expr(f"struct({', '.join(INPUTS['filing_feed'].columns)}) AS raw"),
    )
    required_columns = {
        "ticker": "ticker",
        "report_end_date": "report_end_date",
        "filed_date": "filed_time",
        "form_type": "form_type",
        "accession_number": "accession_number",
        "filing_url": "filing_url",
    }
    return records.withColumn(
        "reasons",
        all_matches(
            {reason: F.isnull(name) for reason, name in required_columns.items()}
        ),
    )


def is_complete() -> Column:
    """Return whether a parsed record has all the fields required to store it as a filing."""
    return F.size("reasons") == 0


def is_timely(lookback_hours: int = LOOKBACK_HOURS) -> Column:
    """Return whether a record was filed within its poll's lookback window. Never null."""
    return (
        F.col("delay_micros")
        .between(0, lookback_hours * 3600 * _MICROS_PER_SECOND)
        .eqNullSafe(True)
    )


def is_allowed_form(forms: str | Iterable[str] | None = REPORT_FORMS) -> Column:
    """Return whether a record's form type passes the optional allowlist and is not an amendment. Never null."""
    return (
        matches_allowlist("form_type", forms)
        & ~F.col("form_type").isin(*AMENDED_FORMS).eqNullSafe(True)
    ).eqNullSafe(True)


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the incomplete records in raw form, with their rejection reasons."""
    return records.filter(~is_complete()).select("raw.*", "reasons")


def get_accepted_records(records: DataFrame) -> DataFrame:
    """Return the complete records in raw form."""
    return records.filter(is_complete()).select("raw.*")


def filter_watched(
    records: DataFrame,
    forms: str | Iterable[str] | None,
    watchlist: DataFrame | None,
    lookback_hours: int = LOOKBACK_HOURS,
) -> DataFrame:
    """Filter records by lookback window, form allowlist and ticker watchlist. An unset list is not applied."""
    records = records.filter(is_allowed_form(forms) & is_timely(lookback_hours))
    if watchlist is None:
        return records
    tickers = watchlist.select(normalize_ticker("ticker").alias("ticker"))
    return join_dimension(
        records, tickers, ["ticker"], "left_semi", spread_by="feed_id"
    )


def deduplicate(records: DataFrame) -> DataFrame:
    """Keep the earliest record per ticker and accession, preferring complete records, and drop the ``raw`` column."""
    flagged = records.drop("raw").withColumn("is_incomplete", ~is_complete())
    return first_per_key(
        flagged, FILING_KEY, ["is_incomplete", "fetched_at", "feed_id"]
    ).drop("is_incomplete")


def get_new_records(
    records: DataFrame, metadata: DataFrame, *priority_columns: str
) -> DataFrame:
    """Return the first complete record for each accession not yet in the filing table.

    Records are ranked by ``priority_columns``, then by arrival order.
    """
    complete = records.filter(is_complete()).drop("raw", "reasons")
    deduplicated = first_per_key(
        complete, ["accession_number"], [*priority_columns, "fetched_at", "feed_id"]
    )
    return deduplicated.join(
        get_accessions(metadata).distinct(), "accession_number", "left_anti"
    )


def find_missed_reports(
    records: DataFrame, metadata: DataFrame, lookback_hours: int = LOOKBACK_HOURS
) -> DataFrame:
    """Find unstored reports that were never polled within the lookback window.

    Return the first complete record of each, with its ``delay_seconds``.
    """
    # Timely records sort first, so an untimely record is selected only if no timely one exists.
    reports = records.filter(is_report()).withColumn(
        "is_untimely", ~is_timely(lookback_hours)
    )
    missed = (
        get_new_records(reports, metadata, "is_untimely")
        .filter("is_untimely")
        .drop("is_untimely")
    )
    return missed.withColumn(
        "delay_seconds", F.unix_seconds("fetched_at") - F.unix_seconds("filed_time")
    )


def to_filing_rows(records: DataFrame, profiles: DataFrame) -> DataFrame:
    """Enrich records with their ticker's profile for the filing table. The feed takes precedence for the CIK and the
    profile for the exchange. Statement URIs are populated later, during extraction."""
    profiles = profiles.selectExpr(
        "ticker", "cik AS profile_cik", "sic", "exchange_name", "sector", "industry"
    )
    return join_dimension(
        records, profiles, ["ticker"], "left", spread_by="accession_number"
    ).withColumns(
        {
            "cik": F.coalesce("cik", "profile_cik"),
            "primary_exchange": F.coalesce("exchange_name", "primary_exchange"),
            **dict.fromkeys(URI_COLUMNS, F.lit(None).cast("string")),
        }
    )


def get_announced_reports(records: DataFrame) -> DataFrame:
    """Return ticker, accession_number and filed_date for each report record, even if late or otherwise incomplete."""
    return (
        records.filter(is_report() & F.isnotnull("filed_time"))
        .select("ticker", "accession_number", "filed_date")
        .dropna()
    )


def get_latest_page_per_poll(
    records: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the latest ``page_size`` reports per poll, with the number of reports beyond that limit."""
    candidates = records.filter(is_report() & F.isnotnull("filed_time"))
    candidates = candidates.select(
        "feed_id", "fetched_at", "accession_number", "filed_time"
    )
    page = top_k(
        candidates,
        ["fetched_at"],
        [F.desc("filed_time"), "feed_id"],
        page_size,
        spread_by="feed_id",
    )
    overflow = candidates.groupBy("fetched_at").agg(
        F.greatest(F.count("*") - page_size, F.lit(0)).alias("cut_off_count")
    )
    return page.join(overflow, "fetched_at").selectExpr(
        "feed_id",
        "fetched_at",
        "rank AS recency_rank",
        "accession_number",
        "filed_time",
        "cut_off_count",
    )


def summarize_polls(
    records: DataFrame, metadata: DataFrame, cache: DataFrame
) -> DataFrame:
    """Count each poll's records by outcome, along with the previously unknown tickers it introduced."""
    in_scope = is_allowed_form() & is_timely()
    received = records.groupBy("fetched_at").agg(
        F.count("*").alias("received"),
        F.count_if(~in_scope).alias("out_of_scope"),
        F.count_if(in_scope & ~is_complete()).alias("rejected"),
    )
    candidates = records.filter(in_scope).select(
        "accession_number", "fetched_at", "feed_id", "ticker", "reasons"
    )
    new_records = materialize(
        get_new_records(candidates, metadata).select("ticker", "fetched_at")
    )
    inserted = new_records.groupBy("fetched_at").agg(F.count("*").alias("inserted"))
    first_seen = (
        new_records.groupBy("ticker")
        .agg(F.min("fetched_at").alias("fetched_at"))
        .join(cache, "ticker", "left_anti")
    )
    new_tickers = first_seen.groupBy("fetched_at").agg(
        F.count("*").alias("new_tickers")
    )
    polls = (
        received.join(inserted, "fetched_at", "left")
        .join(new_tickers, "fetched_at", "left")
        .fillna(0)
    )
    return polls.selectExpr(
        "fetched_at",
        "received",
        "out_of_scope",
        "rejected",
        "received - out_of_scope - rejected - inserted AS already_known",
        "inserted",
        "new_tickers",
    )
