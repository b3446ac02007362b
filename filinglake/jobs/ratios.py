"""Jobs that populate and maintain the ratio table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.jobs.facts import get_current_facts
from filinglake.jobs.prices import read_prices_for_probes
from filinglake.jobs.run import JobResult, JobRun
from filinglake.jobs.statements import build_tag_matches
from filinglake.operators.counts import Counts
from filinglake.operators.joins import prefilter
from filinglake.plans import (
    artifacts,
    bars,
    concepts,
    facts,
    filings,
    prices,
    ratios,
    stored_ratios,
    worklists,
)
from filinglake.plans.statements import parse_readable_files
from filinglake.schemas import FILING_KEY, STATEMENTS
from filinglake.session import materialize, run_concurrently
from filinglake.sources.lake import Lake


def calculate_ratios(
    lake: Lake, match_tags: bool = False, run_id: str | None = None
) -> JobResult:
    """Compute and append the eleven ratios for each filing that has none.

    Filings with no computable ratio yet are not stored, so the next run retries them. With ``match_tags``,
    company-specific tags are used as a fallback for missing standard tags.
    """
    run = JobRun(lake, "ratio_calculator", run_id)
    table = lake.table("financial_ratios")
    table.check()

    def prepare_inputs() -> tuple[DataFrame, DataFrame]:
        worklist = materialize(build_ratio_worklist(lake))
        linked = ratios.link_to_prior(
            worklists.filter_pending(worklist), worklist.dropna(subset=FILING_KEY)
        )
        return worklist, materialize(_with_prices(lake, linked))

    (worklist, priced_filings), statement_facts = run_concurrently(
        lake.spark, prepare_inputs, lambda: get_current_facts(lake)
    )
    computed = ratios.compute(
        priced_filings,
        _extract_figures(
            lake, _filter_linked_facts(priced_filings, statement_facts), match_tags
        ),
    )
    appended = table.append(
        _with_created_at(ratios.filter_with_any_ratio(computed)), run.label
    )
    processed = appended.select(*FILING_KEY, F.lit("processed").alias("status"))
    _, totals = run.record(
        worklists.resolve_final_statuses(worklist, processed, F.lit("no_ratios_yet"))
    )
    return run.finish(appended, **totals)


def recompute_ratios(
    lake: Lake, match_tags: bool = False, publish: bool = False
) -> JobResult:
    """Recompute the ratios for all filings as a new version of ``recomputed_ratios``.

    With ``publish`` they also become the ratio table's current version; its earlier versions stay readable.
    """
    run = JobRun(lake, "ratio_full_recompute")
    stored_filings = filings.get_filings(lake.read("filing_metadata"))
    figures = _extract_figures(lake, get_current_facts(lake), match_tags)
    computed = ratios.compute(
        ratios.with_ratio_prices(
            ratios.link_to_prior(stored_filings, stored_filings),
            lake.read("price_data"),
        ),
        figures,
    )
    recomputed = lake.table("recomputed_ratios").replace(
        _with_created_at(computed), counts=(counts := Counts("processed"))
    )
    if publish:
        lake.table("financial_ratios").replace(ratios.filter_with_any_ratio(recomputed))
    return run.finish(recomputed, **counts)


def backfill_ratios(lake: Lake) -> JobResult:
    """Backfill null ratios from late-arriving statements and prices, preserving existing non-null values."""
    run = JobRun(lake, "ratio_null_backfill")
    backfilled = materialize(
        stored_ratios.backfill_nulls(*get_stored_and_recomputed_ratios(lake))
    )
    lake.table("financial_ratios").upsert(
        _with_created_at(backfilled), counts=(counts := Counts("processed"))
    )
    return run.finish(backfilled, **counts)


def list_stale_ratios(lake: Lake) -> JobResult:
    """Find ratios whose statements or prices were corrected after they were written, and list them in ``stale_ratios``."""
    run = JobRun(lake, "stale_ratio_worklist")
    current = stored_ratios.get_latest_records(
        lake.read("financial_ratios"), *ratios.DATE_COLUMNS
    )
    current = materialize(
        current.select(*FILING_KEY, *ratios.DATE_COLUMNS, "created_at")
    )
    probes = ratios.price_probes()
    delivered_bars = bars.standardize(lake.read("price_bars", spread=True))
    stale = stored_ratios.find_stale_rows(
        current,
        filings.get_filings(lake.read("filing_metadata")),
        artifacts.filter_by_naming_convention(
            lake.bucket.listing(*STATEMENTS), lake.layout, *STATEMENTS
        ),
        prices.find_repriced_rows(
            current,
            read_prices_for_probes(lake, current, probes),
            delivered_bars,
            probes,
        ),
    )
    counts = Counts("queued")
    return run.finish(
        lake.table("stale_ratios").replace(stale, counts=counts), **counts
    )


def refresh_stale_ratios(lake: Lake, match_tags: bool = False) -> JobResult:
    """List the stale ratios and append a new version of each, computed from current statements and corrected prices.

    Each row is recomputed using its own dates, whether or not its filing is stored, and is appended even if all its
    ratios are null. Old versions are retained for point-in-time backtests. The price table is not modified.
    """
    run = JobRun(lake, "stale_ratio_refresh")
    current = stored_ratios.get_latest_records(
        lake.read("financial_ratios"), *ratios.DATE_COLUMNS
    ).select(*FILING_KEY, *ratios.DATE_COLUMNS)
    stale = materialize(
        current.join(list_stale_ratios(lake).rows, FILING_KEY, "left_semi")
    )
    linked = materialize(
        stored_ratios.with_prior_accession(
            stale, filings.get_filings(lake.read("filing_metadata"))
        )
    )
    corrections = materialize(
        bars.get_corrections(bars.standardize(lake.read("price_bars", spread=True)))
    )
    candidate_prices = prefilter(
        read_prices_for_probes(lake, linked, ratios.price_probes()),
        linked.select("ticker"),
    )
    corrected_prices = candidate_prices.join(
        corrections, bars.PRICE_KEY, "left_anti"
    ).unionByName(corrections)
    figures = _extract_figures(
        lake, _filter_linked_facts(linked, get_current_facts(lake)), match_tags
    )
    computed = ratios.compute(
        ratios.with_ratio_prices(linked, corrected_prices), figures
    )
    counts = Counts("processed")
    return run.finish(
        lake.table("financial_ratios").append(
            _with_created_at(computed), run.label, counts
        ),
        **counts,
    )


def build_ratio_worklist(lake: Lake) -> DataFrame:
    """Determine which filings already have ratios. Both tables are bucketed by accession, which avoids a shuffle."""
    tables = (
        lake.table(name).read_bucketed()
        for name in ("filing_metadata", "financial_ratios")
    )
    return worklists.plan_ratio_calculations(*tables)


def get_stored_and_recomputed_ratios(lake: Lake) -> tuple[DataFrame, DataFrame]:
    """Return the ratio table's current rows and the recomputed ratios for the same filings."""
    current = stored_ratios.get_latest_records(
        lake.read("financial_ratios"),
        *ratios.DATE_COLUMNS,
        "shares_outstanding",
        "data_source",
    )
    stored_filings = filings.get_filings(lake.read("filing_metadata"))
    linked = ratios.link_to_prior(
        stored_filings.join(current, FILING_KEY, "left_semi"), stored_filings
    )
    return current, ratios.compute(
        _with_prices(lake, linked),
        facts.extract_figures(_filter_linked_facts(linked, get_current_facts(lake))),
    )


def read_linked_statement_files(lake: Lake, linked: DataFrame) -> DataFrame:
    """Parse the readable statement files of the linked filings and their prior filings. No other files are opened."""
    required_paths = _current_and_prior_keys(linked).select(
        F.explode(F.array(*map(lake.layout.path, STATEMENTS))).alias("object_path")
    )
    return parse_readable_files(
        lake.bucket.look(*STATEMENTS).objects(required_paths), lake.layout
    )


def _with_prices(lake: Lake, linked: DataFrame) -> DataFrame:
    return ratios.with_ratio_prices(
        linked, read_prices_for_probes(lake, linked, ratios.price_probes())
    )


def _filter_linked_facts(linked: DataFrame, statement_facts: DataFrame) -> DataFrame:
    return prefilter(statement_facts, _current_and_prior_keys(linked))


def _current_and_prior_keys(linked: DataFrame) -> DataFrame:
    return linked.selectExpr(
        "ticker",
        "explode(array(accession_number, prior_accession)) AS accession_number",
    )


def _extract_figures(
    lake: Lake, statement_facts: DataFrame, match_tags: bool
) -> DataFrame:
    return (
        concepts.resolve_figures(facts.values(statement_facts), build_tag_matches(lake))
        if match_tags
        else facts.extract_figures(statement_facts)
    )


def _with_created_at(rows: DataFrame) -> DataFrame:
    return rows.withColumn("created_at", F.current_timestamp())
