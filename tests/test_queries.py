"""Compare deterministic queries with reference SQL on sample and edge-case data, and run all queries on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from filinglake import queries
from filinglake.queries import (
    bucket,
    bucket_sql,
    documents,
    documents_sql,
    feed,
    feed_sql,
    filings,
    filings_sql,
    marts,
    marts_sql,
    prices,
    prices_sql,
    ratios,
    ratios_sql,
    statements,
    statements_sql,
    streams,
    streams_sql,
    texts,
    texts_sql,
)
from filinglake.schemas import INPUTS, WAREHOUSE_TABLES
from tests.build import land_tables
from tests.compare import assert_same_rows, run_sql

REFERENCE_SQL = {
    feed.fetch_filings_job: feed_sql.NEW_FILINGS,
    feed.scheduled_filing_runs: texts_sql.SCHEDULED_OBJECTS,
    feed.missed_filing_catchup: feed_sql.MISSED_FILINGS,
    feed.feed_watchlist_filter: feed_sql.WATCHED_RECORDS,
    feed.feed_rejects: feed_sql.REJECTED_RECORDS,
    feed.feed_newest_per_poll: feed_sql.LATEST_PER_POLL,
    feed.feed_poll_summary: feed_sql.POLL_SUMMARY,
    feed.ticker_cache_upsert: feed_sql.MERGED_TICKER_CACHE,
    feed.ticker_sic_map_read: feed_sql.BULK_SIC_CODES,
    feed.ticker_reference_classify: feed_sql.CLASSIFIED_LISTINGS,
    filings.filing_metadata_compact: filings_sql.COMPACTED_FILINGS,
    filings.filing_sector_reclassify: filings_sql.RECLASSIFIED_FILINGS,
    filings.filing_metadata_rejects: filings_sql.REJECTED_ROWS,
    filings.prior_filing: filings_sql.PRIOR_FILINGS,
    filings.filing_period_gaps: filings_sql.PERIOD_GAPS,
    filings.company_identity_groups: filings_sql.IDENTITY_GROUPS,
    bucket.download_pdf_job: bucket_sql.DOWNLOAD_OUTCOMES,
    bucket.pdf_file_check: bucket_sql.PDF_CHECKS,
    bucket.pdf_worklist_limit_before: bucket_sql.DOWNLOAD_QUEUE,
    bucket.headline_worklist_limit_after: bucket_sql.ASSESSMENT_QUEUE,
    bucket.job_backlog_summary: bucket_sql.JOB_BACKLOG,
    bucket.object_name_parse: bucket_sql.OBJECT_NAMES,
    bucket.filing_artifact_coverage: bucket_sql.ARTIFACT_COVERAGE,
    bucket.orphan_objects: bucket_sql.ORPHAN_OBJECTS,
    statements.financial_extraction_job: statements_sql.EXTRACTED_VALUES,
    statements.extraction_resume: statements_sql.REBUILT_VALUES,
    statements.statement_uri_update: statements_sql.URI_CHANGES,
    statements.statement_csv_import: statements_sql.STATEMENT_VALUES,
    statements.statement_fact_sync: statements_sql.CHANGED_AMOUNTS,
    statements.merge_statements: statements_sql.MERGED_VALUES,
    statements.statement_figures_wide: statements_sql.FIGURES,
    statements.statement_column_profile: statements_sql.COLUMN_PROFILE,
    documents.xbrl_fact_rows: documents_sql.FACT_ROWS,
    documents.xbrl_tag_names: documents_sql.TAG_NAMES,
    documents.consolidate_facts: documents_sql.SELECTED_FACTS,
    documents.consolidate_facts_whole_company: documents_sql.CONSOLIDATED_VALUES,
    documents.shares_outstanding_resolve: documents_sql.SHARE_COUNTS,
    documents.restated_facts: documents_sql.RESTATED_FACTS,
    prices.price_loader_job: prices_sql.LOADED_PRICES,
    prices.price_restatement_merge: prices_sql.MERGE_ACTIONS,
    prices.price_daily_compact: prices_sql.DAILY_BARS,
    prices.standardize_bars: prices_sql.STANDARDIZED_BARS,
    prices.price_load_windows: prices_sql.LOAD_WINDOWS,
    prices.late_bar_report: prices_sql.LATE_BARS,
    prices.price_coverage_gaps: prices_sql.COVERAGE_GAPS,
    prices.daily_price_trend: prices_sql.DAILY_TREND,
    prices.price_at_report_end: prices_sql.REPORT_END_PRICES,
    prices.price_trend_ratio: prices_sql.PRICE_TRENDS,
    prices.forward_return_90d: prices_sql.FORWARD_RETURNS,
    prices.filing_event_study: prices_sql.ABNORMAL_RETURNS,
    ratios.ratio_calculator_job: ratios_sql.NEW_RATIOS,
    ratios.daily_run_all_jobs: ratios_sql.DAILY_RUN_RATIOS,
    ratios.scheduled_price_ratio_runs: ratios_sql.DELIVERY_LOADS,
    ratios.ratio_full_recompute: ratios_sql.RECOMPUTED_RATIOS,
    ratios.ratio_worklist: ratios_sql.RATIO_QUEUE,
    ratios.ratio_null_backfill: ratios_sql.BACKFILLED_RATIOS,
    ratios.stored_ratio_audit: ratios_sql.RATIO_AUDIT,
    ratios.same_form_growth: ratios_sql.SAME_FORM_GROWTH,
    ratios.metric_trend: ratios_sql.METRIC_TRENDS,
    ratios.ratio_coverage: ratios_sql.RATIO_COVERAGE,
    ratios.ratio_null_profile: ratios_sql.NULL_PROFILE,
    ratios.ratio_outlier_clipping: ratios_sql.CLIPPED_RATIOS,
    ratios.sector_ratio_ranks: ratios_sql.SECTOR_RANKS,
    ratios.point_in_time_ratios: ratios_sql.POINT_IN_TIME_RATIOS,
    ratios.stale_ratio_worklist: ratios_sql.STALE_RATIOS,
    ratios.stale_ratio_refresh: ratios_sql.REFRESHED_RATIOS,
    ratios.ratio_quintile_backtest: ratios_sql.QUINTILE_RETURNS,
    ratios.trailing_year_figures: ratios_sql.TRAILING_TWELVE_MONTHS,
    texts.analysis_key_metrics: texts_sql.ANALYSIS_KEY_METRICS,
    texts.headline_assessment_job: texts_sql.NEW_ASSESSMENTS,
    texts.filing_prose_passages: texts_sql.PROSE_PASSAGES,
    texts.qualitative_analysis_job: texts_sql.ANALYSIS_OUTCOMES,
    texts.failed_assessment_requeue: texts_sql.FAILED_ASSESSMENTS,
    texts.news_window_counts: texts_sql.NEWS_COUNTS,
    texts.news_top3: texts_sql.TOP_NEWS,
    texts.headline_request_render: texts_sql.HEADLINE_REQUESTS,
    texts.analysis_signal_parse: texts_sql.ANALYSIS_SIGNALS,
    texts.analysis_metric_parse: texts_sql.ANALYSIS_METRICS,
    texts.headline_event_parse: texts_sql.HEADLINE_EVENTS,
    marts.model_feature_table: marts_sql.MODEL_FEATURES,
    marts.company_snapshot: marts_sql.COMPANY_SNAPSHOT,
    marts.outlook_hit_rate: marts_sql.OUTLOOK_HIT_RATES,
    marts.ratio_request_payloads: marts_sql.RATIO_REQUEST_DATA,
    streams.stream_filing_ingest: streams_sql.INGESTED_FILINGS,
    streams.stream_price_trend: streams_sql.ANNOUNCED_PRICE_TRENDS,
    streams.stream_news_window: streams_sql.ANNOUNCED_NEWS_COUNTS,
    streams.stream_price_append: streams_sql.APPENDED_BARS,
    streams.stream_latest_price: streams_sql.LATEST_PRICES,
    streams.stream_statement_extraction: streams_sql.STREAMED_VALUES,
    streams.stream_statement_ratios: streams_sql.STREAMED_RATIOS,
    streams.stream_artifact_readiness: streams_sql.ARTIFACT_READINESS,
}

# Columns the reference SQL cannot reproduce; the job and text tests cover them.
IGNORED_COLUMNS = (
    "created_at",
    "assessment",
    "analysis",
    "request_text",
    "metric_line",
)

EMPTY_RESULT_ROWS = {"job_backlog_summary": 4, "approx_monthly_coverage": 1}


@pytest.fixture(scope="module")
def folders(data_dir, odd_folder, tmp_path_factory):
    table_names = (*INPUTS, *WAREHOUSE_TABLES, "ticker_cache", "bucket_objects")
    empty_folder = land_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in table_names}
    )
    return {
        "given": str(data_dir / "sf0.01"),
        "odd": str(odd_folder),
        "empty": str(empty_folder),
    }


@pytest.fixture(scope="module")
def results(request, spark, shuffling, folders):
    """Yield result futures for the selected test cases. Small queries are latency-bound, so they run concurrently."""

    def run_query(query, lake: str):
        return query(shuffling if lake == "odd" else spark, folders[lake]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["query"], case["lake"]): pool.submit(
            run_query, case["query"], case["lake"]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("lake", ["given", "odd"])
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(results, folders, query, lake):
    expected = run_sql(REFERENCE_SQL[query], folders[lake])
    assert expected.num_rows > 0
    ignored_columns = tuple(
        name for name in IGNORED_COLUMNS if name not in expected.column_names
    )
    assert_same_rows(results[query, lake].result(), expected, ignoring=ignored_columns)


@pytest.mark.parametrize("lake", ["empty"])
@pytest.mark.parametrize("query", queries.get_query_registry().values())
def test_query_runs_on_empty_tables(results, query, lake):
    assert results[query, lake].result().num_rows == EMPTY_RESULT_ROWS.get(
        query.__name__, 0
    )
