"""Tests that stream output is unaffected by micro-batch boundaries, restarts and replayed batches."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from filinglake import Lake
from filinglake.jobs.statements import extract_statements
from filinglake.queries import streams_sql
from filinglake.streaming import filings, prices, statements
from filinglake.streaming.runner import TriggerConfig
from tests.build import (
    announcement,
    bar,
    document,
    filing,
    instant,
    land_tables,
    price,
    write_files,
    corrupt_files,
)
from tests.compare import assert_same_rows, run_sql, values

# Stream -> (streaming sources, output table, reference SQL, last table written per batch if not the output table).
STREAMS = {
    filings.ingest_filings: (
        ["filing_feed"],
        "ingested_filings",
        streams_sql.INGESTED_FILINGS,
        "filing_metadata",
    ),
    filings.track_price_trends: (
        ["filing_feed"],
        "announced_price_trends",
        streams_sql.ANNOUNCED_PRICE_TRENDS,
        None,
    ),
    filings.track_news_counts: (
        ["filing_feed", "news_articles"],
        "announced_news_counts",
        streams_sql.ANNOUNCED_NEWS_COUNTS,
        None,
    ),
    prices.append_prices: (
        ["price_bars"],
        "appended_bars",
        streams_sql.APPENDED_BARS,
        "price_data",
    ),
    prices.track_latest_prices: (
        ["price_bars"],
        "latest_prices",
        streams_sql.LATEST_PRICES,
        None,
    ),
    statements.extract_documents: (
        ["filing_documents"],
        "streamed_statement_values",
        streams_sql.STREAMED_VALUES,
        None,
    ),
    statements.track_statement_ratios: (
        ["bucket_objects"],
        "statement_ratios",
        streams_sql.STREAMED_RATIOS,
        None,
    ),
    statements.track_readiness: (
        ["bucket_objects"],
        "artifact_readiness",
        streams_sql.ARTIFACT_READINESS,
        None,
    ),
}


def split_into_three_batches(folder: Path, table_name: str) -> list:
    """Split a table into three batches: by ascending `fetched_at` if it has that column, otherwise round-robin."""
    table = pq.read_table(folder / f"{table_name}.parquet")
    if "fetched_at" not in table.column_names:
        return [table.take(list(range(offset, len(table), 3))) for offset in range(3)]
    first_ts, second_ts = sorted(set(table["fetched_at"].to_pylist()))[:2]
    fetched_at = pc.field("fetched_at")
    return [
        table.filter(predicate)
        for predicate in (
            fetched_at == first_ts,
            fetched_at == second_ts,
            fetched_at > second_ts,
        )
    ]


def run_in_parts(spark, odd_folder: Path, folder: Path, stream) -> Lake:
    """Fail the first batch just after its last write, then restart the stream with the rest of the input."""
    streaming_sources, output_table, _, last_written_table = STREAMS[stream]
    static_sources = {
        path.stem: path
        for path in odd_folder.iterdir()
        if path.stem not in streaming_sources
    }
    batches = {
        name: split_into_three_batches(odd_folder, name) for name in streaming_sources
    }

    failing_lake = Lake(
        spark,
        land_tables(folder, **{name: batches[name][0] for name in streaming_sources}),
        locations=static_sources,
    )
    table = failing_lake.table(last_written_table or output_table)
    original_write = table._write

    def write_and_fail(*args):
        original_write(*args)
        raise RuntimeError("stopped on purpose")

    table._write = write_and_fail
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        stream(failing_lake).awaitTermination()

    for batch_index in (1, 2):
        land_tables(
            folder, **{name: batches[name][batch_index] for name in streaming_sources}
        )
    lake = Lake(spark, folder, locations=static_sources)
    query = stream(lake, TriggerConfig(files_per_batch=1))
    query.awaitTermination()
    assert [progress.batchId for progress in query.recentProgress] == [0, 1, 2]
    return lake


@pytest.fixture(scope="module")
def lakes(request, spark, odd_folder, tmp_path_factory):
    """Run the selected streams concurrently and yield a mapping from each stream to a future for its lake."""
    selected_streams = [
        item.callspec.params["stream"]
        for item in request.session.items
        if "lakes" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            stream: pool.submit(
                run_in_parts,
                spark,
                odd_folder,
                tmp_path_factory.mktemp("stream"),
                stream,
            )
            for stream in selected_streams
        }


@pytest.mark.parametrize("stream", STREAMS)
def test_restarted_stream_output_matches_reference_sql(lakes, odd_folder, stream):
    _, output_table, sql, warehouse_table = STREAMS[stream]
    lake = lakes[stream].result()
    expected = run_sql(sql, odd_folder)
    assert_same_rows(lake.read(output_table).select(expected.column_names), expected)
    if warehouse_table:
        table = lake.table(warehouse_table)
        assert table.read().count() - table.read(before=1).count() == expected.num_rows


def test_batch_summaries_count_rejected_records(spark, tmp_path):
    feed = [
        announcement(1, "AA", "1"),
        announcement(2, "AA", "2", filed_at="2024-04-01"),
        announcement(3, "", "3"),
    ]
    bars = [
        bar(1, "AA", "2024-05-01", "1"),
        bar(2, "AA", "2024-05-02", "1"),
        bar(3, "AA", "2030-01-01", "1"),
    ]
    lake = Lake(
        spark,
        land_tables(
            tmp_path,
            filing_feed=feed,
            price_bars=bars,
            price_data=[price("AA", "2024-05-01", 1.0)],
        ),
    )
    for query in [filings.ingest_filings(lake), prices.append_prices(lake)]:
        query.awaitTermination()
    summaries_df = spark.read.json(f"{tmp_path}/runs/*/*.json")
    assert values(
        summaries_df.select("records.*").dropna(), "timely", "late", "incomplete"
    ) == [(1, 1, 1)]
    assert values(
        summaries_df.select("bars.*").dropna(), "accepted", "late", "future"
    ) == [(1, 1, 1)]


def test_deduplication_keeps_first_record_and_skips_table_scan_for_duplicate_only_batch(
    spark, tmp_path
):
    later_fetch = {"fetched_at": instant("2024-05-01T21:00:00")}
    feed = [
        announcement(1, "LATER", "1", **later_fetch),
        announcement(3, "SECOND", "-1"),
        announcement(2, "FIRST", "1"),
    ]
    feed.append(announcement(4, "AA", "2"))
    lake = Lake(
        spark,
        land_tables(tmp_path, filing_metadata=[filing("AA", "2")], filing_feed=feed),
    )
    filings.ingest_filings(lake, memory="36500 days").awaitTermination()
    assert values(lake.read("filing_metadata"), "ticker") == ["AA", "FIRST"]

    corrupt_files(*tmp_path.glob("filing_metadata.parquet/*"))
    land_tables(
        tmp_path,
        filing_feed=[
            announcement(5, "AGAIN", "1", **later_fetch),
            announcement(6, "AA", "2", **later_fetch),
        ],
    )
    filings.ingest_filings(lake, memory="36500 days").awaitTermination()
    summaries_df = spark.read.json(f"{tmp_path}/runs/*/*.json")
    assert values(summaries_df, "records.timely", "first_seen", "processed") == [
        (2, 0, 0),
        (4, 2, 1),
    ]


def test_skips_duplicates_and_ingests_backfilled_filings_after_state_expiry(
    spark, tmp_path
):
    backfill_dates = {
        "fetched_at": instant("2020-01-01T12:00:00"),
        "filed_at": "2020-01-01",
    }
    polls = [[announcement(i, "AA", str(i))] for i in (1, 2, 3)]
    polls.append(
        [announcement(4, "AGAIN", "1"), announcement(5, "AA", "4", **backfill_dates)]
    )
    for poll in polls:
        lake = Lake(spark, land_tables(tmp_path, filing_feed=poll))
        query = filings.ingest_filings(lake, memory="1 millisecond")
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsRemoved > 0
    assert values(lake.read("filing_metadata"), "ticker", "accession_number") == [
        ("AA", accession) for accession in "1234"
    ]


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_append_prices_handles_single_fetch_split_across_batches(
    spark, tmp_path, files_per_batch
):
    land_tables(
        tmp_path,
        price_data=[price("AA", "2024-05-01", 1.0)],
        price_bars=[bar(1, "AA", "2024-05-03", "3")],
    )
    land_tables(
        tmp_path,
        price_bars=[bar(2, "AA", "2024-05-02", "2"), bar(3, "AA", "2024-05-01", "9")],
    )
    land_tables(
        tmp_path,
        price_bars=[
            bar(4, "AA", "2024-05-03", "4"),
            bar(5, "AA", "2024-05-02", "9", "2024-06-02"),
        ],
    )
    lake = Lake(spark, tmp_path)
    prices.append_prices(lake, TriggerConfig(files_per_batch)).awaitTermination()
    assert values(lake.read("price_data"), "adj_close") == [1.0, 2.0, 4.0]
    assert values(lake.read("appended_bars"), "bar_id") == [2, 4]


def test_bucket_streams_read_packed_objects(spark, tmp_path):
    lake = Lake(
        spark,
        land_tables(
            tmp_path,
            filing_metadata=[filing("AA", "1")],
            filing_documents=[document("1")],
        ),
        pack=True,
    )
    extract_statements(lake)
    for stream in (statements.track_statement_ratios, statements.track_readiness):
        stream(lake).awaitTermination()
    assert values(
        lake.read("statement_ratios"), "statement_count", "debt_to_equity"
    ) == [(3, 1.5)]
    assert values(lake.read("artifact_readiness"), "ticker") == ["AA"]


def test_bucket_stream_reads_plain_files(spark, tmp_path):
    lake = Lake(
        spark, write_files(tmp_path, {"bucket/cash-flow/AA_1.csv": "netincomeloss\n3"})
    )
    statements.track_statement_ratios(lake).awaitTermination()
    assert values(lake.read("statement_ratios"), "statement_count", "roe") == [
        (1, None)
    ]
    write_files(
        tmp_path,
        {"bucket/balance-sheet/AA_1.csv": "netincomeloss,stockholdersequity\n1,4"},
    )
    statements.track_statement_ratios(lake).awaitTermination()
    assert values(lake.read("statement_ratios"), "statement_count", "roe") == [
        (2, 0.75)
    ]
