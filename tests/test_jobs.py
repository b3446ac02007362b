"""Tests for job outputs and summaries, idempotent reruns, and crash recovery without duplicates or data loss.

The filings, news and error messages are synthetic, and the malformed files are corrupted on purpose.
"""

import csv
import io
import json
import re
import zlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from filinglake import Lake, Layout
from filinglake.jobs import filings, pdfs, prices, publish, ratios, statements, texts
from filinglake.jobs.daily import daily_run
from filinglake.jobs.run import JobRun
from filinglake.jobs.schedule import run_due_polls
from filinglake.plans import assessments
from filinglake.plans.news import NO_NEWS_MESSAGE
from filinglake.schemas import URI_COLUMNS
from filinglake.sources.bucket import Bucket
from filinglake.sources.table import SchemaMismatchError
from tests import build
from tests.build import (
    announcement,
    article,
    bar,
    day,
    document,
    read_folder_contents,
    filing,
    instant,
    land_tables,
    pdf,
    price,
    write_files,
    make_object_row,
    make_ratio_row,
)
from tests.compare import assert_same_rows, to_records, values


class SimulatedCrash(Exception):
    """Simulates the process being killed."""


def stop(*args, **details):
    raise SimulatedCrash


def get_summary_counts(result) -> tuple[int, ...]:
    return tuple(
        result.summary[name] for name in ("total", "processed", "skipped", "failed")
    )


def read_json_lines(folder: str) -> list[dict]:
    return [
        json.loads(line)
        for part in Path(folder).glob("part-*")
        for line in part.read_text().splitlines()
    ]


def test_fetch_deduplicates_appends_and_exports_new_filings(spark, tmp_path):
    feed = [
        announcement(1, "aa", "0-1"),
        announcement(2, "AA", "01", company_name="Later"),
        announcement(3, "AA", "02", filing_url=""),
        announcement(4, "BB", "03"),
        announcement(5, "AA", "04", filed_at="2024-04-01"),
    ]
    lake = Lake(
        spark,
        land_tables(
            tmp_path,
            filing_feed=feed,
            ticker_sic_map=[{"entry_id": 0, "ticker": "AA", "sic": "2834"}],
        ),
    )
    summary = filings.fetch_filings(lake, watchlist=" aa, ").summary
    assert (summary["processed"], summary["set_aside"]) == (1, 1)
    assert read_json_lines(summary["handover"]) == [
        {"ticker": "AA", "accession_number": "01", "filing_url": "link/01"}
    ]
    stored = values(
        lake.read("filing_metadata"), "industry", "company_name", *URI_COLUMNS
    )
    assert stored == [("Manufacturing", None, None, None, None)]

    assert values(filings.fetch_filings(lake).rows, "accession_number") == ["03"]
    assert values(lake.read("ticker_cache"), "ticker", "sic") == [
        ("AA", "2834"),
        ("BB", None),
    ]
    assert values(lake.read("feed_quarantine"), "feed_id", "reasons") == [
        (3, ["filing_url"])
    ]
    assert [filings.catch_up_filings(lake).summary["processed"] for _ in range(2)] == [
        1,
        0,
    ]
    assert values(lake.read("filing_metadata"), "accession_number") == [
        "01",
        "03",
        "04",
    ]


def test_fetch_exports_appended_filings_exactly_once_after_crash(
    spark, tmp_path, monkeypatch
):
    lake = Lake(spark, land_tables(tmp_path, filing_feed=[announcement(1, "AA", "1")]))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(JobRun, "export", stop)
        filings.fetch_filings(lake)
    exports = [
        read_json_lines(filings.fetch_filings(lake).summary["handover"])
        for _ in range(2)
    ]
    assert exports == [
        [{"ticker": "AA", "accession_number": "1", "filing_url": "link/1"}],
        [],
    ]


def test_download_writes_complete_pdfs_and_skips_existing_files(spark, tmp_path):
    metadata = [
        filing("AA", accession, filed=f"2024-05-0{accession}") for accession in "12345"
    ]
    documents = [
        document("1"),
        document("2"),
        document("3") | {"pdf_status": 404},
        document("4") | {"pdf_body": b"x" * 100},
    ]
    land_tables(
        tmp_path, filing_metadata=metadata, filing_documents=[*documents, document("5")]
    )
    write_files(tmp_path, {"bucket/pdfs/AA_2.pdf": ""})
    lake = Lake(spark, tmp_path, layout=Layout(pdf="pdfs"))
    assert get_summary_counts(pdfs.download_pdfs(lake, forms="10-Q", limit=1)) == (
        1,
        1,
        0,
        0,
    )
    result = pdfs.download_pdfs(lake)
    assert get_summary_counts(result) == (5, 1, 2, 2)
    assert result.summary["status"] == "completed_with_errors"
    body = documents[0]["pdf_body"]
    assert read_folder_contents(tmp_path / "bucket") == {
        "pdfs/AA_1.pdf": body,
        "pdfs/AA_2.pdf": b"",
        "pdfs/AA_5.pdf": body,
    }


def test_extraction_writes_three_statements_and_their_uris(spark, tmp_path):
    xbrl = {
        "CoverPage": {
            "DocumentPeriodEndDate": "2024-03-31",
            "EntityCommonStockSharesOutstanding": {"value": "50"},
        },
        "BalanceSheets": {
            tag: {"value": i}
            for i, tag in enumerate(
                ["WriteOffs", "Write-Offs", "Gain (Loss)", "Ticker", "準備金"]
            )
        },
        "StatementsOfIncome": {"NetIncomeLoss": [{"value": "n/a"}]},
    }
    documents = [
        document("1") | {"xbrl_json": json.dumps(xbrl)},
        document("2"),
        document("3") | {"xbrl_json": "{"},
    ]
    metadata = [
        filing("A,A", "1"),
        filing("A,A", "-1"),
        filing("É", "2"),
        filing("B", "3"),
        filing("B", "4"),
    ]
    lake = Lake(
        spark,
        land_tables(tmp_path, filing_metadata=metadata, filing_documents=documents),
    )
    assert get_summary_counts(statements.extract_statements(lake)) == (4, 1, 0, 3)

    files = {
        path: list(csv.DictReader(io.StringIO(text.decode())))
        for path, text in read_folder_contents(tmp_path / "bucket").items()
    }
    identifiers = {
        "ticker": "A,A",
        "accession_number": "1",
        "period_end_date": "2024-03-31 00:00:00+00:00",
        "filing_date": "2024-05-01 00:00:00+00:00",
        "shares_outstanding": "",
    }
    expected = {
        "income-statement/A,A_1.csv": [identifiers | {"netincomeloss": ""}],
        "balance-sheet/A,A_1.csv": [
            identifiers
            | {"writeoffs": "1", "gain_loss": "2", "shares_outstanding": "50"}
        ],
        "cash-flow/A,A_1.csv": [identifiers],
    }
    assert files == expected
    uris = tuple(f"store://filings/{path}" for path in expected)
    assert (
        values(lake.read("filing_metadata"), *URI_COLUMNS)
        == [uris] * 2 + [(None, None, None)] * 3
    )
    assert get_summary_counts(statements.extract_statements(lake)) == (4, 0, 1, 3)


def test_extraction_recovers_from_crash_between_file_writes(
    spark, tmp_path, monkeypatch
):
    lake = Lake(
        spark,
        land_tables(
            tmp_path,
            filing_metadata=[filing("AA", "1"), filing("JOINT", "1")],
            filing_documents=[document("1")],
        ),
    )
    original_put = Bucket.put

    def put_one_then_crash(bucket, rows, replace):
        original_put(bucket, rows.filter("object_path = 'cash-flow/AA_1.csv'"), replace)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Bucket, "put", put_one_then_crash)
        statements.extract_statements(lake)
    assert len(read_folder_contents(tmp_path / "bucket")) == 1
    statements.extract_statements(lake)
    assert (
        len(read_folder_contents(tmp_path / "bucket"))
        == lake.read("extracted_statements").count()
        == 6
    )
    assert lake.read("filing_metadata").dropna(subset=URI_COLUMNS).count() == 2


def test_resume_rebuilds_only_missing_or_unreadable_statements(spark, tmp_path):
    objects = {
        "balance-sheet/AA_1.csv": "liabilities\n7",
        "cash-flow/AA_1.csv": "cut,off\n",
        "cash-flow/AA_2.csv": "a\n1",
    }
    land_tables(
        tmp_path,
        filing_metadata=[filing("AA", "1"), filing("AA", "2")],
        filing_documents=[document("1")],
        bucket_objects=[make_object_row(*item) for item in objects.items()],
    )
    lake = Lake(spark, tmp_path)
    summary = statements.resume_extractions(lake).summary
    assert (summary["processed"], summary["failed"]) == (1, 1)
    assert sorted(read_folder_contents(tmp_path / "bucket")) == [
        "cash-flow/AA_1.csv",
        "income-statement/AA_1.csv",
    ]
    assert values(lake.read("incomplete_extractions"), "accession_number") == ["2"]
    assert values(
        lake.read("filing_metadata").dropna(subset=URI_COLUMNS), "accession_number"
    ) == ["1"]
    assert statements.resume_extractions(lake).rows.isEmpty()


def test_imports_quarantine_malformed_records(spark, tmp_path):
    xbrl_by_link = {"2": '{"cut', "3": "{}", "4": None}
    land_tables(
        tmp_path,
        filing_documents=[
            document("1"),
            *(
                document(link) | {"xbrl_json": text}
                for link, text in xbrl_by_link.items()
            ),
        ],
        price_bars=[bar(1, "AA", "2024-05-01", "1"), bar(2, "AA", "NaT", "1")],
    )
    write_files(
        tmp_path / "bucket",
        {
            "cash-flow/AA_1.csv": "a,b\n1,x",
            "cash-flow/AA_2.csv": "",
            "cash-flow/AA_3.csv": "a,a\n1,2",
        },
    )
    lake = Lake(spark, tmp_path)
    assert values(
        statements.import_statement_files(lake).rows, "column_name", "amount"
    ) == [("a", 1.0), ("b", None)]
    assert values(
        lake.read("unreadable_statements"), "accession_number", "problem"
    ) == [
        ("2", "no_data_row"),
        ("3", "repeated_column"),
    ]
    assert statements.import_facts(lake).summary["rows_written"] == 5
    assert values(lake.read("broken_documents"), "xbrl_json") == ['{"cut']
    assert values(prices.import_bars(lake).rows, "bar_id") == [1]
    assert values(lake.read("bar_quarantine"), "bar_time") == ["NaT"]


def test_price_load_creates_table_then_appends_after_watermark(spark, tmp_path):
    bars = [
        bar(1, "AA", "2014-01-01", "1"),
        bar(2, "AA", "2024-05-01", "2"),
        bar(3, "AA", "2024-05-02", "3"),
    ]
    lake = Lake(
        spark,
        land_tables(
            tmp_path,
            filing_metadata=[filing("AA", "1")],
            price_bars=[*bars, bar(4, "BB", "2024-05-01", "4")],
        ),
    )
    summaries = [
        prices.load_prices(lake, day(today)).summary
        for today in ("2024-05-01", "2024-05-01", "2024-05-02")
    ]
    assert [
        (summary["tickers_processed"], summary["rows_written"]) for summary in summaries
    ] == [(1, 1), (0, 0), (1, 1)]
    assert values(lake.read("price_data"), "adj_close", "volume") == [
        (2.0, None),
        (3.0, None),
    ]


def test_incremental_price_load_does_not_scan_history(spark, tmp_path):
    history = [price("AA", "2024-05-01", 1.0)]
    lake = Lake(
        spark,
        land_tables(
            tmp_path,
            filing_metadata=[filing("AA", "1")],
            price_data=history,
            price_bars=[],
        ),
    )
    prices.load_prices(lake, day("2024-05-01"))
    write_files(tmp_path, {"price_data.parquet/part-000.parquet": "no longer readable"})
    for today in ("2024-05-02", "2024-05-03"):
        land_tables(
            tmp_path,
            price_bars=[bar(1, "AA", "2024-05-01", "9"), bar(2, "AA", today, "2")],
        )
        assert values(prices.load_prices(lake, day(today)).rows, "price_time") == [
            instant(today)
        ]


def test_watermarks_refresh_after_price_table_is_replaced(spark, tmp_path):
    lake = Lake(
        spark,
        land_tables(
            tmp_path,
            price_data=[price("AA", "2024-05-01", 1.0), price("AA", "2024-05-09", 1.0)],
        ),
    )
    assert values(prices.refresh_watermarks(lake), "last_price_date") == [
        day("2024-05-09")
    ]
    lake.table("price_data").replace(
        lake.read("price_data").orderBy("price_time").limit(1)
    )
    assert values(prices.refresh_watermarks(lake), "last_price_date") == [
        day("2024-05-01")
    ]


def test_price_merge_upserts_one_row_per_key_and_preserves_other_rows(spark, tmp_path):
    untouched = [price("AA", "2024-05-02", 2.0)] * 2 + [{"adj_close": 9.0}]
    bars = [bar(1, "AA", "2024-05-01", "1.5"), bar(2, "AA", "2024-04-01", "4")]
    lake = Lake(
        spark,
        land_tables(
            tmp_path,
            price_data=[price("AA", "2024-05-01", 1.0)] * 2 + untouched,
            price_bars=bars,
        ),
    )
    assert [
        prices.merge_price_corrections(lake).summary["rows_written"] for _ in range(2)
    ] == [2, 0]
    expected = [
        price("AA", "2024-05-01", 1.5),
        price("AA", "2024-04-01", 4.0),
        *untouched,
    ]
    assert_same_rows(lake.read("price_data"), build.table("price_data", expected))


def test_ratios_are_appended_once_and_later_backfilled(spark, tmp_path):
    metadata = [
        filing("AA", "1"),
        filing("BB", "2"),
        filing("CC", "3", filed=None),
        filing("DD", "4"),
    ]
    land_tables(
        tmp_path,
        filing_metadata=metadata,
        financial_ratios=[make_ratio_row("DD", "-4", roe=9.0)],
    )
    write_files(
        tmp_path / "bucket",
        {"balance-sheet/AA_1.csv": "liabilities,stockholdersequity\n6,4"},
    )
    lake = Lake(spark, tmp_path)
    assert get_summary_counts(ratios.calculate_ratios(lake)) == (4, 1, 1, 1)
    assert get_summary_counts(ratios.calculate_ratios(lake)) == (4, 0, 2, 1)

    write_files(
        tmp_path / "bucket",
        {"cash-flow/DD_4.csv": "netincomeloss,stockholdersequity,liabilities\n1,2,1"},
    )
    assert [ratios.backfill_ratios(lake).summary["processed"] for _ in range(2)] == [
        1,
        0,
    ]
    table = lake.table("financial_ratios")
    backfilled = [("AA", 1.5, None), ("DD", 0.5, 9.0)]
    assert values(table.read(), "ticker", "debt_to_equity", "roe") == backfilled

    ratios.recompute_ratios(lake, publish=True)
    assert values(table.read(), "ticker", "roe") == [("AA", None), ("DD", 0.5)]
    assert (
        values(table.read(before=table.version), "ticker", "debt_to_equity", "roe")
        == backfilled
    )


def test_assessments_use_custom_model_and_retry_failures(spark, tmp_path):
    news = [
        article(1, " aa", "2024-04-24T00:00:00", "Inside"),
        article(2, "AA", "2024-04-23T23:59:59", "Outside"),
        article(3, "BB", "2024-05-01T23:59:59", "Upsetting"),
    ]
    metadata = [
        filing("AA", "1"),
        filing("BB", "2"),
        filing("CC", "3"),
        filing("DD", "4", filed=None),
        filing("EE", "5"),
    ]
    write_files(tmp_path, {"bucket/headline-analysis/EE_5.txt": "Error: quota"})
    lake = Lake(
        spark, land_tables(tmp_path, filing_metadata=metadata, news_articles=news)
    )

    def echo_prompt(prompt):
        if "Upsetting" in prompt:
            raise RuntimeError("refused")
        return f"é {prompt}"

    assert get_summary_counts(
        texts.assess_headlines(lake, lookback_days=7, model=echo_prompt)
    ) == (5, 2, 1, 2)
    written = {
        name: text.decode()
        for name, text in read_folder_contents(
            tmp_path / "bucket/headline-analysis"
        ).items()
    }
    assert sorted(written) == ["AA_1.txt", "CC_3.txt", "EE_5.txt"]
    assert "2024-04-24 to 2024-05-01\né " in written["AA_1.txt"]
    assert "Inside" in written["AA_1.txt"] and "Outside" not in written["AA_1.txt"]
    assert NO_NEWS_MESSAGE in written["CC_3.txt"]
    failures = values(
        lake.read("headline_assessment_outcomes").dropna(),
        "ticker",
        "status",
        "problem",
    )
    assert failures == [("BB", "failed_model", "RuntimeError('refused')")]

    assert get_summary_counts(texts.assess_headlines(lake)) == (5, 1, 3, 1)
    assert get_summary_counts(texts.retry_assessments(lake)) == (1, 1, 0, 0)
    assert (
        NO_NEWS_MESSAGE in (tmp_path / "bucket/headline-analysis/EE_5.txt").read_text()
    )
    assert [path.read_text() for path in tmp_path.rglob(".replaced-*")] == [
        "Error: quota"
    ]
    assert lake.bucket.listing().count() == 4


def test_large_news_window_is_chunked_into_bounded_requests_without_data_loss(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(assessments, "REQUEST_CHARS", 400)
    news = [
        article(i, "AA", f"2024-04-2{i % 3}", f"H{i}", story=f"Some words.\nS{i}")
        for i in range(500)
    ]
    news.append(
        article(
            500,
            "AA",
            "2024-04-01",
            "H500",
            story=" ".join(f"S{i}" for i in range(500, 1500)),
        )
    )
    lake = Lake(
        spark,
        land_tables(
            tmp_path,
            filing_metadata=[filing("AA", "1"), filing("A//B", "2")],
            news_articles=news,
        ),
    )

    def echo_markers(prompt):
        assert "Merge" in prompt or len(prompt) < 1300
        return " ".join(sorted(set(re.findall(r"\b[HS]\d+", prompt))))

    without_news, with_news = (
        texts.assess_headlines(lake, model=echo_markers)
        .rows.orderBy("ticker")
        .collect()
    )
    assert with_news.article_count == 501 and NO_NEWS_MESSAGE in without_news.assessment
    expected_markers = {f"H{i}" for i in range(501)} | {f"S{i}" for i in range(1500)}
    assert set(with_news.assessment.splitlines()[1].split()) == expected_markers


def test_analysis_uses_full_text_and_isolates_model_failures_per_file(spark, tmp_path):
    long_pdf = pdf(*["Filler."] * 20_000, "Last line.")
    files = {
        "AA_1.pdf": long_pdf,
        "tmp/aa_1.PDF": long_pdf,
        "BB_2.pdf": pdf("Upsetting."),
        "CC_3.pdf": long_pdf[:-9],
        "DD_4.pdf": "",
        "_5.pdf": long_pdf,
    }
    write_files(tmp_path / "bucket/in", files)
    lake = Lake(spark, tmp_path, layout=Layout(pdf="in/", analysis="out"))

    def echo_last_line(prompt):
        if "Upsetting" in prompt:
            raise RuntimeError("refused")
        return prompt.splitlines()[-1]

    result = texts.analyse_filings(lake, echo_last_line)
    expected_statuses = [
        "success",
        "skipped_existing",
        "error_generate",
        "error_generate_bad_pdf",
        "error_worker",
        "skipped_parse",
    ]
    assert values(result.rows, "object_path", "status") == sorted(
        (f"in/{name}", status) for name, status in zip(files, expected_statuses)
    )
    assert get_summary_counts(result) == (6, 1, 2, 3)
    assert {
        name: text.splitlines()[7:]
        for name, text in read_folder_contents(tmp_path / "bucket/out").items()
    } == {"AA_1.txt": [b"Last line."]}
    assert get_summary_counts(texts.analyse_filings(lake)) == (6, 1, 3, 2)


def test_analysis_of_unsupported_pdfs_requires_custom_reader(spark, tmp_path):
    files = {
        "AA_1.pdf": pdf() + b"/Filter " + zlib.compress(b"The board warns of delays."),
        "BB_2.pdf": pdf().replace(b"BT", b"BT [(Ker) 5 (ned)] TJ"),
        "CC_3.pdf": pdf(),
        "DD_4.pdf": pdf("Our /Filter unit [sic] TJ is quoted."),
        "EE_5.pdf": pdf() + b"/Filter " + zlib.compress(b""),
    }
    lake = Lake(
        spark,
        write_files(
            tmp_path,
            {f"bucket/sec-pdf/{name}": content for name, content in files.items()},
        ),
    )

    def decompress_text(content):
        return zlib.decompress(content.partition(b"/Filter ")[2]).decode()

    failed_df = texts.analyse_filings(lake).rows.filter(
        "status = 'error_generate_bad_pdf'"
    )
    assert values(failed_df, "ticker") == ["AA", "BB", "CC", "EE"]
    assert values(failed_df.filter("problem LIKE '%PDF reader'"), "ticker") == [
        "AA",
        "BB",
        "EE",
    ]
    assert sorted(read_folder_contents(tmp_path / "bucket/sec-analysis")) == [
        "DD_4.txt"
    ]
    outcomes_df = texts.analyse_filings(lake, pdf_reader=decompress_text).rows.filter(
        "status != 'skipped_existing'"
    )
    assert dict(values(outcomes_df, "ticker", "status")) == {
        "AA": "success",
        "BB": "error_generate",
        "CC": "error_generate",
        "EE": "error_generate_bad_pdf",
    }
    assert "Sentiment: Neg" in (tmp_path / "bucket/sec-analysis/AA_1.txt").read_text()


@pytest.mark.parametrize(
    ("job", "changed"),
    [
        (filings.reclassify_sectors, ("sector", "industry")),
        (statements.update_statement_uris, URI_COLUMNS),
    ],
)
def test_updates_change_only_target_columns_and_are_idempotent(
    spark, odd_folder, job, changed
):
    lake = Lake.trial(spark, odd_folder)
    before = to_records(lake.read("filing_metadata"))
    assert not job(lake).rows.isEmpty()
    assert_same_rows(lake.read("filing_metadata"), before, ignoring=changed)
    assert job(lake).rows.isEmpty()


def test_ticker_cache_refresh_is_idempotent(spark, odd_folder):
    lake = Lake.trial(spark, odd_folder)
    first_run_rows = to_records(filings.refresh_ticker_cache(lake).rows)
    filings.refresh_ticker_cache(lake)
    assert_same_rows(lake.read("ticker_cache"), first_run_rows, ignoring=("origin",))


def test_compaction_accounts_for_every_row_and_is_idempotent(spark, odd_folder):
    lake = Lake.trial(spark, odd_folder)
    input_count = lake.read("filing_metadata").count()
    first_run_rows = to_records(filings.compact_filings(lake).rows)
    filings.compact_filings(lake)
    assert (
        sum(row["row_count"] for row in first_run_rows)
        + lake.read("filing_quarantine").count()
        == input_count
    )
    assert_same_rows(
        lake.read("filing_metadata"),
        first_run_rows,
        ignoring=("row_count", "has_conflict"),
    )


def test_union_of_accepted_and_rejected_records_equals_feed(spark, odd_folder):
    lake = Lake.trial(spark, odd_folder)
    filings.split_feed(lake)
    assert_same_rows(
        lake.read("feed_accepted").unionByName(
            lake.read("feed_rejected").drop("reasons")
        ),
        lake.read("filing_feed"),
    )


def test_backlog_is_written_as_one_json_object_per_job(spark, odd_folder, tmp_path):
    result = publish.report_backlog(Lake(spark, odd_folder, output=tmp_path))
    assert_same_rows(read_json_lines(result.summary["report"]), result.rows)


@pytest.mark.parametrize(
    ("pack", "stops"),
    [(True, []), (False, ["fetch_filings", "price_loader", "ratio_calculator"])],
)
def test_daily_run_completes_end_to_end_with_or_without_crashes(
    spark, tmp_path, monkeypatch, pack, stops
):
    land_tables(
        tmp_path,
        filing_feed=[
            announcement(1, "AA", "1", period_of_report="2023-12-31"),
            announcement(2, "AA", "2"),
        ],
        filing_documents=[
            document("1", revenue=800, period="2023-12-31"),
            document("2", revenue=1000),
        ],
        price_bars=[bar(1, "AA", "2024-03-12", "8"), bar(2, "AA", "2024-04-04", "10")],
        news_articles=[article(1, "AA", "2024-04-20", "Acme wins orders")],
    )
    lake = Lake(spark, tmp_path, pack=pack)
    original_finish = JobRun.finish
    jobs_to_crash = list(stops)

    def crash_before_summary(run, *args, **details):
        if run.job_name in jobs_to_crash:
            jobs_to_crash.remove(run.job_name)
            raise SimulatedCrash
        return original_finish(run, *args, **details)

    monkeypatch.setattr(JobRun, "finish", crash_before_summary)
    for _ in stops:
        with pytest.raises(SimulatedCrash):
            daily_run(lake, day("2024-05-01"))
    result = daily_run(lake, day("2024-05-01"))

    computed = values(
        result.rows,
        "accession_number",
        "debt_to_equity",
        "eps",
        "revenue_growth",
        "price_trend_ratio",
    )
    assert computed == [("1", 1.5, 2.0, None, 1.25), ("2", 1.5, 2.0, 0.25, 1.25)]
    assert [
        lake.read(name).count()
        for name in ("filing_metadata", "price_data", "financial_ratios")
    ] == [2, 2, 2]
    assert lake.bucket.listing().count() == 12
    assert [summary["status"] for summary in result.summary["jobs"]] == [
        "completed"
    ] * 7
    snapshot = read_folder_contents(tmp_path)
    assert_same_rows(
        daily_run(lake, day("2024-05-01"), run_id=result.summary["run_id"]).rows,
        result.rows,
    )
    assert read_folder_contents(tmp_path) == snapshot


def test_daily_run_is_incremental_and_matches_across_file_and_packed_storage(
    spark, tmp_path
):
    def run_twice(folder, pack):
        lake = Lake(
            spark, land_tables(folder, news_articles=[], price_bars=[]), pack=pack
        )
        appended = []
        for i, period in enumerate(["2023-12-31", "2024-03-31"], start=1):
            feed = [announcement(i, "AA", str(i), period_of_report=period)]
            land_tables(
                folder,
                filing_feed=feed,
                filing_documents=[document(str(i), 100 * i, period)],
            )
            appended.append(
                values(
                    daily_run(lake, day("2024-05-01")).rows,
                    "accession_number",
                    "revenue_growth",
                )
            )
        assert appended == [[("1", None)], [("2", 1.0)]]
        return values(lake.bucket.objects(), "object_path", "size_bytes", "payload")

    with ThreadPoolExecutor(2) as pool:
        file_objects, packed_objects = pool.map(
            run_twice, [tmp_path / "files", tmp_path / "rows"], [False, True]
        )
    assert len(file_objects) == 12 and file_objects == packed_objects


def test_scheduled_runs_write_same_output_when_on_time_overdue_or_interrupted(
    spark, tmp_path, monkeypatch
):
    noon = instant("2024-05-01T16:00:00")
    evening = instant("2024-05-01T21:00:00")
    polls = [
        [announcement(1, "AA", "1", fetched_at=noon)],
        [announcement(i, "AA", str(i - 1), fetched_at=evening) for i in (2, 3, 4)],
    ]
    # The PDF with a lowercase name allows the third filing to be analysed before it appears in the feed.
    seed_tables = {
        "filing_metadata": [filing("AA", "0", form_type="8-K")],
        "filing_documents": [document(accession) for accession in "0123"],
        "bucket_objects": [make_object_row("sec-pdf/aa_3.pdf", pdf("Early."))],
        "news_articles": [],
    }
    on_time_lake = Lake(spark, land_tables(tmp_path / "punctual", **seed_tables))
    for poll in polls:
        run_due_polls(Lake(spark, land_tables(tmp_path / "punctual", filing_feed=poll)))
    stored = values(on_time_lake.read("scheduled_objects"), "object_path", "run_at")
    assert len(stored) == 20
    assert all(
        (run_at == noon) == (path[-5] in "01" or path == "sec-analysis/AA_3.txt")
        for path, run_at in stored
    )

    overdue_lake = Lake(
        spark,
        land_tables(
            tmp_path / "overdue", **seed_tables, filing_feed=polls[0] + polls[1]
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(JobRun, "record", stop)
        run_due_polls(overdue_lake)
    assert_same_rows(
        run_due_polls(overdue_lake).rows, on_time_lake.read("scheduled_objects")
    )
    assert run_due_polls(overdue_lake).rows.isEmpty()
    assert values(overdue_lake.read("finished_polls"), "run_at") == [noon, evening]


def test_daily_run_validates_inputs_before_writing(spark, tmp_path):
    land_tables(
        tmp_path,
        filing_feed=[announcement(1, "AA", "1")],
        filing_documents=[],
        price_bars=[],
    )
    with pytest.raises(FileNotFoundError, match="news_articles"):
        daily_run(Lake(spark, tmp_path))
    assert not (tmp_path / "tables").exists()
    without_roe = build.table("financial_ratios", []).drop_columns("roe")
    lake = Lake(
        spark, land_tables(tmp_path, news_articles=[], financial_ratios=without_roe)
    )
    snapshot = read_folder_contents(tmp_path)
    with pytest.raises(ValueError, match="limit"):
        daily_run(lake, limit=-1)
    for job in (daily_run, ratios.calculate_ratios):
        with pytest.raises(SchemaMismatchError, match="roe"):
            job(lake)
    assert read_folder_contents(tmp_path) == snapshot
