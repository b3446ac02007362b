"""Tests that bucket listings reflect the current state and run in bounded batches. All files are synthetic."""

import os
from bisect import bisect_right
from random import Random

import pytest
from pyspark.sql import functions as F

from filinglake import Lake
from filinglake.jobs import daily, ratios, texts
from filinglake.jobs.run import JobResult
from filinglake.sources import listing
from tests.build import (
    day,
    filing,
    instant,
    land_tables,
    pdf,
    write_files,
    make_object_row,
    make_ratio_row,
)
from tests.compare import values


def test_new_nested_pdf_is_analysed_on_next_run(spark, tmp_path):
    lake = Lake(
        spark, write_files(tmp_path, {"bucket/sec-pdf/2024/AA_1.pdf": pdf("First.")})
    )
    assert values(texts.analyse_filings(lake).rows, "status") == ["success"]
    write_files(tmp_path, {"bucket/sec-pdf/2024/BB_2.pdf": pdf("Second.")})
    outcomes_df = texts.analyse_filings(lake).rows
    assert values(outcomes_df, "ticker", "status") == [
        ("AA", "skipped_existing"),
        ("BB", "success"),
    ]


def test_overwriting_statement_in_place_marks_ratios_stale(spark, tmp_path):
    land_tables(
        tmp_path,
        filing_metadata=[filing("AA", "1")],
        financial_ratios=[make_ratio_row("AA", "1")],
        price_bars=[],
    )
    statement_path = (
        write_files(tmp_path, {"bucket/cash-flow/AA_1.csv": "a\n1"})
        / "bucket/cash-flow/AA_1.csv"
    )
    os.utime(statement_path, (0, instant("2024-05-01").timestamp()))
    lake = Lake(spark, tmp_path)
    assert ratios.list_stale_ratios(lake).summary["queued"] == 0
    statement_path.write_text("a\n2")
    assert values(
        ratios.list_stale_ratios(lake).rows, "ticker", "statements_changed"
    ) == [("AA", True)]


def test_file_deleted_after_listing_is_skipped(spark, tmp_path):
    bucket = Lake(
        spark, write_files(tmp_path, {"bucket/a/stays": "1", "bucket/a/b/goes": "2"})
    ).bucket
    snapshot = bucket.look()
    (tmp_path / "bucket/a/b/goes").unlink()
    assert snapshot.listing.count() == 2
    assert (
        values(snapshot.objects(), "object_path")
        == values(bucket.listing(), "object_path")
        == ["a/stays"]
    )


def test_file_metadata_reads_are_range_partitioned_by_name(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(listing, "NAMES_PER_TASK", 100)
    write_files(tmp_path, {f"flat/HOT_{i:04d}": "x" * (i % 7) for i in range(2000)})
    files_df = listing.list_files(spark, [str(tmp_path)], [(0, "flat/")])
    assert values(files_df, "object_path", "size_bytes") == [
        (f"flat/HOT_{i:04d}", i % 7) for i in range(2000)
    ]
    partition_stats_df = files_df.groupBy(F.spark_partition_id()).agg(
        F.min("object_path"), F.max("object_path"), F.count("*")
    )
    boundaries = [
        name for _, *names, _ in sorted(partition_stats_df.collect()) for name in names
    ]
    assert (
        boundaries == sorted(boundaries)
        and max(row[-1] for row in partition_stats_df.collect()) < 200
    )


def test_store_with_start_after_support_is_listed_one_page_per_request(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(listing, "NAMES_PER_TASK", 50)
    rng = Random(0)
    modified_at = instant("2024-05-01")
    tickers = ["HOT"] * 3 + ["AA", "A", "É.B", "2024/ZZ", "_"]
    expected_names = {
        f"sec-pdf/{rng.choice(tickers)}_{rng.randrange(10**6):012d}.pdf"
        for _ in range(3000)
    }
    expected_names.add("sec-pdf/H")
    names = sorted(
        [
            *expected_names,
            "sec-pdf/2024/",
            "sec-pdf/.partial-1",
            "sec-pdf.bak",
            "sec-pdg/other",
            "a",
        ]
    )

    def list_objects(root, after):
        for i, name in enumerate(names[bisect_right(names, after) :]):
            assert i < 50
            yield name, len(name), modified_at

    (tmp_path / "bucket/sec-pdf").mkdir(parents=True)
    listing_df = Lake(spark, tmp_path, lister=list_objects).bucket.listing("pdf")
    assert sorted(values(listing_df, *listing_df.columns)) == [
        (name, len(name), modified_at) for name in sorted(expected_names)
    ]


def test_packed_bucket_overwrites_both_rows_and_files(spark, tmp_path):
    land_tables(
        write_files(tmp_path, {"bucket/a/file": "0"}),
        bucket_objects=[make_object_row("a/row", "0")],
    )
    bucket = Lake(spark, tmp_path, pack=True).bucket
    for content in (b"1", b"2"):
        objects = [("a/file", content), ("a/row", content)]
        bucket.put(
            spark.createDataFrame(objects, "object_path string, payload binary"),
            replace=True,
        )
        assert values(bucket.objects(), "object_path", "payload") == objects


def test_daily_run_resumes_only_interrupted_run_with_same_settings(
    spark, tmp_path, monkeypatch
):
    lake = Lake(
        spark,
        land_tables(
            tmp_path,
            filing_feed=[],
            filing_documents=[],
            price_bars=[],
            news_articles=[],
        ),
    )
    run_ids = []
    should_interrupt = [True, True, False, False]

    def stub_job(lake, run_id, **settings):
        return JobResult(None, {"failed": 0})

    def stub_last_job(lake, run_id, **settings):
        run_ids.append(run_id)
        if should_interrupt[len(run_ids) - 1]:
            raise InterruptedError
        return stub_job(lake, run_id)

    for name in (
        "filings.fetch_filings",
        "pdfs.download_pdfs",
        "statements.extract_statements",
        "prices.load_prices",
    ):
        monkeypatch.setattr(f"filinglake.jobs.{name}", stub_job)
    monkeypatch.setattr(texts, "assess_headlines", stub_job)
    monkeypatch.setattr(texts, "analyse_filings", stub_job)
    monkeypatch.setattr(ratios, "calculate_ratios", stub_last_job)
    for limit in (10, 0):
        with pytest.raises(InterruptedError):
            daily.daily_run(lake, day("2024-05-01"), limit=limit)
    for _ in range(2):
        daily.daily_run(lake, day("2024-05-01"))
    limited_id, interrupted_id, resumed_id, next_id = run_ids
    assert interrupted_id == resumed_id and len({limited_id, resumed_id, next_id}) == 3
