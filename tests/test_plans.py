"""Test that query plans apply column pruning and push file-skipping filters down to the scans."""

import re

import pytest
from pyspark.sql import functions as F

from filinglake import Lake
from filinglake.jobs.prices import read_prices_for_probes
from filinglake.jobs.ratios import build_ratio_worklist
from filinglake.operators.joins import join_worklist
from filinglake.plans.prices import compute_daily_trend
from filinglake.plans.ratios import price_probes
from filinglake.queries import bucket, documents, prices, statements, texts
from tests import build
from tests.build import filing, land_tables, price, write_files, make_ratio_row
from tests.compare import values


def find_table_scans(df, table: str, capsys) -> list[str]:
    df.explain("formatted")
    return [
        node
        for node in capsys.readouterr().out.split("\n\n")
        if "ReadSchema" in node and f"{table}.parquet" in node
    ]


@pytest.mark.parametrize(
    ("query", "table", "unread"),
    [
        (bucket.filing_artifact_coverage, "bucket_objects", "payload"),
        (bucket.orphan_objects, "bucket_objects", "payload"),
        (documents.consolidate_facts, "filing_documents", "pdf_body"),
        (prices.price_trend_ratio, "price_data", "open_price"),
        (documents.approx_frequent_tags, "filing_documents", "pdf_body"),
        (prices.approx_monthly_coverage, "price_data", "open_price"),
        (prices.price_load_windows, "price_data", "adj_close"),
        (texts.news_top3, "news_articles", "story"),
        (texts.headline_request_render, "news_articles", "story"),
        (texts.news_window_counts, "news_articles", "headline"),
        (texts.news_window_counts, "filing_metadata", "company_name"),
    ],
)
def test_unused_wide_columns_are_pruned(
    spark, odd_folder, capsys, query, table, unread
):
    scans = find_table_scans(query(spark, odd_folder), table, capsys)
    assert scans and not any(unread in scan for scan in scans)


def test_prices_are_scanned_once_for_all_probes(spark, odd_folder, capsys):
    assert (
        len(
            find_table_scans(
                prices.forward_return_90d(spark, odd_folder), "price_data", capsys
            )
        )
        == 1
    )


def test_documents_are_scanned_once_when_flattened(spark, odd_folder, capsys):
    assert (
        len(
            find_table_scans(
                documents.xbrl_flatten_paths(spark, odd_folder),
                "filing_documents",
                capsys,
            )
        )
        == 1
    )


def test_path_prefix_filter_is_pushed_down_to_bucket_scan(spark, odd_folder, capsys):
    [scan] = find_table_scans(
        statements.statement_figures_wide(spark, odd_folder), "bucket_objects", capsys
    )
    assert "StringStartsWith(object_path,cash-flow/)" in scan


def test_dynamic_partition_pruning_skips_months_between_filings(
    spark, tmp_path, capsys
):
    pending_filings = [
        filing("AA", "1", "2023-01-31", "2023-03-15"),
        filing("AA", "2", "2024-03-31", "2024-05-01"),
    ]
    lake = Lake(spark, land_tables(tmp_path, filing_metadata=pending_filings))
    for year in (2023, 2024):
        history = build.table(
            "price_data",
            [price("AA", f"{year}-{month:02d}-28", 1.0) for month in range(1, 13)],
        )
        lake.table("price_data").append(spark.createDataFrame(history))
    assert lake.read("price_data").count() == 24

    required_partitions = [
        f"month={month}-01" for month in ("2023-01", "2023-02", "2024-03", "2024-04")
    ]
    pruned_files = (
        path
        for path in tmp_path.glob("tables/price_data/*/*/*.parquet")
        if path.parent.name not in required_partitions
    )
    write_files(tmp_path, {str(path): "no longer readable" for path in pruned_files})
    prices_df = read_prices_for_probes(
        lake, lake.read("filing_metadata").checkpoint(), price_probes()
    )
    prices_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: \[.*dynamicpruningexpression\(month",
        capsys.readouterr().out,
    )
    assert len(prices_df.collect()) == 4


def test_filings_join_ratios_without_shuffle(shuffling, tmp_path, capsys):
    filing_rows = [
        filing("AA", "0-1"),
        filing("AA", "01"),
        filing("BB", "2"),
        filing("CC", None),
        filing("DD", "4"),
    ]
    ratio_rows = [
        make_ratio_row("JOINT", "01"),
        make_ratio_row("CC", ""),
        make_ratio_row("DD", "-4"),
    ]
    folder = land_tables(
        tmp_path / "it's a lake [1]",
        filing_metadata=filing_rows[:3],
        financial_ratios=ratio_rows[:1],
    )
    for name, rows in (
        ("filing_metadata", filing_rows[3:]),
        ("financial_ratios", ratio_rows[1:]),
    ):
        table = Lake(shuffling, folder).table(name)
        table.create()
        for batch in (rows, []):
            table.append(shuffling.createDataFrame(build.table(name, batch)))
    worklist_df = build_ratio_worklist(Lake(shuffling, folder))
    worklist_df.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    expected = [
        ("AA", "skipped"),
        ("BB", None),
        ("CC", "failed_missing_data"),
        ("DD", "skipped"),
    ]
    assert (
        values(worklist_df, "ticker", "status") == expected
        and not shuffling.catalog.listTables()
    )


def test_worklist_date_range_is_pushed_down_to_unpartitioned_price_scan(
    spark, odd_folder, capsys
):
    lake = Lake(spark, odd_folder)
    [scan] = find_table_scans(
        read_prices_for_probes(lake, lake.read("filing_metadata"), price_probes()),
        "price_data",
        capsys,
    )
    assert "GreaterThanOrEqual(price_time" in scan and "LessThan(price_time" in scan


def test_small_worklist_joins_documents_without_shuffle(spark, odd_folder, capsys):
    lake = Lake(spark, odd_folder)
    worklist_df = (
        lake.read("filing_metadata").select("ticker", "filing_url").checkpoint()
    )
    join_worklist(
        worklist_df, lake.read("filing_documents"), ["filing_url"], ["ticker"]
    ).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_read_after_small_upsert_does_not_shuffle(spark, odd_folder, capsys):
    table = Lake.trial(spark, odd_folder).table("price_data")
    table.upsert(table.read().filter("ticker = 'D-D'"))
    table.read().explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and "Exchange" not in plan


@pytest.mark.parametrize("tickers", [500, 2000])
def test_daily_trend_partition_size_stays_bounded_as_table_grows(
    spark, monkeypatch, tickers
):
    monkeypatch.setattr("filinglake.operators.rows.TASK_BYTES", 20_000)
    prices_df = spark.range(tickers * 10).selectExpr(
        "string(id DIV 10) AS ticker",
        "timestamp_seconds(id % 10 * 86400) AS price_time",
        "1D AS adj_close",
    )
    partition_sizes = values(
        compute_daily_trend(prices_df).groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == tickers * 17
    assert max(partition_sizes) < 100 * 17
