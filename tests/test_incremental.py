"""Test that incremental runs read only the input files they need. All filings and price bars are synthetic."""

import json
import os

import pytest

from filinglake import Lake, cli
from filinglake.jobs.filings import fetch_filings
from filinglake.jobs.prices import load_prices
from filinglake.jobs.run import JobRun
from filinglake.jobs.schedule import run_due_deliveries
from filinglake.sources.ledger import FileLedger
from tests.build import (
    announcement,
    bar,
    day,
    document,
    filing,
    instant,
    land_tables,
    write_files,
    corrupt_files,
)
from tests.compare import assert_same_rows, values


def stop(*args, **details):
    raise InterruptedError


def run_fetch(lake, **kwargs) -> tuple[int, list[str]]:
    result = fetch_filings(lake, **kwargs)
    return result.summary["files_read"], values(result.rows, "accession_number")


def run_price_load(lake, run_date: str, **kwargs) -> tuple[int, list[float]]:
    result = load_prices(lake, day(run_date), **kwargs)
    return result.summary["files_read"], values(result.rows, "adj_close")


def test_incremental_fetch_reads_only_new_and_partially_processed_files_regardless_of_mtime(
    spark, tmp_path
):
    folder = tmp_path / "a lake [1] +%"
    after_cutoff = instant("2024-05-01T22:00:00")
    lake = Lake(spark, land_tables(folder, filing_feed=[announcement(1, "AA", "1")]))
    land_tables(
        folder,
        filing_feed=[
            announcement(2, "AA", "2"),
            announcement(3, "AA", "3", fetched_at=after_cutoff),
        ],
    )
    assert run_fetch(lake, until=instant("2024-05-01T21:00:00")) == (2, ["1", "2"])

    corrupt_files(folder / "filing_feed.parquet/part-000.parquet")
    land_tables(folder, filing_feed=[announcement(4, "AA", "4")])
    os.utime(folder / "filing_feed.parquet/part-002.parquet", (1, 1))
    assert [run_fetch(lake), run_fetch(lake)] == [(2, ["3", "4"]), (0, [])]


def test_resumed_fetch_does_not_lose_rows_appended_after_interruption(
    spark, tmp_path, monkeypatch
):
    lines = [
        json.dumps(announcement(feed_id, "AA", str(feed_id)), default=str)
        for feed_id in (1, 2)
    ]
    lake = Lake(spark, write_files(tmp_path, {"filing_feed.json": lines[0]}))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(JobRun, "export", stop)
        fetch_filings(lake, run_id="stopped")
    write_files(tmp_path, {"filing_feed.json": "\n".join(lines)})
    assert [run_fetch(lake, run_id="stopped"), run_fetch(lake)] == [
        (1, ["1"]),
        (1, ["2"]),
    ]


def test_incremental_load_rereads_files_only_for_new_tickers_or_newly_due_dates(
    spark, tmp_path
):
    land_tables(
        tmp_path,
        filing_metadata=[filing("AA", "1")],
        price_bars=[bar(1, "AA", "2024-05-01", "1")],
    )
    land_tables(
        tmp_path,
        price_bars=[bar(2, "BB", "2014-05-04", "9"), bar(3, "BB", "2014-05-05", "2")],
    )
    land_tables(
        tmp_path,
        price_bars=[bar(4, "AA", "2024-05-03", "3"), bar(5, "AA", "2099-01-01", "9")],
    )
    lake = Lake(spark, tmp_path)
    assert run_price_load(lake, "2024-05-01") == (3, [1.0])

    corrupt_files(tmp_path / "price_bars.parquet/part-000.parquet")
    land_tables(tmp_path, price_bars=[bar(6, "AA", "2024-05-02", "4")])
    assert [run_price_load(lake, "2024-05-02"), run_price_load(lake, "2024-05-03")] == [
        (1, [4.0]),
        (1, [3.0]),
    ]
    land_tables(tmp_path, filing_metadata=[filing("BB", "2")])
    assert [run_price_load(lake, "2024-05-04"), run_price_load(lake, "2024-05-05")] == [
        (1, [2.0]),
        (0, []),
    ]


def test_bar_files_are_reread_after_interruption_or_price_table_overwrite(
    spark, tmp_path, monkeypatch
):
    write_files(tmp_path, {"price_bars.csv/AA.csv": "Date,Close\n2024-05-01,7\n"})
    lake = Lake(spark, land_tables(tmp_path, filing_metadata=[filing("AA", "1")]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileLedger, "enter", stop)
        run_price_load(lake, "2024-05-01")
    assert run_price_load(lake, "2024-05-01") == (1, [])
    lake.table("price_data").replace(lake.read("price_data").limit(0))
    assert run_price_load(lake, "2024-05-01") == (1, [7.0])


def test_load_command_prints_plan_sorted_by_ticker(spark, tmp_path, capsys):
    tickers = ["ZZ", "aa", "B.B", "AA", "B"]
    land_tables(
        tmp_path,
        filing_metadata=[filing(ticker, "1") for ticker in tickers],
        price_bars=[bar(1, "B", "2024-05-01", "7")],
    )
    assert (
        cli.main(["load-prices", str(tmp_path), "--run-date", "2024-05-01"], spark) == 0
    )
    plan = [
        json.loads(line)
        for line in capsys.readouterr().err.splitlines()
        if line.startswith("{")
    ]
    assert [step["ticker"] for step in plan] == sorted(tickers)
    assert [step["bars_appended"] for step in plan] == [0, 1, 0, 0, 0]
    assert {(step["start_date"], step["load_kind"]) for step in plan} == {
        ("2014-05-02", "full")
    }


def test_resumed_catch_up_matches_on_time_deliveries(spark, tmp_path, monkeypatch):
    first_delivery = "2024-04-01T20:00:00"
    second_delivery = "2024-05-01T20:00:00"
    first_bars = [
        bar(1, "AA", "2024-03-12", "8", first_delivery),
        bar(2, "BB", "2024-03-29", "5", first_delivery),
    ]
    second_bars = [
        bar(3, "AA", "2024-04-11", "10", second_delivery),
        bar(4, "AA", "2024-03-12", "99", second_delivery),
    ]
    seed_tables = {
        "filing_metadata": [filing("AA", "1")],
        "filing_documents": [document("2")],
    }
    # AA has no statements; its price trend is computed once both prices are loaded. BB's filing arrives in the second delivery.
    expected = [
        (instant(first_delivery), "AA", day("2014-04-02"), 1, 8.0, 0, 0),
        (instant(second_delivery), "AA", day("2024-03-13"), 1, 10.0, 1, 1),
        (instant(second_delivery), "BB", day("2014-05-02"), 1, 5.0, 1, 3),
    ]

    on_time_lake = Lake(
        spark,
        land_tables(
            tmp_path / "punctual", **seed_tables, filing_feed=[], price_bars=first_bars
        ),
    )
    run_due_deliveries(on_time_lake)
    land_tables(
        tmp_path / "punctual",
        filing_feed=[announcement(1, "BB", "2")],
        price_bars=second_bars,
    )
    run_due_deliveries(on_time_lake)
    loads_df = on_time_lake.read("delivery_loads")
    assert values(loads_df, *loads_df.columns) == expected
    assert values(
        on_time_lake.read("financial_ratios"), "ticker", "price_trend_ratio"
    ) == [("AA", 1.25), ("BB", None)]
    corrupt_files(
        *tmp_path.glob("punctual/filing_feed.parquet/part-001*"),
        *tmp_path.glob("punctual/price_bars.parquet/*")
    )
    assert run_due_deliveries(on_time_lake).summary["jobs"] == []

    land_tables(
        tmp_path / "overdue",
        **seed_tables,
        filing_feed=[announcement(1, "BB", "2")],
        price_bars=first_bars + second_bars
    )
    catch_up_lake = Lake(spark, tmp_path / "overdue")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(JobRun, "finish", stop)
        run_due_deliveries(catch_up_lake)
    assert_same_rows(run_due_deliveries(catch_up_lake).rows, loads_df)
    assert_same_rows(catch_up_lake.read("price_data"), on_time_lake.read("price_data"))
