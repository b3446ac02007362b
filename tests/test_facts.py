"""Test syncing the fact table from statement files. All statements are synthetic, some intentionally corrupted."""

import json
import os

import pytest

from filinglake import Lake
from filinglake.jobs.facts import sync_facts
from filinglake.jobs.ratios import (
    calculate_ratios,
    list_stale_ratios,
    refresh_stale_ratios,
)
from filinglake.jobs.statements import correct_statements
from filinglake.jobs.texts import analyse_filings
from filinglake.plans import facts
from filinglake.queries import statements_sql
from filinglake.sources.table import Table
from tests.build import (
    document,
    read_folder_contents,
    filing,
    instant,
    land_tables,
    pdf,
    write_files,
    corrupt_files,
    make_ratio_row,
)
from tests.compare import assert_same_rows, run_sql, values


def sync_and_collect_changes(lake) -> list[tuple]:
    return values(
        sync_facts(lake).rows,
        "accession_number",
        "column_name",
        "change_kind",
        "old_amount",
        "new_amount",
    )


def test_initial_sync_matches_full_import(spark, odd_folder):
    lake = Lake.trial(spark, odd_folder)
    assert sync_and_collect_changes(lake) == []
    expected = run_sql(statements_sql.STATEMENT_VALUES, odd_folder)
    assert_same_rows(
        facts.values(lake.read("statement_facts")).select(expected.column_names),
        expected,
    )
    assert_same_rows(
        facts.extract_figures(lake.read("statement_facts")),
        run_sql(statements_sql.FIGURES, odd_folder),
    )


def test_sync_parses_only_changed_files_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    cash_flow_dir = write_files(
        tmp_path / "bucket/cash-flow",
        {f"AA_{accession}.csv": "a,b,c\n1,2,x" for accession in "1234"},
    )
    for accession, modified_at in (("1", "2023-01-01"), ("3", "2023-07-01")):
        os.utime(
            cash_flow_dir / f"AA_{accession}.csv", (0, instant(modified_at).timestamp())
        )
    lake = Lake(spark, tmp_path)
    sync_facts(lake)

    corrupt_files(cash_flow_dir / "AA_1.csv")
    write_files(
        cash_flow_dir,
        {
            "AA_2.csv": "c,b,a\n3,5,1.00",
            "AA_4.csv": "cut,off",
            "AA_5.csv": "a,ticker\n7,8",
        },
    )
    (cash_flow_dir / "AA_3.csv").unlink()
    deletes = [
        (accession, name, "delete", amount, None)
        for accession in "34"
        for name, amount in (("a", 1.0), ("b", 2.0))
    ]
    upserts = [("2", "b", "update", 2, 5), ("2", "c", "insert", None, 3)]
    assert sync_and_collect_changes(lake) == [
        *upserts,
        *deletes,
        ("5", "a", "insert", None, 7),
    ]
    assert values(lake.read("statement_facts"), "accession_number") == [
        "1",
        "2",
        "4",
        "5",
    ]
    assert values(
        lake.read("unreadable_statements"), "accession_number", "problem"
    ) == [("4", "no_data_row")]
    assert not list(
        tmp_path.glob("tables/statement_facts/*-overwrite*/*/quarter=2023-*")
    )

    snapshot = read_folder_contents(tmp_path / "tables")
    assert (
        sync_and_collect_changes(lake) == []
        and read_folder_contents(tmp_path / "tables") == snapshot
    )
    (cash_flow_dir / "AA_5.csv").unlink()
    assert (
        sync_and_collect_changes(lake) == [("5", "a", "delete", 7, None)]
        and lake.read("statement_facts").count() == 3
    )


def test_interrupted_sync_preserves_table_and_loses_no_changes(
    spark, tmp_path, monkeypatch
):
    def interrupt(*args, **kwargs):
        raise InterruptedError

    lake = Lake(spark, write_files(tmp_path, {"bucket/cash-flow/AA_1.csv": "a\n1"}))
    sync_facts(lake)
    write_files(tmp_path, {"bucket/cash-flow/AA_1.csv": "a\n2"})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "upsert", interrupt)
        sync_facts(lake)
    assert lake.read("statement_facts").first().amounts == {"a": 1}
    write_files(tmp_path, {"bucket/cash-flow/AA_1.csv": "a\n3"})
    assert sync_and_collect_changes(lake) == [
        ("1", "a", "update", 1, 2),
        ("1", "a", "update", 2, 3),
    ]
    assert values(lake.read("statement_changes"), "sync_no", "new_amount") == [
        (1, 2),
        (2, 3),
    ]


def test_ratio_and_analysis_jobs_read_figures_from_fact_table(spark, tmp_path):
    files = {
        "balance-sheet/AA_1.csv": "liabilities,stockholdersequity\n6,4",
        "sec-pdf/AA_1.pdf": pdf("Prose."),
    }
    write_files(tmp_path / "bucket", files)
    lake = Lake(spark, land_tables(tmp_path, filing_metadata=[filing("AA", "1")]))
    sync_facts(lake)
    corrupt_files(tmp_path / "bucket/balance-sheet/AA_1.csv")
    assert values(calculate_ratios(lake).rows, "debt_to_equity") == [1.5]
    assert "Debt: $6.00" in analyse_filings(lake).rows.first().analysis


def test_correction_does_not_overwrite_file_with_empty_statement(spark, tmp_path):
    content = {
        "BalanceSheets": {"Liabilities": {"value": 9}},
        "StatementsOfCashFlows": {"Cash": {"value": None}},
    }
    document_row = document("1") | {"xbrl_json": json.dumps(content)}
    land_tables(
        tmp_path, filing_metadata=[filing("AA", "1")], filing_documents=[document_row]
    )
    write_files(
        tmp_path / "bucket",
        {
            "balance-sheet/AA_1.csv": "liabilities,old\n6,1",
            "cash-flow/AA_1.csv": "cash\n2",
        },
    )
    lake = Lake(spark, tmp_path)
    sync_facts(lake)
    assert correct_statements(lake).summary["processed"] == 1
    assert sync_and_collect_changes(lake) == [
        ("1", "liabilities", "update", 6, 9),
        ("1", "old", "delete", 1, None),
    ]
    assert lake.read("statement_facts").count() == 3
    correct_statements(lake)
    assert sync_facts(lake).summary["files_parsed"] == 0


def test_refresh_updates_all_stale_rows_despite_missing_filing_or_null_ratio(
    spark, tmp_path
):
    ratio_rows = [
        make_ratio_row(ticker, accession, debt_to_equity=9.0)
        for ticker, accession in (("AA", "1"), ("BB", "2"), ("CC", "3"))
    ]
    land_tables(
        tmp_path,
        filing_metadata=[filing("AA", "1"), filing("CC", "3")],
        financial_ratios=ratio_rows,
        price_bars=[],
    )
    for name, cells in {"AA_1": "6,4", "BB_2": "1,4", "CC_3": "1,0"}.items():
        write_files(
            tmp_path,
            {
                f"bucket/balance-sheet/{name}.csv": f"liabilities,stockholdersequity\n{cells}"
            },
        )
    lake = Lake(spark, tmp_path)
    refreshed_df = refresh_stale_ratios(lake).rows
    assert values(refreshed_df, "ticker", "debt_to_equity") == [
        ("AA", 1.5),
        ("BB", 0.25),
        ("CC", None),
    ]
    assert list_stale_ratios(lake).summary["queued"] == 0
