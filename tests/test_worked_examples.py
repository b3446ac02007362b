"""Tests that run queries on small synthetic datasets, with expected results computed by hand from the business rules."""

import json

import pytest

from filinglake import Lake
from filinglake.jobs.statements import import_facts
from filinglake.plans.statements import FIGURES
from filinglake.queries import documents, filings, ratios, statements
from tests.build import (
    bar,
    day,
    filing,
    instant,
    land_tables,
    price,
    make_object_row,
    make_ratio_row,
)
from tests.compare import values

SEGMENT = {"dimension": "Region", "value": "North"}


def fact(value, end=None, start=None, **extra_fields) -> dict:
    return {
        "value": value,
        "period": {"startDate": start, "endDate": end},
        **extra_fields,
    }


def make_income_document(accession: str, form_type: str = "10-Q", **tags) -> dict:
    cover_page = {"DocumentPeriodEndDate": "2024-03-31", "DocumentType": form_type}
    content = {"CoverPage": cover_page, "StatementsOfIncome": tags}
    return {"filing_url": f"link/{accession}", "xbrl_json": json.dumps(content)}


def test_fact_selection_precedence(spark, tmp_path):
    document = make_income_document(
        "1",
        InPeriod=[
            fact("1", "2023-03-31"),
            fact("2", "2024-03-31", segment=SEGMENT),
            fact("3", "2024-03-31"),
        ],
        Whole=[
            fact("1", "2024-02-29", segment=SEGMENT),
            fact("2"),
            fact("3", "2023-03-31"),
            fact("4", "2023-03-31"),
        ],
        Parts=[
            fact("1", "2022-03-31", segment=SEGMENT),
            fact("n/a", "2023-03-31", segment=SEGMENT),
        ],
        Listed=[
            fact(None, "2024-03-31"),
            fact("2", "2022-03-31"),
            fact(3, "2023-03-31", segment=[SEGMENT]),
        ],
        Lone=fact("7.5"),
        Blank=[fact(None, "2024-03-31")],
    )
    df = documents.consolidate_facts(
        spark, land_tables(tmp_path, filing_documents=[document])
    )
    assert values(df, "tag", "amount", "fact_no", "chosen_by", "candidate_count") == [
        ("InPeriod", 2.0, 1, "period_match", 3),
        ("Listed", 3.0, 2, "unsegmented", 2),
        ("Lone", 7.5, 0, "unsegmented", 1),
        ("Parts", None, 1, "segmented", 2),
        ("Whole", 3.0, 2, "unsegmented", 4),
    ]


def test_large_and_deeply_nested_documents_are_parsed_or_quarantined_with_reason(
    spark, tmp_path
):
    def make_document_with_note(accession: str, note: str) -> dict:
        document = make_income_document(accession, Sales=fact("5"), Note="@")
        return document | {"xbrl_json": document["xbrl_json"].replace('"@"', note)}

    notes = [
        f'"{"x" * 21_000_000}"',
        "[" * 1100 + "]" * 1100,
        "9" * 5000,
        "[" * 9000 + "]" * 9000,
        "[" * 9000,
    ]
    lake = Lake(
        spark,
        land_tables(
            tmp_path,
            filing_documents=[
                make_document_with_note(str(i), note) for i, note in enumerate(notes)
            ],
        ),
    )
    assert values(documents.consolidate_facts(spark, tmp_path), "filing_url") == [
        "link/0",
        "link/1",
        "link/2",
    ]
    import_facts(lake)
    assert values(lake.read("broken_documents"), "filing_url", "reason") == [
        ("link/3", "beyond_parser_limits"),
        ("link/4", "broken"),
    ]


def test_selects_unsegmented_facts_for_reporting_period(spark, tmp_path):
    tags = {
        "Sales": [
            fact("1", "2024-03-31", "2024-03-01", segment=SEGMENT),
            fact("2", "2024-03-31", "2023-04-01"),
            fact("3", "2024-03-31", "2024-01-01"),
            fact("4", "2023-03-31", "2023-03-30"),
        ],
        "Cash": [
            fact("n/a", "2024-03-31"),
            {"value": "9", "period": {"instant": "2024-03-31"}},
        ],
        "Old": [fact("5", "2023-03-31")],
    }
    land_tables(
        tmp_path,
        filing_documents=[
            make_income_document("quarter", "10-Q", **tags),
            make_income_document("year", "10-K", **tags),
        ],
    )
    df = documents.consolidate_facts_whole_company(spark, tmp_path)
    assert values(df, "filing_url", "tag", "amount", "period_days", "fact_no") == [
        ("link/quarter", "Cash", 9.0, 0, 1),
        ("link/quarter", "Sales", 3.0, 90, 2),
        ("link/year", "Cash", 9.0, 0, 1),
        ("link/year", "Sales", 2.0, 365, 1),
    ]


def test_detects_restated_facts(spark, tmp_path):
    filing_rows = [
        filing("OLD", "1", filed="2023-05-01", cik="007"),
        filing("NEW", "2", filed="2023-08-01", cik="7"),
        filing("NEW", "3", filed="2024-05-01", cik="7"),
        filing("OTHER", "4", filed="2024-06-01", cik="8"),
    ]
    reported_amounts = {"1": (10, 5), "2": (11, 6), "3": (12, 5), "4": (13, 9)}
    document_rows = [
        make_income_document(
            accession,
            Sales=fact(sales, "2023-03-31"),
            Reverted=fact(reverted, "2023-03-31"),
        )
        for accession, (sales, reverted) in reported_amounts.items()
    ]
    df = documents.restated_facts(
        spark,
        land_tables(
            tmp_path, filing_metadata=filing_rows, filing_documents=document_rows
        ),
    )
    assert list(map(tuple, df.collect())) == [
        (
            "7",
            "income_statement",
            "Sales",
            None,
            day("2023-03-31"),
            "1",
            10.0,
            "3",
            12.0,
        )
    ]


def test_merges_statements_and_flags_conflicts(spark, tmp_path):
    files = {
        "balance-sheet/AA_1.csv": "ticker,shares_outstanding,cash,same\nAA,50,1,4",
        "income-statement/AA_1.csv": "shares_outstanding,cash,same,words\n,2,4.0,n/a",
        "cash-flow/AA_1.csv": "shares_outstanding,cash\n,3\n99,99",
        "cash-flow/AA_2.csv": "cash,cut\n1",
    }
    land_tables(
        tmp_path, bucket_objects=[make_object_row(*item) for item in files.items()]
    )
    df = statements.merge_statements(spark, tmp_path)
    assert values(
        df,
        "column_name",
        "last_wins_amount",
        "merged_amount",
        "source_statement",
        "has_conflict",
    ) == [
        ("cash", 3.0, 3.0, "cash_flow", True),
        ("same", 4.0, 4.0, "income_statement", False),
        ("shares_outstanding", None, 50.0, "balance_sheet", False),
        ("words", None, None, None, False),
    ]


def test_finds_prior_filings(spark, tmp_path):
    filing_rows = [
        filing("AA", "1", "2023-09-30"),
        filing("AA", "2", "2023-12-31", form_type="10-K"),
        filing("AA", "3", "2023-12-31", form_type="10-K"),
        filing("AA", "0-4", "2024-03-31"),
        filing("aa", "5", "2024-06-30"),
    ]
    df = filings.prior_filing(spark, land_tables(tmp_path, filing_metadata=filing_rows))
    assert values(
        df,
        "accession_number",
        "prior_accession",
        "prior_form_type",
        "same_form_accession",
    ) == [
        ("04", "3", "10-K", "1"),
        ("1", None, None, None),
        ("2", "1", "10-Q", None),
        ("3", "1", "10-Q", None),
        ("5", None, None, None),
    ]


def test_point_in_time_ratios(spark, tmp_path):
    def make_ratio_version(
        accession: str,
        period_end: str,
        created_at: str,
        eps: float,
        source: str = "gcs",
    ) -> dict:
        dates = {"report_end_date": day(period_end), "created_at": instant(created_at)}
        return make_ratio_row("AA", accession, **dates, eps=eps, data_source=source)

    ratio_rows = [
        make_ratio_version("2", "2024-03-31", "2024-05-01T01:00:00", 2.0),
        make_ratio_version("1", "2023-12-31", "2024-05-02", 1.0),
        make_ratio_version("3", "2024-04-30", "2024-05-02", 9.0, "none"),
        make_ratio_version("2", "2024-03-31", "2024-05-03T23:00:00", 2.5),
    ]
    price_rows = [price("AA", f"2024-05-0{i}T20:00:00", float(i)) for i in range(1, 5)]
    df = ratios.point_in_time_ratios(
        spark, land_tables(tmp_path, financial_ratios=ratio_rows, price_data=price_rows)
    )
    assert values(df, "adj_close", "accession_number", "eps") == [
        (1.0, None, None),
        (2.0, "2", 2.0),
        (3.0, "2", 2.0),
        (4.0, "2", 2.5),
    ]


def test_corrections_mark_only_affected_ratios_as_stale(spark, tmp_path):
    # All ratios were written on 2 May, using prices as of 12 March, 31 March and 11 April.
    tickers = ["OWN", "PRIOR", "FIXED", "FILLED", "KNOWN", "SAME", "HIDDEN", "ELSEWHEN"]
    file_timestamps = {
        "OWN_2": "2024-05-03",
        "PRIOR_1": "2024-05-03",
        "SAME_2": "2024-05-02",
    }
    bars = [
        bar(1, "FIXED", "2024-03-29", "11"),
        bar(2, "FILLED", "2024-03-05", "10"),
        bar(3, "KNOWN", "2024-03-29", "11", fetched="2024-05-02"),
        bar(4, "SAME", "2024-03-30", "10"),
        bar(5, "HIDDEN", "2024-03-28", "11"),
        bar(6, "ELSEWHEN", "2024-04-03", "11"),
    ]
    land_tables(
        tmp_path,
        financial_ratios=[
            make_ratio_row(ticker, "2", filed_date=day("2024-05-01"))
            for ticker in tickers
        ],
        filing_metadata=[
            filing("PRIOR", "1", "2023-12-31"),
            filing("PRIOR", "9", "2024-03-31"),
        ],
        bucket_objects=[
            make_object_row(f"cash-flow/{name}.csv", "", instant(ts))
            for name, ts in file_timestamps.items()
        ],
        price_data=[price(ticker, "2024-03-29", 10.0) for ticker in tickers],
        price_bars=bars,
    )
    df = ratios.stale_ratio_worklist(spark, tmp_path)
    assert values(
        df, "ticker", "statements_changed", "prior_statements_changed", "prices_changed"
    ) == [
        ("FILLED", False, False, True),
        ("FIXED", False, False, True),
        ("OWN", True, False, False),
        ("PRIOR", False, True, False),
    ]


def test_ratio_quintile_backtest(spark, tmp_path):
    # Ticker -> (return on equity, price 90 days after 31 May). Every ticker is priced at 10 as of 31 May.
    tickers = {
        "A": (1.0, 5.0),
        "B": (1.0, 10.0),
        "C": (2.0, 20.0),
        "D": (3.0, 15.0),
        "E": (None, 90.0),
    }
    ratio_rows = [
        make_ratio_row(ticker, "1", roe=roe, data_source="gcs")
        for ticker, (roe, _) in tickers.items()
    ]
    ratio_rows.append(
        make_ratio_row(
            "A", "1", roe=9.0, data_source="gcs", created_at=instant("2024-05-31")
        )
    )
    price_rows = [price(ticker, "2024-05-24", 10.0) for ticker in tickers]
    price_rows += [
        price(ticker, "2024-08-29", exit_price)
        for ticker, (_, exit_price) in tickers.items()
    ]
    df = ratios.ratio_quintile_backtest(
        spark, land_tables(tmp_path, financial_ratios=ratio_rows, price_data=price_rows)
    )
    assert values(df, *df.columns) == [
        (day("2024-05-31"), "roe", 1, 2, 0, -0.25, 0.25),
        (day("2024-05-31"), "roe", 3, 1, 1, 1.0, 0.25),
        (day("2024-05-31"), "roe", 4, 1, 1, 0.5, 0.25),
    ]


@pytest.mark.parametrize(
    ("first_end", "fourth", "trailing"),
    [("2023-03-31", 40.0, 140.0), ("2023-03-21", None, None)],
)
def test_derives_q4_and_trailing_twelve_month_values(
    spark, tmp_path, first_end, fourth, trailing
):
    revenues = {
        first_end: 10,
        "2023-06-30": 20,
        "2023-09-30": 30,
        "2023-12-31": 100,
        "2024-03-31": 50,
    }
    filing_rows = [
        filing("AA", str(i), end, form_type="10-K" if i == 3 else "10-Q")
        for i, end in enumerate(revenues)
    ]
    objects = [
        make_object_row(
            f"income-statement/AA_{i}.csv", f"{FIGURES['revenue']}\n{revenue}"
        )
        for i, revenue in enumerate([*revenues.values(), 999])
    ]
    filing_rows.append(filing("AA", "5", "2023-06-30", filed=None))
    df = ratios.trailing_year_figures(
        spark,
        land_tables(tmp_path, filing_metadata=filing_rows, bucket_objects=objects),
    )
    assert df.count() == 30
    assert values(
        df.filter("figure_name = 'revenue'"),
        "accession_number",
        "quarter_value",
        "trailing_value",
    ) == [
        ("0", 10.0, None),
        ("1", 20.0, None),
        ("2", 30.0, None),
        ("3", fourth, 100.0),
        ("4", 50.0, trailing),
    ]
