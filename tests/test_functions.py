"""Test column expressions against hand-written expected values. Inputs are synthetic, some intentionally malformed."""

import math

import pytest
from pyspark.sql import functions as F

from filinglake import Layout
from filinglake.functions import csv, numbers, pdf, text, times, tone, xbrl
from filinglake.functions.ratios import compute_ratio
from tests import build
from tests.build import day, instant


def check(spark, column_fn, cases: dict, input_type: str = "string"):
    df = spark.createDataFrame(
        [(value,) for value in cases], f"given {input_type}"
    ).coalesce(1)
    results = (
        df.select(column_fn(F.col("given")).alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )
    assert dict(zip(cases, results)) == cases


def test_number(spark):
    invalid_cases = dict.fromkeys(
        [
            "",
            ".",
            "NaN",
            "inf",
            "1e999",
            "1,204.50",
            "12f",
            "0x1p3",
            "\t1",
            "1\n",
            "١٢",
            None,
        ]
    )
    check(
        spark,
        numbers.number,
        {" 6.5 ": 6.5, "+.5": 0.5, "2.": 2.0, "-1.5E2": -150.0, **invalid_cases},
    )


def test_whole_number_parses_without_precision_loss(spark):
    valid_cases = {
        "1200.0": 1200,
        "1.5e4": 15000,
        "150e-1": 15,
        "0e99": 0,
        "9007199254740993.0": 2**53 + 1,
        f"{-(2**63)}": -(2**63),
    }
    invalid_cases = dict.fromkeys(
        [
            "310.5",
            f"{2**63}",
            "1e19",
            "1e-400",
            "1." + "0" * 40 + "1",
            "1e99999999999",
            "n/a",
            None,
        ]
    )
    check(spark, numbers.whole_number, valid_cases | invalid_cases)


def test_format_double_round_trips(spark):
    values = [17073000.0, 0.1, -2.5e-7, 1e300, 2.0**63]
    check(
        spark,
        lambda col: numbers.number(numbers.format_double(col)),
        {value: value for value in values},
        "double",
    )


def test_parse_time_and_utc_day(spark):
    timestamp_cases = {
        "2024-03-10T00:00:00+09:00": instant("2024-03-09T15:00:00"),
        "2024-03-10T02:30:00": instant("2024-03-10T02:30:00"),
        "1969-12-31T23:59:59Z": instant("1969-12-31T23:59:59"),
        "2024-03-10": instant("2024-03-10"),
        **dict.fromkeys(
            [
                "2024-02-30",
                "2024-03-10 02:30:00",
                "2024-03-10T24:00:00",
                "2024-03-10T02:30:00.5Z",
                None,
            ]
        ),
    }
    check(spark, times.parse_time, timestamp_cases)
    date_cases = {
        value: timestamp and timestamp.date()
        for value, timestamp in timestamp_cases.items()
    }
    check(spark, lambda col: times.utc_day(times.parse_time(col)), date_cases)


def test_parse_date(spark):
    check(
        spark,
        times.parse_date,
        {
            "2024-02-29 or so": day("2024-02-29"),
            "2023-02-29": None,
            "2024-2-3": None,
            "0000-01-01": None,
        },
    )


def test_sic_code(spark):
    check(
        spark,
        text.sic_code,
        {
            "100": "0100",
            "28465": "2846",
            " 7391 Trade": "7391",
            "12": None,
            "SIC 2846": None,
            "": None,
        },
    )


def test_snake_case(spark):
    cases = {
        "Gain (Loss) on Berths, Net": "gain_loss_on_berths_net",
        " Kiln\N{NO-BREAK SPACE} Upkeep % ": "kiln_upkeep",
        "a) (b": "a__b",
        "RéserveSpéciale": "rservespciale",
        "9Lives": "col_9lives",
        "From": "col_from",
        "Fromage": "fromage",
        "準備金": None,
    }
    check(spark, text.snake_case, cases)


def test_csv_records_and_cells(spark):
    wide_record = ",".join(['"x""y"'] * 20_000)
    cases = {
        "a,b\n1,\n3,4": ["1", ""],
        '\N{BYTE ORDER MARK}a,b\r\n\r\n"1,5","two\nlines"\r\n': ["1,5", "two\nlines"],
        'a,b\n5" pipe,""': ['5" pipe', ""],
        'a,b\n1,"cut': [""],
        "a,b\n": [""],
        f"{wide_record}\n{wide_record}": ['x"y'] * 20_000,
    }
    check(
        spark, lambda col: csv.cells(csv.extract_header_and_first_record(col)[1]), cases
    )


def test_pdf_text_extraction(spark):
    content = build.pdf("Café (north) opens.", r"A \(1\) and a \\.")
    check(
        spark,
        pdf.prose,
        {content: "Café (north) opens.\nA (1) and a \\.", b"\xff\xfe": ""},
        "binary",
    )


def test_parse_document_requires_single_valid_json_object(spark):
    valid_cases = dict.fromkeys(["{}", ' {"a": 1}\n', '{"a": 1, "a": 2}'], True)
    invalid_cases = dict.fromkeys(
        [
            '{"a": 1',
            '{"a": 1} x',
            "{}{}",
            "{}]",
            "[{}]",
            '"{}"',
            "{'a': 1}",
            '{"a": NaN}',
            "",
            None,
        ],
        False,
    )
    check(
        spark,
        lambda col: xbrl.parse_document(col).isNotNull(),
        valid_cases | invalid_cases,
    )


def test_tone(spark):
    cases = {
        "Record GAINS, brisk demand": 2,
        "It warns of delays": -2,
        "No further losses": 1,
        "No gains": -1,
        "Bargains": 0,
    }
    check(spark, tone.tone, cases)


@pytest.mark.parametrize(
    ("name", "inputs", "expected"),
    [
        (
            "fcf_yield",
            {
                "operating_cash": 30.0,
                "capex": 10.0,
                "shares": 4.0,
                "report_end_price": 25.0,
            },
            0.2,
        ),
        (
            "fcf_yield",
            {
                "operating_cash": 30.0,
                "capex": 10.0,
                "shares": 4.0,
                "report_end_price": -25.0,
            },
            None,
        ),
        ("eps_change", {"net_income": 10.0, "shares": 10.0, "prior_eps": -2.0}, -1.5),
        ("eps_change", {"net_income": 10.0, "shares": 10.0, "prior_eps": 0.0}, None),
        (
            "quick_ratio",
            {"current_assets": 10.0, "inventory": None, "current_liabilities": 5.0},
            None,
        ),
        ("roe", {"net_income": 1e308, "equity": 1e-10}, None),
        ("roe", {"net_income": math.nan, "equity": 1.0}, None),
    ],
)
def test_ratio_guards(spark, name, inputs, expected):
    df = spark.range(1).withColumns(
        {column: F.lit(value).cast("double") for column, value in inputs.items()}
    )
    assert df.select(compute_ratio(name)).first()[0] == expected


def test_layout_normalizes_trailing_slashes_and_rejects_invalid_folders():
    assert Layout(pdf="in/pdf") == Layout(pdf="in/pdf//")
    for folder in ("", "../up", "/root", "sec-analysis/inner"):
        with pytest.raises(ValueError):
            Layout(pdf=folder)
