"""Tests that free-text outputs contain the required content and round-trip through the library's parsers.

All headlines and filing text are synthetic.
"""

import json

import pytest
from pyspark.sql import functions as F

from filinglake import Lake
from filinglake.jobs.texts import analyse_filings
from filinglake.models import local_text
from filinglake.plans import texts as parsers
from filinglake.plans.news import NO_NEWS_MESSAGE
from filinglake.plans.statements import FIGURES
from filinglake.queries import marts, ratios, statements, texts
from filinglake.queries.ratios_sql import RECOMPUTED_RATIOS
from filinglake.schemas import RATIOS
from tests.build import article, day, filing, land_tables, pdf, make_object_row
from tests.compare import to_records, run_sql, values


def to_stored_texts(df, column: str):
    return df.select(
        "ticker", "accession_number", F.replace(column, F.lit("*")).alias("text")
    )


def test_analysis_text_round_trips_metrics_and_sentiment(spark, tmp_path):
    revenues = {
        "2022-12-31": 1.0e6,
        "2023-03-31": 2.0e6,
        "2023-12-31": 1.05e6,
        "2024-03-31": 2.5e6,
    }
    objects = [
        make_object_row(
            f"income-statement/AA_{i}.csv",
            f"{FIGURES['revenue']},netincomeloss,period_end_date\n{revenue},-1500,{period}",
        )
        for i, (period, revenue) in enumerate(revenues.items())
    ]
    sentences = ["The board meets."] * 5000 + [
        "Management lifts targets; orders follow.",
        "Demand is strong.",
        "It faces a lawsuit.",
    ]
    objects += [
        make_object_row("sec-pdf/AA_3.pdf", pdf(*sentences)),
        make_object_row("sec-pdf/BB_9.pdf", pdf()),
    ]
    analysis_df = texts.filing_analysis_text(
        spark, land_tables(tmp_path, bucket_objects=objects)
    ).checkpoint()

    signals_df = parsers.extract_signals(to_stored_texts(analysis_df, "analysis"))
    assert values(signals_df, "ticker", "sentiment", "outlook", "catalyst") == [
        ("AA", "Pos", "Bull", "guidance"),
        ("BB", "Mix", "Neu", "none"),
    ]
    metrics_df = parsers.metrics(to_stored_texts(analysis_df, "analysis")).dropna(
        subset="current_value"
    )
    assert values(
        metrics_df, "metric", "current_value", "yoy_pct", "trend", "prior_yoy_pct"
    ) == [
        ("Net Income", -1500.0, 0.0, "N/A", None),
        ("Revenue", 2.5e6, 25.0, "Accel", 5.0),
    ]
    assert [text.count("* **") for text in values(analysis_df, "analysis")] == [5, 5]
    assert (
        "Regulation Risk: It faces a lawsuit."
        in analysis_df.filter("ticker = 'AA'").first().analysis
    )


@pytest.mark.parametrize("model", [None, local_text.answer])
def test_stored_analysis_contains_filing_metrics(spark, tmp_path, model):
    revenues = {
        "2022-12-31": 1.0e6,
        "2023-03-31": 0.8e6,
        "2023-12-31": 1.5e6,
        "2024-03-31": 1.004e6,
    }
    header = f"{FIGURES['revenue']},netincomeloss,shares_outstanding"
    objects = [
        make_object_row(
            f"income-statement/A_A_{i}.csv", f"{header}\n{revenue},-1500,400"
        )
        for i, revenue in enumerate(revenues.values())
    ]
    filing_rows = [filing("A_A", str(i), period) for i, period in enumerate(revenues)]
    objects.append(
        make_object_row("sec-pdf/A_A_3.pdf", pdf("Revenue was up 25% on the year."))
    )
    lake = Lake(
        spark,
        land_tables(tmp_path, filing_metadata=filing_rows, bucket_objects=objects),
    )
    analyse_filings(lake, model)
    analysis_df = parsers.extract_plain_texts(
        lake.bucket.objects("analysis"), lake.layout, "analysis"
    )
    assert values(
        parsers.metrics(analysis_df),
        "metric",
        "current_value",
        "yoy_pct",
        "trend",
        "prior_yoy_pct",
    ) == [
        ("Debt", None, None, "N/A", None),
        ("EPS", -3.75, 0.0, "N/A", None),
        ("Net Income", -1500.0, 0.0, "N/A", None),
        ("Op Cash Flow", None, None, "N/A", None),
        ("Op Income", None, None, "N/A", None),
        ("Revenue", 1.004e6, 25.5, "Decel", 50.0),
    ]
    assert values(parsers.extract_signals(analysis_df), "sentiment") == ["Pos"]
    assert (tmp_path / "bucket/sec-analysis/A_A_3.txt").read_text().count("* **") == 5


def test_metric_lines_round_trip_through_parser(spark, data_dir):
    metrics_df = texts.analysis_key_metrics(spark, str(data_dir / "sf0.01"))
    lines_df = metrics_df.selectExpr(
        "output_path AS ticker", "metric AS accession_number", "metric_line AS text"
    )
    parsed_metrics = parsers.metrics(lines_df)
    parsed_metrics = {(row.ticker, row.metric): row for row in parsed_metrics.collect()}
    assert (
        sum(row.current_value is not None for row in parsed_metrics.values())
        > len(parsed_metrics) / 3
    )
    for row in metrics_df.collect():
        parsed = parsed_metrics[row.output_path, row.metric]
        assert parsed.current_value == (
            row.current_value and pytest.approx(row.current_value, rel=0.001, abs=0.01)
        )
        assert (parsed.yoy_pct, parsed.trend) == (
            row.yoy_pct and pytest.approx(row.yoy_pct, abs=0.06),
            row.trend,
        )


def test_outlook_aggregates_all_articles_and_lists_top_ranked(spark, tmp_path):
    articles = [
        *(
            article(
                i, "AA", "2024-04-10", f"Acme warns of delay {i}", relevance=i / 100
            )
            for i in range(30)
        ),
        article(
            30, "AA", "2024-04-20", "Acme wins approval; shares jump", relevance=0.9
        ),
        article(
            31, "AA", "2024-04-21", "Acme meets", relevance=0.8, impact_label="Upward"
        ),
        article(32, "AA", "2024-04-22", "", story="Filler. " * 9000 + "Strong gains."),
    ]
    land_tables(tmp_path, filing_metadata=[filing("AA", "1")], news_articles=articles)
    df = texts.headline_outlook_text(spark, tmp_path).checkpoint()
    assert values(df, "article_count", "upward_count", "downward_count", "outlook") == [
        (33, 3, 30, "downward")
    ]
    assert df.first().catalysts == [
        "Regulation: Acme wins approval, shares jump",
        "Operations: Acme meets",
    ]
    assert values(
        parsers.extract_events(to_stored_texts(df, "assessment")),
        "event_no",
        "event_date",
        "impact",
        "sentiment",
    ) == [
        (1, day("2024-04-20"), "Upward", "Negative"),
        (2, day("2024-04-21"), "Upward", "Negative"),
        (3, day("2024-04-10"), "Downward", "Negative"),
    ]


def test_assessments_include_date_range_and_flag_only_empty_windows_as_no_news(
    spark, odd_folder
):
    rows = texts.headline_assessment_job(spark, odd_folder).collect()
    assert {row.article_count == 0 for row in rows} == {True, False}
    for row in rows:
        assert f"{row.window_start} to {row.window_end}" in row.assessment
        assert (NO_NEWS_MESSAGE in row.assessment) == (row.article_count == 0)


def test_analysis_is_present_only_for_successful_pdfs(spark, odd_folder):
    for row in texts.qualitative_analysis_job(spark, odd_folder).collect():
        assert row.analysis if row.status == "success" else row.analysis is None


def test_all_retryable_assessments_are_reprocessed(spark, odd_folder):
    retryable_paths = values(
        texts.failed_assessment_requeue(spark, odd_folder).filter("can_retry"),
        "object_path",
    )
    assert (
        retryable_paths
        and values(
            texts.failed_assessment_retry(spark, odd_folder).filter(
                "status = 'processed'"
            ),
            "object_path",
        )
        == retryable_paths
    )


def test_ratio_requests_embed_current_and_prior_data_as_json(spark, odd_folder):
    for row in marts.ratio_request_payloads(spark, odd_folder).collect():
        instruction, *period_lines = row.request_text.split("\n")
        assert row.ticker in instruction
        assert [json.loads(line.partition(": ")[2]) for line in period_lines] == [
            dict(row.current_data),
            dict(row.prior_data),
        ]


@pytest.fixture(scope="module")
def own_tags(tmp_path_factory):
    """Write statements with two substitute revenue tags, plus tags that co-occur with revenue or appear by chance."""
    headers = (
        [f"{FIGURES['revenue']},deferredrevenue"] * 150
        + ["netsales,rent"] * 3
        + ["topline,rent"] * 40
        + ["oddity,salestax"]
    )
    headers += [f"{FIGURES['revenue']},rent"] * 100
    objects = [
        make_object_row(
            f"income-statement/AA_{i}.csv", f"{header},netincomeloss\n{i},-1,5"
        )
        for i, header in enumerate(headers)
    ]
    return land_tables(
        tmp_path_factory.mktemp("tags"), bucket_objects=objects, filing_documents=[]
    )


def test_tags_match_by_usage_and_never_by_name_alone(spark, own_tags):
    matches_df = statements.concept_tag_matching(spark, own_tags).filter(
        "NOT matched_by <=> 'standard'"
    )
    assert {
        row.column_name: (row.figure, row.matched_by) for row in matches_df.collect()
    } == {
        "netsales": ("revenue", "name_and_usage"),
        "topline": ("revenue", "usage"),
        **dict.fromkeys(
            ["deferredrevenue", "rent", "oddity", "salestax"], (None, None)
        ),
    }


def test_tag_matching_includes_single_column_statements(spark, tmp_path):
    land_tables(
        tmp_path,
        bucket_objects=[make_object_row("income-statement/AA_1.csv", "netsales\n5")],
        filing_documents=[],
    )
    assert values(statements.concept_tag_matching(spark, tmp_path), "column_name") == [
        "netsales"
    ]


def test_missing_liabilities_fall_back_to_total_debt(spark, tmp_path):
    sheets = [
        "longtermdebt,debtcurrent,shorttermborrowings\n30,2,1",
        "liabilities,longtermdebt,debtcurrent\n99,30,2",
    ]
    sheets.append("longtermdebt\n30")
    objects = [
        make_object_row(f"balance-sheet/AA_{i}.csv", sheet)
        for i, sheet in enumerate(sheets)
    ]
    df = statements.statement_figures_matched(
        spark, land_tables(tmp_path, bucket_objects=objects, filing_documents=[])
    )
    assert values(df, "accession_number", "liabilities", "stand_ins") == [
        ("0", 32.0, ["liabilities"]),
        ("1", 99.0, []),
        ("2", None, []),
    ]


def test_matched_tags_fill_only_missing_figures(spark, own_tags):
    rows = {
        int(row.accession_number): row
        for row in statements.statement_figures_matched(spark, own_tags).collect()
    }
    assert [
        accession for accession in sorted(rows) if rows[accession].revenue != accession
    ] == [193]
    assert [
        accession for accession in sorted(rows) if rows[accession].stand_ins
    ] == list(range(150, 193))


def test_matched_tags_fill_null_ratios_without_changing_existing_values(
    spark, data_dir
):
    folder = str(data_dir / "sf0.01")
    baseline = {
        (row["ticker"], row["accession_number"]): row
        for row in to_records(run_sql(RECOMPUTED_RATIOS, folder))
    }
    matched = ratios.ratio_matched_recompute(spark, folder).collect()
    pairs = [
        (baseline[row.ticker, row.accession_number][name], row[name])
        for row in matched
        for name in RATIOS
    ]
    assert len(matched) == len(baseline)
    assert all(after == before for before, after in pairs if before is not None)
    assert any(after is not None for before, after in pairs if before is None)
