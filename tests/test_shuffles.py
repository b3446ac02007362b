"""Test how often jobs shuffle their widest columns. All price bars, filings and texts are synthetic."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from filinglake import Lake
from filinglake.jobs.prices import load_prices
from filinglake.jobs.texts import analyse_filings, assess_headlines
from filinglake.operators.inference import BatchModel, run_chunked_inference
from filinglake.operators.joins import anti_join
from filinglake.operators.temporal import as_of_join
from filinglake.plans.analyses import with_metric_lines, with_metrics
from tests.build import (
    article,
    bar,
    day,
    read_folder_contents,
    filing,
    instant,
    land_tables,
    pdf,
    write_files,
)
from tests.compare import values


def find_exchanges(plan):
    node_type = plan.getClass().getSimpleName()
    if node_type == "ShuffleExchangeExec":
        yield plan
    if node_type == "AdaptiveSparkPlanExec":
        yield from find_exchanges(plan.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from find_exchanges(plan.plan())
    for i in range(plan.children().size()):
        yield from find_exchanges(plan.children().apply(i))


@pytest.fixture
def shuffled(spark, monkeypatch) -> Counter:
    """Count shuffle records written per column name while executing checkpoints and Parquet writes."""
    counts = Counter()
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    original_parquet = DataFrameWriter.parquet

    def checkpoint_and_count(df):
        checkpointed_df = original_checkpoint(df)
        for exchange in find_exchanges(df._jdf.queryExecution().executedPlan()):
            records_written = exchange.metrics().apply("shuffleRecordsWritten").value()
            counts.update(
                dict.fromkeys(exchange.schema().fieldNames(), records_written)
            )
        return checkpointed_df

    def write_and_count(writer, *args, **kwargs):
        original_parquet(writer, *args, **kwargs)
        checkpoint_and_count(writer._df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_and_count)
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    return counts


def test_load_prices_partitions_pending_bars_in_one_shuffle(spread, tmp_path, shuffled):
    months = [f"2024-{month:02d}-01" for month in range(1, 6)]
    pending_bars = [bar(i, "AA", month, "1") for i, month in enumerate(months)]
    pending_bars += [
        bar(10, "AA", months[0], "2"),
        bar(10, "AA", months[0], "2"),
        bar(11, "AA", months[1], None),
    ]
    pending_bars += [bar(-1, "AA", months[2], "3", fetched="2024-06-02T20:00:00")]
    invalid_bars = [
        bar(20, None, months[0], "9"),
        bar(21, "", months[0], "9"),
        bar(22, "AA", None, "9"),
    ]
    lake = Lake(
        spread,
        land_tables(
            tmp_path,
            filing_metadata=[filing("AA", "1")],
            price_bars=pending_bars + invalid_bars,
        ),
    )

    loaded_df = load_prices(lake, day("2024-06-02")).rows
    assert values(loaded_df, "price_time", "adj_close") == list(
        zip(map(instant, months), [2.0, None, 3.0, 1.0, 1.0])
    )
    written_partitions = sorted(
        path.parent.name for path in tmp_path.glob("tables/price_data/*/*/*.parquet")
    )
    assert written_partitions == [f"month={month}" for month in months]
    assert shuffled["price_time"] == len(pending_bars)


def test_as_of_join_does_not_explode_probes_per_tolerance_day(spread, shuffled):
    values_by_day = {
        epoch_day: None if epoch_day % 20 == 0 else float(epoch_day)
        for epoch_day in range(-130, 140, 10)
    }
    series = [("A", *entry) for entry in values_by_day.items()] + [
        (None, 5, 1.0),
        ("A", None, 1.0),
    ]
    probes = [("A", epoch_day) for epoch_day in range(-140, 150)] + [
        ("A", 3),
        ("A", None),
        (None, 5),
        ("B", 5),
    ]
    date_columns = {"day": F.date_from_unix_date("day")}
    joined_df = as_of_join(
        spread.createDataFrame(probes, "name string, no int"),
        spread.createDataFrame(
            series, "name string, day int, value double"
        ).withColumns(date_columns),
        {"price": F.date_from_unix_date("no")},
        7,
    ).checkpoint()

    def get_expected_match(name, epoch_day):
        lookback_days = (
            range(epoch_day - 7, epoch_day + 1)
            if name == "A" and epoch_day is not None
            else ()
        )
        latest = max(values_by_day.keys() & lookback_days, default=None)
        return name, epoch_day, values_by_day.get(latest), latest

    joined_df = joined_df.withColumn("price_date", F.unix_date("price_date"))
    assert values(joined_df, "name", "no", "price", "price_date") == sorted(
        (get_expected_match(*row) for row in probes), key=repr
    )
    assert shuffled["_probe"] < 2 * len(probes)


def test_metric_changes_are_shuffled_only_for_requested_filings(shuffling, shuffled):
    figures_df = shuffling.createDataFrame(
        [("AA", str(i), 100.0 * i) for i in range(1, 7)],
        "ticker string, accession_number string, revenue double",
    )
    null_columns = (
        "operating_income",
        "net_income",
        "shares",
        "operating_cash",
        "liabilities",
    )
    figures_df = figures_df.withColumns(
        dict.fromkeys(null_columns, F.lit(None).cast("double"))
    )
    reports_df = shuffling.createDataFrame(
        [("AA", str(i), "10-K", day(f"202{i}-12-31")) for i in (1, 2, 3, 4, 7)]
        + [("AA", "5", "10-K", None)],
        "ticker string, accession_number string, form_type string, report_end_date date",
    )
    requested_df = shuffling.createDataFrame(
        [
            ("AA", "2"),
            ("AA", "2"),
            ("AA", "5"),
            ("AA", "6"),
            ("AA", "7"),
            ("AA", None),
            (None, "1"),
        ],
        "ticker string, accession_number string",
    )
    revenue_df = (
        with_metrics(requested_df, figures_df, reports_df)
        .checkpoint()
        .selectExpr(
            "accession_number",
            "metrics[0].current_value AS value",
            "metrics[0].yoy_pct AS change",
        )
    )
    assert values(revenue_df, *revenue_df.columns) == [
        ("1", None, None),
        ("2", 200.0, 100.0),
        ("2", 200.0, 100.0),
        ("5", 500.0, None),
        ("6", 600.0, None),
        ("7", None, None),
        (None, None, None),
    ]
    assert shuffled["year_ago_value"] == 1


def test_filing_metrics_are_not_exploded_and_reaggregated(shuffling, shuffled):
    nan = float("nan")
    figures_df = shuffling.createDataFrame(
        [
            ("AA", "1", 100.0, 1.0),
            ("AA", "2", 200.0, 2.0),
            ("AA", "3", 600.0, nan),
            (None, "3", 1.0, 1.0),
        ],
        "ticker string, accession_number string, revenue double, liabilities double",
    )
    null_columns = ("operating_income", "net_income", "shares", "operating_cash")
    figures_df = figures_df.withColumns(
        dict.fromkeys(null_columns, F.lit(None).cast("double"))
    )
    reports_df = shuffling.createDataFrame(
        [("AA", str(i), "10-K", day(f"202{i}-12-31")) for i in (1, 2, 3, 4)],
        "ticker string, accession_number string, form_type string, report_end_date date",
    )
    requested_df = shuffling.createDataFrame(
        [("AA", "3"), ("AA", "3"), ("AA", "4"), (None, "3")],
        "ticker string, accession_number string",
    )
    metrics_df = (
        with_metric_lines(with_metrics(requested_df, figures_df, reports_df))
        .checkpoint()
        .select(F.inline("metrics"))
    )

    assert (
        metrics_df.count()
        == metrics_df.dropna(subset=["label", "line"]).count()
        == 6 * requested_df.count()
    )
    populated_df = metrics_df.filter(
        "current_value IS NOT NULL OR yoy_pct IS NOT NULL OR trend != 'N/A'"
    )
    assert (
        values(populated_df, "label", "current_value", "yoy_pct", "trend")
        == [("Revenue", 600.0, 200.0, "Accel")] * 2
    )
    assert shuffled["buf"] == shuffled["changes"] == 0


def test_only_analyses_with_conflicting_output_paths_are_shuffled(
    shuffling, tmp_path, shuffled
):
    unique_pdfs = {
        "AA_1.pdf": pdf("Sales rose."),
        "BB_2.pdf": pdf(),
        "CC_3.pdf": pdf("Cut off.")[:-7],
    }
    conflicting_pdfs = {
        "DD_4.pdf": pdf(),
        "a/DD_4.pdf": pdf("Sales fell."),
        "b/dd_4.PDF": pdf("Sales rose."),
    }
    write_files(
        tmp_path / "bucket/sec-pdf",
        unique_pdfs | conflicting_pdfs | {"nameless.pdf": pdf("Sales rose.")},
    )

    outcomes_df = analyse_filings(Lake(shuffling, tmp_path)).rows
    assert dict(values(outcomes_df, "object_path", "status")) == {
        "sec-pdf/AA_1.pdf": "success",
        "sec-pdf/BB_2.pdf": "error_generate_bad_pdf",
        "sec-pdf/CC_3.pdf": "error_generate_bad_pdf",
        "sec-pdf/DD_4.pdf": "error_generate_bad_pdf",
        "sec-pdf/a/DD_4.pdf": "success",
        "sec-pdf/b/dd_4.PDF": "skipped_existing",
        "sec-pdf/nameless.pdf": "skipped_parse",
    }
    assert read_folder_contents(tmp_path / "bucket/sec-analysis").keys() == {
        "AA_1.txt",
        "DD_4.txt",
    }
    assert shuffled["answer"] == len(conflicting_pdfs)
    assert shuffled["metrics"] == len(unique_pdfs) + 2 * len(conflicting_pdfs)


def repeat_the_names(request: str) -> str:
    return " ".join(re.findall(r"\bN\d+", request))


def test_only_multi_chunk_responses_are_shuffled(shuffling, tmp_path, shuffled):
    files = {
        "AA_1.pdf": pdf("N1"),
        "BB_2.pdf": pdf("N2", "N3", "N4"),
        "CC_3.pdf": pdf(),
        "DD_4.pdf": pdf("N5")[:-7],
    }
    write_files(tmp_path / "bucket/sec-pdf", files)

    outcomes_df = analyse_filings(
        Lake(shuffling, tmp_path), repeat_the_names, passage_chars=4
    ).rows
    responses_df = outcomes_df.withColumns(
        {
            "answer": F.substring_index("analysis", "\n", -1),
            "metrics": F.size("metrics"),
        }
    )
    assert values(responses_df, "ticker", "status", "answer", "metrics") == [
        ("AA", "success", "N1", 6),
        ("BB", "success", "N2 N3 N4", 6),
        ("CC", "error_generate_bad_pdf", None, 6),
        ("DD", "error_generate_bad_pdf", None, 6),
    ]
    assert shuffled["place"] == 3
    assert shuffled["metrics"] == len(files) + 1


def test_days_without_news_are_not_shuffled(shuffling, tmp_path, shuffled):
    days = ["2024-03-31", "2024-04-01", "2024-05-01", "2024-05-02", "2024-05-03"]
    news = [article(i, "AA", published, f"N{i}") for i, published in enumerate(days)]
    news += [news[2], article(5, None, days[1], "N5"), article(6, "AA", days[1], None)]
    filing_rows = [
        filing("AA", "1"),
        filing("AA", "2", filed="2024-05-02"),
        filing("AA", "3", filed=None),
    ]
    lake = Lake(
        shuffling,
        land_tables(tmp_path, filing_metadata=filing_rows, news_articles=news),
    )

    assessments_df = assess_headlines(lake, model=repeat_the_names).rows
    responses_df = assessments_df.withColumn(
        "answer", F.substring_index("assessment", "\n", -1)
    )
    assert values(responses_df, "accession_number", "article_count", "answer") == [
        ("1", 4, "N1 N2 N2"),
        ("2", 3, "N2 N2 N3"),
    ]
    assert shuffled["_wanted_1"] < 31


def test_chunked_inference_shuffles_texts_once(spread, shuffled):
    hot_key_rows = [("A", i, f"N{i}") for i in range(400)]
    edge_case_rows = [
        ("B", 0, "N1"),
        ("B", 0, "N1"),
        ("B", 1, ""),
        ("C", 0, None),
        (None, 0, "N2"),
    ]
    texts_df = spread.createDataFrame(
        hot_key_rows + edge_case_rows, "name string, place int, text string"
    ).checkpoint()

    prompt_headers = F.lit("Read:"), F.lit("Merge:")
    responses_df, _ = run_chunked_inference(
        texts_df, ["name"], prompt_headers, BatchModel.of(repeat_the_names), 8, 2000
    )
    tokens_by_name = {
        name: response and sorted(response.split())
        for name, response in values(responses_df, "name", "answer")
    }
    assert tokens_by_name == {
        "A": sorted(text for _, _, text in hot_key_rows),
        "B": ["N1", "N1"],
        "C": None,
    }
    assert shuffled["text"] == len(hot_key_rows + edge_case_rows) - 1


def test_anti_join_shuffles_keys_once_without_skew_handling(shuffling, shuffled):
    def make_paths_df(*paths):
        return shuffling.createDataFrame([(path,) for path in paths], "path string")

    left_df = make_paths_df("a", "b", "b", None).union(make_paths_df("c", "", "d"))
    right_df = make_paths_df("a", "a", "c", "e", None)
    unmatched_df = anti_join(left_df, right_df, ["path"], may_be_hot=False).checkpoint()
    assert (
        values(unmatched_df, "path")
        == values(anti_join(left_df, right_df, ["path"]), "path")
        == ["", "b", "b", "d", None]
    )
    assert shuffled["path"] <= left_df.count() + right_df.count()
