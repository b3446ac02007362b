import json

import pyarrow.parquet as pq
import pytest

from filinglake import cli
from tests.build import bar, document, read_folder_contents, filing, land_tables


def test_job_prints_summary_and_exits_nonzero_on_failures(spark, tmp_path, capsys):
    lake_dir = land_tables(
        tmp_path / "lake",
        filing_metadata=[filing("AA", "1"), filing("AA", "2", filed="2024-01-01")],
    )
    documents_path = (
        land_tables(tmp_path / "elsewhere", filing_documents=[document("1")])
        / "filing_documents.parquet"
    )
    command = [
        "download-pdfs",
        str(lake_dir),
        "--pdf-folder",
        "pdfs",
        "--at",
        "filing_documents",
        str(documents_path),
    ]
    assert cli.main([*command, "--limit", "1"], spark) == 0
    assert cli.main(command, spark) == 1
    summaries = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert [summary["status"] for summary in summaries] == [
        "completed",
        "completed_with_errors",
    ]

    assert (
        cli.main(
            [
                "analyse-filings",
                str(lake_dir),
                "--pdf-folder",
                "pdfs",
                "--model",
                "string:capwords",
            ],
            spark,
        )
        == 0
    )
    assert read_folder_contents(lake_dir / "bucket")["sec-analysis/AA_1.txt"].endswith(
        b"Lifts Targets For The Year."
    )


def test_invalid_argument_exits_with_code_2_and_writes_nothing(spark, tmp_path, capsys):
    assert cli.main(["daily", str(tmp_path), "--run-id", "../up"], spark) == 2
    assert cli.main(["daily", str(tmp_path), "--at", "prices", "anywhere"], spark) == 2
    assert cli.main(["query", "prior_filing", str(tmp_path / "mistyped")], spark) == 2
    assert "no such input or table: prices" in capsys.readouterr().err
    assert not read_folder_contents(tmp_path)


def test_stream_rewrite_and_query_commands(spark, tmp_path, capsys):
    lake_dir = str(
        land_tables(tmp_path / "lake", price_bars=[bar(1, "AA", "2024-05-01", "7")])
    )
    assert cli.main(["stream-latest-prices", lake_dir], spark) == 0
    assert cli.main(["rewrite-table", lake_dir, "--table", "latest_prices"], spark) == 0
    assert pq.read_table(json.loads(capsys.readouterr().out)["folder"])[
        "adj_close"
    ].to_pylist() == [7.0]
    assert (
        cli.main(
            ["query", "standardize_bars", lake_dir, "--to", str(tmp_path / "result")],
            spark,
        )
        == 0
    )
    assert pq.read_table(tmp_path / "result")["null_count"].to_pylist() == [4]


@pytest.mark.parametrize("command", [*cli.JOBS, *cli.STREAMS, "query"])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0
    assert "lake" in capsys.readouterr().out
