"""Tests for tables, the bucket and landing file readers. All data is synthetic, and some is deliberately corrupt."""

import json
from types import SimpleNamespace
from urllib.parse import quote

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from filinglake import Lake
from filinglake.jobs.publish import tidy_tables
from filinglake.operators.counts import Counts
from filinglake.plans import bars, tickers
from filinglake.session import get_shared_folder
from filinglake.sources import table as tables
from tests import build
from tests.build import (
    read_folder_contents,
    filing,
    instant,
    land_tables,
    price,
    write_files,
    make_object_row,
)
from tests.compare import assert_same_rows, to_records, values


def make_ticker_cache(lake, **sic_by_ticker):
    return lake.spark.createDataFrame(
        build.table(
            "ticker_cache",
            [{"ticker": ticker, "sic": sic} for ticker, sic in sic_by_ticker.items()],
        )
    )


def collect_sic_codes(df) -> list[tuple]:
    return sorted((row.ticker, row.sic) for row in df.collect())


def test_append_upsert_and_time_travel(spark, tmp_path):
    lake = Lake(
        spark,
        land_tables(
            tmp_path / "a lake [1]",
            ticker_cache=[{"ticker": "A", "sic": "0"}, {"ticker": "B", "sic": "0"}],
        ),
    )
    table = lake.table("ticker_cache")
    table.append(make_ticker_cache(lake, C="1"))
    table.upsert(make_ticker_cache(lake, A="2", C="2"))
    table.append_new(make_ticker_cache(lake, B="3", D="3"))
    table.upsert(make_ticker_cache(lake, C="4", D="4"), "last")
    expected = [("A", "2"), ("B", "0"), ("C", "4"), ("D", "4")]
    assert collect_sic_codes(table.read()) == expected
    assert collect_sic_codes(table.read(before="last")) == [
        ("A", "2"),
        ("B", "0"),
        ("C", "2"),
        ("D", "3"),
    ]
    table.compact()
    assert collect_sic_codes(table.read()) == expected
    assert collect_sic_codes(table.read(before=1)) == [("A", "0"), ("B", "0")]


def test_upsert_matches_normalized_accession_numbers_and_preserves_null_key_rows(
    spark, tmp_path
):
    existing_filings = [
        filing("A", "0-1"),
        filing("A", "01"),
        filing("B", "01"),
        filing(None, None),
    ]
    table = Lake(spark, land_tables(tmp_path, filing_metadata=existing_filings)).table(
        "filing_metadata"
    )
    updated_filing = filing("A", "01", sector="New")
    table.upsert(
        spark.createDataFrame(build.table("filing_metadata", [updated_filing]))
    )
    assert_same_rows(
        table.read(),
        build.table("filing_metadata", [updated_filing, *existing_filings[2:]]),
    )


def test_labelled_write_is_idempotent(spark, tmp_path):
    lake = Lake(spark, tmp_path)
    table = lake.table("ticker_cache")
    table.append(make_ticker_cache(lake, A="1"), "batch-1")
    assert (
        collect_sic_codes(table.append(make_ticker_cache(lake, B="2"), "batch-1"))
        == collect_sic_codes(table.read())
        == [("A", "1")]
    )


def test_failed_write_is_not_visible_and_does_not_block_next_write(spark, tmp_path):
    lake = Lake(spark, tmp_path)
    table = lake.table("ticker_cache")
    table.append(make_ticker_cache(lake, A="1"))
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(
            make_ticker_cache(lake, B="2")
            .repartition(2)
            .withColumn("sic", F.raise_error("stopped"))
        )
    write_files(
        tmp_path, {"tables/ticker_cache/00000003-append/part-0.parquet": "half a file"}
    )
    assert collect_sic_codes(table.read()) == [("A", "1")]
    table.append(make_ticker_cache(lake, C="3"))
    assert collect_sic_codes(table.read()) == [("A", "1"), ("C", "3")]


def test_commit_from_another_writer_is_visible_after_many_uncommitted_versions(
    spark, tmp_path
):
    lake = Lake(spark, tmp_path)
    table = lake.table("ticker_cache")
    table.append(make_ticker_cache(lake, A="1"))
    write_files(
        tmp_path,
        {
            f"tables/ticker_cache/{version:08d}-append/stopped": ""
            for version in range(2, 200)
        },
    )
    Lake(spark, tmp_path).table("ticker_cache").append(make_ticker_cache(lake, B="2"))
    assert table.version == 200 and collect_sic_codes(table.read()) == [
        ("A", "1"),
        ("B", "2"),
    ]


def test_upsert_writes_full_snapshot_readable_as_plain_parquet(spark, tmp_path):
    lake = Lake(spark, tmp_path)
    table = lake.table("ticker_cache")
    table.append(make_ticker_cache(lake, B="0"))
    for sic in "123":
        table.upsert(make_ticker_cache(lake, A=sic))
    assert table.versions()[-1].kind == "replace"
    assert (
        collect_sic_codes(table.read())
        == collect_sic_codes(spark.read.parquet(table.versions()[-1].path))
        == [("A", "3"), ("B", "0")]
    )


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    def make_prices_df(*quotes):
        return spark.createDataFrame(
            build.table("price_data", [price("AA", *quote) for quote in quotes])
        )

    land_tables(
        tmp_path, price_data=[price("AA", "2024-01-05", 1.0), {"adj_close": 0.0}]
    )
    table = Lake(spark, tmp_path).table("price_data")
    table.append(
        make_prices_df(("2024-01-06", 2.0), ("2024-02-05", 3.0), ("2024-03-05", 4.0))
    )
    table.upsert(make_prices_df(("2024-01-05", 5.0)))
    table.append(make_prices_df(("2024-01-07", 6.0)))
    table.upsert(make_prices_df(("2024-02-05", 7.0)))
    assert values(table.read(), "adj_close") == [0.0, 2.0, 4.0, 5.0, 6.0, 7.0]
    rewritten_partitions = sorted(
        tmp_path.glob("tables/price_data/*-overwrite/month=*")
    )
    assert [path.name for path in rewritten_partitions] == [
        "month=2024-01-01",
        "month=2024-02-01",
    ]


def test_compaction_merges_appends_and_preserves_write_labels(spark, tmp_path):
    lake = Lake(spark, tmp_path)
    table = lake.table("ticker_cache")
    for sic in "1231":
        table.append(make_ticker_cache(lake, A=sic), f"batch-{sic}")
        tidy_tables(lake, most_folders=2)
    assert [version.kind for version in table.versions()] == ["append"] * 3 + [
        "replace"
    ]
    assert collect_sic_codes(table.read()) == [("A", "1"), ("A", "2"), ("A", "3")]


@pytest.mark.parametrize("name", ["ticker_cache", "price_data", "filing_metadata"])
def test_counts_are_collected_during_write(spark, tmp_path, name):
    table = Lake(spark, tmp_path).table(name)
    df = spark.createDataFrame(
        build.table(name, [{"ticker": ticker} for ticker in "AAB"])
    )
    append_counts, retry_counts, upsert_counts, empty_counts = (
        Counts.per_value("ticker", "AC", "rows") for _ in range(4)
    )
    table.append(df, "once", append_counts)
    table.append(df.limit(1), "once", retry_counts)
    table.upsert(df.filter("ticker = 'B'"), counts=upsert_counts)
    table.append(df.limit(0), counts=empty_counts)
    assert retry_counts == {"rows": 3, "A": 2, "C": 0}
    # Corrupt the files so the counts can only be correct if they were collected during the writes.
    write_files(tmp_path, {str(path): "spoilt" for path in tmp_path.rglob("*.parquet")})
    assert (
        append_counts == retry_counts
        and upsert_counts.nonzero() == {"rows": 1}
        and empty_counts.nonzero() == {}
    )


def test_replace_detects_concurrent_append(spark, tmp_path):
    lake = Lake(
        spark, land_tables(tmp_path, ticker_cache=[{"ticker": "A", "sic": "0"}])
    )
    table = lake.table("ticker_cache")
    stale_df = table.read()
    Lake(spark, tmp_path).table("ticker_cache").append(make_ticker_cache(lake, B="1"))
    with pytest.raises(tables.ConcurrentWriteError):
        table.replace(stale_df)
    assert collect_sic_codes(table.replace(table.read())) == [("A", "0"), ("B", "1")]


def test_required_columns_reject_nulls(spark, tmp_path):
    df = spark.createDataFrame(
        build.table("financial_ratios", [{"ticker": "A", "accession_number": "1"}])
    )
    with pytest.raises(PySparkException, match="report_end_date must not be null"):
        Lake(spark, tmp_path).table("financial_ratios").append(df)


def test_trial_run_reads_lake_without_modifying_it(spark, tmp_path):
    lake = Lake(spark, tmp_path)
    lake.table("ticker_cache").append(make_ticker_cache(lake, A="1", B="1"))
    original_contents = read_folder_contents(tmp_path)
    trial_lake = Lake.trial(spark, tmp_path)
    trial_lake.table("ticker_cache").upsert(make_ticker_cache(lake, A="2"))
    assert collect_sic_codes(trial_lake.read("ticker_cache")) == [
        ("A", "2"),
        ("B", "1"),
    ]
    assert trial_lake.output.startswith(get_shared_folder(spark))
    assert read_folder_contents(tmp_path) == original_contents


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        get_shared_folder(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work/"}
            )
        )
        == "hdfs:///work"
    )


@pytest.mark.parametrize("pack", [False, True])
def test_bucket_round_trips_objects_with_special_names(spark, tmp_path, pack):
    land_tables(
        tmp_path,
        bucket_objects=[
            make_object_row("sec-pdf/old.pdf", "old"),
            make_object_row("other/kept", "kept"),
        ],
    )
    bucket = Lake(spark, tmp_path, pack=pack).bucket
    names = ["old.pdf", "_first.pdf", ".dot.pdf", "É: 50% [a].pdf", "deep/er.gz"]
    contents = {f"sec-pdf/{name}": name.encode() + b"\xff" for name in names} | {
        "sec-pdf/empty.pdf": b""
    }
    df = spark.createDataFrame(
        [*contents.items(), ("sec-pdf/none", None)],
        "object_path string, payload binary",
    )
    assert [row.write_error for row in bucket.put(df, replace=True).collect()] == [
        None
    ] * 7
    assert {
        row.object_path: row.payload for row in bucket.objects("pdf").collect()
    } == contents
    sizes = sorted(
        (row.object_path, row.size_bytes) for row in bucket.listing().collect()
    )
    assert sizes == [
        ("other/kept", 4),
        *sorted((path, len(content)) for path, content in contents.items()),
    ]
    assert read_folder_contents(tmp_path / "bucket") == ({} if pack else contents)


def test_put_skips_existing_files_stores_unsafe_paths_as_rows_and_isolates_write_errors(
    spark, tmp_path
):
    lake = Lake(spark, write_files(tmp_path / "lake", {"bucket/a/there": "old"}))
    unsafe_paths = ["/a/rooted", "a/../../../out", "a//b", "a/" + "x" * 300]
    paths = ["a/there", "a/new", "a/there/below", *unsafe_paths]
    df = spark.createDataFrame(
        [(path, b"new") for path in paths], "object_path string, payload binary"
    )
    assert values(lake.bucket.put(df).dropna(), "object_path") == ["a/there/below"]
    plain_files = {
        path: content
        for path, content in read_folder_contents(tmp_path).items()
        if not path.startswith("lake/tables/")
    }
    assert plain_files == {"lake/bucket/a/there": b"old", "lake/bucket/a/new": b"new"}
    stored_objects = dict(values(lake.bucket.objects(), "object_path", "payload"))
    assert stored_objects == dict.fromkeys(["a/new", *unsafe_paths], b"new") | {
        "a/there": b"old"
    }


@pytest.mark.parametrize("name", ["filing_feed", "ticker_reference", "price_bars"])
def test_json_lines_input_matches_parquet(spark, odd_folder, tmp_path, name):
    expected = to_records(Lake(spark, odd_folder).read(name))
    lines = [
        json.dumps(
            {key: value for key, value in row.items() if value is not None}, default=str
        )
        for row in expected
    ]
    assert_same_rows(
        Lake(
            spark, write_files(tmp_path, {f"{name}.json/poll.json": "\n".join(lines)})
        ).read(name),
        expected,
    )


def test_reads_ticker_map_from_json_keyed_by_entry_number(spark, tmp_path):
    entries = {
        "10": {"ticker": "aa", "sic": 2846},
        "9": {"ticker": "AA", "sic": "100"},
        "11": {"ticker": "AA"},
    }
    lake = Lake(
        spark,
        write_files(tmp_path, {"ticker_sic_map.json": json.dumps(entries, indent=2)}),
    )
    assert [
        tuple(row)
        for row in tickers.get_bulk_sic_codes(lake.read("ticker_sic_map")).collect()
    ] == [("AA", "2846", "2846", 2)]


def test_reads_documents_with_url_encoded_filenames(spark, tmp_path):
    url = "https://filings.example/a b+c/report.htm"
    encoded_url = quote(url, safe="")
    write_files(
        tmp_path / "filing_documents.files",
        {
            f"{encoded_url}.json": '{"é":\n1}',
            f"{encoded_url}.pdf": b"%PDF\xff",
            "day2/lone.json": "{}",
        },
    )
    df = (
        Lake(spark, tmp_path)
        .read("filing_documents")
        .select("filing_url", "xbrl_json", "pdf_status", "pdf_body")
    )
    assert sorted(map(tuple, df.collect())) == [
        (url, '{"é":\n1}', 200, b"%PDF\xff"),
        ("lone", "{}", None, None),
    ]


def test_each_bar_csv_is_parsed_with_its_own_header(spark, tmp_path):
    files = {
        "BB.B.csv": "Date,Close,Volume\r\n2024-05-01 00:00:00-04:00,10.5,1200\r\n",
        "mixed.csv": 'open_text,ticker,bar_time\n"9",AA,2024-05-02\n\n8,,2024-05-03\n',
    }
    write_files(tmp_path / "price_bars.csv", files)
    df = bars.standardize(Lake(spark, tmp_path).read("price_bars")).orderBy(
        "price_time"
    )
    assert [
        tuple(row.values())
        for row in to_records(
            df.select("ticker", "price_time", "open_price", "adj_close", "volume")
        )
    ] == [
        ("BB.B", instant("2024-05-01T04:00:00"), None, 10.5, 1200),
        ("AA", instant("2024-05-02"), 9.0, None, None),
        (None, instant("2024-05-03"), 8.0, None, None),
    ]


def test_bar_ids_preserve_row_order_across_file_splits(spark, tmp_path):
    small_partition_session = spark.newSession()
    small_partition_session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    lines = ["DATE,2024-05-01,7"] * 2 + [
        f"AA,2024-05-01,{close}" for close in range(60)
    ]
    lake = Lake(
        small_partition_session,
        write_files(
            tmp_path,
            {"price_bars.csv/a.csv": "\n".join(["", "ticker,date,close", *lines])},
        ),
    )
    rows = lake.read("price_bars").orderBy("bar_id").collect()
    assert [f"{row.ticker},{row.bar_time},{row.close_text}" for row in rows] == lines
    assert len({row.bar_id for row in rows}) == len(lines)


def test_lake_falls_back_to_default_sic_ranges(spark, tmp_path):
    codes_df = spark.createDataFrame([("2834",), ("1900",)], "code string")
    classified_df = tickers.classify(
        codes_df, Lake(spark, tmp_path).read("sic_ranges"), "code"
    )
    industries = (
        classified_df.select("code", "first_rule.industry", "narrowest_rule.industry")
        .orderBy("code")
        .collect()
    )
    assert list(map(tuple, industries)) == [
        ("1900", None, None),
        ("2834", "Manufacturing", "Pharmaceutical Preparations"),
    ]
