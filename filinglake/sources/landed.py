"""Readers for raw data from external sources. Each input is returned in its declared schema, regardless of format."""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from filinglake.functions import csv
from filinglake.functions.paths import stem
from filinglake.functions.text import null_if_empty, decode_utf8
from filinglake.functions.times import parse_time
from filinglake.operators.joins import join_dimension
from filinglake.schemas import INPUTS
from filinglake.session import materialize

Reader = DataFrameReader | DataStreamReader

# Maps each bar column to the lowercase header name used by quote vendors.
VENDOR_BAR_HEADERS = {
    "bar_time": "date",
    "open_text": "open",
    "high_text": "high",
    "low_text": "low",
    "close_text": "close",
    "volume_text": "volume",
}


def read_input(
    spark: SparkSession, name: str, path: str, file_format: str
) -> DataFrame:
    """Read all data for the named input from a path."""
    special_reader = _SPECIAL_READERS.get((name, file_format))
    return (
        special_reader(spark, path)
        if special_reader
        else read_records(spark.read, INPUTS[name].ddl, path, file_format)
    )


def read_files(
    reader: DataFrameReader, name: str, paths: list[str], file_format: str
) -> DataFrame:
    """Read the given files of a record-based input and add a ``file_path`` column."""
    if (name, file_format) == ("price_bars", "csv"):
        return read_bar_csv_files(reader, paths)
    return read_records(reader, INPUTS[name].ddl, paths, file_format).select(
        "*", "_metadata.file_path"
    )


def list_file_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Return file_path, size_bytes and modified_at for the files Spark discovers at a path, without opening them."""
    files = spark.read.load(path, "binaryFile")
    return files.select(
        *(f"_metadata.file_{field}" for field in ("path", "size", "modification_time"))
    ).toDF("file_path", "size_bytes", "modified_at")


def stream_input(
    reader: DataStreamReader, name: str, path: str, file_format: str
) -> DataFrame:
    """Stream the named input as its files arrive at a path."""
    if (name, file_format) == ("filing_documents", "files"):
        return read_statement_documents(reader, path)
    if (name, file_format) in _SPECIAL_READERS:
        raise ValueError(f"{name} cannot be streamed from {file_format}")
    return read_records(reader, INPUTS[name].ddl, path, file_format)


def read_records(
    reader: Reader, schema: str, path: str | list[str], file_format: str
) -> DataFrame:
    """Read Parquet or JSON Lines (missing columns are null), or CSV (the header must match the schema exactly)."""
    if file_format not in ("parquet", "json", "csv"):
        raise ValueError(f"cannot read {path} as {file_format}")
    return reader.load(
        path,
        file_format,
        schema,
        timeZone="UTC",
        header=True,
        enforceSchema=False,
        escape='"',
    )


def read_binary_files(reader: Reader, path: str, pattern: str = "*") -> DataFrame:
    """Recursively read the files in a directory as path, modificationTime, length and content."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return reader.load(
        path, "binaryFile", schema, recursiveFileLookup=True, pathGlobFilter=pattern
    )


def ticker_map_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON objects of {ticker, sic} entries keyed by entry ID."""
    entries = F.from_json("value", "map<string, struct<ticker: string, sic: string>>")
    exploded = spark.read.text(path, wholetext=True).select(F.explode(entries))
    return exploded.select(
        F.col("key").try_cast("bigint").alias("entry_id"), "value.*"
    ).dropna(subset="entry_id")


def read_statement_documents(reader: Reader, path: str) -> DataFrame:
    """Read one statement document per file, named ``<percent-encoded filing URL>.json``."""
    return read_binary_files(reader, path, "*.json").select(
        _filing_url_from_path(), decode_utf8("content").alias("xbrl_json")
    )


def document_files(spark: SparkSession, path: str) -> DataFrame:
    """Read statement documents and full outer join them to the ``.pdf`` files with the same base name."""
    pdfs = read_binary_files(spark.read, path, "*.pdf").select(
        _filing_url_from_path(),
        F.lit(200).alias("pdf_status"),
        F.lit("application/pdf").alias("pdf_media_type"),
        F.col("content").alias("pdf_body"),
    )
    return read_statement_documents(spark.read, path).join(pdfs, "filing_url", "full")


def read_bar_csv_files(reader: DataFrameReader, path: str | list[str]) -> DataFrame:
    """Read price bars from CSV files, resolving declared or vendor column names from each file's own header.

    The header is the first non-blank line. Missing value columns are null. If absent, ticker defaults to the file name,
    fetched_at to the file's modification time, and bar_id to the row's position in the file plus an offset hashed from
    the file path.
    """
    lines = reader.text(path).filter("value != ''")
    lines = lines.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "_metadata.file_modification_time",
        F.monotonically_increasing_id().alias("line"),
        csv.cells(F.btrim("value", F.lit("\N{BYTE ORDER MARK}"))).alias("cells"),
    )
    # Line IDs are consecutive within a file block. A block has fewer lines than bytes, so positions never overlap.
    lines = materialize(lines)
    block_key = ["file_path", "file_block_start"]
    blocks = lines.groupBy(*block_key).agg(
        F.min("line").alias("first_line"), F.min_by("cells", "line").alias("header")
    )
    header = F.first("header").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    blocks = blocks.withColumn("header", header).withColumn(
        "header", F.expr("transform(header, h -> lower(trim(h)))")
    )
    blocks = blocks.withColumn(
        "header_at", F.min("file_block_start").over(Window.partitionBy("file_path"))
    )
    position = F.col("file_block_start") + F.col("line") - F.col("first_line")
    bars = join_dimension(lines, blocks, block_key, "inner", spread_by="line").filter(
        position > F.col("header_at")
    )

    def get_cell(name: str) -> Column:
        return null_if_empty(
            F.get("cells", F.array_position("header", name).cast("int") - 1)
        )

    values = {
        name: F.coalesce(get_cell(name), get_cell(vendor_name))
        for name, vendor_name in VENDOR_BAR_HEADERS.items()
    }
    values["bar_time"] = F.regexp_replace(values["bar_time"], r"^(.{10}) ", "$1T")
    generated_id = F.shiftrightunsigned(F.xxhash64("file_path"), 2) + position
    return bars.select(
        F.coalesce(get_cell("bar_id").try_cast("bigint"), generated_id).alias("bar_id"),
        F.coalesce(parse_time(get_cell("fetched_at")), "file_modification_time").alias(
            "fetched_at"
        ),
        F.when(F.array_contains("header", "ticker"), get_cell("ticker"))
        .otherwise(F.try_url_decode(stem("file_path")))
        .alias("ticker"),
        *(value.alias(name) for name, value in values.items()),
        "file_path",
    )


def _filing_url_from_path() -> Column:
    return F.coalesce(F.try_url_decode(stem("path")), stem("path")).alias("filing_url")


_SPECIAL_READERS = {
    ("ticker_sic_map", "json"): ticker_map_documents,
    ("filing_documents", "files"): document_files,
    ("price_bars", "csv"): lambda spark, path: read_bar_csv_files(
        spark.read, path
    ).drop("file_path"),
}
