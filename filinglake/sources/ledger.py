"""Incremental file ingestion: read only the files that are new or changed since the last run.

A ledger tracks the input files each reader has processed by path, size and modification time. Unlike a timestamp
watermark, this also detects late-arriving files with old timestamps, and files that were overwritten or appended to.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.operators.rows import create_empty_df
from filinglake.schemas import INPUTS
from filinglake.sources import landed
from filinglake.sources.files import FileSystemClient, literal
from filinglake.sources.table import Table


@dataclass(frozen=True)
class PendingFiles:
    """The ``files`` awaiting processing, their ``count``, and their ``rows`` with a file_path column."""

    count: int
    files: DataFrame
    rows: DataFrame


class FileLedger:
    """Tracks which files at ``path`` a ``reader`` has processed, in a table shared by all readers of the input.

    Files are recorded only after their rows are written. If the job stops in between, they are read again.
    """

    def __init__(
        self, table: Table, name: str, path: str, file_format: str, reader: str
    ):
        self._spark = table.spark
        self._table = table
        self._name = name
        self._path = path
        self._format = file_format
        self._reader = reader

    def open(
        self, again: DataFrame | None = None, everything: bool = False
    ) -> PendingFiles:
        """Return new and changed files, plus those whose file_path is in ``again``. No other files are opened.

        The file paths are collected on the driver, as in any Spark file scan.
        """
        processed = self._table.read().filter(
            (F.col("reader") == self._reader) & F.lit(not everything)
        )
        if again is not None:
            processed = processed.join(
                again.select("file_path").distinct(), "file_path", "left_anti"
            )
        listing = landed.list_file_metadata(self._spark, literal(self._path))
        pending = listing.join(processed, listing.columns, "left_anti").toArrow()
        return PendingFiles(
            pending.num_rows,
            self._spark.createDataFrame(pending),
            self.read(pending["file_path"].to_pylist()),
        )

    def read(self, file_paths: Sequence[str]) -> DataFrame:
        """Read rows from the given files only."""
        if not file_paths:
            return create_empty_df(
                self._spark, f"{INPUTS[self._name].ddl}, file_path string"
            )
        reader = self._spark.read
        if FileSystemClient(self._spark).is_folder(self._path):
            reader = reader.option("basePath", self._path)
        return landed.read_files(
            reader,
            self._name,
            [literal(unquote(path)) for path in file_paths],
            self._format,
        )

    def enter(self, files: DataFrame) -> None:
        """Mark the given files as processed so later runs skip them."""
        self._table.append(files.withColumn("reader", F.lit(self._reader)).coalesce(1))
