"""Access to the data lake, the root folder for job inputs and outputs.

NAME.parquet, NAME.json, NAME.csv, NAME.files   a landed input or a table's initial snapshot (read-only)
tables/NAME/                                    table data written by jobs
bucket/                                         PDFs, statements and generated text as plain files
runs/, streams/, models/                        job summaries, stream checkpoints, trained models
"""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglake.functions.paths import Layout
from filinglake.operators.rows import create_empty_df, union_all
from filinglake.schemas import INPUTS, OPTIONAL_INPUTS, TABLES, TableSpec
from filinglake.session import new_scratch_path, apply_default_settings
from filinglake.sources import landed, sic
from filinglake.sources.bucket import Bucket
from filinglake.sources.files import FileSystemClient, literal, repartition_small_scan
from filinglake.sources.ledger import FileLedger
from filinglake.sources.listing import Lister
from filinglake.sources.table import Table

FORMATS = ("parquet", "json", "csv", "files")


class Lake:
    """Access to the inputs, tables and bucket in ``folder``.

    ``locations`` overrides the paths of inputs, initial table snapshots or the ``bucket``. If ``output`` is set, all
    writes go there and ``folder`` is read-only. ``pack`` stores new bucket objects as table rows instead of files.
    ``lister`` enables listing bucket folders by key range on an object store.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        output: str | None = None,
        locations: Mapping[str, str] | None = None,
        layout: Layout = Layout(),
        pack: bool = False,
        lister: Lister | None = None,
    ):
        self.spark = apply_default_settings(spark)
        self.layout = layout
        self.files = FileSystemClient(spark)
        self.folders = [
            str(path).rstrip("/") for path in (folder, output) if path is not None
        ]
        self._locations = {
            name: str(path).rstrip("/") for name, path in (locations or {}).items()
        }
        self._pack = pack
        self._lister = lister
        self._tables: dict[str, Table] = {}
        if unknown_names := self._locations.keys() - {*INPUTS, *TABLES, "bucket"}:
            raise ValueError(
                f"no such input or table: {', '.join(sorted(unknown_names))}"
            )
        if not self.files.exists(self.folders[0]):
            raise FileNotFoundError(f"there is no lake at {self.folders[0]}")

    @classmethod
    def trial(cls, spark: SparkSession, folder: str, **options) -> "Lake":
        """Create a lake that writes to a new scratch path, so jobs can run without modifying ``folder``."""
        return cls(spark, folder, output=new_scratch_path(spark), **options)

    @property
    def output(self) -> str:
        return self.folders[-1]

    @cached_property
    def bucket(self) -> Bucket:
        tables = self.table("bucket_objects"), self.table("corrected_objects")
        return Bucket(
            *tables, self._bucket_roots(), self.layout, self._pack, self._lister
        )

    def table(self, name: str) -> Table:
        if name not in self._tables:
            folders = [f"{folder}/tables/{name}" for folder in self.folders]
            self._tables[name] = Table(
                self.spark,
                name,
                TABLES.get(name, TableSpec({})),
                folders,
                self.locate(name),
            )
        return self._tables[name]

    def locate(self, name: str) -> str | None:
        """Return the path of an input or a table's initial snapshot, or None if it is optional and missing."""
        if name in self._locations:
            if not self.files.exists(self._locations[name]):
                raise FileNotFoundError(f"{name} is not at {self._locations[name]}")
            return self._locations[name]
        paths = (
            f"{self.folders[0]}/{name}.{extension}"
            for extension in (FORMATS if name in INPUTS else FORMATS[:1])
        )
        path = next(filter(self.files.exists, paths), None)
        if path is None and name in INPUTS and name not in OPTIONAL_INPUTS:
            raise FileNotFoundError(f"{self.folders[0]} has no {name}")
        return path

    def read(self, name: str, spread: bool = False) -> DataFrame:
        """Read an input or a table. Set ``spread`` to repartition small scans before expensive parsing."""
        if spread:
            return repartition_small_scan(self.read(name))
        if name not in INPUTS:
            return self.table(name).read()
        if path := self.locate(name):
            return landed.read_input(self.spark, name, literal(path), _format(path))
        return (
            sic.build_default_rules(self.spark)
            if name == "sic_ranges"
            else create_empty_df(self.spark, INPUTS[name].ddl)
        )

    def ledger(self, name: str, reader: str) -> FileLedger:
        """Return the ledger that tracks which of an input's landed files ``reader`` has processed."""
        path = self.locate(name)
        return FileLedger(
            self.table(f"{name}_ledger"), name, path, _format(path), reader
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a landed input as a streaming file source."""
        path = self.locate(name)
        return landed.stream_input(
            self._stream_reader(files_per_batch),
            name,
            _to_glob_pattern(path),
            _format(path),
        )

    def stream_bucket(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream incoming bucket objects, whether stored as rows of ``bucket_objects`` or as plain files."""
        schema = TABLES["bucket_objects"].ddl
        packed_path = (
            self.locate("bucket_objects") or f"{self.folders[0]}/bucket_objects.parquet"
        )
        # Table rewrites add no new objects, so only appends are monitored.
        append_patterns = (
            f"{literal(folder)}/tables/{{bucket,corrected}}_objects/*-append*"
            for folder in self.folders
        )
        streams = [
            landed.read_records(
                self._stream_reader(files_per_batch), schema, pattern, "parquet"
            )
            for pattern in (_to_glob_pattern(packed_path), *append_patterns)
        ]
        for root in self._bucket_roots():
            files_df = landed.read_binary_files(
                self._stream_reader(files_per_batch), _to_glob_pattern(root)
            )
            relative_path = F.substr("path", F.lit(len(self.files.qualified(root)) + 2))
            streams.append(
                files_df.select(
                    relative_path, "length", "modificationTime", "content"
                ).toDF(*streams[0].columns)
            )
        return union_all(streams)

    def _bucket_roots(self) -> list[str]:
        roots = [f"{folder}/bucket" for folder in self.folders]
        return [self._locations.get("bucket", roots[0]), *roots[1:]]

    def _stream_reader(self, files_per_batch: int | None):
        # By default, a file stream ignores files more than a week older than the latest file it has seen.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        return (
            reader.option("maxFilesPerTrigger", files_per_batch)
            if files_per_batch
            else reader
        )


def _format(path: str) -> str:
    extension = path.rpartition(".")[2]
    return extension if extension in FORMATS else "parquet"


def _to_glob_pattern(path: str) -> str:
    """Convert a path to an exact-match glob, so a stream accepts a single file or a folder that does not exist yet."""
    folder, _, name = path.rpartition("/")
    return f"{literal(folder or '.')}/{{{literal(name)}}}"
