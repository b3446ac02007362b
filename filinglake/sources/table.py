"""Versioned tables stored as one plain Parquet folder per write, so an interrupted job cannot corrupt them.

A version is committed once its ``_SUCCESS`` marker exists. It appends rows, replaces earlier versions, or overwrites
some of their partitions. Files are never modified or deleted, and there is no merge-on-read.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglake.operators.counts import Counts
from filinglake.operators.joins import anti_join, prefilter
from filinglake.operators.rows import create_empty_df, union_all
from filinglake.schemas import BUCKET_KEY, TableSpec
from filinglake.session import materialize
from filinglake.sources.colocated import get_bucket_count, read_bucketed, write_bucketed
from filinglake.sources.files import FileSystemClient, literal

COMPACTED = "compacted"

_FOLDER_PATTERN = re.compile(r"/(\d{8})-([a-z]+)(?:-([^/]+))?$")
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


class SchemaMismatchError(ValueError):
    """A stored table is missing a declared column or contains a version of an unknown kind."""


class ConcurrentWriteError(RuntimeError):
    """Another writer modified the table concurrently. Nothing was committed, and the job can be retried."""


@dataclass(frozen=True, order=True)
class Version:
    """A single write, parsed from its folder name. ``kind`` is append, replace or overwrite (of partitions)."""

    number: int
    kind: str
    label: str
    path: str


class Table:
    """A table made of an optional read-only ``seed`` and the versions in ``folders``. Writes go to the last folder.

    Each write returns its input rows as stored, and collects any ``counts`` while writing. Writes with a ``label`` are
    idempotent, so it is safe to resume a run or replay a micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        spec: TableSpec,
        folders: Sequence[str],
        seed: str | None = None,
    ):
        self.spark = spark
        self.name = name
        self.spec = spec
        self._folders = folders
        self._seed = seed
        self._files = FileSystemClient(spark)
        self._schema = spec.ddl or None
        self._seen: set[Version] | None = None

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return self._found("*/_SUCCESS")

    def exists(self) -> bool:
        return self._seed is not None or bool(self.versions())

    @property
    def version(self) -> int:
        """The latest committed version number, or 0 if there is none."""
        return max((version.number for version in self.versions()), default=0)

    def folder_count(self) -> int:
        """Return the number of folders scanned when reading the table."""
        return len(self._live())

    def rests_on_seed(self) -> bool:
        """Return whether the table still reads from its seed, which is neither partitioned nor bucketed."""
        return self._seed is not None and all(
            version.kind != "replace" for version in self.versions()
        )

    def read(self, before: int | str | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot before the given version number or label.

        Later writes do not affect the result. A declared table that does not exist yet reads as empty.
        """
        return self.read_partitioned(before).drop(*self.spec.derived)

    def read_partitioned(self, before: int | str | None = None) -> DataFrame:
        """Read the table with its partition columns, so filters and joins on them can use partition pruning."""
        scans, paths, overwritten = [], [], []
        for version in reversed(self._live(before)):
            paths.append(version.path)
            if version.kind == "overwrite":
                scans.append(self._scan(paths, without=overwritten))
                paths = []
                overwritten = overwritten + self._marker(version)["partitions"]
        return union_all([self._scan(paths, without=overwritten), *scans])

    def read_bucketed(self) -> DataFrame:
        """Read the table with its ``bucket_key``, avoiding a shuffle on it if active versions share a bucket count."""
        active_versions = self._live()
        bucket_counts = {
            version.number and self._marker(version).get("buckets")
            for version in active_versions
        }
        if len(bucket_counts) != 1 or not (num_buckets := bucket_counts.pop()):
            return self.read().withColumn(BUCKET_KEY, F.expr(self.spec.bucket_by))
        schema = f"{self.spec.ddl}, {BUCKET_KEY} string"
        return union_all(
            read_bucketed(self.spark, version.path, schema, BUCKET_KEY, num_buckets)
            for version in active_versions
        )

    def written(self, label: str) -> DataFrame | None:
        """Return the rows of the version with this label, or None if it has not been committed."""
        versions = [version for version in self.versions() if version.label == label]
        return self.rows_of(versions) if versions else None

    def rows_of(self, versions: Sequence[Version]) -> DataFrame:
        return self._scan([version.path for version in versions]).drop(
            *self.spec.derived
        )

    def check(self) -> None:
        """Raise if the seed is missing a declared column. This check also runs on every write."""
        if self._missing_columns:
            raise SchemaMismatchError(
                f"table {self.name} at {self._seed} lacks {', '.join(self._missing_columns)}"
            )

    def create(self) -> None:
        """Create an empty declared table if it does not exist. For a bucketed table, rewrite any seed into buckets."""
        if not self.exists() or (self.spec.bucket_by and self.rests_on_seed()):
            self.compact()

    def append(
        self, df: DataFrame, label: str = "", counts: Counts | None = None
    ) -> DataFrame:
        return self._write("append", self._complete(df), label, counts)

    def arranged(self, df: DataFrame) -> DataFrame:
        """Add a partitioned table's derived columns and range-partition the rows by its ``file_order``.

        The result can be grouped by those columns and passed to ``append_arranged`` without another shuffle.
        """
        return self._with_derived(df).repartitionByRange(*self.spec.file_order)

    def append_arranged(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append the output of ``arranged`` without a shuffle. Each task writes only to adjacent partitions."""
        return self._write("append", self._complete(df), label, None, is_arranged=True)

    def append_new(
        self, df: DataFrame, label: str = "", counts: Counts | None = None
    ) -> DataFrame:
        """Append only the rows whose key is not already in the table."""
        if self.exists():
            df = anti_join(
                df.select("*", self._key()), self.read().select(self._key()), ["_key"]
            ).drop("_key")
        return self.append(df, label, counts)

    def replace(
        self, df: DataFrame, label: str = "", counts: Counts | None = None
    ) -> DataFrame:
        """Replace the table's contents. Fail if another writer has committed since this instance last read it."""
        return self._write("replace", self._complete(df), label, counts)

    def upsert(
        self,
        df: DataFrame,
        label: str = "",
        counts: Counts | None = None,
        instead_of: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert rows by key or, if ``instead_of`` is given, replace those stored rows with ``df``.

        Unchanged rows are copied to the new version. In a partitioned table, only affected partitions are rewritten.
        """
        input_counts = Counts("rows")
        counts = counts or Counts()
        df = materialize(counts.watch(self._complete(df)), input_counts)
        if not self.exists() or (
            not input_counts["rows"] if instead_of is None else instead_of.isEmpty()
        ):
            self.append(df, label)
        else:
            to_replace = df if instead_of is None else instead_of
            existing = self.read_partitioned()
            affected_partitions = None
            if self.spec.partition_by:
                partitions_df = (
                    self._with_derived(union_all([df, to_replace]))
                    .select(self._partition())
                    .distinct()
                )
                affected_partitions = [row[0] for row in partitions_df.collect()]
                existing = existing.filter(self._partition().isin(affected_partitions))
            unchanged = prefilter(
                existing, to_replace.select(self._key()), self._key(), how="left_anti"
            )
            self._write(
                "overwrite" if affected_partitions else "replace",
                union_all([unchanged, df]),
                label,
                None,
                affected_partitions,
            )
        return counts.settle(df)

    def compact(self, counts: Counts | None = None) -> DataFrame:
        """Compact the table into a single folder that any Parquet reader can load."""
        df = self.read()
        if self.spec.cluster_by and not self.spec.partition_by:
            df = df.repartitionByRange(*self.spec.cluster_by).sortWithinPartitions(
                *self.spec.cluster_by
            )
        return self._write("replace", df, f"{COMPACTED}-{self.version}", counts)

    @cached_property
    def _missing_columns(self) -> list[str]:
        stored_columns = (
            self.spark.read.parquet(literal(self._seed)).columns
            if self._seed
            else self.spec.columns
        )
        return [name for name in self.spec.columns if name not in stored_columns]

    def _write(
        self,
        kind: str,
        df: DataFrame,
        label: str,
        counts: Counts | None,
        partitions: list[str] | None = None,
        is_arranged: bool = False,
    ) -> DataFrame:
        self.check()
        spec = self.spec
        counts = counts or Counts()
        commit_metadata = {"partitions": partitions} if partitions else {}
        if label and (committed_df := self.written(label)) is not None:
            return counts.settle(committed_df)
        if spec.columns:
            cast_exprs = (
                f"CAST({name} AS {spec.columns[name]}) AS {name}"
                for name in spec.columns
            )
            df = df.selectExpr(*cast_exprs, *(spec.derived if is_arranged else ()))
        else:
            self._schema = df.schema
        # Uncommitted folders keep their version numbers, so a new write never collides with their files.
        number = max((version.number for version in self._found("*")), default=0) + 1
        path = f"{self._folders[-1]}/{number:08d}-{kind}" + (
            f"-{quote(label, safe='')}" if label else ""
        )
        version = Version(number, kind, label, self._files.qualified(path))

        if spec.bucket_by:
            commit_metadata["buckets"] = get_bucket_count(self.spark)
            df = df.withColumn(BUCKET_KEY, F.expr(spec.bucket_by)).repartition(
                commit_metadata["buckets"], BUCKET_KEY
            )
            write_bucketed(
                counts.watch(df),
                version.path,
                BUCKET_KEY,
                commit_metadata["buckets"],
                **_NO_SUCCESS_MARKER_OPTIONS,
            )
        elif spec.partition_by:
            if not is_arranged:
                df = self._with_derived(df).hint("rebalance", *spec.partition_by)
            df = counts.watch(df).sortWithinPartitions(*spec.file_order)
            df.write.options(**_NO_SUCCESS_MARKER_OPTIONS).parquet(
                path, partitionBy=list(spec.partition_by)
            )
        else:
            counts.watch(df).write.options(**_NO_SUCCESS_MARKER_OPTIONS).parquet(path)
        self._mark(version, commit_metadata)
        return counts.settle(self.rows_of([version]))

    def _mark(self, version: Version, commit_metadata: dict) -> None:
        """Commit a version. Raise if it would supersede, duplicate or be superseded by a concurrent write."""
        seen_versions, self._seen = self._seen, (
            None if version.kind != "append" else self._seen
        )
        for other in self.versions():
            is_superseded = other.kind != "append" and other.number > version.number
            supersedes_unseen = (
                version.kind != "append"
                and seen_versions is not None
                and other not in seen_versions
            )
            if (
                is_superseded
                or supersedes_unseen
                or (version.label and other.label == version.label)
            ):
                raise ConcurrentWriteError(
                    f"table {self.name} was changed by another writer: {other.path}"
                )
        self._files.write_text(f"{version.path}/_SUCCESS", json.dumps(commit_metadata))
        if self._seen is not None:
            self._seen.add(version)

    def _marker(self, version: Version) -> dict:
        return json.loads(self._files.read_text(f"{version.path}/_SUCCESS") or "{}")

    def _found(self, pattern: str) -> list[Version]:
        paths = (
            path
            for folder in self._folders
            for path in self._files.glob(f"{literal(folder)}/{pattern}")
        )
        matches = filter(
            None,
            (_FOLDER_PATTERN.search(path.removesuffix("/_SUCCESS")) for path in paths),
        )
        return sorted(
            Version(int(match[1]), match[2], unquote(match[3] or ""), match.string)
            for match in matches
        )

    def _live(self, before: int | str | None = None) -> list[Version]:
        """Return the committed versions from the latest replace onward, treating the seed as version 0."""
        versions, active_versions = self.versions(), (
            [Version(0, "replace", "", self._seed)] if self._seed else []
        )
        self._seen = set(versions) if before is None else self._seen
        for version in versions:
            if version.label == before or (
                isinstance(before, int) and version.number >= before
            ):
                break
            active_versions = (
                [version] if version.kind == "replace" else [*active_versions, version]
            )
        if unknown_paths := [
            version.path
            for version in active_versions
            if version.kind not in ("append", "replace", "overwrite")
        ]:
            raise SchemaMismatchError(
                f"table {self.name} has a folder of an unknown kind: {unknown_paths[0]}"
            )
        return active_versions

    def _complete(self, df: DataFrame) -> DataFrame:
        """Add not-null checks that fail the write if a required column is null."""
        for name in self.spec.required:
            df = df.withColumn(
                name,
                F.coalesce(name, F.raise_error(f"{self.name}.{name} must not be null")),
            )
        return df

    def _key(self) -> Column:
        return F.struct(
            *(
                F.expr(key_expr).alias(f"part_{i}")
                for i, key_expr in enumerate(self.spec.key)
            )
        ).alias("_key")

    def _partition(self) -> Column:
        return F.concat_ws("/", *self.spec.partition_by)

    def _with_derived(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: F.expr(sql) for name, sql in self.spec.derived.items()}
        )

    def _scan(self, paths: list[str], without: Sequence[str] = ()) -> DataFrame:
        if self._schema is None:
            if not paths:
                raise FileNotFoundError(f"table {self.name} has not been written yet")
            self._schema = self.spark.read.parquet(literal(paths[0])).schema
        if not self.spec.partition_by:
            return self._parquet(paths, self._schema)
        df = self._with_derived(
            self._parquet([path for path in paths if path == self._seed], self._schema)
        )
        version_paths = [path for path in paths if path != self._seed]
        # Without this option, Spark rejects partition directories under multiple base paths.
        df = df.unionByName(
            self._parquet(version_paths, df.schema, ignoreInvalidPartitionPaths=True)
        )
        return df.filter(~self._partition().isin(list(without)))

    def _parquet(self, paths: list[str], schema, **options) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .options(**options)
            .parquet(*map(literal, paths))
        )
