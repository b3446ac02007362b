"""Object storage for each filing's PDF, statements and generated text."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.functions.paths import Layout
from filinglake.operators.counts import Counts
from filinglake.operators.joins import broadcast_if_fits, flag_present, prefilter
from filinglake.operators.ranking import last_per_key
from filinglake.operators.rows import union_all
from filinglake.session import materialize
from filinglake.sources.files import FileSystemClient, repartition_small_scan
from filinglake.sources.listing import Lister, list_files
from filinglake.sources.objects import can_be_file, read_files, write_files
from filinglake.sources.table import Table


@dataclass(frozen=True)
class BucketSnapshot:
    """Snapshot of selected bucket folders at listing time: table ``rows`` with payloads, and any plain ``files``."""

    rows: Callable[[bool], DataFrame]
    files: DataFrame | None
    roots: Sequence[str]

    @property
    def listing(self) -> DataFrame:
        """The object_path, size_bytes and modified_at of every object."""
        metadata_df = self.rows(False).drop("payload")
        return (
            metadata_df
            if self.files is None
            else metadata_df.unionByName(self.files.drop("root_no"))
        )

    def objects(self, wanted: DataFrame | None = None) -> DataFrame:
        """Return the listing with each ``payload``. If given, ``wanted`` limits file reads to its object_path values."""

        def prefilter_by_path(df: DataFrame) -> DataFrame:
            return df if wanted is None else prefilter(df, wanted.select("object_path"))

        if self.files is None:
            return prefilter_by_path(self.rows(True))
        return prefilter_by_path(self.rows(True)).unionByName(
            read_files(prefilter_by_path(self.files), self.roots).drop("root_no")
        )


class Bucket:
    """Object store backed by plain files under ``roots``, rows in a ``packed`` table, or both.

    Plain files are compatible with other tools; rows are faster to read at scale. New objects are written as files in
    the last root, or as rows if ``pack`` is set or their path is not a valid file path. Replacement rows go to the
    ``corrected`` table. For duplicate paths, files override rows, and later roots or corrections override earlier ones.

    Listings are not cached, so each one reflects all additions, overwrites and deletions, including external ones.
    """

    def __init__(
        self,
        packed: Table,
        corrected: Table,
        roots: Sequence[str],
        layout: Layout,
        pack: bool = False,
        lister: Lister | None = None,
    ):
        self.layout = layout
        self._packed = packed
        self._corrected = corrected
        self._roots = roots
        self._pack = pack
        self._lister = lister
        self._files = FileSystemClient(packed.spark)

    def look(self, *kinds: str) -> BucketSnapshot:
        """Take a snapshot of the folders for the given object kinds, or of the whole bucket if none are given."""
        folders = [self.layout.folder(kind) for kind in kinds] or [""]
        prefix_filter = F.lit(False)
        for folder in folders:
            prefix_filter |= F.col("object_path").startswith(folder)
        packed_df = self._packed.read()
        files_df = self._list(folders)
        corrected_df = (
            self._corrected.read().filter(prefix_filter)
            if self._corrected.exists()
            else None
        )
        corrected_paths_df, file_paths_df = (
            None if df is None else broadcast_if_fits(df.select("object_path"))
            for df in (corrected_df, files_df)
        )

        def read_rows(for_parsing: bool) -> DataFrame:
            objects_df = (
                repartition_small_scan(packed_df) if for_parsing else packed_df
            ).filter(prefix_filter)
            if corrected_df is not None:
                latest_df = last_per_key(corrected_df, ["object_path"], ["modified_at"])
                objects_df = union_all(
                    [
                        objects_df.join(corrected_paths_df, "object_path", "left_anti"),
                        latest_df,
                    ]
                )
            return (
                objects_df
                if files_df is None
                else objects_df.join(file_paths_df, "object_path", "left_anti")
            )

        return BucketSnapshot(read_rows, files_df, self._roots)

    def listing(self, *kinds: str) -> DataFrame:
        return self.look(*kinds).listing

    def objects(self, *kinds: str) -> DataFrame:
        return self.look(*kinds).objects()

    def put(self, df: DataFrame, replace: bool = False) -> DataFrame:
        """Write each non-null ``payload`` to its ``object_path``. The caller must check that the path is unused.

        With ``replace``, existing objects are overwritten, and those stored as files remain files. Returns the
        materialized input rows with a ``write_error`` column in place of the payload.
        """
        if not self._pack:
            df = df.withColumn("_is_file", can_be_file("object_path"))
        elif replace and (files_df := self._list([""])) is not None:
            df = flag_present(df, files_df, ["object_path"], "_is_file")
        else:
            df = materialize(df)
            self._add_rows(df, replace)
            return df.drop("payload").withColumn(
                "write_error", F.lit(None).cast("string")
            )

        payload_cols = {
            "payload": F.expr("if(_is_file, payload, NULL)"),
            "_row": F.expr("if(_is_file, NULL, payload)"),
        }
        counts = Counts(as_rows=F.count("_row"))
        results_df = materialize(
            write_files(
                df.withColumns(payload_cols).drop("_is_file"), self._roots[-1], replace
            ),
            counts,
        )
        if counts["as_rows"]:
            self._add_rows(results_df.withColumnRenamed("_row", "payload"), replace)
        return results_df.drop("_row")

    def _add_rows(self, objects_df: DataFrame, replace: bool) -> None:
        objects_df = (
            objects_df.select("object_path", "payload")
            .dropna()
            .dropDuplicates(["object_path"])
        )
        objects_df = objects_df.withColumns(
            {"size_bytes": F.length("payload"), "modified_at": F.current_timestamp()}
        )
        (self._corrected.append if replace else self._packed.append_new)(objects_df)

    def _list(self, folders: Sequence[str]) -> DataFrame | None:
        candidates = (
            (root_no, root, folder)
            for root_no, root in enumerate(self._roots)
            for folder in folders
        )
        existing = [
            (root_no, folder)
            for root_no, root, folder in candidates
            if self._files.exists(f"{root}/{folder}")
        ]
        if not existing:
            return None
        files_df = list_files(self._packed.spark, self._roots, existing, self._lister)
        return (
            files_df
            if len({root_no for root_no, _ in existing}) == 1
            else last_per_key(files_df, ["object_path"], ["root_no"])
        )
