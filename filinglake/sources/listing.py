"""Distributed, recursive listing of a bucket's files with their current sizes and modification times.

Work is split by key range where the store supports it. An object store can start a listing at any key, so each task
lists one page of its range and splits the remainder into subranges. A file system only exposes a directory's names as
a single stream, so those are emitted without metadata, and the expensive per-file stat calls then run in parallel
tasks, partitioned by range.
"""

import contextlib
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import datetime
from itertools import batched, islice, pairwise, takewhile

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglake.operators.counts import Counts
from filinglake.operators.rows import union_all
from filinglake.session import materialize
from filinglake.sources.objects import HIDDEN_PREFIXES, open_root

# Takes a root and a relative path, and yields (path, size, modification time) for each later object, in key order.
Lister = Callable[[str, str], Iterable[tuple[str, int, datetime]]]

# Approximate number of files each task lists or stats.
NAMES_PER_TASK = 20_000

_MAX_UNICODE_CHAR = chr(0x10FFFF)
_MAX_BRANCHES = 64
_RANGES_PER_TASK = 16

# A row with ``up_to`` set is not a file but a pending key range, (object_path, up_to].
_ENTRY_SCHEMA = pa.schema(
    {
        "root_no": pa.int32(),
        "object_path": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
        "up_to": pa.string(),
    }
)


def list_files(
    spark: SparkSession,
    roots: Sequence[str],
    folders: Sequence[tuple[int, str]],
    lister: Lister | None = None,
) -> DataFrame:
    """Return a materialized listing (root_no, object_path, size_bytes, modified_at) of the roots' given folders."""
    parallelism = spark.sparkContext.defaultParallelism
    page_size = NAMES_PER_TASK

    def expand_range(
        root_no: int, path: str, size: None, modified_at: None, up_to: str
    ) -> Iterator[tuple]:
        entries = (
            _paginate_range(lister(roots[root_no], path), up_to, page_size)
            if lister
            else _list_children(roots[root_no], path)
        )
        return ((root_no, *entry) for entry in entries)

    def stat_file(root_no: int, path: str, *unused: None) -> Iterator[tuple]:
        with contextlib.suppress(FileNotFoundError):
            file_stat = os.stat(f"{open_root(roots[root_no])[1]}/{path}")
            yield root_no, path, file_stat.st_size, file_stat.st_mtime_ns // 1000, None

    ranges = spark.createDataFrame(
        pa.Table.from_batches(
            [
                _to_record_batch(
                    (root_no, *_full_key_range(path)) for root_no, path in folders
                )
            ]
        )
    )
    listings = []
    num_ranges = len(folders)
    num_to_stat = 0
    while num_ranges:
        num_tasks = max(min(parallelism, num_ranges), num_ranges // _RANGES_PER_TASK)
        counts = Counts(
            ranges=F.count("up_to"),
            names=F.expr("count_if(up_to IS NULL AND size_bytes IS NULL)"),
        )
        entries = materialize(
            _flat_map_entries(ranges.repartition(num_tasks), expand_range), counts
        )
        listings.append(entries.filter("up_to IS NULL"))
        ranges = entries.dropna(subset="up_to")
        num_ranges = counts["ranges"]
        num_to_stat = num_to_stat + counts["names"]

    files = union_all(listings)
    if num_to_stat:
        files_to_stat = files.filter("size_bytes IS NULL").repartitionByRange(
            max(parallelism, num_to_stat // page_size), "object_path"
        )
        files = materialize(
            _flat_map_entries(files_to_stat, stat_file).union(
                files.dropna(subset="size_bytes")
            )
        )
    # Union with an empty RDD, which has no size estimate, so Spark doesn't assume the listing is as small as its input.
    return files.union(
        spark.createDataFrame(spark.sparkContext.emptyRDD(), files.schema)
    ).drop("up_to")


def _flat_map_entries(
    entries: DataFrame, func: Callable[..., Iterator[tuple]]
) -> DataFrame:
    """Flat-map ``func`` over the entries, one Arrow batch at a time."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for entry in zip(*batch.to_pydict().values())
            for result in func(*entry)
        )
        return map(_to_record_batch, batched(results, 10_000))

    return entries.mapInArrow(map_batches, entries.schema)


def _to_record_batch(entries: Iterable[tuple]) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*entries)), schema=_ENTRY_SCHEMA)


def _full_key_range(folder: str) -> tuple:
    return folder, None, None, folder + _MAX_UNICODE_CHAR


def _list_children(root: str, folder: str) -> Iterator[tuple]:
    """Yield a folder's direct children. Remote listings include size and modification time; local ones omit them."""
    filesystem, base = open_root(root)
    if not isinstance(filesystem, fs.LocalFileSystem):
        for info in filesystem.get_file_info(
            fs.FileSelector(f"{base}/{folder}".rstrip("/"), allow_not_found=True)
        ):
            if not info.is_file:
                yield _full_key_range(f"{folder}{info.base_name}/")
            elif _is_visible(info.base_name):
                yield folder + info.base_name, info.size, info.mtime_ns // 1000, None
    elif os.path.isdir(f"{base}/{folder}"):
        for entry in os.scandir(f"{base}/{folder}"):
            if entry.is_dir():
                yield _full_key_range(f"{folder}{entry.name}/")
            elif entry.is_file() and _is_visible(entry.name):
                yield folder + entry.name, None, None, None


def _paginate_range(
    objects: Iterable[tuple[str, int, datetime]], up_to: str, size: int
) -> Iterator[tuple]:
    """Yield the first page of objects in a key range and, if the page is full, subranges covering the remainder.

    Split points are prefixes of the last key plus one character, up to the depth at which the page's keys diverge.
    Dense prefixes are therefore split further, while an empty one costs a single request.
    """
    page = list(islice(takewhile(lambda obj: obj[0] <= up_to, objects), size))
    yield from ((*obj, None) for obj in page if _is_visible(obj[0].rpartition("/")[2]))
    if len(page) == size:
        keys = [obj[0] for obj in page]
        last_key = keys[-1]
        alphabet = sorted(set("".join(keys)))
        prefixes = (
            last_key[:depth] for depth in range(len(os.path.commonprefix(keys)) + 1)
        )
        split_points = {
            prefix + char
            for prefix in prefixes
            for char in alphabet[:: len(alphabet) // _MAX_BRANCHES + 1]
        }
        boundaries = [
            last_key,
            *sorted(point for point in split_points if last_key < point < up_to),
            up_to,
        ]
        yield from (
            (start_after, None, None, end) for start_after, end in pairwise(boundaries)
        )


def _is_visible(name: str) -> bool:
    return bool(name) and not name.startswith(HIDDEN_PREFIXES)
