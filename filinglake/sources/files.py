"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can read."""

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from filinglake.operators.rows import repartition_for_compute

# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def literal(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystemClient:
    """Hadoop FileSystem wrapper for path operations and small control files. Not used to read or write data."""

    def __init__(self, spark: SparkSession):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def size(self, path: str) -> int:
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).getLen()

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).isDirectory()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, as Spark reports it."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def glob(self, pattern: str) -> list[str]:
        fs, hadoop_path = self._locate(pattern)
        return sorted(
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        )

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._path_class(
            hadoop_path.getParent(), f"_partial-{uuid.uuid4().hex}"
        )
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, hadoop_path):
            raise OSError(f"cannot create {path}")

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan by its first column if its input files are too few and too small to use all cores.

    Compressed text expands about 20x when parsed, so even a small daily batch is CPU-intensive. Large scans
    are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    # Keep the paths in the JVM, since a large table has too many to transfer to Python.
    paths = df._jdf.inputFiles()
    fs = FileSystemClient(df.sparkSession)
    is_small = (
        0 < len(paths) < parallelism
        and sum(fs.size(unquote(path)) for path in paths)
        < parallelism * _MIN_SPLIT_BYTES / 2
    )
    return repartition_for_compute(df, df.columns[0]) if is_small else df
