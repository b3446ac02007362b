"""Helpers to run SQL over a folder of Parquet tables and compare results regardless of row order."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, folder: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def to_records(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result if isinstance(result, list) else result.to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several columns as tuples, sorted by repr."""
    collected = [
        tuple(row.values()) if len(columns) > 1 else row[columns[0]]
        for row in to_records(df.select(*columns))
    ]
    return sorted(collected, key=repr)


def assert_same_rows(actual, expected, ignoring: tuple[str, ...] = ()) -> None:
    """Assert that two results are equal as multisets of rows, comparing doubles to nine significant digits."""
    actual_rows, expected_rows = (
        sorted(
            (
                {
                    name: _normalize_value(row[name])
                    for name in sorted(row)
                    if name not in ignoring
                }
                for row in to_records(result)
            ),
            key=_sort_key,
        )
        for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"{len(actual_rows)} and {len(expected_rows)} rows; the first to differ:\n{actual_row}\n{expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} and {len(expected_rows)} rows; the last: {actual_rows[-1:]} {expected_rows[-1:]}"


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: dict) -> tuple:
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, float | None)
    ]
    return exact_values, [
        f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
        for value in row.values()
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _is_close(value, right[name]) for name, value in left.items()
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
