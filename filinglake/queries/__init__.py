"""Predefined queries: functions that take a SparkSession and a lake folder and return a DataFrame.

Queries never modify the folder. Those that run a job or a stream do so in trial mode, which redirects writes to a new
directory under ``spark.checkpoint.dir``. Most modules have a companion ``_sql`` module with equivalent DuckDB SQL,
which the tests use as a reference implementation.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from filinglake.queries import (
    bucket,
    documents,
    feed,
    filings,
    marts,
    models,
    prices,
    ratios,
    statements,
    streams,
    texts,
)


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            bucket,
            documents,
            feed,
            filings,
            marts,
            models,
            prices,
            ratios,
            statements,
            streams,
            texts,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
