"""Counts and sums collected as observed metrics during a write, avoiding an extra pass over the data."""

from collections.abc import Iterable, Iterator, Mapping
from functools import cached_property
from threading import Thread

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# Spark reports observed metrics through a queue that drops events on overflow. Recompute them after this timeout.
_TIMEOUT_SECONDS = 60


class Counts(Mapping):
    """Named aggregates over the rows of a single write. A name passed positionally counts all rows.

    Pass it to a table write or to ``materialize``, then read it like a dictionary.
    """

    def __init__(self, *names: str, **aggregates: Column):
        self._aggregates = dict.fromkeys(names, F.count("*")) | aggregates
        self._observation: Observation | None = None
        self._stored: DataFrame | None = None

    @classmethod
    def per_value(cls, column: str, values: Iterable[str], *names: str) -> "Counts":
        """Create a row count for each of a small set of values in ``column``."""
        return cls(
            *names,
            **{value: F.expr(f"count_if({column} = {value!r})") for value in values},
        )

    def watch(self, df: DataFrame) -> DataFrame:
        """Attach the observation and return the DataFrame to write.

        No shuffle may follow, because only a job's final stage avoids double-counting retried tasks.
        """
        if not self:
            return df
        self._observation = Observation()
        return df.observe(self._observation, *self._columns())

    def settle(self, stored_df: DataFrame) -> DataFrame:
        """Register the stored DataFrame. It is aggregated only if no metrics were observed, as in a resumed run."""
        self._stored = stored_df
        return stored_df

    def nonzero(self) -> dict:
        return {name: value for name, value in self.items() if value}

    def __getitem__(self, name: str):
        return self._values[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._aggregates)

    def __len__(self) -> int:
        return len(self._aggregates)

    @cached_property
    def _values(self) -> dict:
        if self._stored is None:
            raise RuntimeError("the rows have not been written yet")
        metrics = {}
        if self._observation:
            fetch_thread = Thread(
                target=lambda: metrics.update(self._observation.get), daemon=True
            )
            fetch_thread.start()
            fetch_thread.join(_TIMEOUT_SECONDS)
        return metrics or self._stored.select(self._columns()).first().asDict()

    def _columns(self) -> list[Column]:
        return [expr.alias(name) for name, expr in self._aggregates.items()]
