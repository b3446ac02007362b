"""Run tracking shared by all jobs: a run ID that labels their writes, and a summary persisted on completion."""

import hashlib
import json
import logging
import re
import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.operators.counts import Counts
from filinglake.sources.lake import Lake

log = logging.getLogger("filinglake")

# Outcome statuses for a filing or file, grouped by the summary total they count towards.
STATUSES = {
    "processed": ("processed", "success"),
    "skipped": ("skipped", "skipped_existing", "skipped_parse"),
    "failed": (
        "failed_document",
        "failed_download",
        "failed_missing_data",
        "failed_missing_date",
        "failed_model",
        "failed_non_ascii",
        "failed_too_small",
        "failed_write",
        "error_generate",
        "error_generate_bad_pdf",
        "error_worker",
    ),
}
PENDING_STATUSES = ("beyond_limit", "no_ratios_yet")


@dataclass(frozen=True)
class Report:
    """A human-readable report. Sorting is deferred until ``lines`` is called."""

    rows: DataFrame
    order: Sequence[str]

    def lines(self) -> Iterator[str]:
        """Yield one JSON object per row in sort order, fetching one partition at a time."""
        json_col = F.to_json(
            F.struct("*"), {"timeZone": "UTC", "ignoreNullFields": "false"}
        )
        return (
            row[0]
            for row in self.rows.orderBy(*self.order).select(json_col).toLocalIterator()
        )


@dataclass(frozen=True)
class JobResult:
    """A job's written rows or outcomes, its summary, and an optional report for the CLI to print."""

    rows: DataFrame
    summary: dict
    report: Report | None = None


class JobRun:
    """A single run of a job. Its summary is written to ``runs/RUN_ID/JOB_NAME.json``."""

    def __init__(self, lake: Lake, job_name: str, run_id: str | None = None):
        self.run_id = (
            run_id or f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", self.run_id, re.ASCII):
            raise ValueError(
                f"a run id is made of letters, digits, dots, hyphens and underscores, not {run_id!r}"
            )
        self.job_name = job_name
        self.label = f"{job_name}-{self.run_id}"
        self._files = lake.files
        self._lake_folders = lake.folders
        self._outcomes = lake.table(f"{job_name}_outcomes")
        self._folder = f"{lake.output}/runs/{self.run_id}"
        self._summary_path = f"{self._folder}/{job_name}.json"
        self._started = time.monotonic()

    def kept_summary(self) -> dict | None:
        """Return the persisted summary, or None if this job has not finished in this run."""
        return (
            json.loads(self._files.read_text(self._summary_path))
            if self._files.exists(self._summary_path)
            else None
        )

    def has_finished(self, run_id: str) -> bool:
        """Return whether this job wrote a summary for the given run ID."""
        return any(
            self._files.exists(f"{folder}/runs/{run_id}/{self.job_name}.json")
            for folder in self._lake_folders
        )

    def export(self, rows: DataFrame, counts: Counts | None = None) -> str:
        """Write rows as JSON Lines next to the summary for downstream consumers, and return the output directory."""
        export_dir = f"{self._folder}/{self.job_name}-{uuid.uuid4().hex[:8]}"
        (counts.watch(counts.settle(rows)) if counts else rows).write.json(
            export_dir, ignoreNullFields=False
        )
        return export_dir

    def record(self, outcomes: DataFrame) -> tuple[DataFrame, dict]:
        """Write the ``status`` and any ``problem`` of each filing or file to the JOB_NAME_outcomes table.

        Return the stored rows and the summary totals, which are collected during the write.
        """
        counts = Counts.per_value(
            "status", chain(*STATUSES.values(), PENDING_STATUSES), "total"
        )
        stored = self._outcomes.replace(outcomes, counts=counts)
        totals = {
            name: sum(counts[status] for status in statuses)
            for name, statuses in STATUSES.items()
        }
        statuses = {
            status: count
            for status, count in counts.nonzero().items()
            if status != "total"
        }
        return stored, {"total": counts["total"], **totals, "statuses": statuses}

    def finish(self, rows: DataFrame, *, failed: int = 0, **details) -> JobResult:
        summary = {
            "job_name": self.job_name,
            "run_id": self.run_id,
            "status": "completed_with_errors" if failed else "completed",
            **details,
            "failed": failed,
            "duration_sec": round(time.monotonic() - self._started, 2),
        }
        if not self._files.exists(self._summary_path):
            self._files.write_text(self._summary_path, json.dumps(summary) + "\n")
        log.info(
            "%s %s in %s s", self.job_name, summary["status"], summary["duration_sec"]
        )
        return JobResult(rows, summary)


def run_unfinished(
    lake: Lake, run_id: str, jobs: Mapping[str, Callable[..., JobResult]]
) -> list[dict]:
    """Run the jobs in order, skipping any that already have a summary for this run, and return all summaries."""
    return [
        JobRun(lake, name, run_id).kept_summary() or job(lake, run_id=run_id).summary
        for name, job in jobs.items()
    ]


def fingerprint(settings: object) -> str:
    """Return a short hash of JSON-serializable settings, such as numbers and lists of strings."""
    return hashlib.sha256(json.dumps(settings).encode()).hexdigest()[:12]


def check_not_negative(**settings: int) -> None:
    """Raise ValueError if any setting, such as a limit or lookback, is negative."""
    for name, value in settings.items():
        if value < 0:
            raise ValueError(f"{name} must not be negative, but is {value}")
