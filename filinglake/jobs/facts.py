"""Sync the typed ``statement_facts`` table with the statement files in the bucket.

The ratio and analysis jobs sync this table and read their figures from it, so each CSV file version is parsed only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.jobs.run import JobResult, JobRun
from filinglake.operators.counts import Counts
from filinglake.operators.joins import prefilter
from filinglake.operators.rows import union_all
from filinglake.plans import artifacts, facts
from filinglake.schemas import STATEMENTS
from filinglake.session import materialize
from filinglake.sources.bucket import BucketSnapshot
from filinglake.sources.lake import Lake


def sync_facts(lake: Lake) -> JobResult:
    """Incrementally sync ``statement_facts`` with added, overwritten and deleted statement files.

    Only files whose size or modification time differs from the table's are parsed. Changed amounts are logged in
    ``statement_changes`` and returned; the initial sync only populates the table. Files that yield no values are listed
    in ``unreadable_statements``. An interrupted sync is completed first.
    """
    run = JobRun(lake, "statement_fact_sync")
    table = lake.table("statement_facts")
    journal = lake.table("statement_syncs")
    pending_labels = [
        latest.label
        for latest in journal.versions()[-1:]
        if table.written(latest.label) is None
    ]
    change_dfs = [
        lake.table("statement_changes").rows_of([]),
        *(_apply_journal(lake, label) for label in pending_labels),
    ]

    snapshot = lake.bucket.look(*STATEMENTS)
    if table.exists():
        counts = Counts(
            files_parsed=F.count_if("is_listed"),
            files_outdated=F.count_if(~F.col("is_listed")),
        )
        listing = artifacts.filter_by_naming_convention(
            snapshot.listing, lake.layout, *STATEMENTS
        )
        changed_files = materialize(
            facts.diff_file_states(listing, table.read()), counts
        )
        if counts.nonzero():
            change_dfs.append(
                _apply_journal(lake, _write_journal(lake, snapshot, changed_files))
            )
    else:
        counts = Counts("files_parsed", files_outdated=F.lit(0))
        table.replace(facts.from_files(snapshot.objects(), lake.layout), counts=counts)

    unreadable = (
        table.read().dropna(subset="problem").select(*facts.STATEMENT_KEY, "problem")
    )
    lake.table("unreadable_statements").replace(
        unreadable, f"facts-{table.version}", unreadable_counts := Counts("set_aside")
    )
    return run.finish(union_all(change_dfs), **counts, **unreadable_counts)


def get_current_facts(lake: Lake) -> DataFrame:
    """Sync ``statement_facts`` and return its rows."""
    sync_facts(lake)
    return lake.read("statement_facts")


def _write_journal(
    lake: Lake, snapshot: BucketSnapshot, changed_files: DataFrame
) -> str:
    """Record the old and new rows of changed files in the write-ahead journal and return the entry's label."""
    journal = lake.table("statement_syncs")
    old_facts = prefilter(
        lake.read("statement_facts"),
        changed_files.filter("NOT is_listed").select("object_path"),
    )
    new_facts = facts.from_files(
        snapshot.objects(changed_files.filter("is_listed")), lake.layout
    )
    rows = union_all(
        df.withColumn("is_new", F.lit(df is new_facts)) for df in (old_facts, new_facts)
    )
    label = f"sync-{journal.version + 1}"
    journal.replace(rows, label)
    return label


def _apply_journal(lake: Lake, label: str) -> DataFrame:
    """Log, apply and return the changes in a journal entry. Both writes are idempotent."""
    table = lake.table("statement_facts")
    journal_rows = lake.table("statement_syncs").written(label)
    sync_no = int(label.removeprefix("sync-"))
    changes = lake.table("statement_changes").append(
        facts.diff_amounts(journal_rows).withColumn("sync_no", F.lit(sync_no)), label
    )
    old_facts = journal_rows.filter("NOT is_new")
    new_facts = journal_rows.filter("is_new")
    table.upsert(new_facts, label, instead_of=old_facts)
    return changes
