"""Streaming jobs for incoming statement documents and bucket files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filinglake.jobs.run import JobRun
from filinglake.operators.joins import anti_join, prefilter
from filinglake.plans import artifacts, documents, filings, ratios, statements
from filinglake.schemas import FILING_KEY
from filinglake.session import materialize
from filinglake.sources.lake import Lake
from filinglake.streaming.runner import TriggerConfig, upsert_streaming_aggregate, start


def extract_documents(
    lake: Lake, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Append each incoming document's values to ``streamed_statement_values`` for every report with its filing URL.

    Documents that fail to parse or match no report are recorded in ``document_quarantine`` with the reason.
    """

    def write_batch(extracts: DataFrame, run: JobRun) -> None:
        extracts = materialize(extracts)
        reports = filings.get_reports(lake.read("filing_metadata")).select(
            *FILING_KEY, "filing_url"
        )
        reports = materialize(prefilter(reports, extracts.select("filing_url")))
        values = documents.explode_statement_values(
            documents.build_filing_statements(reports, extracts.drop("xbrl_json"))
        )
        lake.table("streamed_statement_values").append(values, run.label)
        unparsed = documents.with_failure_reason(
            extracts.select("filing_url", "xbrl_json").dropna()
        ).drop("xbrl_json")
        unmatched = anti_join(
            extracts.filter("xbrl_json IS NULL").select("filing_url"),
            reports,
            ["filing_url"],
        )
        quarantined = unparsed.union(unmatched.withColumn("reason", F.lit("unmatched")))
        lake.table("document_quarantine").append(quarantined, run.label)

    document_stream = lake.stream("filing_documents", pace.files_per_batch).dropna(
        subset="xbrl_json"
    )
    unparsed_text = F.expr("if(document IS NULL, xbrl_json, NULL) AS xbrl_json")
    extracts = documents.build_extracts(documents.parse(document_stream), unparsed_text)
    return start(lake, "statement_extraction", extracts, write_batch, pace)


def track_statement_ratios(
    lake: Lake, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Maintain each filing's ratios in ``statement_ratios`` as its files arrive, in any order.

    The state holds twelve figures per filing, each with the rank of its source statement.
    """
    files = statements.parse_readable_files(
        lake.stream_bucket(pace.files_per_batch), lake.layout
    )
    return upsert_streaming_aggregate(
        lake,
        "statement_ratios",
        ratios.statement_ratios(statements.extract_figures(files)),
        pace,
    )


def track_readiness(
    lake: Lake, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Maintain ``artifact_readiness``: which of each filing's six files are missing, and when the set became complete."""
    file_stream = lake.stream_bucket(pace.files_per_batch)
    return upsert_streaming_aggregate(
        lake,
        "artifact_readiness",
        artifacts.compute_readiness(file_stream, lake.layout),
        pace,
    )
