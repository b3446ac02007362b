"""Schema definitions for landed inputs and stored tables."""

from dataclasses import dataclass, field

FILING_KEY = ["ticker", "accession_number"]

# Form types for annual and quarterly reports and their amendments. Amendments are never ingested.
REPORT_FORMS = ("10-K", "10-Q")
AMENDED_FORMS = ("10-K/A", "10-Q/A")

# Listed in merge order: later statements take precedence when column values conflict.
STATEMENTS = ("balance_sheet", "income_statement", "cash_flow")

# Extra column stored in the data files of a bucketed table.
BUCKET_KEY = "bucket_key"

URI_COLUMNS = ("income_statement_uri", "balance_sheet_uri", "cash_flow_uri")

RATIOS = (
    "debt_to_equity",
    "fcf_yield",
    "current_ratio",
    "roe",
    "gross_margin",
    "operating_margin",
    "quick_ratio",
    "eps",
    "eps_change",
    "revenue_growth",
    "price_trend_ratio",
)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, constraints and storage layout.

    ``columns`` maps names to types and is empty when the schema is inferred from the data being written.
    ``key`` lists the SQL expressions that form the upsert key, and ``required`` lists the non-nullable columns.
    Files are sorted by ``cluster_by`` and partitioned by ``partition_by``, which may include partition columns
    ``derived`` from other columns. Alternatively, files are bucketed by the SQL expression ``bucket_by``.
    """

    columns: dict[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    derived: dict[str, str] = field(default_factory=dict)
    bucket_by: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def file_order(self) -> tuple[str, ...]:
        return (*self.partition_by, *self.cluster_by)


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


def _truncate_utc_date(timestamp_col: str, unit: str) -> str:
    return f"trunc(date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400D))), '{unit}')"


# Accession numbers are stored with or without hyphens; both formats identify the same filing.
_STORED_FILING_KEY = ("ticker", "replace(accession_number, '-', '')")

# Rows without an accession number are bucketed by ticker, prefixed so the key cannot collide with an accession number.
_ACCESSION_BUCKET_EXPR = "coalesce(nullif(replace(accession_number, '-', ''), ''), concat('-', coalesce(ticker, '')))"

_ANNOUNCEMENT_COLUMNS = _string_columns(*FILING_KEY) | {"filed_date": "date"}

_PRICE_COLUMNS = (
    {"ticker": "string", "price_time": "timestamp"}
    | dict.fromkeys(("open_price", "high_price", "low_price", "adj_close"), "double")
    | {"volume": "bigint"}
)

# Columns that identify a file and its version.
FILE_METADATA_COLUMNS = {
    "object_path": "string",
    "size_bytes": "bigint",
    "modified_at": "timestamp",
}

_OBJECTS_SPEC = TableSpec(
    FILE_METADATA_COLUMNS | {"payload": "binary"},
    key=("object_path",),
    cluster_by=("object_path",),
)
_LEDGER_SPEC = TableSpec(
    _string_columns("reader", "file_path")
    | {"size_bytes": "bigint", "modified_at": "timestamp"}
)
_FETCH_TIMES_SPEC = TableSpec({"run_at": "timestamp", "file_path": "string"})
_FINISHED_RUNS_SPEC = TableSpec({"run_at": "timestamp", "run_id": "string"})

# Delivered by upstream sources and never written by the jobs.
INPUTS = {
    "filing_feed": TableSpec(
        {"feed_id": "bigint", "fetched_at": "timestamp"}
        | _string_columns(
            "ticker",
            "accession_no",
            "form_type",
            "filed_at",
            "period_of_report",
            "filing_url",
        )
        | _string_columns("company_name", "cik", "primary_exchange")
    ),
    "ticker_sic_map": TableSpec(
        {"entry_id": "bigint"} | _string_columns("ticker", "sic")
    ),
    "ticker_reference": TableSpec(
        {
            "ticker": "string",
            "listings": "array<struct<cik: string, sic: string, exchange_name: string>>",
        }
    ),
    "sic_ranges": TableSpec(
        {"rule_no": "bigint", "sic_lo": "int", "sic_hi": "int"}
        | _string_columns("sector", "industry")
    ),
    "filing_documents": TableSpec(
        _string_columns("filing_url", "xbrl_json")
        | {"pdf_status": "int", "pdf_media_type": "string", "pdf_body": "binary"}
    ),
    "price_bars": TableSpec(
        {"bar_id": "bigint", "fetched_at": "timestamp"}
        | _string_columns(
            "ticker",
            "bar_time",
            "open_text",
            "high_text",
            "low_text",
            "close_text",
            "volume_text",
        )
    ),
    "news_articles": TableSpec(
        {"article_id": "bigint", "ticker": "string", "published_at": "timestamp"}
        | _string_columns("outlet", "headline", "story")
        | {"relevance": "double", "impact_label": "string"}
    ),
}

# These inputs may be missing. All others must exist, even if only as an empty folder: treating a missing input as empty
# could, for example, permanently give every filing a no-news assessment.
OPTIONAL_INPUTS = ("ticker_sic_map", "ticker_reference", "sic_ranges")

# Tables written by the jobs. A table that is only appended to or overwritten needs no entry.
TABLES = {
    "filing_metadata": TableSpec(
        {"ticker": "string", "report_end_date": "date", "filed_date": "date"}
        | _string_columns(
            "form_type", "accession_number", "filing_url", "sic", "sector", "industry"
        )
        | _string_columns("company_name", "cik", "primary_exchange", *URI_COLUMNS),
        key=_STORED_FILING_KEY,
        bucket_by=_ACCESSION_BUCKET_EXPR,
    ),
    "price_data": TableSpec(
        _PRICE_COLUMNS,
        key=("ticker", "price_time"),
        cluster_by=("price_time", "ticker"),
        partition_by=("month",),
        derived={"month": _truncate_utc_date("price_time", "month")},
    ),
    "price_marks": TableSpec({"ticker": "string", "last_price_date": "date"}),
    "financial_ratios": TableSpec(
        _string_columns("ticker", "accession_number")
        | {"report_end_date": "date", "filed_date": "date"}
        | dict.fromkeys((*RATIOS, "shares_outstanding"), "double")
        | {"data_source": "string", "created_at": "timestamp"},
        key=_STORED_FILING_KEY,
        required=("ticker", "accession_number", "report_end_date", "created_at"),
        bucket_by=_ACCESSION_BUCKET_EXPR,
    ),
    "ticker_cache": TableSpec(
        _string_columns("ticker", "cik", "sic", "exchange_name", "sector", "industry"),
        key=("ticker",),
    ),
    "bucket_objects": _OBJECTS_SPEC,
    "corrected_objects": _OBJECTS_SPEC,
    # New files land in the current quarter, so a sync only rewrites older partitions that contain a corrected file.
    "statement_facts": TableSpec(
        FILE_METADATA_COLUMNS
        | _string_columns(*FILING_KEY, "statement_name")
        | {
            "period_end_date": "date",
            "amounts": "map<string, double>",
            "problem": "string",
        },
        key=("object_path",),
        cluster_by=("object_path",),
        partition_by=("statement_name", "quarter"),
        derived={"quarter": _truncate_utc_date("modified_at", "quarter")},
    ),
    "statement_changes": TableSpec(
        _string_columns(*FILING_KEY, "statement_name", "column_name", "change_kind")
        | {"old_amount": "double", "new_amount": "double", "sync_no": "int"}
    ),
    "filing_feed_ledger": _LEDGER_SPEC,
    "price_bars_ledger": _LEDGER_SPEC,
    "filing_feed_times": _FETCH_TIMES_SPEC,
    "price_bars_times": _FETCH_TIMES_SPEC,
    "waiting_bars": TableSpec(
        _string_columns("file_path", "ticker")
        | {"first_day": "date", "last_day": "date"}
    ),
    "started_polls": TableSpec({"run_at": "timestamp"}),
    "finished_polls": _FINISHED_RUNS_SPEC,
    "extracted_polls": _FINISHED_RUNS_SPEC,
    "finished_deliveries": _FINISHED_RUNS_SPEC,
    "delivery_loads": TableSpec(
        {
            "run_at": "timestamp",
            "ticker": "string",
            "start_date": "date",
            "bars_appended": "bigint",
        }
        | {"last_close": "double", "ratio_rows": "bigint", "valid_ratios": "bigint"}
    ),
    "scheduled_objects": TableSpec(
        _string_columns("object_path", "job_name") | {"run_at": "timestamp"}
    ),
    "ingested_filings": TableSpec(
        {
            "feed_id": "bigint",
            "fetched_at": "timestamp",
            "filed_time": "timestamp",
            "report_end_date": "date",
        }
        | _ANNOUNCEMENT_COLUMNS
        | _string_columns(
            "form_type", "filing_url", "company_name", "cik", "primary_exchange"
        )
    ),
    "appended_bars": TableSpec(
        _PRICE_COLUMNS | {"fetched_at": "timestamp", "bar_id": "bigint"},
        key=("ticker", "price_time"),
    ),
    "feed_quarantine": TableSpec({}, key=("feed_id",)),
    "bar_quarantine": TableSpec({}, key=("bar_id",)),
    "latest_prices": TableSpec({}, key=("ticker",)),
    "statement_ratios": TableSpec({}, key=tuple(FILING_KEY)),
    "artifact_readiness": TableSpec({}, key=tuple(FILING_KEY)),
    "announced_price_trends": TableSpec(
        _ANNOUNCEMENT_COLUMNS | {"price_trend_ratio": "double"},
        key=tuple(_ANNOUNCEMENT_COLUMNS),
    ),
    "announced_news_counts": TableSpec(
        _ANNOUNCEMENT_COLUMNS
        | {"article_count": "bigint", "last_published_at": "timestamp"},
        key=tuple(_ANNOUNCEMENT_COLUMNS),
    ),
}

WAREHOUSE_TABLES = ("filing_metadata", "price_data", "financial_ratios")
