"""DuckDB reference SQL for the bucket and worklist queries."""

from filinglake.queries.shared_sql import (
    IS_REPORT,
    expand_template,
    is_ascii,
    statement,
    to_utc,
)

# Cast the payload to text to search it: printable ASCII is preserved and all other bytes are escaped.
HAS_PDF_HEADER = "starts_with(payload::TEXT, '%PDF-')"
HAS_PDF_EOF_MARKER = "contains(payload::TEXT, '%%EOF')"
IS_STORED_PDF = "starts_with(object_path, 'sec-pdf/') AND object_path ILIKE '%.pdf'"

UNASSESSED_REPORTS = """
    SELECT * FROM reports WHERE ticker || '_' || accession_number NOT IN (
        SELECT split_part(object_path, '/', -1)[:-5] FROM bucket_objects
        WHERE starts_with(object_path, 'headline-analysis/') AND object_path ILIKE '%.txt')"""

_PDF_PATH = "'sec-pdf/' || ticker || '_' || accession_number || '.pdf'"
_HAS_FILE = "EXISTS (FROM files o WHERE kind = '@' AND o.ticker = f.ticker AND o.accession_number = f.accession_number)"
_FILINGS_WITH_ARTIFACT_FLAGS = f"""
    SELECT *, {expand_template(_HAS_FILE + " AS has_@", "balance_sheet, income_statement, cash_flow, pdf, analysis, headline")},
        accession_number IN (SELECT accession_number FROM ratio_rows) AS has_ratios
    FROM filings f"""

DOWNLOAD_OUTCOMES = statement(f"""
    SELECT ticker, accession_number, object_path, status,
        if(status = 'processed', octet_length(pdf_body), NULL) AS bytes_written,
        if(status = 'processed', sha256(pdf_body), NULL) AS sha256
    FROM (
        SELECT *, CASE WHEN object_path IS NULL OR filing_url IS NULL THEN 'failed_missing_data'
            WHEN object_path IN (SELECT object_path FROM bucket_objects) THEN 'skipped'
            WHEN coalesce(pdf_status, 400) >= 400 THEN 'failed_download'
            WHEN octet_length(pdf_body) > 100 THEN 'processed' ELSE 'failed_too_small' END AS status
        FROM (SELECT *, {_PDF_PATH} AS object_path FROM (
            SELECT nullif(ticker, '') AS ticker, accession_number, max(nullif(filing_url, '')) AS filing_url
            FROM filing_rows GROUP BY 1, 2))
        LEFT JOIN filing_documents USING (filing_url))""")

PDF_CHECKS = f"""
    SELECT object_path, size_bytes,
        CASE WHEN size_bytes < 100 THEN 'too_small' WHEN NOT {HAS_PDF_HEADER} THEN 'not_pdf'
            WHEN NOT {HAS_PDF_EOF_MARKER} THEN 'truncated' ELSE 'ok' END AS verdict,
        sha256(payload) AS sha256, count(*) OVER (PARTITION BY payload) AS copy_count
    FROM bucket_objects WHERE {IS_STORED_PDF}"""

DOWNLOAD_QUEUE = statement(f"""
    SELECT * FROM (
        SELECT ticker, accession_number,
            (row_number() OVER (ORDER BY filed_date DESC NULLS LAST, ticker, accession_number))::INT AS queue_position,
            filed_date, filing_url, {_PDF_PATH} AS object_path
        FROM reports)
    ANTI JOIN bucket_objects USING (object_path) WHERE queue_position <= 200""")

ASSESSMENT_QUEUE = statement(
    """
    SELECT ticker, accession_number,
        (row_number() OVER (ORDER BY filed_date DESC NULLS LAST, ticker, accession_number))::INT AS queue_position,
        filed_date, count(*) OVER () AS pending_total
    FROM unassessed QUALIFY queue_position <= 200""",
    unassessed=UNASSESSED_REPORTS,
)

JOB_BACKLOG = statement(
    f"""
    SELECT job_name, count(is_done) AS total_checked, count(*) FILTER (is_done) AS skipped,
        count(*) FILTER (NOT is_done AND NOT is_workable) AS failed,
            count(*) FILTER (NOT is_done AND is_workable) AS pending,
        if(failed > 0, 'completed_with_errors', 'completed') AS status
    FROM (SELECT unnest(['download_pdf', 'financial_extraction', 'headline_assessment', 'ratio_calculator'])
        AS job_name)
    LEFT JOIN (
        SELECT 'download_pdf' AS job_name, has_pdf AS is_done, filing_url IS NOT NULL AS is_workable FROM flagged
        UNION ALL SELECT 'financial_extraction', accession_number IN (SELECT accession_number FROM statement_files),
            filing_url IS NOT NULL AND {is_ascii("ticker || accession_number")} FROM reports
        UNION ALL SELECT 'headline_assessment', has_headline, filed_date IS NOT NULL FROM flagged WHERE {IS_REPORT}
        UNION ALL SELECT 'ratio_calculator', has_ratios, filed_date - report_end_date IS NOT NULL FROM flagged
    ) USING (job_name) GROUP BY job_name""",
    flagged=_FILINGS_WITH_ARTIFACT_FLAGS,
)

OBJECT_NAMES = """
    SELECT object_path, left(object_path, strpos(object_path, '/')) AS folder,
        split_part(object_path, '/', -1) AS file_name,
        left(file_name, length(file_name) - strpos(reverse(file_name), '.')) AS stem,
        if(contains(file_name, '.'), lower(split_part(file_name, '.', -1)), NULL) AS suffix,
        if(contains(stem, '_'), upper(nullif(split_part(stem, '_', 1), '')), NULL) AS ticker,
        if(contains(stem, '_'), nullif(substr(stem, strpos(stem, '_') + 1), ''), NULL) AS accession_after_first,
        if(contains(stem, '_'), nullif(split_part(stem, '_', -1), ''), NULL) AS accession_after_last, size_bytes
    FROM bucket_objects"""

ARTIFACT_COVERAGE = statement(
    """
    SELECT ticker, accession_number, form_type, COLUMNS('^has_'),
        CASE WHEN has_balance_sheet AND has_income_statement AND has_cash_flow THEN 'complete'
            WHEN has_balance_sheet OR has_income_statement OR has_cash_flow
                THEN 'partial' ELSE 'none' END AS extraction_state
    FROM flagged""",
    flagged=_FILINGS_WITH_ARTIFACT_FLAGS,
)

ORPHAN_OBJECTS = statement(f"""
    SELECT * FROM (
        SELECT object_path, CASE WHEN kind IS NULL THEN 'misnamed'
            WHEN NOT EXISTS (FROM filing_rows r WHERE r.accession_number = f.accession_number) THEN 'unknown_accession'
            WHEN NOT EXISTS (FROM filing_rows r WHERE r.accession_number = f.accession_number AND r.ticker = f.ticker)
                THEN 'wrong_ticker' END AS reason,
            o.size_bytes, {to_utc("o.modified_at")} AS modified_at
        FROM bucket_objects o LEFT JOIN files f USING (object_path))
    WHERE reason IS NOT NULL""")
