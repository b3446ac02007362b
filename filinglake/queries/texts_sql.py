"""DuckDB SQL versions of the news and text queries. The two job queries omit the generated text."""

from filinglake.queries.bucket_sql import (
    HAS_PDF_EOF_MARKER,
    IS_STORED_PDF,
    HAS_PDF_HEADER,
    UNASSESSED_REPORTS,
)
from filinglake.queries.feed_sql import PROFILE_CTES
from filinglake.queries.ratios_sql import METRIC_CTES
from filinglake.queries.shared_sql import (
    IS_REPORT,
    SHARED_CTES,
    date,
    finite_or_null,
    is_ascii,
    number,
    statement,
)

_METRICS = ("Revenue", "Op Income", "Net Income", "EPS", "Op Cash Flow", "Debt")


def _pieces(kind: str, separator: str) -> str:
    return f"""
    SELECT ticker, accession_number, trim(unnest(pieces), ' ') AS piece, generate_subscripts(pieces, 1) AS turn
    FROM (SELECT *, regexp_split_to_array(text, '{separator}') AS pieces FROM texts WHERE kind = '{kind}')"""


def _spelled(expr: str, *canonical_values: str) -> str:
    return f"CASE lower({expr}) {' '.join(f'WHEN {value.lower()!r} THEN {value!r}' for value in canonical_values)} END"


def extract_verdicts(label: str, *allowed_values: str) -> str:
    """Build SQL that selects the last valid verdict for the given label in each analysis."""
    value_expr = (
        rf"regexp_extract(replace(piece, ' ', ''), '(?i)^{label}:(\w+)\.?$', 1)"
    )
    return rf"""
    SELECT ticker, accession_number, last(verdict ORDER BY turn) AS verdict
    FROM (SELECT *, {_spelled(value_expr, *allowed_values)} AS verdict FROM ({_pieces("analysis", r";|\r?\n")}))
    WHERE verdict IS NOT NULL GROUP BY ALL"""


NEW_ASSESSMENTS = statement(
    """
    SELECT ticker, accession_number, filed_date - 30 AS window_start, filed_date AS window_end,
        count(article_id) AS article_count, 'headline-analysis/' || ticker || '_' || accession_number || '.txt'
            AS object_path
    FROM filing_news SEMI JOIN unassessed USING (ticker, accession_number)
    GROUP BY ticker, accession_number, filed_date""",
    unassessed=UNASSESSED_REPORTS,
)

_PDF_SHOW_TEXT_PATTERN = r"(?s)\(((?:[^()\\]|\\.|\((?:[^()\\]|\\.)*\))*)\)\s*Tj"
_OCTAL_ESCAPE_VALUE = "list_sum([(digit::INT << 3 * (place - 1)) FOR digit, place IN string_split(reverse(piece[2:]), '')])"
_UNESCAPED_TOKEN = rf"""CASE WHEN piece[1] != '\' THEN piece WHEN piece[2] BETWEEN '0' AND '7' THEN chr({_OCTAL_ESCAPE_VALUE}::INT % 256)
    ELSE translate(piece[2], 'nrtbf' || chr(10) || chr(13), chr(10) || chr(13) || chr(9) || chr(8) || chr(12)) END"""

PROSE_PASSAGES = statement(
    r"""
    SELECT ticker, accession_number, passage_no, passage_text,
        max(passage_no) OVER (PARTITION BY ticker, accession_number) AS passage_count
    FROM (
        WITH RECURSIVE cut AS (
            SELECT ticker, accession_number, 0 AS passage_no, '' AS passage_text, prose AS rest FROM shown
            UNION ALL
            SELECT ticker, accession_number, passage_no + 1, taken, rest[length(taken) + 1:]
            FROM (SELECT *, coalesce(nullif(regexp_extract(rest[:4000], '(?s).*\n'), ''), rest[:4000]) AS taken
                FROM cut)
            WHERE rest != '')
        SELECT * FROM cut WHERE passage_no > 0)""",
    latin=f"""
    SELECT ticker, accession_number,
        array_to_string([chr(('0x' || code)::INT) FOR code IN regexp_extract_all(hex(payload), '..')], '') AS content
    FROM files WHERE kind = 'pdf' AND size_bytes >= 100 AND {HAS_PDF_HEADER} AND {HAS_PDF_EOF_MARKER}""",
    shown=rf"""
    SELECT ticker, accession_number,
        array_to_string([{_UNESCAPED_TOKEN} FOR piece IN regexp_extract_all(raw, '(?s)\\(?:[0-7]{{1,3}}|\r\n|.)|[^\\]+')], '')
            AS prose
    FROM (SELECT *, array_to_string([line || chr(10) FOR line IN regexp_extract_all(content, '{_PDF_SHOW_TEXT_PATTERN}', 1)], '') AS raw
        FROM latin)""",
)

_PDF_CTES = dict(
    named=f"""
    SELECT *, regexp_extract(split_part(object_path, '/', -1)[:-5], '(?s)^([^_]+)_(.+)$', ['ticker', 'rest']) AS parts,
        upper(nullif(parts['ticker'], '')) AS ticker, nullif(parts['rest'], '') AS accession_number,
        'sec-analysis/' || ticker || '_' || accession_number || '.txt' AS output_path
    FROM bucket_objects WHERE {IS_STORED_PDF}""",
    judged=f"""
    SELECT object_path, ticker, accession_number, output_path,
        CASE WHEN ticker IS NULL THEN 'skipped_parse'
            WHEN output_path IN (SELECT object_path FROM bucket_objects) THEN 'skipped_existing'
            WHEN size_bytes < 100 THEN 'error_worker'
            WHEN {HAS_PDF_HEADER} AND {HAS_PDF_EOF_MARKER} AND regexp_matches(payload::TEXT, '[)] *Tj') THEN 'success'
            ELSE 'error_generate_bad_pdf' END AS status
    FROM named""",
)

ANALYSIS_OUTCOMES = statement(
    """
    SELECT * REPLACE (if(status = 'success' AND object_path > min(object_path) OVER (PARTITION BY output_path, status),
        'skipped_existing', status) AS status)
    FROM judged""",
    **_PDF_CTES,
)

# Omits metric_line because its exact wording is unspecified.
ANALYSIS_KEY_METRICS = statement(
    """
    SELECT output_path, label AS metric, amount AS current_value, yoy_pct, coalesce(trend, 'N/A') AS trend
    FROM analysed
    LEFT JOIN metrics USING (ticker, accession_number, metric)
    LEFT JOIN trends USING (ticker, accession_number, metric)""",
    analysed=rf"""
    SELECT DISTINCT output_path, regexp_extract(output_path, '(?s)/(.*)_', 1) AS ticker,
        replace(regexp_extract(output_path, '_([^_]*)\.txt$', 1), '-', '') AS accession_number,
        unnest({list(_METRICS)}) AS label,
        unnest(['revenue', 'operating_income', 'net_income', 'eps', 'operating_cash', 'debt']) AS metric
    FROM judged WHERE status = 'success'""",
    **_PDF_CTES,
    **METRIC_CTES,
)

SCHEDULED_OBJECTS = statement(
    f"""
    SELECT object_path, job_name, min(run_at) AS run_at FROM (
        SELECT object_path, 'download_pdf_job' AS job_name, run_at FROM downloaded
        UNION ALL
        SELECT unnest(['balance-sheet/', 'income-statement/', 'cash-flow/']) || stem || '.csv',
            'financial_extraction_job', run_at
        FROM due SEMI JOIN intact USING (filing_url) ANTI JOIN statement_files USING (accession_number)
        WHERE {IS_REPORT} AND {is_ascii("stem")}
        UNION ALL
        SELECT 'headline-analysis/' || stem || '.txt', 'headline_assessment_job', run_at
        FROM due SEMI JOIN unassessed USING (ticker, accession_number) WHERE filed_date IS NOT NULL
        UNION ALL
        SELECT output_path, 'qualitative_analysis_job', run_at
        FROM judged JOIN pdfs USING (object_path) WHERE status = 'success')
    ANTI JOIN bucket_objects USING (object_path) WHERE run_at IS NOT NULL GROUP BY ALL""",
    **PROFILE_CTES,
    filing_rows=SHARED_CTES["filing_rows"]
    + " UNION ALL BY NAME SELECT * FROM new_filings",
    due="""
    SELECT f.*, f.ticker || '_' || accession_number AS stem,
        coalesce(n.fetched_at, (SELECT min(fetched_at) FROM feed)) AS run_at
    FROM filings f LEFT JOIN new_records n USING (accession_number)""",
    downloaded="""
    SELECT 'sec-pdf/' || stem || '.pdf' AS object_path, octet_length(pdf_body) AS size_bytes, pdf_body AS payload,
        run_at
    FROM due JOIN filing_documents USING (filing_url)
    WHERE pdf_status < 400 AND size_bytes > 100 AND object_path NOT IN (SELECT o.object_path FROM bucket_objects o)""",
    pdfs="""
    SELECT * FROM downloaded
    UNION ALL SELECT object_path, size_bytes, payload, (SELECT min(fetched_at) FROM feed) FROM bucket_objects""",
    named=_PDF_CTES["named"].replace("bucket_objects", "pdfs"),
    judged=_PDF_CTES["judged"],
    unassessed=UNASSESSED_REPORTS,
)

FAILED_ASSESSMENTS = statement(
    r"""
    SELECT object_path, ticker, accession_number,
        CASE WHEN text = '' THEN 'empty' WHEN text = 'Received empty response' THEN 'empty_response'
            WHEN starts_with(text, 'Error:') THEN 'error' END AS reason,
        filed_date, filed_date IS NOT NULL AS can_retry
    FROM (SELECT *, trim(decode(payload), e' \t\r\n') AS text FROM headlines)
    LEFT JOIN filings USING (ticker, accession_number) WHERE reason IS NOT NULL""",
    headlines="SELECT * FROM files WHERE kind = 'headline'",
)

NEWS_COUNTS = statement("""
    SELECT ticker, accession_number, filed_date, count(article_id) AS article_count,
        count(*) FILTER (news_day >= filed_date - 14) AS last_14_days_count,
            count(DISTINCT nullif(outlet, '')) AS outlet_count,
        min(published_at) AS first_published_at, max(published_at) AS last_published_at
    FROM filing_news GROUP BY ALL""")

TOP_NEWS = statement(f"""
    SELECT ticker, accession_number, (row_number() OVER (PARTITION BY ticker, accession_number ORDER BY turn))::INT
        AS news_rank,
        article_id, published_at, headline
    FROM (
        SELECT * FROM (
            SELECT *, row_number() OVER (ORDER BY {finite_or_null("relevance")} DESC NULLS LAST, published_at DESC, article_id)
                AS turn
            FROM filing_news WHERE {IS_REPORT} AND headline != '')
        QUALIFY turn = min(turn) OVER (PARTITION BY ticker, accession_number, headline))
    QUALIFY news_rank <= 3""")

HEADLINE_REQUESTS = statement(rf"""
    SELECT ticker, accession_number,
        'News for ' || ticker || ' from ' || (filed_date - 30) || ' to ' || filed_date || e'\n' || coalesce(
            array_to_string((
                list('* ' || news_day || ': ' || left(headline, 80) || if(length(headline) > 80, '...', '')
                    ORDER BY published_at DESC, article_id) FILTER (headline != ''))[:10], e'\n'),
            'No significant news found in the specified date range.') AS request_text
    FROM filing_news WHERE {IS_REPORT} GROUP BY ticker, accession_number, filed_date""")

ANALYSIS_SIGNALS = statement(
    f"""
    SELECT ticker, accession_number,
        arg_max({_spelled("value", "Pos", "Neg", "Mix")}, turn) FILTER (label = 'sentiment') AS sentiment,
        arg_max(lower(value), turn) FILTER (label = 'tone') AS tone,
        arg_max({_spelled("value", "Bull", "Bear", "Neu")}, turn) FILTER (label = 'outlook') AS outlook,
        arg_max(lower(value), turn) FILTER (label = 'catalyst') AS catalyst
    FROM fields GROUP BY ALL""",
    fields=rf"""
    SELECT *, if(contains(piece, ':'), lower(trim(split_part(piece, ':', 1), ' ')), NULL) AS label,
        nullif(regexp_replace(trim(substr(piece, strpos(piece, ':') + 1), ' '), '\.$', ''), '') AS value
    FROM ({_pieces("analysis", r";|\r?\n")})""",
)

ANALYSIS_METRICS = statement(
    f"""
    SELECT ticker, accession_number, metric,
        {finite_or_null(number("if(factor IS NULL, amount, amount[:-2])") + " * coalesce(factor, 1)")} AS current_value,
        if(ends_with(change, '%'), {number("change[:-2]")}, NULL) AS yoy_pct,
        CASE WHEN pace LIKE 'accel%' THEN 'Accel' WHEN pace LIKE 'decel%' THEN 'Decel' ELSE 'N/A' END AS trend,
        if(contains(pace, ' from ') AND ends_with(pace, '%'), {number("split_part(pace, ' from ', -1)[:-2]")}, NULL)
            AS prior_yoy_pct
    FROM metric_lines WHERE metric IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, accession_number, metric ORDER BY turn) = 1""",
    metric_lines=rf"""
    SELECT *, string_split(lower(substr(piece, strpos(piece, ':') + 1)), ';') AS parts,
        {_spelled("trim(split_part(piece, ':', 1), ' ')", *_METRICS)} AS metric,
        trim(translate(parts[1], '$,', ''), ' ') AS amount, trim(parts[2], ' ') AS change, trim(parts[3], ' ') AS pace,
        CASE right(amount, 1) WHEN 'k' THEN 1e3 WHEN 'm' THEN 1e6 WHEN 'b' THEN 1e9 END AS factor
    FROM ({_pieces("analysis", r"\r?\n")}) WHERE len(string_split(piece, ';')) = 3""",
)

HEADLINE_EVENTS = statement(
    f"""
    SELECT ticker, accession_number, (row_number() OVER (PARTITION BY ticker, accession_number ORDER BY turn))::INT
        AS event_no,
        {date("split_part(lead, ':', 1)")} AS event_date, trim(substr(lead, strpos(lead, ':') + 1), ' ') AS event_text,
        {_spelled("split_part(piece, ' ', -1)", "Upward", "Downward", "Neutral")} AS impact, sentiment
    FROM lines WHERE lead != piece AND contains(lead, ':')""",
    lines=rf"""
    SELECT *, regexp_replace(piece, '(?i); Directional Impact: (Upward|Downward|Neutral)$', '') AS lead,
        arg_max(if(piece ILIKE 'sentiment: %', {_spelled("piece[12:]", "Positive", "Neutral", "Negative")}, NULL), turn)
            OVER (PARTITION BY ticker, accession_number) AS sentiment
    FROM ({_pieces("headline", r"\r?\n")})""",
)
