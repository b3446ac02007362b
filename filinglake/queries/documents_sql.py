"""DuckDB reference SQL for the financial statement document queries."""

from filinglake.queries.shared_sql import to_snake_case, statement

FACT_ROWS = statement("""
    SELECT filing_url, statement_name, tag, fact_no, amount, has_value, fact ->> 'unitRef' AS unit_ref, start_date,
        end_date,
        instant_date, segment_count
    FROM facts""")

TAG_NAMES = statement(f"""
    SELECT *, count(column_name) OVER (PARTITION BY column_name) AS tags_with_name
    FROM (SELECT tag, {to_snake_case("tag")} AS column_name, count(DISTINCT filing_url) AS document_count FROM tags
        GROUP BY tag)""")

SELECTED_FACTS = statement("SELECT * EXCLUDE (period_end_date) FROM chosen")

CONSOLIDATED_VALUES = statement(
    """
    SELECT filing_url, statement_name, tag, amount, coalesce(period_end_date - start_date, 0)::INT AS period_days,
        fact_no
    FROM facts
    WHERE amount IS NOT NULL AND segment_type IN ('NULL', 'ARRAY') AND segment_count = 0
        AND coalesce(end_date, instant_date) = period_end_date
    QUALIFY row_number() OVER (PARTITION BY filing_url, statement_name, tag
        ORDER BY if(starts_with(document_type, '10-K'), -period_days, period_days), fact_no) = 1"""
)

SHARE_COUNTS = statement("""
    SELECT filing_url, period_end_date, shares_outstanding, found_in FROM intact
    LEFT JOIN share_counts USING (filing_url)""")

RESTATED_FACTS = statement(
    """
    SELECT cik, statement_name, tag, start_date, end_date,
        first(accession_number ORDER BY turn) AS first_accession, first(amount ORDER BY turn) AS first_amount,
        last(accession_number ORDER BY turn) AS last_accession, last(amount ORDER BY turn) AS last_amount
    FROM reported GROUP BY ALL HAVING first_amount != last_amount""",
    reported=r"""
    SELECT coalesce(nullif(ltrim(cik, '0'), ''), '0') AS cik, statement_name, tag, start_date,
        coalesce(end_date, instant_date) AS end_date, accession_number, amount,
            (filed_date, accession_number, ticker) AS turn
    FROM filings JOIN facts USING (filing_url)
    WHERE regexp_full_match(cik, '\d+') AND filed_date IS NOT NULL AND amount IS NOT NULL
        AND segment_type IN ('NULL', 'ARRAY') AND segment_count = 0 AND coalesce(end_date, instant_date) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, accession_number, statement_name, tag, start_date, coalesce(end_date, instant_date)
        ORDER BY fact_no) = 1""",
)
