"""The filing-table queries in DuckDB SQL."""

from filinglake.queries.shared_sql import (
    FILING_STRING_COLUMNS,
    expand_template,
    is_ascii,
    normalize_accession,
    lookup_prior_filing,
    lookup_sic_rule,
    parse_sic_code,
    statement,
)

COMPACTED_FILINGS = statement(f"""
    SELECT ticker, report_end_date, filed_date, form_type, * EXCLUDE (ticker, report_end_date, filed_date, form_type)
    FROM filings JOIN (
        SELECT ticker, accession_number, count(*) AS row_count,
            {expand_template("count(DISTINCT nullif(@::TEXT, '')) > 1", FILING_STRING_COLUMNS + ", report_end_date, filed_date", " OR ")}
                AS has_conflict
        FROM filing_rows GROUP BY ALL) USING (ticker, accession_number)""")

RECLASSIFIED_FILINGS = statement(
    f"""
    SELECT * FROM (
        SELECT *, {expand_template(lookup_sic_rule("@", "sic_code", "sic_hi::BIGINT - sic_lo, rule_no") + " AS @", "sector, industry")}
        FROM (SELECT ticker, accession_number, {parse_sic_code("sic")} AS sic_code, sector AS old_sector,
            industry AS old_industry
            FROM filings))
    WHERE sector IS NOT NULL AND (sector IS DISTINCT FROM old_sector OR industry IS DISTINCT FROM old_industry)"""
)

REJECTED_ROWS = statement(rf"""
    SELECT ticker, accession_number, reason, count(*) AS row_count,
        nullif(regexp_replace(ticker, '[^\x00-\x7f]', '', 'g'), '') AS ascii_ticker,
        nullif(regexp_replace(accession_number, '[^\x00-\x7f]|-', '', 'g'), '') AS ascii_accession
    FROM (
        SELECT ticker, accession_number, coalesce(ticker, '') = '' AS missing_ticker,
            {normalize_accession("accession_number")} IS NULL AS missing_accession, coalesce(filing_url, '') = '' AS missing_url,
            report_end_date IS NULL AS missing_report_end_date, filed_date IS NULL AS missing_filed_date,
            NOT {is_ascii("concat(ticker, accession_number)")} AS non_ascii_key
        FROM filing_metadata)
    UNPIVOT (fails FOR reason IN (
        missing_ticker, missing_accession, missing_url, missing_report_end_date, missing_filed_date, non_ascii_key))
    WHERE fails GROUP BY ALL""")

PRIOR_FILINGS = statement(f"""
    SELECT ticker, accession_number, report_end_date, {lookup_prior_filing()} AS prior_accession,
        {lookup_prior_filing("report_end_date")} AS prior_report_end_date, {lookup_prior_filing("form_type")} AS prior_form_type,
        {lookup_prior_filing(condition="p.form_type = f.form_type")} AS same_form_accession
    FROM filings f WHERE report_end_date IS NOT NULL""")

PERIOD_GAPS = statement("""
    SELECT *, (period_after - period_before)::INT AS gap_days,
        (SELECT count(DISTINCT accession_number) FROM feed a WHERE is_report AND a.ticker = g.ticker
            AND a.report_end_date > period_before AND a.report_end_date < period_after) AS feed_candidates
    FROM (SELECT a.ticker, a.report_end_date AS period_before, min(b.report_end_date) AS period_after
        FROM reports a JOIN reports b ON a.ticker = b.ticker AND a.report_end_date < b.report_end_date GROUP BY ALL) g
    WHERE period_after - period_before > 135""")

IDENTITY_GROUPS = statement(
    """
    SELECT r.ticker, min(other) AS group_ticker, count(DISTINCT other) AS ticker_count, count(DISTINCT cik) AS cik_count
    FROM reachable r JOIN links l ON l.ticker = other GROUP BY ALL""",
    links=r"""
    SELECT DISTINCT upper(trim(ticker, ' ')) AS ticker,
        if(regexp_full_match(cik, '\d+'), nullif(ltrim(cik, '0'), ''), NULL) AS cik
    FROM (SELECT ticker, cik FROM filing_metadata UNION ALL SELECT ticker, cik FROM filing_feed)
    WHERE trim(ticker, ' ') != ''""",
    reachable="""
    WITH RECURSIVE walk(ticker, other) AS (
        SELECT ticker, ticker FROM links
        UNION SELECT w.ticker, b.ticker FROM walk w JOIN links a ON a.ticker = other JOIN links b ON a.cik = b.cik)
    SELECT * FROM walk""",
)
