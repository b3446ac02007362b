"""The feed and ticker queries in DuckDB SQL."""

from filinglake.queries.shared_sql import (
    expand_template,
    lookup_sic_rule,
    parse_sic_code,
    statement,
)

_NARROWEST_RANGE_ORDER = "sic_hi::BIGINT - sic_lo, rule_no"

PROFILE_CTES = {
    "bulk": f"""
        SELECT ticker, raw_sic, {parse_sic_code("raw_sic")} AS sic_code, entry_count
        FROM (SELECT upper(ticker) AS ticker, last(sic ORDER BY entry_id) AS raw_sic, count(*) AS entry_count
            FROM ticker_sic_map WHERE ticker != '' AND sic != '' GROUP BY 1)""",
    "listed": f"""
        SELECT ticker, nullif(listings[1].cik, '') AS cik, nullif(listings[1].exchange_name, '') AS exchange_name,
            {parse_sic_code("listings[1].sic")} AS sic_code
        FROM ticker_reference""",
    "origins": """
        SELECT ticker, CASE WHEN w.ticker IS NULL OR c.sic != '' THEN 'cache'
            WHEN c.ticker IS NULL AND b.sic_code IS NOT NULL THEN 'bulk' ELSE 'lookup' END AS origin
        FROM (SELECT DISTINCT ticker FROM feed WHERE ticker IS NOT NULL) w
        FULL JOIN ticker_cache c USING (ticker) LEFT JOIN bulk b USING (ticker)""",
    "profiles": f"""
        SELECT ticker, {expand_template("nullif(@, '') AS @", "cik, sic, exchange_name, sector, industry")}, origin
        FROM origins JOIN ticker_cache USING (ticker) WHERE origin = 'cache'
        UNION ALL
        SELECT ticker, cik, sic_code, exchange_name, {lookup_sic_rule("sector", "sic_code")}, {lookup_sic_rule("industry", "sic_code")},
            origin
        FROM (SELECT * FROM origins JOIN bulk USING (ticker) WHERE origin = 'bulk'
            UNION ALL BY NAME SELECT * FROM origins LEFT JOIN listed USING (ticker) WHERE origin = 'lookup')""",
    "new_filings": """
        SELECT ticker, report_end_date, filed_date, form_type, accession_number, filing_url, sic, sector, industry,
            company_name, coalesce(n.cik, p.cik) AS cik, coalesce(exchange_name, primary_exchange) AS primary_exchange
        FROM new_records n JOIN profiles p USING (ticker)""",
}

NEW_FILINGS = statement("SELECT * FROM new_filings", **PROFILE_CTES)

MERGED_TICKER_CACHE = statement("SELECT * FROM profiles", **PROFILE_CTES)

BULK_SIC_CODES = statement("SELECT * FROM bulk", **PROFILE_CTES)

CLASSIFIED_LISTINGS = statement(
    f"""
    SELECT *, {lookup_sic_rule("sector", "sic_code")} AS sector, {lookup_sic_rule("industry", "sic_code")} AS industry,
        {lookup_sic_rule("sector", "sic_code", _NARROWEST_RANGE_ORDER)} AS specific_sector,
        {lookup_sic_rule("industry", "sic_code", _NARROWEST_RANGE_ORDER)} AS specific_industry
    FROM listed""",
    **PROFILE_CTES,
)

MISSED_FILINGS = statement("""
    SELECT accession_number, ticker, form_type, report_end_date, filed_date, filing_url, fetched_at AS first_seen_at,
        floor((epoch_us(fetched_at) - epoch_us(filed_time)) / 1e6)::BIGINT AS delay_seconds
    FROM feed ANTI JOIN filing_rows USING (accession_number) WHERE is_report AND is_complete
    QUALIFY row_number() OVER (PARTITION BY accession_number ORDER BY fetched_at, feed_id) = 1
        AND NOT bool_or(is_timely) OVER (PARTITION BY accession_number)""")

WATCHED_RECORDS = statement("""
    SELECT feed_id, ticker, accession_number, form_type, filed_time FROM feed
    WHERE is_timely AND form_type IN ('10-K', '10-Q', '8-K')
        AND ticker IN (SELECT upper(trim(ticker, ' ')) FROM ticker_cache)""")

REJECTED_RECORDS = statement("""
    SELECT feed_id, raw.ticker, accession_no,
        list_filter([if(f.ticker IS NULL, 'ticker', ''), if(report_end_date IS NULL, 'report_end_date', ''),
            if(filed_time IS NULL, 'filed_date', ''), if(f.form_type IS NULL, 'form_type', ''),
            if(accession_number IS NULL, 'accession_number', ''), if(f.filing_url IS NULL, 'filing_url', '')],
            lambda reason: reason != '') AS reasons
    FROM feed f JOIN filing_feed raw USING (feed_id) WHERE len(reasons) > 0""")

LATEST_PER_POLL = statement("""
    SELECT feed_id, fetched_at,
        (row_number() OVER (PARTITION BY fetched_at ORDER BY filed_time DESC, feed_id))::INT AS recency_rank,
        accession_number, filed_time, greatest(count(*) OVER (PARTITION BY fetched_at) - 200, 0) AS cut_off_count
    FROM feed WHERE is_report AND filed_time IS NOT NULL QUALIFY recency_rank <= 200""")

POLL_SUMMARY = statement(
    """
    SELECT fetched_at, count(*) AS received,
        count(*) FILTER (fate = 'out_of_scope') AS out_of_scope, count(*) FILTER (fate = 'rejected') AS rejected,
        count(*) FILTER (fate = 'known') AS already_known, count(*) FILTER (fate = 'inserted') AS inserted,
        count(DISTINCT ticker) FILTER (fate = 'inserted' AND is_unseen) AS new_tickers
    FROM fates GROUP BY ALL""",
    fates="""
    SELECT fetched_at, ticker,
        CASE WHEN NOT (is_report AND is_timely) THEN 'out_of_scope' WHEN NOT is_complete THEN 'rejected'
            WHEN feed_id IN (SELECT feed_id FROM new_records) THEN 'inserted' ELSE 'known' END AS fate,
        ticker NOT IN (SELECT ticker FROM ticker_cache)
            AND NOT EXISTS (FROM new_records n WHERE n.ticker = f.ticker AND n.fetched_at < f.fetched_at) AS is_unseen
    FROM feed f""",
)
