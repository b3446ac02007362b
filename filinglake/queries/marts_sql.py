"""The data mart queries in DuckDB SQL. The ratio request query omits the free-form text."""

from filinglake.queries.shared_sql import IS_REPORT, RATIO_NAMES, statement
from filinglake.queries.texts_sql import extract_verdicts

_QUALIFY_LATEST_FILING = """QUALIFY row_number() OVER (PARTITION BY ticker
    ORDER BY f.report_end_date DESC NULLS LAST, f.filed_date DESC NULLS LAST, accession_number DESC) = 1"""

MODEL_FEATURES = statement(f"""
    SELECT ticker, accession_number, moves.filed_date, form_type, sector, {RATIO_NAMES}, article_count, forward_return
    FROM moves LEFT JOIN current_ratios USING (ticker, accession_number)
    JOIN (SELECT ticker, accession_number, count(article_id) AS article_count FROM filing_news GROUP BY ALL)
        USING (ticker, accession_number)
    WHERE {IS_REPORT}""")

COMPANY_SNAPSHOT = statement(
    f"""
    SELECT * FROM (
        SELECT ticker, count(*) OVER (PARTITION BY ticker) AS report_count, accession_number, report_end_date,
            company_name, sector
        FROM reports f {_QUALIFY_LATEST_FILING})
    LEFT JOIN (SELECT ticker, accession_number AS ratio_accession, roe, debt_to_equity, revenue_growth
        FROM reports f JOIN current_ratios USING (ticker, accession_number) {_QUALIFY_LATEST_FILING}) USING (ticker)
    LEFT JOIN (SELECT ticker, object_path AS analysis_path
        FROM reports f JOIN files USING (ticker, accession_number) WHERE kind = 'analysis' {_QUALIFY_LATEST_FILING}) USING (ticker)
    LEFT JOIN (SELECT * FROM closes WHERE adj_close IS NOT NULL
        QUALIFY price_date = max(price_date) OVER (PARTITION BY ticker)) USING (ticker)"""
)

OUTLOOK_HIT_RATES = statement(
    """
    SELECT sector, verdict AS outlook, count(*) AS filing_count, count(*) FILTER (went_up) AS up_count,
        count(*) FILTER (price_after_90 < price_at_filing) AS down_count, avg(forward_return) AS mean_return,
        CASE verdict WHEN 'Bull' THEN up_count / filing_count WHEN 'Bear' THEN down_count / filing_count END AS hit_rate
    FROM moves JOIN outlooks USING (ticker, accession_number) WHERE went_up IS NOT NULL GROUP BY sector, verdict""",
    outlooks=extract_verdicts("Outlook", "Bull", "Bear", "Neu"),
)

RATIO_REQUEST_DATA = statement(
    """
    SELECT f.ticker, f.accession_number,
        list_sort(list_concat(own.entries,
            if(report_end_price IS NULL, [], [{column_name: 'price_adj_close', amount: report_end_price}])))
                AS current_data,
        coalesce(list_sort(earlier.entries), []) AS prior_data
    FROM priced f SEMI JOIN readable USING (ticker, accession_number) ANTI JOIN ratio_rows USING (accession_number)
    LEFT JOIN lists own ON own.ticker = f.ticker AND own.accession_number = f.accession_number
    LEFT JOIN lists earlier ON earlier.ticker = f.ticker AND earlier.accession_number = f.prior_accession""",
    lists="""
    SELECT ticker, accession_number, list({column_name: column_name, amount: merged_amount}) AS entries
    FROM merged WHERE merged_amount IS NOT NULL GROUP BY ALL""",
)
