"""DuckDB SQL for the expected final contents of each stream's sink table."""

from filinglake.queries.prices_sql import BAR_VALUE_COLUMNS
from filinglake.queries.shared_sql import (
    STATEMENT_RATIOS,
    safe_divide,
    price,
    statement,
)

INGESTED_FILINGS = statement(
    """
    SELECT accession_number, ticker, form_type, report_end_date, filed_date, filing_url, fetched_at FROM new_records"""
)

ANNOUNCED_PRICE_TRENDS = statement(f"""
    SELECT ticker, accession_number, filed_date, {safe_divide("price_20", "price_50")} AS price_trend_ratio
    FROM (SELECT *, {price("f.filed_date - 20")} AS price_20, {price("f.filed_date - 50")} AS price_50
        FROM announced f)""")

ANNOUNCED_NEWS_COUNTS = statement("""
    SELECT f.*, count(article_id) AS article_count, max(published_at) AS last_published_at FROM announced f
    LEFT JOIN articles ON news_ticker = upper(trim(ticker, ' ')) AND news_day BETWEEN filed_date - 30 AND filed_date
    GROUP BY ALL""")

_IS_APPENDED = "b.price_date <= b.fetched_at::DATE AND b.price_date > coalesce(m.mark, b.fetched_at::DATE - 3653)"

# Replay each ticker's deliveries in order, updating its high-water mark after each one.
APPENDED_BARS = statement(
    f"""
    SELECT ticker, price_time, {BAR_VALUE_COLUMNS}, fetched_at FROM delivered b JOIN marks_before m USING (ticker, turn)
    WHERE {_IS_APPENDED} QUALIFY row_number() OVER (PARTITION BY ticker, turn, price_time ORDER BY bar_id DESC) = 1""",
    delivered="""
    SELECT *, dense_rank() OVER (PARTITION BY ticker ORDER BY fetched_at) AS turn FROM bars WHERE ticker != ''""",
    marks_before=f"""
    WITH RECURSIVE replay(ticker, turn, mark) AS (
        SELECT DISTINCT ticker, 1::BIGINT, last_price_date FROM delivered LEFT JOIN marks USING (ticker)
        UNION ALL
        SELECT ticker, turn + 1, greatest(m.mark, max(b.price_date) FILTER ({_IS_APPENDED}))
        FROM replay m JOIN delivered b USING (ticker, turn) GROUP BY ticker, turn, m.mark)
    SELECT * FROM replay""",
)

LATEST_PRICES = statement(
    """
    SELECT ticker, price_time, adj_close, bar_id, count(*) OVER (PARTITION BY ticker) AS bars_seen FROM bars
    WHERE ticker != '' AND adj_close IS NOT NULL AND price_time <= fetched_at
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY price_time DESC, fetched_at DESC, bar_id DESC) = 1"""
)

STREAMED_VALUES = statement("SELECT * EXCLUDE (period_end_date) FROM extracted")

STREAMED_RATIOS = statement(
    f"SELECT ticker, accession_number, statement_count, {STATEMENT_RATIOS} FROM figures s"
)

ARTIFACT_READINESS = statement(
    """
    SELECT ticker, accession_number,
        list_filter(['pdf', 'income_statement', 'balance_sheet', 'cash_flow', 'headline', 'analysis'],
            lambda wanted: NOT list_contains(kinds, wanted)) AS missing_kinds,
        first_file_at, if(statement_count = 3, last_statement_at, NULL) AS statements_ready_at,
        if(len(kinds) = 6, last_file_at, NULL) AS ready_at
    FROM (SELECT ticker, accession_number, list(kind) AS kinds, min(modified_at) AS first_file_at,
        max(modified_at) AS last_file_at, count(*) FILTER (object_path LIKE '%.csv') AS statement_count,
        max(modified_at) FILTER (object_path LIKE '%.csv') AS last_statement_at FROM files GROUP BY ALL)"""
)
