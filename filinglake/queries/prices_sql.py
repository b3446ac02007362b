"""The bar and price queries in DuckDB SQL."""

from filinglake.queries.shared_sql import (
    IS_REPORT,
    safe_divide,
    expand_template,
    finite_or_null,
    price,
    statement,
)

_PRICE_COLUMNS = "open_price, high_price, low_price, adj_close"
BAR_VALUE_COLUMNS = f"{_PRICE_COLUMNS}, volume"
_QUALIFY_LATEST_BAR = "QUALIFY row_number() OVER (PARTITION BY ticker, price_time ORDER BY fetched_at DESC, bar_id DESC) = 1"

PRICE_LOAD_CTES = {
    "windows": """
        SELECT ticker, last_price_date, coalesce(last_price_date + 1, DATE '2025-06-30' - 3652) AS start_date,
            DATE '2025-07-01' AS end_date,
            CASE WHEN last_price_date IS NULL THEN 'full' WHEN start_date >= end_date THEN 'up_to_date'
                ELSE 'incremental' END AS load_kind
        FROM (SELECT DISTINCT ticker FROM filing_rows WHERE ticker != '') LEFT JOIN marks USING (ticker)""",
    "loaded": f"""
        SELECT ticker, price_time, {BAR_VALUE_COLUMNS} FROM bars JOIN windows USING (ticker)
        WHERE price_date >= start_date AND price_date < end_date {_QUALIFY_LATEST_BAR}""",
}

LOAD_WINDOWS = statement("SELECT * FROM windows", **PRICE_LOAD_CTES)

LOADED_PRICES = statement("SELECT * FROM loaded", **PRICE_LOAD_CTES)

MERGE_ACTIONS = statement(
    f"""
    SELECT b.ticker, b.price_time, if(count(p.ticker) = 0, 'insert', 'update') AS merge_action, {expand_template("b.@", BAR_VALUE_COLUMNS)},
        count(p.ticker) AS rows_replaced
    FROM (SELECT ticker, price_time, {BAR_VALUE_COLUMNS} FROM bars WHERE ticker != '' AND adj_close IS NOT NULL {_QUALIFY_LATEST_BAR}) b
    LEFT JOIN prices p ON p.ticker = b.ticker AND p.price_time = b.price_time
    GROUP BY ALL HAVING rows_replaced != 1 OR bool_or({expand_template("b.@ IS DISTINCT FROM p.@", BAR_VALUE_COLUMNS, " OR ")})"""
)

DAILY_BARS = statement(f"""
    SELECT ticker, price_date, first(open_price ORDER BY price_time) AS open_price, max(high_price) AS high_price,
        min(low_price) AS low_price, last(adj_close ORDER BY price_time) AS adj_close,
        try_cast(sum(volume) AS BIGINT) AS volume, count(*) AS quote_count
    FROM (SELECT ticker, price_date, price_time, {expand_template(f"max({finite_or_null('@')}) AS @", _PRICE_COLUMNS)}, max(volume) AS volume
        FROM prices GROUP BY ALL)
    GROUP BY ALL""")

STANDARDIZED_BARS = statement(
    f"""
    SELECT * EXCLUDE (fetched_at), {expand_template("(@ IS NULL)::INT", BAR_VALUE_COLUMNS, " + ")} AS null_count FROM bars"""
)

LATE_BARS = statement("""
    SELECT b.ticker, last_price_date, count(*) AS late_bars, count(*) - count(c.ticker) AS hole_bars,
        count(c.ticker) FILTER (b.adj_close IS NOT NULL AND b.adj_close IS DISTINCT FROM c.adj_close) AS corrected_bars,
        late_bars - hole_bars - corrected_bars AS unchanged_bars, min(b.price_date) AS oldest_late_date
    FROM bars b JOIN marks USING (ticker) LEFT JOIN closes c ON c.ticker = b.ticker AND c.price_date = b.price_date
    WHERE b.price_date <= last_price_date GROUP BY b.ticker, last_price_date""")

COVERAGE_GAPS = statement("""
    SELECT ticker, price_date AS last_date_before,
        lead(price_date) OVER (PARTITION BY ticker ORDER BY price_date) AS first_date_after,
        (first_date_after - last_date_before - 8)::INT AS uncovered_days
    FROM closes QUALIFY uncovered_days > 0""")

DAILY_TREND = statement(
    f"""
    SELECT d.*, {safe_divide("a.adj_close", "b.adj_close")} AS price_trend_ratio FROM carried d
    LEFT JOIN carried a ON a.ticker = d.ticker AND a.calendar_date = d.calendar_date - 20
    LEFT JOIN carried b ON b.ticker = d.ticker AND b.calendar_date = d.calendar_date - 50""",
    carried="""
    SELECT * FROM (SELECT ticker, price_date + unnest(range(8))::INT AS calendar_date, price_date, adj_close
        FROM closes)
    QUALIFY row_number() OVER (PARTITION BY ticker, calendar_date ORDER BY price_date DESC) = 1""",
)

REPORT_END_PRICES = statement(
    f"""
    SELECT *, (report_end_date - price_date)::INT AS days_stale
    FROM (SELECT ticker, accession_number, report_end_date, {price("f.report_end_date", "price_date")} AS price_date,
        {price("f.report_end_date")} AS adj_close FROM filings f WHERE report_end_date IS NOT NULL)"""
)

PRICE_TRENDS = statement(
    f"""
    SELECT *, {safe_divide("price_20", "price_50")} AS price_trend_ratio
    FROM (SELECT ticker, accession_number, filed_date, {price("f.filed_date - 20")} AS price_20,
        {price("f.filed_date - 50")} AS price_50 FROM filings f WHERE filed_date IS NOT NULL)"""
)

FORWARD_RETURNS = statement(f"""
    SELECT ticker, accession_number, filed_date, price_at_filing, price_after_90, forward_return, went_up
    FROM moves WHERE {IS_REPORT}""")

ABNORMAL_RETURNS = statement(
    """
    SELECT ticker, accession_number, filed_date, estimation_days, alpha, beta,
        sum(own - alpha - beta * market) FILTER (day BETWEEN 0 AND 3) AS reaction,
        sum(own - alpha - beta * market) FILTER (day >= 4) AS drift, (count(*) FILTER (day >= 4))::INT AS drift_days
    FROM around JOIN lines USING (ticker, accession_number) GROUP BY ALL""",
    log_returns="""
    SELECT *, avg(own) OVER (PARTITION BY price_date) AS market
    FROM (
        SELECT ticker, price_date, ln(adj_close) - ln(lag(adj_close) OVER by_day) AS own FROM closes WHERE adj_close > 0
        WINDOW by_day AS (PARTITION BY ticker ORDER BY price_date)
        QUALIFY price_date - lag(price_date) OVER by_day <= 7)""",
    around="""
    SELECT f.ticker, accession_number, filed_date, price_date - filed_date AS day, own, market FROM reports f
    LEFT JOIN log_returns r ON r.ticker = f.ticker AND price_date BETWEEN filed_date - 365 AND filed_date + 90
    WHERE filed_date IS NOT NULL""",
    lines="""
    SELECT ticker, accession_number, count(x)::INT AS estimation_days, count(x) >= 60 AND var_pop(x) >= 1e-12 AS fits,
        if(fits, regr_intercept(own, x), NULL) AS alpha, if(fits, regr_slope(own, x), NULL) AS beta
    FROM (SELECT *, if(day <= -31, market, NULL) AS x FROM around) GROUP BY ticker, accession_number""",
)
