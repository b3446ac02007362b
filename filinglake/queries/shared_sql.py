"""DuckDB SQL expressions and CTEs shared across queries.

The SQL favors easy verification over performance: it uses correlated subqueries and plain inequality joins where
the Spark plans pre-aggregate and bucket. Timestamps are returned in UTC without a time zone.
"""

import re

RATIO_NAMES = (
    "debt_to_equity, fcf_yield, current_ratio, roe, gross_margin, operating_margin, quick_ratio, eps, eps_change, "
    "revenue_growth, price_trend_ratio"
)
IS_REPORT = "form_type IN ('10-K', '10-Q')"


def expand_template(
    template: str, names: str = RATIO_NAMES, between: str = ", "
) -> str:
    """Substitute each name for ``@`` in the template and join the results with ``between``."""
    return between.join(template.replace("@", name) for name in names.split(", "))


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def safe_divide(numerator: str, denominator: str) -> str:
    return finite_or_null(f"({numerator}) / nullif({denominator}, 0)")


def normalize_accession(accession: str) -> str:
    return f"nullif(replace({accession}, '-', ''), '')"


def number(text: str) -> str:
    value = finite_or_null(f"try_cast(trim({text}, ' ') AS DOUBLE)")
    return rf"CASE WHEN regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN {value} END"


def date(text: str) -> str:
    has_iso_date_prefix = (
        rf"regexp_matches({text}, '^\d{{4}}-\d\d-\d\d') AND ({text}) NOT LIKE '0000%'"
    )
    return (
        f"CASE WHEN {has_iso_date_prefix} THEN try_cast(left({text}, 10) AS DATE) END"
    )


def parse_timestamp(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-](0\d|1[0-7]):[0-5]\d)?)?"
    offset_minutes = f"try_cast({text}[20:22] AS INT) * 60 + try_cast({text}[20] || {text}[24:25] AS INT)"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '0000%'
        THEN try_cast(left({text}, 19) AS TIMESTAMP) - to_minutes(coalesce({offset_minutes}, 0)) END"""


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def parse_sic_code(text: str) -> str:
    four_digit_code, three_digit_code = (
        rf"nullif(regexp_extract(trim({text}, ' '), '^\d{{{digits}}}'), '')"
        for digits in (4, 3)
    )
    return f"coalesce({four_digit_code}, '0' || {three_digit_code})"


def lookup_sic_rule(field: str, code: str, order_by: str = "rule_no") -> str:
    range_condition = f"sic_lo <= {code}::INT AND {code}::INT < sic_hi"
    return f"(SELECT r.{field} FROM sic_ranges r WHERE {range_condition} ORDER BY {order_by} LIMIT 1)"


def price(day: str, field: str = "adj_close") -> str:
    """Build a subquery for ``field`` of the latest close for ``f.ticker`` as of ``day``, with a 7-day lookback."""
    return f"""(SELECT c.{field} FROM closes c WHERE c.ticker = f.ticker AND c.price_date BETWEEN {day} - 7 AND {day}
        ORDER BY c.price_date DESC LIMIT 1)"""


def lookup_prior_filing(
    field: str = "accession_number", condition: str = "true"
) -> str:
    """Build a subquery for ``field`` of the filing that precedes outer row ``f`` by report end date."""
    return f"""(SELECT p.{field} FROM filings p
        WHERE p.ticker = f.ticker AND p.report_end_date < f.report_end_date AND {condition}
        ORDER BY p.report_end_date DESC, p.accession_number DESC LIMIT 1)"""


def is_ascii(text: str) -> str:
    return rf"NOT regexp_matches({text}, '[^\x00-\x7f]')"


def to_snake_case(text: str) -> str:
    whitespace = r"[\t-\r\x85\pZ]"
    name = (
        rf"regexp_replace({text}, '{whitespace}*[:/\\(),%.]+{whitespace}*', '_', 'g')"
    )
    name = f"trim(lower(regexp_replace(regexp_replace({name}, '{whitespace}+', '_', 'g'), '[^A-Za-z0-9_]', '', 'g')), '_')"
    return f"nullif(regexp_replace({name}, '^([0-9].*|select|from|where)$', 'col_\\1'), '')"


_FIGURE_TAGS = {
    "revenue": "revenuefromcontractwithcustomerexcludingassessedtax",
    "cost": "costofrevenue",
    "operating_income": "operatingincomeloss",
    "net_income": "netincomeloss",
    "liabilities": "liabilities",
    "equity": "stockholdersequity",
    "current_assets": "assetscurrent",
    "current_liabilities": "liabilitiescurrent",
    "inventory": "inventorynet",
    "shares": "shares_outstanding",
    "operating_cash": "netcashprovidedbyusedinoperatingactivities",
    "capex": "paymentstoacquireotherproductiveassets",
}
_FIGURE_AGGREGATES = [
    f"max(merged_amount) FILTER (column_name = '{tag}') AS {name}"
    for name, tag in _FIGURE_TAGS.items()
]

FILING_STRING_COLUMNS = (
    "form_type, filing_url, sic, sector, industry, company_name, cik, primary_exchange, income_statement_uri, "
    "balance_sheet_uri, cash_flow_uri"
)

STATEMENT_RATIOS = f"""
    {safe_divide("s.liabilities", "s.equity")} AS debt_to_equity,
    {safe_divide("s.current_assets", "s.current_liabilities")} AS current_ratio,
    {safe_divide("s.net_income", "s.equity")} AS roe,
    {safe_divide("s.revenue - s.cost", "s.revenue")} AS gross_margin,
    {safe_divide("s.operating_income", "s.revenue")} AS operating_margin,
    {safe_divide("s.current_assets - s.inventory", "s.current_liabilities")} AS quick_ratio,
    {safe_divide("s.net_income", "s.shares")} AS eps"""

_CSV_CELL = r'(?:"(?:[^"]|"")*"|[^",\r\n][^,\r\n]*|)'
_CSV_RECORDS = rf"^\x{{FEFF}}?({_CSV_CELL}(?:,{_CSV_CELL})*)[\r\n]+({_CSV_CELL}(?:,{_CSV_CELL})*)(?:[\r\n]|$)"


def _split_csv_record(record: str) -> str:
    return f"""list_transform(regexp_extract_all({record} || ',', '({_CSV_CELL}),', 1),
        lambda cell: if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell))"""


# CTE definitions, listed in dependency order.
SHARED_CTES = {
    "filing_rows": f"SELECT * REPLACE ({normalize_accession('accession_number')} AS accession_number) FROM filing_metadata",
    "filings": f"""
        SELECT ticker, accession_number, {expand_template("max(@) AS @", "report_end_date, filed_date")},
            {expand_template("max(nullif(@, '')) AS @", FILING_STRING_COLUMNS)}
        FROM filing_rows WHERE ticker != '' AND accession_number IS NOT NULL GROUP BY ALL""",
    "reports": f"SELECT * FROM filings WHERE {IS_REPORT}",
    "feed": f"""
        SELECT *, coalesce(filed_time BETWEEN fetched_at - INTERVAL 24 HOUR AND fetched_at, false) AS is_timely,
            coalesce({IS_REPORT}, false) AS is_report,
            {expand_template("@ IS NOT NULL", "ticker, accession_number, filing_url, report_end_date, filed_time", " AND ")}
                AS is_complete
        FROM (
            SELECT feed_id, {to_utc("fetched_at")} AS fetched_at, upper(nullif(ticker, '')) AS ticker,
                {normalize_accession("accession_no")} AS accession_number, {parse_timestamp("filed_at")} AS filed_time,
                {date("filed_at")} AS filed_date, {date("period_of_report")} AS report_end_date,
                {expand_template("nullif(@, '') AS @", "form_type, filing_url, company_name, cik, primary_exchange")}
            FROM filing_feed)""",
    "new_records": """
        SELECT * FROM feed ANTI JOIN filing_metadata m ON feed.accession_number = replace(m.accession_number, '-', '')
        WHERE is_report AND is_timely AND is_complete
        QUALIFY row_number() OVER (PARTITION BY accession_number ORDER BY fetched_at, feed_id) = 1""",
    "announced": """
        SELECT DISTINCT ticker, accession_number, filed_date FROM feed
        WHERE is_report AND filed_time IS NOT NULL AND ticker IS NOT NULL AND accession_number IS NOT NULL""",
    "bars": f"""
        SELECT * FROM (
            SELECT bar_id, {to_utc("fetched_at")} AS fetched_at, ticker, {parse_timestamp("bar_time")} AS price_time,
                price_time::DATE AS price_date, {number("open_text")} AS open_price,
                    {number("high_text")} AS high_price,
                {number("low_text")} AS low_price, {number("close_text")} AS adj_close,
                CASE WHEN {number("volume_text")} % 1 = 0 AND try_cast(volume_text AS DECIMAL(38, 18)) % 1 = 0
                    THEN try_cast(try_cast(volume_text AS DECIMAL(38, 18)) AS BIGINT) END AS volume
            FROM price_bars)
        WHERE price_time IS NOT NULL""",
    "prices": f"""
        SELECT * REPLACE ({to_utc("price_time")} AS price_time), {to_utc("price_time")}::DATE AS price_date
        FROM price_data WHERE ticker != '' AND price_time IS NOT NULL""",
    "marks": f"""
        SELECT ticker, max({to_utc("price_time")})::DATE AS last_price_date
        FROM price_data WHERE ticker != '' GROUP BY ALL""",
    "closes": f"""
        SELECT ticker, price_date, {finite_or_null("adj_close")} AS adj_close FROM prices
        QUALIFY row_number() OVER (
            PARTITION BY ticker, price_date ORDER BY price_time DESC, {finite_or_null("adj_close")} DESC NULLS LAST) = 1""",
    "files": r"""
        SELECT o.* REPLACE (make_timestamp(epoch_us(modified_at)) AS modified_at), kind,
            regexp_extract(object_path, '(?s)/(.*)_', 1) AS ticker,
            regexp_extract(object_path, '_([^_]*)\.[a-z]+$', 1) AS accession_number
        FROM bucket_objects o
        JOIN (VALUES ('balance_sheet', 'balance-sheet', '.csv'), ('income_statement', 'income-statement', '.csv'),
            ('cash_flow', 'cash-flow', '.csv'), ('pdf', 'sec-pdf', '.pdf'), ('analysis', 'sec-analysis', '.txt'),
            ('headline', 'headline-analysis', '.txt')) kinds(kind, folder, suffix)
            ON split_part(object_path, '/', 1) = folder AND right(object_path, 4) = suffix
        WHERE regexp_full_match(object_path, '[^/]+/[^/]+_[^/_-]+\.[a-z]{3}')""",
    "statement_files": "SELECT * FROM files WHERE object_path LIKE '%.csv'",
    "readable": f"""
        SELECT * FROM (
            SELECT ticker, accession_number, kind AS statement_name,
                regexp_extract(decode(payload), '{_CSV_RECORDS}', 1) AS header_line,
                regexp_extract(decode(payload), '{_CSV_RECORDS}', 2) AS data_line,
                {_split_csv_record("header_line")} AS header, {_split_csv_record("data_line")} AS cells
            FROM statement_files)
        WHERE data_line != '' AND len(header) = len(cells) AND list_unique(header) = len(header)""",
    "statement_values": f"""
        SELECT ticker, accession_number, statement_name, column_name, {number("cell")} AS amount,
            {date("period")} AS period_end_date
        FROM (SELECT *, unnest(header) AS column_name, unnest(cells) AS cell,
            cells[list_position(header, 'period_end_date')] AS period FROM readable)
        WHERE column_name NOT IN (
            'ticker', 'accession_number', 'period_end_date', 'filing_date', 'reported_currency',
                'bq_report_end_date')""",
    "merged": """
        SELECT ticker, accession_number, column_name, last(amount ORDER BY place) AS last_wins_amount,
            last(amount ORDER BY place) FILTER (amount IS NOT NULL) AS merged_amount,
            last(statement_name ORDER BY place) FILTER (amount IS NOT NULL) AS source_statement,
            count(DISTINCT amount) > 1 AS has_conflict
        FROM (SELECT *, list_position(['balance_sheet', 'income_statement', 'cash_flow'], statement_name) AS place
            FROM statement_values)
        GROUP BY ALL""",
    "figures": f"""
        SELECT ticker, accession_number, statement_count,
            {", ".join(_FIGURE_AGGREGATES)}
        FROM (SELECT ticker, accession_number, count(*)::INT AS statement_count FROM readable GROUP BY ALL)
        LEFT JOIN merged USING (ticker, accession_number) GROUP BY ALL""",
    "priced": f"""
        SELECT ticker, accession_number, report_end_date, filed_date, {lookup_prior_filing()} AS prior_accession,
            {price("f.report_end_date")} AS report_end_price, {price("f.filed_date - 20")} AS price_20,
            {price("f.filed_date - 50")} AS price_50
        FROM filings f WHERE report_end_date IS NOT NULL AND filed_date IS NOT NULL""",
    "computed": f"""
        SELECT f.*, {STATEMENT_RATIOS},
            CASE WHEN s.shares * report_end_price > 0
                THEN {safe_divide("s.operating_cash - s.capex", "s.shares * report_end_price")} END AS fcf_yield,
            {safe_divide("p.net_income", "p.shares")} AS prior_eps, {safe_divide("eps - prior_eps", "prior_eps")} AS eps_change,
            {safe_divide("s.revenue - p.revenue", "p.revenue")} AS revenue_growth,
            {safe_divide("price_20", "price_50")} AS price_trend_ratio, s.shares AS shares_outstanding,
            if(s.ticker IS NULL, 'none', 'gcs') AS data_source
        FROM priced f
        LEFT JOIN figures s ON s.ticker = f.ticker AND s.accession_number = f.accession_number
        LEFT JOIN figures p ON p.ticker = f.ticker AND p.accession_number = f.prior_accession""",
    "ratio_rows": f"""
        SELECT * REPLACE (replace(accession_number, '-', '') AS accession_number, {to_utc("created_at")} AS created_at,
            {expand_template(finite_or_null("@") + " AS @")})
        FROM financial_ratios""",
    "current_ratios": f"""
        SELECT ticker, accession_number, stored_rows,
            {expand_template("max(@) AS @", RATIO_NAMES + ", report_end_date, filed_date, data_source")}
        FROM (SELECT *, count(*) OVER filing AS stored_rows FROM ratio_rows
            WINDOW filing AS (PARTITION BY ticker, accession_number) QUALIFY created_at = max(created_at) OVER filing)
        GROUP BY ALL""",
    "ratio_values": f"SELECT * FROM current_ratios UNPIVOT (ratio_value FOR ratio_name IN ({RATIO_NAMES}))",
    "moves": f"""
        SELECT *, if(price_at_filing > 0 AND price_after_90 > 0, price_after_90 / price_at_filing - 1, NULL)
            AS forward_return,
            if(forward_return IS NULL, NULL, price_after_90 > price_at_filing) AS went_up
        FROM (SELECT *, {price("f.filed_date")} AS price_at_filing, {price("f.filed_date + 90")} AS price_after_90
            FROM filings f WHERE filed_date IS NOT NULL)""",
    "articles": f"""
        SELECT * EXCLUDE (ticker) REPLACE ({to_utc("published_at")} AS published_at),
            upper(nullif(trim(ticker, ' '), '')) AS news_ticker, {to_utc("published_at")}::DATE AS news_day
        FROM news_articles""",
    "filing_news": """
        SELECT f.ticker, f.accession_number, f.filed_date, f.form_type, a.* FROM filings f
        LEFT JOIN articles a ON news_ticker = upper(trim(f.ticker, ' ')) AND news_day BETWEEN filed_date - 30
            AND filed_date
        WHERE filed_date IS NOT NULL""",
    "intact": f"""
        SELECT filing_url, doc, {date("(doc ->> '$.CoverPage.DocumentPeriodEndDate')")} AS period_end_date
        FROM (SELECT filing_url, try_cast(xbrl_json AS JSON) AS doc FROM filing_documents)
        WHERE json_type(doc) = 'OBJECT'""",
    "tags": """
        SELECT filing_url, period_end_date, document_type, statement_name, entry.key AS tag, entry.value AS tag_value
        FROM (
            SELECT filing_url, period_end_date, doc ->> '$.CoverPage.DocumentType' AS document_type,
                unnest(['income_statement', 'balance_sheet', 'cash_flow']) AS statement_name,
                unnest([doc -> 'StatementsOfIncome', doc -> 'BalanceSheets', doc -> 'StatementsOfCashFlows']) AS body
            FROM intact),
            json_each(list_filter([body] || (body -> '$[*]'), lambda item: json_type(item) = 'OBJECT')[1]) entry""",
    "facts": f"""
        SELECT *, {number("(fact ->> 'value')")} AS amount, (fact ->> 'value') IS NOT NULL AS has_value,
            {date("(fact ->> '$.period.startDate')")} AS start_date,
                {date("(fact ->> '$.period.endDate')")} AS end_date,
            {date("(fact ->> '$.period.instant')")} AS instant_date,
            coalesce(json_type(fact, 'segment'), 'NULL') AS segment_type,
            if(segment_type = 'OBJECT', 1, coalesce(json_array_length(fact, 'segment'), 0))::INT AS segment_count
        FROM (
            SELECT * EXCLUDE (tag_value, items), unnest(items) AS fact,
                (generate_subscripts(items, 1) - 1)::INT AS fact_no
            FROM (SELECT *, if(json_type(tag_value) = 'ARRAY', tag_value -> '$[*]', [tag_value]) AS items FROM tags))
        WHERE json_type(fact) = 'OBJECT'""",
    "chosen": """
        SELECT filing_url, statement_name, tag, amount, fact_no, period_end_date,
            CASE WHEN end_date = period_end_date THEN 'period_match'
                WHEN (fact ->> '$.segment.dimension') IS NULL THEN 'unsegmented' ELSE 'segmented' END AS chosen_by,
            (count(*) OVER (PARTITION BY filing_url, statement_name, tag))::INT AS candidate_count
        FROM facts WHERE has_value
        QUALIFY row_number() OVER (PARTITION BY filing_url, statement_name, tag ORDER BY chosen_by != 'period_match',
            chosen_by = 'segmented', end_date DESC NULLS LAST, fact_no) = 1""",
    "extracted": """
        SELECT ticker, accession_number, statement_name, tag, amount, period_end_date
        FROM reports JOIN chosen USING (filing_url)""",
    "share_counts": f"""
        SELECT filing_url, found_in,
            {number("if(json_type(place) = 'OBJECT', place ->> 'value', place ->> '$')")} AS shares_outstanding
        FROM (
            SELECT filing_url, unnest([1, 2, 3]) AS turn,
                unnest(['cover_page', 'entity_information', 'top_level']) AS found_in,
                unnest([doc -> '$.CoverPage.EntityCommonStockSharesOutstanding',
                    doc -> '$.DocumentAndEntityInformation.EntityCommonStockSharesOutstanding',
                    doc -> '$.CommonStockSharesOutstanding']) AS place
            FROM intact)
        WHERE CASE WHEN json_type(place) = 'OBJECT' THEN json_exists(place, '$.value')
            WHEN json_type(place) = 'VARCHAR' THEN (place ->> '$') != ''
            WHEN json_type(place) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (place ->> '$')::DOUBLE != 0 END
        QUALIFY row_number() OVER (PARTITION BY filing_url ORDER BY turn) = 1""",
    "texts": """
        SELECT kind, ticker, accession_number, replace(decode(payload), '*', '') AS text FROM files
        WHERE kind IN ('analysis', 'headline')""",
}


def statement(body: str, **query_ctes: str) -> str:
    """Build a complete SQL statement by prepending the CTEs that ``body`` depends on, directly or transitively."""
    ctes = SHARED_CTES | query_ctes
    required_ctes: dict[str, str] = {}

    def add_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in ctes and name not in required_ctes:
                add_dependencies(ctes[name])
                required_ctes[name] = f"{name} AS MATERIALIZED ({ctes[name]})"

    add_dependencies(body)
    return (
        "WITH RECURSIVE " + ",\n".join(required_ctes.values()) + f"\n{body}"
        if required_ctes
        else body
    )
