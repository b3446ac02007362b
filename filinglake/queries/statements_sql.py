"""DuckDB SQL for the statement file queries."""

from filinglake.queries.shared_sql import (
    expand_template,
    is_ascii,
    to_snake_case,
    statement,
)

_STATEMENTS = "income_statement, balance_sheet, cash_flow"
_FILE_KEY = "ticker, accession_number, statement_name"

EXTRACTABLE_REPORTS = f"""
    SELECT * FROM reports SEMI JOIN intact USING (filing_url) WHERE {is_ascii("ticker || accession_number")}"""

# Statement file cells written for the reports in the to_extract CTE, which the calling query must define.
NEW_CELLS = f"""
    SELECT ticker, accession_number, statement_name, {to_snake_case("tag")} AS name, first(amount ORDER BY tag) AS amount
    FROM extracted SEMI JOIN to_extract USING (ticker, accession_number) WHERE name != 'shares_outstanding'
    GROUP BY ALL
    UNION ALL
    SELECT ticker, accession_number, unnest(['balance_sheet', 'income_statement', 'cash_flow']), 'shares_outstanding',
        unnest([shares_outstanding, NULL, NULL])
    FROM to_extract LEFT JOIN share_counts USING (filing_url)"""

EXTRACTED_VALUES = statement(f"""
    SELECT * FROM extracted ANTI JOIN statement_files USING (accession_number)
    WHERE {is_ascii("ticker || accession_number")}""")

REBUILT_VALUES = statement("""
    SELECT * EXCLUDE (period_end_date) FROM extracted
    SEMI JOIN statement_files USING (ticker, accession_number)
    ANTI JOIN readable USING (ticker, accession_number, statement_name)""")

URI_CHANGES = statement(
    f"""
    SELECT u.*, count(*) AS rows_changed
    FROM (SELECT ticker, accession_number,
            {expand_template("max('store://filings/' || object_path) FILTER (kind = '@') AS @_uri", _STATEMENTS)}
        FROM statement_files WHERE {is_ascii("ticker || accession_number")} GROUP BY ALL) u
    JOIN filing_rows r USING (ticker, accession_number)
    WHERE {expand_template("u.@_uri IS DISTINCT FROM r.@_uri", _STATEMENTS, " OR ")} GROUP BY ALL"""
)

STATEMENT_VALUES = statement("SELECT * FROM statement_values")

CHANGED_AMOUNTS = statement(
    f"""
    SELECT {_FILE_KEY}, column_name, o.amount AS old_amount, n.amount AS new_amount,
        CASE WHEN o.amount IS NULL THEN 'insert' WHEN n.amount IS NULL THEN 'delete' ELSE 'update' END AS change_kind
    FROM statement_values o FULL JOIN new_values n USING ({_FILE_KEY}, column_name) SEMI JOIN written USING ({_FILE_KEY})
    WHERE o.amount IS DISTINCT FROM n.amount""",
    to_extract=EXTRACTABLE_REPORTS,
    new_cells=NEW_CELLS,
    new_values="""
    SELECT *, name AS column_name FROM new_cells WHERE name NOT IN (
        'ticker', 'accession_number', 'period_end_date', 'filing_date', 'reported_currency', 'bq_report_end_date')""",
    written=f"""
    SELECT * FROM (
        SELECT {_FILE_KEY} FROM extracted SEMI JOIN to_extract USING (ticker, accession_number)
        UNION (SELECT {_FILE_KEY} FROM new_cells EXCEPT SELECT ticker, accession_number, kind FROM statement_files))
    WHERE ticker || accession_number NOT LIKE '%/%'""",
)

MERGED_VALUES = statement("SELECT * FROM merged")

FIGURES = statement("SELECT * FROM figures")

COLUMN_PROFILE = statement("""
    SELECT statement_name, column_name, count(*) AS file_count, count(amount) AS valid_count,
        count(*) - count(amount) AS null_count, count(DISTINCT ticker) FILTER (amount IS NOT NULL) AS ticker_count,
        count(amount) / (SELECT count(*) FROM readable r WHERE r.statement_name = v.statement_name) AS coverage,
        min(amount) AS min_amount, max(amount) AS max_amount
    FROM statement_values v GROUP BY statement_name, column_name""")
