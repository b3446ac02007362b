"""DuckDB SQL for the ratio queries. Queries that append rows omit the created_at write timestamp."""

from filinglake.queries.feed_sql import PROFILE_CTES
from filinglake.queries.prices_sql import PRICE_LOAD_CTES
from filinglake.queries.shared_sql import (
    RATIO_NAMES,
    SHARED_CTES,
    safe_divide,
    expand_template,
    finite_or_null,
    price,
    lookup_prior_filing,
    statement,
    to_utc,
)
from filinglake.queries.statements_sql import EXTRACTABLE_REPORTS, NEW_CELLS

_NEW_RATIOS = f"""
    SELECT ticker, accession_number, report_end_date, filed_date, {RATIO_NAMES}, shares_outstanding, data_source
    FROM computed ANTI JOIN ratio_rows USING (accession_number) WHERE coalesce({RATIO_NAMES}) IS NOT NULL"""

NEW_RATIOS = statement(_NEW_RATIOS)

_UNEXTRACTED_REPORTS = f"{EXTRACTABLE_REPORTS} AND accession_number NOT IN (SELECT accession_number FROM statement_files)"

_NEW_FILES = """
    SELECT ticker, accession_number, statement_name, list(name ORDER BY name) AS header,
        list(amount::TEXT ORDER BY name) AS cells
    FROM new_cells GROUP BY ALL"""

# Same as NEW_RATIOS, but includes the filings, prices and statements added by upstream jobs in the daily run.
DAILY_RUN_RATIOS = statement(
    _NEW_RATIOS,
    **PROFILE_CTES,
    **PRICE_LOAD_CTES,
    filing_rows=SHARED_CTES["filing_rows"]
    + " UNION ALL BY NAME SELECT * FROM new_filings",
    prices=SHARED_CTES["prices"]
    + " UNION ALL BY NAME SELECT *, price_time::DATE AS price_date FROM loaded",
    to_extract=_UNEXTRACTED_REPORTS,
    new_cells=NEW_CELLS,
    readable=f"{SHARED_CTES['readable']} UNION ALL BY NAME {_NEW_FILES}",
)


def _snapshot_per_delivery(source_sql: str, visibility_condition: str = "true") -> str:
    """Build SQL that snapshots the rows visible to each delivery, prefixing tickers with run_at to isolate runs."""
    return f"""SELECT r.* REPLACE (d.run_at::TEXT || '|' || ticker AS ticker)
        FROM ({source_sql}) r JOIN deliveries d ON coalesce({visibility_condition}, true) WHERE r.ticker != ''"""


# No loop is needed: each bar is considered only in its first eligible run, and each run reads its own snapshot.
DELIVERY_LOADS = statement(
    f"""
    SELECT run_at, ticker, start_date, coalesce(bars_appended, 0) AS bars_appended, last_close,
        count(world) AS ratio_rows, {expand_template("count(@)", between=" + ")} AS valid_ratios
    FROM plans
    LEFT JOIN (
        SELECT run_at, ticker, count(*) AS bars_appended, last(adj_close ORDER BY price_time) AS last_close
        FROM loaded GROUP BY ALL) USING (run_at, ticker)
    LEFT JOIN rated ON world = run_at::TEXT || '|' || ticker
    GROUP BY ALL""",
    deliveries=f"SELECT DISTINCT {to_utc('fetched_at')} AS run_at FROM price_bars",
    watched="""
    SELECT DISTINCT run_at, ticker
    FROM (SELECT ticker FROM filing_metadata UNION ALL BY NAME SELECT ticker, fetched_at FROM new_records)
    JOIN deliveries ON coalesce(fetched_at <= run_at, true) WHERE ticker != ''""",
    offered="""
    SELECT * FROM bars JOIN watched USING (ticker) WHERE fetched_at <= run_at AND price_date <= run_at::DATE
    QUALIFY run_at = min(run_at) OVER (PARTITION BY bar_id)""",
    plans="""
    SELECT w.run_at, w.ticker,
        if(last_price_date IS NOT NULL OR bool_or(o.price_date >= o.run_at::DATE - 3652),
            greatest(last_price_date, max(o.price_date)) + 1, w.run_at::DATE - 3652) AS start_date
    FROM watched w LEFT JOIN marks USING (ticker) LEFT JOIN offered o ON o.ticker = w.ticker AND o.run_at < w.run_at
    GROUP BY w.run_at, w.ticker, last_price_date""",
    loaded="""
    SELECT run_at, ticker, price_time, price_date, adj_close FROM offered JOIN plans USING (run_at, ticker)
    WHERE price_date >= start_date
    QUALIFY row_number() OVER (PARTITION BY ticker, price_time ORDER BY fetched_at DESC, bar_id DESC) = 1""",
    filing_rows=_snapshot_per_delivery(
        f"{SHARED_CTES['filing_rows']} UNION ALL BY NAME FROM new_records",
        "fetched_at <= d.run_at",
    ),
    prices=_snapshot_per_delivery(
        f"{SHARED_CTES['prices']} UNION ALL BY NAME FROM loaded", "r.run_at <= d.run_at"
    ),
    to_extract=f"{_UNEXTRACTED_REPORTS} AND split_part(ticker, '|', 1)::TIMESTAMP >= (SELECT min(fetched_at) FROM feed)",
    new_cells=NEW_CELLS,
    readable=f"{_snapshot_per_delivery(SHARED_CTES['readable'])} UNION ALL BY NAME {_NEW_FILES}",
    rated=f"""
    SELECT ticker AS world, {RATIO_NAMES} FROM ({_NEW_RATIOS})
    QUALIFY rank() OVER (PARTITION BY accession_number ORDER BY split_part(ticker, '|', 1)::TIMESTAMP) = 1""",
)

RECOMPUTED_RATIOS = statement(
    f"SELECT ticker, accession_number, prior_accession, report_end_price, {RATIO_NAMES} FROM computed"
)

RATIO_QUEUE = statement("""
    SELECT ticker, accession_number, report_end_date, filed_date, form_type,
        (row_number() OVER (ORDER BY filed_date DESC, ticker, accession_number))::INT AS queue_position
    FROM filings ANTI JOIN ratio_rows USING (accession_number)
    WHERE report_end_date IS NOT NULL AND filed_date IS NOT NULL""")

BACKFILLED_RATIOS = statement(
    f"""
    SELECT ticker, accession_number, {expand_template("coalesce(s.@, c.@) AS @")},
        {expand_template("(s.@ IS NULL AND c.@ IS NOT NULL)::INT", between=" + ")} AS filled_count
    FROM current_ratios s JOIN computed c USING (ticker, accession_number) WHERE filled_count > 0"""
)

RATIO_AUDIT = statement(f"""
    SELECT ticker, accession_number, ratio_name, ratio_value AS stored_value, computed_value
    FROM (SELECT * FROM computed UNPIVOT (computed_value FOR ratio_name IN ({RATIO_NAMES})))
    JOIN ratio_values USING (ticker, accession_number, ratio_name)
    WHERE abs(ratio_value - computed_value) > 0.001 + abs(computed_value) / 4""")

SAME_FORM_GROWTH = statement(
    f"""
    SELECT * EXCLUDE (prior_eps), {safe_divide("eps - prior_eps", "prior_eps")} AS eps_change FROM (
        SELECT f.*, s.revenue, {safe_divide("s.net_income", "s.shares")} AS eps,
            {safe_divide("p.net_income", "p.shares")} AS prior_eps,
            {safe_divide("s.revenue - p.revenue", "p.revenue")} AS revenue_growth
        FROM (SELECT ticker, accession_number, form_type,
            {lookup_prior_filing(condition="p.form_type = f.form_type")} AS prior_accession
            FROM reports f WHERE report_end_date IS NOT NULL) f
        JOIN figures s ON s.ticker = f.ticker AND s.accession_number = f.accession_number
        LEFT JOIN figures p ON p.ticker = f.ticker AND p.accession_number = f.prior_accession)"""
)

METRIC_CTES = dict(
    trends="""
    SELECT c.* EXCLUDE (prior_accession), p.yoy_pct AS prior_yoy_pct,
        CASE WHEN c.yoy_pct - p.yoy_pct > 0.000001 THEN 'Accel' WHEN p.yoy_pct - c.yoy_pct > 0.000001 THEN 'Decel'
            ELSE 'N/A' END AS trend
    FROM changes c
    LEFT JOIN changes p ON p.ticker = c.ticker AND p.accession_number = c.prior_accession AND p.metric = c.metric""",
    metrics=f"""
    SELECT * FROM (SELECT ticker, accession_number, revenue, operating_income, net_income, operating_cash,
        liabilities AS debt, {safe_divide("net_income", "shares")} AS eps FROM figures)
    UNPIVOT (amount FOR metric IN (revenue, operating_income, net_income, operating_cash, debt, eps))""",
    linked=f"""
    SELECT ticker, accession_number, {lookup_prior_filing(condition="p.form_type IN ('10-K', '10-Q')")} AS prior_accession,
        (SELECT y.accession_number FROM reports y
            WHERE y.ticker = f.ticker AND y.form_type = f.form_type
                AND f.report_end_date - y.report_end_date BETWEEN 351 AND 379
            ORDER BY abs(f.report_end_date - y.report_end_date - 365), y.report_end_date DESC, y.accession_number DESC
            LIMIT 1) AS year_ago_accession
    FROM reports f WHERE report_end_date IS NOT NULL""",
    changes="""
    SELECT m.ticker, m.accession_number, m.metric, m.amount AS current_value, y.amount AS year_ago_value,
        100 * (m.amount - y.amount) / nullif(abs(y.amount), 0) AS yoy_pct, prior_accession
    FROM linked JOIN metrics m USING (ticker, accession_number)
    LEFT JOIN metrics y ON y.ticker = m.ticker AND y.accession_number = year_ago_accession AND y.metric = m.metric""",
)

METRIC_TRENDS = statement("SELECT * FROM trends", **METRIC_CTES)

RATIO_COVERAGE = statement(f"""
    SELECT ticker, accession_number, {expand_template("(@ IS NOT NULL)::INT", between=" + ")} AS valid_count,
        flatten([{expand_template("if(@ IS NULL, ['@'], [])")}]) AS null_ratios, stored_rows
    FROM current_ratios""")

NULL_PROFILE = f"""
    SELECT date_trunc('month', {to_utc("created_at")})::DATE AS created_month, data_source, ratio_name,
        count(*) FILTER (isfinite(value)) AS valid_count, count(*) FILTER (value IS NULL) AS null_count,
        count(*) FILTER (NOT isfinite(value)) AS non_finite_count, valid_count / count(*) AS valid_share,
        min({finite_or_null("value")}) AS min_value, max({finite_or_null("value")}) AS max_value
    FROM financial_ratios UNPIVOT INCLUDE NULLS (value FOR ratio_name IN ({RATIO_NAMES})) GROUP BY 1, 2, 3"""


def _build_clipping_pass(pass_number: int) -> str:
    source_sql = (
        f"pass_{pass_number - 1} WHERE NOT is_removed"
        if pass_number > 1
        else "ratio_values"
    )
    return f"""
    SELECT ticker, accession_number, ratio_name, ratio_value, {pass_number} AS round_no,
        avg(ratio_value) OVER peers - 3 * stddev_pop(ratio_value) OVER peers AS lower_bound,
        avg(ratio_value) OVER peers + 3 * stddev_pop(ratio_value) OVER peers AS upper_bound,
        ratio_value NOT BETWEEN lower_bound AND upper_bound AND count(DISTINCT ratio_value) OVER peers > 1 AS is_removed
    FROM (SELECT ticker, accession_number, ratio_name, ratio_value FROM {source_sql})
    WINDOW peers AS (PARTITION BY ratio_name)"""


CLIPPED_RATIOS = statement(
    " UNION ALL ".join(
        f"SELECT * EXCLUDE (is_removed) FROM pass_{pass_number} WHERE is_removed"
        for pass_number in range(1, 11)
    ),
    **{
        f"pass_{pass_number}": _build_clipping_pass(pass_number)
        for pass_number in range(1, 11)
    },
)

SECTOR_RANKS = statement("""
    SELECT *, count(*) OVER peers AS peer_count, rank() OVER (peers ORDER BY ratio_value DESC) AS peer_rank,
        median(ratio_value) OVER peers AS sector_median
    FROM (SELECT ticker, accession_number, ratio_name, sector,
        date_trunc('quarter', v.report_end_date)::DATE AS quarter_start,
        ratio_value FROM ratio_values v JOIN reports USING (ticker, accession_number) WHERE sector IS NOT NULL)
    WINDOW peers AS (PARTITION BY sector, quarter_start, ratio_name)""")

POINT_IN_TIME_RATIOS = statement(
    """
    SELECT c.*, accession_number, report_end_date, eps, roe, debt_to_equity FROM closes c
    LEFT JOIN (SELECT ticker, accession_number, report_end_date, created_at, max(eps) AS eps, max(roe) AS roe,
            max(debt_to_equity) AS debt_to_equity FROM ratio_rows WHERE data_source = 'gcs' GROUP BY ALL) r
        ON r.ticker = c.ticker AND created_at::DATE < price_date
    QUALIFY row_number() OVER (
        PARTITION BY c.ticker, price_date ORDER BY report_end_date DESC, created_at DESC, accession_number DESC) = 1"""
)

_FLOW_METRICS = "revenue, cost, operating_income, net_income, operating_cash, capex"

TRAILING_TWELVE_MONTHS = statement(
    """
    SELECT q.* EXCLUDE (before), if(q.form_type = '10-K', q.reported_value,
        q.quarter_value + a.quarter_value + b.quarter_value + c.quarter_value) AS trailing_value
    FROM quarters q
    LEFT JOIN quarters a ON a.ticker = q.ticker AND a.figure_name = q.figure_name AND a.report_end_date = q.before
    LEFT JOIN quarters b ON b.ticker = q.ticker AND b.figure_name = q.figure_name AND b.report_end_date = a.before
    LEFT JOIN quarters c ON c.ticker = q.ticker AND c.figure_name = q.figure_name AND c.report_end_date = b.before""",
    periods="""
    SELECT * FROM reports JOIN figures USING (ticker, accession_number) WHERE report_end_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, report_end_date ORDER BY filed_date DESC NULLS LAST, accession_number DESC) = 1""",
    reported=f"""
    SELECT ticker, report_end_date, figure_name, accession_number, form_type, reported_value,
        if(report_end_date - earlier BETWEEN 80 AND 100, earlier, NULL) AS before
    FROM (SELECT *, lag(report_end_date) OVER (PARTITION BY ticker ORDER BY report_end_date) AS earlier FROM periods)
    UNPIVOT INCLUDE NULLS (reported_value FOR figure_name IN ({_FLOW_METRICS}))""",
    quarters="""
    SELECT q.*, CASE WHEN q.form_type = '10-Q' THEN q.reported_value
        WHEN a.form_type = '10-Q' AND b.form_type = '10-Q' AND c.form_type = '10-Q'
        THEN q.reported_value - a.reported_value - b.reported_value - c.reported_value END AS quarter_value
    FROM reported q
    LEFT JOIN reported a ON a.ticker = q.ticker AND a.figure_name = q.figure_name AND a.report_end_date = q.before
    LEFT JOIN reported b ON b.ticker = q.ticker AND b.figure_name = q.figure_name AND b.report_end_date = a.before
    LEFT JOIN reported c ON c.ticker = q.ticker AND c.figure_name = q.figure_name AND c.report_end_date = b.before""",
)

QUINTILE_RETURNS = statement(
    """
    SELECT test_date, ratio_name, quintile, count(*) AS ticker_count, count(*) FILTER (later > opening) AS up_count,
        avg(move) AS mean_return, any_value(overall) AS overall_mean_return
    FROM (
        SELECT *, avg(move) OVER test AS overall,
            (1 + 5 * (rank() OVER (test ORDER BY ratio_value) - 1) // count(*) OVER test)::INT AS quintile
        FROM entrants WINDOW test AS (PARTITION BY test_date, ratio_name))
    GROUP BY ALL""",
    month_ends=f"""
    SELECT *, later / opening - 1 AS move FROM (
        SELECT *, {price("f.test_date")} AS opening, {price("f.test_date + 90")} AS later
        FROM (SELECT DISTINCT ticker, last_day(price_date) AS test_date FROM closes) f)
    WHERE opening > 0 AND later > 0 AND isfinite(move)""",
    entrants=f"""
    SELECT * FROM (
        SELECT ticker, test_date, opening, later, move, {expand_template("max(@) AS @")} FROM (
            SELECT * FROM month_ends JOIN ratio_rows USING (ticker)
            WHERE data_source = 'gcs' AND created_at::DATE < test_date
            QUALIFY rank() OVER (PARTITION BY ticker, test_date
                ORDER BY report_end_date DESC, created_at DESC, accession_number DESC) = 1)
        GROUP BY ALL)
    UNPIVOT (ratio_value FOR ratio_name IN ({RATIO_NAMES}))""",
)


def _has_newer_file(accession_column: str) -> str:
    return f"""EXISTS (FROM statement_files s
        WHERE s.ticker = f.ticker AND s.accession_number = f.{accession_column} AND s.modified_at > f.created_at)"""


def _merged_price(bar_condition: str) -> str:
    """Build SQL for the price as of date ``@``. Matching bars override stored rows with the same timestamp."""
    return f"""(SELECT q.adj_close FROM quotes q
        WHERE q.ticker = f.ticker AND q.price_date BETWEEN @ - 7 AND @ AND (q.fetched_at IS NULL OR {bar_condition})
        ORDER BY q.price_time DESC, q.fetched_at DESC NULLS LAST, q.bar_id DESC, q.adj_close DESC NULLS LAST LIMIT 1)"""


_PRICE_DIFFERS = f"{_merged_price('q.fetched_at <= f.created_at')} IS DISTINCT FROM {_merged_price('true')}"

_STALE_CTES = dict(
    stale=f"""
    SELECT * FROM (
        SELECT ticker, accession_number, created_at, {_has_newer_file("accession_number")} AS statements_changed,
            {_has_newer_file("prior_accession")} AS prior_statements_changed,
            {expand_template(_PRICE_DIFFERS, "f.report_end_date, f.filed_date - 20, f.filed_date - 50", " OR ")} AS prices_changed
        FROM (SELECT *, {lookup_prior_filing()} AS prior_accession FROM written f) f)
    WHERE statements_changed OR prior_statements_changed OR prices_changed""",
    written="""
    SELECT * FROM current_ratios
    JOIN (SELECT ticker, accession_number, max(created_at) AS created_at FROM ratio_rows GROUP BY ALL)
        USING (ticker, accession_number)""",
    quotes=f"""
    SELECT ticker, price_time, price_date, {finite_or_null("adj_close")} AS adj_close FROM ({SHARED_CTES["prices"]})
    UNION ALL BY NAME
    SELECT ticker, price_time, price_date, adj_close, fetched_at, bar_id FROM bars
    WHERE ticker != '' AND adj_close IS NOT NULL""",
)

STALE_RATIOS = statement("SELECT * FROM stale", **_STALE_CTES)

REFRESHED_RATIOS = statement(
    f"""
    SELECT ticker, accession_number, report_end_date, filed_date, {RATIO_NAMES}, shares_outstanding, data_source
    FROM computed""",
    **_STALE_CTES,
    priced=SHARED_CTES["priced"].rpartition("FROM filings f")[0]
    + "FROM written f SEMI JOIN stale USING (ticker, accession_number)",
    prices="""
    SELECT * FROM quotes
    QUALIFY rank() OVER (PARTITION BY ticker, price_time ORDER BY fetched_at DESC NULLS LAST, bar_id DESC) = 1""",
)
