"""Time-series metrics: year-over-year (YoY) change, YoY trend and trailing twelve months (TTM)."""

from functools import reduce
from operator import add, and_, sub

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filinglake.functions.ratios import compute_ratio
from filinglake.operators.joins import lookup
from filinglake.operators.rows import first_match
from filinglake.schemas import FILING_KEY
from filinglake.session import materialize

# Display label for each metric, in the order used in analysis texts.
METRIC_LABELS = {
    "revenue": "Revenue",
    "operating_income": "Op Income",
    "net_income": "Net Income",
    "eps": "EPS",
    "operating_cash": "Op Cash Flow",
    "debt": "Debt",
}

# Input figures required to compute the metrics.
METRIC_FIGURES = (
    "revenue",
    "operating_income",
    "net_income",
    "shares",
    "operating_cash",
    "liabilities",
)

YEAR_DAYS = 365

# Fiscal calendars drift, so the year-ago period end is matched within this tolerance.
YEAR_TOLERANCE_DAYS = 14

# Figures that are additive over time, and the allowed range of days between consecutive quarter ends.
FLOW_FIGURES = (
    "revenue",
    "cost",
    "operating_income",
    "net_income",
    "operating_cash",
    "capex",
)
QUARTER_DAYS = (80, 100)

# YoY changes within this many percentage points are treated as equal.
_TREND_TOLERANCE = 0.000001


def compute_current_values(figures: DataFrame) -> DataFrame:
    """Return each filing's metrics as the array column ``current_value``."""
    metrics = figures.withColumns(
        {"eps": compute_ratio("eps"), "debt": F.col("liabilities")}
    )
    return metrics.select(*FILING_KEY, F.array(*METRIC_LABELS).alias("current_value"))


def compute_trends(
    reports: DataFrame,
    figures: DataFrame,
    wanted: DataFrame | None = None,
    as_list: bool = False,
) -> DataFrame:
    """Compute the current value, year-ago value for the same form type, and YoY trend per report and metric.

    If ``wanted`` is given, only those filings are returned and the other reports are used as history. A requested
    filing that is not a dated report has values but no YoY changes. With ``as_list``, return one row per filing with
    an ordered ``metrics`` array of (current_value, yoy_pct, prior_yoy_pct, trend). Metrics without a value are null.
    """
    current_values = compute_current_values(figures)
    period_key = ["ticker", "form_type", "report_end_date"]
    dated_reports = reports.select(*period_key, "accession_number").dropna()
    if wanted is None:
        report_metrics = materialize(
            dated_reports.join(current_values, FILING_KEY, "left")
        ).withColumn("is_wanted", F.lit(True))
    else:
        target_keys = (
            wanted.select(*FILING_KEY).distinct().withColumn("is_wanted", F.lit(True))
        )
        report_metrics = materialize(
            dated_reports.join(
                current_values.join(target_keys, FILING_KEY, "left"), FILING_KEY, "full"
            )
        )
    history = _build_period_history(
        report_metrics.dropna(subset=period_key), period_key
    )

    history_cols = (
        F.coalesce(name, F.array()).alias(name)
        for name in ("year_ago_value", "prior_yoy_pct")
    )
    entries = F.arrays_zip(
        F.lit(list(METRIC_LABELS)).alias("metric"), "current_value", *history_cols
    )
    with_history = lookup(report_metrics.filter("is_wanted"), history, period_key)
    if as_list:
        return with_history.select(
            *FILING_KEY, F.transform(entries, _build_metric_change).alias("metrics")
        )
    return (
        with_history.select(*FILING_KEY, F.inline(entries))
        .dropna(subset="current_value")
        .withColumn(
            "yoy_pct", _percent_change(F.col("current_value"), F.col("year_ago_value"))
        )
        .withColumn("trend", _classify_trend(F.col("yoy_pct"), F.col("prior_yoy_pct")))
        .select(
            *FILING_KEY,
            "metric",
            "current_value",
            "year_ago_value",
            "yoy_pct",
            "prior_yoy_pct",
            "trend",
        )
    )


def compute_ttm(reports: DataFrame, figures: DataFrame) -> DataFrame:
    """Compute the quarterly and TTM value of each flow figure per period.

    A 10-Q reports the quarter and a 10-K the year. The other value is derived from the three preceding quarters, if
    all are present. Periods are deduplicated to their latest filed report, so the windows have one row per date.
    """
    latest_report = F.max(
        F.struct("filed_date", "accession_number", "form_type", *FLOW_FIGURES)
    ).alias("report")
    period_key = ["ticker", "report_end_date"]
    report_figures = reports.dropna(subset=period_key).join(figures, FILING_KEY)
    periods = (
        report_figures.groupBy(*period_key)
        .agg(latest_report)
        .select(*period_key, "report.*")
    )
    unpivoted = periods.unpivot(
        [*period_key, "accession_number", "form_type"],
        list(FLOW_FIGURES),
        "figure_name",
        "reported_value",
    )
    figure_window = Window.partitionBy("ticker", "figure_name").orderBy(
        "report_end_date"
    )

    def lag_three_periods(column: Column | str, start_offset: int = 1) -> list[Column]:
        return [
            F.lag(column, offset).over(figure_window)
            for offset in range(start_offset, start_offset + 3)
        ]

    is_consecutive = F.datediff(
        "report_end_date", F.lag("report_end_date").over(figure_window)
    ).between(*QUARTER_DAYS)
    has_no_gaps = reduce(and_, lag_three_periods("follows", 0))
    is_quarterly = F.col("form_type") == "10-Q"
    reported = F.col("reported_value")
    derived_q4 = F.when(
        has_no_gaps & reduce(and_, lag_three_periods(is_quarterly)),
        reduce(sub, lag_three_periods(reported), reported),
    )
    derived_ttm = F.when(
        has_no_gaps, reduce(add, lag_three_periods("quarter_value"), reported)
    )
    return (
        unpivoted.withColumn("follows", is_consecutive)
        .withColumn(
            "quarter_value", F.when(is_quarterly, reported).otherwise(derived_q4)
        )
        .withColumn(
            "trailing_value", F.when(is_quarterly, derived_ttm).otherwise(reported)
        )
        .select(
            *period_key,
            "figure_name",
            "accession_number",
            "form_type",
            reported,
            "quarter_value",
            "trailing_value",
        )
    )


def _build_period_history(
    report_metrics: DataFrame, period_key: list[str]
) -> DataFrame:
    """Return year-ago values and the prior period's YoY changes (any form type) per ticker, form and requested period.

    Periods are deduplicated to their highest accession number, so the windows have one row per form type and date.
    """
    periods = report_metrics.groupBy(*period_key).agg(
        F.expr("max(struct(report_end_date, accession_number, current_value)) AS own"),
        F.max("is_wanted").alias("is_wanted"),
    )
    form_window = Window.partitionBy("ticker", "form_type").orderBy("day")
    periods = (
        periods.withColumn("day", F.unix_date("report_end_date"))
        .repartition("ticker")
        .withColumns(
            {
                "later": F.min("own").over(
                    form_window.rangeBetween(
                        -YEAR_DAYS, -YEAR_DAYS + YEAR_TOLERANCE_DAYS
                    )
                ),
                "earlier": F.max("own").over(
                    form_window.rangeBetween(
                        -YEAR_DAYS - YEAR_TOLERANCE_DAYS, -YEAR_DAYS - 1
                    )
                ),
            }
        )
    )

    def days_from_year_ago(candidate: str) -> Column:
        return F.abs(
            F.datediff("report_end_date", f"{candidate}.report_end_date") - YEAR_DAYS
        )

    nearest = F.when(
        F.isnull("later")
        | (days_from_year_ago("earlier") < days_from_year_ago("later")),
        F.col("earlier"),
    ).otherwise(F.col("later"))
    periods = periods.withColumn(
        "year_ago_value", F.coalesce(nearest["current_value"], F.array())
    )
    yoy_changes = F.zip_with(
        "own.current_value", "year_ago_value", _percent_change
    ).alias("changes")
    preceding_window = (
        Window.partitionBy("ticker")
        .orderBy("day")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    prior_period = F.max(
        F.struct("report_end_date", "own.accession_number", yoy_changes)
    ).over(preceding_window)
    periods = periods.withColumn(
        "prior_yoy_pct", F.coalesce(prior_period["changes"], F.array())
    )
    return periods.filter("is_wanted").select(
        *period_key, "year_ago_value", "prior_yoy_pct"
    )


def _build_metric_change(entry: Column) -> Column:
    value = entry["current_value"]
    prior_yoy = entry["prior_yoy_pct"]
    yoy = _percent_change(value, entry["year_ago_value"])
    fields = {
        "current_value": value,
        "yoy_pct": yoy,
        "prior_yoy_pct": prior_yoy,
        "trend": _classify_trend(yoy, prior_yoy),
    }
    return F.when(
        value.isNotNull() & ~F.isnan(value),
        F.struct(*(field.alias(name) for name, field in fields.items())),
    )


def _classify_trend(yoy: Column, prior_yoy: Column) -> Column:
    return first_match(
        {
            "Accel": yoy - prior_yoy > _TREND_TOLERANCE,
            "Decel": yoy - prior_yoy < -_TREND_TOLERANCE,
        },
        "N/A",
    )


def _percent_change(current: Column, year_ago: Column) -> Column:
    return F.try_divide(100 * (current - year_ago), F.abs(year_ago))
