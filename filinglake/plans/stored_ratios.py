"""Transformations on the stored ratio table: latest records, data quality checks and cross-company comparisons."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filinglake.functions.numbers import finite_or_null
from filinglake.functions.times import utc_day
from filinglake.operators.clipping import sigma_clip
from filinglake.operators.joins import join_dimension, lookup
from filinglake.operators.ranking import (
    compute_median_bounds,
    with_running_count,
    compute_value_ranks,
)
from filinglake.operators.rows import all_matches, union_all
from filinglake.operators.temporal import forward_fill_max
from filinglake.plans.prices import get_daily_closes, compute_month_end_returns
from filinglake.schemas import FILING_KEY, RATIOS
from filinglake.session import materialize

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# The rank error of an approximate quantile is at most 1/1000 of the group's row count.
_QUANTILE_ACCURACY = 1000

_NUMBERS = (*RATIOS, "shares_outstanding")


def get_latest_records(stored_ratios: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the latest record per filing, with the ratios, ``extra_cols``, created_at and ``stored_rows``.

    Non-finite values become null. Rows with the same created_at are merged by taking the maximum of each column.
    """
    value_cols = [*RATIOS, *extra_cols]
    return (
        _deduplicate_versions(stored_ratios, value_cols)
        .groupBy(*FILING_KEY)
        .agg(
            F.max(F.struct("created_at", *value_cols)).alias("latest"),
            F.sum("copies").alias("stored_rows"),
        )
        .select(*FILING_KEY, "latest.*", "stored_rows")
    )


def unpivot_ratios(df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the ratio columns into ratio_name and ratio_value, keeping nulls."""
    return df.unpivot(list(id_cols), list(RATIOS), "ratio_name", "ratio_value")


def compute_coverage(stored_ratios: DataFrame) -> DataFrame:
    """Count the valid ratios and list the missing ones in each filing's latest record."""
    latest = get_latest_records(stored_ratios).withColumn(
        "null_ratios", all_matches({name: F.isnull(name) for name in RATIOS})
    )
    return latest.selectExpr(
        *FILING_KEY,
        f"{len(RATIOS)} - size(null_ratios) AS valid_count",
        "null_ratios",
        "stored_rows",
    )


def profile_nulls(stored_ratios: DataFrame) -> DataFrame:
    """Count each ratio's valid, null and non-finite values by creation month and data source."""
    group_cols = ["created_month", "data_source"]
    values = unpivot_ratios(
        stored_ratios.withColumn(
            "created_month", F.trunc(utc_day("created_at"), "month")
        ),
        *group_cols,
    )
    return (
        values.withColumn("valid", finite_or_null("ratio_value"))
        .groupBy(*group_cols, "ratio_name")
        .agg(
            F.count("valid").alias("valid_count"),
            F.expr("count(*) - count(ratio_value) AS null_count"),
            F.expr("count(ratio_value) - count(valid) AS non_finite_count"),
            F.expr("count(valid) / count(*) AS valid_share"),
            F.min("valid").alias("min_value"),
            F.max("valid").alias("max_value"),
        )
    )


def audit(
    latest: DataFrame,
    computed: DataFrame,
    abs_tol: float = 0.001,
    rel_tol: float = 0.25,
) -> DataFrame:
    """Return stored ratios that differ from the computed value by more than ``abs_tol + rel_tol * abs(computed)``."""
    stack_args = ", ".join(f"'{name}', stored.{name}, fresh.{name}" for name in RATIOS)
    compared = _join_stored_and_computed(latest, computed).selectExpr(
        *FILING_KEY,
        f"stack({len(RATIOS)}, {stack_args}) AS (ratio_name, stored_value, computed_value)",
    )
    return compared.filter(
        F.expr("abs(stored_value - computed_value)")
        > abs_tol + rel_tol * F.abs("computed_value")
    )


def backfill_nulls(latest: DataFrame, computed: DataFrame) -> DataFrame:
    """Fill nulls from ``computed``, preserving stored values, and return the rows with at least one ratio filled."""
    filled_count_expr = " + ".join(
        f"int(stored.{name} IS NULL AND fresh.{name} IS NOT NULL)" for name in RATIOS
    )
    backfilled = _join_stored_and_computed(latest, computed).selectExpr(
        *FILING_KEY,
        *(
            f"coalesce(stored.{name}, fresh.{name}) AS {name}"
            for name in ("report_end_date", "filed_date", *_NUMBERS)
        ),
        "if(fresh.data_source = 'gcs', 'gcs', stored.data_source) AS data_source",
        f"{filled_count_expr} AS filled_count",
    )
    return backfilled.filter("filled_count > 0")


def compute_sector_ranks(stored_ratios: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute each ratio's exact rank and median among reports in the same sector and quarter."""
    peer_keys = ["sector", "quarter_start", "ratio_name"]
    latest = get_latest_records(stored_ratios, "report_end_date").join(
        reports.select(*FILING_KEY, "sector").dropna(), FILING_KEY
    )
    latest = materialize(
        latest.withColumn("quarter_start", F.trunc("report_end_date", "quarter"))
    )
    values = unpivot_ratios(latest, *FILING_KEY, "sector", "quarter_start").dropna(
        subset="ratio_value"
    )
    ranks = compute_value_ranks(values, peer_keys, "ratio_value")
    ranks = join_dimension(
        ranks,
        compute_median_bounds(ranks, peer_keys, "ratio_value"),
        peer_keys,
        "inner",
        spread_by="ratio_value",
    )
    return lookup(values, ranks, [*peer_keys, "ratio_value"], "inner").selectExpr(
        *FILING_KEY,
        "ratio_name",
        "sector",
        "quarter_start",
        "ratio_value",
        "total AS peer_count",
        "total - below - ties + 1 AS peer_rank",
        "lower_median / 2 + upper_median / 2 AS sector_median",
    )


def estimate_sector_quantiles(
    stored_ratios: DataFrame, filings: DataFrame
) -> DataFrame:
    """Compute approximate quantiles of each ratio per sector using mergeable sketches."""
    latest = get_latest_records(stored_ratios).join(
        filings.select(*FILING_KEY, "sector"), FILING_KEY, "left"
    )
    estimates = F.percentile_approx(
        "ratio_value", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        unpivot_ratios(latest, "sector")
        .dropna(subset="ratio_value")
        .groupBy("sector", "ratio_name")
        .agg(
            F.count("*").alias("value_count"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def find_outliers(
    stored_ratios: DataFrame, sigmas: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Use sigma clipping to find outliers among the latest ratios, such as margins stored as percentages."""
    values = unpivot_ratios(
        materialize(get_latest_records(stored_ratios)), *FILING_KEY
    ).dropna(subset="ratio_value")
    return sigma_clip(values, "ratio_name", "ratio_value", sigmas, max_iterations)


def join_point_in_time(
    prices: DataFrame,
    stored_ratios: DataFrame,
    ratio_cols=("eps", "roe", "debt_to_equity"),
) -> DataFrame:
    """As-of join each trading day to the statement-based ratios of the latest period stored before that day."""
    return forward_fill_max(
        get_daily_closes(prices),
        _with_effective_date(stored_ratios, ratio_cols, "price_date"),
    ).select(
        "ticker",
        "price_date",
        "adj_close",
        *(
            f"known.{name}"
            for name in ("accession_number", "report_end_date", *ratio_cols)
        ),
    )


def run_quintile_backtest(prices: DataFrame, stored_ratios: DataFrame) -> DataFrame:
    """Compute mean 90-day forward returns per month end, ratio and quintile of the point-in-time ratio value.

    Tickers with equal values share a quintile. Ranking is range-partitioned to avoid sorting a month in a single task.
    """
    group_cols = ["test_date", "ratio_name"]
    universe = forward_fill_max(
        compute_month_end_returns(prices),
        _with_effective_date(stored_ratios, RATIOS, "test_date"),
    )
    values = unpivot_ratios(
        universe.select("*", "known.*"), "test_date", "forward_return", "went_up"
    ).dropna()
    value_totals = values.groupBy(*group_cols, "ratio_value").agg(
        F.count("*").alias("ties"),
        F.count_if("went_up").alias("ups"),
        F.sum("forward_return").alias("returns"),
    )
    ranked = with_running_count(value_totals, group_cols, ["ratio_value"])
    quintile_totals = ranked.groupBy(
        *group_cols, F.expr("int(1 + 5 * below div total) AS quintile")
    ).agg(
        F.sum("ties").alias("ticker_count"),
        F.sum("ups").alias("up_count"),
        F.sum("returns").alias("sum"),
    )
    group_window = Window.partitionBy(*group_cols)
    overall_mean = F.sum("sum").over(group_window) / F.sum("ticker_count").over(
        group_window
    )
    return quintile_totals.withColumns(
        {
            "mean_return": F.expr("sum / ticker_count"),
            "overall_mean_return": overall_mean,
        }
    ).drop("sum")


def with_prior_accession(df: DataFrame, filings: DataFrame) -> DataFrame:
    """Add prior_accession to a materialized ``df`` by each row's own period end; rows need not be in ``filings``."""
    periods = filings.select(
        "ticker",
        F.date_add("report_end_date", 1).alias("report_end_date"),
        F.struct("report_end_date", "accession_number").alias("prior"),
    )
    prior_periods = forward_fill_max(
        df.select("ticker", "report_end_date").distinct(), periods.dropna()
    )
    joined = lookup(df, prior_periods, ["ticker", "report_end_date"])
    return joined.select(
        *df.columns, F.col("prior.accession_number").alias("prior_accession")
    )


def find_stale_rows(
    latest: DataFrame,
    filings: DataFrame,
    statement_files: DataFrame,
    repriced: DataFrame,
) -> DataFrame:
    """Find rows in the materialized ``latest`` that are repriced or predate an own or prior-period statement file."""
    sources = with_prior_accession(latest, filings).selectExpr(
        *FILING_KEY,
        "created_at",
        "posexplode(array(accession_number, prior_accession)) AS (cause, source)",
    )
    last_modified = statement_files.groupBy(
        "ticker", F.col("accession_number").alias("source")
    ).agg(F.max("modified_at"))
    source_updates = lookup(
        sources.dropna(),
        last_modified.toDF("ticker", "source", "modified_at"),
        ["ticker", "source"],
        "inner",
    )
    causes = union_all(
        [
            source_updates.filter("modified_at > created_at"),
            repriced.withColumn("cause", F.lit(2)),
        ]
    )
    flags = ("statements_changed", "prior_statements_changed", "prices_changed")
    return causes.groupBy(*FILING_KEY, "created_at").agg(
        *(F.bool_or(F.col("cause") == i).alias(name) for i, name in enumerate(flags))
    )


def _with_effective_date(
    stored_ratios: DataFrame, ratio_cols, date_col: str
) -> DataFrame:
    """Return each statement-based version as a ``known`` struct that sorts by period, effective the next UTC day."""
    return _deduplicate_versions(
        stored_ratios.filter("data_source = 'gcs'"), ratio_cols, "report_end_date"
    ).select(
        "ticker",
        F.date_add(utc_day("created_at"), 1).alias(date_col),
        F.struct(
            "report_end_date", "created_at", "accession_number", *ratio_cols
        ).alias("known"),
    )


def _deduplicate_versions(
    stored_ratios: DataFrame, value_cols, *extra_keys: str
) -> DataFrame:
    """Deduplicate by filing, created_at and ``extra_keys``, taking the maximum of each value column."""

    def aggregate_max(name: str) -> Column:
        return F.max(finite_or_null(name) if name in _NUMBERS else name).alias(name)

    keys = [
        "ticker",
        F.replace("accession_number", F.lit("-")).alias("accession_number"),
        "created_at",
        *extra_keys,
    ]
    return stored_ratios.groupBy(*keys).agg(
        *map(aggregate_max, value_cols), F.count("*").alias("copies")
    )


def _join_stored_and_computed(latest: DataFrame, computed: DataFrame) -> DataFrame:
    return latest.alias("stored").join(computed.alias("fresh"), FILING_KEY)
