"""Deduplicate and validate stored filings, and link related filings and companies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglake.functions.text import (
    normalize_accession,
    strip_non_ascii,
    normalize_cik,
    is_ascii,
    normalize_ticker,
    null_if_empty,
)
from filinglake.functions.times import parse_date
from filinglake.operators.components import connected_components
from filinglake.operators.joins import join_dimension, lookup
from filinglake.operators.rows import all_matches, union_all
from filinglake.operators.temporal import find_gaps, get_previous_period
from filinglake.schemas import BUCKET_KEY, FILING_KEY, REPORT_FORMS, TABLES
from filinglake.session import materialize

# 1.5 quarters. A longer gap between reports indicates a missing report.
MAX_REPORT_SPACING_DAYS = 135

# SQL expression for each non-key column of the filing table, converting empty strings to null.
_NORMALIZED_COLUMN_EXPRS = {
    name: f"if({name} = '', NULL, {name})" if data_type == "string" else name
    for name, data_type in TABLES["filing_metadata"].columns.items()
    if name not in FILING_KEY
}


def is_report() -> Column:
    """Return whether a row is an annual or quarterly report."""
    return F.col("form_type").isin(*REPORT_FORMS)


def has_key() -> Column:
    """Return whether a stored row has both a ticker and an accession number."""
    return (
        null_if_empty("ticker").isNotNull()
        & normalize_accession("accession_number").isNotNull()
    )


def get_accessions(df: DataFrame) -> DataFrame:
    """Return a stored table's accession numbers with hyphens removed."""
    return df.select(normalize_accession("accession_number").alias("accession_number"))


def merge_duplicate_rows(metadata: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge rows by ticker and accession, either of which may be null, taking each column's maximum non-empty value.

    If the input has a bucket key, it is preserved and rows are merged within each bucket.
    """
    group_keys = [
        null_if_empty("ticker").alias("ticker"),
        normalize_accession("accession_number").alias("accession_number"),
    ]
    group_keys += [BUCKET_KEY] if BUCKET_KEY in metadata.columns else []
    max_exprs = [
        F.expr(f"max({expr}) AS {name}")
        for name, expr in _NORMALIZED_COLUMN_EXPRS.items()
    ]
    return metadata.groupBy(*group_keys).agg(*max_exprs, *aggregates)


def get_filings(metadata: DataFrame) -> DataFrame:
    """Return one row per filing. A joint report under two tickers counts as two filings."""
    return merge_duplicate_rows(metadata.filter(has_key()))


def get_reports(metadata: DataFrame) -> DataFrame:
    """Return the annual and quarterly filings."""
    return get_filings(metadata).filter(is_report())


def compact(metadata: DataFrame) -> DataFrame:
    """Return deduplicated filings in the table's column order, each with its source row count and a conflict flag."""
    conflict_sql = " OR ".join(
        f"NOT min({expr}) <=> max({expr})" for expr in _NORMALIZED_COLUMN_EXPRS.values()
    )
    merged = merge_duplicate_rows(
        metadata.filter(has_key()),
        F.count("*").alias("row_count"),
        F.expr(conflict_sql).alias("has_conflict"),
    )
    return merged.select(
        *TABLES["filing_metadata"].columns, "row_count", "has_conflict"
    )


def find_rejected_rows(metadata: DataFrame) -> DataFrame:
    """Count validation failures per raw key and reason, with an ASCII-only key as a suggested fix."""
    checks = {
        "missing_ticker": null_if_empty("ticker").isNull(),
        "missing_accession": normalize_accession("accession_number").isNull(),
        "missing_url": null_if_empty("filing_url").isNull(),
        "missing_report_end_date": F.isnull("report_end_date"),
        "missing_filed_date": F.isnull("filed_date"),
        "non_ascii_key": ~is_ascii(*FILING_KEY),
    }
    failures = metadata.select(
        *FILING_KEY, F.explode(all_matches(checks)).alias("reason")
    )
    return failures.groupBy(*FILING_KEY, "reason").agg(
        F.count("*").alias("row_count"),
        null_if_empty(strip_non_ascii("ticker")).alias("ascii_ticker"),
        normalize_accession(strip_non_ascii("accession_number")).alias(
            "ascii_accession"
        ),
    )


def with_prior_filing(
    df: DataFrame,
    history: DataFrame,
    output_column: str = "prior",
    same_form: bool = False,
) -> DataFrame:
    """Add the ticker's previous-period filing as a struct of accession_number, report_end_date and form_type.

    Filings for the same period are never linked to each other. Ties in the previous period are broken by the highest
    accession number. ``df`` must be a subset of ``history``.
    """
    group_keys = ["ticker", "form_type"] if same_form else ["ticker"]
    candidate = F.struct("accession_number", "report_end_date", "form_type")
    return lookup(
        df,
        get_previous_period(
            history, group_keys, "report_end_date", candidate, output_column
        ),
        [*group_keys, "report_end_date"],
    )


def link_prior_filings(filings: DataFrame) -> DataFrame:
    """Link each dated filing to its prior filing of any form type and its prior accession of the same form type."""
    dated = filings.dropna(subset="report_end_date")
    linked = with_prior_filing(
        with_prior_filing(dated, dated), dated, "same_form", same_form=True
    )
    return linked.selectExpr(
        *FILING_KEY,
        "report_end_date",
        "prior.accession_number AS prior_accession",
        "prior.report_end_date AS prior_report_end_date",
        "prior.form_type AS prior_form_type",
        "same_form.accession_number AS same_form_accession",
    )


def find_period_gaps(
    reports: DataFrame, feed: DataFrame, max_spacing_days: int = MAX_REPORT_SPACING_DAYS
) -> DataFrame:
    """Find gaps in each ticker's reporting periods and count the feed reports that fall within each gap."""
    gaps = materialize(
        find_gaps(reports, "ticker", "report_end_date", max_spacing_days)
    )
    feed_reports = feed.filter(is_report()).select(
        F.upper("ticker").alias("ticker"),
        normalize_accession("accession_no").alias("accession_number"),
        parse_date("period_of_report").alias("period"),
    )
    candidates = (
        join_dimension(
            feed_reports, gaps, ["ticker"], "inner", spread_by="accession_number"
        )
        .filter("day_before < period AND period < day_after")
        .groupBy("ticker", "day_before")
        .agg(F.count_distinct("accession_number").alias("feed_candidates"))
    )
    return gaps.join(candidates, ["ticker", "day_before"], "left").selectExpr(
        "ticker",
        "day_before AS period_before",
        "day_after AS period_after",
        "gap_days",
        "coalesce(feed_candidates, 0) AS feed_candidates",
    )


def group_tickers_by_cik(metadata: DataFrame, feed: DataFrame) -> DataFrame:
    """Group tickers that are transitively connected by shared CIKs."""
    ticker_ciks = union_all(
        df.select(
            normalize_ticker("ticker").alias("ticker"),
            F.nullif(normalize_cik("cik"), F.lit("0")).alias("cik"),
        )
        for df in (metadata, feed)
    )
    pairs = materialize(ticker_ciks.dropna(subset="ticker").distinct())
    # Represent each CIK by its minimum ticker, so the many single-ticker companies never enter the graph.
    pairs_with_cik = pairs.dropna(subset="cik")
    filers = pairs_with_cik.groupBy("cik").agg(F.min("ticker").alias("least_ticker"))
    roots = connected_components(
        lookup(pairs_with_cik, filers, ["cik"]).select("ticker", "least_ticker")
    )

    cik_counts = union_all(
        [
            pairs.selectExpr("ticker", "0 AS ciks"),
            filers.selectExpr("least_ticker AS ticker", "1 AS ciks"),
        ]
    )
    members = (
        cik_counts.groupBy("ticker")
        .agg(F.sum("ciks").alias("ciks"))
        .join(roots.withColumnRenamed("node", "ticker"), "ticker", "left")
        .withColumn("group_ticker", F.coalesce("root", "ticker"))
    )
    group_sizes = members.groupBy("group_ticker").agg(
        F.count("*").alias("ticker_count"), F.sum("ciks").alias("cik_count")
    )
    return lookup(members, group_sizes, ["group_ticker"]).select(
        "ticker", "group_ticker", "ticker_count", "cik_count"
    )
