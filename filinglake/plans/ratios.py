"""Compute a filing's eleven financial ratios from its figures, the prior filing's figures and prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglake.functions.ratios import STATEMENT_FORMULAS, compute_ratio, ratio_columns
from filinglake.operators.joins import lookup
from filinglake.plans.filings import with_prior_filing
from filinglake.plans.prices import trend_probes, with_prices
from filinglake.schemas import FILING_KEY, RATIOS
from filinglake.session import materialize

DATE_COLUMNS = ["report_end_date", "filed_date"]


def price_probes() -> dict[str, Column]:
    """Return the price lookup dates required by the ratios."""
    return {"report_end_price": F.col("report_end_date"), **trend_probes()}


def link_to_prior(targets: DataFrame, filings: DataFrame) -> DataFrame:
    """Materialize the filing key, dates and prior_accession of the targets that have both dates."""
    linked_filings = with_prior_filing(targets.dropna(subset=DATE_COLUMNS), filings)
    return materialize(
        linked_filings.selectExpr(
            *FILING_KEY, *DATE_COLUMNS, "prior.accession_number AS prior_accession"
        )
    )


def with_ratio_prices(linked_filings: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the prices required by the ratios to the linked filings."""
    return with_prices(linked_filings, prices, price_probes())


def compute(filings: DataFrame, figures: DataFrame) -> DataFrame:
    """Compute ratios for filings with prices, including the prior accession, price, share count and data source used."""
    return _with_figures(filings, figures, "left").select(
        *FILING_KEY,
        *DATE_COLUMNS,
        "prior_accession",
        "report_end_price",
        *ratio_columns(RATIOS),
        F.col("shares").alias("shares_outstanding"),
        F.expr("if(statement_count IS NULL, 'none', 'gcs') AS data_source"),
    )


def filter_with_any_ratio(ratios: DataFrame) -> DataFrame:
    """Keep rows with at least one ratio. The rest stay pending, since statements or prices may arrive late."""
    return ratios.dropna(how="all", subset=RATIOS)


def statement_ratios(figures: DataFrame) -> DataFrame:
    """Compute the seven ratios that depend only on a filing's own statements."""
    return figures.select(
        *FILING_KEY, "statement_count", *ratio_columns(STATEMENT_FORMULAS)
    )


def compute_same_form_growth(reports: DataFrame, figures: DataFrame) -> DataFrame:
    """Compute growth against the prior filing of the same form type, so a year is never compared with a quarter."""
    dated_reports = reports.dropna(subset="report_end_date")
    linked_filings = with_prior_filing(
        dated_reports, dated_reports, same_form=True
    ).withColumn("prior_accession", F.col("prior.accession_number"))
    return _with_figures(linked_filings, figures, "inner").select(
        *FILING_KEY,
        "form_type",
        "prior_accession",
        "revenue",
        *ratio_columns(["eps", "revenue_growth", "eps_change"]),
    )


def _with_figures(linked_filings: DataFrame, figures: DataFrame, how: str) -> DataFrame:
    """Join each filing's figures and the prior filing's revenue and EPS. Statement files are parsed once for both."""
    figures = materialize(figures)
    prior_figures = figures.select(
        "ticker",
        F.col("accession_number").alias("prior_accession"),
        F.col("revenue").alias("prior_revenue"),
        compute_ratio("eps").alias("prior_eps"),
    )
    return lookup(
        linked_filings.join(figures, FILING_KEY, how),
        prior_figures,
        ["ticker", "prior_accession"],
    )
