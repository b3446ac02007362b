"""Formulas for the eleven financial ratios. A missing input, zero denominator or non-finite result yields null."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from filinglake.functions.numbers import finite_or_null

# Ratios that depend only on the filing's own statements.
STATEMENT_FORMULAS = {
    "debt_to_equity": "try_divide(liabilities, equity)",
    "current_ratio": "try_divide(current_assets, current_liabilities)",
    "roe": "try_divide(net_income, equity)",
    "gross_margin": "try_divide(revenue - cost, revenue)",
    "operating_margin": "try_divide(operating_income, revenue)",
    "quick_ratio": "try_divide(current_assets - inventory, current_liabilities)",
    "eps": "try_divide(net_income, shares)",
}

# Ratios that also require prices or the prior filing.
CONTEXT_FORMULAS = {
    "fcf_yield": """CASE WHEN shares * report_end_price > 0
                    THEN try_divide(operating_cash - capex, shares * report_end_price) END""",
    "eps_change": "try_divide(try_divide(net_income, shares) - prior_eps, prior_eps)",
    "revenue_growth": "try_divide(revenue - prior_revenue, prior_revenue)",
    "price_trend_ratio": "try_divide(price_20, price_50)",
}


def compute_ratio(name: str) -> Column:
    """Compute the named ratio from the columns its formula references."""
    return finite_or_null(F.expr((STATEMENT_FORMULAS | CONTEXT_FORMULAS)[name]))


def ratio_columns(names: Iterable[str]) -> list[Column]:
    """Return one column per ratio, aliased to the ratio's name."""
    return [compute_ratio(name).alias(name) for name in names]
