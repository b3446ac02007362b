"""Test the event study's market model on synthetic prices with known alpha, beta and abnormal returns."""

import math
from datetime import timedelta
from itertools import accumulate

import pytest

from filinglake.queries.prices import filing_event_study
from tests.build import day, filing, land_tables, price


def test_separates_filing_reaction_and_drift_from_market_returns(spark, tmp_path):
    offsets = range(-400, 120)
    market_returns = [0.01 * math.sin(offset) for offset in offsets]
    abnormal_returns = {-30: 0.3, 3: 0.05, 4: -0.01, 90: -0.02, 91: 0.4}
    stock_returns = [
        0.001 + 1.5 * market + abnormal_returns.get(offset, 0)
        for offset, market in zip(offsets, market_returns)
    ]
    # BB offsets AA so that their mean return equals the market return.
    returns_by_ticker = {
        "AA": stock_returns,
        "BB": [
            2 * market - stock for market, stock in zip(market_returns, stock_returns)
        ],
    }
    prices = [
        price(ticker, str(day("2024-05-01") + timedelta(offset)), math.exp(log_price))
        for ticker, log_returns in returns_by_ticker.items()
        for offset, log_price in zip(offsets, accumulate(log_returns))
    ]
    filings = [
        filing("AA", "1"),
        filing("AA", "2", filed="2023-06-26"),
        filing("CC", "3"),
    ]
    filings.append(filing("AA", "4", filed=None))
    result_df = filing_event_study(
        spark, land_tables(tmp_path, filing_metadata=filings, price_data=prices)
    )
    fitted, short_history, no_prices = (
        tuple(row)[3:] for row in result_df.orderBy("accession_number").collect()
    )
    assert fitted == pytest.approx((335, 0.001, 1.5, 0.05, -0.03, 87))
    assert short_history == (59, None, None, None, None, 87) and no_prices == (
        0,
        None,
        None,
        None,
        None,
        0,
    )
