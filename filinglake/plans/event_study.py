"""Event study of abnormal stock returns after a report is filed, using the market model (MacKinlay, 1997)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filinglake.operators.joins import lookup
from filinglake.operators.temporal import trailing_join
from filinglake.plans.prices import MAX_FORWARD_FILL_DAYS, RETURN_DAYS, get_daily_closes
from filinglake.schemas import FILING_KEY
from filinglake.session import materialize

# Inclusive window bounds, in calendar days relative to the filing date.
ESTIMATION = (-365, -31)
REACTION = (0, 3)
DRIFT = (4, RETURN_DAYS)

# Minimum number of returns and minimum market variance required to fit the regression.
LEAST_RETURNS, LEAST_VARIANCE = 60, 1e-12


def compute_daily_returns(prices: DataFrame) -> DataFrame:
    """Compute each ticker's log return, ``own``, between consecutive positive closes at most a week apart."""
    closes = (
        get_daily_closes(prices)
        .filter("adj_close > 0")
        .withColumn("level", F.log("adj_close"))
    )
    ticker_window = Window.partitionBy("ticker").orderBy("price_date")
    is_recent = (
        F.datediff("price_date", F.lag("price_date").over(ticker_window))
        <= MAX_FORWARD_FILL_DAYS
    )
    log_return = F.when(is_recent, F.col("level") - F.lag("level").over(ticker_window))
    return closes.select("ticker", "price_date", log_return.alias("own")).dropna()


def compute_abnormal_returns(reports: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each dated report's alpha, beta and cumulative abnormal returns (``reaction`` and ``drift``).

    Alpha and beta are estimated over the preceding year, and the market return is the mean across all tickers. Reports
    with the same ticker and filing date are computed once. One pass over each window is enough, since cumulative
    abnormal returns can be derived from the sums of the raw returns.
    """
    returns = materialize(compute_daily_returns(prices))
    daily_market_returns = returns.groupBy("price_date").agg(
        F.avg("own").alias("market")
    )
    returns = returns.join(F.broadcast(daily_market_returns), "price_date")
    events = reports.select(
        *FILING_KEY, "filed_date", F.date_add("filed_date", DRIFT[1]).alias("last_day")
    ).dropna()
    event_returns = trailing_join(
        events.select("ticker", "last_day"),
        returns,
        "price_date",
        DRIFT[1] - ESTIMATION[0],
    )

    def mask_to_window(bounds: tuple[int, int], name: str) -> Column:
        return F.when(
            (F.datediff("price_date", "last_day") + DRIFT[1]).between(*bounds),
            F.col(name),
        )

    def count_days(bounds: tuple[int, int]) -> Column:
        return F.count(mask_to_window(bounds, "own")).cast("int")

    stock_return = mask_to_window(ESTIMATION, "own")
    market_return = mask_to_window(ESTIMATION, "market")
    can_fit = (count_days(ESTIMATION) >= LEAST_RETURNS) & (
        F.var_pop(market_return) >= LEAST_VARIANCE
    )
    beta = F.when(
        can_fit,
        F.try_divide(
            F.covar_pop(stock_return, market_return), F.var_pop(market_return)
        ),
    )
    alpha = F.avg(stock_return) - beta * F.avg(market_return)

    def sum_abnormal_returns(bounds: tuple[int, int]) -> Column:
        return (
            F.sum(mask_to_window(bounds, "own"))
            - count_days(bounds) * alpha
            - beta * F.sum(mask_to_window(bounds, "market"))
        )

    metrics = {
        "estimation_days": count_days(ESTIMATION),
        "alpha": alpha,
        "beta": beta,
        "reaction": sum_abnormal_returns(REACTION),
        "drift": sum_abnormal_returns(DRIFT),
        "drift_days": count_days(DRIFT),
    }
    event_metrics = event_returns.groupBy("ticker", "last_day").agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    filled = lookup(events, event_metrics, ["ticker", "last_day"]).fillna(
        0, ["estimation_days", "drift_days"]
    )
    return filled.select(*FILING_KEY, "filed_date", *metrics)
