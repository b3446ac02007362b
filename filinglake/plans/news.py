"""News aggregates and rankings over each filing's lookback window.

Filings with the same ticker and filing date share a window. Articles are pre-aggregated by ticker and day, and results
are computed once per distinct window before being joined back to the filings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglake.functions.numbers import finite_or_null
from filinglake.functions.text import normalize_ticker, null_if_empty, truncate_text
from filinglake.functions.times import utc_day
from filinglake.operators.joins import lookup
from filinglake.operators.ranking import top_k
from filinglake.operators.temporal import trailing_join
from filinglake.schemas import FILING_KEY

LOOKBACK_DAYS = 30
RECENT_DAYS = 14
NO_NEWS_MESSAGE = "No significant news found in the specified date range."

WINDOW_KEY = ["news_ticker", "filed_date"]
DAY_KEY = ["news_ticker", "news_day"]


def prepare_articles(news: DataFrame) -> DataFrame:
    """Derive the ticker and day join keys, dropping articles where either is null."""
    articles = news.withColumns(
        {"news_ticker": normalize_ticker("ticker"), "news_day": utc_day("published_at")}
    )
    return articles.drop("ticker").dropna(subset=DAY_KEY)


def with_window_key(filings: DataFrame) -> DataFrame:
    """Drop filings without a filed_date and add the normalized ticker used to join news."""
    return filings.dropna(subset="filed_date").withColumn(
        "news_ticker", normalize_ticker("ticker")
    )


def join_to_windows(
    filings: DataFrame, daily_news: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Range-join daily news rows to the distinct lookback windows. ``filings`` must already have the window key."""
    return trailing_join(
        filings.select(*WINDOW_KEY), daily_news, "news_day", lookback_days
    )


def compute_daily_totals(articles: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Compute the article count and the first and last publication timestamps per ticker and day."""
    return articles.groupBy(*DAY_KEY, *extra_keys).agg(
        F.count("*").alias("article_count"),
        F.min("published_at").alias("first_published_at"),
        F.max("published_at").alias("last_published_at"),
    )


def with_window_totals(
    filings: DataFrame,
    daily_totals: DataFrame,
    *extra_aggs: Column,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Add article_count, last_published_at and any extra aggregates of the daily totals in each filing's window."""
    filings = with_window_key(filings)
    window_totals = (
        join_to_windows(filings, daily_totals, lookback_days)
        .groupBy(*WINDOW_KEY)
        .agg(
            F.sum("article_count").alias("article_count"),
            F.max("last_published_at").alias("last_published_at"),
            *extra_aggs,
        )
    )
    return lookup(filings, window_totals, WINDOW_KEY).fillna(0, "article_count")


def window_counts(filings: DataFrame, articles: DataFrame) -> DataFrame:
    """Return the article counts, distinct outlet count and publication time range for each filing's window."""
    window_totals = with_window_totals(
        filings,
        compute_daily_totals(articles, null_if_empty("outlet").alias("outlet")),
        F.expr(
            f"sum(if(datediff(filed_date, news_day) <= {RECENT_DAYS}, article_count, 0)) AS last_14_days_count"
        ),
        F.count_distinct("outlet").alias("outlet_count"),
        F.min("first_published_at").alias("first_published_at"),
    )
    count_cols = ["article_count", "last_14_days_count", "outlet_count"]
    return window_totals.fillna(0, count_cols).select(
        *FILING_KEY,
        "filed_date",
        *count_cols,
        "first_published_at",
        "last_published_at",
    )


def relevance_order() -> list[Column]:
    """Return the sort order for ranking articles: highest relevance, then newest, then lowest ID."""
    return [
        finite_or_null("relevance").desc_nulls_last(),
        F.desc("published_at"),
        F.asc("article_id"),
    ]


def rank_top_articles(
    filings: DataFrame,
    articles: DataFrame,
    k: int,
    extra_keys: Sequence[str] = (),
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the k most relevant articles per window, deduplicated by headline, with their ``rank``.

    ``filings`` must already have the window key. A headline in a window's top k is also in the top k on the day of its
    highest-ranked article, so each day can be limited to k articles before the join.
    """
    order = relevance_order()

    def dedupe_and_rank(df: DataFrame, key: Sequence[str]) -> DataFrame:
        return top_k(
            top_k(df, [*key, *extra_keys, "headline"], order, 1),
            [*key, *extra_keys],
            order,
            k,
        )

    daily_top = dedupe_and_rank(articles.filter("headline != ''"), DAY_KEY)
    return dedupe_and_rank(
        join_to_windows(filings, daily_top, lookback_days).repartition(*WINDOW_KEY),
        WINDOW_KEY,
    )


def get_top_items(reports: DataFrame, articles: DataFrame, k: int = 3) -> DataFrame:
    """Return the top k news items for each report."""
    reports = with_window_key(reports)
    return lookup(
        reports, rank_top_articles(reports, articles, k), WINDOW_KEY, "inner"
    ).selectExpr(
        *FILING_KEY, "rank AS news_rank", "article_id", "published_at", "headline"
    )


def build_requests(
    reports: DataFrame,
    articles: DataFrame,
    max_headlines: int = 10,
    max_length: int = 80,
) -> DataFrame:
    """Build a short request text per report with its ticker, lookback window and latest headlines."""
    reports = with_window_key(reports)
    daily_latest = top_k(
        articles.filter("headline != ''"),
        DAY_KEY,
        [F.desc("published_at"), "article_id"],
        max_headlines,
    )
    line = F.concat(
        F.lit("* "),
        F.col("news_day").cast("string"),
        F.lit(": "),
        truncate_text("headline", max_length),
    )
    daily_latest = daily_latest.select(
        *DAY_KEY,
        F.struct(
            -F.unix_micros("published_at"), "article_id", line.alias("line")
        ).alias("item"),
    )
    # The collected list is bounded: at most ``max_headlines`` items per day in the window.
    latest_lines = F.slice(F.sort_array(F.collect_list("item")), 1, max_headlines)[
        "line"
    ]
    window_headlines = (
        join_to_windows(reports, daily_latest)
        .groupBy(*WINDOW_KEY)
        .agg(F.array_join(latest_lines, "\n").alias("lines"))
    )
    text = F.concat_ws(
        "\n", format_request_title(), F.coalesce("lines", F.lit(NO_NEWS_MESSAGE))
    )
    return lookup(reports, window_headlines, WINDOW_KEY).select(
        *FILING_KEY, text.alias("request_text")
    )


def format_window(lookback_days: int = LOOKBACK_DAYS) -> Column:
    """Format a filing's lookback window as ``START to END``."""
    return F.concat_ws(
        " to ",
        F.date_sub("filed_date", lookback_days).cast("string"),
        F.col("filed_date").cast("string"),
    )


def format_request_title(lookback_days: int = LOOKBACK_DAYS) -> Column:
    """Format a request's title line from the ticker and lookback window."""
    return F.format_string(
        "News for %s from %s", "ticker", format_window(lookback_days)
    )
