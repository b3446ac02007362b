"""Queries that train and apply ML models on warehouse data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from filinglake.jobs import scoring
from filinglake.models import peer_groups
from filinglake.sources.lake import Lake

# Train/test split: models are trained on data available before these dates and evaluated on the rest.
PRICE_SPLIT_DATE = date(2024, 7, 1)
TEXT_SPLIT_DATE = date(2024, 10, 1)


def price_direction_model(
    spark: SparkSession, folder: str, split: date = PRICE_SPLIT_DATE
) -> DataFrame:
    """Predict the probability that the share price rises over the 90 days after each held-out filing."""
    return scoring.score_price_direction(Lake.trial(spark, folder), split).rows


def news_impact_classifier(
    spark: SparkSession, folder: str, split: date = TEXT_SPLIT_DATE
) -> DataFrame:
    """Predict the impact of each article outside the training set."""
    return scoring.label_news(Lake.trial(spark, folder), split).rows


def filing_sentiment_classifier(
    spark: SparkSession, folder: str, split: date = TEXT_SPLIT_DATE
) -> DataFrame:
    """Predict the sentiment of each filing PDF outside the training set."""
    return scoring.label_filings(Lake.trial(spark, folder), split).rows


def peer_group_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticker's ratio profile and peer group cluster."""
    return peer_groups.cluster(
        peer_groups.build_rank_profiles(Lake(spark, folder).read("financial_ratios"))
    )
