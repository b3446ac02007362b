"""Predict from a filing's ratios whether the share price rises over the following 90 days."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.plans import prices, stored_ratios
from filinglake.schemas import FILING_KEY, RATIOS


def build_examples(ratios_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Build ``features`` and, where known, the ``went_up`` label for the latest statement-based ratio records.

    Stored ratios contain extreme outliers, so each is scaled to (-1, 1) with softsign. Nulls are imputed as 0, with a
    missing-value indicator so that the model can learn their effect. Nothing is fitted here, so future data cannot leak
    into the features.
    """
    latest_df = stored_ratios.get_latest_records(
        ratios_df, "filed_date", "data_source"
    ).filter("data_source = 'gcs'")
    features_sql = ", ".join(
        f"coalesce({name} / (1 + abs({name})), 0), double({name} IS NULL)"
        for name in RATIOS
    )
    return prices.with_forward_return(latest_df, prices_df).select(
        *FILING_KEY,
        "filed_date",
        "went_up",
        array_to_vector(F.expr(f"array({features_sql})")).alias("features"),
    )


def train(examples_df: DataFrame, split_date: date) -> LogisticRegressionModel | None:
    """Fit on examples whose outcome was known before ``split_date``. Return None unless both classes are present."""
    training_df = examples_df.filter(
        F.date_add("filed_date", prices.RETURN_DAYS) < F.lit(split_date)
    ).dropna(subset="went_up")
    if training_df.select("went_up").distinct().count() < 2:
        return None
    return LogisticRegression(regParam=0.05, tol=1e-4).fit(
        training_df.selectExpr("features", "double(went_up) AS label")
    )


def score(examples_df: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Replace ``features`` with ``probability_up``, which defaults to 0.5 when there is no model.

    Only the weights are sent to the executors. A newly fitted model references its SparkSession through its training
    summary, and a session that has observed metrics cannot be serialized.
    """
    passthrough_cols = [name for name in examples_df.columns if name != "features"]
    if model is None:
        return examples_df.select(*passthrough_cols, F.lit(0.5).alias("probability_up"))
    weights = F.lit(model.coefficients.toArray().tolist())
    terms = F.zip_with(
        vector_to_array(F.col("features")),
        weights,
        lambda value, weight: value * weight,
    )
    margin = (
        F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term) + model.intercept
    )
    return examples_df.select(
        *passthrough_cols, (1 / (1 + F.exp(-margin))).alias("probability_up")
    )
