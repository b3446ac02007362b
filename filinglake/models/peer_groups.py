"""Cluster companies into peer groups with similar financial ratios, regardless of industry code."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.operators.joins import lookup
from filinglake.operators.ranking import compute_median_bounds, compute_value_ranks
from filinglake.plans import stored_ratios
from filinglake.session import materialize

# Maps each ratio in a profile to the name of its rank column.
RATIO_RANK_COLUMNS = {
    "debt_to_equity": "leverage_rank",
    "current_ratio": "liquidity_rank",
    "gross_margin": "gross_rank",
    "operating_margin": "operating_rank",
}


def build_rank_profiles(ratios_df: DataFrame) -> DataFrame:
    """Compute the percentile rank of each ticker's median ratios, among tickers that have all four ratios.

    A rank is the fraction of those tickers with a lower median. Ranking puts the ratios on a common scale and reduces
    the influence of outliers.
    """
    values_df = (
        stored_ratios.get_latest_records(ratios_df)
        .unpivot("ticker", list(RATIO_RANK_COLUMNS), "axis", "value")
        .dropna()
    )
    medians_df = compute_median_bounds(
        compute_value_ranks(values_df, ["ticker", "axis"], "value"),
        ["ticker", "axis"],
        "value",
    )
    complete_df = materialize(
        _pivot_by_ticker(medians_df, "lower_median").dropna()
    ).unpivot("ticker", list(RATIO_RANK_COLUMNS), "axis", "median")
    ranked_df = lookup(
        complete_df,
        compute_value_ranks(complete_df, ["axis"], "median"),
        ["axis", "median"],
        "inner",
    )
    return _pivot_by_ticker(ranked_df, "below / total").withColumnsRenamed(
        RATIO_RANK_COLUMNS
    )


def cluster(profiles_df: DataFrame, n_clusters: int = 8, seed: int = 1) -> DataFrame:
    """Add a ``cluster_id`` column by running k-means on the rank columns."""
    features_df = materialize(profiles_df).withColumn(
        "features", array_to_vector(F.array(*RATIO_RANK_COLUMNS.values()))
    )
    # If no rank is above zero, there is at most one distinct point, and k-means needs at least two.
    if features_df.filter(F.greatest(*RATIO_RANK_COLUMNS.values()) > 0).isEmpty():
        return features_df.select(*profiles_df.columns, F.lit(0).alias("cluster_id"))
    model = KMeans(
        k=n_clusters, seed=seed, maxIter=50, tol=0.002, predictionCol="cluster_id"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def _pivot_by_ticker(df: DataFrame, value_expr: str) -> DataFrame:
    return df.groupBy("ticker").agg(
        *(
            F.expr(f"max(if(axis = '{ratio}', {value_expr}, NULL)) AS {ratio}")
            for ratio in RATIO_RANK_COLUMNS
        )
    )
