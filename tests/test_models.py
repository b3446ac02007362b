"""Tests for model quality on held-out data, data leakage, and scoring with a saved model."""

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.ml.linalg import Vectors

from filinglake import Lake
from filinglake.jobs import scoring
from filinglake.models import price_direction
from filinglake.models.peer_groups import RATIO_RANK_COLUMNS
from filinglake.operators.counts import Counts
from filinglake.plans.texts import IMPACTS, NEWS_SENTIMENTS
from filinglake.queries import models, texts
from filinglake.queries.shared_sql import expand_template, price, statement
from filinglake.queries.texts_sql import extract_verdicts
from filinglake.schemas import FILING_KEY
from filinglake.session import materialize
from tests.build import article, day, filing, instant, land_tables, make_ratio_row
from tests.build import price as quote
from tests.compare import assert_same_rows, run_sql, values


@pytest.fixture(scope="module")
def large(data_dir) -> str:
    return str(data_dir / "sf0.1")


def compute_lift(df, label_col: str, prediction_col: str) -> float:
    """Return accuracy on labelled rows minus the majority-class baseline accuracy."""
    labelled = df.dropna(subset=label_col).toPandas()
    return (labelled[label_col] == labelled[prediction_col]).mean() - labelled[
        label_col
    ].value_counts(normalize=True).max()


def test_price_direction_beats_chance_without_lookahead_bias(spark, large, tmp_path):
    lake = Lake.trial(spark, large)
    scores_df = scoring.score_price_direction(lake, models.PRICE_SPLIT_DATE).rows
    sql = f"""SELECT ticker, accession_number, filed_date,
        if(at_filing > 0 AND later > 0, later > at_filing, NULL) AS went_up
        FROM (SELECT *, {price("f.filed_date")} AS at_filing, {price("f.filed_date + 90")} AS later
            FROM current_ratios f
            WHERE data_source = 'gcs' AND filed_date >= DATE '2024-07-01')"""
    assert_same_rows(
        scores_df, run_sql(statement(sql), large), ignoring=("probability_up",)
    )
    labelled = scores_df.dropna().toPandas()
    up_scores, down_scores = (
        labelled.probability_up[labelled.went_up == outcome].to_numpy()
        for outcome in (True, False)
    )
    assert (up_scores[:, None] > down_scores[None, :]).mean() >= 0.58

    pre_split_prices = pq.read_table(f"{large}/price_data.parquet").filter(
        pc.field("price_time") < instant("2024-07-01")
    )
    pre_split_lake = Lake.trial(
        spark,
        large,
        locations={
            "price_data": land_tables(tmp_path, price_data=pre_split_prices)
            / "price_data.parquet"
        },
    )
    assert_same_rows(
        scoring.score_price_direction(pre_split_lake, models.PRICE_SPLIT_DATE).rows,
        scores_df,
        ignoring=("went_up",),
    )
    assert_same_rows(
        scoring.score_price_direction(lake, models.PRICE_SPLIT_DATE, reuse=True).rows,
        scores_df,
    )


def test_newly_trained_price_model_scores_in_session_with_observed_metrics(spark):
    rows = [
        (i, day("2024-01-02"), i % 5 > 2, Vectors.dense(i % 5 / 5, i % 2))
        for i in range(20)
    ]
    examples_df = materialize(
        spark.createDataFrame(rows, ["no", "filed_date", "went_up", "features"]),
        Counts("rows"),
    )
    model = price_direction.train(examples_df, models.PRICE_SPLIT_DATE)
    scores = dict(
        price_direction.score(examples_df, model)
        .select("no", "probability_up")
        .collect()
    )
    assert scores == pytest.approx(
        {row[0]: model.predictProbability(row[-1])[1] for row in rows}, abs=1e-12
    )


def test_price_direction_scores_match_for_newly_trained_and_saved_models(
    spark, tmp_path
):
    ratios, quotes = [], []
    for ticker, roe, future_price in (("UP", 0.5, 12.0), ("DOWN", -0.5, 8.0)):
        quotes += [
            quote(ticker, "2024-01-02", 10.0),
            quote(ticker, "2024-04-01", future_price),
        ]
        for i, filed in enumerate(("2024-01-02", "2024-08-01")):
            ratios.append(
                make_ratio_row(
                    ticker, str(i), filed_date=day(filed), roe=roe, data_source="gcs"
                )
            )
    lake = Lake(
        spark, land_tables(tmp_path, financial_ratios=ratios, price_data=quotes)
    )
    scores_df = scoring.score_price_direction(lake, models.PRICE_SPLIT_DATE).rows
    stored_scores = dict(
        lake.read("price_direction_scores").select("ticker", "probability_up").collect()
    )
    assert 0 < stored_scores["DOWN"] < 0.5 < stored_scores["UP"] < 1
    assert_same_rows(
        scoring.score_price_direction(lake, models.PRICE_SPLIT_DATE, reuse=True).rows,
        scores_df,
    )


def test_price_direction_probability_is_one_half_without_training_data(
    spark, odd_folder
):
    assert set(
        values(
            models.price_direction_model(spark, odd_folder, day("2020-01-01")),
            "probability_up",
        )
    ) == {0.5}


def test_news_impact_classifier_beats_majority_baseline(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    predictions_df = models.news_impact_classifier(spark, folder)
    sql = """SELECT article_id, if(impact_label IN ('Upward', 'Downward', 'Neutral'), impact_label, NULL) AS known_label
        FROM articles WHERE known_label IS NULL OR news_day IS NULL OR news_day >= DATE '2024-10-01'"""
    assert_same_rows(
        predictions_df, run_sql(statement(sql), folder), ignoring=("predicted_impact",)
    )
    assert compute_lift(predictions_df, "known_label", "predicted_impact") >= 0.15


def test_headline_outlooks_beat_majority_baseline_on_held_out_articles(
    spark, large, tmp_path
):
    articles = pq.read_table(f"{large}/news_articles.parquet")
    labelled = articles.filter(pc.field("impact_label").isin(IMPACTS)).to_pylist()
    # Remove each held-out article's label and make it the only article for a separate filing.
    held_out = {f"T{i}": row for i, row in enumerate(labelled[::10])}
    test_articles = [
        row | article(row["article_id"], ticker, "2024-04-20", row["headline"])
        for ticker, row in held_out.items()
    ]
    held_out_texts = {(row["headline"], row["story"]) for row in test_articles}
    news = [
        row for row in labelled if (row["headline"], row["story"]) not in held_out_texts
    ]
    news += [row | {"impact_label": None} for row in test_articles]
    land_tables(
        tmp_path,
        news_articles=news,
        filing_metadata=[filing(ticker, "1") for ticker in held_out],
    )
    sentiment_by_impact = dict(zip(IMPACTS, NEWS_SENTIMENTS))
    labels = [
        (ticker, sentiment_by_impact[row["impact_label"]])
        for ticker, row in held_out.items()
    ]
    labels = spark.createDataFrame(labels, ["ticker", "known"])
    predictions_df = texts.headline_outlook_text(spark, tmp_path).join(labels, "ticker")
    assert (
        compute_lift(predictions_df.select("known", "sentiment"), "known", "sentiment")
        >= 0.15
    )


def test_filing_analyses_beat_majority_baseline_on_held_out_filings(
    spark, large, tmp_path
):
    is_held_out = pc.match_substring_regex(
        pc.field("object_path"), r"^sec-analysis/.*[0-2]\.txt$"
    )
    land_tables(
        tmp_path,
        bucket_objects=pq.read_table(f"{large}/bucket_objects.parquet").filter(
            ~is_held_out
        ),
    )
    labels_df = texts.analysis_signal_parse(spark, large).filter(
        "accession_number RLIKE '[0-2]$'"
    )
    labels_df = labels_df.selectExpr(*FILING_KEY, "sentiment AS known")
    predictions_df = texts.filing_analysis_text(spark, tmp_path).join(
        labels_df, FILING_KEY
    )
    assert (
        compute_lift(predictions_df.select("known", "sentiment"), "known", "sentiment")
        >= 0.15
    )


def test_training_excludes_post_split_labels_and_saved_classifier_labels_new_articles(
    spark, tmp_path
):
    news = [
        article(1, "AA", "2024-01-01", "Orders soar", impact_label="Upward"),
        article(2, "AA", "2024-09-30T23:59:59", "Board meets", impact_label="Neutral"),
        *(
            article(i, "AA", "2024-10-01", "ORDERS SOAR", impact_label="Downward")
            for i in (3, 4)
        ),
    ]
    lake = Lake(spark, land_tables(tmp_path, news_articles=news))
    assert (
        values(
            scoring.label_news(lake, models.TEXT_SPLIT_DATE).rows, "predicted_impact"
        )
        == ["Upward"] * 2
    )
    land_tables(
        tmp_path, news_articles=[{"article_id": 5, "story": "The board meets."}]
    )
    predictions_df = scoring.label_news(lake, models.TEXT_SPLIT_DATE, reuse=True).rows
    assert values(predictions_df, "article_id", "predicted_impact") == [
        (3, "Upward"),
        (4, "Upward"),
        (5, "Neutral"),
    ]
    assert set(
        values(scoring.label_news(lake, day("2020-01-01")).rows, "predicted_impact")
    ) == {"Neutral"}


def test_filing_sentiment_classifier_beats_majority_baseline(spark, large):
    assert (
        compute_lift(
            models.filing_sentiment_classifier(spark, large),
            "known_sentiment",
            "predicted_sentiment",
        )
        >= 0.15
    )


def test_sentiment_is_predicted_for_every_complete_pdf_outside_training_set(
    spark, odd_folder
):
    sql = """SELECT ticker, accession_number, verdict AS known_sentiment FROM files
        LEFT JOIN labels USING (ticker, accession_number)
        WHERE kind = 'pdf' AND starts_with(payload::TEXT, '%PDF-') AND contains(payload::TEXT, '%%EOF')
            AND (verdict IS NULL OR modified_at >= TIMESTAMP '2024-10-01')"""
    expected = run_sql(
        statement(sql, labels=extract_verdicts("Sentiment", "Pos", "Neg", "Mix")),
        odd_folder,
    )
    predictions_df = models.filing_sentiment_classifier(spark, odd_folder)
    assert_same_rows(predictions_df, expected, ignoring=("predicted_sentiment",))
    assert set(values(predictions_df, "predicted_sentiment")) <= {"Pos", "Neg", "Mix"}


def test_peer_groups_use_exact_ranks_and_form_compact_clusters(spark, large):
    clusters = models.peer_group_clusters(spark, large).toArrow()
    ranks_sql = ", ".join(
        f"(rank() OVER (ORDER BY {ratio_col}) - 1) / count(*) OVER () AS {rank_col}"
        for ratio_col, rank_col in RATIO_RANK_COLUMNS.items()
    )
    medians_sql = f"SELECT ticker, {expand_template('quantile_disc(@, 0.5) AS @', ', '.join(RATIO_RANK_COLUMNS))} FROM current_ratios GROUP BY ALL"
    sql = (
        f"SELECT ticker, {ranks_sql} FROM ({medians_sql}) WHERE COLUMNS(*) IS NOT NULL"
    )
    assert_same_rows(clusters, run_sql(statement(sql), large), ignoring=("cluster_id",))

    clusters_pd = clusters.to_pandas()
    points = clusters_pd[list(RATIO_RANK_COLUMNS.values())]
    centroids = points.groupby(clusters_pd.cluster_id).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()[None]) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(clusters_pd)), centroids.index.get_indexer(clusters_pd.cluster_id)
    ]
    assert set(centroids.index) <= set(range(8))
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.55 * ((points - points.mean()) ** 2).sum().sum()
    )


@pytest.mark.parametrize("tickers", ["A", "ABC"])
def test_identical_ratio_profiles_share_a_cluster(spark, tmp_path, tickers):
    row = {
        "accession_number": "1",
        "report_end_date": day("2024-03-31"),
        "created_at": instant("2024-05-01"),
    }
    land_tables(
        tmp_path,
        financial_ratios=[
            row | dict.fromkeys(RATIO_RANK_COLUMNS, 1.0) | {"ticker": ticker}
            for ticker in tickers
        ],
    )
    assert values(models.peer_group_clusters(spark, tmp_path), "cluster_id") == [
        0
    ] * len(tickers)
