"""Jobs that train a model on data available before a split date, save it, and score later data.

With ``reuse`` they skip training and score with the most recently saved model.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegressionModel, NaiveBayesModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglake.functions.times import utc_day
from filinglake.jobs.run import JobResult, JobRun
from filinglake.models import price_direction, store
from filinglake.models.text_classifier import TextClassifier
from filinglake.plans import analyses, assessments
from filinglake.schemas import FILING_KEY
from filinglake.session import materialize
from filinglake.sources.lake import Lake


def score_price_direction(lake: Lake, split: date, reuse: bool = False) -> JobResult:
    """Write the probability of a price rise for each filing on or after ``split`` to ``price_direction_scores``."""
    run = JobRun(lake, "price_direction")
    examples = materialize(
        price_direction.build_examples(
            lake.read("financial_ratios"), lake.read("price_data")
        )
    )
    if reuse:
        model, _ = store.load(lake, run.job_name, LogisticRegressionModel)
    else:
        model = price_direction.train(examples, split)
        store.save(lake, run.job_name, model, split=split.isoformat())
    holdout_df = examples.filter(F.col("filed_date") >= F.lit(split))
    scores = lake.table("price_direction_scores").replace(
        price_direction.score(holdout_df, model)
    )
    return run.finish(
        scores, **_compute_accuracy(scores, F.expr("(probability_up > 0.5) = went_up"))
    )


def label_news(lake: Lake, split: date, reuse: bool = False) -> JobResult:
    """Train on labelled articles from before ``split``, and write predictions for the rest to ``news_impacts``."""
    run = JobRun(lake, "news_impact")
    articles = lake.read("news_articles", spread=True).select(
        "article_id",
        utc_day("published_at").alias("day"),
        assessments.article_text().alias("text"),
        assessments.impact_label().alias("label"),
    )
    predictions = _predict_labels(lake, run, articles, split, "Neutral", reuse)
    impacts = lake.table("news_impacts").replace(
        predictions.selectExpr(
            "article_id", "label AS known_label", "predicted AS predicted_impact"
        )
    )
    return run.finish(
        impacts, **_compute_accuracy(impacts, F.expr("known_label = predicted_impact"))
    )


def label_filings(lake: Lake, split: date, reuse: bool = False) -> JobResult:
    """Train on analysed PDFs from before ``split``, and write predictions for the rest to ``filing_sentiments``."""
    run = JobRun(lake, "filing_sentiment")
    objects = lake.bucket.objects("pdf", "analysis")
    sentiment_labels = analyses.extract_sentiment_labels(objects, lake.layout)
    pdfs = analyses.extract_filing_text(objects, lake.layout).join(
        sentiment_labels, FILING_KEY, "left"
    )
    # A PDF with no extractable text gets a null day, which excludes it from training. It is scored as empty text.
    examples = pdfs.select(
        *FILING_KEY,
        F.when(F.isnotnull("prose"), utc_day("modified_at")).alias("day"),
        F.concat_ws("", "prose").alias("text"),
        F.col("verdict").alias("label"),
    )
    predictions = _predict_labels(lake, run, materialize(examples), split, "Mix", reuse)
    sentiments = lake.table("filing_sentiments").replace(
        predictions.selectExpr(
            *FILING_KEY, "label AS known_sentiment", "predicted AS predicted_sentiment"
        )
    )
    return run.finish(
        sentiments,
        **_compute_accuracy(
            sentiments, F.expr("known_sentiment = predicted_sentiment")
        ),
    )


def _predict_labels(
    lake: Lake,
    run: JobRun,
    examples: DataFrame,
    split: date,
    fallback_label: str,
    reuse: bool,
) -> DataFrame:
    """Score the (day, text, label) examples outside the training set, which is the labelled rows before ``split``."""
    is_training = F.isnotnull("label") & (F.col("day") < F.lit(split)).eqNullSafe(True)
    if reuse:
        model, metadata = store.load(lake, run.job_name, NaiveBayesModel)
        classifier = TextClassifier(model, metadata["labels"])
    else:
        classifier = TextClassifier.train(examples.filter(is_training), fallback_label)
        store.save(
            lake,
            run.job_name,
            classifier.model,
            labels=classifier.labels,
            split=split.isoformat(),
        )
    return classifier.predict(examples.filter(~is_training))


def _compute_accuracy(df: DataFrame, is_correct: Column) -> dict:
    """Return the number of scored rows and the accuracy over those with a ground-truth label."""
    return (
        df.select(
            F.count("*").alias("processed"),
            F.avg(is_correct.cast("int")).alias("accuracy"),
        )
        .first()
        .asDict()
    )
