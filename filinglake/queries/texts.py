"""Queries over news articles, headline assessments and filing analyses."""

from pyspark.sql import DataFrame, SparkSession

from filinglake.jobs import texts as jobs
from filinglake.jobs.pdfs import split_prose
from filinglake.jobs.statements import load_readable_files
from filinglake.models import local_text
from filinglake.operators.inference import TextModel
from filinglake.plans import analyses, assessments, filings, news, texts
from filinglake.sources.lake import Lake


def headline_assessment_job(
    spark: SparkSession, folder: str, model: TextModel | None = local_text.MODEL
) -> DataFrame:
    """Generate news assessments with a text model for reports that do not have one."""
    return jobs.assess_headlines(Lake.trial(spark, folder), model=model).rows


def filing_prose_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Split the text of each filing PDF into length-limited passages for model input."""
    return split_prose(Lake.trial(spark, folder)).rows


def qualitative_analysis_job(
    spark: SparkSession, folder: str, model: TextModel | None = local_text.MODEL
) -> DataFrame:
    """Run the analysis job and return the status and generated text for each stored PDF."""
    return jobs.analyse_filings(Lake.trial(spark, folder), model).rows.drop(
        "metrics", "problem"
    )


def analysis_key_metrics(
    spark: SparkSession, folder: str, model: TextModel | None = local_text.MODEL
) -> DataFrame:
    """Run the analysis job and return the six key metrics of each analysis it stores, as numbers and original text."""
    results_df = jobs.analyse_filings(Lake.trial(spark, folder), model).rows
    return analyses.extract_stated_metrics(results_df.filter("status = 'success'"))


def failed_assessment_requeue(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored assessments that are empty or contain only an error message."""
    return jobs.requeue_assessments(Lake.trial(spark, folder)).rows


def failed_assessment_retry(
    spark: SparkSession, folder: str, model: TextModel | None = local_text.MODEL
) -> DataFrame:
    """Retry failed assessments and return their replacements."""
    return jobs.retry_assessments(Lake.trial(spark, folder), model=model).rows


def news_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count news articles in each filing's 30-day lookback window."""
    lake = Lake(spark, folder)
    return news.window_counts(
        filings.get_filings(lake.read("filing_metadata")),
        news.prepare_articles(lake.read("news_articles")),
    )


def news_top3(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three news articles preceding each report."""
    return news.get_top_items(*_reports_and_articles(spark, folder))


def headline_request_render(spark: SparkSession, folder: str) -> DataFrame:
    """Render a prompt for each report with its date range and latest headlines."""
    return news.build_requests(*_reports_and_articles(spark, folder))


def headline_outlook_text(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each report's news sentiment and its drivers, 90-day outlook, growth catalysts and challenges."""
    return assessments.build_outlooks(*_reports_and_articles(spark, folder))


def filing_analysis_text(spark: SparkSession, folder: str) -> DataFrame:
    """Build a five-section analysis of each filing PDF, with key metrics from the filing's statements."""
    lake = Lake(spark, folder)
    return analyses.build_analyses(
        lake.bucket.objects("pdf"), load_readable_files(lake), lake.layout
    )


def analysis_signal_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the sentiment, tone, outlook and catalyst from each stored analysis."""
    return texts.extract_signals(_stored_texts(spark, folder, "analysis"))


def analysis_metric_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the metric lines of stored analyses into numeric values."""
    return texts.metrics(_stored_texts(spark, folder, "analysis"))


def headline_event_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse dated events from stored assessments, with their directional impact and the overall sentiment."""
    return texts.extract_events(_stored_texts(spark, folder, "headline"))


def _reports_and_articles(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    lake = Lake(spark, folder)
    return filings.get_reports(lake.read("filing_metadata")), news.prepare_articles(
        lake.read("news_articles")
    )


def _stored_texts(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    lake = Lake(spark, folder)
    return texts.extract_plain_texts(lake.bucket.objects(kind), lake.layout, kind)
