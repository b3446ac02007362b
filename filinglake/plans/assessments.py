"""Build a news digest for each filing and generate an assessment from it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglake.functions import outline
from filinglake.functions.numbers import finite_or_null
from filinglake.functions.tone import label_by_sign, tone, topic
from filinglake.models.text_classifier import TextClassifier
from filinglake.operators.counts import Counts
from filinglake.operators.inference import (
    BatchModel,
    run_chunked_inference,
    merge_answers,
)
from filinglake.operators.joins import lookup, prefilter
from filinglake.operators.rows import (
    repartition_for_compute,
    with_columns_evaluated_once,
)
from filinglake.operators.temporal import prefilter_by_windows
from filinglake.plans import news
from filinglake.plans.news import LOOKBACK_DAYS, NO_NEWS_MESSAGE, WINDOW_KEY
from filinglake.plans.texts import IMPACTS, NEWS_SENTIMENTS
from filinglake.schemas import FILING_KEY
from filinglake.session import materialize

# Maximum number of key events, and of drivers, catalysts and challenges (each), in an assessment.
MAX_KEY_EVENTS = 3
MAX_FACTORS = 2

# Model requests hold at most about twice this many characters. Longer stories are chunked into passages,
# which overlap so that a sentence crossing a chunk boundary stays intact.
REQUEST_CHARS, _OVERLAP_CHARS = 24_000, 120

_HEADLINE_WEIGHT = 2
_ASSESSMENT_BYTES = 1000

# Estimated number of windows that include each daily answer, used to size partitions.
_WINDOWS_PER_DAY = 4

_FORMAT_INSTRUCTIONS = (
    "write bullets under these headings: Key News Events (up to three, each as 'DAY: EVENT; Directional Impact: "
    "Upward, Downward or Neutral'), Sentiment Analysis ('Sentiment: Positive, Neutral or Negative' and its causes), "
    "90-Day Outlook, Growth Catalysts, Potential Challenges."
)


def build_news_digests(
    filings: DataFrame,
    articles: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    judge: TextClassifier | None = None,
) -> DataFrame:
    """Add news digest columns to filings that have a filed_date. ``filings`` must be materialized.

    article_count, upward_count and downward_count cover all articles in the window. ``items`` lists the top headlines
    per impact, most relevant first. An article's impact is its manual label if present, otherwise the prediction of
    the ``judge`` classifier if it is trained, otherwise its lexicon-based tone.
    """
    candidates = prefilter_by_windows(
        articles,
        news.with_window_key(filings).select(*WINDOW_KEY),
        "news_day",
        lookback_days,
    )
    if judge and judge.model:
        candidates = judge.predict(candidates.withColumn("text", article_text()))
    else:
        score = _HEADLINE_WEIGHT * tone(F.concat_ws("", "headline")) + tone(
            F.concat_ws("", "story")
        )
        candidates = candidates.withColumn("predicted", label_by_sign(score, *IMPACTS))
    classified = with_columns_evaluated_once(
        candidates, impact=F.coalesce(impact_label(), "predicted")
    )
    classified = materialize(
        classified.select(
            *news.DAY_KEY,
            "article_id",
            "published_at",
            "relevance",
            "headline",
            "impact",
        )
    )

    count_cols = {"upward_count": "Upward", "downward_count": "Downward"}
    with_counts = news.with_window_totals(
        filings,
        news.compute_daily_totals(classified, "impact"),
        *(
            F.expr(f"sum(if(impact = '{label}', article_count, 0)) AS {name}")
            for name, label in count_cols.items()
        ),
        lookback_days=lookback_days,
    )
    item = F.struct(
        finite_or_null("relevance"),
        "published_at",
        -F.col("article_id"),
        "news_day",
        "headline",
        "impact",
    )
    top_articles = news.rank_top_articles(
        news.with_window_key(filings),
        classified,
        MAX_KEY_EVENTS,
        ["impact"],
        lookback_days,
    )
    items = top_articles.groupBy(*WINDOW_KEY).agg(
        F.sort_array(F.collect_list(item), asc=False).alias("items")
    )
    digests = lookup(with_counts.fillna(0, list(count_cols)), items, WINDOW_KEY)
    digests = repartition_for_compute(
        digests, *FILING_KEY, size=filings.count() * _ASSESSMENT_BYTES
    )
    return digests.withColumn("items", F.coalesce("items", F.array()))


def article_text() -> Column:
    """Concatenate an article's headline and story as classifier input."""
    return F.concat_ws("\n", "headline", "story")


def impact_label() -> Column:
    """Return the manual impact label, or null if it is not in ``IMPACTS``."""
    return F.when(F.col("impact_label").isin(*IMPACTS), F.col("impact_label"))


def model_answers(
    filings: DataFrame, articles: DataFrame, model: BatchModel, lookback_days: int
) -> DataFrame:
    """Add article_count and the model's ``answer`` or ``error`` to materialized filings that have a filed_date.

    The model receives every headline and story in a window and nothing else. Inference runs per day, so each article
    is processed once even when windows overlap. The model then merges the daily answers for each window.
    """
    windows = news.with_window_key(filings).select(*WINDOW_KEY)
    news_days = prefilter_by_windows(
        articles.select(*news.DAY_KEY), windows, "news_day", lookback_days
    ).distinct()
    required_days = news.join_to_windows(windows, news_days, lookback_days).select(
        *news.DAY_KEY
    )
    counts = Counts(size=F.sum(F.octet_length("text")))
    passages = materialize(
        _split_into_passages(prefilter(articles, required_days)), counts
    )

    def build_prompt(period: Column, instruction: str) -> Column:
        return F.format_string(
            f"News for %s %s\n{instruction} {_FORMAT_INSTRUCTIONS}",
            "news_ticker",
            period,
        )

    day_label = F.concat(F.lit("on "), _as_string("news_day"))
    merge_instruction = "Merge these partial assessments:"
    daily_prompts = build_prompt(day_label, "Using only this news,"), build_prompt(
        day_label, merge_instruction
    )
    daily_answers, size_bytes = run_chunked_inference(
        passages, news.DAY_KEY, daily_prompts, model, REQUEST_CHARS, counts["size"]
    )
    partial_answers = news.join_to_windows(windows, daily_answers, lookback_days)
    partial_answers = partial_answers.withColumn(
        "place", lookback_days - F.datediff("filed_date", "news_day")
    )
    merge_prompt = build_prompt(
        F.concat(F.lit("from "), news.format_window(lookback_days)), merge_instruction
    )
    answers = merge_answers(
        partial_answers,
        WINDOW_KEY,
        merge_prompt,
        model,
        lookback_days + 1,
        size_bytes * _WINDOWS_PER_DAY,
    )
    totals = news.compute_daily_totals(
        passages.filter("place.passage = 0").select(*news.DAY_KEY, "place.published_at")
    )
    return lookup(
        news.with_window_totals(filings, totals, lookback_days=lookback_days),
        answers,
        WINDOW_KEY,
    )


def with_findings(digests: DataFrame) -> DataFrame:
    """Add sentiment, drivers, outlook, catalysts, challenges and the formatted ``body`` to each digest."""
    net_impact = F.expr("upward_count - downward_count")

    def get_top_headlines(impact: Column | str) -> Column:
        return F.slice(
            F.filter("items", lambda item: item["impact"] == impact), 1, MAX_FACTORS
        )["headline"]

    def format_factor(headline: Column) -> Column:
        return F.concat_ws(
            ": ", topic(headline), outline.sanitize_bullet_text(headline)
        )

    findings = digests.withColumns(
        {
            "sentiment": label_by_sign(net_impact, *NEWS_SENTIMENTS),
            "drivers": F.array_distinct(
                F.transform(
                    get_top_headlines(label_by_sign(net_impact, *IMPACTS)), topic
                )
            ),
            "outlook": label_by_sign(net_impact, "upward", "downward", "stable"),
            "catalysts": F.transform(get_top_headlines("Upward"), format_factor),
            "challenges": F.transform(get_top_headlines("Downward"), format_factor),
        }
    )
    body = outline.format_sections(
        {
            "Key News Events": [
                F.transform(F.slice("items", 1, MAX_KEY_EVENTS), _format_event)
            ],
            "Sentiment Analysis": [
                outline.field("Sentiment", "sentiment"),
                outline.field("Drivers", F.array_join("drivers", ", ")),
            ],
            "90-Day Outlook": [
                F.format_string(
                    "The likely price direction is %s. %s",
                    "outlook",
                    _format_impact_counts(),
                )
            ],
            "Growth Catalysts": [F.col("catalysts")],
            "Potential Challenges": [F.col("challenges")],
        }
    )
    return findings.withColumn("body", body)


def format_assessment(body_col: str, lookback_days: int = LOOKBACK_DAYS) -> Column:
    """Format a full assessment: the date range followed by the body, or by the no-news message for an empty window."""
    return F.concat(
        F.format_string(
            "* **Headline Summary Date Range**: %s\n", news.format_window(lookback_days)
        ),
        F.when(F.col("article_count") == 0, f"* {NO_NEWS_MESSAGE}").otherwise(
            F.replace(body_col, F.lit(NO_NEWS_MESSAGE))
        ),
    )


def build_outlooks(reports: DataFrame, articles: DataFrame) -> DataFrame:
    """Build each report's news findings and assessment. A classifier trained on labelled articles labels the rest."""
    training_data = articles.select(
        article_text().alias("text"), impact_label().alias("label")
    ).dropna()
    classifier = TextClassifier.train(training_data, IMPACTS[-1])
    return with_findings(
        build_news_digests(
            materialize(reports.select(*FILING_KEY, "filed_date")),
            articles,
            judge=classifier,
        )
    ).select(
        *FILING_KEY,
        "filed_date",
        "article_count",
        "upward_count",
        "downward_count",
        "sentiment",
        "drivers",
        "outlook",
        "catalysts",
        "challenges",
        format_assessment("body").alias("assessment"),
    )


def _split_into_passages(articles: DataFrame) -> DataFrame:
    """Split articles into two-line passages: the date and headline, then the story or one chunk of a long story."""
    sanitized = with_columns_evaluated_once(
        articles, line=outline.sanitize_bullet_text(F.concat_ws("", "story"))
    )
    offsets = F.sequence(
        F.lit(1), F.greatest(F.length("line"), F.lit(1)), F.lit(REQUEST_CHARS)
    )
    chunks = F.transform(
        offsets,
        lambda offset: F.substr("line", offset, F.lit(REQUEST_CHARS + _OVERLAP_CHARS)),
    )
    headline = outline.sanitize_bullet_text(F.concat_ws("", "headline"))
    return sanitized.select("*", F.posexplode(chunks).alias("passage", "part")).select(
        *news.DAY_KEY,
        F.struct("published_at", "article_id", "passage").alias("place"),
        F.format_string(
            "Article of %s: %s\n%s", _as_string("news_day"), headline, "part"
        ).alias("text"),
    )


def _as_string(name: str) -> Column:
    return F.col(name).cast("string")


def _format_event(item: Column) -> Column:
    day = item["news_day"].cast("string")
    return F.format_string(
        "%s: %s; Directional Impact: %s",
        day,
        outline.sanitize_bullet_text(item["headline"]),
        item["impact"],
    )


def _format_impact_counts() -> Column:
    return F.format_string(
        "Of %d articles, %d point up and %d down.",
        "article_count",
        "upward_count",
        "downward_count",
    )
