"""Generate five-section filing analyses from each filing's text and, where available, its key metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglake.functions import outline, pdf
from filinglake.functions.paths import Layout
from filinglake.functions.times import parse_date
from filinglake.functions.tone import label_by_sign, mentions_topic, tone, topic
from filinglake.models.text_classifier import TextClassifier
from filinglake.operators.inference import BatchModel, run_inference, merge_answers
from filinglake.operators.joins import lookup
from filinglake.operators.rows import (
    repartition_for_compute,
    with_columns_evaluated_once,
    first_match,
    total,
    union_all,
)
from filinglake.plans import metrics, statements, texts
from filinglake.plans.artifacts import filter_by_naming_convention
from filinglake.plans.metrics import METRIC_LABELS
from filinglake.plans.texts import AMOUNT_UNITS, FILING_SENTIMENTS, OUTLOOKS
from filinglake.schemas import FILING_KEY
from filinglake.session import materialize

# Maximum number of strengths, risks and investment signals (each) in an analysis.
MAX_POINTS = 3

# Sentiment is mixed unless positive and negative counts differ by more than this share of non-neutral sentences.
_SENTIMENT_MARGIN = 0.25

_METRICS_TITLE = "Key Metrics & Trends"

_FORMAT_INSTRUCTIONS = (
    "write bullets under these headings: Strengths & Risks, Performance Snapshot (ending in 'Sentiment: Pos, Neg or "
    "Mix; Tone: WORD'), Investment Signals, Guidance & Catalysts (ending in 'Outlook: Bull, Bear or Neu; Catalyst: "
    "WORD')."
)


def extract_passages(objects: DataFrame, layout: Layout, limit: int) -> DataFrame:
    """Split the displayed text of each valid, correctly named PDF into numbered passages without dropping any text."""
    valid_pdfs = filter_by_naming_convention(objects, layout, "pdf").filter(
        pdf_validation_error().isNull()
    )
    return _split_into_passages(
        with_columns_evaluated_once(
            valid_pdfs, prose=pdf.extract_tj_text("payload")
        ).select(*FILING_KEY, "prose"),
        limit,
    )


def pdf_validation_error() -> Column:
    """Return an object's first PDF validation error, or null if it is valid."""
    return first_match(
        {
            "too_small": F.col("size_bytes") < pdf.MIN_PDF_BYTES,
            "not_pdf": ~pdf.has_header("payload"),
            "cut_off": ~pdf.has_trailer("payload"),
        }
    )


def extract_filing_text(objects: DataFrame, layout: Layout) -> DataFrame:
    """Return the filing key, modified_at and ``prose`` (null if unreadable) of each complete, correctly named PDF."""
    complete_pdfs = filter_by_naming_convention(objects, layout, "pdf").filter(
        pdf.is_complete("payload")
    )
    return complete_pdfs.select(
        *FILING_KEY, "modified_at", pdf.prose("payload").alias("prose")
    )


def extract_sentiment_labels(objects: DataFrame, layout: Layout) -> DataFrame:
    """Return the filing key and sentiment label (``verdict``) of each stored analysis that has one."""
    return texts.extract_verdicts(
        texts.extract_plain_texts(objects, layout, "analysis"),
        "Sentiment",
        FILING_SENTIMENTS,
    )


def generate_model_answers(
    df: DataFrame, model: BatchModel, limit: int, max_passages: int, size_bytes: int
) -> DataFrame:
    """Replace the ``prose`` of each object_path with the model-generated sections as ``answer``, or an ``error``.

    The model receives the full text, one passage plus the ``metrics`` per request, then merges its answers per filing.
    Rows without text get no answer or error. Other columns are carried on the first passage and are shuffled only when
    a merge is needed.
    """
    prompt_template = f"Using only the key metrics and passage %d of %d of the filing below, {_FORMAT_INSTRUCTIONS}"
    request = F.concat_ws(
        "\n",
        F.format_string(prompt_template, "passage_no", "passage_count"),
        format_metrics_section(),
        F.lit("Filing:"),
        "passage_text",
    )
    passthrough_cols = [
        name for name in df.columns if name not in ("object_path", "prose")
    ]
    requests = _split_into_passages(df, limit, keep_empty=True).select(
        "object_path",
        *(
            F.when(F.expr("coalesce(passage_no, 1) = 1"), F.col(name)).alias(name)
            for name in passthrough_cols
        ),
        F.expr("passage_no - 1 AS place"),
        F.expr("coalesce(passage_count > 1, false) AS is_part"),
        F.when(F.isnotnull("passage_no"), request).alias("request"),
    )
    answers = materialize(run_inference(requests, model))
    partial_answers = answers.filter("is_part")
    complete_answers = answers.filter("NOT is_part")
    merge_prompt = F.lit(
        f"Merge these analyses of consecutive parts of one filing: {_FORMAT_INSTRUCTIONS}"
    )
    merged = merge_answers(
        partial_answers, ["object_path"], merge_prompt, model, max_passages, size_bytes
    )
    merged = (
        partial_answers.filter("place = 0")
        .select("object_path", *passthrough_cols)
        .join(merged, "object_path", "left")
    )
    return union_all([complete_answers, merged]).select(
        "object_path", *passthrough_cols, "answer", "error"
    )


def format_metrics_section() -> Column:
    """Format the key metrics section. It is prepended verbatim to model output, so the model cannot misstate it."""
    return outline.format_sections({_METRICS_TITLE: [F.col("metrics.line")]})


def with_metrics(df: DataFrame, figures: DataFrame, reports: DataFrame) -> DataFrame:
    """Join an array of six ``metrics`` by filing key, each with current_value, yoy_pct, prior_yoy_pct and trend.

    Values come from ``figures``. Changes and trends are only available for filings in ``reports``.
    """
    trends = metrics.compute_trends(reports, figures, df, as_list=True)
    return lookup(df, trends, FILING_KEY).select(*df.columns, "metrics")


def with_metric_lines(df: DataFrame) -> DataFrame:
    """Format ``metrics`` as structs of label, current_value, yoy_pct, trend and line. This makes rows much wider."""

    def format_metric(label: Column, index: Column) -> Column:
        metric = F.get("metrics", index)
        value = metric["current_value"]
        trend = F.coalesce(metric["trend"], F.lit("N/A"))
        trend_text = F.concat_ws(
            " from ",
            trend,
            F.when(trend != "N/A", _format_percent(metric["prior_yoy_pct"])),
        )
        line = F.format_string(
            "%s: %s; %s; %s",
            label,
            _format_dollars(value),
            _format_percent(metric["yoy_pct"]),
            trend_text,
        )
        fields = {
            "label": label,
            "current_value": value,
            "yoy_pct": metric["yoy_pct"],
            "trend": trend,
            "line": line,
        }
        return F.struct(*(field.alias(name) for name, field in fields.items()))

    return df.withColumn(
        "metrics", F.transform(F.lit(list(METRIC_LABELS.values())), format_metric)
    )


def extract_stated_metrics(analyses: DataFrame) -> DataFrame:
    """Return one row per analysis and metric, with the metric's values and the first line that reports it."""
    lines = F.transform(
        F.split("analysis", "\n"), lambda line: F.btrim(line, F.lit(" *"))
    )
    metric_line = F.get(
        F.filter(lines, lambda line: line.startswith(F.concat("label", F.lit(":")))), 0
    )
    return analyses.select("output_path", "analysis", F.inline("metrics")).select(
        "output_path",
        F.col("label").alias("metric"),
        "current_value",
        "yoy_pct",
        "trend",
        metric_line.alias("metric_line"),
    )


def with_analysis(df: DataFrame, classifier: TextClassifier | None = None) -> DataFrame:
    """Add sentiment, outlook and the ``analysis`` text to rows with ``prose`` and ``metrics``.

    Sentiment comes from ``classifier`` if it is trained, otherwise from the net count of positive and negative
    sentences under lexicon scoring. The outlook also accounts for metric growth.
    """
    scored_sentences = F.transform(
        F.array_remove(F.split("prose", r"\n|(?<=[.!?]) +"), ""),
        lambda text: F.struct(
            tone(text).alias("tone"), outline.sanitize_bullet_text(text).alias("text")
        ),
    )
    # The sort is stable, so sentences with the same absolute score keep their original order.
    ranked_sentences = F.array_sort(
        scored_sentences, lambda left, right: F.abs(right["tone"]) - F.abs(left["tone"])
    )
    df = with_columns_evaluated_once(df, sentences=ranked_sentences).withColumns(
        {
            "good": F.expr("filter(sentences, s -> s.tone > 0).text"),
            "bad": F.expr("filter(sentences, s -> s.tone < 0).text"),
        }
    )
    net_tone = F.expr("size(good) - size(bad)")
    growth_score = F.expr(
        "aggregate(metrics, 0D, (n, m) -> n + coalesce(if(m.label = 'Debt', -1, 1) * sign(m.yoy_pct), 0))"
    )
    exceeds_margin = F.abs(net_tone) > _SENTIMENT_MARGIN * F.expr(
        "size(good) + size(bad)"
    )
    sentiment_score = F.when(exceeds_margin, F.sign(net_tone)).otherwise(0)
    if classifier and classifier.model:
        df = classifier.predict(df.withColumn("text", F.concat_ws("", "prose")))
        sentiment_score = F.expr(
            "CASE predicted WHEN 'Pos' THEN 1 WHEN 'Neg' THEN -1 ELSE 0 END"
        )
    df = (
        with_columns_evaluated_once(df, mood=sentiment_score)
        .drop("predicted")
        .withColumns(
            {
                "sentiment": label_by_sign("mood", *FILING_SENTIMENTS),
                "outlook": label_by_sign(
                    F.col("mood") + F.sign(growth_score), *OUTLOOKS
                ),
            }
        )
    )
    sections = {
        _METRICS_TITLE: [F.col("metrics.line")],
        "Strengths & Risks": [
            _format_points("good", "Strength"),
            _format_points("bad", "Risk"),
        ],
        "Performance Snapshot": _build_snapshot_bullets(),
        "Investment Signals": _build_signal_bullets(),
        "Guidance & Catalysts": _build_guidance_bullets(),
    }
    return df.withColumn("analysis", outline.format_sections(sections)).drop(
        "sentences", "good", "bad", "mood"
    )


def build_analyses(
    objects: DataFrame, statement_files: DataFrame, layout: Layout
) -> DataFrame:
    """Build an analysis for each complete filing PDF (null if unreadable), using metrics from its statement files.

    The sentiment classifier is trained on the stored analyses. The text is shuffled once, into partitions sized by bytes.
    """
    report_end_date = F.max(parse_date(statements.cell("period_end_date"))).alias(
        "report_end_date"
    )
    figures = materialize(statements.extract_figures(statement_files, report_end_date))
    # Periods a year apart have the same form type, so a placeholder is enough.
    reports = figures.select(
        *FILING_KEY, "report_end_date", F.lit("report").alias("form_type")
    )
    pdf_files = filter_by_naming_convention(objects, layout, "pdf")
    filing_context = with_metric_lines(
        with_metrics(pdf_files.select(*FILING_KEY), figures, reports)
    )
    filing_context = filing_context.join(
        extract_sentiment_labels(objects, layout), FILING_KEY, "left"
    )
    filing_texts = repartition_for_compute(
        extract_filing_text(objects, layout),
        *FILING_KEY,
        size=total(pdf_files, "size_bytes"),
    )
    df = materialize(filing_texts.join(filing_context, FILING_KEY))
    classifier = TextClassifier.train(
        df.selectExpr("prose AS text", "verdict AS label").dropna(),
        FILING_SENTIMENTS[-1],
    )
    output_cols = (
        F.when(F.isnotnull("prose"), F.col(name)).alias(name)
        for name in ("sentiment", "outlook", "analysis")
    )
    return with_analysis(df, classifier).select(*FILING_KEY, *output_cols)


def _split_into_passages(
    df: DataFrame, limit: int, keep_empty: bool = False
) -> DataFrame:
    """Explode ``prose`` into one row per passage, with passage_no (1-based), passage_count and passage_text."""
    passthrough_cols = [name for name in df.columns if name != "prose"]
    chunked = with_columns_evaluated_once(
        df, pieces=pdf.chunk_text("prose", limit)
    ).withColumn("passage_count", F.size("pieces"))
    explode = F.posexplode_outer if keep_empty else F.posexplode
    exploded = chunked.select(
        *passthrough_cols,
        "passage_count",
        explode("pieces").alias("place", "passage_text"),
    )
    return exploded.select(
        *passthrough_cols,
        F.expr("place + 1 AS passage_no"),
        "passage_count",
        "passage_text",
    )


def _format_points(sentences_col: str, label: str) -> Column:
    top_sentences = F.slice(F.array_distinct(sentences_col), 1, MAX_POINTS)
    return F.transform(
        top_sentences,
        lambda text: F.format_string(f"%s {label}: %s", topic(text), text),
    )


def _build_snapshot_bullets() -> list[Column]:
    comparable_count = F.expr("size(array_compact(metrics.yoy_pct))")
    increased_count = F.expr("size(filter(metrics, m -> m.yoy_pct > 0))")
    yoy_summary = F.format_string(
        "%d of %d comparable metrics rose on the year.",
        increased_count,
        comparable_count,
    )
    summary = F.format_string(
        "The filing has %d favourable and %d adverse sentences out of %d. %s On balance it reads as %s.",
        *map(F.size, ("good", "bad", "sentences")),
        F.when(comparable_count > 0, yoy_summary).otherwise(
            "There are no year-ago figures to compare with."
        ),
        label_by_sign("mood", "positive", "negative", "mixed"),
    )
    tone_label = label_by_sign("mood", "Confident", "Cautious", "Balanced")
    return [
        summary,
        F.format_string("Sentiment: %s; Tone: %s", "sentiment", tone_label),
    ]


def _build_signal_bullets() -> list[Column]:
    """Build bullets for the largest year-over-year metric changes and the net tone of the text."""

    def build_signal(metric: Column) -> Column:
        signal_type = F.when(
            (metric["yoy_pct"] > 0) != (metric["label"] == "Debt"), "Tailwind"
        ).otherwise("Concern")
        text = F.format_string(
            "%s: %s %s",
            signal_type,
            metric["label"],
            _format_percent(metric["yoy_pct"]),
        )
        return F.struct(-F.abs(metric["yoy_pct"]), text.alias("text"))

    ranked_signals = F.sort_array(
        F.transform(F.expr("filter(metrics, m -> m.yoy_pct != 0)"), build_signal)
    )
    net_tone_bullet = F.format_string(
        "Net Tone: %+d sentences", F.expr("size(good) - size(bad)")
    )
    return [F.slice(ranked_signals, 1, MAX_POINTS - 1)["text"], net_tone_bullet]


def _build_guidance_bullets() -> list[Column]:
    guidance = F.get(
        F.filter("sentences.text", lambda text: mentions_topic(text, "Guidance")), 0
    )
    catalyst = topic(F.expr("get(if(outlook = 'Bear', bad, good), 0)"))
    outlook_bullet = F.concat_ws(
        "; ", outline.field("Outlook", "outlook"), outline.field("Catalyst", catalyst)
    )
    return [outline.field("Guidance", guidance), outlook_bullet]


def _format_dollars(amount: Column) -> Column:
    magnitude = F.abs(amount)
    scaled = [
        F.when(
            magnitude >= factor, F.format_string(f"%.3f{suffix}", magnitude / factor)
        )
        for suffix, factor in AMOUNT_UNITS.items()
    ]
    formatted = F.concat(
        F.when(amount < 0, "-$").otherwise("$"),
        F.coalesce(*scaled, F.format_string("%.2f", magnitude)),
    )
    return F.when(amount.isNull(), "Not stated").otherwise(formatted)


def _format_percent(change: Column) -> Column:
    return F.when(change.isNull(), "N/A").otherwise(F.format_string("%+.1f%%", change))
