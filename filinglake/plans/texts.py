"""Parse stored analyses and news assessments into structured columns.

Model output may use Markdown bold, vary in case or be incomplete, so parsing ignores asterisks and case and returns
null for anything it cannot parse.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglake.functions.numbers import finite_or_null, number
from filinglake.functions.paths import Layout
from filinglake.functions.text import canonicalize_case, decode_utf8
from filinglake.functions.times import parse_date
from filinglake.operators.rows import with_columns_evaluated_once, first_match
from filinglake.plans.artifacts import filter_by_naming_convention
from filinglake.plans.metrics import METRIC_LABELS
from filinglake.schemas import FILING_KEY

# Allowed tag values, each ordered as positive, negative, neutral or mixed.
FILING_SENTIMENTS = ("Pos", "Neg", "Mix")
OUTLOOKS = ("Bull", "Bear", "Neu")
IMPACTS = ("Upward", "Downward", "Neutral")
NEWS_SENTIMENTS = ("Positive", "Negative", "Neutral")

# Multiplier for each amount suffix.
AMOUNT_UNITS = {"B": 1e9, "M": 1e6, "K": 1e3}


def extract_plain_texts(objects: DataFrame, layout: Layout, kind: str) -> DataFrame:
    """Return the filing key and ``text`` of each ``kind`` file, with asterisks removed and CRLF converted to LF."""
    text = F.replace(
        F.replace(decode_utf8("payload"), F.lit("*")), F.lit("\r\n"), F.lit("\n")
    )
    return with_columns_evaluated_once(
        filter_by_naming_convention(objects, layout, kind), text=text
    ).select(*FILING_KEY, "text")


def extract_signals(analyses: DataFrame) -> DataFrame:
    """Extract the last sentiment, tone, outlook and catalyst stated in each analysis."""
    text = F.col("text")
    return analyses.select(
        *FILING_KEY,
        _extract_last_tag(text, "Sentiment", FILING_SENTIMENTS).alias("sentiment"),
        F.lower(
            _last_element(F.array_remove(_extract_field_values(text, "Tone"), ""))
        ).alias("tone"),
        _extract_last_tag(text, "Outlook", OUTLOOKS).alias("outlook"),
        F.lower(
            _last_element(F.array_remove(_extract_field_values(text, "Catalyst"), ""))
        ).alias("catalyst"),
    )


def extract_verdicts(analyses: DataFrame, label: str, tags: Sequence[str]) -> DataFrame:
    """Return the filing key and last ``verdict`` for ``label``, ignoring spaces and dropping analyses without one."""
    verdict = _extract_last_tag(F.replace("text", F.lit(" ")), label, tags)
    return (
        with_columns_evaluated_once(analyses, verdict=verdict)
        .select(*FILING_KEY, "verdict")
        .dropna()
    )


def metrics(analyses: DataFrame) -> DataFrame:
    """Parse the first ``NAME: CURRENT; CHANGE; TREND`` line per metric in each analysis."""
    metric_lines = [
        F.struct(
            F.lit(label).alias("metric"),
            F.regexp_extract(
                "text", rf"(?imd)^ *{label} *:([^;\n]*;[^;\n]*;[^;\n]*)$", 1
            ).alias("line"),
        )
        for label in METRIC_LABELS.values()
    ]
    current, change, trend = (
        F.trim(F.split_part("line", F.lit(";"), F.lit(i))) for i in (1, 2, 3)
    )
    return (
        analyses.select(*FILING_KEY, F.inline(F.array(*metric_lines)))
        .filter("line != ''")
        .select(
            *FILING_KEY,
            "metric",
            _parse_amount(current).alias("current_value"),
            number(F.regexp_extract(change, r"^(.*)%\z", 1)).alias("yoy_pct"),
            F.coalesce(
                canonicalize_case(trend.substr(1, 5), ("Accel", "Decel")), F.lit("N/A")
            ).alias("trend"),
            number(F.regexp_extract(trend, r"(?i) from ([-+.e0-9 ]*)%\z", 1)).alias(
                "prior_yoy_pct"
            ),
        )
    )


def extract_events(assessments: DataFrame) -> DataFrame:
    """Explode each news assessment into one row per event line, with the assessment's overall sentiment."""
    event_pattern = (
        rf"(?is)^ *([^:]*):(.*); Directional Impact: ({'|'.join(IMPACTS)}) *\z"
    )
    sentiments = F.regexp_extract_all(
        "text", F.lit(rf"(?imd)^ *Sentiment: ({'|'.join(NEWS_SENTIMENTS)}) *$")
    )
    event_lines = F.filter(
        F.split("text", "\n"), lambda line: line.rlike(event_pattern)
    )
    return (
        with_columns_evaluated_once(
            assessments,
            sentiment=canonicalize_case(_last_element(sentiments), NEWS_SENTIMENTS),
        )
        .select(
            *FILING_KEY,
            "sentiment",
            F.posexplode(event_lines).alias("position", "line"),
        )
        .select(
            *FILING_KEY,
            F.expr("position + 1 AS event_no"),
            parse_date(F.regexp_extract("line", event_pattern, 1)).alias("event_date"),
            F.trim(F.regexp_extract("line", event_pattern, 2)).alias("event_text"),
            canonicalize_case(
                F.regexp_extract("line", event_pattern, 3), IMPACTS
            ).alias("impact"),
            "sentiment",
        )
    )


def find_failed_assessments(
    objects: DataFrame, filings: DataFrame, layout: Layout
) -> DataFrame:
    """Find stored assessments that are empty or contain only an error, and flag whether each can be retried."""
    text = F.btrim(decode_utf8("payload"), F.lit(" \t\r\n"))
    reasons = {
        "empty": text == "",
        "empty_response": text == "Received empty response",
        "error": text.startswith("Error:"),
    }
    failed = with_columns_evaluated_once(
        filter_by_naming_convention(objects, layout, "headline"),
        reason=first_match(reasons),
    ).dropna(subset="reason")
    return failed.join(filings, FILING_KEY, "left").selectExpr(
        "object_path",
        *FILING_KEY,
        "reason",
        "filed_date",
        "filed_date IS NOT NULL AS can_retry",
    )


def _extract_field_values(text: Column, label: str) -> Column:
    """Extract all ``LABEL: VALUE`` values, delimited by semicolons or line ends, and strip any trailing period."""
    values = F.regexp_extract_all(text, F.lit(rf"(?i)(?<![^;\n]) *{label} *:([^;\n]*)"))
    return F.transform(
        values, lambda value: F.regexp_replace(F.trim(value), r"\.\z", "")
    )


def _extract_last_tag(text: Column, label: str, tags: Sequence[str]) -> Column:
    return _last_element(
        F.array_compact(
            F.transform(
                _extract_field_values(text, label),
                lambda value: canonicalize_case(value, tags),
            )
        )
    )


def _last_element(items: Column) -> Column:
    return F.try_element_at(items, F.lit(-1))


def _parse_amount(raw_amount: Column) -> Column:
    """Parse a formatted amount such as ``-$1,250.5K`` into a number."""
    cleaned = F.trim(F.upper(F.translate(raw_amount, "$,", "")))
    multiplier = F.coalesce(
        *(
            F.when(cleaned.endswith(suffix), factor)
            for suffix, factor in AMOUNT_UNITS.items()
        ),
        F.lit(1.0),
    )
    return finite_or_null(
        number(F.regexp_replace(cleaned, rf"[{''.join(AMOUNT_UNITS)}]\z", ""))
        * multiplier
    )
