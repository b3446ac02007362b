"""Lexicon-based sentiment scoring and topic detection, for generating business text without a language model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE_PATTERN = (
    "approv(?:al|es|ed)|backing|beats?|brisk|clear(?:s|ed)|doubl(?:es|ed)|expand(?:s|ed)?|gains?|grow(?:s|th)?|"
    "improv(?:es|ed)|lift(?:s|ed)|profitable|rais(?:es|ed)|rebounds?|robust|strong(?:er)?|surg(?:es|ed)|"
    "upgrade[sd]?|wins?|won|climb(?:s|ed)|exceed(?:s|ed)|grew|increase[sd]|jump(?:s|ed)|rises|rose|up(?= [0-9])"
)
NEGATIVE_PATTERN = (
    "cuts?|declin(?:es?|ed)|defaults?|delay(?:s|ed)?|downgrade[sd]?|impairments?|inquiry|investigation|lawsuits?|"
    "layoffs?|loss(?:es)?|miss(?:es|ed)|probe|recalls?|shortfall|suspend(?:s|ed)|warn(?:s|ed|ing)|weak(?:er)?|"
    "(?:writes?|wrote) down|decrease[sd]|down(?= [0-9])|drop(?:s|ped)|falls|fell|shr[ai]nks?|slump(?:s|ed)?"
)
NEGATION_PATTERN = r"(?:no|not|never|without) (?:\w+ )?"

# In priority order: a catalyst or challenge is labelled with the first topic whose keywords match.
TOPIC_PATTERNS = {
    "Guidance": "targets?|guidance|forecasts?|outlook|expects?",
    "Regulation": "inquiry|investigation|probe|lawsuits?|approv(?:al|es|ed)|hurdle|regulators?|permits?",
    "Earnings": "gains?|loss(?:es)?|profits?|earnings|margins?|impairments?|(?:writes?|wrote) down",
    "Financing": "backing|funding|loans?|debt|dividends?",
    "Demand": "demand|orders|sales|traffic|volumes|contracts",
    "Product": "launch(?:es|ed)?|products?|trials?|recalls?",
    "Macro": "inflation|rates|tariffs?|currency|recession",
}
DEFAULT_TOPIC = "Operations"


def tone(text: Column | str) -> Column:
    """Score sentiment as positive minus negative phrase counts. Negation, as in "no further losses", flips polarity."""
    phrases = F.regexp_extract_all(
        F.lower(text),
        F.lit(
            rf"(?<![a-z])(?:{NEGATION_PATTERN})?(?:{POSITIVE_PATTERN}|{NEGATIVE_PATTERN})\b"
        ),
        0,
    )

    def add_phrase_score(total: Column, phrase: Column) -> Column:
        is_positive = phrase.rlike(rf"\b(?:{POSITIVE_PATTERN}|up)\z") != phrase.rlike(
            f"^{NEGATION_PATTERN}"
        )
        return total + F.when(is_positive, 1).otherwise(-1)

    return F.aggregate(phrases, F.lit(0), add_phrase_score)


def label_by_sign(
    score: Column | str, positive: str, negative: str, neutral: str
) -> Column:
    """Map the sign of a score to one of three labels, evaluating the score only once."""
    return F.get(F.lit([negative, neutral, positive]), F.sign(score).cast("int") + 1)


def mentions_topic(text: Column, topic_name: str) -> Column:
    """Check whether the text contains any of the topic's keywords."""
    return text.rlike(rf"(?i)\b(?:{TOPIC_PATTERNS[topic_name]})\b")


def topic(text: Column) -> Column:
    """Classify a sentence by topic, returning null for null input."""
    topic_matches = [
        F.when(mentions_topic(text, name), name) for name in TOPIC_PATTERNS
    ]
    return F.coalesce(*topic_matches, F.when(text.isNotNull(), DEFAULT_TOPIC))
