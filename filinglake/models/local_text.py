"""A lightweight rule-based model for running the text jobs when no language model is available.

It responds to each request in the expected format by extracting the passages with the strongest lexicon sentiment.
"""

import re

from filinglake.functions.tone import (
    NEGATIVE_PATTERN,
    POSITIVE_PATTERN,
    NEGATION_PATTERN,
)
from filinglake.operators.inference import BatchModel

_PHRASE = re.compile(
    rf"\b({NEGATION_PATTERN})?(?:({POSITIVE_PATTERN})|{NEGATIVE_PATTERN})\b"
)
_ARTICLE = re.compile(r"^Article of (\S+): (.*)\n(.*)", re.MULTILINE)
_EVENT = re.compile(r"^  \* (\S+): (.*); Directional Impact: (\w+)$", re.MULTILINE)
_BALANCE = re.compile(r"^  \* (\d+) passages point up and (\d+) down", re.MULTILINE)
_POINT = re.compile(r"^  \* (?:Strength|Risk): (.*)", re.MULTILINE)
_IMPACTS = ("Neutral", "Upward", "Downward")


def answer(request: str) -> str:
    """Generate the response to a news assessment or filing analysis request, or to a merge request for either."""
    if request.startswith("News for "):
        return _generate_news_assessment(request)
    is_merge = request.startswith("Merge ")
    return _generate_filing_analysis(
        "\n".join(_POINT.findall(request))
        if is_merge
        else request.partition("\nFiling:\n")[2]
    )


MODEL = BatchModel(
    lambda: lambda requests: [answer(request) for request in requests], batch_size=64
)


def _generate_news_assessment(request: str) -> str:
    articles = _ARTICLE.findall(request)
    article_events = [
        (
            day,
            title,
            _IMPACTS[_sign(2 * _score_sentiment(title) + _score_sentiment(text))],
        )
        for day, title, text in articles
    ]
    counts = [
        (impact == "Upward", impact == "Downward") for *_, impact in article_events
    ] + _BALANCE.findall(request)
    n_up, n_down = (sum(int(count[i]) for count in counts) for i in (0, 1))
    titled_events = {
        event for event in (*article_events, *_EVENT.findall(request)) if event[1]
    }
    events = sorted(
        titled_events, key=lambda event: (event[2] != "Neutral", event), reverse=True
    )
    return _format_sections(
        {
            "Key News Events": [
                f"{day}: {title}; Directional Impact: {impact}"
                for day, title, impact in events
            ],
            "Sentiment Analysis": [
                f"Sentiment: {('Neutral', 'Positive', 'Negative')[_sign(n_up - n_down)]}"
            ],
            "90-Day Outlook": [f"{n_up} passages point up and {n_down} down."],
            "Growth Catalysts": [
                title for _, title, impact in events if impact == "Upward"
            ],
            "Potential Challenges": [
                title for _, title, impact in events if impact == "Downward"
            ],
        }
    )


def _generate_filing_analysis(text: str) -> str:
    scores = {
        sentence.replace(";", ","): _score_sentiment(sentence)
        for sentence in re.split(r"\n|(?<=[.!?]) +", text)
    }
    ranked_sentences = sorted(scores, key=lambda sentence: -abs(scores[sentence]))
    positive, negative = (
        [
            sentence
            for sentence in ranked_sentences
            if _sign(scores[sentence]) == polarity
        ]
        for polarity in (1, -1)
    )
    sentiment = _sign(len(positive) - len(negative))
    return _format_sections(
        {
            "Strengths & Risks": [f"Strength: {sentence}" for sentence in positive[:2]]
            + [f"Risk: {sentence}" for sentence in negative],
            "Performance Snapshot": [f"Sentiment: {('Mix', 'Pos', 'Neg')[sentiment]}"],
            "Investment Signals": [
                f"{len(positive)} sentences are favourable and {len(negative)} adverse."
            ],
            "Guidance & Catalysts": [f"Outlook: {('Neu', 'Bull', 'Bear')[sentiment]}"],
        }
    )


def _score_sentiment(text: str) -> int:
    return sum(
        1 if bool(positive) != bool(negated) else -1
        for negated, positive in _PHRASE.findall(text.lower())
    )


def _sign(score: int) -> int:
    return (score > 0) - (score < 0)


def _format_sections(sections: dict[str, list[str]]) -> str:
    """Format each section as a title and up to three bullets, as the requests specify."""
    return "\n".join(
        f"* **{title}**:\n  * " + "\n  * ".join(bullets[:3] or ["None"])
        for title, bullets in sections.items()
    )
