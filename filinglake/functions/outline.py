"""Format analyses and assessments as bulleted outlines."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from filinglake.functions.text import column

_BULLET = "\n  * "


def format_sections(sections: Mapping[str, Sequence[Column]]) -> Column:
    """Format titled sections from strings or string arrays. Nulls are skipped and empty sections show ``None``."""
    return F.concat_ws(
        "\n",
        *(
            F.concat(
                F.lit(f"* **{title}**:{_BULLET}"),
                _fill_empty_text(F.concat_ws(_BULLET, *items)),
            )
            for title, items in sections.items()
        ),
    )


def field(label: str, value: Column | str) -> Column:
    """Format a field as ``LABEL: VALUE``, or ``LABEL: None`` if the value is empty."""
    return F.concat(
        F.lit(f"{label}: "), _fill_empty_text(F.concat_ws("", column(value)))
    )


def sanitize_bullet_text(text: Column) -> Column:
    """Sanitize external text for a bullet by replacing the field delimiters (semicolons and line breaks)."""
    return F.trim(F.translate(text, ";\r\n", ",  "))


def _fill_empty_text(text: Column) -> Column:
    return F.regexp_replace(text, r"\A\z", "None")
