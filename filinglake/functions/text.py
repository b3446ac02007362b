"""Parse and normalize identifiers and free text."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reserved words that are not valid column names in the warehouse.
RESERVED_NAMES = ("select", "from", "where")


def column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def parse_list_setting(setting: str | Iterable[str] | None) -> list[str]:
    """Parse a list setting from an iterable or a comma-separated string."""
    entries = setting.split(",") if isinstance(setting, str) else setting or ()
    return [entry.strip() for entry in entries if entry.strip()]


def matches_allowlist(
    value: Column | str, allowlist: str | Iterable[str] | None
) -> Column:
    """Check whether a value is in the allowlist. An empty allowlist matches everything."""
    entries = parse_list_setting(allowlist)
    return column(value).isin(entries) if entries else F.lit(True)


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    text = column(text)
    return F.when(text != "", text)


def normalize_accession(text: Column | str) -> Column:
    """Remove hyphens from an accession number, returning null if the result is empty."""
    return null_if_empty(F.replace(text, F.lit("-")))


def normalize_ticker(text: Column | str) -> Column:
    """Trim and uppercase a ticker for matching, returning null if it is blank."""
    return F.upper(null_if_empty(F.trim(text)))


def normalize_cik(text: Column | str) -> Column:
    """Strip leading zeros from a filer id (CIK), returning null unless it is all digits."""
    return null_if_empty(F.regexp_extract(text, r"^0*([0-9]+)\z", 1))


def sic_code(text: Column | str) -> Column:
    """Extract the leading SIC industry code, zero-padding three-digit codes to four digits."""
    return F.lpad(null_if_empty(F.regexp_extract(text, "^ *([0-9]{3,4})", 1)), 4, "0")


def is_ascii(*texts: Column | str) -> Column:
    """Check whether all the strings contain only ASCII characters."""
    concatenated = F.concat_ws("", *texts)
    return F.octet_length(concatenated) == F.length(concatenated)


def strip_non_ascii(text: Column | str) -> Column:
    """Remove non-ASCII characters."""
    return F.regexp_replace(text, r"[^\x00-\x7F]", "")


def snake_case(text: Column | str) -> Column:
    """Convert a string to a safe snake_case column name, returning null if no valid characters remain."""
    underscored = F.regexp_replace(text, r"(?U)\s*[:/\\(),%.]+\s*|\s+", "_")
    name = F.btrim(F.lower(F.regexp_replace(underscored, r"\W+", "")), F.lit("_"))
    invalid_name_pattern = rf"^(?=[0-9]|(?:{'|'.join(RESERVED_NAMES)})\z)"
    return null_if_empty(F.regexp_replace(name, invalid_name_pattern, "col_"))


def decode_utf8(payload: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing malformed sequences."""
    return F.make_valid_utf8(column(payload).cast("string"))


def truncate_text(text: Column | str, width: int) -> Column:
    """Truncate text to ``width`` characters for display, appending an ellipsis if truncated."""
    return F.when(
        F.length(text) > width, F.concat(F.substring(text, 1, width), F.lit("..."))
    ).otherwise(column(text))


def canonicalize_case(text: Column | str, canonical_values: Sequence[str]) -> Column:
    """Return the canonical value that matches the text case-insensitively, or null if none does."""
    lookup = F.create_map(
        *(F.lit(item) for value in canonical_values for item in (value.lower(), value))
    )
    return F.try_element_at(lookup, F.lower(text))
