"""Build and parse bucket object paths: FOLDER + TICKER + ``_`` + ACCESSION + SUFFIX."""

import re
from dataclasses import dataclass, fields
from itertools import permutations

from pyspark.sql import Column
from pyspark.sql import functions as F

from filinglake.functions.text import null_if_empty

# Suffixes for a filing's six file kinds, in the order the daily run creates them.
SUFFIXES = {
    "pdf": ".pdf",
    "income_statement": ".csv",
    "balance_sheet": ".csv",
    "cash_flow": ".csv",
    "headline": ".txt",
    "analysis": ".txt",
}
FILE_KINDS = tuple(SUFFIXES)
_SUFFIX_LENGTH = 4


@dataclass(frozen=True)
class Layout:
    """Bucket layout: the folder for each file kind and the URI prefix. Trailing slashes are optional."""

    pdf: str = "sec-pdf/"
    income_statement: str = "income-statement/"
    balance_sheet: str = "balance-sheet/"
    cash_flow: str = "cash-flow/"
    headline: str = "headline-analysis/"
    analysis: str = "sec-analysis/"
    uri_prefix: str = "store://filings/"

    def __post_init__(self):
        for field in fields(self):
            object.__setattr__(
                self, field.name, getattr(self, field.name).rstrip("/") + "/"
            )
        for kind in FILE_KINDS:
            if {"", ".", ".."} & set(self.folder(kind)[:-1].split("/")):
                raise ValueError(
                    f"the {kind} folder must be a path inside the bucket, not {self.folder(kind)!r}"
                )
        for kind, other in permutations(FILE_KINDS, 2):
            if self.folder(kind).startswith(self.folder(other)):
                raise ValueError(f"the {kind} and {other} folders overlap")

    def folder(self, kind: str) -> str:
        return getattr(self, kind)

    def path(self, kind: str) -> Column:
        """Build the path for a file kind from the row's ticker and accession number; null if either is null."""
        return F.concat(F.lit(self.folder(kind)), filing_stem(), F.lit(SUFFIXES[kind]))

    def uri(self, kind: str) -> Column:
        return F.concat(F.lit(self.uri_prefix), self.path(kind))

    def is_well_named(self, kind: str) -> Column:
        """Check whether object_path exactly matches the naming convention used by ``path``."""
        pattern = rf"^{re.escape(self.folder(kind))}[^/]+_[^/_-]+{re.escape(SUFFIXES[kind])}\z"
        return F.col("object_path").rlike(pattern)


def filing_stem() -> Column:
    """Build the row's TICKER_ACCESSION file stem."""
    return F.concat("ticker", F.lit("_"), "accession_number")


def has_suffix(kind: str) -> Column:
    """Check whether object_path ends with the file kind's suffix, ignoring case."""
    return F.lower("object_path").endswith(SUFFIXES[kind])


def file_name(path: Column | str) -> Column:
    """Return the path component after the last slash."""
    return F.substring_index(path, "/", -1)


def stem(path: Column | str) -> Column:
    """Return the file name without its last extension."""
    return F.regexp_replace(file_name(path), r"\.[^.]*\z", "")


def file_extension(path: Column | str) -> Column:
    """Return the lowercase file extension, or null if the file name has no dot."""
    return F.when(
        file_name(path).contains("."), F.lower(F.substring_index(path, ".", -1))
    )


def before_first_underscore(text: Column | str) -> Column:
    """Return the substring before the first underscore, or null if it is empty or there is no underscore."""
    return null_if_empty(F.regexp_extract(text, "^([^_]*)_", 1))


def after_first_underscore(text: Column | str) -> Column:
    """Return the substring after the first underscore, or null if it is empty or there is no underscore."""
    return null_if_empty(F.regexp_extract(text, "(?s)_(.*)", 1))


def after_last_underscore(text: Column | str) -> Column:
    """Return the substring after the last underscore, or null if it is empty or there is no underscore."""
    return null_if_empty(F.regexp_extract(text, r"_([^_]*)\z", 1))


def parse_filing_key(path: Column | str) -> dict[str, Column]:
    """Parse the ticker and accession number from a valid filing path. Tickers may contain underscores and dots."""
    name = file_name(path)
    accession_with_suffix = F.substring_index(path, "_", -1)
    return {
        "ticker": F.left(name, F.length(name) - F.length(accession_with_suffix) - 1),
        "accession_number": F.left(
            accession_with_suffix, F.length(accession_with_suffix) - _SUFFIX_LENGTH
        ),
    }
