"""Parse small CSV files stored in a column, each with its own header.

Spark's CSV source applies one header to all files, which mislabels columns when the headers differ.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on wide records.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,\r\n]*+'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_FIRST_RECORDS_PATTERN = rf"^\x{{FEFF}}?+[\r\n]*+({_RECORD_PATTERN})[\r\n]++(?!\z)({_RECORD_PATTERN})(?:[\r\n]|\z)"


def extract_header_and_first_record(text: Column) -> tuple[Column, Column]:
    """Return the header and first data record, skipping blank lines. The record is empty unless both are complete."""
    # Fast path: nearly all files are plain lines, which are much faster to split without the regex.
    is_plain = ~(
        text.contains('"') | text.contains("\r") | text.contains("\n\n")
    ) & F.ascii(text).between(32, 126)
    header, first_record = (
        F.when(
            is_plain, F.split_part(text, F.lit("\n"), F.lit(record_number))
        ).otherwise(F.regexp_extract(text, _FIRST_RECORDS_PATTERN, record_number))
        for record_number in (1, 2)
    )
    return header, first_record


def cells(record: Column) -> Column:
    """Split a CSV record into unquoted fields."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(
        record.contains('"'), F.transform(raw_fields, _unquote_field)
    ).otherwise(F.split(record, ","))


def quote_field(cell: Column) -> Column:
    """Escape a field for CSV output, quoting it only when necessary."""
    quoted = F.concat(F.lit('"'), F.regexp_replace(cell, '"', '""'), F.lit('"'))
    return F.when(cell.rlike(r'[",\r\n]'), quoted).otherwise(cell)


def _unquote_field(cell: Column) -> Column:
    unquoted = F.regexp_replace(cell, r'^"((?:[^"]++|"")*+)"', "$1")
    return F.when(
        cell.startswith('"'), F.regexp_replace(unquoted, '""', '"')
    ).otherwise(cell)
