"""Date and timestamp helpers. Dates are in UTC regardless of the session time zone."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from filinglake.functions.text import column

SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = (
    _DATE_PATTERN + r"(?:T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)
_MIDNIGHT_UTC = "0000-00-00T00:00:00Z"


def parse_date(text: Column | str) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date, returning null if it is missing or invalid."""
    text = column(text)
    return F.when(text.rlike(_DATE_PATTERN), text.substr(1, 10).try_cast("date"))


def parse_time(text: Column | str) -> Column:
    """Parse an ISO date or datetime as a timestamp, returning null if invalid. Assumes UTC if there is no offset."""
    text = column(text)
    default_suffix = F.substr(F.lit(_MIDNIGHT_UTC), F.length(text) + 1)
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN),
        F.concat(text, default_suffix).try_cast("timestamp"),
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def day_start(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def from_micros(micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=micros)


def is_fetched_by(cutoff: datetime | None) -> Column:
    """Check whether fetched_at is at or before the cutoff. Returns true, never null, if either is missing."""
    return (
        F.coalesce(F.col("fetched_at") <= cutoff, F.lit(True))
        if cutoff
        else F.lit(True)
    )


def in_months(timestamp_col: str, month_starts: Iterable[date]) -> Column:
    """Check whether a timestamp falls in any of the given UTC months, using ranges to allow predicate pushdown."""
    starts = set(month_starts)
    ends = {
        (
            (start + timedelta(31)).replace(day=1)
            if start < date.max.replace(day=1)
            else date.max
        )
        for start in starts
    }
    predicate = F.lit(False)
    for start, end in zip(sorted(starts - ends), sorted(ends - starts)):
        predicate |= (F.col(timestamp_col) >= day_start(F.lit(start))) & (
            F.col(timestamp_col) < day_start(F.lit(end))
        )
    return predicate


def day_bucket(day: Column | str, bucket_days: int) -> Column:
    """Return a date's bucket index, using fixed-width buckets of ``bucket_days`` days."""
    return F.floor(F.unix_date(day) / bucket_days)
