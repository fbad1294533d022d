"""Date parsing and lookback window helpers, all independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldlake.functions.expressions import ColumnOrName, as_column

# Jobs called without a date use this fixed default so that their results are reproducible.
# The CLI passes the current date instead.
DEFAULT_TODAY = date(2025, 6, 15)
DEFAULT_LOOKBACK_MONTHS = 18


def lookback_start(today: date, months: int | None) -> date:
    """Return the first day of the month ``months`` months ago, or ``date.min`` for ``None``."""
    if months is None:
        return date.min
    year, month = divmod(today.year * 12 + today.month - 1 - months, 12)
    return date(year, month + 1, 1)


def date_literal(day: date) -> Column:
    """Build a date literal. Unlike ``lit``, this also supports years before 1000."""
    return F.lit(day.isoformat()).cast("date")


def month_on_or_after(year: Column, month: Column, start: date) -> Column:
    """Match the month of ``start`` and later, in a form that supports predicate pushdown."""
    return (year > start.year) | ((year == start.year) & (month >= start.month))


def strict_date(text: ColumnOrName) -> Column:
    """Parse a valid date in exactly ``YYYY-MM-DD`` format; return null for anything else."""
    text = as_column(text)
    return F.when(text.rlike(r"^(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 date or timestamp, assuming UTC if it has no offset; null if invalid."""
    with_time = F.regexp_replace(text, r"^\d{4}-\d\d-\d\d\z", "$0T00:00")
    with_seconds = F.regexp_replace(with_time, r"[T ]\d\d:\d\d(?!:)", "$0:00")
    return F.regexp_replace(with_seconds, r"[T ][\d:.]++\z", "$0Z").try_cast(
        "timestamp"
    )
