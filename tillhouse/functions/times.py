"""Timestamp and calendar helpers. All timestamps are naive UTC, so nothing here depends on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    hour,
    last_day,
    lit,
    make_dt_interval,
    make_timestamp_ntz,
    month,
    replace,
    rpad,
    substring,
    trunc,
    unix_date,
    when,
    year,
)

from tillhouse.functions.columns import ColumnOrName, as_column

TIMESTAMP_TYPE = "timestamp_ntz"


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Create a UTC timestamp literal. ``F.lit`` would interpret a naive datetime in the system time zone."""
    if timestamp and timestamp.tzinfo:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(timestamp.isoformat() if timestamp else None).cast(TIMESTAMP_TYPE)


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss``, with six-digit fractional seconds if they are non-zero."""
    text = replace(as_column(timestamp).cast("string"), lit(" "), lit("T"))
    return when(
        text.contains("."), rpad(text, len("2000-01-01T00:00:00.000000"), "0")
    ).otherwise(text)


def epoch_day(day: ColumnOrName) -> Column:
    """Convert a date or timestamp to the number of days since 1970-01-01."""
    return unix_date(as_column(day).cast("date"))


def month_of(day: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(as_column(day).cast("date"), "month")


def format_month(day: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(as_column(day).cast("string"), 1, 7)


def epoch_month(day: ColumnOrName) -> Column:
    """Convert a date to the number of months since January 1970, so that months can be subtracted and enumerated."""
    return (year(day) - 1970) * 12 + month(day) - 1


def month_end(month_index: ColumnOrName) -> Column:
    """Return the last day of the month for an ``epoch_month`` value."""
    return last_day(add_months(date_from_unix_date(lit(0)), month_index))


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return make_timestamp_ntz(
        year(timestamp),
        month(timestamp),
        F.day(timestamp),
        hour(timestamp),
        lit(0),
        lit(0),
    )


def hours_interval(hours: int) -> Column:
    return make_dt_interval(hours=lit(hours))
