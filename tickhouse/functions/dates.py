"""Date and timestamp helpers that are independent of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickhouse.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400


def utc_midnight(day: dt.date) -> dt.datetime:
    """Return midnight UTC at the start of ``day``."""
    return dt.datetime.combine(day, dt.time(), dt.timezone.utc)


def duration_micros(duration: dt.timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // dt.timedelta(microseconds=1)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))


def truncate_date(date: ColumnOrName, unit: str) -> Column:
    """Truncate a date to the start of its ``day``, ``week``, ``month``, ``quarter`` or ``year``."""
    if unit == "day":
        return as_column(date)
    if unit not in ("week", "month", "quarter", "year"):
        raise ValueError(f"unknown calendar unit {unit!r}")
    return F.trunc(date, unit)


def shift_months(date: ColumnOrName, months: int) -> Column:
    """Shift a date by calendar months, clamping to the end of a shorter month."""
    return F.add_months(date, months)


def month_start(as_of: dt.date | None = None, months_back: int = 0) -> Column:
    """Return the start of the month ``months_back`` months before ``as_of`` (default: today).

    The result is constant-folded, so filters on it can be pushed down to the scan.
    """
    as_of_date = utc_date(F.current_timestamp()) if as_of is None else F.lit(as_of)
    return shift_months(truncate_date(as_of_date, "month"), -months_back)


def order_year(date: ColumnOrName) -> Column:
    """Return the calendar year of a date."""
    return F.year(date)


def within_days(date: ColumnOrName, end_date: Column, days: Column | int) -> Column:
    """Check whether ``date`` is in the ``days`` calendar days up to and including ``end_date``."""
    age_days = F.datediff(end_date, date)
    return (age_days >= 0) & (age_days < days)


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch, the format used in records."""
    return F.unix_micros(timestamp)


def from_epoch_micros(microseconds: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`epoch_micros`."""
    return F.timestamp_micros(microseconds)
