"""Conversions between the log's hour stamps (yyyy-MM-dd-HH, UTC) and local time.

These use only date and integer arithmetic, so they are independent of the session time zone.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_from_unix_date,
    date_sub,
    floor,
    isnotnull,
    lit,
    lpad,
    pmod,
    rlike,
    substring,
    timestamp_seconds,
    unix_date,
    weekday,
)

UTC_OFFSET_HOURS = 9
ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_STAMP_PATTERN = rf"^{ISO_DATE}-(?:[01][0-9]|2[0-3])\z"
_EPOCH = date(1970, 1, 1)


def _stamp_date(stamp: Column | str) -> Column:
    return substring(stamp, 1, 10).try_cast("date")


def is_hour_stamp(stamp: Column | str) -> Column:
    """Check for a valid date and hour in strict yyyy-MM-dd-HH format. Never returns null."""
    is_valid = rlike(stamp, lit(_HOUR_STAMP_PATTERN)) & isnotnull(_stamp_date(stamp))
    return coalesce(is_valid, lit(False))


def epoch_hour(stamp: Column | str) -> Column:
    """Convert an hour stamp to hours since the Unix epoch. It must pass `is_hour_stamp`."""
    return unix_date(_stamp_date(stamp)) * 24 + substring(stamp, 12, 2).try_cast("int")


def hour_stamp(hour: Column) -> Column:
    """Format an epoch hour as yyyy-MM-dd-HH in UTC."""
    return concat_ws(
        "-", local_date(hour, 0).cast("string"), lpad(local_hour(hour, 0), 2, "0")
    )


def hour_start(hour: Column) -> Column:
    """Return the timestamp at the start of an epoch hour."""
    return timestamp_seconds(hour.cast("long") * 3600)


def local_date(hour: Column, offset_hours: int = UTC_OFFSET_HOURS) -> Column:
    """Convert an epoch hour to the local calendar date."""
    return date_from_unix_date(floor((hour + offset_hours) / 24))


def local_hour(hour: Column, offset_hours: int = UTC_OFFSET_HOURS) -> Column:
    """Convert an epoch hour to the local hour of day (0 to 23)."""
    return pmod(hour + offset_hours, lit(24))


def local_instant(
    day: Column | str, hour: int, offset_hours: int = UTC_OFFSET_HOURS
) -> Column:
    """Return the timestamp `hour` hours after the start of a local date."""
    return hour_start(unix_date(day) * 24 + (hour - offset_hours))


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return date_sub(day, weekday(day))


def first_hour(day: date, offset_hours: int = UTC_OFFSET_HOURS) -> int:
    """Return the epoch hour at the start of a local date."""
    return (day - _EPOCH).days * 24 - offset_hours


def first_stamp(day: date, offset_hours: int = UTC_OFFSET_HOURS) -> str:
    """Return the UTC hour stamp at the start of a local date.

    Hour stamps sort lexicographically, so range predicates can be pushed down to the file scan.
    """
    days, hour = divmod(first_hour(day, offset_hours), 24)
    return f"{_EPOCH + timedelta(days=days)}-{hour:02d}"
