"""Time arithmetic in UTC.

Spark's ``to_date``, ``hour`` and ``date_trunc`` use the session time zone, which would move a
commit made on Monday 00:30 UTC into the previous week on a cluster in a US time zone. These functions
use epoch seconds, so their results are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_DATE_AND_TIME = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)"


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Returns null for invalid input.

    The format is validated first because a plain cast would parse ``10:00`` as a time on the current date.
    """
    with_offset = F.when(text.rlike(rf"{_DATE_AND_TIME}{_OFFSET}\z"), text).when(
        text.rlike(rf"{_DATE_AND_TIME}\z"), F.concat(text, F.lit("Z"))
    )
    return with_offset.try_cast("timestamp")


def format_timestamp(timestamp: Column | str) -> Column:
    """Write an instant in whole seconds, as in ``2026-01-31T06:00:07Z``."""
    second_of_day = _second_of_day(timestamp)
    return F.format_string(
        "%sT%02d:%02d:%02dZ",
        utc_day(timestamp).cast("string"),
        utc_hour(timestamp),
        F.floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.floor(_second_of_day(timestamp) / SECONDS_PER_HOUR).cast("int")


def utc_midnight(day: Column | str) -> Column:
    """Convert a date to its timestamp at 00:00 UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def week_start_date(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def utc_week(timestamp: Column | str) -> Column:
    """Truncate a timestamp to Monday 00:00 UTC of its week."""
    return utc_midnight(week_start_date(utc_day(timestamp)))


def utc_month(timestamp: Column | str) -> Column:
    """Truncate a timestamp to 00:00 UTC on the first day of its month."""
    return utc_midnight(F.trunc(utc_day(timestamp), "month"))


def _second_of_day(timestamp: Column | str) -> Column:
    return F.pmod(F.unix_seconds(timestamp), F.lit(SECONDS_PER_DAY))
