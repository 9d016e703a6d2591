"""UTC date and duration helpers that are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def arrived_later_than(delay: timedelta) -> Column:
    """Check whether the latency from ``sent_at`` to ``arrived_at`` is strictly greater than ``delay``."""
    return F.unix_micros("arrived_at") - F.unix_micros("sent_at") > delay // timedelta(
        microseconds=1
    )


def epoch_micros(timestamp: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch, treating naive datetimes as UTC."""
    aware_timestamp = timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    return (aware_timestamp - datetime.fromtimestamp(0, UTC)) // timedelta(
        microseconds=1
    )
