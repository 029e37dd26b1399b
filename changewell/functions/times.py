"""UTC date and time arithmetic on epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
HOURS_PER_DAY = 24
DAY = HOURS_PER_DAY * HOUR
WEEK = 7 * DAY
MICROS_PER_SECOND = 1_000_000


def period_no(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index, counted from the epoch, of the fixed-length period containing the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate the timestamp to the start of its fixed-length period."""
    return F.timestamp_seconds(period_no(timestamp, period_seconds) * period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_no(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    return F.pmod(period_no(timestamp, HOUR), F.lit(HOURS_PER_DAY)).cast("int")


def utc_weekday(timestamp: Column | str) -> Column:
    """Return the ISO weekday in UTC, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(utc_date(timestamp)) + 1
