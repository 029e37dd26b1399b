"""Column expressions shared by all analyses: bot and human flags, page change filters and event times."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from changewell.functions.times import utc_date, utc_hour

PAGE_KEY = ("wiki", "title")

# The change types that the feed documents. Undocumented types also occur and are kept.
CHANGE_TYPES = ("edit", "new", "log", "categorize", "external")


def is_bot() -> Column:
    """True if the change's bot flag is set; a null flag is treated as false."""
    return F.col("bot").eqNullSafe(True)


def is_human() -> Column:
    return ~is_bot()


def has_editor() -> Column:
    """True for a change whose user name is neither null nor empty."""
    return F.col("user_name") != ""


def editor() -> Column:
    """Return the user name, or null if it is empty, so that editor counts exclude it."""
    return F.when(has_editor(), F.col("user_name"))


def has_type(*change_types: str) -> Column:
    return F.col("change_type").isin(*change_types)


def is_page_edit() -> Column:
    """True for an edit of an existing page with a non-null title."""
    return has_type("edit") & F.col("title").isNotNull()


def is_page_change() -> Column:
    """True for an edit or creation of a page with a non-null title."""
    return has_type("edit", "new") & F.col("title").isNotNull()


def event_date() -> Column:
    """Derive the UTC date from the event timestamp, since stored dates may be in a local time zone."""
    return utc_date("timestamp_event").alias("event_date")


def event_hour() -> Column:
    return utc_hour("timestamp_event").alias("event_hour")


def is_between_dates(first_day: date, last_day: date) -> Column:
    """True for events within the inclusive UTC date range. Written to allow predicate pushdown to the file scan."""
    start = datetime.combine(first_day, time.min, UTC)
    end = datetime.combine(last_day + timedelta(days=1), time.min, UTC)
    return (F.col("timestamp_event") >= start) & (F.col("timestamp_event") < end)


def event_count_aggs() -> list[Column]:
    """Return the ``total_events`` and ``bot_events`` aggregates. Neither is ever null."""
    return [F.count("*").alias("total_events"), F.count_if("bot").alias("bot_events")]
