"""Lookup queries that the raw and aggregate tables are optimized for. Filters use the stored date and hour columns."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changewell.layouts import RAW_CHANGES


def count_events(changes: DataFrame) -> DataFrame:
    """Return a single row with the stored event count, to check that ingestion is populating the table."""
    return changes.agg(F.count("*").alias("raw_events"))


def preview_events(changes: DataFrame, limit: int = 10) -> DataFrame:
    """Return the key and title of the first ``limit`` events in key order."""
    return (
        changes.select(*RAW_CHANGES.key, "title").orderBy(*RAW_CHANGES.key).limit(limit)
    )


def get_events_for_hour(
    changes: DataFrame, day: date, wiki: str, hour: int
) -> DataFrame:
    """Return the events for a date, wiki and hour, numbered newest first with ties broken by event ID.

    Events are ranked within each second, so only the per-second counts (about 3600 rows) are shuffled to one task.
    """
    output_cols = [
        "timestamp_event",
        "source_event_id",
        "title",
        "user_name",
        "change_type",
        "bot",
        "comment",
    ]
    predicate = (
        (F.col("event_date") == day)
        & (F.col("wiki") == wiki)
        & (F.col("event_hour") == hour)
    )
    events = changes.filter(predicate)
    newer_window = (
        Window.partitionBy("wiki")
        .orderBy(F.desc("timestamp_event"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts_per_second = events.groupBy("wiki", "timestamp_event").count()
    offsets = counts_per_second.select(
        "timestamp_event",
        F.zeroifnull(F.sum("count").over(newer_window)).alias("newer"),
    )
    rank_in_second = F.row_number().over(
        Window.partitionBy("timestamp_event").orderBy("source_event_id")
    )
    return events.join(offsets, "timestamp_event").select(
        (F.col("newer") + rank_in_second).alias("row_no"), *output_cols
    )


def get_counts_for_day(counts: DataFrame, day: date, wiki: str) -> DataFrame:
    """Return the stored counts for a date and wiki, numbered by hour and change type (at most 24 rows per type)."""
    window = Window.partitionBy("event_date", "wiki").orderBy(
        "event_hour", "change_type"
    )
    return counts.filter((F.col("event_date") == day) & (F.col("wiki") == wiki)).select(
        F.row_number().over(window).cast("bigint").alias("row_no"),
        "event_hour",
        "change_type",
        "total_events",
        "bot_events",
    )
