"""Windowed counts over a stream. This module builds the streaming plans; use ``runner`` to write them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewell.functions.changes import event_count_aggs
from changewell.functions.event_fields import FIRST_SECOND
from changewell.layouts import TableLayout
from changewell.operators.normalize import accepted_events

SLIDING_ACTIVITY = TableLayout(
    "sliding_activity",
    {
        "wiki": "string",
        "window_start": "timestamp",
        "total_events": "bigint",
        "bot_events": "bigint",
        "bot_share": "double",
    },
    key=("wiki", "window_start"),
)


def closed_minutes(messages: DataFrame, watermark_delay: str = "1 hour") -> DataFrame:
    """Count messages per wiki in one-minute event-time windows, emitted in append mode after ``watermark_delay``.

    A closed window is evicted from state, and late events for it are dropped. Events timestamped after their own
    arrival are excluded, since a single one would advance the watermark and close windows prematurely.
    """
    # The initial watermark is the Unix epoch and would drop pre-1970 events as late, so measure time from year 1.
    shifted_event_time = F.timestamp_seconds(
        F.unix_seconds("timestamp_event") - FIRST_SECOND
    )
    minute_start = F.timestamp_seconds(F.unix_seconds("window.start") + FIRST_SECOND)
    return (
        accepted_events(messages)
        .filter(F.col("timestamp_event") <= F.col("received_at"))
        .select("wiki", shifted_event_time.alias("clock"))
        .withWatermark("clock", watermark_delay)
        .groupBy("wiki", F.window("clock", "1 minute"))
        .agg(F.count("*").alias("messages"))
        .select("wiki", minute_start.alias("minute_start"), "messages")
    )


def sliding_activity(
    changes: DataFrame, window_size: str = "60 minutes", slide: str = "15 minutes"
) -> DataFrame:
    """Compute each wiki's change counts and bot share per sliding window, for upserting by wiki and ``window_start``.

    There is no watermark, so a late change still updates all of its windows.
    """
    return (
        changes.groupBy("wiki", F.window("timestamp_event", window_size, slide))
        .agg(*event_count_aggs())
        .select(
            "wiki",
            F.col("window.start").alias("window_start"),
            "total_events",
            "bot_events",
        )
        .withColumn("bot_share", F.col("bot_events") / F.col("total_events"))
    )
