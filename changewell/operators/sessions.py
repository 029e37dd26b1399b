"""Sessionization: a session is a maximal run of events, each at most a given gap after the previous one.

Events are pre-aggregated into time slots as long as the gap. A slot can't contain a session boundary, so
sessions can be derived from each slot's first and last timestamps alone. Pre-aggregation happens before the
shuffle and reduces even the hottest key to one row per time slot.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changewell.functions.times import MICROS_PER_SECOND, period_no


def aggregate_into_slots(
    events: DataFrame, keys: Iterable[str], gap_seconds: int
) -> DataFrame:
    """Compute ``started_at``, ``ended_at`` and ``edits`` per key and ``slot``. Also supports streaming input."""
    return events.groupBy(
        *keys, period_no("timestamp_event", gap_seconds).alias("slot")
    ).agg(
        F.min("timestamp_event").alias("started_at"),
        F.max("timestamp_event").alias("ended_at"),
        F.count("*").alias("edits"),
    )


def number_sessions(
    slots: DataFrame, keys: Iterable[str], gap_seconds: int
) -> DataFrame:
    """Add ``session_no``, starting at 1 for each key. Input rows must be unique by key and slot."""
    window = Window.partitionBy(*keys).orderBy("slot")
    idle_micros = F.unix_micros("started_at") - F.unix_micros(
        F.lag("ended_at").over(window)
    )
    is_session_start = F.coalesce(
        idle_micros > gap_seconds * MICROS_PER_SECOND, F.lit(True)
    )
    flagged = slots.withColumn("_opens", is_session_start)
    return flagged.withColumn("session_no", F.count_if("_opens").over(window)).drop(
        "_opens"
    )


def span_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge slots into one span with the same columns."""
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("edits").alias("edits"),
    ]
