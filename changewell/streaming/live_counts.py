"""Incrementally maintain the hourly report from the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewell.layouts import ARRIVAL_COLUMNS, HOURLY_COUNTS, RAW_CHANGES, TableLayout
from changewell.operators.normalize import accepted_events, derive_time_buckets
from changewell.operators.ranking import latest_per_key
from changewell.operators.report import (
    REPORT_KEY,
    add_counts,
    compute_count_deltas,
    hourly_counts,
)
from changewell.scratch import checkpointed
from changewell.sources.keyed_table import DELETED, FileTable
from changewell.sources.store import Store
from changewell.streaming.runner import StreamSettings, for_each_batch

# Each event's current contribution to the counts, stored so that a correction can retract it.
COUNTED_EVENTS = TableLayout(
    "counted_events",
    {**RAW_CHANGES.pick(*RAW_CHANGES.key, "change_type", "bot"), **ARRIVAL_COLUMNS},
    key=RAW_CHANGES.key,
    partition_by="event_date",
)


class LiveCounts:
    """An aggregate table that always matches the batch report over all messages delivered so far.

    Each event is counted once, using its latest delivery. A batch reads only the affected date partitions and
    writes only the groups that change. Late events are never dropped.
    """

    def __init__(self, spark: SparkSession, store: Store):
        self.counts = FileTable(spark, HOURLY_COUNTS, store.child(HOURLY_COUNTS.name))
        self._events = FileTable(
            spark, COUNTED_EVENTS, store.child(COUNTED_EVENTS.name)
        )

    def seed(self, changes: DataFrame) -> None:
        """Initialize the counts from stored events. Any streamed message is treated as newer than these."""
        null_arrival_cols = {
            name: F.lit(None).cast(data_type)
            for name, data_type in ARRIVAL_COLUMNS.items()
        }
        self._events.load(derive_time_buckets(changes).withColumns(null_arrival_cols))
        self.counts.load(hourly_counts(changes))

    def follow(self, messages: DataFrame, settings: StreamSettings) -> None:
        """Update the counts from a stream of messages."""
        events_df = accepted_events(messages).select(*COUNTED_EVENTS.columns)
        for_each_batch(events_df, self._apply, settings, stateless=True)

    def _apply(self, batch_df: DataFrame, token: str) -> None:
        previous_df = checkpointed(
            self._events.matching(batch_df.select(*COUNTED_EVENTS.key))
        )
        latest_df = checkpointed(
            latest_per_key(
                previous_df.unionByName(batch_df), COUNTED_EVENTS.key, ARRIVAL_COLUMNS
            )
        )
        deltas_df = checkpointed(compute_count_deltas(previous_df, latest_df))
        updated_counts_df = add_counts(
            self.counts.matching(deltas_df.select(REPORT_KEY)), deltas_df
        )
        # Commit the events last so that a replay before that commit computes the same deltas.
        self.counts.upsert(
            updated_counts_df.withColumn(DELETED, F.col("total_events") == 0), token
        )
        self._events.upsert(latest_df, token)
